from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, inline, lit, struct

from stationflow.jobs import serving
from stationflow.models.bundle import Bundle
from stationflow.operators import joins, rebalancing, requests
from stationflow.plans.history import History
from tests.helpers import read_json_lines, sorted_rows
from tests.made_up import HUB, at, make_forecast, make_request, table


def test_stations_are_ranked_by_peak_imbalance(spark):
    flows_by_station = {
        "drain": ((5, 4, 1, 1), (1, 1, 3, 4)),
        "fill": ((1, 1, 3, 4), (6, 5, 1, 1)),
        "level": ((2, 2, 2, 2), (2, 2, 2, 2)),
        "Level": ((0, 0, 0, 0), (0, 0, 0, 0)),
    }
    rows = [
        (0, name, slot, 0.0, 0.0, float(departures), float(arrivals))
        for name, flows in flows_by_station.items()
        for slot, departures, arrivals in zip((10, 20, 30, 40), *flows, strict=True)
    ]
    columns = ["scenario_id", *rebalancing.TRAJECTORY_COLUMNS[:6]]
    flows = spark.createDataFrame(rows[::-1], columns)
    ranking_df = rebalancing.rank_stations_by_risk(rebalancing.trajectories(flows))
    assert sorted_rows(ranking_df.drop("scenario_id", "latitude", "longitude")) == [
        (1, "fill", 0, 40, 9, 20, 4, 22, 9, "needs docks"),
        (2, "drain", 7, 20, 0, 40, -2, 20, 7, "needs bikes"),
        (3, "Level", 0, 10, 0, 10, 0, 0, 0, "needs bikes"),
        (4, "level", 0, 10, 0, 10, 0, 16, 0, "needs bikes"),
    ]


def test_request_times_are_parsed_strictly_without_timezone_conversion(spark):
    expected = {
        "2025-03-09T02:30": at("2025-03-09 02:30"),
        "2025-06-15 08:30:59.999999999+09:30": at("2025-06-15 08:30:59"),
        "2025-06-15T08:30Z": at("2025-06-15 08:30"),
    }
    # Synthetic malformed timestamps.
    suffixes = ("\n", ".5", ":60", ":00.", "+04")
    for time_part in (
        "",
        "T8:30",
        "t08:30",
        *(f"T08:30{suffix}" for suffix in suffixes),
    ):
        expected[f"2025-06-15{time_part}"] = None
    expected |= dict.fromkeys(
        ["2025-02-29T08:30", "0000-01-01T00:00", "２０２５-06-15T08:30"]
    )
    requests_df = table(
        spark, "prediction_requests", [make_request(0, text) for text in expected]
    )
    validated_df = requests.validate_requests(requests_df).select(
        "request_time", "local_time"
    )
    assert dict(validated_df.collect()) == expected


def test_today_changes_at_local_midnight(spark):
    timestamps = [
        datetime(2026, 6, 22, *time, tzinfo=UTC) for time in ((3, 59), (4, 0))
    ]
    requests_df = table(
        spark,
        "prediction_requests",
        [make_request(0, received_at=ts) for ts in timestamps],
    )
    days = sorted_rows(requests.classify_horizons(requests_df).select("today"))
    assert days == [(date(2026, 6, 21),), (date(2026, 6, 22),)]


@pytest.fixture(scope="module")
def ready(spark, town_dir):
    return History.of_training(spark, town_dir).production_workspace()


def read_export(workspace, name):
    return read_json_lines(f"{workspace.root}/runs/default/exports/{name}")


def test_responses_include_features_or_rejection_reason(spark, ready):
    rows = [
        make_request(1, target="arrival"),
        make_request(2, station="nowhere"),
        make_request(3, time="soon"),
    ]
    responses_df = serving.answer_requests(
        ready, table(spark, "prediction_requests", rows)
    )
    accepted, *rejected = responses_df.sort("request_id").collect()
    assert (accepted.outcome, accepted.departure_features) == ("answered", None)
    features = accepted.arrival_features
    assert (features.dayofweek, features.temperature_2m) == (6, 15)
    assert [(row.outcome, row.status) for row in rejected] == [
        ("refused", "no_baseline"),
        ("refused", "bad_time"),
    ]


def test_only_fully_valid_calls_return_results_in_request_order(spark, ready):
    rows = [make_request(i, call_id=1) for i in range(192, 0, -1)]
    rows += [make_request(200 + i, call_id=2) for i in range(193)]
    rows += [
        make_request(500, call_id=3),
        make_request(501, station="nowhere", call_id=3),
    ]
    calls_df = serving.answer_calls(ready, table(spark, "prediction_requests", rows))
    assert sorted_rows(calls_df.drop("total_prediction")) == [
        (1, 192, "ok", None, 384),
        (2, 193, "too_large", None, 0),
        (3, 2, "no_baseline", 501, 0),
    ]
    (response,) = read_export(ready, "call_responses")
    assert [result["request_id"] for result in response["results"]] == list(
        range(1, 193)
    )


def test_failed_forecast_is_logged_and_uses_fallback(spark, ready, caplog):
    rows = [make_forecast(9, "2025-06-01"), make_forecast(1, "2025-06-02", status=None)]
    forecast_df = serving.forecast_week(ready, table(spark, "weather_forecasts", rows))
    hub_df = forecast_df.filter(col("station_name") == HUB).dropna()
    assert hub_df.agg(count("*"), F.min("time_15min")).first() == (
        672,
        at("2025-06-02"),
    )
    assert "forecast 1 is unusable" in caplog.text


def test_target_without_model_has_no_predictions(spark, ready):
    forecaster = ready.forecaster()
    state = forecaster.serving, {"arrival": forecaster.models["arrival"]}
    requests_df = table(spark, "prediction_requests", [make_request(1)])
    response = requests.answer_requests(requests_df, *state).first()
    assert (response.status, response.departure_prediction) == ("ok", None)
    assert response.arrival_prediction > 0
    assert rebalancing.predicted_flows(
        rebalancing.typical_day_scenarios(spark), *state
    ).isEmpty()


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_scenarios_are_deduplicated_before_planning(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    precipitation = {1: 0.0, 2: -0.0, 3: 2.5, 4: None, 5: None, 6: 2.5}
    scenario_structs = array(
        *[struct(lit(n), lit(mm).cast("double")) for n, mm in precipitation.items()]
    )
    base_df = rebalancing.typical_day_scenarios(spark).drop(
        "scenario_id", "precipitation"
    )
    scenarios_df = base_df.select(
        "*", inline(scenario_structs).alias("scenario_id", "precipitation")
    )

    def build_plan(distinct_df):
        assert sorted_rows(distinct_df.select("scenario_id")) == [(1,), (3,), (4,)]
        stations = explode(lit(["a", "b"])).alias("station_name")
        return distinct_df.select("scenario_id", stations, "precipitation")

    expected = [(n, station, mm) for n, mm in precipitation.items() for station in "ab"]
    assert (
        sorted_rows(rebalancing.plan_distinct_scenarios(scenarios_df, build_plan))
        == expected
    )
