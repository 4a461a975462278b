import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import lit
from stationflow.functions.metrics import ks_p_value
from stationflow.models.trees import TreeModel
from stationflow.operators import evaluation
from stationflow.plans import accuracy, monitoring, predictions
from stationflow.schemas import FEATURES
from tests import made_up
from tests.expected import ExpectedResults
from tests.helpers import sorted_rows


def test_metrics_clip_predictions_and_handle_degenerate_groups(spark):
    rows = [("a", y, p) for y, p in zip(range(4), (-1.0, 1.0, 3.0, 3.0), strict=True)]
    rows += (
        [("constant hit", 2, 2.0)] * 2
        + [("constant miss", 2, 1.0)] * 2
        + [("single", 1, 0.0)]
    )
    scores_df = spark.createDataFrame(
        rows, "name string, demand bigint, prediction double"
    )
    first, *others = evaluation.accuracy(scores_df, ["name"]).sort("name").collect()
    assert first[1:] == pytest.approx((4, 0.5, 0.25, 0.8, 0.25, 0.09454), abs=1e-5)
    assert [row.r2 for row in others] == [1, 0, None]


def test_fairness_ignores_zero_error_groups_and_small_zones(spark):
    errors = {
        "low": [0.0],
        "medium": [1.0],
        "high": [1.5],
        None: [0.1 * n for n in range(2, 10)],
    }
    zones = [(tier, error) for tier, values in errors.items() for error in values]
    rows = [
        ("t", tier, float(n), 0.0, 0, error) for n, (tier, error) in enumerate(zones)
    ] * 2
    schema = """target string, demand_tier string, latitude double, longitude double, demand int,
        prediction double"""
    scores_df = spark.createDataFrame([*rows, ("t", None, 80.0, 0.0, 0, 99.0)], schema)
    report = evaluation.fairness_report(scores_df, min_zone_rows=2).first()
    assert (report.n_rows, report.tier_ratio, report.tier_flag) == (23, 1.5, False)
    assert (report.n_zones, report.zone_ratio, report.zone_flag) == (
        11,
        pytest.approx(7.5),
        True,
    )
    sorted_errors = sorted((error for _, error in zones), reverse=True)
    assert [zone.rmse for zone in report.worst_zones] == pytest.approx(
        sorted_errors[:8]
    )
    assert [zone.rmse for zone in report.best_zones] == pytest.approx(
        sorted_errors[-8:]
    )
    assert (
        len(report.tiers) == 3 and len(report.flags) == 1 and "zone" in report.flags[0]
    )


def test_ks_p_values_for_large_samples(spark):
    size = lit(50_000)
    p_values = [
        ks_p_value(lit(statistic), size, size) for statistic in (0.0, 0.00484, 0.01058)
    ]
    assert spark.range(1).select(*p_values).first() == pytest.approx(
        (1, 0.59977, 0.00737), abs=1e-5
    )


def test_sampled_drift_matches_exact_test_on_small_tables(
    spark, town_dir, town_expected
):
    drift_df = monitoring.sampled_feature_drift(spark, town_dir)
    town_expected.assert_same(drift_df.toArrow(), "SELECT * FROM feature_drift")


def test_station_metrics_match_hand_computed_values(spark, tmp_path):
    # The test panel has two slots. The hub has 3 and 0 departures, and the other station 0 and 1.
    trips = [
        made_up.make_trip("2024-06-04 08:00"),
        *[made_up.make_trip("2025-10-01 08:00")] * 3,
    ]
    trips.append(made_up.make_trip("2025-10-01 08:15", "other"))
    constant_model = made_up.make_saved_model(1, "departure", depths=(), base_score=1.0)
    tables = made_up.make_town_tables() | {
        "trips": trips,
        "saved_models": [constant_model],
    }
    metrics_df = accuracy.station_metrics(spark, made_up.write_tables(tmp_path, tables))
    assert sorted_rows(
        metrics_df.select("station_name", "n_rows", "rmse", "mae", "bias")
    ) == [
        (made_up.HUB, 2, 2.5**0.5, 1.5, -0.5),
        ("other", 2, 0.5**0.5, 0.5, 0.5),
    ]


def test_forecast_replay_metrics_match_dense_join_reference(spark, tmp_path, caplog):
    tables = made_up.make_town_tables()
    tables["weather_forecasts"].append(made_up.make_forecast(7, "2025-12-29"))
    input_dir = made_up.write_tables(tmp_path, tables)
    expected = ExpectedResults(input_dir)
    pdf = expected.query("""SELECT * REPLACE (coalesce(demand, 0) AS demand) FROM (
            SELECT *, isodow(time_15min) - 1 AS dayofweek, month(time_15min) AS month,
                4 * hour(time_15min) + minute(time_15min) // 15 AS slot_of_day,
                time_15min::DATE - min(time_15min::DATE) OVER (PARTITION BY forecast_id) AS ahead
            FROM impute_forecast WHERE forecast_id <> 2 AND year(time_15min) = 2025)
        JOIN build_serving_baselines USING (dayofweek, slot_of_day)
        JOIN station_encoding USING (target, station_name)
        JOIN (FROM common_stations WHERE is_common) USING (station_name)
        LEFT JOIN stream_demand_counts USING (target, station_name, time_15min)""").df()
    for record in sorted(tables["saved_models"], key=lambda model: model["model_id"]):
        target_mask = pdf.target == record["target"]
        raw_scores = TreeModel.from_record(record).raw_scores(
            pdf[target_mask][list(FEATURES)].to_numpy(float).T
        )
        pdf.loc[target_mask, "predicted"] = (
            np.exp(raw_scores) if record["log_link"] else raw_scores.clip(0)
        )
    expected.db.register("replayed", pdf)
    expected.assert_same(
        predictions.week_forecast_replay(spark, input_dir).toArrow(),
        """SELECT target, ahead::INT AS days_ahead, count(DISTINCT forecast_id) AS n_forecasts,
            count(*) AS n_predictions, sum(demand)::BIGINT AS observed_total,
            sqrt(avg(pow(predicted - demand, 2))) AS rmse, avg(abs(predicted - demand)) AS mae,
            avg(predicted - demand) AS bias,
            sqrt(avg(pow(hist_avg_demand - demand, 2))) AS naive_rmse
        FROM replayed GROUP BY ALL""",
    )
    assert "forecasts of 3 days" in caplog.text
