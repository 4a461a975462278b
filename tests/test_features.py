import pytest
from pyspark.sql.functions import count_distinct

from stationflow.jobs import features as jobs
from stationflow.models import bundle
from stationflow.operators import encoding
from stationflow.operators.panel import Panel
from stationflow.operators.profiles import baseline_rows
from stationflow.operators.trips import demand_events
from stationflow.schemas import BASELINES, DEMAND_TABLE, ROW_KEY
from tests.helpers import file_mtimes, sorted_rows
from tests.made_up import HUB, at, table, make_trip

TOTALS = (
    "target string, split string, station_name string, n_rows bigint, demand_sum bigint"
)


def make_panel(spark, trips):
    return Panel.from_demand(demand_events(table(spark, "trips", trips)))


def test_dst_start_day_has_96_slots(spark):
    panel_df = make_panel(
        spark, [make_trip("2024-03-09 12:00"), make_trip("2024-03-11 12:00", "other")]
    ).rows()
    sunday = panel_df.filter("target = 'departure' AND dayofweek = 6").groupBy(
        "station_name"
    )
    assert sorted_rows(sunday.agg(count_distinct("time_15min"))) == [
        (HUB, 96),
        ("other", 96),
    ]


def test_baselines_do_not_leak_current_row_or_future_demand(spark):
    def compute_baselines(trips):
        panel = make_panel(spark, trips)
        baselines_df = baseline_rows(panel, panel).filter("target = 'departure'")
        return {
            row[:3]: row[3:]
            for row in baselines_df.select(*ROW_KEY, *BASELINES).collect()
        }

    days = ["2024-06-03", "2024-06-04", "2024-06-10", "2024-06-24", "2025-05-05"]
    history = [make_trip(day) for day in days]
    before = compute_baselines(history)
    assert compute_baselines(history + [make_trip("2025-05-05")] * 9) == before
    after = compute_baselines(history + [make_trip("2024-06-10")] * 9)
    changed_key, same_slot_key = (
        ("departure", HUB, at(day)) for day in ("2024-06-10", "2024-06-17")
    )
    assert after[changed_key] == before[changed_key] == (2 / 3, 0, 0, 0)
    assert (before[same_slot_key][0], after[same_slot_key][0]) == (1, 4)


def test_encodings_are_smoothed_and_unseen_stations_use_global_mean(spark):
    rows = [
        ("t", "train", "A", 2, 2),
        ("t", "train", "B", 3, 18),
        ("t", "val", "C", 9, 99),
    ]
    totals_df = spark.createDataFrame([*rows, ("untrained", "val", "D", 1, 1)], TOTALS)
    encoded_df = encoding.encode(totals_df, encoding.fit_encoder(totals_df))
    assert sorted_rows(
        encoded_df.select("station_name", "station_freq", "station_target_enc")
    ) == [
        ("A", 0.4, 82 / 22),
        ("B", 0.6, 98 / 23),
        ("C", 0, 4),
        ("D", 0, 0),
    ]


def test_tier_boundaries_are_interpolated_terciles(spark):
    rows = [("spread", "train", f"s{mean:02d}", 1, mean) for mean in (1, 2, 4, 8, 16)]
    rows += [("spread", "test", "unseen", 1, 0)]
    rows += [
        ("tied", "train", f"t{index}", 1, mean)
        for index, mean in enumerate((3, 3, 3, 3, 9))
    ]
    totals_df = spark.createDataFrame(rows, TOTALS)
    tiered_df = encoding.assign_tiers(
        totals_df, encoding.fit_tiers(totals_df), encoding.TIER_COLUMNS
    )
    result = tiered_df.sort("target", "station_name").collect()
    spread, tied = result[:6], result[6:]
    assert (spread[0].q1, spread[0].q2) == pytest.approx((8 / 3, 20 / 3))
    assert spread[5].station_mean == pytest.approx(6.2)
    assert [row.demand_tier for row in spread] == [
        "low",
        "low",
        "medium",
        "high",
        "high",
        "medium",
    ]
    assert [row.demand_tier for row in tied] == ["low"] * 4 + ["high"]


def test_serving_baselines_reject_station_without_coordinates(spark, workspace):
    row = ("arrival", "train", "lost", at("2024-06-01"), None, 1.0, 1)
    workspace.demand.write(spark.createDataFrame([row], DEMAND_TABLE))
    with pytest.raises(ValueError, match="'lost'"):
        jobs.build_serving_baselines(workspace, ["arrival"])
    assert not file_mtimes(workspace.bundle("arrival").folder)
