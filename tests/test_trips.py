from datetime import date

import pytest
from pyspark.sql.functions import col

from stationflow.jobs import deliveries
from stationflow.operators import trips
from stationflow.sources.journal import Journal
from tests.helpers import sorted_rows, stopping
from tests.made_up import NAN, at, table, make_trip


def demand(spark, rows):
    counts_df = trips.count_demand(trips.demand_events(table(spark, "trips", rows)))
    return sorted_rows(counts_df.select("target", "time_15min", "demand"))


def test_duration_must_be_positive_and_at_most_three_hours(spark):
    millis = [-1, 0, 1, 10_800_000, 10_800_001]
    df = table(
        spark,
        "trips",
        [make_trip("2024-06-01 10:00", minutes=ms / 60_000) for ms in millis],
    )
    assert sorted_rows(trips.valid_trips(df).select("duration_ms")) == [
        (1,),
        (10_800_000,),
    ]


def test_repeated_dst_hour_is_aggregated_by_local_time(spark):
    starts = (1_730_611_800_000, 1_730_615_400_000)
    rows = [
        make_trip("2024-11-03", starttimems=ms, endtimems=ms + 40 * 60_000)
        for ms in starts
    ]
    assert demand(spark, rows) == [
        ("arrival", at("2024-11-03 01:00"), 1),
        ("arrival", at("2024-11-03 02:00"), 1),
        ("departure", at("2024-11-03 01:30"), 2),
    ]


def test_departures_and_arrivals_are_filtered_independently(spark):
    rows = [
        make_trip("2024-12-31 23:50", minutes=20),
        make_trip("2024-06-01", startstationlatitude=NAN),
    ]
    assert demand(spark, rows) == [
        ("arrival", at("2024-06-01"), 1),
        ("departure", at("2024-12-31 23:45"), 1),
    ]


def test_late_delivery_merge_is_idempotent_and_rewrites_only_affected_week(
    spark, workspace
):
    late_date = date(2024, 8, 30)
    rows = [
        make_trip("2024-06-01"),
        make_trip("2024-06-03"),
        make_trip("2024-06-01", delivered_on=late_date),
    ]
    trips_df = table(spark, "trips", rows)
    demand_table = deliveries.get_demand_table(workspace)
    deliveries.merge_new_deliveries(
        demand_table, trips_df.filter(col("delivered_on") < late_date)
    )
    next_week_files = demand_table.read([("2024-06-03",)]).inputFiles()

    with stopping(Journal, "append"):
        deliveries.merge_load(demand_table, trips_df, [late_date])
    assert deliveries.merge_new_deliveries(demand_table, trips_df, n_loads=3) == [
        [late_date]
    ]
    deliveries.merge_load(demand_table, trips_df, [late_date])

    departures_df = demand_table.read().filter("target = 'departure'")
    assert sorted_rows(
        departures_df.select("time_15min", "demand", "last_delivered_on")
    ) == [
        (at("2024-06-01"), 2, late_date),
        (at("2024-06-03"), 1, date(2024, 6, 4)),
    ]
    assert demand_table.read([("2024-06-03",)]).inputFiles() == next_week_files
