"""Tables updated incrementally from a stream of trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_if,
    inline,
    lit,
    pmod,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from stationflow.cluster import repartition_and_group
from stationflow.functions import clock
from stationflow.functions.clock import SLOTS_PER_DAY, SLOTS_PER_WEEK
from stationflow.jobs.workspace import Workspace
from stationflow.operators.profiles import SERVING_KEY
from stationflow.operators.rebalancing import FLOWS, running_balance, station_risk
from stationflow.operators.trips import demand_events
from stationflow.schemas import ROW_KEY, STATION_KEY, TRIPS
from stationflow.settings import TARGETS, TRAIN_PERIOD
from stationflow.sources.tables import Table
from stationflow.streaming.feeds import Feed

_STATION_DAY = ("station_name", "service_date", "week")


def demand_counts(workspace: Workspace) -> Table:
    schema = """target string, station_name string, time_15min timestamp_ntz, demand bigint,
        week string"""
    return workspace.table("live/demand_counts", schema, ["week"])


def track_demand(workspace: Workspace, trips: Feed) -> StreamingQuery:
    """Count departures and arrivals per station and 15-minute slot, for all dates."""

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        tick = col("tick")
        return (
            repartition_and_group(
                demand_events(batch, periods=None), "tick", *STATION_KEY
            )
            .agg(F.sum("demand").alias("demand"))
            .withColumns(
                {
                    "time_15min": clock.tick_to_timestamp(tick),
                    "week": clock.week_label(tick),
                }
            )
            .drop("tick")
        )

    def merge_counts(existing: DataFrame, updates: DataFrame) -> DataFrame:
        groups = repartition_and_group(
            existing.unionByName(updates), *ROW_KEY, "week", per_split=1
        )
        return groups.agg(F.sum("demand").alias("demand"))

    return trips.upsert_into(
        demand_counts(workspace), TRIPS, aggregate_batch, merge_counts
    )


def weekly_sums(workspace: Workspace) -> Table:
    schema = """target string, station_name string, dayofweek int, slot_of_day int,
        demand_sum bigint, first_tick int, last_tick int"""
    return workspace.table("live/weekly_sums", schema, ["target", "dayofweek"])


def weekly_profile(workspace: Workspace) -> DataFrame:
    """Compute mean training demand per station, weekday and slot from the stored sums.

    Zero-demand slots count toward the means, so a late trip that extends the time span changes all
    of them. The means are therefore computed on read rather than stored.
    """
    sums = weekly_sums(workspace).read_existing()
    # One row per target, so it is safe to broadcast.
    spans = sums.groupBy("target").agg(
        F.min("first_tick").alias("span_start"),
        (F.max("last_tick") - F.min("first_tick") + 1).alias("n_ticks"),
    )
    slot_of_week = col("dayofweek") * SLOTS_PER_DAY + col("slot_of_day")
    offset = pmod(slot_of_week - col("span_start"), lit(SLOTS_PER_WEEK))
    n_slots = clock.count_cycle_occurrences(offset, col("n_ticks"), SLOTS_PER_WEEK)
    return sums.join(broadcast(spans), "target").select(
        *SERVING_KEY,
        "demand_sum",
        n_slots.alias("n_slots"),
        (col("demand_sum") / n_slots).alias("hist_avg_demand"),
    )


def track_weekly_profile(workspace: Workspace, trips: Feed) -> StreamingQuery:
    """Maintain the sums for ``weekly_profile``, rewriting only the weekdays in each batch."""

    def sum_demand(df: DataFrame) -> DataFrame:
        return df.groupBy(*SERVING_KEY).agg(
            F.sum("demand_sum").alias("demand_sum"),
            F.min("first_tick").alias("first_tick"),
            F.max("last_tick").alias("last_tick"),
        )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        tick = col("tick")
        initial_aggs = {
            "demand_sum": col("demand"),
            "first_tick": tick,
            "last_tick": tick,
        }
        events = demand_events(batch, [TRAIN_PERIOD])
        return sum_demand(
            events.withColumns(initial_aggs | clock.weekday_and_slot(tick))
        )

    def merge_sums(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return sum_demand(existing.unionByName(updates))

    return trips.upsert_into(weekly_sums(workspace), TRIPS, aggregate_batch, merge_sums)


def daily_risk(workspace: Workspace) -> Table:
    schema = """station_name string, service_date date, peak_deficit bigint, deficit_slot int,
        peak_surplus bigint, surplus_slot int, net_daily bigint, throughput bigint,
        risk_score bigint, direction string, week string,
        slots array<struct<slot_of_day int, departure bigint, arrival bigint>>"""
    return workspace.table("live/daily_risk", schema, ["week"])


def track_daily_risk(workspace: Workspace, trips: Feed) -> StreamingQuery:
    """Maintain the observed peak deficit and surplus per station and day.

    Each row stores its counts in ``slots`` (at most 96) so it can be recomputed for late trips.
    """

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        tick = col("tick")
        return (
            demand_events(batch, periods=None)
            .groupBy(tick, "station_name")
            .agg(*[count_if(col("target") == name).alias(name) for name in TARGETS])
            .withColumns(
                {
                    "service_date": clock.tick_to_date(tick),
                    "week": clock.week_label(tick),
                }
            )
            .select(
                *_STATION_DAY, (tick % SLOTS_PER_DAY).alias("slot_of_day"), *TARGETS
            )
        )

    def recompute_risk(existing: DataFrame, updates: DataFrame) -> DataFrame:
        key_cols = list(_STATION_DAY)
        changed_keys = updates.select(*key_cols).distinct()
        # An empty slot carries the previous balance forward, so it can only set a peak at midnight.
        midnight_slots = changed_keys.withColumns(
            dict.fromkeys(("slot_of_day", *TARGETS), lit(0))
        )
        existing_slots = existing.join(changed_keys, key_cols, "left_semi").select(
            *key_cols, inline("slots")
        )
        balances = (
            existing_slots.unionByName(updates)
            .unionByName(midnight_slots)
            .repartition(*key_cols)
            .groupBy(*key_cols, "slot_of_day")
            .agg(*[F.sum(name).alias(name) for name in TARGETS])
            .withColumns(dict(zip(FLOWS, map(col, TARGETS), strict=True)))
            .withColumn(
                "cumulative",
                running_balance(col("arrival") - col("departure"), key_cols),
            )
        )
        slots = collect_list(struct("slot_of_day", *TARGETS)).alias("slots")
        return existing.join(changed_keys, key_cols, "left_anti").unionByName(
            station_risk(balances, key_cols, [slots])
        )

    return trips.upsert_into(
        daily_risk(workspace), TRIPS, aggregate_batch, recompute_risk
    )
