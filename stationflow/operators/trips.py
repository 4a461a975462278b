"""Validate raw trips and aggregate them into departure and arrival counts."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_subtract,
)

from stationflow.cluster import repartition_and_group
from stationflow.functions import clock
from stationflow.functions.numbers import finite_or_null
from stationflow.functions.rules import first_failure_reason, all_rules_pass
from stationflow.functions.text import has_text
from stationflow.schemas import PANEL_KEY, COORDINATES
from stationflow.settings import ARRIVAL, DEPARTURE, PERIODS, Period

MAX_TRIP_MILLIS = 180 * 60_000
OUTSIDE_PERIODS = "other"

# Larger values overflow a nanosecond timestamp and indicate that the source used the wrong unit.
_MAX_EPOCH_MILLIS = 9_223_372_036_854
_TRIP_END_PREFIXES = {DEPARTURE: "start", ARRIVAL: "end"}


def _duration() -> Column:
    return try_subtract("endtimems", "starttimems")


def trip_rules() -> dict[str, Column]:
    """Return the trip validation rules. Missing coordinates and duplicates are allowed."""
    start = col("starttimems")
    end = col("endtimems")
    epoch_bounds = (-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS)
    return {
        "no_station": has_text(col("startstationname"))
        & has_text(col("endstationname")),
        "no_time": start.between(*epoch_bounds) & end.between(*epoch_bounds),
        "not_positive": _duration() > 0,
        "too_long": _duration() <= MAX_TRIP_MILLIS,
    }


def valid_trips(trips: DataFrame) -> DataFrame:
    """Return valid trips with local timestamps. Duration is elapsed time, unaffected by DST."""
    prefixes = _TRIP_END_PREFIXES.values()
    return trips.filter(all_rules_pass(trip_rules())).select(
        *[
            col(f"{prefix}stationname").alias(f"{prefix}_station")
            for prefix in prefixes
        ],
        *[
            clock.millis_to_timestamp(
                clock.epoch_to_local_millis(col(f"{prefix}timems"))
            ).alias(f"{prefix}_time")
            for prefix in prefixes
        ],
        _duration().alias("duration_ms"),
        *[
            finite_or_null(col(f"{prefix}station{axis}")).alias(f"{prefix}_{axis}")
            for prefix in prefixes
            for axis in COORDINATES
        ],
    )


def rejected_trips(trips: DataFrame) -> DataFrame:
    """Return invalid trips unchanged, adding the first failed rule as ``reject_reason``."""
    validated = trips.withColumn("reject_reason", first_failure_reason(trip_rules()))
    return validated.filter(col("reject_reason").isNotNull())


def delivery_audit(trips: DataFrame) -> DataFrame:
    """Count valid trips and rejections by rule for each delivery date."""
    rules, reason = trip_rules(), col("reason")
    return (
        trips.select("delivered_on", first_failure_reason(rules).alias("reason"))
        .groupBy("delivered_on")
        .agg(
            count("*").alias("n_trips"),
            *[count_if(reason == name).alias(f"n_{name}") for name in rules],
            count_if(reason.isNull()).alias("n_kept"),
        )
        .withColumn("kept_share", col("n_kept") / col("n_trips"))
    )


def trip_events(trips: DataFrame, periods: Sequence[Period] = PERIODS) -> DataFrame:
    """Explode valid trips into departure and arrival events, assigning splits by event time."""
    event_structs = [
        struct(
            lit(target).alias("target"),
            col(f"{prefix}stationname").alias("station_name"),
            clock.epoch_to_local_millis(col(f"{prefix}timems")).alias("millis"),
            *[
                finite_or_null(col(f"{prefix}station{axis}")).alias(axis)
                for axis in COORDINATES
            ],
        )
        for target, prefix in _TRIP_END_PREFIXES.items()
    ]
    tick = col("tick")
    return (
        trips.filter(all_rules_pass(trip_rules()))
        .select("*", inline(array(*event_structs)))
        .withColumn("tick", clock.millis_to_tick(col("millis")))
        .select(
            "target",
            coalesce(clock.tick_to_split(tick, periods), lit(OUTSIDE_PERIODS)).alias(
                "split"
            ),
            "station_name",
            clock.millis_to_timestamp(col("millis")).alias("event_time"),
            clock.tick_to_timestamp(tick).alias("time_15min"),
            *COORDINATES,
            "tick",
            *{"delivered_on"}.intersection(trips.columns),
        )
    )


def demand_events(
    trips: DataFrame, periods: Sequence[Period] | None = PERIODS
) -> DataFrame:
    """Return events within ``periods`` that have coordinates, each with a ``demand`` of 1.

    Pass ``periods=None`` to include all dates.
    """
    if periods is None:
        events = trip_events(trips)
    else:
        events = trip_events(trips.filter(_start_time_prefilter(periods)), periods)
        events = events.filter(col("split") != OUTSIDE_PERIODS)
    has_coordinates = col("latitude").isNotNull() & col("longitude").isNotNull()
    return events.filter(has_coordinates).withColumn("demand", lit(1).cast("long"))


def _start_time_prefilter(periods: Sequence[Period]) -> Column:
    """Build a coarse pushdown predicate on the raw start time to skip out-of-range files."""

    def to_epoch_millis(day: date, margin_days: int) -> int:
        return (day - date(1970, 1, 1) + timedelta(margin_days)) // timedelta(
            milliseconds=1
        )

    predicate = lit(False)
    for period in periods:
        predicate |= col("starttimems").between(
            to_epoch_millis(period.start, -1), to_epoch_millis(period.end, 1)
        )
    return predicate


def count_demand(
    events: DataFrame, *extra_aggs: Column, plain_scan: bool = False
) -> DataFrame:
    """Sum demand by target, station, 15-minute slot and location, along with any ``extra_aggs``.

    Set ``plain_scan`` for events with no upstream shuffle to group with ``repartition_and_group``.
    """
    group_cols = ("target", "split", "station_name", "tick", *COORDINATES)
    grouped = (
        repartition_and_group(events, *group_cols)
        if plain_scan
        else events.groupBy(*group_cols)
    )
    counts = grouped.agg(F.sum("demand").alias("demand"), *extra_aggs)
    counts = counts.withColumn("time_15min", clock.tick_to_timestamp(col("tick")))
    return counts.select(*PANEL_KEY, *counts.drop(*PANEL_KEY, "tick").columns)


def station_dimension(events: DataFrame) -> DataFrame:
    """Return the earliest location per target, split and station. ``n_places`` > 1 marks a move."""
    group_cols = ("target", "split", "station_name")
    locations = events.groupBy(*group_cols, *COORDINATES).agg(
        F.min("tick").alias("first_tick"),
        F.max("tick").alias("last_tick"),
        F.sum("demand").alias("demand"),
    )
    return (
        locations.groupBy(*group_cols)
        .agg(
            F.min(struct("first_tick", *COORDINATES)).alias("opening"),
            count("*").alias("n_places"),
            clock.tick_to_timestamp(F.min("first_tick")).alias("first_time"),
            clock.tick_to_timestamp(F.max("last_tick")).alias("last_time"),
            F.sum("demand").alias("total_demand"),
        )
        .select(
            *group_cols,
            "opening.latitude",
            "opening.longitude",
            "n_places",
            "first_time",
            "last_time",
            "total_demand",
        )
    )


def station_coverage(df: DataFrame) -> DataFrame:
    """Flag whether each station in ``df`` has departures, arrivals or both."""
    return (
        df.groupBy("station_name")
        .agg(
            *[
                bool_or(col("target") == target).alias(f"has_{target}")
                for target in _TRIP_END_PREFIXES
            ]
        )
        .withColumn("is_common", col("has_departure") & col("has_arrival"))
    )
