"""Dense, zero-filled demand panel with one row per station and 15-minute slot of a split.

The panel is far larger than the source trips, so it is stored as one sparse series per station
and exploded only in the task that consumes it: first to the 672 slots of the week, then across
weeks. Per-station and per-slot values are computed at their own grain, and dense rows are never
shuffled. Events are pre-aggregated per 15-minute slot, so series length is bounded by the date
range (35,136 entries for a year) regardless of station volume.
"""

import math
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    get,
    least,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
    when,
)

from stationflow.cluster import (
    create_local_df,
    materialize,
    get_parallelism,
    get_partition_count,
)
from stationflow.functions import clock
from stationflow.functions.clock import SLOTS_PER_DAY, SLOTS_PER_WEEK
from stationflow.functions.series import zero_filled
from stationflow.schemas import COORDINATES, STATION_KEY

SPAN_KEY = ("target", "split")
SERIES_KEY = (*SPAN_KEY, "station_name")
DENSE_ROWS_PER_TASK = 2_000_000

# Approximate ratio of an event's memory footprint to that of a series entry.
_EVENT_TO_ENTRY = 4


@dataclass(frozen=True)
class TickSpan:
    """Tick range from the first to the last demand of a target and split, across all stations."""

    target: str
    split: str
    first_tick: int
    n_ticks: int
    n_stations: int
    demand_sum: int

    @property
    def n_rows(self) -> int:
        return self.n_ticks * self.n_stations


@dataclass(frozen=True)
class Panel:
    """Sparse representation of the demand panel.

    ``series`` has one row per target, split and station, with its coordinates, ``first_tick``,
    ``n_rows``, ``demand_sum`` and the sorted ``counts`` of the ticks that have demand.
    """

    series: DataFrame
    spans: tuple[TickSpan, ...]

    @classmethod
    def from_demand(cls, demand: DataFrame) -> "Panel":
        """Build a panel in one scan of events or counts. Requires ``tick`` or ``time_15min``."""
        if "tick" not in demand.columns:
            demand = demand.withColumn(
                "tick", clock.timestamp_to_tick(col("time_15min"))
            )
        n_tasks = get_partition_count(demand)
        day_key = ("day", *SERIES_KEY)
        # Pre-aggregate by station and day to distribute high-volume stations across tasks.
        daily = (
            demand.withColumn("day", floor(col("tick") / SLOTS_PER_DAY))
            .repartition(n_tasks, *day_key)
            .groupBy("tick", *day_key)
            .agg(
                F.sum("demand").alias("value"),
                F.min(struct(*COORDINATES)).alias("place"),
            )
            .groupBy(*day_key)
            .agg(
                min_by("place", "tick").alias("place"),
                F.min("tick").alias("first_seen"),
                F.max("tick").alias("last_seen"),
                F.sum("value").alias("demand_sum"),
                sort_array(collect_list(struct("tick", "value"))).alias("counts"),
            )
        )
        sorted_days = sort_array(collect_list(struct("day", "counts")))
        series = materialize(
            daily.repartition(
                max(n_tasks // _EVENT_TO_ENTRY, get_parallelism(daily)), "station_name"
            )
            .groupBy("station_name", *SPAN_KEY)
            .agg(
                min_by("place", "day").alias("place"),
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                F.sum("demand_sum").alias("demand_sum"),
                flatten(sorted_days["counts"]).alias("counts"),
            )
        )
        summary = series.groupBy(*SPAN_KEY).agg(
            F.min("first_seen"),
            F.max("last_seen") - F.min("first_seen") + 1,
            count("*"),
            F.sum("demand_sum"),
        )
        spans = tuple(TickSpan(*row) for row in sorted(summary.collect()))

        extent = lit(None).cast("struct<first_tick int, n_rows int>")
        for span in spans:
            in_span = (col("target") == span.target) & (col("split") == span.split)
            fields = lit(span.first_tick).alias("first_tick"), lit(span.n_ticks).alias(
                "n_rows"
            )
            extent = when(in_span, struct(*fields)).otherwise(extent)
        series = series.withColumn("extent", extent)
        return cls(
            series.select(*SERIES_KEY, "place.*", "extent.*", "demand_sum", "counts"),
            spans,
        )

    def only(self, *splits: str) -> "Panel":
        spans = tuple(span for span in self.spans if span.split in splits)
        return Panel(self.series.filter(col("split").isin(*splits)), spans)

    def with_station_columns(
        self, transform: Callable[[DataFrame], DataFrame]
    ) -> "Panel":
        """Add station-level columns with ``transform``; they propagate to every dense row."""
        return replace(self, series=transform(self.series))

    def totals(self) -> DataFrame:
        """Return each station's dense row count and total demand without expanding the series."""
        return self.series.select(*SERIES_KEY, col("n_rows").cast("long"), "demand_sum")

    def ticks(self) -> DataFrame:
        """Return one row per target and tick of each span."""
        schema = "target string, split string, first_tick int, n_ticks int"
        spans = create_local_df(
            self.series.sparkSession, map(asdict, self.spans), schema
        )
        ticks = sequence("first_tick", col("first_tick") + col("n_ticks") - 1)
        return spans.select(*SPAN_KEY, explode(ticks).alias("tick"))

    def spread_series(self, n_tasks: int | None = None) -> DataFrame:
        """Repartition ``series`` by station key."""
        return self.series.repartition(n_tasks or self.n_tasks, *STATION_KEY)

    def dense_series(self, n_tasks: int | None = None) -> DataFrame:
        """Return ``spread_series`` with a zero-filled ``demands`` array in place of ``counts``."""
        start = col("first_tick")
        demands = zero_filled(col("counts"), start, start + col("n_rows"), "bigint")
        return self.spread_series(n_tasks).withColumn("demands", demands).drop("counts")

    @property
    def n_tasks(self) -> int:
        """Task count sized for the dense rows. Spark would size it by the far smaller series."""
        min_tasks = math.ceil(
            sum(span.n_rows for span in self.spans) / DENSE_ROWS_PER_TASK
        )
        return max(min_tasks, get_parallelism(self.series))

    def rows(self) -> DataFrame:
        """Return the dense rows with their calendar keys."""
        return expand_weeks(first_week(self.dense_series()))


def first_week(dense_series: DataFrame) -> DataFrame:
    """Explode each series to the ticks of its first week, with ``dayofweek`` and ``slot_of_day``."""
    start = col("first_tick")
    ticks = sequence(start, start + least("n_rows", lit(SLOTS_PER_WEEK)) - 1)
    return dense_series.withColumn("tick", explode(ticks)).withColumns(
        clock.weekday_and_slot(col("tick"))
    )


def expand_weeks(week: DataFrame) -> DataFrame:
    """Explode each ``first_week`` row across all weeks, adding each week's time and ``demand``."""
    start, tick = col("first_tick"), col("tick")
    ticks = sequence(tick, start + col("n_rows") - 1, lit(SLOTS_PER_WEEK))
    tick_columns = {
        "time_15min": clock.tick_to_timestamp(tick),
        "month": clock.tick_to_month(tick),
        "demand": get("demands", tick - start),
    }
    dense_rows = week.withColumn("tick", explode(ticks)).withColumns(tick_columns)
    return dense_rows.drop("demands", "first_tick", "n_rows", "demand_sum")


def span_ticks(events: DataFrame) -> DataFrame:
    """Compute the equivalent of ``Panel.ticks`` from events, without building a panel."""
    spans = events.groupBy(*SPAN_KEY).agg(
        sequence(F.min("tick"), F.max("tick")).alias("ticks")
    )
    return spans.select(*SPAN_KEY, explode("ticks").alias("tick"))


def station_totals(dense_rows: DataFrame, *extra_keys: Column) -> DataFrame:
    """Compute the equivalent of ``Panel.totals`` from already materialized dense rows."""
    return dense_rows.groupBy(*SERIES_KEY, *extra_keys).agg(
        count("*").alias("n_rows"), F.sum("demand").alias("demand_sum")
    )
