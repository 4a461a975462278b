"""Incremental loads into the demand table, with support for arbitrarily late-arriving trips."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stationflow import schemas
from stationflow.functions import clock
from stationflow.jobs.workspace import Workspace
from stationflow.operators.trips import count_demand, demand_events
from stationflow.sources.tables import Table

BACKFILL_LOADS = 3

_KEY = (*schemas.PANEL_KEY, *schemas.COORDINATES, "week")


def get_demand_table(workspace: Workspace) -> Table:
    """Return the demand table, partitioned by event week so loads rewrite only affected weeks."""
    schema = f"{schemas.DEMAND_TABLE}, last_delivered_on date, week string"
    return workspace.table("current_demand", schema, ["week"])


def get_applied_days(table: Table) -> set[date]:
    return set(map(date.fromisoformat, table.notes().get("applied", ())))


def _merge_demand(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return (
        stored.unionByName(changes)
        .groupBy(*_KEY)
        .agg(
            F.sum("demand").alias("demand"),
            F.max("last_delivered_on").alias("last_delivered_on"),
        )
    )


def merge_load(table: Table, trips: DataFrame, days: Sequence[date]) -> None:
    """Upsert demand from the trips delivered on ``days``, skipping days already applied.

    The applied days and new counts are committed in the same marker, so retrying an interrupted
    load cannot double-count a day.
    """
    applied_days = get_applied_days(table)
    if new_days := sorted(set(days) - applied_days):
        delivered_on = col("delivered_on")
        trips_in_range = trips.filter(delivered_on.between(new_days[0], new_days[-1]))
        new_trips = trips_in_range.filter(clock.is_in_dates("delivered_on", new_days))
        changes = count_demand(
            demand_events(new_trips), F.max(delivered_on).alias("last_delivered_on")
        )
        changes = changes.withColumn(
            "week", clock.week_label(clock.timestamp_to_tick(col("time_15min")))
        )
        table.upsert(
            changes,
            _merge_demand,
            {"applied": sorted(map(date.isoformat, applied_days.union(new_days)))},
        )


def merge_new_deliveries(
    table: Table, trips: DataFrame, n_loads: int = 1
) -> list[Sequence[date]]:
    """Merge all pending deliveries, oldest first, in up to ``n_loads`` batches of whole days."""
    delivered_on = col("delivered_on")
    pending_trips = trips.filter(
        ~clock.is_in_dates("delivered_on", get_applied_days(table))
    )
    days = sorted(
        row[0] for row in pending_trips.select(delivered_on).distinct().collect()
    )
    bounds = [len(days) * index // n_loads for index in range(n_loads + 1)]
    batches = [days[start:end] for start, end in pairwise(bounds) if end > start]
    for batch in batches:
        merge_load(table, trips, batch)
    return batches
