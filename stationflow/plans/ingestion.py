"""Queries that ingest and audit raw trip deliveries."""

from pyspark.sql import DataFrame, SparkSession

from stationflow.jobs import deliveries, ingest
from stationflow.jobs.workspace import Workspace
from stationflow.operators import trips
from stationflow.settings import TRAIN_PERIOD
from stationflow.sources import trip_files
from stationflow.sources.inputs import Inputs


def extract_trip_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract zipped deliveries into per-year directories and list each file's size and digest."""
    archives = Inputs(spark, data_dir).trip_archives()
    return ingest.extract_archives(Workspace.scratch(spark), archives).drop("path")


def archive_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header of every zipped CSV file and report missing trip columns."""
    archives = Inputs(spark, data_dir).trip_archives()
    return trip_files.header_audit(
        trip_files.archive_blocks(archives, header_only=True)
    )


def archive_trip_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all zipped CSV files into one typed trips table, regardless of column order."""
    archives = Inputs(spark, data_dir).trip_archives()
    return trip_files.parse_trips(trip_files.archive_blocks(archives))


def ingest_trip_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest zipped deliveries into the 15-minute demand table."""
    workspace = Workspace.scratch(spark)
    ingest.ingest_archives(workspace, Inputs(spark, data_dir).trip_archives())
    return workspace.demand.read()


def ingest_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips and write departure and arrival counts per station and 15-minute slot."""
    workspace = Workspace.scratch(spark)
    ingest.ingest_demand(workspace, Inputs(spark, data_dir).trips())
    return workspace.demand.read()


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that have both stations and a valid duration, with local timestamps."""
    return trips.valid_trips(Inputs(spark, data_dir).trips())


def trip_reject_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivery's trips by reject reason and quarantine the rejected trips."""
    delivered_trips = Inputs(spark, data_dir).delivered_trips()
    return ingest.audit_deliveries(Workspace.scratch(spark), delivered_trips)


def trip_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid trips into departure and arrival events, each labelled with its split."""
    return trips.trip_events(Inputs(spark, data_dir).trips()).drop(
        "tick", "delivered_on"
    )


def station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's earliest location and distinct location count per target and split."""
    return trips.station_dimension(trips.demand_events(Inputs(spark, data_dir).trips()))


def common_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each station can be forecast for departures, arrivals or both."""
    events = trips.demand_events(Inputs(spark, data_dir).trips(), [TRAIN_PERIOD])
    return trips.station_coverage(events)


def merge_demand_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the demand table incrementally, adding late-arriving trips to their event-time slots.

    The last load is replayed to simulate a job retry. The merge is idempotent, so it counts once.
    """
    delivered_trips = Inputs(spark, data_dir).delivered_trips()
    table = deliveries.get_demand_table(Workspace.scratch(spark))
    if loads := deliveries.merge_new_deliveries(
        table, delivered_trips, deliveries.BACKFILL_LOADS
    ):
        deliveries.merge_load(table, delivered_trips, loads[-1])
    return table.read_existing().drop("week")
