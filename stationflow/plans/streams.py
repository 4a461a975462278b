"""Queries that backfill the streaming tables by replaying historical data through their jobs."""

from pyspark.sql import DataFrame, SparkSession

from stationflow.jobs.workspace import Workspace
from stationflow.plans.history import History
from stationflow.sources.inputs import Inputs
from stationflow.streaming import serving, trips
from stationflow.streaming.feeds import Feed


def _replay_feed(spark: SparkSession, data_dir: str, table: str, arrival: str) -> Feed:
    return Feed.replay(spark, Inputs(spark, data_dir).path(table), arrival)


def stream_demand_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures and arrivals per station and 15-minute slot from the trip stream."""
    workspace = Workspace.scratch(spark)
    feed = _replay_feed(spark, data_dir, "trips", "delivered_on")
    trips.track_demand(workspace, feed).awaitTermination()
    return trips.demand_counts(workspace).read_existing().drop("week")


def stream_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each station's weekly profile as training-year trips arrive."""
    workspace = Workspace.scratch(spark)
    feed = _replay_feed(spark, data_dir, "trips", "delivered_on")
    trips.track_weekly_profile(workspace, feed).awaitTermination()
    return trips.weekly_profile(workspace)


def stream_daily_station_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each station's actual daily peak deficit or surplus, updated as late trips arrive."""
    workspace = Workspace.scratch(spark)
    feed = _replay_feed(spark, data_dir, "trips", "delivered_on")
    trips.track_daily_risk(workspace, feed).awaitTermination()
    return trips.daily_risk(workspace).read_existing().drop("week", "slots")


def stream_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream, emitting exactly one prediction or rejection per request."""
    workspace = History.of_training(spark, data_dir).production_workspace()
    feed = _replay_feed(spark, data_dir, "prediction_requests", "received_at")
    serving.answer_continuously(workspace, feed).awaitTermination()
    return serving.read_answers(workspace).drop("outcome")


def stream_latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest weather forecast for each 15-minute slot as responses arrive."""
    workspace = Workspace.scratch(spark)
    feed = _replay_feed(spark, data_dir, "weather_forecasts", "forecast_id")
    queries = (
        serving.track_latest_forecast(workspace, feed),
        serving.set_aside_unusable(workspace, feed),
    )
    for query in queries:
        query.awaitTermination()
    return (
        serving.latest_forecast(workspace).read_existing().drop("fetched_at", "month")
    )
