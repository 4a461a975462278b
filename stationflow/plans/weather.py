"""Queries on weather observations and forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from stationflow.cluster import ensure_min_partitions
from stationflow.jobs import ingest
from stationflow.jobs.workspace import Workspace
from stationflow.operators import forecasts, weather
from stationflow.operators.panel import span_ticks
from stationflow.operators.requests import with_local_time
from stationflow.operators.trips import demand_events
from stationflow.sources.inputs import Inputs


def _read_forecast_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(Inputs(spark, data_dir).weather_forecasts())


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsample hourly readings to 15-minute slots by repeating them, and write them by split."""
    workspace = Workspace.scratch(spark)
    ingest.ingest_weather(workspace, Inputs(spark, data_dir).weather_archive())
    return workspace.weather.read()


def align_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align weather to every 15-minute slot of each panel, forward-filling gaps."""
    inputs = Inputs(spark, data_dir)
    readings = weather.quarter_hour_weather(inputs.weather_archive())
    return weather.align_weather(
        span_ticks(demand_events(inputs.trips())), readings
    ).drop("tick")


def nearest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the weather reading nearest its requested time."""
    inputs = Inputs(spark, data_dir)
    request_times = with_local_time(inputs.prediction_requests()).select(
        "request_id", "local_time"
    )
    return weather.nearest_weather(
        request_times.filter(isnotnull("local_time")),
        inputs.weather_archive(),
        "local_time",
        "request_id",
    )


def forecast_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse forecast responses into typed rows. Invalid responses are reported and dropped."""
    responses = _read_forecast_responses(spark, data_dir)
    ingest.report_unusable_forecasts(Workspace.scratch(spark), responses)
    return forecasts.forecast_rows(responses)


def impute_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a full week of 15-minute slots per response, using default weather if it is invalid."""
    return forecasts.fill_forecast_gaps(_read_forecast_responses(spark, data_dir)).drop(
        "fetched_at"
    )


def forecast_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each forecast was imputed, or whether it fell back to defaults."""
    return forecasts.gap_audit(_read_forecast_responses(spark, data_dir))


def weather_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each forecast row's condition code to a human-readable label."""
    forecast_df = forecasts.forecast_rows(_read_forecast_responses(spark, data_dir))
    labelled_df = forecasts.label_conditions(
        forecast_df, Inputs(spark, data_dir).weather_codes()
    )
    return labelled_df.select(
        "forecast_id", "position", "forecast_time", "code", "label"
    )


def weather_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure forecast error by lead day. Models train on observations but serve on forecasts."""
    readings = weather.deduplicate_readings(Inputs(spark, data_dir).weather_archive())
    return forecasts.forecast_errors(
        _read_forecast_responses(spark, data_dir), readings
    )
