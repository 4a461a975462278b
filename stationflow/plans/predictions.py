"""Queries that validate and score prediction requests."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stationflow.jobs import serving, training
from stationflow.jobs.workspace import Workspace
from stationflow.models.registry import PRODUCTION
from stationflow.operators import requests
from stationflow.operators.profiles import serving_baselines
from stationflow.plans.history import History
from stationflow.schemas import RAW_FEATURES, WEATHER
from stationflow.sources.inputs import Inputs


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply defaults to prediction requests and add a rejection reason to invalid ones."""
    validated_df = requests.validate_requests(
        Inputs(spark, data_dir).prediction_requests()
    )
    return validated_df.select(
        "request_id", "station_name", "local_time", "target", *WEATHER, "reject_reason"
    )


def request_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request's forecast horizon as past, within a week, within a year, or later."""
    return requests.classify_horizons(Inputs(spark, data_dir).prediction_requests())


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the features used to score each valid request."""
    history = History.of_training(spark, data_dir)
    requests_df = history.inputs.prediction_requests()
    return requests.request_features(
        requests_df, serving_baselines(history.panel), RAW_FEATURES
    )


def predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with the production models, or report why it could not be scored."""
    history = History.of_training(spark, data_dir)
    requests_df = history.inputs.prediction_requests()
    responses = serving.answer_requests(history.production_workspace(), requests_df)
    return responses.select("request_id", "status", *requests.PREDICTIONS)


def predict_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score batched requests. Each batch succeeds or fails as a whole."""
    history = History.of_training(spark, data_dir)
    requests_df = history.inputs.prediction_requests()
    return serving.answer_calls(history.production_workspace(), requests_df)


def week_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict departures and arrivals per station for the week of the latest weather forecast."""
    history = History.of_training(spark, data_dir)
    responses = history.inputs.weather_forecasts()
    return serving.forecast_week(history.production_workspace(), responses)


def week_forecast_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each past day's weekly forecast and report accuracy by lead time in days."""
    history = History.of_training(spark, data_dir)
    responses = history.inputs.weather_forecasts()
    trips = history.inputs.trips()
    return serving.replay_forecasts(history.production_workspace(), responses, trips)


def serve_by_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a rollback: score all requests with the previous model versions, then the latest."""
    history = History.of_training(spark, data_dir)
    workspace = Workspace.scratch(spark)
    history.store_lookups(workspace)
    training.register_saved_models(workspace, history.inputs.saved_models())
    latest_versions = workspace.registry.aliased()

    def promote_and_score(phase: str, versions_back: int) -> DataFrame:
        for target, version in latest_versions.items():
            workspace.registry.promote(target, max(version - versions_back, 1))
        phase_workspace = replace(workspace, run_id=phase, alias=PRODUCTION)
        # Use gzip: each phase writes every response with its features, and feature names make up
        # most of each JSON line.
        responses = serving.answer_requests(
            phase_workspace, history.inputs.prediction_requests(), "gzip"
        )
        output_cols = ("request_id", "status", *serving.VERSIONS, *requests.PREDICTIONS)
        return responses.select(lit(phase).alias("phase"), *output_cols)

    return promote_and_score("rolled_back", 1).unionByName(
        promote_and_score("restored", 0)
    )
