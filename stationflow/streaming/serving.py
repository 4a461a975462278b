"""Streaming jobs for prediction requests and weather forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from stationflow.functions import clock
from stationflow.jobs.serving import predict_with_outcome
from stationflow.jobs.workspace import Workspace
from stationflow.operators import forecasts
from stationflow.operators.requests import PREDICTIONS
from stationflow.schemas import PREDICTION_REQUESTS, WEATHER, WEATHER_FORECASTS, fields
from stationflow.sources.tables import Table
from stationflow.streaming.feeds import Feed

_ANSWERS = (
    f"request_id bigint, received_date date, status string, {fields(PREDICTIONS)}"
)


def _start_append_sink(
    feed: Feed, df: DataFrame, output_dir: str, partition_by: str
) -> StreamingQuery:
    """Append to a Parquet sink. Spark logs each batch's files, so readers see rows exactly once."""
    writer = (
        df.writeStream.format("parquet")
        .partitionBy(partition_by)
        .option("path", output_dir)
    )
    return feed.start(writer, output_dir)


def answer_continuously(workspace: Workspace, requests: Feed) -> StreamingQuery:
    """Append a response for each request, using the models stored when the stream starts."""
    responses = predict_with_outcome(
        workspace.forecaster(), requests.read(PREDICTION_REQUESTS)
    )
    received_date = clock.local_date(col("received_at")).alias("received_date")
    responses = responses.select(
        "request_id", received_date, "status", *PREDICTIONS, "outcome"
    )
    return _start_append_sink(
        requests, responses, f"{workspace.root}/live/answers", "outcome"
    )


def read_answers(workspace: Workspace) -> DataFrame:
    """Read the responses to both served and rejected requests, distinguished by ``outcome``."""
    reader = workspace.spark.read.schema(f"{_ANSWERS}, outcome string")
    return reader.parquet(f"{workspace.root}/live/answers")


def latest_forecast(workspace: Workspace) -> Table:
    schema = f"""time_15min timestamp_ntz, forecast_id bigint, {fields(WEATHER)},
        fetched_at timestamp, month string"""
    return workspace.table("live/latest_forecast", schema, ["month"])


def track_latest_forecast(workspace: Workspace, responses: Feed) -> StreamingQuery:
    """Upsert the most recently fetched forecast per 15-minute slot, excluding fallback values."""

    def select_latest(df: DataFrame) -> DataFrame:
        return forecasts.latest_forecast_per_slot(df).withColumn(
            "month", clock.month_label(col("time_15min"))
        )

    def prepare_updates(batch: DataFrame) -> DataFrame:
        return select_latest(
            forecasts.fill_forecast_gaps(batch).filter(~col("fallback_used"))
        )

    def merge_latest(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return select_latest(existing.unionByName(updates))

    return responses.upsert_into(
        latest_forecast(workspace), WEATHER_FORECASTS, prepare_updates, merge_latest
    )


def set_aside_unusable(workspace: Workspace, responses: Feed) -> StreamingQuery:
    """Append the responses that give no forecast to ``live/unusable_forecasts``, by reason."""
    unusable = forecasts.unusable_responses(responses.read(WEATHER_FORECASTS))
    output_dir = f"{workspace.root}/live/unusable_forecasts"
    return _start_append_sink(responses, unusable, output_dir, "reject_reason")
