"""Readers for the raw input tables, each stored as a ``<table>.parquet`` file or directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.types import StructType

from stationflow import schemas


def read_trip_table(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet trips, casting required columns to their declared types and keeping the rest."""
    trips = schemas.require_columns(
        spark.read.parquet(path), schemas.TRIP_COLUMNS, path
    )
    trip_schema = schemas.struct_type(schemas.TRIPS)
    return trips.withColumns(
        {f.name: col(f.name).try_cast(f.dataType) for f in trip_schema}
    )


def read_weather_json(spark: SparkSession, path: str) -> DataFrame:
    """Read saved hourly weather API responses, one per JSON file, as a weather archive.

    Where files overlap, the one with the earliest modification time takes precedence.
    """
    hourly_schema = StructType([schemas.struct_type(schemas.WEATHER_ARCHIVE)["hourly"]])
    response_id = unix_micros("_metadata.file_modification_time").alias("response_id")
    return spark.read.json(path, hourly_schema, multiLine=True).select(
        response_id, "hourly"
    )


@dataclass(frozen=True)
class Inputs:
    """Reads a directory's tables using their declared schemas, failing fast on missing columns."""

    spark: SparkSession
    folder: str

    def trips(self) -> DataFrame:
        return read_trip_table(self.spark, self.path("trips"))

    def delivered_trips(self) -> DataFrame:
        return schemas.require_columns(
            self.trips(), ["delivered_on"], self.path("trips")
        )

    def trip_archives(self) -> DataFrame:
        return self._read("trip_archives", schemas.TRIP_ARCHIVES)

    def weather_archive(self) -> DataFrame:
        return self._read("weather_archive", schemas.WEATHER_ARCHIVE)

    def weather_forecasts(self) -> DataFrame:
        return self._read("weather_forecasts", schemas.WEATHER_FORECASTS)

    def weather_codes(self) -> DataFrame:
        return self._read("weather_codes", schemas.WEATHER_CODES)

    def prediction_requests(self) -> DataFrame:
        return self._read("prediction_requests", schemas.PREDICTION_REQUESTS)

    def rebalancing_requests(self) -> DataFrame:
        return self._read("rebalancing_requests", schemas.REBALANCING_REQUESTS)

    def saved_models(self) -> DataFrame:
        return self._read("saved_models", schemas.SAVED_MODELS)

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def _read(self, table_name: str, schema: str) -> DataFrame:
        path = self.path(table_name)
        schemas.require_columns(
            self.spark.read.parquet(path), schemas.column_names(schema), path
        )
        return self.spark.read.schema(schema).parquet(path)
