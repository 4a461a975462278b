"""Column names and the declared schemas of raw inputs and shared tables."""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

COORDINATES = ("latitude", "longitude")
CYCLE = ("slot_sin", "slot_cos")
WEATHER = (
    "temperature_2m",
    "precipitation",
    "wind_speed_10m",
    "relative_humidity_2m",
    "weather_code",
)

# Lag of each historical average within the weekly profile, in 15-minute slots.
BASELINE_SHIFTS = {
    "hist_avg_demand": 0,
    "baseline_prev_15min": 1,
    "baseline_prev_1h": 4,
    "baseline_yesterday_same_slot": 96,
}
BASELINES = tuple(BASELINE_SHIFTS)
ENCODINGS = ("station_freq", "station_target_enc")
RAW_FEATURES = (*COORDINATES, "dayofweek", "month", *CYCLE, *BASELINES, *WEATHER)
FEATURES = (*RAW_FEATURES, *ENCODINGS)

STATION_KEY = ("target", "station_name")
ROW_KEY = ("target", "station_name", "time_15min")
PANEL_KEY = ("target", "split", "station_name", "time_15min")
FEATURE_COLUMNS = (*PANEL_KEY, "demand", *RAW_FEATURES)


def fields(names: Iterable[str], data_type: str = "double") -> str:
    """Build a DDL string for columns that share a data type."""
    return ", ".join(f"{name} {data_type}" for name in names)


TRIP_STATION_NAMES = ("startstationname", "endstationname")
TRIP_TIMES = ("starttimems", "endtimems")
TRIP_COORDINATES = (
    "startstationlatitude",
    "startstationlongitude",
    "endstationlatitude",
    "endstationlongitude",
)
TRIP_COLUMNS = (*TRIP_STATION_NAMES, *TRIP_TIMES, *TRIP_COORDINATES)

TRIPS = f"{fields(TRIP_STATION_NAMES, 'string')}, {fields(TRIP_TIMES, 'bigint')}, {fields(TRIP_COORDINATES)}"
TRIP_ARCHIVES = "archive_id bigint, archive_year int, file_name string, content binary"
WEATHER_ARCHIVE = f"""response_id bigint,
    hourly struct<time array<timestamp_ntz>, {fields(WEATHER, "array<double>")}>"""
WEATHER_FORECASTS = (
    "forecast_id bigint, fetched_at timestamp, http_status int, body string"
)
WEATHER_CODES = "weather_code bigint, description string"
PREDICTION_REQUESTS = f"""request_id bigint, call_id bigint, received_at timestamp,
    station_name string, request_time string, target string, weather struct<{fields(WEATHER)}>"""
REBALANCING_REQUESTS = f"""scenario_id bigint, dayofweek int, month int,
    weather struct<{fields(WEATHER)}>, station_name string"""
MODEL = """base_score double, log_link boolean, trees array<struct<nodes array<struct<
    feature string, threshold double, missing_left boolean, left_child int, right_child int,
    leaf_value double, cover bigint>>>>"""
SAVED_MODELS = f"model_id bigint, target string, candidate string, {MODEL}"

_PANEL_KEY = (
    "target string, split string, station_name string, time_15min timestamp_ntz"
)
DEMAND_TABLE = f"{_PANEL_KEY}, {fields(COORDINATES)}, demand bigint"
WEATHER_TABLE = f"split string, time_15min timestamp_ntz, {fields(WEATHER)}"
FEATURE_TABLE = f"""{_PANEL_KEY}, demand bigint, {fields(COORDINATES)}, dayofweek int, month int,
    {fields((*CYCLE, *BASELINES, *WEATHER))}"""


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


@cache
def struct_type(schema: str) -> StructType:
    return StructType.fromDDL(schema)


def column_names(schema: str) -> list[str]:
    return struct_type(schema).fieldNames()


def require_names(
    columns: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Raise ``MissingColumnsError`` listing any missing required columns (case-insensitive)."""
    columns = {name.lower() for name in columns}
    if missing := [name for name in required if name.lower() not in columns]:
        raise MissingColumnsError(
            f"{source_name} lacks required columns: {', '.join(missing)}"
        )


def require_columns(
    df: DataFrame, required: Iterable[str], source_name: str
) -> DataFrame:
    """Validate that ``df`` has the required columns and return it unchanged."""
    require_names(df.columns, required, source_name)
    return df
