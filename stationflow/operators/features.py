"""Feature table construction and data quality checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count,
    count_if,
    isnan,
    isnull,
    lit,
    month,
)

from stationflow.cluster import materialize
from stationflow.operators.encoding import encode, encoding_columns
from stationflow.operators.panel import Panel
from stationflow.operators.profiles import baseline_rows
from stationflow.operators.weather import align_weather
from stationflow.schemas import (
    FEATURE_COLUMNS,
    FEATURES,
    PANEL_KEY,
    WEATHER,
    require_columns,
)
from stationflow.settings import PERIODS, Period


def feature_rows(panel: Panel, train_panel: Panel, weather_df: DataFrame) -> DataFrame:
    """Build dense ``panel`` rows with calendar features, ``train_panel`` baselines and weather."""
    return _with_weather(baseline_rows(panel, train_panel), panel, weather_df)


def matrix_rows(panel: Panel, train_panel: Panel, weather_df: DataFrame) -> DataFrame:
    """Build ``feature_rows`` plus station encodings, reusing the training profile's aggregates."""
    return _with_weather(
        baseline_rows(panel, train_panel, encoding_columns()), panel, weather_df
    )


def _with_weather(df: DataFrame, panel: Panel, weather_df: DataFrame) -> DataFrame:
    # Pack target and tick into one integer join key so Spark can look up weather by array index.
    targets = sorted({span.target for span in panel.spans})
    target_index = array_position(lit(targets).cast("array<string>"), col("target"))
    join_key = col("tick").cast("long") * len(targets) + target_index
    # Safe to broadcast: one row per target and 15-minute interval, regardless of trip volume.
    aligned_df = align_weather(panel.ticks(), weather_df).select(
        join_key.alias("key"),
        "time_15min",
        month("time_15min").alias("month"),
        *WEATHER
    )
    keyed_df = df.drop("time_15min", "month").withColumn("key", join_key)
    return keyed_df.join(broadcast(materialize(aligned_df)), "key", "left").drop("key")


def model_matrix(
    features_df: DataFrame, encoder_df: DataFrame | None = None
) -> DataFrame:
    """Select the key columns, the 17 features in order, the label, and the tier if present.

    Pass ``encoder_df`` to add station encodings if the input does not have them yet.
    """
    df = require_columns(features_df, FEATURE_COLUMNS, "the feature table")
    if encoder_df is not None:
        df = encode(df, encoder_df)
    return df.select(
        *PANEL_KEY, *FEATURES, "demand", *{"demand_tier"}.intersection(df.columns)
    )


def in_own_period(periods: Sequence[Period] = PERIODS) -> Column:
    """Check whether a row's ``time_15min`` falls within the period of its ``split``."""
    timestamp = col("time_15min")
    is_in_period = lit(False)
    for period in periods:
        start, end = (
            lit(day).cast("timestamp_ntz") for day in (period.start, period.end)
        )
        is_in_period |= (
            (col("split") == period.split) & (timestamp >= start) & (timestamp < end)
        )
    return is_in_period


def null_audit(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count null or NaN values per group and column."""

    def count_missing(name: str, data_type: str) -> Column:
        is_missing = (
            isnull(name) | isnan(name) if data_type == "double" else isnull(name)
        )
        return count_if(is_missing).alias(name)

    column_types = {
        name: data_type for name, data_type in df.dtypes if name not in group_cols
    }
    return (
        df.groupBy(*group_cols)
        .agg(
            count("*").alias("n_rows"),
            *[count_missing(*column) for column in column_types.items()]
        )
        .unpivot([*group_cols, "n_rows"], list(column_types), "column_name", "n_null")
        .select(*group_cols, "column_name", "n_rows", "n_null")
        .withColumn("null_share", col("n_null") / col("n_rows"))
    )
