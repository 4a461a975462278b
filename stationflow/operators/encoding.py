"""Station encodings and demand tiers, fitted on training demand only.

Both are fitted from station totals (see ``Panel.totals``) and returned as a table with one row per
target and station. Each target also has a fallback row, with a null station name, for stations
unseen in training. Only per-target rows are broadcast here; station tables grow with the network.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from stationflow.cluster import materialize
from stationflow.functions.numbers import round_for_comparison
from stationflow.operators.joins import lookup
from stationflow.operators.ordering import exact_quantiles, weighted_mean
from stationflow.schemas import ENCODINGS, FEATURES, STATION_KEY
from stationflow.settings import TRAIN

SMOOTHING = 20
TIERS = ("low", "medium", "high")
TIER_COLUMNS = ("seen", "station_mean", "q1", "q2", "demand_tier")


def encoding_columns(smoothing: float = SMOOTHING) -> dict[str, Column]:
    """Build the station frequency encoding and smoothed target encoding expressions.

    These are the station's share of training rows and its mean demand shrunk towards the network
    mean. They use ``train_rows`` and ``train_sum``, which are null for an unseen station, and
    ``network_rows`` and ``network_sum``, which are null for a target without training rows.
    """
    n_rows, demand_sum = (
        coalesce(name, lit(0)) for name in ("train_rows", "train_sum")
    )
    prior = col("network_sum") / col("network_rows")
    smoothed_mean = when(
        n_rows > 0, (demand_sum + smoothing * prior) / (n_rows + smoothing)
    )
    return {
        "station_freq": coalesce(n_rows / col("network_rows"), lit(0.0)),
        "station_target_enc": coalesce(smoothed_mean, prior, lit(0.0)),
    }


def fit_encoder(totals: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Compute ``encoding_columns`` and the row count ``n_train`` for each training station."""
    stations_df = totals.filter(col("split") == TRAIN).withColumnsRenamed(
        {"n_rows": "train_rows", "demand_sum": "train_sum"}
    )
    network_df = stations_df.groupBy("target").agg(
        F.sum("train_rows").alias("network_rows"),
        F.sum("train_sum").alias("network_sum"),
    )
    return materialize(
        stations_df.join(broadcast(network_df), "target")
        .unionByName(network_df, allowMissingColumns=True)
        .withColumns(
            {"n_train": coalesce("train_rows", lit(0)), **encoding_columns(smoothing)}
        )
        .select(*STATION_KEY, "n_train", *ENCODINGS)
    )


def fit_tiers(totals: DataFrame) -> DataFrame:
    """Bin stations into low, medium and high tiers at the terciles of mean training demand."""
    station_mean = col("station_mean")
    stations_df = totals.filter(col("split") == TRAIN).select(
        *STATION_KEY, (col("demand_sum") / col("n_rows")).alias("station_mean")
    )
    terciles_df = exact_quantiles(
        stations_df,
        ["target"],
        station_mean,
        {"q1": 1 / 3, "q2": 2 / 3},
        weighted_mean().alias("typical"),
    )
    low, medium, high = TIERS
    tier = (
        when(round_for_comparison(station_mean) <= round_for_comparison(col("q1")), low)
        .when(
            round_for_comparison(station_mean) <= round_for_comparison(col("q2")),
            medium,
        )
        .otherwise(high)
    )
    return materialize(
        stations_df.join(broadcast(terciles_df), "target")
        .unionByName(terciles_df, allowMissingColumns=True)
        .withColumns(
            {
                "seen": station_mean.isNotNull(),
                "station_mean": coalesce(station_mean, "typical"),
            }
        )
        .withColumn("demand_tier", tier)
        .select(*STATION_KEY, *TIER_COLUMNS)
    )


def _join_by_station(
    df: DataFrame, fitted_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join fitted ``columns`` on the station key, using per-target fallbacks for unseen stations.

    Dense rows are only shuffled if the station table's measured size is too large to broadcast.
    """
    is_fallback = col("station_name").isNull()
    fallback_df = fitted_df.filter(is_fallback).select(
        "target", struct(*columns).alias("unseen")
    )
    stations_df = fitted_df.filter(~is_fallback).select(*STATION_KEY, *columns)
    if "time_15min" in df.columns:
        df = lookup(df, stations_df, STATION_KEY, spread_by=["time_15min"])
    else:
        df = df.join(stations_df, list(STATION_KEY), "left")
    return (
        df.join(broadcast(fallback_df), "target", "left")
        .withColumns({name: coalesce(name, f"unseen.{name}") for name in columns})
        .drop("unseen")
    )


def encode(
    df: DataFrame, encoder_df: DataFrame, columns: Sequence[str] = ENCODINGS
) -> DataFrame:
    """Add station encodings. They are 0 for a target that has no training rows."""
    return _join_by_station(df, encoder_df, columns).fillna(0, list(columns))


def assign_tiers(
    df: DataFrame, tiers_df: DataFrame, columns: Sequence[str] = ("demand_tier",)
) -> DataFrame:
    """Add the demand tier. It is null for a target that has no training rows."""
    return _join_by_station(df, tiers_df, columns)


def data_summary(totals: DataFrame, tiers_df: DataFrame) -> DataFrame:
    """Compute the row count, mean demand and station counts by tier for each target and split."""
    tier = col("demand_tier")
    return (
        assign_tiers(totals, tiers_df, ["seen", "demand_tier"])
        .groupBy("target", "split")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_stations"),
            count_if(~col("seen").eqNullSafe(True)).alias("n_unseen_stations"),
            (F.sum("demand_sum") / F.sum("n_rows")).alias("mean_demand"),
            lit(len(FEATURES)).alias("n_features"),
            *[count_if(tier == name).alias(f"n_{name}") for name in TIERS],
        )
    )
