"""Deterministic, seeded sampling by key hash, independent of row order and partitioning."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    log2,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from stationflow.cluster import materialize
from stationflow.functions.windows import preceding_window
from stationflow.schemas import STATION_KEY
from stationflow.settings import SEED

_BANDS_PER_DOUBLING = 16
# Materializing more than this fraction of the rows costs more than rescanning the input.
_PREFILTER_FRACTION = 0.1


def draw(key_cols: Sequence[Column | str], seed: int = SEED) -> Column:
    """Hash the key and seed to a deterministic value, uniformly distributed in (0, 1]."""
    return (shiftrightunsigned(xxhash64(lit(seed), *key_cols), 11) + 1) / float(2**53)


def sample_fraction(
    df: DataFrame, fraction: float, key_cols: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Sample each row with probability ``fraction``."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, not {fraction}")
    return df.filter(draw(key_cols, seed) <= fraction)


def prefilter_sample_candidates(
    df: DataFrame, n_rows: int, size: int, key_cols: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Prefilter a single group of ``n_rows`` rows without changing its sample of ``size`` rows.

    Sampling takes two passes. For a small sampling fraction, one pass materializes only the rows
    with low enough hash values. Falls back to the full input if too few candidates remain.
    """
    expected_count = size + 8 * math.sqrt(size)
    if expected_count >= _PREFILTER_FRACTION * n_rows:
        return df
    candidates = materialize(
        sample_fraction(df, expected_count / n_rows, key_cols, seed)
    )
    return candidates if candidates.count() >= size else df


def numbered_sample(
    df: DataFrame,
    size: int,
    by: Sequence[str],
    key_cols: Sequence[str],
    seed: int = SEED,
) -> DataFrame:
    """Sample ``size`` rows per group (all if fewer), randomly numbered from 1 in ``draw_no``.

    Assumes few groups, and selects the rows with the smallest hash values. The first pass counts
    rows in geometrically widening buckets. The second keeps only the required buckets and sorts
    each separately, so no task sorts more than about 5% of a sample, regardless of input size.
    """
    bucket = floor(log2("_draw") * _BANDS_PER_DOUBLING)
    bucketed = df.withColumn("_draw", draw(key_cols, seed)).withColumn("_band", bucket)
    offset = coalesce(F.sum("count").over(preceding_window(by, "_band")), lit(0))
    # Hash values have 53 bits, so each group has at most 849 buckets.
    bucket_offsets = (
        bucketed.groupBy(*by, "_band")
        .count()
        .select(*by, "_band", offset.alias("_before"))
        .filter(col("_before") < size)
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("_band", *by).orderBy("_draw", *key_cols)
    )
    return (
        bucketed.join(broadcast(bucket_offsets), [*by, "_band"])
        .select(*df.columns, (col("_before") + rank_in_bucket).alias("draw_no"))
        .filter(col("draw_no") <= size)
    )


def sample_rows(
    df: DataFrame,
    key_cols: Sequence[str],
    *,
    size: int | None = None,
    fraction: float | None = None,
    by: Sequence[str] = ("target",),
    seed: int = SEED,
) -> DataFrame:
    """Sample uniformly without replacement: exactly ``size`` rows per group, or a ``fraction``."""
    if (size is None) == (fraction is None):
        raise ValueError("give either a size or a fraction")
    if fraction is not None:
        return sample_fraction(df, fraction, key_cols, seed)
    return numbered_sample(df, size, by, key_cols, seed).drop("draw_no")


def pick_stations(df: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample ``size`` stations per target with equal probability, regardless of traffic."""
    stations = df.select(*STATION_KEY).distinct()
    return materialize(sample_rows(stations, STATION_KEY, size=size, seed=seed))


def filter_stations(df: DataFrame, stations: DataFrame) -> DataFrame:
    return df.join(stations, list(STATION_KEY), "left_semi")
