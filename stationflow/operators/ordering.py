"""Exact running totals, ranks and quantiles for groups of any size."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    first,
    floor,
    lit,
    spark_partition_id,
    when,
)

from stationflow.cluster import materialize, get_parallelism
from stationflow.functions.windows import preceding_window, cumulative_window

SINGLE_TASK_ROWS = 100_000
ROWS_PER_RANGE = 1_000_000


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
    single_task_rows: int = SINGLE_TASK_ROWS,
) -> DataFrame:
    """Add a running sum ``<column>_so_far`` and a total ``<column>_total`` within each group.

    ``order_by`` must not have ties. A window sorts each group in a single task, so a plain window
    is used only for inputs of at most ``single_task_rows`` rows. Larger inputs are
    range-partitioned, and each partition is offset by the totals of the preceding partitions.
    """
    df = materialize(df)
    n_rows = df.count()
    group_window = Window.partitionBy(*by)
    if n_rows <= single_task_rows:
        window = cumulative_window(by, *order_by)
        return df.withColumns(
            {f"{name}_so_far": F.sum(name).over(window) for name in columns}
            | {f"{name}_total": F.sum(name).over(group_window) for name in columns}
        )

    n_partitions = max(math.ceil(n_rows / ROWS_PER_RANGE), get_parallelism(df))
    # Range boundaries are sampled, so materialize to give both uses below the same partition IDs.
    partitioned = df.repartitionByRange(n_partitions, *by, *order_by)
    partitioned = materialize(partitioned.withColumn("_range", spark_partition_id()))
    offsets = (
        partitioned.groupBy(*by, "_range")
        .agg(*[F.sum(name).alias(name) for name in columns])
        .withColumns(
            {f"{name}_total": F.sum(name).over(group_window) for name in columns}
        )
        .withColumns(
            {name: F.sum(name).over(preceding_window(by, "_range")) for name in columns}
        )
        .withColumn("_carried", lit(True))
    )
    window = cumulative_window([*by, "_range"], asc_nulls_last("_carried"), *order_by)
    return (
        partitioned.unionByName(offsets, allowMissingColumns=True)
        .repartitionById(n_partitions, "_range")
        .withColumns(
            {f"{name}_so_far": F.sum(name).over(window) for name in columns}
            | {f"{name}_total": first(f"{name}_total").over(window) for name in columns}
        )
        .filter(col("_carried").isNull())
        .drop("_range", "_carried")
    )


def with_rank(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must not have ties."""
    running_counts = running_totals(
        df.withColumn("_one", lit(1)), by, order_by, ["_one"]
    )
    ranked = running_counts.withColumn(output_col, col("_one_so_far").cast("int"))
    return ranked.drop("_one", "_one_so_far", "_one_total")


def sorted_values(df: DataFrame, by: Sequence[str], value: Column) -> DataFrame:
    """Count each distinct non-null ``value`` per group, as ``n``, ``n_so_far`` and ``n_total``."""
    counts = df.groupBy(*by, value.alias("value")).agg(count("*").alias("n"))
    counts = counts.withColumn("n", when(col("value").isNotNull(), col("n")))
    return running_totals(counts, by, ["value"], ["n"]).filter(col("n").isNotNull())


def quantile(probability: float) -> Column:
    """Aggregate ``sorted_values`` output to an exact quantile using linear interpolation."""
    position = probability * (col("n_total") - 1)
    lower, upper = (
        F.min(when(col("n_so_far") > index, col("value")))
        for index in (floor(position), ceil(position))
    )
    return lower + (upper - lower) * F.max(position - floor(position))


def weighted_mean() -> Column:
    """Aggregate ``sorted_values`` output to a frequency-weighted mean."""
    return F.sum(col("value") * col("n")) / F.sum("n")


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: Column,
    probs: Mapping[str, float],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute the named quantiles per group, plus any ``extra_aggs`` over ``sorted_values``.

    Spark's built-in exact ``percentile`` would hold all of a group's values in a single task.
    """
    quantiles = [
        quantile(probability).alias(name) for name, probability in probs.items()
    ]
    return sorted_values(df, by, value).groupBy(*by).agg(*quantiles, *extra_aggs)
