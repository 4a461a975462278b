"""Repair stored tables that contain rows outside their split's period."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from stationflow.cluster import create_local_df
from stationflow.operators.features import in_own_period
from stationflow.settings import SPLITS, TARGETS
from stationflow.sources.tables import Table


def repair_ranges(table: Table, into: Table | None = None) -> DataFrame:
    """Report statistics for each target and split before and after dropping out-of-period rows.

    Without ``into``, this is a dry run. Otherwise, valid rows are written to ``into`` unchanged.
    It may be ``table`` itself, in which case existing rows stay visible until the write completes.
    """
    df = table.read()
    is_valid = in_own_period()
    time_col = col("time_15min")
    stats_df = df.groupBy("target", "split").agg(
        count("*").alias("rows_before"),
        count_if(is_valid).alias("rows_after"),
        F.sum(when(is_valid, col("demand"))).alias("demand_after"),
        F.min(when(is_valid, time_col)).alias("first_time"),
        F.max(when(is_valid, time_col)).alias("last_time"),
    )
    partitions = list(product(TARGETS, SPLITS))
    if into is not None:
        into.write(
            df.filter(is_valid), set(partitions).difference(table.missing(partitions))
        )
    expected_partitions = [
        {"target": target, "split": split} for target, split in partitions
    ]
    partitions_df = create_local_df(
        table.spark, expected_partitions, "target string, split string"
    )
    return partitions_df.join(stats_df, ["target", "split"], "left").fillna(0)
