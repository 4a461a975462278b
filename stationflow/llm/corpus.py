"""Shared helpers for corpus operators: document normalization and size-aware joins."""

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    split,
    struct,
    translate,
)

from stationflow.cluster import materialize
from stationflow.operators import joins

BROADCAST_BYTES = 8 * 1024 * 1024

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def documents(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null) and ``extra_cols``, dropping null ids."""
    text = coalesce(col("text").cast("string"), lit(""))
    valid_docs = docs.filter(col("doc_id").isNotNull())
    return valid_docs.select(
        col("doc_id").cast("long"), text.alias("text"), *extra_cols
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def array_constant(values: Iterable[float], element_type: str) -> Column:
    """Build a large, non-empty array literal. ``lit`` would create one plan node per element."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``batch_fn`` to each Arrow batch and sum the resulting arrays of fixed ``shape``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = sum(map(batch_fn, batches), np.zeros(shape)).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(cells), "value": cells[cells != 0]}
        )

    total = np.zeros(shape)
    partial_sums = df.mapInArrow(sum_partition, "cell long, value double")
    for cell, value in partial_sums.groupBy("cell").sum("value").collect():
        total.flat[cell] = value
    return total


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to 3 MB, unless the session already sets a limit.

    By default a text batch can reach 64 MB, and each task holds several copies of it off-heap.
    The batch size does not affect results, and the session config is restored on exit.
    """
    if is_unset := spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "3m")
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_MAX_BATCH_BYTES_CONF)


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and delete its upstream shuffle files.

    Spark otherwise keeps shuffle files until the next garbage collection, so a job with several
    corpus-sized shuffles would need disk space for all of them at once.
    """
    checkpointed = materialize(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed


def skew_join(
    df: DataFrame,
    table: DataFrame,
    on: str,
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join on a skewed key, broadcasting ``table`` if it is small and salting otherwise."""
    return joins.lookup(
        df, table, [on], spread_by=spread_by, how=how, broadcast_bytes=BROADCAST_BYTES
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialize ``table`` for an unskewed join, hinting broadcast if small, else sort-merge."""
    table = materialize(table)
    is_small = joins.measure_table_bytes(table) <= BROADCAST_BYTES
    return broadcast(table) if is_small else table.hint("merge")


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on ``doc_id``, keeping all document columns."""
    rejected_ids = broadcast_if_small(rejected.select("doc_id"))
    packed = docs.select("doc_id", struct("*").alias("row")).filter(
        col("doc_id").isNotNull()
    )
    return packed.join(rejected_ids, "doc_id", "left_anti").select("row.*")
