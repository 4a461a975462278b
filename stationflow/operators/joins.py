"""Skew-resistant joins using broadcasting or key salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, DataType, StringType, StructType

from stationflow.cluster import materialize, get_parallelism
from stationflow.functions.rules import all_rules_pass

BROADCAST_BYTES = 64 * 1024 * 1024

_SALTS_PER_SHARE = 4
_STREAM_SALTS = 4


def _value_size_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, StructType):
        return 8 + sum(
            _value_size_bytes(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, StringType | BinaryType):
        return 8 + coalesce(octet_length(value), lit(0))
    return 8


def measure_table_bytes(table: DataFrame) -> int:
    """Estimate the in-memory size of a table with numeric, string, binary and struct columns."""
    row_bytes = sum(
        _value_size_bytes(col(field.name), field.dataType) for field in table.schema
    )
    return table.agg(F.sum(lit(row_bytes))).first()[0] or 0


def _hot_keys(rows: DataFrame, on: list[str]) -> DataFrame:
    """Return the hot join keys with their salt counts.

    A hot key exceeds the average row count per core, so there are fewer hot keys than cores.
    """
    counts = materialize(rows.groupBy(*on).count())
    threshold = (counts.agg(F.sum("count")).first()[0] or 1) / get_parallelism(rows)
    skewed = counts.filter(col("count") > threshold)
    return skewed.select(
        *on, ceil(_SALTS_PER_SHARE * col("count") / threshold).alias("_salts")
    )


def _salted_join(
    rows: DataFrame, table: DataFrame, on: list[str], spread_by: Sequence[str], how: str
) -> DataFrame:
    if rows.isStreaming:
        # Key counts are not known in advance for a stream, so treat every key as hot.
        sides = [
            side.withColumn("_salts", lit(_STREAM_SALTS)) for side in (rows, table)
        ]
    else:
        hot_keys = broadcast(_hot_keys(rows, on))
        sides = [side.join(hot_keys, on, "left") for side in (rows, table)]
    (left, right), n_salts = sides, coalesce("_salts", lit(1))
    replicated = right.select(
        *table.columns, explode(sequence(lit(0), n_salts - 1)).alias("_salt")
    )
    # Null keys never match, so they can be salted without replicating any lookup rows.
    has_key = all_rules_pass({name: isnotnull(name) for name in on})
    salt = pmod(
        xxhash64(*spread_by), when(has_key, n_salts).otherwise(get_parallelism(rows))
    )
    salted = left.select(*rows.columns, salt.alias("_salt"))
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "left",
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Join the lookup ``table`` to ``rows``, whose join keys may be heavily skewed.

    Broadcast the table if its measured size is within the threshold. Otherwise shuffle both sides,
    salting hot keys with a hash of ``spread_by`` and replicating their lookup rows for each salt.
    """
    on, table = list(on), materialize(table)
    if measure_table_bytes(table) <= (
        BROADCAST_BYTES if broadcast_bytes is None else broadcast_bytes
    ):
        return rows.join(broadcast(table), on, how)
    return _salted_join(rows, table, on, spread_by, how)
