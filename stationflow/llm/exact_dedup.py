"""Incremental exact deduplication using a digest index that supports inserts and deletes.

Digests are hash-partitioned into buckets, each with a cuckoo filter and its stored keys. A filter
miss means the digest is new and needs no key lookup; a hit is verified against the keys. A filter
that overflows is rebuilt from the stored keys with a larger capacity.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from stationflow.cluster import (
    arrow_schema,
    create_local_df,
    materialize,
    get_parallelism,
)
from stationflow.llm.batches import to_utf8_buffer
from stationflow.llm.corpus import skew_join, documents, broadcast_if_small
from stationflow.llm.cuckoo_filter import CuckooFilter

KEYS_SCHEMA = "digest binary, keep_id long, group_size long"
# Each bucket has one row per key, plus one row that holds only its serialized filter.
STATE_SCHEMA = f"bucket int, n_buckets int, filter binary, {KEYS_SCHEMA}"
KEYS_PER_BUCKET = 250_000

# Number of salt values (the ``wave`` column); digests are unique within each. Salting spreads the
# aggregation of a text with millions of duplicates over this many groups, so its bucket receives
# only this many rows.
_WAVES = 8


def _digest() -> Column:
    return unhex(sha2("text", 256)).alias("digest")


def _assign_buckets(df: DataFrame, n_buckets: int) -> DataFrame:
    return df.withColumn("bucket", pmod(xxhash64("digest"), lit(n_buckets)).cast("int"))


def _digest_prefixes(rows: pa.Table) -> np.ndarray:
    """Return the first 8 bytes of each 32-byte digest as a uint64."""
    return np.frombuffer(to_utf8_buffer(rows["digest"].combine_chunks())[0], "<u8")[::4]


def _load_filter(state: pa.Table) -> CuckooFilter:
    return CuckooFilter(*state["filter"].drop_null().to_pylist())


class _Bucket:
    def __init__(self, state: pa.Table):
        self.filter = _load_filter(state)
        self.keys = state.select(["digest", "keep_id", "group_size"]).drop_null()

    def insert(self, updates: pa.Table) -> None:
        for salt in range(_WAVES + 1):
            rows = updates.filter(pc.field("wave") == salt).select(
                self.keys.column_names
            )
            indices = self._find(rows)
            self._merge(rows.filter(indices >= 0), indices[indices >= 0])
            new_keys = rows.filter(indices < 0).cast(self.keys.schema)
            self.keys = pa.concat_tables([self.keys, new_keys])
            if not self.filter.insert(_digest_prefixes(new_keys)):
                new_capacity = 2 * self.filter.capacity
                self.filter = CuckooFilter.holding(
                    _digest_prefixes(self.keys), new_capacity
                )

    def delete(self, rows: pa.Table) -> None:
        delete_mask = np.isin(np.arange(self.keys.num_rows), self._find(rows))
        self.filter.delete(_digest_prefixes(self.keys.filter(delete_mask)))
        self.keys = self.keys.filter(~delete_mask)

    def _find(self, rows: pa.Table) -> np.ndarray:
        """Return each row's index in the stored keys, or -1. Only filter hits are looked up."""
        hits = self.filter.contains(_digest_prefixes(rows))
        indices = np.full(rows.num_rows, -1)
        if hits.any():
            matches = pc.index_in(
                rows["digest"].filter(hits), self.keys["digest"].combine_chunks()
            )
            indices[hits] = matches.fill_null(-1).to_numpy()
        return indices

    def _merge(self, duplicates: pa.Table, indices: np.ndarray) -> None:
        keep_ids, sizes = (
            self.keys[name].to_numpy().copy() for name in ("keep_id", "group_size")
        )
        keep_ids[indices] = np.maximum(
            keep_ids[indices], duplicates["keep_id"].to_numpy()
        )
        sizes[indices] += duplicates["group_size"].to_numpy()
        self.keys = pa.table(
            [self.keys["digest"], keep_ids, sizes], schema=self.keys.schema
        )


@dataclass(frozen=True)
class DigestIndex:
    """SHA-256 index of a corpus's current texts. Each update returns a new, checkpointed index."""

    state: DataFrame
    n_buckets: int

    @classmethod
    def empty(cls, spark: SparkSession) -> "DigestIndex":
        return cls(create_local_df(spark, [], STATE_SCHEMA), 1)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "DigestIndex":
        state = spark.read.schema(STATE_SCHEMA).parquet(folder)
        return cls(state, (state.select("n_buckets").first() or [1])[0])

    def save(self, folder: str) -> None:
        """Write filters and keys to separate partitions, so filter probes can skip the keys."""
        output = self.state.withColumn("is_filter", isnotnull("filter"))
        output.write.partitionBy("is_filter").parquet(folder)

    def keys(self) -> DataFrame:
        """Return each indexed ``digest`` with its maximum document ID and row count."""
        return self.state.filter(isnotnull("digest")).select(
            "digest", "keep_id", "group_size"
        )

    def insert(
        self, df: DataFrame, keys_per_bucket: int = KEYS_PER_BUCKET
    ) -> "DigestIndex":
        """Upsert (``doc_id``, ``digest``) rows, rehashing into more buckets if needed."""
        salt = pmod(xxhash64("doc_id"), lit(_WAVES)).alias("wave")
        updates = df.groupBy("digest", salt).agg(
            F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
        )
        min_buckets = math.ceil((self.keys().count() + df.count()) / keys_per_bucket)
        if max(min_buckets, get_parallelism(df)) <= self.n_buckets:
            return self._changed(updates, _Bucket.insert)
        resized_index = DigestIndex(
            self.state.limit(0), 2 * max(min_buckets, get_parallelism(df))
        )
        existing_keys = self.keys().withColumn("wave", lit(_WAVES))
        return resized_index._changed(
            updates.unionByName(existing_keys), _Bucket.insert
        )

    def delete(self, df: DataFrame) -> "DigestIndex":
        """Delete each ``digest`` so its text counts as new again. Unknown digests are ignored."""
        return self._changed(df.select("digest").dropna().distinct(), _Bucket.delete)

    def find(self, df: DataFrame) -> DataFrame:
        """Return the ``keys`` whose ``digest`` is in ``df``. Only filter hits are joined."""

        def probe_filter(filters: pa.Table, probes: pa.Table) -> pa.Table:
            might_match = _load_filter(filters).contains(_digest_prefixes(probes))
            return probes.select(["digest"]).filter(might_match)

        filters = self.state.filter(isnotnull("filter")).select("bucket", "filter")
        probes = _assign_buckets(
            df.select("digest").dropna().distinct(), self.n_buckets
        )
        cogrouped = filters.groupBy("bucket").cogroup(probes.groupBy("bucket"))
        return self.keys().join(
            broadcast_if_small(cogrouped.applyInArrow(probe_filter, "digest binary")),
            "digest",
        )

    def _changed(
        self, df: DataFrame, update_fn: Callable[[_Bucket, pa.Table], None]
    ) -> "DigestIndex":
        n_buckets = self.n_buckets
        schema = arrow_schema(STATE_SCHEMA)

        def update_bucket(key: tuple, state: pa.Table, updates: pa.Table) -> pa.Table:
            update_fn(bucket := _Bucket(state), updates)
            filter_row = pa.table({"filter": [bucket.filter.to_bytes()]})
            state = pa.concat_tables(
                [filter_row, bucket.keys], promote_options="default"
            )
            bucket_cols = [
                np.full(state.num_rows, n, np.int32)
                for n in (key[0].as_py(), n_buckets)
            ]
            return pa.table([*bucket_cols, *state.columns], schema=schema)

        updates_by_bucket = _assign_buckets(df, n_buckets).groupBy("bucket")
        cogrouped = self.state.groupBy("bucket").cogroup(updates_by_bucket)
        return DigestIndex(
            materialize(cogrouped.applyInArrow(update_bucket, STATE_SCHEMA)), n_buckets
        )


def compute_digests(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the SHA-256 ``digest`` of its unnormalized UTF-8 text."""
    return documents(docs).select("doc_id", _digest())


def _check_hash_collisions(docs: DataFrame, results: DataFrame) -> None:
    """Raise ``RuntimeError`` if rows marked as duplicates are not byte-for-byte identical."""
    duplicate_ids = broadcast_if_small(
        results.filter(col("group_size") > 1).select("doc_id")
    )
    texts = (
        documents(docs)
        .join(duplicate_ids, "doc_id", "left_semi")
        .select("text")
        .distinct()
    )
    if collision := texts.groupBy(_digest()).count().filter(col("count") > 1).first():
        raise RuntimeError(f"different texts have the digest {collision.digest.hex()}")


def deduplicate(
    docs: DataFrame, index: DigestIndex | None = None, compare_texts: bool = True
) -> tuple[DataFrame, DigestIndex]:
    """Insert ``docs`` into ``index`` and return the deduplication results and the updated index.

    Each result has ``doc_id``, ``digest``, ``keep_id`` (the maximum ID among identical texts) and
    ``group_size``; groups include rows from earlier loads. Null and empty texts are treated as
    equal. Repeated rows are counted and reported once per occurrence. ``compare_texts`` checks
    duplicates within this load for hash collisions, at the cost of a second scan.
    """
    digests = materialize(compute_digests(docs))
    index = (index or DigestIndex.empty(docs.sparkSession)).insert(digests)
    duplicate_groups = index.keys().filter(col("group_size") > 1)
    results = skew_join(digests, duplicate_groups, "digest", ["doc_id"]).select(
        "doc_id",
        "digest",
        coalesce("keep_id", "doc_id").alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
    if compare_texts:
        _check_hash_collisions(docs, results)
    return results, index
