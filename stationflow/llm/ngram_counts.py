"""Compute exact corpus-wide counts for each document's n-grams, shuffling a few bytes per n-gram.

Joining one row per n-gram to a count table would shuffle many times the corpus size. Instead,
documents are packed into blocks. Each block sends its sorted, distinct n-gram hashes and local
counts to the shards that own those hash ranges. Each shard sums the counts and responds with only
the totals, in request order. Even a very frequent n-gram has just one entry per block, so it does
not create a hot shard.

With thousands of shards, per-row overhead would dominate the small block-to-shard messages.
Requests are then routed through relays, each of which merges and forwards the requests for a wide
hash range. One relay level handles several terabytes of text, and two handle a petabyte.

N-grams are identified by 64-bit hashes. With a trillion distinct n-grams, about one in twenty
million collides with another and shares its count.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from stationflow.cluster import arrow_schema, materialize, get_parallelism
from stationflow.llm.batches import (
    KEEP_PUNCTUATION,
    SLICE_BYTES,
    lengths_to_offsets,
    slice_batches,
    split_words,
    hash_strings,
)
from stationflow.llm.corpus import checkpoint_and_clean_shuffle, small_batches

_BLOCKS_SCHEMA = """role int, n_docs long, n_words long,
    doc_ids binary, lengths binary, vocabulary binary, codes binary"""
_REQUESTS_SCHEMA = pa.schema(
    dict(
        shard=pa.int32(),
        block=pa.int64(),
        role=pa.int32(),
        gaps=pa.binary(),
        counts=pa.binary(),
    )
)
_RESPONSES_SCHEMA = "shard int, block long, role int, totals binary, n_counted long"

KEYS_PER_SHARD = 2_000_000
MESSAGES_PER_SENDER = 512


def pack(values: np.ndarray) -> bytes:
    """Downcast non-negative integers to the narrowest dtype, then byte-shuffle and compress."""
    width = np.min_scalar_type(int(values.max(initial=0))).itemsize
    planes = values.astype(f"<u{width}").reshape(-1, 1).view(np.uint8).T
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return np.frombuffer(planes.T.tobytes(), f"<u{packed[0]}")


@dataclass(frozen=True)
class Block:
    """Documents with the same ``role``. ``words`` holds their concatenated word hashes."""

    role: int
    doc_ids: np.ndarray
    lengths: np.ndarray
    words: np.ndarray

    @classmethod
    def unpacked(cls, row: dict) -> "Block":
        doc_ids, lengths = (
            unpack(row[name]).astype(np.int64) for name in ("doc_ids", "lengths")
        )
        vocabulary = np.frombuffer(row["vocabulary"], np.uint64)
        return cls(row["role"], doc_ids, lengths, vocabulary[unpack(row["codes"])])


# Returns a block's sorted, distinct n-gram hashes and a row of one or more local counts per hash.
CountFn = Callable[[Block], tuple[np.ndarray, np.ndarray]]


def _pack_block(batch: pa.RecordBatch, role: int) -> dict:
    words = split_words(batch["text"], KEEP_PUNCTUATION)
    # Assign dictionary codes by descending frequency so that most are small and compress well.
    by_frequency = np.argsort(
        -np.bincount(words.codes, minlength=len(words.vocabulary))
    )
    return {
        "role": role,
        "n_docs": batch.num_rows,
        "n_words": len(words.codes),
        "doc_ids": pack(batch["doc_id"].to_numpy().astype(np.uint64)),
        "lengths": pack(words.lengths),
        "vocabulary": hash_strings(words.vocabulary)[by_frequency].tobytes(),
        "codes": pack(np.argsort(by_frequency)[words.codes]),
    }


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from chain.from_iterable(
            batch.slice(i, 1).to_pylist() for i in range(len(batch))
        )


def _build_shard_requests(
    block: int, role: int, keys: np.ndarray, counts: np.ndarray, n_shards: int
) -> pa.Table:
    """Partition sorted ``keys`` and their ``counts`` into ``n_shards`` equal hash ranges."""
    shards, starts = np.unique((keys >> 32) * n_shards >> 32, return_index=True)
    requests = [
        {
            "shard": shard,
            "block": block,
            "role": role,
            "gaps": pack(np.diff(keys[start:end], prepend=np.uint64(0))),
            "counts": pack(counts[start:end]),
        }
        for shard, (start, end) in zip(shards.tolist(), pairwise([*starts, len(keys)]))
    ]
    return pa.Table.from_pylist(requests, _REQUESTS_SCHEMA)


class _MergedRequests:
    """Requests aggregated into distinct ``keys`` and their summed ``counts``."""

    def __init__(self, requests: pa.Table):
        request_keys = [
            np.cumsum(unpack(gaps), dtype=np.uint64)
            for gaps in requests["gaps"].to_pylist()
        ]
        self._senders = requests.select(["shard", "block", "role"])
        self._offsets = lengths_to_offsets(list(map(len, request_keys)))
        self.keys, self._places = np.unique(
            np.concatenate(request_keys), return_inverse=True
        )
        counts = np.concatenate(list(map(unpack, requests["counts"].to_pylist())))
        columns = counts.reshape(len(self._places), -1).T
        self.counts = np.column_stack(
            [np.bincount(self._places, column) for column in columns]
        )

    def answers(self, totals: np.ndarray, n_counted: int) -> pa.Table:
        """Build each sender's response from ``totals``. Only the first carries ``n_counted``."""
        payloads = [
            pack(totals[self._places[start:end]])
            for start, end in pairwise(self._offsets)
        ]
        responses = self._senders.append_column(
            "totals", pa.array(payloads, pa.binary())
        )
        return responses.append_column(
            "n_counted", [[n_counted] + [0] * (len(payloads) - 1)]
        )


def _flatten_responses(answers: pa.Table) -> np.ndarray:
    """Concatenate the responses to one sender into a flat array in key order."""
    packed = answers.sort_by("shard")["totals"].to_pylist()
    return np.concatenate([np.empty(0, np.uint8), *map(unpack, packed)])


def _resolve_requests(
    requests: DataFrame, n_shards: int, required_shards: int
) -> DataFrame:
    """Resolve requests to ``n_shards`` ranges, using relays if ``required_shards`` is larger."""
    n_relays = math.ceil(required_shards / n_shards)
    n_subshards = n_shards * min(n_relays, MESSAGES_PER_SENDER)

    def aggregate_shard(group: pa.Table) -> pa.Table:
        merged = _MergedRequests(group)
        return merged.answers(merged.counts, int(merged.counts.any(1).sum()))

    def relay_requests(group: pa.Table) -> pa.Table:
        merged = _MergedRequests(group)
        return _build_shard_requests(
            group["relay"][0].as_py(), 0, merged.keys, merged.counts, n_subshards
        )

    def relay_responses(group: pa.Table, responses: pa.Table) -> pa.Table:
        merged = _MergedRequests(group)
        n_counted = pc.sum(responses["n_counted"]).as_py()
        return merged.answers(
            _flatten_responses(responses).reshape(merged.counts.shape), n_counted
        )

    if n_relays == 1:
        partitioned = requests.repartitionById(
            min(n_shards, 32 * get_parallelism(requests)), "shard"
        )
        return checkpoint_and_clean_shuffle(
            partitioned.groupBy("shard").applyInArrow(
                aggregate_shard, _RESPONSES_SCHEMA
            )
        )
    relay_id = col("shard").cast("long") * n_relays + pmod(
        xxhash64("block"), lit(n_relays)
    )
    relays = checkpoint_and_clean_shuffle(
        requests.withColumn("relay", relay_id)
    ).groupBy("relay")
    responses = _resolve_requests(
        relays.applyInArrow(relay_requests, requests.schema),
        n_subshards,
        required_shards,
    )
    return checkpoint_and_clean_shuffle(
        relays.cogroup(responses.groupBy("block")).applyInArrow(
            relay_responses, _RESPONSES_SCHEMA
        )
    )


@dataclass(frozen=True)
class PackedCorpus:
    """Checkpointed ``blocks`` with document and word counts per role."""

    blocks: DataFrame
    n_docs: dict[int, int]
    n_words: dict[int, int]

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = SLICE_BYTES) -> "PackedCorpus":
        """Pack rows of ``doc_id``, ``text`` and ``role`` (a low-cardinality integer) into blocks.

        Words are split on ASCII whitespace, with A-Z lowercased.
        """
        schema = arrow_schema(_BLOCKS_SCHEMA)

        def pack_chunk(chunk: pa.RecordBatch, role: int) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([_pack_block(chunk, role)], schema)

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            buffers: dict[int, list[pa.RecordBatch]] = {}
            for batch in batches:
                for role in batch["role"].unique().to_pylist():
                    pending = [
                        *buffers.get(role, ()),
                        batch.filter(pc.equal(batch["role"], role)),
                    ]
                    *full_chunks, remainder = slice_batches(
                        [pa.concat_batches(pending)], block_bytes
                    )
                    buffers[role] = [remainder]
                    yield from (pack_chunk(chunk, role) for chunk in full_chunks)
            yield from (
                pack_chunk(remainder, role) for role, (remainder,) in buffers.items()
            )

        blocks = docs.mapInArrow(pack_blocks, _BLOCKS_SCHEMA)
        with small_batches(docs.sparkSession):
            blocks = materialize(
                blocks.withColumn("block", monotonically_increasing_id())
            )
        totals = blocks.groupBy("role").sum("n_docs", "n_words").collect()
        return cls(blocks, {r: n for r, n, _ in totals}, {r: n for r, _, n in totals})

    def count(self, count_fn: CountFn) -> DataFrame:
        """Sum ``count_fn`` over all blocks and checkpoint the responses for ``with_counts``.

        The ``n_counted`` column sums to the number of distinct n-grams with any nonzero count.
        """
        n_words = sum(self.n_words.values()) + sum(self.n_docs.values())
        required_shards = max(1, math.ceil(n_words / KEYS_PER_SHARD))
        n_shards = min(
            max(required_shards, get_parallelism(self.blocks)), MESSAGES_PER_SENDER
        )

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in _rows(batches):
                block_requests = _build_shard_requests(
                    row["block"], row["role"], *count_fn(Block.unpacked(row)), n_shards
                )
                yield from block_requests.to_batches()

        requests = self.blocks.mapInArrow(
            build_requests, from_arrow_schema(_REQUESTS_SCHEMA)
        )
        return _resolve_requests(requests, n_shards, required_shards)

    def with_counts(
        self,
        answers: Sequence[DataFrame],
        transform_fn: Callable[[Block, list[np.ndarray]], Sequence],
        schema: str,
        role: int | None = None,
    ) -> DataFrame:
        """Apply ``transform_fn`` to each block, optionally filtering by ``role``.

        It receives the block and one flat array of totals per DataFrame in ``answers``, in the key
        order of the corresponding count function, and returns the output columns.
        """
        output_schema = arrow_schema(schema)
        n_response_dfs = len(answers)

        def transform_block(blocks: pa.Table, responses: pa.Table) -> pa.Table:
            block = Block.unpacked(blocks.to_pylist()[0])
            df_index = responses["nth"]
            totals = [
                _flatten_responses(responses.filter(pc.equal(df_index, i)))
                for i in range(n_response_dfs)
            ]
            return pa.table(list(transform_fn(block, totals)), schema=output_schema)

        role_filter = lit(True) if role is None else col("role") == role
        indexed_dfs = [df.withColumn("nth", lit(i)) for i, df in enumerate(answers)]
        responses = reduce(DataFrame.union, indexed_dfs).where(role_filter)
        cogrouped = (
            self.blocks.where(role_filter)
            .groupBy("block")
            .cogroup(responses.groupBy("block"))
        )
        return cogrouped.applyInArrow(transform_block, schema)
