"""Exact Jaccard similarity self-join on documents' word shingles, using prefix trees.

1. Count shingles across the corpus and order them rarest first. Similar sets must share a token in
   their prefixes, so documents with too many unique shingles are pruned.
2. Collapse each equivalence class (same ``twin_key``) to one representative. Its members, such as
   exact duplicates, are mutually similar and differ only in shingles that no other document has,
   so they match the same documents.
3. For each prefix token, assign the set to a candidate group keyed by the minimum ID indexed under
   that token. Every similar pair shares a group, and even a large set belongs to few groups.
4. Split groups into chunks of bounded size, and join tiles of one or two chunks using a prefix
   tree. A task holds at most one tile in memory.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode_outer,
    sequence,
    size,
    when,
    xxhash64,
)

from stationflow.cluster import materialize
from stationflow.llm.batches import (
    combine_hashes,
    count_distinct_pairs,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from stationflow.llm.components import connected_components
from stationflow.llm.corpus import (
    skew_join,
    documents,
    broadcast_if_small,
    checkpoint_and_clean_shuffle,
)
from stationflow.llm.ngram_counts import Block, PackedCorpus
from stationflow.llm.prefix_tree import TokenSets, find_similar_sets

_ORDERED_SETS_SCHEMA = (
    "doc_id long, n_shingles long, twin_key binary, tokens array<long>"
)
_EDGES_SCHEMA = "a long, b long"
_TOKENS_PER_CHUNK = 500_000


def _shingle_sets(
    width: int, block: Block
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct shingle hashes and its sorted (row, shingle index) pairs."""
    rows = lengths_to_parent_indices(block.lengths)
    positions = np.arange(len(rows)) - lengths_to_offsets(block.lengths)[rows]
    hashes = block.words
    for _ in range(width - 1):
        hashes = np.where(
            positions > 0, combine_hashes(np.roll(hashes, 1), block.words), block.words
        )
    is_complete = positions >= np.minimum(block.lengths, width)[rows] - 1
    keys, shingle_indices = np.unique(hashes[is_complete], return_inverse=True)
    return keys, *count_distinct_pairs(rows[is_complete], shingle_indices)[:2]


def _count_shingles(width: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    keys, _, shingle_indices = _shingle_sets(width, block)
    return keys, np.bincount(shingle_indices)


def _ordered_sets(
    width: int, threshold: Fraction, block: Block, totals: list[np.ndarray]
) -> list:
    """Build the ``_ORDERED_SETS_SCHEMA`` columns for a block.

    Each token packs the shingle's frequency class into the high bits, above a 57-bit hash.
    """
    keys, rows, shingle_indices = _shingle_sets(width, block)
    tokens = np.log2(totals[0], dtype=float).astype(np.int64) << 57 | (
        keys >> 7
    ).astype(np.int64)
    is_shared = totals[0][shingle_indices] > 1
    sizes = np.bincount(rows, minlength=len(block.lengths))
    n_shared = np.bincount(rows[is_shared], minlength=len(sizes))
    shared_tokens = tokens[shingle_indices[is_shared]]
    offsets = lengths_to_offsets(n_shared)
    numerator = threshold.numerator
    denominator = threshold.denominator
    class_keys = [None] * len(sizes)
    sets = [None] * len(sizes)
    for row in np.flatnonzero(
        (sizes > 0) & (denominator * n_shared >= numerator * sizes)
    ):
        sets[row] = np.sort(shared_tokens[offsets[row] : offsets[row + 1]])
        if denominator * n_shared[row] >= numerator * (2 * sizes[row] - n_shared[row]):
            key_prefix = [-1, sizes[row]]
        else:
            key_prefix = [-2, sizes[row], block.doc_ids[row]]
        class_keys[row] = xxhash.xxh3_128_digest(
            np.append(key_prefix, sets[row]).tobytes()
        )
    return [block.doc_ids, sizes, class_keys, sets]


def _split_build_and_probe(tile: pa.Table) -> Iterator[tuple[np.ndarray, TokenSets]]:
    """Yield the row indices and token sets of a tile's build side, then its probe side."""
    tokens = tile["tokens"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    for side in ("high", "low"):
        rows = np.flatnonzero(tile["chunk"].to_numpy() == tile[side].to_numpy())
        yield rows, TokenSets(tokens[rows], sizes[rows])


def _find_all_edges(threshold: Fraction, tile: pa.Table) -> pa.Table:
    (build_rows, build_sets), (probe_rows, probe_sets) = _split_build_and_probe(tile)
    ids = tile["doc_id"].to_numpy()
    edges = [np.empty((2, 0), np.int64)]
    is_self_join = tile["low"][0] == tile["high"][0]

    def should_compare(members: np.ndarray, probes: np.ndarray) -> np.ndarray:
        return probes < (members.max() if is_self_join else math.inf)

    if len(build_rows) and len(probe_rows):
        for member, probes in find_similar_sets(
            build_sets, probe_sets, threshold, should_compare
        ):
            edges.append(
                np.broadcast_arrays(ids[build_rows[member]], ids[probe_rows[probes]])
            )
    return pa.table(list(np.sort(np.hstack(edges), axis=0)), ["a", "b"])


def _find_spanning_edges(threshold: Fraction, tile: pa.Table) -> pa.Table:
    """Find edges with the connectivity of ``_find_all_edges``, skipping already connected sets."""
    (build_rows, build_sets), (probe_rows, probe_sets) = _split_build_and_probe(tile)
    old_labels = tile["component"].to_numpy()
    labels = old_labels.copy()

    def should_compare(members: np.ndarray, probes: np.ndarray) -> np.ndarray:
        build_labels = labels[build_rows[members]]
        return (labels[probe_rows[probes]] != build_labels[0]) | (
            build_labels != build_labels[0]
        ).any()

    if len(build_rows) and len(probe_rows):
        for member, probes in find_similar_sets(
            build_sets, probe_sets, threshold, should_compare
        ):
            merged_labels = np.append(
                labels[probe_rows[probes]], labels[build_rows[member]]
            )
            labels[np.isin(labels, merged_labels)] = merged_labels.min()
    return pa.table(
        [old_labels[labels != old_labels], labels[labels != old_labels]], ["a", "b"]
    )


def _chunk_id(salt: int, n_chunks_col: str) -> Column:
    return pmod(xxhash64(lit(salt), "doc_id"), col(n_chunks_col))


@dataclass(frozen=True)
class JaccardJoin:
    """A prepared Jaccard similarity self-join.

    ``members`` has ``doc_id``, ``n_shingles`` and ``class_id`` for every input row. ``class_id``
    is the minimum document ID in the row's equivalence class.
    """

    threshold: Fraction
    members: DataFrame
    _sets: DataFrame
    _groups: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        sets_per_chunk: int = 512,
    ) -> "JaccardJoin":
        """Prepare a self-join on the distinct ``width``-word shingles of each full text.

        Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``width`` is a
        single shingle. A text with no words has no shingles and matches nothing. ``threshold`` is
        inclusive. Rows with the same ID are reported separately and share all their edges.
        """
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "need a width of at least 1 and a threshold above 0 and up to 1"
            )
        exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
        corpus = PackedCorpus.of(documents(docs, lit(0).alias("role")))
        shingle_counts = corpus.count(partial(_count_shingles, width))
        ordered_sets = corpus.with_counts(
            [shingle_counts],
            partial(_ordered_sets, width, exact_threshold),
            _ORDERED_SETS_SCHEMA,
        )
        ordered_sets = checkpoint_and_clean_shuffle(ordered_sets)
        by_class = ordered_sets.dropna(subset="twin_key").groupBy("twin_key")
        classes = by_class.agg(
            F.min("doc_id").alias("class_id"), count("*").alias("n_twins")
        )
        with_class = skew_join(
            ordered_sets, classes.filter("n_twins > 1"), "twin_key", ["doc_id"]
        )
        with_class = with_class.withColumn("class_id", coalesce("class_id", "doc_id"))
        sets = with_class.filter("doc_id = class_id AND twin_key IS NOT NULL")
        sets = checkpoint_and_clean_shuffle(
            sets.dropDuplicates(["twin_key"]).select("doc_id", "n_shingles", "tokens")
        )
        members = materialize(with_class.select("doc_id", "n_shingles", "class_id"))
        return cls(
            exact_threshold,
            members,
            sets,
            checkpoint_and_clean_shuffle(
                _candidate_groups(sets, exact_threshold, sets_per_chunk)
            ),
        )

    def links(self) -> DataFrame:
        """Return every pair of similar classes as class IDs ``a`` < ``b``."""
        groups = self._groups.withColumns(
            {"component": col("doc_id"), "is_open": lit(True)}
        )
        return (
            self._joined(_build_tiles(groups), _find_all_edges)
            .filter("a < b")
            .distinct()
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and its connected component's minimum ID.

        A large group of near-duplicates takes linear time. The first pass compares each set within
        just two random chunks of its group, which connects most sets. Only those still outside
        the group's largest component are then compared with the rest of the group.
        """
        group_loads = self._groups.groupBy("leader").agg(F.sum("load").alias("total"))
        large_groups = group_loads.filter("total > 1").select(
            "leader", ceil(2 * col("total")).alias("n")
        )
        groups = skew_join(self._groups, large_groups, "leader", ["doc_id"]).fillna(
            {"n": 1}
        )
        chunks = explode(array_distinct(array(_chunk_id(0, "n"), _chunk_id(1, "n"))))
        tiles = groups.select("leader", "doc_id", chunks.alias("chunk")).withColumns(
            {"low": col("chunk"), "high": col("chunk"), "component": col("doc_id")}
        )
        components = connected_components(self._joined(tiles, _find_spanning_edges))

        split_groups = groups.filter("n > 1")
        if not split_groups.isEmpty():
            labelled = materialize(
                _with_component(split_groups, components, "doc_id", "leader")
            )
            extra_edges = self._joined(
                _build_tiles(_flag_outside_largest_component(labelled)),
                _find_spanning_edges,
            )
            components = connected_components(extra_edges.union(components))
        result = _with_component(self.members, components, "class_id", "doc_id")
        return result.select(
            "doc_id", "n_shingles", col("component").alias("component_id")
        )

    def _joined(self, tiles: DataFrame, join_tile) -> DataFrame:
        threshold = self.threshold
        assignments = tiles.select(
            "leader", "low", "high", "chunk", "doc_id", "component"
        )
        sets_by_tile = self._sets.join(
            broadcast_if_small(assignments), "doc_id"
        ).groupBy("leader", "low", "high")
        return checkpoint_and_clean_shuffle(
            sets_by_tile.applyInArrow(
                lambda tile: join_tile(threshold, tile), _EDGES_SCHEMA
            )
        )


def _candidate_groups(
    sets: DataFrame, threshold: Fraction, sets_per_chunk: int
) -> DataFrame:
    """Assign sets to candidate groups by prefix filtering.

    Returns ``leader`` (the group key), ``doc_id`` and ``load`` (the set's fraction of a chunk).

    The first token shared by two similar sets lies in the probing prefix of both, and in the
    shorter indexing prefix of the smaller set (Xiao et al., 2008). Unique shingles sort first and
    are not stored, so they shorten both prefixes.
    """

    def prefix_length(overlap: Fraction) -> Column:
        numerator = overlap.numerator
        denominator = overlap.denominator
        min_overlap = expr(
            f"(n_shingles * {numerator} + {denominator - 1}) DIV {denominator}"
        )
        return (size("tokens") - min_overlap + 1).cast("int")

    load = greatest(size("tokens") / _TOKENS_PER_CHUNK, lit(1 / sets_per_chunk))
    postings = sets.select(
        "doc_id",
        least(load, lit(1.0)).alias("load"),
        prefix_length(2 * threshold / (1 + threshold)).alias("n_indexed"),
        F.slice("tokens", 1, prefix_length(threshold)).alias("prefix"),
    ).select(
        "doc_id", "load", "n_indexed", posexplode_outer("prefix").alias("nth", "token")
    )
    min_indexed_id = F.min(when(col("nth") < col("n_indexed"), col("doc_id")))
    token_stats = postings.groupBy("token").agg(
        min_indexed_id.alias("leader"), count("*").alias("n_sets")
    )
    group_keys = token_stats.filter("n_sets > 1 AND leader IS NOT NULL").drop("n_sets")
    assignments = skew_join(postings, group_keys, "token", ["doc_id"], "inner")
    return assignments.select("leader", "doc_id", "load").distinct()


def _with_component(
    df: DataFrame, components: DataFrame, node_col: str, salt_col: str
) -> DataFrame:
    joined = skew_join(
        df, components.withColumnRenamed("node", node_col), node_col, [salt_col]
    )
    return joined.withColumn("component", coalesce("component", node_col))


def _flag_outside_largest_component(groups: DataFrame) -> DataFrame:
    """Set ``is_open`` on the rows outside their group's largest component."""
    sizes = groups.groupBy("leader", "component").count()
    largest = sizes.groupBy("leader").agg(max_by("component", "count").alias("main"))
    joined = skew_join(groups, largest, "leader", ["doc_id"])
    return joined.withColumn("is_open", col("component") != col("main"))


def _build_tiles(groups: DataFrame) -> DataFrame:
    """Build tiles that pair each ``is_open`` set with every other set in its group exactly once."""

    def count_chunks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("load")).otherwise(0)))

    is_open = col("is_open")
    chunk_counts = groups.groupBy("leader").agg(
        count_chunks(is_open).alias("n_open"), count_chunks(~is_open).alias("n_closed")
    )
    chunk = when(is_open, _chunk_id(2, "n_open")).otherwise(
        col("n_open") + _chunk_id(2, "n_closed")
    )
    n_paired_chunks = col("n_open") + when(is_open, col("n_closed")).otherwise(0)
    return (
        skew_join(
            groups, chunk_counts.filter("n_open > 0"), "leader", ["doc_id"], "inner"
        )
        .withColumn("chunk", chunk)
        .withColumn("partner", explode(sequence(lit(0), n_paired_chunks - 1)))
        .withColumns(
            {"low": least("chunk", "partner"), "high": greatest("chunk", "partner")}
        )
    )
