"""Resample a corpus so that each source contributes a target share of the words."""

import math
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from stationflow.cluster import materialize
from stationflow.llm import cube_method
from stationflow.llm.corpus import skew_join, documents, broadcast_if_small
from stationflow.operators.ordering import running_totals, with_rank

# Maps a source's name and 1-based rank (code point order, nulls last) to its weight.
type Weights = Callable[[Column, Column], Column]

_WORD = r"[^\x20\x09-\x0D]+"
_MAX_UNDECIDED_PER_BLOCK = 128
_OVERSIZED_UNIT_FRACTION = 0.1


def cyclic_weights(*weights: float) -> Weights:
    """Assign ``weights`` to sources round-robin, in rank order."""
    values = lit([float(weight) for weight in weights])
    return lambda _, rank: get(values, (rank - 1) % len(weights))


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weights:
    weight_map = map_from_arrays(
        lit(list(weights)), lit(list(map(float, weights.values())))
    )
    return lambda source, _: coalesce(
        try_element_at(weight_map, source), lit(float(default))
    )


def _source_key() -> Column:
    """Build a non-null join key from ``source`` that sorts null sources last."""
    return coalesce(concat(lit("0"), col("source")), lit("1")).alias("source_key")


def _source_targets(
    units: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """Compute source targets by water-filling: ``min(cap, weight * level)`` for a shared level."""
    sources = units.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_units")
    )
    weight = weights(col("source"), col("rank"))
    weighted_sources = with_rank(sources, [], ["source_key"], "rank").withColumns(
        {
            "weight": greatest(weight, lit(0.0)),
            "cap": when(weight > 0, max_epochs * col("source_size")).otherwise(0),
        }
    )
    order_by = [try_divide("cap", "weight"), "source_key"]
    totals = running_totals(
        weighted_sources, [], order_by, ["cap", "weight", "source_size"]
    )
    # Candidate level, assuming only the preceding sources are capped. No candidate exceeds the
    # true level and one equals it, so take the maximum.
    level = try_divide(
        share * col("source_size_total") - (col("cap_so_far") - col("cap")),
        col("weight_total") - col("weight_so_far") + col("weight"),
    )
    level = totals.agg(F.max(level)).first()[0] or 0.0
    target = least(col("cap").cast("double"), level * col("weight"))
    return totals.select("source_key", "source_size", "n_units", target.alias("target"))


def _draw_balanced_sample(units: DataFrame, seed: int, block_size: int) -> DataFrame:
    """Resolve each inclusion probability (``chance``) to 0 or 1 using the cube method.

    Each source is partitioned into blocks of about ``block_size`` units, which run the flight phase
    independently. The few undecided units from each block are regrouped into fewer blocks until
    a single block remains and can run the landing phase.
    """

    def sample_block(key: tuple, block: pa.Table) -> pa.Table:
        block = block.sort_by(
            [(name, "ascending") for name in ("size", "lot", "doc_id")]
        )
        seed_key = repr([seed, *[part.as_py() for part in key]])
        rng = np.random.default_rng(xxhash.xxh3_64_intdigest(seed_key.encode()))
        sizes = block["size"].to_numpy().astype(float)
        probs = block["chance"].to_numpy()
        size_threshold = _OVERSIZED_UNIT_FRACTION * block["source_size"][0].as_py()
        probs = cube_method.sample_oversized_units(probs, sizes, rng, size_threshold)
        probs = cube_method.run_flight_phase(
            probs, sizes, rng, _MAX_UNDECIDED_PER_BLOCK
        )
        if block["n_blocks"][0].as_py() == 1:
            probs = cube_method.finish_flight_phase(probs, sizes, rng)
            probs = cube_method.run_landing_phase(probs, sizes, rng)
        return block.drop_columns("chance").append_column("chance", [probs])

    is_decided = col("chance").isin(0.0, 1.0)
    decided, undecided = units.limit(0), units
    while not undecided.isEmpty():
        blocks = undecided.withColumn("n_blocks", ceil(col("n_units") / block_size))
        blocks = blocks.withColumn("lot", xxhash64(lit(seed), "n_blocks", "doc_id"))
        blocks = blocks.withColumn("block", pmod("lot", "n_blocks"))
        grouped = blocks.groupBy("source_key", "n_blocks", "block")
        updated = materialize(grouped.applyInArrow(sample_block, blocks.schema))
        updated = updated.withColumn(
            "n_units", col("n_blocks") * _MAX_UNDECIDED_PER_BLOCK
        )
        decided = decided.union(updated.filter(is_decided).select(units.columns))
        undecided = updated.filter(~is_decided).select(units.columns)
    return decided


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    block_size: int = 10_000,
) -> DataFrame:
    """Return ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for each document.

    Sizes are counts of words delimited by ASCII whitespace. A budget of ``share`` times the corpus
    size is allocated to sources by weight. Each source is capped at ``max_epochs`` times its size,
    and the excess is redistributed to the others. Null is treated as a separate source. Sources
    with no weight or no words contribute nothing.

    If a source's target is 1.3 times its size, every document is included once and 30% are sampled
    for a second copy. The sample is balanced on word and document counts, so both totals are met
    to within about one document. The word count takes priority when a document exceeds 10% of its
    source. The sample depends only on the rows and ``seed``. Rows with the same ID and source are
    treated as one document, and their sizes are summed.
    """
    if block_size < 4 * _MAX_UNDECIDED_PER_BLOCK or not 0 <= share < math.inf:
        raise ValueError(
            f"need a share of 0 or more and blocks of {4 * _MAX_UNDECIDED_PER_BLOCK} or more"
        )
    units = materialize(
        documents(docs, col("source").cast("string"))
        .groupBy("doc_id", "source", _source_key())
        .agg(F.sum(regexp_count("text", lit(_WORD))).alias("size"))
    )
    targets = _source_targets(units, weights, share, max_epochs)
    epochs = coalesce(try_divide("target", "source_size"), lit(0.0))
    units_with_probs = skew_join(units, targets, "source_key", ["doc_id"]).withColumns(
        {"certain": floor(epochs), "chance": epochs - floor(epochs)}
    )
    copies = (col("certain") + col("chance")).cast("int").alias("copies")
    sampled = _draw_balanced_sample(units_with_probs, seed, block_size)
    return sampled.select("doc_id", "source", "size", "source_size", "target", copies)


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its ``copies`` in ``plan``, preserving all columns."""
    selected = broadcast_if_small(
        plan.filter(col("copies") > 0).select("doc_id", _source_key(), "copies")
    )
    keyed_docs = docs.select("doc_id", _source_key(), struct("*").alias("row"))
    repeated = keyed_docs.join(selected, ["doc_id", "source_key"]).select(
        "row", explode(sequence(lit(1), "copies"))
    )
    return repeated.select("row.*")
