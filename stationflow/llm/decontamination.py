"""Find benchmark passages in training documents by winnowing (Schleimer et al., 2003).

Of every ``w`` consecutive k-gram hashes the least is a fingerprint. The choice depends on those
``k + w - 1`` words alone, so two texts that share that many words share a fingerprint. Documents
are joined to the benchmark on fingerprints, and each hit is extended to the whole windows around
it, which are compared word for word. All of it is built-in SQL functions.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    greatest,
    inline_outer,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stationflow.cluster import materialize
from stationflow.llm.corpus import ascii_lower, skew_join, documents

# A word of lower-cased text. Java matches this class far faster than the negation of the rest.
_WORD = r"[a-z0-9\x80-\x{10FFFF}]+"
# At most 16 MB. With ten million benchmark fingerprints, one other in twenty gets through.
_BLOOM_FILTER_WORDS = 1 << 20


@dataclass(frozen=True)
class WinnowingScheme:
    """Settings under which every shared run of one of ``lengths`` words has a fingerprint."""

    lengths: tuple[int, ...]

    @property
    def guarantee(self) -> int:
        return min(self.lengths)

    @property
    def k(self) -> int:
        return (self.guarantee + 1) // 2

    @property
    def w(self) -> int:
        return self.guarantee - self.k + 1

    def ranks(self, hashes: Column) -> Column:
        """From word hashes, each k-gram's hash above its position. A minimum then has a place."""

        def rank(first: Column, at: Column) -> Column:
            rest = [get(hashes, at + nth) for nth in range(1, self.k)]
            return shiftleft(xxhash64(first, *rest), 32) + at

        return transform(hashes, rank)

    def pick(self, ranks: Column, start: Column) -> Column:
        """Where the window at ``start`` has its least k-gram, unless the one before chose it."""

        def least(first: Column) -> Column:
            inside = [get(ranks, first + nth) for nth in range(self.w)]
            return F.least(*inside) if self.w > 1 else inside[0]

        is_new = (start == 0) | (least(start) != least(start - 1))
        return when(is_new, least(start).bitwiseAND(0xFFFFFFFF).cast("int"))

    def extensions(self) -> Column:
        """How far before a fingerprint a window may start, and how long it may be."""
        return array(
            *[
                struct(lit(back).alias("back"), lit(length).alias("length"))
                for back in range(self.w)
                for length in self.lengths
            ]
        )


def _build_schemes(lengths: set[int], window: int) -> list[WinnowingScheme]:
    """One scheme for full windows, and a denser one for each octave of shorter items."""
    octaves = groupby(sorted(lengths - {window}), int.bit_length)
    return [
        WinnowingScheme((window,)),
        *[WinnowingScheme(tuple(octave)) for _, octave in octaves],
    ]


def _words() -> Column:
    return regexp_extract_all(ascii_lower(col("text")), lit(_WORD), 0).alias("words")


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select(col("item_id").cast("string"), _words()).filter(
        size("words") > 0
    )
    length = F.least(size("words"), lit(window))
    starts = sequence(lit(1), size("words") - length + 1)
    passages = transform(
        starts, lambda start: array_join(F.slice("words", start, length), " ")
    )
    return items.select(
        "item_id", length.alias("length"), explode(passages).alias("passage")
    )


def _by_scheme(
    schemes: list[WinnowingScheme], value: Callable[[WinnowingScheme], Column | int]
) -> Column:
    return coalesce(*[when(col("guarantee") == s.guarantee, value(s)) for s in schemes])


def compute_fingerprints(rows: DataFrame, schemes: list[WinnowingScheme]) -> DataFrame:
    """Per scheme, each ``fingerprint`` of the array ``words`` and the place it is ``at``.

    ``opens`` marks the first. A text too short for any has one such row with nulls.
    """
    last_start = size("ranks") - col("guarantee")
    starts = when(last_start >= 0, sequence(lit(0), last_start))
    gram = F.slice(
        "hashes", col("at") + 1, _by_scheme(schemes, lambda scheme: scheme.k)
    )
    # Lambdas are interpreted, so the sliding minimum is taken on rows, in generated code.
    return (
        rows.withColumn("hashes", transform("words", lambda word: xxhash64(word)))
        .withColumn("guarantee", explode(lit([scheme.guarantee for scheme in schemes])))
        .withColumn(
            "ranks", _by_scheme(schemes, lambda scheme: scheme.ranks(col("hashes")))
        )
        .withColumn("start", explode_outer(starts))
        .withColumn(
            "at", _by_scheme(schemes, lambda s: s.pick(col("ranks"), col("start")))
        )
        .withColumn("opens", coalesce("start", lit(0)) == 0)
        .filter("opens OR at IS NOT NULL")
        .withColumn("fingerprint", when(isnotnull("at"), xxhash64("guarantee", gram)))
        .select(*rows.columns, "guarantee", "opens", "at", "fingerprint")
    )


def _benchmark_fingerprints(
    passages: DataFrame, schemes: list[WinnowingScheme]
) -> DataFrame:
    def winnowed(scheme: WinnowingScheme) -> DataFrame:
        opening = F.slice(split("passage", " "), 1, scheme.guarantee).alias("words")
        own = passages.filter(col("length").isin(*scheme.lengths)).select(opening)
        return compute_fingerprints(own, [scheme]).select(
            "fingerprint", lit(True).alias("shared")
        )

    return reduce(DataFrame.union, map(winnowed, schemes)).distinct()


def _apply_bloom_filter(probes: DataFrame, index: DataFrame) -> DataFrame:
    """The probes whose fingerprint may be in ``index``, and the one that ``opens`` each document.

    The sieve is a Bloom filter in the form of a table of 64-bit words. It is small enough to
    broadcast whatever the benchmark's size, so the corpus is read once and is never shuffled.
    """
    fingerprint = col("fingerprint")
    word = pmod(fingerprint, lit(_BLOOM_FILTER_WORDS))
    bits = expr(
        " | ".join(f"shiftleft(1L, int(fingerprint >> {n}))" for n in (40, 48, 56))
    )
    sieve = index.groupBy(word.alias("word")).agg(bit_or(bits).alias("set_bits"))
    tested = probes.withColumn("word", word).join(broadcast(sieve), "word", "left")
    passes = col("set_bits").bitwiseAND(bits) == bits
    emptied = {name: when(passes, col(name)) for name in ("fingerprint", "context")}
    return (
        tested.filter(passes | col("opens")).withColumns(emptied).select(probes.columns)
    )


def _find_occurrences(docs: DataFrame, passages: DataFrame, window: int) -> DataFrame:
    """Every occurrence of a passage, and at least one row for each document."""
    lengths = {row.length for row in passages.select("length").distinct().collect()}
    schemes = _build_schemes(lengths, window)
    context_start = greatest(col("at") - window, lit(0))
    probes = compute_fingerprints(
        documents(docs).select("doc_id", _words()), schemes
    ).select(
        "doc_id",
        "fingerprint",
        "at",
        "guarantee",
        "opens",
        size("words").alias("n_words"),
        context_start.alias("context_start"),
        F.slice("words", context_start + 1, 2 * window).alias("context"),
    )
    index = materialize(_benchmark_fingerprints(passages, schemes))
    hits = skew_join(
        materialize(_apply_bloom_filter(probes, index)),
        index,
        "fingerprint",
        ["doc_id", "at"],
    )

    extensions = _by_scheme(schemes, WinnowingScheme.extensions)
    start = col("at") - col("back")
    length = col("length")
    words = F.slice("context", start - col("context_start") + 1, length)
    fits = (start >= 0) & (start + length <= col("n_words"))
    extended = hits.select("*", inline_outer(when(col("shared"), extensions))).select(
        "doc_id",
        "n_words",
        "opens",
        start.alias("start"),
        when(fits, array_join(words, " ")).alias("passage"),
    )
    compared = skew_join(extended, passages, "passage", ["doc_id", "start"])
    return compared.filter("passage_id IS NOT NULL OR opens").drop("passage", "opens")


def _positions_to_spans(positions: Column) -> Column:
    """Sorted word positions as maximal runs, with exclusive ends."""

    def edges(step: int) -> Column:
        return F.filter(
            positions, lambda at, i: ~get(positions, i + step).eqNullSafe(at + step)
        )

    return zip_with(
        edges(-1),
        edges(1),
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Per document: ``n_words``, ``n_hit``, the hit ``spans`` in words, and sorted ``item_ids``.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lower-cased. A word is
    hit if it lies inside ``window`` consecutive words of a benchmark item (``item_id``, ``text``),
    or inside the whole of a shorter item. Items without words hit nothing. An item without an id
    hits words but is not listed. Rows that share a ``doc_id`` are reported once, with the hits of
    all and the greatest length.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    windows = materialize(_benchmark_windows(benchmark, window).distinct())
    passages = windows.select("passage", "length").distinct()
    passages = materialize(
        passages.withColumn("passage_id", monotonically_increasing_id())
    )
    found = materialize(_find_occurrences(docs, passages, window))

    covered = sequence("start", col("start") + col("length") - 1)
    positions = found.groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        sort_array(array_distinct(flatten(collect_list(covered)))).alias("positions"),
    )
    owners = skew_join(windows.drop("length"), passages, "passage", ["item_id"])
    quoted = found.select("doc_id", "passage_id").dropna().distinct()
    items = (
        skew_join(
            quoted,
            owners.select("passage_id", "item_id"),
            "passage_id",
            ["doc_id"],
            "inner",
        )
        .groupBy("doc_id")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    return positions.join(items, "doc_id", "left").select(
        "doc_id",
        "n_words",
        size("positions").cast("long").alias("n_hit"),
        _positions_to_spans(col("positions")).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )
