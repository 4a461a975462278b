"""Bloom filter cascade: exact membership over a known key universe as a join-free expression.

The first Bloom filter stores the member keys, the second stores the first filter's false positives
in the universe, the third stores the members that match the second, and so on until no false
positives remain (Larisch et al., 2017). A key is a member if the first filter to reject it is
even-numbered, counting from one. Building and probing use only built-in SQL functions.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    col,
    explode,
    expr,
    forall,
    get,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    split,
    when,
    xxhash64,
)

from stationflow.cluster import materialize

DEEPER_LEVEL_FPP = 1 / 16


def _bit_index(key: Column, hash_index: Column, depth: int, n_words: int) -> Column:
    return pmod(xxhash64(lit(depth), hash_index, key), lit(64 * n_words))


@dataclass(frozen=True)
class BloomLevel:
    depth: int
    n_hashes: int
    words: tuple[int, ...]

    @classmethod
    def build(
        cls, keys: DataFrame, n_keys: int, error_rate: float, depth: int
    ) -> "BloomLevel":
        n_hashes = max(1, math.ceil(-math.log2(error_rate)))
        n_words = math.ceil(n_keys * n_hashes / math.log(2) / 64)
        hashes = keys.select(
            "key", explode(sequence(lit(1), lit(n_hashes))).alias("nth")
        )
        words = dict(
            hashes.select(
                _bit_index(col("key"), col("nth"), depth, n_words).alias("bit")
            )
            .groupBy(shiftright("bit", 6))
            .agg(bit_or(expr("shiftleft(1L, int(bit % 64))")))
            .collect()
        )
        return cls(depth, n_hashes, tuple(words.get(i, 0) for i in range(n_words)))

    def admits(self, key: Column) -> Column:
        # Catalyst folds this into one array constant. A list literal adds a plan node per element.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<long>")

        def is_bit_set(hash_index: Column) -> Column:
            bit = _bit_index(key, hash_index, self.depth, len(self.words))
            word = get(words, shiftright(bit, 6).cast("int"))
            return getbit(word, (bit % 64).cast("int")) == 1

        return forall(sequence(lit(1), lit(self.n_hashes)), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomLevel, ...]

    @classmethod
    def build(
        cls,
        members: DataFrame,
        universe: DataFrame,
        first_error_rate: float | None = None,
    ) -> "BloomCascade":
        """Encode which ``key`` values in ``universe`` are in ``members``. Both may have duplicates.

        By default the first level yields about as many false positives as there are members.
        Its size then scales with the member count times the log of the universe size, under 12
        bytes per key, and only the few universe keys that match it are shuffled.
        """
        level_keys = materialize(members.select("key").dropna().distinct())
        if not (n_members := level_keys.count()):
            return cls(())
        universe = universe.select("key").dropna()
        if first_error_rate is None:
            n_universe = universe.agg(approx_count_distinct("key")).first()[0]
            first_error_rate = min(0.5, n_members / max(n_universe, 1))
        levels = [BloomLevel.build(level_keys, n_members, first_error_rate, 0)]
        matches = universe.filter(levels[0].admits(col("key"))).distinct()
        false_positives = materialize(matches.join(level_keys, "key", "left_anti"))
        while n_false_positives := false_positives.count():
            levels.append(
                BloomLevel.build(
                    false_positives, n_false_positives, DEEPER_LEVEL_FPP, len(levels)
                )
            )
            level_keys, false_positives = false_positives, materialize(
                level_keys.filter(levels[-1].admits(col("key")))
            )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Test ``key`` for membership. Exact for member and universe keys, and false for null."""
        is_member = when(key.isNull(), False)
        for level in self.levels:
            is_member = is_member.when(~level.admits(key), level.depth % 2 == 1)
        return is_member.otherwise(len(self.levels) % 2 == 1)
