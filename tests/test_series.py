import random

import pytest
from pyspark.sql.functions import col, lit

from stationflow.functions.series import (
    sum_by_cycle_position,
    sum_points_by_cycle_position,
    zero_filled,
)


@pytest.mark.parametrize("cycle", [1, 7, 96])
def test_sparse_cycle_sums_match_zero_filled_cycle_sums(spark, cycle):
    rng, start, rows = random.Random(3), 1_000, []
    for n_ticks, n_points in ((1, 1), (5, 0), (5, 2), (96, 96), (300, 4), (300, 200)):
        ticks = sorted(rng.sample(range(start, start + n_ticks), n_points))
        rows.append((n_ticks, [(tick, rng.randint(1, 9)) for tick in ticks]))
    series_df = spark.createDataFrame(
        rows, "n int, points array<struct<tick int, value bigint>>"
    )
    points = col("points")
    first_tick = lit(start)
    n_ticks = col("n")
    series_df = series_df.withColumn(
        "filled", zero_filled(points, first_tick, first_tick + n_ticks, "bigint")
    )
    sums = sum_points_by_cycle_position(
        points, first_tick, n_ticks, cycle
    ), sum_by_cycle_position(col("filled"), cycle)
    for actual, expected in series_df.select(*sums).collect():
        assert actual == expected
