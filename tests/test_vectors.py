import numpy as np
from pyspark.sql.functions import col, lit

from stationflow.functions.vectors import to_column_matrix, to_double_array
from stationflow.models.scoring import apply_by_key
from tests.helpers import explain_plan, sorted_rows


def test_vector_preserves_column_order_and_nulls(spark):
    df = spark.createDataFrame([(0, 0.5), (1, None), (None, 2.5)], "a int, b double")
    vectors = df.select(to_double_array(["a", col("b")])).toArrow()[0].combine_chunks()
    np.testing.assert_array_equal(
        to_column_matrix(vectors[1:], 2), [[1, np.nan], [np.nan, 2.5]]
    )
    assert to_column_matrix(vectors[:0], 2).shape == (2, 0)


def test_scoring_udf_receives_single_array_column(spark):
    def scale_sum(factor: int, values: np.ndarray) -> np.ndarray:
        return factor * values.sum(axis=0)

    score_col = apply_by_key(scale_sum, {1: 10, 2: 100}, col("id"), ["id", lit(0.5)])
    scored_df = spark.range(3).select("id", score_col)
    assert sorted_rows(scored_df) == [(0, None), (1, 15.0), (2, 250.0)]
    assert "apply(array(" in explain_plan(scored_df)
