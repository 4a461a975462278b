"""Tests for model scores and feature attributions against brute-force reference implementations."""

import math
import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, expr, lit, spark_partition_id, substring

from stationflow.models import surrogates
from stationflow.models.scoring import score
from stationflow.models.trees import TreeModel
from stationflow.plans import explanations
from stationflow.schemas import FEATURES, fields
from tests.helpers import sorted_rows
from tests.made_up import at, make_saved_model

USED_FEATURES = (
    "slot_sin",
    "hist_avg_demand",
    "precipitation",
    "weather_code",
    "station_freq",
)
MATRIX = f"""target string, split string, station_name string, time_15min timestamp_ntz,
    {fields(FEATURES)}"""


def coalition_value(record: dict, row: dict, coalition=FEATURES) -> float:
    """Return the expected raw score of a row given only the features in ``coalition``."""

    def subtree_value(nodes: list[dict], node_index: int) -> float:
        node = nodes[node_index]
        if node["feature"] is None:
            return node["leaf_value"]
        children = node["left_child"], node["right_child"]
        if node["feature"] not in coalition:
            return (
                sum(
                    nodes[child]["cover"] * subtree_value(nodes, child)
                    for child in children
                )
                / node["cover"]
            )
        value = row[node["feature"]]
        goes_left = (
            node["missing_left"] if value is None else value <= node["threshold"]
        )
        return subtree_value(nodes, children[not goes_left])

    return record["base_score"] + sum(
        subtree_value(tree["nodes"], 0) for tree in record["trees"]
    )


def shapley(value_fn, feature: str) -> float:
    if feature not in USED_FEATURES:
        return 0.0
    others = [name for name in USED_FEATURES if name != feature]
    return sum(
        (value_fn((*coalition, feature)) - value_fn(coalition))
        / (len(USED_FEATURES) * math.comb(len(others), size))
        for size in range(len(USED_FEATURES))
        for coalition in combinations(others, size)
    )


def random_rows(n_rows: int, seed: int = 0) -> list[dict]:
    """Generate rows with feature values that are null or at, between and near split thresholds."""
    rng = random.Random(seed)
    values = (None, -1.0, 0.0, 0.1, 0.27, 0.5, 0.61, 2.0)
    key = {"target": "t", "split": "train", "time_15min": at("2025-05-01")}
    return [
        key
        | {"station_name": f"{index:04d}"}
        | {name: rng.choice(values) for name in FEATURES}
        for index in range(n_rows)
    ]


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.integers(0, 10**6), st.lists(st.integers(0, 11), max_size=3), st.integers(1, 30)
)
def test_raw_scores_match_reference_tree_traversal(seed, depths, n_rows):
    record = make_saved_model(seed, "t", depths, USED_FEATURES)
    rows = random_rows(n_rows, seed)
    values = np.array([[row[name] for row in rows] for name in FEATURES], dtype=float)
    scores = TreeModel.from_record(TreeModel.from_record(record).record()).raw_scores(
        values
    )
    assert scores == pytest.approx([coalition_value(record, row) for row in rows])


def test_model_agnostic_attributions_cover_every_feature_and_row(
    spark, town_dir, town_expected
):
    importance = explanations.sampled_shapley_importance(spark, town_dir).toPandas()
    assert list(importance.columns) == [
        "target",
        "feature",
        "mean_abs_shap",
        "importance_rank",
    ]
    for _, pdf in importance.sort_values("importance_rank").groupby("target"):
        assert sorted(pdf.feature) == sorted(FEATURES)
        assert (
            pdf.mean_abs_shap.is_monotonic_decreasing and pdf.mean_abs_shap.iloc[0] > 0
        )

    weights = explanations.local_surrogates(spark, town_dir).toArrow()
    town_expected.assert_same(
        weights.select(range(4)),
        """SELECT target, station_name, time_15min, unnest(range(1, 11))::INT AS weight_rank
        FROM model_matrix WHERE split = 'val'""",
    )
    pdf = weights.to_pandas().sort_values(weights.column_names[:4])
    assert not (
        (pdf.feature_value <= pdf.bin_low) | (pdf.feature_value > pdf.bin_high)
    ).any()
    assert (np.diff(pdf.weight.abs().to_numpy().reshape(-1, 10)) <= 0).all()


def test_local_surrogates_recover_influential_feature_bins(spark):
    rng = random.Random(4)
    rows = [
        row | {name: rng.random() for name in FEATURES} for row in random_rows(1_000)
    ]
    for index, row in enumerate(rows):
        row |= {
            "month": index % 4 + 1.0,
            "precipitation": None if index % 5 == 0 else 0.0,
        }
    matrix_df = spark.createDataFrame(rows, MATRIX)
    prediction = expr("1.0D + 5 * int(month = 4) - 2 * int(precipitation IS NULL)")

    weights_df = surrogates.fit_local_surrogates(
        matrix_df.where("station_name = '0015'"),
        matrix_df,
        lambda df: df.withColumn("prediction", prediction),
    )
    first, second, *others = weights_df.sort("weight_rank").collect()
    assert (first.feature, first.feature_value) == ("month", 4)
    assert (first.bin_low, first.bin_high) == (3, None)
    assert (second.feature, second.feature_value) == ("precipitation", None)
    assert (first.weight, second.weight, first.intercept) == pytest.approx(
        (5, -2, 1), abs=0.1
    )
    assert first.local_r2 > 0.999
    assert len(others) == 8 and all(abs(row.weight) < 0.05 for row in others)


def test_rows_with_identical_bins_share_partition_and_weights(spark):
    rows = random_rows(40)
    duplicates = [row | {"station_name": f"{row['station_name']} twin"} for row in rows]
    matrix_df = spark.createDataFrame(rows, MATRIX).union(
        spark.createDataFrame(duplicates, MATRIX)
    )
    prediction = coalesce("temperature_2m", lit(0.0))
    weights_df = surrogates.fit_local_surrogates(
        matrix_df, matrix_df, lambda df: df.withColumn("prediction", prediction), top=1
    )
    with_partition_df = weights_df.select(
        substring("station_name", 1, 4), "feature", "weight", spark_partition_id()
    )
    actual = sorted_rows(with_partition_df)
    assert len(actual) == 2 * len(rows) and actual[::2] == actual[1::2]
