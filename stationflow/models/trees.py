"""Common model format: a base score plus a sum of regression trees over ``FEATURES``."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, flatten, max_by, size, struct

from stationflow.schemas import FEATURES

# Models are sent to every scoring task. This many nodes use about 50 MB per task.
NODES_PER_GROUP = 1_000_000

# The top levels have so few nodes that evaluating every split on all rows is faster than
# traversing the tree per row.
_TOP_LEVELS = 4


@dataclass(frozen=True, eq=False)
class Tree:
    """A regression tree stored as arrays indexed by node.

    The root is node 0. Both child pointers of a leaf refer to the leaf itself.
    """

    feature: np.ndarray
    threshold: np.ndarray
    missing_left: np.ndarray
    children: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    depth: int

    @classmethod
    def from_nodes(cls, nodes: list[dict]) -> "Tree":
        node_tuples = [
            (
                (0, 0.0, False, (index, index), node["leaf_value"], node["cover"])
                if node["feature"] is None
                else (
                    FEATURES.index(node["feature"]),
                    node["threshold"],
                    node["missing_left"],
                    (node["left_child"], node["right_child"]),
                    0.0,
                    node["cover"],
                )
            )
            for index, node in enumerate(nodes)
        ]
        depth, level = 0, [nodes[0]]
        while level := [
            nodes[node[child_key]]
            for node in level
            if node["feature"] is not None
            for child_key in ("left_child", "right_child")
        ]:
            depth += 1
        return cls(*map(np.array, zip(*node_tuples, strict=True)), depth)

    def is_leaf(self, node: int) -> bool:
        return self.children[node, 0] == node

    def goes_right(self, node: int, values: np.ndarray) -> np.ndarray:
        """Return a mask of the rows that an internal node routes to its right child.

        ``values`` has shape (n_features, n_rows), with NaN for null.
        """
        feature_values = values[self.feature[node]]
        threshold = self.threshold[node]
        return (
            feature_values > threshold
            if self.missing_left[node]
            else ~(feature_values <= threshold)
        )

    def leaves(self, values: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row."""
        nodes = self._reached(values, 0, _TOP_LEVELS)
        n_rows = values.shape[1]
        for _ in range(self.depth - _TOP_LEVELS):
            feature_values = values.take(
                (self.feature * n_rows).take(nodes) + np.arange(n_rows)
            )
            go_right = feature_values > self.threshold.take(nodes)
            if (is_missing := np.isnan(feature_values)).any():
                go_right |= is_missing & ~self.missing_left.take(nodes)
            nodes = self.children.take(2 * nodes + go_right)
        return nodes

    def _reached(self, values: np.ndarray, node: int, levels: int) -> np.ndarray:
        if levels == 0 or self.is_leaf(node):
            return np.array([node], np.min_scalar_type(self.children.size))
        left, right = (
            self._reached(values, child, levels - 1) for child in self.children[node]
        )
        return left + (right - left) * self.goes_right(node, values).view(np.uint8)

    def nodes(self) -> list[dict]:
        return [
            (
                {
                    "feature": None,
                    "leaf_value": float(self.value[node]),
                    "cover": int(cover),
                }
                if self.is_leaf(node)
                else {
                    "feature": FEATURES[self.feature[node]],
                    "threshold": float(self.threshold[node]),
                    "missing_left": bool(self.missing_left[node]),
                    "left_child": int(self.children[node, 0]),
                    "right_child": int(self.children[node, 1]),
                    "cover": int(cover),
                }
            )
            for node, cover in enumerate(self.cover)
        ]


@dataclass(frozen=True, eq=False)
class TreeModel:
    """A tree ensemble whose raw score is expected demand, or its log if ``log_link`` is set."""

    base_score: float
    log_link: bool
    trees: tuple[Tree, ...]

    @classmethod
    def from_record(cls, record: dict) -> "TreeModel":
        trees = tuple(Tree.from_nodes(tree["nodes"]) for tree in record["trees"])
        return cls(record["base_score"], record["log_link"], trees)

    def record(self) -> dict:
        trees = [{"nodes": tree.nodes()} for tree in self.trees]
        return {
            "base_score": self.base_score,
            "log_link": self.log_link,
            "trees": trees,
        }

    def plus(self, trees: Iterable[Tree]) -> "TreeModel":
        return TreeModel(self.base_score, self.log_link, (*self.trees, *trees))

    def staged_scores(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the cumulative raw scores after 0, 1, ... trees.

        ``values`` has shape (n_features, n_rows), with NaN for null.
        """
        scores = np.full(values.shape[1], self.base_score)
        yield scores
        for tree in self.trees:
            scores = scores + tree.value.take(tree.leaves(values))
            yield scores

    def raw_scores(self, values: np.ndarray) -> np.ndarray:
        for scores in self.staged_scores(values):
            final_scores = scores
        return final_scores


def load_models(models_df: DataFrame, key: str) -> dict:
    """Collect a small set of models, such as one per target, into a dict keyed by ``key``."""
    return {
        record[key]: TreeModel.from_record(record)
        for record in models_df.toArrow().to_pylist()
    }


def iter_model_groups(
    models_df: DataFrame, key: str
) -> Iterator[dict[str, dict[int, TreeModel]]]:
    """Yield models keyed by target and ``key``, in groups that fit in a task's memory."""

    def load_group(model_keys: list[tuple]) -> dict:
        group_df = models_df.filter(
            concat_ws(" ", "target", key).isin([f"{t} {k}" for t, k in model_keys])
        )
        return {
            t: load_models(group_df.filter(col("target") == t), key)
            for t in dict(model_keys)
        }

    node_counts_df = models_df.select("target", key, size(flatten("trees.nodes")))
    group, total_nodes = [], 0
    for target, model_key, n_nodes in node_counts_df.toLocalIterator():
        if group and total_nodes + n_nodes > NODES_PER_GROUP:
            yield load_group(group)
            group, total_nodes = [], 0
        group.append((target, model_key))
        total_nodes += n_nodes
    yield load_group(group)


def get_production_models(saved_models: DataFrame) -> DataFrame:
    """Return the most recently registered model for each target."""
    latest_df = saved_models.groupBy("target").agg(
        max_by(struct("*"), "model_id").alias("row")
    )
    return latest_df.select("row.*")
