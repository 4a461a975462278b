"""LIME-style local linear explanations over quartile bins (Ribeiro, Singh and Guestrin, 2016).

Each row is explained by a weighted regression of the model's predictions for synthetic rows on
per-feature indicators of whether they fall in the same bin as that row. The synthetic rows do not
depend on the row being explained, so one pool per target is sampled, scored once and reused. Rows
with identical bins share a regression, so they are co-located before it is solved.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    get,
    greatest,
    least,
    lit,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from stationflow.cluster import materialize
from stationflow.models.scoring import Scorer, apply_by_key
from stationflow.operators.distributions import QUARTILES, quartiles
from stationflow.operators.sampling import draw, numbered_sample
from stationflow.schemas import FEATURES, ROW_KEY
from stationflow.settings import SEED

POOL_ROWS = 2_000
TOP_WEIGHTS = 10

_KERNEL_WIDTH = 0.75 * len(FEATURES) ** 0.5
_RIDGE_PENALTY = 1.0
_PATTERNS_PER_BLOCK = 16


@dataclass(frozen=True, eq=False)
class _Pool:
    """Quartile ``edges``, synthetic feature ``values`` and their ``predictions`` for one target."""

    edges: np.ndarray
    values: np.ndarray
    predictions: np.ndarray

    def bins(self, values: np.ndarray) -> np.ndarray:
        """Return each value's bin index (the number of edges below it), or -1 for null."""
        bin_indices = (values[:, None, :] > self.edges[:, :, None]).sum(axis=1)
        return np.where(np.isnan(values), -1, bin_indices).astype(np.int8)

    def pattern(self, values: np.ndarray) -> np.ndarray:
        """Pack each row's bin indices into one integer, exactly representable as a double."""
        return (self.edges.shape[1] + 2) ** np.arange(len(values)) @ (
            self.bins(values) + 1
        )

    def explain(self, values: np.ndarray) -> np.ndarray:
        """Return the feature weights, intercept and R-squared of each row's local regression."""
        n_features = len(FEATURES)
        pool_bins = self.bins(self.values)
        _, first_indices, inverse_indices, _ = np.unique_all(self.pattern(values))
        patterns = self.bins(values[:, first_indices]).T.copy()
        mismatches = np.arange(n_features, -1, -1, dtype=np.float32)
        sqrt_weights = np.exp(-mismatches / (4 * _KERNEL_WIDTH**2))
        mean_prediction = self.predictions.mean()
        y_centred = (self.predictions - mean_prediction).astype(np.float32)

        # Weighted cross products of the bin-match indicators, intercept term and prediction.
        cross_products = np.empty((len(patterns), n_features + 2, n_features + 2))
        # Matrices are multiplied four rows at a time, so zero-pad to a multiple of four rows.
        n_terms = n_features + 2
        design_buffer = np.zeros(
            (_PATTERNS_PER_BLOCK, n_terms + -n_terms % 4, len(y_centred)), np.float32
        )
        for start in range(0, len(patterns), _PATTERNS_PER_BLOCK):
            block = slice(start, start + _PATTERNS_PER_BLOCK)
            matches = pool_bins == patterns[block, :, None]
            padded = design_buffer[: len(matches)]
            design = padded[:, :n_terms]
            design[:, -2] = weights = sqrt_weights.take(
                matches.sum(axis=1, dtype=np.uint8)
            )
            np.multiply(matches, weights[:, None], out=design[:, :-2])
            np.multiply(y_centred, weights, out=design[:, -1])
            cross_products[block] = (padded @ padded.mT)[:, :n_terms, :n_terms]

        gram = cross_products[:, :-1, :-1]
        moments = cross_products[:, :-1, -1]
        sum_squares = cross_products[:, -1, -1]
        penalty = np.diag([_RIDGE_PENALTY] * n_features + [0.0])
        coefs = np.linalg.solve(gram + penalty, moments[:, :, None])[:, :, 0]
        ss_residual = sum_squares - np.einsum(
            "pi,pi->p", coefs, moments + coefs @ penalty
        )
        ss_total = sum_squares - moments[:, -1] ** 2 / gram[:, -1, -1]
        r2 = 1 - np.divide(
            ss_residual, ss_total, out=np.zeros_like(ss_total), where=ss_total > 1e-20
        )
        coefs[:, -1] += mean_prediction
        return np.column_stack([coefs, r2])[inverse_indices.ravel()]


def generate_synthetic_rows(
    train_df: DataFrame, size: int = POOL_ROWS, seed: int = SEED
) -> DataFrame:
    """Generate ``size`` rows per target, sampling each feature independently from ``train_df``."""
    permutation_window = Window.partitionBy("target", "feature").orderBy(
        draw(["feature", "draw_no"], seed)
    )
    return (
        numbered_sample(
            train_df.select(*ROW_KEY, *FEATURES), size, ["target"], ROW_KEY, seed
        )
        .unpivot(["target", "draw_no"], list(FEATURES), "feature", "value")
        .withColumn("row_no", row_number().over(permutation_window))
        .groupBy("target", "row_no")
        .pivot("feature", list(FEATURES))
        .max("value")
    )


def _collect_pools(edges_df: DataFrame, scored_df: DataFrame) -> dict[str, _Pool]:
    """Collect each target's bin edges and scored pool to the driver.

    Both inputs are small: the edges have one row per feature, and the pool size is a parameter.
    """
    edges_pdf = edges_df.toPandas().set_index(["target", "feature"])[list(QUARTILES)]
    return {
        target: _Pool(
            edges_pdf.loc[target].loc[list(FEATURES)].to_numpy(float),
            np.ascontiguousarray(pool_pdf[list(FEATURES)].to_numpy(float).T),
            pool_pdf["prediction"].to_numpy(float),
        )
        for target, pool_pdf in scored_df.toPandas()
        .sort_values("row_no")
        .groupby("target")
    }


def fit_local_surrogates(
    df: DataFrame,
    train_df: DataFrame,
    scorer: Scorer,
    top: int = TOP_WEIGHTS,
    pool_rows: int = POOL_ROWS,
) -> DataFrame:
    """Fit a local surrogate for each row and return its ``top`` weights by absolute value.

    ``scorer`` must add a ``prediction`` column. A weight is the effect on the prediction of the
    feature falling in ``(bin_low, bin_high]`` rather than outside it. A null bound means the bin is
    unbounded on that side; null feature values have their own bin.
    """
    # One row per target and feature, so it is safe to collect and to broadcast.
    edges_df = materialize(
        quartiles(train_df, FEATURES).withColumnRenamed("variable", "feature")
    )
    pools = _collect_pools(
        edges_df, scorer(generate_synthetic_rows(train_df, pool_rows))
    )

    n_features = len(FEATURES)
    value = col("feature_value")
    edge_cols = list(map(col, QUARTILES))
    local_fit = apply_by_key(_Pool.explain, pools, col("target"), width=n_features + 2)
    sort_keys = transform(
        F.slice("fit", 1, n_features),
        lambda weight, i: struct(-F.abs(weight), i.alias("index")),
    )
    top_indices = F.slice(sort_array(sort_keys)["index"], 1, top)
    return (
        df.where(col("target").isin(list(pools)))
        .withColumn("pattern", apply_by_key(_Pool.pattern, pools, col("target")))
        .repartition("pattern", "target")
        .sortWithinPartitions("pattern", "target")
        .select(*ROW_KEY, array(*FEATURES).alias("values"), local_fit.alias("fit"))
        .withColumn("largest", top_indices)
        .select("*", posexplode_outer("largest").alias("position", "index"))
        .withColumns(
            {
                "feature": get(lit(list(FEATURES)), "index"),
                "feature_value": get("values", "index"),
            }
        )
        .join(
            broadcast(edges_df.select("target", "feature", *edge_cols)),
            ["target", "feature"],
            "left",
        )
        .select(
            *ROW_KEY,
            (col("position") + 1).alias("weight_rank"),
            "feature",
            value,
            greatest(*[when(edge < value, edge) for edge in edge_cols]).alias(
                "bin_low"
            ),
            least(*[when(edge >= value, edge) for edge in edge_cols]).alias("bin_high"),
            get("fit", "index").alias("weight"),
            get("fit", n_features).alias("intercept"),
            get("fit", n_features + 1).alias("local_r2"),
        )
    )
