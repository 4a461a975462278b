"""Applying tree models to DataFrames.

Hundreds of deep trees are far too much for generated code, so Arrow batches are scored with numpy
where they lie. Scoring never shuffles.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, exp, lit, when

from stationflow.functions.numbers import non_negative
from stationflow.functions.vectors import to_column_matrix, to_double_array
from stationflow.models.trees import TreeModel
from stationflow.schemas import FEATURES

type Models = Mapping[str | int, TreeModel]
type Scorer = Callable[[DataFrame], DataFrame]


def apply_by_key[S](
    compute: Callable[[S, np.ndarray], np.ndarray],
    states: Mapping[str | int, S],
    key: Column,
    features: Sequence[Column | str] = FEATURES,
    width: int | None = None,
) -> Column:
    """``compute(state, values)`` for each row under the state of its key; null if there is none.

    ``values`` is features by rows, with NaN for null. The result is a double per row, or an array
    of ``width`` doubles.
    """
    ordered = list(states.values())
    n_inputs = 1 + len(features)

    @arrow_udf("double" if width is None else "array<double>")
    def apply(vectors: pa.Array) -> pa.Array:
        inputs = to_column_matrix(vectors, n_inputs)
        which, values = inputs[0].astype(int), inputs[1:]
        result = np.zeros(len(which) if width is None else (len(which), width))
        for index in np.unique(which[which >= 0]):
            chosen = which == index
            own = values if chosen.all() else values.compress(chosen, axis=1)
            result[chosen] = compute(ordered[index], own)
        if width is None:
            return pa.array(result, mask=which < 0)
        offsets = np.arange(len(which) + 1, dtype=np.int32) * width
        return pa.ListArray.from_arrays(
            offsets, result.ravel(), mask=pa.array(which < 0)
        )

    positions = [when(key == name, index) for index, name in enumerate(states)]
    return apply(to_double_array([coalesce(*positions, lit(-1)), *features]))


def raw_score(
    models: Models, key: Column, features: Sequence[Column | str] = FEATURES
) -> Column:
    return apply_by_key(TreeModel.raw_scores, models, key, features)


def prediction(models: Models, key: Column, raw: Column) -> Column:
    """A raw score on the scale of demand, never negative."""
    logarithmic = [name for name, model in models.items() if model.log_link]
    return when(key.isin(logarithmic), exp(raw)).otherwise(non_negative(raw))


def with_scores(rows: DataFrame, models: Models, key: str = "target") -> DataFrame:
    """Add the ``raw_score`` and ``prediction`` of the model for each row's ``key``, or nulls."""
    raw = rows.withColumn("raw_score", raw_score(models, col(key)))
    return raw.withColumn("prediction", prediction(models, col(key), col("raw_score")))


def score(rows: DataFrame, models: Models, key: str = "target") -> DataFrame:
    """``with_scores`` for only those rows that have a model."""
    return with_scores(rows.filter(col(key).isin(list(models))), models, key)
