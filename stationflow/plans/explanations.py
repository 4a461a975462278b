"""Explainability queries for the production models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stationflow.jobs import audits
from stationflow.models import attribution, bundle, surrogates
from stationflow.models.scoring import score
from stationflow.plans.history import History
from stationflow.settings import TRAIN, VAL


def shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each validation row's raw score into exact Shapley values for its 17 features."""
    history = History.of_training(spark, data_dir, VAL)
    return attribution.shapley_values(history.matrix(VAL), history.models)


def explain_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write feature importances, ranked by mean absolute attribution over all validation rows."""
    workspace, matrix = History.of_training(spark, data_dir, VAL).audited(VAL)
    audits.explain(workspace, matrix)
    return workspace.load(bundle.IMPORTANCE)


def attribution_waterfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an attribution waterfall from base value to score for each validation row."""
    return audits.export_waterfalls(
        *History.of_training(spark, data_dir, VAL).audited(VAL)
    )


def feature_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how low and high values of each feature affect validation predictions."""
    history = History.of_training(spark, data_dir, VAL)
    return attribution.feature_effects(
        *history.with_models(lambda: history.matrix(VAL))
    )


def sampled_shapley_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Shapley feature importance from scores alone, as required for black-box models."""
    history = History.of_training(spark, data_dir, VAL)
    scorer = partial(score, models=history.models)
    estimates = attribution.sampled_shapley_values(history.matrix(VAL), scorer)
    return attribution.feature_importance(estimates).drop("n_rows")


def local_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most influential quartile conditions for each validation prediction."""
    history = History.of_training(spark, data_dir, VAL)
    scorer = partial(score, models=history.models)
    return surrogates.fit_local_surrogates(
        history.matrix(VAL), history.matrix(TRAIN), scorer
    )
