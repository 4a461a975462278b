"""Queries that detect data and model drift relative to the training period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stationflow.cluster import map_concurrently, run_concurrently
from stationflow.jobs import audits, features
from stationflow.jobs.training import import_saved_models
from stationflow.models.scoring import with_scores
from stationflow.operators import drift
from stationflow.operators.distributions import histograms
from stationflow.plans.history import History, feature_workspace
from stationflow.schemas import RAW_FEATURES
from stationflow.settings import LATER_SPLITS, SPLITS
from stationflow.sources.inputs import Inputs


def _feature_drift_tests(df: DataFrame) -> DataFrame:
    ks_results = drift.ks_tests(df, RAW_FEATURES)
    return ks_results.select(
        "target", "split", col("variable").alias("feature"), *drift.TEST_COLUMNS
    )


def _outcome_drift_test(df: DataFrame, variable: str) -> DataFrame:
    ks_results = drift.ks_tests(df, [variable])
    return ks_results.select(
        "target", "split", "ref_mean", "cur_mean", *drift.TEST_COLUMNS
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run unsampled KS tests per raw feature, comparing validation and test data to training."""
    return _feature_drift_tests(History(spark, data_dir).features())


def sampled_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test feature drift on fixed-size samples, so data volume alone does not trigger alerts."""
    return _feature_drift_tests(
        drift.sampled_values(History(spark, data_dir).features(), RAW_FEATURES)
    )


def target_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the demand distribution has drifted from the training year."""
    return _outcome_drift_test(History(spark, data_dir).panel.rows(), "demand")


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the production model's prediction distribution has drifted."""
    return _outcome_drift_test(History(spark, data_dir).scores(), "prediction")


def concept_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when the production model's R-squared is too low on the validation or test split."""
    return drift.concept_drift(History(spark, data_dir).scores(*LATER_SPLITS))


def distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of features, demand and predictions, with bins shared across splits."""
    history = History(spark, data_dir)
    scored_df = with_scores(history.matrix(), history.models)
    is_reportable = (col("variable") != "prediction") | col("target").isin(
        list(history.models)
    )
    return histograms(scored_df, (*RAW_FEATURES, *drift.OUTCOMES)).filter(is_reportable)


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a summary of all four drift types for the validation and test splits."""
    workspace = feature_workspace(spark, data_dir)
    run_concurrently(
        spark,
        lambda: features.prepare_training_data(workspace),
        lambda: import_saved_models(workspace, Inputs(spark, data_dir).saved_models()),
    )
    audits.audit_drift(workspace, features.load_feature_matrix(workspace))
    return audits.drift_periods(workspace).drop("r2_drop", "alert_threshold", "tests")


def monitoring_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the production models and combine the stored reports into one record per model."""
    workspace, matrix = History(spark, data_dir).audited(*SPLITS, tiers=True)
    scores = audits.shared_scores(workspace, matrix)
    report_jobs = (
        audits.report_accuracy,
        audits.audit_fairness,
        audits.audit_drift,
        audits.explain,
    )
    map_concurrently(spark, lambda job: job(workspace, scores), report_jobs)
    return audits.export_monitoring(workspace)
