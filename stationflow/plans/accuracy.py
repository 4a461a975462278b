"""Queries that evaluate the accuracy and fairness of saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from stationflow.functions import metrics
from stationflow.jobs import audits
from stationflow.models import bundle
from stationflow.operators import evaluation
from stationflow.operators.drift import concept_alert
from stationflow.operators.profiles import baseline_rows
from stationflow.operators.requests import answer_requests
from stationflow.operators.trips import demand_events
from stationflow.plans.history import History
from stationflow.schemas import PANEL_KEY, STATION_KEY
from stationflow.settings import (
    BACKTEST_YEAR,
    LATER_SPLITS,
    OBSERVED_PERIOD,
    TEST,
    TRAIN_PERIOD,
    VAL,
    Period,
)


def score_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production model's raw score and prediction for every panel row."""
    return (
        History(spark, data_dir)
        .scores()
        .select(*PANEL_KEY, "demand", "raw_score", "prediction")
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's RMSE, MAE, R-squared, bias and Poisson deviance per split."""
    return evaluation.accuracy(History(spark, data_dir).scores(), ["target", "split"])


def naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation error for the historical-average baseline that models should beat."""
    panel = History.of_training(spark, data_dir, VAL).panel
    return evaluation.accuracy(
        baseline_rows(panel.only(VAL), panel), ["target"], "hist_avg_demand"
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all saved models on the validation split, reporting test error only for the best."""
    history = History(spark, data_dir)
    saved_models = history.inputs.saved_models()
    return evaluation.leaderboard(
        history.matrix(VAL), history.matrix(TEST), saved_models
    )


def residual_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the centre, spread and tails of production model residuals per holdout split."""
    scores = History(spark, data_dir).scores(*LATER_SPLITS)
    return evaluation.residual_summary(scores, ["target", "split"])


def tier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test error for low-, medium- and high-demand stations."""
    history = History.of_training(spark, data_dir, TEST)
    return evaluation.tier_metrics(history.scores(TEST, tiers=True))


def station_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test error per station, for drilling down into a flagged tier or zone."""
    scores = History.of_training(spark, data_dir, TEST).scores(TEST, tiers=True)
    return evaluation.accuracy(scores, [*STATION_KEY, "demand_tier"])


def zone_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test error for each geographic zone that meets the minimum row count."""
    return evaluation.zone_metrics(
        History.of_training(spark, data_dir, TEST).scores(TEST)
    )


def extreme_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geographic zones with the highest and lowest test error."""
    return evaluation.extreme_zones(zone_metrics(spark, data_dir))


def fairness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a fairness report that flags test error disparities across tiers and zones."""
    workspace, matrix = History.of_training(spark, data_dir, TEST).audited(
        TEST, tiers=True
    )
    audits.audit_fairness(workspace, matrix)
    detail_cols = ("bias", "flags", "tiers", "worst_zones", "best_zones")
    return workspace.load(bundle.FAIRNESS).drop(*detail_cols)


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model with the historical average per post-training month to detect drift."""
    months = [Period.month(str(month), BACKTEST_YEAR, month) for month in range(1, 13)]
    history = History(spark, data_dir, [TRAIN_PERIOD, *months])
    demand = col("demand")
    return (
        history.scores(*[period.split for period in months])
        .groupBy("target", "month")
        .agg(
            *metrics.regression_metrics(demand, col("prediction")),
            metrics.rmse(demand, col("hist_avg_demand")).alias("naive_rmse"),
            # The panel is dense: every station has a row at every tick in the month's span.
            (count("*") / (F.max("tick") - F.min("tick") + 1))
            .cast("long")
            .alias("n_stations"),
        )
        .select(
            "target", "month", "n_stations", "n_rows", "rmse", "mae", "r2", "naive_rmse"
        )
        .withColumn("concept_alert", concept_alert(col("r2")))
    )


def served_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily accuracy of predictions for real requests against observed demand."""
    history = History.of_training(spark, data_dir)
    requests = history.inputs.prediction_requests()
    responses = answer_requests(requests, *history.with_models(history.serving))
    observed = demand_events(history.inputs.trips(), [OBSERVED_PERIOD])
    return evaluation.served_accuracy(responses, observed)
