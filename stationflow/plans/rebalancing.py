"""Queries that predict bike and dock shortages for rebalancing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stationflow.jobs import serving
from stationflow.operators import rebalancing, requests
from stationflow.operators.profiles import serving_baselines
from stationflow.plans.history import History
from stationflow.settings import TEST
from stationflow.sources.inputs import Inputs


def _predict_trajectories(
    spark: SparkSession, data_dir: str, days: DataFrame | None = None
) -> DataFrame:
    """Predict trajectories for ``days`` (default: a typical day) with the production models."""
    history = History.of_training(spark, data_dir)
    days = rebalancing.typical_day_scenarios(spark) if days is None else days
    flows = rebalancing.predicted_flows(days, *history.with_models(history.serving))
    return rebalancing.trajectories(flows)


def net_flow_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's predicted flows and cumulative net flow over a typical day."""
    return _predict_trajectories(spark, data_dir).select(
        *rebalancing.TRAJECTORY_COLUMNS
    )


def rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stations by predicted peak bike deficit or surplus on a Tuesday in June."""
    return serving.plan_day(History.of_training(spark, data_dir).production_workspace())


def historical_rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by risk using Tuesday averages, as a fallback when no model is available."""
    baselines = serving_baselines(History.of_training(spark, data_dir).panel)
    trajectories = rebalancing.trajectories(rebalancing.historical_flows(baselines))
    return rebalancing.rank_stations_by_risk(trajectories).drop("scenario_id")


def priority_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the highest-risk stations and their peak times for dispatchers."""
    top_stations = rebalancing.rank_stations_by_risk(
        _predict_trajectories(spark, data_dir), rebalancing.REPORT_STATIONS
    )
    return rebalancing.dispatch_list(top_stations)


def risk_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each station for the operations map: low risk, needs bikes or needs docks."""
    risks = rebalancing.station_risk(_predict_trajectories(spark, data_dir))
    return rebalancing.risk_categories(risks).drop("scenario_id")


def weekday_direction_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations that will need bikes and those that will need docks, by weekday."""
    days = rebalancing.typical_day_scenarios(spark, range(7))
    risks = rebalancing.station_risk(_predict_trajectories(spark, data_dir, days))
    counts = rebalancing.direction_counts(days, risks)
    weekday = col("scenario_id").cast("int").alias("dayofweek")
    return counts.select(weekday, "n_stations", "n_needs_bikes", "n_needs_docks")


def validate_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply defaults to what-if scenarios and add a rejection reason to invalid ones."""
    return requests.validate_scenarios(Inputs(spark, data_dir).rebalancing_requests())


def rebalancing_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ranked rebalancing plan for each requested weekday, month and weather scenario."""
    history = History.of_training(spark, data_dir)
    scenarios = history.inputs.rebalancing_requests()
    return serving.plan_scenarios(history.production_workspace(), scenarios)


def scenario_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the intraday trajectory of the station requested in each valid scenario."""
    history = History.of_training(spark, data_dir)
    scenarios = requests.accepted_requests(validate_scenarios(spark, data_dir))
    return rebalancing.requested_station_trajectories(
        scenarios, *history.with_models(history.serving)
    )


def rebalancing_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual rebalancing priorities for each day of the test month."""
    return rebalancing.backtest(History.of_training(spark, data_dir, TEST).scores(TEST))
