"""Serving jobs: request predictions, weekly forecasts and rebalancing plans from saved models."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from stationflow.cluster import materialize
from stationflow.jobs.workspace import Workspace
from stationflow.models.bundle import Forecaster
from stationflow.operators import evaluation, forecasts, rebalancing, requests
from stationflow.operators.requests import OK, TYPICAL_MONTH, TYPICAL_WEEKDAY
from stationflow.operators.trips import demand_events
from stationflow.settings import BACKTEST_PERIOD, TARGETS, Period

log = logging.getLogger(__name__)

LOGGED_STATIONS = 20
VERSIONS = tuple(f"{target}_version" for target in TARGETS)


def predict_with_outcome(forecaster: Forecaster, received: DataFrame) -> DataFrame:
    """Score requests and add an ``outcome`` partition column, ``answered`` or ``refused``.

    Predictions from a registered model include the model version.
    """
    predictions = requests.answer_requests(
        received, forecaster.serving, forecaster.models
    )
    outcome = when(col("status") == OK, "answered").otherwise("refused")
    version_cols = {
        name: when(
            isnotnull(pred_col), lit(forecaster.versions.get(target)).cast("int")
        )
        for target, pred_col, name in zip(
            TARGETS, requests.PREDICTIONS, VERSIONS, strict=True
        )
    }
    return predictions.withColumns({**version_cols, "outcome": outcome})


def answer_requests(
    workspace: Workspace, received: DataFrame, compression: str | None = None
) -> DataFrame:
    """Export predictions with features and rejections with reasons as JSON Lines, by outcome."""
    predictions = predict_with_outcome(workspace.forecaster(), received)
    return workspace.export(
        "answers", predictions, "json", ["outcome"], compression
    ).read()


def answer_calls(workspace: Workspace, received: DataFrame) -> DataFrame:
    """Export one JSON response per successful call and return each call's validation result."""
    predictions = predict_with_outcome(workspace.forecaster(), received)
    predictions = materialize(
        predictions.drop("departure_features", "arrival_features")
    )
    calls = requests.validate_batch_calls(predictions)
    workspace.export(
        "call_responses", requests.call_responses(predictions, calls), "json"
    )
    return calls


def forecast_week(workspace: Workspace, responses: DataFrame) -> DataFrame:
    """Predict seven days of demand for all stations from the latest weather forecast."""
    weather = materialize(
        forecasts.fill_forecast_gaps(forecasts.latest_response(responses))
    )
    if fallback_row := weather.filter("fallback_used").first():
        log.warning(
            "forecast %d is unusable; default weather stands in",
            fallback_row.forecast_id,
        )
    forecaster = workspace.forecaster()
    return requests.forecast_stations(weather, forecaster.serving, forecaster.models)


def replay_forecasts(
    workspace: Workspace,
    responses: DataFrame,
    trips: DataFrame,
    period: Period = BACKTEST_PERIOD,
) -> DataFrame:
    """Backtest each past day's weekly forecast against actual demand."""
    weather = materialize(
        forecasts.fill_forecast_gaps(forecasts.latest_response_per_day(responses))
    )
    if (
        n_fallbacks := weather.filter("fallback_used")
        .select("forecast_id")
        .distinct()
        .count()
    ):
        log.warning(
            "default weather stands in for the unusable forecasts of %d days",
            n_fallbacks,
        )
    forecaster = workspace.forecaster()
    events = demand_events(trips, [period])
    return evaluation.replay_accuracy(
        weather, forecaster.serving, forecaster.models, events, period
    )


def _compute_trajectories(workspace: Workspace, scenarios: DataFrame) -> DataFrame:
    forecaster = workspace.forecaster()
    flows = rebalancing.predicted_flows(
        scenarios, forecaster.serving, forecaster.models
    )
    return rebalancing.trajectories(flows)


def plan_day(
    workspace: Workspace,
    weekday: int = TYPICAL_WEEKDAY,
    month: int = TYPICAL_MONTH,
    top_n: int = LOGGED_STATIONS,
) -> DataFrame:
    """Export a typical day's trajectories and station ranking, and log the ``top_n`` stations."""
    scenario = rebalancing.typical_day_scenarios(workspace.spark, [weekday], month)
    trajectories = workspace.export(
        "trajectories", _compute_trajectories(workspace, scenario), "parquet"
    ).read()
    plan = materialize(rebalancing.rank_stations_by_risk(trajectories))
    workspace.export("priorities", plan.drop("scenario_id").sort("priority"), "csv")

    direction_counts = rebalancing.direction_counts(scenario, plan).first().asDict()
    log.info(
        "of %(n_stations)d stations, %(n_needs_bikes)d need bikes and %(n_needs_docks)d need docks",
        direction_counts,
    )
    for row in sorted(rebalancing.dispatch_list(plan, top_n).collect()):
        log.info(
            "%(priority)3d. %(station_name)s %(direction)s (%(risk_score)s)",
            row.asDict(),
        )
    return plan.drop("scenario_id")


def plan_scenarios(workspace: Workspace, scenarios: DataFrame) -> DataFrame:
    """Export a ranked plan per valid what-if scenario, and rejected scenarios with their reason."""
    validated = requests.validate_scenarios(scenarios)
    workspace.export(
        "refused_scenarios", validated.filter(isnotnull("reject_reason")), "json"
    )
    plans = rebalancing.plan_distinct_scenarios(
        requests.accepted_requests(validated),
        lambda df: rebalancing.rank_stations_by_risk(
            _compute_trajectories(workspace, df)
        ),
    )
    return workspace.export("scenario_priorities", plans, "json").read()
