"""Identify stations at risk of running out of bikes or docks.

A station's balance is the running sum of arrivals minus departures, starting from zero each day.
Its risk score is the maximum absolute balance. Windows are partitioned by station and day, so no
window partition exceeds 96 rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    isnotnull,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from stationflow.cluster import create_local_df, materialize, get_parallelism
from stationflow.functions import clock
from stationflow.functions.numbers import non_negative, round_for_comparison
from stationflow.functions.windows import cumulative_window
from stationflow.models.scoring import Models
from stationflow.operators.joins import lookup
from stationflow.operators.ordering import exact_quantiles, with_rank
from stationflow.operators.requests import (
    NEUTRAL_WEATHER,
    TYPICAL_MONTH,
    TYPICAL_WEEKDAY,
    predict_targets,
    pivot_targets,
)
from stationflow.schemas import COORDINATES, WEATHER, fields
from stationflow.settings import ARRIVAL, DEPARTURE, TARGETS

NEEDS_BIKES = "needs bikes"
NEEDS_DOCKS = "needs docks"
REPORT_STATIONS = 25

FLOWS = ("dep_pred", "arr_pred")
TRAJECTORY_COLUMNS = (
    "station_name",
    "slot_of_day",
    *COORDINATES,
    *FLOWS,
    "net_flow",
    "cumulative",
)
RISK_COLUMNS = (
    "peak_deficit",
    "deficit_slot",
    "peak_surplus",
    "surplus_slot",
    "net_daily",
    "throughput",
    "risk_score",
    "direction",
)
PLAN_COLUMNS = ("priority", "station_name", *COORDINATES, *RISK_COLUMNS)

_STATION_DAY = ("scenario_id", "station_name")
_SCENARIOS_PER_TASK = 100


def typical_day_scenarios(
    spark: SparkSession,
    weekdays: Sequence[int] = (TYPICAL_WEEKDAY,),
    month: int = TYPICAL_MONTH,
) -> DataFrame:
    """Create one neutral-weather scenario per weekday, using the weekday as ``scenario_id``."""
    if not 1 <= month <= 12 or not set(weekdays) <= set(range(7)):
        raise ValueError("weekdays run from 0 (Monday) to 6, and months from 1 to 12")
    records = [
        {
            "scenario_id": weekday,
            "dayofweek": weekday,
            "month": month,
            **NEUTRAL_WEATHER,
        }
        for weekday in weekdays
    ]
    schema = f"scenario_id bigint, dayofweek int, month int, {fields(WEATHER)}"
    return create_local_df(spark, records, schema)


def _pair_targets(serving: DataFrame) -> DataFrame:
    return pivot_targets(serving).filter(isnotnull(DEPARTURE) & isnotnull(ARRIVAL))


def _select_flows(df: DataFrame, departure_col: str, arrival_col: str) -> DataFrame:
    return df.select(
        *_STATION_DAY,
        "slot_of_day",
        *[f"{DEPARTURE}.{axis}" for axis in COORDINATES],
        col(departure_col).alias("dep_pred"),
        col(arrival_col).alias("arr_pred"),
    )


def predicted_flows(
    scenarios: DataFrame, serving: DataFrame, models: Models, named_only: bool = False
) -> DataFrame:
    """Predict departures and arrivals per scenario for each station and slot with both targets.

    With ``named_only``, each scenario is restricted to the station in its ``station_name`` column.
    """
    if not set(TARGETS) <= set(models):
        scenarios = scenarios.limit(0)
    join_keys = ["dayofweek", "station_name"] if named_only else ["dayofweek"]
    scenarios = scenarios.select("scenario_id", *join_keys, "month", *WEATHER)
    weekday_counts = dict(scenarios.groupBy("dayofweek").count().collect())
    baselines = serving.filter(col("dayofweek").isin(list(weekday_counts)))
    # The join fans out each row per scenario, so partitions must not be coalesced by input size.
    n_tasks = get_parallelism(serving) * (
        1 + sum(weekday_counts.values()) // _SCENARIOS_PER_TASK
    )
    paired = _pair_targets(
        baselines.repartition(n_tasks, "station_name", "slot_of_day")
    )
    df = lookup(
        paired,
        scenarios,
        join_keys,
        spread_by=["station_name", "slot_of_day"],
        how="inner",
    )
    return _select_flows(
        predict_targets(df, models), "departure_prediction", "arrival_prediction"
    )


def historical_flows(baselines: DataFrame, weekday: int = TYPICAL_WEEKDAY) -> DataFrame:
    """Compute the equivalent of ``predicted_flows`` from historical averages instead of models."""
    paired = _pair_targets(baselines.filter(col("dayofweek") == weekday))
    paired = paired.withColumn("scenario_id", col("dayofweek"))
    return _select_flows(
        paired, f"{DEPARTURE}.hist_avg_demand", f"{ARRIVAL}.hist_avg_demand"
    )


def running_balance(
    net_flow: Column, station_day: Sequence[str] = _STATION_DAY
) -> Column:
    return F.sum(net_flow).over(cumulative_window(station_day, "slot_of_day"))


def trajectories(flows: DataFrame) -> DataFrame:
    """Add each slot's ``net_flow`` and the ``cumulative`` balance at its end."""
    net_flow = col("arr_pred") - col("dep_pred")
    exprs = {"net_flow": net_flow, "cumulative": running_balance(net_flow)}
    return flows.withColumns(exprs).withColumns(
        {name: round_for_comparison(col(name)) for name in exprs}
    )


def _peaks(balance: Column) -> dict[str, Column]:
    """Build peak balance aggregates for one station-day. Tied peaks count as needing bikes."""
    deficit = non_negative(-F.min(balance))
    surplus = non_negative(F.max(balance))
    return {
        "peak_deficit": deficit,
        "peak_surplus": surplus,
        "risk_score": greatest(deficit, surplus),
        "direction": when(deficit >= surplus, NEEDS_BIKES).otherwise(NEEDS_DOCKS),
    }


def station_risk(
    balances: DataFrame,
    by: Sequence[str] = (*_STATION_DAY, *COORDINATES),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate ``trajectories`` to ``RISK_COLUMNS``, using the earliest slot for each peak."""
    balance = col("cumulative")
    slot = col("slot_of_day")
    aggs = _peaks(balance) | {
        "deficit_slot": min_by(slot, struct(balance, slot)),
        "surplus_slot": min_by(slot, struct(0 - balance, slot)),
        "net_daily": max_by(balance, slot),
        "throughput": F.sum(col("dep_pred") + col("arr_pred")),
    }
    return balances.groupBy(*by).agg(
        *[aggs[name].alias(name) for name in RISK_COLUMNS], *extra_aggs
    )


def rank_stations_by_risk(balances: DataFrame, top: int | None = None) -> DataFrame:
    """Rank stations by risk within each scenario, with ``priority`` 1 as the most urgent.

    If ``top`` is set, each task emits at most that many stations per scenario.
    """
    risks = station_risk(balances)
    order_by = [desc("risk_score"), "station_name"]
    if top is None:
        ranked = with_rank(risks, ["scenario_id"], order_by, "priority")
    else:
        priority = row_number().over(
            Window.partitionBy("scenario_id").orderBy(*order_by)
        )
        ranked = risks.withColumn("priority", priority).filter(col("priority") <= top)
    return ranked.select("scenario_id", *PLAN_COLUMNS)


def plan_distinct_scenarios(
    scenarios: DataFrame, plan_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``plan_fn(scenarios)``, evaluating each distinct weekday, month and weather once."""
    keyed = scenarios.select(
        "scenario_id", struct("dayofweek", "month", *WEATHER).alias("day")
    )
    distinct_days = materialize(
        keyed.groupBy("day").agg(F.min("scenario_id").alias("day_id"))
    )
    id_mapping = lookup(keyed, distinct_days, ["day"], spread_by=["scenario_id"]).drop(
        "day"
    )
    plans = plan_fn(distinct_days.select(col("day_id").alias("scenario_id"), "day.*"))
    plans_by_day = plans.withColumnRenamed("scenario_id", "day_id")
    joined = lookup(
        plans_by_day, id_mapping, ["day_id"], spread_by=["station_name"], how="inner"
    )
    return joined.select(plans.columns)


def requested_station_trajectories(
    scenarios: DataFrame, serving: DataFrame, models: Models
) -> DataFrame:
    """Return the trajectory of each scenario's requested station, or one ``unknown_station`` row."""
    station_scenarios = scenarios.filter(isnotnull("station_name"))
    balances = trajectories(
        predicted_flows(station_scenarios, serving, models, named_only=True)
    )
    slot = col("slot_of_day")
    return (
        station_scenarios.select(*_STATION_DAY)
        .join(balances.hint("merge"), list(_STATION_DAY), "left")
        .select(
            "scenario_id",
            coalesce(slot, lit(-1)).alias("slot_of_day"),
            when(slot.isNull(), "unknown_station").otherwise("ok").alias("status"),
            "station_name",
            clock.slot_label(slot).alias("time_label"),
            *FLOWS,
            "net_flow",
            "cumulative",
        )
    )


def risk_categories(risks: DataFrame) -> DataFrame:
    """Categorize stations, labeling those at or below their scenario's median risk as low risk."""
    risks = materialize(risks)
    risk = col("risk_score")
    cutoffs = exact_quantiles(risks, ["scenario_id"], risk, {"cutoff": 0.5})
    category = (
        when(risk <= col("cutoff"), "Low risk")
        .when(col("direction") == NEEDS_BIKES, "Needs bikes")
        .otherwise("Needs docks")
    )
    joined = lookup(risks, cutoffs, ["scenario_id"], spread_by=["station_name"])
    return joined.select(
        *_STATION_DAY, *COORDINATES, risk, "cutoff", category.alias("category")
    )


def dispatch_list(plan: DataFrame, top: int = REPORT_STATIONS) -> DataFrame:
    """Return the highest-priority stations with rounded metrics and formatted peak times."""
    return plan.filter(col("priority") <= top).select(
        "priority",
        "station_name",
        "direction",
        bround("risk_score", 1).alias("risk_score"),
        bround("peak_deficit", 1).alias("peak_deficit"),
        clock.slot_label(col("deficit_slot")).alias("deficit_time"),
        bround("peak_surplus", 1).alias("peak_surplus"),
        clock.slot_label(col("surplus_slot")).alias("surplus_time"),
        bround("throughput", 0).alias("throughput"),
    )


def direction_counts(scenarios: DataFrame, risks: DataFrame) -> DataFrame:
    """Count stations needing bikes or docks per scenario, with zeros if it has no stations."""
    direction = col("direction")
    return (
        risks.select("scenario_id", direction)
        .unionByName(scenarios.select("scenario_id"), allowMissingColumns=True)
        .groupBy("scenario_id")
        .agg(
            count(direction).alias("n_stations"),
            count_if(direction == NEEDS_BIKES).alias("n_needs_bikes"),
            count_if(direction == NEEDS_DOCKS).alias("n_needs_docks"),
        )
    )


def backtest(scores: DataFrame) -> DataFrame:
    """Compute predicted and actual risk, direction and priority for each day and station."""
    sign = when(col("target") == ARRIVAL, 1).otherwise(-1)
    tick = col("tick")
    station_day = ("service_date", "station_name")
    kinds = ("predicted", "actual")
    balances = (
        scores.withColumns(
            {"service_date": clock.tick_to_date(tick), **clock.weekday_and_slot(tick)}
        )
        .repartition(*station_day)
        .groupBy(*station_day, "slot_of_day")
        .agg(
            count("*").alias("n_targets"),
            F.sum(sign * col("prediction")).alias("predicted"),
            F.sum(sign * col("demand")).alias("actual"),
        )
        .filter(col("n_targets") == len(TARGETS))
        .withColumns({kind: running_balance(col(kind), station_day) for kind in kinds})
        .withColumn("predicted", round_for_comparison(col("predicted")))
    )
    peaks = {kind: _peaks(col(kind)) for kind in kinds}
    daily_risks = balances.groupBy(*station_day).agg(
        *[peak["risk_score"].alias(f"{kind}_risk") for kind, peak in peaks.items()],
        *[peak["direction"].alias(f"{kind}_direction") for kind, peak in peaks.items()],
    )
    for kind in peaks:
        order_by = [desc(f"{kind}_risk"), "station_name"]
        daily_risks = with_rank(
            daily_risks, ["service_date"], order_by, f"{kind}_priority"
        )
    return daily_risks
