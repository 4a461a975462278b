"""Accuracy and fairness metrics for demand predictions.

``scores_df`` holds panel rows with ``demand`` and ``prediction``. Every metric is a mergeable
aggregate, so each task partially aggregates its rows before the shuffle.
"""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    get,
    grouping,
    isnotnull,
    lit,
    nullif,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from stationflow.cluster import materialize, get_parallelism, repartition_and_group
from stationflow.functions import clock
from stationflow.functions.geo import zone_centre, zone_label
from stationflow.functions.metrics import METRICS, regression_metrics
from stationflow.functions.numbers import non_negative, round_for_comparison
from stationflow.models.scoring import Models, apply_by_key, score
from stationflow.models.trees import TreeModel, load_models, iter_model_groups
from stationflow.operators.joins import lookup
from stationflow.operators.ordering import quantile, sorted_values, weighted_mean
from stationflow.operators.profiles import SERVING_KEY, SERVING_VALUES
from stationflow.operators.requests import common_stations, unpivot_predictions
from stationflow.schemas import (
    ENCODINGS,
    FEATURES,
    COORDINATES,
    STATION_KEY,
    WEATHER,
    fields,
)
from stationflow.settings import OBSERVED_PERIOD, Period

MIN_ZONE_ROWS = 5_000
EXTREME_ZONES = 8

# A disparity is flagged when the ratio of the worst to the best group RMSE exceeds these limits.
TIER_RATIO_LIMIT = 1.5
ZONE_RATIO_LIMIT = 2.0

NAIVE = "naive"
VAL_METRICS = {
    name: f"val_{name}" for name in ("rmse", "mae", "r2", "poisson_deviance")
}

_PREDICTION_BATCH_SIZE = 50_000
_ERROR_SUMS = ("error", "absolute_error", "squared_error", "naive_squared_error")
_REPLAY_SCHEMA = f"""target string, forecast_id bigint, days_ahead int, n_predictions bigint,
    observed_total bigint, {fields(_ERROR_SUMS)}"""


def accuracy(
    scores_df: DataFrame,
    group_cols: Sequence[Column | str],
    prediction_col: str = "prediction",
) -> DataFrame:
    """Compute ``METRICS`` for each group."""
    return scores_df.groupBy(*group_cols).agg(
        *regression_metrics(col("demand"), col(prediction_col))
    )


def residual_summary(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute summary statistics and exact quantiles of residuals (prediction minus demand)."""
    value, n_rows = col("value"), F.sum("n")
    sum_squared_deviations = (
        F.sum(value * value * col("n")) - n_rows * weighted_mean() * weighted_mean()
    )
    return (
        sorted_values(scores_df, group_cols, col("prediction") - col("demand"))
        .groupBy(*group_cols)
        .agg(
            n_rows.alias("n_rows"),
            weighted_mean().alias("mean_residual"),
            sqrt(try_divide(non_negative(sum_squared_deviations), n_rows - 1)).alias(
                "sd_residual"
            ),
            F.min(value).alias("min_residual"),
            *[
                quantile(percentile / 100).alias(f"p{percentile:02d}")
                for percentile in (5, 50, 95)
            ],
            F.max(value).alias("max_residual"),
        )
    )


def _worst_rmse_order(name: str) -> list[Column]:
    return [round_for_comparison(col("rmse")).desc(), asc(name)]


def tier_metrics(scores_df: DataFrame) -> DataFrame:
    """Compute metrics per target and demand tier; ``error_rank`` 1 has the highest RMSE."""
    tiers_df = accuracy(
        scores_df.filter(isnotnull("demand_tier")), ["target", "demand_tier"]
    )
    rank_window = Window.partitionBy("target").orderBy(
        *_worst_rmse_order("demand_tier")
    )
    return tiers_df.withColumn("error_rank", row_number().over(rank_window))


def _with_zone(scores_df: DataFrame) -> DataFrame:
    return scores_df.withColumns(
        {f"zone_{axis}": zone_centre(col(axis)) for axis in COORDINATES}
    )


def _filter_zones_by_size(zones_df: DataFrame, min_rows: int) -> DataFrame:
    label = zone_label(col("zone_latitude"), col("zone_longitude")).alias("geo_zone")
    return zones_df.filter(col("n_rows") >= min_rows).select("target", label, *METRICS)


def zone_metrics(scores_df: DataFrame, min_rows: int = MIN_ZONE_ROWS) -> DataFrame:
    """Compute metrics per target and geographic zone, for zones with at least ``min_rows`` rows."""
    zones_df = accuracy(
        _with_zone(scores_df), ["target", "zone_latitude", "zone_longitude"]
    )
    return _filter_zones_by_size(zones_df, min_rows)


def extreme_zones(zones_df: DataFrame, top_n: int = EXTREME_ZONES) -> DataFrame:
    """Return each target's ``top_n`` worst and best ``zone_metrics`` rows, ranked worst first."""
    target_window = Window.partitionBy("target")
    best_rmse_order = [round_for_comparison(col("rmse")).asc(), desc("geo_zone")]
    worst_df, best_df = (
        zones_df.withColumn("rank", row_number().over(target_window.orderBy(*order)))
        .filter(col("rank") <= top_n)
        .withColumn("side", lit(side))
        for side, order in (
            ("worst", _worst_rmse_order("geo_zone")),
            ("best", best_rmse_order),
        )
    )
    position_window = Window.partitionBy("target", "side").orderBy(
        *_worst_rmse_order("geo_zone")
    )
    position = row_number().over(position_window).alias("position")
    return worst_df.unionByName(best_df).select(
        "target", "side", position, "geo_zone", "n_rows", "rmse", "mae", "bias"
    )


def _disparity_ratio() -> Column:
    """Return the ratio of the highest to the lowest group RMSE, ignoring groups with zero RMSE."""
    nonzero_rmse = nullif(col("rmse"), lit(0.0))
    return F.max(nonzero_rmse) / F.min(nonzero_rmse)


def fairness_report(
    scores_df: DataFrame, min_zone_rows: int = MIN_ZONE_ROWS
) -> DataFrame:
    """Report error disparities across tiers and zones in a single pass, with one row per target."""
    zone_cols = ["zone_latitude", "zone_longitude"]
    grouping_sets = [["target"], ["target", "demand_tier"], ["target", *zone_cols]]
    is_overall = (grouping("demand_tier") + grouping("zone_latitude") == 2).alias(
        "whole"
    )
    metrics_df = materialize(
        _with_zone(scores_df)
        .groupingSets(grouping_sets, "target", "demand_tier", *zone_cols)
        .agg(is_overall, *regression_metrics(col("demand"), col("prediction")))
    )

    def collect_sorted(*columns: str, where: Column | None = None) -> Column:
        entry = struct(*columns)
        return sort_array(collect_list(entry if where is None else when(where, entry)))

    zones_df = _filter_zones_by_size(
        metrics_df.filter(isnotnull("zone_latitude")), min_zone_rows
    )
    zone_fields = ("position", "geo_zone", "n_rows", "rmse", "mae", "bias")
    section_dfs = (
        metrics_df.filter(isnotnull("demand_tier"))
        .groupBy("target")
        .agg(
            _disparity_ratio().alias("tier_ratio"),
            collect_sorted("demand_tier", *METRICS).alias("tiers"),
        ),
        zones_df.groupBy("target").agg(
            _disparity_ratio().alias("zone_ratio"), count("*").alias("n_zones")
        ),
        extreme_zones(zones_df)
        .groupBy("target")
        .agg(
            collect_sorted(*zone_fields, where=col("side") == "worst").alias(
                "worst_zones"
            ),
            collect_sorted(*zone_fields, where=col("side") == "best").alias(
                "best_zones"
            ),
        ),
    )
    report_df = metrics_df.filter("whole").select("target", *METRICS)
    for section_df in section_dfs:
        report_df = report_df.join(section_df, "target", "left")

    limits = {"tier": TIER_RATIO_LIMIT, "zone": ZONE_RATIO_LIMIT}
    flags = {
        f"{dimension}_flag": (
            round_for_comparison(col(f"{dimension}_ratio")) > limit
        ).eqNullSafe(True)
        for dimension, limit in limits.items()
    }
    disparity_messages = [
        when(
            flags[f"{dimension}_flag"],
            f"The worst {dimension}'s RMSE is over {limit} times the best's.",
        )
        for dimension, limit in limits.items()
    ]
    no_disparity_message = when(
        ~flags["tier_flag"] & ~flags["zone_flag"], "Errors fall evenly enough."
    )
    return report_df.fillna(0, ["n_zones"]).withColumns(
        flags
        | {"flags": array_compact(array(*disparity_messages, no_disparity_message))}
    )


def _predict_batch(
    width: int, models: dict[int, TreeModel], values: np.ndarray
) -> np.ndarray:
    """Return one column of predictions per model, zero-padded to ``width`` columns."""
    predictions = np.zeros((values.shape[1], width))
    for index, model in enumerate(models.values()):
        raw_scores = model.raw_scores(values)
        predictions[:, index] = np.exp(raw_scores) if model.log_link else raw_scores
    return predictions


def model_accuracy(matrix_df: DataFrame, models: DataFrame, key: str) -> DataFrame:
    """Compute ``METRICS`` by target, split and ``key`` for any number of models.

    The input is scanned once per group of models that fits in a task's memory. The first pass also
    evaluates the historical average baseline, reported under a null key.
    """
    target, metric_dfs = col("target"), []
    for group in iter_model_groups(models, key):
        width = max(map(len, group.values()), default=1)
        key_exprs = [
            when(target == name, lit(list(target_models)))
            for name, target_models in group.items()
        ]
        model_keys = coalesce(*key_exprs, array()).cast(
            f"array<{dict(models.dtypes)[key]}>"
        )
        predictions = apply_by_key(
            partial(_predict_batch, width), group, target, width=width
        )
        scored_df = matrix_df.withColumns({key: model_keys, "prediction": predictions})
        # Position -1 is a sentinel for the historical average baseline.
        position = col("position")
        positions = list(range(0 if metric_dfs else -1, width))
        exploded_df = scored_df.withColumn("position", explode(lit(positions)))
        exploded_df = exploded_df.filter(position < size(key)).withColumns(
            {
                key: get(key, position),
                "prediction": coalesce(get("prediction", position), "hist_avg_demand"),
            }
        )
        metric_dfs.append(materialize(accuracy(exploded_df, ["target", "split", key])))
    return reduce(DataFrame.unionByName, metric_dfs)


def leaderboard(
    val_df: DataFrame, test_df: DataFrame, saved_models: DataFrame
) -> DataFrame:
    """Rank all saved models on ``val_df`` and evaluate only each target's best on ``test_df``.

    The historical average is included as a baseline but is never selected.
    """
    key_cols = ["target", "model_id", "candidate"]
    is_model = isnotnull("model_id")
    rank_window = Window.partitionBy("target", is_model).orderBy(
        round_for_comparison(col("rmse")), "model_id"
    )
    ranked_df = materialize(
        model_accuracy(val_df, saved_models, "model_id")
        .join(saved_models.select("model_id", "candidate"), "model_id", "left")
        .withColumn("candidate", when(is_model, col("candidate")).otherwise(NAIVE))
        .withColumn("model_rank", when(is_model, row_number().over(rank_window)))
        .withColumn("selected", col("model_rank").eqNullSafe(1))
        .withColumnsRenamed(VAL_METRICS)
    )
    selected_ids = [row.model_id for row in ranked_df.filter("selected").collect()]
    selected_models = load_models(
        saved_models.filter(col("model_id").isin(selected_ids)), "target"
    )
    return with_test_error(ranked_df, score(test_df, selected_models)).select(
        *key_cols,
        *VAL_METRICS.values(),
        "model_rank",
        "selected",
        "test_rmse",
        "test_r2",
    )


def with_test_error(candidates_df: DataFrame, test_scores_df: DataFrame) -> DataFrame:
    """Add ``test_rmse`` and ``test_r2`` to each target's ``selected`` candidate."""
    test_metrics_df = accuracy(test_scores_df, ["target"]).select(
        "target",
        lit(True).alias("selected"),
        col("rmse").alias("test_rmse"),
        col("r2").alias("test_r2"),
    )
    return candidates_df.join(test_metrics_df, ["target", "selected"], "left")


def served_accuracy(
    answers: DataFrame, events_df: DataFrame, observed_period: Period = OBSERVED_PERIOD
) -> DataFrame:
    """Evaluate served predictions against observed demand, per target and service date."""
    join_keys = ["target", "station_name", "tick"]
    served_df = unpivot_predictions(answers).withColumn(
        "tick", clock.timestamp_to_tick(col("local_time"))
    )
    served_df = materialize(
        served_df.filter(clock.in_period(col("tick"), observed_period))
    )
    demand_df = repartition_and_group(events_df, *join_keys).agg(
        F.sum("demand").alias("demand")
    )
    matched_demand_df = demand_df.join(
        served_df.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    return (
        lookup(served_df, matched_demand_df, join_keys, spread_by=["request_id"])
        .fillna(0, ["demand"])
        .groupBy("target", clock.tick_to_date(col("tick")).alias("service_date"))
        .agg(
            F.sum("demand").alias("observed_total"),
            *regression_metrics(col("demand"), col("prediction")),
        )
        .withColumnRenamed("n_rows", "n_predictions")
        .select(
            "target",
            "service_date",
            "n_predictions",
            "observed_total",
            "rmse",
            "mae",
            "bias",
        )
    )


def _replay_error_sums(
    models: Models, key: tuple, stations: pa.Table, forecasts: pa.Table
) -> pa.Table:
    """Sum each forecast's errors over all stations for one target and weekly time slot."""
    if not (len(stations) and len(forecasts)):
        return pa.table({})
    target = key[0].as_py()
    model = models[target]
    error_sums = np.zeros((len(_ERROR_SUMS), len(forecasts)))
    ticks, tick_indices = np.unique(forecasts["tick"].to_numpy(), return_inverse=True)
    observed_total = np.zeros(len(forecasts), np.int64)
    for batch in stations.to_batches(max(_PREDICTION_BATCH_SIZE // len(forecasts), 1)):
        values = np.empty((len(FEATURES), len(batch), len(forecasts)))
        for feature_values, name in zip(values, FEATURES, strict=True):
            is_forecast_feature = name in forecasts.column_names
            feature_values[:] = (
                np.asarray(forecasts[name])
                if is_forecast_feature
                else np.asarray(batch[name])[:, None]
            )
        raw_scores = model.raw_scores(values.reshape(len(FEATURES), -1)).reshape(
            values.shape[1:]
        )

        observed_ticks, counts = map(np.asarray, batch["observed"].flatten().flatten())
        station_indices = np.asarray(batch["observed"].value_parent_indices())
        demand = np.zeros((len(batch), len(ticks)), np.int64)
        has_forecast = np.isin(observed_ticks, ticks)
        demand[
            station_indices[has_forecast],
            ticks.searchsorted(observed_ticks[has_forecast]),
        ] = counts[has_forecast]
        demand = demand[:, tick_indices]

        error = (
            np.exp(raw_scores) if model.log_link else np.maximum(raw_scores, 0)
        ) - demand
        naive_error = np.maximum(values[FEATURES.index("hist_avg_demand")], 0) - demand
        error_sums += [
            term.sum(axis=0) for term in (error, abs(error), error**2, naive_error**2)
        ]
        observed_total += demand.sum(axis=0)
    return pa.table(
        {
            "target": [target] * len(forecasts),
            **{name: forecasts[name] for name in ("forecast_id", "days_ahead")},
            "n_predictions": np.full(len(forecasts), len(stations)),
            "observed_total": observed_total,
            **dict(zip(_ERROR_SUMS, error_sums, strict=True)),
        }
    )


def replay_accuracy(
    weekly_forecasts_df: DataFrame,
    serving_df: DataFrame,
    models: Models,
    events_df: DataFrame,
    period: Period,
) -> DataFrame:
    """Backtest models on weekly weather forecasts, reporting errors by target and days ahead.

    Stations and forecasts are cogrouped by target and each of the 672 weekly time slots. Each
    station row includes its observed demand, with at most one entry per week of ``period``.
    Station-forecast pairs are scored and aggregated within the task in small batches of stations,
    so the cross join is never materialized as rows.
    """
    tick = col("tick")
    group_cols = ["target", "dayofweek", "slot_of_day"]
    observed_df = (
        repartition_and_group(events_df, "tick", *STATION_KEY)
        .agg(F.sum("demand").alias("demand"))
        .withColumns(clock.weekday_and_slot(tick))
        .groupBy(*SERVING_KEY)
        .agg(collect_list(struct(tick, "demand")).alias("observed"))
    )
    stations_df = (
        serving_df.join(common_stations(serving_df), "station_name")
        .join(observed_df, list(SERVING_KEY), "left")
        .select(*group_cols, *SERVING_VALUES, *ENCODINGS, "observed")
    )
    days_ahead = datediff(clock.tick_to_date(tick), clock.local_date(col("fetched_at")))
    forecasts_df = (
        weekly_forecasts_df.withColumn(
            "tick", clock.timestamp_to_tick(col("time_15min"))
        )
        .filter(clock.in_period(tick, period))
        .withColumns({"days_ahead": days_ahead, "month": clock.tick_to_month(tick)})
        .withColumns(clock.weekday_and_slot(tick))
        .withColumn("target", explode(lit(list(models)).cast("array<string>")))
        .select(*group_cols, "forecast_id", "days_ahead", tick, "month", *WEATHER)
    )
    # Each station is scored once per forecast, so partitions must not be coalesced by input size.
    grouped_stations, grouped_forecasts = (
        df.repartition(8 * get_parallelism(serving_df), *group_cols).groupBy(
            *group_cols
        )
        for df in (stations_df, forecasts_df)
    )
    error_sums_df = grouped_stations.cogroup(grouped_forecasts).applyInArrow(
        lambda key, stations, forecasts: _replay_error_sums(
            models, key, stations, forecasts
        ),
        _REPLAY_SCHEMA,
    )
    bias, mae, mse, naive_mse = (
        F.sum(name) / F.sum("n_predictions") for name in _ERROR_SUMS
    )
    return error_sums_df.groupBy("target", "days_ahead").agg(
        count_distinct("forecast_id").alias("n_forecasts"),
        *[F.sum(name).alias(name) for name in ("n_predictions", "observed_total")],
        sqrt(mse).alias("rmse"),
        mae.alias("mae"),
        bias.alias("bias"),
        sqrt(naive_mse).alias("naive_rmse"),
    )
