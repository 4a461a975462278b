"""Validation and scoring of prediction requests and what-if scenarios.

Invalid rows get a reject reason and never fail the job. Throughout this module, ``serving`` holds
the serving baselines with station encodings; the only other model inputs are month and weather.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    bround,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    explode,
    first,
    inline,
    isnotnull,
    isnull,
    lit,
    month,
    sequence,
    sort_array,
    struct,
    when,
)

from stationflow.functions import clock
from stationflow.functions.numbers import is_finite
from stationflow.functions.rules import first_failure_reason, all_rules_pass
from stationflow.functions.text import parse_local_timestamp
from stationflow.models.scoring import Models, prediction, raw_score
from stationflow.operators.joins import lookup
from stationflow.operators.profiles import SERVING_VALUES
from stationflow.schemas import ENCODINGS, FEATURES, WEATHER
from stationflow.settings import TARGETS

OK = "ok"
NO_BASELINE = "no_baseline"
BOTH = "both"
MAX_CALL_REQUESTS = 192
WEEK_HORIZON_DAYS = 6
CUSTOM_HORIZON_DAYS = 365

# Default values for missing weather fields.
FIELD_DEFAULTS = {
    "temperature_2m": 15.0,
    "precipitation": 0.0,
    "wind_speed_10m": 5.0,
    "relative_humidity_2m": 60.0,
    "weather_code": 0.0,
}

# Default planning scenario: a mild, dry Tuesday in June.
NEUTRAL_WEATHER = {
    "temperature_2m": 18.0,
    "precipitation": 0.0,
    "wind_speed_10m": 10.0,
    "relative_humidity_2m": 60.0,
    "weather_code": 1.0,
}
TYPICAL_WEEKDAY = 1
TYPICAL_MONTH = 6

POINT_KEY = ("station_name", "dayofweek", "slot_of_day")
PREDICTIONS = tuple(f"{target}_prediction" for target in TARGETS)


def _is_valid_weather() -> Column:
    all_finite = all_rules_pass({name: is_finite(col(name)) for name in WEATHER})
    return all_finite & (col("precipitation") >= 0) & (col("wind_speed_10m") >= 0)


def _weather_or_default(name: str) -> Column:
    return coalesce(f"weather.{name}", lit(FIELD_DEFAULTS[name]))


def with_local_time(requests: DataFrame) -> DataFrame:
    """Parse ``request_time`` into a ``local_time`` column, which is null if parsing fails."""
    return requests.withColumn("local_time", parse_local_timestamp(col("request_time")))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Fill defaults and add ``local_time`` and ``reject_reason``."""
    rules = {
        "no_station": col("station_name").isNotNull(),
        "bad_time": col("local_time").isNotNull(),
        "bad_target": col("target").isin(*TARGETS, BOTH),
        "bad_weather": _is_valid_weather(),
    }
    weather_cols = {name: _weather_or_default(name) for name in WEATHER}
    return (
        with_local_time(requests)
        .withColumns({"target": coalesce("target", lit(BOTH)), **weather_cols})
        .withColumn("reject_reason", first_failure_reason(rules))
        .drop("weather")
    )


def validate_scenarios(scenarios: DataFrame) -> DataFrame:
    """Fill defaults and add ``reject_reason``. The station name is not validated here."""
    rules = {
        "bad_dayofweek": col("dayofweek").between(0, 6),
        "bad_month": col("month").between(1, 12),
        "bad_weather": _is_valid_weather(),
    }
    return scenarios.select(
        "scenario_id",
        coalesce("dayofweek", lit(TYPICAL_WEEKDAY)).alias("dayofweek"),
        coalesce("month", lit(TYPICAL_MONTH)).alias("month"),
        *[
            when(isnull("weather"), default)
            .otherwise(_weather_or_default(name))
            .alias(name)
            for name, default in NEUTRAL_WEATHER.items()
        ],
        "station_name",
    ).withColumn("reject_reason", first_failure_reason(rules))


def accepted_requests(validated: DataFrame) -> DataFrame:
    return validated.filter(col("reject_reason").isNull()).drop("reject_reason")


def classify_horizons(requests: DataFrame) -> DataFrame:
    """Classify each request by forecast horizon, relative to the local date it was received."""
    today = col("today")
    requested_date = col("wanted_date")
    horizon = (
        when(requested_date < today, "past")
        .when(requested_date <= col("week_end"), "week")
        .when(requested_date <= col("custom_end"), "custom")
        .when(requested_date.isNotNull(), "beyond")
    )
    return (
        with_local_time(requests)
        .withColumn("today", clock.local_date(col("received_at")))
        .select(
            "request_id",
            today,
            date_add(today, WEEK_HORIZON_DAYS).alias("week_end"),
            date_add(today, CUSTOM_HORIZON_DAYS).alias("custom_end"),
            col("local_time").cast("date").alias("wanted_date"),
        )
        .withColumn("horizon", horizon)
    )


def pivot_targets(serving: DataFrame) -> DataFrame:
    """Pivot to one row per station, weekday and slot, with a struct column for each target."""
    values = struct(*serving.drop("target", *POINT_KEY).columns)
    return serving.groupBy(*POINT_KEY).agg(
        *[
            first(when(col("target") == name, values), True).alias(name)
            for name in TARGETS
        ]
    )


def _feature_columns(struct_col: str, names: Sequence[str] = FEATURES) -> list[Column]:
    lookup_cols = (*SERVING_VALUES, *ENCODINGS)
    return [
        col(f"{struct_col}.{name}" if name in lookup_cols else name).alias(name)
        for name in names
    ]


def predict_targets(df: DataFrame, models: Models) -> DataFrame:
    """Add ``PREDICTIONS`` to rows that have a month, weather and the ``pivot_targets`` structs.

    A prediction is null if its target's struct is null or the target has no model.
    """
    raw_scores, predictions = {}, {}
    for target, name in zip(TARGETS, PREDICTIONS, strict=True):
        target_models = {key: model for key, model in models.items() if key == target}
        raw_scores[name] = raw_score(
            target_models, when(isnotnull(target), target), _feature_columns(target)
        )
        predictions[name] = prediction(target_models, lit(target), col(name))
    return df.withColumns(raw_scores).withColumns(predictions)


def _is_target_requested(target: str) -> Column:
    return col("reject_reason").isNull() & col("target").isin(target, BOTH)


def _join_serving_lookup(requests: DataFrame, serving: DataFrame) -> DataFrame:
    """Validate requests, derive their calendar keys and join the ``pivot_targets`` structs."""
    keyed_requests = (
        validate_requests(requests)
        .withColumn("tick", clock.timestamp_to_tick(col("local_time")))
        .withColumns(
            {"month": month("local_time"), **clock.weekday_and_slot(col("tick"))}
        )
    )
    return lookup(
        keyed_requests, pivot_targets(serving), POINT_KEY, spread_by=["request_id"]
    )


def request_features(
    requests: DataFrame, serving: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Build features per valid request and requested target. Lookup misses have no fallback."""
    target_structs = [
        struct(
            lit(name).alias("side"),
            _is_target_requested(name).alias("wanted"),
            col(name).alias("found"),
        )
        for name in TARGETS
    ]
    return (
        _join_serving_lookup(requests, serving)
        .select("*", inline(array(*target_structs)))
        .filter("wanted")
        .select(
            "request_id",
            col("side").alias("target"),
            when(isnull("found"), NO_BASELINE).otherwise(OK).alias("status"),
            "station_name",
            "slot_of_day",
            *_feature_columns("found", features),
        )
    )


def answer_requests(
    requests: DataFrame, serving: DataFrame, models: Models
) -> DataFrame:
    """Return every request with its ``status``, ``PREDICTIONS`` and input features.

    Rows are scored independently, so this also works as a stateless streaming transformation.
    """
    miss_statuses = [
        when(_is_target_requested(target) & isnull(target), NO_BASELINE)
        for target in TARGETS
    ]
    is_ok = col("status") == OK
    enriched_requests = (
        _join_serving_lookup(requests, serving)
        .withColumn("status", coalesce("reject_reason", *miss_statuses, lit(OK)))
        .withColumns(
            {
                name: when(is_ok & _is_target_requested(name), col(name))
                for name in TARGETS
            }
        )
    )
    feature_structs = [
        when(isnotnull(target), struct(*_feature_columns(target))).alias(
            f"{target}_features"
        )
        for target in TARGETS
    ]
    return predict_targets(enriched_requests, models).select(
        *requests.drop("weather").columns,
        "local_time",
        "status",
        *PREDICTIONS,
        *feature_structs,
    )


def unpivot_predictions(responses: DataFrame) -> DataFrame:
    """Unpivot to one row per non-null prediction, with ``target`` and ``prediction`` columns."""
    target_structs = [
        struct(lit(target).alias("target"), col(name).alias("prediction"))
        for target, name in zip(TARGETS, PREDICTIONS, strict=True)
    ]
    unpivoted = responses.select(
        "request_id", "station_name", "local_time", inline(array(*target_structs))
    )
    return unpivoted.filter(isnotnull("prediction"))


def validate_batch_calls(
    responses: DataFrame, max_requests: int = MAX_CALL_REQUESTS
) -> DataFrame:
    """Summarize each batch call. It succeeds only if within the size limit with all requests OK."""
    status = col("status")
    request_id = col("request_id")
    calls = responses.groupBy("call_id").agg(
        count("*").alias("n_requests"),
        F.min(when(~status.isin(OK, NO_BASELINE), request_id)).alias("first_invalid"),
        F.min(when(status == NO_BASELINE, request_id)).alias("first_unknown"),
        sum(count(name) for name in PREDICTIONS).alias("n_made"),
        F.sum(sum(coalesce(name, lit(0.0)) for name in PREDICTIONS)).alias("total"),
    )
    within_limit = col("n_requests") <= max_requests
    n_predictions = col("n_made")
    rules = {
        "too_large": within_limit,
        "invalid": isnull("first_invalid"),
        NO_BASELINE: isnull("first_unknown"),
    }
    return calls.withColumn(
        "status", coalesce(first_failure_reason(rules), lit(OK))
    ).select(
        "call_id",
        "n_requests",
        "status",
        when(within_limit, coalesce("first_invalid", "first_unknown")).alias(
            "first_bad_request_id"
        ),
        when(status == OK, n_predictions).otherwise(0).alias("n_predictions"),
        when((status == OK) & (n_predictions > 0), col("total")).alias(
            "total_prediction"
        ),
    )


def call_responses(responses: DataFrame, calls: DataFrame) -> DataFrame:
    """Collect each successful call's ``results`` in request order, bounded by the size limit."""
    successful_calls = calls.filter(col("status") == OK).select("call_id")
    result = struct("request_id", "station_name", "request_time", *PREDICTIONS)
    return (
        lookup(
            responses,
            successful_calls,
            ["call_id"],
            spread_by=["request_id"],
            how="left_semi",
        )
        .groupBy("call_id")
        .agg(sort_array(collect_list(result)).alias("results"))
    )


def common_stations(serving: DataFrame) -> DataFrame:
    """Return the names of stations that have baselines for both targets."""
    target_counts = serving.groupBy("station_name").agg(
        count_distinct("target").alias("n_targets")
    )
    return target_counts.filter(col("n_targets") == len(TARGETS)).select("station_name")


def forecast_stations(
    forecast: DataFrame, serving: DataFrame, models: Models
) -> DataFrame:
    """Predict demand at each 15-minute slot of a forecast for stations common to both targets.

    ``forecast`` holds one response's 672 rows from ``fill_forecast_gaps``, one per weekly slot.
    """
    ticks = sequence(lit(0), lit(clock.SLOTS_PER_WEEK - 1))
    station_slots = (
        common_stations(serving)
        .withColumn("tick", explode(ticks))
        .withColumns(clock.weekday_and_slot(col("tick")))
    )
    time = col("time_15min")
    forecast = forecast.withColumns(
        {"month": month(time), **clock.weekday_and_slot(clock.timestamp_to_tick(time))}
    )
    slot_baselines = station_slots.join(
        pivot_targets(serving).hint("merge"), list(POINT_KEY), "left"
    )
    model_inputs = slot_baselines.join(
        broadcast(forecast), ["dayofweek", "slot_of_day"]
    )
    return predict_targets(model_inputs, models).select(
        "station_name",
        "time_15min",
        clock.slot_label(col("slot_of_day")).alias("time_label"),
        "forecast_id",
        *[bround(f"{target}_prediction", 3).alias(target) for target in TARGETS],
    )
