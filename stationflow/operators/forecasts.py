"""Parse raw JSON responses into gap-filled seven-day weather forecasts at 15-minute intervals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    forall,
    from_json,
    get,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    md5,
    posexplode,
    rint,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from stationflow.functions import clock
from stationflow.functions.clock import SLOTS_PER_DAY, SLOTS_PER_WEEK
from stationflow.functions.numbers import round_for_comparison
from stationflow.functions.rules import first_failure_reason, all_rules_pass
from stationflow.functions.series import carried, interpolated, zero_filled
from stationflow.functions.text import parse_decimal, parse_minute
from stationflow.operators.joins import lookup
from stationflow.schemas import WEATHER, fields

# Default values used when a response is rejected.
FALLBACK_WEATHER = {
    "temperature_2m": 20.0,
    "precipitation": 0.0,
    "wind_speed_10m": 10.0,
    "relative_humidity_2m": 60.0,
    "weather_code": 0.0,
}
UNKNOWN_CONDITION = "Unknown weather condition"

_INTERPOLATED = ("temperature_2m", "wind_speed_10m", "relative_humidity_2m")
_GAP_NAMES = ("temperature", "precipitation", "wind", "humidity", "code")
# Read array elements as strings so that one malformed value does not invalidate the rest.
_BODY = f"struct<minutely_15 struct<{fields(('time', *WEATHER), 'array<string>')}>, seal string>"


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so Spark does not inline it into each filter."""
    return explode(array(expr))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add the parsed ``series`` and ``times``, and a ``reject_reason`` for invalid responses."""
    # from_json ignores trailing content after a complete value, but rejects it inside an array.
    # Append the body's hash as a sentinel to detect a body that closes the array early.
    body_hash = md5("body")
    wrapped_body = concat(lit("["), "body", lit(',{"seal":"'), body_hash, lit('"}]'))
    parsed = col("parsed")
    series = col("series")
    times = col("times")
    length_checks = {
        name: array_size(series[name]) == array_size(times) for name in WEATHER
    }
    rules = {
        "failed_fetch": col("http_status") < 400,
        "bad_body": series.isNotNull(),
        "bad_arrays": all_rules_pass(length_checks),
        "bad_time": forall(times, lambda time: time.isNotNull()),
    }
    objects = from_json(wrapped_body, f"array<{_BODY}>", {"allowSingleQuotes": "false"})
    is_one_value = (array_size(parsed) == 2) & (get(parsed, 1)["seal"] == body_hash)
    return (
        responses.withColumn("parsed", _evaluate_once(objects))
        .withColumn(
            "series", _evaluate_once(when(is_one_value, get(parsed, 0)["minutely_15"]))
        )
        .withColumn("times", _evaluate_once(transform(series["time"], parse_minute)))
        .withColumn("reject_reason", first_failure_reason(rules))
        .drop("parsed")
    )


def unusable_responses(responses: DataFrame) -> DataFrame:
    """Return rejected responses with their original columns and ``reject_reason``."""
    validated = parse_responses(responses).select(*responses.columns, "reject_reason")
    return validated.filter(col("reject_reason").isNotNull())


def forecast_rows(responses: DataFrame) -> DataFrame:
    """Explode valid responses to one row per array position, without sorting or resampling."""
    values = [get(name, "position").alias(name) for name in WEATHER]
    return (
        parse_responses(responses)
        .filter(isnull("reject_reason"))
        .withColumns(
            {name: transform(f"series.{name}", parse_decimal) for name in WEATHER}
        )
        .select(
            "forecast_id",
            *WEATHER,
            posexplode("times").alias("position", "forecast_time"),
        )
        .select("forecast_id", "position", "forecast_time", *values)
    )


def _extract_known_points(responses: DataFrame) -> DataFrame:
    """Extract each weather variable's non-null (tick, value) points within the forecast week.

    The week starts at ``first_tick``, the midnight before the fetch. Each tick uses the first entry
    whose timestamp matches exactly, and is omitted if that value is null or the response invalid.
    """
    first_tick = col("first_tick")
    sorted_entries = col("placed")

    def to_entry(time: Column, position: Column) -> Column:
        tick = clock.timestamp_to_tick(time)
        return struct(
            time.alias("time"), position.alias("position"), tick.alias("tick")
        )

    def is_valid_entry(entry: Column, index: Column) -> Column:
        time, tick = entry["time"], entry["tick"]
        in_week = (tick >= first_tick) & (tick < first_tick + SLOTS_PER_WEEK)
        is_duplicate = time.eqNullSafe(get(sorted_entries, index - 1)["time"])
        return in_week & (time == clock.tick_to_timestamp(tick)) & ~is_duplicate

    def extract_points(name: str) -> Column:
        def to_point(entry: Column) -> Column:
            value = parse_decimal(get(f"series.{name}", entry["position"]))
            return struct(entry["tick"].alias("tick"), value.alias("value"))

        return F.filter(
            transform(sorted_entries, to_point), lambda x: x["value"].isNotNull()
        )

    valid_times = when(isnull("reject_reason"), col("times")).otherwise(array())
    return (
        parse_responses(responses)
        .withColumn(
            "first_tick", clock.date_to_tick(clock.local_date(col("fetched_at")))
        )
        .withColumn("placed", sort_array(transform(valid_times, to_entry)))
        .withColumn("placed", F.filter(sorted_entries, is_valid_entry))
        .select(
            "forecast_id",
            "fetched_at",
            first_tick,
            isnotnull("reject_reason").alias("fallback_used"),
            *[extract_points(name).alias(name) for name in WEATHER],
        )
    )


def gap_audit(responses: DataFrame) -> DataFrame:
    """Report each response's missing value counts and whether it falls back to the defaults."""
    fallback = col("fallback_used")
    gaps = {
        f"missing_{label}": when(fallback, 0).otherwise(SLOTS_PER_WEEK - size(name))
        for label, name in zip(_GAP_NAMES, WEATHER, strict=True)
    }
    first_date = clock.tick_to_date(col("first_tick")).alias("first_date")
    return (
        _extract_known_points(responses)
        .select(
            "forecast_id",
            first_date,
            fallback,
            *[n.alias(name) for name, n in gaps.items()],
        )
        .withColumn("missing_total", sum(map(col, gaps)))
    )


def fill_forecast_gaps(responses: DataFrame) -> DataFrame:
    """Expand each response independently to a gap-filled week of 672 rows, without a shuffle.

    Temperature, wind and humidity are interpolated, precipitation is zero-filled, and the weather
    code is forward-filled.
    """
    start = col("first_tick")
    end = col("first_tick") + SLOTS_PER_WEEK
    slot = col("slot")
    fill_methods = dict.fromkeys(_INTERPOLATED, interpolated)
    fill_methods |= {"precipitation": zero_filled, "weather_code": carried}
    filled_arrays = {
        name: fill(col(name), start, end) for name, fill in fill_methods.items()
    }
    slot_values = {
        name: when(col("fallback_used"), default).otherwise(get(name, slot))
        for name, default in FALLBACK_WEATHER.items()
    }
    rounded = {name: round_for_comparison(col(name)) for name in _INTERPOLATED}
    rounded["weather_code"] = rint(coalesce("weather_code", lit(0.0))) + 0.0
    return (
        _extract_known_points(responses)
        .withColumns(filled_arrays)
        .withColumn("slot", explode(sequence(lit(0), lit(SLOTS_PER_WEEK - 1))))
        .withColumns(
            {"time_15min": clock.tick_to_timestamp(start + slot), **slot_values}
        )
        .withColumns(rounded)
        .select("forecast_id", "fetched_at", "time_15min", *WEATHER, "fallback_used")
    )


def latest_response(responses: DataFrame) -> DataFrame:
    """Return the latest response, even if it failed, so only its body is parsed downstream."""
    last_id = responses.agg(
        F.max(struct("fetched_at", "forecast_id"))["forecast_id"]
    ).first()[0]
    return responses.filter(col("forecast_id") == last_id)


def latest_response_per_day(responses: DataFrame) -> DataFrame:
    """Return the latest response for each local date, even if it failed."""
    latest_id = F.max(struct("fetched_at", "forecast_id"))["forecast_id"].alias(
        "forecast_id"
    )
    # One row per calendar day, so it is safe to broadcast.
    latest_per_day = responses.groupBy(clock.local_date(col("fetched_at"))).agg(
        latest_id
    )
    return responses.join(broadcast(latest_per_day), "forecast_id", "left_semi")


def latest_forecast_per_slot(forecasts: DataFrame) -> DataFrame:
    """Return the most recently fetched forecast row for each 15-minute slot."""
    row = struct("fetched_at", "forecast_id", *WEATHER)
    latest = forecasts.groupBy("time_15min").agg(F.max(row).alias("row"))
    return latest.select("time_15min", "row.*")


def forecast_errors(responses: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute forecast bias, MAE and RMSE by lead time in days and weather variable.

    Only values present in a response and matched by an observation count; gaps are not filled.
    """
    variables = [name for name in WEATHER if name != "weather_code"]
    observed = readings.select("weather_time", "values.*")
    predicted = (
        _extract_known_points(responses)
        .unpivot(["forecast_id", "first_tick"], variables, "variable", "points")
        .select("forecast_id", "first_tick", "variable", inline_outer("points"))
        .withColumn("weather_time", clock.tick_to_timestamp(col("tick")))
    )
    join_keys = ["weather_time", "variable"]
    error = col("value") - col("recorded")
    observed = observed.unpivot(
        "weather_time", variables, "variable", "recorded"
    ).dropna()
    days_ahead = ((col("tick") - col("first_tick")) / SLOTS_PER_DAY).cast("int")
    return (
        lookup(predicted, observed, join_keys, spread_by=["forecast_id"], how="inner")
        .groupBy(days_ahead.alias("days_ahead"), "variable")
        .agg(
            count(error).alias("n_values"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        )
    )


def label_conditions(forecasts: DataFrame, codes: DataFrame) -> DataFrame:
    """Add an integer ``code`` and a human-readable ``label`` to the output of ``forecast_rows``."""
    rounded = rint("weather_code")
    code = when((rounded >= -(2.0**63)) & (rounded < 2.0**63), rounded).cast("bigint")
    code_lookup = codes.select(col("weather_code").alias("code"), "description")
    description = coalesce("description", lit(UNKNOWN_CONDITION))
    return (
        lookup(
            forecasts.withColumn("code", code),
            code_lookup,
            ["code"],
            spread_by=["forecast_id"],
        )
        .withColumn(
            "label", concat(col("code").cast("string"), lit(" - "), description)
        )
        .drop("description")
    )
