"""Historical weather, as a single time series shared by all stations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    explode,
    get,
    greatest,
    last,
    lead,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    struct,
    unix_date,
    when,
)

from stationflow.functions import clock
from stationflow.functions.numbers import finite_or_null
from stationflow.functions.windows import cumulative_window
from stationflow.operators.joins import lookup
from stationflow.operators.ordering import with_rank
from stationflow.schemas import WEATHER
from stationflow.settings import PERIODS, Period


def archive_readings(archive: DataFrame) -> DataFrame:
    """Explode each response's parallel arrays into timestamped readings, keeping duplicates.

    Among duplicates, the first reading fetched has the highest ``precedence`` and takes priority.
    """
    position = col("position")
    weather_cols = [
        finite_or_null(get(f"hourly.{name}", position)).alias(name) for name in WEATHER
    ]
    return (
        archive.select("*", posexplode("hourly.time").alias("position", "time"))
        .filter(col("time").isNotNull())
        .select(
            "time",
            struct(bitwise_not("response_id"), -position).alias("precedence"),
            struct(*weather_cols).alias("values"),
        )
    )


def deduplicate_readings(archive: DataFrame) -> DataFrame:
    """Keep the highest-precedence ``values`` for each ``weather_time``, across all dates."""
    by_time = archive_readings(archive).groupBy(col("time").alias("weather_time"))
    return by_time.agg(max_by("values", "precedence").alias("values"))


def quarter_hour_weather(
    archive: DataFrame, periods: Sequence[Period] = PERIODS
) -> DataFrame:
    """Resample weather to 15-minute slots between each split's first and last readings.

    Each slot copies the latest reading as is: nulls stay null and precipitation is not prorated.
    """
    time = col("time")
    tick = col("tick")
    reading_tick = col("started")
    # Only one reading per slot remains, so the date range bounds the size of the window below.
    latest_readings = (
        archive_readings(archive)
        .withColumn("started", clock.timestamp_to_tick(time))
        .withColumn("split", clock.tick_to_split(reading_tick, periods))
        .filter(col("split").isNotNull())
        .groupBy(
            (
                reading_tick
                + (time > clock.tick_to_timestamp(reading_tick)).cast("int")
            ).alias("tick"),
            "split",
        )
        .agg(
            max_by("values", struct(time, "precedence")).alias("values"),
            F.max(reading_tick).alias("started"),
        )
    )
    end_tick = coalesce(
        lead(tick).over(Window.partitionBy("split").orderBy(tick)) - 1, reading_tick
    )
    return (
        latest_readings.withColumn("until", end_tick)
        .filter(tick <= col("until"))
        .select("split", explode(sequence(tick, "until")).alias("tick"), "values.*")
        .select("split", clock.tick_to_timestamp(tick).alias("time_15min"), *WEATHER)
    )


def align_weather(ticks: DataFrame, weather: DataFrame) -> DataFrame:
    """Join weather to a panel's ticks and forward-fill nulls in each weather column.

    Readings before a span are not carried into it. The date range bounds output and window sizes.
    """
    weather_by_tick = weather.select(
        clock.timestamp_to_tick(col("time_15min")).alias("tick"), *WEATHER
    )
    window = cumulative_window(["target", "split"], "tick")
    return ticks.join(weather_by_tick, "tick", "left").select(
        "target",
        "split",
        "tick",
        clock.tick_to_timestamp(col("tick")).alias("time_15min"),
        *[last(name, ignorenulls=True).over(window).alias(name) for name in WEATHER],
    )


def nearest_weather(
    df: DataFrame, archive: DataFrame, time_col: str, id_col: str
) -> DataFrame:
    """Add the nearest reading's ``weather_time`` and values to each row; ties use the earlier one.

    Intervals between consecutive readings are exploded to one row per day they overlap. Input rows
    are matched to their interval through an equi-join on the day, which avoids sorting them.
    """
    readings = deduplicate_readings(archive).withColumn("network", lit(0))
    readings = with_rank(readings, ["network"], ["weather_time"], "number")
    day = col("weather_time").cast("date")
    first_day, last_day = readings.agg(F.min(day), F.max(day)).first()

    rank = col("number")
    interval_id = col("gap")
    reading = struct("weather_time", "values.*")
    intervals = (
        readings.withColumn("gap", explode(array(rank - 1, rank)))
        .groupBy("gap")
        .agg(
            F.max(when(rank == interval_id, reading)).alias("before"),
            F.max(when(rank > interval_id, reading)).alias("after"),
            sequence(F.min(unix_date(day)), F.max(unix_date(day))).alias("days"),
        )
        .select(explode("days").alias("day"), "before", "after")
    )

    row_time = col(time_col)
    prev_time = col("before.weather_time")
    next_time = col("after.weather_time")
    clamped_day = least(greatest(row_time.cast("date"), lit(first_day)), lit(last_day))
    use_next = prev_time.isNull() | (next_time - row_time < row_time - prev_time)
    return (
        lookup(
            df.withColumn("day", unix_date(clamped_day)),
            intervals,
            ["day"],
            spread_by=[id_col],
        )
        .filter(
            (prev_time.isNull() | (prev_time <= row_time))
            & (next_time.isNull() | (row_time < next_time))
        )
        .withColumn("nearest", when(use_next, col("after")).otherwise(col("before")))
        .select(*df.columns, "nearest.*")
    )
