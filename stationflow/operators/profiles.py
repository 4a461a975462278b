"""Weekly demand profiles and historical-average baselines from the training period.

A baseline is not a lag feature. It is the station's mean training demand at the same or an earlier
slot of the week. If the training period has no such rows, it falls back to the time-of-day mean,
then the station mean, then the network mean.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, grouping, lit, pmod, struct, when

from stationflow.cluster import materialize
from stationflow.functions import clock
from stationflow.functions.clock import SLOTS_PER_DAY, SLOTS_PER_WEEK
from stationflow.functions.series import (
    sum_by_cycle_position,
    sum_points_by_cycle_position,
)
from stationflow.operators.panel import Panel, expand_weeks, first_week
from stationflow.schemas import (
    BASELINE_SHIFTS,
    BASELINES,
    CYCLE,
    COORDINATES,
    STATION_KEY,
)
from stationflow.settings import TRAIN

SERVING_KEY = (*STATION_KEY, "dayofweek", "slot_of_day")
SERVING_VALUES = (*COORDINATES, *CYCLE, *BASELINES)

_CYCLES = {"weekly_sums": SLOTS_PER_WEEK, "daily_sums": SLOTS_PER_DAY}
_PROFILE = ("train_start", "train_rows", "train_sum", *_CYCLES)


def station_profiles(panel: Panel, n_tasks: int | None = None) -> DataFrame:
    """Sum each training series by slot of week and slot of day, indexed from ``train_start``."""
    aliases = {
        "train_start": "first_tick",
        "train_rows": "n_rows",
        "train_sum": "demand_sum",
    }
    weekly = sum_points_by_cycle_position(
        col("counts"), col("first_tick"), col("n_rows"), SLOTS_PER_WEEK
    )
    return (
        panel.only(TRAIN)
        .spread_series(n_tasks)
        .withColumn("weekly_sums", weekly)
        .drop("counts")
        .withColumn(
            "daily_sums", sum_by_cycle_position(col("weekly_sums"), SLOTS_PER_DAY)
        )
        .withColumns({name: col(source) for name, source in aliases.items()})
    )


def _network_totals(training: Panel) -> dict[str, Column]:
    """Return the training row count and total demand for each row's target, or null if absent."""
    network = lit(None).cast("array<bigint>")
    for span in training.spans:
        if span.split == TRAIN:
            totals = lit([span.n_rows, span.demand_sum])
            network = when(col("target") == span.target, totals).otherwise(network)
    return {"network_rows": network[0], "network_sum": network[1]}


def _join_training_profiles(panel: Panel, training: Panel) -> DataFrame:
    """Add station and network training totals to the dense series of ``panel``."""
    # Dense rows are recomputed on every pass. Materialize the small profiles to compute them once.
    materialized = materialize(
        station_profiles(training).select(*STATION_KEY, *_PROFILE)
    )
    # Co-partition both sides while still sparse, so the join needs no further shuffle.
    profiles = materialized.repartition(panel.n_tasks, *STATION_KEY)
    return (
        panel.dense_series()
        .join(profiles.hint("merge"), list(STATION_KEY), "left")
        .withColumns(_network_totals(training))
    )


def _leave_one_out_group(total: Column, n_rows: Column, exclude: Column) -> Column:
    """Build group stats, leaving out the current row if ``exclude`` is 1; null if none remain."""
    group = struct(
        total.alias("total"), exclude.alias("own"), (n_rows - exclude).alias("n_rows")
    )
    return when(n_rows > exclude, group)


def _station_groups(training: Panel, shift: int, is_train: Column) -> Iterator[Column]:
    """Yield a station's fallback groups for one baseline, from finest to coarsest.

    A shifted group still contains the current row if the shift is a multiple of its cycle length.
    """
    min_ticks = min(
        (span.n_ticks for span in training.spans if span.split == TRAIN), default=0
    )
    n_rows = col("train_rows")
    for sums, cycle in _CYCLES.items():
        offset = pmod(col("tick") - col("train_start") - shift, lit(cycle))
        exclude = is_train if shift % cycle == 0 else lit(0)
        yield _leave_one_out_group(
            get(sums, offset),
            clock.count_cycle_occurrences(offset, n_rows, cycle),
            exclude,
        )
        if min_ticks >= 2 * cycle:
            # Every group has at least two rows, so none ends up empty and no fallback is needed.
            return
    yield _leave_one_out_group(col("train_sum"), n_rows, is_train)


def _baseline_means(demand: Column) -> dict[str, Column]:
    """Convert the group stats in each baseline column to a leave-one-out mean."""
    return {
        name: (col(f"{name}.total") - col(f"{name}.own") * demand)
        / col(f"{name}.n_rows")
        for name in BASELINES
    }


def baseline_rows(
    panel: Panel, training: Panel, station_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return dense ``panel`` rows with cyclical slot features and four baselines from ``training``.

    To prevent target leakage, training rows exclude their own demand and no baseline uses demand
    from after the training period. ``station_columns`` are evaluated once per series and may use
    the training totals ``train_rows``, ``train_sum``, ``network_rows`` and ``network_sum``.
    """
    is_train = (col("split") == TRAIN).cast("int")
    zero = lit(0)
    network = col("network_sum"), col("network_rows")
    fallback = coalesce(
        _leave_one_out_group(*network, is_train),
        _leave_one_out_group(*network, zero),
        _leave_one_out_group(zero, lit(1), zero),
    )
    groups = {
        name: coalesce(*_station_groups(training, shift, col("own")), "last_resort")
        for name, shift in BASELINE_SHIFTS.items()
    }
    series = _join_training_profiles(panel, training).withColumns(
        {"own": is_train, "last_resort": fallback, **(station_columns or {})}
    )
    week = (
        first_week(series)
        .withColumns(groups | clock.cyclical_slot_encoding(col("slot_of_day")))
        .drop(*_PROFILE, "network_rows", "network_sum", "own", "last_resort")
    )
    return expand_weeks(week).withColumns(_baseline_means(col("demand")))


def serving_baselines(
    panel: Panel, station_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Build the inference lookup table, with one row per target, station, weekday and slot.

    ``station_columns`` are added as in ``baseline_rows``.
    """
    zero = lit(0)
    extra = dict(station_columns or {})
    groups = {
        name: coalesce(*_station_groups(panel, shift, zero))
        for name, shift in BASELINE_SHIFTS.items()
    }
    return (
        first_week(
            station_profiles(panel)
            .withColumns(_network_totals(panel))
            .withColumns(extra)
        )
        .withColumns(groups | clock.cyclical_slot_encoding(col("slot_of_day")))
        .withColumns(_baseline_means(zero))
        .select(*SERVING_KEY, *SERVING_VALUES, *extra)
    )


def profile_stats(panel: Panel) -> DataFrame:
    """Return training demand sums and row counts at the four baseline aggregation levels."""
    offset = col("tick") - col("train_start")
    slot_stats = first_week(station_profiles(panel)).select(
        *SERVING_KEY,
        get("weekly_sums", offset).alias("demand_sum"),
        clock.count_cycle_occurrences(offset, col("train_rows"), SLOTS_PER_WEEK).alias(
            "n_rows"
        ),
    )
    levels = [SERVING_KEY, (*STATION_KEY, "slot_of_day"), STATION_KEY, ("target",)]
    level = (
        when(grouping("station_name") == 1, "overall")
        .when(grouping("slot_of_day") == 1, "station")
        .when(grouping("dayofweek") == 1, "station_slot")
        .otherwise("station_weekday_slot")
    )
    return (
        slot_stats.groupingSets([list(columns) for columns in levels], *SERVING_KEY)
        .agg(
            level.alias("level"),
            *[F.sum(name).alias(name) for name in ("demand_sum", "n_rows")],
        )
        .select("target", "level", *SERVING_KEY[1:], "demand_sum", "n_rows")
    )
