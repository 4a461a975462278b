"""Gap filling and aggregation for short time series, stored as arrays to avoid a shuffle.

``points`` is an array of structs with distinct ``tick`` and non-null ``value``, sorted by tick.
Each fill function returns one value per tick from ``start`` (inclusive) to ``end`` (exclusive).
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    concat,
    flatten,
    get,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

type _Stretch = Callable[[Column, Column, Column], Column]


def _fill_gaps(
    points: Column,
    start: Column,
    end: Column,
    pad_value: Column,
    fill_segment: _Stretch,
) -> Column:
    """Expand each point with ``fill_segment(value, next_value, length)`` to form a dense array.

    Ticks before the first point are filled with ``pad_value``.
    """

    def expand_point(point: Column, index: Column) -> Column:
        next_point = get(points, index + 1)
        value = point["value"]
        length = coalesce(next_point["tick"], end) - point["tick"]
        segment = fill_segment(value, next_point["value"], length)
        return when(length == 1, array(value)).otherwise(segment)

    padding = array_repeat(pad_value, coalesce(get(points, 0)["tick"], end) - start)
    return concat(padding, flatten(transform(points, expand_point)))


def zero_filled(
    points: Column, start: Column, end: Column, value_type: str = "double"
) -> Column:
    zero = lit(0).cast(value_type)

    def fill_segment(value: Column, _: Column, length: Column) -> Column:
        return concat(array(value), array_repeat(zero, length - 1))

    return _fill_gaps(points, start, end, zero, fill_segment)


def carried(points: Column, start: Column, end: Column) -> Column:
    """Forward-fill gaps and backfill before the first point. Empty input yields all nulls."""

    def fill_segment(value: Column, _: Column, length: Column) -> Column:
        return array_repeat(value, length)

    return _fill_gaps(points, start, end, get(points, 0)["value"], fill_segment)


def interpolated(points: Column, start: Column, end: Column) -> Column:
    """Interpolate linearly, padding edges with the nearest value. Empty input yields all nulls."""

    def fill_segment(value: Column, next_value: Column, length: Column) -> Column:
        delta = coalesce(next_value, value) - value
        return transform(
            sequence(lit(0), length - 1), lambda n: value + delta * n / length
        )

    return _fill_gaps(points, start, end, get(points, 0)["value"], fill_segment)


def sum_by_cycle_position(counts: Column, cycle_length: int) -> Column:
    """Sum the values of a dense series by index modulo ``cycle_length``."""
    return transform(
        sequence(lit(0), least(size(counts), lit(cycle_length)) - 1),
        lambda offset: aggregate(
            sequence(offset, size(counts) - 1, lit(cycle_length)),
            lit(0).cast("long"),
            lambda acc, index: acc + get(counts, index),
        ),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return get(transform(array(value), func), 0)


def sum_points_by_cycle_position(
    points: Column, start: Column, n_ticks: Column, cycle_length: int
) -> Column:
    """Compute ``sum_by_cycle_position`` directly on sparse points, treating gaps as zero."""

    def to_cycle_position(point: Column) -> Column:
        offset = (point["tick"] - start) % cycle_length
        return struct(offset.alias("tick"), point["value"].alias("value"))

    def sum_by_tick(sorted_points: Column) -> Column:
        def get_tick(index: Column) -> Column:
            return get(sorted_points, index)["tick"]

        def sum_group(group_start: Column, end: Column) -> Column:
            total = aggregate(
                sequence(group_start, end - 1),
                lit(0).cast("long"),
                lambda acc, index: acc + get(sorted_points, index)["value"],
            )
            return struct(get_tick(group_start).alias("tick"), total.alias("value"))

        def sum_groups(bounds: Column) -> Column:
            ends = F.slice(bounds, 2, size(bounds))
            return transform(
                ends, lambda end, index: sum_group(get(bounds, index), end)
            )

        indices = sequence(lit(0), size(sorted_points))
        return _evaluate_once(
            F.filter(indices, lambda i: ~get_tick(i).eqNullSafe(get_tick(i - 1))),
            sum_groups,
        )

    sums = _evaluate_once(sort_array(transform(points, to_cycle_position)), sum_by_tick)
    length = least(n_ticks, lit(cycle_length))
    return _evaluate_once(
        sums, lambda totals: zero_filled(totals, lit(0), length, "bigint")
    )
