"""Date and time expressions in the network's local time zone.

Jobs measure time in *ticks*: 15-minute intervals of local wall-clock time since Monday 0001-01-01.
Every day has 96 ticks, even across DST transitions, so weekday and slot can be derived by division.
None of these expressions depends on the session time zone.
"""

import math
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    date_from_unix_date,
    expr,
    floor,
    format_string,
    from_utc_timestamp,
    get,
    lit,
    month,
    split,
    timestamp_millis,
    unix_date,
    unix_millis,
    when,
    year,
)

from stationflow.settings import DECIMALS, TIME_ZONE, Period

SLOT_MINUTES = 15
SLOTS_PER_DAY = 96
SLOTS_PER_WEEK = 7 * SLOTS_PER_DAY

_SLOT_MILLIS = SLOT_MINUTES * 60_000
_DAY_MILLIS = SLOTS_PER_DAY * _SLOT_MILLIS
_DAYS_BEFORE_1970 = date(1970, 1, 1).toordinal() - 1
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def _floor_div(value: Column, divisor: int) -> Column:
    return floor(value / divisor).cast("int")


def epoch_to_local_millis(epoch_millis: Column) -> Column:
    """Convert Unix epoch milliseconds to local milliseconds since tick 0."""
    local_ts = from_utc_timestamp(timestamp_millis(epoch_millis), TIME_ZONE)
    return unix_millis(local_ts) + _DAYS_BEFORE_1970 * _DAY_MILLIS


def millis_to_timestamp(millis: Column) -> Column:
    return expr(_ORIGIN) + millis * expr("INTERVAL '0.001' SECOND")


def millis_to_tick(millis: Column) -> Column:
    return _floor_div(millis, _SLOT_MILLIS)


def timestamp_to_tick(timestamp: Column) -> Column:
    """Return the tick that contains a local timestamp."""
    return _floor_div((timestamp - expr(_ORIGIN)).cast("long"), SLOT_MINUTES * 60)


def tick_to_timestamp(tick: Column) -> Column:
    """Return the local timestamp at the start of a tick."""
    return expr(_ORIGIN) + tick * expr(f"INTERVAL '{SLOT_MINUTES}' MINUTE")


def tick_to_date(tick: Column) -> Column:
    return date_from_unix_date(_floor_div(tick, SLOTS_PER_DAY) - _DAYS_BEFORE_1970)


def date_to_tick(day: Column) -> Column:
    """Return the first tick of a date."""
    return (unix_date(day) + _DAYS_BEFORE_1970) * SLOTS_PER_DAY


def local_date(timestamp: Column) -> Column:
    """Return the date of a timestamp in the network's time zone."""
    return tick_to_date(millis_to_tick(epoch_to_local_millis(unix_millis(timestamp))))


def tick_to_month(tick: Column) -> Column:
    return month(tick_to_date(tick))


def weekday_and_slot(tick: Column) -> dict[str, Column]:
    """Return the weekday (Monday is 0) and the 15-minute slot of the day."""
    return {
        "dayofweek": _floor_div(tick % SLOTS_PER_WEEK, SLOTS_PER_DAY),
        "slot_of_day": tick % SLOTS_PER_DAY,
    }


def count_cycle_occurrences(
    offset: Column, n_ticks: Column, cycle_length: int
) -> Column:
    """Count the occurrences of cycle position ``offset`` in ``n_ticks`` consecutive ticks."""
    return ceil((n_ticks - offset) / cycle_length)


def cyclical_slot_encoding(slot: Column) -> dict[str, Column]:
    """Encode the slot as sine and cosine features, so that 23:45 is adjacent to 00:00."""
    angles = [2 * math.pi * index / SLOTS_PER_DAY for index in range(SLOTS_PER_DAY)]

    def build_lookup(trig_fn) -> Column:
        values = ", ".join(f"{trig_fn(angle):z.{DECIMALS}f}D" for angle in angles)
        return get(expr(f"array({values})"), slot)

    return {"slot_sin": build_lookup(math.sin), "slot_cos": build_lookup(math.cos)}


def slot_label(slot: Column) -> Column:
    """Format the start time of a slot as ``HH:MM``."""
    minutes = slot * SLOT_MINUTES
    return when(
        slot.isNotNull(),
        format_string("%02d:%02d", _floor_div(minutes, 60), minutes % 60),
    )


def month_label(day: Column) -> Column:
    """Format a date or local timestamp as ``YYYY-MM``."""
    return format_string("%04d-%02d", year(day), month(day))


def week_label(tick: Column) -> Column:
    """Return the start date (Monday) of a tick's week as a string."""
    return tick_to_date(tick - tick % SLOTS_PER_WEEK).cast("string")


def is_in_dates(date_col: str, dates: Iterable[date]) -> Column:
    """Check whether column ``date_col`` is in ``dates``, which may hold thousands of values."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(dates))
    return expr(f"`{date_col}` IN ({literals})") if literals else lit(False)


def in_period(tick: Column, period: Period) -> Column:
    start, end = (
        (day.toordinal() - 1) * SLOTS_PER_DAY for day in (period.start, period.end)
    )
    return (tick >= start) & (tick < end)


def tick_to_split(tick: Column, periods: Sequence[Period]) -> Column:
    """Return the split name of the first period containing a tick, or null if there is none.

    Uses a lookup array indexed by day. With one condition for each of a dozen periods, the code
    that Spark generates for a scan becomes too large for the JVM to compile.
    """
    min_date = min(period.start for period in periods)
    period_indices = [-1] * max(
        (max(period.end for period in periods) - min_date).days, 1
    )
    for index, period in reversed(list(enumerate(periods))):
        for day in range((period.start - min_date).days, (period.end - min_date).days):
            period_indices[day] = index
    lookup = split(lit(",".join(map(str, period_indices))), ",").cast("array<int>")
    period_index = get(
        lookup, _floor_div(tick, SLOTS_PER_DAY) - (min_date.toordinal() - 1)
    )
    return get(lit([period.split for period in periods]), period_index)
