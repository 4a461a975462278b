from datetime import date

from pyspark.sql.functions import coalesce, col, when

from stationflow.functions import clock
from stationflow.settings import Period
from tests.helpers import sorted_rows


def test_tick_to_split_uses_first_matching_period_and_references_tick_once(spark):
    periods = [Period.month(str(month), 2025, month) for month in (3, 1, 2, 7, 12)]
    periods.append(Period("overlap", date(2025, 3, 20), date(2025, 4, 2)))
    start = (date(2024, 12, 30).toordinal() - 1) * clock.SLOTS_PER_DAY
    tick = col("tick")
    ticks_df = spark.range(start, start + 370 * clock.SLOTS_PER_DAY).selectExpr(
        "int(id) AS tick"
    )
    ticks_df = ticks_df.union(spark.createDataFrame([(None,), (0,)], "tick int"))
    expected = coalesce(
        *[when(clock.in_period(tick, period), period.split) for period in periods]
    )
    pairs = sorted_rows(
        ticks_df.select(clock.tick_to_split(tick, periods), expected).distinct()
    )
    assert pairs == [
        (name, name) for name in (None, *sorted(period.split for period in periods))
    ]
    assert str(clock.tick_to_split(tick, periods)).count("tick") == 1
