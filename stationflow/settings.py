"""Bike network constants and modelling periods shared by all jobs."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

TIME_ZONE = "America/Toronto"
SEED = 42

# Computed doubles are rounded to this many decimals before they are compared or ranked, so that
# results do not depend on floating-point summation order.
DECIMALS = 9

DEPARTURE = "departure"
ARRIVAL = "arrival"
TARGETS = (DEPARTURE, ARRIVAL)

TRAIN = "train"
VAL = "val"
TEST = "test"
SPLITS = (TRAIN, VAL, TEST)
LATER_SPLITS = (VAL, TEST)


@dataclass(frozen=True)
class Period:
    """A local date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    split: str
    start: date
    end: date

    @classmethod
    def month(cls, split: str, year: int, month: int) -> "Period":
        return cls(
            split, date(year, month, 1), date(year + month // 12, month % 12 + 1, 1)
        )


TRAIN_PERIOD = Period(TRAIN, date(2024, 1, 1), date(2025, 1, 1))
BACKTEST_YEAR = 2025
BACKTEST_PERIOD = Period(
    "backtest", date(BACKTEST_YEAR, 1, 1), date(BACKTEST_YEAR + 1, 1, 1)
)
PERIODS = (
    TRAIN_PERIOD,
    Period.month(VAL, BACKTEST_YEAR, 5),
    Period.month(TEST, BACKTEST_YEAR, 10),
)

# Trip data is complete for this period, so an absence of trips means zero demand.
OBSERVED_PERIOD = Period("observed", date(2024, 1, 1), date(2026, 1, 1))


def periods_for_splits(splits: Iterable[str]) -> tuple[Period, ...]:
    """Return the modelling periods for the given split names."""
    selected_splits = validate_choices("split", splits, SPLITS)
    return tuple(period for period in PERIODS if period.split in selected_splits)


def validate_choices(
    kind: str, names: Iterable[str], allowed: Iterable[str]
) -> tuple[str, ...]:
    """Return ``names`` in the order of ``allowed``, raising ``ValueError`` for unknown names."""
    names, allowed = set(names), tuple(allowed)
    if unknown := sorted(names.difference(allowed)):
        raise ValueError(
            f"unknown {kind}: {', '.join(unknown)}; choose from {', '.join(allowed)}"
        )
    return tuple(name for name in allowed if name in names)
