"""Window specs. Each partition is sorted in one task, so use them only on bounded partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec


def cumulative_window(
    partition_by: Sequence[str], *order_by: Column | str
) -> WindowSpec:
    """Return a window from the start of the partition through the current row."""
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def preceding_window(
    partition_by: Sequence[str], *order_by: Column | str
) -> WindowSpec:
    """Return a window over all preceding rows in the partition, excluding the current row."""
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
