"""Ordered window functions that can be evaluated across the slices of a group.

Measures are passed to a ``Scan``. Regular groups only use ``within``, the plain Spark window
function. The other three fields support hot groups, which are range partitioned into slices.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    nvl2,
    when,
    zeroifnull,
)

Value = Column | str

PRECEDING_FRAME = (Window.unboundedPreceding, -1)
CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Measure:
    """A window function that can be evaluated slice by slice.

    Attributes:
        within: Evaluates the function over an ordered window of rows.
        summary: Aggregates one slice, given a column that increases with the row order.
        carry: Computes the carry from other slices, given the summaries and their ordered window.
        combine: Computes the final value from the ``within`` result, the carry and the row window.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column, WindowSpec], Column]


def previous(value: Value) -> Measure:
    """Return the previous row's value (lag), or null for a group's first row."""
    return Measure(
        within=lambda window: lag(value).over(window),
        summary=lambda order: max_by(value, order),
        carry=lambda last, window: lag(last).over(window),
        combine=lambda local, carry, window: nvl2(
            lag(lit(1)).over(window), local, carry
        ),
    )


def following(value: Value) -> Measure:
    """Return the next row's value (lead), or null for a group's last row."""
    return Measure(
        within=lambda window: lead(value).over(window),
        summary=lambda order: min_by(value, order),
        carry=lambda first, window: lead(first).over(window),
        combine=lambda local, carry, window: nvl2(
            lead(lit(1)).over(window), local, carry
        ),
    )


def running_sum(value: Value) -> Measure:
    """Return the cumulative sum of a non-null integer value, including the current row."""
    return Measure(
        within=lambda window: F.sum(value).over(window.rowsBetween(*CUMULATIVE_FRAME)),
        summary=lambda order: F.sum(value),
        carry=lambda sums, window: F.sum(sums).over(
            window.rowsBetween(*PRECEDING_FRAME)
        ),
        combine=lambda local, carry, window: local + zeroifnull(carry),
    )


def running_count(condition: Column) -> Measure:
    """Return the cumulative count of rows matching the condition, including the current row."""
    return running_sum(when(condition, 1).otherwise(0))


def position() -> Measure:
    """Return the 1-based row number within the group."""
    return running_sum(lit(1))


def running_max(value: Value, *, inclusive: bool = True) -> Measure:
    """Return the cumulative maximum, including the current row if ``inclusive``."""
    frame = CUMULATIVE_FRAME if inclusive else PRECEDING_FRAME
    return Measure(
        within=lambda window: F.max(value).over(window.rowsBetween(*frame)),
        summary=lambda order: F.max(value),
        carry=lambda maxima, window: F.max(maxima).over(
            window.rowsBetween(*PRECEDING_FRAME)
        ),
        combine=lambda local, carry, window: greatest(local, carry),
    )


def group_sum(value: Value) -> Measure:
    """Return the group total. Use alongside a running sum; otherwise prefer ``Scan.totals``."""
    return Measure(
        within=lambda window: F.sum(value).over(window.rowsBetween(*UNBOUNDED_FRAME)),
        summary=lambda order: F.sum(value),
        carry=lambda sums, window: F.sum(sums).over(
            window.rowsBetween(*UNBOUNDED_FRAME)
        ),
        combine=lambda local, carry, window: coalesce(carry, local),
    )
