"""Nullable flags and duration calculations.

A flag is 1, 0, or null when it can't be evaluated, so its average is the rate among the rows that can be evaluated.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.functions import ColumnOrName, as_column


def is_one_of(col: ColumnOrName, choices: Sequence[str]) -> Column:
    """Return a flag that is 1 if the value is in ``choices``."""
    return as_column(col).isin(*choices).cast("int")


def is_at_most(col: ColumnOrName, limit: int) -> Column:
    """Return a flag that is 1 if the value is less than or equal to ``limit``."""
    return (as_column(col) <= limit).cast("int")


def met_deadline(actual: ColumnOrName, deadline: ColumnOrName) -> Column:
    """Return a flag that is 1 if ``actual <= deadline``. Pass dates to compare by day, or timestamps by second."""
    return (as_column(actual) <= as_column(deadline)).cast("int")


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, or null if ``end`` is before ``start``."""
    start, end = as_column(start), as_column(end)
    return F.when(start <= end, F.date_diff(end.cast("date"), start.cast("date")))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of seconds between two timestamps, negative if ``end`` is before ``start``."""
    return (as_column(end) - as_column(start)).cast("bigint")
