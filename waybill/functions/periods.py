"""Date ranges and week and month helpers."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.functions import ColumnOrName, as_column


@dataclass(frozen=True)
class Period:
    """A date range with inclusive start and end dates."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the period ends on {self.end}, before it starts on {self.start}"
            )

    @property
    def days(self) -> int:
        """The number of days in the period."""
        return (self.end - self.start).days + 1

    @property
    def months(self) -> int:
        """The number of calendar months that overlap the period."""
        return (
            12 * (self.end.year - self.start.year)
            + self.end.month
            - self.start.month
            + 1
        )

    def contains(self, date_col: ColumnOrName) -> Column:
        """Return whether the date is within the period, or null if the date is null."""
        return as_column(date_col).between(self.start, self.end)


def start_of_week(date_col: ColumnOrName) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_col, "week")


def start_of_month(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def to_month_index(date_col: ColumnOrName) -> Column:
    """Convert a date to a sequential month index, for month differences and window range frames."""
    return F.year(date_col) * 12 + F.month(date_col)
