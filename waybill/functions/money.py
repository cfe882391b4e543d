"""Money types, sums and currency conversion."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.functions import ColumnOrName, as_column

AMOUNT_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(22,2)"


def to_euro(amount: ColumnOrName, rate_per_eur: ColumnOrName) -> Column:
    """Convert an amount to EUR, rounded half up to cents. Return null if the rate is zero or the result overflows."""
    return F.try_divide(amount, rate_per_eur).try_cast(AMOUNT_TYPE)


def prorate(
    amount: ColumnOrName, weight: ColumnOrName, total_weight: ColumnOrName
) -> Column:
    """Compute ``amount * weight / total_weight`` with exact half-up rounding to cents.

    Inputs must be non-negative. The result is null if ``total_weight`` is zero.
    """
    total_weight = F.nullifzero(total_weight)
    cents = F.call_function(
        "div",
        as_column(amount) * as_column(weight) * 200 + total_weight,
        total_weight * 2,
    )
    return (cents.cast("decimal(20,0)") / 100).cast(TOTAL_TYPE)


def total(amount: ColumnOrName) -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def zero_if_null(amount: ColumnOrName) -> Column:
    """Replace null with zero and cast to ``TOTAL_TYPE``."""
    return F.zeroifnull(amount).cast(TOTAL_TYPE)


def total_or_zero(amount: ColumnOrName) -> Column:
    """Return the exact sum of the non-null amounts, or zero if there are none."""
    return zero_if_null(F.sum(amount))
