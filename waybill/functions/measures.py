"""Aggregates and ratios, with the rounding that the KPI tables use."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.functions import ColumnOrName, as_column

RATE_PLACES = 4
MEAN_PLACES = 2

# 2^14 registers give a standard error of 0.8% and use at most 16 kB per sketch.
_HLL_LG_CONFIG_K = 14


def flag_rate(flag: ColumnOrName) -> Column:
    """Return the fraction of non-null flags that are 1, or null if there are no non-null flags."""
    return F.round(F.avg(flag), RATE_PLACES)


def misses(flag: ColumnOrName) -> Column:
    """Count the rows where the flag is 0."""
    return F.count_if(as_column(flag) == 0)


def mean(col: ColumnOrName) -> Column:
    """Return the mean of the non-null values, rounded to two decimal places."""
    return F.round(F.avg(col), MEAN_PLACES)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int = RATE_PLACES
) -> Column:
    """Return a rounded rate or mean from pre-aggregated totals, or null if the denominator is zero."""
    return F.round(F.try_divide(numerator, denominator), scale)


def distinct_sketch(col: ColumnOrName) -> Column:
    """Build a mergeable HyperLogLog sketch of non-null values, hashed first because the sketch skips empty strings."""
    col = as_column(col)
    return F.hll_sketch_agg(F.when(col.isNotNull(), F.xxhash64(col)), _HLL_LG_CONFIG_K)
