"""Parse export strings into typed values. Invalid input becomes null instead of failing the job.

Spark's casts accept more formats than the exports allow (unpadded dates, time zone suffixes, non-ASCII digits), so
each cast is guarded by a regex. Results are independent of the session time zone and ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.functions import ColumnOrName, as_column
from waybill.functions.money import AMOUNT_TYPE

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" \d\d:\d\d:\d\d"
_INTEGER_PATTERN = r"\s*[+-]?\d+\s*"
_MANTISSA_PATTERN = r"\s*[+-]?(?:\d++\.?\d*+|\.\d+)"
_NUMBER_PATTERN = _MANTISSA_PATTERN + r"(?:[eE][+-]?\d+)?\s*"
_BOUNDED_EXPONENT_NUMBER_PATTERN = _MANTISSA_PATTERN + r"(?:[eE][+-]?0*\d{1,3})?\s*"


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a valid timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format as ``timestamp_ntz``."""
    return _cast_if_matches(text, _TIMESTAMP_PATTERN, "timestamp_ntz")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def parse_date_part(text: ColumnOrName) -> Column:
    """Parse the first ten characters of a datetime string as a date, ignoring the rest."""
    return parse_date(F.substring(text, 1, 10))


def parse_int(text: ColumnOrName) -> Column:
    """Parse digits with an optional sign as a 32-bit integer, ignoring surrounding whitespace."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "int")


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a monetary amount, rounded half up to cents. Exponents are allowed; commas and currency symbols are not."""
    # Even try_cast raises on a decimal with a huge exponent. Such a value either overflows or underflows to zero.
    zero_on_underflow = F.when(
        _cast_if_matches(text, _NUMBER_PATTERN, "double") == 0, 0
    )
    return F.coalesce(
        _cast_if_matches(text, _BOUNDED_EXPONENT_NUMBER_PATTERN, AMOUNT_TYPE),
        zero_on_underflow,
    )


def parse_finite(text: ColumnOrName) -> Column:
    """Parse a decimal number as a double. Return null for ``NaN``, infinities and values that overflow."""
    number = _cast_if_matches(text, _NUMBER_PATTERN, "double")
    return F.when(F.abs(number) < float("inf"), number)


def parse_label(text: ColumnOrName) -> Column:
    """Normalize a label, such as an order status, by trimming spaces and lowercasing it."""
    return F.lower(F.trim(text))
