"""Exchange rate filtering, deduplication and forward-filling, and conversion to EUR."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.money import to_euro
from waybill.functions.periods import Period
from waybill.operators.dedupe import latest_per_key
from waybill.operators.timeseries import forward_fill
from waybill.settings import RATE_PERIOD, SALES_CURRENCY

RATE_KEY = ("rate_date", "currency")
RATE_COLUMNS = (*RATE_KEY, "rate_per_eur")


def select_rates(
    rates: DataFrame, period: Period, currencies: Sequence[str] | None = None
) -> DataFrame:
    """Filter rates to a period and, optionally, to the given currencies."""
    in_period = rates.filter(period.contains("rate_date"))
    return (
        in_period
        if currencies is None
        else in_period.filter(F.col("currency").isin(*currencies))
    )


def deduplicate_rates(fetched_rates: DataFrame) -> DataFrame:
    """Deduplicate overlapping feed responses, keeping the most recently fetched rate per currency and date."""
    return latest_per_key(
        fetched_rates, RATE_KEY, ["fetched_at", "file_name", "rate_per_eur"]
    ).select(*RATE_COLUMNS)


def forward_fill_rates(rates: DataFrame) -> DataFrame:
    """Forward-fill rates within each currency's date range, so weekends and holidays use the last published rate."""
    return forward_fill(rates, ["currency"], "rate_date", "rate_per_eur")


def daily_sales_rates(rates: DataFrame, period: Period = RATE_PERIOD) -> DataFrame:
    """The filled series of the sales currency: at most one row per day of the period."""
    return forward_fill_rates(select_rates(rates, period, [SALES_CURRENCY])).drop(
        "currency"
    )


def with_rate(
    df: DataFrame, daily_rates: DataFrame, output_col: str = "fx_brl_per_eur"
) -> DataFrame:
    """Add the exchange rate for each row's ``purchase_date``, or null for dates outside the rate series.

    ``daily_rates`` comes from :func:`daily_sales_rates`, so the rate period bounds its size and it can be broadcast.
    """
    rate_lookup = daily_rates.select(
        F.col("rate_date").alias("purchase_date"),
        F.col("rate_per_eur").alias(output_col),
    )
    return df.join(F.broadcast(rate_lookup), "purchase_date", "left")


def with_euro_amounts(items: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Add the purchase date's exchange rate, and price and freight in EUR. Amounts are rounded to cents per item."""
    return with_rate(items, daily_rates).withColumns(
        {
            f"{amount}_eur": to_euro(f"{amount}_brl", "fx_brl_per_eur")
            for amount in ("price", "freight")
        }
    )
