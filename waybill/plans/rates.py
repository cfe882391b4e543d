"""Incremental exchange rate loading from the feed, with snapshot fallback and snapshot export."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.periods import Period
from waybill.model.rates import RATE_COLUMNS, RATE_KEY, deduplicate_rates, select_rates
from waybill.settings import RATE_PERIOD
from waybill.sources import rate_feed
from waybill.sources.files import StoragePath
from waybill.sources.inputs import RATE_SCHEMA
from waybill.sources.warehouse import MergeReport, Warehouse

log = logging.getLogger(__name__)

RATE_TABLE = "bronze_fx_rates"
RATE_TABLE_SCHEMA = (
    f"{RATE_SCHEMA}, _source string, _ingested_at timestamp, load_no int"
)

# The values of the rate table's _source column.
FEED_LABEL = "API"
SNAPSHOT_LABEL = "repo CSV"


class RateSource(NamedTuple):
    """Exchange rates with their source label and, if the feed was not used, the fallback reason."""

    rates: DataFrame
    label: str
    fallback_reason: str | None = None


def build_feed_source(responses: DataFrame) -> RateSource:
    """Build a rate source from feed responses, keeping the latest rate per currency and date."""
    return RateSource(
        deduplicate_rates(rate_feed.parse_responses(responses)), FEED_LABEL
    )


def choose_source(
    spark: SparkSession, feed_location: str, snapshot_location: str
) -> RateSource:
    """Return the feed source, or fall back to the snapshot if the feed is missing or all responses are rejected.

    An unreadable file counts as a rejected response. A feed with no rates, as on a holiday, is valid and doesn't
    trigger a fallback.
    """
    if StoragePath(spark, feed_location).exists():
        responses, unreadable = rate_feed.readable_responses(spark, feed_location)
        rejected = rate_feed.log_rejections(responses) + len(unreadable)
        if not rejected or rejected < responses.count() + len(unreadable):
            return build_feed_source(responses)
        reason = f"all {rejected} responses in {feed_location} were rejected, {len(unreadable)} as unreadable files"
    else:
        reason = f"{feed_location} does not exist"
    if not StoragePath(spark, snapshot_location).exists():
        raise FileNotFoundError(
            f"no exchange rates: {reason}, and {snapshot_location} is missing"
        )
    log.warning("falling back to the rate snapshot: %s", reason)
    return RateSource(
        rate_feed.read_snapshots(spark, snapshot_location).distinct(),
        SNAPSHOT_LABEL,
        reason,
    )


def load_rates(
    warehouse: Warehouse,
    source: RateSource,
    currencies: Sequence[str] | None = None,
    period: Period = RATE_PERIOD,
    load_no: int | None = None,
) -> MergeReport:
    """Insert the period's rates after each currency's high-water mark, and report source and inserted row counts.

    Stored rates are immutable because reported revenue depends on them, so revised and backdated rates are ignored.
    ``load_no`` tags the inserted rows and defaults to the highest stored load number plus one.
    """
    warehouse.create_if_absent(RATE_TABLE, RATE_TABLE_SCHEMA)
    stored_rates = warehouse.read(RATE_TABLE)
    if load_no is None:
        load_no = stored_rates.agg(F.zeroifnull(F.max("load_no"))).first()[0] + 1
    high_water_marks = stored_rates.groupBy("currency").agg(
        F.max("rate_date").alias("latest_stored")
    )
    new_rates = (
        select_rates(source.rates, period, currencies)
        .join(high_water_marks, "currency", "left")
        .filter("latest_stored IS NULL OR rate_date > latest_stored")
        .select(*RATE_COLUMNS)
    )
    log.info("rate load %d reads from: %s", load_no, source.label)
    audit_columns = {
        "_source": F.lit(source.label),
        "_ingested_at": F.current_timestamp(),
        "load_no": F.lit(load_no),
    }
    return warehouse.insert_new(
        RATE_TABLE, new_rates.withColumns(audit_columns), RATE_KEY
    )


def export_snapshots(
    responses: DataFrame,
    location: str,
    currencies: Sequence[str] | None = None,
    period: Period = RATE_PERIOD,
) -> None:
    """Write the feed's published rates for a period as fallback snapshots for later loads."""
    rate_feed.write_snapshots(
        select_rates(build_feed_source(responses).rates, period, currencies), location
    )
