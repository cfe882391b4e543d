"""Queries that run the source readers against an input directory or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from waybill.model.marketplace import Source, open_marketplace
from waybill.sources import rate_feed
from waybill.sources.exports import with_provenance


def rate_feed_parse(spark: SparkSession, source: Source) -> DataFrame:
    """Parse daily rates from the landed feed responses. Malformed files are skipped and logged with a reason."""
    responses_df = open_marketplace(spark, source).read("rate_feed_files")
    rate_feed.log_rejections(responses_df)
    return rate_feed.parse_responses(responses_df)


def rate_feed_rejects(spark: SparkSession, source: Source) -> DataFrame:
    """The feed responses that were rejected and why: the list of files to fetch again."""
    return rate_feed.rejected_responses(
        open_marketplace(spark, source).read("rate_feed_files")
    )


def ingest_provenance(spark: SparkSession, source: Source) -> DataFrame:
    """Return the change feed with each row's source file and load time, as it would be stored in bronze."""
    return with_provenance(open_marketplace(spark, source).read("order_changes"))
