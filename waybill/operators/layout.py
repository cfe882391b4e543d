"""Skew-aware partitioning of a large child table, such as order items, by its parent key.

The table is deduplicated by its own key and joined on the parent key. One shuffle by the parent key serves both steps,
and tables bucketed by that key need no further shuffle. However, that shuffle would send all rows of a very large
parent, or all rows with a null key, to a single task. These hot keys are detected from row counts and handled
separately: their rows stay distributed and their few parent rows are broadcast. All other rows remain bucketed.
"""

import logging
import math
from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators.joins import lookup, lookup_in_place
from waybill.operators.sizes import estimated_bytes
from waybill.session import session_settings

log = logging.getLogger(__name__)

# Unless a table fills a few buckets of this size, profiling it costs more than a better layout saves. The saving
# depends only on the table, so the threshold does not keep growing with the session's shuffle partition count.
MIN_BUCKET_BYTES = 4 * 2**20
MIN_FILLED_BUCKETS = 4

# A single task sorts each bucket, in silver and again in gold. This many items and their orders take about 100 MB.
MAX_PARTITION_ROWS = 300_000

# A bucket is skewed if its row count exceeds this multiple of the mean bucket size.
MAX_IMBALANCE = 1.5

# A key in a skewed bucket is hot above this fraction of the mean bucket size, capping hot keys at 4x the bucket count.
HOT_KEY_MIN_SHARE = 0.25

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_AQE_INITIAL_PARTITIONS_CONF = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)


@dataclass(frozen=True)
class Layout:
    """Partitioning by parent ``key``, with an optional number of ``buckets`` and separately handled ``hot_keys``."""

    key: str
    buckets: int | None = None
    hot_keys: frozenset = frozenset()

    def in_parts(
        self,
        transform: Callable[..., DataFrame],
        rows: DataFrame,
        parents: DataFrame,
        unbucketed: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``transform(rows, parents, layout)`` to hot and regular keys separately, and union the results.

        Each subset gets its own layout. ``transform`` must only combine rows with the same key. A stored bucket is read
        by a single task, so for a bucketed table also pass an ``unbucketed`` read to use for the hot keys.
        """
        if not self.hot_keys:
            return transform(rows, parents, self)
        is_hot = F.isnull(self.key) | F.col(self.key).isin(
            [key for key in self.hot_keys if key is not None]
        )
        regular_df = transform(
            rows.filter(~is_hot),
            parents.filter(~is_hot),
            Layout(self.key, self.buckets),
        )
        return regular_df.unionByName(
            transform(
                (unbucketed or rows).filter(is_hot),
                parents.filter(is_hot),
                _HotKeyLayout(self.key),
            )
        )

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Repartition by key if there are buckets and no hot keys, so groupings that include the key avoid a shuffle."""
        return (
            rows.repartition(self.key) if self.buckets and not self.hot_keys else rows
        )

    def lookup(
        self, rows: DataFrame, parents: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join the rows to ``parents``, which has one row per key. The result is the same in every layout."""
        if self.hot_keys:
            return self.in_parts(
                lambda child_df, parent_df, layout: layout.lookup(
                    child_df, parent_df, how
                ),
                rows,
                parents,
            )
        return (lookup_in_place if self.buckets else lookup)(
            rows, parents, self.key, how
        )


class _HotKeyLayout(Layout):
    """Layout for hot-key rows. There is at most one parent row per hot key, so the parents are safe to broadcast."""

    def lookup(
        self, rows: DataFrame, parents: DataFrame, how: str = "left"
    ) -> DataFrame:
        return lookup(rows, F.broadcast(parents), self.key, how)


def choose_layout(
    rows: DataFrame, key: str, stored_buckets: int | None = None
) -> Layout:
    """Detect a large table's hot keys and choose its bucket count: the stored one, or one per shuffle partition.

    Profiling scans the key column and shuffles per-bucket counts. Only skewed buckets are then counted by key.
    """
    spark = rows.sparkSession
    num_buckets = stored_buckets or min(_shuffle_partitions(spark), max_buckets(spark))
    if estimated_bytes(rows) < min(num_buckets, MIN_FILLED_BUCKETS) * MIN_BUCKET_BYTES:
        return Layout(key, stored_buckets)
    bucket_expr = F.pmod(F.hash(key), F.lit(num_buckets))
    bucket_sizes = dict(rows.groupBy(bucket_expr).count().collect())
    mean_size = sum(bucket_sizes.values()) / num_buckets
    skewed_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > MAX_IMBALANCE * mean_size
    ]
    hot_key_counts = (
        rows.filter(bucket_expr.isin(skewed_buckets))
        .groupBy(key)
        .count()
        .filter(F.col("count") > HOT_KEY_MIN_SHARE * mean_size)
    )
    hot_keys = frozenset(value for value, _ in hot_key_counts.collect())
    log.info(
        "%d hot values of %s are set aside from %d buckets",
        len(hot_keys),
        key,
        num_buckets,
    )
    return Layout(key, num_buckets, hot_keys)


def scale_shuffle_partitions(*tables: DataFrame) -> AbstractContextManager:
    """Return a context manager that scales shuffle partitions, and thus new bucket counts, to the largest table.

    AQE coalesces small partitions but does not split aggregation partitions or stored buckets. With a fixed count,
    partitions grow with the table until every sort spills to disk. Large tables are counted, so pass materialized
    ones. The session's partition count is never lowered, and is restored on exit.
    """
    spark = tables[0].sparkSession
    row_counts = [
        df.count()
        for df in tables
        if estimated_bytes(df) >= MIN_FILLED_BUCKETS * MIN_BUCKET_BYTES
    ]
    num_partitions = min(
        math.ceil(max(row_counts, default=0) / MAX_PARTITION_ROWS), max_buckets(spark)
    )
    if num_partitions <= _shuffle_partitions(spark):
        return nullcontext()
    return session_settings(
        spark,
        dict.fromkeys(
            [_SHUFFLE_PARTITIONS_CONF, _AQE_INITIAL_PARTITIONS_CONF],
            str(num_partitions),
        ),
    )


def max_buckets(spark: SparkSession) -> int:
    """Return the maximum number of buckets allowed for a table."""
    return int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(
        spark.conf.get(_AQE_INITIAL_PARTITIONS_CONF, None)
        or spark.conf.get(_SHUFFLE_PARTITIONS_CONF)
    )
