"""Equi-joins for large tables with skewed keys.

Spark splits a skewed join partition only when both inputs come directly from a shuffle and no downstream operator
relies on the join's partitioning. A plain join to a table just grouped by the same key reuses that partitioning, which
disables skew handling, as does grouping by the key afterwards. A null-safe join is partitioned by different
expressions, so it shares no partitioning with upstream or downstream aggregations.

Null keys are excluded by a predicate that references both sides. A filter on one side would be pushed down to that
side's scan, preventing the rest of the query from reusing the scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waybill.operators.sizes import estimated_bytes

# Below this size, shuffling the table is faster than counting the batch.
MIN_PREFILTER_BYTES = 16 * 2**20

# The hashes of this many keys take 32 MB, and about 200 MB as a broadcast table.
MAX_BROADCAST_KEYS = 4_000_000

_OTHER_KEY = "_other_key"


def lookup(rows: DataFrame, table: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join ``rows`` to a ``table`` that is unique on ``key``, allowing skew join splitting. Null keys never match."""
    return rows.join(
        table.withColumnRenamed(key, _OTHER_KEY), _is_same_key(key), how
    ).drop(_OTHER_KEY)


def lookup_in_place(
    rows: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join like :func:`lookup`, without shuffling a side already partitioned by ``key``. Skew is not handled."""
    lookup_df = table.withColumnRenamed(key, _OTHER_KEY)
    join_condition = F.col(key) == F.col(_OTHER_KEY)
    if how == "inner":
        # With an inner join, Spark would infer a not-null filter and push it down to the table's scan.
        return (
            rows.join(lookup_df, join_condition, "right")
            .dropna(subset=[key, _OTHER_KEY])
            .drop(_OTHER_KEY)
        )
    return rows.join(lookup_df, join_condition, how).drop(_OTHER_KEY)


def null_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys``, treating nulls as equal. Allows skew join splitting like :func:`lookup`."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def prefilter_by_keys(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop stored rows that cannot match the batch, to reduce the shuffle in a subsequent join.

    Only the batch's key hashes are broadcast, after checking its row count. Filtering is skipped if the table is small
    or the batch exceeds the limit. False positives are always possible, so the exact join must still follow.
    """
    if (
        estimated_bytes(stored_df) < MIN_PREFILTER_BYTES
        or batch_df.count() > MAX_BROADCAST_KEYS
    ):
        return stored_df
    hashes = key_hashes(batch_df, keys, stored_df.schema)
    return stored_df.join(
        F.broadcast(hashes), F.xxhash64(*keys) == F.col("_hash"), "left_semi"
    )


def key_hashes(
    batch_df: DataFrame, keys: Sequence[str], stored_schema: StructType
) -> DataFrame:
    """Return each distinct key ``_hash``, casting to the stored types first because hashes depend on the data type."""
    cast_keys = [F.col(key).try_cast(stored_schema[key].dataType) for key in keys]
    return batch_df.select(F.xxhash64(*cast_keys).alias("_hash")).distinct()


def _is_same_key(key: str) -> Column:
    left_key = F.col(key)
    right_key = F.col(_OTHER_KEY)
    return left_key.eqNullSafe(right_key) & F.coalesce(left_key, right_key).isNotNull()
