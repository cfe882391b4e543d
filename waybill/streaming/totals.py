"""Persisted incremental aggregates with support for retractions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.sources.keyed_table import SIGN_COLUMN, KeyedTable
from waybill.sources.scratch import cached


class RunningTotals:
    """Maintains a row count (``rows``) per key, plus a ``_sum`` and a non-null ``_count`` for each measure.

    ``keys`` and ``measures`` map column names to the SQL types in which they are stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Mapping[str, str],
        measures: Mapping[str, str],
    ) -> None:
        columns = {**keys, "rows": "bigint"}
        for name, data_type in measures.items():
            columns |= {f"{name}_sum": data_type, f"{name}_count": "bigint"}
        self._measures = list(measures)
        self._table = KeyedTable(
            spark,
            location,
            ", ".join(map(" ".join, columns.items())),
            list(keys),
            expires=True,
        )

    def read(self) -> DataFrame:
        """Return the totals for every key with a nonzero row count."""
        return self._table.read()

    def adjust(self, batch_id: int, changelog: DataFrame) -> None:
        """Add rows with sign 1 and retract rows with sign -1. Delete keys whose row count drops to zero."""
        sign, table = F.col(SIGN_COLUMN), self._table
        delta_exprs = {"rows": sign}
        for name in self._measures:
            delta_exprs[f"{name}_sum"] = sign * F.zeroifnull(name)
            delta_exprs[f"{name}_count"] = sign * F.isnotnull(name).cast("int")
        has_nonzero_delta = F.greatest(*[F.col(name) != 0 for name in table.values])
        with cached(
            self._sum(changelog.withColumns(delta_exprs)).filter(has_nonzero_delta)
        ) as deltas:
            flagged_deltas = deltas.withColumn("_moved", F.lit(True))
            combined_df = flagged_deltas.unionByName(
                table.candidates(deltas), allowMissingColumns=True
            )
            totals = self._sum(combined_df, F.bool_or("_moved").alias("_moved")).filter(
                "_moved"
            )
            table.upsert(batch_id, totals, delete_if=F.col("rows") == 0)

    def _sum(self, df: DataFrame, *extra_aggs: Column) -> DataFrame:
        return df.groupBy(self._table.keys).agg(
            *[F.sum(name).alias(name) for name in self._table.values], *extra_aggs
        )
