"""Manage a schema of Parquet tables in the session catalog.

Parquet has no transactions, so a schema supports one writer at a time.
"""

import atexit
import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import NamedTuple

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from waybill.operators.dedupe import first_per_key
from waybill.operators.joins import null_safe_join, prefilter_by_keys
from waybill.operators.layout import Layout, choose_layout
from waybill.session import map_concurrently
from waybill.sources.files import TABLE_OPTIONS, StoragePath
from waybill.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)

_STAGING_SUFFIX = "_staging"

# The schema's releases directory, and the per-table directory of marker files for published releases.
_RELEASES = "releases"
_PUBLISHED = "_published"


@dataclass(frozen=True)
class TableDoc:
    """Table and column comments to store in the catalog."""

    comment: str | None = None
    columns: Mapping[str, str] = field(default_factory=dict)


class MergeReport(NamedTuple):
    """Input and inserted row counts for a merge."""

    offered: int
    inserted: int


class Warehouse:
    """Read and write the tables of one schema, creating the schema if it doesn't exist.

    Each table is written to a subdirectory of the same name under ``location``, which defaults to the schema location.
    A session without a metastore can therefore recover an earlier session's tables by opening the same location,
    although table comments and bucketing metadata are lost.
    """

    def __init__(
        self, spark: SparkSession, schema: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self.schema = schema
        ddl = "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:schema)"
        if location:
            spark.sql(
                f"{ddl} LOCATION :path",
                {"schema": schema, "path": StoragePath(spark, location).absolute()},
            )
        else:
            spark.sql(ddl, {"schema": schema})
        self.root = StoragePath(
            spark, location or spark.catalog.getDatabase(schema).locationUri
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty schema that is dropped when the application exits."""
        schema = f"scratch_{uuid.uuid4().hex}"
        atexit.register(_drop_schemas, spark, schema, schema + _STAGING_SUFFIX)
        return cls(spark, schema, create_scratch_folder(spark, "warehouse"))

    def name(self, table: str) -> str:
        """Return the schema-qualified table name."""
        return f"{self.schema}.{table}"

    def exists(self, table: str) -> bool:
        """Check whether the table is registered in the catalog."""
        return self.spark.catalog.tableExists(self.name(table))

    def comment(self, table: str) -> str | None:
        """Return the table comment from the catalog."""
        return self.spark.catalog.getTable(self.name(table)).description

    def read(self, table: str) -> DataFrame:
        """Read a table, registering it first if it exists in storage but not in the catalog."""
        if not self.exists(table) and (self.root / table).exists():
            latest_release = max(
                (self.root / table / _PUBLISHED).child_names(), default=None
            )
            base_dir = (
                self.root / _RELEASES / latest_release if latest_release else self.root
            )
            self.attach(table, (base_dir / table).location)
        return self.spark.table(self.name(table))

    def read_spread(self, table: str, layout: Layout) -> DataFrame:
        """Read a table, ignoring bucketing if the layout has hot keys so that no single task reads a skewed bucket."""
        df = self.read(table)
        return (
            self.spark.read.schema(df.schema).parquet(self._folder(table))
            if layout.hot_keys
            else df
        )

    def holds(self, table: str) -> bool:
        """Check whether the table exists in the catalog or in storage."""
        return self.exists(table) or (self.root / table).exists()

    def layout(self, table: str, key: str) -> Layout:
        """Choose a layout for the table, reusing its bucket count if it is already bucketed by ``key``."""
        df = self.read(table)
        details = self._details(table)
        return choose_layout(
            df,
            key,
            details["num_buckets"] if details.get("bucket_columns") == [key] else None,
        )

    def attach(
        self, table: str, location: str, schema: StructType | None = None
    ) -> None:
        """Register Parquet data as an external table. If ``schema`` is omitted, infer it and recover any partitions."""
        location = StoragePath(self.spark, location).absolute()
        self.spark.catalog.createTable(self.name(table), location, "parquet", schema)
        if schema is None and self._is_partitioned(table):
            self.spark.catalog.recoverPartitions(self.name(table))

    def create_if_absent(self, table: str, schema: StructType | str) -> None:
        """Create the table with the given schema if it doesn't exist, preserving any data already in its directory."""
        if not self.exists(table):
            (self.root / table).make_folder()
            self.attach(
                table,
                self._folder(table),
                StructType.fromDDL(schema) if isinstance(schema, str) else schema,
            )

    def replace(
        self,
        table: str,
        rows: DataFrame,
        doc: TableDoc | None = None,
        layout: Layout | None = None,
        partition_by: str | None = None,
    ) -> None:
        """Overwrite a table's data, schema and comments.

        The table is bucketed if ``layout`` specifies buckets. With ``partition_by``, it is partitioned by that column,
        which moves to the end of the schema. Large partitions are still written by multiple tasks.
        """
        doc = doc or TableDoc()
        for column, comment in doc.columns.items():
            rows = rows.withMetadata(column, {"comment": comment})
        writer = (
            rows.hint("rebalance", partition_by).write.partitionBy(partition_by)
            if partition_by
            else rows.write
        )
        if layout and layout.buckets:
            writer = writer.bucketBy(layout.buckets, layout.key).sortBy(layout.key)
        writer = writer.options(**TABLE_OPTIONS)
        writer.saveAsTable(
            self.name(table), "parquet", "overwrite", path=self._folder(table)
        )
        self._set_comment(table, doc.comment)

    def replace_all(
        self,
        tables: Mapping[str, DataFrame],
        docs: Mapping[str, TableDoc] | None = None,
        partition_by: str | None = None,
    ) -> None:
        """Overwrite several tables concurrently. The tables must not depend on each other."""

        def replace_table(table: str) -> None:
            self.replace(
                table, tables[table], (docs or {}).get(table), partition_by=partition_by
            )

        map_concurrently(self.spark, replace_table, tables)

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows to an existing table using the table's schema. Existing files are not modified."""
        rows.select(self.read(table).columns).write.insertInto(self.name(table))

    def insert_new(
        self, table: str, rows: DataFrame, keys: Sequence[str]
    ) -> MergeReport:
        """Insert one row for each key not already in the table, creating the table if needed.

        The merge is insert-only and idempotent, so it is safe to rerun, even after a partial failure. Only the key
        columns of the target table are read.
        """
        self.create_if_absent(table, rows.schema)
        existing_keys_df = self.read(table).select(*keys)
        num_input = rows.count()
        num_before = existing_keys_df.count()
        if num_input:
            candidate_keys_df = prefilter_by_keys(existing_keys_df, rows, keys)
            self.append(
                table,
                null_safe_join(
                    first_per_key(rows, keys), candidate_keys_df, keys, "left_anti"
                ),
            )
        num_after = self.read(table).count()
        log.info(
            "%s: %d rows offered, %d inserted, %d stored",
            table,
            num_input,
            num_after - num_before,
            num_after,
        )
        return MergeReport(num_input, num_after - num_before)

    def new_release(self) -> "Warehouse":
        """Create a staging warehouse in a new directory, for tables hidden from readers until :meth:`publish`."""
        release_dir = (
            self.root / _RELEASES / f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
        )
        return Warehouse(
            self.spark, self.schema + _STAGING_SUFFIX, release_dir.location
        )

    def publish(self, release: "Warehouse", table: str) -> None:
        """Point a table at a release's files without copying data. Running queries keep reading the previous files."""
        location = release._folder(table)
        staged_df = release.read(table)
        schema_matches = (
            self.exists(table) and self.read(table).schema == staged_df.schema
        )
        (self.root / table / _PUBLISHED / release.root.name).touch()
        sql_args = {"table": self.name(table)}
        # The catalog stores a location for each partition, so a partitioned table can't be relocated in one step.
        if schema_matches and not (
            self._is_partitioned(table) or release._is_partitioned(table)
        ):
            self.spark.sql(
                "ALTER TABLE IDENTIFIER(:table) SET LOCATION :path",
                {**sql_args, "path": location},
            )
        else:
            self.spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:table)", sql_args)
            # An empty partitioned table has no files to infer the schema from.
            self.attach(
                table, location, staged_df.schema if staged_df.isEmpty() else None
            )
        self._set_comment(table, release.comment(table))

    def _folder(self, table: str) -> str:
        return (self.root / table).absolute()

    def _details(self, table: str) -> dict:
        details_df = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:table) AS JSON", {"table": self.name(table)}
        )
        return json.loads(details_df.collect()[0][0])

    def _is_partitioned(self, table: str) -> bool:
        return bool(self._details(table).get("partition_columns"))

    def _set_comment(self, table: str, comment: str | None) -> None:
        if comment:
            self.spark.sql(
                "COMMENT ON TABLE IDENTIFIER(:table) IS :text",
                {"table": self.name(table), "text": comment},
            )


def _drop_schemas(spark: SparkSession, *schemas: str) -> None:
    """Drop scratch schemas so they don't accumulate in the metastore. Has no effect if the session has stopped."""
    with suppress(Py4JError, PySparkException, ConnectionError):
        for schema in schemas:
            spark.sql(f"DROP SCHEMA IF EXISTS {schema} CASCADE")
