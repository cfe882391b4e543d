"""Upserts and deletes on plain Parquet.

Each batch writes only its changed rows to a new directory, with sign 1 for an upsert and -1 for a retraction. Reads
resolve each key to its latest version. A directory is committed once its marker file exists, so readers never see a
partial batch, and existing files are never modified in place.

Large directories are bucketed by key hash. Lookups repartition the batch's key hashes to match those buckets, so
shuffle size scales with the batch rather than the table.
"""

import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waybill.operators.dedupe import latest_per_key
from waybill.operators.joins import null_safe_join, key_hashes, prefilter_by_keys
from waybill.operators.layout import max_buckets
from waybill.operators.stacking import union_all
from waybill.sources.buckets import read_buckets, write_buckets
from waybill.sources.files import TABLE_COMPRESSION, NewFolder, StoragePath
from waybill.sources.inputs import empty_dataframe
from waybill.sources.scratch import cached

SNAPSHOT_INTERVAL = 50

# Target bucket size, and the threshold above which a directory is bucketed.
BUCKET_BYTES = 64 * 2**20

SIGN_COLUMN = "_sign"
BATCH_COLUMN = "_batch"
_COMMIT_MARKER = "_COMMITTED"
_CHANGES, _SNAPSHOT = "changes", "snapshot"
_FOLDER_NAME_PATTERN = re.compile(r"(\d+)-([a-z]+)-(?:(\d+)buckets-)?[0-9a-f]+")


class _Folder(NamedTuple):
    batch: int
    kind: str
    buckets: int
    location: str


class KeyedTable:
    """A single-writer table with one row per key, updated in numbered batches. Key comparisons are null-safe.

    Replaying the last batch is a no-op, which makes the table an exactly-once sink for ``foreachBatch``. A full
    snapshot is written every ``snapshot_every`` batches to limit read amplification. ``found_by`` lists the key columns
    used for lookups and defaults to all of them. If ``expires`` is set, :meth:`expire` runs before each snapshot, so
    callers must not request changes older than the previous snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = SNAPSHOT_INTERVAL,
        found_by: Sequence[str] | None = None,
        expires: bool = False,
    ) -> None:
        self.spark = spark
        self.keys = list(keys)
        self._found_by = list(found_by or keys)
        self._root = StoragePath(spark, location)
        self._stored_schema = f"{schema}, {SIGN_COLUMN} int, {BATCH_COLUMN} bigint"
        self._stored_type = StructType.fromDDL(self._stored_schema)
        self._snapshot_every = snapshot_every
        self._expires = expires
        self._made: dict[str, NewFolder] = {}
        self.columns = [
            name
            for name in self._stored_type.names
            if name not in (SIGN_COLUMN, BATCH_COLUMN)
        ]
        self.values = [name for name in self.columns if name not in keys]

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 for a new table."""
        return next((folder.batch for folder in self._newest_first()), -1)

    def read(self) -> DataFrame:
        """Return the current rows. Only keys changed since the last snapshot need to be deduplicated."""
        folders = self._live_folders()
        df = self._scan(folders[-1:])
        if len(folders) > 1:
            changes_df = self._scan(folders[:-1])
            unchanged_df = null_safe_join(
                df, changes_df.select(self.keys), self.keys, "left_anti"
            )
            df = unchanged_df.unionByName(self._newest_rows(changes_df))
        return self._present(df)

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in ``rows``."""
        return self._present(self._newest_rows(self._versions(rows, self.keys)))

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return the rows of :meth:`matching` plus any others with the same hash. The caller must compare the keys.

        Only hashes of the lookup keys are shuffled, never the keys themselves.
        """
        unbucketed_df, *bucketed_dfs = self._narrowed(rows)
        # Apply the same filter to every directory, or a stale version could be mistaken for the latest.
        hashes = key_hashes(rows, self._found_by, self._stored_type)
        unbucketed_df = unbucketed_df.join(
            hashes, F.xxhash64(*self._found_by) == F.col("_hash"), "left_semi"
        )
        return self._present(
            self._newest_rows(union_all([unbucketed_df, *bucketed_dfs]))
        )

    def changes(self, since: int) -> DataFrame:
        """Return the upserts and retractions from batch ``since`` onward, including the sign column."""
        folders = []
        for folder in self._newest_first():
            if folder.batch < since:
                break
            if folder.kind == _CHANGES:
                folders.append(folder)
        return self._scan(folders).drop(BATCH_COLUMN)

    def upsert(
        self, batch_id: int, rows: DataFrame, delete_if: Column | None = None
    ) -> None:
        """Upsert ``rows``, which must be unique by key. Where ``delete_if`` is true, delete the key instead."""
        sign = F.lit(1) if delete_if is None else F.when(delete_if, -1).otherwise(1)
        self._commit(batch_id, rows.withColumn(SIGN_COLUMN, sign))

    def merge(self, batch_id: int, source_df: DataFrame, merge_expr: Column) -> None:
        """Merge each key's incoming rows with its existing row, using the aggregate ``merge_expr`` to resolve values.

        Replaced rows are recorded as retractions, so downstream aggregates can subtract them using :meth:`changes`.
        """
        with cached(source_df.select(self.columns)) as incoming_df:
            # An existing row with no incoming match resolves to itself and produces no change.
            existing_df = self.candidates(incoming_df).withColumn(
                "_stored", F.struct(*self.values)
            )
            merged_df = (
                incoming_df.unionByName(existing_df, allowMissingColumns=True)
                .groupBy(self.keys)
                .agg(merge_expr.alias("_winner"), F.max("_stored").alias("_stored"))
                .withColumn(
                    "_winner", F.struct(*[f"_winner.{name}" for name in self.values])
                )
            )
            signed_df = merged_df.filter("NOT _winner <=> _stored").select(
                *self.keys,
                F.stack(F.lit(2), F.lit(1), "_winner", F.lit(-1), "_stored").alias(
                    SIGN_COLUMN, "_row"
                ),
            )
            self._commit(
                batch_id,
                signed_df.filter(F.isnotnull("_row")).select(
                    *self.keys, "_row.*", SIGN_COLUMN
                ),
            )

    def obsolete_folders(self) -> list[str]:
        """List the directories that the current rows no longer depend on, for retention cleanup."""
        live_folders = self._live_folders()
        live_paths = {folder.location for folder in live_folders}
        older_folders = (
            folder
            for folder in self._listed()
            if live_folders and folder.batch < live_folders[0].batch
        )
        return [
            folder.location
            for folder in older_folders
            if folder.location not in live_paths
        ]

    def expire(self) -> None:
        """Delete obsolete directories written by this instance. Those from earlier runs are left in place."""
        for location in self._made.keys() & self.obsolete_folders():
            self._made.pop(location).remove()

    def _versions(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return all stored versions matching ``rows`` on ``columns``, which must include the lookup keys."""
        return null_safe_join(
            union_all(self._narrowed(rows)),
            rows.select(columns).distinct(),
            columns,
            "left_semi",
        )

    def _narrowed(self, rows: DataFrame) -> list[DataFrame]:
        """Return candidate versions: all unbucketed data (possibly unfiltered), then each bucketed directory's."""
        folders, bucketed_dfs = self._live_folders(), []
        if bucketed_folders := [folder for folder in folders if folder.buckets]:
            hashes = key_hashes(rows, self._found_by, self._stored_type)
            schema = f"{self._stored_schema}, _hash bigint"
            for folder in bucketed_folders:
                stored_df = read_buckets(
                    self.spark, folder.location, schema, "_hash", folder.buckets
                )
                lookup_df = hashes.repartition(folder.buckets, "_hash")
                bucketed_dfs.append(
                    stored_df.join(lookup_df, "_hash", "left_semi").drop("_hash")
                )
        unbucketed_df = prefilter_by_keys(
            self._scan([f for f in folders if not f.buckets]), rows, self._found_by
        )
        return [unbucketed_df, *bucketed_dfs]

    def _commit(self, batch_id: int, signed_df: DataFrame) -> None:
        last_batch_id = self.last_batch()
        if batch_id < last_batch_id:
            raise ValueError(
                f"{self._root.location} is at batch {last_batch_id} and can't go back to batch {batch_id}"
            )
        if batch_id > last_batch_id:
            self._write(batch_id, _CHANGES, signed_df)
        if len(self._live_folders()) > self._snapshot_every:
            if self._expires:
                self.expire()
            self._write(
                batch_id, _SNAPSHOT, self.read().withColumn(SIGN_COLUMN, F.lit(1))
            )

    def _write(self, batch_id: int, kind: str, signed_df: DataFrame) -> None:
        """Write and commit a directory. Size is only known after writing, so large output is rewritten in buckets."""
        folder = NewFolder(self._root, f"{batch_id:012d}-{kind}")
        writer = (
            signed_df.withColumn(BATCH_COLUMN, F.lit(batch_id))
            .to(self._stored_type)
            .write
        )
        writer.parquet(folder.location, "append", compression=TABLE_COMPRESSION)
        size_bytes = StoragePath(self.spark, folder.location).size()
        if size_bytes > BUCKET_BYTES:
            num_buckets = min(
                math.ceil(size_bytes / BUCKET_BYTES), max_buckets(self.spark)
            )
            unbucketed_folder = folder
            folder = NewFolder(
                self._root, f"{batch_id:012d}-{kind}-{num_buckets}buckets"
            )
            df = self.spark.read.schema(self._stored_type).parquet(
                unbucketed_folder.location
            )
            write_buckets(
                df.withColumn("_hash", F.xxhash64(*self._found_by)),
                folder.location,
                "_hash",
                num_buckets,
            )
            unbucketed_folder.remove()
        (StoragePath(self.spark, folder.location) / _COMMIT_MARKER).touch()
        self._made[folder.location] = folder

    def _listed(self) -> Iterator[_Folder]:
        for name in sorted(self._root.child_names(), reverse=True):
            if match := _FOLDER_NAME_PATTERN.fullmatch(name):
                yield _Folder(
                    int(match[1]),
                    match[2],
                    int(match[3] or 0),
                    (self._root / name).location,
                )

    def _newest_first(self) -> Iterator[_Folder]:
        return (
            folder
            for folder in self._listed()
            if (StoragePath(self.spark, folder.location) / _COMMIT_MARKER).exists()
        )

    def _live_folders(self) -> list[_Folder]:
        """Return committed directories, newest first, through the latest snapshot (or all if there is none)."""
        live_folders = []
        for folder in self._newest_first():
            live_folders.append(folder)
            if folder.kind == _SNAPSHOT:
                break
        return live_folders

    def _scan(self, folders: Sequence[_Folder]) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, self._stored_schema)
        return self.spark.read.schema(self._stored_type).parquet(
            *[folder.location for folder in folders]
        )

    def _newest_rows(self, versions_df: DataFrame) -> DataFrame:
        return latest_per_key(versions_df, self.keys, [BATCH_COLUMN, SIGN_COLUMN])

    def _present(self, rows: DataFrame) -> DataFrame:
        return rows.filter(F.col(SIGN_COLUMN) == 1).select(self.columns)


class RowSet(KeyedTable):
    """An append-only table of distinct rows, which needs no deduplication on read."""

    def __init__(
        self, spark: SparkSession, location: str, schema: str, **options
    ) -> None:
        super().__init__(
            spark, location, schema, StructType.fromDDL(schema).names, **options
        )

    def read(self) -> DataFrame:
        return self._present(self._scan(self._live_folders()))

    def add(self, batch_id: int, rows: DataFrame) -> None:
        """Deduplicate ``rows`` and insert those not already in the table."""
        with cached(rows.distinct()) as df:
            self.upsert(
                batch_id,
                null_safe_join(
                    df, self._versions(df, self.keys), self.keys, "left_anti"
                ),
            )

    def related(self, rows: DataFrame) -> DataFrame:
        """Return stored rows matching ``rows`` on the lookup keys, each with the ID of the batch that inserted it."""
        return self._versions(rows, self._found_by).drop(SIGN_COLUMN)
