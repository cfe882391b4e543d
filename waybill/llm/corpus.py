"""Shared Spark helpers for reading corpus tables, applying vectorised functions to text, and filtering documents."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waybill.llm.arrays import iter_batch_slices
from waybill.session import session_settings
from waybill.sources.inputs import input_location

ColumnValues = np.ndarray | pa.Array | list

# Bounds task memory, as vectorised code needs tens of bytes per byte of text. Individual texts are never split.
SLICE_BYTES = 2**20

# Executors and Python workers keep several buffers as large as the largest Arrow batch, long after its task has ended.
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * SLICE_BYTES

# A broadcast table of this many ids and hashes takes about 100 MB.
MAX_BROADCAST_DOCUMENTS = 1_000_000

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from a data directory."""
    return spark.read.schema(SCHEMAS[table]).parquet(input_location(data_dir, table))


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters, as all operators expect."""
    return F.make_valid_utf8(F.coalesce(column, F.lit(""))).alias(column)


def document_id() -> Column:
    """Cast ``doc_id`` from any integer type to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_hash() -> Column:
    """Hash ``text`` to distinguish documents with duplicate or null ids."""
    return F.xxhash64("text").alias("text_hash")


def map_slices(
    rows: DataFrame,
    func: Callable[..., Sequence[ColumnValues]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to the columns of each Arrow batch slice and build a DataFrame from the columns it returns.

    Slices are sized by the bytes in the last column, which must hold strings or lists. If the session has no explicit
    Arrow batch size, a small one is set. The setting isn't restored, because the result is evaluated lazily.
    """
    if rows.sparkSession.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        rows.sparkSession.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(
                _byte_sizes(batch.columns[-1]), slice_bytes
            ):
                columns = zip(
                    func(*batch[batch_slice].columns), arrow_schema.types, strict=True
                )
                yield pa.record_batch(
                    [pa.array(values, dtype) for values, dtype in columns],
                    schema=arrow_schema,
                )
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def apply_text_udf(
    func: Callable[[pa.StringArray], ColumnValues], return_type: str
) -> Column:
    """Apply ``func`` to the sanitized ``text`` column as an Arrow UDF, one small batch at a time."""
    dtype = to_arrow_schema(StructType.fromDDL(f"value {return_type}")).types[0]

    @F.arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(texts[batch]), dtype)
            for batch in iter_batch_slices(_byte_sizes(texts), SLICE_BYTES)
        ]
        return pa.chunked_array(chunks, dtype).combine_chunks()

    return text_udf(sanitize_text())


def filter_documents_by_keys(docs: DataFrame, listed: DataFrame, how: str) -> DataFrame:
    """Semi-join or anti-join documents against a materialized table of ``doc_id`` and ``text_hash`` keys.

    The keys are counted eagerly and broadcast if the table is small enough, which avoids shuffling the texts.
    """
    keys = listed.select("doc_id", "text_hash").alias("listed")
    if keys.count() <= MAX_BROADCAST_DOCUMENTS:
        keys = F.broadcast(keys)
    same_id = F.col("docs.doc_id").eqNullSafe(F.col("listed.doc_id"))
    return docs.alias("docs").join(
        keys, same_id & (F.xxhash64("docs.text") == F.col("listed.text_hash")), how
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files when a query ends, rather than at garbage collection."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _byte_sizes(values: pa.Array) -> np.ndarray:
    """Return the size in bytes of each string or numeric list."""
    if pa.types.is_list(values.type):
        return (
            pc.list_value_length(values).fill_null(0).to_numpy()
            * values.type.value_type.byte_width
        )
    return pc.binary_length(values).fill_null(0).to_numpy()
