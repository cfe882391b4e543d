"""Write a corpus as shards of token ids, pre-shuffled into training order.

Documents are concatenated in id order, each followed by an end token, and the stream is split into fixed-length
sequences. A keyed permutation assigns each sequence a slot (its position in training order), and each range of slots
forms one binary shard. Records are fixed-size, so a trainer can read sequentially and resume from any step with a
single seek. The output bytes depend only on the documents and the parameters, not on the cluster.

A record is the sequence's little-endian token ids followed by a zero id. This separator is required to write through
Spark's own file committer, which works on every file system and never exposes the output of a failed task.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.arrays import sizes_to_offsets, from_byte_buffers, xxhash64_rows
from waybill.llm.bpe import ENCODING_BYTES, Tokenizer
from waybill.llm.corpus import (
    document_id,
    map_slices,
    eager_shuffle_cleanup,
    text_hash,
    sanitize_text,
)
from waybill.session import session_settings
from waybill.sources.files import StoragePath
from waybill.sources.inputs import empty_dataframe
from waybill.sources.scratch import materialize, release

SEQUENCE_TOKENS = 2048
SEQUENCES_PER_SHARD = 4096
END_TOKEN = "<|endoftext|>"

# Shards are written in this many passes, so that shuffle files hold only a fraction of the tokens at a time.
PASSES = 2

_FEISTEL_ROUNDS = 6
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(ENCODING_BYTES)}


def permute(
    indices: np.ndarray, count: int, key: int, inverse: bool = False
) -> np.ndarray:
    """Apply a keyed permutation of ``range(count)``, which needs no lookup table or coordination between tasks.

    A Feistel network permutes the domain rounded up to a power of four. Out-of-range results are permuted again until
    they are in range ("cycle-walking": Black and Rogaway, "Ciphers with Arbitrary Finite Domains", CT-RSA 2002).
    """
    if ((indices < 0) | (indices >= count)).any():
        raise ValueError(f"numbers must be at least 0 and below {count}")
    half_bits = ((count - 1).bit_length() + 1) // 2
    mask = 2**half_bits - 1
    rounds = range(_FEISTEL_ROUNDS)
    values = indices.astype(np.int64)
    pending = np.arange(len(indices))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for round_idx in reversed(rounds) if inverse else rounds:
            left, right = right, left ^ (
                xxhash64_rows(round_idx << 32 | right, seed=key % 2**64) & mask
            )
        values[pending] = right << half_bits | left
        pending = pending[values[pending] >= count]
    return values


@dataclass(frozen=True)
class ShardLayout:
    """Metadata that a reader needs to locate any slot, stored alongside the shards."""

    tokens: int
    sequence_tokens: int
    sequences_per_shard: int
    id_bytes: int
    end_id: int
    key: int

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_tokens)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """Record size in bytes, including the separator."""
        return (self.sequence_tokens + 1) * self.id_bytes

    def records(self, data: bytes | pa.Buffer) -> np.ndarray:
        """Decode complete records into an array of token ids with one row per record."""
        return np.frombuffer(data, f"<u{self.id_bytes}").reshape(
            -1, self.sequence_tokens + 1
        )[:, :-1]


def write_shards(
    docs: DataFrame,
    tokenizer: Tokenizer,
    folder: str,
    key: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    sequences_per_shard: int = SEQUENCES_PER_SHARD,
    end_token: str = END_TOKEN,
    passes: int = PASSES,
) -> ShardLayout:
    """Write ``shards``, a ``documents`` index and the ``layout`` to an empty folder. The layout is written last.

    The index holds each row's ``doc_id``, ``first_token`` (its offset in the stream) and ``n_tokens``. Duplicate rows
    are kept; null ids sort first, and ties are broken by text hash. A null or empty text produces only the end token,
    which also pads the last sequence. Long texts span multiple sequences. Empty input produces no shards, and other
    columns are ignored.
    """
    spark = docs.sparkSession
    output_path = StoragePath(docs.sparkSession, folder)
    if output_path.child_names():
        raise FileExistsError(f"{folder} is not empty")
    id_bytes = 2 if tokenizer.size <= 2**16 else 4
    end_id = tokenizer.special_ids[end_token]
    with eager_shuffle_cleanup(spark), session_settings(spark, _ARROW_BATCH_CONF):
        encoded = materialize(
            _encode_in_order(docs, tokenizer, end_id, id_bytes), "tokens", "zstd"
        )
        token_counts = dict(encoded.groupBy("part").sum("n_tokens").collect())
        offsets = sizes_to_offsets(
            [token_counts.get(i, 0) for i in range(max(token_counts, default=0) + 1)]
        ).tolist()
        layout = ShardLayout(
            offsets[-1], sequence_tokens, sequences_per_shard, id_bytes, end_id, key
        )
        # Safe to broadcast: one row per partition, regardless of corpus size.
        offsets_df = spark.createDataFrame(
            pa.table({"part": range(len(offsets)), "shift": offsets})
        )
        indexed_docs = encoded.join(F.broadcast(offsets_df), "part").withColumn(
            "first_token", F.col("shift") + F.col("offset")
        )

        indexed_docs.select("doc_id", "first_token", "n_tokens").write.parquet(
            f"{folder}/documents"
        )
        (output_path / "shards").make_folder()
        for shards in np.array_split(np.arange(layout.shards), passes):
            if len(shards):
                _write_shard_range(
                    _split_at_sequence_boundaries(indexed_docs, layout),
                    layout,
                    int(shards[0]),
                    len(shards),
                    f"{folder}/shards",
                )
    release(encoded)
    spark.range(1, numPartitions=1).select(
        F.lit(json.dumps(asdict(layout)))
    ).write.text(f"{folder}/layout")
    return layout


def read_shards(spark: SparkSession, folder: str, first_slot: int = 0) -> DataFrame:
    """Read the records from ``first_slot`` onwards.

    Returns ``slot``, ``shard``, ``byte_offset``, ``sequence``, ``n_tokens`` and binary ``ids``. ``sequence`` is the
    record's index in the unshuffled stream, and ``n_tokens`` excludes padding.
    """
    layout = ShardLayout(**json.loads(spark.read.text(f"{folder}/layout").first()[0]))

    def parse_records(shards: pa.Array, contents: pa.Array) -> tuple:
        shard_records = [layout.records(content.as_buffer()) for content in contents]
        shard = np.repeat(
            shards.to_numpy(), [len(records) for records in shard_records]
        )
        record_idx = np.concatenate(
            [np.arange(len(records)) for records in shard_records]
        )
        ids = np.concatenate(shard_records)
        slot = shard * layout.sequences_per_shard + record_idx
        sequence = permute(slot, layout.sequences, layout.key, inverse=True)
        n_tokens = np.minimum(
            layout.tokens - sequence * layout.sequence_tokens, layout.sequence_tokens
        )
        packed_ids = from_byte_buffers(
            ids.ravel().view(np.uint8),
            np.arange(len(ids) + 1) * ids[0].nbytes,
            pa.binary(),
        )
        return slot, shard, record_idx * layout.stride, sequence, n_tokens, packed_ids

    schema = "slot bigint, shard bigint, byte_offset bigint, sequence bigint, n_tokens bigint, ids binary"
    if not layout.shards:
        return empty_dataframe(spark, schema)
    files = spark.read.load(f"{folder}/shards", "binaryFile").select(
        F.col("shard").cast("bigint"), "content"
    )
    selected_files = files.filter(
        F.col("shard") >= first_slot // layout.sequences_per_shard
    )
    return map_slices(selected_files, parse_records, schema).filter(
        F.col("slot") >= first_slot
    )


def stream_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield each sequence's token ids in training order, starting at ``first_slot``, without using Spark."""
    filesystem, root = fs.FileSystem.from_uri(folder)

    def open_part_file(subdir: str) -> pa.NativeFile:
        entries = filesystem.get_file_info(fs.FileSelector(f"{root}/{subdir}"))
        (path,) = [
            entry.path for entry in entries if entry.base_name.startswith("part-")
        ]
        return filesystem.open_input_file(path)

    with open_part_file("layout") as file:
        layout = ShardLayout(**json.load(file))
    for shard in range(first_slot // layout.sequences_per_shard, layout.shards):
        with open_part_file(f"shards/shard={shard}") as file:
            file.seek(
                min(
                    max(first_slot - shard * layout.sequences_per_shard, 0)
                    * layout.stride,
                    file.size(),
                )
            )
            while record := file.read(layout.stride):
                yield layout.records(record)[0]


def _encode_in_order(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int, id_bytes: int
) -> DataFrame:
    """Encode each document as binary ``tokens``, with its range partition (``part``) and token ``offset`` within it."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_offset = 0
        for batch in batches:
            ids, counts = tokenizer.encode(batch["text"])
            stream = np.insert(ids.astype(f"<u{id_bytes}"), np.cumsum(counts), end_id)
            offsets = sizes_to_offsets(counts + 1)
            tokens = from_byte_buffers(
                stream.view(np.uint8), offsets * id_bytes, pa.binary()
            )
            columns = {
                "offset": batch_offset + offsets[:-1],
                "n_tokens": counts + 1,
                "tokens": tokens,
            }
            yield pa.record_batch(
                {"part": batch["part"], "doc_id": batch["doc_id"], **columns}
            )
            batch_offset += offsets[-1]

    texts = docs.select(document_id(), text_hash(), sanitize_text())
    sort_keys = ["doc_id", "text_hash"]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    partitioned = sorted_texts.select(
        F.spark_partition_id().alias("part"), "doc_id", "text"
    )
    return partitioned.mapInArrow(
        encode_partition,
        "part int, doc_id bigint, offset bigint, n_tokens bigint, tokens binary",
    )


def _split_at_sequence_boundaries(
    indexed_docs: DataFrame, layout: ShardLayout
) -> DataFrame:
    """Split documents at sequence boundaries, returning each ``piece`` with its ``start`` offset and ``slot``."""

    @F.arrow_udf("bigint")
    def assign_slot(sequences: pa.Array) -> pa.Array:
        return pa.array(permute(sequences.to_numpy(), layout.sequences, layout.key))

    seq_len = layout.sequence_tokens
    doc_start = F.col("first_token")
    doc_end = F.col("first_token") + F.col("n_tokens")
    sequences = F.sequence(
        _integer_divide(doc_start, seq_len), _integer_divide(doc_end - 1, seq_len)
    )
    exploded = indexed_docs.withColumn("sequence", F.explode(sequences))
    start = F.greatest(doc_start, F.col("sequence") * seq_len)
    stop = F.least(doc_end, (F.col("sequence") + 1) * seq_len)
    chunk = F.substring(
        "tokens",
        (start - doc_start) * layout.id_bytes + 1,
        (stop - start) * layout.id_bytes,
    )
    # Mark the UDF nondeterministic so it runs after the split and isn't evaluated again by a filter on its result.
    chunks = exploded.select("sequence", start.alias("start"), chunk.alias("piece"))
    return chunks.withColumn("slot", assign_slot.asNondeterministic()("sequence"))


def _write_shard_range(
    chunks: DataFrame, layout: ShardLayout, first_shard: int, num_shards: int, path: str
) -> None:
    """Write ``num_shards`` consecutive shards, using one partition per shard."""
    partition_id = (
        _integer_divide(F.col("slot"), layout.sequences_per_shard) - first_shard
    )
    sharded = chunks.withColumn("number", partition_id.cast("int"))
    partitioned = sharded.filter(
        F.col("number").between(0, num_shards - 1)
    ).repartitionById(num_shards, "number")
    concatenated = F.expr("listagg(piece) WITHIN GROUP (ORDER BY start)")
    padding = F.lit(layout.end_id.to_bytes(layout.id_bytes, "little"))
    record = (
        F.rpad(concatenated, layout.sequence_tokens * layout.id_bytes, padding)
        .cast("string")
        .alias("record")
    )
    records = (
        partitioned.groupBy("number", "slot")
        .agg(record)
        .withColumn("shard", F.col("number") + first_shard)
    )
    writer = (
        records.sortWithinPartitions("shard", "slot")
        .select("shard", "record")
        .write.partitionBy("shard")
    )
    writer.mode("append").option("maxRecordsPerFile", 0).text(
        path, "none", lineSep="\0" * layout.id_bytes
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
