"""Document scoring with a stupid-backoff language model, implemented with joins and aggregations.

The model is from Brants et al., "Large Language Models in Machine Translation" (EMNLP 2007). A word's score is the
relative frequency of the longest known n-gram ending in it, multiplied by a fixed backoff factor for each dropped
context word. An out-of-vocabulary (OOV) word backs off once more, to a count of one.

A direct implementation would chain joins, each handling the previous join's unmatched rows. However, every known n-gram
has a known suffix, so the log-score telescopes into the OOV log-score plus a gain for each known n-gram ending at that
word. Gains depend only on the counts and are stored with them, so scoring takes one join on the exploded n-grams and
one sum.

An n-gram is keyed by a 64-bit hash of its prefix and suffix (n-1)-grams. Exploded n-grams are shuffled as arrays
grouped by hash partition, because per-row overhead would be several times the size of the data.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.arrays import (
    sizes_to_offsets,
    from_byte_buffers,
    cut_lists,
    to_byte_buffers,
    xxhash64_rows,
)
from waybill.llm.corpus import (
    ARROW_BATCH_BYTES_KEY,
    document_id,
    map_slices,
    eager_shuffle_cleanup,
    sanitize_text,
)
from waybill.llm.words import Words
from waybill.operators.stacking import union_all
from waybill.session import session_settings
from waybill.sources.scratch import materialize, release

NGRAM_ORDER = 3
BACKOFF_FACTOR = 0.4

# Exploded n-grams are many times larger than the source text, so they are shuffled in up to this many passes.
COUNTING_PASSES, SCORING_PASSES = 3, 2

# Maximum bytes of source text per hash partition, equivalent to about 1.5 million n-grams.
PARTITION_BYTES = 6 * 2**20

# Maximum number of frequent n-grams whose gains are sent to every task (16 MB), which avoids hot keys in the join.
MAX_FREQUENT_NGRAMS = 2**20

# Gains are stored as integer multiples of this unit so that sums don't depend on the order of addition.
_FIXED_POINT_UNIT = 2.0**-30
_ARRAY_LENGTH = 2048
_COUNT_DTYPES = {
    "prefix": np.int64,
    "suffix": np.int64,
    "length": np.int8,
    "count": np.int32,
}
# Counts are merged once per Arrow batch, so each hash partition should fit in a single batch.
_LARGE_BATCH_CONF = {ARROW_BATCH_BYTES_KEY: "64m"}
_HASH_STORAGE_CONF = {
    **_LARGE_BATCH_CONF,
    "parquet.enable.dictionary#gram": "false",
    "parquet.enable.dictionary#prefix": "false",
    "parquet.enable.dictionary#suffix": "false",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


@dataclass(frozen=True)
class BackoffModel:
    """A fitted model: each known n-gram's hash (``gram``), ``count`` and ``gain``, plus the training corpus size."""

    ngrams: DataFrame
    words: int
    text_bytes: int
    order: int
    backoff: float


@dataclass(frozen=True)
class _HashPass:
    """A shuffle pass that distributes one of ``passes`` slices of the hash space across ``partitions`` partitions."""

    number: int
    passes: int
    partitions: int

    def takes(self, hashes: np.ndarray) -> np.ndarray:
        start, end = (
            math.ceil(number * 2**16 / self.passes)
            for number in (self.number, self.number + 1)
        )
        low_bits = hashes.astype(np.uint16)
        return (low_bits >= start) & (low_bits <= end - 1)

    def pack(
        self, hashes: np.ndarray, columns: Sequence, split_fn: Callable = cut_lists
    ) -> list[pa.Array]:
        """Chunk the columns by hash partition. Return each chunk's partition id, followed by the chunked columns."""
        partition_ids = ((hashes >> 32 & 0xFFFFFFFF) * self.partitions >> 32).astype(
            np.min_scalar_type(self.partitions)
        )
        order = np.argsort(partition_ids, kind="stable")
        starts = np.union1d(
            np.flatnonzero(np.diff(partition_ids[order])) + 1,
            np.arange(0, len(order), _ARRAY_LENGTH),
        )
        sizes = np.diff(starts, append=len(order))
        arrays = [split_fn(values.take(order), sizes) for values in columns]
        return [pa.array(partition_ids[order[starts]], pa.int32()), *arrays]

    def partitioned(self, table: DataFrame) -> DataFrame:
        """Filter the table to this pass and co-partition it with the output of :meth:`pack`."""
        pass_df = table.where(
            f"shiftright((gram & 65535) * {self.passes}, 16) = {self.number}"
        )
        partition_id = F.expr(
            f"int(shiftright(shiftrightunsigned(gram, 32) * {self.partitions}, 32))"
        )
        return pass_df.withColumn("part", partition_id).repartitionById(
            self.partitions, "part"
        )


def fit(
    docs: DataFrame,
    order: int = NGRAM_ORDER,
    backoff: float = BACKOFF_FACTOR,
    leave_one_out: bool = False,
    passes: int = COUNTING_PASSES,
) -> BackoffModel:
    """Fit a model on all n-grams up to ``order``, ignoring case and punctuation. Rows are not deduplicated.

    Use ``leave_one_out`` when scoring the training documents. Each count then excludes the occurrence being scored.
    Otherwise every n-gram would match itself and the model would never back off.
    """
    own = int(leave_one_out)
    texts = docs.select(sanitize_text())
    text_bytes = _total_text_bytes(texts)
    with eager_shuffle_cleanup(docs.sparkSession), session_settings(
        docs.sparkSession, _HASH_STORAGE_CONF
    ):
        counts = [
            materialize(_count(texts, order, own, hash_pass), "ngram-counts")
            for hash_pass in _plan_passes(texts, text_bytes, passes)
        ]
        unigrams = union_all(counts).where("length = 1")
        total_words = max(
            (unigrams.agg(F.sum(F.col("count") + own)).first()[0] or 0) - own, 1
        )
        unigrams = unigrams.where("count > 0").withColumns(
            {"context": F.lit(total_words), "lower": F.lit(1 / total_words)}
        )
        tables = [_materialize_gains(unigrams, backoff)]
        for length in range(2, order + 1):
            ngram_counts = union_all(counts).where(F.col("length") == length)
            tables.append(
                _materialize_gains(
                    _with_lower_order_stats(ngram_counts, tables[-1]), backoff
                )
            )
    release(*counts)
    return BackoffModel(
        union_all(tables).drop("context"), total_words, text_bytes, order, backoff
    )


def score(
    docs: DataFrame,
    model: BackoffModel,
    passes: int = SCORING_PASSES,
    frequent: int = MAX_FREQUENT_NGRAMS,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_words``, the total ``log_score`` (natural log) and ``perplexity``.

    Null texts and texts without words have a log-score of zero and a null perplexity. Rows with the same id, including
    null, are summed. Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(document_id(), sanitize_text())
    frequent_ngrams = _collect_frequent_ngrams(model.ngrams, frequent)
    partial_sums = []
    agg_exprs = F.sum("n_words").alias("n_words"), F.sum("gain").alias("gain")
    with eager_shuffle_cleanup(docs.sparkSession), session_settings(
        docs.sparkSession, _LARGE_BATCH_CONF
    ):
        for hash_pass in _plan_passes(
            texts, max(_total_text_bytes(texts), model.text_bytes), passes
        ):
            table = hash_pass.partitioned(model.ngrams.select("gram", "gain"))
            gains = _join_gains(
                _explode_ngrams(texts, model, frequent_ngrams, hash_pass), table
            )
            partial_sums.append(
                materialize(gains.groupBy("doc_id").agg(*agg_exprs), "log-scores")
            )
    log_score = (F.col("gain") * _FIXED_POINT_UNIT).alias("log_score")
    scores = (
        union_all(partial_sums)
        .groupBy("doc_id")
        .agg(*agg_exprs)
        .select("doc_id", "n_words", log_score)
    )
    return scores.withColumn("perplexity", F.exp(-F.try_divide("log_score", "n_words")))


def _total_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1


def _plan_passes(texts: DataFrame, text_bytes: int, max_passes: int) -> list[_HashPass]:
    """Plan passes with a bounded partition size, limiting the number of passes to keep the cluster fully utilized."""
    partitions = math.ceil(text_bytes / PARTITION_BYTES)
    cores = texts.sparkSession.sparkContext.defaultParallelism
    passes = min(max_passes, math.ceil(partitions / cores))
    return [
        _HashPass(number, passes, max(math.ceil(partitions / passes), cores))
        for number in range(passes)
    ]


def _iter_ngram_hashes(
    words: Words, order: int, hash_pass: _HashPass
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, yield the hash of the n-gram starting at each word and the positions of those in this pass."""
    hashes = words.hashes()
    for length in range(1, order + 1):
        if length > 1:
            hashes = xxhash64_rows(hashes[:-1] << 1 ^ hashes[1:])
        yield hashes, np.flatnonzero(
            words.within_text(length) & hash_pass.takes(hashes)
        )


def _count(texts: DataFrame, order: int, own: int, hash_pass: _HashPass) -> DataFrame:
    """Count the n-grams in one pass, subtracting the leave-one-out offset ``own`` from each count.

    All unigrams are returned, with a prefix of zero. Longer n-grams are returned only if their count remains positive.
    """

    def compute_partial_counts(text_batch: pa.Array) -> list:
        ngrams, prev_hashes = [], None
        for hashes, positions in _iter_ngram_hashes(
            Words(text_batch), order, hash_pass
        ):
            prefix_and_suffix = (
                (np.zeros_like(positions), hashes[positions])
                if prev_hashes is None
                else (prev_hashes[positions], prev_hashes[1:][positions])
            )
            ngrams.append((hashes[positions], *prefix_and_suffix))
            prev_hashes = hashes
        gram, prefix, suffix = map(np.concatenate, zip(*ngrams))
        length = np.repeat(
            np.arange(1, order + 1, dtype=np.int8),
            [len(hashes) for hashes, _, _ in ngrams],
        )
        gram, *columns = _sum_by_key(
            gram, prefix, suffix, length, np.ones(len(gram), np.int32)
        )
        return hash_pass.pack(gram, columns, to_binary_chunks)

    def to_binary_chunks(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
        return from_byte_buffers(
            values.view(np.uint8),
            sizes_to_offsets(sizes) * values.itemsize,
            pa.binary(),
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [
            np.empty(0, dtype)
            for dtype in (np.int64, np.int64, np.int64, np.int8, np.int64)
        ]
        for batch in batches:
            columns = [
                to_byte_buffers(batch[name])[0].view(dtype)
                for name, dtype in _COUNT_DTYPES.items()
            ]
            totals = _sum_by_key(
                *map(
                    np.concatenate,
                    zip(totals, [columns[0] << 1 ^ columns[1], *columns]),
                )
            )
        _, prefix, suffix, length, count = totals
        yield pa.record_batch(
            [prefix, suffix, length, count - own], [*_COUNT_DTYPES]
        ).filter((count > own) | (length == 1))

    schema = ", ".join(["part int", *(f"{name} binary" for name in _COUNT_DTYPES)])
    partial_counts = map_slices(texts, compute_partial_counts, schema).repartitionById(
        hash_pass.partitions, "part"
    )
    return partial_counts.mapInArrow(
        merge_counts, "prefix bigint, suffix bigint, length tinyint, count bigint"
    )


def _sum_by_key(*columns: np.ndarray) -> list[np.ndarray]:
    """Group by the first column and sum the last, taking the other columns from one row of each group."""
    group_ids, unique_keys = pd.factorize(columns[0])
    row_indices = np.empty(len(unique_keys), np.int64)
    totals = np.zeros(len(unique_keys), columns[-1].dtype)
    row_indices[group_ids] = np.arange(len(group_ids))
    np.add.at(totals, group_ids, columns[-1])
    return [*(column[row_indices] for column in columns[:-1]), totals]


def _with_lower_order_stats(counts: DataFrame, lower_order: DataFrame) -> DataFrame:
    """Add each n-gram's prefix count as ``context`` and its suffix's relative frequency as ``lower``."""
    prefixes = lower_order.select("gram", "count").toDF("prefix", "context")
    suffixes = lower_order.select("gram", F.col("count") / F.col("context")).toDF(
        "suffix", "lower"
    )
    return counts.join(prefixes, "prefix").join(suffixes, "suffix")


def _materialize_gains(counts: DataFrame, backoff: float) -> DataFrame:
    """Compute and materialize each n-gram's gain: the log ratio of its relative frequency to its backoff score."""
    gain = F.rint(
        F.ln(F.col("count") / F.col("context") / (backoff * F.col("lower")))
        / _FIXED_POINT_UNIT
    ).cast("bigint")
    gram = F.expr(
        "IF(length = 1, suffix, xxhash64(shiftleft(prefix, 1) ^ suffix)) AS gram"
    )
    return materialize(
        counts.select(gram, "count", "context", gain.alias("gain")), "ngrams"
    )


def _collect_frequent_ngrams(ngrams: DataFrame, limit: int) -> pa.Table:
    """Collect the most frequent n-grams, using the lowest power-of-two count cutoff that keeps at most ``limit``."""
    log_count = F.floor(F.log2("count"))
    histogram = ngrams.groupBy(log_count).count().collect()
    excluded_buckets = [
        cutoff
        for cutoff, _ in histogram
        if sum(count for bucket, count in histogram if bucket >= cutoff) > limit
    ]
    return (
        ngrams.where(log_count > max(excluded_buckets, default=-1))
        .select("gram", "gain")
        .toArrow()
    )


def _join_gains(exploded: DataFrame, table: DataFrame) -> DataFrame:
    """Join exploded rows to the gain table, keeping those with a ``local_gain`` or a match.

    Spark's hash join probes much faster when the join keys fit in a single long. The keys are therefore the partition
    id and the low 32 bits of the hash. Full hashes are compared with XOR so that Spark doesn't use them as a join key.
    """
    low_bits = F.expr("int(shiftright(shiftleft(gram, 32), 32))")
    probe_df = exploded.withColumn("low", low_bits)
    build_df = table.withColumn("low", low_bits).hint("shuffle_hash")
    join_condition = F.expr(
        "wanted.part = known.part AND wanted.low = known.low AND (wanted.gram ^ known.gram) = 0"
    )
    joined_df = probe_df.alias("wanted").join(
        build_df.alias("known"), join_condition, "left"
    )
    return joined_df.select(
        "doc_id", "n_words", F.coalesce("local_gain", "gain").alias("gain")
    ).where("gain IS NOT NULL")


def _explode_ngrams(
    texts: DataFrame,
    model: BackoffModel,
    frequent_ngrams: pa.Table,
    hash_pass: _HashPass,
) -> DataFrame:
    """Return a lookup row per rare n-gram in this pass, and a summary row per text with the others' ``local_gain``.

    In the first pass, the summary row also includes the word count and the baseline score that treats all words as OOV.
    """
    frequent_ngrams = frequent_ngrams.filter(
        hash_pass.takes(frequent_ngrams["gram"].to_numpy())
    )
    frequent_index = pd.Index(frequent_ngrams["gram"].to_numpy())
    gains = frequent_ngrams["gain"].to_numpy()
    order = model.order
    log_backoff = math.log(model.backoff)
    oov_log_prob = -math.log(model.words)

    def explode_batch(doc_ids: pa.Array, text_batch: pa.Array) -> list:
        words, rare_ngrams = Words(text_batch), []
        n_words = words.counts * (hash_pass.number == 0)
        n_ngrams = sum(
            np.maximum(n_words - context_length, 0) for context_length in range(order)
        )
        local_gain = np.rint(
            (n_words * oov_log_prob + n_ngrams * log_backoff) / _FIXED_POINT_UNIT
        ).astype(np.int64)
        for hashes, positions in _iter_ngram_hashes(words, order, hash_pass):
            text_idx = words.text[positions]
            gram = hashes[positions]
            gain_idx = frequent_index.get_indexer(gram)
            rare_idx = np.flatnonzero(gain_idx < 0)
            hit_idx = np.flatnonzero(gain_idx >= 0)
            np.add.at(local_gain, text_idx[hit_idx], gains[gain_idx[hit_idx]])
            rare_ngrams.append((text_idx[rare_idx], gram[rare_idx]))
        text_idx, gram = map(np.concatenate, zip(*rare_ngrams))
        lookups = hash_pass.pack(gram, [gram, doc_ids.take(text_idx)])
        lookups += [pa.nulls(len(lookups[0]), pa.list_(pa.int64()))] * 2
        placeholder_hashes = np.full(len(doc_ids), xxhash64_rows(local_gain).sum())
        summaries = hash_pass.pack(
            placeholder_hashes, [placeholder_hashes, doc_ids, n_words, local_gain]
        )
        return [pa.concat_arrays(columns) for columns in zip(lookups, summaries)]

    column_names = ["doc_id", "n_words", "local_gain"]
    schema = ", ".join(
        ["part int", *(f"{name} array<bigint>" for name in ("grams", *column_names))]
    )
    packed = map_slices(texts, explode_batch, schema).repartitionById(
        hash_pass.partitions, "part"
    )
    exploded = packed.select(
        "part", *column_names, F.posexplode("grams").alias("at", "gram")
    )
    return exploded.select(
        "part", "gram", *[F.get(name, "at").alias(name) for name in column_names]
    )
