"""Queries that run each operator with default parameters on the full tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm import (
    bpe,
    decontamination,
    licenses,
    ngram_scores,
    quality_rules,
    secret_scan,
    simhash,
    toxicity,
    training_order,
)
from waybill.llm.corpus import read_table
from waybill.sources.scratch import create_scratch_folder

VOCABULARY_FILE = "word_bpe_49k.json"
SHUFFLE_KEY = 1
NUM_FOLDS = 5


def load_default_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the BPE tokenizer with end-of-word markers from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Tokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it."""
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).drop("text_hash")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the thresholds for its language and source."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_df = quality_rules.assess_quality(read_table(spark, data_dir, "documents"))
    return quality_df.select(
        "doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("reasons"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts and a checksum for the plaintext kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.PLAINTEXT_PATTERNS
        ],
        F.sha2(format_spans(filter_spans(*secret_scan.PLAINTEXT_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded text."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), load_default_tokenizer()
    ).drop("ids")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document."""
    licenses_df = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return licenses_df.withColumn("licenses", F.array_join("licenses", ","))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to a scratch directory as shuffled shards, then read back and return all records."""
    shard_dir = create_scratch_folder(spark, "training-shards")
    training_order.write_shards(
        read_table(spark, data_dir, "documents"),
        load_default_tokenizer(),
        shard_dir,
        SHUFFLE_KEY,
    )
    return (
        training_order.read_shards(spark, shard_dir)
        .withColumn("ids_sha256", F.sha2("ids", 256))
        .drop("ids")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's perplexity under a leave-one-out trigram model of the whole corpus."""
    docs = read_table(spark, data_dir, "documents")
    return ngram_scores.score(docs, ngram_scores.fit(docs, leave_one_out=True))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, holding out one of five folds from training."""
    docs, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0
    spans = F.transform(
        "offending", lambda span: F.concat_ws(":", span.start, span.end)
    )
    return toxicity.score(
        docs, toxicity.train(docs, labels.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        F.array_join(spans, ",").alias("offending_sentences"),
    )
