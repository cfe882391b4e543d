"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination, secret redaction, tokenization.

Each stage takes the SparkSession, the output of the previous stage, and the directory containing the corpus tables.

All stages process texts without truncation, treat null text as empty, and return empty output for empty input. The
first four preserve all columns, including extra columns and nulls. Rows with a null or duplicate ID are evaluated on
their own text. Identical rows are deduplicated to one row, and all texts without words form one duplicate group.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm import bpe, decontamination, secret_scan, simhash, toxicity
from waybill.llm.corpus import read_table
from waybill.llm.queries import load_default_tokenizer
from waybill.sources.scratch import materialize, release


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents in ``sf_dir`` and drop documents predicted to be toxic."""
    model = toxicity.train(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` without dropping any documents."""
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, with checksums of the IDs and the decoded text."""
    return bpe.round_trip(docs, load_default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", redact_secrets),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each output is kept as Parquet until the next stage completes."""
    docs = source_df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_df = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        if previous_df is not source_df:
            release(previous_df)
    return docs
