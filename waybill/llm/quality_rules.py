"""Quality filtering with adaptive thresholds per language and source, using only built-in Spark functions.

A word length that is an outlier in English can be normal in German, so each signal is summarized in a quantile sketch
per language and source. A document fails if a signal lies beyond its group's quartiles by more than both a multiple of
the interquartile range (IQR) and the signal's fixed margin. When both quartiles are near zero, as they are for symbols,
capitals, duplicate lines and repeated words in ordinary prose, the margin is effectively a fixed cutoff.

The sketch counts values in logarithmic buckets (Masson, Rim and Lee, "DDSketch", VLDB 2019). Sketches are merged by
adding counts: across tasks, across batches, and from a small source into its language. Unlike a sampling sketch, it
produces the same thresholds regardless of partitioning or task retries.
"""

import math
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.llm.corpus import document_id, sanitize_text
from waybill.operators.joins import null_safe_join
from waybill.operators.stacking import explode_records
from waybill.sources.scratch import materialize

GROUP_COLUMNS = ("lang", "source")

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Below this size, a group falls back to its language's thresholds, and a language to the corpus-wide thresholds.
MIN_GROUP_DOCUMENTS = 100
# Tukey's outer fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 3.0

# Each bucket is 2% wider than the previous one. The first bucket holds all values up to _SMALLEST.
_LOG_GROWTH, _SMALLEST = math.log(1.02), 1e-4
_WHITESPACE_CHARS = r"\x20\x09-\x0D"


class QualitySignal(NamedTuple):
    """A ratio of two counts. Its thresholds lie at least ``margin`` beyond the quartiles, as the IQR is often zero."""

    numerator: str
    denominator: str
    margin: float


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 2.0),
    "symbols": QualitySignal("n_symbols", "n_words", 0.1),
    "capitals": QualitySignal("n_capitals", "word_chars", 0.2),
    "duplicate_lines": QualitySignal("n_dup_lines", "n_lines", 0.35),
    "repeated_words": QualitySignal("n_repeat_words", "n_words", 0.25),
}


def assess_quality(
    docs: DataFrame,
    signals: Mapping[str, QualitySignal] = SIGNALS,
    fence: float = IQR_MULTIPLIER,
    min_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Return one row per input row with the counts from :func:`measure`, the ``failed_rules`` and a ``kept`` flag.

    Texts are read once, in full, and never shuffled. Null text is treated as empty and fails the base rules. A null
    language or source forms its own group, and thresholds are inclusive. Null ids are preserved, rows are not
    deduplicated, other columns are ignored, and empty input returns no rows.
    """
    metrics = materialize(measure(docs), "text-measures")
    return apply_thresholds(
        metrics,
        compute_thresholds(
            build_signal_histograms(metrics, signals), signals, fence, min_documents
        ),
        signals,
    )


def measure(docs: DataFrame) -> DataFrame:
    """Compute the counts used by the rules. ``base_failed`` flags texts too short or too repetitive for any group."""
    words = F.array_remove(F.split("text", f"[{_WHITESPACE_CHARS}]"), "")
    lines = F.filter(
        F.split("text", r"\x0A"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    tokenized = docs.select(document_id(), *GROUP_COLUMNS, sanitize_text()).withColumns(
        {"words": words, "lines": lines}
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
    }
    metrics = tokenized.select(
        "doc_id",
        *GROUP_COLUMNS,
        *[count.cast("bigint").alias(name) for name, count in counts.items()],
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def build_signal_histograms(
    metrics: DataFrame, signals: Mapping[str, QualitySignal] = SIGNALS
) -> DataFrame:
    """Count texts that pass the base rules by group, ``signal`` and ``bucket``. Sketches can be merged with a union."""
    buckets = explode_records(
        {
            "signal": name,
            "bucket": F.ceil(
                F.log(F.greatest(_signal_ratio(signal), F.lit(_SMALLEST))) / _LOG_GROWTH
            ),
        }
        for name, signal in signals.items()
    )
    return (
        metrics.filter("NOT base_failed")
        .select(*GROUP_COLUMNS, buckets)
        .groupBy(*GROUP_COLUMNS, "signal", "bucket")
        .count()
    )


def compute_thresholds(
    sketches: DataFrame,
    signals: Mapping[str, QualitySignal] = SIGNALS,
    fence: float = IQR_MULTIPLIER,
    min_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Compute ``fences`` for each group in ``sketches``: a map from signal to its ``low`` and ``high`` thresholds."""
    grouping_sets = [
        [*GROUP_COLUMNS[:depth], "signal", "bucket"] for depth in (2, 1, 0)
    ]
    merged = sketches.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.grouping_id().alias("level"), F.sum("count").alias("n")
    )
    sketch_window = Window.partitionBy("level", *GROUP_COLUMNS, "signal")
    cdf = F.sum("n").over(sketch_window.orderBy("bucket")) / F.sum("n").over(
        sketch_window
    )

    def quantile(probability: float) -> Column:
        return F.exp(
            (F.min(F.when(F.col("share") >= probability, F.col("bucket"))) - 0.5)
            * _LOG_GROWTH
        )

    margin = F.coalesce(
        *[
            F.when(F.col("signal") == name, signal.margin)
            for name, signal in signals.items()
        ]
    )
    tolerance = F.greatest(fence * (quantile(0.75) - quantile(0.25)), margin)
    limits = F.struct(
        (quantile(0.25) - tolerance).alias("low"),
        (quantile(0.75) + tolerance).alias("high"),
    )
    thresholds = materialize(
        merged.withColumn("share", cdf)
        .groupBy("level", *GROUP_COLUMNS, "signal")
        .agg(F.sum("n").alias("documents"), limits.alias("limits"))
        .groupBy("level", *GROUP_COLUMNS, "documents")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("signal", "limits"))).alias(
                "fences"
            )
        ),
        "fences",
    )

    # grouping_id sets a bit for each rolled-up column, with the first column as the most significant bit.
    group_level, language_level, corpus_level = (
        thresholds.filter(F.col("level") == level) for level in (0b0000, 0b0100, 0b1100)
    )
    eligible_fences = F.when(F.col("documents") >= min_documents, F.col("fences"))
    groups = null_safe_join(
        group_level,
        language_level.select("lang", eligible_fences.alias("of_language")),
        ["lang"],
    )
    return groups.select(
        *GROUP_COLUMNS,
        F.coalesce(
            eligible_fences, "of_language", corpus_level.select("fences").scalar()
        ).alias("fences"),
    )


def apply_thresholds(
    metrics: DataFrame,
    thresholds: DataFrame,
    signals: Mapping[str, QualitySignal] = SIGNALS,
) -> DataFrame:
    """Add ``failed_rules`` and ``kept``. Only the base rules apply to a group that has no thresholds."""
    violations = [
        F.when(
            ~_signal_ratio(signal).between(
                F.col("fences")[name]["low"], F.col("fences")[name]["high"]
            ),
            name,
        )
        for name, signal in signals.items()
    ]
    joined_df = null_safe_join(metrics, thresholds, GROUP_COLUMNS, "left")
    flagged_df = joined_df.withColumn(
        "failed_rules", F.array_compact(F.array(*violations))
    )
    return flagged_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    ).drop("fences")


def _signal_ratio(signal: QualitySignal) -> Column:
    return F.try_divide(signal.numerator, signal.denominator)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate sliding windows. Windows are compared as text only if a hash repeats."""
    num_windows = F.size(words) - REPEAT_WINDOW + 1

    def map_windows(key_fn: Callable[[Column, Column], Column]) -> Column:
        return F.transform(
            F.sequence(F.lit(1), num_windows),
            lambda start: key_fn(F.slice(words, start, REPEAT_WINDOW), start),
        )

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["words"].isin(
                F.get(windows, i - 1)["words"], F.get(windows, i + 1)["words"]
            )

        return F.sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    all_distinct = (
        F.size(F.array_distinct(map_windows(lambda window, _: F.xxhash64(window))))
        == num_windows
    )
    window_texts = map_windows(
        lambda window, start: F.struct(
            F.concat_ws(" ", window).alias("words"), start.alias("start")
        )
    )
    exact_count = _evaluate_once(
        _evaluate_once(F.sort_array(window_texts), find_duplicate_starts),
        count_covered_words,
    )
    return F.when(num_windows < 2, 0).when(all_distinct, 0).otherwise(exact_count)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for every array element."""
    return F.transform(F.array(value), func)[0]
