"""License detection by the Dice coefficient of word bigrams, using only built-in Spark functions.

A license may be a whole file, a header or part of a line in a long text, so any contiguous span of words can match. Two
bigram sets reach a Dice coefficient of t only if their intersection covers at least t / (2 - t) of each. This is used
as a prefilter: a text is searched only for templates with which it shares that many bigrams.

Adding a template bigram never lowers a score, so the best spans start and end at the boundaries of runs of consecutive
hits. They are found by branch and bound. A search node represents all spans that start in one range of runs and end in
another. The longest span has the most shared bigrams and the shortest has the fewest non-template bigrams, which gives
an upper bound on the node's scores. Ranges are bisected down to single runs, and a node is pruned once its upper bound
falls below the threshold or is dominated by an overlapping span.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.corpus import (
    document_id,
    filter_documents_by_keys,
    text_hash,
    sanitize_text,
)
from waybill.llm.license_templates import standard_templates
from waybill.operators.joins import null_safe_join
from waybill.sources.scratch import materialize

MIN_DICE = 0.8

# URLs and copyright years vary between copies of a license.
_VARIABLE_PARTS = r"https?://\S+|(?:copyright|©)[ ©]*(?:\(c\) *)?\d{4}"
_WORD_SEPARATOR = r"[^a-z0-9\p{L}]+"
_SENTENCE_END = r"\n|[.!?]\s"
_ROUNDING_TOLERANCE = 1e-9
_DOCUMENT_KEYS = ["doc_id", "text_hash"]
# Number of neighbours compared on each side when pruning. A node dominated only by a more distant one is not pruned.
_NEIGHBOURS = 8


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] | None = None,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return one row per ``doc_id`` with the best-matching ``license``, its ``dice`` score and all ``licenses`` found.

    ``templates`` contains ``(license name, text)`` pairs. An overlapping match is kept only if it ranks first over most
    of its length. Ties are broken by longer template, then by name. If nothing matches, as with null or empty text,
    ``license`` and ``dice`` are null and ``licenses`` is empty. Rows with the same id, including null, are treated as
    one document. Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    templates_df = _create_templates_df(
        docs.sparkSession, standard_templates() if templates is None else templates
    )
    matches = _resolve_overlapping_matches(
        _match_templates(
            docs, _find_candidates(docs, templates_df, min_dice), templates_df, min_dice
        )
    )
    doc_licenses = matches.groupBy("doc_id").agg(
        F.min("match").alias("best"), F.collect_set("match.license").alias("all")
    )
    return null_safe_join(
        docs.select(document_id()).distinct(), doc_licenses, ["doc_id"], "left"
    ).select(
        "doc_id",
        "best.license",
        "best.dice",
        F.sort_array(F.coalesce("all", F.array())).alias("licenses"),
    )


def _find_candidates(
    docs: DataFrame, templates_df: DataFrame, min_dice: float
) -> DataFrame:
    """Find texts that share enough bigrams with a template to match. ``templates`` holds each one's runs of hits."""
    inverted_index = templates_df.select(
        "template", "template_size", F.explode("wanted").alias("bigram")
    )
    texts = _with_bigrams(docs.select(document_id(), text_hash(), sanitize_text()))
    # Boilerplate appears in many templates, so join hits to templates after the shuffle to avoid fan-out before it.
    hits = (
        texts.select(
            *_DOCUMENT_KEYS, F.posexplode_outer("bigrams").alias("at", "bigram")
        )
        .join(F.broadcast(inverted_index.select("bigram")), "bigram", "left_semi")
        .groupBy(*_DOCUMENT_KEYS)
        .agg(F.collect_set(F.struct("at", "bigram")).alias("hits"))
    )
    candidates = (
        hits.select(*_DOCUMENT_KEYS, F.inline("hits"))
        .join(F.broadcast(inverted_index), "bigram")
        .groupBy(*_DOCUMENT_KEYS, "template", "template_size")
        .agg(
            F.size(F.collect_set("bigram")).alias("shared"),
            F.sort_array(F.collect_list("at")).alias("places"),
        )
        .filter(
            F.col("shared")
            >= F.col("template_size") * (min_dice / (2 - min_dice))
            - _ROUNDING_TOLERANCE
        )
    )

    def find_run_boundaries(step: int) -> Column:
        return F.filter(
            "places", lambda pos, i: ~F.get("places", i + step).eqNullSafe(pos + step)
        )

    runs = F.struct(
        "template",
        find_run_boundaries(-1).alias("starts"),
        find_run_boundaries(1).alias("ends"),
    )
    return materialize(
        candidates.groupBy(*_DOCUMENT_KEYS).agg(
            F.collect_list(runs).alias("templates")
        ),
        "license-candidates",
    )


def _match_templates(
    docs: DataFrame, candidates: DataFrame, templates_df: DataFrame, min_dice: float
) -> DataFrame:
    """Return the spans that match a template, as ``first`` and ``last`` bigram positions."""
    candidate_docs = filter_documents_by_keys(
        docs.select(document_id(), "text"), candidates, "left_semi"
    )
    texts = null_safe_join(
        candidate_docs.select("doc_id", text_hash(), sanitize_text()),
        candidates,
        _DOCUMENT_KEYS,
    )
    sentences = F.split(_normalize_text(), _SENTENCE_END)
    continues_sentence = F.flatten(
        F.transform(
            sentences,
            lambda sentence: F.transform(_tokenize(sentence), lambda _, i: i > 0),
        )
    )
    return (
        _with_bigrams(
            texts.withColumn("goes_on", F.array_append(continues_sentence, False))
        )
        .select(*_DOCUMENT_KEYS, "bigrams", "goes_on", F.inline("templates"))
        .join(F.broadcast(templates_df), "template")
        .select("*", F.inline(_best_passages(min_dice)))
        .withColumns({"first": F.get("starts", "first"), "last": F.get("ends", "last")})
        .select(
            *_DOCUMENT_KEYS,
            "license",
            "template_size",
            "first",
            "last",
            F.col("reached").alias("dice")
        )
        .filter(F.col("dice") >= min_dice)
    )


def _best_passages(min_dice: float) -> Column:
    """Return the locally best-scoring spans for a row's template, as ``first`` and ``last`` run indices.

    When a span is smaller than its template and starts or ends mid-sentence, the adjacent word counts toward its size.
    Otherwise "distributed under the terms of the" would match a notice regardless of what follows it.
    """
    num_runs = F.size("starts")

    def branch_and_prune(nodes: Column, width: Column) -> Column:
        def split_node(node: Column) -> Column:
            range_starts = [
                (node["first"] + a * width, node["last"] + b * width)
                for a in (0, 1)
                for b in (0, 1)
            ]
            children = F.array(
                *[
                    F.struct(first.alias("first"), last.alias("last"))
                    for first, last in range_starts
                ]
            )
            return F.filter(
                children,
                lambda child: child["last"].between(child["first"], num_runs - 1),
            )

        def count_bigrams(node: Column) -> Column:
            first, last = node["first"], node["last"]
            start = F.get("starts", first)
            end = F.get("ends", F.least(last + width, num_runs) - 1)
            longest = _slice_bigrams(start, end)
            shortest = _slice_bigrams(
                F.get("starts", first + width - 1), F.get("ends", last)
            )
            left_pad, right_pad = (
                F.get("goes_on", word_pos).cast("int") for word_pos in (start, end + 2)
            )
            return F.struct(
                first.alias("first"),
                last.alias("last"),
                F.size(F.array_distinct(longest)).alias("size"),
                F.size(
                    F.array_distinct(_slice_bigrams(start - left_pad, end + right_pad))
                ).alias("widened"),
                F.size(F.array_intersect(longest, "wanted")).alias("shared"),
                F.size(F.array_except(shortest, "wanted")).alias("foreign"),
            )

        def score_node(node: Column) -> Column:
            size = F.greatest(node["size"], F.least(node["widened"], "template_size"))
            return F.struct(
                node["first"].alias("first"),
                node["last"].alias("last"),
                _dice_coefficient(node["shared"], size).alias("reached"),
                _dice_coefficient(
                    node["shared"], node["shared"] + node["foreign"]
                ).alias("bound"),
            )

        def dominates(other: Column, node: Column) -> Column:
            """Check if ``other``'s longest span overlaps all of ``node``'s and scores higher, or ties and is shorter."""
            end = other["last"] + width - 1
            start = node["first"] + width - 1
            is_better = (other["reached"] > node["bound"]) | (
                end - other["first"] < node["last"] - start
            )
            return (
                (other["reached"] >= node["bound"])
                & (start <= end)
                & (other["first"] <= node["last"])
                & is_better
            )

        def prune_dominated(sorted_nodes: Column) -> Column:
            def is_non_dominated(node: Column, i: Column) -> Column:
                low = F.greatest(i - _NEIGHBOURS, F.lit(0))
                high = F.least(i + _NEIGHBOURS, F.size(sorted_nodes) - 1)
                return ~F.exists(
                    F.sequence(low, high), lambda j: dominates(sorted_nodes[j], node)
                )

            return F.filter(sorted_nodes, is_non_dominated)

        scored_nodes = F.transform(
            F.transform(F.flatten(F.transform(nodes, split_node)), count_bigrams),
            score_node,
        )
        viable_nodes = F.sort_array(
            F.filter(scored_nodes, lambda node: node["bound"] >= min_dice)
        )
        # Bind the array to a lambda argument so it is evaluated once rather than once per node.
        return F.transform(F.array(viable_nodes), prune_dominated)[0]

    levels = F.sequence(F.ceil(F.log2(num_runs)), F.lit(0))
    widths = F.transform(levels, lambda level: F.pow(2, level).cast("int"))
    root = F.expr("struct(0 AS first, 0 AS last, 0d AS reached, 1d AS bound)")
    return F.aggregate(widths, F.array(root), branch_and_prune)


def _resolve_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Keep each ``match`` that ranks first at more than half of its positions."""
    sort_key = F.struct(
        -F.col("dice"), -F.col("template_size"), "license", "dice", "first", "last"
    )
    positions = matches.distinct().select(
        *_DOCUMENT_KEYS,
        sort_key.alias("match"),
        F.explode(F.sequence("first", "last")).alias("at")
    )
    best_match_counts = (
        positions.groupBy(*_DOCUMENT_KEYS, "at")
        .agg(F.min("match").alias("match"))
        .groupBy(*_DOCUMENT_KEYS, "match")
        .count()
    )
    return best_match_counts.filter(
        2 * F.col("count") > F.col("match.last") - F.col("match.first") + 1
    )


def _dice_coefficient(shared_count: Column, size: Column) -> Column:
    return 2 * shared_count / (size + F.col("template_size"))


def _slice_bigrams(first: Column, last: Column) -> Column:
    """Return the bigrams in an inclusive range. Inside a lambda, ``slice`` would copy the whole text for each span."""
    positions = F.when(first <= last, F.sequence(first, last)).otherwise(F.array())
    return F.transform(positions, lambda pos: F.col("bigrams")[pos])


def _normalize_text() -> Column:
    return F.replace(
        F.regexp_replace(F.lower("text"), _VARIABLE_PARTS, "\n"),
        F.lit("licence"),
        F.lit("license"),
    )


def _tokenize(normalized_text: Column) -> Column:
    return F.array_remove(F.split(normalized_text, _WORD_SEPARATOR), "")


def _with_bigrams(df: DataFrame) -> DataFrame:
    """Replace ``text`` with its ordered, hashed ``bigrams``, normalizing case, punctuation, spelling and variable parts."""
    left_words, right_words = (
        F.slice("words", start, F.greatest(F.size("words") - 1, F.lit(0)))
        for start in (1, 2)
    )
    bigrams = F.zip_with(
        left_words, right_words, lambda left, right: F.xxhash64(left, right)
    )
    return (
        df.withColumn("words", _tokenize(_normalize_text()))
        .withColumn("bigrams", bigrams)
        .drop("text", "words")
    )


def _create_templates_df(
    spark: SparkSession, templates: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build one row per template, with its distinct bigrams in ``wanted``. The size is bounded by ``templates``."""
    templates_json = json.dumps(
        [{"license": name, "text": text} for name, text in templates]
    )
    entries = F.posexplode(
        F.from_json(
            F.lit(templates_json), "array<struct<license: string, text: string>>"
        )
    )
    indexed_df = spark.range(1, numPartitions=1).select(
        entries.alias("template", "entry")
    )
    templates_df = _with_bigrams(indexed_df.select("template", "entry.*")).withColumn(
        "wanted", F.array_distinct("bigrams")
    )
    return materialize(
        templates_df.drop("bigrams").withColumn("template_size", F.size("wanted")),
        "license-templates",
    )
