"""Synthetic documents and pure-Python reference implementations for the corpus operator tests."""

import random
import re

from pyspark.sql import functions as F

from tests.support import create_df

SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sé", "to", "vü", "wa", "zi", "ba", "do"]

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "count",
    "score",
    "fingerprint",
    "text_hash",
    "words",
    "part",
    "ids",
    "gram",
    "size",
    "docs",
    "a.b",
]


def generate_text(seed, num_words):
    """Generate deterministic synthetic text with about ten words per sentence."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(word + ("." if rng.random() < 0.1 else "") for word in words)


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c"),
    (904, "One"),
    (905, "ΟΔΟΣ İstanbul straße é 📦📦 \x00 中文，句子。"),
    (906, generate_text("long", 60_000)),
    (907, "a" * 70_000),
    (908, generate_text("repeated row", 40)),
    (908, generate_text("repeated row", 40)),
    (909, generate_text("one id", 40)),
    (909, generate_text("two texts", 40)),
    (None, generate_text("no id", 40)),
    (None, None),
]


def create_documents_df(spark, rows, schema="doc_id bigint, text string"):
    """Create a multi-partition DataFrame with passthrough columns that operators must ignore and preserve."""
    return (
        create_df(spark, schema, rows)
        .repartition(3)
        .withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
    )


def with_extra_columns(rows):
    return [(*row, *CONFLICTING_COLUMNS) for row in rows]


def reference_tokenize(text):
    return re.findall(
        r"(?:[^\W_]|[̀-ͯ])+", (text or "").replace("İ", "i").replace("Σ", "σ").lower()
    )


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]
