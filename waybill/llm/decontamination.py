"""Finding benchmark items inside documents, by size-partitioned MinHash containment search.

The containment of an item in a document is the share of the item's distinct shingles that the document has too. Unlike
the Jaccard similarity it doesn't fade as the document grows. An item shorter than a shingle is one shingle of its own
length, which is looked for among the document's runs of that many words.

Items are partitioned by their number of shingles. An item's sketch is its k least shingle hashes (a bottom-k MinHash),
and each partition sets k above the number of shingles that its largest item may lack in a match. A document's sketch
for a partition is all its hashes up to the greatest one in that partition, so it grows with the document. A document
that contains an item must then share a known number of the item's sketch, however long it is: no match is lost. Only
such candidates are verified on all their shingles.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.arrays import (
    sizes_to_offsets,
    cut_lists,
    distinct_pairs,
    flatten_lists,
    iter_batch_slices,
    concat_ranges,
)
from waybill.llm.corpus import (
    document_id,
    map_slices,
    filter_documents_by_keys,
    text_hash,
    sanitize_text,
)
from waybill.llm.words import Words
from waybill.operators.joins import null_safe_join
from waybill.operators.ordering import with_running_totals
from waybill.operators.stacking import union_all
from waybill.sources.scratch import materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8

# An index of this many shingles takes about 150 MB per task. Larger benchmarks are searched in multiple blocks.
BLOCK_SHINGLES = 5_000_000

# Extra sketch hashes. They raise the required overlap so that a single common phrase can't produce a candidate.
_SPARE_VALUES = 2
_POSTINGS_PER_BATCH = 2**21


class SizePartition:
    """An inverted index from sketch hashes to items of similar size."""

    def __init__(
        self,
        items: np.ndarray,
        shingles: np.ndarray,
        offsets: np.ndarray,
        min_shared: np.ndarray,
    ):
        sizes = np.diff(offsets)[items]
        max_missing = sizes - min_shared[items]
        sketch_sizes = np.minimum(sizes, max_missing.max() + 1 + _SPARE_VALUES)
        sketch_hashes = shingles[concat_ranges(offsets[items], sketch_sizes)]
        unique_hashes, self._posting_sizes = np.unique(
            sketch_hashes, return_counts=True
        )
        self._values, self._posting_starts = pd.Index(unique_hashes), sizes_to_offsets(
            self._posting_sizes
        )
        self._postings = np.repeat(np.arange(len(items)), sketch_sizes)[
            np.argsort(sketch_hashes)
        ]
        self._items = items
        self._votes_needed = sketch_sizes - max_missing
        self._shortest_text = min_shared[items].min()

    def candidates(
        self, text_idx: np.ndarray, hashes: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (text index, item index) pairs whose sketches overlap enough for a possible containment match."""
        sketch_idx = np.flatnonzero(
            (hashes <= self._values[-1]) & (sizes >= self._shortest_text)[text_idx]
        )
        hash_idx = self._values.get_indexer(hashes[sketch_idx])
        text_idx, hash_idx = distinct_pairs(
            text_idx[sketch_idx[hash_idx >= 0]], hash_idx[hash_idx >= 0]
        )
        posting_sizes = self._posting_sizes[hash_idx]
        for text_slice in iter_batch_slices(
            np.bincount(text_idx, posting_sizes).astype(np.int64), _POSTINGS_PER_BATCH
        ):
            batch = slice(
                *np.searchsorted(text_idx, [text_slice.start, text_slice.stop])
            )
            hit_items = self._postings[
                concat_ranges(
                    self._posting_starts[hash_idx[batch]], posting_sizes[batch]
                )
            ]
            hit_texts = np.repeat(text_idx[batch], posting_sizes[batch])
            pair_keys, hit_counts = np.unique(
                hit_texts * len(self._items) + hit_items, return_counts=True
            )
            pair_texts, pair_items = np.divmod(pair_keys, len(self._items))
            is_candidate = hit_counts >= self._votes_needed[pair_items]
            yield from zip(
                pair_texts[is_candidate].tolist(),
                self._items[pair_items[is_candidate]].tolist(),
            )


class ContainmentIndex:
    """One block of benchmark items, each given as its sorted and distinct shingle hashes."""

    def __init__(self, items: pa.ListArray, min_containment: float):
        self._shingles, self.sizes = flatten_lists(items)
        threshold = Fraction(min_containment).limit_denominator(10**6)
        self._needed = -(
            -self.sizes.astype(np.int64) * threshold.numerator // threshold.denominator
        )
        self._ends = sizes_to_offsets(self.sizes)
        size_buckets = np.ceil(np.log2(self.sizes))
        self._partitions = [
            SizePartition(
                np.flatnonzero(size_buckets == bucket),
                self._shingles,
                self._ends,
                self._needed,
            )
            for bucket in np.unique(size_buckets)
        ]

    def search(self, text_idx: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return a (text index, item index, shared shingle count) row for each containment match."""
        sizes = np.bincount(text_idx)
        offsets = sizes_to_offsets(sizes)
        matches = []
        current_doc_idx = None
        for doc_idx, item_idx in sorted(
            pair
            for p in self._partitions
            for pair in p.candidates(text_idx, hashes, sizes)
        ):
            if doc_idx != current_doc_idx:
                current_doc_idx = doc_idx
                doc_hashes = np.sort(hashes[offsets[doc_idx] : offsets[doc_idx + 1]])
            item_hashes = self._shingles[
                self._ends[item_idx] : self._ends[item_idx + 1]
            ]
            n_shared = np.count_nonzero(
                doc_hashes.take(np.searchsorted(doc_hashes, item_hashes), mode="clip")
                == item_hashes
            )
            if n_shared >= self._needed[item_idx]:
                matches.append((doc_idx, item_idx, n_shared))
        return np.array(matches, np.int64).reshape(-1, 3)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """A row for each document and each benchmark item (``item_id``, ``text``) that it contains.

    The columns are ``doc_id``, ``text_hash``, ``item_id``, ``shared_shingles``, ``item_shingles`` and ``containment``.
    Case, punctuation and spacing don't matter. An item shorter than a shingle must occur whole, and one that is a
    common word is found in many documents. A null text or one without words contains nothing and is contained in
    nothing. Repeated documents are each reported, a repeated item once, and null ids like any other. Long texts are
    searched whole, other columns are ignored, and if either table is empty so is the result. The documents are read
    once per block of the benchmark, and never shuffled.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    items = benchmark.select(
        "item_id", F.xxhash64("text").alias("item_key"), sanitize_text()
    )
    texts_df = docs.select(document_id(), text_hash(), sanitize_text())
    blocks = _iter_item_blocks(
        items.select("item_key", "text").distinct(), shingle_words, block_shingles
    )
    matches = union_all(
        _find_block_matches(texts_df, block, min_containment, shingle_words)
        for block in blocks
    )
    return null_safe_join(
        matches, items.select("item_key", "item_id").distinct(), ["item_key"]
    ).select(
        "doc_id",
        "text_hash",
        "item_id",
        "shared_shingles",
        "item_shingles",
        (F.col("shared_shingles") / F.col("item_shingles")).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, preserving all columns."""
    matches = find_contamination(docs, benchmark, min_containment, shingle_words)
    return filter_documents_by_keys(
        docs,
        materialize(matches.select("doc_id", "text_hash").distinct(), "leaks"),
        "left_anti",
    )


def _iter_item_blocks(
    items: DataFrame, shingle_words: int, block_shingles: int
) -> Iterator[pa.Table]:
    """Collect item shingle sets in blocks of fewer than ``block_shingles`` shingles, not counting the last item."""

    def build_shingle_sets(keys: pa.Array, texts: pa.Array) -> tuple:
        words, shingles = Words(texts), []
        widths = np.clip(words.counts, 1, shingle_words)
        for width in np.union1d(widths, shingle_words):
            text_idx, hashes = words.shingles(width)
            width_mask = widths[text_idx] == width
            shingles.append((text_idx[width_mask], hashes[width_mask]))
        text_idx, hashes = map(np.concatenate, zip(*shingles))
        unique_hashes, hash_idx = np.unique(hashes, return_inverse=True)
        text_idx, hash_idx = distinct_pairs(text_idx, hash_idx)
        sizes = np.bincount(text_idx, minlength=len(texts))
        return keys, widths, sizes, cut_lists(unique_hashes[hash_idx], sizes)

    schema = "item_key bigint, width bigint, size bigint, shingles array<bigint>"
    shingle_sets = map_slices(items, build_shingle_sets, schema).where("size > 0")
    totals_df = with_running_totals(shingle_sets, [F.col("item_key")], "size")
    total_shingles = totals_df.agg(F.max("grand_total")).first()[0] or 1
    for start in range(0, total_shingles, block_shingles):
        block = totals_df.where(
            F.col("total_before").between(start, start + block_shingles - 1)
        )
        yield block.select("item_key", "width", "shingles").toArrow()


def _find_block_matches(
    texts_df: DataFrame, block: pa.Table, min_containment: float, shingle_words: int
) -> DataFrame:
    widths, indexes = block["width"].to_numpy(), []
    for width in np.union1d(widths, shingle_words):
        items = block.filter(widths == width)
        index = ContainmentIndex(items["shingles"].combine_chunks(), min_containment)
        indexes.append((width, index, items["item_key"].to_numpy()))

    def search_batch(
        doc_ids: pa.Array, text_hashes: pa.Array, texts: pa.Array
    ) -> tuple:
        words, matches = Words(texts), []
        for width, index, keys in indexes:
            text_idx, item_idx, n_shared = index.search(*words.shingles(width)).T
            matches.append((text_idx, keys[item_idx], n_shared, index.sizes[item_idx]))
        text_idx, *columns = map(np.concatenate, zip(*matches))
        return doc_ids.take(text_idx), text_hashes.take(text_idx), *columns

    schema = "doc_id bigint, text_hash bigint, item_key bigint, shared_shingles bigint, item_shingles bigint"
    return materialize(map_slices(texts_df, search_batch, schema), "contained-items")
