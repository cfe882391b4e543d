"""Near-duplicate detection using 64-bit SimHash fingerprints and multi-index hashing.

Fingerprints within a small Hamming distance are within an even smaller distance in at least one segment (Norouzi,
Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", CVPR 2012). Each segment therefore gets a
hash table, each non-empty bucket (``cell``) probes the buckets in a small Hamming ball around it, and the candidate
fingerprints are compared in full. The search is exact.

Exact duplicates share a fingerprint and are searched once. Skewed buckets are split into blocks that are compared in
separate tasks, and each task emits only a spanning forest of the edges it finds.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from waybill.llm.arrays import (
    SPARK_SEED,
    sizes_to_offsets,
    flatten_lists,
    parent_indices,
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
from waybill.operators.components import connected_components
from waybill.operators.joins import null_safe_join, lookup
from waybill.sources.scratch import materialize, release

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_SIZE = 512

_SHINGLE_BATCH_SIZE = 2**16
_PAIR_BATCH_SIZE = 2**20
# Shuffling a probe costs about as much as comparing this many pairs of fingerprints.
_PROBE_COST = 50


class Segment(NamedTuple):
    """A contiguous bit range of a fingerprint and its Hamming search radius."""

    shift: int
    width: int
    radius: int

    def cell(self) -> Column:
        """Return the bucket key: the fingerprint masked to this segment's bits."""
        return F.col("fingerprint").bitwiseAND(
            _to_signed((2**self.width - 1) << self.shift)
        )

    def ball(self) -> list[int]:
        """Return the XOR masks that map a bucket to each bucket within the search radius."""
        bits = [
            1 << position for position in range(self.shift, self.shift + self.width)
        ]
        return [
            _to_signed(sum(flips))
            for distance in range(self.radius + 1)
            for flips in combinations(bits, distance)
        ]

    def cost(self, num_fingerprints: int) -> float:
        """Estimate the search cost in comparisons, assuming uniformly distributed fingerprints."""
        ball_size = sum(
            comb(self.width, distance) for distance in range(self.radius + 1)
        )
        num_buckets = 2**self.width
        return ball_size * (
            _PROBE_COST * min(num_fingerprints, num_buckets)
            + num_fingerprints**2 / num_buckets
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint``, ``component_id`` and ``component_size`` for each row of ``docs``.

    Two documents share an edge if their fingerprints differ in at most ``max_distance`` bits. Each connected component
    is identified by its minimum id. Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter
    than a shingle is a single shingle; a null text or one without words has fingerprint zero. Rows with null or
    duplicate ids are treated as regular documents. Long texts are not truncated, other columns are ignored, and empty
    input returns no rows.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of :func:`find_near_duplicate_groups`.

    The row with the minimum id is kept, with nulls ordered last. Ties are broken by a hash of the row.
    """
    members = _assign_components(docs, shingle_words, max_distance).filter(
        "component_size > 1"
    )
    key_counts = members.groupBy(
        "doc_id", "text_hash", (_dedupe_sort_key() == F.col("first")).alias("stays")
    ).count()
    duplicate_keys = materialize(
        key_counts.filter("NOT stays OR count > 1"), "near-duplicates"
    )
    tied_docs = filter_documents_by_keys(
        docs, duplicate_keys.filter("stays"), "left_semi"
    )
    row = F.struct("*")
    deduped = tied_docs.groupBy("doc_id", text_hash()).agg(
        F.min_by(row, F.xxhash64(F.to_json(row))).alias("row")
    )
    return filter_documents_by_keys(docs, duplicate_keys, "left_anti").union(
        deduped.select("row.*")
    )


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed integer. A bit is set if more than half of the shingles' XXH64 hashes set it."""
    words = text.lower().split()
    shingles = zip(
        *[
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SPARK_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def plan_segments(num_fingerprints: int, max_distance: int) -> list[Segment]:
    """Choose the lowest-cost segmentation for this many fingerprints. All segmentations find the same pairs.

    The sum of ``radius + 1`` over all segments exceeds ``max_distance``, so every matching pair is within the radius of
    at least one segment.
    """

    def build_segments(num_segments: int) -> list[Segment]:
        widths = [(BITS + i) // num_segments for i in range(num_segments)]
        radii = [
            (max_distance + 1 + i) // num_segments - 1 for i in range(num_segments)
        ]
        return [
            Segment(sum(widths[:i]), widths[i], radii[i])
            for i in range(num_segments)
            if radii[i] >= 0
        ]

    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be between 0 and {BITS - 1}")
    plans = map(build_segments, range(1, max_distance + 2))
    return min(
        plans,
        key=lambda segments: sum(
            segment.cost(max(num_fingerprints, 2**20)) for segment in segments
        ),
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    segments: list[Segment],
    max_distance: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return edges between distinct fingerprints with the same connectivity as all pairs within ``max_distance``."""
    bucket_keys = F.array(*[segment.cell() for segment in segments])
    entries = fingerprints.select(
        "fingerprint", F.posexplode(bucket_keys).alias("table", "cell")
    )
    bucket_sizes = entries.groupBy("table", "cell").agg(F.count("*").alias("size"))
    buckets = materialize(
        bucket_sizes.withColumn("blocks", F.ceil(F.col("size") / block_size)), "cells"
    )
    block_id = F.pmod(F.xxhash64("fingerprint"), F.coalesce("blocks", F.lit(1))).alias(
        "block"
    )
    sized_entries = null_safe_join(
        entries, buckets.filter("blocks > 1"), ["table", "cell"], "left"
    )
    blocks = sized_entries.groupBy("table", "cell", block_id).agg(
        F.collect_list("fingerprint").alias("members")
    )

    block_pairs = _candidate_block_pairs(buckets, segments)
    block_pairs = null_safe_join(block_pairs, blocks, ["table", "cell", "block"])
    target_blocks = blocks.toDF("table", "found_cell", "found_block", "found_members")
    block_pairs = null_safe_join(
        block_pairs, target_blocks, ["table", "found_cell", "found_block"]
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in _find_close_pairs(*batch.columns, max_distance):
                yield pa.record_batch(
                    [*_spanning_forest(left, right)], names=["node", "root"]
                )

    return block_pairs.select("members", "found_members").mapInArrow(
        verify_candidates, "node bigint, root bigint"
    )


def _candidate_block_pairs(buckets: DataFrame, segments: list[Segment]) -> DataFrame:
    """Return the block pairs to compare.

    Each bucket pair is probed only from the larger key, and single-entry buckets do not probe themselves.
    """
    xor_masks = F.array(
        *[F.lit(segment.ball()).cast("array<bigint>") for segment in segments]
    )
    probes = (
        buckets.withColumn("flips", F.explode(xor_masks[F.col("table")]))
        .withColumn("found_cell", F.col("cell").bitwiseXOR(F.col("flips")))
        .filter("found_cell < cell OR (found_cell = cell AND size > 1)")
    )
    targets = buckets.select(
        "table",
        F.col("cell").alias("found_cell"),
        F.col("blocks").alias("found_blocks"),
    )
    last_target_block = F.when(F.col("flips") == 0, F.col("block")).otherwise(
        F.col("found_blocks") - 1
    )
    return (
        probes.join(targets, ["table", "found_cell"])
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("found_block", F.explode(F.sequence(F.lit(0), last_target_block)))
        .select("table", "cell", "block", "found_cell", "found_block")
    )


def _find_close_pairs(
    left_blocks: pa.Array, right_blocks: pa.Array, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the fingerprint pairs within ``max_distance`` from each block pair, in batches of bounded size."""
    (left_members, left_sizes), (right_members, right_sizes) = flatten_lists(
        left_blocks
    ), flatten_lists(right_blocks)
    block_idx = parent_indices(left_sizes)
    starts = sizes_to_offsets(right_sizes)[block_idx]
    pair_counts = right_sizes[block_idx]
    for batch in iter_batch_slices(pair_counts, _PAIR_BATCH_SIZE):
        left = np.repeat(left_members[batch], pair_counts[batch])
        right = right_members[concat_ranges(starts[batch], pair_counts[batch])]
        is_close = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        yield left[is_close], right[is_close]


def _spanning_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to one per non-root node, pointing to the minimum node of its connected component."""
    nodes, edges = np.unique(np.stack([left, right]), return_inverse=True)
    root = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        edges = root[edges]
    is_non_root = nodes != nodes[root]
    return nodes[is_non_root], nodes[root][is_non_root]


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id, text hash and fingerprint, along with its component's size and ``first`` member."""

    def fingerprint_batch(ids: pa.Array, hashes: pa.Array, texts: pa.Array) -> tuple:
        return (
            ids,
            hashes,
            [
                compute_fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
        )

    texts = docs.select(document_id(), text_hash(), sanitize_text())
    schema = "doc_id bigint, text_hash bigint, fingerprint bigint"
    fingerprints = materialize(
        map_slices(texts, fingerprint_batch, schema), "fingerprints"
    )
    nodes = fingerprints.groupBy("fingerprint").agg(
        F.min(_dedupe_sort_key()).alias("first"), F.count("*").alias("rows")
    )
    nodes = materialize(nodes, "distinct-fingerprints")
    edges = find_spanning_edges(
        nodes, plan_segments(nodes.count(), max_distance), max_distance
    )
    node_roots = lookup(
        nodes, connected_components(edges).toDF("fingerprint", "root"), "fingerprint"
    )
    node_roots = node_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    components = node_roots.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("rows").alias("component_size")
    )
    assignments = materialize(
        lookup(node_roots.select("fingerprint", "root"), components, "root").drop(
            "root"
        ),
        "components",
    )
    release(nodes)
    return lookup(fingerprints, assignments, "fingerprint")


def _dedupe_sort_key() -> Column:
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")


def _to_signed(value: int) -> int:
    return value - 2**BITS if value >> (BITS - 1) else value
