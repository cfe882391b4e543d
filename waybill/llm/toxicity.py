"""Toxicity classification with multiple-instance learning: sentence scores are learned from document labels.

A sentence's toxicity probability is a logistic function of its unigrams, word prefixes and bigrams. These are combined
with a noisy-OR: a document is toxic if any of its sentences is, with a small leak probability for causes the model does
not capture. The likelihood is fitted on document labels only, and the sentence scores then locate the toxic content.

Weights are non-negative, so adding benign text cannot dilute a toxic score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.arrays import (
    sizes_to_offsets,
    cut_lists,
    distinct_pairs,
    flatten_lists,
    xxhash64_rows,
    parent_indices,
)
from waybill.llm.corpus import (
    document_id,
    map_slices,
    apply_text_udf,
    text_hash,
    sanitize_text,
)
from waybill.llm.words import Words, split_sentences
from waybill.sources.scratch import materialize, release

THRESHOLD = 0.5
MAX_TRAINING_EXAMPLES = 30_000

# Word prefix lengths in bytes. Prefixes approximate stemming, so inflections of a word share features.
STEM_BYTES = (3, 4, 5, 6, 7, 8)

# Feature selection: the z-score for the lower confidence bound on a feature's precision, the minimum value of that
# bound, and its minimum odds ratio relative to the toxic rate across all examples.
_CONFIDENCE = 2.0
_MIN_PRECISION = 0.33
_MIN_ODDS_RATIO = 3.0
_START_BIAS, _WEIGHT_PENALTY = -10.0, 0.15
_STEPS, _STEP_SIZE, _DROPOUT = 300, 0.3, 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model with a weight per feature hash, a sentence bias and a leak term, both in log-odds."""

    features: pd.Index
    weights: np.ndarray
    bias: float
    leak: float

    def sentence_odds(self, sentences: pa.StringArray) -> np.ndarray:
        """Return the log-odds that each sentence is toxic."""
        sentence_idx, feature_idx = _match_known_features(sentences, self.features)
        return self.bias + np.bincount(
            sentence_idx, self.weights[feature_idx], len(sentences)
        )

    def noisy_or(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Combine sentence log-odds into a toxicity probability per text, given each text's sentence count."""
        return -np.expm1(
            -_softplus(self.leak)
            - np.bincount(parent_indices(counts), _softplus(logits), len(counts))
        )


def train(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_TRAINING_EXAMPLES
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Samples at most ``max_examples`` labelled ids by hash and uses their full texts. Features are counted in Spark, and
    only the positions of the selected features are collected for fitting. Null ids and labels are dropped, and an id
    with conflicting labels is treated as toxic. Examples are deduplicated by id and by text. With no toxic examples,
    all scores are near zero.
    """
    examples = _sample_training_examples(docs, labels, max_examples)
    selected_features = (
        _select_significant_features(examples).toArrow().sort_by("feature")
    )
    features = pd.Index(selected_features["feature"].to_numpy())

    def build_bags(hashes: pa.Array, is_toxic: pa.Array, texts: pa.Array) -> tuple:
        sentences, counts = split_sentences(texts)
        sentence_idx, feature_idx = _match_known_features(sentences, features)
        text_idx = parent_indices(counts)[sentence_idx]
        sizes = np.bincount(text_idx, minlength=len(texts))
        return (
            hashes,
            is_toxic,
            counts,
            cut_lists(sentence_idx - sizes_to_offsets(counts)[text_idx], sizes),
            cut_lists(feature_idx, sizes),
        )

    schema = "text_hash bigint, toxic boolean, sentences bigint, sentence array<int>, feature array<int>"
    bags = map_slices(examples, build_bags, schema).toArrow().sort_by("text_hash")
    release(examples)
    return _fit(bags, features, selected_features["precision"].to_numpy())


def score(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``n_sentences`` and the ``offending`` sentences for each row of ``docs``.

    ``offending`` lists the sentences at or above the threshold, or the highest-scoring ones if only the document as a
    whole reaches it. Each has a ``start`` and exclusive ``end`` in code points, and a ``score``. A null or empty text
    scores the leak probability. Long texts are not truncated. Null and duplicate ids are passed through, other columns
    are ignored, and empty input returns no rows. Does not shuffle.
    """

    def score_batch(ids: pa.Array, texts: pa.Array) -> tuple:
        sentences, counts = split_sentences(texts)
        logits = model.sentence_odds(sentences)
        text_idx = parent_indices(counts)
        scores = model.noisy_or(logits, counts)
        probs = _sigmoid(logits)
        max_probs = np.zeros(len(texts))
        np.maximum.at(max_probs, text_idx, probs)
        flagged = np.flatnonzero(
            (scores >= threshold)[text_idx]
            & (probs >= np.minimum(max_probs, threshold)[text_idx])
        )
        offsets = sizes_to_offsets(pc.utf8_length(sentences).to_numpy())
        text_starts = offsets[sizes_to_offsets(counts)[text_idx[flagged]]]
        spans = [
            offsets[flagged] - text_starts,
            offsets[flagged + 1] - text_starts,
            probs[flagged],
        ]
        offending = pa.StructArray.from_arrays(spans, ["start", "end", "score"])
        return (
            ids,
            scores,
            counts,
            cut_lists(offending, np.bincount(text_idx[flagged], minlength=len(texts))),
        )

    spans_type = "array<struct<start: bigint, end: bigint, score: double>>"
    schema = f"doc_id bigint, score double, n_sentences bigint, offending {spans_type}"
    return map_slices(docs.select(document_id(), sanitize_text()), score_batch, schema)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose :func:`score` is below the threshold, with all their columns."""

    def score_batch(texts: pa.Array) -> np.ndarray:
        sentences, counts = split_sentences(texts)
        return model.noisy_or(model.sentence_odds(sentences), counts)

    return docs.where(apply_text_udf(score_batch, "double") < threshold)


def _extract_features(
    sentences: pa.StringArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the sentence indices and hashes of all occurrences of each feature type."""
    words = Words(sentences)
    hashes = words.hashes()
    bigram_mask = words.within_text(2)
    yield words.text, hashes
    yield words.text[1:][bigram_mask], xxhash64_rows(hashes[:-1], hashes[1:])[
        bigram_mask
    ]
    for prefix_length in STEM_BYTES:
        long_enough = words.lengths > prefix_length
        yield words.text[long_enough], words.heads(prefix_length)[long_enough]


def _match_known_features(
    sentences: pa.StringArray, features: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (sentence index, feature index) pairs for occurrences of ``features``."""
    matches = []
    for sentence_idx, hashes in _extract_features(sentences):
        feature_idx = features.get_indexer(hashes)
        matches.append(
            np.stack([sentence_idx[feature_idx >= 0], feature_idx[feature_idx >= 0]])
        )
    return distinct_pairs(*np.concatenate(matches, axis=1))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select(document_id(), F.col("toxic").cast("int")).where(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("toxic") == 1).alias("toxic")
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled_docs = docs.select(document_id(), "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduped_by_id = labelled_docs.groupBy("doc_id", "toxic").agg(
        F.max(sanitize_text()).alias("text")
    )
    deduped_by_text = deduped_by_id.groupBy("text").agg(F.max("toxic").alias("toxic"))
    return materialize(
        deduped_by_text.select(text_hash(), "toxic", "text"), "labelled-texts"
    )


def _select_significant_features(examples: DataFrame) -> DataFrame:
    """Select features significantly associated with toxicity, with the Wilson lower bound of their ``precision``."""

    def count_document_frequencies(is_toxic: pa.Array, texts: pa.Array) -> tuple:
        sentences, counts = split_sentences(texts)
        sentence_idx, hashes = map(np.concatenate, zip(*_extract_features(sentences)))
        feature_idx, features = pd.factorize(hashes)
        text_idx, feature_idx = distinct_pairs(
            parent_indices(counts)[sentence_idx], feature_idx
        )
        toxic_feature_idx = feature_idx[
            is_toxic.to_numpy(zero_copy_only=False)[text_idx]
        ]
        return (
            features,
            np.bincount(toxic_feature_idx, minlength=len(features)),
            np.bincount(feature_idx),
        )

    doc_freqs = map_slices(
        examples.select("toxic", "text"),
        count_document_frequencies,
        "feature bigint, toxic bigint, n bigint",
    )
    n_toxic = F.sum("toxic")
    n = F.sum("n")
    z = _CONFIDENCE
    wilson_bound = (
        n_toxic + z**2 / 2 - z * F.sqrt(n_toxic * (n - n_toxic) / n + z**2 / 4)
    ) / (n + z**2)
    base_rate = examples.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
    threshold = max(
        _MIN_PRECISION,
        _MIN_ODDS_RATIO * base_rate / (_MIN_ODDS_RATIO * base_rate + 1 - base_rate),
    )
    return (
        doc_freqs.groupBy("feature")
        .agg(wilson_bound.alias("precision"))
        .where(F.col("precision") >= threshold)
    )


def _fit(bags: pa.Table, features: pd.Index, precision: np.ndarray) -> ToxicityModel:
    """Maximise the L1-regularised noisy-OR log-likelihood using projected Adam.

    A single toxic sentence is enough to explain a document's label, which would leave the features of its other toxic
    sentences without weight. Each weight update therefore drops a random half of every toxic document's sentences.
    """
    is_toxic = bags["toxic"].to_numpy()
    counts = bags["sentences"].to_numpy()
    (positions, sizes), (feature_idx, _) = (
        flatten_lists(bags[name].combine_chunks()) for name in ("sentence", "feature")
    )
    matched_sentences, sentence_idx = np.unique(
        sizes_to_offsets(counts)[parent_indices(sizes)] + positions, return_inverse=True
    )
    bag_idx = (
        np.searchsorted(sizes_to_offsets(counts), matched_sentences, side="right") - 1
    )
    num_unmatched = counts - np.bincount(bag_idx, minlength=len(counts))

    def compute_gradient(
        weights: np.ndarray, bias: float, leak: float, keep_mask: np.ndarray | bool
    ) -> np.ndarray:
        logits = bias + keep_mask * np.bincount(
            sentence_idx, weights[feature_idx], len(matched_sentences)
        )
        hazard = (
            _softplus(leak)
            + num_unmatched * _softplus(bias)
            + np.bincount(bag_idx, _softplus(logits), len(counts))
        )
        grad_hazard = np.where(is_toxic, np.exp(-hazard) / np.expm1(-hazard), 1.0)
        grad_logits = grad_hazard[bag_idx] * _sigmoid(logits)
        grad_weights = (
            np.bincount(
                feature_idx, (keep_mask * grad_logits)[sentence_idx], len(weights)
            )
            + _WEIGHT_PENALTY
        )
        grad_bias = (
            grad_logits.sum()
            + (grad_hazard * num_unmatched).sum() * _sigmoid(bias)
            + (bias - _START_BIAS)
        )
        return np.append(grad_weights, [grad_bias, grad_hazard.sum() * _sigmoid(leak)])

    params = np.append(
        np.log(precision / (1 - precision)) - _START_BIAS,
        [_START_BIAS, _START_BIAS / 2],
    )
    first_moment = 0.0
    second_moment = 0.0
    rng = np.random.default_rng(0)
    for step in range(1, _STEPS + 1):
        grad = compute_gradient(params[:-2], *params[-2:], keep_mask=True)
        drop_mask = is_toxic[bag_idx] & (rng.random(len(matched_sentences)) < _DROPOUT)
        grad[:-2] = compute_gradient(params[:-2], *params[-2:], keep_mask=~drop_mask)[
            :-2
        ]
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        params -= _STEP_SIZE * (1 - step / _STEPS) * direction
        params[:-2] = np.maximum(params[:-2], 0)
    nonzero_idx = np.flatnonzero(params[:-2])
    return ToxicityModel(
        features[nonzero_idx], params[nonzero_idx], *params[-2:].tolist()
    )


def _softplus(logits: np.ndarray | float) -> np.ndarray:
    """Return ``-log(1 - p)``, where ``p`` is the probability corresponding to ``logits``."""
    return np.logaddexp(0, logits)


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return np.exp(-_softplus(-logits))
