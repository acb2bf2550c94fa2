"""Toxicity scoring with two Kneser-Ney language models, trained on toxic and ordinary text.

Spark counts the words and bigrams of labelled texts in one pass, and model size grows with the
data. The most frequent entries are broadcast. If they do not all fit, the documents' other n-grams
are joined to the remaining entries, so scores do not depend on the broadcast limit.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.kneser_ney import (
    CLASSES,
    COUNTS,
    WORD_RANGE,
    BigramModels,
    fit_bigram_models,
)
from candlemill.llm.shingles import JaccardCriterion
from candlemill.llm.tables import enrich_by_row_key, row_key, materialize, expand_struct
from candlemill.llm.words import (
    RaggedArray,
    sizes_to_offsets,
    hash_words,
    map_texts,
    iter_text_chunks,
)

# A score is the posterior for a text of this many words with the same per-word likelihood.
STANDARD_LENGTH = 200
# A broadcast entry takes 16 bytes, so this is 128 MB.
MAX_BROADCAST_ENTRIES = 1 << 23

_WORD_BYTE_MASK = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_BOUNDARY_TOKEN = 1
_LOGLIK_COLUMNS = ["ordinary_loglik", "toxic_loglik"]
_COUNT_CHUNK_BYTES = 4 << 20


class ToxicityModel(NamedTuple):
    """The per-class language models and the prior log odds of toxic text."""

    bigrams: BigramModels
    prior: float


class _Entries(NamedTuple):
    """Sorted keys and a weight row per class. A final zero-weight sentinel handles missing keys."""

    keys: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, weights: DataFrame) -> "_Entries":
        keys, *class_weights = weights.drop("texts").toArrow().sort_by("key").columns
        return cls(
            np.append(keys, WORD_RANGE**2),
            np.pad(np.stack(class_weights), [(0, 0), (0, 1)]),
        )

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index, or -1 if missing. Sorted lookups improve cache locality."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        indices = np.searchsorted(self.keys, unique_keys)
        return np.where(self.keys[indices] == unique_keys, indices, -1)[inverse]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 200_000,
    min_texts: int = 3,
) -> ToxicityModel:
    """Fit a model on the documents whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    Up to `max_examples` labelled documents are sampled by id hash and then deduplicated. The models
    include every word and bigram found in at least `min_texts` texts; other words map to a single
    unknown token, and other bigrams back off. Null ids and labels are ignored, and conflicting
    labels resolve to toxic. With no training examples, every text scores one third.
    """
    train_labels = materialize(
        labels.filter(
            F.col("toxic").cast("int").isin(0, 1) & F.col("doc_id").isNotNull()
        )
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    docs = docs.select("doc_id", "text")
    train_labels = materialize(
        _deduplicate_examples(docs.join(F.broadcast(train_labels), "doc_id")).distinct()
    )
    models = fit_bigram_models(
        _count_ngrams(docs.join(F.broadcast(train_labels), "doc_id")), min_texts
    )
    n_toxic, n_labels = train_labels.agg(
        F.count_if(F.col("toxic") == 1), F.count("*")
    ).first()
    return ToxicityModel(models, math.log((n_toxic + 1) / (n_labels - n_toxic + 2)))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Add `ordinary_loglik` and `toxic_loglik` (per-word means over the full text) and `score`.

    The score is between 0 and 1; from 0.5 up, toxic is the more likely class. It depends only on
    the text, so duplicate rows score the same. Null texts and texts without words have
    log-likelihoods of 0 and score the prior probability of the toxic class.
    """
    weights = model.bigrams.weights
    unknown_log_probs = np.log(model.bigrams.unknown)
    cutoff = _get_broadcast_cutoff(weights, max_broadcast_entries)
    is_frequent = F.col("texts") > cutoff
    broadcast_entries = docs.sparkSession.sparkContext.broadcast(
        _Entries.of(weights.filter(is_frequent))
    )

    def compute_log_likelihoods(texts: list[bytes]) -> pa.Array:
        words, bigrams = _extract_ngram_keys(texts)
        sums = np.outer(unknown_log_probs, words.sizes)
        for keys in (words, bigrams):
            indices = broadcast_entries.value.find(keys.values)
            sums += [
                keys.sums(class_weights[indices].astype(float))
                for class_weights in broadcast_entries.value.weights
            ]
        return pa.StructArray.from_arrays(
            list(sums / np.maximum(words.sizes, 1)), _LOGLIK_COLUMNS
        )

    def add_rare_logliks(rare_logliks: Column) -> Column:
        return F.struct(
            *(
                (base_logliks[x] + F.zeroifnull(rare_logliks[x])).alias(x)
                for x in _LOGLIK_COLUMNS
            )
        )

    base_logliks = map_texts(
        compute_log_likelihoods, ", ".join(f"{name} double" for name in _LOGLIK_COLUMNS)
    )
    if cutoff:
        scored = enrich_by_row_key(
            docs,
            _score_rare_ngrams(docs, weights.filter(~is_frequent), broadcast_entries),
            add_rare_logliks,
        )
    else:
        scored = expand_struct(docs, base_logliks)
    log_odds = (
        STANDARD_LENGTH * (F.col("toxic_loglik") - F.col("ordinary_loglik"))
        + model.prior
    )
    return scored.withColumn("score", 1 / (1 + F.exp(-log_odds)))


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one `doc_id` per class and minimum shingle, dropping exact and most near duplicates.

    Otherwise the n-grams of a heavily duplicated text would be overrepresented in its class.
    """

    def get_min_shingles(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [shingles[:1].tobytes() for shingles in JaccardCriterion().sets(texts)]
        )

    fingerprinted = examples.withColumn("least", map_texts(get_min_shingles, "binary"))
    return (
        fingerprinted.groupBy("toxic", "least")
        .agg(F.min("doc_id").alias("doc_id"))
        .drop("least")
    )


def _extract_ngram_keys(texts: list[bytes]) -> tuple[RaggedArray, RaggedArray]:
    """Return unigram and bigram keys, appending a boundary token to each text that has words."""
    hashes = hash_words(
        [x.decode(errors="replace").lower().encode() for x in texts], _WORD_BYTE_MASK
    )
    word_ids = np.maximum(hashes.values % WORD_RANGE, _BOUNDARY_TOKEN + 1).view(
        np.int64
    )
    has_words = hashes.sizes > 0
    words = np.insert(word_ids, hashes.bounds[1:][has_words], _BOUNDARY_TOKEN)
    offsets = sizes_to_offsets(hashes.sizes + has_words)
    return RaggedArray(words, offsets), RaggedArray(
        np.roll(words, 1) * WORD_RANGE + words, offsets
    )


def _count_ngrams(examples: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_text_chunks(batches, _COUNT_CHUNK_BYTES):
            for keys in _extract_ngram_keys(texts):
                yield pa.record_batch(
                    _count_keys_per_class(keys, chunk["toxic"].to_numpy()),
                    ["key", *COUNTS],
                )

    partial_counts = examples.mapInArrow(
        count_partition, ", ".join(["key long", *(f"{x} int" for x in COUNTS)])
    )
    return partial_counts.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in COUNTS)
    )


def _count_keys_per_text(keys: RaggedArray) -> tuple[np.ndarray, ...]:
    """Return the unique keys, and the key index, text index and count of each (key, text) pair."""
    unique_keys, key_indices = np.unique(keys.values, return_inverse=True)
    pairs, counts = np.unique(
        key_indices * len(keys.sizes) + keys.owners, return_counts=True
    )
    return unique_keys, *np.divmod(pairs, len(keys.sizes)), counts


def _count_keys_per_class(keys: RaggedArray, classes: np.ndarray) -> list[np.ndarray]:
    """Return the unique keys with their per-class occurrence counts and document frequencies."""
    unique_keys, key_indices, text_indices, counts = _count_keys_per_text(keys)
    bins = classes[text_indices] * len(unique_keys) + key_indices
    sums = (
        np.bincount(bins, x, 2 * len(unique_keys)).astype(np.int32)
        for x in (counts, None)
    )
    return [
        unique_keys,
        *(class_counts for totals in sums for class_counts in np.split(totals, 2)),
    ]


def _get_broadcast_cutoff(weights: DataFrame, max_entries: int) -> int:
    """Return the lowest document frequency that at most `max_entries` exceed, or 0 if all fit."""
    n_entries = 0
    for doc_freq, count in sorted(
        weights.groupBy("texts").count().collect(), reverse=True
    ):
        if (n_entries := n_entries + count) > max_entries:
            return doc_freq
    return 0


def _score_rare_ngrams(
    docs: DataFrame, rare_weights: DataFrame, broadcast_entries: Broadcast
) -> DataFrame:
    """Return the non-broadcast entries' contribution to per-word log-likelihoods, by `row_key`."""

    def extract_rare_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_text_chunks(batches):
            for keys in _extract_ngram_keys(texts):
                unique_keys, key_indices, text_indices, counts = _count_keys_per_text(
                    keys
                )
                key_columns = {
                    "row_key": chunk["row_key"].take(text_indices),
                    "key": unique_keys[key_indices],
                }
                frequencies = pa.record_batch(
                    key_columns | {"frequency": counts / keys.sizes[text_indices]}
                )
                yield frequencies.filter(
                    broadcast_entries.value.find(unique_keys)[key_indices] < 0
                )

    unique_docs = docs.select(row_key().alias("row_key"), "text").dropDuplicates(
        ["row_key"]
    )
    rare_ngrams = unique_docs.mapInArrow(
        extract_rare_ngrams, "row_key binary, key long, frequency double"
    )
    agg_exprs = (
        F.expr(f"sum(frequency * weight_{c})").alias(_LOGLIK_COLUMNS[c])
        for c in CLASSES
    )
    return rare_ngrams.join(rare_weights, "key").groupBy("row_key").agg(*agg_exprs)
