"""Quality selection by importance resampling (Xie et al., 2023).

The target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's
importance weight is its likelihood ratio under the two models. Adding Gumbel noise to the log
weights and taking the top k samples k documents without replacement, in proportion to their weights.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.tables import materialize
from candlemill.llm.words import (
    WHITESPACE,
    RaggedArray,
    hash_ngrams,
    hash_words,
    map_texts,
    iter_text_chunks,
)
from candlemill.operators.ordering import running_totals

BUCKETS = 1 << 14
PRIOR_COUNT = 10
# A document is a high-quality candidate unless its log weight is below this quantile of the
# held-out examples by more than the margin, a practical upper bound on the Gumbel noise.
SMALL_SAMPLE_FRACTION = 0.01
GUMBEL_NOISE_MARGIN = 15

# Tokens are runs of alphanumeric characters or runs of punctuation. Case is preserved.
_TOKEN_CLASSES = bytes(
    0 if byte in WHITESPACE else 1 if byte > 127 or chr(byte).isalnum() else 2
    for byte in range(256)
)
_REPEAT_TOKEN = 1


def compute_log_ratios(
    target: DataFrame, raw: DataFrame, n_buckets: int = BUCKETS
) -> np.ndarray:
    """Return the log probability ratio of `target` to `raw` for each n-gram bucket.

    Counts cover every text in both inputs. The target model is smoothed towards the raw model, so
    buckets with few observations have a ratio near 1.
    """
    raw_counts = _count_ngrams(raw, n_buckets) + 1
    target_counts = _count_ngrams(target, n_buckets)
    raw_probs = raw_counts / raw_counts.sum()
    expected_counts = raw_probs * target_counts.sum()
    target_probs = (
        raw_probs * (target_counts + PRIOR_COUNT) / (expected_counts + PRIOR_COUNT)
    )
    return np.log(target_probs / target_probs.sum() / raw_probs)


def resample(
    docs: DataFrame,
    log_ratios: np.ndarray,
    k: int | Callable[[DataFrame], int],
    seed: int = 0,
) -> DataFrame:
    """Add `log_weight`, `draw` (log weight plus Gumbel noise) and `selected` (top `k` by draw).

    `k` is the sample size, or a function computing it from a DataFrame of `doc_id` and `log_weight`.
    Null or empty text has log weight 0. The noise is a hash of the seed and the nullable id and
    text, so it is deterministic across reruns and task retries. Duplicate rows get the same draw,
    and all rows tied with the k-th are selected. Only the draws are sorted; no text is shuffled.
    """

    def compute_log_weights(texts: list[bytes]) -> pa.Array:
        bucketed = _bucket_ngrams(texts, len(log_ratios))
        return pa.array(
            sum(ngrams.sums(log_ratios[ngrams.values]) for ngrams in bucketed)
        )

    weighted = docs.withColumn("log_weight", map_texts(compute_log_weights, "double"))
    perturbed = weighted.withColumn("draw", F.col("log_weight") + _gumbel_noise(seed))
    weights = materialize(perturbed.select("doc_id", "log_weight", "draw"))
    threshold = _get_selection_threshold(weights, k(weights) if callable(k) else k)
    return perturbed.withColumn("selected", F.col("draw") >= threshold)


def select_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 200_000, seed: int = 0
) -> DataFrame:
    """Run `resample`, targeting the documents whose `doc_id` has `quality` 1 in `labels`.

    Positive examples are capped at `max_examples`, sampled by id hash. A fifth are held out of the
    target model to estimate the weights of unseen high-quality text. The sample size is the number
    of documents with comparable weights, with a lower bound just below the size implied by the
    positive label rate. Null labels are ignored; if there are no labels, all documents are selected.
    """
    labelled = labels.filter(F.col("quality").isin(0, 1))
    pos_rate, n_labelled = labelled.agg(F.avg("quality"), F.count("*")).first()
    min_fraction = (
        pos_rate - 3 * math.sqrt(pos_rate * (1 - pos_rate) / n_labelled)
        if n_labelled
        else 1
    )
    positive_ids = labelled.filter("quality = 1").select("doc_id")
    examples = F.broadcast(
        materialize(
            positive_ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
        )
    )
    is_holdout = F.hash("doc_id") % 5 == 0

    def estimate_sample_size(weights: DataFrame) -> int:
        holdout_weights = weights.filter(is_holdout).join(
            examples, "doc_id", "left_semi"
        )
        (low_quantile,) = holdout_weights.agg(
            F.percentile("log_weight", SMALL_SAMPLE_FRACTION)
        ).first()
        is_candidate = F.col("log_weight") >= (low_quantile or 0) - GUMBEL_NOISE_MARGIN
        n_candidates, n_docs = weights.agg(
            F.count_if(is_candidate), F.count("*")
        ).first()
        return max(n_candidates, math.ceil(min_fraction * n_docs))

    target = docs.filter(~is_holdout).join(examples, "doc_id", "left_semi")
    return resample(docs, compute_log_ratios(target, docs), estimate_sample_size, seed)


def _bucket_ngrams(texts: list[bytes], n_buckets: int) -> list[RaggedArray]:
    """Return the hash bucket indices of the unigrams and of the bigrams.

    A token equal to its predecessor is replaced with `_REPEAT_TOKEN`. This concentrates repetition
    in a few buckets instead of mixing it with ordinary occurrences of the repeated word.
    """
    tokens = hash_words(texts, _TOKEN_CLASSES)
    is_repeat = tokens.values == np.roll(tokens.values, 1)
    is_repeat[tokens.firsts] = False
    tokens.values[is_repeat] = _REPEAT_TOKEN
    hashed = (hash_ngrams(tokens, n) for n in (1, 2))
    return [
        RaggedArray((ngrams.values % n_buckets).view(np.int64), ngrams.bounds)
        for ngrams in hashed
    ]


def _count_ngrams(docs: DataFrame, n_buckets: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for _, texts in iter_text_chunks(batches):
            for ngrams in _bucket_ngrams(texts, n_buckets):
                counts += np.bincount(ngrams.values, minlength=n_buckets)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), n_buckets)


def _gumbel_noise(seed: int) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12)
    return -F.log(-F.log((bits + 0.5) / 2.0**52))


def _get_selection_threshold(weights: DataFrame, k: int) -> float:
    draw_counts = weights.groupBy("draw").agg(F.count("*").alias("n"))
    ranked = running_totals(draw_counts, [], [F.desc("draw")], ["n"])
    (threshold,) = (
        ranked.filter(F.col("n_so_far") - F.col("n") < k).agg(F.min("draw")).first()
    )
    return float("inf") if threshold is None else threshold
