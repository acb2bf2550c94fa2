"""A pair of interpolated Kneser-Ney bigram models, one per class, that pool sparse counts.

Counts and models are DataFrames of any size. Per-class values are stored in columns suffixed `_0`
and `_1`. Words are positive integer ids below `WORD_RANGE`. A word's `key` is its id, and
a bigram's key is `previous * WORD_RANGE + word`.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from candlemill.llm.tables import materialize

WORD_RANGE = 1 << 31
CLASSES = (0, 1)
# Per-class occurrence count (`uses`) and document frequency (`texts`) of an n-gram.
COUNTS = ["uses_0", "uses_1", "texts_0", "texts_1"]

DISCOUNT = 0.75
# Prior odds that an n-gram's frequency differs between the two classes.
PRIOR_ODDS_OF_DIFFERENCE = 1e-3


class BigramModels(NamedTuple):
    """P(word | previous) = backoff(previous) * unigram(word) * exp(weight(previous, word)).

    `words` holds each known word's `backoff` and `unigram`. Out-of-vocabulary words map to a single
    token with backoff 1 and probability `unknown`. A text's log-likelihood is that of an all-unknown
    text of equal length, plus the `weight` of each word and bigram, looked up by `key` in `weights`.
    """

    words: DataFrame
    weights: DataFrame
    unknown: list[float]


def fit_bigram_models(counts: DataFrame, min_doc_freq: int) -> BigramModels:
    """Fit the models from the `COUNTS` columns of every word and bigram, identified by `key`.

    N-grams occurring in at least `min_doc_freq` texts are retained; the counts of pruned n-grams go
    to the backoff. Texts are assumed to begin and end with a boundary token, so each word's context
    count equals its occurrence count.
    """
    is_word = F.col("key") < WORD_RANGE
    is_frequent = F.col("texts") >= min_doc_freq
    pooled = counts.selectExpr(
        "*", "uses_0 + uses_1 as uses", "texts_0 + texts_1 as texts"
    )
    pooled = materialize(pooled.filter(is_word | is_frequent))
    totals = _collect_sums(
        pooled.filter(is_word),
        [*COUNTS, f"if(texts < {min_doc_freq}, uses, 0) as rare"],
    )
    odds = (totals.uses_1 + 1) / (totals.uses_0 + 1)
    class_shares = [1 / (1 + odds), odds / (1 + odds)]

    words = materialize(
        _with_class_shares(
            pooled.filter(is_word & is_frequent), totals, odds, F.lit(1.0)
        )
    )
    bigrams = pooled.filter(~is_word)
    lifts = words.select(
        "key", (F.col("share_1") / F.col("share_0") / odds).alias("lift")
    )
    lift = F.col("previous.lift") * F.col("word.lift")
    bigram_shares = _with_class_shares(
        _join_word_stats(bigrams, lifts), _collect_sums(bigrams, COUNTS), odds, lift
    )
    bigrams = materialize(bigram_shares)

    backoff_counts = materialize(_compute_backoff_counts(words, bigrams, class_shares))
    words, unknown_probs = _with_unigrams(backoff_counts, totals.rare, class_shares)
    return BigramModels(
        words,
        materialize(_compute_weights(words, bigrams, unknown_probs)),
        unknown_probs,
    )


def _expand_per_class(*templates: str) -> list[str]:
    return [template.format(c=c) for template in templates for c in CLASSES]


def _collect_sums(df: DataFrame, expressions: list[str]) -> Row:
    projected = df.selectExpr(*expressions)
    return projected.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in projected.columns)
    ).first()


def _decode_bigram_key() -> dict[str, Column]:
    return {
        "previous": F.expr(f"key div {WORD_RANGE}"),
        "word": F.col("key") % WORD_RANGE,
    }


def _join_word_stats(bigrams: DataFrame, words: DataFrame) -> DataFrame:
    """Join the statistics in `words` to each bigram as the structs `previous` and `word`."""
    stats = F.struct(*words.drop("key").columns)
    for side, word_id in _decode_bigram_key().items():
        word_stats = words.select(F.col("key").alias("number"), stats.alias(side))
        bigrams = (
            bigrams.withColumn("number", word_id)
            .join(word_stats, "number")
            .drop("number")
        )
    return bigrams


def _with_class_shares(
    counts: DataFrame, totals: Row, odds: float, lift: Column
) -> DataFrame:
    """Estimate each class's `share` of an n-gram's occurrences, with shrinkage towards a prior.

    Rare n-grams skew towards one class by chance, and that noise would outweigh the few informative
    ones. The prior share is based on the `odds` of class 1 times the `lift` expected from the
    n-gram's words. The observed share is weighted by the posterior probability of a real difference
    from the prior. The posterior uses document frequencies, so repeats within a text add no evidence.
    """
    texts, texts_0, texts_1 = map(F.col, ("texts", "texts_0", "texts_1"))
    text_odds = lift * (totals.texts_1 + 1) / (totals.texts_0 + 1)
    null_log_likelihood = texts_1 * F.log(text_odds) - texts * F.log1p(text_odds)
    alt_log_likelihood = (
        _log_factorial(texts_0) + _log_factorial(texts_1) - _log_factorial(texts + 1)
    )
    log_odds = (
        alt_log_likelihood - null_log_likelihood + math.log(PRIOR_ODDS_OF_DIFFERENCE)
    )
    posterior = 0.5 + 0.5 * F.tanh(log_odds / 2)

    def estimate_share(c: int) -> Column:
        expected = (odds * lift if c else 1) / (1 + odds * lift)
        observed = (F.col(f"uses_{c}") + DISCOUNT * expected) / (
            F.col("uses") + DISCOUNT
        )
        return (posterior * observed + (1 - posterior) * expected).alias(f"share_{c}")

    return counts.select("key", "uses", "texts", *map(estimate_share, CLASSES))


def _log_factorial(n: Column) -> Column:
    """Approximate log(n!) using Stirling's series, with an absolute error below 0.003."""
    return (
        (n + 0.5) * F.log1p(n)
        - (n + 1)
        + math.log(2 * math.pi) / 2
        + 1 / (12 * (n + 1))
    )


def _compute_backoff_counts(
    words: DataFrame, bigrams: DataFrame, class_shares: list[float]
) -> DataFrame:
    """Compute each word's context backoff mass (`rest`), `backoff` weight and `continuation` count.

    Both `rest` and `continuation` sum the discounts of retained bigrams and the full counts of
    pruned ones. The classes split one discount per bigram, so the minority class does not lose a
    larger fraction of a pooled count.
    """
    sum_exprs = _expand_per_class(
        f"sum({DISCOUNT} * share_{{c}}) as taken_{{c}}",
        f"sum((double(uses) - {DISCOUNT}) * share_{{c}}) as kept_{{c}}",
    )
    for side, word_id in _decode_bigram_key().items():
        bigram_totals = F.struct(
            F.sum("uses").alias("uses"), *map(F.expr, sum_exprs)
        ).alias(side)
        words = words.join(
            bigrams.groupBy(word_id.alias("key")).agg(bigram_totals), "key", "left"
        )

    def compute_backoff_mass(side: str, c: int) -> Column:
        pruned_count = F.col("uses") - F.zeroifnull(f"{side}.uses")
        return pruned_count * F.col(f"share_{c}") + F.zeroifnull(f"{side}.taken_{c}")

    columns = {}
    for c in CLASSES:
        backoff_mass = columns[f"rest_{c}"] = (
            compute_backoff_mass("previous", c) + DISCOUNT * class_shares[c]
        )
        columns[f"backoff_{c}"] = backoff_mass / (
            backoff_mass + F.zeroifnull(f"previous.kept_{c}")
        )
        columns[f"continuation_{c}"] = compute_backoff_mass("word", c)
    return words.withColumns(columns).select("key", "texts", *columns)


def _with_unigrams(
    words: DataFrame, oov_count: int, class_shares: list[float]
) -> tuple[DataFrame, list[float]]:
    """Add unigram probabilities, smoothing per-class continuation counts towards the pooled counts."""
    words = words.selectExpr(
        "*", "continuation_0 + continuation_1 as together"
    ).selectExpr(
        "*",
        *_expand_per_class(
            f"continuation_{{c}} * (1 - {DISCOUNT} / together) as own_{{c}}"
        ),
    )
    totals = _collect_sums(
        words, ["together", *_expand_per_class("continuation_{c}", "own_{c}")]
    )
    pooled_total = totals.together + oov_count + 1
    unknown_probs = []
    for c, class_share in enumerate(class_shares):
        discount_mass = (
            totals[f"continuation_{c}"] - totals[f"own_{c}"] + DISCOUNT * class_share
        )
        class_total = totals[f"own_{c}"] + oov_count * class_share + discount_mass
        smoothed_count = (
            F.col(f"own_{c}") + discount_mass * F.col("together") / pooled_total
        )
        words = words.withColumn(f"unigram_{c}", smoothed_count / class_total)
        smoothed_oov_count = (
            oov_count * class_share + discount_mass * (oov_count + 1) / pooled_total
        )
        unknown_probs.append(smoothed_oov_count / class_total)
    return words, unknown_probs


def _compute_weights(
    words: DataFrame, bigrams: DataFrame, unknown_probs: list[float]
) -> DataFrame:
    def compute_word_weight(c: int) -> Column:
        return F.log(F.col(f"backoff_{c}") * F.col(f"unigram_{c}") / unknown_probs[c])

    def compute_bigram_weight(c: int) -> Column:
        discounted_count = (F.col("uses") - DISCOUNT) * F.col(f"share_{c}")
        return F.log1p(
            discounted_count
            / (F.col(f"previous.rest_{c}") * F.col(f"word.unigram_{c}"))
        )

    bigrams = _join_word_stats(
        bigrams, words.select("key", *_expand_per_class("rest_{c}", "unigram_{c}"))
    )
    word_weights, bigram_weights = (
        df.select(
            "key",
            "texts",
            *(weight_fn(c).cast("float").alias(f"weight_{c}") for c in CLASSES),
        )
        for df, weight_fn in (
            (words, compute_word_weight),
            (bigrams, compute_bigram_weight),
        )
    )
    return word_weights.unionByName(bigram_weights)
