"""Find highly correlated tickers with locality-sensitive hashing (LSH), avoiding a cross join.

Once a quarter's returns are centred and normalized to unit length, their correlation is their
cosine similarity, and a random hyperplane separates them with probability angle / pi
(Charikar, 2002). Series that hash to the same bucket in any band of hyperplanes become
candidate pairs, and each candidate's correlation is then computed exactly.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.doubles import varies
from candlemill.operators.keys import salted_join
from candlemill.session import materialize

DAYS_PER_QUARTER = 92
FINGERPRINT_WORDS = 4
SERIES_PER_TASK = 2_000


@dataclass(frozen=True)
class Banding:
    """LSH parameters: band count, bits per band and maximum fingerprint Hamming distance."""

    n_bands: int
    band_bits: int
    max_differing_bits: int

    @classmethod
    def for_search(cls, n_series: int, threshold: float, recall: float) -> "Banding":
        """Scale band width with `n_series` to keep buckets small, and add bands to meet `recall`."""
        separation_prob = math.acos(threshold) / math.pi
        band_bits = max(8, n_series.bit_length() + 4)
        band_miss_prob = 1 - (1 - separation_prob) ** band_bits
        n_bands = math.ceil(math.log(1 - recall) / math.log(band_miss_prob))
        expected_distance = 64 * FINGERPRINT_WORDS * separation_prob
        return cls(
            n_bands,
            band_bits,
            math.ceil(expected_distance + 4 * math.sqrt(expected_distance)),
        )


def find_correlated_pairs(
    returns_df: DataFrame,
    threshold: float = 0.9,
    min_days: int = 40,
    recall: float = 0.995,
    seed: int = 42,
) -> DataFrame:
    """Return ticker pairs whose `return_1d` correlation over a quarter is at least `threshold`.

    Both tickers need a return on every trading day of the quarter. A pair exactly at the threshold
    is found with probability `recall`, and more strongly correlated pairs with higher probability.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie strictly between 0 and 1.")
    vectors_df = materialize(_build_quarterly_vectors(returns_df, min_days))
    # Deduplicate on the `shape` hash so that identical series are searched only once.
    unique_vectors_df = vectors_df.drop("ticker").dropDuplicates(["shape"])
    max_series_per_quarter = (
        vectors_df.groupBy("quarter_start").count().agg(F.max("count")).first()[0] or 0
    )
    candidates_df = _find_candidate_pairs(
        unique_vectors_df,
        Banding.for_search(max_series_per_quarter, threshold, recall),
        seed,
    )
    duplicates_df = vectors_df.groupBy("shape").count().where("count > 1")
    pairs_df = candidates_df.unionByName(
        duplicates_df.selectExpr("shape as shape_a", "shape as shape_b")
    )
    correlation = F.least(_dot(F.col("direction_a"), F.col("direction_b")), F.lit(1.0))
    correlated_df = (
        pairs_df.join(
            _select_pair_side(
                unique_vectors_df, "a", "direction", keep=["quarter_start", "n_days"]
            ),
            "shape_a",
        )
        .join(_select_pair_side(unique_vectors_df, "b", "direction"), "shape_b")
        .withColumn("correlation", correlation)
        .where(F.col("correlation") >= threshold)
        .join(_select_pair_side(vectors_df, "a", "ticker"), "shape_a")
        .drop("direction_a", "direction_b")
    )
    ticker_pairs_df = salted_join(
        materialize(correlated_df),
        _select_pair_side(vectors_df, "b", "ticker"),
        ["shape_b"],
        "inner",
        spread_by="ticker_a",
        rows_per_task=SERIES_PER_TASK,
    )
    return ticker_pairs_df.where("shape_a != shape_b or ticker_a < ticker_b").select(
        "quarter_start",
        F.least("ticker_a", "ticker_b").alias("ticker_a"),
        F.greatest("ticker_a", "ticker_b").alias("ticker_b"),
        "n_days",
        "correlation",
    )


def _select_pair_side(
    df: DataFrame, side: str, column: str, keep: Sequence[str] = ()
) -> DataFrame:
    return df.select(
        *keep, *(F.col(name).alias(f"{name}_{side}") for name in ("shape", column))
    )


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _dot(left: Column, right: Column) -> Column:
    return _sum(F.zip_with(left, right, lambda a, b: a * b))


def _build_quarterly_vectors(returns_df: DataFrame, min_days: int) -> DataFrame:
    """Build a unit vector (`direction`) and a content hash (`shape`) per ticker and quarter.

    Series with missing days or constant returns are excluded.
    """
    ticker_quarters_df = materialize(
        returns_df.groupBy(
            "ticker", F.trunc("bar_date", "quarter").alias("quarter_start")
        ).agg(
            F.count("return_1d").cast("int").alias("n_days"),
            F.avg("return_1d").alias("mean"),
            F.when(varies("return_1d"), F.stddev_pop("return_1d")).alias("spread"),
            F.sort_array(F.collect_list(F.struct("bar_date", "return_1d"))).alias(
                "days"
            ),
        )
    )
    # Only four rows per year, so this is small enough to broadcast.
    quarters_df = (
        ticker_quarters_df.select(
            "quarter_start", F.explode("days.bar_date").alias("bar_date")
        )
        .groupBy("quarter_start")
        .agg(F.count_distinct("bar_date").cast("int").alias("n_days"))
        .where(F.col("n_days") >= min_days)
    )
    l2_norm = F.col("spread") * F.sqrt("n_days")
    unit_vector = F.transform("days.return_1d", lambda x: (x - F.col("mean")) / l2_norm)
    return (
        ticker_quarters_df.where(F.col("spread") > 0)
        .join(F.broadcast(quarters_df), ["quarter_start", "n_days"])
        .select(
            "quarter_start",
            "n_days",
            "ticker",
            unit_vector.alias("direction"),
            F.struct(F.xxhash64("days"), F.xxhash64(F.reverse("days"))).alias("shape"),
        )
    )


def _find_candidate_pairs(
    vectors_df: DataFrame, banding: Banding, seed: int
) -> DataFrame:
    """Return the distinct `shape` pairs that share an LSH bucket and have similar fingerprints."""

    @F.pandas_udf("fingerprint array<bigint>, bands array<bigint>")
    def signature_udf(vectors: pd.Series) -> pd.DataFrame:
        return _compute_lsh_signatures(vectors, banding, seed)

    signatures_df = materialize(
        vectors_df.select(
            "quarter_start", "shape", signature_udf("direction").alias("s")
        )
    )
    buckets_df = signatures_df.select(
        "quarter_start",
        "shape",
        "s.fingerprint",
        F.posexplode("s.bands").alias("band", "sides"),
    ).withColumn("bucket", F.xxhash64("quarter_start", "band", "sides"))
    join_keys = ["bucket"]
    left_df, right_df = (
        _select_pair_side(buckets_df, side, "fingerprint", keep=join_keys)
        for side in "ab"
    )
    hamming_distance = sum(
        F.bit_count(
            F.col("fingerprint_a")[word].bitwiseXOR(F.col("fingerprint_b")[word])
        )
        for word in range(FINGERPRINT_WORDS)
    )
    collisions_df = salted_join(
        left_df,
        right_df,
        join_keys,
        "inner",
        spread_by="shape_a",
        rows_per_task=SERIES_PER_TASK,
    )
    return (
        collisions_df.where(F.col("shape_a") < F.col("shape_b"))
        .where(hamming_distance <= banding.max_differing_bits)
        .select("shape_a", "shape_b")
        .distinct()
    )


def _compute_lsh_signatures(
    vectors: pd.Series, banding: Banding, seed: int
) -> pd.DataFrame:
    padded = np.zeros((len(vectors), DAYS_PER_QUARTER))
    for row, vector in zip(padded, vectors, strict=True):
        row[: len(vector)] = vector
    rng = np.random.default_rng(seed)

    def hash_vectors(n_words: int, n_bits: int) -> list[np.ndarray]:
        hyperplanes = rng.standard_normal((n_words, DAYS_PER_QUARTER, n_bits))
        bit_values = np.left_shift(1, np.arange(n_bits, dtype=np.int64))
        return list(
            np.column_stack(
                [(padded @ projection > 0) @ bit_values for projection in hyperplanes]
            )
        )

    return pd.DataFrame(
        {
            "fingerprint": hash_vectors(FINGERPRINT_WORDS, 64),
            "bands": hash_vectors(banding.n_bands, banding.band_bits),
        }
    )
