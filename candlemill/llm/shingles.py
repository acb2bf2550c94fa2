"""Word shingle sets and exact Jaccard similarity checks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.words import as_bytes, hash_ngrams, hash_words, iter_text_chunks

CountLike = int | np.ndarray | Column


class JaccardCriterion(NamedTuple):
    """Two texts match if the Jaccard similarity of their shingle sets is at least `percent`.

    Texts are split on ASCII whitespace, with A-Z lowercased. A shingle is `shingle_words`
    consecutive words, or all the words of a shorter text, and is represented by a 64-bit hash.
    """

    shingle_words: int = 5
    percent: int = 80

    def sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = hash_words([text.lower() for text in texts])
        shingles = hash_ngrams(words, self.shingle_words)
        shingle_sets = [
            _distinct(values)
            for values in np.split(shingles.values, shingles.bounds[1:-1])
        ]
        for short_idx in np.flatnonzero((words.sizes > 0) & (shingles.sizes == 0)):
            word_hashes = words.values[
                words.bounds[short_idx] : words.bounds[short_idx + 1]
            ]
            shingle_sets[short_idx] = np.array(
                [xxhash.xxh3_64_intdigest(word_hashes)], np.uint64
            )
        return shingle_sets

    def reached(
        self, overlap: CountLike, size: CountLike, other_size: CountLike
    ) -> CountLike:
        """Check whether sets of these sizes with `overlap` common shingles meet the threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def possible(self, size: Column, other_size: Column) -> Column:
        """Check whether sets of these sizes could meet the threshold at maximum overlap."""
        return self.reached(F.least(size, other_size), size, other_size)


def verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, criterion: JaccardCriterion
) -> DataFrame:
    """Return the node pairs (`a`, `b`) whose `texts` meet `criterion` on their full shingle sets."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, left_texts in iter_text_chunks(batches):
            set_pairs = zip(
                criterion.sets(left_texts),
                criterion.sets(as_bytes(rows["other"])),
                strict=True,
            )
            is_match = [
                criterion.reached(
                    len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b)
                )
                for a, b in set_pairs
            ]
            yield rows.select(["a", "b"]).filter(is_match)

    def alias_texts(node_col: str, text_col: str) -> DataFrame:
        return texts.select(
            F.col("node").alias(node_col), F.col("text").alias(text_col)
        )

    with_texts = pairs.join(alias_texts("a", "text"), "a").join(
        alias_texts("b", "other"), "b"
    )
    return with_texts.mapInArrow(verify_batches, "a long, b long")


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return values[is_new]
