"""Vectorized word and n-gram operations on batches of UTF-8 texts, using NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts are processed in chunks of about this size to bound a worker's temporary arrays.
CHUNK_BYTES = 1 << 20

# A lookup table maps each byte to a class. A word is a run of one class; class 0 is a delimiter.
WHITESPACE = b" \t\n\v\f\r"
NON_WHITESPACE_MASK = bytes(byte not in WHITESPACE for byte in range(256))

_LONG_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class RaggedArray(NamedTuple):
    """Concatenated per-text sequences: text `i` has `values[bounds[i] : bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of values in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The text index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    @property
    def firsts(self) -> np.ndarray:
        """The start offsets of the non-empty sequences."""
        return self.bounds[:-1][self.sizes > 0]

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum `weights`, one per value, for each text."""
        totals = np.zeros(len(self.bounds) - 1)
        totals[self.sizes > 0] = np.add.reduceat(weights, self.firsts)
        return totals


def sizes_to_offsets(sizes: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert segment sizes to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + sizes[i])`."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of uint64 values with the bijective SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert each text to bytes, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def as_strings(texts: list[bytes | None]) -> pa.Array:
    """Convert bytes to an Arrow string array. Like Spark, this does not validate UTF-8."""
    return pa.array(texts, pa.binary()).view(pa.string())


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], portion_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Split batches into chunks of whole rows, yielding each with its `text` column as bytes."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        _, starts, counts = np.unique(
            sizes_to_offsets(sizes)[:-1] // portion_bytes,
            return_index=True,
            return_counts=True,
        )
        for start, count in zip(starts, counts, strict=True):
            chunk = batch.slice(start, count)
            yield chunk, as_bytes(chunk["text"])


def map_texts(func: Callable[[list[bytes]], pa.Array], result_type: str) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF, one chunk at a time."""

    @F.arrow_udf(result_type)
    def map_chunks(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})])
        return pa.concat_arrays([func(chunk_texts) for _, chunk_texts in chunks])

    return map_chunks("text")


def word_count() -> Column:
    """Count the words in the `text` column, split on ASCII whitespace. Null text counts as 0."""
    return map_texts(lambda texts: pa.array(np.diff(_find_words(texts)[-1])), "long")


def hash_words(
    texts: list[bytes], class_table: bytes = NON_WHITESPACE_MASK
) -> RaggedArray:
    """Compute a 64-bit hash of every word."""
    data, starts, ends, offsets = _find_words(texts, class_table)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    sizes = ends - starts
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    ) + sizes.view(np.uint64)
    pending = np.flatnonzero(sizes > 8)
    for byte_offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = sizes[pending] - byte_offset
        block = (
            uint64_view[starts[pending] + byte_offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] * _HASH_MULTIPLIER + block)
        pending = pending[remaining_bytes > 8]
    for word_idx in pending:
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            data[starts[word_idx] : ends[word_idx]]
        )
    return RaggedArray(hashes, offsets)


def hash_ngrams(words: RaggedArray, n: int) -> RaggedArray:
    """Compute a 64-bit hash of every word n-gram in each text."""
    count = max(len(words.values) - n + 1, 0)
    hashes = np.full(count, n, np.uint64)
    for shift in range(n):
        hashes *= _HASH_MULTIPLIER
        hashes += words.values[shift : shift + count]
    sizes = np.maximum(words.sizes - n + 1, 0)
    return RaggedArray(
        mix64(hashes[concat_ranges(words.bounds[:-1], sizes)]), sizes_to_offsets(sizes)
    )


def _find_words(
    texts: list[bytes], class_table: bytes = NON_WHITESPACE_MASK
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the joined and padded texts, word starts and ends, and per-text word offsets."""
    data = b" ".join([b"", *texts, b" " * 8])
    classes = np.frombuffer(data.translate(class_table), np.uint8)
    transitions = np.flatnonzero(classes[1:] != classes[:-1]) + 1
    start_indices = np.flatnonzero(classes[transitions])
    starts = transitions[start_indices]
    offsets = np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in texts])
    )
    return data, starts, transitions[start_indices + 1], offsets
