"""Remove long duplicate word sequences using backward search in a per-shard FM-index.

Comparing every document with every shard would be quadratic, so shards are partitioned by content.
A window's anchor is the minimum hash of its short n-grams. Identical windows share an anchor, and
adjacent windows usually do too, so a document splits into passages with one anchor each. A passage
is routed to its anchor's shard, unless that anchor occurs nowhere else. Each shard indexes its
passages, queries the index with them, and emits the intervals whose matching statistics reach the
window length. Hashes are used only for partitioning; words are compared exactly.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.fm_index import FMIndex
from candlemill.llm.tables import enrich_by_row_key, row_key, materialize
from candlemill.llm.words import (
    RaggedArray,
    as_strings,
    sizes_to_offsets,
    hash_ngrams,
    hash_words,
    iter_text_chunks,
    concat_ranges,
)

SHARD_PASSAGES = 4096
# Anchors with more distinct passages are treated as skewed: their windows are routed individually.
MAX_PASSAGES_PER_ANCHOR = 1000

_MAX_WINDOWS_PER_PASSAGE = 28
_INTERVALS_SCHEMA = "key binary, first long, end long"
_SPANS_TYPE = pa.list_(pa.struct({"first": pa.int64(), "end": pa.int64()}))
_RESULT_SCHEMA = """text string, n_words long, n_removed long,
    removed_spans array<struct<first long, end long>>"""


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 50,
    max_passages_per_anchor: int = MAX_PASSAGES_PER_ANCHOR,
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once in the corpus.

    Words are split on ASCII whitespace. All occurrences are removed, including those within one
    document or in duplicate rows; ids do not affect matching and may be null. `text` is replaced by
    the remaining words joined with single spaces. Adds `n_words` (before removal), `n_removed` and
    `removed_spans` (zero-based, end-exclusive word offsets). Null text stays null.
    """
    texts = docs.select(
        row_key().alias("key"), "text", F.lit(1).cast("long").alias("copies")
    )
    intervals = _find_duplicate_intervals(
        texts, window, max(1, 2 * window // 5), max_passages_per_anchor
    )
    intervals_by_row = intervals.groupBy(F.col("key").alias("row_key")).agg(
        F.flatten(F.collect_set(F.array("first", "end"))).alias("borders")
    )
    remove_udf = F.arrow_udf(_remove_intervals, _RESULT_SCHEMA)
    return enrich_by_row_key(
        docs,
        materialize(intervals_by_row),
        lambda attrs: remove_udf("text", attrs["borders"]),
    )


def _find_duplicate_intervals(
    texts: DataFrame, window: int, anchor_words: int, max_passages: int
) -> DataFrame:
    """Return word intervals covering the duplicate windows in `texts` (`key`, `text`, `copies`)."""
    occurrences = materialize(_find_shared_passages(texts, window, anchor_words))
    deduplicated = occurrences.groupBy("anchor", "text").agg(
        F.sum("copies").alias("copies")
    )
    passages = materialize(deduplicated.withColumn("key", F.unhex(F.md5("text"))))

    skewed_anchors = materialize(
        passages.groupBy("anchor").count().filter(F.col("count") > max_passages)
    )
    if anchor_words == window or skewed_anchors.isEmpty():
        matches = _search_passages(passages, window)
    else:
        # A full-window anchor has only one distinct text, so this split always resolves the skew.
        skewed, non_skewed = (
            passages.join(skewed_anchors, "anchor", how)
            for how in ("left_semi", "left_anti")
        )
        skewed_matches = _find_duplicate_intervals(
            materialize(skewed.drop("anchor")), window, window, max_passages
        )
        matches = _search_passages(non_skewed, window).unionByName(skewed_matches)

    joined = occurrences.join(
        materialize(matches).withColumnRenamed("key", "passage"), "passage"
    )
    return joined.select(
        "key", *((F.col("start") + F.col(x)).alias(x) for x in ("first", "end"))
    )


def _find_shared_passages(
    texts: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Return passages whose anchor occurs more than once. Counting anchors shuffles no text."""

    def compute_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, chunk_texts in iter_text_chunks(batches):
            text_indices, columns = _compute_passage_metadata(
                hash_words(chunk_texts), window, anchor_words
            )
            columns["uses"] *= chunk["copies"].to_numpy()[text_indices]
            yield pa.record_batch({"key": chunk["key"].take(text_indices), **columns})

    metadata = materialize(
        texts.mapInArrow(
            compute_metadata,
            "key binary, anchor long, start long, size long, uses long",
        )
    )
    shared_anchors = (
        metadata.groupBy("anchor").agg(F.sum("uses").alias("uses")).filter("uses > 1")
    )
    candidates = (
        metadata.join(materialize(shared_anchors.select("anchor")), "anchor")
        .groupBy("key")
        .agg(F.collect_set(F.struct("anchor", "start", "size")).alias("outlines"))
    )
    schema = "key binary, copies long, anchor long, start long, text string"
    passages = texts.join(materialize(candidates), "key").mapInArrow(
        _extract_passages, schema
    )
    return passages.withColumn("passage", F.unhex(F.md5("text")))


def _compute_passage_metadata(
    words: RaggedArray, window: int, anchor_words: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return each passage's text index, anchor, start offset, size and anchor occurrence count."""
    ngrams = hash_ngrams(words, anchor_words)
    ngrams_per_window = window - anchor_words + 1
    n_windows = np.maximum(words.sizes - window + 1, 0)
    windows = RaggedArray(
        concat_ranges(ngrams.bounds[:-1], n_windows), sizes_to_offsets(n_windows)
    )
    anchors = _sliding_minimum(ngrams.values, ngrams_per_window)[windows.values]

    is_run_start = anchors != np.roll(anchors, 1)
    is_run_start[windows.firsts] = True
    indices = np.arange(len(anchors))
    offset_in_run = indices - np.maximum.accumulate(indices * is_run_start)
    starts = np.flatnonzero(offset_in_run % _MAX_WINDOWS_PER_PASSAGE == 0)
    window_counts = np.diff(starts, append=len(anchors))

    text_indices = np.searchsorted(windows.bounds, starts, "right") - 1
    n_ngrams = window_counts + ngrams_per_window - 1
    ngram_starts = windows.values[starts]
    is_anchor = ngrams.values[concat_ranges(ngram_starts, n_ngrams)] == np.repeat(
        anchors[starts], n_ngrams
    )
    return text_indices, {
        "anchor": anchors[starts].view(np.int64),
        "start": ngram_starts - ngrams.bounds[text_indices],
        "size": window_counts + window - 1,
        "uses": np.add.reduceat(
            is_anchor, sizes_to_offsets(n_ngrams)[:-1], dtype=np.int64
        ),
    }


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk, texts in iter_text_chunks(batches):
        words, text_indices = [text.split() for text in texts], pc.list_parent_indices(
            chunk["outlines"]
        )
        anchors, starts, sizes = chunk["outlines"].flatten().flatten()
        spans = zip(
            *(column.to_numpy().tolist() for column in (text_indices, starts, sizes))
        )
        passage_texts = [
            b" ".join(words[text_idx][start : start + size])
            for text_idx, start, size in spans
        ]
        source_columns = {
            name: chunk[name].take(text_indices) for name in ("key", "copies")
        }
        passage_columns = {
            "anchor": anchors,
            "start": starts,
            "text": as_strings(passage_texts),
        }
        yield pa.record_batch(source_columns | passage_columns)


def _search_passages(passages: DataFrame, window: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_shard_duplicates(shard, window) for shard in _iter_shards(batches)
        )

    partitioned = passages.repartition("anchor").sortWithinPartitions("anchor")
    return partitioned.mapInArrow(search_partition, _INTERVALS_SCHEMA)


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split anchor-sorted passages into shards, keeping each anchor in a single shard."""
    buffer = None
    for batch in batches:
        buffer = pa.concat_batches([buffer, batch]) if buffer else batch
        while len(buffer) > SHARD_PASSAGES:
            anchors = buffer["anchor"].to_numpy()
            end = np.searchsorted(anchors, anchors[SHARD_PASSAGES - 1], "right")
            if end == len(buffer):
                break
            yield buffer.slice(0, end)
            buffer = buffer.slice(end)
    if buffer:
        yield buffer


def _find_shard_duplicates(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Index a shard and return the duplicate intervals in its passages.

    Every passage matches itself, so a duplicate requires two matches. A passage's longest suffix
    match covers all windows inside it; only windows that start earlier need a separate search.
    """
    tokens = pc.split_pattern(shard["text"].cast(pa.binary()), " ")
    symbols = tokens.flatten().dictionary_encode().indices.to_numpy() + 1
    words = RaggedArray(
        symbols, sizes_to_offsets(pc.list_value_length(tokens).to_numpy())
    )
    index = FMIndex(words, shard["copies"].to_numpy() > 1)

    suffix_lengths = index.matching_statistics(
        symbols, words.bounds[1:], words.sizes, min_count=2
    )
    n_remaining = words.sizes - np.maximum(suffix_lengths, window)
    remaining_ends = concat_ranges(words.bounds[:-1] + window, n_remaining)
    limits = np.full(len(remaining_ends), window)
    remaining_lengths = index.matching_statistics(
        symbols, remaining_ends, limits, min_count=2
    )

    ends = np.concatenate([words.bounds[1:], remaining_ends])
    lengths = np.concatenate([suffix_lengths, remaining_lengths])
    ends = ends[lengths >= window]
    lengths = lengths[lengths >= window]
    # Pad each passage by one position so that intervals from adjacent passages do not merge.
    ends += np.searchsorted(words.bounds, ends) - 1
    padded_offsets = words.bounds + np.arange(len(words.bounds))
    starts, ends = _merge_intervals(ends - lengths, ends)
    passage_indices = np.searchsorted(padded_offsets, starts, "right") - 1
    intervals = {
        "first": starts - padded_offsets[passage_indices],
        "end": ends - padded_offsets[passage_indices],
    }
    return pa.record_batch({"key": shard["key"].take(passage_indices), **intervals})


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = np.ones(len(starts) + 1, bool)
    has_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[has_gap[:-1]], ends[has_gap[1:]]


def _remove_intervals(texts: pa.Array, borders: pa.Array) -> pa.Array:
    cleaned_texts = []
    n_words = []
    n_removed = []
    spans = []
    for text, endpoints in zip(texts.cast(pa.large_binary()), borders, strict=True):
        words = (text.as_py() or b"").split()
        removed_spans = []
        if endpoints.is_valid:
            removed_spans = list(
                zip(
                    *_merge_intervals(*endpoints.values.to_numpy().reshape(-1, 2).T),
                    strict=True
                )
            )
        remaining_words, cursor = [], 0
        for start, end in [*removed_spans, (len(words), None)]:
            remaining_words += words[cursor:start]
            cursor = end
        cleaned_texts.append(b" ".join(remaining_words) if text.is_valid else None)
        n_words.append(len(words))
        n_removed.append(len(words) - len(remaining_words))
        spans.append(removed_spans)
    fields = [
        as_strings(cleaned_texts),
        pa.array(n_words),
        pa.array(n_removed),
        pa.array(spans, _SPANS_TYPE),
    ]
    return pa.StructArray.from_arrays(
        fields, ["text", "n_words", "n_removed", "removed_spans"]
    )
