"""Incremental, reversible deduplication of lines shared by many documents.

Exact tables track each line's document references and document count. Sharded cuckoo filters store
the currently common lines at a few bytes each. Cleaning probes the filters first, so only the few
candidate lines that pass are joined to the exact counts. As documents are inserted and deleted,
lines that cross the threshold are added to or removed from their shard's filter.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm.cuckoo import CuckooFilter
from candlemill.llm.tables import enrich_by_row_key, row_key, materialize
from candlemill.llm.words import as_strings, iter_text_chunks
from candlemill.session import create_small_dataframe

# Broadcast the filters up to this total size; above it, shuffle the line keys by shard instead.
MAX_BROADCAST_BYTES = 64 << 20

# The two halves of a line's 128-bit digest: `high` selects the shard, `low` is the filter key.
_KEY_COLUMNS = ["high", "low"]
_LINES_SCHEMA = "row_key binary, doc_id long, line_no int, high long, low long"
_TABLE_SCHEMAS = {
    "references": "high long, low long, doc_id long",
    "counts": "high long, low long, n_docs long, keeper long",
    "filters": "shard long, content binary",
}
_SETTINGS_SCHEMA = "min_chars int, min_docs int, n_shards int"
_EMPTY_FILTER = CuckooFilter.holding([]).to_bytes()


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of the lines in a set of documents. Updates return a new index.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing A-Z.
    A line is common if it has at least `min_chars` code points and occurs in at least `min_docs`
    documents. Rows with the same id count as one document, and rows with a null id are not counted.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_chars: int
    min_docs: int
    n_shards: int

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        min_chars: int = 40,
        min_docs: int = 5,
        n_shards: int | None = None,
    ) -> "LineIndex":
        """Create an empty index, by default with one shard per shuffle partition."""
        tables = (
            create_small_dataframe(spark, [], schema)
            for schema in _TABLE_SCHEMAS.values()
        )
        n_shards = n_shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
        return cls(*tables, min_chars, min_docs, n_shards)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        """Load a saved index from `path`."""
        tables = (
            spark.read.schema(ddl).parquet(f"{path}/{name}")
            for name, ddl in _TABLE_SCHEMAS.items()
        )
        return cls(*tables, *spark.read.parquet(f"{path}/settings").first())

    def save(self, path: str) -> None:
        """Write the index to a new directory so that a later application can resume from it."""
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{path}/{name}")
        settings = [(self.min_chars, self.min_docs, self.n_shards)]
        create_small_dataframe(
            self.counts.sparkSession, settings, _SETTINGS_SCHEMA
        ).write.parquet(f"{path}/settings")

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Add the lines of `docs` to the index. Inserts are idempotent."""
        incoming = (
            _hash_lines(docs, self.min_chars)
            .select(*_KEY_COLUMNS, "doc_id")
            .dropna()
            .distinct()
        )
        added = materialize(
            incoming.join(self.references, [*_KEY_COLUMNS, "doc_id"], "left_anti")
        )
        existing_counts = self.counts.join(added, _KEY_COLUMNS, "left_semi")
        updated_counts = _aggregate_counts(
            existing_counts.unionByName(_to_unit_counts(added))
        )
        return self._updated(self.references.unionByName(added), added, updated_counts)

    def delete(self, doc_ids: DataFrame) -> "LineIndex":
        """Remove documents by `doc_id`, fully reverting their insertion. Unknown ids are ignored."""
        doc_ids = materialize(doc_ids.select("doc_id"))
        removed, remaining = (
            materialize(
                self.references.join(doc_ids, "doc_id", how).select(
                    *_KEY_COLUMNS, "doc_id"
                )
            )
            for how in ("left_semi", "left_anti")
        )
        updated_counts = _aggregate_counts(
            _to_unit_counts(remaining.join(removed, _KEY_COLUMNS, "left_semi"))
        )
        return self._updated(remaining, removed, updated_counts)

    def clean(
        self, docs: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Drop each common line from `text`, except in the highest `doc_id` that contains it.

        Adds `n_lines` (the original line count) and `dropped_lines` (zero-based line numbers). Null
        or empty text counts as one empty line and is left unchanged. Returns one row per input
        row, including duplicates.
        """
        candidates = self._recognized(docs, max_broadcast_bytes)
        lines_to_drop = (
            candidates.join(self._common(self.counts), _KEY_COLUMNS)
            .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
            .groupBy("row_key")
            .agg(F.collect_set("line_no").alias("line_nos"))
        )
        remove_lines_udf = F.arrow_udf(
            _remove_lines, "text string, n_lines long, dropped_lines array<int>"
        )
        return enrich_by_row_key(
            docs,
            lines_to_drop,
            lambda joined: remove_lines_udf("text", joined["line_nos"]),
        )

    def _common(self, counts: DataFrame) -> DataFrame:
        return counts.filter(F.col("n_docs") >= self.min_docs)

    def _shard(self) -> Column:
        return F.pmod("high", F.lit(self.n_shards))

    def _updated(
        self, references: DataFrame, changed_refs: DataFrame, updated_counts: DataFrame
    ) -> "LineIndex":
        counts = materialize(
            self.counts.join(changed_refs, _KEY_COLUMNS, "left_anti").unionByName(
                updated_counts
            )
        )
        old_keys, new_keys = (
            self._common(table).select(*_KEY_COLUMNS, F.lit(True).alias(name))
            for table, name in ((self.counts, "was"), (counts, "now"))
        )
        keys = (
            old_keys.join(new_keys, _KEY_COLUMNS, "full")
            .fillna(False)
            .withColumn("shard", self._shard())
        )
        by_shard = keys.groupBy("shard").cogroup(self.filters.groupBy("shard"))
        filters = materialize(
            by_shard.applyInArrow(_update_filter, _TABLE_SCHEMAS["filters"])
        )
        return replace(self, references=references, counts=counts, filters=filters)

    def _recognized(self, docs: DataFrame, max_broadcast_bytes: int) -> DataFrame:
        """Return the lines that pass their shard's filter, which may include false positives."""
        (total_bytes,) = self.filters.agg(F.sum(F.length("content"))).first()
        if (total_bytes or 0) <= max_broadcast_bytes:
            filters_by_shard = dict(self.filters.collect())
            filters = [
                filters_by_shard.get(shard, _EMPTY_FILTER)
                for shard in range(self.n_shards)
            ]
            return _hash_lines(
                docs, self.min_chars, docs.sparkSession.sparkContext.broadcast(filters)
            )
        # Deduplicate keys before probing so that a very common line does not skew its shard.
        lines = materialize(_hash_lines(docs, self.min_chars))
        probe_keys = (
            lines.select(*_KEY_COLUMNS).distinct().withColumn("shard", self._shard())
        )
        by_shard = probe_keys.groupBy("shard").cogroup(self.filters.groupBy("shard"))
        return lines.join(
            materialize(by_shard.applyInArrow(_probe_shard, "high long, low long")),
            _KEY_COLUMNS,
        )


def drop_common_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Index and clean `docs` in a single call; see `LineIndex` and `LineIndex.clean`."""
    return (
        LineIndex.empty(docs.sparkSession, min_chars, min_docs).insert(docs).clean(docs)
    )


def _hash_lines(
    docs: DataFrame, min_chars: int, filters: Broadcast | None = None
) -> DataFrame:
    """Return the position and digest of lines that meet `min_chars` and pass `filters`, if given."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_chunks(batches):
            hashed_lines = [
                (row_index, line_no, xxhash.xxh3_128_digest(key))
                for row_index, text in enumerate(texts)
                for line_no, line in enumerate(text.lower().split(b"\n"))
                if len((key := line.strip()).decode(errors="replace")) >= min_chars
            ]
            if hashed_lines:
                row_indices, line_nos, digests = zip(*hashed_lines, strict=True)
                high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
                doc_keys = batch.select(["row_key", "doc_id"]).take(list(row_indices))
                columns = [*doc_keys.columns, pa.array(line_nos, pa.int32()), high, low]
                yield pa.record_batch(
                    columns, ["row_key", "doc_id", "line_no", *_KEY_COLUMNS]
                )

    def hash_and_probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_filters = [CuckooFilter(content) for content in filters.value]
        for lines in hash_batches(batches):
            shards = lines["high"].to_numpy() % len(shard_filters)
            low = lines["low"].to_numpy()
            is_candidate = np.zeros(len(lines), bool)
            for shard in np.unique(shards):
                is_candidate[shards == shard] = shard_filters[shard].contains(
                    low[shards == shard]
                )
            yield lines.filter(is_candidate)

    keyed = docs.select(
        row_key().alias("row_key"), F.col("doc_id").cast("long"), "text"
    )
    return keyed.mapInArrow(hash_and_probe if filters else hash_batches, _LINES_SCHEMA)


def _to_unit_counts(references: DataFrame) -> DataFrame:
    return references.select(
        *_KEY_COLUMNS, F.lit(1).alias("n_docs"), F.col("doc_id").alias("keeper")
    )


def _aggregate_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_KEY_COLUMNS).agg(
        F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper")
    )


def _update_filter(shard: tuple, keys: pa.Table, stored: pa.Table) -> pa.Table:
    """Apply a shard's changes to its filter, rebuilding it from the exact keys on overflow."""
    low, was_common, is_common = (
        keys[name].to_numpy() for name in ("low", "was", "now")
    )
    shard_filter = CuckooFilter(
        stored["content"][0].as_py() if stored else _EMPTY_FILTER
    )
    shard_filter.remove_all(sorted(low[was_common & ~is_common].tolist()))
    if not shard_filter.add_all(sorted(low[is_common & ~was_common].tolist())):
        shard_filter = CuckooFilter.holding(sorted(low[is_common].tolist()))
    return pa.table({"shard": [shard[0].as_py()], "content": [shard_filter.to_bytes()]})


def _probe_shard(keys: pa.Table, stored: pa.Table) -> pa.Table:
    shard_filter = CuckooFilter(
        stored["content"][0].as_py() if stored else _EMPTY_FILTER
    )
    return keys.select(_KEY_COLUMNS).filter(
        shard_filter.contains(keys["low"].to_numpy())
    )


def _remove_lines(texts: pa.Array, line_nos: pa.Array) -> pa.Array:
    dropped_lines = [sorted(indices or ()) for indices in line_nos.to_pylist()]
    cleaned_texts, n_lines = [], []
    for text, indices in zip(texts.cast(pa.large_binary()), dropped_lines, strict=True):
        lines, drop_indices = (text.as_py() or b"").split(b"\n"), set(indices)
        cleaned_text = b"\n".join(
            line for line_no, line in enumerate(lines) if line_no not in drop_indices
        )
        cleaned_texts.append(cleaned_text if text.is_valid else None)
        n_lines.append(len(lines))
    fields = [
        as_strings(cleaned_texts),
        pa.array(n_lines),
        pa.array(dropped_lines, pa.list_(pa.int32())),
    ]
    return pa.StructArray.from_arrays(fields, ["text", "n_lines", "dropped_lines"])
