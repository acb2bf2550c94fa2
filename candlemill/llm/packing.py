"""Hierarchical packing of documents into training sequences of several lengths.

Each document is split into full windows of the longest tier, and the remainder goes to the shortest
tier that fits it. Tiers are packed from longest to shortest, each filling its gaps with pieces from
the shorter ones. Packing runs on bounded pools inside the tokenization task, so token ids are never
shuffled. Sequences are then sorted by attention cost across the corpus and grouped into training
steps to balance the load across devices (Yao et al., 2025).
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.tables import materialize
from candlemill.llm.tokenizing import Encoder, read_vocabulary
from candlemill.llm.words import iter_text_chunks
from candlemill.operators.ordering import running_totals

_SEQUENCES_PER_BATCH = 256
_PIECES_SCHEMA = """doc_id long, row_id long, start long, length long, doc_tokens long,
    sequence_id long, offset long, tier long, ids binary"""


class Piece(NamedTuple):
    """A span of `length` tokens at offset `start` in the document at pool index `doc`."""

    length: int
    doc: int
    start: int


class PackingResult(NamedTuple):
    """The output of `pack_documents`.

    `pieces` maps each token span (`start`, `length`) of an input row (`doc_id`, `row_id`,
    `doc_tokens`) to its packed position (`sequence_id`, `offset`, `tier`), and stores its `ids` as
    little-endian uint32 values. `steps` assigns each sequence a `step`, numbered within its `tier`.
    """

    pieces: DataFrame
    steps: DataFrame

    def sequences(self) -> DataFrame:
        """Return `steps` with each sequence's `piece_lengths` and `ids`, zero-padded to the tier."""
        parts = F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
            "parts"
        )
        with_parts = self.steps.join(
            self.pieces.groupBy("sequence_id").agg(parts), "sequence_id"
        )
        concatenated_ids = F.aggregate(
            "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        )
        return with_parts.select(
            *self.steps.columns,
            F.col("parts.length").alias("piece_lengths"),
            F.rpad(
                concatenated_ids, (4 * F.col("tier")).cast("int"), F.lit(b"\0")
            ).alias("ids"),
        )


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    *,
    tiers: Sequence[int] = (256, 512, 1024),
    eos_id: int = 0,
    max_padding: int = 8,
    step_tokens: int = 1 << 16,
    pool_tokens: int = 1 << 20,
) -> PackingResult:
    """Tokenize whole documents, append `eos_id` to each, and put every token in exactly one piece.

    A sequence of the longest tier may have up to `max_padding` padding tokens to avoid splitting a
    document; shorter sequences are exactly full. Only the last sequence in each pool of about
    `pool_tokens` tokens may have more padding. A step holds `step_tokens` tokens, in sequences of
    the same tier and similar cost.

    A null or empty text yields only the EOS token. Duplicate rows and rows with a null id are
    packed normally and distinguished by `row_id`. Equal-length pieces are ordered deterministically.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(vocabulary_path)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_row_id = next_sequence_id = TaskContext.get().partitionId() << 33
        for doc_ids, tokens in _iter_token_pools(
            batches, vocabulary.value, eos_id, pool_tokens
        ):
            sequences = plan_sequences(list(map(len, tokens)), tiers, max_padding)
            for start in range(0, len(sequences), _SEQUENCES_PER_BATCH):
                chunk = sequences[start : start + _SEQUENCES_PER_BATCH]
                yield _build_piece_batch(
                    chunk, doc_ids, tokens, next_row_id, next_sequence_id + start
                )
            next_row_id = next_row_id + len(tokens)
            next_sequence_id = next_sequence_id + len(sequences)

    pieces = materialize(
        docs.select("doc_id", "text").mapInArrow(pack_partition, _PIECES_SCHEMA)
    )
    return PackingResult(pieces, _balance_steps(pieces, step_tokens))


def plan_sequences(
    lengths: Sequence[int], tiers: Sequence[int], max_padding: int
) -> list[tuple[int, list[Piece]]]:
    """Return the tier and pieces of each sequence, given the document lengths of one pool."""
    max_tier = max(tiers)
    pieces = [
        Piece(min(max_tier, length - start), doc, start)
        for doc, length in enumerate(lengths)
        for start in range(0, length, max_tier)
    ]
    sequences = [(max_tier, [piece]) for piece in pieces if piece.length == max_tier]
    pending = sorted(piece for piece in pieces if piece.length < max_tier)
    for tier, next_tier in pairwise(sorted({0, *tiers}, reverse=True)):
        while pending and pending[-1].length > next_tier:
            packed, padding = _fill_sequence(
                pending, tier, max_padding if tier == max_tier else 0
            )
            sequences.append((max_tier if padding else tier, packed))
    return sequences


def _fill_sequence(
    pending: list[Piece], capacity: int, max_padding: int
) -> tuple[list[Piece], int]:
    """Greedily pack the longest pieces that fit, then split one if the gap exceeds `max_padding`."""
    packed = []
    while n_fitting := bisect_left(pending, (capacity + 1,)):
        packed.append(pending.pop(n_fitting - 1))
        capacity -= packed[-1].length
    if capacity <= max_padding or not pending:
        return packed, capacity
    length, doc, start = pending.pop(0)
    insort(pending, Piece(length - capacity, doc, start + capacity))
    return [*packed, Piece(capacity, doc, start)], 0


def _iter_token_pools(
    batches: Iterator[pa.RecordBatch], vocabulary: str, eos_id: int, pool_tokens: int
) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    """Yield the ids and tokens of consecutive documents in pools of about `pool_tokens` tokens."""
    encoder = None
    doc_ids = []
    tokens = []
    n_tokens = 0
    for rows, texts in iter_text_chunks(batches, portion_bytes=4 * pool_tokens):
        encoder = encoder or Encoder(vocabulary)
        token_ids, bounds = encoder.encode(texts)
        token_ids = np.insert(token_ids, bounds[1:], eos_id)
        # Workers are reused across tasks, so free the memory Arrow holds for encoder hash tables.
        pa.default_memory_pool().release_unused()
        doc_ids += rows["doc_id"].to_pylist()
        tokens += np.split(token_ids, np.cumsum(np.diff(bounds) + 1)[:-1])
        n_tokens += len(token_ids)
        if n_tokens >= pool_tokens:
            yield doc_ids, tokens
            doc_ids, tokens, n_tokens = [], [], 0
    if tokens:
        yield doc_ids, tokens


def _build_piece_batch(
    sequences: list[tuple[int, list[Piece]]],
    doc_ids: list[int | None],
    tokens: list[np.ndarray],
    first_row_id: int,
    first_sequence_id: int,
) -> pa.RecordBatch:
    rows = []
    for sequence_id, (tier, pieces) in enumerate(sequences, first_sequence_id):
        offset = 0
        for length, doc, start in pieces:
            source_fields = (
                doc_ids[doc],
                first_row_id + doc,
                start,
                length,
                len(tokens[doc]),
            )
            token_bytes = tokens[doc][start : start + length].tobytes()
            rows.append((*source_fields, sequence_id, offset, tier, token_bytes))
            offset += length
    *int_columns, token_bytes = zip(*rows, strict=True)
    columns = [
        *(pa.array(column, pa.int64()) for column in int_columns),
        pa.array(token_bytes, pa.binary()),
    ]
    return pa.record_batch(
        columns, [field.split()[0] for field in _PIECES_SCHEMA.split(",")]
    )


def _balance_steps(pieces: DataFrame, step_tokens: int) -> DataFrame:
    """Group each tier's sequences into training steps by attention cost.

    Attention does not cross piece boundaries, so the cost is the sum of squared piece lengths.
    """
    sequences = pieces.groupBy("sequence_id", "tier").agg(
        F.sum("length").alias("n_tokens"),
        F.sum(F.col("length") * F.col("length")).alias("cost"),
    )
    tiebreakers = [F.xxhash64("sequence_id"), "sequence_id"]
    ranked = running_totals(
        sequences.withColumn("n", F.lit(1)), ["tier"], ["cost", *tiebreakers], ["n"]
    )
    sequences_per_step = F.greatest(F.floor(step_tokens / F.col("tier")), F.lit(1))
    step = F.floor((F.col("n_so_far") - 1) / sequences_per_step)
    return ranked.select(*sequences.columns, step.alias("step"))
