"""Exact round-trip tests for tokenization and sequence packing."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from candlemill.llm.packing import PackingResult, Piece, pack_documents, plan_sequences
from candlemill.llm.tokenizing import Encoder, read_vocabulary
from tests.llm.corpus import make_documents, edge_case_documents, random_text

ROWS = [(n, random_text(n, int(1.02**n))) for n in range(350)] + edge_case_documents()


def reference_token_ids(vocabulary: str, texts: list[str]) -> list[list[int]]:
    encodings = Tokenizer.from_str(vocabulary).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.fixture(scope="module")
def packing() -> PackingResult:
    return pack_documents(make_documents(ROWS), pool_tokens=50_000, step_tokens=4096)


@pytest.mark.parametrize("normalizer", ["null", '{"type":"Prepend","prepend":"x"}'])
def test_cached_fragment_encoding_matches_full_text_encoding(normalizer):
    vocabulary = Tokenizer.from_str(read_vocabulary()).to_str()
    vocabulary = vocabulary.replace('"normalizer":null', f'"normalizer":{normalizer}')
    chars = "  \n\n\t\r\0aZ.,!#'<|1é×ßж語😀\x1c\x85\xa0\u0301\u2003"
    parts = [*chars, "the", "'s", "<|endoftext|>"]
    rng = random.Random(9)
    texts = ["".join(rng.choices(parts, k=n % 14)) for n in range(10_000)]
    ids, offsets = Encoder(vocabulary).encode([text.encode() for text in texts])
    assert [
        part.tolist() for part in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(vocabulary, texts)


def test_fills_long_sequences_first_and_short_sequences_without_padding():
    assert plan_sequences([27, 5, 6, 2, 3, 3], tiers=(4, 8, 16), max_padding=0) == [
        (16, [Piece(16, 0, 0)]),
        (16, [Piece(11, 0, 16), Piece(5, 1, 0)]),
        (8, [Piece(6, 2, 0), Piece(2, 3, 0)]),
        (4, [Piece(3, 5, 0), Piece(1, 4, 0)]),
        (16, [Piece(2, 4, 1)]),
    ]


def test_pieces_reconstruct_tokens_of_each_row(packing):
    tokens_by_row = defaultdict(list)
    for piece in packing.pieces.orderBy("start").collect():
        row_tokens = tokens_by_row[piece.row_id, piece.doc_id, piece.doc_tokens]
        assert (piece.start, 4 * piece.length) == (len(row_tokens), len(piece.ids))
        row_tokens += np.frombuffer(piece.ids, "<u4").tolist()
    encoded = reference_token_ids(read_vocabulary(), [text or "" for _, text in ROWS])
    expected = (
        (n, len(ids) + 1, *ids, 0) for (n, _), ids in zip(ROWS, encoded, strict=True)
    )
    assert Counter((*key[1:], *ids) for key, ids in tokens_by_row.items()) == Counter(
        expected
    )


def test_sequences_are_contiguous_with_little_padding(packing):
    sequences = {row.sequence_id: row for row in packing.sequences().collect()}
    packed_bytes = defaultdict(bytes)
    for piece in packing.pieces.orderBy("offset").collect():
        assert 4 * piece.offset == len(packed_bytes[piece.sequence_id])
        packed_bytes[piece.sequence_id] += piece.ids
    for sequence_id, sequence in sequences.items():
        assert sequence.ids == packed_bytes[sequence_id].ljust(4 * sequence.tier, b"\0")
        assert sequence.n_tokens == sum(sequence.piece_lengths) <= sequence.tier
        assert sequence.tier in (1024, sequence.n_tokens)
    assert {row.tier for row in sequences.values()} == {256, 512, 1024}
    n_tokens, n_slots = np.sum(
        [(row.n_tokens, row.tier) for row in sequences.values()], axis=0
    )
    assert n_tokens > 0.99 * n_slots


def test_steps_batch_sequences_by_tier_and_cost(packing):
    for tier in (256, 512, 1024):
        steps = packing.steps.filter(f"tier = {tier}").orderBy("cost", "step").collect()
        assert [row.step for row in steps] == [
            n * tier // 4096 for n in range(len(steps))
        ]


def test_empty_input_returns_no_sequences():
    assert pack_documents(make_documents([])).sequences().isEmpty()
