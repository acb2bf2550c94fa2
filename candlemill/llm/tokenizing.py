"""Encode text with a `tokenizers` vocabulary, caching the token ids of each distinct word."""

import codecs
import json
import os
import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from candlemill.llm.words import RaggedArray, sizes_to_offsets

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
MAX_CACHE_BYTES = 32 << 20

# Byte classes. `_LEAD` is the lead byte of a two-byte, non-whitespace UTF-8 character.
_OTHER, _SPACE, _LINE_FEED, _STOP, _SIGN, _LETTER, _LEAD = range(7)
_PUNCTUATION = ".,;:!?#$%&*"
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[33:127] = [
    _LETTER if chr(byte).isalpha() else _SIGN for byte in range(33, 127)
]
_BYTE_CLASSES[list(_PUNCTUATION.encode())] = _STOP
_BYTE_CLASSES[list(b" \n")] = _SPACE, _LINE_FEED
_BYTE_CLASSES[0xC3:0xE0] = _LEAD
# Latin-1 letters, encoded as UTF-8.
_ACCENTED = r"\xC3[\x80-\x96\x98-\xB6\xB8-\xBF]"
_ACCENTED_BEFORE_PUNCTUATION = re.compile(f"{_ACCENTED}(?=[{_PUNCTUATION}])".encode())

# The tokenizer treats Latin letters with an optional leading space as one word. Its model maps each
# byte to a printable character: Latin-1 if printable, otherwise the next code point from 256 up.
_SINGLE_WORD_PATTERN = rf"^ ?(?:[A-Za-z]|{_ACCENTED}|[\xC4-\xC8][\x80-\xBF])+$"
_NON_PRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)
# This byte never occurs in UTF-8, so no BPE merge uses it and it can delimit words in one call.
_SEPARATOR = b"\xff"
_WORDS_PER_CALL = 64


def read_vocabulary(path: str | None = None) -> str:
    """Read a tokenizer's JSON, by default `DEFAULT_VOCABULARY` in the `TOKENIZER_DIR` directory."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text("utf-8")


class Encoder:
    """Produces the ids of `Tokenizer.encode(text, add_special_tokens=False)` several times faster.

    A byte-level tokenizer never merges across its word boundaries, so texts can be split at some of
    them and the token ids cached per fragment. Other tokenizers receive unsplit texts.
    """

    def __init__(self, vocabulary: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._may_cut = _splits_at_words(json.loads(vocabulary))
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = Tokenizer(self._tokenizer.model)
        self._known = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: list[bytes]) -> RaggedArray:
        """Return the token ids of each text as uint32 values."""
        data = b"".join(texts)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        is_boundary = (
            _find_word_boundaries(data)
            if self._may_cut
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = _to_binary_array(data, boundaries).dictionary_encode()
        _, byte_offsets, ids = (
            self._ids_of(fragments.dictionary).take(fragments.indices).buffers()
        )
        token_offsets = (
            np.frombuffer(byte_offsets, np.int64)[
                np.searchsorted(boundaries, text_offsets)
            ]
            // 4
        )
        return RaggedArray(
            np.frombuffer(ids or b"", "<u4", token_offsets[-1]), token_offsets
        )

    def _ids_of(self, fragments: pa.Array) -> pa.Array:
        """Return packed uint32 token ids for distinct fragments, encoding only cache misses."""
        if self._known.nbytes + self._known_ids.nbytes > MAX_CACHE_BYTES:
            self._known = self._known_ids = self._known[:0]
        dict_encoded = pa.concat_arrays([self._known, fragments]).dictionary_encode()
        misses = dict_encoded.dictionary[len(self._known) :]
        indices = dict_encoded.indices[len(self._known) :]
        self._known = dict_encoded.dictionary
        self._known_ids = pa.concat_arrays([self._known_ids, self._learn(misses)])
        return self._known_ids.take(indices)

    def _learn(self, fragments: pa.Array) -> pa.Array:
        is_word = (
            np.asarray(pc.match_substring_regex(fragments, _SINGLE_WORD_PATTERN))
            & self._may_cut
        )
        fragment_bytes = np.asarray(fragments)
        ids = [
            self._encode_whole(fragment_bytes[~is_word]),
            self._merge_words(fragment_bytes[is_word]),
        ]
        return pa.concat_arrays(ids).take(
            np.argsort(np.argsort(is_word, kind="stable"))
        )

    def _encode_whole(self, fragments: np.ndarray) -> pa.Array:
        texts = (fragment.decode(errors="replace") for fragment in fragments)
        ids = (
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        )
        return pa.array(
            [np.array(token_ids, "<u4").tobytes() for token_ids in ids],
            pa.large_binary(),
        )

    def _merge_words(self, words: np.ndarray) -> pa.Array:
        def encode_batch(start: int) -> list[int]:
            joined = _SEPARATOR.join([*words[start : start + _WORDS_PER_CALL], b""])
            return self._merger.encode_batch_fast([_bytes_to_unicode(joined)])[0].ids

        encoded_batches = map(encode_batch, range(0, len(words), _WORDS_PER_CALL))
        ids = np.fromiter(chain.from_iterable(encoded_batches), "<u4")
        ends = np.flatnonzero(
            ids == self._merger.token_to_id(_bytes_to_unicode(_SEPARATOR))
        )
        return _to_binary_array(
            np.delete(ids, ends), 4 * sizes_to_offsets(np.diff(ends, prepend=-1) - 1)
        )


def _bytes_to_unicode(data: bytes) -> str:
    return codecs.charmap_decode(data, "strict", _BYTE_TO_UNICODE)[0]


def _to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _splits_at_words(config: dict) -> bool:
    """Check for a plain byte-level tokenizer, which splits wherever `_find_word_boundaries` does."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    separator = _bytes_to_unicode(_SEPARATOR)
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer.get("add_prefix_space")
            or any(map(model.get, unsupported_options))
        )
        and [token for token in model["vocab"] if separator in token] == [separator]
        and all(
            re.fullmatch(rf"<[^\s{_PUNCTUATION}]*>", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


def _find_word_boundaries(data: bytes) -> np.ndarray:
    """Flag spaces next to a word, punctuation after a letter, and words after a single newline."""
    classes = np.frombuffer(
        (b"\0\0" + data + b"\0\0").translate(_BYTE_CLASSES), np.uint8
    )
    prev2 = classes[:-3]
    prev = classes[1:-2]
    current = classes[2:-1]
    following = classes[3:]
    at_space = (current == _SPACE) & ((prev >= _STOP) | (following >= _LETTER))
    at_line_start = (prev2 >= _STOP) & (prev == _LINE_FEED) & (current >= _LETTER)
    is_boundary = at_space | at_line_start | ((current == _STOP) & (prev == _LETTER))
    is_boundary[
        [match.end() for match in _ACCENTED_BEFORE_PUNCTUATION.finditer(data)]
    ] = True
    return is_boundary
