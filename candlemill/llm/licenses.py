"""Fuzzy search for short license notices.

A phrase that allows k edits is split into k + 1 seeds. By the pigeonhole principle, every match
contains at least one seed unchanged. An Aho-Corasick automaton finds the seeds of all phrases in a
single pass, so the expensive fuzzy matcher only runs on the few characters around each hit.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise, product
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from candlemill.llm.tables import expand_struct
from candlemill.llm.words import as_bytes, sizes_to_offsets


class LicenseNotice(NamedTuple):
    """A phrase that identifies a license, and the label to report for it."""

    phrase: str
    label: str


# Standard notice wording for common licenses.
LICENSE_NOTICES = (
    LicenseNotice("under the mit license", "mit"),
    LicenseNotice("permission is hereby granted free of charge", "mit"),
    LicenseNotice("apache license version 2", "apache-2"),
    LicenseNotice("under the bsd license", "bsd"),
    LicenseNotice("redistribution and use in source and binary forms", "bsd"),
    LicenseNotice("gnu general public license", "gpl"),
    LicenseNotice("gnu lesser general public license", "lgpl"),
    LicenseNotice("gnu affero general public license", "agpl"),
    LicenseNotice("mozilla public license", "mpl"),
    LicenseNotice("under the mpl license", "mpl"),
    LicenseNotice("cc by nc", "cc-by-nc"),
    LicenseNotice("cc by nd", "cc-by-nd"),
    LicenseNotice("cc by sa", "cc-by-sa"),
    LicenseNotice("creative commons attribution noncommercial", "cc-by-nc"),
    LicenseNotice("creative commons attribution sharealike", "cc-by-sa"),
    LicenseNotice("all rights reserved", "all-rights-reserved"),
)

_RESULT_SCHEMA = """n_words long, notices array<struct<
    label string, phrase string, edits int, similarity double,
    first_word long, end_word long, first_char long, end_char long>>"""

# Preserves digits and non-ASCII bytes, lowercases letters and maps everything else to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


class _Match(NamedTuple):
    start: int
    end: int
    edits: int
    notice: LicenseNotice


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[LicenseNotice] = LICENSE_NOTICES,
    chars_per_edit: int = 10,
) -> DataFrame:
    """Add `n_words` and `notices`, the matched license phrases ordered by position in the text.

    Words are runs of ASCII letters, digits and non-ASCII characters. Texts and phrases are
    normalized to lowercase words separated by single spaces. A match covers whole words and allows
    one edit per `chars_per_edit` characters of its phrase, but numbers must match exactly. A fuzzy
    match is dropped if it overlaps a better match; exact matches are always reported.

    Spans are zero-based, end-exclusive word and character offsets into the original text. Null and
    empty texts have no words and no notices. Rows are scanned independently, without a shuffle.
    """
    schema = StructType.fromDDL(_RESULT_SCHEMA)
    result_type = to_arrow_type(schema)
    normalized = [
        LicenseNotice(_normalize_text(phrase.encode())[0], label)
        for phrase, label in notices
    ]
    if (
        chars_per_edit < 2
        or not normalized
        or not all(notice.phrase for notice in normalized)
    ):
        raise ValueError(
            "Give phrases that have words, and at least two characters per edit."
        )

    @F.arrow_udf(schema)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _LicenseScanner(normalized, chars_per_edit)
        for texts in batches:
            yield pa.array(
                [scanner.report(text) for text in as_bytes(texts)], result_type
            )

    return expand_struct(docs, scan("text"))


class _LicenseScanner:
    def __init__(self, notices: Sequence[LicenseNotice], chars_per_edit: int) -> None:
        self._seeds = ahocorasick.Automaton()
        self._patterns = {}
        for notice in notices:
            phrase, n_seeds = notice.phrase, len(notice.phrase) // chars_per_edit + 1
            self._patterns[notice] = [
                regex.compile(
                    rf"(?<![^ ])(?! )(?:{regex.escape(phrase)}){{e<={max_edits}}}(?<! )(?= )"
                )
                for max_edits in range(n_seeds)
            ]
            for start, end in pairwise(
                len(phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                seed = phrase[start:end]
                self._seeds.add_word(seed, [*self._seeds.get(seed, []), (notice, end)])
        self._seeds.make_automaton()

    def report(self, text: bytes) -> dict:
        normalized, n_words = _normalize_text(text)
        normalized += " "
        candidates = {
            (notice, end_index + 1 - seed_end)
            for end_index, seed_entries in self._seeds.iter(normalized)
            for notice, seed_end in seed_entries
        }
        matches = {self._verify(normalized, *candidate) for candidate in candidates} - {
            None
        }
        return {
            "n_words": n_words,
            "notices": (
                _locate(text, _resolve_overlapping_matches(matches)) if matches else []
            ),
        }

    def _verify(
        self, normalized: str, notice: LicenseNotice, start: int
    ) -> _Match | None:
        """Return the match with the fewest edits near the candidate offset `start`, if any."""
        exact_pattern, *fuzzy_patterns = self._patterns[notice]
        if start >= 0 and (match := exact_pattern.match(normalized, start)):
            return _Match(*match.span(), 0, notice)
        offsets = range(
            max(start - len(fuzzy_patterns), 0), start + len(fuzzy_patterns) + 1
        )
        for pattern, offset in product(fuzzy_patterns, offsets):
            match = pattern.match(normalized, offset)
            if match and _preserves_numbers(notice.phrase, match[0]):
                return _Match(*match.span(), sum(match.fuzzy_counts), notice)
        return None


def _normalize_text(text: bytes) -> tuple[str, int]:
    words = text.translate(_NORMALIZATION_TABLE).split()
    return b" ".join(words).decode(errors="replace"), len(words)


def _preserves_numbers(phrase: str, matched_text: str) -> bool:
    return set(regex.findall("[0-9]+", phrase)) <= set(
        regex.findall("[0-9]+", matched_text)
    )


def _resolve_overlapping_matches(matches: set[_Match]) -> list[_Match]:
    """Drop fuzzy matches that overlap a better match."""
    selected, covered = [], set()
    for match in sorted(matches, key=lambda match: (match.edits, match)):
        if match.edits == 0 or covered.isdisjoint(range(match.start, match.end)):
            selected.append(match)
            covered.update(range(match.start, match.end))
    return sorted(selected)


def _locate(text: bytes, matches: list[_Match]) -> list[dict]:
    """Map offsets in the normalized text back to word and character offsets in the original."""
    translated = text.translate(_NORMALIZATION_TABLE).decode(errors="replace")
    word_spans = np.array([word.span() for word in regex.finditer("[^ ]+", translated)])
    normalized_offsets = sizes_to_offsets(word_spans[:, 1] - word_spans[:, 0] + 1)
    match_spans = np.searchsorted(normalized_offsets, [match[:2] for match in matches])
    return [
        {
            **match.notice._asdict(),
            "edits": match.edits,
            "similarity": 1 - match.edits / len(match.notice.phrase),
            "first_word": first,
            "end_word": end,
            "first_char": word_spans[first, 0],
            "end_char": word_spans[end - 1, 1],
        }
        for match, (first, end) in zip(matches, match_spans, strict=True)
    ]
