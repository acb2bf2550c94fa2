"""Tests for license notice detection. The misspellings are intentional."""

import random
import re

import pytest

from candlemill.llm.licenses import LICENSE_NOTICES, LicenseNotice, scan_licenses
from tests.llm.corpus import (
    make_documents,
    edge_case_documents,
    random_text,
    count_rows_by,
)

# Maps each input text to its expected matches: (label, edit distance, matched text).
CASES = {
    "Größe 語: Under  the MIT\nLicense.": [("mit", 0, "Under  the MIT\nLicense")],
    "under the MIT licence": [("mit", 1, "under the MIT licence")],
    "see undér the MITlicense now": [("mit", 2, "undér the MITlicense")],
    "Apache License, Version 2.0": [("apache-2", 0, "Apache License, Version 2")],
    "Apachi Lisense Version 2": [("apache-2", 2, "Apachi Lisense Version 2")],
    "CC BY-NC, cc_by_nc": [("cc-by-nc", 0, "CC BY-NC"), ("cc-by-nc", 0, "cc_by_nc")],
    "under the MPL license": [("mpl", 0, "under the MPL license")],
    "Apache License, Version 1.1": [],
    "undxr thx MIT lxcense": [],
    "acc by nc, cc by ncs": [],
}


def scan_notices(texts: list[str], **options: object) -> list[list]:
    scanned_df = scan_licenses(make_documents(enumerate(texts)), **options)
    return [row.notices for row in scanned_df.orderBy("doc_id").collect()]


def test_span_offsets_refer_to_original_text():
    for (text, expected), notices in zip(
        CASES.items(), scan_notices(list(CASES)), strict=True
    ):
        assert [
            (n.label, n.edits, text[n.first_char : n.end_char]) for n in notices
        ] == expected


def test_matches_every_phrase_within_max_edit_distance():
    rng = random.Random(3)
    texts = []
    expected_phrases = []
    for n in range(1500):
        phrase = mutated = rng.choice(LICENSE_NOTICES).phrase
        for _ in range(len(phrase) // 10):
            pos = rng.randrange(len(mutated.rstrip("2")))
            mutated = (
                mutated[:pos]
                + rng.choice(["", "q", "q" + mutated[pos]])
                + mutated[pos + 1 :]
            )
        texts.append(" ".join(["zzz"] * (n % 3) + [mutated] + ["zzz"] * (n % 2)))
        expected_phrases.append(phrase)
    for text, phrase, notices in zip(
        texts, expected_phrases, scan_notices(texts), strict=True
    ):
        assert [notice.phrase for notice in notices] == [
            phrase
        ] or "under" in phrase, text
        assert notices and notices[0].edits <= len(phrase) // 10, text


def test_exact_matches_agree_with_naive_search_including_overlaps():
    texts = [random_text(n, 200, vocabulary=4) for n in range(20)]
    for text, notices in zip(
        texts, scan_notices(texts, notices=[LicenseNotice("W1, W1!", "x")]), strict=True
    ):
        words = text.split()
        positions = [n for n in range(len(words)) if words[n : n + 2] == ["w1", "w1"]]
        assert [(n.first_word, n.end_word) for n in notices] == [
            (n, n + 2) for n in positions
        ]


def test_scans_edge_case_rows_without_truncation():
    rows = [
        *edge_case_documents(),
        (1, random_text(1, 200_000) + " all rights reserved"),
    ]
    scanned_df = scan_licenses(make_documents(rows)).selectExpr(
        "*", "get(notices.first_word, 0) as place"
    )
    word_pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    expected = {
        (n, len(re.findall(word_pattern, t or "")), 200_000 if n == 1 else None)
        for n, t in rows
    }
    counts = count_rows_by(scanned_df, "doc_id", "n_words", "place", keeps_others=True)
    assert (set(counts), counts.total()) == (expected, len(rows))


def test_accepts_empty_input_and_rejects_empty_phrase():
    assert scan_licenses(make_documents([])).isEmpty()
    with pytest.raises(ValueError):
        scan_licenses(make_documents([]), [LicenseNotice("--", "x")])
