"""Tests for payload parsing. The invalid payloads here are intentionally corrupted."""

import json
import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from candlemill.operators.faults import validate_payloads
from candlemill.operators.payloads import (
    parse_payloads,
    explode_payload_bars,
    get_latest_bars,
)
from tests.building import (
    make_date,
    make_keyed_payload,
    make_array_payload,
    make_payload_files,
    values,
)

KEYED_PAYLOAD = make_keyed_payload({1: "12.5", 0: "11"})
ARRAY_PAYLOAD = make_array_payload((0, "11"), (1, "12.5"))
SERIES_PREFIX = b'"Time Series (Daily)": {'

OUTCOME_CASES = {
    "keyed": (KEYED_PAYLOAD, "ok"),
    "listed": (ARRAY_PAYLOAD, "ok"),
    "no keyed bars": (make_keyed_payload({}), "ok"),
    "no listed bars": (make_array_payload(), "ok"),
    "surrounding white space": (b" \n" + KEYED_PAYLOAD + b"\t\r\n", "ok"),
    "other shape's field mistyped": (
        b'{"bars": 7, "source": [],' + KEYED_PAYLOAD[1:],
        "ok",
    ),
    "bad copy of a date first": (
        KEYED_PAYLOAD.replace(SERIES_PREFIX, SERIES_PREFIX + b'"2025-01-01": 1,'),
        "ok",
    ),
    "bad copy of a field first": (b'{"bars": 7,' + ARRAY_PAYLOAD[1:], "ok"),
    "negative values": (
        ARRAY_PAYLOAD.replace(b'"11"', b"-11").replace(b"100", b"-100"),
        "ok",
    ),
    "huge extra number": (b'{"x": ' + b"7" * 1200 + b"," + KEYED_PAYLOAD[1:], "ok"),
    "huge extra fraction": (b'{"x": 0.' + b"7" * 1200 + b"," + KEYED_PAYLOAD[1:], "ok"),
    "huge extra key": (b'{"' + b"k\\n" * 30_000 + b'": 1,' + ARRAY_PAYLOAD[1:], "ok"),
    "huge broken key": (
        b'{"' + b"k" * 60_000 + b'\\x": 1,' + ARRAY_PAYLOAD[1:],
        "invalid_json",
    ),
    "empty": (b"", "invalid_json"),
    "html": (b"<html>Bad gateway</html>", "invalid_json"),
    "cut off": (KEYED_PAYLOAD[:-1], "invalid_json"),
    "trailing text": (KEYED_PAYLOAD + b" oops", "invalid_json"),
    "trailing brace": (KEYED_PAYLOAD + b"}", "invalid_json"),
    "trailing member": (KEYED_PAYLOAD + b', "more": 1', "invalid_json"),
    "two values": (KEYED_PAYLOAD + b"," + KEYED_PAYLOAD, "invalid_json"),
    "single quotes": (KEYED_PAYLOAD.replace(b'"', b"'"), "invalid_json"),
    "bare NaN": (ARRAY_PAYLOAD.replace(b'"11"', b"NaN"), "invalid_json"),
    "line break in a string": (
        KEYED_PAYLOAD.replace(b"INSIDE", b"IN\nSIDE"),
        "invalid_json",
    ),
    "latin-1": (KEYED_PAYLOAD.replace(b"INSIDE", b"caf\xe9"), "invalid_json"),
    "other object": (b'{"unknown": "shape"}', "unknown_shape"),
    "list of payloads": (b"[" + ARRAY_PAYLOAD + b"]", "unknown_shape"),
    "null": (b"null", "unknown_shape"),
    "null series": (b'{"Time Series (Daily)": null,' + ARRAY_PAYLOAD[1:], "malformed"),
    "escaped series key": (b'{"Time Series \\u0028Daily)": null}', "malformed"),
    "control after a volume": (
        KEYED_PAYLOAD.replace(b'"100"', b'"5\\u0000"'),
        "malformed",
    ),
    "series as text": (
        KEYED_PAYLOAD.split(SERIES_PREFIX)[0] + b'"Time Series (Daily)": "{}"}',
        "malformed",
    ),
    "no symbol": (KEYED_PAYLOAD.replace(b"2. Symbol", b"Symbol"), "malformed"),
    "numeric symbol": (KEYED_PAYLOAD.replace(b'"INSIDE"', b"7.5"), "malformed"),
    "no refresh date": (
        ARRAY_PAYLOAD.replace(b"last_refreshed", b"refreshed"),
        "malformed",
    ),
    "impossible date": (
        ARRAY_PAYLOAD.replace(b"2025-01-02", b"2025-02-30"),
        "malformed",
    ),
    "unpadded date": (KEYED_PAYLOAD.replace(b"2025-01-01", b"2025-1-1"), "malformed"),
    "text for a bar": (ARRAY_PAYLOAD.replace(b"[", b'["halted",'), "malformed"),
    "null bar": (ARRAY_PAYLOAD.replace(b"[", b"[null,"), "malformed"),
    "grouped digits": (KEYED_PAYLOAD.replace(b'"11"', b'"1,100"', 1), "malformed"),
    "quoted NaN": (KEYED_PAYLOAD.replace(b'"11"', b'"NaN"', 1), "malformed"),
    "volume with a point": (ARRAY_PAYLOAD.replace(b"100", b"100.0"), "malformed"),
    "volume with an exponent": (ARRAY_PAYLOAD.replace(b"100", b"1e2"), "malformed"),
    "too big and malformed": (make_array_payload((0, "1e12"), (1, "n/a")), "malformed"),
    "price too big": (make_array_payload((0, "999999999999.9999995")), "out_of_range"),
    "price beyond any double": (
        ARRAY_PAYLOAD.replace(b'"11"', b"1e400"),
        "out_of_range",
    ),
    "keyed price of endless size": (
        make_keyed_payload({0: "1e2147483647"}),
        "out_of_range",
    ),
    "listed price of endless size": (
        ARRAY_PAYLOAD.replace(b'"11"', b"1e2147483647"),
        "out_of_range",
    ),
    "volume too big": (
        ARRAY_PAYLOAD.replace(b"100", b"9223372036854775808"),
        "out_of_range",
    ),
}


@pytest.fixture(scope="module")
def outcomes() -> dict[str, str]:
    files_df = make_payload_files(
        {f"{name}/A.json": content for name, (content, _) in OUTCOME_CASES.items()}
    )
    return dict(values(parse_payloads(files_df), "blob_path", "outcome"))


@pytest.mark.parametrize("name", OUTCOME_CASES)
def test_parse_outcome(outcomes, name):
    assert outcomes[f"{name}/A.json"] == OUTCOME_CASES[name][1]


def test_both_formats_yield_same_bars_with_ticker_from_path():
    files = {
        "2025/01/02/BRK.B.json": KEYED_PAYLOAD,
        "historical/BRK.B.json": ARRAY_PAYLOAD,
        "A.JSON": KEYED_PAYLOAD,
    }
    bars_df = explode_payload_bars(parse_payloads(make_payload_files(files)))
    assert values(bars_df, "source", "ticker", "bar_date", "close", "volume") == [
        (source, "BRK.B", make_date(n), close, 100)
        for source in ("alpha_vantage", "yahoo_finance")
        for n, close in enumerate([11, 12.5])
    ]


def test_long_ticker_is_rejected_only_when_payload_has_bars():
    files = {
        "a/ELEVENCHARS.json": KEYED_PAYLOAD,
        "b/ELEVENCHARS.json": make_keyed_payload({}),
    }
    files["c/" + "É" * 10 + ".json"] = KEYED_PAYLOAD
    actual = values(parse_payloads(make_payload_files(files)), "blob_path", "outcome")
    assert [outcome for _, outcome in actual] == ["out_of_range", "ok", "ok"]


def test_prices_are_rounded_from_exact_decimal_values():
    expected = {
        '"1.0000005"': "1.000001",
        '"-1.0000005"': "-1.000001",
        '" 2.5e1 "': "25",
        '"1e-2000000000"': "0",
        '"0e50"': "0",
        "0.10000049999999999999": "0.1",
        "123456789012.1234565": "123456789012.123457",
    }
    template = make_array_payload((0, "X"))
    files = {
        f"{text}/A.json": template.replace(b'"X"', text.encode()) for text in expected
    }
    closes = dict(
        values(
            explode_payload_bars(parse_payloads(make_payload_files(files))),
            "blob_path",
            "close",
        )
    )
    assert closes == {
        f"{text}/A.json": Decimal(price) for text, price in expected.items()
    }


def test_deduplication_prefers_greatest_path_then_last_occurrence():
    files = {
        "2025/01/02/A.json": make_keyed_payload({0: 1, 1: 1, 2: 1}),
        "2025/01/03/A.json": make_keyed_payload({0: 2, 1: 2}),
        "historical/A.json": make_array_payload((0, 4), (0, 3)),
        "later/A.json": make_array_payload((0, 5), (3, "abc")),
    }
    bars_df = get_latest_bars(parse_payloads(make_payload_files(files)))
    assert values(bars_df, "bar_date", "close") == [
        (make_date(0), 3),
        (make_date(1), 2),
        (make_date(2), 1),
    ]


class RawJsonNumber(str):
    """The text of an unquoted JSON number."""


def _require_match(pattern: str, text: str) -> str:
    return re.fullmatch(pattern, text, re.ASCII)[0]


def _reference_parse_bar(date_text: str, *prices_and_volume: str) -> tuple:
    *prices, volume = prices_and_volume
    decimal_pattern = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
    parsed_prices = [
        Decimal(_require_match(decimal_pattern, price)) for price in prices
    ]
    return (
        _reference_parse_date(date_text),
        *parsed_prices,
        int(_require_match(r"\s*[+-]?\d+\s*", volume)),
    )


def _reference_parse_date(text: str) -> date:
    return date.fromisoformat(_require_match(r"\d{4}-\d\d-\d\d", text))


def _reference_parse_bars(document: dict) -> list[tuple]:
    if "Time Series (Daily)" in document:
        assert type(document["Meta Data"]["2. Symbol"]) is str
        _reference_parse_date(document["Meta Data"]["3. Last Refreshed"])
        fields = ["1. open", "2. high", "3. low", "4. close", "5. volume"]
        entries = document["Time Series (Daily)"].items()
        return [
            _reference_parse_bar(key, *map(entry.get, fields)) for key, entry in entries
        ]
    _reference_parse_date(document["last_refreshed"])
    assert isinstance(document["bars"], list)
    fields = ["date", "open", "high", "low", "close", "volume"]
    return [_reference_parse_bar(*map(entry.get, fields)) for entry in document["bars"]]


def _reference_parse_payload(content: bytes) -> tuple[str, list | None]:
    """Parse a payload with Python's JSON parser and return its outcome and bars."""
    try:
        hooks = {
            "parse_float": RawJsonNumber,
            "parse_int": RawJsonNumber,
            "parse_constant": int,
        }
        document = json.loads(content.decode(), **hooks)
    except ValueError:
        return "invalid_json", None
    if not isinstance(document, dict) or (
        "Time Series (Daily)" not in document
        and document.get("source") != "yahoo_finance"
    ):
        return "unknown_shape", None
    try:
        bars = _reference_parse_bars(document)
    except (AssertionError, AttributeError, KeyError, TypeError, ValueError):
        return "malformed", None
    price_limit = Decimal("999999999999.9999995")
    price_step = Decimal("1e-6")
    if any(
        max(map(abs, bar[1:5])) >= price_limit or not -(2**63) <= bar[5] < 2**63
        for bar in bars
    ):
        return "out_of_range", None
    return "ok", [
        (
            bar_date,
            *(price.quantize(price_step, ROUND_HALF_UP) for price in prices),
            volume,
        )
        for bar_date, *prices, volume in bars
    ]


def _make_corrupted_payload(rng: random.Random) -> bytes:
    """Mutate a valid payload: delete or insert a byte, replace a value, or duplicate a key."""
    content = rng.choice(
        [KEYED_PAYLOAD, ARRAY_PAYLOAD, ARRAY_PAYLOAD.replace(b'"12.5"', b"12.5")]
    )
    fuzz_values = (
        b'null true 7 1.5 -0 1e13 "" "x" "7" "+.5" "{}" [] {} [1] [[]] {"a":1}'
    )
    fuzz_value = rng.choice(fuzz_values.split())
    offset = rng.randrange(len(content))
    key_match = rng.choice(list(re.finditer(rb'"[^"]*": ', content)))
    _, value_length = json.JSONDecoder().raw_decode(content[key_match.end() :].decode())
    value_end = key_match.end() + value_length
    return rng.choice(
        [
            content[:offset] + content[offset + 1 :],
            content[:offset]
            + bytes([rng.choice(b'{}[]",:\\ .-+e09\x00\xff')])
            + content[offset:],
            content[: key_match.end()] + fuzz_value + content[value_end:],
            content[: key_match.end()]
            + fuzz_value
            + b","
            + content[key_match.start() :],
            content[:value_end]
            + b","
            + key_match[0]
            + fuzz_value
            + content[value_end:],
        ]
    )


def test_parsing_corrupted_payloads_matches_reference_parser():
    rng = random.Random(7)
    files = {f"{n}/A.json": _make_corrupted_payload(rng) for n in range(4000)}
    for row in parse_payloads(make_payload_files(files).repartition(4)).collect():
        expected_outcome, expected_bars = _reference_parse_payload(files[row.blob_path])
        assert row.outcome == expected_outcome, files[row.blob_path]
        # JSON object members are unordered, so only compare order for arrays.
        normalize = sorted if row.source == "alpha_vantage" else list
        assert normalize(row.bars or []) == normalize(expected_bars or []), files[
            row.blob_path
        ]


def test_large_irregular_payload_is_fully_parsed():
    closes = [(n, "X") for n in range(20_000)]
    note = json.dumps('a "quoted" \\ word, ' * 50_000).encode()
    content = (
        b'{"note":'
        + note
        + b","
        + make_array_payload(*closes).replace(b'"X"', b"1.25")[1:]
    )
    bars_df = explode_payload_bars(
        parse_payloads(make_payload_files({"A.json": content}))
    )
    assert values(bars_df.groupBy("close").count(), "close", "count") == [
        (1.25, 20_000)
    ]


def test_validation_reports_all_errors_in_rejected_payload():
    invalid_bars_payload = ARRAY_PAYLOAD.replace(b'"open": "11", ', b"").replace(
        b'"12.5"', b"null", 1
    )
    errors_by_payload = {
        b"": [("file", "", "", "invalid_json")],
        b"7": [("file", "", "", "unknown_shape")],
        b'{"Time Series (Daily)": "{}"}': [
            ("header", "", "Meta Data", "missing"),
            ("header", "", "Time Series (Daily)", "invalid"),
        ],
        KEYED_PAYLOAD.replace(b'"INSIDE"', b"7").replace(b"3. Last", b"Last"): [
            ("header", "", "2. Symbol", "invalid"),
            ("header", "", "3. Last Refreshed", "missing"),
        ],
        KEYED_PAYLOAD.replace(
            SERIES_PREFIX, SERIES_PREFIX + b'"2025-01-01": 1, " [x": "{}",'
        ): [
            ("bar", " [x", "", "invalid"),
            ("bar", " [x", "date", "invalid"),
        ],
        invalid_bars_payload.replace(b"[", b"[null,").replace(b"100", b"9" * 30): [
            ("bar", "0", "", "invalid"),
            ("bar", "1", "open", "missing"),
            ("bar", "2", "open", "invalid"),
        ],
        KEYED_PAYLOAD.replace(b'"11"', b"1e12", 1).replace(b'"100"', b"9" * 30, 1): [
            ("bar", "2025-01-01", "1. open", "out_of_range"),
            ("bar", "2025-01-02", "5. volume", "out_of_range"),
            ("file", "", "ticker", "out_of_range"),
        ],
    }
    files = {
        f"{n}/ELEVENCHARS.json": content for n, content in enumerate(errors_by_payload)
    }
    errors_df = validate_payloads(make_payload_files(files | {"A.json": KEYED_PAYLOAD}))
    expected = [
        (path, *error)
        for path, content in files.items()
        for error in errors_by_payload[content]
    ]
    assert values(errors_df, *errors_df.columns) == expected


def test_validation_errors_match_rejected_payloads_and_quarantine_reasons():
    rng = random.Random(8)
    files_df = make_payload_files(
        {f"{n}/A.json": _make_corrupted_payload(rng) for n in range(1500)}
    )
    errors_by_path = {}
    for path, scope, entry, field, _ in validate_payloads(files_df).collect():
        errors_by_path.setdefault(path, set()).add(
            f"bar {entry}" if scope == "bar" else field or None
        )
    rejected = dict(
        values(parse_payloads(files_df).filter("outcome != 'ok'"), "blob_path", "fault")
    )
    assert errors_by_path.keys() == rejected.keys()
    assert [
        (path, error)
        for path, error in rejected.items()
        if error not in errors_by_path[path]
    ] == []
