"""A small synthetic market dataset with nulls, duplicates, ties or corrupt bytes in every table."""

import math
import random

from tests.building import (
    make_bar,
    make_date,
    make_history_row,
    make_timestamp,
    make_keyed_payload,
    make_array_payload,
    make_messy_loads,
    make_response,
    make_series,
    make_staged_row,
)

# The last two tickers sort differently by code point than by UTF-16 code unit.
TICKERS = ["", "A", "a", "A ", "^É=.", "ELEVENCHARS", "Ａ", "𝔸"]
DAYS = [*range(-5520, -5470), *range(-390, -350), *range(-15, 25)]


def make_edge_case_market() -> dict[str, list[tuple]]:
    """Return the rows of each input table, keyed by table name."""
    rng = random.Random(11)
    pick = rng.choice

    def make_random_payload() -> bytes:
        prices = [1, 2.5, -1, 0, "1e2", 7, 8, 9, "1e13", "n/a"]
        closes = [(pick(range(5)), pick(prices)) for _ in range(3)]
        well_formed = [make_keyed_payload(dict(closes))] * 6 + [
            make_array_payload(*closes)
        ] * 2
        return pick(
            [*well_formed, make_keyed_payload({}), b"", b"[]", b"\xff", b'{"Note": 1}']
        )

    def make_random_bar() -> tuple:
        close = pick([10] * 9 + ["10.0000005", 3, "1e12"])
        volume = pick([100] * 20 + [None, 2**63])
        ticker = pick([*TICKERS[:5] * 5, "NEW", None])
        return make_bar(ticker, pick(DAYS), close, volume, loaded=pick(range(10)))

    folders = ["", "2025/01/03/", "2025/01/05/", "historical/", "other folder/"]
    statuses = [200] * 8 + [None, 204, 404, 429, 500, 600]
    scores = [None, math.nan, -0.1, 1.5, 0.0, 0.5, 1.0, 0.25, 0.75] * 20
    scores += [rng.random() for _ in range(40)]
    models = ["", "m", "M", "𝔸"]
    history_closes = [1.5, -2.0, 1e-9] * 9 + [1e15, math.nan]
    tables = {
        "watchlist": [
            (
                pick([*TICKERS, "UNKNOWN"]),
                pick([None, "compact", "full", "1y", "5y", "max", "1Y"]),
            )
            for _ in range(30)
        ],
        "backfill_requests": [
            (ticker, make_timestamp(0)) for ticker in [*TICKERS[1:], "UNKNOWN"]
        ],
        "daily_responses": [
            make_response(
                n,
                pick(TICKERS),
                pick([make_random_payload()] * 9 + [None]),
                pick(statuses),
                pick(range(8)),
            )
            for n in range(150)
        ],
        "staged_bars": [
            make_staged_row(n // 3, n % 3, make_random_bar()) for n in range(90)
        ],
        "bronze_bars": [
            *make_messy_loads(1, TICKERS, DAYS),
            *make_series("FLAT", [0.1] * 60, first_day=-30),
            make_bar("ONCE", 40, 1),
        ],
        "outside_forecasts": [
            (
                pick(models),
                pick(TICKERS),
                make_date(pick(range(-20, 30))),
                pick(scores),
                make_timestamp(n % 2),
            )
            for n in range(1500)
        ],
    }
    tables_with_duplicates = {name: rows + rows[::7] for name, rows in tables.items()}
    return tables_with_duplicates | {
        "history_rows": [
            make_history_row(n, pick(TICKERS), pick(range(9)), pick(history_closes))
            for n in range(60)
        ],
        "raw_payloads": [
            (
                folder + ticker + pick([".json"] * 6 + [".JSON", ".json.json"]),
                make_random_payload(),
            )
            for folder in folders
            for ticker in TICKERS
        ],
    }
