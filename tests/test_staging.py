"""Tests for validating staged batches and conforming them to the bar table schema."""

from decimal import Decimal

from candlemill.operators import staging
from tests.building import make_bar, make_date, frame, loads, make_staged_row, values


def test_rejection_reason_is_first_violated_constraint():
    cases = [
        (make_bar("", 0, "-999999999999.9999994", -(2**63), high=-5), None),
        (make_bar("𝔸" * 10, 0, 1, source="s" * 20), None),
        (make_bar("ELEVENCHARS", 0, 1, volume=None), "null_value"),
        (make_bar("ELEVENCHARS", 0, 1, source="s" * 21), "long_ticker"),
        (make_bar("A", 0, "1e12", source="s" * 21), "long_source"),
        (make_bar("A", 0, 1, 2**63, low="-999999999999.9999995"), "price_overflow"),
        (make_bar("A", 0, 1, 2**63), "volume_overflow"),
    ]
    staged_df = frame(
        [make_staged_row(n, 0, row) for n, (row, _) in enumerate(cases)], "staged_bars"
    )
    assert values(
        staging.validate_batches(staged_df), "batch_id", "reason", "batch_ok"
    ) == [(n, reason, reason is None) for n, (_, reason) in enumerate(cases)]


def test_latest_row_from_accepted_batches_is_kept():
    rows = [
        make_staged_row(1, 0, make_bar("A", 0, 9, loaded=5)),
        make_staged_row(2, 0, make_bar("A", 0, 8, loaded=5)),
        make_staged_row(2, 1, make_bar("A", 0, "1.0000005", loaded=5)),
        make_staged_row(3, 0, make_bar("A", 0, 7, loaded=4)),
        make_staged_row(4, 0, make_bar("A", 0, 6, loaded=6)),
        make_staged_row(4, 1, make_bar(None, 1, 6, loaded=6)),
    ]
    accepted_df = staging.get_accepted_bars(frame(rows, "staged_bars"))
    assert values(accepted_df, "batch_id", "close") == [(2, Decimal("1.000001"))]


def test_change_feed_distinguishes_corrections_from_metadata_updates():
    existing_df = loads(make_bar("A", 0, 1, loaded=5), make_bar("A", 1, 1, loaded=5))
    incoming_bars = [
        make_bar("A", 0, 1, loaded=4, source="other"),
        make_bar("A", 1, 1, loaded=6, volume=7, low=0),
        make_bar("A", 2, 1),
    ]
    staged_df = frame(
        [make_staged_row(1, n, row) for n, row in enumerate(incoming_bars)],
        "staged_bars",
    )
    changes_df = staging.build_change_feed(
        staging.get_accepted_bars(staged_df), existing_df
    )
    assert values(
        changes_df, "bar_date", "change_kind", "changed_columns", "goes_back"
    ) == [
        (make_date(0), "restamp", "", True),
        (make_date(1), "correction", "low,volume", False),
        (make_date(2), "insert", None, False),
    ]
