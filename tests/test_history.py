"""Tests for validating, normalizing and serializing the vendor's historical data."""

import json
import math

from pyspark.sql import functions as F

from candlemill.functions.paths import history_path
from candlemill.operators.payloads import parse_payloads, explode_payload_bars
from candlemill.queries import ingestion
from candlemill.schemas import KEY_COLUMNS, VALUE_COLUMNS
from tests.building import frame, make_history_row, values
from tests.comparing import assert_same_rows

ROWS = [
    make_history_row(1, "GOOD", 2, 3.0),
    make_history_row(2, "GOOD", 0, -1.0),
    make_history_row(3, "NAN", 0, 1.0),
    make_history_row(4, "NAN", 1, math.nan),
    make_history_row(5, "INF", 0, -math.inf),
    make_history_row(6, "NULL", 0, 1.0, volume=None),
]


def test_history_serialization_round_trips(spark, sample_dir):
    payloads_df = parse_payloads(
        ingestion.history_pack(spark, sample_dir).select(
            history_path(F.col("ticker")).alias("blob_path"),
            F.col("document").cast("binary").alias("content"),
        )
    )
    bars_df = ingestion.history_normalize(spark, sample_dir).select(
        *KEY_COLUMNS, *VALUE_COLUMNS
    )
    invalid_df = bars_df.filter(
        "length(ticker) > 10 or open + high + low + close is null"
    )
    valid_df = bars_df.join(invalid_df.select("ticker"), "ticker", "left_anti")
    assert_same_rows(
        explode_payload_bars(payloads_df).select(*KEY_COLUMNS, *VALUE_COLUMNS), valid_df
    )
