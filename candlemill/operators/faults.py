"""Report validation errors for the header fields and bar values of rejected payloads.

Only rejected payloads reach this stage, so they are parsed member by member, which distinguishes a
missing key from one with a null or wrongly typed value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions import json_text
from candlemill.functions.dates import parse_iso_date
from candlemill.functions.prices import is_decimal_text, is_integer_text, parse_price
from candlemill.operators import payloads
from candlemill.operators.payloads import (
    LAST_REFRESHED,
    META,
    SERIES,
    SERIES_FIELDS,
    SYMBOL,
)
from candlemill.schemas import DAILY_SOURCE, MAX_TICKER_LENGTH, VALUE_COLUMNS
from candlemill.session import materialize


def validate_payloads(files: DataFrame) -> DataFrame:
    """Return one row per validation error: `blob_path`, `scope`, `entry`, `field` and `problem`.

    The scope is file, header or bar. `entry` is a bar's date key or array index, and `field` is the
    key that failed validation; both are empty when not applicable. Missing and invalid fields are
    reported for malformed payloads, and out-of-range values only for well-formed ones.
    """
    failed_payloads = payloads.classify_payloads(files).filter(F.col("outcome") != "ok")
    text = json_text.truncate_long_keys(F.col("content").cast("string"))
    members = json_text.read_pairs(json_text.preserve_exact_values(text))
    rejected = materialize(
        failed_payloads.select(
            "blob_path",
            "ticker",
            "outcome",
            "symbol",
            (F.col("source") == DAILY_SOURCE).alias("is_keyed"),
            F.when(F.isnotnull("source"), members).alias("members"),
        )
    )
    parsed = rejected.filter(F.isnotnull("members"))
    errors = (
        _explode_errors(rejected, *_file_errors())
        .union(_explode_errors(parsed, *_header_errors()))
        .union(_explode_errors(_explode_bars(parsed), *_bar_errors()))
    )
    return errors.filter(F.isnotnull("problem"))


def _explode_errors(df: DataFrame, *errors: Column) -> DataFrame:
    return df.select("blob_path", F.inline(F.array(*errors)))


def _build_error(
    scope: str, field: str | Column, problem: Column, entry: str | Column = ""
) -> Column:
    error_fields = {"scope": scope, "entry": entry, "field": field, "problem": problem}
    return F.struct(*(F.lit(value).alias(name) for name, value in error_fields.items()))


def _classify_error(pair: Column, is_valid: Column) -> Column:
    return F.when(pair.isNull(), "missing").when(
        ~F.coalesce(is_valid, F.lit(False)), "invalid"
    )


def _get_member(name: str) -> Column:
    return json_text.get_last_pair(F.col("members"), name)


def _is_date(text: Column) -> Column:
    return parse_iso_date(text).isNotNull()


def _file_errors() -> list[Column]:
    outcome = F.col("outcome")
    ticker_too_long = (outcome == "out_of_range") & (
        F.length("ticker") > MAX_TICKER_LENGTH
    )
    return [
        _build_error("file", "", F.when(F.isnull("is_keyed"), outcome)),
        _build_error("file", "ticker", F.when(ticker_too_long, outcome)),
    ]


def _header_errors() -> list[Column]:
    is_keyed = F.col("is_keyed")
    meta = _get_member(META)
    has_meta = meta["value"].startswith("{")
    symbol, meta_refreshed = (
        json_text.get_last_pair(json_text.read_pairs(meta["value"]), name)
        for name in (SYMBOL, LAST_REFRESHED)
    )
    series, last_refreshed, bars = map(_get_member, (SERIES, "last_refreshed", "bars"))
    checks = {
        META: (is_keyed, meta, has_meta),
        SYMBOL: (is_keyed & has_meta, symbol, F.isnotnull("symbol")),
        LAST_REFRESHED: (
            is_keyed & has_meta,
            meta_refreshed,
            _is_date(meta_refreshed["value"]),
        ),
        SERIES: (is_keyed, series, series["value"].startswith("{")),
        "last_refreshed": (
            ~is_keyed,
            last_refreshed,
            _is_date(last_refreshed["value"]),
        ),
        "bars": (~is_keyed, bars, bars["value"].startswith("[")),
    }
    return [
        _build_error("header", name, F.when(applies, _classify_error(pair, is_valid)))
        for name, (applies, pair, is_valid) in checks.items()
    ]


def _explode_bars(parsed: DataFrame) -> DataFrame:
    """Return one row per bar with its `entry` and `fields` (null unless it is a JSON object)."""
    object_entries = json_text.read_deduplicated_pairs(_get_member(SERIES)["value"])
    array_entries = F.transform(
        json_text.read_items(_get_member("bars")["value"]),
        lambda text, index: F.struct(
            index.cast("string").alias("key"), text.alias("value")
        ),
    )
    bars = parsed.select(
        "*",
        F.inline(F.when(F.col("is_keyed"), object_entries).otherwise(array_entries)),
    )
    fields = F.when(
        F.col("value").startswith("{"), json_text.read_pairs(F.col("value"))
    )
    return bars.withColumns({"entry": F.col("key"), "fields": fields})


def _bar_errors() -> list[Column]:
    is_keyed = F.col("is_keyed")
    entry = F.col("entry")
    fields = F.col("fields")
    date = json_text.get_last_pair(fields, "date")
    date_error = F.when(is_keyed, _classify_error(entry, _is_date(entry))).when(
        fields.isNotNull(), _classify_error(date, _is_date(date["value"]))
    )
    errors = [
        _build_error("bar", "date", date_error, entry),
        _build_error("bar", "", F.when(fields.isNull(), "invalid"), entry),
    ]
    for name, keyed_name in zip(VALUE_COLUMNS, SERIES_FIELDS, strict=True):
        field = F.when(is_keyed, keyed_name).otherwise(name)
        pair = json_text.get_last_pair(fields, field)
        text = pair["value"]
        if name == "volume":
            is_number = is_integer_text(text)
            parsed_value = text.try_cast("bigint")
        else:
            is_number = is_decimal_text(text)
            parsed_value = parse_price(text)
        overflows = (F.col("outcome") == "out_of_range") & parsed_value.isNull()
        problem = F.coalesce(
            _classify_error(pair, is_number), F.when(overflows, "out_of_range")
        )
        errors.append(
            _build_error("bar", field, F.when(fields.isNotNull(), problem), entry)
        )
    return errors
