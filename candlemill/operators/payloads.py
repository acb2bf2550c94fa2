"""Parse the two vendors' JSON payloads into typed bars, accepting or rejecting each in full.

The daily vendor sends an object keyed by date; backfill documents contain an array of bars. Each
format is read with a fixed schema of string leaf fields and validated within its row, so parsing
needs neither a Python UDF nor a shuffle.
"""

from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions import json_text
from candlemill.functions.dates import parse_iso_date
from candlemill.functions.paths import is_payload_path, path_ticker
from candlemill.functions.prices import (
    is_decimal_text,
    is_integer_text,
    parse_prices,
    parse_volumes,
)
from candlemill.operators.keys import deduplicate_by_key
from candlemill.schemas import (
    DAILY_SOURCE,
    HISTORY_SOURCE,
    KEY_COLUMNS,
    MAX_TICKER_LENGTH,
    PRICE_COLUMNS,
    VALUE_COLUMNS,
)

# Field names of the daily vendor's payload.
META = "Meta Data"
SYMBOL = "2. Symbol"
LAST_REFRESHED = "3. Last Refreshed"
SERIES = "Time Series (Daily)"
SERIES_FIELDS = ["1. open", "2. high", "3. low", "4. close", "5. volume"]
RATE_LIMIT_NOTICES = ["Note", "Information"]

_META_FIELDS = f"`{SYMBOL}` variant, `{LAST_REFRESHED}` string"
_KEYED_BAR_FIELDS = json_text.build_string_schema(*SERIES_FIELDS)
_ARRAY_BAR_FIELDS = json_text.build_string_schema("date", *VALUE_COLUMNS)
_KEYED_PAYLOAD_SCHEMA = f"`{META}` struct<{_META_FIELDS}>, `{SERIES}` map<string, struct<{_KEYED_BAR_FIELDS}>>"
_ARRAY_PAYLOAD_SCHEMA = (
    f"source string, last_refreshed string, bars array<struct<{_ARRAY_BAR_FIELDS}>>"
)
_NOTICE_FIELDS = ", ".join(f"{name} variant" for name in RATE_LIMIT_NOTICES)


def parse_documents(rows: DataFrame, condition: Column | bool = True) -> DataFrame:
    """Parse and validate the bytes in `content` for the rows where `condition` is true.

    Adds `is_json`, `source` (the detected format), `has_notice`, `symbol`, `last_refreshed`,
    `bars`, `well_formed`, `fault` (the first invalid header field or bar) and `bad_bar` (the raw
    values of the first bar that does not fit the bar table's schema).
    """
    text = F.when(
        F.lit(condition), F.try_validate_utf8(F.col("content").cast("string"))
    )
    extracted = (
        rows.withColumn("text", text)
        .withColumn("document", _parse_document())
        .transform(_evaluate_once, _extract_parts())
    )
    typed = extracted.withColumns(_header_columns() | _raw_value_columns()).withColumn(
        "bars", _typed_bars()
    )
    validated = _evaluate_once(typed, _validation_result())
    parsed_columns = [
        "is_json",
        "source",
        "has_notice",
        "symbol",
        "last_refreshed",
        "bars",
    ]
    return validated.select(
        *rows.columns, *parsed_columns, "well_formed", "fault", "bad_bar"
    )


def classify_payloads(files: DataFrame) -> DataFrame:
    """Apply `parse_documents` to each `.json` file and add its `ticker` and `outcome`."""
    path = F.col("blob_path")
    ticker = path_ticker(path)
    ticker_fits = (F.length(ticker) <= MAX_TICKER_LENGTH) | (F.size("bars") == 0)
    outcome = (
        F.when(F.isnull("content"), "unreadable")
        .when(~F.col("is_json"), "invalid_json")
        .when(F.isnull("source"), "unknown_shape")
        .when(~F.col("well_formed"), "malformed")
        .when(F.isnotnull("bad_bar") | ~ticker_fits, "out_of_range")
        .otherwise("ok")
    )
    documents = parse_documents(
        files.filter(is_payload_path(path)).select(path, "content")
    )
    return documents.withColumns({"ticker": ticker, "outcome": outcome})


def parse_payloads(files: DataFrame) -> DataFrame:
    """Parse and validate each `.json` file in the raw store.

    Returns one row per payload with `blob_path`, `ticker`, `source`, `outcome`, `fault` and
    `bad_bar`, plus `symbol`, `last_refreshed` and `bars`, which are null unless `outcome` is `ok`.
    """
    content_columns = (
        F.when(F.col("outcome") == "ok", F.col(name)).alias(name)
        for name in ("symbol", "last_refreshed", "bars")
    )
    status_columns = ["blob_path", "ticker", "source", "outcome", "fault", "bad_bar"]
    return classify_payloads(files).select(*status_columns, *content_columns)


def get_payload_outcomes(payloads: DataFrame) -> DataFrame:
    """Return each parsed payload's outcome, with a bar count in place of the bars."""
    detail_columns = (
        F.array_size("bars").alias("n_bars"),
        "last_refreshed",
        "fault",
        "bad_bar",
    )
    return payloads.select("blob_path", "ticker", "source", "outcome", *detail_columns)


def explode_payload_bars(payloads: DataFrame) -> DataFrame:
    """Explode accepted payloads into one row per bar, with its zero-based position as `bar_no`."""
    header_columns = [name for name in payloads.columns if name != "bars"]
    exploded = payloads.select(
        *header_columns, F.posexplode("bars").alias("bar_no", "bar")
    )
    return exploded.select(*header_columns, "bar_no", "bar.*")


def get_latest_bars(payloads: DataFrame) -> DataFrame:
    """Return the last bar for each key, ordered by payload path and then position in the file."""
    bars = explode_payload_bars(
        payloads.select("blob_path", "ticker", "source", "bars")
    )
    return deduplicate_by_key(bars, KEY_COLUMNS, ["blob_path", "bar_no"]).select(
        *KEY_COLUMNS, *VALUE_COLUMNS, "source", "blob_path"
    )


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _evaluate_once(rows: DataFrame, fields: Column) -> DataFrame:
    """Add expensive fields through a generator, which the optimizer never inlines into filters."""
    return rows.select("*", F.inline(F.array(fields)))


def _null_to_false(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


# Cache the expressions, because rebuilding them would add a second to every micro-batch.
@cache
def _parse_document() -> Column:
    fields = f"{_KEYED_PAYLOAD_SCHEMA}, {_ARRAY_PAYLOAD_SCHEMA}, {_NOTICE_FIELDS}"
    return json_text.read_object(
        F.col("text"), fields, exact=[*SERIES_FIELDS, *VALUE_COLUMNS]
    )


@cache
def _extract_parts() -> Column:
    """Extract the raw header and bars from either format; null if the text is not JSON."""
    text = F.col("text")
    fallback = json_text.bind_once(
        json_text.truncate_long_keys(text), _extract_parts_fallback
    )
    return F.coalesce(_extract_parts_single_pass(F.col("document"), text), fallback)


def _extract_parts_single_pass(document: Column, text: Column) -> Column:
    """Extract the header and bars in one pass; null for a duplicate date or a null series."""
    series = document[SERIES]
    has_distinct_dates = F.size(F.array_distinct(F.map_keys(series))) == F.size(series)
    may_have_series_key = text.contains(SERIES) | text.contains("\\u00")
    use_fast_path = F.when(series.isNull(), ~may_have_series_key).otherwise(
        has_distinct_dates
    )
    parts = _struct(
        is_json=F.lit(True),
        is_keyed=series.isNotNull(),
        has_notice=F.coalesce(
            *(document[name] for name in RATE_LIMIT_NOTICES)
        ).isNotNull(),
        meta=document[META],
        keyed=F.map_entries(series),
        source=document["source"],
        last_refreshed=document["last_refreshed"],
        listed=document["bars"],
    )
    return F.when(document.isNotNull() & use_fast_path, parts)


def _extract_parts_fallback(text: Column) -> Column:
    """Extract each field separately, so a type mismatch in one does not affect the others."""
    keys = json_text.read_pairs(text)["key"]
    members = json_text.read_members(
        text, META, SERIES, "source", "last_refreshed", "bars"
    )
    raw_meta = json_text.read(text, json_text.build_string_schema(META))[META]
    parts = _struct(
        is_json=F.lit(True),
        is_keyed=F.array_contains(keys, SERIES),
        has_notice=F.arrays_overlap(keys, F.lit(RATE_LIMIT_NOTICES)),
        meta=F.when(
            members[META].startswith("{"), json_text.read(raw_meta, _META_FIELDS)
        ),
        keyed=json_text.read_entries(members[SERIES], _KEYED_BAR_FIELDS),
        source=members["source"],
        last_refreshed=members["last_refreshed"],
        listed=json_text.read_elements(members["bars"], _ARRAY_BAR_FIELDS),
    )
    return F.when(json_text.is_json(text), parts)


@cache
def _header_columns() -> dict[str, Column]:
    meta, is_keyed = F.col("meta"), F.col("is_keyed")
    raw_date = F.when(is_keyed, meta[LAST_REFRESHED]).otherwise(F.col("last_refreshed"))
    last_refreshed = parse_iso_date(raw_date)
    is_backfill = F.col("source") == HISTORY_SOURCE
    has_symbol = F.schema_of_variant(meta[SYMBOL]) == "STRING"
    is_date_invalid = last_refreshed.isNull()
    daily_error = (
        F.when(meta.isNull(), META)
        .when(~_null_to_false(has_symbol), SYMBOL)
        .when(is_date_invalid, LAST_REFRESHED)
        .when(F.isnull("keyed"), SERIES)
    )
    backfill_error = F.when(is_date_invalid, "last_refreshed").when(
        F.isnull("listed"), "bars"
    )
    return {
        "is_json": _null_to_false(F.col("is_json")),
        "has_notice": _null_to_false(F.col("has_notice")),
        "source": F.when(is_keyed, DAILY_SOURCE).when(is_backfill, HISTORY_SOURCE),
        "symbol": F.when(has_symbol, meta[SYMBOL].try_cast("string")),
        "last_refreshed": last_refreshed,
        "header_fault": F.when(is_keyed, daily_error).when(is_backfill, backfill_error),
    }


@cache
def _raw_value_columns() -> dict[str, Column]:
    """Return one array of raw strings per bar column, for either payload format."""
    keyed = {
        name: F.col("keyed.value")[field]
        for name, field in zip(VALUE_COLUMNS, SERIES_FIELDS)
    }
    keyed["date"] = F.col("keyed.key")
    return {
        name: F.when(F.col("is_keyed"), raw_values).otherwise(F.col("listed")[name])
        for name, raw_values in keyed.items()
    }


@cache
def _typed_bars() -> Column:
    return F.arrays_zip(
        F.transform("date", parse_iso_date).alias("bar_date"),
        *(parse_prices(F.col(name)).alias(name) for name in PRICE_COLUMNS),
        parse_volumes(F.col("volume")).alias("volume"),
    )


@cache
def _validation_result() -> Column:
    """Build the validation fields. Bar diagnostics run only if a value failed to convert."""
    all_valid = _null_to_false(F.forall("bars", _is_complete))
    bad_index = (
        F.array_position(F.transform("bars", _is_complete), False).cast("int") - 1
    )
    bar_label = F.coalesce(F.get("keyed.key", bad_index), bad_index.cast("string"))
    return _struct(
        well_formed=F.isnotnull("source")
        & F.isnull("header_fault")
        & (all_valid | _is_well_formed()),
        fault=F.coalesce(
            "header_fault", F.when(~all_valid, F.concat(F.lit("bar "), bar_label))
        ),
        bad_bar=F.when(
            ~all_valid,
            F.to_json(F.get(F.arrays_zip("date", *VALUE_COLUMNS), bad_index)),
        ),
    )


def _is_complete(typed_bar: Column) -> Column:
    return reduce(
        and_, (typed_bar[name].isNotNull() for name in ["bar_date", *VALUE_COLUMNS])
    )


def _is_well_formed() -> Column:
    """Check that every date and number has a valid format, ignoring numeric range limits."""
    checks = dict.fromkeys(PRICE_COLUMNS, is_decimal_text)
    checks |= {
        "date": lambda text: parse_iso_date(text).isNotNull(),
        "volume": is_integer_text,
    }
    return _null_to_false(
        reduce(and_, (F.forall(name, check) for name, check in checks.items()))
    )
