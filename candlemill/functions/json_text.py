"""Strict JSON parsing that preserves numeric precision.

By default, `from_json` ignores content after the first value, parses unquoted decimals as
doubles, keeps duplicate map keys and returns partial results for malformed values.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ["maxNumLen", "maxStringLen", "maxNestingDepth"], str(2**31 - 1)
)
_STRICT_PARSER_OPTIONS = _UNLIMITED_PARSER_OPTIONS | {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

_FRACTION = r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_UNQUOTED_FRACTION = r":\s*+-?\d++[.eE]"
_NEXT_UNQUOTED_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([\d.eE+-]++)'
_START_OF_QUOTED_JSON = r'"(?=(?: |\\[nrt])*+[{\[])(?!(?:[^"\\]++|\\.)*+"\s*+:)'

# The parser's key length limit is not configurable, so keys are truncated to this length.
_MAX_KEY_LENGTH = 10_000
_CHAR = r'(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_NO_LONG_KEY = rf'[^"]++|"{_CHAR}{{0,{_MAX_KEY_LENGTH}}}+"|"{_CHAR}*+"(?!\s*+:)'
_NEXT_LONG_KEY = rf'\G((?:{_NO_LONG_KEY})*+"{_CHAR}{{{_MAX_KEY_LENGTH}}}+){_CHAR}++"'


def build_string_schema(*field_names: str) -> str:
    """Build a DDL schema that reads each field as a string, regardless of its JSON type."""
    return ", ".join(f"`{name}` string" for name in field_names)


def truncate_long_keys(text: Column) -> Column:
    """Truncate keys that are too long for the parser. Invalid JSON stays invalid."""
    return F.regexp_replace(text, _NEXT_LONG_KEY, '$1"')


def read_object(text: Column, fields: str, exact: Sequence[str]) -> Column:
    """Parse an object in a single pass, returning null on an error or possible precision loss.

    Decimals under the keys in `exact` are quoted first to preserve their precision. A checksum is
    appended as a sentinel, which parses as the second item only if the text is exactly one value.
    """
    key_pattern = "|".join(map(re.escape, exact))
    quoted = F.regexp_replace(
        text, rf'("(?:{key_pattern})"\s*+:\s*+)({_FRACTION})', '$1"$2"'
    )
    fully_quoted = bind_once(quoted, lambda x: F.when(~x.rlike(_UNQUOTED_FRACTION), x))
    lossless_text = F.when(text.rlike(_UNQUOTED_FRACTION), fully_quoted).otherwise(text)

    checksum = F.xxhash64(text)
    wrapped = F.concat(
        F.lit('{"items":['), lossless_text, F.lit(',{"_end":'), checksum, F.lit("}]}")
    )
    schema = f"items array<struct<{fields}, _end bigint>>, error string"
    parsed = F.from_json(wrapped, schema, _STRICT_PARSER_OPTIONS)

    def extract_object(result: Column) -> Column:
        is_valid = result["error"].isNull() & (
            F.get(result["items"], 1)["_end"] == checksum
        )
        return F.when(is_valid, F.get(result["items"], 0))

    return bind_once(parsed, extract_object)


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value, of any type."""
    checksum = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), checksum, F.lit("]"))
    return F.get(
        F.from_json(wrapped, "array<string>", _STRICT_PARSER_OPTIONS), 1
    ).eqNullSafe(checksum)


def preserve_exact_values(text: Column) -> Column:
    """Rewrite valid JSON so that its values can be extracted as strings and parsed again.

    Numbers are quoted to preserve precision. Strings that look like an object or an array are
    prefixed with `!` so that they are not parsed as one.
    """
    escaped = F.regexp_replace(text, _START_OF_QUOTED_JSON, '"!')
    return F.regexp_replace(escaped, _NEXT_UNQUOTED_NUMBER, '$1"$2"')


def read(text: Column, schema: str) -> Column:
    """Call `from_json` without limits on the size of values."""
    return F.from_json(text, schema, _UNLIMITED_PARSER_OPTIONS)


def read_members(text: Column, *field_names: str) -> Column:
    """Extract each field's last occurrence from valid JSON, as a string for further parsing."""
    return read(preserve_exact_values(text), build_string_schema(*field_names))


def read_pairs(text: Column) -> Column:
    """Parse an object into `(key, value)` strings in document order, keeping duplicate keys."""
    return F.map_entries(read(text, "map<string, string>"))


def read_items(text: Column) -> Column:
    """Parse a JSON array into an array of strings."""
    return read(text, "array<string>")


def get_last_pair(pairs: Column, key: str | Column) -> Column:
    """Return the last `read_pairs` entry with the given key, or null if there is none."""
    return F.try_element_at(F.filter(pairs, lambda pair: pair["key"] == key), F.lit(-1))


def read_deduplicated_pairs(text: Column) -> Column:
    """Parse an object into `(key, value)` strings sorted by key, keeping each key's last value."""

    def add_sort_key(pair: Column, position: Column) -> Column:
        return F.struct(pair["key"].alias("key"), position, pair.alias("pair"))

    def keep_last(entries: Column) -> Column:
        return F.filter(
            entries, lambda e, i: ~e["key"].eqNullSafe(F.get(entries, i + 1)["key"])
        )

    return bind_once(
        F.sort_array(F.transform(read_pairs(text), add_sort_key)), keep_last
    )["pair"]


def read_entries(text: Column, fields: str) -> Column:
    """Parse an object of objects into key-sorted `(key, value)` entries, keeping the last per key."""

    def parse_entry(pair: Column) -> Column:
        return F.struct(
            pair["key"].alias("key"), read(pair["value"], fields).alias("value")
        )

    return F.transform(read_deduplicated_pairs(text), parse_entry)


def read_elements(text: Column, fields: str) -> Column:
    """Parse an array of objects. All fields are null for elements that are not objects."""
    return F.transform(read_items(text), lambda item: read(item, fields))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often it is referenced."""
    return F.transform(F.array(value), func)[0]
