"""The raw store's naming scheme: `yyyy/MM/dd/TICKER.json` and `historical/TICKER.json`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.functions.dates import parse_iso_date

PAYLOAD_SUFFIX = ".json"
HISTORY_FOLDER = "historical"


def daily_path(ticker: Column, series_date: Column) -> Column:
    """Return the daily payload path for a ticker and date, or null if the date is null."""
    return _path(F.translate(series_date.cast("string"), "-", "/"), ticker)


def history_path(ticker: Column) -> Column:
    """Return the path of a ticker's full-history payload."""
    return _path(F.lit(HISTORY_FOLDER), ticker)


def _path(folder: Column, ticker: Column) -> Column:
    return F.concat(folder, F.lit("/"), ticker, F.lit(PAYLOAD_SUFFIX))


def is_payload_path(path: Column) -> Column:
    """Check whether a path has the file extension that the loader reads."""
    return path.endswith(PAYLOAD_SUFFIX)


def path_ticker(path: Column) -> Column:
    """Return the file name minus one `.json` suffix. It overrides any symbol in the payload."""
    return F.regexp_replace(F.substring_index(path, "/", -1), r"\.json\z", "")


def path_date(path: Column) -> Column:
    """Extract the date from a daily path, returning null for any other path."""
    folder = F.regexp_extract(path, r"^(\d{4}/\d\d/\d\d)/[^/]+\z", 1)
    return parse_iso_date(F.translate(folder, "/", "-"))


def path_area(path: Column) -> Column:
    """Classify a raw store path as daily, historical or other."""
    return (
        F.when(path_date(path).isNotNull(), "daily")
        .when(path.rlike(rf"^{HISTORY_FOLDER}/[^/]+\z"), "historical")
        .otherwise("other")
    )
