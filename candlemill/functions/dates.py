"""Date expressions that do not depend on the session's time zone or parser settings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_SECONDS_PER_DAY = 86_400


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
