"""UTC date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_format, date_from_unix_date, floor

SECONDS_PER_DAY = 86_400


def utc_date(epoch_seconds: Column) -> Column:
    """Convert a Unix timestamp to its UTC date."""
    return date_from_unix_date(floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))


def utc_month(epoch_seconds: Column) -> Column:
    """Format the UTC month of a Unix timestamp as ``YYYY-MM``."""
    return date_format(utc_date(epoch_seconds), "yyyy-MM")
