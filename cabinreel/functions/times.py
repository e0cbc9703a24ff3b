"""UTC timestamp, date and year conversions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# The first second of the year 1 and the last second of the year 9999.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def epoch_to_timestamp(epoch_col: str = "epoch_s") -> Column:
    """Convert epoch seconds to a timestamp, or null if outside the years 1 to 9999."""
    is_in_range = f"{epoch_col} BETWEEN {_FIRST_SECOND} AND {_LAST_SECOND}"
    return F.expr(f"timestamp_seconds(if({is_in_range}, {epoch_col}, NULL))")


def utc_date(ts: Column | str = "ts") -> Column:
    """Return the UTC date of a timestamp. A cast would use the session time zone instead."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int")
    )


def utc_year(ts: Column | str = "ts") -> Column:
    """Return the UTC year of a timestamp."""
    return F.year(utc_date(ts))
