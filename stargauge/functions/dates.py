"""Column expressions for Unix seconds. All use UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86_400
WEEK_SECONDS = 7 * DAY_SECONDS

# The epoch is a Thursday, so the rounding boundary for weeks (Wednesday noon) is half a day before it.
_JULIAN_DAY_OFFSET_SECONDS = DAY_SECONDS // 2
# Timestamps are stored as 64-bit microsecond counts.
_MAX_SECONDS = (2**63 - 1) // 1_000_000


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert Unix seconds to a timestamp, or null if out of range."""
    return F.timestamp_seconds(
        F.when(seconds.between(-_MAX_SECONDS, _MAX_SECONDS), seconds)
    )


def nearest_week(seconds: Column) -> Column:
    """Round Unix seconds to the nearest Sunday 00:00 UTC, as a timestamp. Wednesday noon rounds up."""
    since_boundary = F.pmod(
        F.try_add(seconds.cast("bigint"), F.lit(_JULIAN_DAY_OFFSET_SECONDS)),
        WEEK_SECONDS,
    )
    return epoch_to_timestamp(F.try_add(seconds, WEEK_SECONDS // 2 - since_boundary))


def calendar_year(seconds: Column) -> Column:
    """Extract the UTC calendar year from Unix seconds."""
    return F.year(F.date_from_unix_date(F.floor(seconds / DAY_SECONDS).try_cast("int")))
