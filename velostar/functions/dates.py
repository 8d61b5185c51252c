"""Date handling for feed update times.

Feeds write update times as ISO 8601 text with their own UTC offset
(``2025-03-03T00:30:00+01:00``).  The reading's statement date is the UTC
calendar date of that instant.  The day is computed from epoch microseconds,
so the result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_instant(text: Column | str) -> Column:
    """Parse ISO 8601 text with an offset into a timestamp (an instant). Null stays null."""
    return F.to_timestamp(_col(text))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of ``spark.sql.session.timeZone``."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def statement_date(text: Column | str) -> Column:
    """UTC date of the instant written in ISO 8601 text (null stays null)."""
    return utc_date(iso_instant(text))


def written_date(text: Column | str) -> Column:
    """The calendar date as written, before the ``T``, ignoring the offset."""
    return F.to_date(F.substring_index(_col(text), "T", 1))
