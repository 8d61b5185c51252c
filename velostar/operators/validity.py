"""Day-level validation of landed feeds.

A day's document is rejected when a record lacks its key (an error payload or
a broken record): loads take nothing from a rejected day.  For the address
list a null address is legal, so only a day whose addresses are *all* null is
rejected.

The per-day table has one row per snapshot date, so its size is bounded by
the calendar span of the data (a decade is ~3,650 rows) and never by the
number of records; it is the one side that joins broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.networks import Feed


def is_rejected(feed: Feed) -> Column:
    """Whether a day of ``records`` records is rejected for the ``null_keys`` of them that lack their key."""
    if feed.reject_rule == "all":
        return (F.col("records") > 0) & (F.col("null_keys") == F.col("records"))
    return F.col("null_keys") > 0


def day_checks(records: DataFrame, feed: Feed) -> DataFrame:
    """One row per snapshot date: ``records``, ``null_keys`` and ``rejected``."""
    null_key = F.col(feed.key).isNull()
    checks = records.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(null_key).alias("null_keys"),
    )
    return checks.withColumn("rejected", is_rejected(feed))


def valid_days(records: DataFrame, feed: Feed) -> DataFrame:
    """Snapshot dates whose document is loadable (at least one record, not rejected)."""
    return day_checks(records, feed).where(~F.col("rejected")).select("snapshot_date")


def keep_valid_days(records: DataFrame, feed: Feed) -> DataFrame:
    """Records of loadable days only.

    A broadcast left-semi join against the per-day table: the record side is
    streamed in place, never shuffled, and the filter keeps whole days.
    """
    return records.join(F.broadcast(valid_days(records, feed)), "snapshot_date", "left_semi")
