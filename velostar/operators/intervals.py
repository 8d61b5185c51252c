"""Validity intervals (slowly changing dimension, type 2) from dated snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(
    df: DataFrame, key: str, date: str, attributes: Sequence[str], valid_from: str = "valid_from", valid_to: str = "valid_to"
) -> DataFrame:
    """Collapse dated rows into versions: one row per unchanged run of attribute values.

    A version starts at a key's first row and wherever an attribute differs
    from the previous row of that key (nulls compare equal).  Absent days
    neither split nor end a version.  The window is partitioned by key, one
    row per key and date, so a partition is bounded by the number of dates.
    """
    attributes = list(attributes)
    w = Window.partitionBy(key).orderBy(date)
    same = F.lit(True)
    for a in attributes:
        same = same & F.col(a).eqNullSafe(F.lag(a).over(w))
    first = F.lag(date).over(w).isNull()
    changed = (first | ~same).cast("int")
    versioned = df.withColumn("_version", F.sum(changed).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        versioned.groupBy(key, "_version")
        .agg(
            F.min(date).alias(valid_from),
            F.max(date).alias(valid_to),
            F.min_by(F.struct(*[F.col(a) for a in attributes]), F.col(date)).alias("_a"),
        )
        .select(key, valid_from, valid_to, *[F.col(f"_a.{a}").alias(a) for a in attributes])
    )
