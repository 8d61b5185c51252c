"""Identifier assignment for the snapshot-mode station tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows numbered together in one task; the offsets table has one row per bucket.
DEFAULT_BUCKET_WIDTH = 1 << 16


def positional_ids(df: DataFrame, columns: Sequence[str], order: str = "pos", id_col: str = "id") -> DataFrame:
    """One row per distinct projection on ``columns``; its id is its first ``order`` value as text.

    Identical projections (nulls equal) collapse; ids have gaps and follow
    document order.  A plain aggregate, so it scales like any ``GROUP BY``.
    """
    columns = list(columns)
    return df.groupBy(*columns).agg(F.min(order).cast("string").alias(id_col)).select(id_col, *columns)


def consecutive_ids(
    df: DataFrame,
    order: Sequence[str],
    start: Column,
    partition: Sequence[str] = (),
    id_col: str = "id",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order`` (within each ``partition`` group).

    ``order[0]`` must be a non-negative integer column (a document position).
    Rows are bucketed by ``order[0] div bucket_width``; each bucket is
    numbered in its own task and shifted by the row count of all earlier
    buckets, taken from a per-bucket counts table.  No task ever sees more
    than one bucket, however many rows there are.
    """
    partition = list(partition)
    df = df.withColumn("_bucket", F.floor(F.col(order[0]) / F.lit(bucket_width)))
    counts = df.groupBy(*partition, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*partition).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *partition, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy(*partition, "_bucket").orderBy(*order)
    numbered = df.join(offsets, [*partition, "_bucket"], "inner").withColumn(
        id_col, (start + F.col("_offset") + F.row_number().over(within)).cast("bigint")
    )
    return numbered.drop("_bucket", "_offset")
