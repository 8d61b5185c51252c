"""Top-k selection that stays parallel under skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    salt_of: str | None = None,
    salt_buckets: int = 32,
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties broken by ``order`` itself).

    With ``salt_of`` the ranking runs in two steps: first within
    (group, hash bucket of ``salt_of``), keeping k rows per bucket, then
    within the group over at most ``k * salt_buckets`` rows.  A hot group is
    thus spread over ``salt_buckets`` tasks instead of one.
    """
    group = list(group)
    if salt_of is not None:
        salt = F.pmod(F.xxhash64(F.col(salt_of)), F.lit(salt_buckets))
        df = df.withColumn("_salt", salt)
        first = Window.partitionBy(*group, "_salt").orderBy(*order)
        df = df.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_salt")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top k: each partition keeps its best k rows before one task ranks them."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
