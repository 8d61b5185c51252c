"""Deduplication of feed records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def first_per_key(df: DataFrame, keys: Sequence[str], order: str = "pos") -> DataFrame:
    """Keep, per key, the row with the smallest ``order`` value.

    An aggregate with ``min_by`` over a struct of the other columns: it
    combines partially before the shuffle, keys are small (one station on one
    day), and no group is ever collected.  Repeated records collapse, and a
    later conflicting record loses to the first one.  Null keys form a group
    of their own, as in SQL ``GROUP BY``.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.min_by(F.struct(*[F.col(c) for c in rest]), F.col(order)).alias("_first"))
        .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in rest])
        .select(*df.columns)
    )


def record_hash(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes of ``columns`` that tell a key's records apart, nulls included, without carrying their text."""
    values = []
    for name in columns:
        dtype, value = df.schema[name].dataType, F.col(name)
        values += [value.isNull()]
        parts = [value.getField(f) for f in dtype.fieldNames()] if isinstance(dtype, T.StructType) else [value]
        values += [v for part in parts for v in (part.isNull(), part)]
    return [F.xxhash64(F.lit(seed), *values).alias(f"_hash{seed}") for seed in (1, 2)]


def distinct_rows(df: DataFrame, order: str) -> DataFrame:
    """Drop whole-row duplicates ignoring ``order``, keeping the smallest ``order`` per row.

    Nulls compare equal, as in a ``GROUP BY``.
    """
    rest = [c for c in df.columns if c != order]
    return df.groupBy(*rest).agg(F.min(order).alias(order)).select(*df.columns)
