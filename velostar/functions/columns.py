"""Projection helpers: flattening nested records, renaming and padding columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flatten_records(df: DataFrame, sep: str = "_") -> DataFrame:
    """Turn nested struct fields into ``parent<sep>child`` columns, in place.

    A null struct yields nulls in all of its child columns.  The walk is over
    the schema only, so the result is a single projection Catalyst can prune.
    """

    def walk(prefix: str, path: list[str], dtype: T.DataType):
        if isinstance(dtype, T.StructType):
            for field in dtype.fields:
                yield from walk(f"{prefix}{sep}{field.name}", path + [field.name], field.dataType)
        else:
            expr = F.col(f"`{path[0]}`")
            for p in path[1:]:
                expr = expr.getField(p)
            yield expr.alias(prefix)

    cols = []
    for field in df.schema.fields:
        cols.extend(walk(field.name, [field.name], field.dataType))
    return df.select(*cols)


def select_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Pick, order and rename columns: ``{source: target}`` in output order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def pad_missing_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in order, casting present ones and adding typed nulls."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )
