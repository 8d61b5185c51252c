"""Keyed upsert (``INSERT OR REPLACE``) on DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from velostar.operators.dedup import first_per_key


def upsert_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str], order: str | None = None) -> DataFrame:
    """Replace whole target rows whose key is in ``batch``, add new keys, keep the rest.

    When ``order`` is given, a batch holding a key twice keeps its row with
    the smallest ``order`` value; otherwise the batch must be unique by key.
    A left-anti join on the key removes replaced rows: both sides shuffle on
    the key, which is unique on the batch side, so no key fans out.
    """
    keys = list(keys)
    if order is not None:
        batch = first_per_key(batch, keys, order).drop(order)
    batch = batch.select(*target.columns)
    kept = target.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(batch)
