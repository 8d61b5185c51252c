"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Every document gets a 64-bit fingerprint of its word shingles.  Fingerprints
that differ in at most ``max_bits`` bits are linked, and linked documents form
a group.  The search never compares all fingerprints:

1. Equal fingerprints collapse to one row first, so copies cost nothing more.
2. The 64 bits are cut into ``max_bits + 2`` blocks.  Two fingerprints within
   ``max_bits`` bits agree on at least two whole blocks, so every link is found
   between fingerprints that share a pair of blocks (a bucket).
3. In a bucket, the Hamming distances of every fingerprint to a set of reference
   fingerprints (pivots) form a table.  By the triangle inequality the distance
   of two fingerprints is at least their largest difference in any column, so
   the table discards most pairs; the survivors are verified bit by bit.
4. Large buckets are searched group by group: once a fingerprint has joined a
   group it is not compared again.  This keeps one link for each fingerprint
   instead of all pairs, and the groups stay the same.  Buckets over
   ``slice_rows`` fingerprints are cut into slices, and every pair of slices is
   searched by its own task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.llm.text import lower_words, read_table, slices, without_ids
from velostar.operators.graph import connected_components

HASH_SEED = 42
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 24, dtype=np.uint64)
SMALL_BUCKET = 32


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text: a bit is 1 if it is set in over half of the shingles' XXH64 values.

    Repeated shingles count each time.  A text with fewer words than a shingle
    is one shingle; a text without words (or null) has fingerprint 0.
    """
    tokens = lower_words(text)
    if not tokens:
        return 0
    shingles = zip(*(tokens[i:] for i in range(min(shingle_words, len(tokens)))), strict=False)
    total, ones = 0, np.zeros(64, np.int64)
    while block := [xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in islice(shingles, 65536)]:
        total += len(block)
        octets = np.array(block, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document; the fingerprint is a signed 64-bit number."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in part["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of_batches, "doc_id long, fingerprint long")


def _block_masks(max_bits: int) -> list[int]:
    """One mask for each pair of blocks, as signed numbers."""
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    return [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(blocks, 2)]


def _buckets(prints: DataFrame, max_bits: int, slice_rows: int) -> DataFrame:
    """``(mask, bits, pair, fingerprint)``: every bucket, and pair of slices, that a fingerprint belongs to."""
    keys = [
        F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(_block_masks(max_bits))
    ]
    keyed = prints.select("fingerprint", F.explode(F.array(*keys)).alias("k")).select("fingerprint", "k.*")
    large = keyed.groupBy("mask", "bits").count().where(F.col("count") > slice_rows)
    slices = F.coalesce(F.ceil(F.col("count") / slice_rows), F.lit(1)).cast("int")
    own, other = F.pmod(F.xxhash64("fingerprint"), F.col("slices")).cast("int"), F.col("other")
    return (
        keyed.join(large, ["mask", "bits"], "left")
        .select("mask", "bits", "fingerprint", slices.alias("slices"))
        .select("mask", "bits", "fingerprint", "slices", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("other"))
        .select("mask", "bits", (F.least(own, other) * F.col("slices") + F.greatest(own, other)).alias("pair"), "fingerprint")
    )


def _near(prints: np.ndarray, table: np.ndarray, a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Which of the pairs (a, b) are links: first by the pivot table, then by their bits."""
    near = np.ones(np.broadcast(a, b).shape, bool)
    for column in table:
        near &= np.abs(column[a] - column[b]) <= max_bits
    found = np.flatnonzero(near)
    a, b = np.broadcast_to(a, near.shape)[found], np.broadcast_to(b, near.shape)[found]
    near[found] = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
    return near


def _search(prints: np.ndarray, starts: np.ndarray, max_bits: int) -> np.ndarray:
    """Links within runs of ``prints``; ``starts`` holds the first row of each run and the end."""
    table = np.stack([np.bitwise_count(prints ^ p).astype(np.int8) for p in PIVOTS])
    sizes, found = np.diff(starts), []
    row = np.repeat(np.arange(len(sizes)), sizes)
    end = np.where(sizes <= SMALL_BUCKET, starts[1:], starts[:-1])[row]
    for shift in range(1, min(SMALL_BUCKET, int(sizes.max(initial=0)))):
        a = np.flatnonzero(np.arange(len(prints)) + shift < end)
        a = a[_near(prints, table, a, a + shift, max_bits)]
        found.append((a, a + shift))
    for k in np.flatnonzero(sizes > SMALL_BUCKET):
        rest = np.arange(starts[k], starts[k + 1])
        while len(rest):
            group, rest = [rest[0]], rest[1:]
            while group and len(rest):
                one = group.pop()
                near = _near(prints, table, np.array([one]), rest, max_bits)
                joined, rest = rest[near], rest[~near]
                found.append((np.full(len(joined), one), joined))
                group.extend(joined)
    if not found:
        return np.empty((0, 2), np.uint64)
    return np.stack([prints[np.concatenate(side)] for side in zip(*found, strict=True)], axis=1)


def fingerprint_links(prints: DataFrame, max_bits: int = 4, slice_rows: int = 50_000) -> DataFrame:
    """Links ``(src, dst)`` that connect the distinct ``fingerprint`` values within ``max_bits`` bits.

    Not every link is returned, but enough of them that the connected groups
    are those of all links.
    """
    keys = ["mask", "bits", "pair"]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((4, 0), np.int64)
        for batch in _with_end(batches):
            rows = held if batch is None else np.concatenate([held, [batch[c].to_numpy() for c in (*keys, "fingerprint")]], axis=1)
            if not rows.size:
                continue
            starts = np.concatenate([[0], np.flatnonzero((rows[:3, 1:] != rows[:3, :-1]).any(axis=0)) + 1, [rows.shape[1]]])
            if batch is not None:  # the last bucket may go on in the next batch
                held, starts = rows[:, starts[-2] :].copy(), starts[:-1]
            links = _search(rows[3, : starts[-1]].view(np.uint64), starts, max_bits).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["src", "dst"])

    dealt = _buckets(prints, max_bits, slice_rows).repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInArrow(of_batches, "src long, dst long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches, then None."""
    yield from batches
    yield None


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs (doc_id, text)``.

    ``component_id`` is the smallest doc_id that links lead to, the document's
    own included.  ``fingerprint`` is 16 lowercase hex digits.  Null, empty and
    blank texts share fingerprint 0.  Repeated rows stay repeated.
    """
    prints = fingerprints(docs, shingle_words).checkpoint()
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    members = connected_components(fingerprint_links(first, max_bits)).withColumnRenamed("node", "fingerprint")
    linked = first.join(members, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    # Written once: both sides of the two last joins are then plain shuffles, which Spark splits where a group is large.
    smallest = linked.groupBy("component").agg(F.min("first").alias("component_id")).checkpoint()
    groups = linked.join(smallest, "component").select("fingerprint", "component_id").checkpoint()
    return prints.join(groups, "fingerprint").select("doc_id", _hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def _hex(value: Column) -> Column:
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents whose id is the smallest of their near-duplicate group, with all columns.

    Rows that repeat the smallest id are all kept, and so are rows without an id.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    return without_ids(docs, groups.where(F.col("doc_id") != F.col("component_id")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table: 4-word shingles, at most 4 differing bits."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=4, max_bits=4)
