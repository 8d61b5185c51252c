"""Ranked lexical search: the best documents for each item of a query set, by integer term weights.

Only the items' own terms matter for a score, and many documents hold the same
bag of them.  The search therefore works on bags:

1. Every document becomes its length and its bag: how often it holds each term
   of the items.  Other terms are counted and forgotten.
2. Documents with equal bags and equal length factor score alike.  They form a
   class, found by a hash and verified by the bag itself.  Of each class only
   the smallest ids can be among the best, so no more are kept.
3. Each class is scored once against all items, and the best classes of an item
   are expanded to their documents by ascending id.

The items are read in blocks of a bounded number of terms; each block's result
is written before the next is read.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.llm.text import read_table, slices, written
from velostar.operators.topk import top_k_per_group

#: For each byte of a UTF-8 text: letters, digits and all of other characters stay, A to Z in lower case; the rest is space.
TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
BLOCK_TERMS = 100_000
TILE_ITEMS = 64
#: Scores are sums of products below 2**35.  Split here, both halves add up exactly as 64-bit floats.
HALF = 2**20


def terms(text: str | None) -> list[bytes]:
    """Terms of a text in UTF-8: runs of letters, digits and characters beyond ASCII; none for null."""
    return text.encode().translate(TERM_BYTES).split() if text else []


def _blocks(items: DataFrame) -> Iterator[list[tuple[int | None, list[bytes]]]]:
    """The distinct rows of ``items (item_id, text)`` with their terms, in lists of about ``BLOCK_TERMS`` terms."""
    block, size = [], 0
    for item_id, text in items.select(F.col("item_id").cast("long"), "text").distinct().toLocalIterator():
        block.append((item_id, terms(text)))
        size += len(block[-1][1])
        if size >= BLOCK_TERMS:
            yield block
            block, size = [], 0
    if block:
        yield block


def term_bags(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``(doc_id, n, bag)``: a document's number of terms, and pairs of term number and count as 32-bit integers."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sizes, bags = [], []
            for text in part["text"].to_pylist():
                found = terms(text)
                known = sorted((numbers[t], count) for t, count in Counter(found).items() if t in numbers)
                sizes.append(len(found))
                bags.append(np.array(known, "<i4").tobytes())
            columns = [part["doc_id"], pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "bag"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of_batches, "doc_id long, n long, bag binary")


def _pairs(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term number and count of every entry of binary bags."""
    values = bags.to_pylist()
    entries = np.frombuffer(b"".join(values), "<i4").reshape(-1, 2)
    return np.repeat(np.arange(len(values)), [len(v) // 8 for v in values]), entries[:, 0], entries[:, 1]


def _document_counts(bags: DataFrame, terms_known: int) -> np.ndarray:
    """In how many documents each term occurs."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(terms_known, np.int64)
        for part in slices(batches):
            counts += np.bincount(_pairs(part["bag"])[1], minlength=terms_known)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["term", "documents"])

    counts, per_task = np.zeros(terms_known, np.int64), bags.select("bag").mapInArrow(of_batches, "term long, documents long")
    for term, documents in per_task.groupBy("term").agg(F.sum("documents")).collect():
        counts[term] = documents
    return counts


def _classes(bags: DataFrame, documents: int, all_terms: int, best: int) -> DataFrame:
    """``(m, bag, members)``: each class of documents that score alike, with its ``best`` smallest ids at most."""
    same = ["key", "m", "bag"]
    factor = F.expr(f"25 + (75L * n * {documents}L) div {max(all_terms, 1)}L")
    known = bags.where((F.length("bag") > 0) & F.col("doc_id").isNotNull()).withColumn("m", factor)
    keyed = known.select(F.xxhash64("m", "bag").alias("key"), "m", "bag", "doc_id")
    # Spark applies the limit of the ranking before the shuffle too, so a large class moves only its smallest ids.
    first = top_k_per_group(keyed, same, [F.col("doc_id")], best)
    return first.groupBy(*same).agg(F.sort_array(F.collect_list("doc_id")).alias("members")).select("m", "bag", "members")


class _Tile:
    """Some items as a matrix: how often each of their terms occurs in each item."""

    def __init__(self, start: int, items: list[list[int]]) -> None:
        self.start, self.terms = start, np.unique(np.concatenate([np.array(i, int) for i in items]))
        self.counts = np.zeros((len(self.terms), len(items)))
        for column, item in enumerate(items):
            np.add.at(self.counts, (np.searchsorted(self.terms, item), column), 1)


def _best_classes(classes: DataFrame, tiles: list[_Tile], weights: np.ndarray, best: int) -> DataFrame:
    """``(item, score, members)``: for each item and task, the classes that hold its ``best`` documents there."""
    items = sum(t.counts.shape[1] for t in tiles)

    def scores(part: pa.RecordBatch) -> np.ndarray:
        row, term, count = _pairs(part["bag"])
        m, tf = part["m"].to_numpy()[row], count.astype(np.int64)
        halves = np.zeros((2, len(part), len(weights)))
        halves[:, row, term] = np.divmod(weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m)), HALF)
        found = [(halves[:, :, t.terms] @ t.counts).astype(np.int64) for t in tiles]
        return np.concatenate([high * HALF + low for high, low in found], axis=1)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.ones(items, np.int64)  # what a class must reach to be among the best so far
        item, score, first, members = np.empty(0, int), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, object)
        rows = max(1, 4_000_000 // max(len(weights), 1))
        for batch in slices(batches):
            for start in range(0, len(batch), rows):
                part = batch.slice(start, rows)
                found = scores(part)
                at, new = np.nonzero(found >= least)
                ids = np.empty(len(part), object)
                ids[:] = part["members"].to_pylist()
                item, score = np.append(item, new), np.append(score, found[at, new])
                first, members = np.append(first, [ids[a][0] for a in at]).astype(np.int64), np.append(members, ids[at])
                order = np.lexsort((first, -score, item))
                item, score, first, members = item[order], score[order], first[order], members[order]
                place = np.arange(len(item)) - np.searchsorted(item, item)
                least[item[place == best - 1]] = score[place == best - 1]
                kept = place < best
                item, score, first, members = item[kept], score[kept], first[kept], members[kept]
        columns = [pa.array(item, pa.int64()), pa.array(score), pa.array(members.tolist(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["item", "score", "members"])

    return classes.mapInArrow(of_batches, "item long, score long, members array<long>")


def _rank_block(docs: DataFrame, block: list[tuple[int | None, list[bytes]]], best: int) -> DataFrame:
    numbers = {t: i for i, t in enumerate(sorted({t for _, found in block for t in found}))}
    bags = written(term_bags(docs, numbers), "term-bags")
    documents, all_terms = bags.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held_by = _document_counts(bags, len(numbers)).tolist()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in held_by], np.int64)
    coded = [[numbers[t] for t in found] for _, found in block]
    tiles = [_Tile(i, coded[i : i + TILE_ITEMS]) for i in range(0, len(coded), TILE_ITEMS)]
    found = _best_classes(_classes(bags, documents, all_terms, best), tiles, weights, best)
    ranked = top_k_per_group(
        found.select("item", "score", F.explode("members").alias("doc_id")), ["item"], [F.desc("score"), F.col("doc_id")], best
    )
    ids = docs.sparkSession.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)], "item long, item_id long")
    return ranked.join(F.broadcast(ids), "item").select("item_id", F.col("rank").cast("int"), "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, best: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``best`` documents with a score above 0 for each row of ``items``.

    Equal scores rank by ascending doc_id.  Every row of ``docs`` counts as a
    document, repeated ones too; rows without a doc_id count in the statistics
    but are not ranked.  Null and empty texts have no terms and no place in the
    result.  Equal rows of ``items`` are one item; rows that share an item_id
    but not the text are ranked each for itself.
    """
    results = [written(_rank_block(docs, block, best), "ranks") for block in _blocks(items)]
    if not results:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, results)


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents of ``documents`` for every item of ``benchmark``."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), best=10)
