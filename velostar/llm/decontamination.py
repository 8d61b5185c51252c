"""Benchmark decontamination: n-gram seeds, then Smith-Waterman alignment.

A document that repeats a test item shares short runs of words with it even if
some words were replaced, added or left out.  Such runs of ``SEED_WORDS`` words
are seeds.  Many are ordinary phrases, so the pairs of neighbouring words that
the item and the document have in common are counted next: they limit the score
that an alignment can reach.  Where the limit is high enough, the item is aligned
with the words around the seeds, and the best local alignment is the score.
Whether a document is found thus depends on no other document.

A document may repeat only a passage of a long item.  ``WHOLE`` equal words
therefore count as a whole copy, and long items are searched in overlapping parts.

The items are a query set: they are read in blocks of bounded size, and each
block is compared with all documents.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.llm.text import read_table, slices, without_ids

SEED_WORDS = 4
#: What is left of a full score when a fifth of an item's words is replaced.
LEAST_SCORE = 0.6
#: So many words of a longer item score as much as the whole item.
WHOLE = 80
#: Long items are cut into parts of at least so many words, which overlap by half.
PART_WORDS = 2 * WHOLE
BLOCK_WORDS = 500_000
FOUND = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64())])
PUNCTUATION = string.punctuation.encode()


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return text.lower().encode().translate(None, PUNCTUATION).split() if text else []


def parts(words: list[bytes]) -> list[list[bytes]]:
    """The words of an item in parts that overlap by half, so each passage of ``WHOLE`` words lies in one."""
    halves = 2 * max(1, len(words) // PART_WORDS)
    cuts = [len(words) * i // halves for i in range(halves + 1)]
    return [words[a:b] for a, b in zip(cuts, cuts[2:])]


class Seeds:
    """The word runs of a block of test items."""

    def __init__(self, items: list[tuple[int, list[bytes]]]) -> None:
        self.items = items
        self.numbers: dict[bytes, int] = {}
        for _, words in items:
            for word in words:
                self.numbers.setdefault(word, len(self.numbers) + 1)
        self.coded = [self.code(words) for _, words in items]
        self.keys, seeds_of = self.numbered(SEED_WORDS)
        self.pair_keys, self.pairs_of = self.numbered(2)
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for item, seeds in enumerate(seeds_of):
            for place, seed in enumerate(seeds.tolist()):
                self.places[seed].append((item, place))

    def numbered(self, length: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """The sorted hashes of all runs of ``length`` words, and each item's runs as places among them."""
        runs = [self.runs(coded, length) for coded in self.coded]
        keys = np.unique(np.concatenate(runs)) if runs else np.empty(0, np.uint64)
        return keys, [np.searchsorted(keys, r) for r in runs]

    def code(self, words: list[bytes]) -> np.ndarray:
        """A number for each word; 0 for words of no item."""
        get = self.numbers.get
        return np.array([get(w, 0) for w in words], np.uint64)

    def runs(self, coded: np.ndarray, length: int = SEED_WORDS) -> np.ndarray:
        """A hash of the run of ``length`` words that starts at each place."""
        count = max(0, len(coded) - length + 1)
        key = np.zeros(count, np.uint64)
        for i in range(length):
            key = (key + coded[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        return key

    def hits(self, coded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of a document where a run of some item starts, and the run's number."""
        known = coded != 0
        count = max(0, len(coded) - SEED_WORDS + 1)
        at = np.flatnonzero(np.logical_and.reduce([known[i : i + count] for i in range(SEED_WORDS)]))
        if not len(at) or not len(self.keys):
            return np.empty(0, int), np.empty(0, int)
        found = self.runs(coded)[at]
        seed = np.searchsorted(self.keys, found)
        same = self.keys[np.minimum(seed, len(self.keys) - 1)] == found
        return at[same], seed[same]

    def most_equal_words(self, coded: np.ndarray, items: list[int]) -> np.ndarray:
        """For each of ``items``, a limit of its alignment with a document: equal words less edits.

        Equal words form runs with an edit between any two, so they exceed the
        edits by one more than the pairs of neighbours in these runs at most.
        """
        found = self.runs(coded, 2)
        pair = np.minimum(np.searchsorted(self.pair_keys, found), len(self.pair_keys) - 1)
        common = np.zeros(len(self.pair_keys), bool)
        common[pair[self.pair_keys[pair] == found]] = True
        pairs = [self.pairs_of[item] for item in items]
        return np.add.reduceat(common[np.concatenate(pairs)], np.cumsum([0, *map(len, pairs[:-1])]), dtype=int) + 1


def alignment_score(item: np.ndarray, text: np.ndarray) -> float:
    """The best Smith-Waterman score over that of the whole item, or of ``WHOLE`` words of a longer one.

    An equal word counts 1; a replaced, added or missing one costs 1.
    """
    steps = np.arange(len(text) + 1)
    row, best = np.zeros(len(text) + 1), 0.0
    for word in item:
        up = np.maximum(row - 1, 0)
        up[1:] = np.maximum(up[1:], row[:-1] + np.where(text == word, 1, -1))
        # Words added to the text: the best value to the left less one for each step.
        row = np.maximum.accumulate(up + steps) - steps
        best = max(best, float(row.max()))
    return min(1.0, best / min(len(item), WHOLE))


def _scores(seeds: Seeds, coded: np.ndarray, least_score: float) -> dict[int, float]:
    """Scores of the items that share a seed with a document and can reach ``least_score``."""
    hits = [(at, seeds.places[seed]) for at, seed in zip(*(x.tolist() for x in seeds.hits(coded)), strict=True)]
    items = sorted({item for _, places in hits for item, _ in places})
    if not items:
        return {}
    limits = seeds.most_equal_words(coded, items).tolist()
    near = {item for item, limit in zip(items, limits, strict=True) if limit / min(len(seeds.coded[item]), WHOLE) >= least_score}
    windows: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for at, places in hits if near else ():
        for item, place in places:
            if item not in near:
                continue
            length = len(seeds.coded[item])
            start, end = max(0, at - place - length // 2), at - place + length + length // 2
            spans = windows[item]
            if spans and start <= spans[-1][1]:
                spans[-1] = (min(start, spans[-1][0]), max(end, spans[-1][1]))
            else:
                spans.append((start, end))
    return {
        item: max(alignment_score(seeds.coded[item], coded[a:b]) for a, b in spans) for item, spans in windows.items()
    }


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[int, list[bytes]]]]:
    """Parts of test items with their words, in lists of about ``block_words`` words."""
    block, size = [], 0
    for item_id, text in benchmark.select("item_id", "text").toLocalIterator():
        words = plain_words(text)
        if len(words) >= SEED_WORDS:
            block += [(item_id, part) for part in parts(words)]
            size += len(words)
        if size >= block_words:
            yield block
            block, size = [], 0
    yield block


def contaminated(docs: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(doc_id, item_id, score)`` for each document that repeats a test item.

    A score of 1 is a whole copy, or one of ``WHOLE`` words of a longer item.  Items under ``SEED_WORDS`` words cannot be
    told from ordinary phrases and are not searched.  Repeated documents and
    items give one row with the best score; null texts match nothing.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = []
    for block in _blocks(benchmark, block_words):
        seeds = Seeds(block)

        def of_batches(batches: Iterator[pa.RecordBatch], seeds: Seeds = seeds) -> Iterator[pa.RecordBatch]:
            for part in slices(batches):
                rows = [
                    {"doc_id": doc_id.as_py(), "item_id": seeds.items[item][0], "score": score}
                    for doc_id, text in zip(part["doc_id"], part["text"], strict=True)
                    for item, score in _scores(seeds, seeds.code(plain_words(text.as_py())), least_score).items()
                    if score >= least_score
                ]
                yield pa.RecordBatch.from_pylist(rows, FOUND)

        found.append(texts.mapInArrow(of_batches, "doc_id long, item_id long, score double"))
    return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that repeat no test item, with all columns."""
    return without_ids(docs, contaminated(docs, benchmark))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``documents`` that repeats an item of ``benchmark``, with the item and the score."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
