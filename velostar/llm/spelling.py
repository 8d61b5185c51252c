"""Groups of spelling variants: words that differ in one letter, each led to its most frequent form.

Comparing all words would take the square of the vocabulary.  Instead every
word's edits are generated and looked up:

1. The vocabulary is turned into Bloom filters, one for each word length.  A
   filter is an array of 64-bit blocks and a word sets four bits of one block,
   so a look-up reads one number.  The filters have a fixed largest size and go
   to every task.
2. A word's edits are never spelled out: the hash of an edit follows from the
   word's own hash.  Letters are left out, or replaced by a greater letter; the
   other directions are the same pairs seen from the other word.
3. Only edits that a filter may hold are spelled out, shuffled and joined with
   the vocabulary, which removes the false ones.  Full filters let through more
   of those, but lose no pair.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.llm.text import slices, written

#: For each Latin-1 character: letters stay, A to Z in lower case; the rest is space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))
LEAST_LETTERS = 7
LEAST_COUNT = 2
#: A form is at least so many times as frequent as the word that it stands for.
FORM_RATIO = 10
#: All filters together: 2**22 blocks of 8 bytes.
MOST_BLOCKS = 2**22
WORDS_PER_BLOCK = 3
HELD_WORDS = 200_000

_random = np.random.default_rng(11)
LETTER_HASH = _random.integers(0, 2**64, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
UNBASE = np.uint64(pow(BASE, -1, 2**64))


def latin_words(text: str | None) -> list[bytes]:
    """Latin-1 words of a text, A to Z in lower case; none for null."""
    return [w for w in (text or "").encode("latin-1", "replace").translate(LETTERS).split() if len(w) >= LEAST_LETTERS]


def _counts(held: Counter) -> pa.RecordBatch:
    found = pa.array([w.decode("latin-1") for w in held], pa.string())
    return pa.RecordBatch.from_arrays([found, pa.array(list(held.values()), pa.int64())], ["word", "n"])


def vocabulary(docs: DataFrame) -> DataFrame:
    """``(word, n)``: words of at least ``LEAST_LETTERS`` letters that occur ``LEAST_COUNT`` times or more."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for part in slices(batches):
            for text in part["text"].to_pylist():
                held.update(latin_words(text))
            if len(held) >= HELD_WORDS:
                yield _counts(held)
                held = Counter()
        yield _counts(held)

    counted = docs.select("text").mapInArrow(of_batches, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _powers(length: int) -> np.ndarray:
    """``BASE`` to the powers 0 to ``length`` - 1, modulo 2**64."""
    factors = np.full(length, BASE, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def _by_length(words: list[str], most_letters: int = 500_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words of one length and their letters as a matrix, in parts of about ``most_letters``."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        rows = max(1, most_letters // int(length))
        for start in range(0, len(places), rows):
            part = places[start : start + rows]
            letters = "".join(words[i] for i in part).encode("latin-1")
            yield part, np.frombuffer(letters, np.uint8).reshape(len(part), -1)


class Filters:
    """Blocked Bloom filters of a vocabulary, one for each word length."""

    def __init__(self, words_of_length: dict[int, int]) -> None:
        share = WORDS_PER_BLOCK
        while sum(self.blocks(n, share) for n in words_of_length.values()) > MOST_BLOCKS:
            share *= 2
        self.start, self.bits = {}, {}
        end = 0
        for length, n in sorted(words_of_length.items()):
            self.start[length], self.bits[length] = end, self.blocks(n, share).bit_length() - 1
            end += 1 << self.bits[length]
        self.table = np.zeros(end, np.uint64)

    @staticmethod
    def blocks(words: int, share: int) -> int:
        """A power of two with at most ``share`` words to a block."""
        return 1 << max(0, (words - 1) // share).bit_length()

    def places(self, length: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Block and bits of words of one length, from their hashes."""
        mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        bits = np.uint64(1) << (mixed & np.uint64(63))
        for shift in (6, 12, 18):
            bits |= np.uint64(1) << ((mixed >> np.uint64(shift)) & np.uint64(63))
        # Shifting by all 64 bits is undefined, so a lone block takes two shifts.
        block = (mixed >> np.uint64(32)) >> np.uint64(32 - self.bits[length])
        return self.start[length] + block.astype(np.int64), bits

    def may_hold(self, length: int, hashes: np.ndarray) -> np.ndarray:
        if length not in self.start:
            return np.zeros(hashes.shape, bool)
        block, bits = self.places(length, hashes)
        return (self.table[block] & bits) == bits


def _filters(words: DataFrame) -> Filters:
    """Fill the filters: tasks turn words into blocks, and Spark joins the bits of each block."""
    filters = Filters(dict(words.groupBy(F.char_length("word")).count().collect()))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            for _, letters in _by_length(part["word"].to_pylist()):
                hashes = (LETTER_HASH[letters] * _powers(letters.shape[1])).sum(axis=1, dtype=np.uint64)
                block, bits = filters.places(letters.shape[1], hashes)
                yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], ["block", "bits"])

    blocks = words.select("word").mapInArrow(of_batches, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits"))
    filled = blocks.toPandas()
    filters.table[filled["block"]] = filled["bits"].to_numpy(np.int64).view(np.uint64)
    return filters


def edits(words: list[str], filters: Filters, alphabet: bytes) -> Iterator[tuple[int, str]]:
    """Place of a word and an edit of it that the filters may hold: one letter less, or one letter greater."""
    for part, letters in _by_length(words):
        length = letters.shape[1]
        powers = _powers(length)
        worth = LETTER_HASH[letters] * powers
        whole = worth.sum(axis=1, dtype=np.uint64)[:, None]
        before = np.cumsum(worth, axis=1, dtype=np.uint64) - worth
        less = before + (whole - before - worth) * UNBASE
        found = filters.may_hold(length - 1, less)
        found[:, :-1] &= letters[:, 1:] != letters[:, :-1]  # leaving out either of two equal letters is one edit
        for row, at in zip(*(x.tolist() for x in np.nonzero(found)), strict=True):
            word = words[part[row]]
            yield part[row], word[:at] + word[at + 1 :]
        for letter in alphabet:
            row, at = np.nonzero(letters < letter)
            changed = whole[row, 0] + (LETTER_HASH[letter] - LETTER_HASH[letters[row, at]]) * powers[at]
            found = np.flatnonzero(filters.may_hold(length, changed))
            for r, a in zip(row[found].tolist(), at[found].tolist(), strict=True):
                word = words[part[r]]
                yield part[r], word[:a] + chr(letter) + word[a + 1 :]


def near_pairs(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)``: every pair of words of ``words (word, n)`` that differ in one letter, once."""
    alphabet = words.select(F.explode(F.split("word", "")).alias("c")).where("c != ''").distinct().collect()
    alphabet, filters = bytes(sorted(ord(r[0]) for r in alphabet)), _filters(words)
    shared = words.sparkSession.sparkContext.broadcast(filters)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = list(edits(part["word"].to_pylist(), shared.value, alphabet))
            if found:
                rows, near = zip(*found, strict=True)
                own = part.take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([own["word"], own["n"], pa.array(near, pa.string())], ["word", "n", "near"])

    # Words are short and their edits many: they are dealt anew, so all cores share the work.
    likely = words.repartition("word").mapInArrow(of_batches, "word string, n long, near string")
    return likely.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where following the forms ``(word, form)`` ends, by doubling the steps."""
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("after"))
        further = roots.join(after, "root", "left")
        if further.where("after is not null").isEmpty():
            return roots
        roots = written(further.select("word", F.coalesce("after", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of ``docs (text)``.

    Words are runs of Latin letters, counted over whole texts.

    ``n_near`` counts the other words that differ in one letter, added, missing
    or replaced.  ``form`` is the most frequent of them (of equals the first in
    code-point order) if it occurs at least ``FORM_RATIO`` times as often as the
    word, else null.  ``root`` follows the forms to the last one.  Null and
    empty texts have no words; a repeated row counts again.
    """
    words = written(vocabulary(docs), "vocabulary")
    sides = F.explode(
        F.array(
            F.struct("word", F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")).alias("other")),
            F.struct(F.col("near").alias("word"), F.struct((-F.col("n")).alias("less"), F.col("word").alias("form")).alias("other")),
        )
    )
    near = near_pairs(words).select(sides.alias("s")).groupBy("s.word").agg(F.count("*").alias("n_near"), F.min("s.other").alias("other"))
    often = -F.col("other.less") >= FORM_RATIO * F.col("n")
    formed = written(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(often, F.col("other.form")).alias("form"), F.when(often, -F.col("other.less")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
