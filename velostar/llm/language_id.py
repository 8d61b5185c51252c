"""Language of texts, word by word, by a linear-chain conditional random field.

Every word votes with its beginnings, endings, character n-grams and itself;
learned transitions make neighbouring words agree, so text that changes its
language is cut in the right places.  Forward and backward sums give each word
the probability of each language, and a text has the language of most words.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.llm.text import fold, read_table

#: Documents to learn from, dealt evenly to the languages, and how many each language has at least.
FIT_ROWS, LEAST_ROWS = 3_000, 100
BUCKETS = 1 << 16
#: A longer run of characters is no word but text without spaces, and is cut into units of this length.
LONGEST_WORD = 30
WINDOW = 256
STEPS = 300
CACHED_WORDS = 200_000
AROUND = string.punctuation + "“”«»„…¿¡0123456789"


def word_features(word: str) -> list[int]:
    """Buckets of a word's affixes, n-grams and whole form."""
    padded = f"<{word}>"
    parts = [f"={word}"]
    for n in (1, 2, 3):
        parts += [f"^{word[:n]}", f"${word[-n:]}"]
    parts += [padded[i : i + n] for n in (2, 3) for i in range(len(padded) - n + 1)]
    return [zlib.crc32(p.encode()) % BUCKETS for p in parts]


def split_words(text: str | None) -> list[str]:
    """Lower-case words without signs around them; words without a letter are left out."""
    words = [w.strip(AROUND) for w in (text or "").lower().split()]
    if max(map(len, words), default=0) > LONGEST_WORD:
        words = [w[i : i + LONGEST_WORD] for w in words for i in range(0, len(w), LONGEST_WORD)]
    return [w for w in words if w and (w.isalpha() or any(map(str.isalpha, w)))]


def marginals(emission: np.ndarray, transition: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each label, and of each pair of neighbours summed over all.

    ``emission`` has (sequences, places, labels) scores and ``inside`` marks the
    places that a sequence has, from the first on.
    """
    local = np.exp(emission - emission.max(axis=2, keepdims=True))
    move, places = np.exp(transition), emission.shape[1]
    forward, backward = np.empty_like(local), np.ones_like(local)
    forward[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, places):
        f = (forward[:, t - 1] @ move) * local[:, t]
        forward[:, t] = f / f.sum(axis=1, keepdims=True)
    for t in range(places - 2, -1, -1):
        b = (local[:, t + 1] * backward[:, t + 1]) @ move.T
        backward[:, t] = np.where(inside[:, t + 1, None], b / b.sum(axis=1, keepdims=True), 1)
    labels = forward * backward
    labels = labels / labels.sum(axis=2, keepdims=True) * inside[:, :, None]
    pairs = forward[:, :-1, :, None] * move * (local * backward)[:, 1:, None, :]
    pairs = pairs / pairs.sum(axis=(2, 3), keepdims=True) * inside[:, 1:, None, None]
    return labels, pairs.sum(axis=(0, 1))


class Tagger:
    """Labels words with ``languages``; its weights are learned by ``learn``."""

    def __init__(self, languages: list[str]) -> None:
        self.languages = languages
        self.weights = np.zeros((BUCKETS, len(languages)), np.float32)
        self.transition = np.zeros((len(languages), len(languages)))
        self.known: dict[str, np.ndarray] = {}

    def learn(self, texts: list[list[str]], labels: np.ndarray, seed: int = 1) -> None:
        """Likelihood steps over sequences that are stitched from pieces of texts in different languages.

        Languages without any words take no part.
        """
        rng, count = np.random.default_rng(seed), len(self.languages)
        by_label = [[t for t, own in zip(texts, labels, strict=True) if own == k and t] for k in range(count)]
        filled = [k for k in range(count) if by_label[k]]
        slopes, moves = np.full(self.weights.shape, 1e-6, np.float32), np.full(self.transition.shape, 1e-6)
        inside = np.ones((48, 40), bool)
        features_of = cache(word_features)
        for _ in range(STEPS if filled else 0):
            words, truth = [], np.empty(inside.shape, int)
            for row in truth:
                at = 0
                while at < len(row):
                    k = filled[rng.integers(len(filled))]
                    text = by_label[k][rng.integers(len(by_label[k]))]
                    start = int(rng.integers(len(text)))
                    piece = text[start : start + int(rng.integers(5, 40))][: len(row) - at]
                    row[at : at + len(piece)] = k
                    words += piece
                    at += len(piece)
            lists = [features_of(w) for w in words]
            lengths = np.array([len(x) for x in lists])
            features = np.fromiter(chain.from_iterable(lists), int, lengths.sum())
            emission = np.add.reduceat(self.weights[features], np.cumsum(lengths) - lengths, dtype=float).reshape(*inside.shape, count)
            found, pairs = marginals(emission, self.transition, inside)
            wrong = np.eye(count)[truth] - found
            slope = np.column_stack([
                np.bincount(features, np.repeat(wrong[:, :, k].ravel(), lengths), BUCKETS) for k in range(count)
            ]).astype(np.float32)
            slopes += slope**2
            self.weights += 0.2 * slope / np.sqrt(slopes)
            seen = np.zeros(self.transition.shape)
            np.add.at(seen, (truth[:, :-1].ravel(), truth[:, 1:].ravel()), 1)
            moves += (seen - pairs) ** 2
            self.transition += 0.2 * (seen - pairs) / np.sqrt(moves)

    def emission(self, word: str) -> np.ndarray:
        found = self.known.get(word)
        if found is None:
            found = self.weights[word_features(word)].sum(axis=0)
            if len(self.known) < CACHED_WORDS:
                self.known[word] = found
        return found

    def word_probabilities(self, texts: list[list[str]]) -> Iterator[np.ndarray]:
        """For each text, the probability of each language for each word.

        Texts are labelled in windows of ``WINDOW`` words, so long ones take no more memory at once.
        """
        windows = [t[i : i + WINDOW] for t in texts for i in range(0, len(t), WINDOW)]
        found: list[np.ndarray] = []
        for start in range(0, len(windows), 512):
            block = windows[start : start + 512]
            inside = np.arange(max(map(len, block))) < np.array([len(w) for w in block])[:, None]
            scores = np.zeros((*inside.shape, len(self.languages)))
            scores[inside] = np.array([self.emission(w) for window in block for w in window])
            labels, _ = marginals(scores, self.transition, inside)
            found += [row[: len(w)] for row, w in zip(labels, block, strict=True)]
        at = 0
        for text in texts:
            parts = -(-len(text) // WINDOW)
            yield np.concatenate(found[at : at + parts]) if parts else np.empty((0, len(self.languages)))
            at += parts

    def languages_of(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The language of most words and its share; ``und`` and 0 for a text without letters."""
        result = []
        for start in range(0, len(texts), 200):
            for found in self.word_probabilities([split_words(t) for t in texts[start : start + 200]]):
                share = found.mean(axis=0) if len(found) else np.zeros(1)
                best = int(share.argmax())
                result.append((self.languages[best] if len(found) else "und", float(min(1, share[best]))))
        return result


def fit(docs: DataFrame, fit_rows: int = FIT_ROWS) -> Tagger:
    """Learn from about ``fit_rows`` documents with letters, chosen by a hash of the id.

    Each language has an equal part of them, or all its documents if it has fewer.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    counts = usable.groupBy("lang").count().collect()
    wanted = max(LEAST_ROWS, fit_rows // max(1, len(counts)))
    shares = docs.sparkSession.createDataFrame([(lang, wanted / count) for lang, count in counts], "lang string, share double")
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    rows = usable.join(F.broadcast(shares), "lang").where(chance < F.col("share")).toPandas().sort_values(["doc_id", "text"])
    languages = sorted(set(rows["lang"]))
    tagger = Tagger(languages)
    tagger.learn([split_words(t) for t in rows["text"]], rows["lang"].map(languages.index).to_numpy(int))
    return tagger


def identify(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs``."""

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame(tagger.languages_of(batch["text"].tolist()), columns=["lang_pred", "score"])
            yield pd.concat([batch[["doc_id"]], found], axis=1)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(of_batches, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; ``held_out`` marks the others."""
    docs = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    found = identify(docs, fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
