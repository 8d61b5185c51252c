"""Toxicity scores from a learned lexicon, found also where its terms are misspelled.

Terms and word stems that occur almost only in toxic documents are learned from
labelled ones and kept in a trie.  A word is compared with all of them at once:
a Levenshtein automaton for one edit runs over the trie, and its states are
remembered, so a word costs one step for each character until no term is near.
The words around a find tell abuse from quotation: terms between quotation
marks count on their own.  A logistic model turns both counts into a score.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.llm.text import fold, labelled_sample, read_table

FIT_ROWS = 8_000
STEM, LEAST_FUZZY = 4, 5
WINDOW = 12
OPENING, CLOSING = ('"', "“", "«", "„", "‘"), ('"', "”", "»", "“", "’")
AROUND = string.punctuation + "“”«»„‘’…¿¡"
CACHED_WORDS = 300_000
#: What a misspelled term counts, against 1 for an exact one.
MISSPELLED = 0.8


class Lexicon(dict):
    """Maps a lower-case word to 1 (a term, or a word with a toxic stem), ``MISSPELLED`` or 0."""

    def __init__(self, terms: set[str], stems: set[str], innocent: set[str]) -> None:
        super().__init__()
        self.innocent = innocent
        self.alphabet = set("".join(terms | stems))
        self.trie: list[dict[str, int]] = [{}]
        self.terms = {self.insert(t): len(t) for t in terms}
        self.stems = {self.insert(s) for s in stems}
        self.steps: dict[tuple[frozenset, str], frozenset] = {}
        self.start = self.closed({(0, 0)})

    def insert(self, text: str) -> int:
        node = 0
        for c in text:
            if c not in self.trie[node]:
                self.trie[node][c] = len(self.trie)
                self.trie.append({})
            node = self.trie[node][c]
        return node

    def closed(self, state: set[tuple[int, int]]) -> frozenset:
        """Also the places that are reached if the word lacks a character."""
        return frozenset(state | {(child, 1) for node, edits in state if not edits for child in self.trie[node].values()})

    def step(self, state: frozenset, c: str) -> frozenset:
        """The places in the trie after one more character, each with the edits so far (0 or 1)."""
        found = self.steps.get((state, c))
        if found is None:
            after = {(self.trie[node][c], edits) for node, edits in state if c in self.trie[node]}
            for node, edits in state:
                if not edits:  # an added character, or another one in place of a child's
                    after |= {(node, 1)} | {(child, 1) for child in self.trie[node].values()}
            found = self.steps[state, c] = self.closed(after)
        return found

    def match(self, word: str) -> float:
        state = self.start
        for c in word:
            state = self.step(state, c if c in self.alphabet else "")
            if not state:
                return 0.0
            if not self.stems.isdisjoint(node for node, edits in state if not edits):
                return 1.0
        edits = [e for node, e in state if node in self.terms and (not e or self.terms[node] >= LEAST_FUZZY)]
        if not edits or min(edits) and word in self.innocent:
            return 0.0
        return MISSPELLED if min(edits) else 1.0

    def __missing__(self, word: str) -> float:
        value = self.match(word.strip(AROUND))
        if len(self) < CACHED_WORDS:
            self[word] = value
        return value


def split_words(text: str | None) -> list[str]:
    return text.lower().split() if text else []


def evidence(lexicon: Lexicon, text: str | None) -> tuple[float, float]:
    """What the terms of a text count: as abuse, and as quotation."""
    words = split_words(text)
    values = list(map(lexicon.__getitem__, words))
    abuse = quoted = 0.0
    if any(values):
        for i, value in enumerate(values):
            if value:
                before, after = words[max(0, i - WINDOW) : i + 1], words[i : i + WINDOW + 1]
                if _opens(before) and any(w.rstrip(".,;:!?").endswith(CLOSING) for w in after):
                    quoted += value
                else:
                    abuse += value
    return abuse, quoted


def _opens(words: list[str]) -> bool:
    """Whether the last quotation mark up to the last word opens a quotation."""
    for i, word in enumerate(reversed(words)):
        if i and word.rstrip(".,;:!?").endswith(CLOSING):
            return False
        if word.startswith(OPENING):
            return True
    return False


def learn_terms(texts: list[str], toxic: np.ndarray, share: float = 0.01, precision: float = 0.98) -> Lexicon:
    """Words and stems in at least ``share`` of the toxic texts (and in 5), and hardly in others.

    Of a word's beginnings, the shortest that is toxic enough is its stem, if
    several words share it.  These words are terms too, since a stem is found
    only where it is spelled right.
    """
    bad, good, words_of = Counter(), Counter(), Counter()
    least = max(5, share * sum(toxic))
    clean_words: set[str] = set()
    for text, is_toxic in zip(texts, toxic, strict=True):
        words = {w.strip(AROUND) for w in split_words(text)}
        parts = {w[:n] for w in words for n in range(STEM, len(w) + 1)} | words
        (bad if is_toxic else good).update(parts)
        if not is_toxic:
            clean_words |= words

    def is_sign(part: str) -> bool:
        return bool(part) and bad[part] >= least and bad[part] >= precision * (bad[part] + good[part])

    signs = {p for p in bad if is_sign(p)}
    seen = {w.strip(AROUND) for text, t in zip(texts, toxic, strict=True) if t for w in split_words(text)}
    shortest = {w: next((w[:n] for n in range(STEM, len(w)) if w[:n] in signs), "") for w in seen}
    words_of.update(s for s in shortest.values() if s)
    stems = {s for s, n in words_of.items() if n >= 5}
    terms = {w for w in seen if w in signs or shortest[w] in stems}
    lexicon = Lexicon(terms, stems, set())
    return Lexicon(terms, stems, {w for w in clean_words if lexicon[w]})


def learn_weights(features: np.ndarray, toxic: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's steps; the last weight is the constant."""
    x, weights = np.column_stack([features, np.ones(len(features))]), np.zeros(features.shape[1] + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (p - toxic) + penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(weights))
        weights = weights - np.linalg.solve(curve, slope)
    return weights


class Model:
    """Learned from texts and their labels; without toxic examples every text scores 0.5 or less."""

    def __init__(self, texts: list[str], toxic: np.ndarray) -> None:
        self.lexicon = learn_terms(texts, toxic)
        self.weights = learn_weights(self.features(texts), toxic)

    def features(self, texts: list[str | None]) -> np.ndarray:
        return np.log1p(np.array([evidence(self.lexicon, t) for t in texts], float).reshape(-1, 2))

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.features(texts) @ self.weights[:-1] + self.weights[-1])))


def fit(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Model:
    """Learn from at most ``fit_rows`` labelled documents."""
    rows = labelled_sample(docs, labels.where("toxic is not null").select("doc_id", "toxic"), fit_rows).toPandas().sort_values("doc_id")
    return Model(rows["text"].tolist(), rows["toxic"].to_numpy(float))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``; null and empty texts score as texts without terms."""
    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.scores(batch["text"].tolist())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(of_batches, "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels; ``held_out`` marks the others."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    scored = score(docs, fit(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
