"""Log-probabilities of texts under a log-bilinear language model with an open vocabulary.

The model predicts a word from the two before it: each context word has a
vector for each position, their sum is compared with the vectors of all words,
and a softmax over the scores gives the probabilities.  It knows the most
frequent words, more of them the larger the corpus, and one class for all
others.  It is trained by noise-contrastive estimation, which needs no softmax:
first on a few documents, then in every task on all documents of the task, and
the tasks' models are averaged.  It is normalised afterwards: batched matrix
products over all contexts give one table, in which scoring a token is a look-up.

A word outside the model's vocabulary has the probability of its class times its
share of the class by corpus counts.  These counts cover all training documents.
Frequent words travel to the tasks; rare ones are counted by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.llm.text import fold, lower_words, read_table, slices

END = "\n"  # no word holds a line end
DIMENSIONS = 24
NOISE = 64
#: The first model, from which all tasks go on, learns from so many documents.
START_ROWS = 1_500
#: Words of at least this share of all tokens travel to the tasks: one million at most.
FREQUENT = 1e-6
COUNTED_AT_ONCE = 500_000


def tokens(text: str | None) -> list[str]:
    """Words with A to Z in lower case, then one end."""
    words = b"\n".join(lower_words(text)).decode()
    return [*words.split("\n"), END] if words else [END]


def count_tokens(docs: DataFrame) -> DataFrame:
    """``(token, c)``: how often each token occurs in all texts."""

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(tokens(text))
                if len(counts) > COUNTED_AT_ONCE:
                    yield pd.DataFrame(counts.items(), columns=["token", "c"])
                    counts = Counter()
        yield pd.DataFrame(counts.items(), columns=["token", "c"])

    return docs.select("text").mapInPandas(of_batches, "token string, c long").groupBy("token").agg(F.sum("c").alias("c"))


class LogBilinear:
    """The model.  Class 0 stands for all words outside ``words``; the last class is the end."""

    def __init__(self, words: list[str], shares: np.ndarray) -> None:
        """``shares`` are the classes' shares of all tokens."""
        self.numbers = {w: i + 1 for i, w in enumerate(words)} | {END: len(words) + 1}
        self.size, self.shares = len(self.numbers) + 1, shares
        self.values = np.random.default_rng(1).normal(0, 0.1, (3 * DIMENSIONS + 1) * self.size)
        self.values[-self.size :] = np.log(shares)
        self.past = np.full(len(self.values), 1e-3)

    def parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Vectors of the nearer context word, of the farther one and of the target, and the targets' biases."""
        return *self.values[: -self.size].reshape(3, self.size, DIMENSIONS), self.values[-self.size :]

    def classes(self, text: list[str]) -> np.ndarray:
        get = self.numbers.get
        return np.array([get(t, 0) for t in text])

    def contexts(self, classes: np.ndarray) -> np.ndarray:
        """The two classes before each token, the nearer one first; a text follows an end."""
        end = len(self.numbers)
        before = np.concatenate([[end, end], classes])
        return np.stack([before[1:-1], before[:-2]], axis=1)

    def examples(self, text: list[str]) -> np.ndarray:
        """Each token with its context as one number."""
        classes = self.classes(text)
        near, far = self.contexts(classes).T
        return (far * self.size + near) * self.size + classes

    def learn(self, examples: np.ndarray, counts: np.ndarray) -> None:
        """Tell tokens from ``NOISE`` others drawn by their shares, in steps scaled by past slopes.

        Examples are drawn by their counts, three for each different one but no more than there are.
        """
        rng, size = np.random.default_rng(len(examples)), self.size
        draws = int(min(counts.sum(), 3 * len(examples)))
        drawn = examples[np.searchsorted(np.cumsum(counts), rng.random(draws) * counts.sum(), side="right")]
        noise_log, cumulative = np.log(NOISE * self.shares), np.cumsum(self.shares)
        near_vectors, far_vectors, target_vectors, bias = self.parts()

        def summed(rows: np.ndarray, slopes: np.ndarray) -> np.ndarray:
            places = rows[:, None] * DIMENSIONS + np.arange(DIMENSIONS)
            return np.bincount(places.ravel(), slopes.ravel(), size * DIMENSIONS)

        for batch in np.array_split(drawn, max(1, len(drawn) // 500)):
            near, far, target = batch // size % size, batch // size**2, batch % size
            noise = np.minimum(np.searchsorted(cumulative, rng.random(NOISE)), size - 1)
            expected = near_vectors[near] + far_vectors[far]
            own, others = target_vectors[target], target_vectors[noise]
            true_wrong = 1 - _logistic((expected * own).sum(axis=1) + bias[target] - noise_log[target])
            noise_wrong = -_logistic(expected @ others.T + bias[noise] - noise_log[noise])
            to_context = true_wrong[:, None] * own + noise_wrong @ others
            to_target = summed(target, true_wrong[:, None] * expected) + summed(noise, noise_wrong.T @ expected)
            to_bias = np.bincount(target, true_wrong, size) + np.bincount(noise, noise_wrong.sum(axis=0), size)
            slope = np.concatenate([summed(near, to_context), summed(far, to_context), to_target, to_bias])
            self.past += slope**2
            self.values += 0.1 * slope / np.sqrt(self.past)

    def normalise(self) -> None:
        """Tabulate the parts of the log10 probability: by nearer word and target, by farther word and target, by context."""
        near_vectors, far_vectors, target_vectors, bias = self.parts()
        near, far = near_vectors @ target_vectors.T + bias, far_vectors @ target_vectors.T
        total = np.empty((self.size, self.size))
        exp_far = np.exp(far).T
        for start in range(0, self.size, 100):  # sums over all targets, for a hundred nearer words and every farther one
            total[start : start + 100] = np.log(np.exp(near[start : start + 100]) @ exp_far)
        self.log10_probability = tuple((part / np.log(10)).astype(np.float32) for part in (near, far, total))

    def score(self, text: list[str]) -> tuple[float, np.ndarray]:
        """log10 probability of a token list by classes, and the places of words outside the vocabulary."""
        classes = self.classes(text)
        near, far = self.contexts(classes).T
        by_near, by_far, total = self.log10_probability
        found = by_near[near, classes] + by_far[far, classes] - total[near, far]
        return float(found.sum(dtype=float)), np.flatnonzero(classes == 0)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def count_examples(model: LogBilinear, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The different examples of all texts and how often each occurs."""
    examples, counts = np.empty(0, np.int64), np.empty(0)
    waiting, size = [], 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        found, places = np.unique(np.concatenate([examples, *waiting]), return_inverse=True)
        return found, np.bincount(places, np.concatenate([counts, np.ones(size)]), len(found))

    for text in texts:
        waiting.append(model.examples(tokens(text)))
        size += len(waiting[-1])
        if size > COUNTED_AT_ONCE:
            examples, counts = merged()
            waiting, size = [], 0
    return merged()


def learn_from_all(model: LogBilinear, docs: DataFrame) -> None:
    """Improve ``model`` with the texts of all documents.

    Every task counts the word contexts of its documents and learns from them,
    starting from the same model.  The new model is the mean of the tasks'
    models, weighted by their tokens.
    """

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, counts = count_examples(model, (text.as_py() for part in slices(batches) for text in part["text"]))
        if len(examples):
            model.learn(examples, counts)
            places = np.arange(len(model.values), dtype=np.int32)
            yield pa.RecordBatch.from_pydict({"place": places, "value": model.values, "weight": np.full(len(places), counts.sum())})

    learned = docs.select("text").mapInArrow(of_task, "place int, value double, weight double")
    means = learned.groupBy("place").agg((F.sum(F.col("value") * F.col("weight")) / F.sum("weight")).alias("value")).toPandas()
    model.values[means["place"].to_numpy()] = means["value"]


def share_of(count, all_tokens: int, distinct: int):
    """Smoothed share of a token with ``count`` occurrences; numbers or columns."""
    return (count + 0.5) / (all_tokens + 0.5 * (distinct + 1))


def vocabulary_size(all_tokens: int) -> int:
    """Words that the model knows: their cube, the work to normalise it, grows with the root of the corpus."""
    return int(50 * all_tokens ** (1 / 6))


def score_texts(docs: DataFrame, training: Column, start_rows: int = START_ROWS) -> DataFrame:
    """Score every row of ``docs (doc_id, text)`` after learning from those where ``training`` holds.

    ``base_score`` is the log10 probability by token counts alone, ``score``
    the model's.  ``n_tokens`` counts the end too, ``n_known`` the tokens that
    occur in the training texts.  A null or empty text is one end.
    """
    learned = docs.where(training)
    counts = count_tokens(learned).checkpoint()
    all_tokens, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    frequent = dict(counts.where(F.col("c") >= all_tokens * FREQUENT).toPandas().itertuples(index=False, name=None))
    words = sorted((w for w in frequent if w != END), key=lambda w: (-frequent[w], w))[: vocabulary_size(all_tokens)]
    shares = share_of(np.array([frequent[w] for w in words] + [frequent.get(END, 0)], float), all_tokens, distinct)
    rest = max(1 - shares.sum(), 1e-9)  # without training texts nothing would be left
    model = LogBilinear(words, np.concatenate([[rest], shares]))
    if all_tokens:
        ids = learned.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(start_rows)
        start = learned.select("doc_id", "text").join(F.broadcast(ids), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id")
        model.learn(*count_examples(model, (r.text for r in start.toLocalIterator())))
        learn_from_all(model, learned)
    model.normalise()
    log_rest = float(np.log10(rest))
    logs = {w: float(np.log10(share_of(c, all_tokens, distinct))) for w, c in frequent.items()}

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        get = logs.get
        for batch in batches:
            rows = []
            for row, doc_id, text in zip(batch["row"], batch["doc_id"], batch["text"], strict=True):
                own = tokens(text)
                neural, outside = model.score(own)
                base = list(map(get, own))
                rare = [t for t, b in zip(own, base, strict=True) if b is None]
                outside_base = sum(b for i in outside if (b := base[i]) is not None)
                rows.append((row, doc_id, len(own), len(own) - len(rare), sum(b for b in base if b is not None), neural + outside_base - len(outside) * log_rest, rare))
            yield pd.DataFrame(rows, columns=["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    schema = "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<string>"
    scored = numbered.mapInPandas(of_batches, schema).checkpoint()
    # Rare words: each adds its counted share, to both scores.
    seen = counts.where(F.col("c") < all_tokens * FREQUENT)
    rare = (
        scored.select("row", F.explode("rare").alias("token"))
        .join(seen, "token", "left")
        .groupBy("row")
        .agg(F.sum(F.log10(share_of(F.coalesce("c", F.lit(0)), all_tokens, distinct))).alias("log"), F.count("c").alias("known"))
    )
    log = F.coalesce("log", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(all_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + log).alias("base_score"),
        (F.col("score") + log).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of every document, learned from four fifths of them; ``held_out`` marks the others."""
    held_out = fold(F.col("doc_id"), 5) == 1
    scored = score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scored.withColumn("held_out", held_out)
