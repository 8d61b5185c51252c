"""Quality rules: a decision list learned by sequential covering, applied as a Spark expression.

Each rule is a conjunction of thresholds on text statistics, such as
``symbols > 0.7 and upper > 0.5``.  A rule grows on two thirds of the labelled
rows by adding the threshold with the largest information gain, and loses its
last thresholds again while that helps on the other third.  The rows it covers
are then set aside and the next rule is learned.  A document that meets any
rule is of low quality.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.llm.text import labelled_sample, read_table, words

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
FIT_ROWS = 20_000
STATISTICS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_distinct_words long, n_upper_words long, n_marks long"
)


def _repeated_words(tokens: list[bytes]) -> int:
    """Words inside 3-word windows that occur twice or more."""
    windows = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    times, total, end = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            total += i + 3 - max(i, end)
            end = i + 3
    return total


def statistics(text: str | None) -> tuple[int, ...]:
    """The values named in ``STATISTICS``; all 0 for a null text."""
    if not text:
        return (0,) * 8
    raw, tokens = text.encode(), words(text)
    seen, repeated_lines = set(), 0
    for line in raw.split(b"\n"):
        if line.strip():
            repeated_lines += line in seen
            seen.add(line)
    return (
        len(tokens),
        len(text) - (len(raw) - len(raw.translate(None, WHITE_SPACE))),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        repeated_lines,
        _repeated_words(tokens),
        len(set(tokens)),
        sum(w.isupper() for w in tokens),
        raw.count(b"!") + raw.count(b"?"),
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` and a struct column ``statistics`` of its ``text``."""
    names = [part.split()[0] for part in STATISTICS.split(", ")]

    @F.arrow_udf(STATISTICS)
    def of_texts(texts: pa.Array) -> pa.Array:
        columns = np.array([statistics(t.as_py()) for t in texts], np.int64).reshape(-1, len(names)).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names)

    # Else Spark would work the statistics out once more for every filter on them.
    return docs.withColumn("statistics", of_texts.asNondeterministic()("text"))


def base_failed(s: Column) -> Column:
    """Too short, or more than half of the words repeated."""
    return (s["n_words"] < 50) | (100 * s["n_repeat_words"] > 50 * s["n_words"])


def features(s: Column) -> dict[str, Column]:
    """What the rules look at, each a ratio that does not grow with the text."""
    per_word = {
        "symbols": "n_symbols",
        "word_length": "word_chars",
        "repeated_lines": "n_dup_lines",
        "repeated_words": "n_repeat_words",
        "distinct_words": "n_distinct_words",
        "upper_words": "n_upper_words",
        "marks": "n_marks",
    }
    return {name: s[column] / F.greatest(s["n_words"], F.lit(1)) for name, column in per_word.items()}


@dataclass(frozen=True)
class Threshold:
    feature: str
    above: bool
    value: float

    def holds(self, values):
        """For a Spark column or a numpy array."""
        return values > self.value if self.above else values <= self.value


Rule = tuple[Threshold, ...]


def _covers(rule: Rule, x: dict[str, np.ndarray], rows: int) -> np.ndarray:
    covered = np.ones(rows, bool)
    for t in rule:
        covered &= t.holds(x[t.feature])
    return covered


def _best_threshold(x: dict[str, np.ndarray], bad: np.ndarray) -> tuple[float, Threshold | None]:
    """The threshold with the largest gain in bits over the bad rows it keeps."""
    before, best = np.log2(bad.mean()), (0.0, None)
    for name, values in x.items():
        order = np.argsort(values, kind="stable")
        v, b = values[order], np.cumsum(bad[order])
        cut = np.flatnonzero(v[1:] > v[:-1])
        if not len(cut):
            continue
        for above in (False, True):
            hits = b[-1] - b[cut] if above else b[cut]
            rows = len(v) - cut - 1 if above else cut + 1
            gain = hits * (np.log2(np.maximum(hits, 1e-9) / rows) - before)
            i = int(np.argmax(gain))
            if gain[i] > best[0] + 1e-9:
                best = float(gain[i]), Threshold(name, above, float((v[cut[i]] + v[cut[i] + 1]) / 2))
    return best


def learn_rules(x: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95, longest: int = 4) -> list[Rule]:
    """Rules for the bad rows, the first learned first.

    Learning ends when a new rule's share of bad rows, on the rows kept back
    for pruning, is below ``precision``.  No bad rows, or no others: no rules.
    """
    prune = np.arange(len(bad)) % 3 == 2
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    while (bad & left & ~prune).any() and (~bad & left).any():
        grown: Rule = ()
        inside = left & ~prune
        while len(grown) < longest and (~bad[inside]).any():
            _, threshold = _best_threshold({k: v[inside] for k, v in x.items()}, bad[inside])
            if threshold is None:
                break
            grown += (threshold,)
            inside &= threshold.holds(x[threshold.feature])
        held = left & prune

        def worth(rule: Rule, held=held) -> float:
            covered = bad[held & _covers(rule, x, len(bad))]
            return float(2 * covered.mean() - 1) if len(covered) else -1.0

        rule = max((grown[:i] for i in range(1, len(grown) + 1)), key=worth, default=())
        if not rule or (worth(rule) + 1) / 2 < precision:
            break
        rules.append(rule)
        left &= ~_covers(rule, x, len(bad))
    return rules


def verdict(rules: list[Rule], s: Column) -> Column:
    """True for documents to keep: one ordered conditional expression over the statistics."""
    columns, result = features(s), F.when(base_failed(s), False)
    for rule in rules:
        condition = F.lit(True)
        for t in rule:
            condition &= t.holds(columns[t.feature])
        result = result.when(condition, False)
    return result.otherwise(True)


def fit(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> list[Rule]:
    """Learn from at most ``fit_rows`` labelled documents that pass the base checks; label 0 is low quality."""
    sample = with_statistics(labelled_sample(docs, labels.where("quality is not null"), fit_rows))
    s = F.col("statistics")
    rows = (
        sample.where(~base_failed(s))
        .select("doc_id", (F.col("quality") == 0).alias("bad"), *(c.alias(n) for n, c in features(s).items()))
        .toPandas()
        .sort_values("doc_id")
    )
    x = {name: rows[name].to_numpy(float) for name in features(s)}
    return learn_rules(x, rows["bad"].to_numpy(bool))


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``docs`` with ``statistics``, ``base_failed`` and ``kept``; null and empty texts fail the base checks."""
    s = F.col("statistics")
    return with_statistics(docs).withColumn("base_failed", base_failed(s)).withColumn("kept", verdict(rules, s))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for every row of ``documents``, with rules learned from ``labels``."""
    docs = read_table(spark, folder, "documents")
    rules = fit(docs, read_table(spark, folder, "labels"))
    return judge(docs.select("doc_id", "text"), rules).select("doc_id", "statistics.*", "base_failed", "kept")
