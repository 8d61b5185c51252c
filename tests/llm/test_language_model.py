import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from velostar.llm import language_model as lm


def plain_tokens(text):
    lowered = (text or "").translate({i: i + 32 for i in range(65, 91)})
    return re.findall(r"[^\x20\x09-\x0D]+", lowered) + ["END"]


def made_up_texts():
    """Words that often follow each other in a fixed order, so that a context helps."""
    rng = random.Random(1)
    texts = {}
    for i in range(400):
        at, words = rng.randrange(40), []
        for _ in range(rng.randint(20, 80)):
            at = (at + 1) % 40 if rng.random() < 0.8 else rng.randrange(40)
            words.append(f"É{at}" if rng.random() < 0.95 else f"Rare{rng.randrange(10**6)}")
        texts[i] = " ".join(words)
    return texts | {1000: None, 1001: "", 1002: " \n\t", 1003: "É1 x É1", 1004: "w " * 30000}


def test_counts_base_scores_and_gain(spark):
    texts = made_up_texts()
    rows = [*texts.items(), (3, texts[3])]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, score int")
    got = lm.score_texts(docs, F.col("doc_id") % 4 != 0).collect()
    counts = Counter(t for i, text in rows if i % 4 for t in plain_tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    assert len(got) == len(rows)
    for r in got:
        own = plain_tokens(texts[r.doc_id])
        want = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert math.isclose(r.base_score, want, rel_tol=1e-9)
    held_out = [r for r in got if r.doc_id % 4 == 0 and r.doc_id < 400]
    assert sum(r.score for r in held_out) > 0.8 * sum(r.base_score for r in held_out)


def test_scores_equal_a_plain_softmax():
    rng = random.Random(2)
    texts = [" ".join(rng.choice("abcd") for _ in range(30)) for _ in range(50)]
    model = lm.LogBilinear(["a", "b", "c"], np.array([0.2, 0.3, 0.2, 0.25, 0.05]))
    model.learn(*lm.count_examples(model, texts))
    model.normalise()
    near, far, target, bias = model.parts()
    for text in texts[:5]:
        want, before = 0.0, [4, 4]
        for token in lm.tokens(text):
            scores = target @ (near[before[-1]] + far[before[-2]]) + bias
            number = model.numbers.get(token, 0)
            want += math.log10(math.exp(scores[number]) / sum(map(math.exp, scores)))
            before.append(number)
        assert math.isclose(model.score(lm.tokens(text))[0], want, rel_tol=1e-4)


def test_examples_are_counted_over_all_texts(monkeypatch):
    monkeypatch.setattr(lm, "COUNTED_AT_ONCE", 5)
    model = lm.LogBilinear(["a", "b"], np.full(4, 0.25))
    texts = ["a b a b x", None, "a b a b", "b", ""] * 3
    want = Counter(e for text in texts for e in model.examples(lm.tokens(text)).tolist())
    examples, counts = lm.count_examples(model, texts)
    assert dict(zip(examples.tolist(), counts.tolist())) == want


def test_more_documents_make_a_better_model(spark):
    rows = [(i, text) for i, text in made_up_texts().items() if i < 400]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    held_out = F.col("doc_id") % 4 == 0

    def gain(training):
        scored = lm.score_texts(docs, training, start_rows=10).where(held_out)
        return scored.agg(F.sum("score") - F.sum("base_score")).first()[0]

    assert gain(~held_out) > gain(~held_out & (F.col("doc_id") < 40))


def test_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert lm.score_texts(docs.limit(0), F.lit(True)).collect() == []
    assert [r.n_known for r in lm.score_texts(docs, F.lit(False)).collect()] == [0]
