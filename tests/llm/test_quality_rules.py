import re

import numpy as np

from velostar.llm import quality_rules


def plain_statistics(text):
    text = text or ""
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(text.count(c) for c in "#*$%&|<>"),
        sum(x in lines[:i] for i, x in enumerate(lines)),
        len(inside),
    )


ODD = [None, "", " \n ", "a", "a b c a b c", "a a a a", "x\nx\n\n\nx \nx", "É# <b>|* é y", "one two\r\none two\r\n", "w " * 60]


def test_statistics_equal_brute_force(spark):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(ODD)] + [(3, "a", 5)], "doc_id long, text string, n_words long")
    got = quality_rules.judge(docs, []).select("doc_id", "statistics.*", "base_failed", "kept").collect()
    assert len(got) == len(ODD) + 1
    for row in got:
        want = plain_statistics(ODD[row.doc_id])
        assert tuple(row)[1:6] == want, ODD[row.doc_id]
        assert row.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0]) == (not row.kept)
    assert quality_rules.judge(docs.limit(0), []).collect() == []


def test_rules_find_planted_thresholds():
    rng = np.random.default_rng(2)
    x = {"a": rng.random(3000), "b": rng.random(3000), "noise": rng.random(3000)}
    bad = (x["a"] > 0.8) | ((x["b"] <= 0.3) & (x["a"] <= 0.4))
    rules = quality_rules.learn_rules(x, bad)
    found = np.zeros(3000, bool)
    for rule in rules:
        found |= quality_rules._covers(rule, x, 3000)
    assert (found == bad).mean() > 0.98
    assert quality_rules.learn_rules(x, np.zeros(3000, bool)) == [] == quality_rules.learn_rules(x, np.ones(3000, bool))


def test_held_out_accuracy(spark):
    # Made-up texts: the low-quality ones have a sign behind every word.
    good = [" ".join(f"w{(i * j) % 397}" for j in range(1, 80)) for i in range(300)]
    bad = [g.replace(" ", "*** ") for g in good]
    rows = [(i, t, int(i % 2)) for i, t in enumerate(x for pair in zip(bad, good) for x in pair)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 400], "doc_id long, quality int")
    rules = quality_rules.fit(docs, labels)
    assert rules
    kept = {r.doc_id: r.kept for r in quality_rules.judge(docs, rules).collect()}
    held_out = [(i, q) for i, _, q in rows if i >= 400]
    assert np.mean([kept[i] == bool(q) for i, q in held_out]) > 0.95
    assert quality_rules.fit(docs, labels.limit(0)) == []
