import random

import numpy as np
from pyspark.sql import functions as F

from velostar.llm import decontamination as d


def plain_alignment(item, text):
    rows = [[0] * (len(text) + 1) for _ in range(len(item) + 1)]
    for i, a in enumerate(item, 1):
        for j, b in enumerate(text, 1):
            rows[i][j] = max(0, rows[i - 1][j - 1] + (1 if a == b else -1), rows[i - 1][j] - 1, rows[i][j - 1] - 1)
    return max(map(max, rows)) / len(item)


def test_alignment_equals_plain_table():
    rng = np.random.default_rng(1)
    for _ in range(200):
        item, text = rng.integers(1, 6, rng.integers(1, 12)), rng.integers(1, 6, rng.integers(0, 30))
        assert d.alignment_score(item, text) == plain_alignment(item, text)


def made_up(rng, words):
    return [f"w{rng.randrange(3000)}" for _ in range(words)]


def test_copies_edits_and_clean_documents(spark):
    rng = random.Random(2)
    items = {i: made_up(rng, 40) for i in range(30)}
    texts, leaked = {}, set()
    for i in range(300):
        words = made_up(rng, rng.randint(60, 400))
        if i % 3 == 0:  # a third of the documents hold one item, most of them item 0
            item = 0 if i % 2 else rng.randrange(30)
            copy = list(items[item])
            for at in rng.sample(range(40), 5):
                copy[at] = rng.choice(["other", "", "two words"])
            words[30:30] = copy
            leaked.add((i, item))
        texts[i] = " ".join(words).capitalize() + "."
    rows = [*texts.items(), (0, texts[0]), (900, None), (901, ""), (902, "w1 " * 50000)]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, item_id int")
    tests = [(i, " ".join(w)) for i, w in items.items()] + [(3, " ".join(items[3])), (50, None), (51, "w1 w2")]
    benchmark = spark.createDataFrame(tests, "item_id long, text string")
    for block_words in (500, 10**6):
        got = d.contaminated(docs, benchmark, block_words=block_words).collect()
        assert sorted((r.doc_id, r.item_id) for r in got) == sorted(leaked)
    kept = {r.doc_id for r in d.without_contaminated(docs, benchmark).collect()}
    assert kept == {i for i, _ in rows} - {i for i, _ in leaked}


def test_edited_passage_in_many_documents(spark):
    rng = random.Random(3)
    item = made_up(rng, 40)
    copy = [w if i % 6 else "other" for i, w in enumerate(item, 1)]
    texts = [(i, " ".join(made_up(rng, 50) + copy + made_up(rng, 50))) for i in range(60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    for count in (20, 21, 60):
        assert {r.doc_id for r in d.contaminated(docs.where(F.col("doc_id") < count), benchmark).collect()} == set(range(count))


def test_passages_of_long_items(spark):
    rng = random.Random(5)
    item = made_up(rng, 500)
    passages = {i: item[a:b] for i, (a, b) in enumerate([(0, 250), (130, 380), (251, 331), (440, 500), (0, 500), (100, 130)])}
    passages[6] = [w if i % 6 else "other" for i, w in enumerate(item[60:200], 1)]
    docs = spark.createDataFrame([(i, " ".join(made_up(rng, 90) + p + made_up(rng, 90))) for i, p in passages.items()], "doc_id long, text string")
    got = {r.doc_id: r.score for r in d.contaminated(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()}
    assert set(got) == {0, 1, 2, 3, 4, 6} and got[0] == got[1] == got[2] == got[4] == 1
    for length in range(4, 1000):
        words = list(range(length))
        cut = d.parts(words)
        assert all(any(p[0] <= a and p[-1] >= min(a + d.WHOLE, length) - 1 for p in cut) for a in range(max(1, length - d.WHOLE + 1)))


def test_limit_is_never_below_the_alignment():
    rng = np.random.default_rng(4)
    for _ in range(300):
        item, text = ([b"%d" % w for w in rng.integers(1, 5, rng.integers(4, 15))] for _ in range(2))
        seeds = d.Seeds([(1, item)])
        coded = seeds.code(text)
        assert seeds.most_equal_words(coded, [0])[0] >= round(d.alignment_score(seeds.coded[0], coded) * len(item))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    none = docs.limit(0)
    assert d.contaminated(docs, none.withColumnRenamed("doc_id", "item_id")).collect() == []
    assert d.contaminated(none, docs.withColumnRenamed("doc_id", "item_id")).collect() == []
