import math
import random
import re
from collections import Counter

from velostar.llm.ranking import best_documents, rank_documents, terms
from velostar.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def plain_terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain_ranks(docs, items, best=10):
    """Score every document for every item, straight from the formula."""
    bags = [(doc_id, Counter(plain_terms(text))) for doc_id, text in docs]
    documents, total = sum(1 for _, b in bags if b), sum(b.total() for _, b in bags)
    held = Counter(t for _, b in bags for t in b)
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for t, df in held.items()}
    rows = []
    for item_id, text in items:
        scored = []
        for doc_id, bag in bags:
            m = 25 + 75 * bag.total() * documents // total if total else 0
            score = sum(weight[t] * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in plain_terms(text) if bag[t])
            if score and doc_id is not None:
                scored.append((-score, doc_id))
        rows += [(item_id, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:best])]
    return rows


def made_up_rows():
    rng = random.Random(5)
    vocabulary = [f"w{i}é" for i in range(60)] + ["THE", "a1", "x"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 40)))) for i in range(150)]
    docs += [(i, "the w1é, the W2é! a1") for i in range(900, 940)]  # copies, with other signs and case
    docs += [(7, docs[7][1]), (800, None), (801, ""), (802, " - "), (None, "the w1é"), (803, "w3é " * 30_000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 30)))) for i in range(70)]
    items += [(200, None), (201, "unknown"), (202, "the the w1é"), (203, "w3é " * 500), (None, "x")]
    return docs, items


def test_terms():
    text = "Été 42° İ x_y\tA-b\x7f日本"
    assert [t.decode() for t in terms(text)] == plain_terms(text)
    assert terms(None) == terms("") == []


def test_same_as_scoring_every_document(spark, monkeypatch):
    docs, items = made_up_rows()
    table = spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, score int").repartition(5)
    queries = spark.createDataFrame([(i, t, "z") for i, t in items], "item_id long, text string, rank string")
    want = sorted(plain_ranks(docs, items), key=repr)
    assert sorted(map(tuple, rank_documents(table, queries).collect()), key=repr) == want
    monkeypatch.setattr(ranking, "BLOCK_TERMS", 300)  # several blocks
    assert sorted(map(tuple, rank_documents(table, queries).collect()), key=repr) == want


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(docs, items).count() == 0
    assert rank_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0
    items.withColumnRenamed("item_id", "doc_id").write.parquet(str(tmp_path / "documents.parquet"))
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    assert best_documents(spark, str(tmp_path)).count() == 1
