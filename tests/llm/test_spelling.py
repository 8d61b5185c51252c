import random
import re
from collections import Counter

from velostar.llm import spelling
from velostar.llm.spelling import spelling_variants

RUN = re.compile(r"[A-Za-zÀ-ÿ]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def plain_words(docs):
    counts = Counter()
    for _, text in docs:
        for run in RUN.findall(text or ""):
            counts[run.translate(LOWER)] += 1
    return {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}


def one_apart(a, b):
    """Exactly one letter added, missing or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(docs):
    """Compare all pairs of words."""
    words = plain_words(docs)
    near = {w: [x for x in words if one_apart(w, x)] for w in words}
    form = {}
    for word, n in words.items():
        best = min(near[word], key=lambda x: (-words[x], x), default=None)
        form[word] = best if best and words[best] >= 10 * n else None
    rows = []
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, n, len(near[word]), words.get(form[word])))
    return sorted(rows)


def made_up_docs():
    rng = random.Random(9)
    stems = ["aaaaaaaa", "bicycle", "éclatante", "straßenbahn", "aabbaabb", "z" * 400]
    words = []
    for stem in stems:
        words += [stem] * 200
        for _ in range(25):  # made-up misspellings, and misspellings of those
            other, at = stem, rng.randrange(len(stem))
            for _ in range(rng.randint(1, 2)):
                other = rng.choice([other[:at] + other[at + 1 :], other[:at] + rng.choice("abßéz") + other[at + 1 :], other[:at] + "a" + other[at:]])
            words += [other] * rng.choice([1, 2, 3, 18, 19])
    words += ["velocity"] * 600 + ["velocitz"] * 40 + ["velocitzz"] * 3  # a form of a form
    rng.shuffle(words)
    docs = [(i, " ".join(words[i::40]).upper() if i % 7 == 0 else ", ".join(words[i::40])) for i in range(40)]
    return docs + [(50, None), (51, ""), (None, "Bicycle 日本bicyclé×"), (1, docs[1][1]), (52, "bicycle " * 20_000)]


def test_same_as_comparing_all_pairs(spark, monkeypatch):
    docs = made_up_docs()
    table = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, word string").repartition(4)
    want = plain_variants(docs)
    assert len(want) > 60 and sum(row[1] != row[2] for row in want if row[1]) > 0
    assert sorted(map(tuple, spelling_variants(table).collect())) == want
    monkeypatch.setattr(spelling, "MOST_BLOCKS", 16)  # nearly full filters change nothing
    assert sorted(map(tuple, spelling_variants(table).collect())) == want


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert spelling_variants(spark.createDataFrame([(1, "short words"), (2, "onlyonce")], "doc_id long, text string")).count() == 0
