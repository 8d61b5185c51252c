import random

import numpy as np

from velostar.llm import toxicity


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_equals_edit_distance():
    rng = random.Random(3)
    terms = {"".join(rng.choices("abc", k=rng.randint(3, 7))) for _ in range(12)}
    lexicon = toxicity.Lexicon(terms, {"xyxy"}, {"innocent"})
    for _ in range(4000):
        word = "".join(rng.choices("abcdxy", k=rng.randint(1, 8)))
        near = min(plain_distance(word, t) for t in terms if len(t) >= 5)
        want = 1 if word in terms or word.startswith("xyxy") else toxicity.MISSPELLED if near == 1 else 0
        assert lexicon[word] == want, word


def made_up(rng, toxic, quoted=False):
    words = [f"w{rng.randrange(900)}" for _ in range(60)]
    for _ in range(3 if toxic else 0):
        term = rng.choice(["vilewort", "grubnose", f"foulz{rng.randrange(99)}"])
        words.insert(rng.randrange(60), f'"{term}"' if quoted else term)
    return " ".join(words)


def test_misspelled_words_of_a_stem():
    # The toxic terms are made up for this test.
    forms = ["grubnose", "grubnoses", "grubnosed", "grubnosing", "grubnosey"]
    texts = [f"you {forms[i % 5]} there" if i % 2 else "you are there" for i in range(200)]
    lexicon = toxicity.learn_terms(texts, np.arange(200) % 2)
    assert [lexicon[w] for w in ("grubnose", "grubnosery", "you")] == [1, 1, 0]
    assert [lexicon[w] for w in ("9rubnose", "gubnosing", "grrubnosed")] == [toxicity.MISSPELLED] * 3


def test_held_out_misspelled_and_quoted(spark):
    # The toxic terms are made up for this test.
    rng = random.Random(4)
    texts = [(i, made_up(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(1200)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in texts], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in texts if i < 800], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.7) == bool(y) for i, _, y in texts if i >= 800]) > 0.99
    plain, quoted = model.scores(["You vilewart and grubnse, vilewort!", 'He wrote "vilewort" and «grubnose» there.'])
    assert plain > 0.7 > quoted
    odd = spark.createDataFrame([(1, None), (2, ""), (2, ""), (3, "a " * 50000)], "doc_id long, text string")
    assert [r.score < 0.5 for r in toxicity.score(odd, model).collect()] == [True] * 4
    assert toxicity.score(odd.limit(0), model).collect() == []
    assert max(toxicity.fit(docs, labels.limit(0)).scores(["x", None])) <= 0.5
