import random
from itertools import product

import numpy as np

from velostar.llm import language_id


def test_marginals_equal_all_paths():
    rng = np.random.default_rng(1)
    emission, transition = rng.normal(size=(2, 5, 3)), rng.normal(size=(3, 3))
    inside = np.array([[True] * 5, [True] * 3 + [False] * 2])
    emission[~inside] = 0
    labels, _ = language_id.marginals(emission, transition, inside)
    for row, length in ((0, 5), (1, 3)):
        want = np.zeros((length, 3))
        for path in product(range(3), repeat=length):
            weight = np.exp(sum(emission[row, t, k] for t, k in enumerate(path)) + sum(transition[a, b] for a, b in zip(path, path[1:])))
            want[np.arange(length), path] += weight
        assert np.allclose(labels[row, :length], want / want.sum(axis=1, keepdims=True)) and not labels[row, length:].any()


def sentence(rng, language, words=40):
    """Made-up words of two languages with their own syllables."""
    syllables = {"xa": ["ka", "ro", "tun", "shi"], "yb": ["äl", "ig", "em", "oss"]}[language]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))


def test_held_out_and_switched_texts(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, lang), lang) for i, lang in enumerate(["xa", "yb"] * 150)]
    docs = spark.createDataFrame([*rows, (900, "ka", None)], "doc_id long, text string, lang string")
    tagger = language_id.fit(docs.where("doc_id < 200"))
    got = {r.doc_id: r.lang_pred for r in language_id.identify(docs, tagger).collect()}
    assert all(got[i] == lang for i, _, lang in rows) and got[900] == "xa"
    text = language_id.split_words(sentence(rng, "xa", 30) + " " + sentence(rng, "yb", 30))
    found = next(tagger.word_probabilities([text])).argmax(axis=1)
    assert (found == np.repeat([0, 1], 30)).mean() > 0.95
    odd = [(1, None), (2, ""), (2, ""), (3, "123 !? 4"), (4, "ka " * 70000)]
    frame = spark.createDataFrame(odd, "doc_id long, text string")
    assert sorted(r.lang_pred for r in language_id.identify(frame, tagger).collect()) == ["und"] * 4 + ["xa"]
    assert language_id.identify(frame.limit(0), tagger).collect() == []


def test_rare_and_empty_languages(spark):
    rng = random.Random(3)
    rows = [(i, sentence(rng, "xa"), "xa") for i in range(3000)] + [(i, sentence(rng, "yb"), "yb") for i in range(3000, 3010)]
    rows += [(4000, None, "aa"), (4001, "", "aa"), (4002, "12 !", "ab")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    tagger = language_id.fit(docs, fit_rows=200)
    assert tagger.languages == ["xa", "yb"]
    assert [lang for lang, _ in tagger.languages_of([sentence(rng, "xa"), sentence(rng, "yb")])] == ["xa", "yb"]
    tagger = language_id.Tagger(["aa", "xa", "yb"])
    texts = [language_id.split_words(text) for _, text, _ in rows[2900:3010]]
    tagger.learn([[], *texts], np.array([0] + [1] * 100 + [2] * 10))
    assert [lang for lang, _ in tagger.languages_of([sentence(rng, "xa"), sentence(rng, "yb")])] == ["xa", "yb"]


def test_whole_of_texts_without_spaces():
    # Made-up sentences that begin and end alike, so only what lies between tells the language.
    rng = random.Random(4)

    def joined(language, letters):
        return "mnopq" * 5 + sentence(rng, language).replace(" ", "")[:letters] + "mnopq"

    for letters in (20, 200):
        labels = np.array([0, 1] * 100)
        tagger = language_id.Tagger(["xa", "yb"])
        tagger.learn([language_id.split_words(joined(tagger.languages[k], letters)) for k in labels], labels)
        got = tagger.languages_of([joined(tagger.languages[k], letters) for k in labels])
        assert np.mean([lang == tagger.languages[k] for (lang, _), k in zip(got, labels, strict=True)]) > 0.95
    word = "abcdefghijklmnopqrstuvwxyz"
    whole = set(language_id.word_features(word))
    assert len(whole) > 50 and len(whole - set(language_id.word_features(word[:12] + "_" + word[13:]))) >= 5
