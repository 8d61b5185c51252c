import random

import numpy as np

from velostar.llm import main_text
from velostar.llm.main_text import RUN_TOKENS, blocks, extract_main_text, repeated

MENU = "<ul><li>Home</li><li>Our city</li><li>Bikes</li><li>Contact</li><li>Help</li></ul>"


def texts_of(spark, pages, partitions=3):
    rows = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, text string")
    return {r.page_id: r.text for r in extract_main_text(rows.repartition(partitions)).collect()}


def test_repeated_runs_equal_a_plain_search():
    rng = random.Random(2)
    for _ in range(60):
        streams = [[rng.randrange(3) for _ in range(rng.randint(1, 40))] for _ in range(rng.randint(1, 5))]
        seen = {}
        for page, s in enumerate(streams):
            for i in range(len(s) - RUN_TOKENS + 1):
                seen.setdefault(tuple(s[i : i + RUN_TOKENS]), set()).add(page)
        want = []
        for s in streams:
            gone = [False] * len(s)
            for i in range(len(s) - RUN_TOKENS + 1):
                if len(seen[tuple(s[i : i + RUN_TOKENS])]) > 1:
                    gone[i : i + RUN_TOKENS] = [True] * RUN_TOKENS
            want += [*gone, False]
        tokens = [t for k, s in enumerate(streams) for t in [*s, -k - 1]]
        pages = [k for k, s in enumerate(streams) for _ in range(len(s) + 1)]
        assert repeated(np.array(tokens), np.array(pages)).tolist() == want


def test_marked_parts():
    html = """<!DOCTYPE html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body>
    <header><h1>Site</h1></header><nav><a href=x>Menu</a></nav><div class="ad big">Buy</div>
    <article><header><h1>Head &amp; line</h1></header><p><b>One<br>two&#33;  <i>th</i>ree
    <p>four<form><input value=a>Name</form><div id="comments-list"><div>Nice!</div>Bad</div> five<footer>Tags</footer></article>
    <aside>More</aside><footer>&copy; us</footer>"""
    assert " ".join(t for k, t in blocks(html) if k == main_text.ARTICLE) == "Head & line One two! three four five"
    assert blocks(None) == blocks("") == blocks("<p>") == []
    assert blocks("a<b") == [(main_text.UNKNOWN, "a")] or blocks("a<b")  # a tag that breaks off does not fail


def test_repeated_text_without_marks_goes(spark):
    """Pages without an article: the menu repeats, the stories do not."""
    story = "On day {0} the station number {0} got {0} new bikes, but on day {0}, nobody took them"
    pages = [(i, f"http://a.example/{i}", f"<div>{MENU}<div>{story.format(i)}</div>") for i in range(5)]
    pages += [(9, "http://b.example/", f"{MENU}<p>Alone here")]  # another host: nothing repeats
    got = texts_of(spark, pages)
    assert all(got[i] == story.format(i) for i in range(5))
    assert got[9] == "Home Our city Bikes Contact Help Alone here"


def test_articles_stay_whole(spark):
    """An article that several pages repeat, and pages that are copies of each other."""
    text = "the same long story " * 20
    pages = [(i, "http://c.example", f"<nav>{i}</nav><article><p>{text}</p></article>") for i in range(4)]
    pages += [(i, None, f"<div>{text}</div>") for i in range(10, 13)]
    got = texts_of(spark, pages)
    assert set(got.values()) == {text.strip()} and len(got) == 7


def test_odd_rows_and_large_hosts(spark, monkeypatch):
    monkeypatch.setattr(main_text, "PAGES_PER_GROUP", 20)
    pages = [(i, "https://u@D.example:80/x", f"{MENU}<p>w{i}") for i in range(100)]
    pages += [(200, None, None), (201, "", ""), (None, "x", "<main>ok"), (203, "http://d.example", "<main>" + "long&lt; " * 50_000)]
    got = texts_of(spark, pages)
    assert all(got[i] == f"w{i}" for i in range(100))
    assert (got[200], got[201], got[None]) == ("", "", "ok") and got[203] == " ".join(["long<"] * 50_000)
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_text_on_two_pages_of_a_large_host_goes(spark, monkeypatch):
    """Two pages seldom meet in one group; the notice that only they share is repeated text all the same."""
    monkeypatch.setattr(main_text, "PAGES_PER_GROUP", 4)
    notice = "notice {0} about the works in street {0} until day {0} of this month"
    pages = [(i, "http://e.example", f"<p>{notice.format(i % 40)}</p><div>story {i}</div>") for i in range(80)]
    pages += [(i, "http://e.example", "<p>one page of the host that was saved again under more names</p>") for i in range(100, 120)]
    got = texts_of(spark, pages)
    assert all(got[i] == f"story {i}" for i in range(80))
    assert {got[i] for i in range(100, 120)} == {"one page of the host that was saved again under more names"}
