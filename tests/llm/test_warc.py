import base64
import gzip
import hashlib

import numpy as np
import pandas as pd

from velostar.llm import warc

# Made-up pages; some hold the start of a record, or a whole one, inside.
FAKE = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
PAGES = [
    (1, "http://a", "<p>é</p>"), (2, "http://b", "same"), (3, "http://c\r\nX: y", "same"), (4, None, None), (5, "u", ""),
    (6, "u", f"x{FAKE}y"), (7, "u", FAKE), (8, "u", "WARC/1.0\r\n"), (9, "u", "\r\n\r\nWARC/1.0\r\nWARC/1.0\r\n\r\n"),
    (10, "u", "a\r\n\r\nContent-Length: 3"), (11, "u", f"x{FAKE}y"), (12, "u", "long " * 50000),
]


def expected(pages):
    payloads = {i: (html or "").encode() for i, _, html in pages}
    last = {}
    for i, p in payloads.items():
        last[p] = max(i, last.get(p, i))
    return sorted(
        (i, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "response" if last[p] == i else "revisit", None if last[p] == i else last[p])
        for i, p in payloads.items()
    )


def test_round_trip(spark, tmp_path):
    for n, partitions in enumerate((1, 3)):
        pages = spark.createDataFrame([(*p, 0) for p in PAGES], "page_id long, url string, html string, bytes int").repartition(partitions)
        folder = str(tmp_path / f"archive{n}")
        warc.write_archives(pages, folder)
        got = [tuple(r) for r in warc.read_archives(spark, folder).collect()]
        assert sorted(got) == expected(PAGES)


def test_small_payloads_are_not_revisited(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "a"), least_bytes=5)
    rows = warc.read_archives(spark, str(tmp_path / "a")).collect()
    assert sorted(r.page_id for r in rows if r.record_type == "revisit") == [6]


def test_archive_is_plain_warc(spark, tmp_path):
    pages = spark.createDataFrame(PAGES[:2], "page_id long, url string, html string").coalesce(1)
    warc.write_archives(pages, str(tmp_path / "a"))
    raw = b"".join(gzip.decompress(p.read_bytes()) for p in (tmp_path / "a").glob("part-*"))
    while raw:  # each record by its own length
        head, _, rest = raw.partition(b"\r\n\r\n")
        assert head.startswith(b"WARC/1.0\r\n")
        size = int(head.rsplit(b"Content-Length: ")[-1])
        assert rest[size : size + 4] == b"\r\n\r\n"
        raw = rest[size + 4 :]


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "a"))
    assert warc.read_archives(spark, str(tmp_path / "a")).collect() == []


def test_chain_of_many_links():
    rng = np.random.default_rng(4)
    start = np.sort(rng.choice(np.arange(1, 100_000), 5000, replace=False))
    start = np.concatenate([[0], start])
    after = np.array([rng.choice([*start[i + 1 : i + 4], s + 1]) for i, s in enumerate(start)])
    follow, at, want = dict(zip(start, after, strict=True)), 0, []
    while at in follow:
        want.append(at)
        at = follow[at]
    links = pd.DataFrame({"file": "f", "start": start, "next": after}).sample(frac=1, random_state=1)
    assert sorted(warc._on_chain(links)["start"]) == want
    links = pd.DataFrame({"file": "f", "start": start, "next": np.append(start[1:], 100_001)})
    assert sorted(warc._on_chain(links)["start"]) == start.tolist()
