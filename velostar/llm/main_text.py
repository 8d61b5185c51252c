"""Main text of web pages: the article, without what a site repeats around it.

A page's markup names many of its parts: an article, a menu, a form.  Text that
no mark explains is judged by repetition.  Pages of one host are laid end to end
as one stream of tokens, and a suffix array over the stream finds long runs that
occur on distinct pages, such as menus, notices and imprints.  Words inside such
runs are boilerplate and go; unique runs stay.  The text of menus and footers
that are marked as such is part of the stream as well, so that it gives away the
same text where another page leaves the mark out.

Streams hold a bounded number of pages.  A host with more has several streams,
and the runs of each are also looked up among those of all its other pages.

An article stays whole even if other pages repeat it: it may be published twice.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.llm.text import read_table, slices

ARTICLE, BOILERPLATE, UNKNOWN, UNSEEN = range(4)
ARTICLE_TAGS = frozenset("article main".split())
#: Elements without text for readers.
UNSEEN_TAGS = frozenset("script style title noscript template svg math iframe object select textarea button datalist".split())
#: Elements around the main text, and words in class, id and role that name such parts.
BOILERPLATE_TAGS = frozenset("nav footer aside form dialog menu".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer "
    "disqus footer form gdpr login menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar "
    "signup social sponsor sponsored subscribe widget".split()
)
#: Outside an article also these; inside one they hold its headline.
OUTER_WORDS = frozenset("header masthead".split())
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
EMPTY_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: A run of so many tokens is long.  The border of a block counts as one; a power of two.
RUN_TOKENS = 8
PAGES_PER_GROUP = 500
LARGE_HOSTS = 1_000_000
#: Odd factors that tell the places in a run apart when its words' hashes are added up.
PLACES = np.array([pow(0x9E3779B97F4A7C15, i + 1, 2**64) for i in range(RUN_TOKENS)], np.uint64)


def one_spaced(text: str) -> str:
    """White space (ASCII) as single spaces, none at the ends."""
    return b" ".join(text.encode().split()).decode()


class _Blocks(HTMLParser):
    """Blocks of a page's text in page order, each with what its markup says about it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = []
        self.times_open: Counter = Counter()
        self.kind, self.pieces = UNKNOWN, []
        self.blocks: list[tuple[int, str]] = []

    def end_block(self) -> None:
        if self.pieces:
            text = one_spaced("".join(self.pieces))
            self.pieces = []
            if text:
                self.blocks.append((self.kind, text))

    def kind_of(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        if self.kind in (UNSEEN, BOILERPLATE):
            return UNSEEN if tag in UNSEEN_TAGS else self.kind
        if tag in UNSEEN_TAGS:
            return UNSEEN
        named = {w for name, value in attrs if name in ("class", "id", "role") and value for w in re.findall("[a-z]+", value.lower())}
        outer = self.kind != ARTICLE
        if tag in BOILERPLATE_TAGS or named & BOILERPLATE_WORDS or outer and (tag == "header" or named & OUTER_WORDS):
            return self.kind if tag in ("html", "body") else BOILERPLATE
        return ARTICLE if tag in ARTICLE_TAGS or ("role", "main") in attrs else self.kind

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in EMPTY_TAGS:
            if tag not in INLINE_TAGS:
                self.pieces.append(" ")
            return
        kind = self.kind_of(tag, attrs)
        if tag not in INLINE_TAGS or kind != self.kind:
            self.end_block()
        self.open.append((tag, self.kind))
        self.times_open[tag] += 1
        self.kind = kind

    def handle_endtag(self, tag: str) -> None:
        if not self.times_open[tag]:
            return
        kind, closed = self.kind, None
        if tag not in INLINE_TAGS:
            self.end_block()
        while closed != tag:
            closed, kind = self.open.pop()
            self.times_open[closed] -= 1
        if kind != self.kind:
            self.end_block()
        self.kind = kind

    def handle_data(self, data: str) -> None:
        if self.kind != UNSEEN:
            self.pieces.append(data)


def blocks(html: str | None) -> list[tuple[int, str]]:
    """``(kind, text)`` of a page's blocks in page order; neighbouring blocks of an article are one."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    joined: list[tuple[int, list[str]]] = []
    for kind, text in parser.blocks:
        if kind == ARTICLE and joined and joined[-1][0] == ARTICLE:
            joined[-1][1].append(text)
        else:
            joined.append((kind, [text]))
    return [(kind, " ".join(texts)) for kind, texts in joined]


def outer_texts(page: list[tuple[int, str]]) -> tuple[str, ...]:
    """The texts of a page's blocks outside its article."""
    return tuple(text for kind, text in page if kind != ARTICLE)


def run_keys(texts: tuple[str, ...]) -> np.ndarray:
    """A 64-bit hash of each run of ``RUN_TOKENS`` tokens in a page's outer texts, by its start."""
    tokens = [token for text in texts for token in ("", *text.split(" "))] + [""]
    if len(tokens) < RUN_TOKENS:
        return np.empty(0, np.int64)
    hashes = pd.util.hash_array(np.array(tokens, object), categorize=False)
    return (np.lib.stride_tricks.sliding_window_view(hashes, RUN_TOKENS) * PLACES).sum(axis=1, dtype=np.uint64).view(np.int64)


def repeated(tokens: np.ndarray, pages: np.ndarray, elsewhere: np.ndarray | None = None) -> np.ndarray:
    """Which tokens of a stream lie in a run of ``RUN_TOKENS`` or more that occurs on distinct pages.

    ``tokens`` are numbers and ``pages`` ascend.  ``elsewhere`` marks the starts
    of runs that pages outside the stream repeat.  The suffix array is sorted by
    the first ``RUN_TOKENS`` tokens, which settles where such runs start: a
    longer repeated run is a row of them.
    """
    rank, known = np.unique(tokens, return_inverse=True)[1], 1
    while known < RUN_TOKENS:
        after = np.append(rank[known:], np.full(min(known, len(rank)), -1)) + 1
        rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1]
        known *= 2
    suffixes = np.argsort(rank, kind="stable")
    starts = np.flatnonzero(np.diff(rank[suffixes], prepend=-1))
    ends = np.append(starts[1:], len(suffixes)) - 1
    spread = pages[suffixes[starts]] != pages[suffixes[ends]]
    begins = spread[rank] if elsewhere is None else spread[rank] | elsewhere
    covered = np.cumsum(begins.astype(int))
    covered[RUN_TOKENS:] -= covered[:-RUN_TOKENS].copy()
    return covered > 0


def unique_words(words: list[str], covered: list[bool]) -> Iterator[str]:
    """A block's words without those in long runs.

    A run may end a few words into the next block, by chance: a short end of it
    goes only if it is the whole block.
    """
    for gone, run in groupby(zip(words, covered, strict=True), itemgetter(1)):
        run = [word for word, _ in run]
        if not gone or len(run) < min(RUN_TOKENS, len(words)):
            yield from run


def main_texts(pages: list[tuple[np.ndarray, np.ndarray]], shared: np.ndarray) -> list[str]:
    """The main text of each page, given as kinds and texts of its blocks, all of one host.

    ``shared`` are the keys of runs that occur on distinct pages of the whole host.
    """
    numbers: dict[str, int] = {}
    tokens, of_page, streams, places, elsewhere = [], [], {}, [], []
    for kinds, texts in pages:
        outside = tuple((i, t) for i, (k, t) in enumerate(zip(kinds, texts, strict=True)) if k != ARTICLE)
        # Pages whose outer text is the same word for word are one page, or copies would erase each other.
        key = tuple(t for _, t in outside)
        if key not in streams:
            streams[key] = len(tokens)
            for text in key:
                tokens += [0, *(numbers.setdefault(w, len(numbers) + 1) for w in text.split(" "))]
            tokens += [0, -len(streams)]
            of_page += [len(streams)] * (len(tokens) - len(of_page))
            if len(shared):
                begins = np.isin(run_keys(key), shared)
                elsewhere.append(np.pad(begins, (0, len(tokens) - streams[key] - len(begins))))
        places.append((streams[key], outside))
    covered = repeated(np.array(tokens), np.array(of_page), np.concatenate(elsewhere) if elsewhere else None)
    found = []
    for (kinds, texts), (at, outside) in zip(pages, places, strict=True):
        kept = {i: t for i, (k, t) in enumerate(zip(kinds, texts, strict=True)) if k == ARTICLE}
        for i, text in outside:
            words = text.split(" ")
            if kinds[i] == UNKNOWN:
                kept[i] = " ".join(unique_words(words, covered[at + 1 : at + 1 + len(words)].tolist()))
            at += len(words) + 1
        found.append(" ".join(kept[i] for i in sorted(kept) if kept[i]))
    return found


def page_host(url: Column) -> Column:
    """Host of a URL in lower case, without user and port; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def _grouped(pages: DataFrame) -> DataFrame:
    """Add ``host``, ``part`` and ``parts``: pages of a large host are dealt to ``parts`` groups of about ``PAGES_PER_GROUP``."""
    hosts = pages.groupBy(page_host(F.col("url")).alias("host")).count()
    # At most LARGE_HOSTS hosts can have this many pages, so their list may go to every task.
    least = F.greatest(F.lit(PAGES_PER_GROUP), F.ceil(F.lit(pages.count() / LARGE_HOSTS)))
    large = hosts.where(F.col("count") > least).select("host", F.ceil(F.col("count") / PAGES_PER_GROUP).alias("parts"))
    part = F.pmod(F.xxhash64("page_id"), F.coalesce("parts", F.lit(1))).cast("int")  # other hosts are one group
    placed = pages.withColumn("host", page_host(F.col("url"))).join(F.broadcast(large), "host", "left")
    return placed.withColumn("part", part)


def _shared_runs(placed: DataFrame) -> DataFrame:
    """``(host, part, run)``: runs on distinct pages of a large host, for each group with a page that needs them."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [blocks(html) for html in part["html"].to_pylist()]
            outside = [outer_texts(page) for page in found]
            runs = [np.unique(run_keys(texts)) for texts in outside]
            at = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
            # Pages with the same outer text count as one.
            pages = pd.util.hash_array(np.array(["\n".join(texts) for texts in outside], object), categorize=False).view(np.int64)
            unexplained = pa.array([any(kind == UNKNOWN for kind, _ in page) for page in found], pa.bool_())
            groups = pc.if_else(unexplained, part["part"], pa.scalar(None, pa.int32()))
            columns = [part["host"].take(pa.array(at)), groups.take(pa.array(at)), pa.array(pages[at]), pa.array(np.concatenate(runs))]
            yield pa.RecordBatch.from_arrays(columns, ["host", "part", "page", "run"])

    runs = placed.where("parts IS NOT NULL").select("host", "part", "html").mapInArrow(of_batches, "host string, part int, page long, run long")
    on_pages = runs.groupBy("host", "run").agg(F.min("page").alias("first"), F.max("page").alias("last"), F.collect_set("part").alias("parts"))
    return on_pages.where("first < last").select("host", F.explode("parts").alias("part"), "run")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages (page_id, url, html)``.

    Character references are decoded, white space is one space each, and blocks
    are joined by one space in page order.  A null or empty page, or one
    without main text, gives an empty text.  Pages without a URL are taken as
    one host.  Repeated rows stay repeated.
    """

    def of_explained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pages whose markup explains all their text."""
        for part in slices(batches):
            found = [blocks(html) for html in part["html"].to_pylist()]
            at = pa.array([i for i, page in enumerate(found) if all(kind != UNKNOWN for kind, _ in page)], pa.int64())
            texts = pa.array([" ".join(text for kind, text in found[i] if kind == ARTICLE) for i in at.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([part["page_id"].take(at), part["url"].take(at), texts], ["page_id", "url", "text"])

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The blocks to compare: all of pages with unexplained text, of others those outside the article."""
        for part in slices(batches):
            found = [blocks(html) for html in part["html"].to_pylist()]
            unexplained = [any(kind == UNKNOWN for kind, _ in page) for page in found]
            found = [page if whole else [b for b in page if b[0] != ARTICLE] for page, whole in zip(found, unexplained, strict=True)]
            kinds = pa.array([[k for k, _ in page] for page in found], pa.list_(pa.int32()))
            texts = pa.array([[t for _, t in page] for page in found], pa.list_(pa.string()))
            names = ["page_id", "url", "host", "part"]
            columns = [*(part[n] for n in names), pa.array(unexplained, pa.bool_()), kinds, texts]
            yield pa.RecordBatch.from_arrays(columns, [*names, "unexplained", "kinds", "texts"])

    def of_host(group: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
        texts = main_texts(list(zip(group["kinds"], group["texts"], strict=True)), shared["run"].to_numpy())
        return pd.DataFrame({"page_id": group["page_id"], "url": group["url"], "text": texts})[group["unexplained"].astype(bool)]

    pages = pages.select(F.col("page_id").cast("long"), "url", "html")
    placed = _grouped(pages)
    parsed = placed.drop("parts").mapInArrow(
        of_batches, "page_id long, url string, host string, part int, unexplained boolean, kinds array<int>, texts array<string>"
    ).where("size(texts) > 0")
    schema = "page_id long, url string, text string"
    compared = parsed.groupBy("host", "part").cogroup(_shared_runs(placed).groupBy("host", "part")).applyInPandas(of_host, schema)
    return pages.mapInArrow(of_explained, schema).unionByName(compared)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length in characters for every row of ``pages``."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
