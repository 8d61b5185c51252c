"""WARC archives: write pages with duplicates as revisits, and read records back by verified boundaries.

A payload may itself hold the text that starts a record, so a reader that cuts
a file at every such text finds records that are not there.  Here every cut is
only a candidate.  Its header says where the next record must start, which
gives a link from candidate to successor.  Following the links from the start
of the file reaches exactly the true records; doubling the links ("pointer
jumping") takes a number of steps that is the logarithm of a file's records.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.llm.text import read_table

MAGIC = "WARC/1.0\r\n"
END = "\r\n\r\n"
RECORDS_PER_FILE = 100_000
BASE_32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(content: Column) -> Column:
    """Bare upper-case base32 of the SHA-1 of a binary column."""
    digest = F.sha1(content)
    # Ten hex digits are 40 bits, which are eight base32 digits.
    parts = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE_32)


def _with_originals(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add ``digest``, ``bytes`` and ``original``: the largest page_id with an equal payload."""
    content = F.coalesce("html", F.lit("")).cast("binary")
    digested = pages.select(
        F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"),
        base32_sha1(content).alias("digest"), F.length(content).alias("bytes"),
    )
    # Written once: both sides of the join are then plain shuffles, which Spark splits where a payload is hot.
    originals = (
        digested.where(F.col("bytes") >= least_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
        .checkpoint()
    )
    return digested.join(originals, "digest", "left").withColumn("original", F.coalesce("original", "page_id"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write one record for each row of ``pages (page_id, url, html)`` to gzipped archives in ``folder``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the largest page_id is a response and the others are revisits of it, without
    the payload.  Rows that repeat that page_id are all responses.  A null
    payload is an empty one; line ends in a URL are percent-encoded.
    """
    revisit = F.col("original") != F.col("page_id")
    body = F.when(revisit, "").otherwise(F.col("html"))
    # A revisit keeps the HTTP header of its response, which has the payload's length.
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "bytes", F.lit(END))
    url = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    lines = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.concat(F.lit("<urn:page:"), "page_id", F.lit(">")),
        "WARC-Date": now,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Refers-To": F.when(revisit, F.concat(F.lit("<urn:page:"), "original", F.lit(">"))),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (F.octet_length(http) + F.octet_length(body)).cast("string"),
    }
    header = F.concat_ws("\r\n", *(F.concat(F.lit(f"{name}: "), value) for name, value in lines.items()))
    record = F.concat(F.lit(MAGIC), header, F.lit(END), http, body)
    # Every line of Spark's text writer ends in the separator, and so does every record of an archive.
    (
        _with_originals(pages, least_bytes)
        .select(record.alias("value"))
        .write.option("lineSep", END)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(folder)
    )


def _field(header: Column, name: str, pattern: str) -> Column:
    """A header field's matching part, null if it is absent."""
    found = F.regexp_extract(header, rf"(?im)^{name}:[ \t]*{pattern}", 1)
    return F.when(found != "", found)


def _segments(spark: SparkSession, folder: str) -> DataFrame:
    """Everything between two magic texts: ``(file, block, row, value)``, in file order by block and row."""
    return (
        spark.read.option("lineSep", MAGIC)
        .text(folder)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
            "value",
        )
    )


BEFORE = (
    "coalesce(sum(size + {0}) over (partition by file order by block, row rows between unbounded preceding and 1 preceding), 0)"
).format(len(MAGIC))


def _candidates(segments: DataFrame) -> DataFrame:
    """Every magic text with the fields behind it, its own offset and that of the record after it."""
    header = F.substring_index("value", END, 1)
    content, length = F.col("value").cast("binary"), F.col("length")
    http = F.substring_index(F.substr("value", F.length("header") + len(END) + 1), END, 1)
    payload_at = F.octet_length("header") + len(END) + F.octet_length("http") + len(END)
    payload_bytes = length - F.octet_length("http") - len(END)
    # Only sizes and fields go on from here; a payload that holds a magic text itself is read again later.
    return (
        segments.withColumn("header", header)
        .withColumn("length", _field(F.col("header"), "Content-Length", r"(\d{1,15})\s*$").cast("long"))
        .withColumn("http", http)
        .select(
            "file", "block", "row",
            F.octet_length("value").cast("long").alias("size"),
            (F.octet_length("header") + 2 * len(END) + length + len(MAGIC)).alias("record_size"),
            F.octet_length("http").alias("http_size"),
            F.octet_length("header").alias("header_size"),
            _field(F.col("header"), "WARC-Type", r"(\S+)").alias("record_type"),
            _field(F.col("header"), "WARC-Record-ID", r"<urn:page:(-?\d+)>").cast("long").alias("page_id"),
            _field(F.col("header"), "WARC-Refers-To", r"<urn:page:(-?\d+)>").cast("long").alias("refers_to"),
            _field(F.col("header"), "WARC-Payload-Digest", r"sha1:(\S+)").alias("noted_digest"),
            _field(F.col("http"), "Content-Length", r"(\d+)").cast("long").alias("noted_bytes"),
            payload_bytes.alias("payload_bytes"),
            base32_sha1(F.substring(content, payload_at + 1, payload_bytes.cast("int"))).alias("payload_digest"),
        )
        .withColumn("start", F.expr(BEFORE) - len(MAGIC))
        .withColumn("next", F.col("start") + F.col("record_size"))
        .withColumn("torn", F.col("size") + len(MAGIC) < F.col("record_size"))
        .where("start >= 0")
    )


def _on_chain(links: pd.DataFrame) -> pd.DataFrame:
    """The links of one file that are on the chain from offset 0, by doubling all links until nothing is new."""
    start, after = links["start"].to_numpy(), links["next"].to_numpy()
    order = np.argsort(start)
    start, after = start[order], after[order]
    end = len(start)
    to = np.searchsorted(start, after)
    to[(to == end) | (np.append(start, -1)[to] != after) | (after <= start)] = end
    # The last place stands for leaving the file.
    to, reached = np.append(to, end), np.append(start == 0, True)
    while not reached[to[reached]].all():
        reached[to[reached]] = True
        to = to[to]
    return pd.DataFrame({"file": links["file"].iloc[0], "start": start[reached[:-1]]})


def reachable(links: DataFrame) -> DataFrame:
    """``(file, start)`` of the links ``(file, start, next)`` that are on the chain from start 0 of their file.

    A task takes the links of one archive, 16 bytes for each candidate.
    """
    return links.groupBy("file").applyInPandas(_on_chain, "file string, start long")


def _torn_payloads(spark: SparkSession, folder: str, torn: DataFrame) -> DataFrame:
    """Digests of payloads that hold magic texts, put together from all the segments they reach over."""
    placed = _segments(spark, folder).withColumn("size", F.octet_length("value")).withColumn("at", F.expr(BEFORE) - len(MAGIC))
    # A record's segments lie between its start and the next record's: each takes the last start before it.
    marked = placed.join(torn.withColumnRenamed("start", "at"), ["file", "at"], "left")
    owner = "last({0}, true) over (partition by file order by at rows between unbounded preceding and current row)"
    owned = marked.select(
        "file", "at", "value",
        *(F.expr(owner.format(c)).alias(c) for c in ("payload_at", "payload_bytes", "next")),
        F.expr(owner.format("if(next is null, null, at)")).alias("start"),
    ).where("at < next")
    parts = F.sort_array(F.collect_list(F.struct("at", "value")))["value"]
    whole = F.array_join(parts, MAGIC).cast("binary")
    return owned.groupBy("file", "start").agg(
        base32_sha1(F.substring(whole, F.first("payload_at") + 1, F.first("payload_bytes").cast("int"))).alias("whole_digest")
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record in the archives of ``folder``.

    ``payload_bytes`` and ``payload_digest`` are counted from a response's own
    payload; for a revisit they are those of the payload it refers to, as its
    header notes them.  ``refers_to`` is null for responses.
    """
    candidates = _candidates(_segments(spark, folder)).checkpoint()
    links = candidates.where("next is not null").select("file", "start", "next").distinct()
    records = candidates.join(reachable(links), ["file", "start"]).checkpoint()
    torn = records.where("torn").select(
        "file", "start", "next", (F.col("header_size") + F.col("http_size") + 2 * len(END)).alias("payload_at"), "payload_bytes"
    )
    if not torn.isEmpty():
        records = records.join(_torn_payloads(spark, folder, torn), ["file", "start"], "left").withColumn(
            "payload_digest", F.coalesce("whole_digest", "payload_digest")
        )
    revisit = F.col("record_type") == "revisit"
    return records.select(
        "page_id",
        F.when(revisit, F.col("noted_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("noted_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def archive_pages(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """Archive the ``pages`` table, then report every page from its record as read back.

    ``archive`` is a folder that does not exist yet; by default one is made
    under the session's checkpoint folder.
    """
    archive = archive or f"{spark.sparkContext.getCheckpointDir()}/archives-{uuid.uuid4()}"
    write_archives(read_table(spark, folder, "pages"), archive)
    return read_archives(spark, archive)
