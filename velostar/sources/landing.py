"""Landing of daily feed documents and reading them back.

A landed feed is a folder of JSON Lines files partitioned by
``snapshot_date``: one line per record, every field kept, with the record's
position ``pos`` in its document.  Files are compressed, and a large day has
several, so it still reads in parallel.  Landing a date again replaces that
date only.

Raw documents as downloaded (one JSON array per feed and day, in a folder
named by the date) are read by :func:`read_json_documents`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velostar.networks import FEEDS, Feed
from velostar.schemas import FEED_SCHEMAS
from velostar.sources.feeds import read_feed


def landed_path(landing: str, feed: Feed) -> str:
    return f"{landing.rstrip('/')}/{feed.feed}"


def land_feed(
    spark: SparkSession, records: DataFrame, landing: str, feed: Feed, dates: Iterable[dt.date] | None = None
) -> None:
    """Land ``records`` of one feed, replacing exactly the dates they carry and ``dates``.

    A date listed in ``dates`` without any record is landed as an empty
    document: its folder is overwritten with an empty file, so the old
    records of that date disappear and other dates stay.
    """
    path = landed_path(landing, feed)
    (
        records.select(*FEED_SCHEMAS[feed.table].fieldNames())
        .hint("rebalance", "snapshot_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .json(path, compression="gzip")
    )
    if dates is not None:
        wanted = sorted(set(dates))
        # The dates present in the batch: at most len(dates) rows.
        present = {r[0] for r in records.select("snapshot_date").distinct().collect()}
        empty = spark.createDataFrame([], FEED_SCHEMAS[feed.table]).drop("snapshot_date")
        for d in wanted:
            if d not in present:
                empty.write.mode("overwrite").json(f"{path}/snapshot_date={d.isoformat()}")


def read_landed(spark: SparkSession, landing: str, feed: Feed) -> DataFrame:
    """Read a landed feed back with its declared schema and column order."""
    schema = FEED_SCHEMAS[feed.table]
    return spark.read.schema(schema).json(landed_path(landing, feed)).select(*schema.fieldNames())


def land_feed_snapshots(
    spark: SparkSession,
    root: str,
    landing: str | None = None,
    feeds: Iterable[str] | None = None,
    dates: Iterable[dt.date | str] | None = None,
) -> DataFrame:
    """Land the chosen feeds' daily documents by date and report what each landed date holds.

    Output: one row per feed and landed date with at least one record, with
    ``records`` counted from the landed files (repeated records included).
    """
    from velostar.warehouse import new_work_dir

    landing = landing or new_work_dir(spark, "landing")
    chosen = [f for f in FEEDS if feeds is None or f.feed in set(feeds)]
    day_list = None if dates is None else [d if isinstance(d, dt.date) else dt.date.fromisoformat(d) for d in dates]
    out = None
    for f in chosen:
        land_feed(spark, read_feed(spark, root, f, day_list), landing, f, day_list)
        counts = read_landed(spark, landing, f).groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("records"))
        counts = counts.select(F.lit(f.feed).alias("feed"), "snapshot_date", "records")
        out = counts if out is None else out.unionByName(counts)
    return out


LAND_FEED_SNAPSHOTS_SQL = """
SELECT 'paris' AS feed, snapshot_date, count(*) AS records FROM paris_feed GROUP BY snapshot_date
UNION ALL SELECT 'nantes', snapshot_date, count(*) FROM nantes_feed GROUP BY snapshot_date
UNION ALL SELECT 'locations', snapshot_date, count(*) FROM station_locations GROUP BY snapshot_date
UNION ALL SELECT 'communes', snapshot_date, count(*) FROM communes GROUP BY snapshot_date
"""


def read_json_documents(spark: SparkSession, root: str, file_name: str, record_schema: T.StructType) -> DataFrame:
    """Read raw daily documents ``<root>/<YYYY-MM-DD>/<file_name>`` (each one JSON array of records).

    Each document becomes its records in document order, with
    ``snapshot_date`` taken from the folder name and ``pos`` the 0-based
    position in the array.  A document is one JSON value, so it is parsed
    by one task; landing it as JSON Lines makes later reads splittable.
    A single JSON object (an error payload such as ``{"error": "quota"}``) and
    text that is not JSON (an HTML error page) become one record whose fields
    are all null, which the day validation rejects; only an empty array, a
    document without records, gives none.
    """
    docs = spark.read.option("wholetext", "true").text(f"{root.rstrip('/')}/*/{file_name}")
    folder = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
    parsed = docs.select(
        F.to_date(folder).alias("snapshot_date"),
        F.from_json("value", T.ArrayType(record_schema), {"mode": "PERMISSIVE"}).alias("records"),
    )
    unreadable = F.array(F.lit(None).cast(record_schema))
    records = F.coalesce("records", unreadable)
    return parsed.select("snapshot_date", F.posexplode(records).alias("pos", "record")).select(
        "snapshot_date", F.col("pos").cast("long").alias("pos"), "record.*"
    )
