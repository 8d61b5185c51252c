"""Helpers shared by the text operators: words, folds and table access."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.warehouse import new_work_dir

SLICE_ROWS = 1_000
#: The filter of ``without_ids`` has so many bits for each id, and takes 16 MB at most.
BITS_PER_ID, FILTER_BITS = 64, 2**27


def words(text: str | None) -> list[bytes]:
    """UTF-8 words of a text: runs of characters other than space and 0x09 to 0x0D; none for null."""
    return text.encode().split() if text else []


def lower_words(text: str | None) -> list[bytes]:
    """As ``words``, with A to Z in lower case and every other character kept."""
    return text.encode().lower().split() if text else []


def fold(doc_id: Column, folds: int) -> Column:
    """Fold number of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)).cast("int")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of ``SLICE_ROWS`` rows at most, so few texts are Python strings at a time.

    Spark keeps Python processes for later tasks, so memory is given back in the end.
    """
    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)
    batch = None
    pa.default_memory_pool().release_unused()


def written(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written to a new folder that all executors share, and read back from there."""
    folder = new_work_dir(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in ``ids (doc_id)``; rows without an id stay.

    A bitmap of hashed ids goes to every task.  It clears most rows where they
    are, so that only the others, nearly all of them rows to drop, are shuffled.
    """
    ids = written(ids.select("doc_id").distinct(), "ids")
    bits = min(FILTER_BITS, BITS_PER_ID * max(1, ids.count()))
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(bits)) + 1
    part, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    # Shuffled before they are counted: a bitmap is larger than the few ids of one task.
    dealt = ids.select(part.alias("_part"), bit.alias("_bit")).repartition("_part")
    bitmaps = dealt.groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    octet = F.conv(F.hex(F.substr("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = F.coalesce(F.getbit(octet, (bit % 8).cast("int")) == 1, F.lit(False))
    marked = docs.withColumn("_part", part).join(F.broadcast(bitmaps), "_part", "left").withColumn("_held", held)
    clear, unsure = (marked.where(c).select(*docs.columns) for c in (~F.col("_held"), F.col("_held")))
    return clear.unionByName(unsure.join(ids, "doc_id", "left_anti").select(*docs.columns))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Documents with their labels, at most ``rows`` of them, chosen by a hash of the id.

    The chosen ids are few (``rows`` is the bound), so they are broadcast and
    only the texts of chosen documents leave the scan.  Of rows with the same
    id one counts.
    """
    each = docs.select("doc_id").distinct().join(labels.dropDuplicates(["doc_id"]), "doc_id")
    ids = each.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").dropDuplicates(["doc_id"])
