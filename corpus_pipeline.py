"""From raw documents to token ids: filter, deduplicate, decontaminate, pseudonymise and encode a corpus.

``run(spark, folder)`` takes the tables ``documents``, ``labels`` and
``benchmark`` of a folder.  Every stage works on all that the stage before it
kept, and its result is written as Parquet before the next stage reads it, so a
lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.llm import decontamination, pieces, pseudonyms, quality_rules, simhash
from velostar.llm.text import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the base checks or the learned rules reject."""
    rules = quality_rules.fit(docs, read_table(spark, folder, "labels"))
    return quality_rules.judge(docs, rules).where("kept").select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return simhash.keep_one_of_each_group(docs, shingle_words=4, max_bits=4).select(*docs.columns)


def drop_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat an item of the benchmark."""
    return decontamination.without_contaminated(docs, read_table(spark, folder, "benchmark")).select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by pseudonyms and count the characters anew."""
    changed = pseudonyms.pseudonymise(docs, pseudonyms.setting_key(spark))
    return changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return pieces.encode_texts(docs, pieces.default_model())


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_test_items),
    ("pseudonyms", hide_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; results lie in a new folder under the checkpoint folder."""
    docs, out = read_table(spark, folder, "documents"), f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4()}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
