"""Warehouse storage: partitioned Parquet tables under a shared folder.

Tables are plain Parquet folders.  Dated tables are partitioned by
``created_date`` and written with dynamic partition overwrite, so a write
replaces exactly the dates it carries.  Work folders live under the
cluster's checkpoint folder (``spark.checkpoint.dir``), which every executor
can reach; nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.schemas import TableDef


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for this session."""
    checkpoint = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return checkpoint.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path (not yet created) under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/velostar-{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_work_dir(spark: SparkSession, label: str) -> Iterator[str]:
    """A fresh folder path under the shared checkpoint folder, removed at the end with what was written there."""
    path = new_work_dir(spark, label)
    try:
        yield path
    finally:
        fs, made = _fs(spark, path)
        fs.delete(made, True)


def table_path(warehouse: str, table: TableDef | str) -> str:
    name = table.name if isinstance(table, TableDef) else table
    return f"{warehouse.rstrip('/')}/{name}"


def write_table(df: DataFrame, warehouse: str, table: TableDef) -> None:
    """Write ``df`` as ``table``: dated tables replace only the dates present in ``df``."""
    if table.partition_by:
        # Rebalance on the partition column: adaptive execution sizes the
        # write tasks (merging small ones, splitting a skewed day), so each
        # date gets few, reasonably large files.
        write_dates(df.select(*table.columns).hint("rebalance", table.partition_by), warehouse, table)
    else:
        df.select(*table.columns).write.mode("overwrite").parquet(table_path(warehouse, table))


def write_dates(df: DataFrame, warehouse: str, table: TableDef) -> None:
    """Replace the dates present in ``df``, written as its rows come.

    Without a shuffle this suits rows read from files of one date each.
    """
    (
        df.select(*table.columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(table.partition_by)
        .parquet(table_path(warehouse, table))
    )


def read_table(spark: SparkSession, warehouse: str, table: TableDef) -> DataFrame:
    """Read a stored table with its declared schema and column order (empty if absent)."""
    path = table_path(warehouse, table)
    if not path_exists(spark, path):
        return spark.createDataFrame([], table.schema)
    df = spark.read.schema(table.schema).parquet(path)
    return df.select(*[F.col(c) for c in table.columns])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def merged_dates(
    spark: SparkSession, df: DataFrame, table: TableDef, keys: list[str], warehouse: str | None = None
) -> DataFrame:
    """Upsert ``df`` by ``keys`` into a dated table and return the stored rows of ``df``.

    Rows of the same dates with other keys stay, so jobs that share a table
    do not remove each other's rows.  Only the dates in ``df`` are rewritten.
    """
    warehouse, staging = warehouse or new_work_dir(spark, "warehouse"), new_work_dir(spark, f"staging-{table.name}")
    if not path_exists(spark, table_path(warehouse, table)):  # nothing to merge with
        return stored(spark, df, table, warehouse)
    df.select(*table.columns).write.parquet(f"{staging}/new")
    new, old = spark.read.parquet(f"{staging}/new"), read_table(spark, warehouse, table)
    touched = old.join(new.select(table.partition_by).distinct(), table.partition_by, "left_semi")
    touched.join(new.select(*keys), keys, "left_anti").unionByName(new).write.parquet(f"{staging}/merged")
    write_table(spark.read.parquet(f"{staging}/merged"), warehouse, table)
    return read_table(spark, warehouse, table).join(new.select(*keys), keys, "left_semi").select(*table.columns)


def stored(spark: SparkSession, df: DataFrame, table: TableDef, warehouse: str | None = None) -> DataFrame:
    """Write ``df`` as ``table`` in ``warehouse`` (a fresh shared folder if none) and read it back."""
    warehouse = warehouse or new_work_dir(spark, "warehouse")
    write_table(df, warehouse, table)
    return read_table(spark, warehouse, table)


def replace_table(spark: SparkSession, df: DataFrame, warehouse: str, table: TableDef) -> DataFrame:
    """Replace ``table`` with ``df`` even when ``df`` reads that table.

    Spark refuses to overwrite a path that the same plan reads, so the rows
    are first written to a staging folder, then copied over the table.
    """
    if not path_exists(spark, table_path(warehouse, table)):
        write_table(df, warehouse, table)
        return read_table(spark, warehouse, table)
    staging = new_work_dir(spark, f"staging-{table.name}")
    df.select(*table.columns).write.mode("overwrite").parquet(staging)
    write_table(spark.read.parquet(staging), warehouse, table)
    return read_table(spark, warehouse, table)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def create_tables(spark: SparkSession, warehouse: str, tables, reset: bool) -> None:
    """Create empty tables: ``reset`` empties existing ones, otherwise existing tables are kept."""
    for table in tables:
        writer = spark.createDataFrame([], table.schema).write.mode("overwrite" if reset else "ignore")
        if table.partition_by:
            writer = writer.partitionBy(table.partition_by)
        writer.parquet(table_path(warehouse, table))


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and its parents) when it does not exist yet."""
    fs, target = _fs(spark, path)
    if not fs.exists(target):
        fs.mkdirs(target)
