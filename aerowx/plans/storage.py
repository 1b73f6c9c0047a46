"""Where jobs store their tables, and how they write them.

Stored tables live under the shared folder named by the session's
``spark.checkpoint.dir`` (or the context's checkpoint directory). Only a local
session without either gets a fresh temporary folder of its own; a cluster
session without one is an error, since executors cannot share a machine-local
path.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stored tables.

    The configured ``spark.checkpoint.dir`` comes first: it is stable across
    applications, whereas the context's checkpoint directory ends in a
    per-application folder, and stored tables must outlive one run.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("Set spark.checkpoint.dir to a shared folder before running stored jobs")
        root = tempfile.mkdtemp(prefix="aerowx-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def store_root(spark: SparkSession, tables_folder: str) -> str:
    """Per-input store folder: stored results of different inputs never mix.

    A URI names the same input everywhere and is taken as it is.
    """
    folder = tables_folder.rstrip("/") if re.match(r"\w+:", tables_folder) else os.path.abspath(tables_folder)
    tag = hashlib.sha1(folder.encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/aerowx-store/{tag}"


def settled(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there.

    Later steps neither recompute it nor lose it with an executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def packed_copy(df: DataFrame, folder: str) -> DataFrame:
    """``df`` written once as a new Parquet table below ``folder`` and read from there.

    Wide rows take far less room this way than when ``settled``.
    """
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def text_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path).schema
    except AnalysisException:
        return False
    return True


#: Partitions of a table that one task may write side by side.
OPEN_PARTITIONS = 8


@contextmanager
def open_partitions(spark: SparkSession) -> Iterator[None]:
    """Within this block, tasks that write a partitioned table keep a file open for each partition.

    By default they sort all their rows by partition first, which takes memory
    for every row. Only rows of partitions beyond ``OPEN_PARTITIONS`` are sorted.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, OPEN_PARTITIONS)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` replacing only the partitions it contains.

    Dynamic partition overwrite: a rerun replaces a month's files as a whole,
    and partitions not in ``df`` stay untouched. No shuffle is added: flight
    rows are read archive by archive, and each archive is one month, so a
    task already holds rows of one partition and writes few files.
    """
    with open_partitions(df.sparkSession):
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(path)
        )


def store_months(df: DataFrame, path: str, months: list[tuple[int, int]], source: DataFrame) -> None:
    """Write ``df``, partitioned by year and month; a listed month without rows is stored empty.

    ``source`` has rows of the same months as ``df`` and is cheap to read.
    """
    write_partitions(df, path, ["year", "month"])
    filled = {(r.year, r.month) for r in source.select("year", "month").distinct().collect()}
    for year, month in months:
        if (year, month) not in filled:
            df.limit(0).drop("year", "month").write.mode("overwrite").parquet(f"{path}/year={year}/month={month}")
