"""Reading corpus tables and cutting long lineages."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.plans.storage import checkpoint_root
from aerowx.sources.tables import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def settled(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there.

    Later steps neither recompute it nor lose it with an executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


#: Whole texts that a Python function takes in one batch.
BATCH_TEXTS = 1000


def in_short_batches(df: DataFrame) -> DataFrame:
    """``df``, after its session was set to hand rows to Python functions in batches of ``BATCH_TEXTS`` at most.

    A batch of whole texts is held several times over, by the executor and by
    Python, and the default of 10,000 rows is meant for short ones.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(setting)) <= BATCH_TEXTS:
        conf.set(setting, BATCH_TEXTS)
    return df


#: A key with more than this share of all rows counts as frequent, so there are fewer than 1000 of them.
FREQUENT = 0.001

#: Rows that one task can take in any case, even if all have the same key.
TASK_ROWS = 100_000


def looked_up(rows: DataFrame, table: DataFrame, key: str, total: int | None = None, how: str = "inner") -> DataFrame:
    """``rows`` (``total`` of them) with the columns of ``table``, which has each ``key`` once; ``how`` is inner or left.

    Only the entries of frequent keys are broadcast to the rows, so no task
    gathers all rows of one key. Rows without a key aren't moved at all.
    """
    total = rows.count() if total is None else total
    if total <= TASK_ROWS:
        return rows.join(table, key, how)
    frequent = rows.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > total * FREQUENT).select(key)
    entries = table.join(F.broadcast(frequent), key, "left_semi")
    others = rows.where(F.col(key).isNotNull()).join(F.broadcast(entries.select(key)), key, "left_anti").join(table, key, how)
    found = rows.join(F.broadcast(entries), key).unionByName(others)
    return found if how == "inner" else found.unionByName(rows.where(F.col(key).isNull()), allowMissingColumns=True)


def packed(df: DataFrame, used: Sequence[str]) -> DataFrame:
    """The columns ``used`` of ``df``, and all others in the struct ``aside``.

    There no name clashes with the columns that a job adds; ``restored`` gets them back.
    """
    others = [F.col(f"`{c}`") for c in df.columns if c not in used]
    return df.select(*used, (F.struct(*others) if others else F.lit(None)).alias("aside"))


def restored(columns: Sequence[str], used: Sequence[str]) -> list[Column]:
    """Those ``columns`` of a table that went through ``packed``."""
    return [F.col(c) if c in used else F.col("aside")[c].alias(c) for c in columns]


def slices(batches: Iterable[pd.Series | pd.DataFrame], rows: int = 500) -> Iterator[pd.Series | pd.DataFrame]:
    """Batches in smaller pieces, for functions whose results are larger than their input."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start : start + rows]
