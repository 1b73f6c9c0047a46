"""Broadcast decisions backed by a counted size.

A side is broadcast only after counting it against a row limit; beyond the
limit the join is left to the planner (sort-merge with adaptive skew
handling). Counted tables are cached first, since the count and the join
that follows would otherwise compute them twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fits(df: DataFrame, max_rows: int) -> bool:
    """Cache ``df`` and report whether it has at most ``max_rows`` rows."""
    df.cache()
    return df.count() <= max_rows


def broadcaster(
    df: DataFrame, max_rows: int, upper_bound: int | None = None
) -> Callable[[DataFrame], DataFrame]:
    """``F.broadcast`` when ``df`` fits the limit, else the identity.

    ``upper_bound`` is a proven maximum of ``df``'s rows, such as the row
    count of the inputs it is derived from (read from Parquet footers). When
    it is within the limit, no counting job runs; otherwise ``df`` itself is
    counted.
    """
    if (upper_bound is not None and upper_bound <= max_rows) or fits(df, max_rows):
        return F.broadcast
    return lambda d: d


def sized_broadcast(df: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """``df`` hinted for broadcast when its counted size fits the limit."""
    small = fits(df, max_rows)
    return (F.broadcast(df) if small else df), small


# Rows of a table held for many passes that one task keeps.
TASK_ROWS = 500_000


def in_bounded_tasks(df: DataFrame, scan: DataFrame) -> DataFrame:
    """``df``, cached for many passes, in partitions of about ``TASK_ROWS`` rows at most. ``scan`` is the stored table it reads."""
    tasks = -(-scan.count() // TASK_ROWS)
    return (df.repartition(tasks) if tasks > scan.rdd.getNumPartitions() else df).cache()


# Most partitions one input split is spread over.
SPREAD_PER_SPLIT = 32


def spread(df: DataFrame, scans: list[DataFrame] | None = None) -> DataFrame:
    """Round-robin ``df`` over all cores when its input has fewer splits than cores.

    Small inputs read as a few large splits would leave most cores idle for
    the per-row parsing that follows. Large inputs already have far more
    splits than cores (input size / split size), so they pass unchanged and
    no shuffle is added; a split is spread over at most ``SPREAD_PER_SPLIT``
    partitions, so a large cluster reading one small input does not start
    thousands of tiny tasks. ``scans`` are the plain file scans ``df`` reads;
    their split count is known from file listing alone, whereas asking a plan
    with exchanges for its partitions would run those exchanges.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = sum(s.rdd.getNumPartitions() for s in (scans if scans is not None else [df]))
    if splits < cores:
        return df.repartition(min(cores, max(1, splits) * SPREAD_PER_SPLIT))
    return df
