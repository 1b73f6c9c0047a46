"""Shared steps of the vector operators: usable vectors, cosine, and blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps


def finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))


def one_per_id(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding``, one row per id; of differing repeats always the same one stays."""
    return vectors.groupBy("vec_id").agg(F.min_by("embedding", F.xxhash64("embedding")).alias("embedding"))


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a finite vector that isn't zero."""
    return vectors.where(
        F.col("vec_id").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    )


def of_each_length(vectors: DataFrame, work: Callable[[DataFrame], DataFrame], schema: str) -> DataFrame:
    """The results of ``work`` for the vectors of every length, which are comparable only with each other.

    A table holds a few lengths at most, one for each model that made its vectors.
    """
    lengths = sorted(r["n"] for r in vectors.select(F.size("embedding").alias("n")).distinct().collect())
    found = [work(vectors.where(F.size("embedding") == n)) for n in lengths]
    return reduce(DataFrame.union, found) if found else vectors.sparkSession.createDataFrame([], schema)


def matrix(embeddings) -> np.ndarray:
    """Rows of a batch as doubles."""
    return np.stack([np.asarray(v, np.float64) for v in embeddings])


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``; equal rows give equal results wherever they stand."""
    norms = np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1))
    return (a * b).sum(axis=1) / norms


def met_in_blocks(left: DataFrame, right: DataFrame, key: str, row_id: str, most: int) -> PandasCogroupedOps:
    """All rows of ``left`` and ``right`` with the same ``key``, as cogroups of about ``most`` rows a side at most.

    A key with more rows is cut into parts by a hash of ``row_id``, and every
    part of one side meets every part of the other, each pair in one group.
    """
    sizes = left.groupBy(key).count().withColumnRenamed("count", "n_left").join(
        right.groupBy(key).count().withColumnRenamed("count", "n_right"), key
    )
    parts = sizes.select(
        key, F.ceil(F.col("n_left") / most).alias("l_parts"), F.ceil(F.col("n_right") / most).alias("r_parts")
    )

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return (
            side.join(parts, key)
            .withColumn(own[0], F.pmod(F.xxhash64(row_id), F.col(own)))
            .withColumn(other[0], F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
            .drop("l_parts", "r_parts")
        )

    return (
        dealt(left, "l_parts", "r_parts").groupBy(key, "l", "r")
        .cogroup(dealt(right, "r_parts", "l_parts").groupBy(key, "l", "r"))
    )
