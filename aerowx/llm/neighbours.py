"""Approximate nearest neighbours along shifted space-filling curves.

Every vector is projected to a few dimensions several times, each time with
another random rotation and shift, and placed on the Hilbert curve through
that space. Each curve is cut into ranges of keys. A query looks at the range
of its own key and the neighbouring ones on every curve; what it finds there is
merged and ranked by the exact cosine of the original vectors. How many
neighbouring ranges are needed is measured: for a sample of the queries the
true neighbours are found by comparing with all vectors, and the window grows
until enough of them lie inside.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from aerowx.llm.corpus import settled
from aerowx.llm.hilbert import hilbert_keys
from aerowx.llm.vectors import cosine, matrix, met_in_blocks, of_each_length, one_per_id, unit, usable
from aerowx.sources.tables import read_table

CURVES = 8
AXES = 8
BITS = 7
KEY_BITS = AXES * BITS

#: Rows of one range of a curve, on average.
RANGE_ROWS = 2000

#: Stretches that a curve is first cut into, at most. In larger tables each of them holds several ranges.
STRETCHES = 4096

#: Ends of ranges that are broadcast, at most; beyond that they are joined by a shuffle.
BROADCAST_MARKS = 1_000_000

#: Queries whose true neighbours set the window, and the share of these to be found.
MEASURED_QUERIES = 200
TARGET_RECALL = 0.97

FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Curves:
    """Random projections to the unit cube, with a shift for each curve."""

    rotations: np.ndarray  # curves, vector length, axes
    shifts: np.ndarray  # curves, axes

    @staticmethod
    def random(length: int, seed: int = 5) -> Curves:
        draws = np.random.default_rng(seed)
        axes = min(AXES, length)
        rotations = [np.linalg.qr(draws.normal(size=(length, axes)))[0] for _ in range(CURVES)]
        return Curves(np.stack(rotations), draws.uniform(0, 0.5, (CURVES, axes)))

    def places(self, rows: np.ndarray) -> np.ndarray:
        """One row of places per curve: the number of the curve, then the key on it. Coordinates spread like 1 / sqrt(length); the cube holds 4 times that each way."""
        spread = 4 / np.sqrt(rows.shape[1])
        keys = []
        for rotation, shift in zip(self.rotations, self.shifts):
            place = (unit(rows) @ rotation / spread + 1) / 2  # 0 to 1
            cells = np.clip((place + shift) / 1.5 * (1 << BITS), 0, (1 << BITS) - 1)
            keys.append(hilbert_keys(cells.astype(np.int64), BITS) + (len(keys) << KEY_BITS))
        return np.stack(keys)


def best(ids: np.ndarray, rows: np.ndarray, query: np.ndarray, near: np.ndarray, own: int, k: int) -> tuple:
    """The query's id, ids and scores of the ``k`` nearest of ``rows``: a first choice by ``near``, then exact scores, ties to smaller ids."""
    near = np.where(ids == own, -np.inf, near)
    if len(near) > k:
        chosen = np.flatnonzero(near >= np.partition(near, -k)[-k] - 1e-9)
    else:
        chosen = np.arange(len(near))
    chosen = chosen[near[chosen] > -np.inf]
    score = cosine(np.broadcast_to(query, (len(chosen), len(query))), rows[chosen])
    order = np.lexsort((ids[chosen], -score))[:k]
    return np.full(len(order), own), ids[chosen][order], score[order]


def _search(queries: pd.DataFrame, index: pd.DataFrame, k: int) -> pd.DataFrame:
    if queries.empty or index.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    ids, rows, asked = index["vec_id"].to_numpy(), matrix(index["embedding"]), matrix(queries["embedding"])
    near = unit(asked) @ unit(rows).T
    found = [best(ids, rows, q, s, i, k) for i, q, s in zip(queries["vec_id"], asked, near)]
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))


def _top(found: DataFrame, k: int) -> DataFrame:
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _true_neighbours(sample: pd.DataFrame, index: DataFrame, k: int) -> DataFrame:
    """The sample's exact neighbours: every batch of the index meets the whole sample."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _search(sample, batch, k)

    return _top(index.mapInPandas(search, FOUND), k)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, target: float = TARGET_RECALL) -> DataFrame:
    """The ``k`` nearest vectors of each query by cosine: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``embedding``; a query doesn't find the
    vector of its own id. Repeated ids count once. Vectors are compared with
    others of their length; those that are null, zero or not finite are neither
    queries nor found. Fewer than ``k`` candidates are all returned; ties go to
    the smaller id.
    """
    usable_rows = settled(usable(one_per_id(vectors)))
    asked = settled(usable_rows.join(queries.select("vec_id").distinct(), "vec_id", "left_semi"))
    # Of equal vectors, no query needs more than the k + 1 smallest ids.
    copies = W.partitionBy("embedding").orderBy("vec_id")
    index = settled(usable_rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"))

    def search(alike: DataFrame) -> DataFrame:
        length = len(alike.first()["embedding"])
        return _along_curves(alike, asked.where(F.size("embedding") == length), length, k, target)

    return of_each_length(index, search, "query_id long, rank int, vec_id long, score double")


def _in_ranges(placed: DataFrame, rows: int) -> tuple[Callable[[DataFrame], DataFrame], int]:
    """A function that adds the ``range`` of each ``place``, and the number of ranges of each curve.

    Ranges hold about equal numbers of the ``rows`` vectors ``placed``. Their ends
    are found in two steps, so that neither the driver nor a task holds more for
    a larger table: first those of a fixed number of stretches, then those of
    the ranges inside each stretch.
    """
    ranges = max(1, rows // RANGE_ROWS)
    stretches = min(ranges, STRETCHES)
    inside = -(-ranges // stretches)
    shares = [i / stretches for i in range(1, stretches + 1)]
    curve = F.shiftright("place", KEY_BITS)
    ends = placed.groupBy(curve.alias("curve")).agg(F.percentile_approx("place", shares, 20 * stretches).alias("ends")).collect()
    marks = np.sort(np.concatenate([[*r["ends"][:-1], (r["curve"] + 1 << KEY_BITS) - 1] for r in ends])) if ends else np.zeros(0)

    @F.pandas_udf("long")
    def stretch(places: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(marks, places))

    parts = [i / inside for i in range(1, inside + 1)]
    cuts = settled(placed.groupBy(stretch("place").alias("stretch")).agg(F.percentile_approx("place", parts, 20 * inside).alias("cuts")))
    if CURVES * stretches * inside <= BROADCAST_MARKS:
        cuts = F.broadcast(cuts)

    def with_range(vectors: DataFrame) -> DataFrame:
        before = F.least(F.size(F.filter("cuts", lambda end: end < F.col("place"))), F.lit(inside - 1))
        found = vectors.withColumn("stretch", stretch("place")).join(cuts, "stretch")
        return found.withColumn("range", F.col("stretch") * inside + before).drop("stretch", "cuts", "place")

    return with_range, stretches * inside


def _along_curves(index: DataFrame, asked: DataFrame, length: int, k: int, target: float) -> DataFrame:
    """``nearest`` for vectors of one length."""
    curves = Curves.random(length)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                for places in curves.places(matrix(batch["embedding"])):
                    yield batch.assign(place=places)

    schema = f"vec_id long, embedding {index.schema['embedding'].dataType.simpleString()}, place long"
    placed = index.mapInPandas(place, schema)
    with_range, ranges = _in_ranges(settled(placed.select("place")), index.count())
    dealt, asking = with_range(placed), with_range(asked.mapInPandas(place, schema))
    sample = settled(asked.orderBy(F.xxhash64("vec_id"), "vec_id").limit(MEASURED_QUERIES))
    true = _true_neighbours(sample.toPandas(), index, k).select("query_id", F.col("vec_id").alias("true_id"))
    theirs = dealt.drop("embedding").withColumnsRenamed({"vec_id": "true_id", "range": "true_range"})
    same_curve = F.floor(F.col("range") / ranges) == F.floor(F.col("true_range") / ranges)
    apart = (
        asking.drop("embedding").withColumnRenamed("vec_id", "query_id").join(F.broadcast(true), "query_id")
        .join(theirs, "true_id").where(same_curve)
        .groupBy("query_id", "true_id").agg(F.min(F.abs(F.col("range") - F.col("true_range"))).alias("apart"))
        .toPandas()["apart"]  # at most k for each measured query
    )
    window = int(np.quantile(apart, target, method="higher")) if len(apart) else 0
    around = F.explode(F.sequence(F.greatest(F.col("range") - window, F.floor(F.col("range") / ranges) * ranges),
                                  F.least(F.col("range") + window, F.floor(F.col("range") / ranges) * ranges + ranges - 1)))
    met = met_in_blocks(asking.withColumn("range", around), dealt, "range", "vec_id", 2 * RANGE_ROWS)
    found = met.applyInPandas(lambda queries, rows: _search(queries, rows, k), FOUND)
    return _top(found, k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest of all embeddings for each one whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
