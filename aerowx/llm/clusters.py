"""Clustering vectors around centroids, exactly, without measuring every distance.

Vectors are whole numbers, so distances and centroids are exact. Each vector
keeps an upper bound of the distance to its own centroid and a lower bound of
the distance to any other. When centroids move, the upper bound grows by the
way of the own centroid. The lower bound shrinks by less than the way of the
others: seen from the middle of a centroid's way, a vector at an angle to it
comes nearer by at most the way times the angle's cosine, and all vectors of a
cluster lie in one sphere. Only vectors whose bounds cross are measured again.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.llm.corpus import settled
from aerowx.llm.vectors import finite
from aerowx.sources.tables import read_table

#: Whole-number components are held within this, so that squared distances fit into 64 bits.
LARGEST = 1 << 27
#: Relative error of a distance or bound that rounding can make, with room to spare.
ROUNDING = 1e-9


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row the number of the nearest centroid (ties: the smaller), its distance, and that of the next."""
    squared = np.stack([((rows - c) ** 2).sum(axis=1) for c in centroids], axis=1)
    cluster = squared.argmin(axis=1)
    apart = np.sqrt(squared.astype(np.float64))
    own = apart[np.arange(len(rows)), cluster].copy()
    apart[np.arange(len(rows)), cluster] = np.inf
    return cluster, own, apart.min(axis=1)


def approach(centre: np.ndarray, radius: float, old: np.ndarray, new: np.ndarray) -> float:
    """The most by which ``new`` can be nearer than ``old`` to a point of the sphere around ``centre``."""
    way, sight = (new - old).astype(np.float64), centre - (old + new) / 2
    length, far = np.linalg.norm(way), np.linalg.norm(sight)
    if length == 0 or far <= radius:
        return float(length)
    angle = np.arccos(np.clip(way @ sight / (length * far), -1, 1)) - np.arcsin(radius / far)
    return float(length * np.clip(np.cos(max(0.0, angle)), 0, 1))


@dataclass(frozen=True)
class Move:
    """Centroids after a round, how far each has moved, and how much nearer others can have come to its vectors."""

    centroids: np.ndarray
    drift: np.ndarray
    loosening: np.ndarray


def moved(old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> Move:
    others = lambda i: [approach(old[i], radii[i], old[j], new[j]) for j in range(len(old)) if j != i]
    loosening = np.array([max(others(i), default=0.0) for i in range(len(old))])
    return Move(new, np.linalg.norm((new - old).astype(np.float64), axis=1), loosening)


def reassigned(
    rows: np.ndarray, cluster: np.ndarray, upper: np.ndarray, lower: np.ndarray, move: Move
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``nearest`` of the moved centroids; ``upper`` and ``lower`` bound the distances from before and after the call."""
    cluster, upper, lower = cluster.copy(), upper + move.drift[cluster], lower - move.loosening[cluster]

    def open_rows(among: np.ndarray) -> np.ndarray:
        return among[upper[among] * (1 + ROUNDING) + ROUNDING >= lower[among] * (1 - ROUNDING)]

    doubtful = open_rows(np.arange(len(rows)))
    upper[doubtful] = np.sqrt(((rows[doubtful] - move.centroids[cluster[doubtful]]) ** 2).sum(axis=1))
    doubtful = open_rows(doubtful)
    if len(doubtful):
        cluster[doubtful], upper[doubtful], lower[doubtful] = nearest(rows[doubtful], move.centroids)
    return cluster, upper, lower


def _state(cluster: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"cluster": cluster.astype(np.int32), "upper": upper, "lower": lower})


def _rows(x: pd.Series) -> np.ndarray:
    return np.stack(x.to_list()).astype(np.int64)


STATE = "cluster int, upper double, lower double"


def _first_state(centroids: np.ndarray) -> Column:
    @F.pandas_udf(STATE)
    def place(x: pd.Series) -> pd.DataFrame:
        return _state(*nearest(_rows(x), centroids))

    return place("x")


def _next_state(move: Move) -> Column:
    @F.pandas_udf(STATE)
    def place(x: pd.Series, state: pd.DataFrame) -> pd.DataFrame:
        bounds = (state[c].to_numpy() for c in ("cluster", "upper", "lower"))
        return _state(*reassigned(_rows(x), *bounds, move))

    return place("x", "state")


def centroid_clusters(points: DataFrame, centroids: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """``points`` with their ``cluster``, and the final centroids.

    ``points`` has ``vec_id`` and ``x``, whole numbers of one length. Each round
    assigns every point and then moves each centroid that has points to the
    floor of their mean; after the last round the points are assigned once more.
    Sums are added up on the executors; one row a cluster reaches the driver.
    """
    state = settled(points.select("vec_id", "x", _first_state(centroids).alias("state")))
    for _ in range(rounds):
        sums = [F.sum(F.col("x")[i].cast("long")).alias(f"s{i}") for i in range(centroids.shape[1])]
        own = state.groupBy("state.cluster").agg(F.count(F.lit(1)).alias("n"), F.max("state.upper").alias("radius"), *sums)
        after, radii = centroids.copy(), np.zeros(len(centroids))
        for row in own.collect():
            after[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(centroids.shape[1])]
            radii[row["cluster"]] = row["radius"] * (1 + ROUNDING) + ROUNDING
        move = moved(centroids, after, radii)
        state = settled(state.select("vec_id", "x", _next_state(move).alias("state")))
        centroids = after
    return state.select("vec_id", "x", "state.cluster"), centroids


def whole_numbers(vectors: DataFrame, dimensions: int, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``x``: each component times ``scale``, rounded down.

    Vectors that are null, of another length or not finite are left out. Components beyond ``LARGEST`` count as that.
    """
    cell = lambda c: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(c.cast("double") * scale))).cast("int")
    good = vectors.where((F.size("embedding") == dimensions) & F.forall("embedding", finite))
    return good.select("vec_id", F.transform("embedding", cell).alias("x"))


def first_centroids(points: DataFrame, count: int, seed: int = 1) -> np.ndarray:
    """The points with the smallest SHA-256 of ``seed:vec_id``, ties by their components; points without an id come last."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return np.array([r.x for r in points.orderBy(draw.asc_nulls_last(), "x").limit(count).collect()], np.int64)


def cluster_embeddings(
    spark: SparkSession, folder: str, *, clusters: int = 16, rounds: int = 3, dimensions: int = 64
) -> DataFrame:
    """Cluster, exact squared distance and inertia of every embedding.

    Fewer vectors than ``clusters`` make as many clusters as there are vectors; a table without any gives no rows.
    """
    points = whole_numbers(read_table(spark, folder, "embeddings"), dimensions)
    start = first_centroids(points, clusters)
    about = "cluster int, centroid array<int>, centroid_sha256 string"
    if not len(start):
        placed, centroids = points.withColumn("cluster", F.lit(0)), []
    else:
        placed, centroids = centroid_clusters(points, start, rounds)
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    table = spark.createDataFrame([(i, c.tolist(), name) for i, (c, name) in enumerate(zip(centroids, names))], about)
    squares = F.zip_with("x", "centroid", lambda a, b: (a.cast("long") - b) * (a.cast("long") - b))
    measured = placed.join(F.broadcast(table), "cluster").select(
        "vec_id", "cluster", F.aggregate(squares, F.lit(0).cast("long"), lambda s, v: s + v).alias("distance"), "centroid_sha256"
    )
    own = measured.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()
    whole = sum(int(r.total) for r in own)
    inertia = [(r.cluster, int(r.total), whole) for r in own]
    totals = spark.createDataFrame(inertia, "cluster int, cluster_inertia long, inertia long")
    return measured.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
