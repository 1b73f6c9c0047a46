"""Near-duplicate vectors through an inverted multi-index.

Two codebooks, one for each half of the vectors, divide the space into a grid
of cells. Every vector is listed in its own cell and visits the cells nearest
to it, in order of the summed distance of both halves. How many it visits is
fitted: sampled vectors are moved by just the angle of the threshold, and the
visits must find the cell of all but a small share of them. What meets in a
cell is verified by the exact cosine. Only counts of links and a spanning
forest leave a cell, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.llm.components import connected_components
from aerowx.llm.corpus import settled, slices
from aerowx.llm.vectors import cosine, matrix, met_in_blocks, of_each_length, one_per_id, unit, usable
from aerowx.sources.tables import read_table

#: Vectors that the codebooks and the number of visits are fitted on, at most.
FITTED_ROWS = 20_000

#: Vectors per cell, on average.
CELL_ROWS = 200

#: Share of pairs just at the threshold that may be missed; closer pairs are missed far less.
TARGET_RECALL = 0.995

#: Vectors of one cell that are compared in one group, on each side.
BLOCK_ROWS = 4000

LINKS = "vec_id long, others long, root long"


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows**2).sum(axis=1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(axis=1)


def _codebook(rows: np.ndarray, size: int, draws: np.random.Generator, rounds: int = 10) -> np.ndarray:
    """Centres by k-means; an empty cluster starts anew at a random row."""
    centres = rows[draws.choice(len(rows), size, replace=len(rows) < size)]
    for _ in range(rounds):
        nearest = _distances(rows, centres).argmin(axis=1)
        for place in range(size):
            own = rows[nearest == place]
            centres[place] = own.mean(axis=0) if len(own) else rows[draws.integers(len(rows))]
    return centres


@dataclass(frozen=True)
class MultiIndex:
    first: np.ndarray
    second: np.ndarray
    visits: int

    def visited(self, rows: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` nearest cells of each row, nearest first.

        With both halves' centres in order of distance, the cell of the i-th and
        j-th has at least i * j cells before or at it, so only cells with
        i * j <= count can be among the first ``count``.
        """
        by_first, by_second = self._from_centres(rows)
        one, two = by_first.argsort(axis=1), by_second.argsort(axis=1)
        size = len(self.first)
        last = [min(size, count // (i + 1)) for i in range(min(size, count))]
        i, j = np.repeat(np.arange(len(last)), last), np.concatenate([np.arange(n) for n in last])
        a, b = one[:, i], two[:, j]
        total = np.take_along_axis(by_first, a, 1) + np.take_along_axis(by_second, b, 1)
        order = total.argsort(axis=1, kind="stable")[:, :count]
        return np.take_along_axis(a * size + b, order, 1)

    def place_of(self, cells: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """At which visit each row comes to its one of ``cells``, counted without listing the visits."""
        by_first, by_second = self._from_centres(rows)
        each = np.arange(len(rows))
        total = by_first[each, cells // len(self.first)] + by_second[each, cells % len(self.first)] - 1e-12  # rounding
        by_second.sort(axis=1)
        return np.array([np.searchsorted(two, t - one).sum() + 1 for one, two, t in zip(by_first, by_second, total)])

    def _from_centres(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows, half = unit(rows), self._half(rows)
        return _distances(rows[:, :half], self.first), _distances(rows[:, half:], self.second)

    @staticmethod
    def _half(rows: np.ndarray) -> int:
        return rows.shape[1] // 2


def fit(sample: np.ndarray, total: int, threshold: float, seed: int = 3) -> MultiIndex:
    """Codebooks for ``total`` vectors and the visits that reach the target recall at ``threshold``."""
    draws = np.random.default_rng(seed)
    rows = unit(sample)
    half, size = rows.shape[1] // 2, max(1, round((total / CELL_ROWS) ** 0.5))
    plain = MultiIndex(_codebook(rows[:, :half], size, draws), _codebook(rows[:, half:], size, draws), 1)
    here = rows[draws.integers(len(rows), size=2000)]
    away = draws.normal(size=here.shape)
    away -= (away * here).sum(axis=1, keepdims=True) * here
    norms = np.linalg.norm(away, axis=1, keepdims=True)
    there = threshold * here + (1 - threshold**2) ** 0.5 * away / np.where(norms > 0, norms, 1)
    # A pair is found from either side.
    places = [plain.place_of(plain.visited(y, 1)[:, 0], x) for x, y in ((here, there), (there, here))]
    visits = int(np.quantile(np.minimum(*places), TARGET_RECALL, method="higher"))
    return MultiIndex(plain.first, plain.second, visits)


def _forest(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the rows and columns of a link matrix the first row that each is connected to, -1 without links."""
    of_row, of_column = (np.full(n, -1) for n in linked.shape)
    for first in np.flatnonzero(linked.any(axis=1)):
        if of_row[first] < 0:
            rows = np.array([first])
            while len(rows):
                of_row[rows] = first
                columns = np.flatnonzero(linked[rows].any(axis=0) & (of_column < 0))
                of_column[columns] = first
                rows = np.flatnonzero(linked[:, columns].any(axis=1) & (of_row < 0))
    return of_row, of_column


def _linked(asked: np.ndarray, rows: np.ndarray, threshold: float) -> np.ndarray:
    """Which of ``asked`` and ``rows`` have a cosine of ``threshold`` or more; close calls are worked out one by one."""
    found, units = np.zeros((len(asked), len(rows)), bool), unit(rows)
    for start in range(0, len(asked), 500):
        part = asked[start : start + 500]
        near = unit(part) @ units.T
        found[start : start + 500] = near >= threshold
        x, y = np.nonzero(np.abs(near - threshold) < 1e-9)
        found[start + x, y] = cosine(part[x], rows[y]) >= threshold
    return found


def links(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``vec_id``, ``others`` and ``root`` for vectors whose cosine with another is ``threshold`` or more.

    ``vectors`` has ``vec_id``, ``copies`` and distinct, usable ``embedding``
    values of one length. The sum of ``others`` over the rows of an id counts the
    copies of all vectors linked to it. Ids and roots form a graph with the same
    components as the links. A vector has at most two rows for each cell that it
    visits, however many links it has.
    """
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FITTED_ROWS).toPandas()
    if sample.empty:
        return vectors.sparkSession.createDataFrame([], LINKS)
    index = fit(matrix(sample["embedding"]), vectors.count(), threshold)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            if len(batch):
                yield batch.assign(visits=list(index.visited(matrix(batch["embedding"]), index.visits).astype(np.int32)))

    kind = vectors.schema["embedding"].dataType.simpleString()
    placed = settled(
        vectors.select("vec_id", "copies", "embedding")
        .mapInPandas(place, f"vec_id long, copies long, embedding {kind}, visits array<int>")
    )
    listed = placed.withColumn("cell", F.col("visits")[0])
    visiting = placed.select(
        *(F.col(c).alias(c) for c in ("vec_id", "copies", "embedding")), F.col("visits")[0].alias("home"), F.explode("visits").alias("cell")
    )  # the aliases tell the columns from those of ``listed``

    def verify(listed: pd.DataFrame, visiting: pd.DataFrame) -> pd.DataFrame:
        if listed.empty or visiting.empty:
            return pd.DataFrame({"vec_id": [], "others": [], "root": []})
        ids, asking = listed["vec_id"].to_numpy(), visiting["vec_id"].to_numpy()
        linked = _linked(matrix(visiting["embedding"]), matrix(listed["embedding"]), threshold) & (asking[:, None] != ids)
        # If the listed vector visits the other's cell too, it counts this link there.
        homes, home = np.unique(visiting["home"], return_inverse=True)
        returned = np.stack([np.isin(homes, visits) for visits in listed["visits"]])[:, home].T
        others = linked @ listed["copies"].to_numpy(), visiting["copies"].to_numpy() @ (linked & ~returned)
        roots = _forest(linked)
        found = pd.DataFrame(dict(zip(("vec_id", "others", "root"), map(np.concatenate, ((asking, ids), others, roots)))))
        found = found[found["root"] >= 0]
        return found.assign(root=asking[found["root"]])

    return met_in_blocks(listed, visiting, "cell", "vec_id", BLOCK_ROWS).applyInPandas(verify, LINKS)


def deduplicate(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """One row per ``vec_id``: ``n_links``, ``component_id`` and whether it is ``kept``.

    Equal vectors are compared once and count as linked. Repeated ids count
    once. Vectors link only with others of their length. Those that are null,
    zero or not finite link with nothing and are kept, as are rows without an id.
    """
    rows = settled(one_per_id(vectors))
    good = usable(rows)
    classes = settled(good.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    linked = settled(of_each_length(classes, lambda alike: links(alike, threshold), LINKS))
    others = linked.groupBy("vec_id").agg(F.sum("others").alias("others"))
    components = connected_components(linked.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    found = (
        classes.join(others, "vec_id", "left").join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("embedding", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                F.coalesce("component", "vec_id").alias("component_id"))
    )
    members = good.join(found, "embedding").select("vec_id", "n_links", "component_id")
    return (
        rows.select("vec_id").join(members, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def deduplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.9."""
    return deduplicate(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))
