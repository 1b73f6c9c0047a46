"""Whitening vectors: the strongest directions of their covariance, each scaled to variance one.

The covariance matrix is never formed. A block of directions is multiplied by
it in passes over the centred rows. A Chebyshev polynomial of the covariance,
small on the range of the unwanted eigenvalues and steep above it, turns the
block towards the wanted directions; QR and a Rayleigh-Ritz step then separate
them. This repeats until what a further multiplication leaves over certifies
the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import isqrt

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.llm.corpus import settled
from aerowx.llm.vectors import finite
from aerowx.sources.tables import read_table

#: Rows are packed into blocks of about this many bytes.
BLOCK_BYTES = 8 << 20
#: Directions held for each one wanted; the more, the fewer passes.
SPARE = 3
#: Left-over part of a multiplied eigenvector, relative to the largest eigenvalue, that certifies it.
CERTIFIED = 1e-13
#: Rounding may keep it above that; it then has to be below this and no longer shrinking.
ROUNDED = 1e-10
#: A filter may favour the strongest direction over the block's weakest by this much.
STEEPEST = 1e10
LANCZOS_STEPS = 8
MOST_ROUNDS = 200


@dataclass(frozen=True)
class Blocks:
    """Distinct whole-number rows in packed blocks, with their number and the sum of each component."""

    packed: DataFrame
    dimensions: int
    n: int = 0
    sums: np.ndarray | None = None

    def added_up(self, each: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum of ``each(rows)`` over all blocks, always in the same order.

        Tasks add up their own blocks, and about the square root of their number adds up those of the tasks.
        """
        width, slots = self.dimensions, isqrt(self.packed.rdd.getNumPartitions()) or 1

        def own(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            parts = (each(np.frombuffer(b, np.int64).reshape(-1, width)) for batch in batches for b in batch["block"])
            if (first := next(parts, None)) is not None:
                total, place = reduce(np.add, parts, first), TaskContext.get().partitionId()
                yield pd.DataFrame({"slot": [place % slots], "place": [place], "total": [total.tobytes()]})

        def together(group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values("place")
            total = reduce(np.add, (np.frombuffer(t, kind) for t in group["total"]))
            return pd.DataFrame({"slot": group["slot"].iloc[:1], "place": [0], "total": [total.tobytes()]})

        sample = each(np.zeros((0, width), np.int64))
        kind, schema = sample.dtype, "slot int, place int, total binary"
        found = self.packed.mapInPandas(own, schema).groupBy("slot").applyInPandas(together, schema).collect()
        totals = [np.frombuffer(r.total, kind) for r in sorted(found, key=lambda r: r.slot)]
        return reduce(np.add, totals, np.zeros(sample.size, kind)).reshape(sample.shape)

    @property
    def centred(self) -> Callable[[np.ndarray], np.ndarray]:
        """A function that takes the mean off whole-number rows, exact but for the last division."""
        n, sums = self.n, self.sums
        return lambda rows: (rows * n - sums) / n

    def covariance_times(self, directions: np.ndarray) -> np.ndarray:
        """The covariance (divisor ``n``) times a few columns, in one pass over the rows."""
        centred = self.centred

        def each(rows: np.ndarray) -> np.ndarray:
            around = centred(rows)
            return around.T @ (around @ directions)

        return self.added_up(each) / self.n


def pack(rows: DataFrame, dimensions: int) -> Blocks:
    """The distinct values of ``x``, an array of ``dimensions`` whole numbers, as blocks."""
    most = max(1, BLOCK_BYTES // (8 * dimensions))

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), most):
                block = np.stack(batch["x"].iloc[first : first + most].to_list()).astype(np.int64)
                yield pd.DataFrame({"block": [block.tobytes()]})

    blocks = Blocks(settled(rows.select("x").distinct().mapInPandas(joined, "block binary")), dimensions)
    sums = blocks.added_up(lambda x: np.append(x.sum(axis=0), len(x)))
    return Blocks(blocks.packed, dimensions, int(sums[-1]), sums[:-1])


def _lower_end(times: Callable[[np.ndarray], np.ndarray], dimensions: int, draws: np.random.Generator) -> float:
    """About the smallest eigenvalue, rather below than above, by a few Lanczos steps."""
    seen = np.zeros((dimensions, 0))
    vector, diagonal, beside = draws.normal(size=(dimensions, 1)), [], [0.0]
    vector /= np.linalg.norm(vector)
    for _ in range(min(LANCZOS_STEPS, dimensions)):
        seen = np.hstack([seen, vector])
        image = times(vector)
        diagonal.append((vector * image).sum())
        image -= seen @ (seen.T @ image)
        image -= seen @ (seen.T @ image)
        beside.append(np.linalg.norm(image))
        if beside[-1] <= ROUNDED * max(diagonal):
            break
        vector = image / beside[-1]
    off = np.diag(beside[1 : len(diagonal)], 1)
    return max(0.0, np.linalg.eigvalsh(np.diag(diagonal) + off + off.T)[0] - beside[-1])


def eigenpairs(times: Callable[[np.ndarray], np.ndarray], dimensions: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    ``times`` multiplies the covariance by a block of columns. Directions without variance are left out.
    """
    draws = np.random.default_rng(5)
    width = min(dimensions, SPARE * wanted)
    block = np.linalg.qr(draws.normal(size=(dimensions, width)))[0]
    low, before = None, np.inf
    for _ in range(MOST_ROUNDS):
        image = times(block)
        inner = block.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        left = np.linalg.norm(image - block * values, axis=0)[:wanted].max()
        top = max(values[0], np.finfo(float).tiny)
        if left <= CERTIFIED * top or left <= ROUNDED * top and left > before / 10:
            real = values[:wanted] > ROUNDED * top
            return values[:wanted][real], block[:, :wanted][:, real]
        before = left
        if low is None:
            low = _lower_end(times, dimensions, draws)
        middle, half = (values[-1] + low) / 2, max((values[-1] - low) / 2, ROUNDED * top)
        steps = int(np.log(STEEPEST) / np.arccosh(max((top - middle) / half, 1.1)))
        last, now = block, (image - middle * block) / half
        for _ in range(min(max(steps, 1), 12) - 1):
            last, now = now, 2 * (times(now) - middle * now) / half - last
        block = np.linalg.qr(now)[0]
    raise ArithmeticError(f"No certified eigenvectors after {MOST_ROUNDS} rounds")


def _whitened(rows: DataFrame, dimensions: int, components: int) -> DataFrame:
    """The result of ``whiten`` for vectors of one length."""
    blocks = pack(rows, dimensions)
    values, vectors = eigenpairs(blocks.covariance_times, dimensions, components)
    n, sums, centred, scaled = blocks.n, blocks.sums, blocks.centred, vectors / np.sqrt(values)

    def moments(x: np.ndarray) -> np.ndarray:
        """Sums and products of the whitened columns, and the sum of squares of the centred ones."""
        around = centred(x)
        white = np.hstack([around @ scaled, np.ones((len(x), 1))])
        return np.append(white.T @ white, (around * around).sum())

    found = blocks.added_up(moments) / n
    products, trace = found[:-1].reshape(len(values) + 1, -1), found[-1]
    covariance = products[:-1, :-1] - np.outer(products[-1, :-1], products[-1, :-1])
    error = float(np.abs(covariance - np.eye(len(values))).max(initial=0.0))

    @F.pandas_udf("deviation long, whitened array<double>")
    def project(x: pd.Series) -> pd.DataFrame:
        apart = np.stack(x.to_list()).astype(np.int64) * n - sums
        fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0**63
        deviation = pd.Series((apart * apart).sum(axis=1), dtype="Int64").where(fits)
        return pd.DataFrame({"deviation": deviation, "whitened": list(apart / n @ scaled)})

    shares = F.array(*[F.lit(float(v / trace)) for v in values]).cast("array<double>")
    return (
        rows.select("vec_id", project("x").alias("p"))
        .select("vec_id", "p.deviation", F.posexplode("p.whitened").alias("place", "whitened"))
        .select(
            "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
            F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
        )
    )


def whiten(rows: DataFrame, components: int = 16) -> DataFrame:
    """One row per row of ``rows`` and component: the row's place along a direction of the covariance, over its spread.

    ``rows`` has ``vec_id`` and ``x``, an array of whole numbers. The covariance
    is that of the distinct vectors, so copies don't weigh more. ``deviation`` is
    the exact squared distance from the mean times ``n`` squared, null where 64
    bits don't hold it. Vectors of different lengths are whitened apart.
    Directions without variance have no rows; a single vector has none at all.
    """
    lengths = [r.n for r in rows.select(F.size("x").alias("n")).distinct().collect() if r.n > 0]
    parts = [_whitened(rows.where(F.size("x") == n), n, components) for n in sorted(lengths)]
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return reduce(DataFrame.union, parts) if parts else rows.sparkSession.createDataFrame([], schema)


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 strongest components of all finite embeddings, on a grid of 1/64."""
    good = read_table(spark, folder, "embeddings").where(F.col("embedding").isNotNull() & F.forall("embedding", finite))
    grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    return whiten(good.select("vec_id", grid.alias("x")))
