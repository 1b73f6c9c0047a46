"""Approximate summaries: distinct aircraft, delay quantiles and busiest routes.

Distinct counts use HyperLogLog++ and quantiles Greenwald-Khanna sketches,
both merged map-side, so a hot carrier or airport adds one sketch per task
rather than a skewed partition of raw values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerowx.functions.columns import normalize_tail

# Relative standard deviation of the distinct-count sketch (1 %).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_tails(flights: DataFrame, key: str = "OP_UNIQUE_CARRIER") -> DataFrame:
    tail = normalize_tail("TAIL_NUM")
    valid = F.when(tail != "", tail)
    return flights.groupBy(key).agg(
        F.approx_count_distinct(valid, rsd=DISTINCT_RSD).cast("double").alias("distinct_tails")
    )


def approx_delay_quantiles(
    rows: DataFrame, key: str, fractions: dict[str, float], value: str = "ARR_DELAY"
) -> DataFrame:
    """Per key: exact count of non-null values and approximate quantiles."""
    present = rows.filter(F.col(value).isNotNull())
    q = F.percentile_approx(value, list(fractions.values()), QUANTILE_ACCURACY)
    agg = present.groupBy(key).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(key, "n", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(fractions)])


def top_routes(flights: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest directed (ORIGIN, DEST) routes by rows.

    Route counts are exact: the number of routes is bounded by the square of
    the number of airports, and the count is combined map-side, so the
    aggregate stays small while the flight volume grows. The top ``k`` are
    taken with a distributed take-ordered (each task keeps its own best k).
    """
    counts = flights.groupBy("ORIGIN", "DEST").agg(F.count(F.lit(1)).alias("est_rows"))
    top = counts.orderBy(F.desc("est_rows"), F.asc_nulls_first("ORIGIN"), F.asc_nulls_first("DEST")).limit(k)
    w = Window.orderBy(F.desc("est_rows"), F.asc_nulls_first("ORIGIN"), F.asc_nulls_first("DEST"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "ORIGIN", "DEST", "est_rows")
