"""Training rows for delay models, with late rates that were known before each flight's date."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowx.functions.columns import is_late, ratio
from aerowx.operators.sizing import sized_broadcast

FEATURES = ["year", "month", "flight_date", "hour", "OP_UNIQUE_CARRIER", "TAIL_STD", "ORIGIN", "DEST", "MANUFACTURER", "MODEL",
            "wx_score", "wx_score_DESTWX", "bad_wx_flag"]
RATES = {
    "carrier_late_rate": ["OP_UNIQUE_CARRIER"],
    "route_late_rate": ["ORIGIN", "DEST"],
    "model_late_rate": ["MANUFACTURER", "MODEL"],
}

# Daily rates of one kind of group that every task may hold.
RATES_BROADCAST_ROWS = 500_000


def _rates_before(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """For each day of a group the share of late rows on earlier days; the window holds one row a day."""
    earlier = Window.partitionBy(*keys).orderBy("flight_date").rowsBetween(Window.unboundedPreceding, -1)
    daily = rows.where("flight_date is not null").groupBy(*keys, "flight_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("late").alias("late")
    )
    named = [F.col(k).alias(f"_{k}") for k in keys]
    return daily.select(*named, F.col("flight_date").alias("_date"), ratio(F.sum("late").over(earlier), F.sum("n").over(earlier)).alias(name))


def delay_features(enriched: DataFrame) -> DataFrame:
    """One row per row of ``enriched``: its facts, whether it came in late, and the late rates of its groups before that day.

    Nothing of the same day or later enters a rate. Missing keys count as a value of their own.
    ``enriched`` is read four times, so it should be a stored table.

    Rates are one row a group and day. They are held in memory, whole or shared out, and the flights pass by unsorted.
    """
    rows = enriched.select(*FEATURES, is_late("ARR_DELAY").cast("tinyint").alias("late"))
    out = rows
    for name, keys in RATES.items():
        same: list[Column] = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        before, small = sized_broadcast(_rates_before(rows, keys, name), RATES_BROADCAST_ROWS)
        before = before if small else before.hint("shuffle_hash")
        out = out.join(before, reduce(Column.__and__, same, F.col("flight_date") == F.col("_date")), "left").drop(
            "_date", *[f"_{k}" for k in keys]
        )
    return out.select(*FEATURES, *RATES, "late")
