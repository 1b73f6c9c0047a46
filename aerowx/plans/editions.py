"""Stored months that are published again, and daily counts that follow them.

The enriched rows lie in ``flights``, one partition a month. The counts are the
sum of a ledger of signed changes, so a new edition of a month adds an entry
instead of counting the month again. An entry is written before the rows are
replaced. If a run stops in between, its repetition finds the same differences
and overwrites the entry; once the rows are replaced, it finds none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.functions.columns import is_late
from aerowx.operators.enrich import ENRICHED_COLUMNS
from aerowx.plans.storage import packed_copy, store_months, table_exists, write_partitions
from aerowx.sources.archives import Month

#: Rows of a month that agree in these columns are the same.
COMPARED = ["flight_date", "hour", "ORIGIN", "DEST", "TAIL_STD", "ARR_DELAY", "bad_wx_flag"]


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """How many more copies of each row ``new`` has than ``old``, where the numbers differ; missing values are equal."""
    signed = [df.select("year", "month", *COMPARED, F.lit(n).alias("change")) for df, n in ((old, -1), (new, 1))]
    return signed[0].union(signed[1]).groupBy("year", "month", *COMPARED).agg(F.sum("change").alias("change")).where("change <> 0")


def store_edition(enriched: DataFrame, flights: DataFrame, root: str, months: list[Month], edition: int) -> None:
    """Replace the stored rows of ``months`` by ``enriched`` and add what changes to the ledger.

    ``flights`` are the rows that ``enriched`` was made from. Other months stay
    as they are, and storing the same edition again changes nothing.
    """
    spark = enriched.sparkSession
    path, new = f"{root}/flights", packed_copy(enriched.select(*ENRICHED_COLUMNS), f"{root}/arrived")
    old = spark.read.parquet(path) if table_exists(spark, path) else new.limit(0)
    wanted = F.array(*[F.struct(F.lit(y).alias("year"), F.lit(m).alias("month")) for y, m in months])
    changes = changed_rows(old.where(F.array_contains(wanted, F.struct("year", "month"))), new)
    entry = changes.groupBy("year", "month", "flight_date", "ORIGIN").agg(
        F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("removed"), F.sum(F.greatest("change", F.lit(0))).alias("added"),
        F.sum(F.when(is_late("ARR_DELAY"), F.col("change")).otherwise(0)).alias("late"),
        F.sum(F.when(F.col("bad_wx_flag") == 1, F.col("change")).otherwise(0)).alias("bad_rows"),
    )
    write_partitions(entry.withColumn("edition", F.lit(edition)), f"{root}/ledger", ["edition", "year", "month"])
    store_months(new, path, months, flights)


def daily_counts(spark: SparkSession, root: str, edition: int) -> DataFrame:
    """Stored counts per day and departure airport, and how many rows ``edition`` removed and added."""
    now = F.col("edition") == edition
    total = lambda c: F.sum(c).cast("bigint")
    return spark.read.parquet(f"{root}/ledger").groupBy("flight_date", "ORIGIN").agg(
        total(F.when(now, F.col("removed")).otherwise(0)).alias("removed"), total(F.when(now, F.col("added")).otherwise(0)).alias("added"),
        total(F.col("added") - F.col("removed")).alias("rows"), total("late").alias("late"), total("bad_rows").alias("bad_rows"),
    )
