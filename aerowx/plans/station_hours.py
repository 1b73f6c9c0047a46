"""The stored table of one weather observation per station hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.plans.storage import settled, table_exists, write_partitions

HOUR_KEYS = ["USAF", "WBAN", "ts_utc"]
OBSERVED = ["file_name", "line_no", "wind_kt", "precip_1hr", "sky_code", "wx_score"]


def latest_lines(scored: DataFrame) -> DataFrame:
    """Per station hour, the whole row with the largest file name, then line number.

    Corrections stand further down in a file. Rows without a valid time name no hour and are left out.
    """
    last = F.max_by(F.struct(*OBSERVED), F.struct("file_name", "line_no"))
    return scored.where("ts_utc is not null").groupBy(*HOUR_KEYS).agg(last.alias("o")).select(*HOUR_KEYS, "o.*")


def merge_station_hours(spark: SparkSession, scored: DataFrame, path: str) -> DataFrame:
    """Merge scored lines into the table at ``path`` and return the table.

    Only the months that the lines touch are read and written again. The
    order of merges does not matter, and a repeated merge changes nothing.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts_utc") / F.lit(86400)).cast("int"))
    merged = latest_lines(scored).withColumn("year", F.year(day)).withColumn("month", F.month(day))
    if table_exists(spark, path):
        merged = settled(merged)
        touched = merged.select("year", "month").distinct()
        stored = spark.read.parquet(path).join(F.broadcast(touched), ["year", "month"], "left_semi")  # calendar months
        both = merged.drop("year", "month").unionByName(stored.select(*HOUR_KEYS, *OBSERVED))
        merged = latest_lines(both).withColumn("year", F.year(day)).withColumn("month", F.month(day))
        merged = settled(merged)  # Spark cannot replace files that the same job reads
    write_partitions(merged.repartition("year", "month", F.pmod(F.xxhash64("USAF", "WBAN"), F.lit(8))), path, ["year", "month"])
    return spark.read.parquet(path).select(*HOUR_KEYS, *OBSERVED)
