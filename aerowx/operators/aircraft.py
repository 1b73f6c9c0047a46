"""Aircraft registries: conforming, stacking and deduplicating by tail number.

The national registry lists N-numbers without the leading ``N``; the open
aircraft list carries full registrations. Both are mapped to
``TAIL_NUM, MANUFACTURER, MODEL, TYPECODE``. When a tail appears more than
once, the first whole row wins: national registry rows before open-list rows,
then file order. Nulls of the winner are kept, never filled from other rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.functions.columns import faa_tail, normalize_tail

SOURCE_RANK = {"faa": 0, "opensky": 1}

LOOKUP_COLUMNS = ["TAIL_NUM", "MANUFACTURER", "MODEL", "TYPECODE"]


def conform_faa(faa: DataFrame) -> DataFrame:
    return faa.select(
        F.lit("faa").alias("source"),
        F.col("line_no").cast("bigint").alias("line_no"),
        faa_tail("N_NUMBER").alias("TAIL_NUM"),
        F.col("MFR_NAME").cast("string").alias("MANUFACTURER"),
        F.col("MFR_MDL_CODE").cast("string").alias("MODEL"),
        F.lit(None).cast("string").alias("TYPECODE"),
    )


def conform_opensky(opensky: DataFrame) -> DataFrame:
    return opensky.select(
        F.lit("opensky").alias("source"),
        F.col("line_no").cast("bigint").alias("line_no"),
        normalize_tail("registration").alias("TAIL_NUM"),
        F.col("manufacturericao").cast("string").alias("MANUFACTURER"),
        F.col("model").cast("string").alias("MODEL"),
        F.col("typecode").cast("string").alias("TYPECODE"),
    )


def union_registries(faa: DataFrame | None, opensky: DataFrame) -> DataFrame:
    """Both registries in one schema, every row kept (``faa`` may be absent)."""
    sky = conform_opensky(opensky)
    return sky if faa is None else conform_faa(faa).unionByName(sky)


def _ranked(stacked: DataFrame) -> DataFrame:
    rank = F.when(F.col("source") == "faa", F.lit(SOURCE_RANK["faa"])).otherwise(F.lit(SOURCE_RANK["opensky"]))
    return stacked.filter(F.col("TAIL_NUM").isNotNull() & (F.col("TAIL_NUM") != "")).withColumn(
        "source_rank", rank
    )


def build_aircraft_lookup(faa: DataFrame | None, opensky: DataFrame) -> DataFrame:
    """One row per tail number; the first row in registry order wins whole.

    ``min_by`` is a declarative aggregate, so it is combined map-side and a
    tail that holds many rows does not gather them in one task.
    """
    first = F.min_by(F.struct("MANUFACTURER", "MODEL", "TYPECODE"), F.struct("source_rank", "line_no"))
    return (
        _ranked(union_registries(faa, opensky))
        .groupBy("TAIL_NUM")
        .agg(first.alias("w"))
        .select("TAIL_NUM", "w.MANUFACTURER", "w.MODEL", "w.TYPECODE")
    )


def registry_conflicts(faa: DataFrame | None, opensky: DataFrame) -> DataFrame:
    """Tails with several registry rows, and the row the lookup keeps."""
    first = F.min_by(F.struct("source", "line_no"), F.struct("source_rank", "line_no"))
    return (
        _ranked(union_registries(faa, opensky))
        .groupBy("TAIL_NUM")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("source") == "faa").alias("faa_rows"),
            F.count_if(F.col("source") == "opensky").alias("opensky_rows"),
            F.count_distinct("MANUFACTURER").alias("manufacturers"),
            first.alias("w"),
        )
        .filter(F.col("rows") > 1)
        .select(
            "TAIL_NUM",
            "rows",
            "faa_rows",
            "opensky_rows",
            "manufacturers",
            F.col("w.source").alias("winner_source"),
            F.col("w.line_no").alias("winner_line_no"),
        )
    )
