"""Mapping airport codes to weather stations.

Candidates are US stations whose ICAO code starts with ``K`` and whose IDs are
real numbers (not the ``999999`` / ``99999`` placeholders); the airport code
is the ICAO code without its first letter. When several candidates share a
code, the last one in the station list wins, whatever its active dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGITS = r"^[0-9]+$"


def valid_station_ids() -> Column:
    """Both IDs are numbers and not placeholders."""
    return (
        F.col("USAF").rlike(DIGITS)
        & F.col("WBAN").rlike(DIGITS)
        & (F.col("USAF") != "999999")
        & (F.col("WBAN") != "99999")
    )


def station_candidates(history: DataFrame, *, country: str = "US", icao_prefix: str = "K") -> DataFrame:
    """Valid station rows with their airport code, IDs as integers."""
    valid = (F.col("CTRY") == country) & F.col("ICAO").startswith(icao_prefix) & valid_station_ids()
    return history.filter(valid).select(
        F.expr("substr(ICAO, 2)").alias("IATA"),
        "line_no",
        F.col("USAF").try_cast("int").alias("USAF"),
        F.col("WBAN").try_cast("int").alias("WBAN"),
    )


def build_station_map(history: DataFrame, **kw) -> DataFrame:
    """One station per airport code: the candidate with the largest line number."""
    last = F.max_by(F.struct("USAF", "WBAN"), "line_no")
    return (
        station_candidates(history, **kw)
        .groupBy("IATA")
        .agg(last.alias("s"))
        .select("IATA", F.col("s.USAF").alias("USAF"), F.col("s.WBAN").alias("WBAN"))
    )


def station_map_conflicts(history: DataFrame, **kw) -> DataFrame:
    """Airport codes with several candidates and the one the map keeps."""
    last = F.max_by(F.struct("line_no", "USAF", "WBAN"), "line_no")
    return (
        station_candidates(history, **kw)
        .groupBy("IATA")
        .agg(F.count(F.lit(1)).alias("candidates"), last.alias("s"))
        .filter(F.col("candidates") > 1)
        .select(
            "IATA",
            "candidates",
            F.col("s.line_no").alias("chosen_line_no"),
            F.col("s.USAF").alias("USAF"),
            F.col("s.WBAN").alias("WBAN"),
        )
    )


def flown_airports(flights: DataFrame) -> DataFrame:
    """Every non-null ORIGIN or DEST value with departure and arrival counts.

    One pass over the flights: each row yields its two codes, and the
    aggregation is combined map-side before the shuffle.
    """
    pairs = F.explode(
        F.array(
            F.struct(F.col("ORIGIN").alias("airport"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
            F.struct(F.col("DEST").alias("airport"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
        )
    )
    return (
        flights.select(pairs.alias("p"))
        .select("p.*")
        .filter(F.col("airport").isNotNull())
        .groupBy("airport")
        .agg(F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals"))
    )


def flown_codes(flights: DataFrame) -> DataFrame:
    """Distinct non-null airport codes among ORIGIN and DEST (column ``IATA``)."""
    return (
        flights.select(F.explode(F.array("ORIGIN", "DEST")).alias("IATA"))
        .filter(F.col("IATA").isNotNull())
        .distinct()
    )


def airports_with_station(flights: DataFrame, station_map: DataFrame) -> DataFrame:
    """Flown airport codes that have a station, with the station IDs."""
    return station_map.join(flown_codes(flights), "IATA", "left_semi").select("IATA", "USAF", "WBAN")
