"""Attaching weather at both ends and aircraft details to flights.

Flights meet hourly weather on (flight date, scheduled departure hour, airport
code): once at the origin and once at the destination, both at the departure
date and hour. The schedule is local time and the weather UTC; by design of
the study no time zone correction is made, so results are comparable across
runs and months. A flight gets one row per
matching pair of weather rows, so repeated weather hours multiply it.

Join strategy: weather and the aircraft lookup are dimension tables. Each is
counted and broadcast when it fits its row limit; otherwise the planner uses a
sort-merge join and adaptive execution splits skewed flight partitions (a hot
airport, or the null keys of unreadable dates). Both weather joins read the
same weather plan, so its exchange is reused.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.functions.columns import either_flag, normalize_tail, parse_flight_date, scheduled_hour
from aerowx.operators.sizing import broadcaster
from aerowx.sources.flights import FLIGHT_COLUMNS

ENRICHED_COLUMNS = [
    *FLIGHT_COLUMNS,
    "flight_date",
    "hour",
    "station",
    "wx_score",
    "station_DESTWX",
    "wx_score_DESTWX",
    "bad_wx_flag",
    "TAIL_STD",
    "MANUFACTURER",
    "MODEL",
    "TYPECODE",
]

# Columns that name an hour in flights and weather alike.
LOCAL_HOUR = ("flight_date", "hour")

WEATHER_BROADCAST_ROWS = 2_000_000
AIRCRAFT_BROADCAST_ROWS = 2_000_000


def with_time_keys(flights: DataFrame) -> DataFrame:
    """Add ``flight_date`` and the scheduled departure ``hour``."""
    return flights.withColumn("flight_date", parse_flight_date("FL_DATE")).withColumn(
        "hour", scheduled_hour("CRS_DEP_TIME")
    )


def join_origin_weather(flights: DataFrame, weather: DataFrame, on: Sequence[str] = LOCAL_HOUR) -> DataFrame:
    """Left join on the hour and ORIGIN; adds ``station``, ``wx_score``."""
    wx = weather.select(*on, F.col("station").alias("ORIGIN"), F.col("wx_score").cast("tinyint").alias("wx_score"))
    return flights.join(wx, [*on, "ORIGIN"], "left").withColumn(
        "station", F.when(F.col("wx_score").isNotNull(), F.col("ORIGIN"))
    )


def join_dest_weather(flights: DataFrame, weather: DataFrame, on: Sequence[str] = LOCAL_HOUR) -> DataFrame:
    """Left join on the departure hour and DEST; adds the ``_DESTWX`` pair."""
    wx = weather.select(
        *on,
        F.col("station").alias("DEST"),
        F.col("wx_score").cast("tinyint").alias("wx_score_DESTWX"),
    )
    return flights.join(wx, [*on, "DEST"], "left").withColumn(
        "station_DESTWX", F.when(F.col("wx_score_DESTWX").isNotNull(), F.col("DEST"))
    )


def join_aircraft(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Left many-to-one join on the normalized tail; a null tail never matches.

    A missing manufacturer (no match, or null in the registry) reads ``UNKNOWN``.
    """
    lookup = aircraft.select(F.col("TAIL_NUM").alias("TAIL_STD"), "MANUFACTURER", "MODEL", "TYPECODE")
    return (
        flights.withColumn("TAIL_STD", normalize_tail("TAIL_NUM"))
        .join(lookup, "TAIL_STD", "left")
        .withColumn("MANUFACTURER", F.coalesce(F.col("MANUFACTURER"), F.lit("UNKNOWN")))
    )


def enrich_flights(
    flights: DataFrame,
    weather: DataFrame,
    aircraft: DataFrame,
    *,
    weather_broadcast_rows: int = WEATHER_BROADCAST_ROWS,
    aircraft_broadcast_rows: int = AIRCRAFT_BROADCAST_ROWS,
    keep: tuple[str, ...] = (),
    on: Sequence[str] = LOCAL_HOUR,
    weather_bound: int | None = None,
    aircraft_bound: int | None = None,
) -> DataFrame:
    """Flights with weather scores at both ends, the combined flag and aircraft.

    ``weather`` has ``station``, ``wx_score`` and the columns ``on`` that name its hour; ``aircraft`` is the
    deduplicated lookup. ``keep`` names extra flight columns to carry through.
    The ``*_bound`` arguments are proven row maxima that spare a counting job.
    """
    wx = weather.select("station", *on, "wx_score")
    wx = broadcaster(wx, weather_broadcast_rows, weather_bound)(wx)
    ac = aircraft.select(*[F.col(c) for c in ("TAIL_NUM", "MANUFACTURER", "MODEL", "TYPECODE")])
    ac = broadcaster(ac, aircraft_broadcast_rows, aircraft_bound)(ac)
    out = join_origin_weather(with_time_keys(flights), wx, on)
    out = join_dest_weather(out, wx, on)
    out = out.withColumn("bad_wx_flag", either_flag("wx_score", "wx_score_DESTWX"))
    out = join_aircraft(out, ac)
    return out.select(*ENRICHED_COLUMNS, *keep)
