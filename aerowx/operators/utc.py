"""Flights on the UTC clock: true departure and arrival hours, and what follows from them.

Schedules are local and weather is UTC. With the time zone of each airport a
flight meets the weather of the hour in which it really leaves or arrives.
Hours are joined by ``utc_hour``, the number of whole hours since 1970, which
does not depend on the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowx.functions.columns import is_late, to_whole_number
from aerowx.operators.enrich import with_time_keys
from aerowx.operators.sizing import broadcaster
from aerowx.sources.archives import Month
from aerowx.sources.flights import FLIGHT_COLUMNS

HOUR = 3600
DAY = 24 * HOUR
AIRPORT_BROADCAST_ROWS = 1_000_000


def utc_hour(moment: str) -> Column:
    return F.floor(F.unix_seconds(moment) / F.lit(HOUR))


def with_departure(flights: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``flight_date``, ``hour`` and ``dep_utc``, the scheduled departure in UTC.

    ``zones`` has one row per ``iata_code`` with its ``time_zone``. ``dep_utc`` is
    null without a date, a valid hour or a known zone. A local hour that a clock
    change repeats means its first occurrence, one that it skips the hour after.
    """
    known = zones.where("time_zone is not null").select(F.col("iata_code").alias("ORIGIN"), "time_zone")
    known = broadcaster(known, AIRPORT_BROADCAST_ROWS)(known)
    wall_clock = F.timestamp_seconds(F.unix_date("flight_date") * F.lit(DAY) + F.col("hour") * F.lit(HOUR))
    minutes = to_whole_number("CRS_DEP_TIME") % 100
    moment = F.unix_seconds(F.to_utc_timestamp(wall_clock, F.col("time_zone"))) + minutes * 60
    return (
        with_time_keys(flights)
        .join(known, "ORIGIN", "left")
        .withColumn("dep_utc", F.when(F.col("hour").between(0, 23), F.timestamp_seconds(moment)))
        .drop("time_zone")
    )


def with_arrival(flights: DataFrame, block_times: DataFrame) -> DataFrame:
    """Add ``arr_utc``: ``dep_utc`` plus the route's scheduled minutes, null if either is unknown."""
    routes = block_times.select(F.col("origin").alias("ORIGIN"), F.col("dest").alias("DEST"), "block_minutes")
    routes = broadcaster(routes, AIRPORT_BROADCAST_ROWS)(routes)
    arrival = F.timestamp_seconds(F.unix_seconds("dep_utc") + F.col("block_minutes") * 60)
    return flights.join(routes, ["ORIGIN", "DEST"], "left").withColumn("arr_utc", arrival).drop("block_minutes")


def months_of(flights: DataFrame, moment: str) -> list[Month]:
    """Calendar months (UTC) in which the moments fall."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(moment) / F.lit(DAY)).cast("int"))
    months = flights.where(F.col(moment).isNotNull()).select(F.year(day).alias("y"), F.month(day).alias("m"))
    return sorted((r.y, r.m) for r in months.distinct().collect())


def arrival_weather_crosstab(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Late and other arrivals by the destination's weather in the hour of ``arr_utc``.

    A flight counts once for each weather row of its hour, and once if there is none.
    """
    wx = weather.select(F.col("station").alias("DEST"), utc_hour("ts_utc").alias("utc_hour"), "wx_score")
    late = is_late("ARR_DELAY")
    return (
        flights.select("DEST", utc_hour("arr_utc").alias("utc_hour"), "ARR_DELAY")
        .join(wx, ["DEST", "utc_hour"], "left")
        .groupBy(F.coalesce("wx_score", F.lit(0)).cast("tinyint").alias("arr_wx"))
        .agg(
            F.count_if(~late).alias("not_late"),
            F.count_if(late).alias("late"),
            F.count_if(F.col("wx_score").isNull()).alias("unmatched"),
        )
    )


def adverse_spells(weather: DataFrame, flights: DataFrame) -> DataFrame:
    """Longest runs of adverse hours per station, with the departures in them.

    An hour is adverse if any of its rows is. The window holds one row per hour
    of a station, and flights are counted per airport and hour before they join.
    """
    hours = (
        weather.where("wx_score = 1 and ts_utc is not null")
        .select("station", utc_hour("ts_utc").alias("utc_hour"))
        .distinct()
    )
    place = F.row_number().over(Window.partitionBy("station").orderBy("utc_hour"))
    departures = (
        flights.where("dep_utc is not null")
        .groupBy(F.col("ORIGIN").alias("station"), utc_hour("dep_utc").alias("utc_hour"))
        .agg(F.count(F.lit(1)).alias("flights"), F.count_if(is_late("ARR_DELAY")).alias("late"))
    )
    return (
        hours.withColumn("spell", F.col("utc_hour") - place)
        .join(departures, ["station", "utc_hour"], "left")
        .groupBy("station", "spell")
        .agg(
            F.timestamp_seconds(F.min("utc_hour") * HOUR).alias("start_utc"),
            F.timestamp_seconds(F.max("utc_hour") * HOUR).alias("end_utc"),
            F.count(F.lit(1)).alias("hours"),
            F.coalesce(F.sum("flights"), F.lit(0)).alias("flights"),
            F.coalesce(F.sum("late"), F.lit(0)).alias("late"),
        )
        .drop("spell")
    )


def aircraft_legs(enriched: DataFrame) -> DataFrame:
    """Distinct flights of known aircraft and departure, with the moment of the aircraft's previous ones.

    ``enriched`` carries ``dep_utc``. ``previous`` is the latest earlier departure
    within 24 hours; ``bad_wx_flag`` is 1 if any row of the flight has it.
    """
    before = Window.partitionBy("TAIL_STD").orderBy(F.unix_seconds("dep_utc")).rangeBetween(-DAY, -1)
    return (
        enriched.where("TAIL_STD != '' and dep_utc is not null")
        .groupBy(*FLIGHT_COLUMNS, "TAIL_STD", "dep_utc")
        .agg(F.max("bad_wx_flag").alias("bad_wx_flag"))
        .select(
            "TAIL_STD", "ORIGIN", "DEST", "dep_utc", "bad_wx_flag",
            is_late("ARR_DELAY").alias("arrived_late"), is_late("DEP_DELAY").alias("left_late"),
            F.max("dep_utc").over(before).alias("previous"),
        )
    )


def knock_on_delays(legs: DataFrame) -> DataFrame:
    """Per airport, how often aircraft that came in late also leave late.

    ``legs`` come from ``aircraft_legs``. Each flight counts once, however many
    inbound legs it has.
    """
    inbound = legs.groupBy("TAIL_STD", F.col("dep_utc").alias("previous"), F.col("DEST").alias("ORIGIN")).agg(
        F.max("arrived_late").alias("came_late"),
        F.max(F.col("arrived_late") & (F.col("bad_wx_flag") == 1)).alias("weather"),
    )
    turns = legs.select("TAIL_STD", "previous", "ORIGIN", "left_late").join(inbound, ["TAIL_STD", "previous", "ORIGIN"])
    knock_on = F.col("came_late") & F.col("left_late")
    return turns.groupBy("ORIGIN").agg(
        F.count(F.lit(1)).alias("turns"),
        F.count_if("came_late").alias("late_inbound"),
        F.count_if(knock_on).alias("knock_on"),
        F.count_if(knock_on & F.col("weather")).alias("weather_knock_on"),
        F.count_if(~F.col("came_late") & F.col("left_late")).alias("late_anyway"),
    )
