"""The last known weather: observations that stay in force until the next one, for a limited time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerowx.functions.columns import either_flag
from aerowx.operators.enrich import WEATHER_BROADCAST_ROWS
from aerowx.operators.sizing import broadcaster
from aerowx.operators.utc import utc_hour
from aerowx.sources.flights import FLIGHT_COLUMNS


def hours_in_force(observed: DataFrame, max_age_hours: int) -> DataFrame:
    """(station, utc_hour, wx_score, age): the latest observation for each hour that it may stand for.

    ``observed`` has one row per ``station`` and ``ts_utc``. An observation holds
    in its own hour and the ``max_age_hours`` after it, or until the next one. No
    hour has two rows, so a join on it keeps the number of flights. The window
    holds one row per hour of a station.
    """
    seen = observed.select("station", utc_hour("ts_utc").alias("since"), "wx_score")
    following = F.lead("since").over(Window.partitionBy("station").orderBy("since"))
    last = F.least(F.col("since") + max_age_hours, F.coalesce(following - 1, F.col("since") + max_age_hours))
    return seen.withColumn("last", last).withColumn("utc_hour", F.explode(F.sequence("since", "last"))).select(
        "station", "utc_hour", "wx_score", (F.col("utc_hour") - F.col("since")).cast("int").alias("age")
    )


def enrich_with_last_known(departures: DataFrame, observed: DataFrame, max_age_hours: int = 3) -> DataFrame:
    """Flights with the last known score at both ends in the hour of ``dep_utc``, and its age in hours.

    One row per flight; score and age are null where nothing recent enough is known.
    """
    known = hours_in_force(observed, max_age_hours)
    known = broadcaster(known, WEATHER_BROADCAST_ROWS)(known)
    out = departures.withColumn("utc_hour", utc_hour("dep_utc"))
    for end, suffix in (("ORIGIN", ""), ("DEST", "_DESTWX")):
        score, age = F.col("wx_score").cast("tinyint"), F.col("age").alias(f"wx_age_hours{suffix}")
        at_end = known.select(F.col("station").alias(end), "utc_hour", score.alias(f"wx_score{suffix}"), age)
        out = out.join(at_end, [end, "utc_hour"], "left")
    return out.select(
        *FLIGHT_COLUMNS, "dep_utc", "wx_score", "wx_age_hours", "wx_score_DESTWX", "wx_age_hours_DESTWX",
        either_flag("wx_score", "wx_score_DESTWX").alias("bad_wx_flag"),
    )
