"""Delay and weather summaries over enriched flight rows.

All of these are single ``groupBy`` aggregations: Spark combines them map-side
before the shuffle, so a hot airport or carrier costs one partial row per
task, not a skewed reduce partition. Every enriched row counts, including the
extra rows that repeated weather hours create.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowx.functions.columns import is_late, parse_flight_date, ratio


def _late() -> Column:
    return is_late(F.col("ARR_DELAY"))


def _bad() -> Column:
    return F.col("bad_wx_flag") == 1


def delay_crosstab(enriched: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Late (> 30 min) and other arrivals per adverse-weather flag.

    ``by`` adds grouping columns (airport, route, carrier, aircraft model...).
    With grouping columns, ``late_rate`` is added.
    """
    keys = [*by, "bad_wx_flag"]
    out = enriched.groupBy(*keys).agg(
        F.count_if(~_late()).alias("not_late"),
        F.count_if(_late()).alias("late"),
    )
    if by:
        out = out.withColumn("late_rate", ratio(F.col("late"), F.col("late") + F.col("not_late")))
    return out


def delays_with_subtotals(enriched: DataFrame) -> DataFrame:
    """Late and other arrivals by weather for every month, carrier and departure airport, with all subtotals.

    ``all_months``, ``all_carriers`` and ``all_origins`` say what a row sums up, so
    a missing value in the data never looks like a total. Rows are counted once,
    at the finest level; the other levels add up those counts.
    """
    good = F.col("bad_wx_flag") == 0
    counts = {"good_not_late": good & ~_late(), "good_late": good & _late(), "bad_not_late": _bad() & ~_late(), "bad_late": _bad() & _late()}
    parts = enriched.groupBy("year", "month", "OP_UNIQUE_CARRIER", "ORIGIN").agg(*[F.count_if(c).alias(n) for n, c in counts.items()])
    levels = {"all_months": "archive_month", "all_carriers": "OP_UNIQUE_CARRIER", "all_origins": "ORIGIN"}
    return (
        parts.withColumn("archive_month", F.struct("year", "month")).cube(*levels.values())
        .agg(*[(F.grouping(c) == 1).alias(n) for n, c in levels.items()], *[F.sum(n).alias(n) for n in counts])
        .select(*levels, "archive_month.year", "archive_month.month", "OP_UNIQUE_CARRIER", "ORIGIN", *counts)
    )


def weather_delay_cost(enriched: DataFrame) -> DataFrame:
    """Arrival delay of flights in adverse weather beyond the mean of the same route and hour in good weather, per ORIGIN.

    Flights without a counterpart in good weather count as ``adverse`` only.
    """
    good = F.col("bad_wx_flag") == 0
    hours = enriched.where("ARR_DELAY is not null").groupBy("ORIGIN", "DEST", "hour").agg(
        F.count_if(_bad()).alias("adverse"), F.sum(F.when(_bad(), F.col("ARR_DELAY"))).alias("delay"),
        F.avg(F.when(good, F.col("ARR_DELAY"))).alias("usual"),
    )
    compared = F.when(F.col("usual").isNotNull(), F.col("adverse"))
    return (
        hours.where("adverse > 0").groupBy("ORIGIN").agg(
            F.sum("adverse").alias("adverse"), F.coalesce(F.sum(compared), F.lit(0)).alias("compared"),
            F.sum(F.col("delay") - F.col("adverse") * F.col("usual")).alias("extra_minutes"),
        )
        .withColumn("extra_per_flight", ratio(F.col("extra_minutes"), F.col("compared")))
    )


def delays_by_month(enriched: DataFrame) -> DataFrame:
    """Late and other arrivals per archive month and adverse-weather flag, and
    how many of these rows have an aircraft that no registry knows."""
    return enriched.groupBy("year", "month", "bad_wx_flag").agg(
        F.count_if(~_late()).alias("not_late"),
        F.count_if(_late()).alias("late"),
        F.count_if(F.col("MANUFACTURER") == "UNKNOWN").alias("unknown_aircraft"),
    )


def bad_weather_share(enriched: DataFrame) -> DataFrame:
    """Row count, adverse rows and their share in percent (null for no rows)."""
    return enriched.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_bad()).alias("bad_rows"),
    ).select("rows", "bad_rows", (F.lit(100.0) * ratio(F.col("bad_rows"), F.col("rows"))).alias("bad_share_pct"))


def bad_weather_share_by(enriched: DataFrame, by: Sequence[str]) -> DataFrame:
    return enriched.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_bad()).alias("bad_rows"),
    ).withColumn("bad_share_pct", F.lit(100.0) * ratio(F.col("bad_rows"), F.col("rows")))


def reliability_gap(enriched: DataFrame, key: str) -> DataFrame:
    """Late rates in good and in adverse weather per key, and their gap."""
    good = F.col("bad_wx_flag") == 0
    out = enriched.groupBy(key).agg(
        F.count_if(good).alias("rows_good"),
        F.count_if(good & _late()).alias("late_good"),
        F.count_if(_bad()).alias("rows_bad"),
        F.count_if(_bad() & _late()).alias("late_bad"),
    )
    return (
        out.withColumn("late_rate_good", ratio(F.col("late_good"), F.col("rows_good")))
        .withColumn("late_rate_bad", ratio(F.col("late_bad"), F.col("rows_bad")))
        .withColumn("rate_gap", F.col("late_rate_bad") - F.col("late_rate_good"))
    )


def models_in_bad_weather(enriched: DataFrame) -> DataFrame:
    """Manufacturer and model pairs ranked by adverse-weather rows.

    The ranking window has no partition key; it runs over the aggregated
    pairs, one row per aircraft model, whose number is bounded by the
    registry's model list rather than by the flight volume.
    """
    agg = enriched.groupBy("MANUFACTURER", "MODEL").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_bad()).alias("bad_rows"),
    )
    w = Window.orderBy(F.desc("bad_rows"))
    return agg.select(
        "MANUFACTURER",
        "MODEL",
        "rows",
        "bad_rows",
        ratio(F.col("bad_rows"), F.col("rows")).alias("bad_share"),
        F.rank().over(w).cast("int").alias("rank"),
    )


def airport_hour_impact(enriched: DataFrame) -> DataFrame:
    bad = _bad()
    return enriched.groupBy("ORIGIN", "hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(bad).alias("bad_rows"),
        F.count_if(bad & _late()).alias("late_bad"),
    ).withColumn("late_rate_bad", ratio(F.col("late_bad"), F.col("bad_rows")))


def route_delay_risk(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("ORIGIN", "DEST").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_late()).alias("late"),
        F.avg("ARR_DELAY").alias("mean_arr_delay"),
        F.count_if(_bad()).alias("bad_rows"),
    ).select(
        "ORIGIN",
        "DEST",
        "rows",
        "late",
        ratio(F.col("late"), F.col("rows")).alias("late_rate"),
        "mean_arr_delay",
        ratio(F.col("bad_rows"), F.col("rows")).alias("bad_share"),
    )


def late_rate_by_hour(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("hour", "bad_wx_flag").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_late()).alias("late"),
    ).withColumn("late_rate", ratio(F.col("late"), F.col("rows")))


def origin_dest_matrix(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("wx_score", "wx_score_DESTWX").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_late()).alias("late"),
    )


def daily_airport_summary(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("ORIGIN", "flight_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_late()).alias("late"),
        F.count_if(_bad()).alias("bad_rows"),
        F.avg("ARR_DELAY").alias("mean_arr_delay"),
    )


def cancellation_rate(enriched: DataFrame, cancelled: str = "CANCELLED") -> DataFrame:
    """Cancelled share per adverse-weather flag (cancel value read as number 1)."""
    flag = F.col(cancelled).try_cast("double") == 1
    return enriched.groupBy("bad_wx_flag").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(flag).alias("cancelled"),
    ).withColumn("cancel_rate", ratio(F.col("cancelled"), F.col("rows")))


def compare_archives(flights: DataFrame, paths: dict[str, list[str]]) -> DataFrame:
    """Rows and late arrivals of each kind of archive by month, day and departure airport.

    ``paths`` names the archives of each kind. A kind without rows in a group has 0 there.
    """
    kinds = {kind.lower(): F.col("source_file").isin(names) for kind, names in paths.items()}
    return flights.groupBy("year", "month", parse_flight_date("FL_DATE").alias("flight_date"), "ORIGIN").agg(
        *[F.count_if(match).alias(f"{kind}_rows") for kind, match in kinds.items()],
        *[F.count_if(match & _late()).alias(f"{kind}_late") for kind, match in kinds.items()],
    )


def monthly_delay_report(enriched_month: DataFrame, airport: str | None, year: int, month: int) -> DataFrame:
    """Crosstab of one month with flights per flag and the month's adverse share.

    The share comes from a window over the per-flag rows (at most two), so it
    is computed by the same scan as the crosstab.
    """
    per_flag = enriched_month.groupBy("bad_wx_flag").agg(
        F.count_if(~_late()).alias("not_late"),
        F.count_if(_late()).alias("late"),
    )
    total = F.sum(F.col("not_late") + F.col("late")).over(Window.partitionBy())
    bad = F.sum(F.when(F.col("bad_wx_flag") == 1, F.col("not_late") + F.col("late")).otherwise(0)).over(
        Window.partitionBy()
    )
    return per_flag.select(
        F.lit(airport).cast("string").alias("airport"),
        F.lit(year).cast("int").alias("year"),
        F.lit(month).cast("int").alias("month"),
        "bad_wx_flag",
        "not_late",
        "late",
        (F.col("not_late") + F.col("late")).alias("flights"),
        (F.lit(100.0) * bad / total).alias("bad_share_pct"),
    )


def late_rate_by_weather_cause(flights: DataFrame, causes: DataFrame) -> DataFrame:
    """Late rate by which tests made the origin hour adverse.

    ``flights`` carry ``flight_date`` and ``hour``; ``causes`` is origin-side
    weather with ``wind_bad``, ``precip_bad`` and ``sky_bad``. Flights with no
    matching weather form the group where all three are null; repeated
    weather hours multiply flights as in the enrichment.
    """
    wx = causes.select(
        "flight_date", "hour", F.col("station").alias("ORIGIN"), "wind_bad", "precip_bad", "sky_bad"
    )
    joined = flights.join(wx, ["flight_date", "hour", "ORIGIN"], "left")
    return joined.groupBy("wind_bad", "precip_bad", "sky_bad").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_late()).alias("late"),
    ).withColumn("late_rate", ratio(F.col("late"), F.col("rows")))
