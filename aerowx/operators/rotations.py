"""What an aircraft does from flight to flight: how long it stands, and which delays it carries along."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowx.functions.columns import is_late, normalize_tail
from aerowx.operators.utc import DAY, HOUR


def _after(moment: Column, minutes: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(moment) + F.round(minutes * 60_000_000).cast("long"))


def stays(flights: DataFrame) -> DataFrame:
    """Distinct (TAIL_STD, station, arrived_utc, left_utc): an aircraft on the ground between two flights.

    ``flights`` carry ``dep_utc`` and the scheduled arrival ``arr_utc``. A stay
    lasts from the actual arrival to the aircraft's next actual departure, which
    has to be from the same airport. Flights without a tail, ``dep_utc`` or
    ``DEP_DELAY`` are left out.
    """
    flown = (
        flights.select("*", normalize_tail("TAIL_NUM").alias("TAIL_STD"))
        .where("TAIL_STD <> '' and dep_utc is not null and DEP_DELAY is not null")
        .select("TAIL_STD", "ORIGIN", "DEST", _after(F.col("dep_utc"), F.col("DEP_DELAY")).alias("left_utc"),
                _after(F.col("arr_utc"), F.col("ARR_DELAY")).alias("arrived_utc"))
        .distinct()
    )
    leaves = F.struct(F.lit(None).cast("string").alias("station"), F.col("left_utc").alias("at"))
    comes = F.struct(F.col("DEST").alias("station"), F.col("arrived_utc").alias("at"))
    events = flown.select("TAIL_STD", F.explode(F.array(leaves, comes)).alias("e")).select("TAIL_STD", "e.*").where("at is not null")
    # Latest first: a frame that begins with the partition grows row by row, one that ends with it is summed up anew for each row.
    from_now = Window.partitionBy("TAIL_STD").orderBy(F.unix_micros("at").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    following = F.min(F.when(F.col("station").isNull(), F.col("at"))).over(from_now)
    arrivals = events.withColumn("left_utc", following).where("station is not null and left_utc is not null")
    onward = flown.select("TAIL_STD", F.col("ORIGIN").alias("station"), "left_utc")
    return (
        arrivals.join(onward, ["TAIL_STD", "station", "left_utc"], "left_semi")
        .select("TAIL_STD", "station", F.col("at").alias("arrived_utc"), "left_utc").distinct()
    )


def parked_in_spells(spells: DataFrame, grounded: DataFrame) -> DataFrame:
    """Each spell of adverse weather with each stay at its airport that shares time with it, and the minutes shared.

    ``grounded`` comes from ``stays``. Both are cut at midnight, so that they meet
    in days; a pair counts in the first day that both have.
    """

    def days(start: str, stop: Column) -> Column:
        return F.sequence(F.floor(F.unix_seconds(start) / DAY), F.floor(F.unix_seconds(stop) / DAY))

    over = F.timestamp_seconds(F.unix_seconds("end_utc") + HOUR)
    bad = spells.select("station", "start_utc", over.alias("over_utc")).withColumn("day", F.explode(days("start_utc", F.col("over_utc"))))
    held = grounded.withColumn("day", F.explode(days("arrived_utc", F.col("left_utc"))))
    begin, end = F.greatest("start_utc", "arrived_utc"), F.least("over_utc", "left_utc")
    return (
        bad.join(held, ["station", "day"])
        .where((begin < end) & (F.col("day") == F.floor(F.unix_seconds(begin) / DAY)))
        .select("station", "start_utc", "TAIL_STD", "arrived_utc", "left_utc",
                ((F.unix_micros(end) - F.unix_micros(begin)) / 60_000_000).alias("minutes"))
    )


def delay_chains(enriched: DataFrame) -> DataFrame:
    """Runs of late flights of one aircraft, each going on from where the one before came in late.

    ``enriched`` carries ``dep_utc``. Of flights of one aircraft with the same
    departure only one counts as a leg. ``passed_on`` adds up the departure
    delays after the first leg.
    """
    facts = ["ORIGIN", "DEST", "ARR_DELAY", "DEP_DELAY"]
    order = F.struct(
        *[x for c in facts[:2] for x in (F.col(c).isNull(), F.col(c))], *[x for c in facts[2:] for x in (F.col(c).isNull(), -F.col(c))]
    )
    legs = (
        enriched.where("TAIL_STD <> '' and dep_utc is not null")
        .groupBy("TAIL_STD", "dep_utc", *facts).agg(F.max("bad_wx_flag").alias("bad_wx_flag"))
        .groupBy("TAIL_STD", "dep_utc").agg(F.min_by(F.struct(*facts, "bad_wx_flag"), order).alias("leg"))
        .select("TAIL_STD", "dep_utc", "leg.*")
    )
    by_tail = Window.partitionBy("TAIL_STD").orderBy("dep_utc")
    before = F.lag(F.struct("dep_utc", "DEST", "ARR_DELAY")).over(by_tail)
    goes_on = (
        (F.unix_seconds("dep_utc") - F.unix_seconds(F.col("before.dep_utc")) <= DAY) & (F.col("ORIGIN") == F.col("before.DEST"))
        & is_late(F.col("before.ARR_DELAY")) & is_late("DEP_DELAY")
    )
    return (
        legs.withColumn("before", before).withColumn("begins", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
        .withColumn("chain", F.sum("begins").over(by_tail))
        .groupBy("TAIL_STD", "chain").agg(
            F.min_by(F.struct("dep_utc", *facts, "bad_wx_flag"), "dep_utc").alias("first"),
            F.count(F.lit(1)).alias("legs"), F.max_by("DEST", "dep_utc").alias("last_dest"),
            F.sum(F.when(F.col("begins") == 0, F.col("DEP_DELAY"))).alias("passed_on"),
        )
        .where("legs > 1")
        .select(
            "TAIL_STD", F.col("first.dep_utc").alias("start_utc"), "first.ORIGIN", "first.DEST",
            F.col("first.ARR_DELAY").alias("first_delay"), F.col("first.bad_wx_flag").cast("tinyint").alias("weather_began"),
            "legs", "last_dest", "passed_on",
        )
    )
