"""Data-quality checks on flight archives, weather files and joins.

These report what the enrichment silently tolerates: unreadable dates and
schedules, missing tails, repeated rows, late-filed rows, gaps and repeats in
weather records, and the row multiplication that repeated weather hours cause.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowx.functions.columns import normalize_tail, parse_flight_date, strip_space, to_number
from aerowx.plans.storage import settled
from aerowx.sources.flights import FLIGHT_COLUMNS


def unreadable_date() -> Column:
    return parse_flight_date("FL_DATE").isNull()


def unreadable_schedule() -> Column:
    return to_number("CRS_DEP_TIME").isNull()


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (strip_space(c) == "")


def missing_airport() -> Column:
    return _blank("ORIGIN") | _blank("DEST")


def flight_validation_report(canonical: DataFrame) -> DataFrame:
    """Per archive: rows, unreadable dates/schedules, missing tails and delays,
    and repeated rows (rows minus distinct rows over all canonical columns).

    Two aggregation levels: first per distinct row (nulls compare equal), then
    per archive. The first is combined map-side, so repeats of one hot row
    shrink before the shuffle.
    """
    no_tail = _blank("TAIL_NUM")
    per_row = canonical.groupBy(*FLIGHT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    flagged = per_row.select(
        "source_file",
        "n",
        F.when(unreadable_date(), F.col("n")).otherwise(0).alias("bd"),
        F.when(unreadable_schedule(), F.col("n")).otherwise(0).alias("bs"),
        F.when(no_tail, F.col("n")).otherwise(0).alias("nt"),
        F.when(F.col("ARR_DELAY").isNull(), F.col("n")).otherwise(0).alias("na"),
    )
    return flagged.groupBy("source_file").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum("bd").cast("bigint").alias("bad_date"),
        F.sum("bs").cast("bigint").alias("bad_schedule"),
        F.sum("nt").cast("bigint").alias("no_tail"),
        F.sum("na").cast("bigint").alias("no_arr_delay"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    )


def duplicate_flight_rows(canonical: DataFrame) -> DataFrame:
    """Canonical rows occurring more than once, with their number of copies."""
    return (
        canonical.groupBy(*FLIGHT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def quarantine_reason() -> Column:
    """First failing check: 'date', then 'schedule', then 'airport'; else null."""
    return (
        F.when(unreadable_date(), F.lit("date"))
        .when(unreadable_schedule(), F.lit("schedule"))
        .when(missing_airport(), F.lit("airport"))
    )


def with_quarantine_reason(flights: DataFrame) -> DataFrame:
    return flights.withColumn("reason", quarantine_reason())


def late_archive_rows(flights: DataFrame) -> DataFrame:
    """Rows filed in an archive of another month than their flight date."""
    d = parse_flight_date("FL_DATE")
    return (
        flights.select("year", "month", F.year(d).alias("flight_year"), F.month(d).alias("flight_month"))
        .filter(
            F.col("flight_year").isNotNull()
            & ((F.col("flight_year") != F.col("year")) | (F.col("flight_month") != F.col("month")))
        )
        .groupBy("year", "month", "flight_year", "flight_month")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def unmatched_tails_report(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Per carrier: rows with no tail, with a tail missing from the lookup, matched."""
    tails = aircraft.select(F.col("TAIL_NUM").alias("TAIL_STD"), F.lit(True).alias("_hit"))
    t = flights.groupBy("OP_UNIQUE_CARRIER", normalize_tail("TAIL_NUM").alias("TAIL_STD")).agg(F.count("*").alias("_n"))
    joined = t.join(tails, "TAIL_STD", "left")
    rows = lambda test: F.sum(F.when(test, F.col("_n")).otherwise(0))
    none = F.col("TAIL_STD").isNull() | (F.col("TAIL_STD") == "")
    return joined.groupBy("OP_UNIQUE_CARRIER").agg(
        F.sum("_n").alias("rows"),
        rows(none).alias("no_tail"),
        rows(~none & F.col("_hit").isNull()).alias("unmatched"),
        rows(~none & F.col("_hit").isNotNull()).alias("matched"),
    )


# ---------------------------------------------------------------- weather ---


def _ym(df: DataFrame) -> DataFrame:
    """Adds the UTC year and month; the date of a row is in UTC whatever the session's time zone."""
    return df.withColumn("year", F.year("flight_date")).withColumn("month", F.month("flight_date"))


def station_month_weather_summary(scored: DataFrame) -> DataFrame:
    """Per station and UTC month: rows, distinct hours, missing and adverse hours.

    Rows are first reduced to one per station hour (combined map-side), then
    summed per month, so no distinct set is held per group.
    """
    per_hour = (
        _ym(scored.filter(F.col("ts_utc").isNotNull()))
        .groupBy("USAF", "WBAN", "year", "month", "ts_utc")
        .agg(F.count(F.lit(1)).alias("n"), F.max("wx_score").alias("bad"))
    )
    days = F.day(F.last_day(F.make_date("year", "month", F.lit(1))))
    return (
        per_hour.groupBy("USAF", "WBAN", "year", "month")
        .agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("observed_hours"),
            F.count_if(F.col("bad") == 1).alias("bad_hours"),
        )
        .withColumn("missing_hours", (days * 24 - F.col("observed_hours")).cast("bigint"))
        .select("USAF", "WBAN", "year", "month", "rows", "observed_hours", "missing_hours", "bad_hours")
    )


def weather_coverage_gaps(scored: DataFrame) -> DataFrame:
    """Station days (UTC) with fewer than 24 distinct observed hours."""
    per_hour = (
        scored.filter(F.col("flight_date").isNotNull())
        .select("USAF", "WBAN", "flight_date", "hour")
        .distinct()
    )
    return (
        per_hour.groupBy("USAF", "WBAN", "flight_date")
        .agg(F.count(F.lit(1)).cast("int").alias("observed_hours"))
        .withColumn("missing_hours", (F.lit(24) - F.col("observed_hours")).cast("int"))
        .filter(F.col("missing_hours") > 0)
    )


def duplicate_weather_hours(scored: DataFrame) -> DataFrame:
    """Station hours with several rows and whether their scores disagree."""
    return (
        scored.filter(F.col("ts_utc").isNotNull())
        .groupBy("USAF", "WBAN", "ts_utc")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("wx_score").alias("lo"),
            F.max("wx_score").alias("hi"),
        )
        .filter(F.col("rows") > 1)
        .select(
            "USAF",
            "WBAN",
            "ts_utc",
            "rows",
            (F.when(F.col("lo") == F.col("hi"), 1).otherwise(2)).cast("int").alias("distinct_scores"),
        )
    )


def weather_cause_breakdown(scored: DataFrame) -> DataFrame:
    return (
        _ym(scored.filter(F.col("ts_utc").isNotNull()))
        .groupBy("USAF", "WBAN", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("wind_kt") > 30).alias("wind_rows"),
            F.count_if(F.col("precip_1hr") > 0).alias("precip_rows"),
            F.count_if(F.col("sky_code") >= 8).alias("sky_rows"),
            F.count_if(F.col("wx_score") == 1).alias("bad_rows"),
        )
    )


def weather_rule_comparison(scored_both: DataFrame) -> DataFrame:
    """Current against legacy rule per station and month.

    Takes rows carrying both ``wx_score`` and ``wx_score_legacy`` (one parse of
    each line computes both, so the two scores never need a join).
    """
    cur = F.col("wx_score") == 1
    leg = F.col("wx_score_legacy") == 1
    return (
        _ym(scored_both.filter(F.col("ts_utc").isNotNull()))
        .groupBy("USAF", "WBAN", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(cur).alias("current_bad"),
            F.count_if(leg).alias("legacy_bad"),
            F.count_if(cur & leg).alias("both_bad"),
        )
    )


def to_observation_sequence(scored: DataFrame, partitions: int | None = None) -> DataFrame:
    """Number each station's rows from 1 in time order (then file, then line).

    The sort key ends in (file_name, line_no), which is unique, so range
    partitioning on it spreads even one station hour with very many copies
    over several tasks; no group is gathered in one task. Within a sorted
    partition, ``monotonically_increasing_id`` counts up in key order, so a
    row's position is its id minus the first id of its station in that
    partition, plus the rows of that station in earlier partitions (a running
    sum over a small table of per-partition counts). Both sides read the sorted
    rows from one checkpoint, since a second sort might cut the ranges elsewhere.
    Rows without a valid time sort first.
    """
    keys = [
        F.col("USAF").asc_nulls_first(),
        F.col("WBAN").asc_nulls_first(),
        F.col("ts_utc").asc_nulls_first(),
        F.col("file_name").asc_nulls_first(),
        F.col("line_no").asc_nulls_first(),
    ]
    n = partitions or int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = settled(
        scored.select("file_name", "line_no", "USAF", "WBAN", "ts_utc")
        .repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_id"))
    )
    station = ["USAF", "WBAN"]
    blocks = ordered.groupBy("_pid", *station).agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy(*station).orderBy("_pid")
    blocks = blocks.select(
        F.col("_pid").alias("_bpid"),
        F.col("USAF").alias("_busaf"),
        F.col("WBAN").alias("_bwban"),
        "_first",
        (F.sum("_n").over(earlier) - F.col("_n")).alias("_before"),
    )
    cond = (
        (F.col("_pid") == F.col("_bpid"))
        & F.col("USAF").eqNullSafe(F.col("_busaf"))
        & F.col("WBAN").eqNullSafe(F.col("_bwban"))
    )
    blocks = F.broadcast(blocks) if n <= 100_000 else blocks
    return ordered.join(blocks, cond, "inner").select(
        "file_name",
        "line_no",
        "USAF",
        "WBAN",
        "ts_utc",
        (F.col("_before") + F.col("_id") - F.col("_first") + F.lit(1)).cast("bigint").alias("seq"),
    )
