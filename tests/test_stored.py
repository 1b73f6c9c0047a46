"""Stored tables: partition replacement, resumable backfill, reuse of the
aircraft lookup, and the valid/quarantined split."""

import pytest
from pyspark.sql import functions as F

import helpers
from aerowx.operators import weather as wx
from aerowx.plans import duckdb_sql, jobs
from aerowx.plans.station_hours import latest_lines, merge_station_hours
from aerowx.plans.storage import store_months, store_root
from aerowx.sources.archives import MissingArchiveError

SMALL = "sf0.001"


@pytest.fixture(scope="module")
def folder():
    return helpers.scale_dir(SMALL)


def test_enrich_replaces_only_its_month(spark, folder):
    path = f"{store_root(spark, folder)}/enriched"
    jobs.enrich_flights(spark, folder)
    before = spark.read.parquet(path).groupBy("year", "month").count().collect()
    jobs.enrich_flights(spark, folder, [(2024, 2)])
    after = spark.read.parquet(path).groupBy("year", "month").count().collect()
    assert sorted(before) == sorted(after)


def test_enrich_fails_on_month_without_archive(spark, folder):
    with pytest.raises(MissingArchiveError) as err:
        jobs.enrich_flights(spark, folder, [(2023, 11)])
    assert "2023-11" in str(err.value)


def test_backfill_resumes_without_loss_or_repeats(spark, folder, scratch_dir):
    con = helpers.duckdb_views(folder)
    want = con.execute(duckdb_sql.ENRICH_FLIGHTS).fetchdf()
    months = [(2023, 12), (2024, 1), (2024, 2)]
    # A first run that stopped after one month.
    jobs.backfill_enriched_history(spark, folder, months[:1], store=scratch_dir)
    # A partly written month left behind by a crash: stray rows that the
    # restart must replace, not append to.
    stray = spark.read.parquet(f"{scratch_dir}/enriched_history").filter(F.col("month") == 12).limit(5)
    stray.withColumn("month", F.lit(1)).write.mode("append").partitionBy("year", "month").parquet(
        f"{scratch_dir}/enriched_history"
    )
    got = jobs.backfill_enriched_history(spark, folder, months, store=scratch_dir).toPandas()
    assert helpers.diff(got, want) is None
    again = jobs.backfill_enriched_history(spark, folder, months, store=scratch_dir, redo=True).toPandas()
    assert helpers.diff(again, want) is None


def test_backfill_keeps_months_not_requested(spark, folder, scratch_dir):
    jobs.backfill_enriched_history(spark, folder, [(2023, 12)], store=scratch_dir)
    jobs.backfill_enriched_history(spark, folder, [(2024, 2)], store=scratch_dir)
    stored = spark.read.parquet(f"{scratch_dir}/enriched_history")
    assert {(r.year, r.month) for r in stored.select("year", "month").distinct().collect()} == {(2023, 12), (2024, 2)}


def test_aircraft_lookup_is_stored_once_and_reused(spark, folder):
    first = jobs.build_aircraft_lookup(spark, folder, refresh=True)
    files, rows = set(first.inputFiles()), first.count()
    second = jobs.build_aircraft_lookup(spark, folder)
    assert set(second.inputFiles()) == files
    third = jobs.build_aircraft_lookup(spark, folder, refresh=True)
    assert third.count() == rows


def test_quarantine_and_valid_rows_add_up(spark, folder):
    bad = jobs.quarantine_invalid_flights(spark, folder)
    stored = spark.read.parquet(f"{store_root(spark, folder)}/flights_checked")
    total = jobs.ingest_flight_months(spark, folder).count()
    assert stored.count() == total
    assert stored.filter(F.col("status") == "valid").count() + bad.count() == total
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= {"date", "schedule", "airport"}


def test_backfill_in_pieces_equals_one_run(spark, folder, scratch_dir):
    want = helpers.duckdb_views(folder).execute(duckdb_sql.ENRICH_FLIGHTS).fetchdf()
    jobs.backfill_enriched_history(spark, folder, [(2024, 2)], store=scratch_dir)
    jobs.backfill_enriched_history(spark, folder, [(2024, 1)], store=scratch_dir)
    got = jobs.backfill_enriched_history(spark, folder, store=scratch_dir)
    assert helpers.diff(got.toPandas(), want) is None


def test_month_that_lost_its_rows_is_stored_empty(spark, scratch_dir):
    months = [(2024, 1), (2024, 2)]
    rows = spark.createDataFrame([(1, 2024, 1), (2, 2024, 2)], "x int, year int, month int")
    store_months(rows, scratch_dir + "/t", months, rows)
    fewer = rows.where("month = 1")
    store_months(fewer, scratch_dir + "/t", months, fewer)
    assert [r.x for r in spark.read.parquet(scratch_dir + "/t").collect()] == [1]


def test_store_of_a_uri_folder_does_not_depend_on_the_working_directory(spark, tmp_path, monkeypatch):
    here = store_root(spark, "s3://bucket/study")
    monkeypatch.chdir(tmp_path)
    assert store_root(spark, "s3://bucket/study/") == here


def test_enrichment_without_broadcast_equals_reference(spark, folder):
    from aerowx.operators import enrich as en
    from aerowx.plans.study import Study

    study = Study(spark, folder)
    out = en.enrich_flights(study.flights, study.weather, study.aircraft, weather_broadcast_rows=0,
                            aircraft_broadcast_rows=0)
    want = helpers.duckdb_views(folder).execute(duckdb_sql.ENRICH_FLIGHTS).fetchdf()
    assert helpers.diff(out.toPandas(), want) is None


def test_weather_corrections_merge_in_any_order(spark, folder, scratch_dir):
    lines = spark.read.parquet(f"{folder}/isd_lines.parquet")
    scored = wx.score_weather(lines).where("USAF % 4 = 0")
    want = latest_lines(scored).toPandas()
    path = f"{scratch_dir}/hours"
    for part in (2, 0, 1, 0):  # later lines first, and one part twice
        table = merge_station_hours(spark, scored.where(F.pmod("line_no", F.lit(3)) == part), path)
    assert len(want) > 0
    assert helpers.diff(table.toPandas(), want) is None
