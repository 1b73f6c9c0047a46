"""Steps whose cost must not grow faster than their input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aerowx.operators import features, rotations, sizing
from aerowx.plans.storage import open_partitions


def test_stays_are_found_without_frames_that_end_with_the_partition(spark, capsys):
    flights = spark.createDataFrame([], "TAIL_NUM string, ORIGIN string, DEST string, dep_utc timestamp, arr_utc timestamp, DEP_DELAY double, ARR_DELAY double")
    rotations.stays(flights).explain()
    plan = capsys.readouterr().out.lower()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


def test_months_side_by_side_in_a_task_are_written_apart(spark, scratch_dir):
    rows = spark.range(0, 100, 1, 1).withColumn("month", F.col("id") % 12)
    with open_partitions(spark):
        rows.write.partitionBy("month").parquet(f"{scratch_dir}/months")
    stored = spark.read.parquet(f"{scratch_dir}/months")
    assert sorted(map(tuple, stored.select("id", "month").collect())) == [(i, i % 12) for i in range(100)]


def test_cached_rows_are_dealt_to_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", 10)
    rows = spark.range(0, 100, 1, 1)
    held = sizing.in_bounded_tasks(rows, rows)
    assert held.rdd.getNumPartitions() == 10 and held.count() == 100
    held.unpersist()


@pytest.mark.parametrize(("limit", "join"), [(features.RATES_BROADCAST_ROWS, "BroadcastHashJoin"), (0, "ShuffledHashJoin")])
def test_flights_meet_late_rates_without_being_sorted(spark, monkeypatch, capsys, limit, join):
    monkeypatch.setattr(features, "RATES_BROADCAST_ROWS", limit)
    day = "date'2024-01-01' + cast(id as int)"
    flights = spark.range(3).selectExpr(
        "2024 year", "1 month", f"{day} flight_date", "8 hour", "'C' OP_UNIQUE_CARRIER", "'N1' TAIL_STD", "'AAA' ORIGIN", "'BBB' DEST",
        "'M' MANUFACTURER", "cast(null as string) MODEL", "0 wx_score", "0 wx_score_DESTWX", "0 bad_wx_flag", "if(id = 0, 60.0, 0.0) ARR_DELAY",
    )
    out = features.delay_features(flights)
    out.explain()
    plan = capsys.readouterr().out
    assert plan.count(f"{join} [") == 3 and "SortMergeJoin" not in plan
    rates = [tuple(r) for r in out.orderBy("flight_date").select(*features.RATES).collect()]
    assert rates == [(None,) * 3, (1.0,) * 3, (0.5,) * 3]
