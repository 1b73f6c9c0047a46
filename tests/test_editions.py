"""Counts of months that are stored again, and the range of a late-rate gap."""

import numpy as np
import pandas as pd
import pytest

import helpers
from aerowx.operators import confidence
from aerowx.plans import editions, jobs


def test_a_stopped_or_repeated_run_changes_nothing(spark, scratch_dir, monkeypatch):
    folder, root = helpers.scale_dir("odd"), f"{scratch_dir}/editions"
    want = jobs.apply_republished_month(spark, folder).toPandas()
    stored = editions.store_months

    def stop(df, path, months, source):
        if df.sparkSession.read.parquet(f"{root}/ledger").where("edition = 2").count():
            raise InterruptedError
        stored(df, path, months, source)

    monkeypatch.setattr(editions, "store_months", stop)
    with pytest.raises(InterruptedError):
        jobs.apply_republished_month(spark, folder, store=root)
    monkeypatch.setattr(editions, "store_months", stored)
    from aerowx.plans.study import Study

    study = Study(spark, folder)
    for _ in range(2):
        editions.store_edition(study.enriched, study.flights, root, study.months, 2)
        assert helpers.diff(editions.daily_counts(spark, root, 2).toPandas(), want) is None
    assert want["removed"].sum() > 0


def test_range_of_a_gap_is_that_of_all_resamples(spark):
    """Made-up flights of three days: all numbers of repeats up to 9 are gone through, with their probabilities."""
    days = {1: (4, 1, 2, 1), 2: (3, 0, 5, 4), 3: (6, 2, 1, 0)}  # good rows, good late, bad rows, bad late
    rows = []
    for day, (good, good_late, bad, bad_late) in days.items():
        for flag, n, late in ((0, good, good_late), (1, bad, bad_late)):
            rows += [("AA", f"2024-01-0{day}", flag, 60.0 if i < late else None) for i in range(n)]
    rows += [("BB", None, 0, 40.0), (None, "2024-01-01", 1, 50.0)]
    flights = spark.createDataFrame(rows, "carrier string, flight_date string, bad_wx_flag int, ARR_DELAY double")
    got = {r.carrier: r for r in confidence.gap_confidence(flights, "carrier").collect()}
    assert got["BB"].rate_gap is None and got["BB"].gap_low is None and got[None].gap_high is None
    weights = np.stack(np.meshgrid(*[np.arange(10)] * 3), axis=-1).reshape(-1, 3)
    chance = np.prod(np.exp(-1) / np.array([float(np.prod(np.arange(1, k + 1))) for k in range(10)])[weights], axis=1)
    gaps = confidence.rate_gaps(np.array(list(days.values())), weights)
    real = np.isfinite(gaps)
    gaps, chance = gaps[real], chance[real] / chance[real].sum()
    assert got["AA"].rate_gap == pytest.approx(5 / 8 - 3 / 13)
    for share, found in ((0.025, got["AA"].gap_low), (0.975, got["AA"].gap_high)):
        assert chance[gaps < found].sum() <= share + 0.015 and chance[gaps <= found].sum() >= share - 0.015


def test_gap_equals_the_reliability_report(spark):
    folder = helpers.scale_dir("sf0.001")
    got = jobs.carrier_gap_confidence(spark, folder).toPandas()
    want = jobs.carrier_bad_weather_reliability(spark, folder).toPandas()[["OP_UNIQUE_CARRIER", "rate_gap"]]
    assert helpers.diff(got, want) is None
    known = got.dropna()
    assert isinstance(known, pd.DataFrame) and (known.gap_low <= known.rate_gap).all() and (known.rate_gap <= known.gap_high).all()
