"""Approximate summaries against exact values within their stated error
bounds, and the delay-risk model against its held-out base rate."""

import numpy as np
import pytest

import helpers
from aerowx.functions.columns import normalize_tail
from aerowx.plans import jobs

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def folder():
    return helpers.scale_dir(FOLDER)


def _within_rank_bounds(values: np.ndarray, est: float, f: float, slack: float = 0.01) -> bool:
    below = np.mean(values < est)
    at_or_below = np.mean(values <= est)
    return est in set(values) and below <= f + slack and at_or_below >= f - slack


def test_distinct_tails_within_five_percent(spark, folder):
    got = {r.OP_UNIQUE_CARRIER: r.distinct_tails for r in jobs.approx_distinct_tails_by_carrier(spark, folder).collect()}
    fl = jobs.ingest_flight_months(spark, folder).withColumn("t", normalize_tail("TAIL_NUM")).toPandas()
    for carrier, part in fl.groupby("OP_UNIQUE_CARRIER", dropna=False):
        exact = part.t[(part.t.notna()) & (part.t != "")].nunique()
        assert abs(got[carrier] - exact) <= 0.05 * exact, carrier


def test_arrival_quantiles_by_origin_within_rank_error(spark, folder):
    got = jobs.approx_arrival_delay_quantiles_by_origin(spark, folder).toPandas()
    fl = jobs.ingest_flight_months(spark, folder).toPandas()
    fl = fl[fl.ARR_DELAY.notna()]
    for r in got.itertuples():
        vals = fl[fl.ORIGIN == r.ORIGIN].ARR_DELAY.to_numpy()
        assert r.n == len(vals)
        for f, est in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert _within_rank_bounds(vals, est, f), (r.ORIGIN, f, est)


def test_delay_quantiles_by_weather_within_rank_error(spark, folder):
    got = jobs.approx_delay_quantiles_by_weather(spark, folder).toPandas()
    e = jobs.enrich_flights(spark, folder).select("bad_wx_flag", "ARR_DELAY").toPandas()
    e = e[e.ARR_DELAY.notna()]
    assert set(got.bad_wx_flag) == set(e.bad_wx_flag)
    for r in got.itertuples():
        vals = e[e.bad_wx_flag == r.bad_wx_flag].ARR_DELAY.to_numpy()
        assert r.n == len(vals)
        assert _within_rank_bounds(vals, r.p50, 0.5) and _within_rank_bounds(vals, r.p90, 0.9)


def test_top_routes_within_bounds(spark, folder):
    k = 20
    got = jobs.approx_top_routes(spark, folder, k=k).toPandas()
    fl = jobs.ingest_flight_months(spark, folder).select("ORIGIN", "DEST").toPandas()
    n = len(fl)
    exact = fl.fillna("\0").value_counts(["ORIGIN", "DEST"])
    kth = exact.iloc[k - 1] if len(exact) >= k else 0
    assert list(got["rank"]) == list(range(1, min(k, len(exact)) + 1))
    for r in got.itertuples():
        true = exact[(r.ORIGIN or "\0", r.DEST or "\0")]
        assert abs(r.est_rows - true) <= 0.001 * n
        assert true >= kth - 0.002 * n
    assert list(got.est_rows) == sorted(got.est_rows, reverse=True)


def test_delay_model_beats_base_rate_on_held_out_rows(spark, folder):
    m = {r.metric: r.value for r in jobs.delay_risk_classifier(spark, folder).collect()}
    assert m["holdout_auc"] > 0.5
    assert m["holdout_log_loss"] < m["holdout_base_log_loss"]
    assert m["test_rows"] > 0 and m["train_rows"] > m["test_rows"]


def test_risk_scores_are_probabilities_per_level(spark, folder):
    s = jobs.delay_risk_scores(spark, folder).toPandas()
    assert set(s.level) == {"tail", "route", "carrier"}
    assert ((s.mean_risk > 0) & (s.mean_risk < 1)).all()
    totals = s.groupby("level").rows.sum()
    assert totals["carrier"] == totals["route"]
