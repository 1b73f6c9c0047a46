"""Airport look-ups: exact nearest airports against brute force, fuzzy
candidates against an all-pairs computation of the same score, picks."""

import math
import os
import re

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import helpers
from aerowx.operators import airports as ap
from aerowx.plans import jobs


def _geo_rows():
    # Invented airports on a grid around the globe, with a shared code.
    rows = []
    for i, lat in enumerate(range(-80, 81, 20)):
        for j, lon in enumerate(range(-170, 171, 40)):
            rows.append((f"A{i:02d}{j:02d}", "large_airport", f"Field {i}-{j}", f"City {i} {j}", "ZZ",
                         "ZZZ" if (i, j) == (0, 0) else f"{chr(65 + i)}{chr(65 + j)}X", f"{lon}.5, {lat}.25"))
    return rows


def _geo(spark):
    df = spark.createDataFrame(
        _geo_rows(), "ident string, type string, name string, municipality string, iso_country string, "
        "iata_code string, coordinates string")
    return ap.build_airport_geo(df)


def _haversine(a, b, c, d, r=6371.0088):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * r * math.asin(math.sqrt(min(1.0, h)))


def test_nearest_airports_match_brute_force(spark):
    geo = _geo(spark)
    # Invented look-up points, including poles, the date line and empty ocean.
    pts = [(1, 0.0, 0.0), (2, 89.9, 10.0), (3, -89.0, -179.0), (4, 10.0, 179.9), (5, 45.0, -100.0), (6, None, 5.0)]
    q = spark.createDataFrame(pts, "query_id long, lat double, lon double")
    got = ap.nearest_airports_to_point(q, geo, k=4).orderBy("query_id", "rank").collect()
    g = geo.toPandas()
    want = []
    for qid, lat, lon in pts:
        if lat is None:
            continue
        d = sorted((_haversine(lat, lon, r.latitude, r.longitude), r.ident) for r in g.itertuples())[:4]
        want += [(qid, i + 1, ident, round(km, 6)) for i, (km, ident) in enumerate(d)]
    assert [(r.query_id, r.rank, r.ident, round(r.distance_km, 6)) for r in got] == want


def _grams(s):
    p = "  " + s + " "
    return {p[i:i + 3] for i in range(len(p) - 2)}


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _sorted_words(s):
    return " ".join(sorted(w for w in re.split(r"\s+", s) if w))


def _score(q, c):
    shared = len(_grams(q) & _grams(c))
    edit = 1 - _lev(q, c) / max(len(q), len(c))
    a, b = _sorted_words(q), _sorted_words(c)
    reordered = 0.95 * (1 - _lev(a, b) / max(len(a), len(b)))
    return 100 * max(edit, reordered, 0.9 * shared / len(_grams(q)))


def test_word_order_scores_high(spark):
    geo = _geo(spark)
    q = spark.createDataFrame([(1, "2 0 city", None, None, None)],
                              "query_id long, query string, pick int, lat double, lon double")
    top = ap.top_airport_matches(q, geo, k=1).first()
    assert top.municipality == "City 0 2" and top.score == pytest.approx(95.0)


def test_fuzzy_candidates_equal_all_pairs_scoring(spark):
    folder = helpers.scale_dir("sf0.01")
    got = jobs.fuzzy_airport_candidates(spark, folder, limit=100_000).toPandas()
    codes = pq.read_table(os.path.join(folder, "airport_codes.parquet")).to_pandas()
    queries = pq.read_table(os.path.join(folder, "airport_queries.parquet")).to_pandas()
    geo = jobs.build_airport_geo(spark, folder).toPandas()
    cities = {c.strip().lower() for c in geo.municipality.dropna()}
    want = {}
    for q in {q.strip().lower() for q in queries["query"]}:
        if not q:
            continue
        for c in cities:
            want[(q, c)] = round(_score(q, c), 6)
    have = {(r.text, r.municipality.strip().lower()): round(r.score, 6) for r in got.itertuples()}
    assert have == want
    assert len(codes) > 0


def test_pick_invalid_gives_null_and_default_is_first(spark):
    geo = _geo(spark)
    # Invented look-ups against the invented grid above.
    q = spark.createDataFrame(
        [(1, "city 0 0", None, None, None), (2, "city 0 0", 2, None, None), (3, "city 0 0", 0, None, None),
         (4, "city 0 0", 99, None, None), (5, "JFK", 3, None, None)],
        "query_id long, query string, pick int, lat double, lon double")
    top = {(r.query_id, r.rank): r.iata_code for r in ap.top_airport_matches(q, geo).collect()}
    res = {r.query_id: r.iata_code for r in ap.resolve_airports(q, geo).collect()}
    assert res[1] == top[(1, 1)] == "ZZZ"
    assert res[2] == top[(2, 2)]
    assert res[3] == top[(3, 1)] and res[4] is None
    picked = {r.query_id: r.picked_rank for r in ap.pick_airport_match(q, geo).collect()}
    assert picked == {1: 1, 2: 2, 3: 1, 4: None}
    assert res[5] == "JFK"


@pytest.mark.parametrize(
    "token,kind,code",
    [("jfk", "iata", "JFK"), ("KJFK", "icao", "JFK"), ("EGLL", "icao", "EGLL"), ("Kona", "icao", "ONA"),
     ("Reno", "icao", "RENO"), ("new york", "text", None), ("K1V4", "text", None), ("  lax ", "iata", "LAX"),
     ("", "text", None), ("Zürich", "text", None), ("Köln", "icao", "KÖLN".replace("K", "", 1))],
)
def test_token_kinds(spark, token, kind, code):
    q = spark.createDataFrame([(1, token)], "query_id long, query string")
    r = ap.classify_airport_tokens(q).first()
    assert (r.kind, r.code) == (kind, code)


def test_split_coordinates_keeps_every_row(spark):
    folder = helpers.scale_dir("odd")
    assert jobs.split_airport_coordinates(spark, folder).count() == pd.read_parquet(
        os.path.join(folder, "airport_codes.parquet")).shape[0]


def test_nearest_matches_rank_the_shortlist_by_distance(spark):
    geo = _geo(spark)
    # An invented look-up next to one of the invented airports.
    spot = geo.where("municipality is not null").first()
    q = spark.createDataFrame([(1, spot.municipality + " x", None, spot.latitude, spot.longitude)],
                              "query_id long, query string, pick int, lat double, lon double")
    found = ap.nearest_airport_matches(q, geo, k=3).orderBy("rank").collect()
    assert [r["rank"] for r in found] == [1, 2, 3]
    assert found[0].distance_km == pytest.approx(0, abs=1e-3)
    assert [r.distance_km for r in found] == sorted(r.distance_km for r in found)


def test_narrow_bands_drop_no_point(spark):
    geo = _geo(spark)
    q = spark.createDataFrame([(1, -89.0, 10.0), (2, 40.0, -80.0)], "query_id long, lat double, lon double")
    found = ap.nearest_airports_to_point(q, geo, k=2, band_deg=0.05)
    assert {r.query_id: r["count"] for r in found.groupBy("query_id").count().collect()} == {1: 2, 2: 2}
