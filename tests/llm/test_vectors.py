import numpy as np
from pyspark.sql import functions as F

from aerowx.llm import neighbours, vector_links
from aerowx.llm.hilbert import hilbert_keys
from aerowx.llm.neighbours import nearest
from aerowx.llm.vector_links import deduplicate

SCHEMA = "vec_id long, embedding array<float>"


def made_up_vectors(seed=2):
    """400 random vectors, near copies of some, 12 equal ones, and unusable rows."""
    draws = np.random.default_rng(seed)
    rows = draws.normal(size=(400, 16))
    rows = np.concatenate([rows, rows[:60] + draws.normal(scale=0.05, size=(60, 16)), np.repeat(rows[:1], 12, axis=0)]).astype(np.float32)
    good = [(i, r.tolist()) for i, r in enumerate(rows)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, [1.0, 2.0]), (None, [1.0] * 16)]
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    return good, odd, unit @ unit.T


def test_curve_visits_every_cell_in_single_steps():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_nearest_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("aerowx.llm.neighbours.RANGE_ROWS", 50)
    good, odd, cosines = made_up_vectors()
    docs = spark.createDataFrame(good + odd, SCHEMA)
    found = nearest(docs, docs.where("vec_id % 10 = 0")).collect()
    true = {(q, v) for q in range(0, len(good), 10)
            for v in [i for i in np.lexsort((np.arange(len(good)), -cosines[q].round(12))) if i != q][:5]}
    got = {(r.query_id, r.vec_id) for r in found}
    assert len(got) == len(true) and len(got & true) >= 0.9 * len(true)
    copies = [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 470]
    assert copies == [0, 460, 461, 462, 463]
    assert nearest(docs.limit(0), docs).count() == 0


def test_ranges_within_stretches_hold_about_equal_numbers(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "RANGE_ROWS", 20)
    monkeypatch.setattr(neighbours, "STRETCHES", 4)
    for marks in (10, 1_000_000):  # joined by a shuffle, and broadcast
        monkeypatch.setattr(neighbours, "BROADCAST_MARKS", marks)
        curves = F.explode(F.sequence(F.lit(0), F.lit(neighbours.CURVES - 1))).alias("curve")
        placed = spark.range(400).select("id", curves).selectExpr("id", f"shiftleft(bigint(curve), {neighbours.KEY_BITS}) + id * id as place")
        with_range, ranges = neighbours._in_ranges(placed, 400)
        sizes = with_range(placed).groupBy("range").agg(F.count("id").alias("n"), (F.max("id") - F.min("id") + 1).alias("apart")).collect()
        assert ranges == 20 and sorted(r["range"] for r in sizes) == list(range(20 * neighbours.CURVES))
        assert all(r["n"] == r["apart"] and 15 <= r["n"] <= 25 for r in sizes)  # unbroken, and near 20: the ends are approximate


def test_links_equal_brute_force(spark):
    good, odd, cosines = made_up_vectors()
    found = {r.vec_id: r for r in deduplicate(spark.createDataFrame(good + odd, SCHEMA)).collect()}
    assert [found[i].n_links for i in range(len(good))] == ((cosines >= 0.9).sum(axis=1) - 1).tolist()
    assert found[470].component_id == 0 and not found[470].kept and found[0].kept
    assert all(found[i].n_links == 0 and found[i].kept for i in (1000, 1001, 1002, 1003, 1004, None))
    assert deduplicate(spark.createDataFrame([], SCHEMA)).count() == 0


def test_few_visited_cells_find_the_links(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "CELL_ROWS", 8)
    monkeypatch.setattr(vector_links, "BLOCK_ROWS", 5)  # large groups are cut into blocks
    draws = np.random.default_rng(4)
    rows = draws.normal(size=(2000, 12))
    rows[1000:1600] = rows[:600] + draws.normal(scale=0.3, size=(600, 12))
    rows[1600:] = rows[0] + draws.normal(scale=0.2, size=(400, 12))  # one large group
    rows = rows.astype(np.float32).astype(float)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.9).sum(axis=1) - 1

    index = vector_links.fit(rows, len(rows), 0.9)
    assert len(index.first) ** 2 > 200 and index.visits < len(index.first) ** 2 / 2
    found = {r.vec_id: r for r in deduplicate(spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], SCHEMA)).collect()}
    links = np.array([found[i].n_links for i in range(len(rows))])
    assert (links <= true).all() and links.sum() >= 0.99 * true.sum()


def test_visits_are_counted_as_they_are_listed():
    draws = np.random.default_rng(5)
    rows = draws.normal(size=(300, 10))
    index = vector_links.fit(rows, 20_000, 0.9)
    order = index.visited(rows, len(index.first) ** 2)
    assert (np.sort(order, axis=1) == np.arange(len(index.first) ** 2)).all()
    assert (index.place_of(order[:, 7], rows) == 8).all()


def test_vectors_meet_others_of_their_length(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [1.0, 0.0, 0.0]), (4, [2.0, 0.1, 0.0]), (5, [0.0, 1.0, 0.0]), (6, [3.0]), (7, [])]
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr("vec_id", "embedding", "'x' as cell", "1 as copies")
    found = {r.vec_id: (r.n_links, r.component_id) for r in deduplicate(vectors).collect()}
    assert found == {1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3), 5: (0, 5), 6: (0, 6), 7: (0, 7)}
    near = {(r.query_id, r.vec_id) for r in nearest(vectors, vectors).collect()}
    assert near == {(1, 2), (2, 1), (3, 4), (3, 5), (4, 3), (4, 5), (5, 3), (5, 4)}
