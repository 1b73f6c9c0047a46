import random

import numpy as np
from pyspark.sql import functions as F

from aerowx.llm import near_duplicates as nd


def brute_force(texts, threshold=0.8):
    """Links of every text with every other, from plain sets of word tuples."""
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [0] * len(texts)
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= threshold * len(a | sets[j]) - 1e-9:
                links[i] += 1
                links[j] += 1
    return links


def test_links_equal_brute_force_also_in_parts(spark, monkeypatch):
    monkeypatch.setattr(nd, "PART_ROWS", 20)
    draws = random.Random(3)
    word = lambda: f"w{draws.randrange(5000)}"
    base = [[word() for _ in range(80)] for _ in range(40)]
    texts = [" ".join(b) for b in base]
    for i in range(160):  # copies with one word changed, most of them of one text
        copy = list(base[0 if i % 2 else i % 40])
        copy[draws.randrange(80)] = word()
        texts.append(" ".join(copy))
    texts += texts[:3] + [None, "", "only three words", "only three words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.n_links for r in nd.similar_groups(docs).collect()}
    assert [found[i] for i in range(len(texts))] == brute_force(texts)


def test_groups_are_the_same_without_counts(spark, monkeypatch):
    monkeypatch.setattr(nd, "PART_ROWS", 20)
    draws = random.Random(5)
    text = [f"w{draws.randrange(5000)}" for _ in range(100)]
    texts = []
    for i in range(60):  # a chain: each text differs a little from the one before
        text[draws.randrange(100)] = f"x{i}"
        texts.append(" ".join(text))
    texts += [" ".join(f"y{i}z{j}" for j in range(30)) for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def groups(counted):
        found = {}
        for r in nd.similar_groups(docs, counted=counted).collect():
            found.setdefault(r.group, set()).add(r.doc_id)
        return sorted(map(sorted, found.values()))

    assert groups(True) == groups(False)
    assert len(groups(True)) == 21


def test_prefixes_shorten_until_texts_just_similar_enough_meet():
    sets = [np.unique(np.random.default_rng(i).integers(0, 1 << 63, 200).astype(np.uint64)) for i in range(300)]
    measured = np.array([n for s in sets for n in nd.measured_prefixes(s, 0.8)])
    length = nd.prefix_length(0.8, measured)
    assert 1 < length < nd.LABEL and (measured >= length).mean() >= nd.TARGET_RECALL > (measured >= length + 1).mean()
    assert nd.prefix_length(0.8, np.minimum(measured, 3)) == 3  # texts that meet less often than expected
    assert nd.prefix_length(1.0, np.full(9, nd.LABEL)) == nd.LABEL


def test_tasks_of_a_large_cluster_grow_in_number_not_in_size(spark):
    rows = spark.range(400).selectExpr("cast(cast(id as string) as binary) as code", "'one' as cluster")
    tasks = nd._dealt(rows, "cluster", F.lit(1 / 10)).groupBy("task").count()
    found = [r["count"] for r in tasks.collect()]
    assert sum(found) == 400 * 40 and max(found) < 400


def test_pairs_in_one_of_several_parts_count_once(spark, monkeypatch):
    monkeypatch.setattr(nd, "PART_SHINGLES", 60)  # two texts fill more than one part
    texts = [" ".join(f"w{i}x{j}" for j in range(40)) + end for i in range(12) for end in ("", " more")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.n_links for r in nd.similar_groups(docs).collect()} == {1}


def test_one_of_each_group_stays(odd_docs, empty):
    kept = nd.one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "3", "4", "5", "6", "None"]
    assert nd.one_of_each_group(empty).count() == 0
