"""The draw near the cut follows the documents' weights."""

import numpy as np

from aerowx.llm import quality


def test_documents_near_the_cut_are_drawn_by_weight(spark):
    """Made-up scores: two documents differ by ln 3 in weight, so one of the two is drawn three times as often."""
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(4000)], "doc_id long, text string")
    model = np.zeros(quality.BUCKETS, np.float32)
    noise = quality._with_key(docs, model, quality.PASSAGE, seed=3).orderBy("doc_id").toPandas()["key"].to_numpy()
    assert abs(noise.mean() - 0.5772) < 0.08 and abs(noise.std() - 1.2825) < 0.08  # the Gumbel distribution
    step = np.log(3) / quality.PASSAGE  # difference of mean log ratios
    first = noise[::2] + quality.PASSAGE * step > noise[1::2]
    assert abs(first.mean() - 0.75) < 0.04


def test_draws_differ_near_the_cut_only(spark):
    """Made-up texts: good and bad words mixed in all shares."""
    draws = np.random.default_rng(1)
    share = np.arange(600) / 600
    texts = [" ".join(draws.choice(["fine", "clear", "spam", "junk"], 40, p=[s / 2, s / 2, (1 - s) / 2, (1 - s) / 2])) for s in share]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id >= 300) as quality")
    first, second = ({r.doc_id for r in quality.resample(docs, labels, seed=s).collect()} for s in (1, 2))
    assert first != second and len(first) == len(second)
    assert {i for i in range(500, 600)} <= first & second and not {i for i in range(100)} & (first | second)


def test_good_texts_stay_however_often_they_are_copied(spark):
    """Made-up texts: half of the corpus are near copies of one unlabelled text, good but with words of its own."""
    draws = np.random.default_rng(2)
    plain, junk = [f"plain{i}" for i in range(40)], [f"junk{i}" for i in range(40)]
    own = [f"own{i}" for i in range(20)]
    good = [" ".join(draws.choice(plain, 80)) for _ in range(100)]
    bad = [" ".join([*draws.choice(junk, 60), *draws.choice(plain, 20)]) for _ in range(100)]
    copied = draws.permutation([*own, *draws.choice(plain, 80)])
    copies = [" ".join(np.where(np.arange(len(copied)) == i % 90, f"edit{i}", copied)) for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(good + bad + copies)), "doc_id long, text string")
    labels = docs.where("doc_id < 200").selectExpr("doc_id", "int(doc_id < 100) as quality")
    kept = {r.doc_id for r in quality.resample(docs, labels).collect()}
    assert kept >= set(range(200, 400)) and not kept & set(range(100, 200))
