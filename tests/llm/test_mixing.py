from collections import defaultdict

import pytest

from aerowx.llm import mixing


def level_targets(sizes, weights=(1, 2, 3), most=3):
    """Shares the total again and again until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, stopped = sum(sizes.values()), {}
    while True:
        free = [s for s in sizes if s not in stopped]
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if share[s] > most * sizes[s]]
        if not over:
            return stopped | share
        for s in over:
            stopped[s] = most * sizes[s]
            left -= stopped[s]


def test_targets_and_words_taken(spark):
    # Invented documents of 1 to 60 words; one source has a third of all, one is tiny.
    rows = [(i, "w " * (i * 7 % 60 + 1), None if i % 9 == 8 else "big" if i % 3 == 0 else f"s{i % 5}") for i in range(3000)]
    rows += [(5000, "a b", "tiny")]
    found = mixing.with_copies(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in found:
        assert r["size"] == len(r.text.split()) and 0 <= r.copies <= 3
        sizes[r.source] += r["size"]
        taken[r.source] += r.copies * r["size"]
        target[r.source] = r.target
    want = level_targets(sizes)
    for source in sizes:
        assert target[source] == pytest.approx(want[source])
        assert abs(taken[source] - target[source]) <= 60


def test_mix_repeats_rows_and_agrees_with_itself(odd_docs, empty):
    once, again = (sorted(map(str, mixing.mix(odd_docs).collect())) for _ in range(2))
    assert once == again and mixing.mix(odd_docs).columns == odd_docs.columns
    assert mixing.with_copies(odd_docs).count() == 8
    assert mixing.mix(empty).count() == 0
