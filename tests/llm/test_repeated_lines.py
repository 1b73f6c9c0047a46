"""Repeated lines against counting every line in plain Python."""

import hashlib
from collections import Counter

import pytest

from aerowx.llm import repeated_lines as rl

import helpers

SPACE = " \t\n\v\f\r"
LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def key(line):
    return line.strip(SPACE).translate(LOWER)


def plain(texts, least):
    lines = [(t or "").split("\n") for t in texts]
    held = Counter(k for own in lines for k in {key(x) for x in own} if k)
    kept = [[x for x in own if held[key(x)] < least] for own in lines]
    return [(len(own), len(own) - len(rest), "\n".join(rest)) for own, rest in zip(lines, kept)]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_all_documents(spark, scale):
    folder = helpers.scale_dir(scale)
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    want = {(d.doc_id, n, gone, hashlib.sha256(text.encode()).hexdigest()) for d, (n, gone, text) in zip(docs, plain([d.text for d in docs], 10))}
    assert {tuple(r) for r in rl.deduplicate_documents(spark, folder).collect()} == want
    assert any(gone for _, _, gone, _ in want)


def test_batches_give_what_one_count_gives(spark, scratch_dir):
    """Made-up texts in 7 batches, so that runs are merged twice; some lines become frequent late, others in the first batch."""
    texts = [f"Head \nonly {i}\n\n{'Às' if i % 3 else 'ÀS'}\nrare {i // 2}\r\n\tHEAD\nmany {i % 5}" for i in range(70)]
    texts += [None, "", "\n", "head", "x\n" * 20_000 + "Head\n" + "y\n" * 20_000]
    docs = spark.createDataFrame([(i, t, "own", i) for i, t in enumerate(texts)], "doc_id long, text string, line string, n_lines int")
    runs = rl.LineRuns(spark, f"{scratch_dir}/runs", least=10, fan_in=3)
    for part in range(7):
        runs.add(docs.where(f"doc_id % 7 = {part}"))
    assert [len(level) for level in runs.levels] == [1, 2]
    found = rl.without_lines(docs, runs.frequent()).orderBy("doc_id").collect()
    assert [(r.n_lines, r.n_dropped, r.text or "") for r in found] == plain(texts, 10)
    assert found[70].text is None and {r.line for r in found} == {"own"}


def test_large_line_tables_are_not_broadcast(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(rl, "FREQUENT_BROADCAST_ROWS", 0)
    docs = spark.createDataFrame([(i, "same\nother") for i in range(12)] + [(12, "new")], "doc_id long, text string")
    runs = rl.LineRuns(spark, f"{scratch_dir}/runs")
    runs.add(docs)
    assert {r.text for r in rl.without_lines(docs, runs.frequent()).collect()} == {"", "new"}


def test_empty_table(spark, empty, scratch_dir):
    runs = rl.LineRuns(spark, f"{scratch_dir}/runs")
    runs.add(empty)
    assert rl.without_lines(empty, runs.frequent()).count() == 0
