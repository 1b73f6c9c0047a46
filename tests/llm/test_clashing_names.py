"""Columns of the input that are named like those which an operator adds or uses inside."""

import pytest
from pyspark.sql import functions as F

from aerowx.llm import byte_bpe, mixing, near_duplicates, quality, secrets

NAMES = (
    "aside b_band b_salt b_source cluster code copies good group key kinds label links log_ratio members n_links own place "
    "quality row_key rows secrets size source_size start stop t_source target teaches text_key words "
    "__band __copy __key __kinds __rate __salt __start __text"
).split()


@pytest.fixture(scope="module")
def docs(odd_docs):
    return odd_docs.drop("size").select("*", *[F.lit(i).alias(name) for i, name in enumerate(NAMES)])


@pytest.mark.parametrize(
    "stage", [near_duplicates.one_of_each_group, secrets.redact, mixing.mix, "resample"], ids=["groups", "redact", "mix", "resample"]
)
def test_stages_return_all_columns_unchanged(docs, stage):
    if stage == "resample":
        stage = lambda d: quality.resample(d, d.select("doc_id", F.lit(1).alias("quality")))
    found = stage(docs)
    assert found.columns == docs.columns
    rows = found.select(*NAMES).distinct().collect()
    assert [tuple(r) for r in rows] == [tuple(range(len(NAMES)))]


def test_added_columns_replace_those_of_the_same_name(docs):
    found = secrets.with_secrets(docs)
    assert found.columns == [c for c in docs.columns if c != "secrets"] + ["secrets"]
    assert all(r.secrets == [] and r.size == NAMES.index("size") for r in found.collect())
    assert {r["size"] for r in mixing.with_copies(docs).where("text is null").collect()} == {0}
    assert byte_bpe.with_token_ids(docs, byte_bpe.read_ranks()).count() == docs.count()
