"""The corpus pipeline: from raw documents to token ids.

Each stage takes the documents that the one before kept. All but the last
return the columns of ``documents``; the last returns token ids. Stages are
written as Parquet, so a lost executor repeats at most part of one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.llm import byte_bpe, mixing, near_duplicates, quality, secrets
from aerowx.llm.corpus import documents, in_short_batches
from aerowx.plans.storage import checkpoint_root
from aerowx.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that importance resampling rejects."""
    return quality.resample(in_short_batches(docs), read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of similar texts."""
    return near_duplicates.one_of_each_group(in_short_batches(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts."""
    return secrets.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents to bring the sources to their weights."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in the mix."""
    encoded = byte_bpe.with_token_ids(in_short_batches(docs).select("doc_id", "source", "text"), byte_bpe.read_ranks())
    return encoded.select("doc_id", "source", "token_ids", F.size("token_ids").alias("n_tokens"))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("secret scans", redact_secrets),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to a new folder below the shared checkpoint folder."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = documents(spark, sf_dir)
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
