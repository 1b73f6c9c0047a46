"""The jobs over a folder of tables, from reading to the last column. All texts, labels and the credential are made up."""

import random

import corpus_pipeline
from aerowx.llm import near_duplicates, secrets, vector_links

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, extra string"


def stored(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def made_up_corpus(spark, folder):
    """60 good texts, 40 bad ones, 8 near copies of text 0, one text with a password, a null and an empty text."""
    draws = random.Random(7)
    words = lambda kind, n: [f"{kind}{draws.randrange(20)}" for _ in range(n)]
    texts = [words("fine", 120) for _ in range(60)] + [words("junk", 120) for _ in range(40)]
    texts += [texts[0][:100 + i] for i in range(8)]
    texts[1] += ["password", "=", "Made-Up-4711-Example"]
    rows = [(i, " ".join(t), "en", "ab"[i % 2], 0, "x") for i, t in enumerate(texts)]
    stored(spark, folder, "documents", rows + [(500, None, None, None, None, None), (501, "", "en", "a", 0, "x")], DOCUMENTS)
    stored(spark, folder, "labels", [(i, int(i < 60), 0) for i in range(100)], "doc_id long, quality int, toxic int")


def test_stages_take_effect_one_after_the_other(spark, scratch_dir):
    made_up_corpus(spark, scratch_dir)
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, scratch_dir).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "extra"]
        kept[name] = {r.doc_id for r in docs.collect()}
        if name == "secret scans":
            assert docs.where("text like '%4711%'").count() == 0
    good, single, redacted, mixed = kept.values()
    assert set(range(2, 60)) <= good and not good & set(range(60, 100)) and not good & {500, 501}
    assert single == set(range(60)) and redacted == single and mixed <= redacted

    encoded = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {r.doc_id for r in encoded} == mixed and all(r.n_tokens == len(r.token_ids) > 0 for r in encoded)


def test_near_duplicates_carry_the_smallest_id_of_their_class(spark, scratch_dir):
    made_up_corpus(spark, scratch_dir)
    found = {r.doc_id: r for r in near_duplicates.join_documents(spark, scratch_dir).collect()}
    assert len(found) == 110
    assert {i for i, r in found.items() if r.class_id != i} == set(range(100, 108))
    assert {found[i].class_id for i in range(100, 108)} == {0} and found[107].n_links == 8 and found[500].n_links == 0


def test_vectors_of_a_table(spark, scratch_dir):
    rows = [(1, [1.0, 0.0], "a"), (2, [2.0, 0.1], "a"), (3, [0.0, 1.0], None), (4, None, "b")]
    stored(spark, scratch_dir, "embeddings", rows, "vec_id long, embedding array<float>, label string")
    found = {r.vec_id: tuple(r)[1:] for r in vector_links.deduplicate_embeddings(spark, scratch_dir).collect()}
    assert found == {1: (1, 1, True), 2: (1, 1, False), 3: (0, 3, True), 4: (0, 4, True)}


def test_secrets_of_a_table(spark, scratch_dir):
    made_up_corpus(spark, scratch_dir)
    found = {r.doc_id: r.n_assign for r in secrets.scan_documents(spark, scratch_dir).collect()}
    assert len(found) == 110 and {i for i, n in found.items() if n} == {1}
