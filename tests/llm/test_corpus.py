from aerowx.llm import corpus


def test_lookups_of_frequent_keys_equal_plain_joins(spark, monkeypatch):
    rows = spark.createDataFrame([(i, "a" if i < 60 else "b" if i < 90 else None if i < 95 else str(i)) for i in range(100)], "id long, key string")
    table = spark.createDataFrame([("a", 1), ("95", 2), ("unused", 3)], "key string, value long")
    plain = {how: sorted(map(str, rows.join(table, "key", how).collect())) for how in ("inner", "left")}
    monkeypatch.setattr(corpus, "TASK_ROWS", 0)
    monkeypatch.setattr(corpus, "FREQUENT", 0.1)
    for how, expected in plain.items():
        assert sorted(map(str, corpus.looked_up(rows, table, "key", how=how).collect())) == expected


def test_python_functions_get_whole_texts_in_short_batches(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, 10_000)
        rows = corpus.in_short_batches(spark.range(0, 2500, 1, 1))
        sizes = rows.mapInPandas(lambda batches: (b.assign(id=len(b))[:1] for b in batches), "id long")
        assert max(r.id for r in sizes.collect()) == corpus.BATCH_TEXTS
        spark.conf.set(setting, 10)
        corpus.in_short_batches(rows)
        assert spark.conf.get(setting) == "10"  # shorter ones stay
    finally:
        spark.conf.set(setting, before)
