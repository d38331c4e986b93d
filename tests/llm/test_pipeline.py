"""The corpus pipeline on a few documents made up for the test."""

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(1)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))
    long, passage, question = text(200), text(20), text(40)
    rows = [(i, text(60), "en", "s", 0) for i in range(20)]
    rows += [(20, long, None, "s", 0), (21, long + " end", "en", "s", 0), (22, None, "en", "s", 0), (23, "12 !", "en", "s", 0)]
    rows += [(24, text(50) + passage + text(50), "en", "s", 0), (25, text(50) + passage + text(50), "en", "s", 0)]
    rows += [(26, text(30) + " " + question, "en", "s", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {*range(20), 20, 24, 25}
    assert all(r["round_trip"] and r["n_tokens"] == len(r["token_ids"]) for r in found.values())
    assert found[25]["n_tokens"] < found[24]["n_tokens"]


def test_rows_are_told_apart_without_their_ids(spark, tmp_path):
    """Documents without an id stay, and of a file that was loaded twice one copy stays."""
    rng = random.Random(2)
    text = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(60))
    rows = [(i, text(), "en", "s", 0) for i in range(10)] * 2
    rows += [(None, text(), "en", "s", 0) for _ in range(5)] + [(3, text(), "en", "s", 0)]
    rows += [(None, rows[4][1], "en", "s", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = [r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sorted(found, key=str) == sorted([*range(10), 3, *[None] * 5], key=str)


def test_documents_stay_if_no_language_is_known(spark):
    rows = [(1, "some words", None), (2, "12 !", None), (3, None, None), (4, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert sorted((r["doc_id"], r["lang"]) for r in found) == [(1, None), (4, None)]


def test_columns_of_any_name_and_long_texts(spark, tmp_path):
    rng = random.Random(3)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))
    rows = [(i, text(60), "en", "s", 0, *[i] * 5) for i in range(5)]
    rows += [(5, text(200_000), "en", "s", 0, *[5] * 5), (6, rows[2][1], "en", "s", 0, *[6] * 5)]
    extra = "score long, lang_pred long, row_id long, kept long, `order` long"
    schema = f"doc_id long, text string, lang string, source string, n_chars long, {extra}"
    docs = spark.createDataFrame(rows, schema)
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
    found = docs.collect()
    assert sorted(r["doc_id"] for r in found) == list(range(6))
    assert all(r["row_id"] == r["score"] == r["lang_pred"] == r["kept"] == r["order"] == r["doc_id"] for r in found)


def test_empty_table(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
