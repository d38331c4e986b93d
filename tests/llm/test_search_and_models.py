"""Decontamination, vector search and the text classifiers on made-up rows."""

import hashlib
import random
import re

import numpy as np
import pytest

from carelake.llm import decontaminate, language, quality, top_matches, toxicity


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_overlap_equals_scanning_for_every_window(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = ["a", "b", "é", "d1", "E", "f"]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, k=n))
    items = [(i, text(rng.choice([1, 3, 14, 20]))) for i in range(30)] + [(30, None), (31, " ... "), (None, "a b"), (4, "x")]
    docs = [(i, text(rng.choice([0, 2, 10, 60]))) for i in range(80)] + [(900, None), (5, "x"), (None, "x y"), (901, "")]
    docs += [(1000 + i, text(30) + " " + items[i][1] + " " + text(20)) for i in range(30)]
    monkeypatch.setattr(decontaminate, "ITEMS_PER_PASS", 12)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.benchmark_overlap(spark.createDataFrame(docs, "doc_id long, text string"), benchmark, 4)
    expected = []
    for doc, body in docs:
        own, hit, used = words_of(body), set(), set()
        for item, passage in items:
            words = words_of(passage)
            size = min(4, len(words))
            for w in range(len(words) - size + 1 if size and item is not None else 0):
                for s in range(len(own) - size + 1):
                    if own[s : s + size] == words[w : w + size]:
                        hit.update(range(s, s + size))
                        used.add(item)
        joined = ",".join(sorted(map(str, used))).encode()
        row = (doc, len(own), len(hit), len(used), hashlib.sha256(joined).hexdigest())
        expected.append((*row, bool(hit) and 20 * len(hit) >= len(own)))
    assert sorted(map(str, (tuple(r) for r in found.drop("items").collect()))) == sorted(map(str, expected))


def test_benchmark_overlap_needs_one_python_worker_per_task(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "ITEMS_PER_PASS", 1)
    benchmark = spark.createDataFrame([(1, "a b"), (2, "c d"), (3, "e f")], "item_id long, text string")
    found = decontaminate.benchmark_overlap(spark.createDataFrame([(1, "a b c")], "doc_id long, text string"), benchmark)
    assert found._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1


def test_near_terms(spark):
    docs = spark.createDataFrame([(1, "x a b c y"), (2, "a q q q q c"), (3, "c"), (4, "a"), (5, "c a")], "doc_id long, text string")
    found = decontaminate.near_terms(decontaminate.positional_index(docs), ["a", "c"], 2)
    assert {r["doc_id"] for r in found.collect()} == {1, 5}


@pytest.mark.parametrize("repeated", [False, True])
def test_top_matches_equal_sorting_all_scores(spark, monkeypatch, repeated):
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 0.3, (300, 8)).astype(np.float32)
    if repeated:
        vectors[40:200] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(350, None), (400, [1.0, None] + [0.0] * 6), (450, [float("nan")] * 8), (500, [float("inf")] * 8)]
    monkeypatch.setattr(top_matches, "QUERIES_PER_PASS", 4)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    found = top_matches.nearest_of_every_fiftieth(table)
    whole = np.floor(vectors.astype(float) * 256).astype(np.int64)
    expected = []
    for q in range(0, 300, 50):
        scores = sorted(((-int(whole[q] @ whole[c]), c) for c in range(300) if c != q))[:5]
        expected += [(q, rank, c, -s) for rank, (s, c) in enumerate(scores, 1)]
    assert sorted(map(tuple, found.collect())) == expected


def test_few_candidates(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [-2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in top_matches.nearest_of_every_fiftieth(table).collect()] == [(0, 1, 1, -512 * 256)]
    assert top_matches.nearest_of_every_fiftieth(table.limit(0)).count() == 0


MADE_UP = {"en": "the of and that with", "de": "der die und nicht mit", "fr": "le les des avec une"}


def made_up_documents(spark, count=400):
    """Made-up texts in three languages; a third shout, a few insult."""
    rng = random.Random(9)
    docs, labels = [], []
    for i in range(count):
        lang = rng.choice(list(MADE_UP))
        stems = {"en": "ing", "de": "ung", "fr": "eau"}[lang]
        text = [rng.choice(MADE_UP[lang].split() + ["".join(rng.choices("abcdefg", k=3)) + stems]) for _ in range(40)]
        bad, toxic = rng.random() < 0.3, rng.random() < 0.3
        if toxic:
            text[5:7] = ["dolt", rng.choice(text)]
        text = " ".join(f"{w}!!" if bad else w for w in text)
        docs.append((i, text.upper() if bad else text, lang, "s"))
        labels.append((i, int(not bad), int(toxic)))
    docs += [(count, None, "en", "s"), (count + 1, "", None, "s"), (count + 2, "12 ...", "de", "s"), (None, "the of", "en", None)]
    labels += [(count, 1, 0), (None, 1, 0), (7, None, None)]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")
    return table, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_classifiers_on_held_out_documents(spark):
    docs, labels = made_up_documents(spark)
    truth = {r["doc_id"]: r for r in labels.where("quality is not null").collect()}
    for found, label in (
        (quality.document_quality(docs, labels), "quality"),
        (toxicity.document_toxicity(docs, labels), "toxic"),
    ):
        rows = found.collect()
        assert len(rows) == 404 and all(0 <= r["score"] <= 1 for r in rows)
        held = [r for r in rows if r["held_out"] and r["doc_id"] in truth and r["doc_id"] < 400]
        assert np.mean([r["predicted"] == truth[r["doc_id"]][label] for r in held]) > 0.9
    languages = {r["doc_id"]: r for r in docs.collect()}
    rows = language.document_languages(docs).collect()
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 400]
    assert np.mean([r["lang_pred"] == languages[r["doc_id"]]["lang"] for r in held]) > 0.95
    assert {r["lang_pred"] for r in rows if r["doc_id"] in (400, 401, 402)} == {"und"}


@pytest.mark.parametrize(
    ("module", "job", "label"),
    [(quality, quality.document_quality, "quality"), (toxicity, toxicity.document_toxicity, "toxic")],
)
@pytest.mark.parametrize("share", [0.1, 0.9])
def test_scores_keep_the_class_mix_of_all_labels(spark, monkeypatch, module, job, label, share):
    """Texts that tell nothing score the share of class 1, however few of a class are learned from."""
    rng = random.Random(4)
    docs = [(i, " ".join(rng.choices("abcdefgh", k=30))) for i in range(1000)]
    labels = [(i, int(rng.random() < share)) for i in range(1000)]
    monkeypatch.setattr(module, "TRAINING_DOCUMENTS", 60)
    documents = spark.createDataFrame(docs, "doc_id long, text string")
    found = job(documents, spark.createDataFrame(labels, f"doc_id long, {label} int")).collect()
    assert abs(np.mean([r["score"] for r in found]) - share) < 0.1


def test_classifiers_without_rows_or_labels(spark):
    docs, labels = made_up_documents(spark, 5)
    for job in (quality.document_quality, toxicity.document_toxicity):
        assert job(docs, labels.limit(0)).where("score between 0 and 1").count() == 9
        assert job(docs.limit(0), labels).count() == 0
    assert language.document_languages(docs.limit(0)).count() == 0


def test_toxicity_learns_pairs_of_terms(spark):
    """Whether a made-up text is toxic depends on two words together; each alone is as common in either class."""
    rng = random.Random(9)
    docs, labels = [], []
    for i in range(2400):
        kinds = rng.random() < 0.5, rng.random() < 0.5
        words = rng.choices([a + b for a in "bcdfgh" for b in "aeiou"], k=12)
        words += ["zebra" if kinds[0] else "quokka", "violin" if kinds[1] else "trumpet"]
        rng.shuffle(words)
        docs.append((i, " ".join(words)))
        labels.append((i, int(kinds[0] == kinds[1])))
    found = toxicity.document_toxicity(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    held = [(r["score"], labels[r["doc_id"]][1]) for r in found.where("held_out").collect()]
    good, bad = ([s for s, y in held if y == c] for c in (0, 1))
    assert np.mean([a < b for a in good for b in bad]) > 0.9


def test_numerals_are_no_letters(spark):
    rows = [(i, "the cat and a dog" if i % 2 else "der hund und die katze", "en" if i % 2 else "de") for i in range(40)]
    rows += [(50, "\u00bd \u2461", None), (51, "\u00bdthe \u2461cat", None)]
    found = {r["doc_id"]: r["lang_pred"] for r in language.document_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert found[50] == "und" and found[51] == "en"


def test_a_repeated_query_still_gets_different_matches(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 9)]
    table = spark.createDataFrame(rows + [(50, [1.0, 0.0])] * 2, "vec_id long, embedding array<double>")
    found = top_matches.nearest_of_every_fiftieth(table).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [8, 7, 6, 5, 4]
