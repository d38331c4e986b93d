"""Repaired feeds, research extract, claims to come, golden records and the cost model. Small rows are made up."""

from __future__ import annotations

import hmac
from collections import defaultdict
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from carelake import queries
from carelake.operators import completion, cost_model, golden, quality, release, repair
from carelake.rules import DEFAULT_RULES, REPORT_DATE
from carelake.session import fresh_dir
from carelake.sources import CLAIMS_SCHEMA, PATIENTS_SCHEMA, PROCEDURES_SCHEMA, read_feed
from tests.compare import assert_same

AT = datetime(2024, 5, 1)


# --- repaired feeds


def test_repairs_equal_reference_sql(spark, sf001, duck001):
    assert_same(queries.feed_repair(spark, sf001), duck001, repair.FIELD_REPAIRS_SQL)


def test_repaired_feeds_are_whole_and_reach_the_clean_tables(spark):
    texts = [
        (" $1,234.50 ", "02/29/2024"), ("-$5", "20240230"), ("1,23", "2/3/2024"), ("12", "20240301"), ("$", None),
        ("1234,567", "2024-01-02"), (None, "02/30/2024"), ("1,234,567.", "x"),
    ]
    claims = spark.createDataFrame([(f"C{i}", "P1", a, d, "paid", AT, "f") for i, (a, d) in enumerate(texts)], CLAIMS_SCHEMA)
    names = [("a1 ", "Knee\t"), (None, " knee"), ("  ", "KNEE"), ("B2", "hip"), ("b3", "hip"), ("", "hip"), (None, None), ("C4", " "), (None, "")]
    rows = [("R", "P1", code, name, "20240301", AT, "f") for code, name in names]
    folder = fresh_dir(spark, "repair-test")
    log = repair.repair_feeds(claims, spark.createDataFrame(rows, PROCEDURES_SCHEMA), folder).collect()
    found = {(r.field, r.old_value, r.new_value) for r in log if r.field != "procedure_date"}
    assert found == {
        ("claim_amount", " $1,234.50 ", "1234.50"), ("claim_amount", "-$5", "-5"), ("claim_date", "02/29/2024", "2024-02-29"),
        ("claim_date", "20240301", "2024-03-01"), ("procedure_code", None, "A1"), ("procedure_code", "  ", "A1"),
    }
    again = read_feed(spark, folder, "claims")
    assert again.count() == len(texts) and read_feed(spark, folder, "procedures").count() == len(names)
    assert {r.claim_amount for r in quality.claims_clean(again, REPORT_DATE).collect()} == {1234.5, 12.0}


# --- research extract


def enriched(spark, groups):
    """Two claims ten days apart for every patient of the (age group, gender, state, patients) groups."""
    rows = [
        (f"C{g}-{i}-{k}", f"P{g}-{i}", age, gender, state, date(2024, 1, 1 + 10 * k), 5.0, "PAID", 1)
        for g, (age, gender, state, n) in enumerate(groups)
        for i in range(n)
        for k in range(2)
    ]
    schema = "claim_id string, patient_id string, age_group string, gender string, state string, claim_date date"
    return spark.createDataFrame(rows, f"{schema}, claim_amount double, claim_status string, related_procedures long")


def test_extract_has_no_small_groups_and_no_ids(spark):
    rows = enriched(spark, [("ADULT", "f", "NY", 11), ("ADULT", "F ", "CA", 6), ("ADULT", "F", None, 5), ("SENIOR", "M", "NY", 10)])
    procedures = rows.select("patient_id", F.lit("A1").alias("procedure_code"), F.col("claim_date").alias("procedure_date"))
    folders = [fresh_dir(spark, "extract-test") for _ in range(3)]
    found, again, other = (
        [tuple(r) for r in release.research_extract(rows, procedures, s, f).collect()]
        for s, f in zip(["made up", "made up", "also made up"], folders, strict=True)
    )
    assert sorted(found) == sorted(again) and not {r[0] for r in found} & {r[0] for r in other}
    members, days = defaultdict(set), defaultdict(list)
    for token, age, gender, state, day, *_ in found:
        members[age, gender, state].add(token)
        days[token].append(day)
    # Eleven patients of two small groups share a hidden state; ten seniors are too few.
    assert {k: len(v) for k, v in members.items()} == {("ADULT", "F", "NY"): 11, ("ADULT", "F", None): 11}
    for a, b in days.values():
        assert abs((a - b).days) == 10 and 1 <= abs((min(a, b) - date(2024, 1, 1)).days) <= 365
    assert hmac.new(b"made up", b"patient:P0-0", "sha256").hexdigest() in days
    released = spark.read.parquet(f"{folders[0]}/procedures")
    assert released.count() == 44 and released.columns == ["patient_token", "procedure_code", "care_date"]
    for file in Path(folders[0]).rglob("*.parquet"):
        assert b"P0-0" not in file.read_bytes() and b"made up" not in file.read_bytes()


# --- claims to come


def test_completion_equals_reference_sql(spark, sf001, duck001):
    assert_same(queries.claims_completion(spark, sf001), duck001, completion.CLAIMS_TO_COME_SQL, 6)


def test_completion_of_a_hand_worked_case(spark):
    rows = [
        # January: 100 at once, 50 a month later, 30 after two. February: 200 at once, 40 later. March: 60.
        (date(2024, 1, 5), datetime(2024, 1, 9), 100.0), (date(2024, 1, 5), datetime(2024, 2, 9), 50.0),
        (date(2024, 1, 5), datetime(2024, 3, 31, 23), 30.0), (date(2024, 2, 5), datetime(2023, 2, 9), 200.0),
        (date(2024, 2, 5), datetime(2024, 3, 1), 40.0), (date(2024, 3, 5), datetime(2024, 3, 9), 60.0),
        (date(2024, 3, 5), datetime(2024, 4, 1), 7.0), (None, datetime(2024, 3, 9), 9.0),
    ]
    claims = spark.createDataFrame(rows, "claim_date date, received_at timestamp, claim_amount double")
    found = {r.month: tuple(r[1:]) for r in completion.claims_completion(claims, date(2023, 12, 1), date(2024, 4, 1)).collect()}
    first, second = 390 / 300, 180 / 150
    assert found["2023-12"] == (0, 0, 0, 0) and found["2024-01"] == (180, 180, 0, 0)
    assert found["2024-02"] == pytest.approx((240, 240 * second, 240 * second - 240, 0))
    assert found["2024-03"] == pytest.approx((60, 60 * first * second, 60 * first * second - 60, 7))


# --- golden records


def test_one_record_per_person_and_each_claim_once(spark):
    patient = lambda p, first, age, city, day: (p, first, "lee", age, "F", city, "NY", datetime(2024, 1, day), "f")
    rows = [patient("P1", "ann", "40", "Rome", 1), patient("P2", "Ann", "40", None, 3), patient("P2", "Ann", "40", "Bern", 2), patient("P3", "bob", "9", "Oslo", 1)]
    exclusions = spark.createDataFrame([], "patient_id string, issue_type string, issue_description string")
    roster = quality.patients_clean(spark.createDataFrame(rows, PATIENTS_SCHEMA), exclusions, REPORT_DATE)
    clusters = spark.createDataFrame([("P1", "P1"), ("P2", "P1"), ("P3", "P3")], "patient_id string, cluster_id string")
    claims = spark.createDataFrame([("C1", "P1", 6000.0), ("C2", "P2", 5000.0), ("C3", "P9", 1.0)], "claim_id string, patient_id string, claim_amount double")
    procedures = spark.createDataFrame([("R1", "P3")], "procedure_id string, patient_id string")
    folder = fresh_dir(spark, "golden-test")
    found = {r.person_id: r for r in golden.golden_patients(roster, clusters, claims, procedures, folder).collect()}
    assert set(found) == {"P1", "P3"}
    one = found["P1"]
    assert (one.patient_ids, one.city, one.total_claims, one.total_claim_amount) == (["P1", "P2"], "Bern", 2, 11000.0)
    assert (one.patient_risk_score, one.total_procedures, found["P3"].total_procedures) == ("MEDIUM", 0, 1)
    assert spark.read.parquet(f"{folder}/claims").groupBy("claim_id").count().where("count > 1").count() == 0


# --- cost model


def test_cost_model_is_good_and_knows_nothing_of_the_future(spark, sf001):
    c = queries.Clean(spark, sf001)
    tables = c.patients, c.claims, c.procedures
    scores = cost_model.patient_cost_model(*tables, 2024, fresh_dir(spark, "cost-test"))
    past = [t.where("received_at < timestamp'2024-01-01 00:00:00 UTC'") for t in tables]
    again = cost_model.patient_cost_model(*past, 2024, fresh_dir(spark, "cost-test"))
    both = scores.join(again.withColumnRenamed("p_high", "other"), ["patient_id", "past_amount"])
    assert both.where("abs(p_high - other) < 1e-6").count() == scores.count() == again.count()
    true = cost_model.costly(2024, c.claims, DEFAULT_RULES)
    rows = scores.join(true, "patient_id", "left").fillna(0.0, ["label"])
    assert BinaryClassificationEvaluator(rawPredictionCol="p_high").evaluate(rows) >= 0.78
    mean, share = rows.agg(F.avg("p_high"), F.avg("label")).first()
    assert abs(mean - share) < 0.05
