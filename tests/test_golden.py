"""Hand-sized feeds that sit on every threshold, with the results worked out by hand.

All rows here are made up for the test. Reporting date 2024-03-01.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from carelake.operators import enrich, metrics, quality
from carelake.session import fresh_dir
from carelake.sources import CLAIMS_SCHEMA, EXCLUSIONS_SCHEMA, PATIENTS_SCHEMA, PROCEDURES_SCHEMA

AS_OF = date(2024, 3, 1)
T0 = datetime(2024, 2, 1, 8, 0, 0)

PATIENTS = [
    ("P1", "  aNNa ", "o'BRIEN", "17", "F", "Austin", "TX"),
    ("P2", "bob", "smith-JONES lee", "18", "M", "Dallas, North", "TX"),
    ("P3", "cy", "diaz", "64", "M", "Fresno", "CA"),
    ("P4", "di", "eng", "65", "F", "Albany", "NY"),
    ("P5", "ed", "fox", "0", "M", "Reno", "NV"),
    ("P6", "flo", "gee", "120", "F", "Salem", None),
    ("P7", "gus", "ho", "121", "M", "Austin", "TX"),
    ("P8", None, "ito", "40", "F", "Austin", "TX"),
    ("P9", "ida", "jay", "40", "F", "Austin", "TX"),
    (None, "jo", "kim", "40", "M", "Austin", "TX"),
    ("P10", "kai", None, "abc", "M", "Austin", "TX"),
]
CLAIMS = [
    ("C1", "P1", "10000.00", "2024-01-05", " approved "),
    ("C2", "P2", "10000.00", "2024-01-10", "Denied"),
    ("C3", "P2", "0.50", "2024-01-10", "APPROVED"),
    ("C4", "P3", "50000.00", "2024-02-01", "pending"),
    ("C5", "P4", "999999.99", "2024-02-29", "APPROVED"),
    ("C6", "P4", "100.00", "not-a-date", None),
    ("C7", "P9", "500.00", "2024-01-15", "APPROVED"),
    ("C8", "P1", "0", "2024-01-05", "APPROVED"),
    ("C9", "P1", "1000000", "2024-01-05", "APPROVED"),
    (None, "P1", "20.00", "2024-01-05", "APPROVED"),
    ("C10", None, "20.00", "2024-01-05", "APPROVED"),
    ("C11", "P1", "abc", "2024-01-05", "APPROVED"),
]
PROCEDURES = [
    ("R1", "P2", "X2", " knee MRI ", "2024-01-10"),
    ("R2", "P2", "X1", "x-ray", "2024-01-10"),
    ("R3", "P2", "X1", "x-ray", "2023-12-31"),
    ("R4", "P5", "X3", None, "2024-02-02"),
    ("R5", "P6", "X3", "blood test", None),
    ("R6", "P9", "X1", "x-ray", "2024-01-15"),
    ("R7", "P1", None, "x-ray", "2024-01-05"),
    (None, "P1", "X1", "x-ray", "2024-01-05"),
    ("R8", None, "X1", "x-ray", "2024-01-05"),
]
EXCLUSIONS = [("P9", "DUPLICATE", "entered twice"), ("P9", "BAD_BIRTH_DATE", "listed a second time"), (None, "UNKNOWN", "no id")]


def _stamped(rows, name):
    return [r + (T0, f"{name}/{name}_20240201_s001.csv") for r in rows]


@pytest.fixture(scope="module")
def feeds(spark):
    return {
        "patients": spark.createDataFrame(_stamped(PATIENTS, "patients"), PATIENTS_SCHEMA),
        "claims": spark.createDataFrame(_stamped(CLAIMS, "claims"), CLAIMS_SCHEMA),
        "procedures": spark.createDataFrame(_stamped(PROCEDURES, "procedures"), PROCEDURES_SCHEMA),
        "exclusions": spark.createDataFrame(EXCLUSIONS, EXCLUSIONS_SCHEMA),
    }


@pytest.fixture(scope="module")
def clean(feeds):
    return (
        quality.patients_clean(feeds["patients"], feeds["exclusions"], AS_OF),
        quality.claims_clean(feeds["claims"], AS_OF),
        quality.procedures_clean(feeds["procedures"]),
    )


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_clean_tables(clean):
    pc, cc, rc = clean
    assert _rows(pc, "patient_id", "first_name", "last_name", "data_quality_score", "processed_date") == [
        ("P1", "Anna", "O'brien", 100.0, AS_OF),
        ("P2", "Bob", "Smith-jones Lee", 100.0, AS_OF),
        ("P3", "Cy", "Diaz", 100.0, AS_OF),
        ("P4", "Di", "Eng", 100.0, AS_OF),
        ("P5", "Ed", "Fox", 100.0, AS_OF),
        ("P6", "Flo", "Gee", 100.0, AS_OF),
    ]
    assert _rows(cc, "claim_id", "claim_status", "days_since_claim") == [
        ("C1", "APPROVED", 56), ("C2", "DENIED", 51), ("C3", "APPROVED", 51), ("C4", "PENDING", 29),
        ("C5", "APPROVED", 1), ("C6", None, None), ("C7", "APPROVED", 46),
    ]
    assert _rows(rc, "procedure_id", "procedure_name") == [
        ("R1", "Knee Mri"), ("R2", "X-ray"), ("R3", "X-ray"), ("R4", None), ("R5", "Blood Test"), ("R6", "X-ray"),
    ]


def test_summary_enriched_and_procedures(clean):
    pc, cc, rc = clean
    ps = enrich.patient_summary(pc, cc, rc)
    assert _rows(
        ps, "patient_id", "total_claims", "total_claim_amount", "avg_claim_amount", "total_procedures",
        "procedure_codes", "patient_risk_score", "patient_lifetime_value",
    ) == [
        ("P1", 1, 10000.0, 10000.0, 0, None, "LOW", 10000.0),
        ("P2", 2, 10000.5, 5000.25, 3, ["X1", "X2"], "MEDIUM", 11500.5),
        ("P3", 1, 50000.0, 50000.0, 0, None, "MEDIUM", 50000.0),
        ("P4", 2, 1000099.99, 500049.995, 0, None, "HIGH", 1000099.99),
        ("P5", 0, 0.0, 0.0, 1, ["X3"], "LOW", 500.0),
        ("P6", 0, 0.0, 0.0, 1, ["X3"], "LOW", 500.0),
    ]
    ce = enrich.claims_enriched(pc, cc, rc)
    assert _rows(ce, "claim_id", "related_procedures", "age_group", "claim_complexity") == [
        ("C1", 0, "PEDIATRIC", 10.0), ("C2", 2, "ADULT", 12.0), ("C3", 2, "ADULT", 2.0005),
        ("C4", 0, "ADULT", 50.0), ("C5", 0, "SENIOR", 999.99999), ("C6", 0, "SENIOR", 0.1),
    ]
    pa = enrich.procedure_analytics(pc, cc, rc)
    assert _rows(pa, "procedure_id", "avg_patient_claim", "procedure_month", "procedure_year") == [
        ("R1", 5000.25, "2024-01", 2024), ("R2", 5000.25, "2024-01", 2024), ("R3", 5000.25, "2023-12", 2023),
        ("R4", None, "2024-02", 2024), ("R5", None, None, None),
    ]


def test_metrics(clean):
    pc, cc, rc = clean
    ps = enrich.patient_summary(pc, cc, rc)
    ce = enrich.claims_enriched(pc, cc, rc)
    mm = {r.month: r for r in metrics.monthly_metrics(ce).collect()}
    assert tuple(mm["2024-01"])[1:] == (3, 20000.5, 20000.5 / 3, 2, 2, 1, 2 / 3 * 100, 10000.25)
    assert tuple(mm["2024-02"])[1:] == (2, 1049999.99, 524999.995, 2, 1, 0, 50.0, 524999.995)
    assert tuple(mm[None])[1:] == (1, 100.0, 100.0, 1, 0, 0, 0.0, 100.0)
    assert _rows(metrics.state_analysis(ps), "state_rank", "state", "patient_count", "avg_age", "total_state_value") == [
        (1, "NY", 1, 65.0, 1000099.99), (2, "CA", 1, 64.0, 50000.0), (3, "TX", 2, 17.5, 21500.5),
        (4, "NV", 1, 0.0, 500.0), (5, None, 1, 120.0, 500.0),
    ]
    risk = {r.patient_risk_score: tuple(r)[1:] for r in metrics.risk_metrics(ps).collect()}
    assert risk == {
        "HIGH": (1, 1000099.99, 0.0, 1000099.99),
        "MEDIUM": (2, 30000.25, 1.5, 61500.5),
        "LOW": (3, 10000.0 / 3, 2 / 3, 11000.0),
    }
    counts = {r.dataset: r.row_count for r in metrics.run_counts(pc, cc, rc).collect()}
    assert counts == {"patients_clean": 6, "claims_clean": 7, "procedures_clean": 6}


def test_quality_scores_and_rejects(feeds):
    scores = {r.patient_id: (r.data_quality_score, r.failed_rules)
              for r in quality.quality_scores(feeds["patients"], feeds["exclusions"]).collect()}
    assert scores["P1"] == (100.0, [])
    assert scores["P7"] == (80.0, ["age_in_range"])
    assert scores["P9"] == (80.0, ["not_excluded"])
    assert scores[None] == (80.0, ["id_present"])
    assert scores["P10"] == (60.0, ["last_name_present", "age_in_range"])
    rejects = {r.claim_id: r.reasons for r in quality.claim_rejects(feeds["claims"]).collect()}
    assert rejects == {
        "C8": ["amount_not_positive"], "C9": ["amount_too_large"], None: ["missing_claim_id"],
        "C10": ["missing_patient_id"], "C11": ["unparseable_amount"],
    }


def test_odd_values_parse_strictly(spark):
    rows = [("1",), (" 42 ",), ("-3",), ("12.5",), ("1e3",), ("",), ("   ",), ("\t7",), ("007",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    from carelake.functions import parse_amount, parse_date, parse_int

    got = [tuple(r) for r in df.select(parse_int("t"), parse_amount("t")).collect()]
    assert got == [(1, 1.0), (42, 42.0), (-3, -3.0), (None, 12.5), (None, None), (None, None), (None, None),
                   (None, None), (7, 7.0), (None, None)]
    dates = spark.createDataFrame([("2023-02-30",), (" 2024-02-29 ",), ("2024-2-3",), ("02/01/2024",), ("2024-01-01T00",)], "t string")
    assert [r[0] for r in dates.select(parse_date("t")).collect()] == [None, date(2024, 2, 29), None, None, None]


def test_csv_deliveries_stream_into_landing_once(spark, feeds):
    """Claim CSV deliveries stream into the landing table; a rerun with no new file adds nothing."""
    from carelake.streaming import claims as sc
    from carelake.streaming.files import claim_file_stream

    base = fresh_dir(spark, "golden-ingest")
    src, landing, ckpt = f"{base}/deliveries", f"{base}/landing", f"{base}/checkpoint"
    claims = feeds["claims"]
    options = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    first = F.pmod(F.xxhash64(*claims.columns), F.lit(2)) == 0
    n_first = claims.where(first).count()
    claims.where(first).coalesce(1).write.options(**options).csv(f"{src}/first")
    sc.ingest_stream(claim_file_stream(spark, src, fmt="csv"), landing, ckpt)
    assert sc.landing_table(spark, landing).count() == n_first
    sc.ingest_stream(claim_file_stream(spark, src, fmt="csv"), landing, ckpt)
    assert sc.landing_table(spark, landing).count() == n_first
    claims.where(~first).coalesce(1).write.options(**options).csv(f"{src}/second")
    sc.ingest_stream(claim_file_stream(spark, src, fmt="csv"), landing, ckpt)
    got = sc.landing_table(spark, landing)
    assert got.exceptAll(claims).count() == 0 and claims.exceptAll(got).count() == 0
