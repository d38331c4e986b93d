"""Analyses and history jobs against reference SQL, on clean-ish and odd feeds."""

from __future__ import annotations

import pytest

from carelake import queries as q
from carelake.operators import analytics as a
from carelake.operators import enrich, history
from tests.compare import assert_same
from tests.conftest import data_root, duck_for

CASES = [
    (q.top_procedure_codes, a.TOP_CODES_SQL),
    (q.top_codes_per_state, a.TOP_CODES_PER_STATE_SQL),
    (q.code_year_pivot, a.CODE_YEAR_COUNTS_SQL),
    (q.procedure_code_pairs, a.SAME_DAY_CODE_PAIRS_SQL),
    (q.claim_running_totals, a.RUNNING_CLAIM_TOTALS_SQL),
    (q.claim_gaps, a.CLAIM_DATE_GAPS_SQL),
    (q.top_patients_per_state, a.TOP_PATIENTS_PER_STATE_SQL),
    (q.care_episodes, a.CARE_EPISODES_SQL),
    (q.claims_cube, a.CLAIMS_CUBE_SQL),
    (q.monthly_state_metrics, a.MONTHLY_STATE_CLAIMS_SQL),
    (q.risk_tier_history, a.YEAR_END_RISK_TIERS_SQL),
    (q.monthly_seasonality, a.MONTHLY_SEASONALITY_SQL),
    (q.amount_outliers, a.AMOUNT_OUTLIERS_SQL),
    (q.code_name_conflicts, a.CODE_NAME_CONFLICTS_SQL),
    (q.same_day_match_rate, a.SAME_DAY_MATCH_RATE_SQL),
    (q.denial_rates, a.DENIAL_RATES_SQL),
    (q.late_claims, a.LATE_CLAIMS_SQL),
    (q.revenue_reconciliation, a.REVENUE_RECONCILIATION_SQL),
    (q.exclusion_impact, a.EXCLUSION_IMPACT_SQL),
    (q.duplicate_patients, a.DUPLICATE_PATIENTS_SQL),
    (q.claims_exact_dedup, a.CLAIM_COPIES_SQL),
    (q.patient_history, history.ROSTER_VERSIONS_SQL),
    (q.claim_adjudication_timeline, history.ADJUDICATION_TIMELINE_SQL),
    (q.patient_summary_as_of, enrich.PATIENT_TOTALS_AS_OF_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    root = f"{data_root()}/{folder}"
    assert_same(job(spark, root), duck_for(root), sql)


def test_running_totals_split_by_day_match_one_window(spark):
    """Two-level numbering equals one window over all of a patient's claims, hot patient included."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    claims = q.Clean(spark, f"{data_root()}/sf0.001").claims
    got = a.claim_running_totals(claims)
    w = Window.partitionBy("patient_id").orderBy(
        "claim_date", "claim_id", "received_at", "source_file", "claim_amount", F.col("claim_status").asc_nulls_first()
    )
    brute = claims.where(F.col("claim_date").isNotNull()).select(
        "patient_id",
        F.row_number().over(w).cast("bigint").alias("claim_seq"),
        "claim_id",
        "claim_date",
        "claim_amount",
        F.sum(F.col("claim_amount").cast("decimal(18,6)")).over(w.rowsBetween(Window.unboundedPreceding, 0))
        .cast("double").alias("running_amount"),
    )
    assert got.exceptAll(brute).count() == 0 and brute.exceptAll(got).count() == 0


def test_history_merge_equals_batch(spark):
    """Merging later roster arrivals into an earlier history gives the one-pass history."""
    from pyspark.sql import functions as F

    from carelake.sources import read_feed

    patients = read_feed(spark, f"{data_root()}/sf0.01", "patients")
    cut = F.lit("2022-06-01 00:00:00").cast("timestamp")
    early = history.patient_history(patients.where(F.col("received_at") < cut))
    merged = history.merge_history(early, patients.where(F.col("received_at") >= cut))
    batch = history.patient_history(patients)
    assert merged.exceptAll(batch).count() == 0 and batch.exceptAll(merged).count() == 0
