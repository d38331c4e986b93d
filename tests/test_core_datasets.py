"""The nine published datasets and the cleaning reports against reference SQL."""

from __future__ import annotations

import pytest

from carelake import queries as q
from carelake.operators import enrich, metrics, quality
from tests.compare import assert_same
from tests.conftest import data_root, duck_for

CASES = [
    (q.patients_clean, quality.CLEAN_PATIENTS_SQL),
    (q.claims_clean, quality.CLEAN_CLAIMS_SQL),
    (q.procedures_clean, quality.CLEAN_PROCEDURES_SQL),
    (q.patient_summary, enrich.PATIENT_TOTALS_SQL),
    (q.claims_enriched, enrich.ENRICHED_CLAIMS_SQL),
    (q.procedure_analytics, enrich.PROCEDURES_WITH_PATIENT_SQL),
    (q.monthly_metrics, metrics.MONTHLY_CLAIM_METRICS_SQL),
    (q.state_analysis, metrics.STATE_VALUE_RANKING_SQL),
    (q.risk_metrics, metrics.RISK_TIER_METRICS_SQL),
    (q.run_counts, metrics.CLEAN_TABLE_COUNTS_SQL),
    (q.conform_claims, quality.CONFORMED_CLAIMS_SQL),
    (q.quality_scores, quality.PATIENT_QUALITY_SCORES_SQL),
    (q.claim_rejects, quality.CLAIM_REJECTS_SQL),
    (q.procedure_rejects, quality.PROCEDURE_REJECTS_SQL),
    (q.feed_validation_report, quality.FEED_RULE_FAILURES_SQL),
    (q.state_value_review, quality.STATE_VALUE_REVIEW_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    root = f"{data_root()}/{folder}"
    assert_same(job(spark, root), duck_for(root), sql)
