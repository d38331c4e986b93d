"""Physical plans: built-in expressions only, no Cartesian joins, filters at the scan."""

from __future__ import annotations

import pytest

from carelake import queries as q
from tests.conftest import data_root

LAZY_JOBS = [
    q.patients_clean, q.claims_clean, q.procedures_clean, q.patient_summary, q.claims_enriched,
    q.procedure_analytics, q.monthly_metrics, q.state_analysis, q.risk_metrics, q.run_counts,
    q.conform_claims, q.quality_scores, q.feed_validation_report,
    q.top_procedure_codes, q.top_codes_per_state, q.code_year_pivot, q.procedure_code_pairs,
    q.claim_running_totals, q.claim_gaps, q.top_patients_per_state, q.care_episodes, q.claims_cube,
    q.monthly_state_metrics, q.risk_tier_history, q.monthly_seasonality, q.amount_outliers,
    q.code_name_conflicts, q.same_day_match_rate, q.denial_rates, q.late_claims, q.revenue_reconciliation,
    q.exclusion_impact, q.duplicate_patients, q.claims_exact_dedup, q.patient_history,
    q.claim_adjudication_timeline, q.patient_summary_as_of, q.approx_unique_patients_monthly,
    q.approx_amount_percentiles, q.claims_audit_sample, q.approx_top_patients_by_claims,
    q.claim_arrival_lag, q.state_value_review,
]


@pytest.fixture(autouse=True)
def rows_before_writing(monkeypatch):
    """Jobs that write a dataset give the plan of what they write, not that of reading it back."""
    monkeypatch.setattr(q, "published", lambda spark, name, rows: rows)


FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_or_cartesian_operators(spark, job):
    text = plan_text(job(spark, f"{data_root()}/sf0.001"))
    for op in FORBIDDEN:
        assert op not in text, f"{job.__name__} plans {op}"


def test_exclusion_is_an_anti_join(spark):
    text = plan_text(q.patients_clean(spark, f"{data_root()}/sf0.001"))
    assert "LeftAnti" in text


def test_filters_and_columns_reach_the_scan(spark):
    text = plan_text(q.claims_clean(spark, f"{data_root()}/sf0.001"))
    assert "PushedFilters: [IsNotNull(claim_id), IsNotNull(patient_id)]" in text
    enriched = plan_text(q.monthly_metrics(spark, f"{data_root()}/sf0.001"))
    assert "ReadSchema: struct<patient_id:string,first_name:string,last_name:string,age:string>" in enriched


def test_hot_patient_rows_are_salted(spark):
    """With one patient holding about a tenth of all procedures, the roster join splits that patient's rows."""
    text = plan_text(q.procedure_analytics(spark, f"{data_root()}/sf0.01"))
    assert "_splits" in text and "_salt" in text
