"""Relations that must hold between the published datasets, whatever the data."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from carelake import queries as q
from carelake.operators import enrich, metrics
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def clean(spark, request):
    return q.Clean(spark, f"{data_root()}/{request.param}")


def test_summary_and_metric_counts_add_up(clean):
    pc, cc, rc = clean.patients, clean.claims, clean.procedures
    summary = enrich.patient_summary(pc, cc, rc)
    enriched = enrich.claims_enriched(pc, cc, rc)
    n_patients = pc.count()
    assert summary.count() == n_patients
    assert metrics.state_analysis(summary).agg(F.sum("patient_count")).first()[0] == n_patients
    assert metrics.risk_metrics(summary).agg(F.sum("patient_count")).first()[0] == n_patients
    assert metrics.monthly_metrics(enriched).agg(F.sum("total_claims")).first()[0] == enriched.count()
    ranks = [r.state_rank for r in metrics.state_analysis(summary).collect()]
    assert sorted(ranks) == list(range(1, len(ranks) + 1))


def test_clean_and_rejects_partition_the_feeds(spark, clean):
    from carelake.operators import quality

    assert quality.claim_rejects(clean.claims_raw).count() + clean.claims.count() == clean.claims_raw.count()
    assert (
        quality.procedure_rejects(clean.procedures_raw).count() + clean.procedures.count()
        == clean.procedures_raw.count()
    )
    scores = quality.quality_scores(clean.patients_raw, clean.exclusions)
    assert scores.where(F.col("data_quality_score") == 100.0).count() == clean.patients.count()


def test_reconciliation_accounts_for_every_clean_claim(spark, clean):
    from carelake.operators import analytics

    rec = analytics.revenue_reconciliation(clean.patients_raw, clean.exclusions, clean.patients, clean.claims)
    assert rec.agg(F.sum("claims")).first()[0] == clean.claims.count()


def test_results_do_not_depend_on_partitioning(spark):
    root = f"{data_root()}/sf0.01"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            c = q.Clean(spark, root)
            summary = enrich.patient_summary(c.patients, c.claims, c.procedures)
            results.append(
                (
                    Counter(tuple(r) for r in metrics.state_analysis(summary).collect()),
                    Counter(tuple(r) for r in metrics.monthly_metrics(c.enriched()).collect()),
                )
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
