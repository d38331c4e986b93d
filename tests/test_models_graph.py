"""Approximate, graph, pattern and model jobs against brute-force answers and stated bounds."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake import queries as q
from carelake.functions import duckdb_sql as dsql
from carelake.operators import approx, models
from tests.compare import assert_same
from tests.conftest import data_root, duck_for


@pytest.fixture(scope="module")
def root():
    return f"{data_root()}/sf0.01"


def test_heavy_hitters_exact(spark, root):
    assert_same(q.approx_top_patients_by_claims(spark, root), duck_for(root), approx.HEAVY_HITTER_PATIENTS_SQL)


def test_unique_patients_within_bounds(spark, root):
    got = {(r.month, r.state): (r.approx_patients, r.claims) for r in q.approx_unique_patients_monthly(spark, root).collect()}
    exact = duck_for(root).execute(dsql.with_clean(
        "SELECT strftime(claim_date, '%Y-%m'), state, count(DISTINCT patient_id), count(*) FROM ce GROUP BY 1, 2",
        enriched=True)).fetchall()
    assert len(got) == len(exact)
    for month, state, n, claims in exact:
        est, c = got[(month, state)]
        assert c == claims
        assert est == n if n <= 10 else abs(est - n) <= 0.1 * n


def test_percentiles_rank_within_one_percent(spark, root):
    got = {r.state: r for r in q.approx_amount_percentiles(spark, root).collect()}
    rows = duck_for(root).execute(dsql.with_clean("SELECT state, list(claim_amount ORDER BY claim_amount) FROM ce GROUP BY 1",
                                                 enriched=True)).fetchall()
    for state, values in rows:
        n = len(values)
        assert got[state].claims == n
        for qv, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            lo = min(max(math.floor((qv - 0.01) * n), 1), n)
            hi = min(max(math.ceil((qv + 0.01) * n), 1), n)
            assert got[state][col] in values[lo - 1:hi], (state, col)


def test_audit_sample_sizes_and_rerun(spark, root):
    first = q.claims_audit_sample(spark, root)
    again = q.claims_audit_sample(spark, root)
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0
    clean = q.claims_clean(spark, root)
    sizes = {r[0]: r[1] for r in clean.groupBy("claim_status").count().collect()}
    taken = {r[0]: r[1] for r in first.groupBy("claim_status").count().collect()}
    for stratum, n in sizes.items():
        k = taken.get(stratum, 0)
        assert k >= 1
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    assert first.drop("stratum_rows").exceptAll(clean).count() == 0


def _union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for pid, key in rows:
        find(pid)
        if key is not None:
            if key in by_key:
                a, b = find(pid), find(by_key[key])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                by_key[key] = pid
    members = {}
    for pid in parent:
        members.setdefault(find(pid), set()).add(pid)
    out = {}
    for group in members.values():
        smallest = min(group, key=lambda s: s.encode())
        for pid in group:
            out[pid] = (smallest, len(group))
    return out


def test_identity_clusters_equal_union_find(spark, root):
    rows = duck_for(root).execute(dsql.with_clean(
        "SELECT patient_id, CASE WHEN first_name IS NOT NULL AND last_name IS NOT NULL AND age IS NOT NULL AND state IS NOT NULL "
        "THEN lower(first_name) || '|' || lower(last_name) || '|' || age || '|' || upper(trim(state, ' ')) END FROM pc"
    )).fetchall()
    expected = _union_find_clusters(rows)
    got = {r.patient_id: (r.cluster_id, r.cluster_size) for r in q.patient_identity_clusters(spark, root).collect()}
    assert got == expected


def test_pathway_rank_equals_dense_power_iteration(spark):
    root = f"{data_root()}/sf0.001"
    con = duck_for(root)
    seq = con.execute(dsql.with_clean(
        "SELECT DISTINCT patient_id, procedure_date, procedure_code FROM rc WHERE procedure_date IS NOT NULL "
        "ORDER BY patient_id, procedure_date, procedure_code")).fetchall()
    codes = sorted({c for _, _, c in seq})
    ix = {c: i for i, c in enumerate(codes)}
    n = len(codes)
    w = np.zeros((n, n))
    for (p1, _, c1), (p2, _, c2) in zip(seq, seq[1:]):
        if p1 == p2 and c1 != c2:
            w[ix[c1], ix[c2]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        spread = np.where(out[:, None] > 0, w / np.where(out > 0, out, 1)[:, None], 0.0).T @ r
        new = (1 - 0.85) / n + 0.85 * (spread + r[out == 0].sum() / n)
        if np.abs(new - r).max() < 1e-15:
            r = new
            break
        r = new
    got = {row.procedure_code: (row.rank, row.out_weight) for row in q.code_pathway_rank(spark, root).collect()}
    assert set(got) == set(codes)
    for c in codes:
        assert abs(got[c][0] - r[ix[c]]) < 1e-9
        assert got[c][1] == int(out[ix[c]])


def test_frequent_sets_equal_exhaustive_count(spark):
    root = f"{data_root()}/sf0.001"
    baskets = duck_for(root).execute(dsql.with_clean(
        "SELECT list(DISTINCT procedure_code) FROM rc WHERE procedure_date IS NOT NULL GROUP BY patient_id, procedure_date"
    )).fetchall()
    counts = Counter()
    for (items,) in baskets:
        items = sorted(set(items))
        for k in range(1, len(items) + 1):
            counts.update(itertools.combinations(items, k))
    n = len(baskets)
    expected = {s: c for s, c in counts.items() if c * 500 >= n}
    got = {tuple(r["items"]): r["baskets"] for r in q.frequent_procedure_sets(spark, root).collect()}
    assert got == expected


def test_denial_model_quality(spark, root):
    scores = q.claim_denial_model(spark, root)
    assert scores.count() == q.claims_enriched(spark, root).count()
    assert scores.where((F.col("p_denied") < 0) | (F.col("p_denied") > 1) | F.col("p_denied").isNull()).count() == 0
    quality = models.holdout_quality(scores).first()
    assert quality.auc >= 0.65
    assert abs(quality.mean_p - quality.denial_rate) <= 0.05


def test_segments_cover_every_summary_row(spark, root):
    seg = q.patient_segments(spark, root)
    assert seg.count() == q.patient_summary(spark, root).count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= set(range(4))


def test_forecast_has_six_following_months(spark, root):
    rows = q.monthly_revenue_forecast(spark, root).collect()
    assert len(rows) == 6
    months = [r.month for r in rows]
    assert months == sorted(months) and len(set(months)) == 6
    assert all(r.forecast_revenue >= 0 and r.forecast_claims >= 0 for r in rows)


def test_arrival_lag_percentiles_within_bounds(spark, root):
    got = {r.sender: r for r in q.claim_arrival_lag(spark, root).collect()}
    rows = duck_for(root).execute(dsql.with_clean(
        "SELECT CASE WHEN regexp_matches(source_file, '_s.*\\.csv') THEN regexp_extract(source_file, '^.*_s(.*?)\\.csv', 1) END,"
        " list(CAST(CAST(timezone('UTC', received_at) AS DATE) - claim_date AS INTEGER) ORDER BY 1) FROM cc"
        " WHERE claim_date IS NOT NULL GROUP BY 1")).fetchall()
    assert len(got) == len(rows)
    for sender, lags in rows:
        lags = sorted(lags)
        n = len(lags)
        r = got[sender]
        assert r.claims == n and r.max_lag_days == lags[-1]
        assert abs(r.late_share - sum(1 for x in lags if x > 60) / n) < 1e-12
        for qv, col in [(0.5, "p50_lag_days"), (0.9, "p90_lag_days"), (0.99, "p99_lag_days")]:
            lo = min(max(math.floor((qv - 0.01) * n), 1), n)
            hi = min(max(math.ceil((qv + 0.01) * n), 1), n)
            assert r[col] in lags[lo - 1:hi]
