"""Approximate and sampled answers with stated error bounds, for very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import duckdb_sql as _dsql
from carelake.functions.parse import month_label


def approx_unique_patients_monthly(claims_enriched: DataFrame, precision: int = 14) -> DataFrame:
    """Per (care month, state): estimated distinct patients and exact claims, in one aggregation.

    A HyperLogLog sketch with ``2**precision`` registers is within about 1%. While it has seen
    few ids it keeps them themselves, so small counts are exact.
    """
    keyed = claims_enriched.select(month_label("claim_date").alias("month"), "state", "patient_id")
    patients = F.round(F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", precision))).cast("bigint")
    return keyed.groupBy("month", "state").agg(
        F.coalesce(patients, F.lit(0).cast("bigint")).alias("approx_patients"), F.count(F.lit(1)).alias("claims")
    )


def approx_amount_percentiles(claims_enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per state: approximate 50th, 90th and 99th percentile claim amounts and the exact claim count.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    returns values whose rank is within n/accuracy of the requested one.
    """
    q = F.percentile_approx("claim_amount", [0.5, 0.9, 0.99], accuracy)
    agg = claims_enriched.groupBy("state").agg(F.count(F.lit(1)).alias("claims"), q.alias("q"))
    return agg.select(
        "state", "claims", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def stratified_sample(
    df: DataFrame, stratum: str, fraction: float = 0.01, seed: int = 20250701
) -> DataFrame:
    """Rows kept independently with probability ``fraction`` per stratum, at least one per stratum.

    The draw is a seeded hash of the row's values and, for exact repeats, of the copy's number,
    so a rerun returns the same rows whatever the partitioning. A stratum whose draw kept nothing
    keeps its row with the smallest draw. ``stratum_rows`` is the stratum's size. Only drawn rows
    are joined with the strata's sizes.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
    values = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns], F.col("_copy"))
    drawn = numbered.select(*df.columns, (F.pmod(values, F.lit(1_000_000_007)) / 1_000_000_007.0).alias("_draw"))
    strata = drawn.groupBy(F.col(stratum).alias("_stratum")).agg(
        F.count(F.lit(1)).alias("stratum_rows"),
        F.count_if(F.col("_draw") < fraction).alias("_kept"),
        F.min_by(F.struct(*df.columns), "_draw").alias("_first"),
    )
    kept = drawn.where(F.col("_draw") < fraction).join(strata, F.col(stratum).eqNullSafe(F.col("_stratum")))
    lone = strata.where(F.col("_kept") == 0).select("_first.*", "stratum_rows")
    return kept.select(*df.columns, "stratum_rows").unionByName(lone)


def claims_audit_sample(claims_clean: DataFrame, fraction: float = 0.01, seed: int = 20250701) -> DataFrame:
    """About ``fraction`` of clean claims per status for manual audit, reproducible across reruns."""
    return stratified_sample(claims_clean, "claim_status", fraction, seed)


def heavy_hitter_patients(claims_clean: DataFrame, share: float = 0.001) -> DataFrame:
    """Patients holding at least ``share`` of all clean claims, with their claim counts.

    Counting per patient is a partial-then-final aggregation, so memory per
    task is bounded by the hash aggregate (which spills) rather than by the
    number of patients; the total row count is a scalar subquery. Counts are
    exact, which is within any allowed estimation error.
    """
    n = claims_clean.select(F.count(F.lit(1))).scalar()
    counts = claims_clean.groupBy("patient_id").agg(F.count(F.lit(1)).alias("est_claims"))
    return counts.where(F.col("est_claims") >= F.lit(share) * n).select(
        "patient_id", "est_claims", (F.col("est_claims") / n).alias("share")
    )


# Reference SQL (DuckDB): the heavy hitters, counted exactly.

HEAVY_HITTER_PATIENTS_SQL = _dsql.with_clean(
    """
, c AS (SELECT patient_id, count(*)::BIGINT AS est_claims FROM cc GROUP BY patient_id)
SELECT patient_id, est_claims, est_claims / (SELECT count(*) FROM cc) AS share
FROM c WHERE est_claims >= 0.001 * (SELECT count(*) FROM cc)
"""
)
