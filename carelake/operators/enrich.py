"""Per-patient summaries and claim/procedure enrichment.

Every right side of a left join is first aggregated to one row per key, so a
join can never multiply rows; only repeated roster rows do, by design.

Skew: one patient may hold a large share of all claims and procedures. The
roll-ups aggregate map-side before the shuffle, so the hot patient costs one
partial row per task. The two row-level joins to the roster are salted joins
(:mod:`carelake.operators.joins`): hot patients found from a sample have their
rows spread over several tasks, and only their roster rows are replicated.
The same-day procedure count is joined on (patient, day), which spreads a hot
patient over its care days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import duckdb_sql as dsql
from carelake.functions.parse import age_group, money, month_label, risk_tier
from carelake.operators.joins import salted_join
from carelake.rules import DEFAULT_RULES, Rules


def claim_rollup(claims_clean: DataFrame) -> DataFrame:
    """Per patient: claim count, exact amount total (decimal), first and last care date."""
    return claims_clean.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.sum(money("claim_amount")).alias("claim_total_exact"),
        F.max("claim_date").alias("last_claim_date"),
        F.min("claim_date").alias("first_claim_date"),
    )


def procedure_rollup(procedures_clean: DataFrame) -> DataFrame:
    """Per patient: procedure count, sorted distinct codes, last procedure date.

    The code set is bounded by the code catalogue, not by the data, and is
    de-duplicated map-side by the partial aggregate.
    """
    return procedures_clean.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("total_procedures"),
        F.sort_array(F.collect_set("procedure_code")).alias("procedure_codes"),
        F.max("procedure_date").alias("last_procedure_date"),
    )


def daily_procedure_counts(procedures_clean: DataFrame) -> DataFrame:
    """Procedures per (patient, care day); undated procedures match no day."""
    return (
        procedures_clean.where(F.col("procedure_date").isNotNull())
        .groupBy("patient_id", "procedure_date")
        .agg(F.count(F.lit(1)).alias("related_procedures"))
    )


def patient_summary(
    patients_clean: DataFrame,
    claims_clean: DataFrame,
    procedures_clean: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """One row per clean roster row with claim and procedure totals, risk tier and value."""
    return summary_from_rollups(
        patients_clean, claim_rollup(claims_clean), procedure_rollup(procedures_clean), rules
    )


def summary_from_rollups(
    patients_clean: DataFrame,
    claim_totals: DataFrame,
    procedure_totals: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Patient summary rows from roster rows and per-patient claim and procedure roll-ups."""
    joined = patients_clean.join(claim_totals, "patient_id", "left").join(
        procedure_totals, "patient_id", "left"
    )
    total = F.col("claim_total_exact").cast("double")
    n_proc = F.coalesce(F.col("total_procedures"), F.lit(0).cast("bigint"))
    total_amount = F.coalesce(total, F.lit(0.0))
    return joined.select(
        *[F.col(c) for c in patients_clean.columns],
        F.coalesce(F.col("total_claims"), F.lit(0).cast("bigint")).alias("total_claims"),
        total_amount.alias("total_claim_amount"),
        F.coalesce(total / F.col("total_claims"), F.lit(0.0)).alias("avg_claim_amount"),
        F.col("last_claim_date"),
        F.col("first_claim_date"),
        n_proc.alias("total_procedures"),
        F.col("procedure_codes"),
        F.col("last_procedure_date"),
        risk_tier(total_amount, rules).alias("patient_risk_score"),
        (total_amount + n_proc * F.lit(rules.value_per_procedure)).alias("patient_lifetime_value"),
    )


def claims_enriched(
    patients_clean: DataFrame,
    claims_clean: DataFrame,
    procedures_clean: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Claims of clean roster patients with demographics, same-day procedures, age group, complexity."""
    daily = daily_procedure_counts(procedures_clean).withColumnRenamed("procedure_date", "claim_date")
    demographics = patients_clean.select("patient_id", "age", "gender", "city", "state")
    with_roster = salted_join(claims_clean, demographics, "patient_id")
    joined = with_roster.join(daily, ["patient_id", "claim_date"], "left")
    related = F.coalesce(F.col("related_procedures"), F.lit(0).cast("bigint"))
    return joined.select(
        *[F.col(c) for c in claims_clean.columns],
        "age",
        "gender",
        "city",
        "state",
        related.alias("related_procedures"),
        age_group("age", rules).alias("age_group"),
        (F.col("claim_amount") / F.lit(rules.complexity_divisor) + related).alias("claim_complexity"),
    )


def patient_claim_means(claims_clean: DataFrame) -> DataFrame:
    """Per patient, the mean claim amount (exact total over count)."""
    return claim_rollup(claims_clean).select(
        "patient_id",
        (F.col("claim_total_exact").cast("double") / F.col("total_claims")).alias("avg_patient_claim"),
    )


def procedure_analytics(
    patients_clean: DataFrame, claims_clean: DataFrame, procedures_clean: DataFrame
) -> DataFrame:
    """Procedures of clean roster patients with age, gender, the patient's mean claim and the period.

    The roster columns and the claim mean are joined at patient level first
    (both about one row per patient), so the large procedure side is shuffled
    once, into a single join.
    """
    patient_side = patients_clean.select("patient_id", "age", "gender").join(
        patient_claim_means(claims_clean), "patient_id", "left"
    )
    joined = salted_join(procedures_clean, patient_side, "patient_id", "inner")
    return joined.select(
        *[F.col(c) for c in procedures_clean.columns],
        "age",
        "gender",
        "avg_patient_claim",
        month_label("procedure_date").alias("procedure_month"),
        F.year("procedure_date").alias("procedure_year"),
    )


# Reference SQL (DuckDB) for the three datasets above.
PATIENT_TOTALS_SQL = dsql.with_clean("SELECT * FROM ps", summary=True)

ENRICHED_CLAIMS_SQL = dsql.with_clean("SELECT * FROM ce", enriched=True)

PROCEDURES_WITH_PATIENT_SQL = dsql.with_clean(
    f"""
SELECT r.*, p.age, p.gender, m.avg_patient_claim,
       strftime(r.procedure_date, '%Y-%m') AS procedure_month, CAST(year(r.procedure_date) AS INTEGER) AS procedure_year
FROM rc r
JOIN pc p ON p.patient_id = r.patient_id
LEFT JOIN (SELECT patient_id, {dsql.money_sum('claim_amount')} / count(*) AS avg_patient_claim
           FROM cc GROUP BY patient_id) m ON m.patient_id = r.patient_id
"""
)

_BEFORE_CUTOFF = "(SELECT * FROM {t} WHERE received_at < TIMESTAMPTZ '2024-01-01 00:00:00+00')"

PATIENT_TOTALS_AS_OF_SQL = (
    PATIENT_TOTALS_SQL.replace("FROM patients p\n", "FROM " + _BEFORE_CUTOFF.format(t="patients") + " p\n")
    .replace("FROM claims\n", "FROM " + _BEFORE_CUTOFF.format(t="claims") + "\n")
    .replace("FROM procedures\n", "FROM " + _BEFORE_CUTOFF.format(t="procedures") + "\n")
)
