"""Business metrics over the enriched datasets: monthly, per state, per risk tier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import duckdb_sql as dsql
from carelake.functions.parse import money, month_label


def monthly_metrics(claims_enriched: DataFrame) -> DataFrame:
    """Per care month (NULL month for undated claims): volume, revenue, patients, approvals."""
    agg = claims_enriched.groupBy(month_label("claim_date").alias("month")).agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.sum(money("claim_amount")).cast("double").alias("total_revenue"),
        F.count_distinct("patient_id").alias("unique_patients"),
        F.count_if(F.col("claim_status") == "APPROVED").alias("approved_claims"),
        F.count_if(F.col("claim_status") == "DENIED").alias("denied_claims"),
    )
    return agg.select(
        "month",
        "total_claims",
        "total_revenue",
        (F.col("total_revenue") / F.col("total_claims")).alias("avg_claim_amount"),
        "unique_patients",
        "approved_claims",
        "denied_claims",
        (F.col("approved_claims") / F.col("total_claims") * 100).alias("approval_rate"),
        (F.col("total_revenue") / F.col("unique_patients")).alias("revenue_per_patient"),
    )


def state_analysis(patient_summary: DataFrame) -> DataFrame:
    """Per state as stored: patients, mean claim total, mean age, total value and a value rank.

    The rank is a window over the aggregated table, one row per state, so the
    single ordered partition it needs holds only as many rows as there are
    state values.
    """
    agg = patient_summary.groupBy("state").agg(
        F.count(F.lit(1)).alias("patient_count"),
        F.sum(money("total_claim_amount", wide=True)).alias("_claims_exact"),
        F.avg("age").alias("avg_age"),
        F.sum(money("patient_lifetime_value", wide=True)).cast("double").alias("total_state_value"),
    )
    rank_order = Window.orderBy(F.col("total_state_value").desc(), F.col("state").asc_nulls_last())
    return agg.select(
        "state",
        "patient_count",
        (F.col("_claims_exact").cast("double") / F.col("patient_count")).alias("avg_claim_per_patient"),
        "avg_age",
        "total_state_value",
        F.row_number().over(rank_order).alias("state_rank"),
    )


def risk_metrics(patient_summary: DataFrame) -> DataFrame:
    """Per risk tier present: patients, mean claim total, mean procedures, total value."""
    agg = patient_summary.groupBy("patient_risk_score").agg(
        F.count(F.lit(1)).alias("patient_count"),
        F.sum(money("total_claim_amount", wide=True)).alias("_claims_exact"),
        F.avg("total_procedures").alias("avg_procedures"),
        F.sum(money("patient_lifetime_value", wide=True)).cast("double").alias("total_value"),
    )
    return agg.select(
        "patient_risk_score",
        "patient_count",
        (F.col("_claims_exact").cast("double") / F.col("patient_count")).alias("avg_claims"),
        "avg_procedures",
        "total_value",
    )


def run_counts(patients_clean: DataFrame, claims_clean: DataFrame, procedures_clean: DataFrame) -> DataFrame:
    """Row counts of the three clean tables, one row each."""
    def one(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("dataset"), "row_count"
        )

    return one("patients_clean", patients_clean).unionByName(
        one("claims_clean", claims_clean)
    ).unionByName(one("procedures_clean", procedures_clean))


# Reference SQL (DuckDB) for the metrics above.
MONTHLY_CLAIM_METRICS_SQL = dsql.with_clean(
    f"""
SELECT month, total_claims, total_revenue, total_revenue / total_claims AS avg_claim_amount, unique_patients,
       approved_claims, denied_claims, approved_claims / total_claims * 100 AS approval_rate,
       total_revenue / unique_patients AS revenue_per_patient
FROM (SELECT strftime(claim_date, '%Y-%m') AS month, count(*)::BIGINT AS total_claims,
             {dsql.money_sum('claim_amount')} AS total_revenue, count(DISTINCT patient_id)::BIGINT AS unique_patients,
             count(*) FILTER (WHERE claim_status = 'APPROVED')::BIGINT AS approved_claims,
             count(*) FILTER (WHERE claim_status = 'DENIED')::BIGINT AS denied_claims
      FROM ce GROUP BY 1)
""",
    enriched=True,
)

STATE_VALUE_RANKING_SQL = dsql.with_clean(
    """
SELECT state, patient_count, avg_claim_per_patient, avg_age, total_state_value,
       CAST(row_number() OVER (ORDER BY total_state_value DESC, state ASC NULLS LAST) AS INTEGER) AS state_rank
FROM (SELECT state, count(*)::BIGINT AS patient_count,
             CAST(sum(CAST(total_claim_amount AS DECIMAL(38,6))) AS DOUBLE) / count(*) AS avg_claim_per_patient,
             avg(age)::DOUBLE AS avg_age,
             CAST(sum(CAST(patient_lifetime_value AS DECIMAL(38,6))) AS DOUBLE) AS total_state_value
      FROM ps GROUP BY state)
""",
    summary=True,
)

RISK_TIER_METRICS_SQL = dsql.with_clean(
    """
SELECT patient_risk_score, count(*)::BIGINT AS patient_count,
       CAST(sum(CAST(total_claim_amount AS DECIMAL(38,6))) AS DOUBLE) / count(*) AS avg_claims,
       avg(total_procedures)::DOUBLE AS avg_procedures,
       CAST(sum(CAST(patient_lifetime_value AS DECIMAL(38,6))) AS DOUBLE) AS total_value
FROM ps GROUP BY patient_risk_score
""",
    summary=True,
)

CLEAN_TABLE_COUNTS_SQL = dsql.with_clean(
    """
SELECT 'patients_clean' AS dataset, count(*)::BIGINT AS row_count FROM pc
UNION ALL SELECT 'claims_clean', count(*)::BIGINT FROM cc
UNION ALL SELECT 'procedures_clean', count(*)::BIGINT FROM rc
"""
)
