"""Every event of every clean patient in date order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import duckdb_sql as dsql
from carelake.operators.ordering import numbered


def events(claims_clean: DataFrame, procedures_clean: DataFrame) -> DataFrame:
    """Clean claims and procedures in one shape."""
    claims = claims_clean.select(
        "patient_id",
        F.col("claim_date").alias("event_date"),
        F.lit("claim").alias("kind"),
        F.col("claim_id").alias("ref"),
        F.col("claim_status").alias("detail"),
        F.col("claim_amount").alias("amount"),
    )
    procedures = procedures_clean.select(
        "patient_id",
        F.col("procedure_date").alias("event_date"),
        F.lit("procedure").alias("kind"),
        F.col("procedure_id").alias("ref"),
        F.col("procedure_code").alias("detail"),
        F.lit(None).cast("double").alias("amount"),
    )
    return claims.unionByName(procedures)


def patient_timeline(
    patients_clean: DataFrame, claims_clean: DataFrame, procedures_clean: DataFrame, folder: str
) -> DataFrame:
    """One row per event of a clean patient, numbered from 1 by date; undated events come last.

    A patient without events has one row with the number 0. A patient's events may fill many
    tasks: see :func:`carelake.operators.ordering.numbered`, which stores them in ``folder``.
    """
    patients = patients_clean.select("patient_id").distinct()
    found = events(claims_clean, procedures_clean).join(patients, "patient_id", "left_semi")
    order = [F.col("event_date").asc_nulls_last(), "kind", "ref", "detail", "amount"]
    placed = numbered(found, ["patient_id"], order, folder)
    columns = ["patient_id", "event_no", "event_date", "kind", "ref", "detail", "amount"]
    dated = placed.withColumn("event_no", F.col("place") + 1).select(columns)
    quiet = patients.join(placed.select("patient_id").distinct(), "patient_id", "left_anti")
    return dated.unionByName(quiet.withColumn("event_no", F.lit(0).cast("long")), allowMissingColumns=True)


# Reference SQL (DuckDB) for the numbered events.
PATIENT_EVENTS_SQL = dsql.with_clean(
    """
, ev AS (SELECT patient_id, claim_date AS event_date, 'claim' AS kind, claim_id AS ref, claim_status AS detail,
                claim_amount AS amount FROM cc
         UNION ALL
         SELECT patient_id, procedure_date, 'procedure', procedure_id, procedure_code, NULL FROM rc),
known AS (SELECT DISTINCT patient_id FROM pc)
SELECT known.patient_id,
       CASE WHEN kind IS NULL THEN 0 ELSE row_number() OVER (
         PARTITION BY known.patient_id ORDER BY event_date ASC NULLS LAST, kind ASC NULLS FIRST, ref ASC NULLS FIRST,
         detail ASC NULLS FIRST, amount ASC NULLS FIRST) END AS event_no,
       event_date, kind, ref, detail, amount
FROM known LEFT JOIN ev ON ev.patient_id = known.patient_id
"""
)
