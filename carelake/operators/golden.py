"""One record per person, with each claim and procedure counted once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.parse import exact_money_sum, risk_tier
from carelake.operators.joins import salted_join
from carelake.rules import DEFAULT_RULES, Rules

ATTRIBUTES = ["first_name", "last_name", "age", "gender", "city", "state"]


def latest(column: str) -> Column:
    """A column's value in the row received last of those that have one; of equal ones the greatest."""
    dated = F.when(F.col(column).isNotNull(), F.struct("received_at", column))
    return F.max(dated)[column].alias(column)


def merged_roster(patients_clean: DataFrame, person: DataFrame) -> DataFrame:
    """One row per person with its ids and newest attributes; the ids of all persons stay off the driver."""
    return patients_clean.join(person.hint("merge"), "patient_id").groupBy("person_id").agg(
        F.sort_array(F.collect_set("patient_id")).alias("patient_ids"), *[latest(c) for c in ATTRIBUTES]
    )


def golden_patients(
    patients_clean: DataFrame,
    clusters: DataFrame,
    claims: DataFrame,
    procedures: DataFrame,
    target_root: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the merged roster with the claims and procedures that it counts, and return the roster.

    ``clusters`` (patient_id, cluster_id) says which ids are one person. Each attribute comes from
    the newest row that has it. ``claims`` and ``procedures`` are clean rows without repeats; each
    is written with its person_id, and those of ids outside the roster are left out. An id belongs
    to one person, so no claim counts twice.
    """
    spark = patients_clean.sparkSession
    person = clusters.select("patient_id", F.col("cluster_id").alias("person_id"))
    person.write.parquet(f"{target_root}/person-ids")
    person = spark.read.parquet(f"{target_root}/person-ids")
    for name, rows in (("claims", claims), ("procedures", procedures)):
        salted_join(rows, person, "patient_id").write.parquet(f"{target_root}/{name}")
    counted = {name: spark.read.parquet(f"{target_root}/{name}").groupBy("person_id") for name in ("claims", "procedures")}
    claim_totals = counted["claims"].agg(
        F.count(F.lit(1)).alias("total_claims"), exact_money_sum("claim_amount").alias("total_claim_amount")
    )
    procedure_totals = counted["procedures"].agg(F.count(F.lit(1)).alias("total_procedures"))

    merged = merged_roster(patients_clean, person)
    total = F.coalesce("total_claim_amount", F.lit(0.0))
    roster = merged.join(claim_totals, "person_id", "left").join(procedure_totals, "person_id", "left").select(
        "person_id",
        "patient_ids",
        *ATTRIBUTES,
        F.coalesce("total_claims", F.lit(0)).alias("total_claims"),
        total.alias("total_claim_amount"),
        F.coalesce("total_procedures", F.lit(0)).alias("total_procedures"),
        risk_tier(total, rules).alias("patient_risk_score"),
    )
    roster.write.parquet(f"{target_root}/patients")
    return spark.read.parquet(f"{target_root}/patients")
