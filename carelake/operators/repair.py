"""Repairing raw claims and procedures whose text the cleaning rules would not understand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.operators.joins import salted_join

# Text shapes that can be repaired, after trimming spaces.
MONEY_TEXT = r"^-?\$?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?\z"
US_DATE = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
PACKED_DATE = r"^([0-9]{4})([0-9]{2})([0-9]{2})\z"

LOG_COLUMNS = ["feed", "record_id", "patient_id", "received_at", "source_file", "field", "old_value", "new_value"]


def repaired_amount(column: str) -> Column:
    """An amount with a dollar sign or thousands separators as a plain number; else NULL."""
    text = F.trim(column)
    return F.when(text.rlike(MONEY_TEXT) & text.rlike("[$,]"), F.translate(text, "$,", ""))


def repaired_date(column: str) -> Column:
    """MM/dd/yyyy or yyyyMMdd as yyyy-MM-dd if there is such a day; else NULL."""
    text = F.trim(column)
    us = F.regexp_replace(text, US_DATE, "$3-$1-$2")
    packed = F.regexp_replace(text, PACKED_DATE, "$1-$2-$3")
    found = F.when(text.rlike(US_DATE), us).when(text.rlike(PACKED_DATE), packed)
    return F.when(F.try_to_date(found, "yyyy-MM-dd").isNotNull(), found)


def with_repairs(rows: DataFrame, **new_values: Column) -> DataFrame:
    """``rows`` with the given columns repaired, and ``repairs``: field, old and new value of each change."""
    made = [
        F.when(new.isNotNull(), F.struct(F.lit(c).alias("field"), F.col(c).alias("old_value"), new.alias("new_value")))
        for c, new in new_values.items()
    ]
    replaced = {c: F.coalesce(new, F.col(c)) for c, new in new_values.items()}
    return rows.withColumn("repairs", F.array_compact(F.array(*made))).withColumns(replaced)


def repaired_claims(claims: DataFrame) -> DataFrame:
    """Every claim with its amount and date repaired where possible."""
    return with_repairs(claims, claim_amount=repaired_amount("claim_amount"), claim_date=repaired_date("claim_date"))


def codes_by_name(procedures: DataFrame) -> DataFrame:
    """(name_key, known_code) of the names that always come with the same code."""
    code = F.upper(F.trim("procedure_code"))
    coded = procedures.where(code != "").select(name_key().alias("name_key"), code.alias("code"))
    codes = coded.where("name_key != ''").groupBy("name_key").agg(F.min("code").alias("known_code"), F.max("code").alias("last"))
    return codes.where("known_code = last").drop("last")


def name_key() -> Column:
    return F.lower(F.trim(F.col("procedure_name"), F.lit(" \t")))


def repaired_procedures(procedures: DataFrame) -> DataFrame:
    """Every procedure with its date repaired, and a missing code taken from its name if that tells it.

    Only rows without a code are joined with the names.
    """
    missing = F.coalesce(F.trim("procedure_code"), F.lit("")) == ""
    day = repaired_date("procedure_date")
    coded = with_repairs(procedures.where(~missing), procedure_date=day)
    named = procedures.where(missing).withColumn("name_key", name_key())
    named = salted_join(named, codes_by_name(procedures), "name_key", "left").drop("name_key")
    named = with_repairs(named, procedure_date=day, procedure_code=F.col("known_code"))
    return coded.unionByName(named.drop("known_code"))


def repair_log(repaired: DataFrame, feed: str, record_id: str) -> DataFrame:
    """One row per repaired field."""
    rows = repaired.select("*", F.explode("repairs").alias("r"))
    return rows.select(
        F.lit(feed).alias("feed"), F.col(record_id).alias("record_id"), "patient_id", "received_at", "source_file", "r.*"
    )


def repair_feeds(claims: DataFrame, procedures: DataFrame, target_root: str) -> DataFrame:
    """Write both feeds in full with repairs, as the tables that the batch job reads, and list the repairs.

    The given feeds are left as they are. Other fields stay as sent.
    """
    parts = []
    for feed, record_id, rows in (
        ("claims", "claim_id", repaired_claims(claims)),
        ("procedures", "procedure_id", repaired_procedures(procedures)),
    ):
        rows.drop("repairs").write.parquet(f"{target_root}/{feed}.parquet")
        parts.append(repair_log(rows, feed, record_id))
    return parts[0].unionByName(parts[1])


# Reference SQL (DuckDB) for the list of repairs.
def _date_sql(column: str) -> str:
    t = f"trim({column}, ' ')"
    us = f"regexp_replace({t}, '^(..)/(..)/(....)$', '\\3-\\1-\\2')"
    packed = f"regexp_replace({t}, '^(....)(..)(..)$', '\\1-\\2-\\3')"
    text = (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN {us} "
        f"WHEN regexp_full_match({t}, '[0-9]{{8}}') THEN {packed} END"
    )
    return f"CASE WHEN TRY_CAST({text} AS DATE) IS NOT NULL THEN {text} END"


_AMOUNT = "trim(claim_amount, ' ')"
FIELD_REPAIRS_SQL = f"""
WITH k AS (SELECT *, lower(trim(procedure_name, ' ' || chr(9))) AS name_key, nullif(upper(trim(procedure_code, ' ')), '') AS code
           FROM procedures),
known AS (SELECT name_key, min(code) AS code FROM k WHERE code IS NOT NULL AND name_key <> ''
          GROUP BY name_key HAVING count(DISTINCT code) = 1),
found AS (
  SELECT 'claims' AS feed, claim_id AS record_id, patient_id, received_at, source_file, 'claim_amount' AS field,
         claim_amount AS old_value,
         CASE WHEN regexp_full_match({_AMOUNT}, '-?\\$?([0-9]+|[0-9]{{1,3}}(,[0-9]{{3}})+)(\\.[0-9]+)?')
               AND regexp_matches({_AMOUNT}, '[$,]') THEN replace(replace({_AMOUNT}, '$', ''), ',', '') END AS new_value
  FROM claims
  UNION ALL SELECT 'claims', claim_id, patient_id, received_at, source_file, 'claim_date', claim_date,
                   {_date_sql('claim_date')} FROM claims
  UNION ALL SELECT 'procedures', procedure_id, patient_id, received_at, source_file, 'procedure_date', procedure_date,
                   {_date_sql('procedure_date')} FROM procedures
  UNION ALL SELECT 'procedures', procedure_id, patient_id, received_at, source_file, 'procedure_code', procedure_code,
                   known.code FROM k JOIN known USING (name_key) WHERE k.code IS NULL)
SELECT * FROM found WHERE new_value IS NOT NULL
"""
