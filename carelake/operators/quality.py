"""Validation and standardisation of the three raw feeds.

Rows are rejected silently by the clean datasets; the reject and report
operators here describe what was rejected and why, from the same rules.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.parse import (
    normalize_name,
    normalize_status,
    parse_amount,
    parse_date,
    parse_int,
)
from carelake.functions import duckdb_sql as dsql
from carelake.rules import DEFAULT_RULES, Rules


def _listed_ids(exclusions: DataFrame) -> DataFrame:
    """Non-NULL exclusion ids; repeats are harmless for the semi and anti joins that use them."""
    return exclusions.select("patient_id").where(F.col("patient_id").isNotNull())


def _replace(df: DataFrame, **cols: Column) -> DataFrame:
    """Replace or append columns in one projection, keeping existing positions."""
    return df.withColumns(cols)


def patients_clean(
    patients: DataFrame,
    exclusions: DataFrame,
    as_of: date | Column,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Validated, standardised roster.

    Keeps rows with a present id (spaces count as present), not listed in
    ``exclusions`` (exact text), with both names present and a whole-number
    age in range. Names are trimmed and capitalised per word; age becomes INT.
    Repeated rows are kept. The exclusion is an anti join, so NULL or repeated
    exclusion ids are harmless and the list never passes through the driver;
    Spark broadcasts it only when its measured size is under the broadcast
    threshold and shuffles it otherwise.
    """
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    age = parse_int("age")
    valid = patients.where(
        F.col("patient_id").isNotNull()
        & (F.length("patient_id") > 0)
        & F.col("first_name").isNotNull()
        & F.col("last_name").isNotNull()
        & age.between(rules.min_age, rules.max_age)
    )
    kept = valid.join(_listed_ids(exclusions), "patient_id", "left_anti")
    out = _replace(
        kept,
        first_name=normalize_name("first_name"),
        last_name=normalize_name("last_name"),
        age=parse_int("age"),
        data_quality_score=F.lit(rules.quality_score),
        processed_date=as_of_col,
    )
    return out.select(*patients.columns, "data_quality_score", "processed_date")


def conform_claims(claims: DataFrame) -> DataFrame:
    """Every raw claim with typed amount and date, plus whether each parsed."""
    amount = parse_amount("claim_amount")
    claim_date = parse_date("claim_date")
    return claims.withColumns(
        {
            "claim_amount": amount,
            "claim_date": claim_date,
            "amount_ok": amount.isNotNull(),
            "date_ok": claim_date.isNotNull(),
        }
    )


def claims_clean(claims: DataFrame, as_of: date | Column, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Claims with ids present and an amount strictly inside the allowed range.

    Dates are typed but not checked: an unparseable date becomes NULL and the
    row stays. Status is trimmed and upper-cased; ``days_since_claim`` counts
    whole days from the care date to ``as_of``.
    """
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    amount = parse_amount("claim_amount")
    kept = claims.where(
        F.col("claim_id").isNotNull()
        & F.col("patient_id").isNotNull()
        & (amount > F.lit(rules.min_amount))
        & (amount < F.lit(rules.max_amount))
    )
    claim_date = parse_date("claim_date")
    return _replace(
        kept,
        claim_amount=amount,
        claim_date=claim_date,
        claim_status=normalize_status("claim_status"),
        days_since_claim=F.datediff(as_of_col, claim_date),
    )


def procedures_clean(procedures: DataFrame) -> DataFrame:
    """Procedures with id, patient and code present; name standardised, date typed."""
    kept = procedures.where(
        F.col("procedure_id").isNotNull()
        & F.col("patient_id").isNotNull()
        & F.col("procedure_code").isNotNull()
    )
    return _replace(
        kept,
        procedure_name=normalize_name("procedure_name"),
        procedure_date=parse_date("procedure_date"),
    )


def _reasons(*checks: tuple[str, Column]) -> Column:
    """Names of the checks whose condition is true, in the given order."""
    return F.array_compact(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    )


def _patient_rule_flags(patients: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Each raw patient row with one boolean per roster rule (NULL tests count as failed)."""
    listed = _listed_ids(exclusions).distinct().withColumn("_listed", F.lit(True))
    age = parse_int("age")
    joined = patients.join(listed, "patient_id", "left")
    return joined.select(
        *patients.columns,
        (F.col("patient_id").isNotNull() & (F.length("patient_id") > 0)).alias("id_present"),
        F.col("_listed").isNull().alias("not_excluded"),
        F.col("first_name").isNotNull().alias("first_name_present"),
        F.col("last_name").isNotNull().alias("last_name_present"),
        F.coalesce(age.between(0, 120), F.lit(False)).alias("age_in_range"),
    )


PATIENT_RULES = ["id_present", "not_excluded", "first_name_present", "last_name_present", "age_in_range"]


def quality_scores(patients: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Every raw patient row scored 0..100, 20 points per roster rule passed.

    ``failed_rules`` lists failed rules in rule order. Rows scoring 100 are
    exactly the rows :func:`patients_clean` keeps. The exclusion ids are
    de-duplicated before the left join so a repeated listing cannot repeat a
    patient row.
    """
    flags = _patient_rule_flags(patients, exclusions)
    passed = sum(F.col(r).cast("int") for r in PATIENT_RULES)
    return flags.select(
        *patients.columns,
        (passed * F.lit(20.0)).alias("data_quality_score"),
        _reasons(*[(r, ~F.col(r)) for r in PATIENT_RULES]).alias("failed_rules"),
    )


def claim_rejects(claims: DataFrame) -> DataFrame:
    """Raw claims that :func:`claims_clean` drops, with every reason that applies."""
    amount = parse_amount("claim_amount")
    reasons = _reasons(
        ("missing_claim_id", F.col("claim_id").isNull()),
        ("missing_patient_id", F.col("patient_id").isNull()),
        ("unparseable_amount", amount.isNull()),
        ("amount_not_positive", amount <= 0),
        ("amount_too_large", amount >= 1_000_000),
    )
    return claims.withColumn("reasons", reasons).where(F.size("reasons") > 0)


def procedure_rejects(procedures: DataFrame) -> DataFrame:
    """Raw procedures that :func:`procedures_clean` drops, with every reason that applies."""
    reasons = _reasons(
        ("missing_procedure_id", F.col("procedure_id").isNull()),
        ("missing_patient_id", F.col("patient_id").isNull()),
        ("missing_code", F.col("procedure_code").isNull()),
    )
    return procedures.withColumn("reasons", reasons).where(F.size("reasons") > 0)


def _rule_counts(df: DataFrame, feed: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per rule: rows whose test is false or NULL, and the feed's row count.

    All rules of a feed are counted in a single pass (one aggregate with one
    conditional count per rule), then unpivoted into rows.
    """
    aggs = [F.count_if(~F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules]
    wide = df.agg(F.count(F.lit(1)).alias("total_rows"), *aggs)
    return wide.select(
        F.lit(feed).alias("feed"),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("rule"), F.col(name).alias("failed_rows"))
                    for name, _ in rules
                ]
            )
        ),
        F.col("total_rows"),
    ).select("feed", "rule", "failed_rows", "total_rows")


def feed_validation_report(
    patients: DataFrame, exclusions: DataFrame, claims: DataFrame, procedures: DataFrame
) -> DataFrame:
    """Per feed and rule, how many raw rows fail it (14 rows, zeros included)."""
    flags = _patient_rule_flags(patients, exclusions)
    amount = parse_amount("claim_amount")
    status = normalize_status("claim_status")
    p = _rule_counts(flags, "patients", [(r, F.col(r)) for r in PATIENT_RULES])
    c = _rule_counts(
        claims,
        "claims",
        [
            ("claim_id_present", F.col("claim_id").isNotNull()),
            ("patient_id_present", F.col("patient_id").isNotNull()),
            ("amount_in_range", (amount > 0) & (amount < 1_000_000)),
            ("date_valid", parse_date("claim_date").isNotNull()),
            ("status_known", status.isin("APPROVED", "DENIED", "PENDING")),
        ],
    )
    r = _rule_counts(
        procedures,
        "procedures",
        [
            ("procedure_id_present", F.col("procedure_id").isNotNull()),
            ("patient_id_present", F.col("patient_id").isNotNull()),
            ("code_present", F.col("procedure_code").isNotNull()),
            ("date_valid", parse_date("procedure_date").isNotNull()),
        ],
    )
    return p.unionByName(c).unionByName(r)


# Reference SQL (DuckDB, over the raw tables as views) stating what the
# operators above return; the tests compare each operator with it.
CLEAN_PATIENTS_SQL = dsql.PATIENTS_CLEAN
CLEAN_CLAIMS_SQL = dsql.CLAIMS_CLEAN
CLEAN_PROCEDURES_SQL = dsql.PROCEDURES_CLEAN

CONFORMED_CLAIMS_SQL = f"""
SELECT claim_id, patient_id, {dsql.p_amount('claim_amount')} AS claim_amount, {dsql.p_date('claim_date')} AS claim_date,
       claim_status, received_at, source_file,
       {dsql.p_amount('claim_amount')} IS NOT NULL AS amount_ok, {dsql.p_date('claim_date')} IS NOT NULL AS date_ok
FROM claims
"""

CLAIM_REJECTS_SQL = f"""
SELECT * FROM (
  SELECT claims.*, list_filter([
      CASE WHEN claim_id IS NULL THEN 'missing_claim_id' END,
      CASE WHEN patient_id IS NULL THEN 'missing_patient_id' END,
      CASE WHEN {dsql.p_amount('claim_amount')} IS NULL THEN 'unparseable_amount' END,
      CASE WHEN {dsql.p_amount('claim_amount')} <= 0 THEN 'amount_not_positive' END,
      CASE WHEN {dsql.p_amount('claim_amount')} >= 1000000 THEN 'amount_too_large' END], lambda x: x IS NOT NULL) AS reasons
  FROM claims) WHERE len(reasons) > 0
"""

PROCEDURE_REJECTS_SQL = """
SELECT * FROM (
  SELECT procedures.*, list_filter([
      CASE WHEN procedure_id IS NULL THEN 'missing_procedure_id' END,
      CASE WHEN patient_id IS NULL THEN 'missing_patient_id' END,
      CASE WHEN procedure_code IS NULL THEN 'missing_code' END], lambda x: x IS NOT NULL) AS reasons
  FROM procedures) WHERE len(reasons) > 0
"""

_PATIENT_FLAGS = f"""
  SELECT p.*,
    coalesce(patient_id IS NOT NULL AND length(patient_id) > 0, false) AS id_present,
    NOT EXISTS (SELECT 1 FROM exclusions e WHERE e.patient_id = p.patient_id) AS not_excluded,
    first_name IS NOT NULL AS first_name_present, last_name IS NOT NULL AS last_name_present,
    coalesce({dsql.p_int('age')} BETWEEN 0 AND 120, false) AS age_in_range
  FROM patients p"""

PATIENT_QUALITY_SCORES_SQL = f"""
WITH f AS ({_PATIENT_FLAGS})
SELECT patient_id, first_name, last_name, age, gender, city, state, received_at, source_file,
  20.0 * (id_present::INT + not_excluded::INT + first_name_present::INT + last_name_present::INT
          + age_in_range::INT)::DOUBLE AS data_quality_score,
  list_filter([CASE WHEN NOT id_present THEN 'id_present' END, CASE WHEN NOT not_excluded THEN 'not_excluded' END,
               CASE WHEN NOT first_name_present THEN 'first_name_present' END,
               CASE WHEN NOT last_name_present THEN 'last_name_present' END,
               CASE WHEN NOT age_in_range THEN 'age_in_range' END], lambda x: x IS NOT NULL) AS failed_rules
FROM f
"""

FEED_RULE_FAILURES_SQL = f"""
WITH pf AS ({_PATIENT_FLAGS}),
cf AS (
  SELECT claim_id IS NOT NULL AS claim_id_present, patient_id IS NOT NULL AS patient_id_present,
    coalesce({dsql.p_amount('claim_amount')} > 0 AND {dsql.p_amount('claim_amount')} < 1000000, false) AS amount_in_range,
    {dsql.p_date('claim_date')} IS NOT NULL AS date_valid,
    coalesce(upper(trim(claim_status, ' ')) IN ('APPROVED', 'DENIED', 'PENDING'), false) AS status_known
  FROM claims),
rf AS (
  SELECT procedure_id IS NOT NULL AS procedure_id_present, patient_id IS NOT NULL AS patient_id_present,
    procedure_code IS NOT NULL AS code_present, {dsql.p_date('procedure_date')} IS NOT NULL AS date_valid
  FROM procedures)
SELECT 'patients' AS feed, rule, failed_rows, total_rows FROM (
  SELECT unnest(['id_present','not_excluded','first_name_present','last_name_present','age_in_range']) AS rule,
         unnest([count(*) FILTER (WHERE NOT id_present), count(*) FILTER (WHERE NOT not_excluded), count(*) FILTER (WHERE NOT first_name_present),
                 count(*) FILTER (WHERE NOT last_name_present), count(*) FILTER (WHERE NOT age_in_range)])::BIGINT AS failed_rows,
         count(*)::BIGINT AS total_rows FROM pf)
UNION ALL
SELECT 'claims', rule, failed_rows, total_rows FROM (
  SELECT unnest(['claim_id_present','patient_id_present','amount_in_range','date_valid','status_known']) AS rule,
         unnest([count(*) FILTER (WHERE NOT claim_id_present), count(*) FILTER (WHERE NOT patient_id_present), count(*) FILTER (WHERE NOT amount_in_range),
                 count(*) FILTER (WHERE NOT date_valid), count(*) FILTER (WHERE NOT status_known)])::BIGINT AS failed_rows,
         count(*)::BIGINT AS total_rows FROM cf)
UNION ALL
SELECT 'procedures', rule, failed_rows, total_rows FROM (
  SELECT unnest(['procedure_id_present','patient_id_present','code_present','date_valid']) AS rule,
         unnest([count(*) FILTER (WHERE NOT procedure_id_present), count(*) FILTER (WHERE NOT patient_id_present), count(*) FILTER (WHERE NOT code_present),
                 count(*) FILTER (WHERE NOT date_valid)])::BIGINT AS failed_rows,
         count(*)::BIGINT AS total_rows FROM rf)
"""


def state_value_review(patients: DataFrame) -> DataFrame:
    """Per raw roster state text: its trimmed upper-cased form, rows and distinct patients.

    Dirty variants (lower case, padding) split per-state metrics, which group
    by the state exactly as stored; this lists every variant with the form it
    would take and whether it differs from the stored text.
    """
    cleaned = F.upper(F.trim("state"))
    return patients.groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("patient_id").alias("patients"),
    ).select(
        "state",
        cleaned.alias("normalised_state"),
        (~F.col("state").eqNullSafe(cleaned)).alias("needs_cleaning"),
        "rows",
        "patients",
    )


STATE_VALUE_REVIEW_SQL = """
SELECT state, upper(trim(state, ' ')) AS normalised_state, state IS DISTINCT FROM upper(trim(state, ' ')) AS needs_cleaning,
       count(*)::BIGINT AS rows, count(DISTINCT patient_id)::BIGINT AS patients
FROM patients GROUP BY state
"""
