"""Analyses over the clean and enriched datasets.

Scale notes, applying throughout:

* Row-level inputs are first aggregated to the smallest grain the answer
  needs, (patient, code) or (patient, care day), before any join or window.
  A patient holding a large share of all rows then contributes at most one row
  per code or per day, bounded by the code catalogue and the calendar.
* Per-group windows are only used over such aggregated grains, or over keys
  that include the care day, never over all raw rows of one patient.
* Top-k per group is two-phase: a top-k within salted buckets of the group,
  then the final top-k over at most k rows per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import duckdb_sql as dsql
from carelake.session import shared_dir
from carelake.functions.parse import amount_band, money, month_label, risk_tier

TOP_K_BUCKETS = 64


def _exact_sum(c: Column | str) -> Column:
    return F.sum(money(c)).cast("double")


def _roster_multiplicity(patients_clean: DataFrame, *cols: str) -> DataFrame:
    """Clean roster rows per patient id (and the given columns); repeats multiply joined rows."""
    return patients_clean.groupBy("patient_id", *cols).agg(F.count(F.lit(1)).alias("roster_rows"))


def top_procedure_codes(
    patients_clean: DataFrame, procedures_clean: DataFrame, k: int = 20
) -> DataFrame:
    """The k codes with most procedure-analytics rows, with distinct patients.

    Procedure-analytics rows are procedures paired with every clean roster row
    of their patient. Counting per (patient, code) first and weighting by the
    patient's roster rows gives the same counts without materialising the
    pairs, and bounds the hot patient to one row per code.
    """
    per_patient = procedures_clean.groupBy("patient_id", "procedure_code").agg(
        F.count(F.lit(1)).alias("n")
    )
    paired = per_patient.join(_roster_multiplicity(patients_clean), "patient_id")
    per_code = paired.groupBy("procedure_code").agg(
        F.sum(F.col("n") * F.col("roster_rows")).alias("procedures"),
        F.count(F.lit(1)).alias("patients"),
    )
    top = per_code.orderBy(F.col("procedures").desc(), F.col("procedure_code").asc()).limit(k)
    rank = Window.orderBy(F.col("procedures").desc(), F.col("procedure_code").asc())
    return top.select(
        F.row_number().over(rank).alias("rank"), "procedure_code", "procedures", "patients"
    )


def top_codes_per_state(
    patients_clean: DataFrame, procedures_clean: DataFrame, k: int = 5
) -> DataFrame:
    """Per patient state (as stored), the k most performed codes.

    Procedures are counted per (patient, code) before pairing them with roster
    rows, so the join never sees more than one row per patient and code.
    """
    per_patient = procedures_clean.groupBy("patient_id", "procedure_code").agg(
        F.count(F.lit(1)).alias("n")
    )
    roster = _roster_multiplicity(patients_clean, "state")
    per_state = (
        per_patient.join(roster, "patient_id")
        .groupBy("state", "procedure_code")
        .agg(F.sum(F.col("n") * F.col("roster_rows")).alias("procedures"))
    )
    w = Window.partitionBy("state").orderBy(F.col("procedures").desc(), F.col("procedure_code").asc())
    ranked = per_state.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("state", "rank", "procedure_code", "procedures")


def code_year_pivot(procedures_clean: DataFrame, first_year: int = 2020, last_year: int = 2024) -> DataFrame:
    """Procedures per code with one count column per care year, plus other years and undated."""
    y = F.year("procedure_date")
    cols = [F.count_if(y == yr).alias(f"y{yr}") for yr in range(first_year, last_year + 1)]
    return procedures_clean.groupBy("procedure_code").agg(
        *cols,
        F.count_if((y < first_year) | (y > last_year)).alias("other_years"),
        F.count_if(F.col("procedure_date").isNull()).alias("no_date"),
    )


def procedure_code_pairs(procedures_clean: DataFrame) -> DataFrame:
    """For each unordered pair of codes seen on one patient's care day: visits and patients.

    A visit's distinct codes are collected (bounded by the catalogue), pairs are
    generated inside the row with array functions, and counts are first taken
    per (patient, pair) so distinct patients need no extra distinct pass.
    """
    visits = (
        procedures_clean.where(F.col("procedure_date").isNotNull())
        .groupBy("patient_id", "procedure_date")
        .agg(F.sort_array(F.collect_set("procedure_code")).alias("codes"))
        .where(F.size("codes") > 1)
    )
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.size("codes") - 1),
            lambda i: F.transform(
                F.slice("codes", i + 1, F.size("codes")),
                lambda b: F.struct(F.element_at("codes", i).alias("code_a"), b.alias("code_b")),
            ),
        )
    )
    per_patient = (
        visits.select("patient_id", F.explode(pairs).alias("p"))
        .groupBy("p.code_a", "p.code_b", "patient_id")
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    return per_patient.groupBy("code_a", "code_b").agg(
        F.sum("visits").alias("visits"), F.count(F.lit(1)).alias("patients")
    )


_CLAIM_ORDER = ["claim_id", "received_at", "source_file", "claim_amount", "claim_status"]


def claim_running_totals(claims_clean: DataFrame) -> DataFrame:
    """Each patient's claim number and running exact total in care-date order.

    Computed in two levels so no window holds all claims of one patient:
    day totals give each (patient, day) the count and sum before it (a window
    over the patient's distinct days), and the rows of one (patient, day) are
    numbered within that day. The final number and total add the two.
    """
    dated = claims_clean.where(F.col("claim_date").isNotNull()).withColumn("m", money("claim_amount"))
    days = dated.groupBy("patient_id", "claim_date").agg(
        F.count(F.lit(1)).alias("day_n"), F.sum("m").alias("day_sum")
    )
    before = Window.partitionBy("patient_id").orderBy("claim_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    day_offsets = days.select(
        "patient_id",
        "claim_date",
        F.coalesce(F.sum("day_n").over(before), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("day_sum").over(before), F.lit(0).cast("decimal(28,6)")).alias("sum_before"),
    )
    in_day = Window.partitionBy("patient_id", "claim_date").orderBy(
        *[F.col(c).asc_nulls_first() for c in _CLAIM_ORDER]
    )
    rows = dated.select(
        "patient_id",
        "claim_date",
        "claim_id",
        "claim_amount",
        F.row_number().over(in_day).alias("seq_in_day"),
        F.sum("m").over(in_day.rowsBetween(Window.unboundedPreceding, 0)).alias("sum_in_day"),
    )
    joined = rows.join(day_offsets, ["patient_id", "claim_date"])
    return joined.select(
        "patient_id",
        (F.col("n_before") + F.col("seq_in_day")).cast("bigint").alias("claim_seq"),
        "claim_id",
        "claim_date",
        "claim_amount",
        (F.col("sum_before") + F.col("sum_in_day")).cast("double").alias("running_amount"),
    )


def claim_gaps(claims_clean: DataFrame) -> DataFrame:
    """Per patient with two or more distinct care dates: count and min, max, mean day gaps."""
    dates = claims_clean.where(F.col("claim_date").isNotNull()).select("patient_id", "claim_date").distinct()
    w = Window.partitionBy("patient_id").orderBy("claim_date")
    gaps = dates.withColumn("gap", F.datediff("claim_date", F.lag("claim_date").over(w)))
    return (
        gaps.groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("care_dates"),
            F.min("gap").alias("min_gap_days"),
            F.max("gap").alias("max_gap_days"),
            F.avg("gap").alias("mean_gap_days"),
        )
        .where(F.col("care_dates") >= 2)
    )


def _top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int, salt_col: str) -> DataFrame:
    """Rows ranked 1..k within ``group`` by ``order``, computed in two phases.

    Phase one keeps the top k within (group, hash bucket of ``salt_col``), so a
    group with a huge share of rows is sorted by many tasks; phase two ranks the
    at most k x buckets survivors of each group.
    """
    bucket = F.abs(F.xxhash64(salt_col)) % TOP_K_BUCKETS
    first = Window.partitionBy(group, "_bucket").orderBy(*order)
    survivors = (
        df.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") <= k)
        .drop("_r", "_bucket")
    )
    final = Window.partitionBy(group).orderBy(*order)
    return survivors.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)


def top_patients_per_state(patient_summary: DataFrame, k: int = 10) -> DataFrame:
    """Per state as stored, the k summary rows of highest lifetime value."""
    order = [
        F.col("patient_lifetime_value").desc(),
        F.col("patient_id").asc(),
        F.col("received_at").asc(),
    ]
    top = _top_k_per_group(patient_summary, "state", order, k, "patient_id")
    return top.select("state", "rank", "patient_id", "patient_lifetime_value", "patient_risk_score")


def care_episodes(claims_clean: DataFrame, procedures_clean: DataFrame, gap_days: int = 30) -> DataFrame:
    """Per patient, care episodes of claims and procedures separated by gaps over ``gap_days``.

    Events are first reduced to one row per (patient, care day) with claim and
    procedure counts and the exact claim total; the episode split is a window
    over a patient's distinct care days, which the calendar bounds.
    """
    claim_days = (
        claims_clean.where(F.col("claim_date").isNotNull())
        .groupBy("patient_id", F.col("claim_date").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.lit(0).cast("bigint").alias("procedures"),
            F.sum(money("claim_amount")).alias("amount"),
        )
    )
    proc_days = (
        procedures_clean.where(F.col("procedure_date").isNotNull())
        .groupBy("patient_id", F.col("procedure_date").alias("day"))
        .agg(
            F.lit(0).cast("bigint").alias("claims"),
            F.count(F.lit(1)).alias("procedures"),
            F.lit(None).cast("decimal(28,6)").alias("amount"),
        )
    )
    days = (
        claim_days.unionByName(proc_days)
        .groupBy("patient_id", "day")
        .agg(F.sum("claims").alias("claims"), F.sum("procedures").alias("procedures"), F.sum("amount").alias("amount"))
    )
    w = Window.partitionBy("patient_id").orderBy("day")
    starts = days.withColumn(
        "_new",
        F.when(F.datediff("day", F.lag("day").over(w)) > gap_days, 1).otherwise(0),
    ).withColumn("episode_no", (F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)) + 1).cast("int"))
    return starts.groupBy("patient_id", "episode_no").agg(
        F.min("day").alias("start_date"),
        F.max("day").alias("end_date"),
        F.sum("claims").cast("bigint").alias("claims"),
        F.sum("procedures").cast("bigint").alias("procedures"),
        F.coalesce(F.sum("amount").cast("double"), F.lit(0.0)).alias("amount"),
    )


def claims_cube(claims_enriched: DataFrame) -> DataFrame:
    """Claims, exact revenue and distinct patients for every subset of (state, age group, gender).

    The enriched claims are first reduced to one row per (state, age group,
    gender, patient), so the eight-way expansion of the cube runs over that
    much smaller table.
    """
    base = claims_enriched.groupBy("state", "age_group", "gender", "patient_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(money("claim_amount")).alias("amount")
    )
    cubed = base.cube("state", "age_group", "gender").agg(
        F.grouping("state").alias("gs"),
        F.grouping("age_group").alias("ga"),
        F.grouping("gender").alias("gg"),
        F.sum("n").alias("claims"),
        F.sum("amount").cast("double").alias("revenue"),
        F.count_distinct("patient_id").alias("patients"),
    )
    return cubed.select(
        "state",
        "age_group",
        "gender",
        (F.col("gs") == 1).alias("all_states"),
        (F.col("ga") == 1).alias("all_age_groups"),
        (F.col("gg") == 1).alias("all_genders"),
        F.col("claims").cast("bigint").alias("claims"),
        "revenue",
        "patients",
    )


def monthly_state_metrics(claims_enriched: DataFrame) -> DataFrame:
    """Per (care month, state): claims, exact revenue, distinct patients, approvals and rate."""
    agg = claims_enriched.groupBy(month_label("claim_date").alias("month"), "state").agg(
        F.count(F.lit(1)).alias("total_claims"),
        _exact_sum("claim_amount").alias("total_revenue"),
        F.count_distinct("patient_id").alias("unique_patients"),
        F.count_if(F.col("claim_status") == "APPROVED").alias("approved_claims"),
    )
    return agg.withColumn("approval_rate", F.col("approved_claims") / F.col("total_claims") * 100)


def risk_tier_history(
    patients_clean: DataFrame, claims_clean: DataFrame, first_year: int = 2020, last_year: int = 2024
) -> DataFrame:
    """Each clean patient's cumulative claim total and risk tier at each year end."""
    yearly = (
        claims_clean.where(F.col("claim_date").isNotNull() & (F.year("claim_date") <= last_year))
        .groupBy("patient_id", F.greatest(F.year("claim_date"), F.lit(first_year)).alias("year"))
        .agg(F.sum(money("claim_amount")).alias("amount"))
    )
    grid = patients_clean.select("patient_id").distinct().select(
        "patient_id", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year")
    )
    w = Window.partitionBy("patient_id").orderBy("year")
    cum = grid.join(yearly, ["patient_id", "year"], "left").withColumn(
        "cumulative_amount",
        F.coalesce(
            F.sum("amount").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("double"), F.lit(0.0)
        ),
    )
    tiered = cum.withColumn("tier", risk_tier("cumulative_amount"))
    return tiered.select(
        "patient_id",
        F.col("year").cast("int").alias("year"),
        "cumulative_amount",
        "tier",
        F.coalesce(F.col("tier") != F.lag("tier").over(w), F.lit(False)).alias("changed"),
    )


def monthly_seasonality(monthly_metrics: DataFrame) -> DataFrame:
    """Month-over-month revenue change and calendar-month seasonal index.

    Runs over the monthly table, one row per month, so its global windows hold
    only as many rows as the calendar span has months.
    """
    m = monthly_metrics.where(F.col("month").isNotNull()).select(
        "month", "total_revenue", F.substring("month", 6, 2).alias("mm")
    )
    exact = money("total_revenue", wide=True)
    by_month = Window.orderBy("month")
    cal = Window.partitionBy("mm")
    everything = Window.partitionBy()
    mean_cal = F.sum(exact).over(cal).cast("double") / F.count(F.lit(1)).over(cal)
    mean_all = F.sum(exact).over(everything).cast("double") / F.count(F.lit(1)).over(everything)
    return m.select(
        "month",
        "total_revenue",
        (F.col("total_revenue") - F.lag("total_revenue").over(by_month)).alias("revenue_change"),
        (mean_cal / mean_all).alias("seasonal_index"),
    )


def _lower_median(hist: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Per group, the value at 1-based position ceil(n/2) of its sorted non-negative values.

    ``hist`` holds (group, value, c): how many rows of the group have that
    value. Two levels, so no task sorts a group's rows: counts per whole-unit
    bucket (floor of the value) and a running count over a group's buckets
    find the bucket holding the median position; then a running count over
    that bucket's distinct values finds the median. Each window is bounded by
    the value range, not by the row count.
    """
    h = hist.withColumn("_b", F.floor(value))
    buckets = h.groupBy(group, "_b").agg(F.sum("c").alias("bc"))
    w = Window.partitionBy(group).orderBy("_b")
    cum = buckets.select(
        group,
        "_b",
        "bc",
        F.sum("bc").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.sum("bc").over(Window.partitionBy(group)).alias("n"),
    )
    position = F.ceil(F.col("n") / 2)
    before = F.col("cum") - F.col("bc")
    target = cum.where((before < position) & (F.col("cum") >= position)).select(
        group, "_b", (position - before).alias("_k")
    )
    inside = h.join(target, [group, "_b"])
    wi = Window.partitionBy(group).orderBy(value)
    ranked = inside.select(group, value, "_k", F.sum("c").over(wi.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"))
    return ranked.where(F.col("cum") >= F.col("_k")).groupBy(group).agg(F.min(value).alias(out))


def amount_outliers(claims_enriched: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Dated enriched claims whose amount exceeds the month median by more than ``threshold`` MADs.

    The median and the median absolute deviation of each month are computed
    from one histogram of (month, exact amount) counts, bounded by the value
    range. The histogram is checkpointed to the shared checkpoint folder, so
    every later step reads it instead of re-deriving the enriched claims,
    which are read once more only to flag outliers.
    """
    dated = claims_enriched.where(F.col("claim_date").isNotNull()).select(
        "claim_id", "patient_id", "claim_amount", month_label("claim_date").alias("month"),
        money("claim_amount").alias("m"),
    )
    shared_dir(claims_enriched.sparkSession)
    hist = dated.groupBy("month", "m").agg(F.count(F.lit(1)).alias("c")).checkpoint()
    med = _lower_median(hist, "month", "m", "med")
    deviations = (
        hist.join(med, "month")
        .groupBy("month", F.abs(F.col("m") - F.col("med")).alias("d"))
        .agg(F.sum("c").alias("c"))
    )
    mad = _lower_median(deviations, "month", "d", "mad")
    stats = med.join(mad, "month").where(F.col("mad") > 0)
    flagged = dated.join(stats, "month").where(F.col("m") > F.col("med") + F.lit(threshold) * F.col("mad"))
    return flagged.select(
        "claim_id",
        "patient_id",
        "month",
        "claim_amount",
        F.col("med").cast("double").alias("med"),
        F.col("mad").cast("double").alias("mad"),
        ((F.col("m") - F.col("med")) / F.col("mad")).cast("double").alias("score"),
    )


def code_name_conflicts(procedures_clean: DataFrame) -> DataFrame:
    """Codes (trimmed, upper-cased) described by two or more distinct standardised names."""
    code = F.upper(F.trim("procedure_code"))
    names = (
        procedures_clean.where(F.col("procedure_name").isNotNull())
        .groupBy(code.alias("procedure_code"), "procedure_name")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return (
        names.groupBy("procedure_code")
        .agg(
            F.sort_array(F.collect_list("procedure_name")).alias("names"),
            F.min_by("procedure_name", F.struct(-F.col("c"), F.col("procedure_name"))).alias("top_name"),
            F.sum("c").alias("rows"),
        )
        .where(F.size("names") >= 2)
    )


def same_day_match_rate(claims_enriched: DataFrame) -> DataFrame:
    """Per care month, the share of enriched claims with a same-day procedure."""
    matched = F.col("related_procedures") > 0
    agg = (
        claims_enriched.where(F.col("claim_date").isNotNull())
        .groupBy(month_label("claim_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.count_if(matched).alias("matched"),
            F.sum(F.when(matched, F.col("related_procedures"))).alias("_procs"),
        )
    )
    return agg.select(
        "month",
        "claims",
        "matched",
        (F.col("matched") / F.col("claims")).alias("match_rate"),
        F.when(F.col("matched") > 0, F.col("_procs") / F.col("matched")).alias("procedures_per_matched"),
    )


def denial_rates(claims_enriched: DataFrame) -> DataFrame:
    """Denial rate of decided claims per (age group, amount band)."""
    decided = claims_enriched.where(F.col("claim_status").isin("APPROVED", "DENIED"))
    agg = decided.groupBy("age_group", amount_band("claim_amount").alias("amount_band")).agg(
        F.count(F.lit(1)).alias("decided"), F.count_if(F.col("claim_status") == "DENIED").alias("denied")
    )
    return agg.withColumn("denial_rate", F.col("denied") / F.col("decided"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def late_claims(claims_clean: DataFrame, late_after_days: int = 60) -> DataFrame:
    """Per care month: clean claims, how many arrived over ``late_after_days`` late, and how late."""
    lag = F.datediff(utc_date("received_at"), F.col("claim_date"))
    agg = (
        claims_clean.where(F.col("claim_date").isNotNull())
        .groupBy(month_label("claim_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.count_if(lag > late_after_days).alias("late_claims"),
            F.max(lag).alias("max_lag_days"),
            F.count_if(lag < 0).alias("early_claims"),
        )
    )
    return agg.select(
        "month",
        "claims",
        "late_claims",
        (F.col("late_claims") / F.col("claims")).alias("late_share"),
        "max_lag_days",
        "early_claims",
    )


def _claims_per_patient(claims_clean: DataFrame) -> DataFrame:
    return claims_clean.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("claims"), F.sum(money("claim_amount")).alias("amount")
    )


def revenue_reconciliation(
    patients: DataFrame, exclusions: DataFrame, patients_clean: DataFrame, claims_clean: DataFrame
) -> DataFrame:
    """Clean claims split by why they do or do not reach the enriched claims.

    Claims are totalled per patient before the lookup, so the join sees one
    row per patient id and the hot patient costs nothing extra.
    """
    ids = (
        patients_clean.select("patient_id", F.lit(1).alias("k"))
        .unionByName(exclusions.where(F.col("patient_id").isNotNull()).select("patient_id", F.lit(2).alias("k")))
        .unionByName(patients.where(F.col("patient_id").isNotNull()).select("patient_id", F.lit(3).alias("k")))
        .groupBy("patient_id")
        .agg(F.min("k").alias("k"))
    )
    per = _claims_per_patient(claims_clean).join(ids, "patient_id", "left")
    reason = (
        F.when(F.col("k") == 1, "matched")
        .when(F.col("k") == 2, "excluded")
        .when(F.col("k") == 3, "rejected_patient")
        .otherwise("unknown_patient")
    )
    return per.groupBy(reason.alias("reason")).agg(
        F.sum("claims").cast("bigint").alias("claims"), F.sum("amount").cast("double").alias("amount")
    )


def exclusion_impact(patients: DataFrame, exclusions: DataFrame, claims_clean: DataFrame) -> DataFrame:
    """Per normalised issue type: excluded roster patients and the clean claims they carry."""
    roster_ids = patients.where(F.col("patient_id").isNotNull()).select("patient_id")
    listed = (
        exclusions.where(F.col("patient_id").isNotNull())
        .select(F.upper(F.trim("issue_type")).alias("issue"), "patient_id")
        .distinct()
        .join(roster_ids, "patient_id", "left_semi")
    )
    per = listed.join(_claims_per_patient(claims_clean), "patient_id", "left")
    return per.groupBy("issue").agg(
        F.count(F.lit(1)).alias("excluded_patients"),
        F.coalesce(F.sum("claims"), F.lit(0)).cast("bigint").alias("claims"),
        F.coalesce(F.sum("amount").cast("double"), F.lit(0.0)).alias("amount"),
    )


_ROSTER_ATTRS = ["first_name", "last_name", "age", "gender", "city", "state"]


def duplicate_patients(patients_clean: DataFrame) -> DataFrame:
    """Patient ids with more than one clean roster row: rows, distinct versions, arrival span."""
    attrs = [c for c in patients_clean.columns if c not in ("patient_id", "received_at", "source_file")]
    versions = patients_clean.groupBy("patient_id", *attrs).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return (
        versions.groupBy("patient_id")
        .agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
        )
        .where(F.col("rows") > 1)
    )


def claims_exact_dedup(claims: DataFrame) -> DataFrame:
    """One row per distinct raw claim row (NULLs equal), with its number of copies."""
    return claims.groupBy(*claims.columns).agg(F.count(F.lit(1)).alias("copies"))



# Reference SQL (DuckDB, raw tables as views) stating what the analyses return.
TOP_CODES_SQL = dsql.with_clean(
    """
SELECT CAST(row_number() OVER (ORDER BY procedures DESC, procedure_code) AS INTEGER) AS rank,
       procedure_code, procedures, patients
FROM (SELECT r.procedure_code, count(*)::BIGINT AS procedures, count(DISTINCT r.patient_id)::BIGINT AS patients
      FROM rc r JOIN pc p ON p.patient_id = r.patient_id
      GROUP BY 1 ORDER BY procedures DESC, procedure_code LIMIT 20)
"""
)

TOP_CODES_PER_STATE_SQL = dsql.with_clean(
    """
SELECT state, rank, procedure_code, procedures FROM (
  SELECT state, procedure_code, procedures,
         CAST(row_number() OVER (PARTITION BY state ORDER BY procedures DESC, procedure_code) AS INTEGER) AS rank
  FROM (SELECT p.state, r.procedure_code, count(*)::BIGINT AS procedures
        FROM rc r JOIN pc p ON p.patient_id = r.patient_id GROUP BY ALL))
WHERE rank <= 5
"""
)

CODE_YEAR_COUNTS_SQL = dsql.with_clean(
    """
SELECT procedure_code,
  count(*) FILTER (WHERE year(procedure_date) = 2020)::BIGINT AS y2020, count(*) FILTER (WHERE year(procedure_date) = 2021)::BIGINT AS y2021,
  count(*) FILTER (WHERE year(procedure_date) = 2022)::BIGINT AS y2022, count(*) FILTER (WHERE year(procedure_date) = 2023)::BIGINT AS y2023,
  count(*) FILTER (WHERE year(procedure_date) = 2024)::BIGINT AS y2024,
  count(*) FILTER (WHERE year(procedure_date) < 2020 OR year(procedure_date) > 2024)::BIGINT AS other_years,
  count(*) FILTER (WHERE procedure_date IS NULL)::BIGINT AS no_date
FROM rc GROUP BY procedure_code
"""
)

SAME_DAY_CODE_PAIRS_SQL = dsql.with_clean(
    """
, v AS (SELECT DISTINCT patient_id, procedure_date, procedure_code FROM rc WHERE procedure_date IS NOT NULL)
SELECT a.procedure_code AS code_a, b.procedure_code AS code_b, count(*)::BIGINT AS visits,
       count(DISTINCT a.patient_id)::BIGINT AS patients
FROM v a JOIN v b ON a.patient_id = b.patient_id AND a.procedure_date = b.procedure_date
 AND a.procedure_code < b.procedure_code
GROUP BY 1, 2
"""
)

RUNNING_CLAIM_TOTALS_SQL = dsql.with_clean(
    """
SELECT patient_id,
  row_number() OVER w AS claim_seq, claim_id, claim_date, claim_amount,
  CAST(sum(CAST(claim_amount AS DECIMAL(18,6))) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
    AS running_amount
FROM cc WHERE claim_date IS NOT NULL
WINDOW w AS (PARTITION BY patient_id ORDER BY claim_date, claim_id, received_at, source_file, claim_amount,
             claim_status NULLS FIRST)
"""
)

CLAIM_DATE_GAPS_SQL = dsql.with_clean(
    """
SELECT patient_id, count(*)::BIGINT AS care_dates, min(gap)::INTEGER AS min_gap_days, max(gap)::INTEGER AS max_gap_days,
       avg(gap)::DOUBLE AS mean_gap_days
FROM (SELECT patient_id, claim_date - lag(claim_date) OVER (PARTITION BY patient_id ORDER BY claim_date) AS gap
      FROM (SELECT DISTINCT patient_id, claim_date FROM cc WHERE claim_date IS NOT NULL))
GROUP BY patient_id HAVING count(*) >= 2
"""
)

TOP_PATIENTS_PER_STATE_SQL = dsql.with_clean(
    """
SELECT state, rank, patient_id, patient_lifetime_value, patient_risk_score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY state ORDER BY patient_lifetime_value DESC, patient_id, received_at)
                 AS INTEGER) AS rank FROM ps)
WHERE rank <= 10
""",
    summary=True,
)

CARE_EPISODES_SQL = dsql.with_clean(
    """
, ev AS (
  SELECT patient_id, claim_date AS day, 1 AS c, 0 AS r, CAST(claim_amount AS DECIMAL(18,6)) AS a FROM cc
  WHERE claim_date IS NOT NULL
  UNION ALL
  SELECT patient_id, procedure_date, 0, 1, NULL FROM rc WHERE procedure_date IS NOT NULL),
d AS (SELECT patient_id, day, sum(c) AS c, sum(r) AS r, sum(a) AS a FROM ev GROUP BY ALL),
e AS (SELECT *, CAST(1 + sum(CASE WHEN day - prev > 30 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY patient_id ORDER BY day ROWS UNBOUNDED PRECEDING) AS INTEGER) AS episode_no
      FROM (SELECT *, lag(day) OVER (PARTITION BY patient_id ORDER BY day) AS prev FROM d))
SELECT patient_id, episode_no, min(day) AS start_date, max(day) AS end_date, sum(c)::BIGINT AS claims,
       sum(r)::BIGINT AS procedures, coalesce(CAST(sum(a) AS DOUBLE), 0.0) AS amount
FROM e GROUP BY patient_id, episode_no
"""
)

CLAIMS_CUBE_SQL = dsql.with_clean(
    """
SELECT state, age_group, gender, grouping(state) = 1 AS all_states, grouping(age_group) = 1 AS all_age_groups,
       grouping(gender) = 1 AS all_genders, count(*)::BIGINT AS claims,
       CAST(sum(CAST(claim_amount AS DECIMAL(18,6))) AS DOUBLE) AS revenue,
       count(DISTINCT patient_id)::BIGINT AS patients
FROM ce GROUP BY CUBE (state, age_group, gender)
""",
    enriched=True,
)

MONTHLY_STATE_CLAIMS_SQL = dsql.with_clean(
    """
SELECT month, state, total_claims, total_revenue, unique_patients, approved_claims,
       approved_claims / total_claims * 100 AS approval_rate
FROM (SELECT strftime(claim_date, '%Y-%m') AS month, state, count(*)::BIGINT AS total_claims,
             CAST(sum(CAST(claim_amount AS DECIMAL(18,6))) AS DOUBLE) AS total_revenue,
             count(DISTINCT patient_id)::BIGINT AS unique_patients,
             count(*) FILTER (WHERE claim_status = 'APPROVED')::BIGINT AS approved_claims
      FROM ce GROUP BY 1, 2)
""",
    enriched=True,
)

YEAR_END_RISK_TIERS_SQL = dsql.with_clean(
    """
, g AS (SELECT DISTINCT patient_id, y.year FROM pc, (SELECT unnest(range(2020, 2025)) AS year) y),
c AS (SELECT g.patient_id, g.year,
        coalesce(CAST(sum(CAST(cc.claim_amount AS DECIMAL(18,6))) AS DOUBLE), 0.0) AS cumulative_amount
      FROM g LEFT JOIN cc ON cc.patient_id = g.patient_id AND cc.claim_date <= make_date(g.year, 12, 31)
      GROUP BY 1, 2),
t AS (SELECT *, CASE WHEN cumulative_amount > 50000 THEN 'HIGH' WHEN cumulative_amount > 10000 THEN 'MEDIUM'
                ELSE 'LOW' END AS tier FROM c)
SELECT patient_id, CAST(year AS INTEGER) AS year, cumulative_amount, tier,
       coalesce(tier <> lag(tier) OVER (PARTITION BY patient_id ORDER BY year), false) AS changed
FROM t
"""
)

MONTHLY_SEASONALITY_SQL = dsql.with_clean(
    f"""
, m AS (SELECT strftime(claim_date, '%Y-%m') AS month, {dsql.money_sum('claim_amount')} AS total_revenue
        FROM ce WHERE claim_date IS NOT NULL GROUP BY 1)
SELECT month, total_revenue, total_revenue - lag(total_revenue) OVER (ORDER BY month) AS revenue_change,
  (CAST(sum(CAST(total_revenue AS DECIMAL(38,6))) OVER (PARTITION BY substr(month, 6, 2)) AS DOUBLE)
     / count(*) OVER (PARTITION BY substr(month, 6, 2)))
  / (CAST(sum(CAST(total_revenue AS DECIMAL(38,6))) OVER () AS DOUBLE) / count(*) OVER ()) AS seasonal_index
FROM m
""",
    enriched=True,
)

AMOUNT_OUTLIERS_SQL = dsql.with_clean(
    """
, x AS (SELECT claim_id, patient_id, strftime(claim_date, '%Y-%m') AS month, claim_amount,
               CAST(claim_amount AS DECIMAL(18,6)) AS m FROM ce WHERE claim_date IS NOT NULL),
med AS (SELECT month, m AS med FROM (
          SELECT month, m, row_number() OVER (PARTITION BY month ORDER BY m) AS i, count(*) OVER (PARTITION BY month) AS n
          FROM x) WHERE i = ceil(n / 2)),
dev AS (SELECT x.month, abs(x.m - med.med) AS d FROM x JOIN med USING (month)),
mad AS (SELECT month, d AS mad FROM (
          SELECT month, d, row_number() OVER (PARTITION BY month ORDER BY d) AS i, count(*) OVER (PARTITION BY month) AS n
          FROM dev) WHERE i = ceil(n / 2))
SELECT claim_id, patient_id, month, claim_amount, CAST(med AS DOUBLE) AS med, CAST(mad AS DOUBLE) AS mad,
       CAST((m - med) / mad AS DOUBLE) AS score
FROM x JOIN med USING (month) JOIN mad USING (month)
WHERE mad > 0 AND m > med + 10 * mad
""",
    enriched=True,
)

CODE_NAME_CONFLICTS_SQL = dsql.with_clean(
    """
, n AS (SELECT upper(trim(procedure_code, ' ')) AS procedure_code, procedure_name, count(*) AS c
        FROM rc WHERE procedure_name IS NOT NULL GROUP BY 1, 2)
SELECT procedure_code, list_sort(list(procedure_name)) AS names, arg_min(procedure_name, (-c, procedure_name)) AS top_name,
       sum(c)::BIGINT AS rows
FROM n GROUP BY 1 HAVING count(*) >= 2
"""
)

SAME_DAY_MATCH_RATE_SQL = dsql.with_clean(
    """
SELECT month, claims, matched, matched / claims AS match_rate,
       CASE WHEN matched > 0 THEN procs / matched END AS procedures_per_matched
FROM (SELECT strftime(claim_date, '%Y-%m') AS month, count(*)::BIGINT AS claims,
             count(*) FILTER (WHERE related_procedures > 0)::BIGINT AS matched,
             sum(CASE WHEN related_procedures > 0 THEN related_procedures END) AS procs
      FROM ce WHERE claim_date IS NOT NULL GROUP BY 1)
""",
    enriched=True,
)

DENIAL_RATES_SQL = dsql.with_clean(
    """
SELECT age_group, amount_band, decided, denied, denied / decided AS denial_rate
FROM (SELECT age_group,
             CASE WHEN claim_amount < 100 THEN 'under_100' WHEN claim_amount < 1000 THEN '100_1k'
                  WHEN claim_amount < 10000 THEN '1k_10k' WHEN claim_amount < 100000 THEN '10k_100k'
                  ELSE '100k_plus' END AS amount_band,
             count(*)::BIGINT AS decided, count(*) FILTER (WHERE claim_status = 'DENIED')::BIGINT AS denied
      FROM ce WHERE claim_status IN ('APPROVED', 'DENIED') GROUP BY 1, 2)
""",
    enriched=True,
)

LATE_CLAIMS_SQL = dsql.with_clean(
    """
SELECT month, claims, late_claims, late_claims / claims AS late_share, max_lag_days, early_claims
FROM (SELECT strftime(claim_date, '%Y-%m') AS month, count(*)::BIGINT AS claims,
             count(*) FILTER (WHERE lag > 60)::BIGINT AS late_claims, max(lag)::INTEGER AS max_lag_days,
             count(*) FILTER (WHERE lag < 0)::BIGINT AS early_claims
      FROM (SELECT claim_date, CAST(CAST(timezone('UTC', received_at) AS DATE) - claim_date AS INTEGER) AS lag
            FROM cc WHERE claim_date IS NOT NULL)
      GROUP BY 1)
"""
)

REVENUE_RECONCILIATION_SQL = dsql.with_clean(
    """
SELECT reason, count(*)::BIGINT AS claims, CAST(sum(CAST(claim_amount AS DECIMAL(18,6))) AS DOUBLE) AS amount
FROM (SELECT c.claim_amount,
        CASE WHEN EXISTS (SELECT 1 FROM pc WHERE pc.patient_id = c.patient_id) THEN 'matched'
             WHEN EXISTS (SELECT 1 FROM exclusions e WHERE e.patient_id = c.patient_id) THEN 'excluded'
             WHEN EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = c.patient_id) THEN 'rejected_patient'
             ELSE 'unknown_patient' END AS reason
      FROM cc c)
GROUP BY reason
"""
)

EXCLUSION_IMPACT_SQL = dsql.with_clean(
    """
, l AS (SELECT DISTINCT upper(trim(issue_type, ' ')) AS issue, patient_id FROM exclusions e
        WHERE patient_id IS NOT NULL AND EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = e.patient_id))
SELECT issue, count(DISTINCT l.patient_id)::BIGINT AS excluded_patients, count(cc.patient_id)::BIGINT AS claims,
       coalesce(CAST(sum(CAST(cc.claim_amount AS DECIMAL(18,6))) AS DOUBLE), 0.0) AS amount
FROM l LEFT JOIN cc ON cc.patient_id = l.patient_id
GROUP BY issue
"""
)

DUPLICATE_PATIENTS_SQL = dsql.with_clean(
    """
SELECT patient_id, count(*)::BIGINT AS rows,
       count(DISTINCT (first_name, last_name, age, gender, city, state, data_quality_score, processed_date))::BIGINT
         AS versions,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM pc GROUP BY patient_id HAVING count(*) > 1
"""
)

CLAIM_COPIES_SQL = """
SELECT claim_id, patient_id, claim_amount, claim_date, claim_status, received_at, source_file, count(*)::BIGINT AS copies
FROM claims GROUP BY ALL
"""


def claim_arrival_lag(claims_clean: DataFrame, late_after_days: int = 60, accuracy: int = 10_000) -> DataFrame:
    """Per submitter: how long clean dated claims take to arrive after their care date.

    The submitter is the text after the last ``_s`` and before ``.csv`` in the
    delivered file name (rows without one form the NULL submitter). Lag
    percentiles are approximate (rank error at most n/accuracy) from a bounded
    quantile summary per submitter; counts, the maximum and the late share are
    exact. Use it to choose the delay of an arrival watermark.
    """
    sender = F.when(F.col("source_file").rlike(r"_s.*\.csv"), F.regexp_extract("source_file", r"^.*_s(.*?)\.csv", 1))
    lag = F.datediff(utc_date("received_at"), F.col("claim_date"))
    rows = claims_clean.where(F.col("claim_date").isNotNull()).select(sender.alias("sender"), lag.alias("lag"))
    agg = rows.groupBy("sender").agg(
        F.count(F.lit(1)).alias("claims"),
        F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy).alias("q"),
        F.max("lag").alias("max_lag_days"),
        F.count_if(F.col("lag") > late_after_days).alias("late_claims"),
    )
    return agg.select(
        "sender",
        "claims",
        F.col("q")[0].alias("p50_lag_days"),
        F.col("q")[1].alias("p90_lag_days"),
        F.col("q")[2].alias("p99_lag_days"),
        "max_lag_days",
        (F.col("late_claims") / F.col("claims")).alias("late_share"),
    )
