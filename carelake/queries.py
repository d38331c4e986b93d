"""Runnable jobs: each takes a session and a folder of Parquet feeds and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each reads the four
raw feeds it needs from ``root`` (``patients``, ``claims``, ``procedures``,
``exclusions`` as ``{name}.parquet``), applies the library operators and
returns the result without collecting it. Dates default to
:data:`carelake.rules.REPORT_DATE` so reruns are reproducible.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import (
    analytics,
    approx,
    completion,
    cost_model,
    enrich,
    golden,
    graph,
    history,
    metrics,
    models,
    patterns,
    quality,
    repair,
    timeline,
)
from carelake.plans import  lake
from carelake.plans.incremental import latest_claim_versions
from carelake.rules import REPORT_DATE
from carelake.session import fresh_dir
from carelake.sources import read_feed


class Clean:
    """The three clean tables of one feed folder, built lazily from the same reads."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        as_of: date = REPORT_DATE,
        received_before: datetime | None = None,
    ):
        self.spark, self.root, self.as_of = spark, root, as_of
        self.patients_raw = read_feed(spark, root, "patients")
        self.claims_raw = read_feed(spark, root, "claims")
        self.procedures_raw = read_feed(spark, root, "procedures")
        self.exclusions = read_feed(spark, root, "exclusions")
        if received_before is not None:
            cutoff = F.lit(received_before).cast("timestamp")
            self.patients_raw = self.patients_raw.where(F.col("received_at") < cutoff)
            self.claims_raw = self.claims_raw.where(F.col("received_at") < cutoff)
            self.procedures_raw = self.procedures_raw.where(F.col("received_at") < cutoff)

    @property
    def patients(self) -> DataFrame:
        return quality.patients_clean(self.patients_raw, self.exclusions, self.as_of)

    @property
    def claims(self) -> DataFrame:
        return quality.claims_clean(self.claims_raw, self.as_of)

    @property
    def procedures(self) -> DataFrame:
        return quality.procedures_clean(self.procedures_raw)

    def summary(self) -> DataFrame:
        return enrich.patient_summary(self.patients, self.claims, self.procedures)

    def enriched(self) -> DataFrame:
        return enrich.claims_enriched(self.patients, self.claims, self.procedures)

    def procedure_analytics(self) -> DataFrame:
        return enrich.procedure_analytics(self.patients, self.claims, self.procedures)


def published(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Write one dataset of the lake to a fresh folder and read it back."""
    target = fresh_dir(spark, "lake")
    lake.write_dataset(rows, target, name)
    return lake.read_dataset(spark, target, name)


def patients_clean(spark: SparkSession, root: str) -> DataFrame:
    """Validated, standardised patient roster, written as a dataset."""
    return published(spark, "patients_clean", Clean(spark, root).patients)


def claims_clean(spark: SparkSession, root: str) -> DataFrame:
    """Validated claims with typed amount and date and days since the claim, written as a dataset.

    An empty status would read back as NULL, as it names a folder; here it stays as it is.
    """
    rows = Clean(spark, root).claims
    published(spark, "claims_clean", rows)
    return rows


def procedures_clean(spark: SparkSession, root: str) -> DataFrame:
    """Validated procedures with typed date and standardised name, written as a dataset."""
    return published(spark, "procedures_clean", Clean(spark, root).procedures)


def patient_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-patient totals, risk tier and lifetime value, written as a dataset."""
    return published(spark, "patient_summary", Clean(spark, root).summary())


def claims_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Claims with demographics, same-day procedures, age group and complexity, written as a dataset.

    An empty status or state stays as it is, as in :func:`claims_clean`.
    """
    rows = Clean(spark, root).enriched()
    published(spark, "claims_enriched", rows)
    return rows


def procedure_analytics(spark: SparkSession, root: str) -> DataFrame:
    """Procedures with patient age, gender, mean claim and period, written as a dataset."""
    return published(spark, "procedure_analytics", Clean(spark, root).procedure_analytics())


def monthly_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Monthly claim volume, revenue, distinct patients and approval rate, written as a dataset."""
    return published(spark, "monthly_metrics", metrics.monthly_metrics(Clean(spark, root).enriched()))


def state_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Per-state patient counts, means, total value and value rank, written as a dataset."""
    return published(spark, "state_analysis", metrics.state_analysis(Clean(spark, root).summary()))


def risk_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per risk tier patient counts, means and total value, written as a dataset."""
    return published(spark, "risk_metrics", metrics.risk_metrics(Clean(spark, root).summary()))


def run_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the three clean tables."""
    c = Clean(spark, root)
    return metrics.run_counts(c.patients, c.claims, c.procedures)


def conform_claims(spark: SparkSession, root: str) -> DataFrame:
    """Every raw claim with typed amount and date and parse flags."""
    return quality.conform_claims(read_feed(spark, root, "claims"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every raw patient row scored by the roster rules it passes."""
    return quality.quality_scores(read_feed(spark, root, "patients"), read_feed(spark, root, "exclusions"))


def claim_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Raw claims the clean claims drop, with reasons, written to a quarantine dataset and read back."""
    target = fresh_dir(spark, "quarantine")
    path = lake.write_quarantine(quality.claim_rejects(read_feed(spark, root, "claims")), target, "claims")
    return spark.read.parquet(path)


def procedure_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Raw procedures the clean procedures drop, with reasons, written to a quarantine dataset and read back."""
    target = fresh_dir(spark, "quarantine")
    path = lake.write_quarantine(quality.procedure_rejects(read_feed(spark, root, "procedures")), target, "procedures")
    return spark.read.parquet(path)


def feed_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and rule, the raw rows failing it."""
    c = Clean(spark, root)
    return quality.feed_validation_report(c.patients_raw, c.exclusions, c.claims_raw, c.procedures_raw)


def top_procedure_codes(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most performed codes among analysed procedures."""
    c = Clean(spark, root)
    return analytics.top_procedure_codes(c.patients, c.procedures)


def top_codes_per_state(spark: SparkSession, root: str) -> DataFrame:
    """The five most performed codes per patient state."""
    c = Clean(spark, root)
    return analytics.top_codes_per_state(c.patients, c.procedures)


def code_year_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Procedure counts per code and care year."""
    return analytics.code_year_pivot(Clean(spark, root).procedures)


def procedure_code_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Code pairs performed on one patient's care day."""
    return analytics.procedure_code_pairs(Clean(spark, root).procedures)


def claim_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per-patient running claim number and total in care-date order."""
    return analytics.claim_running_totals(Clean(spark, root).claims)


def claim_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per-patient gaps between care dates."""
    return analytics.claim_gaps(Clean(spark, root).claims)


def top_patients_per_state(spark: SparkSession, root: str) -> DataFrame:
    """The ten patients of highest lifetime value per state."""
    return analytics.top_patients_per_state(Clean(spark, root).summary())


def care_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Care episodes split by gaps over 30 days."""
    c = Clean(spark, root)
    return analytics.care_episodes(c.claims, c.procedures)


def claims_cube(spark: SparkSession, root: str) -> DataFrame:
    """Claims and revenue for every subset of state, age group and gender."""
    return analytics.claims_cube(Clean(spark, root).enriched())


def monthly_state_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Monthly claim metrics per state."""
    return analytics.monthly_state_metrics(Clean(spark, root).enriched())


def risk_tier_history(spark: SparkSession, root: str) -> DataFrame:
    """Year-end cumulative claim totals and risk tiers 2020 to 2024."""
    c = Clean(spark, root)
    return analytics.risk_tier_history(c.patients, c.claims)


def monthly_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month revenue change and seasonal index."""
    return analytics.monthly_seasonality(metrics.monthly_metrics(Clean(spark, root).enriched()))


def amount_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Claims far above their care month's median amount."""
    return analytics.amount_outliers(Clean(spark, root).enriched())


def code_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Codes with more than one standardised name."""
    return analytics.code_name_conflicts(Clean(spark, root).procedures)


def same_day_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per month, the share of enriched claims with a same-day procedure."""
    return analytics.same_day_match_rate(Clean(spark, root).enriched())


def denial_rates(spark: SparkSession, root: str) -> DataFrame:
    """Denial rate of decided claims by age group and amount band."""
    return analytics.denial_rates(Clean(spark, root).enriched())


def late_claims(spark: SparkSession, root: str) -> DataFrame:
    """Per care month, clean claims that arrived late."""
    return analytics.late_claims(Clean(spark, root).claims)


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Clean-claim revenue by whether and why it reaches the enriched claims."""
    c = Clean(spark, root)
    return analytics.revenue_reconciliation(c.patients_raw, c.exclusions, c.patients, c.claims)


def exclusion_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per issue type, excluded roster patients and their clean claims."""
    c = Clean(spark, root)
    return analytics.exclusion_impact(c.patients_raw, c.exclusions, c.claims)


def duplicate_patients(spark: SparkSession, root: str) -> DataFrame:
    """Patient ids repeated in the clean roster."""
    return analytics.duplicate_patients(Clean(spark, root).patients)


def claims_exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw claim rows with their copy counts."""
    return analytics.claims_exact_dedup(read_feed(spark, root, "claims"))


def patient_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of roster attributes."""
    return history.patient_history(read_feed(spark, root, "patients"))


def claim_adjudication_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per claim, its status sequence and time to decision."""
    return history.claim_adjudication_timeline(read_feed(spark, root, "claims"))


# Cut-off of the published point-in-time summary example.
SUMMARY_CUTOFF = datetime(2024, 1, 1, tzinfo=timezone.utc)


def patient_summary_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Patient summary from only the rows received before the cut-off."""
    return Clean(spark, root, received_before=SUMMARY_CUTOFF).summary()


LAKE_DATABASE = "carelake_lake"


def approx_unique_patients_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct patients per care month and state."""
    return approx.approx_unique_patients_monthly(Clean(spark, root).enriched())


def approx_amount_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate claim amount percentiles per state."""
    return approx.approx_amount_percentiles(Clean(spark, root).enriched())


def claims_audit_sample(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible 1% sample of clean claims per status."""
    return approx.claims_audit_sample(Clean(spark, root).claims)


def approx_top_patients_by_claims(spark: SparkSession, root: str) -> DataFrame:
    """Patients holding at least 0.1% of all clean claims."""
    return approx.heavy_hitter_patients(Clean(spark, root).claims)


def patient_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Roster records linked into identity clusters."""
    return graph.patient_identity_clusters(Clean(spark, root).patients)


def code_pathway_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of procedure codes over care transitions."""
    return graph.code_pathway_rank(Clean(spark, root).procedures)


def frequent_procedure_sets(spark: SparkSession, root: str) -> DataFrame:
    """Code sets in at least 0.2% of visits."""
    return patterns.frequent_procedure_sets(Clean(spark, root).procedures)


def claim_denial_model(spark: SparkSession, root: str) -> DataFrame:
    """Train the denial model, save it and the scores, and return the saved scores."""
    out = fresh_dir(spark, "denial-model")
    # Training reads the claims several times, so their joins run once and not for each pass.
    Clean(spark, root).enriched().write.parquet(f"{out}/claims")
    scores = models.claim_denial_model(spark.read.parquet(f"{out}/claims"), f"{out}/model")
    scores.write.mode("overwrite").parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def patient_segments(spark: SparkSession, root: str) -> DataFrame:
    """Patient segments by claim value, procedures, age and recency."""
    return models.patient_segments(Clean(spark, root).summary(), REPORT_DATE)


def monthly_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Six-month revenue and claim volume forecast."""
    last_month = models.last_complete_month(read_feed(spark, root, "claims"))
    return models.monthly_revenue_forecast(metrics.monthly_metrics(Clean(spark, root).enriched()), last_month)


def claim_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per submitter, the distribution of arrival lag after the care date."""
    return analytics.claim_arrival_lag(Clean(spark, root).claims)


def state_value_review(spark: SparkSession, root: str) -> DataFrame:
    """Every raw roster state text with its normalised form, rows and patients."""
    return quality.state_value_review(read_feed(spark, root, "patients"))


def patient_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every clean patient's claims and procedures, numbered in date order."""
    c = Clean(spark, root)
    folder = fresh_dir(spark, "timeline")
    return timeline.patient_timeline(c.patients, c.claims, c.procedures, folder)


def feed_repair(spark: SparkSession, root: str) -> DataFrame:
    """Repair amounts, dates and missing codes in both feeds, and list what was repaired."""
    folder = fresh_dir(spark, "repaired")
    return repair.repair_feeds(read_feed(spark, root, "claims"), read_feed(spark, root, "procedures"), folder)


def claims_completion(spark: SparkSession, root: str) -> DataFrame:
    """Per care month 2020 to 2024, the claim value still to arrive at the start of 2025."""
    return completion.claims_completion(Clean(spark, root).claims, date(2020, 1, 1), date(2025, 1, 1))


def golden_patients(spark: SparkSession, root: str) -> DataFrame:
    """One record per person with its claims and procedures, each counted once."""
    c = Clean(spark, root)
    claims = quality.claims_clean(latest_claim_versions(c.claims_raw).drop("versions"), c.as_of)
    procedures = quality.procedures_clean(c.procedures_raw.distinct())
    clusters = graph.patient_identity_clusters(c.patients)
    return golden.golden_patients(c.patients, clusters, claims, procedures, fresh_dir(spark, "golden"))


def patient_cost_model(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's chance, as known at the start of 2024, to leave the LOW tier through that year's claims."""
    c = Clean(spark, root)
    return cost_model.patient_cost_model(c.patients, c.claims, c.procedures, 2024, fresh_dir(spark, "cost-model"))
