"""Tables maintained delivery by delivery: the current claim versions and the patient summary.

Each micro-batch of deliveries produces a new version of the maintained
tables from the latest version committed before it, written to
``v=<batch id>``, and then records the commit in a small log. A micro-batch
re-run after a failure has the same id and input, so it rewrites the same
version; a stop between writing and committing is therefore harmless, and
no delivery is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.operators import enrich, quality
from carelake.rules import DEFAULT_RULES, Rules
from carelake.sources import CLAIMS_SCHEMA, PROCEDURES_SCHEMA
from carelake.streaming.files import run_available

_LOG_SCHEMA = T.StructType([T.StructField("version", T.LongType())])


class VersionedTables:
    """A set of tables under one folder, versioned together by an integer id."""

    def __init__(self, spark: SparkSession, root: str, names: list[str]):
        self.spark, self.root, self.names = spark, root.rstrip("/"), names

    def path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v={version}"

    def latest_before(self, version: int) -> int | None:
        try:
            log = self.spark.read.schema(_LOG_SCHEMA).parquet(f"{self.root}/_log")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return None
            raise
        row = log.where(F.col("version") < version).agg(F.max("version")).first()
        return row[0]

    def read(self, name: str, version: int) -> DataFrame:
        return self.spark.read.parquet(self.path(name, version))

    def write(self, version: int, tables: dict[str, DataFrame]) -> None:
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(self.path(name, version))
        self.spark.createDataFrame([(version,)], _LOG_SCHEMA).write.mode("append").parquet(f"{self.root}/_log")

    def current(self, name: str) -> DataFrame:
        latest = self.latest_before(2**62)
        if latest is None:
            raise ValueError(f"no committed version under {self.root}")
        return self.read(name, latest)


def run_merges(
    stream: DataFrame,
    tables: VersionedTables,
    merge: Callable[[dict[str, DataFrame], DataFrame, Callable[[DataFrame], DataFrame]], dict[str, DataFrame]],
    checkpoint_dir: str,
) -> None:
    """Apply ``merge(previous tables, micro-batch, keep)`` to each micro-batch, committing a version per batch.

    Rows that several of the tables are made from are computed once if ``merge`` passes them
    through ``keep``. They are released when the version is written.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        previous = tables.latest_before(batch_id)
        if previous is None:
            raise ValueError("initialise the tables before merging deliveries")
        prior = {n: tables.read(n, previous) for n in tables.names}
        kept: list[DataFrame] = []

        def keep(rows: DataFrame) -> DataFrame:
            kept.append(rows.persist())
            return rows

        try:
            tables.write(batch_id, merge(prior, batch, keep))
        finally:
            for rows in kept:
                rows.unpersist()

    run_available(stream.writeStream.foreachBatch(per_batch), checkpoint_dir)


# --- current claim versions ------------------------------------------------------------------

RAW_CLAIM_COLUMNS = [f.name for f in CLAIMS_SCHEMA.fields]
# Newest first: arrival time, then file, then the values, NULL lowest.
VERSION_ORDER = ["received_at", "source_file", "claim_status", "claim_amount", "claim_date", "patient_id"]


def latest_claim_versions(rows: DataFrame) -> DataFrame:
    """One row per claim id: the raw values of its newest version and how many versions it has.

    ``rows`` are raw claim rows, optionally with a ``versions`` count each
    (a previously merged row); rows without one count once. The newest version
    is the greatest one by VERSION_ORDER, which holds every column but the id, so versions of one
    claim never need to be sorted together.
    """
    counted = rows if "versions" in rows.columns else rows.withColumn("versions", F.lit(1).cast("bigint"))
    keyed = counted.where(F.col("claim_id").isNotNull())
    best = keyed.groupBy("claim_id").agg(
        F.max(F.struct(*VERSION_ORDER)).alias("row"), F.sum("versions").cast("bigint").alias("versions")
    )
    return _unpacked(best)


def _unpacked(best: DataFrame) -> DataFrame:
    """Raw claim columns from ``claim_id`` and ``row``, a struct of the others."""
    return best.select("claim_id", *[F.col(f"row.{c}").alias(c) for c in RAW_CLAIM_COLUMNS[1:]], "versions")


def merge_claim_delivery(current: DataFrame, delivery: DataFrame) -> DataFrame:
    """Update existing claim ids and insert new ones from a delivery; older versions never win.

    The delivery is first reduced to one row per claim id, so the current table is shuffled once.
    """
    arrived = latest_claim_versions(delivery.select(*RAW_CLAIM_COLUMNS))
    old, new = (
        rows.select("claim_id", F.struct(*VERSION_ORDER).alias(f"{side}_row"), F.col("versions").alias(f"{side}_versions"))
        for side, rows in (("old", current), ("new", arrived))
    )
    both = old.join(new, "claim_id", "full")
    return _unpacked(
        both.select(
            "claim_id",
            F.greatest("old_row", "new_row").alias("row"),
            (F.coalesce("old_versions", F.lit(0)) + F.coalesce("new_versions", F.lit(0))).alias("versions"),
        )
    )


def init_current_claims(tables: VersionedTables, spark: SparkSession) -> None:
    empty = spark.createDataFrame([], CLAIMS_SCHEMA).withColumn("versions", F.lit(1).cast("bigint"))
    tables.write(-1, {"current": empty})


def claims_upsert_stream(spark: SparkSession, stream: DataFrame, table_dir: str, checkpoint_dir: str) -> VersionedTables:
    """Merge each micro-batch of delivered claim files into the current-claims table."""
    tables = VersionedTables(spark, table_dir, ["current"])
    if tables.latest_before(0) is None:
        init_current_claims(tables, spark)
    run_merges(stream, tables, lambda prior, b, _: {"current": merge_claim_delivery(prior["current"], b)}, checkpoint_dir)
    return tables


# --- patient summary maintained by delivery --------------------------------------------------

DELIVERY_COLUMNS = [
    "kind", "patient_id", "claim_id", "claim_amount", "claim_date", "claim_status",
    "procedure_id", "procedure_code", "procedure_name", "procedure_date", "received_at", "source_file",
]


def as_deliveries(claims: DataFrame, procedures: DataFrame) -> DataFrame:
    """Claim and procedure rows in one shape, tagged by ``kind``, so one stream can carry both."""
    c = claims.withColumn("kind", F.lit("claim"))
    p = procedures.withColumn("kind", F.lit("procedure"))
    return c.unionByName(p, allowMissingColumns=True).select(*DELIVERY_COLUMNS)


def _merge_claim_totals(old: DataFrame, delta: DataFrame) -> DataFrame:
    return old.unionByName(delta).groupBy("patient_id").agg(
        F.sum("total_claims").cast("bigint").alias("total_claims"),
        F.sum("claim_total_exact").alias("claim_total_exact"),
        F.max("last_claim_date").alias("last_claim_date"),
        F.min("first_claim_date").alias("first_claim_date"),
    )


def _merge_procedure_totals(old: DataFrame, delta: DataFrame) -> DataFrame:
    return old.unionByName(delta).groupBy("patient_id").agg(
        F.sum("total_procedures").cast("bigint").alias("total_procedures"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("procedure_codes")))).alias("procedure_codes"),
        F.max("last_procedure_date").alias("last_procedure_date"),
    )


def _replace_touched(old: DataFrame, new_rows: DataFrame, touched: DataFrame) -> DataFrame:
    return old.join(touched, "patient_id", "left_anti").unionByName(new_rows)


def merge_patient_delivery(
    prior: dict[str, DataFrame],
    batch: DataFrame,
    patients_clean: DataFrame,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
    keep: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> dict[str, DataFrame]:
    """Fold one micro-batch of deliveries into the roll-ups and re-publish touched patients' rows.

    All three tables need the delivery's roll-ups; ``keep`` may store them in between.
    """
    claims = quality.claims_clean(
        batch.where(F.col("kind") == "claim").select(*[f.name for f in CLAIMS_SCHEMA.fields]), as_of, rules
    )
    procedures = quality.procedures_clean(
        batch.where(F.col("kind") == "procedure").select(*[f.name for f in PROCEDURES_SCHEMA.fields])
    )
    delta_c = keep(enrich.claim_rollup(claims))
    delta_p = keep(enrich.procedure_rollup(procedures))
    touched = keep(delta_c.select("patient_id").unionByName(delta_p.select("patient_id")).distinct())
    old_c, old_p = prior["claim_totals"], prior["procedure_totals"]
    new_c = keep(_merge_claim_totals(old_c.join(touched, "patient_id", "left_semi"), delta_c))
    new_p = keep(_merge_procedure_totals(old_p.join(touched, "patient_id", "left_semi"), delta_p))
    roster = patients_clean.join(touched, "patient_id", "left_semi")
    summary_rows = enrich.summary_from_rollups(roster, new_c, new_p, rules)
    return {
        "claim_totals": _replace_touched(old_c, new_c, touched),
        "procedure_totals": _replace_touched(old_p, new_p, touched),
        "summary": _replace_touched(prior["summary"], summary_rows, touched),
    }


def init_patient_summary(
    tables: VersionedTables, spark: SparkSession, patients_clean: DataFrame, rules: Rules = DEFAULT_RULES
) -> None:
    """Version -1: every clean roster row with no claims or procedures yet."""
    no_c = enrich.claim_rollup(spark.createDataFrame([], quality.claims_clean(
        spark.createDataFrame([], CLAIMS_SCHEMA), date(2000, 1, 1)).schema))
    no_p = enrich.procedure_rollup(spark.createDataFrame([], quality.procedures_clean(
        spark.createDataFrame([], PROCEDURES_SCHEMA)).schema))
    tables.write(
        -1,
        {
            "claim_totals": no_c,
            "procedure_totals": no_p,
            "summary": enrich.summary_from_rollups(patients_clean, no_c, no_p, rules),
        },
    )


def patient_summary_stream(
    spark: SparkSession,
    stream: DataFrame,
    patients_clean: DataFrame,
    as_of: date,
    table_dir: str,
    checkpoint_dir: str,
) -> VersionedTables:
    """Maintain the published patient summary from a stream of claim and procedure deliveries."""
    tables = VersionedTables(spark, table_dir, ["claim_totals", "procedure_totals", "summary"])
    cached = patients_clean.is_cached
    roster = patients_clean if cached else patients_clean.persist()
    try:
        if tables.latest_before(0) is None:
            init_patient_summary(tables, spark, roster)
        run_merges(
            stream, tables, lambda prior, b, keep: merge_patient_delivery(prior, b, roster, as_of, keep=keep), checkpoint_dir
        )
    finally:
        if not cached:
            roster.unpersist()
    return tables
