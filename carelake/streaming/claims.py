"""Streaming jobs over claim deliveries.

Each job is split in two: a streaming part that runs over newly delivered
files (``*_stream``), and a read part that returns the job's current result
from what the stream has written (``*_result``). Aggregations stream as
per-batch partial aggregates keyed by micro-batch id, which makes each batch
exactly-once, never drops late rows, and needs no open state at the end of a
run; the final answer is a small batch aggregate over the partials.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.parse import age_group, money, month_label, parse_amount, parse_date, parse_money_text
from carelake.operators.analytics import utc_date
from carelake.operators.quality import claims_clean
from carelake.rules import DEFAULT_RULES, Rules
from carelake.sources import CLAIMS_SCHEMA
from carelake.streaming.files import read_batches, run_available, write_batches

# --- landing: append each new file once --------------------------------------------------------


def ingest_stream(stream: DataFrame, landing_dir: str, checkpoint_dir: str) -> None:
    """Append newly delivered raw claim rows, unchanged, to the Parquet landing table.

    The file sink commits each micro-batch in its own log, so a restart after a
    stop neither loses nor repeats rows.
    """
    run_available(stream.writeStream.format("parquet").outputMode("append"), checkpoint_dir, landing_dir)


def landing_table(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The landing table's committed rows, in raw claims columns."""
    return spark.read.schema(CLAIMS_SCHEMA).parquet(landing_dir)


# --- hourly intake ------------------------------------------------------------------------------

HOURLY_PARTIALS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("parsed_amount", T.DecimalType(38, 6)),
        T.StructField("unparsed_lines", T.LongType()),
        T.StructField("batch", T.LongType()),
    ]
)


def _hourly_partial(batch: DataFrame) -> DataFrame:
    amount = parse_money_text("claim_amount")
    return batch.groupBy(F.window("received_at", "1 hour").start.alias("window_start"), "source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.try_sum(amount).try_cast("decimal(38,6)").alias("parsed_amount"),
        F.count_if(parse_amount("claim_amount").isNull()).alias("unparsed_lines"),
    )


def hourly_intake_stream(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Stream per (hour of arrival, file) partial counts of newly delivered claim lines."""
    write_batches(stream, _hourly_partial, out_dir, checkpoint_dir)


def hourly_intake_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per arrival hour: lines, distinct files, exact parsed amount and unparsed lines."""
    partials = read_batches(spark, out_dir, HOURLY_PARTIALS)
    per_file = partials.groupBy("window_start", "source_file").agg(
        F.sum("lines").alias("lines"), F.try_sum("parsed_amount").alias("amt"), F.sum("unparsed_lines").alias("un")
    )
    return per_file.groupBy("window_start").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.try_sum("amt").cast("double"), F.lit(0.0)).alias("parsed_amount"),
        F.sum("un").cast("bigint").alias("unparsed_lines"),
    )


# --- late arrival alerts ------------------------------------------------------------------------


def late_claim_alerts(claims: DataFrame, late_after_days: int = 60) -> DataFrame:
    """Claim lines received more than ``late_after_days`` days after a parseable care date."""
    care = parse_date("claim_date")
    lag = F.datediff(utc_date("received_at"), care)
    return claims.select(
        "claim_id", "patient_id", "claim_date", "received_at", "source_file",
        care.alias("care_date"), lag.alias("lag_days"),
    ).where(F.col("lag_days") > late_after_days)


def late_claims_stream(stream: DataFrame, alerts_dir: str, checkpoint_dir: str) -> None:
    """Append late-arrival alerts for newly delivered lines; a restart repeats no alert."""
    run_available(
        late_claim_alerts(stream).writeStream.format("parquet").outputMode("append"), checkpoint_dir, alerts_dir
    )


LATE_ALERT_SCHEMA = T.StructType(
    [
        T.StructField("claim_id", T.StringType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("claim_date", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("care_date", T.DateType()),
        T.StructField("lag_days", T.IntegerType()),
    ]
)


# --- enrichment against the static roster -------------------------------------------------------


def enrich_claims(
    claims: DataFrame, patients_clean: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Clean arriving claims and pair them with every clean roster row of their patient."""
    demographics = patients_clean.select("patient_id", "age", "gender", "city", "state")
    cleaned = claims_clean(claims, as_of, rules)
    joined = cleaned.join(demographics, "patient_id", "inner")
    return joined.select(
        *[F.col(c) for c in cleaned.columns], "age", "gender", "city", "state",
        age_group("age", rules).alias("age_group"),
    )


def enrich_claims_stream(
    stream: DataFrame, patients_clean: DataFrame, as_of: date, out_dir: str, checkpoint_dir: str
) -> None:
    """Append enriched rows for newly delivered claims (stream-static inner join)."""
    run_available(
        enrich_claims(stream, patients_clean, as_of).writeStream.format("parquet").outputMode("append"),
        checkpoint_dir,
        out_dir,
    )


# --- delivery sessions --------------------------------------------------------------------------

SESSION_PARTIALS = T.StructType(
    [
        T.StructField("sender", T.StringType()),
        T.StructField("hour", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("first_at", T.TimestampType()),
        T.StructField("last_at", T.TimestampType()),
        T.StructField("lines", T.LongType()),
        T.StructField("batch", T.LongType()),
    ]
)


def sender_of(source_file: str = "source_file") -> F.Column:
    """The submitter: text after the last ``_s`` and before ``.csv`` in the file name; NULL if absent."""
    c = F.col(source_file)
    return F.when(c.rlike(r"_s.*\.csv"), F.regexp_extract(c, r"^.*_s(.*?)\.csv", 1))


def _session_partial(batch: DataFrame) -> DataFrame:
    rows = batch.withColumn("sender", sender_of()).where(F.col("sender").isNotNull())
    return rows.groupBy(
        "sender", F.floor(F.unix_seconds("received_at") / 3600).alias("hour"), "source_file"
    ).agg(
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        F.count(F.lit(1)).alias("lines"),
    )


def delivery_sessions_stream(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Stream per (sender, arrival hour, file) partials of newly delivered lines."""
    write_batches(stream, _session_partial, out_dir, checkpoint_dir)


def sessions_from_hours(partials: DataFrame, gap_hours: int = 2) -> DataFrame:
    """Per sender, sessions of arrivals separated by more than ``gap_hours`` hours.

    Within one clock hour no gap can exceed the threshold, so sessions can only
    break between hour buckets. The session split is therefore a window over
    a sender's non-empty hours (bounded by the calendar), not over its rows,
    which keeps a sender that delivers most lines from landing in one task.
    """
    hours = partials.groupBy("sender", "hour").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("lines").alias("lines")
    )
    w = Window.partitionBy("sender").orderBy("hour")
    gap = F.unix_micros("first_at") - F.unix_micros(F.lag("last_at").over(w))
    flagged = hours.withColumn("_new", F.when(gap > gap_hours * 3_600_000_000, 1).otherwise(0))
    numbered = flagged.withColumn("session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    files = (
        partials.select("sender", "hour", "source_file")
        .distinct()
        .join(numbered.select("sender", "hour", "session"), ["sender", "hour"])
        .groupBy("sender", "session")
        .agg(F.count_distinct("source_file").alias("files"))
    )
    sessions = numbered.groupBy("sender", "session").agg(
        F.min("first_at").alias("session_start"),
        F.max("last_at").alias("session_end"),
        F.sum("lines").cast("bigint").alias("lines"),
    )
    return sessions.join(files, ["sender", "session"]).select(
        "sender", "session_start", "session_end", "lines", "files"
    )


def delivery_sessions_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return sessions_from_hours(read_batches(spark, out_dir, SESSION_PARTIALS))


# --- monthly revenue with a closing watermark ---------------------------------------------------

REVENUE_PARTIALS = T.StructType(
    [
        T.StructField("month", T.StringType()),
        T.StructField("closes_at", T.TimestampType()),
        T.StructField("late", T.BooleanType()),
        T.StructField("claims", T.LongType()),
        T.StructField("revenue", T.DecimalType(38, 6)),
        T.StructField("last_received", T.TimestampType()),
        T.StructField("batch", T.LongType()),
    ]
)


def _revenue_partial(batch: DataFrame, as_of: date, watermark_days: int, rules: Rules) -> DataFrame:
    clean = claims_clean(batch, as_of, rules).where(F.col("claim_date").isNotNull())
    closes_at = F.to_timestamp(F.date_add(F.last_day("claim_date"), watermark_days + 1))
    late = F.coalesce(F.col("received_at") >= closes_at, F.lit(False))
    return clean.groupBy(
        month_label("claim_date").alias("month"), closes_at.alias("closes_at"), late.alias("late")
    ).agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum(money("claim_amount")).cast("decimal(38,6)").alias("revenue"),
        F.max("received_at").alias("last_received"),
    )


def monthly_revenue_stream(
    stream: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    as_of: date,
    watermark_days: int = 90,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Stream partial claim counts and exact revenue of clean claims per care month, on time or late.

    A month closes ``watermark_days`` days after its last day. A claim is late if it arrives
    after that, which depends on its own arrival only and not on how files fall into
    micro-batches. A claim without an arrival time is on time.
    """
    write_batches(stream, lambda b: _revenue_partial(b, as_of, watermark_days, rules), out_dir, checkpoint_dir)


def monthly_revenue_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per care month: claims and revenue received before it closed, whether it is closed, late claims.

    A month is closed once any clean dated claim has arrived after its closing time. Late claims
    no longer change its revenue.
    """
    parts = read_batches(spark, out_dir, REVENUE_PARTIALS)
    latest = parts.agg(F.max("last_received")).first()[0]
    on_time = lambda c: F.coalesce(F.sum(F.when(~F.col("late"), F.col(c))), F.lit(0))
    return parts.groupBy("month").agg(
        on_time("claims").cast("bigint").alias("claims"),
        on_time("revenue").cast("double").alias("revenue"),
        F.coalesce(F.max("closes_at") <= F.lit(latest).cast("timestamp"), F.lit(False)).alias("closed"),
        F.coalesce(F.sum(F.when(F.col("late"), F.col("claims"))), F.lit(0)).cast("bigint").alias("late_claims"),
    )
