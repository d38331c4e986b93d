"""Change history: roster versions over time and each claim's adjudication path."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.parse import normalize_status

ROSTER_ATTRS = ["first_name", "last_name", "age", "gender", "city", "state"]
HISTORY_COLUMNS = ["patient_id", *ROSTER_ATTRS, "valid_from", "valid_to", "is_current"]


def _same_attrs(prefix: str) -> F.Column:
    return reduce(
        lambda a, b: a & b,
        [F.col(c).eqNullSafe(F.col(f"{prefix}{c}")) for c in ROSTER_ATTRS],
    )


def patient_history(patients: DataFrame) -> DataFrame:
    """Type-2 history of roster attributes: one row per version with its validity period.

    Rows of an id are ordered by arrival, then by the attributes (NULL first);
    a version starts at each row whose attributes differ from the previous
    row's. Exact repeats add nothing. The window is per patient id, whose
    roster rows are few.
    """
    rows = patients.where(F.col("patient_id").isNotNull()).select("patient_id", *ROSTER_ATTRS, "received_at")
    order = Window.partitionBy("patient_id").orderBy(
        "received_at", *[F.col(c).asc_nulls_first() for c in ROSTER_ATTRS]
    )
    with_prev = rows.select(
        "*", *[F.lag(c).over(order).alias(f"_prev_{c}") for c in ROSTER_ATTRS],
        F.row_number().over(order).alias("_rn"),
    )
    starts = with_prev.where((F.col("_rn") == 1) | ~_same_attrs("_prev_"))
    versions = Window.partitionBy("patient_id").orderBy("received_at", "_rn")
    out = starts.select(
        "patient_id",
        *ROSTER_ATTRS,
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(versions).alias("valid_to"),
        F.lead("_rn").over(versions).isNull().alias("is_current"),
    )
    return out


def merge_history(history: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Merge newly arrived roster rows into an existing history table.

    The current version of each touched id is reopened and recomputed together
    with the arrivals; closed versions of touched ids and all versions of
    untouched ids pass through unchanged. Arrivals must not predate the
    current version of their id.
    """
    touched = arrivals.where(F.col("patient_id").isNotNull()).select("patient_id").distinct()
    current = history.where(F.col("is_current")).join(touched, "patient_id", "left_semi")
    reopened = current.select("patient_id", *ROSTER_ATTRS, F.col("valid_from").alias("received_at"))
    recomputed = patient_history(reopened.unionByName(arrivals.select(reopened.columns)))
    untouched = history.where(F.col("is_current")).join(touched, "patient_id", "left_anti")
    kept = history.where(~F.col("is_current")).unionByName(untouched)
    return kept.select(HISTORY_COLUMNS).unionByName(recomputed.select(HISTORY_COLUMNS))


def claim_adjudication_timeline(claims: DataFrame) -> DataFrame:
    """Per claim id: its status sequence over deliveries, final status, first receipt and decision time.

    Consecutive equal statuses collapse to one. The per-claim window holds
    only the versions of one claim id.
    """
    rows = claims.where(F.col("claim_id").isNotNull()).select(
        "claim_id", "received_at", normalize_status("claim_status").alias("status")
    )
    order = Window.partitionBy("claim_id").orderBy("received_at", F.col("status").asc_nulls_first())
    marked = rows.select(
        "*",
        F.row_number().over(order).alias("seq"),
        F.lag("status").over(order).alias("prev"),
    )
    keep = (F.col("seq") == 1) | ~F.col("status").eqNullSafe(F.col("prev"))
    decided = F.col("status").isin("APPROVED", "DENIED")
    per_claim = marked.groupBy("claim_id").agg(
        F.sort_array(F.collect_list(F.when(keep, F.struct("seq", "status")))).alias("steps"),
        F.min("received_at").alias("first_received"),
        F.min(F.when(decided, F.col("received_at"))).alias("decided_at"),
    )
    statuses = F.transform("steps", lambda s: s["status"])
    return per_claim.select(
        "claim_id",
        statuses.alias("statuses"),
        F.element_at(statuses, -1).alias("final_status"),
        "first_received",
        "decided_at",
        F.floor(
            (F.unix_micros("decided_at") - F.unix_micros("first_received")) / F.lit(86_400_000_000)
        ).cast("int").alias("days_to_decision"),
    )


# Reference SQL (DuckDB, raw tables as views) for the history operators.
ROSTER_VERSIONS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER w AS rn,
         lag((first_name, last_name, age, gender, city, state)) OVER w AS prev
  FROM patients WHERE patient_id IS NOT NULL
  WINDOW w AS (PARTITION BY patient_id ORDER BY received_at, first_name NULLS FIRST, last_name NULLS FIRST,
               age NULLS FIRST, gender NULLS FIRST, city NULLS FIRST, state NULLS FIRST)),
s AS (SELECT * FROM r WHERE rn = 1 OR (first_name, last_name, age, gender, city, state) IS DISTINCT FROM prev)
SELECT patient_id, first_name, last_name, age, gender, city, state, received_at AS valid_from,
       lead(received_at) OVER v AS valid_to, lead(rn) OVER v IS NULL AS is_current
FROM s WINDOW v AS (PARTITION BY patient_id ORDER BY received_at, rn)
"""

ADJUDICATION_TIMELINE_SQL = """
WITH r AS (
  SELECT claim_id, received_at, upper(trim(claim_status, ' ')) AS status FROM claims WHERE claim_id IS NOT NULL),
o AS (
  SELECT *, row_number() OVER w AS seq, lag(status) OVER w AS prev
  FROM r WINDOW w AS (PARTITION BY claim_id ORDER BY received_at, status NULLS FIRST)),
a AS (
  SELECT claim_id,
         list(status ORDER BY seq) FILTER (WHERE seq = 1 OR status IS DISTINCT FROM prev) AS statuses,
         min(received_at) AS first_received,
         min(received_at) FILTER (WHERE status IN ('APPROVED', 'DENIED')) AS decided_at
  FROM o GROUP BY claim_id)
SELECT claim_id, statuses, statuses[-1] AS final_status, first_received, decided_at,
       CAST(floor((epoch_us(decided_at) - epoch_us(first_received)) / 86400000000) AS INTEGER) AS days_to_decision
FROM a
"""
