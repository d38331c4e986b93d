"""The published lake: nine Parquet datasets in three zones, with their partition columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions import duckdb_sql as _dsql


@dataclass(frozen=True)
class Dataset:
    name: str
    path: str
    partition_by: tuple[str, ...]
    schema: T.StructType


_TYPES = {
    "STRING": T.StringType(),
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
    "BOOLEAN": T.BooleanType(),
    "ARRAY<STRING>": T.ArrayType(T.StringType()),
}


def _s(columns: str) -> T.StructType:
    """Schema from ``"name TYPE, name TYPE"`` using the few column types the datasets have."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name.strip()]))
    return T.StructType(fields)


_PATIENT_COLS = (
    "patient_id STRING, first_name STRING, last_name STRING, age INT, gender STRING, city STRING, "
    "state STRING, received_at TIMESTAMP, source_file STRING, data_quality_score DOUBLE, processed_date DATE"
)
_CLAIM_COLS = (
    "claim_id STRING, patient_id STRING, claim_amount DOUBLE, claim_date DATE, claim_status STRING, "
    "received_at TIMESTAMP, source_file STRING, days_since_claim INT"
)
_PROCEDURE_COLS = (
    "procedure_id STRING, patient_id STRING, procedure_code STRING, procedure_name STRING, "
    "procedure_date DATE, received_at TIMESTAMP, source_file STRING"
)

LAYOUT: tuple[Dataset, ...] = (
    Dataset("patients_clean", "processed-data/patients", (), _s(_PATIENT_COLS)),
    Dataset("claims_clean", "processed-data/claims", ("claim_status",), _s(_CLAIM_COLS)),
    Dataset("procedures_clean", "processed-data/procedures", (), _s(_PROCEDURE_COLS)),
    Dataset(
        "patient_summary",
        "analytics/patient-summary",
        ("patient_risk_score",),
        _s(
            _PATIENT_COLS
            + ", total_claims BIGINT, total_claim_amount DOUBLE, avg_claim_amount DOUBLE, "
            "last_claim_date DATE, first_claim_date DATE, total_procedures BIGINT, "
            "procedure_codes ARRAY<STRING>, last_procedure_date DATE, patient_risk_score STRING, "
            "patient_lifetime_value DOUBLE"
        ),
    ),
    Dataset(
        "claims_enriched",
        "analytics/claims-enriched",
        ("age_group", "state"),
        _s(
            _CLAIM_COLS
            + ", age INT, gender STRING, city STRING, state STRING, related_procedures BIGINT, "
            "age_group STRING, claim_complexity DOUBLE"
        ),
    ),
    Dataset(
        "procedure_analytics",
        "analytics/procedure-analytics",
        ("procedure_year",),
        _s(
            _PROCEDURE_COLS
            + ", age INT, gender STRING, avg_patient_claim DOUBLE, procedure_month STRING, procedure_year INT"
        ),
    ),
    Dataset(
        "monthly_metrics",
        "metrics/monthly-performance",
        (),
        _s(
            "month STRING, total_claims BIGINT, total_revenue DOUBLE, avg_claim_amount DOUBLE, "
            "unique_patients BIGINT, approved_claims BIGINT, denied_claims BIGINT, approval_rate DOUBLE, "
            "revenue_per_patient DOUBLE"
        ),
    ),
    Dataset(
        "state_analysis",
        "metrics/state-analysis",
        (),
        _s(
            "state STRING, patient_count BIGINT, avg_claim_per_patient DOUBLE, avg_age DOUBLE, "
            "total_state_value DOUBLE, state_rank INT"
        ),
    ),
    Dataset(
        "risk_metrics",
        "metrics/risk-analysis",
        (),
        _s(
            "patient_risk_score STRING, patient_count BIGINT, avg_claims DOUBLE, avg_procedures DOUBLE, "
            "total_value DOUBLE"
        ),
    ),
)

BY_NAME = {d.name: d for d in LAYOUT}

#: Every column name that a dataset defines itself, in lower case.
OWN_COLUMNS = {f.name.lower() for d in LAYOUT for f in d.schema.fields}


def with_free_names(feed: DataFrame, documented: list[str]) -> DataFrame:
    """``feed`` with ``raw_`` before undocumented columns named like a column of the datasets."""
    clashing = [c for c in feed.columns if c not in documented and c.lower() in OWN_COLUMNS]
    return feed.withColumnsRenamed({c: f"raw_{c}" for c in clashing})

# Raw rows rejected by the clean datasets, with their reasons, kept for review.
QUARANTINE = {"claims": "quarantine/claims", "procedures": "quarantine/procedures"}


def write_quarantine(rejects: DataFrame, target_root: str, feed: str, mode: str = "overwrite") -> str:
    """Write rejected raw rows of ``feed`` (with their ``reasons``) to the quarantine zone."""
    path = f"{target_root.rstrip('/')}/{QUARANTINE[feed]}"
    rejects.write.mode(mode).parquet(path)
    return path


def dataset_path(target_root: str, name: str) -> str:
    return f"{target_root.rstrip('/')}/{BY_NAME[name].path}"


def write_dataset(df: DataFrame, target_root: str, name: str, mode: str = "overwrite") -> None:
    """Write one dataset to its folder, partitioned as the layout says.

    Columns beyond the layout, which came with the raw feed, are written too.
    Partitioned writes are rebalanced by the partition columns: adaptive
    execution splits a dominant value over several tasks and merges small
    ones, so files are evenly sized and no single task writes most of the data.
    """
    d = BY_NAME[name]
    own = [f.name for f in d.schema.fields]
    out = df.select(*own, *[F.col(f"`{c}`") for c in df.columns if c not in own])
    writer_input = out.hint("rebalance", *d.partition_by) if d.partition_by else out
    w = writer_input.write.mode(mode)
    if d.partition_by:
        w = w.partitionBy(*d.partition_by)
    w.parquet(dataset_path(target_root, name))


def read_dataset(spark: SparkSession, target_root: str, name: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Read a published dataset with its own schema, columns in published order.

    ``extra`` names columns beyond the layout to read as text, NULL where the dataset lacks them.

    An explicit schema makes an empty dataset readable and types partition
    columns as published; NULL and empty-text partition values both read as NULL.
    """
    d = BY_NAME[name]
    schema = T.StructType([*d.schema.fields, *[T.StructField(c, T.StringType()) for c in extra]])
    return spark.read.schema(schema).parquet(dataset_path(target_root, name)).select(schema.names)


def partition_counts(spark: SparkSession, target_root: str, names: list[str] | None = None) -> DataFrame:
    """Rows per dataset and partition value combination found in the written folders."""
    parts = []
    for d in LAYOUT:
        if names is not None and d.name not in names:
            continue
        df = read_dataset(spark, target_root, d.name)
        if d.partition_by:
            label = F.concat_ws(
                "/", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in d.partition_by]
            )
            counted = df.groupBy(label.alias("partition_values")).agg(F.count(F.lit(1)).alias("row_count"))
        else:
            counted = df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit("").alias("partition_values"), "row_count"
            )
        parts.append(counted.select(F.lit(d.name).alias("dataset"), "partition_values", "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB, raw tables as views): rows per published dataset and partition.

_PART = "coalesce(nullif(CAST({c} AS VARCHAR), ''), 'NULL')"

PUBLISHED_PARTITION_ROWS_SQL = _dsql.with_clean(
    """
, pa AS (SELECT r.*, year(r.procedure_date) AS procedure_year FROM rc r JOIN pc p ON p.patient_id = r.patient_id)
SELECT 'patients_clean' AS dataset, '' AS partition_values, count(*)::BIGINT AS row_count FROM pc
UNION ALL SELECT 'claims_clean', {status}, count(*)::BIGINT FROM cc GROUP BY 2
UNION ALL SELECT 'procedures_clean', '', count(*)::BIGINT FROM rc
UNION ALL SELECT 'patient_summary', patient_risk_score, count(*)::BIGINT FROM ps GROUP BY 2
UNION ALL SELECT 'claims_enriched', {age_group} || '/' || {state}, count(*)::BIGINT FROM ce GROUP BY 2
UNION ALL SELECT 'procedure_analytics', {year}, count(*)::BIGINT FROM pa GROUP BY 2
UNION ALL SELECT 'monthly_metrics', '', count(DISTINCT strftime(claim_date, '%Y-%m'))::BIGINT
          + max(CASE WHEN claim_date IS NULL THEN 1 ELSE 0 END) FROM ce
UNION ALL SELECT 'state_analysis', '', count(DISTINCT state)::BIGINT + max(CASE WHEN state IS NULL THEN 1 ELSE 0 END)
          FROM ps
UNION ALL SELECT 'risk_metrics', '', count(DISTINCT patient_risk_score)::BIGINT FROM ps
""".format(
        status=_PART.format(c="claim_status"),
        age_group=_PART.format(c="age_group"),
        state=_PART.format(c="state"),
        year=_PART.format(c="procedure_year"),
    ),
    summary=True,
    enriched=True,
)

PUBLISHED_DATASET_ROWS_SQL = (
    "SELECT dataset, CASE dataset "
    + " ".join(f"WHEN '{d.name}' THEN '{d.path}'" for d in LAYOUT)
    + " END AS path, CAST(sum(row_count) AS BIGINT) AS row_count FROM ("
    + PUBLISHED_PARTITION_ROWS_SQL
    + ") GROUP BY dataset"
)
