"""The raw feeds as they land: every field is text except the arrival stamp.

Feeds are read by column name and conformed to these schemas, so a table with
extra or reordered columns still binds correctly and a missing column fails
with a clear message instead of shifting values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()


def _schema(*names: str, stamped: bool = True) -> T.StructType:
    fields = [T.StructField(n, _S) for n in names]
    if stamped:
        fields += [T.StructField("received_at", T.TimestampType()), T.StructField("source_file", _S)]
    return T.StructType(fields)


PATIENTS_SCHEMA = _schema("patient_id", "first_name", "last_name", "age", "gender", "city", "state")
CLAIMS_SCHEMA = _schema("claim_id", "patient_id", "claim_amount", "claim_date", "claim_status")
PROCEDURES_SCHEMA = _schema(
    "procedure_id", "patient_id", "procedure_code", "procedure_name", "procedure_date"
)
EXCLUSIONS_SCHEMA = _schema("patient_id", "issue_type", "issue_description", stamped=False)

FEED_SCHEMAS = {
    "patients": PATIENTS_SCHEMA,
    "claims": CLAIMS_SCHEMA,
    "procedures": PROCEDURES_SCHEMA,
    "exclusions": EXCLUSIONS_SCHEMA,
}


def conform(df: DataFrame, schema: T.StructType, keep_extra: bool = False) -> DataFrame:
    """Bind ``df`` to ``schema`` by column name, casting each required column.

    Raises ``ValueError`` naming any required column the input lacks. Extra
    columns are dropped unless ``keep_extra`` is set, in which case they follow
    the required ones.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"input lacks required column(s): {', '.join(missing)}")
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    if keep_extra:
        wanted = {f.name for f in schema.fields}
        cols += [F.col(c) for c in df.columns if c not in wanted]
    return df.select(*cols)


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the documented columns of the Parquet table ``{root}/{name}.parquet``."""
    return conform(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"), FEED_SCHEMAS[name])


@dataclass(frozen=True)
class Feeds:
    """The four raw inputs of one run."""

    patients: DataFrame
    claims: DataFrame
    procedures: DataFrame
    exclusions: DataFrame


def read_feeds(spark: SparkSession, root: str) -> Feeds:
    """Read all four feeds from Parquet tables under ``root``."""
    return Feeds(
        patients=read_feed(spark, root, "patients"),
        claims=read_feed(spark, root, "claims"),
        procedures=read_feed(spark, root, "procedures"),
        exclusions=read_feed(spark, root, "exclusions"),
    )
