"""Numbering rows within groups, one of them far larger than the rest."""

from __future__ import annotations

from pyspark.sql import functions as F

from carelake import queries
from carelake.operators import timeline
from carelake.operators.ordering import numbered
from carelake.session import fresh_dir
from tests.compare import assert_same


def test_hot_and_null_groups_are_numbered_without_gaps(spark):
    ids = spark.range(4000)
    key = F.when(F.col("id") % 10 < 7, "hot").when(F.col("id") % 10 < 8, F.lit(None)).otherwise(F.col("id").cast("string"))
    rows = ids.select(key.alias("key"), (F.col("id") * 7919 % 4001).alias("at"))
    # So few rows would share one task otherwise.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = numbered(rows, ["key"], ["at"], fresh_dir(spark, "numbered")).toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found) == 4000
    assert found.loc[found.key == "hot", "part"].nunique() > 1
    for _, group in found.groupby("key", dropna=False):
        ordered = group.sort_values("place")
        assert ordered["place"].tolist() == list(range(len(group)))
        assert ordered["at"].is_monotonic_increasing
        assert (ordered["size"] == len(group)).all()


def test_empty_table(spark):
    rows = spark.createDataFrame([], "key string, at long")
    assert numbered(rows, ["key"], ["at"], fresh_dir(spark, "numbered")).count() == 0


def test_timeline_equals_reference_sql(spark, sf001, duck001):
    assert_same(queries.patient_timeline(spark, sf001), duck001, timeline.PATIENT_EVENTS_SQL)
