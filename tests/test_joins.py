"""Salted joins equal plain joins when one key holds a third of the rows."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from carelake import queries as q
from carelake.operators.joins import hot_keys, salted_join, splits_for


def _tables(spark):
    # Made-up rows: key "hot" holds a third of the big side, one key is NULL, one has no partner.
    big = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 997 == 1, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 500).cast("string")))
        .alias("key"),
        F.col("id").alias("v"),
    )
    small = spark.createDataFrame(
        [("hot", 1), ("hot", 2)] + [(f"k{i}", i) for i in range(499)] + [(None, -1)], "key string, w int"
    )
    return big, small


def test_hot_key_found_and_bounded(spark):
    big, _ = _tables(spark)
    hot = hot_keys(big, "key", share=0.01, fraction=0.2)
    assert "hot" in hot and len(hot) <= 100
    assert splits_for(1 / 3, 0.01) == 34


def test_salted_equals_plain(spark):
    big, small = _tables(spark)
    for how in ("inner", "left"):
        plain = big.join(small, "key", how)
        salted = salted_join(big, small, "key", how, share=0.01, fraction=0.2)
        assert salted.columns == plain.columns
        assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0


def test_hot_key_is_spread_over_tasks(spark):
    big, small = _tables(spark)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        salted = salted_join(big, small, "key", "inner", share=0.01, fraction=0.2)
        per_task = salted.where(F.col("key") == "hot").groupBy(F.spark_partition_id()).count().collect()
        plain = big.join(small, "key").where(F.col("key") == "hot").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(plain) == 1
    assert len(per_task) > 1


def test_enriched_claims_read_each_table_once_without_adaptive_execution(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        enriched = q.claims_enriched(spark, root)
        plan = enriched._jdf.queryExecution().optimizedPlan().toString()
        assert enriched.count() > 0
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert plan.count("claim_amount#") > 0 and "_splits" in plan
    assert len(re.findall(r"Relation \[claim_id", plan)) == 1
