"""Helpers that read (never set) session settings the jobs depend on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, taken from ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage intermediate tables write there, never to a
    machine-local temporary folder, so that a lost executor's work can be
    recomputed from files every executor can reach.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("spark.checkpoint.dir must name a folder shared by the cluster")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared scratch folder for one run of ``name``."""
    return f"{shared_dir(spark)}/carelake/{name}-{uuid.uuid4().hex[:12]}"
