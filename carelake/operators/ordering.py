"""Numbering the rows of every group when one group may hold a large share of the table.

``row_number`` over a group sends the whole group to one task. Here rows are dealt over tasks by
ranges of (group, order), and each task's rows are counted per group. The counts of the earlier
ranges then tell where a task's own rows start.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_segments(rows: DataFrame, segments: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the columns of ``segments``, one row per ``part`` and group; a NULL key is a group too."""
    names = [c for c in segments.columns if c not in (*keys, "part")]
    renamed = segments.select(*[F.col(c).alias(f"_{c}") for c in (*keys, "part")], *names)
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys], F.col("part") == F.col("_part"))
    return rows.join(renamed, same).drop(*[f"_{c}" for c in (*keys, "part")])


def numbered(rows: DataFrame, keys: list[str], order: list[str | Column], folder: str) -> DataFrame:
    """``rows`` with ``place`` (from 0) within their group and the group's ``size``.

    ``keys`` name the group and ``order`` its order; rows equal in both are numbered in any
    order. The sorted rows are stored in ``folder``, a new one, so that a task that runs again
    numbers them alike. ``part`` tells the range of a row: a group has at most one run of
    neighbouring places in each. The column names part, place, size and row are taken.
    """
    by = [*[F.col(k).asc_nulls_first() for k in keys], *order]
    dealt = rows.repartitionByRange(*by).sortWithinPartitions(*by)
    dealt.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")).write.parquet(
        folder
    )
    stored = rows.sparkSession.read.parquet(folder)
    runs = stored.groupBy(*keys, "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    segments = runs.select(
        *keys,
        "part",
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("_shift"),
        F.sum("n").over(group).alias("size"),
    )
    found = join_segments(stored, segments, keys)
    return found.withColumn("place", F.col("row") + F.col("_shift")).drop("row", "_shift")
