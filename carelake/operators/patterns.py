"""Frequent sets of procedure codes performed together in one visit."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def visit_baskets(procedures_clean: DataFrame) -> DataFrame:
    """One basket per (patient, care day): its distinct codes, sorted. Undated rows are left out."""
    return (
        procedures_clean.where(F.col("procedure_date").isNotNull())
        .groupBy("patient_id", "procedure_date")
        .agg(F.sort_array(F.collect_set("procedure_code")).alias("items"))
    )


def frequent_procedure_sets(procedures_clean: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Every code set contained in at least ``min_share`` of visit baskets, with its support.

    Mining is MLlib's parallel FP-Growth, which partitions the conditional
    pattern trees by item across the cluster. It is asked for a slightly
    lower threshold and the result is then filtered with exact integer
    arithmetic, so no set on the boundary is lost to floating-point rounding.
    """
    baskets = visit_baskets(procedures_clean).select("items")
    n = baskets.count()
    if n == 0:
        return baskets.select(F.col("items"), F.lit(0).cast("bigint").alias("baskets"), F.lit(0.0).alias("support")).limit(0)
    model = FPGrowth(itemsCol="items", minSupport=min_share * (1 - 1e-9), minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets
    # support count >= min_share * n, compared exactly as integers: count * (1/min_share) >= n
    scale = round(1 / min_share)
    exact = sets.where(F.col("freq") * F.lit(scale) >= F.lit(n)) if abs(scale * min_share - 1) < 1e-12 else sets.where(
        F.col("freq") >= F.lit(min_share * n)
    )
    return exact.select(
        F.sort_array("items").alias("items"),
        F.col("freq").cast("bigint").alias("baskets"),
        (F.col("freq") / F.lit(n)).alias("support"),
    )
