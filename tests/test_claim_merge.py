"""Merging a claim delivery reads the current table once. The claims are made up."""

from __future__ import annotations

from datetime import datetime

from carelake.plans import incremental as inc
from carelake.session import fresh_dir
from carelake.sources import CLAIMS_SCHEMA
from tests.test_plans import plan_text


def claim(claim_id, amount, day, status=None):
    return claim_id, "P1", amount, None, status, datetime(2024, 1, day), "f.csv"


def test_merge_shuffles_each_side_once(spark):
    first = spark.createDataFrame([claim("C1", "1", 5), claim("C2", "2", 1), claim("C3", "3", 1)], CLAIMS_SCHEMA)
    rows = [claim("C1", "9", 4), claim("C2", "9", 2), claim("C2", "9", 2, "PAID"), claim("C4", "4", 1), claim(None, "5", 1)]
    merged = inc.merge_claim_delivery(inc.latest_claim_versions(first).localCheckpoint(), spark.createDataFrame(rows, CLAIMS_SCHEMA))
    assert plan_text(merged).count("Exchange hashpartitioning") <= 2
    found = {r.claim_id: (r.claim_amount, r.claim_status, r.versions) for r in merged.collect()}
    assert found == {"C1": ("1", None, 2), "C2": ("9", "PAID", 3), "C3": ("3", None, 1), "C4": ("4", None, 1)}


def test_kept_rows_are_computed_once_and_released(spark):
    """Two tables are made from the same rows of a delivery."""
    base = fresh_dir(spark, "test-kept")
    spark.createDataFrame([(i,) for i in range(5)], "n long").write.parquet(f"{base}/in")
    tables, computed, kept = inc.VersionedTables(spark, f"{base}/tables", ["a", "b"]), spark.sparkContext.accumulator(0), []
    empty = spark.createDataFrame([], "n long")
    tables.write(-1, {"a": empty, "b": empty})

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    def merge(prior, batch, keep):
        kept.append(keep(batch.mapInArrow(counted, "n long")))
        return {"a": kept[0], "b": kept[0]}

    inc.run_merges(spark.readStream.schema("n long").parquet(f"{base}/in"), tables, merge, f"{base}/checkpoint")
    assert tables.current("a").count() == tables.current("b").count() == computed.value == 5
    assert not kept[0].storageLevel.useMemory
