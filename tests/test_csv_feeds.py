"""CSV files in the documented layout, with line breaks, many columns and no arrival stamps."""

from __future__ import annotations

import pytest

from carelake.operators import approx, history
from carelake.sources import CLAIMS_SCHEMA, read_csv_feed


def test_line_breaks_wide_files_and_file_stamps(spark, tmp_path):
    # Made-up deliveries: one with 70 extra columns first, one with a quoted line break.
    extra = ",".join(f"x{i}" for i in range(70))
    folder = tmp_path / "claims"
    folder.mkdir()
    (folder / "wide.csv").write_text(f"{extra},patient_id,claim_id,claim_status,claim_amount,claim_date\n{'v,' * 70}P1,C1,ok,5,2024-01-02\n")
    (folder / "notes.csv").write_text('claim_id,patient_id,claim_amount,claim_date,claim_status\nC2,P2,7,"2024-\n01-02","a ""b"", c"\n')
    rows = {r.claim_id: r for r in read_csv_feed(spark, str(folder), CLAIMS_SCHEMA).collect()}
    assert len(rows) == 2 and rows["C1"].patient_id == "P1" and rows["C1"].source_file == "wide.csv"
    assert rows["C2"].claim_date == "2024-\n01-02" and rows["C2"].claim_status == 'a "b", c'
    assert all(r.received_at is not None for r in rows.values())


def test_history_keeps_closed_versions_of_equal_start(spark):
    schema = "patient_id string, first_name string, last_name string, age string, gender string, city string, state string, received_at timestamp"
    row = "select 'P1', 'a', 'b', '1', 'F', '{}', 'NY', timestamp'2024-01-0{}'"
    first = spark.sql(f"{row.format('x', 1)} union all {row.format('y', 1)}").toDF(*[c.split()[0] for c in schema.split(", ")])
    later = spark.sql(row.format("z", 2)).toDF(*first.columns)
    merged = history.merge_history(history.patient_history(first), later)
    assert sorted(r.city for r in merged.collect()) == ["x", "y", "z"]


@pytest.mark.parametrize("patients", [1, 10, 64, 3000])
def test_small_distinct_counts_are_exact(spark, patients):
    rows = spark.range(patients * 3).selectExpr("date'2024-01-01' claim_date", "'NY' state", f"string(id % {patients}) patient_id")
    found = approx.approx_unique_patients_monthly(rows).first()
    assert found.claims == 3 * patients
    assert found.approx_patients == patients if patients <= 64 else abs(found.approx_patients - patients) < 0.05 * patients


def test_exact_repeats_are_drawn_independently(spark):
    rows = spark.range(4000).selectExpr("'same' v", "'S' status")
    assert 100 < approx.stratified_sample(rows, "status", 0.05).count() < 320
