"""Monthly revenue with closing months, on claim files made up for the test."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from carelake.sources import CLAIMS_SCHEMA
from carelake.streaming import claims as sc
from carelake.streaming.files import claim_file_stream

#: Care date, amount and arrival. January 2023 closes at the start of 2 May.
DELIVERIES = [
    [("2023-01-10", "100", datetime(2023, 1, 20)), ("2023-01-31", "10.5", datetime(2023, 5, 1, 23))],
    [("2023-01-05", "7", datetime(2023, 5, 2)), ("2023-04-30", "20", datetime(2023, 5, 3))],
    [("2023-01-07", "1", datetime(2023, 4, 1)), ("2023-02-01", "3", datetime(2023, 7, 1))],
]


@pytest.mark.parametrize("files_per_batch", [1, 2, 10])
def test_closed_months_do_not_depend_on_the_batches(spark, tmp_path, files_per_batch):
    for i, rows in enumerate(DELIVERIES):
        claims = [(f"c{i}{j}", "p1", amount, day, "APPROVED", at, "f.csv") for j, (day, amount, at) in enumerate(rows)]
        spark.createDataFrame(claims, CLAIMS_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/in/{i}")
    stream = claim_file_stream(spark, f"{tmp_path}/in", max_files_per_trigger=files_per_batch)
    sc.monthly_revenue_stream(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint", date(2024, 1, 1))
    found = sc.monthly_revenue_result(spark, f"{tmp_path}/out").orderBy("month").collect()
    assert [tuple(r) for r in found] == [
        ("2023-01", 3, 111.5, True, 1),
        ("2023-02", 0, 0.0, True, 1),
        ("2023-04", 1, 20.0, False, 0),
    ]
