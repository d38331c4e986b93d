"""Run the whole batch job from the command line.

    spark-submit --py-files carelake.zip -m carelake \\
        --source s3://bucket --target s3://bucket --format raw-zone --database lake_db

``--format`` is ``parquet`` (``{feed}.parquet`` tables), ``csv`` (``{feed}/``
folders of CSV files) or ``raw-zone`` (CSV under ``raw-data/...`` and
``raw-data-quality/``). Prints one line per published dataset with its row
count, and registers the datasets in ``--database`` when given.
"""

from __future__ import annotations

import argparse
from datetime import date

from pyspark.sql import SparkSession

from carelake.plans import batch_job, catalog


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="carelake", description="Publish the nine claims-lake datasets.")
    parser.add_argument("--source", required=True, help="root folder or bucket of the raw feeds")
    parser.add_argument("--target", required=True, help="root folder or bucket of the lake")
    parser.add_argument("--format", choices=["parquet", "csv", "raw-zone"], default="raw-zone")
    parser.add_argument("--as-of", type=date.fromisoformat, default=None, help="reporting date, default today")
    parser.add_argument("--database", default=None, help="catalog database to register the datasets in")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("carelake").getOrCreate()
    if args.format == "parquet":
        counts = batch_job.run_from_parquet(spark, args.source, args.target, args.as_of)
    else:
        layout = batch_job.RAW_ZONE if args.format == "raw-zone" else None
        counts = batch_job.run_from_csv(spark, args.source, args.target, args.as_of, layout)
    for row in counts.collect():
        print(f"{row.dataset}\t{row.path}\t{row.row_count}")
    if args.database:
        catalog.register_datasets(spark, args.target, args.database)


if __name__ == "__main__":
    main()
