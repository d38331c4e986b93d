"""Reading delivered CSV files by header name.

Spark binds a CSV schema by position and takes one header for all files, so deliveries whose
headers order columns differently would silently swap values. Here the first line of every file
is looked up first; files with equal headers are then read together by Spark's own reader, and
the parts are united by column name. No data row passes through the driver.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

#: Columns that a file may lack, with what the file itself tells instead.
FROM_FILE = {
    "received_at": "_metadata.file_modification_time",
    "source_file": "_metadata.file_name",
}


class MissingColumnError(ValueError):
    """A delivered file lacks a column the feed requires."""


def file_headers(spark: SparkSession, path: str) -> dict[tuple[tuple[str, ...], bool], list[str]]:
    """The files under ``path`` by their header's column names and whether fields hold line breaks.

    A line break inside a quoted field leaves a line with an odd number of quotes. Files without
    such a line can be split over tasks. Empty files are left out.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    place = F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    seen = lines.select(F.col("_metadata.file_path").alias("file"), place.alias("place"), "value", (quotes % 2).alias("open"))
    files = seen.groupBy("file").agg(F.min_by("value", "place").alias("header"), F.max("open").alias("open"))
    found: dict[tuple[tuple[str, ...], bool], list[str]] = {}
    for row in files.orderBy("file").collect():
        names = next(csv.reader([row["header"].removeprefix("\ufeff")]), [])
        found.setdefault((tuple(names), row["open"] == 1), []).append(row["file"])
    return found


def check_headers(
    spark: SparkSession, path: str, schema: T.StructType
) -> dict[tuple[tuple[str, ...], bool], list[str]]:
    """The files by header; raises :class:`MissingColumnError` if one lacks a required column."""
    headers = file_headers(spark, path)
    required = [f.name for f in schema.fields if f.name not in FROM_FILE]
    for (names, _), files in headers.items():
        if missing := [c for c in required if c not in names]:
            raise MissingColumnError(f"{files[0]} lacks column(s) {', '.join(missing)}")
    return headers


def extra_columns(names: tuple[str, ...], schema: T.StructType) -> dict[str, int]:
    """Places of the named columns beyond the schema; of names equal but for case, the first counts."""
    taken, found = {f.name.lower() for f in schema.fields}, {}
    for place, name in enumerate(names):
        if name and name.lower() not in taken:
            taken.add(name.lower())
            found[name] = place
    return found


def read_csv_feed(spark: SparkSession, path: str, schema: T.StructType, keep_extra: bool = False) -> DataFrame:
    """Read every CSV file under ``path`` and bind columns by header name.

    Values stay text apart from the schema's non-text columns, which are cast. An empty field,
    quoted or not, reads as NULL. A file without ``received_at`` or ``source_file`` gets its
    modification time or its name. Columns beyond the schema are ignored, however many a file
    has; with ``keep_extra`` they follow as text, NULL in files that lack them. Quoted fields may
    hold line breaks; only files that have some are read whole by one task each.
    """
    parts = spark.createDataFrame([], schema)
    for (names, open_lines), files in check_headers(spark, path, schema).items():
        places = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(names))])
        rows = spark.read.options(**CSV_OPTIONS, multiLine=str(open_lines).lower(), enforceSchema="true")
        columns = [
            F.nullif(F.col(f"_c{names.index(f.name)}"), F.lit("")) if f.name in names else F.col(FROM_FILE[f.name])
            for f in schema.fields
        ]
        bound = [c.cast(f.dataType).alias(f.name) for c, f in zip(columns, schema.fields, strict=True)]
        if keep_extra:
            extra = extra_columns(names, schema)
            bound += [F.nullif(F.col(f"_c{place}"), F.lit("")).alias(name) for name, place in extra.items()]
        parts = parts.unionByName(rows.schema(places).csv(files).select(*bound), allowMissingColumns=True)
    return parts
