"""Reading delivered claim files as a stream and running it to the end of what is available."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from carelake.sources import CLAIMS_SCHEMA


def claim_file_stream(
    spark: SparkSession,
    source_dir: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Raw claims rows from every file delivered under ``source_dir``, with the schema declared."""
    return feed_file_stream(spark, source_dir, CLAIMS_SCHEMA, fmt, max_files_per_trigger)


def feed_file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Raw feed rows from every file delivered under ``source_dir``, with ``schema`` declared.

    ``fmt`` is ``parquet`` or ``csv`` (CSV files carry a header and are bound
    positionally to the declared column order). Subfolders are read too.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        reader = reader.option("header", "true").option("escape", '"').option("enforceSchema", "false")
    return reader.format(fmt).load(source_dir)


def run_available(writer: DataStreamWriter, checkpoint_dir: str, path: str | None = None) -> None:
    """Start ``writer`` with its checkpoint, process all available input, then stop.

    Raises the stream's failure, if any, after it ends.
    """
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
    started = query.start(path) if path else query.start()
    started.awaitTermination()
    if started.exception():
        raise started.exception()


def write_batches(
    stream: DataFrame,
    per_batch: Callable[[DataFrame], DataFrame],
    out_dir: str,
    checkpoint_dir: str,
) -> None:
    """Write ``per_batch(batch)`` of every micro-batch to ``out_dir/batch=<id>``, exactly once.

    A micro-batch that is re-run after a failure has the same id and the same
    input files, so it overwrites its own folder instead of adding rows twice.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        per_batch(batch).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    run_available(stream.writeStream.foreachBatch(sink), checkpoint_dir)


def read_batches(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """All batch outputs written by :func:`write_batches` (empty when none yet)."""
    try:
        return spark.read.schema(schema).parquet(out_dir)
    except Exception as err:  # nothing written yet
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
