"""Streaming readers over folders of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_stream(spark: SparkSession, folder: str, schema, pattern: str | None = None, files_per_batch: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Files of ``folder`` as a stream with a declared schema.

    With ``pattern``, only the entries of ``folder`` that match it: files, or
    tables that are folders of files.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(f"{folder}/{pattern}" if pattern else folder)


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop (a scheduled run of a continuous job)."""
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
