"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shotline.sources.workspace import new_folder

#: Texts go to Python tasks in batches of about this size. The usual 64 MB are held several times
#: over, by Spark and by Python, in each running task.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Let jobs that run inside the block send small Arrow batches to Python."""
    before = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet and read it back.

    Later steps then neither repeat the work nor depend on the executor that
    did it, and rows keep the numbers that they got on the way.
    """
    path = new_folder(df.sparkSession, purpose)
    if (made := _made.get()) is not None:
        made.append(path)
    with small_batches(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def listed(made: list[str]) -> Iterator[None]:
    """Add the folders of all tables that are stored inside the block to ``made``."""
    before = _made.set(made)
    try:
        yield
    finally:
        _made.reset(before)


def remove(spark: SparkSession, made: list[str]) -> None:
    """Delete tables listed by ``listed`` and empty the list."""
    while made:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
