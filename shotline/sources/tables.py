"""Declared-schema readers for the landed tables.

Every reader takes the folder that holds the tables (``<name>.parquet``) and
declares the schema instead of inferring it, so that a dirty file never changes
the plan and Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shotline import schema as S
from shotline.sources.workspace import ship_package


def table_path(tables: str, name: str) -> str:
    return os.path.join(tables, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema=None, fmt: str = "parquet", **options) -> DataFrame:
    """Scan a whole table, with a declared schema when one is given."""
    ship_package(spark)
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_landed(spark: SparkSession, tables: str) -> DataFrame:
    """Raw shot pulls, every column as text (``landed_at`` is the pull time)."""
    return read_table(spark, table_path(tables, "molding_landed"), S.LANDED_SCHEMA)


def read_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Dumped change-log messages (offset, broker time, key, JSON message)."""
    return read_table(spark, table_path(tables, "shot_changes"), S.CHANGES_SCHEMA)


def read_change_topic(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Replay a Kafka topic from the earliest to the latest offset as change messages.

    Needs the Kafka connector on the classpath; the columns match
    :func:`read_changes` so the decoders work on either source.
    """
    raw = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
        .load()
    )
    return raw.selectExpr(
        "offset AS msg_offset",
        "timestamp AS msg_ts",
        "CAST(key AS STRING) AS msg_key",
        "CAST(value AS STRING) AS message",
    )


def read_weight_points(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, table_path(tables, "weight_points"), S.WEIGHT_POINTS_SCHEMA)


def read_scales(spark: SparkSession, tables: str) -> DataFrame:
    """Which machine each scale serves."""
    return read_table(spark, table_path(tables, "scales"), "measurement string, machine string")


def read_ledger(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, table_path(tables, "defect_ledger"), S.LEDGER_SCHEMA)


def read_models(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, table_path(tables, "model_versions"), S.MODEL_SCHEMA)


def read_csv(spark: SparkSession, path: str, schema=None, **options) -> DataFrame:
    """Headed UTF-8 CSV; pass a schema (all text is the safe choice for landed exports)."""
    opts = {"header": "true", "encoding": "UTF-8"}
    opts.update(options)
    return read_table(spark, path, schema, "csv", **opts)


def window_predicate(ts_column: str, as_of, lookback: str, closed_start: bool = False) -> str:
    """SQL predicate for the rows of the ``lookback`` before ``as_of`` (the cutoff itself excluded)."""
    op = ">=" if closed_start else ">"
    return f"{ts_column} {op} TIMESTAMP '{as_of:%Y-%m-%d %H:%M:%S}' - INTERVAL {lookback} AND {ts_column} <= TIMESTAMP '{as_of:%Y-%m-%d %H:%M:%S}'"


def read_sql_window(spark: SparkSession, url: str, table: str, ts_column: str, as_of, lookback: str, partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read the rows of a database table in a look-back window, in parallel range slices.

    The window predicate is pushed to the database as a subquery; Spark cuts
    the window into ``partitions`` slices of the timestamp column, one query
    per task. ``lookback`` is SQL interval text such as ``'1440' MINUTE``.
    """
    import datetime as dt

    amount, unit = lookback.replace("'", "").split()
    delta = {"MINUTE": dt.timedelta(minutes=int(amount)), "DAY": dt.timedelta(days=int(amount)), "HOUR": dt.timedelta(hours=int(amount))}[unit.upper()]
    lower, upper = as_of - delta, as_of
    query = f"(SELECT * FROM {table} WHERE {window_predicate(ts_column, as_of, lookback)}) AS w"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", query)
    reader = reader.option("partitionColumn", ts_column).option("lowerBound", f"{lower:%Y-%m-%d %H:%M:%S}").option("upperBound", f"{upper:%Y-%m-%d %H:%M:%S}")
    reader = reader.option("numPartitions", partitions)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
