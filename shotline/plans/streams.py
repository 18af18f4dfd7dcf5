"""The streaming jobs run over the landed tables until everything available is processed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shotline.plans.shots import INGEST_SHOTS_SQL, read_clean_table
from shotline.plans.weights import INGEST_WEIGHTS_SQL
from shotline.sources import keyed, workspace
from shotline.streaming import jobs


def stream_clean_shots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed pulls into a fresh cleaned table and return it."""
    base = workspace.new_folder(spark, "stream-clean")
    target, ckpt = os.path.join(base, "table"), os.path.join(base, "checkpoint")
    jobs.stream_clean_shots(spark, tables_dir, target, ckpt, pattern="molding_landed*.parquet")
    return read_clean_table(spark, target)


STREAM_CLEAN_SHOTS_SQL = INGEST_SHOTS_SQL


def stream_clean_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the point pulls into a fresh weight table and return it."""
    base = workspace.new_folder(spark, "stream-weights")
    target, ckpt = os.path.join(base, "table"), os.path.join(base, "checkpoint")
    jobs.stream_clean_weights(spark, tables_dir, target, ckpt, pattern="weight_points*.parquet")
    return keyed.read(spark, target).select("measurement", "time", "weight", "tare")


STREAM_CLEAN_WEIGHTS_SQL = INGEST_WEIGHTS_SQL


def stream_score_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the change log and return each shot passed to scoring, once."""
    base = workspace.new_folder(spark, "stream-once")
    target, ckpt = os.path.join(base, "table"), os.path.join(base, "checkpoint")
    jobs.stream_score_once(spark, tables_dir, target, ckpt, pattern="shot_changes*.parquet")
    return jobs.read_scored(spark, target)
