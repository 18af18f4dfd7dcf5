"""Labelling without ground truth: fence outliers, cut runs, embed each run and flag its density noise."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from shotline import schema as S
from shotline.operators import changes, clean, embed, runs, scale
from shotline.sources import keyed, sinks, tables, workspace

RUN_GAP_SECONDS = 900
MIN_RUN_SHOTS = 30
LABELLED_COLUMNS = ["idx", "machine", "product", "product_info", "shot_number", "ts"] + S.LABEL_FEATURES + ["label"]


def change_shots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed shots replayed from the change log: the newest message of every shot key."""
    decoded = changes.decode_changes(tables.read_changes(spark, tables_dir))
    return keyed.first_per_key(decoded.withColumn("__neg", -F.col("msg_offset")), ["idx"], ["__neg"]).drop("__neg", "msg_offset", "oid")


def fenced_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """9000a-family shots that survive the quantile fence, with their production run per machine."""
    rows = clean.for_product(change_shots(spark, tables_dir)).where(F.col("idx").isNotNull())
    rows = rows.select("idx", "machine", "product", "product_info", "shot_number", "ts", *S.LABEL_FEATURES)
    fenced = scale.quantile_fence(rows, S.LABEL_FEATURES)
    return runs.assign_runs(fenced, RUN_GAP_SECONDS, by=["machine"])


def run_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-shot MDS embedding, chosen sweep setting and label of every fenced shot."""
    return embed.label_runs(fenced_runs(spark, tables_dir), S.LABEL_FEATURES, by=["machine", "run"], min_rows=MIN_RUN_SHOTS)


def label(spark: SparkSession, tables_dir: str, target: str) -> int:
    """Replace the labelled-shot table at ``target`` with a new snapshot; returns its version."""
    shots = fenced_runs(spark, tables_dir)
    labels = embed.label_runs(shots, S.LABEL_FEATURES, by=["machine", "run"], min_rows=MIN_RUN_SHOTS).select("idx", "label")
    out = shots.join(labels, "idx").select(*LABELLED_COLUMNS)
    out = clean.drop_incomplete(out, S.LABEL_FEATURES).distinct()
    return sinks.replace_snapshot(out, target)


def label_shots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each 9000a shot labelled normal (0) or defective (1), stored as a snapshot and read back."""
    target = os.path.join(workspace.new_folder(spark, "labelled"), "table")
    label(spark, tables_dir, target)
    return sinks.read_snapshot(spark, target).select(*LABELLED_COLUMNS)


def embed_mds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-dimensional metric MDS coordinates of every shot of each production run, and the stress of its landmarks."""
    rows = fenced_runs(spark, tables_dir).withColumn("t", F.unix_seconds("ts").cast("double"))
    plane = embed.embed_runs(rows, [*S.LABEL_FEATURES, "t"], ["machine", "run"], min_rows=MIN_RUN_SHOTS)
    return rows.select("idx", "machine", "run").join(plane.select("idx", "mds_1", "mds_2", "stress"), "idx")


def dbscan_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: the chosen DBSCAN setting, its noise count and how many settings qualified."""
    lab = run_labels(spark, tables_dir)
    return lab.groupBy("machine", "run").agg(
        F.count(F.lit(1)).alias("shots"),
        F.first("eps", ignorenulls=True).alias("eps"),
        F.first("min_samples", ignorenulls=True).alias("min_samples"),
        F.sum("label").cast("long").alias("noise"),
        F.first("qualifying", ignorenulls=True).alias("qualifying"),
    )
