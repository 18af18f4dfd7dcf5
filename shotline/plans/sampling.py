"""Training splits and batches over the labelled shots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shotline.operators import sample
from shotline.plans.shots import labelled_shots

SEED = 42


def normal_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detector split: seeded random normal shots to train (at most 50,000), all others to test."""
    rows = labelled_shots(spark, tables_dir).select("idx", "label")
    return sample.normal_holdout(rows, seed=SEED).select("idx", "label", "split")


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """70/30 train/test split within each label."""
    rows = labelled_shots(spark, tables_dir).select("idx", "label")
    return sample.stratified_split(rows, seed=SEED).select("idx", "label", "split")


def balanced_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """50 batches of 32 shots: 8 defective and 24 normal, drawn with replacement."""
    rows = labelled_shots(spark, tables_dir).select("idx", "label")
    return sample.balanced_batches(rows, seed=SEED).select("step", "slot", "idx", "label")
