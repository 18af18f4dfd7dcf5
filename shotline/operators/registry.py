"""The model registry: versions of trained models with their parameters.

A version row holds ``model_name``, ``version``, ``inserted_time`` and
``params`` (name -> array of doubles), scaler and weights together. Models
are small, so a chosen version is collected as NumPy arrays and shipped to
the executors inside the plan (literals or a Pandas UDF closure).
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, functions as F

from shotline import schema as S


def latest_model(models: DataFrame, names: list[str] | None = None) -> DataFrame:
    """The newest version of each model name: greatest version, then newest publication, then greatest id."""
    if names:
        models = models.where(F.col("model_name").isin(*names))
    best = F.max_by(
        F.struct("version", "inserted_time", "model_id", "params"), F.struct("version", "inserted_time", "model_id")
    ).alias("__b")
    return models.groupBy("model_name").agg(best).select(
        "model_name", F.col("__b.model_id").alias("model_id"), F.col("__b.version").alias("version"),
        F.col("__b.inserted_time").alias("inserted_time"), F.col("__b.params").alias("params"),
    )


def load_params(models: DataFrame, name: str) -> dict | None:
    """Parameters of the newest version of ``name`` as NumPy arrays, or None for a cold start."""
    row = latest_model(models, [name]).select("params").first()
    if row is None:
        return None
    return {k: np.asarray(v, dtype="float64") for k, v in row["params"].items()}
