"""Exploration: thousands-suffix reading, embeddings of shot groups and clustered exports."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from shotline import schema as S
from shotline.functions.text import expand_k as expand_k_expr
from shotline.operators import classify, clean, cluster, embed, scale, stats, tsne
from shotline.plans.shots import SLICE_START, SLICE_STOP, landed, shots
from shotline.sources import sinks, workspace
from shotline.operators.parallel import spread_groups

# DBSCAN settings per embedding: (eps, min_samples).
CLUSTER_SETTINGS = {"pca": (0.9, 20), "tsne": (7.5, 20), "mds": (1.0, 5)}


def expand_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor texts of every landing read with a thousands suffix ('1.5K' -> 1500), others cast to numbers."""
    rows = clean.drop_header_echo(landed(spark, tables_dir))
    return rows.select("_id", "idx", *[expand_k_expr(c).alias(c) for c in S.SENSORS])


def _slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    order = [F.col("ts").asc_nulls_last(), F.col("idx").asc()]
    rows = clean.slice_rows(shots(spark, tables_dir), order, SLICE_START, SLICE_STOP)
    return clean.drop_incomplete(rows, S.LABEL_FEATURES)


EMBED_SCHEMA = T.StructType([T.StructField("idx", T.LongType()), T.StructField("dim_1", T.DoubleType()), T.StructField("dim_2", T.DoubleType())])


def _embed_group(method: str, cols: list[str]):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        x = embed.standardize_block(pdf[cols].to_numpy(float))
        if method == "tsne":
            y = tsne.tsne(x, perplexity=10.0, iters=500, seed=1)
        else:
            y, _ = embed.smacof(embed.pairwise(x))
        return pd.DataFrame({"idx": pdf["idx"].to_numpy(), "dim_1": y[:, 0], "dim_2": y[:, 1]})

    return run


def explore_embedding(spark: SparkSession, tables_dir: str, method: str = "pca") -> DataFrame:
    """Embed the exploration slice in 2-D, cluster it, attach each label's share and export the labels as CSV."""
    rows = _slice(spark, tables_dir).select("idx", "position", *S.LABEL_FEATURES)
    if method == "pca":
        z = scale.standardize(rows, S.LABEL_FEATURES)
        plane = classify.pca_scores(z, S.LABEL_FEATURES, 2, keep=["idx"]).withColumnsRenamed({"pc1": "dim_1", "pc2": "dim_2"})
    else:
        # the slice is bounded (1,267 rows), so it is embedded as one group
        plane = rows.withColumn("__g", F.lit(0)).groupBy("__g").applyInPandas(_embed_group(method, S.LABEL_FEATURES), EMBED_SCHEMA)
    eps, min_samples = CLUSTER_SETTINGS[method]
    labels = cluster.dbscan(plane, ["dim_1", "dim_2"], eps, min_samples)
    shares = stats.value_shares(labels, "cluster").select("cluster", F.col("percent").alias("share"))
    out = rows.select("idx", "position").join(plane, "idx").join(labels, "idx").join(F.broadcast(shares), "cluster")
    out = out.select("idx", "position", "dim_1", "dim_2", "cluster", "share")
    target = os.path.join(workspace.new_folder(spark, "explore"), "labels.csv")
    sinks.write_csv(out, target)
    return out


def embed_tsne(spark: SparkSession, tables_dir: str) -> DataFrame:
    """t-SNE (perplexity 10, 500 iterations, seed 1) of the complete shots of each machine-day, which is embedded whole."""
    rows = clean.drop_incomplete(shots(spark, tables_dir), S.LABEL_FEATURES + ["ts"]).select("idx", "machine", F.to_date("ts").alias("day"), *S.LABEL_FEATURES)
    embed_day = _embed_group("tsne", S.LABEL_FEATURES)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("idx", ignore_index=True)
        return pdf[["machine", "day"]].join(embed_day(pdf))

    days = spread_groups(rows, ["machine", "day"]).groupBy("machine", "day")
    return days.applyInPandas(run, "machine string, day date, idx long, dim_1 double, dim_2 double").select("idx", "machine", "day", "dim_1", "dim_2")
