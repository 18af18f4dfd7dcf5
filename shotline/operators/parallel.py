"""Spreading compute-heavy groups over the cluster.

Adaptive execution merges small shuffle partitions by their size in bytes,
which is right for cheap rows but puts every group of a NumPy-heavy grouped
step (embeddings, block distance work) into one or two tasks. Repartitioning
by the group keys into a number of partitions tied to the cluster's cores
keeps those groups spread; the grouped step then reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_groups(df: DataFrame, keys: list[str], per_core: int = 2) -> DataFrame:
    n = max(1, df.sparkSession.sparkContext.defaultParallelism * per_core)
    return df.repartition(n, *keys)
