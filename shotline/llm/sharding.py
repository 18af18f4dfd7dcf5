"""Shards that all have the mixture of the whole table.

Proportional stratified interleaving: the rows of each source are shuffled
with a seed and ranked; a row's rank as a fraction of its source says where in
the output it belongs. Sorted by that fraction, any stretch of rows holds each
source in its share, so equal cuts give shards with the same mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shotline.llm.storage import stored

BUCKET_ROWS = 20_000


def _ranked(df: DataFrame, groups: list[str], bucket: Column, order: list[str], to: str) -> DataFrame:
    """Number rows from 0 within ``groups``; ``bucket`` rises with ``order`` and bounds what one task sorts."""
    df = df.withColumn("__bucket", bucket)
    keys = [*groups, "__bucket"]
    sizes = df.groupBy(*keys).agg(F.count("*").alias("__rows"))
    before = Window.partitionBy(*groups).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(*keys, F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__shift"))
    numbered = df.withColumn("__rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1)
    return numbered.join(shifts, keys).withColumn(to, F.col("__rank") + F.col("__shift")).drop("__bucket", "__rank", "__shift")


def interleaved_shards(rows: DataFrame, shards: int, strata: str, key: str, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row; shard sizes differ by one row at most.

    Slots count from 0 in each shard. Rows without a source are a source of
    their own; equal rows each get their own place. An empty table stays
    empty. ``rows`` must not have columns that begin with two underscores.
    """
    columns = rows.columns
    # a missing source becomes an empty name behind a mark, so that it joins as a group
    rows = rows.withColumn("__source", F.coalesce(F.concat(F.lit("="), F.col(strata).cast("string")), F.lit("")))
    rows = stored(rows.withColumn("__order", F.xxhash64(F.lit(seed), F.col(key), F.col("__source"))), "shard-rows")
    total = rows.count()
    buckets = total // BUCKET_ROWS + 1
    ties = ["__order", *columns]
    share = F.floor((F.col("__order") / F.lit(2.0**64) + 0.5) * buckets)
    ranked = _ranked(rows, ["__source"], share, ties, "__nth")
    sizes = rows.groupBy("__source").agg(F.count("*").alias("__size"))
    placed = ranked.join(sizes, "__source").withColumn("__fraction", (F.col("__nth") + 0.5) / F.col("__size"))
    placed = _ranked(placed.withColumn("__all", F.lit(0)), ["__all"], F.floor(F.col("__fraction") * buckets), ["__fraction", "__source", "__nth"], "__place")
    # shard k holds the places from ceil(k * total / shards) on
    shard = F.expr(f"__place * {shards} div {max(total, 1)}")
    first = F.expr(f"(bigint(shard) * {total} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard.cast("int")).select(*columns, "shard", (F.col("__place") - first).alias("slot"))
