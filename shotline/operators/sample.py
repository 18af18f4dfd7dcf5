"""Seeded sampling: exact-size random splits and with-replacement batches.

Random order is a seeded 64-bit hash of the key. Exact ranks in that order
are computed without a global sort in one task: rows fall into hash buckets
(the top bits of the hash), bucket sizes give each bucket's rank offset, and
rows are ranked only within their bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

BUCKET_BITS = 20


def seeded_hash(key: str, seed: int) -> Column:
    return F.xxhash64(F.col(key), F.lit(seed))


def seeded_rank(df: DataFrame, key: str, seed: int, by: list[str] | None = None, bits: int = BUCKET_BITS) -> DataFrame:
    """Add ``rank`` (1-based, per ``by`` group) in a seeded random order of ``key``, and ``group_size``."""
    by = list(by or [])
    h = seeded_hash(key, seed)
    # Unsigned order of the hash: flip the sign bit, then the top bits name the bucket.
    u = F.col("__h").bitwiseXOR(F.lit(-(1 << 63)))
    rows = df.withColumn("__h", h).withColumn("__u", u).withColumn("__b", F.shiftrightunsigned(F.col("__u"), 64 - bits))
    sizes = rows.groupBy(*by, "__b").agg(F.count(F.lit(1)).alias("__nb"))
    bw = Window.partitionBy(*by).orderBy("__b")
    sizes = sizes.withColumn("__off", F.coalesce(F.sum("__nb").over(bw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    sizes = sizes.withColumn("group_size", F.sum("__nb").over(Window.partitionBy(*by)))
    joined = rows.join(sizes, on=by + ["__b"], how="inner")
    local = F.row_number().over(Window.partitionBy(*by, "__b").orderBy("__u", key))
    return joined.withColumn("rank", (F.col("__off") + local).cast("long")).drop("__h", "__u", "__b", "__nb", "__off")


def normal_holdout(df: DataFrame, label: str = "label", max_train: int = 50_000, seed: int = 42, key: str = "idx") -> DataFrame:
    """``split`` is 'train' for a seeded random set of normal rows, else 'test'.

    The training set holds ``max_train`` normal rows when there are more,
    otherwise ``(n0 // 5) * 4`` of them; all defects are test rows.
    """
    normal = F.col(label) == 0
    ranked = seeded_rank(df.withColumn("__normal", normal), key, seed, by=["__normal"])
    n0 = F.col("group_size")
    k = F.when(n0 > max_train, F.lit(max_train)).otherwise(F.floor(n0 / 5) * 4)
    train = F.col("__normal") & (F.col("rank") <= k)
    return ranked.withColumn("split", F.when(train, "train").otherwise("test")).drop("__normal", "rank", "group_size")


def stratified_split(df: DataFrame, label: str = "label", test: float = 0.3, seed: int = 42, key: str = "idx") -> DataFrame:
    """Seeded split with ``round(test * n_c)`` test rows in every class ``c``."""
    ranked = seeded_rank(df, key, seed, by=[label])
    k = F.round(F.col("group_size") * F.lit(test))
    return ranked.withColumn("split", F.when(F.col("rank") <= k, "test").otherwise("train")).drop("rank", "group_size")


def balanced_batches(df: DataFrame, steps: int = 50, size: int = 32, positives: int = 8, label: str = "label", seed: int = 42, key: str = "idx") -> DataFrame:
    """``steps`` batches of ``size`` slots: the first ``positives`` slots draw a label-1 row, the rest a label-0 row.

    Draws are uniform with replacement: each (step, slot) hashes to an
    ordinal in its class, joined to the seeded rank of the class rows. The
    draw table has ``steps * size`` rows, so it is broadcast.
    """
    spark = df.sparkSession
    ranked = seeded_rank(df.where(F.col(label).isin(0, 1)), key, seed, by=[label])
    sizes = ranked.groupBy(label).agg(F.max("group_size").alias("n"))
    draws = spark.range(steps * size).select(
        (F.col("id") / size).cast("int").alias("step"), (F.col("id") % size).cast("int").alias("slot")
    ).withColumn(label, F.when(F.col("slot") < positives, F.lit(1)).otherwise(F.lit(0)))
    draws = draws.join(F.broadcast(sizes), on=label, how="inner")
    u = F.xxhash64(F.col("step"), F.col("slot"), F.lit(seed)).bitwiseXOR(F.lit(-(1 << 63)))
    # uniform ordinal in [1, n] from the unsigned hash
    frac = (F.shiftrightunsigned(u, 11).cast("double")) / F.lit(float(1 << 53))
    draws = draws.withColumn("rank", (F.floor(frac * F.col("n")) + 1).cast("long"))
    both = sizes.agg(F.count(F.lit(1)).alias("c"))
    picked = ranked.join(F.broadcast(draws.select("step", "slot", label, "rank")), on=[label, "rank"], how="inner")
    out = picked.select("step", "slot", key, F.col(label).cast("int").alias(label))
    return out.where(both.select(F.col("c") == 2).scalar())
