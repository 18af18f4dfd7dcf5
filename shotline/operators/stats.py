"""Summaries: long describe, column profiles, skewness, value shares."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

QUARTILES = [0.25, 0.5, 0.75]


def _inline(wide: DataFrame, keep: list[str], structs) -> DataFrame:
    return wide.select(*keep, F.inline(F.array(*structs)))


def describe_long(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """One row per group and feature: count, mean, sample std, min, quartiles, max.

    All features are aggregated in one wide pass (partial aggregation on the
    map side), then turned long; rows are never multiplied before the shuffle.
    Quartiles are exact with linear interpolation.
    """
    by = by or []
    aggs = []
    for c in cols:
        x = F.col(c)
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            F.percentile(x, F.array(*[F.lit(q) for q in QUARTILES])).alias(f"{c}__q"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.groupBy(*by).agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col(f"{c}__count").alias("count"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__std").alias("std"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__q")[0].alias("p25"),
            F.col(f"{c}__q")[1].alias("p50"),
            F.col(f"{c}__q")[2].alias("p75"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in cols
    ]
    return _inline(wide, by, structs)


def profile_columns(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values per column, and how many columns have NULLs.

    Values are unpivoted to text and counted per (column, value) with a
    map-side combine, so one shuffle serves every column.
    """
    cols = cols or df.columns
    types = dict(df.dtypes)

    def as_text(c):
        x = F.col(c)
        if types[c] in ("double", "float"):
            x = F.when(x == 0, F.lit(0.0)).otherwise(x)  # -0.0 and 0.0 are one value
        return x.cast("string")

    longv = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), as_text(c).alias("value")) for c in cols])).alias("kv"))
    counts = longv.groupBy("kv.column", "kv.value").agg(F.count(F.lit(1)).alias("n"))
    per = counts.groupBy("column").agg(
        F.sum("n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("nulls"),
        F.count("value").cast("long").alias("distinct"),
    )
    w = Window.partitionBy()
    return per.withColumn("columns_with_nulls", F.sum(F.when(F.col("nulls") > 0, 1).otherwise(0)).over(w).cast("int"))


def _skew_from(n, g1, m2):
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(m2 == 0, F.lit(0.0))
        .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2))
    )


def skew_report(df: DataFrame, cols: list[str], threshold: float = 2.0) -> DataFrame:
    """Adjusted skewness per column and, above ``threshold``, the skewness of ``log10(x + |min| + 1)``.

    Two aggregate passes: the first gives n, skew and the minimum of every
    column; the second, built from those few numbers, skews the shifted logs.
    The data itself is not changed.
    """
    first = df.agg(
        *[
            F.struct(
                F.count(c).alias("n"), F.skewness(c).alias("g1"), F.var_pop(c).alias("m2"), F.min(c).alias("min")
            ).alias(c)
            for c in cols
        ]
    ).first()
    stats = {}
    for c in cols:
        r = first[c]
        n, g1, m2 = r["n"], r["g1"], r["m2"]
        if n < 3:
            skew = None
        elif m2 == 0:
            skew = 0.0
        else:
            skew = g1 * math.sqrt(n * (n - 1)) / (n - 2)
        stats[c] = (n, skew, r["min"])
    logged = [c for c in cols if stats[c][1] is not None and stats[c][1] > threshold]
    log_skews = {}
    if logged:
        aggs = []
        for c in logged:
            lx = F.log10(F.col(c) + F.lit(abs(stats[c][2])) + F.lit(1.0))
            aggs.append(F.struct(F.count(lx).alias("n"), F.skewness(lx).alias("g1"), F.var_pop(lx).alias("m2")).alias(c))
        second = df.agg(*aggs)
        row = second.select(*[_skew_from(F.col(f"{c}.n"), F.col(f"{c}.g1"), F.col(f"{c}.m2")).alias(c) for c in logged]).first()
        log_skews = {c: row[c] for c in logged}
    spark = df.sparkSession
    rows = [(c, int(stats[c][0]), stats[c][1], log_skews.get(c)) for c in cols]
    return spark.createDataFrame(rows, "feature string, n bigint, skew double, log_skew double")


def value_shares(df: DataFrame, col: str, by: list[str] | None = None) -> DataFrame:
    """Count and percentage of each value of ``col`` within each ``by`` group."""
    by = by or []
    counts = df.groupBy(*by, col).agg(F.count(F.lit(1)).alias("shots"))
    total = F.sum("shots").over(Window.partitionBy(*by))
    return counts.withColumn("percent", F.lit(100.0) * F.col("shots") / total)
