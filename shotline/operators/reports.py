"""Product reports: rankings, dominant products, routing and look-back windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shotline.functions.time import months_before, next_midnight
from shotline.operators.stats import describe_long

HORIZONS = (1, 6)
MAIN_PATTERN = "9000a"


def as_of_after_latest(shots: DataFrame, ts: str = "ts") -> Column:
    """The first midnight after the newest shot, as a scalar subquery (evaluated once)."""
    return shots.select(next_midnight(F.max(ts))).scalar()


def in_horizon(ts: Column, as_of: Column, months: int) -> Column:
    return (ts > months_before(as_of, months)) & (ts <= as_of)


def product_counts(shots: DataFrame, as_of: Column, months=HORIZONS, by: list[str] | None = None) -> DataFrame:
    """Shots per (group, product, horizon) in one aggregate with a conditional count per horizon."""
    by = by if by is not None else ["cohort"]
    ts = F.col("ts")
    base = shots.where(in_horizon(ts, as_of, max(months)))
    counts = base.groupBy(*by, "product").agg(
        *[F.count_if(ts > months_before(as_of, m)).alias(f"__m{m}") for m in months]
    )
    rows = F.inline(F.array(*[F.struct(F.lit(m).cast("int").alias("months"), F.col(f"__m{m}").alias("shots")) for m in months]))
    return counts.select(*by, "product", rows).where(F.col("shots") > 0)


def product_ranking(shots: DataFrame, as_of: Column, months=HORIZONS) -> DataFrame:
    """Shot count and descending min-rank of every product per cohort and horizon (ties share a rank)."""
    counts = product_counts(shots, as_of, months)
    rank = F.rank().over(Window.partitionBy("cohort", "months").orderBy(F.col("shots").desc()))
    return counts.withColumn("rank", rank.cast("int")).withColumn("report_date", F.to_date(as_of))


def dominant_products(shots: DataFrame, as_of: Column, months: int = 1, by: list[str] | None = None) -> DataFrame:
    """Per group, the most frequent product of the horizon; ties go to the lowest name."""
    by = by if by is not None else ["cohort"]
    counts = product_counts(shots, as_of, (months,), by)
    pick = F.row_number().over(Window.partitionBy(*by).orderBy(F.col("shots").desc(), F.col("product")))
    return counts.withColumn("__r", pick).where(F.col("__r") == 1).select(*by, "product", "shots")


def only_dominant_product(shots: DataFrame, as_of: Column, months: int = 1) -> DataFrame:
    """Shots (at any time) of their cohort's dominant product; one row per cohort on the small side."""
    dom = dominant_products(shots, as_of, months).select(F.col("cohort").alias("__cohort"), F.col("product").alias("__product"))
    same = (shots["cohort"] == dom["__cohort"]) & shots["product"].eqNullSafe(dom["__product"])
    return shots.join(F.broadcast(dom), same, "left_semi")


def product_stats(shots: DataFrame, as_of: Column, features: list[str], months=HORIZONS) -> DataFrame:
    """Describe every feature for each cohort's dominant product, per horizon, stamped with the day."""
    dom = only_dominant_product(shots, as_of, min(months))
    ts = F.col("ts")
    horizons = F.array_compact(F.array(*[F.when(ts > months_before(as_of, m), F.lit(m).cast("int")) for m in months]))
    rows = dom.where(in_horizon(ts, as_of, max(months))).withColumn("months", F.explode(horizons))
    out = describe_long(rows, features, by=["cohort", "months", "product"])
    return out.withColumn("report_date", F.to_date(as_of))


def route(shots: DataFrame, as_of: Column, days: int = 7, pattern: str = MAIN_PATTERN) -> DataFrame:
    """The most frequent product of the last ``days`` days and its route: 'main' or 'vari'."""
    ts = F.col("ts")
    recent = shots.where((ts > as_of - F.make_interval(days=F.lit(days))) & (ts <= as_of))
    top = recent.groupBy("product").agg(F.count(F.lit(1)).alias("shots")).orderBy(F.col("shots").desc(), "product").limit(1)
    return top.withColumn("route", F.when(F.col("product").contains(pattern), "main").otherwise("vari"))


# Look-back windows of the scheduled jobs: name -> (amount, unit, closed at the start).
LOOKBACKS = {
    "30m": (30, "MINUTE", True),
    "1440m": (1440, "MINUTE", False),
    "7d": (7, "DAY", False),
    "6mo": (6, "MONTH", False),
}


def lookback_start(as_of: Column, amount: int, unit: str) -> Column:
    return F.timestamp_add(unit, F.lit(-amount), as_of)


def in_lookback(ts: Column, as_of: Column, name: str) -> Column:
    amount, unit, closed = LOOKBACKS[name]
    start = lookback_start(as_of, amount, unit)
    lower = ts >= start if closed else ts > start
    return lower & (ts <= as_of)


def shots_in_windows(shots: DataFrame, as_of: Column, names=tuple(LOOKBACKS)) -> DataFrame:
    """One row per (window, shot) for every look-back window the shot falls in."""
    ts = F.col("ts")
    widest = None
    for n in names:
        c = in_lookback(ts, as_of, n)
        widest = c if widest is None else widest | c
    tags = F.array_compact(F.array(*[F.when(in_lookback(ts, as_of, n), F.lit(n)) for n in names]))
    return shots.where(widest).select(F.explode(tags).alias("window"), "idx", "ts")
