"""Part-weight points: pivot of fields and the last day of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

FIELDS = ["Weight", "Tare"]


def clean_value(c: str = "_value"):
    """Readings as stored; NaN becomes NULL."""
    v = F.col(c)
    return F.when(~F.isnan(v), v)


def pivot_fields(points: DataFrame, fields=FIELDS) -> DataFrame:
    """One row per (measurement, time) with a column per field; repeated pulls collapse to one point."""
    base = points.where(F.col("_field").isin(*fields)).select(
        F.col("_measurement").alias("measurement"), F.col("_time").alias("time"), "_field", clean_value().alias("v")
    )
    wide = base.groupBy("measurement", "time").pivot("_field", list(fields)).agg(F.max("v"))
    return wide.select("measurement", "time", *[F.col(f).alias(f.lower()) for f in fields])


def last_day(points: DataFrame, field: str = "Weight", hours: int = 24) -> DataFrame:
    """Readings of ``field`` in the ``hours`` before (and at) the newest reading, one row per point."""
    rows = points.where(F.col("_field") == field)
    as_of = rows.select(F.max("_time")).scalar()
    recent = rows.where((F.col("_time") > as_of - F.make_interval(hours=F.lit(hours))) & (F.col("_time") <= as_of))
    return recent.groupBy(F.col("_measurement").alias("measurement"), F.col("_time").alias("time")).agg(
        F.max(clean_value()).alias(field.lower())
    )


def part_readings(points: DataFrame, scales: DataFrame) -> DataFrame:
    """Weights above zero with the machine that their scale serves; unlisted scales are left out."""
    rows = points.where((F.col("_field") == "Weight") & (F.col("_value") > 0) & (F.col("_value") < float("inf")))
    return rows.select(F.col("_measurement").alias("measurement"), F.col("_time").alias("weight_time"), F.col("_value").alias("weight")).join(scales, "measurement")


def nearest_readings(shots: DataFrame, readings: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    """Each shot with the reading of its machine nearest to ``ts + cycle_time``, at most half a cycle away.

    Shots and readings meet per machine and time bucket, so a busy machine is
    spread over many tasks. Ties go to the earlier reading, then to the lower
    scale name. Shots without cycle time (0) or with a glitch (65535) have none.
    """
    bucket = bucket_seconds * 1_000_000
    cycle = F.round(F.col("cycle_time") * 1_000_000).cast("long")
    timed = shots.where("idx IS NOT NULL AND ts IS NOT NULL AND cycle_time > 0 AND cycle_time < 65535")
    timed = timed.select("idx", "machine", "ts", cycle.alias("cycle"), (F.unix_micros("ts") + cycle).alias("due"))
    timed = timed.withColumn("bucket", F.explode(F.expr(f"sequence(floor((due - cycle / 2) / {bucket}), floor((due + cycle / 2) / {bucket}))")))
    placed = readings.withColumn("bucket", F.floor(F.unix_micros("weight_time") / bucket))
    away = F.abs(F.unix_micros("weight_time") - F.col("due"))
    near = timed.join(placed, ["machine", "bucket"]).withColumn("away", away).where("2 * away <= cycle")
    best = near.groupBy("idx", "machine", "ts").agg(F.min(F.struct("away", "weight_time", "measurement", "weight")).alias("best"))
    return best.select("idx", "machine", "ts", "best.measurement", "best.weight_time", "best.weight")


def weight_verdicts(weighed: DataFrame) -> DataFrame:
    """Add ``verdict``: ``light`` or ``heavy`` when a weight lies far outside the middle 95 percent of its product."""
    ends = weighed.groupBy(F.col("product").alias("of")).agg(F.percentile("weight", F.array(F.lit(0.025), F.lit(0.975))).alias("ends"))
    low, high = F.col("ends")[0], F.col("ends")[1]
    verdict = F.when(F.col("weight") < low - 1.5 * (high - low), "light").when(F.col("weight") > high + 1.5 * (high - low), "heavy").otherwise("ok")
    return weighed.join(ends, F.col("product").eqNullSafe(F.col("of"))).withColumn("verdict", verdict).drop("of", "ends")
