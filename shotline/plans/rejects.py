"""What drives rejects: sensors that separate them, part weights, and shots the monitoring never scored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shotline import schema as S
from shotline.functions.text import strip_text
from shotline.operators import changes, clean, weights
from shotline.plans.models import DECODE_CHANGES_SQL
from shotline.plans.shots import landed, shots
from shotline.plans.sqlparts import LATEST_LANDING_SQL, CLEAN_SHOTS_SQL, digits_sql, decimal_sql, strip_sql
from shotline.sources import tables, workspace


def defect_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per machine, product and sensor: the chance that a rejected shot reads higher than a good one.

    Shots are counted per distinct reading before any ordering, so a window
    holds the distinct readings of one sensor and not the shots.
    """
    group = ["machine", "product", "feature"]
    marked = clean.marked_shots(landed(spark, tables_dir)).where(F.col("ngmark").isin("0", "1"))
    sensors = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in S.SENSORS])
    long = marked.select("machine", strip_text("product").alias("product"), (F.col("ngmark") == "1").cast("long").alias("bad"), F.inline(sensors))
    values = long.groupBy(*group, "value").agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("fine"))
    # missing readings sort first and are no good shots below a value
    fine = F.when(F.col("value").isNotNull(), F.col("fine")).otherwise(0)
    below = F.sum(fine).over(Window.partitionBy(*group).orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    known = lambda c: F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col(c))), F.lit(0))
    higher = F.sum(F.when(F.col("value").isNotNull(), F.col("bad") * (F.col("below") - F.col("fine") / 2)))
    totals = values.withColumn("below", below).groupBy(*group).agg(
        known("bad").alias("rejected"), known("fine").alias("good"), higher.alias("higher"), F.sum("bad").alias("all_bad"), F.sum("fine").alias("all_fine")
    )
    share = F.when((F.col("rejected") > 0) & (F.col("good") > 0), F.col("higher") / F.col("rejected") / F.col("good"))
    return totals.where("all_bad > 0 AND all_fine > 0").select(*group, "rejected", "good", share.alias("separation"))


MARKED_SHOTS_SQL = (
    f"SELECT {digits_sql('idx')} AS idx, machine, {strip_sql('product')} AS product, ngmark, "
    + "try_strptime(ts, '%Y-%m-%d %H:%M:%S') AS ts, "
    + ", ".join(f"{decimal_sql(c)} AS {c}" for c in S.SENSORS)
    + f" FROM ({LATEST_LANDING_SQL})"
)

DEFECT_DRIVERS_SQL = f"""
WITH s AS (SELECT * FROM ({MARKED_SHOTS_SQL}) WHERE ngmark IN ('0', '1')),
l AS ({" UNION ALL ".join(f"SELECT machine, product, ngmark, '{c}' AS feature, {c} AS v FROM s" for c in S.SENSORS)}),
g AS (SELECT machine, product, feature, count(v) FILTER (ngmark = '1') AS rejected, count(v) FILTER (ngmark = '0') AS good
      FROM l GROUP BY ALL HAVING count(*) FILTER (ngmark = '1') > 0 AND count(*) FILTER (ngmark = '0') > 0),
p AS (SELECT b.machine, b.product, b.feature, avg(CASE WHEN b.v > o.v THEN 1.0 WHEN b.v = o.v THEN 0.5 ELSE 0.0 END) AS separation
      FROM l b JOIN l o ON b.machine IS NOT DISTINCT FROM o.machine AND b.product IS NOT DISTINCT FROM o.product AND b.feature = o.feature
      WHERE b.ngmark = '1' AND o.ngmark = '0' AND b.v IS NOT NULL AND o.v IS NOT NULL GROUP BY ALL)
SELECT g.*, p.separation FROM g LEFT JOIN p ON g.machine IS NOT DISTINCT FROM p.machine AND g.product IS NOT DISTINCT FROM p.product AND g.feature = p.feature
"""


def weight_per_shot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each weighed shot with the reading nearest to the moment its part left the mould."""
    readings = weights.part_readings(tables.read_weight_points(spark, tables_dir), tables.read_scales(spark, tables_dir))
    return weights.nearest_readings(shots(spark, tables_dir), readings)


WEIGHT_PER_SHOT_SQL = f"""
WITH s AS (SELECT idx, machine, ts, CAST(round(cycle_time * 1000000) AS BIGINT) AS cycle FROM ({CLEAN_SHOTS_SQL})
           WHERE idx IS NOT NULL AND ts IS NOT NULL AND cycle_time > 0 AND cycle_time < 65535),
r AS (SELECT DISTINCT machine, measurement, _time, _value FROM weight_points JOIN scales ON _measurement = measurement
      WHERE _field = 'Weight' AND isfinite(_value) AND _value > 0),
n AS (SELECT idx, machine, ts, measurement, _time AS weight_time, _value AS weight, abs(epoch_us(_time) - epoch_us(ts) - cycle) AS away, cycle
      FROM s JOIN r USING (machine))
SELECT idx, machine, ts, measurement, weight_time, weight FROM n WHERE 2 * away <= cycle
QUALIFY row_number() OVER (PARTITION BY idx ORDER BY away, weight_time, measurement) = 1
"""


def weight_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighed shots that are too light or too heavy for their product, beside the machine's reject mark.

    Writes the verdicts, and their counts per product and reject mark, to the shared folder.
    """
    marks = clean.marked_shots(landed(spark, tables_dir)).select("idx", strip_text("product").alias("product"), F.coalesce(F.col("ngmark") == "1", F.lit(False)).alias("rejected"))
    judged = weights.weight_verdicts(weight_per_shot(spark, tables_dir).join(marks, "idx"))
    target = workspace.new_folder(spark, "weight-defects")
    judged.select("idx", "machine", "product", "weight", "verdict", "rejected").write.parquet(f"{target}/verdicts")
    verdicts = spark.read.parquet(f"{target}/verdicts")
    verdicts.groupBy("product", "verdict", "rejected").agg(F.count("*").alias("shots")).write.parquet(f"{target}/counts")
    return verdicts


WEIGHT_DEFECTS_SQL = f"""
WITH w AS ({WEIGHT_PER_SHOT_SQL}), m AS ({MARKED_SHOTS_SQL}),
j AS (SELECT w.idx, w.machine, m.product, w.weight, coalesce(m.ngmark = '1', false) AS rejected FROM w JOIN m USING (idx)),
q AS (SELECT *, quantile_cont(weight, 0.025) OVER (PARTITION BY product) AS lo, quantile_cont(weight, 0.975) OVER (PARTITION BY product) AS hi FROM j)
SELECT idx, machine, product, weight,
       CASE WHEN weight < lo - 1.5 * (hi - lo) THEN 'light' WHEN weight > hi + 1.5 * (hi - lo) THEN 'heavy' ELSE 'ok' END AS verdict, rejected
FROM q
"""


def scoring_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shots that no quarter-hourly scoring run saw, because their messages came late or never.

    A run reads the messages up to its start and scores shots of the 30
    minutes before it, so a message counts if the first run after it still
    reaches back to the shot.
    """
    messages = changes.decode_changes(tables.read_changes(spark, tables_dir), keep=("msg_ts",)).where("idx IS NOT NULL AND ts IS NOT NULL")
    sent = F.unix_micros("msg_ts")
    first_run = sent + F.pmod(-sent, F.lit(900_000_000))
    heard = messages.groupBy("idx").agg(
        F.min("msg_ts").alias("first_msg_ts"), F.max(first_run <= F.unix_micros("ts") + 1_800_000_000).alias("seen"), F.lit("late").alias("reason")
    )
    known = shots(spark, tables_dir).where("idx IS NOT NULL").select("idx", "machine", "ts").join(heard, "idx", "left")
    return known.where(~F.coalesce("seen", F.lit(False))).select("idx", "machine", "ts", "first_msg_ts", F.coalesce("reason", F.lit("missing")).alias("reason"))


SCORING_COVERAGE_SQL = f"""
WITH d AS (SELECT d.idx, d.ts, c.msg_ts FROM ({DECODE_CHANGES_SQL}) d JOIN shot_changes c USING (msg_offset) WHERE d.idx IS NOT NULL AND d.ts IS NOT NULL),
h AS (SELECT idx, min(msg_ts) AS first_msg_ts, bool_or(ceil(epoch_us(msg_ts) / 900000000) * 900 <= epoch(ts) + 1800) AS seen FROM d GROUP BY idx)
SELECT s.idx, s.machine, s.ts, h.first_msg_ts, CASE WHEN h.idx IS NULL THEN 'missing' ELSE 'late' END AS reason
FROM ({CLEAN_SHOTS_SQL}) s LEFT JOIN h ON s.idx = h.idx WHERE s.idx IS NOT NULL AND NOT coalesce(h.seen, false)
"""
