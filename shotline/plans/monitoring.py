"""Monitoring summaries: daily output per machine and monthly defect rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shotline.operators import clean, ledger
from shotline.plans.ledger import CLEAN_LEDGER_SQL, clean_ledger
from shotline.plans.shots import landed
from shotline.plans.sqlparts import CLEAN_SHOTS_SQL, SHOT_LABELS_SQL


def daily_machine_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per machine and UTC day: shots, shots the machine marked as rejects, their share and the mean cycle time."""
    rows = clean.labelled_shots(landed(spark, tables_dir)).where(F.col("ts").isNotNull())
    return rows.groupBy("machine", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("shots"),
        F.sum("label").cast("long").alias("rejects"),
        (F.sum("label") / F.count(F.lit(1))).alias("reject_share"),
        F.avg("cycle_time").alias("mean_cycle_time"),
    )


DAILY_MACHINE_OUTPUT_SQL = f"""
WITH s AS ({CLEAN_SHOTS_SQL}), l AS ({SHOT_LABELS_SQL})
SELECT machine, CAST(ts AS DATE) AS day, count(*) AS shots, CAST(sum(label) AS BIGINT) AS rejects,
       sum(label) / count(*) AS reject_share, avg(cycle_time) AS mean_cycle_time
FROM s JOIN l USING (idx) WHERE ts IS NOT NULL GROUP BY machine, CAST(ts AS DATE)
"""


def monthly_defect_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and month of the ledger: days recorded, production, defects and their rate."""
    rows = clean_ledger(spark, tables_dir).where(F.col("year").isNotNull())
    out = rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("days"), F.sum("produced").alias("produced"), F.sum("defects").alias("defects")
    )
    return out.withColumn("defect_rate", ledger.defect_rate(F.col("defects"), F.col("produced")))


MONTHLY_DEFECT_RATES_SQL = f"""
WITH led AS ({CLEAN_LEDGER_SQL}),
m AS (SELECT year, month, count(*) AS days, sum(produced) AS produced, sum(defects) AS defects FROM led WHERE year IS NOT NULL GROUP BY year, month)
SELECT year, month, days, produced, defects,
       CASE WHEN produced = 0 AND defects = 0 THEN 0.0 WHEN produced = 0 THEN NULL ELSE defects / produced END AS defect_rate
FROM m
"""
