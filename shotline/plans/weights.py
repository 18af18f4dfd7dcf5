"""Part-weight jobs: the last day of readings and the deduplicated weight table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shotline.operators import weights
from shotline.sources import keyed, tables, workspace


def weight_last_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of the 24 hours up to the newest reading, one row per scale and time."""
    return weights.last_day(tables.read_weight_points(spark, tables_dir)).select("measurement", "time", "weight")


WEIGHT_LAST_DAY_SQL = """
WITH w AS (SELECT * FROM weight_points WHERE _field = 'Weight'), a AS (SELECT max(_time) AS m FROM w)
SELECT _measurement AS measurement, _time AS time, max(CASE WHEN isnan(_value) THEN NULL ELSE _value END) AS weight
FROM w, a WHERE _time > m - INTERVAL 24 HOUR AND _time <= m GROUP BY 1, 2
"""


def land_weights(spark: SparkSession, tables_dir: str, target: str) -> int:
    """Add the pivoted points to the weight table; a repeated pull adds nothing, and a later field completes its row."""
    wide = weights.pivot_fields(tables.read_weight_points(spark, tables_dir))
    return keyed.upsert(wide, target, key=["measurement", "time"], complete=True)


def ingest_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight and tare side by side per scale and reading time, without duplicates."""
    target = workspace.new_folder(spark, "weights")
    land_weights(spark, tables_dir, target)
    return keyed.read(spark, target).select("measurement", "time", "weight", "tare")


INGEST_WEIGHTS_SQL = """
SELECT _measurement AS measurement, _time AS time,
       max(CASE WHEN _field = 'Weight' AND NOT isnan(_value) THEN _value END) AS weight,
       max(CASE WHEN _field = 'Tare' AND NOT isnan(_value) THEN _value END) AS tare
FROM weight_points WHERE _field IN ('Weight', 'Tare') GROUP BY 1, 2
"""
