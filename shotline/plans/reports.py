"""Weekly product reports and the routing rule of the scoring job."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession

from shotline import schema as S
from shotline.operators import clean, reports
from shotline.plans.shots import describe_sql, shots
from shotline.plans.sqlparts import AS_OF_SQL, CLEAN_SHOTS_SQL, strip_sql
from shotline.sources import sinks, workspace


def report_shots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned shots with their cohort and stripped product name."""
    return clean.with_stripped_product(clean.machine_cohort(shots(spark, tables_dir)))


def report_as_of(spark: SparkSession, tables_dir: str) -> Column:
    """The first midnight after the newest shot of any machine, reported or not."""
    return reports.as_of_after_latest(shots(spark, tables_dir))


def product_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    rs = report_shots(spark, tables_dir)
    return reports.product_ranking(rs, report_as_of(spark, tables_dir)).select(
        "cohort", "months", "product", "shots", "rank", "report_date"
    )


def product_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sensor described for each cohort's dominant product over one and six months."""
    rs = report_shots(spark, tables_dir)
    return reports.product_stats(rs, report_as_of(spark, tables_dir), S.SENSORS).select(
        "cohort", "months", "product", "feature", "count", "mean", "std", "min", "p25", "p50", "p75", "max", "report_date"
    )


def write_reports(spark: SparkSession, tables_dir: str, target: str) -> None:
    """Store the ranking and the stats side by side, partitioned by cohort, horizon and day.

    A rerun for the same day replaces only that day's partitions.
    """
    keys = ["cohort", "months", "report_date"]
    sinks.write_report(product_ranking(spark, tables_dir), os.path.join(target, "rank"), keys)
    sinks.write_report(product_stats(spark, tables_dir), os.path.join(target, "stats"), keys)


def product_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly product ranking per cohort and horizon, written as a report and read back."""
    target = workspace.new_folder(spark, "product-report")
    write_reports(spark, tables_dir, target)
    return spark.read.parquet(os.path.join(target, "rank")).select(
        "cohort", "months", "product", "shots", "rank", "report_date"
    )


# the day of a report follows from the shots of all machines
REPORT_AS_OF_SQL = AS_OF_SQL.replace("FROM shots", "FROM raw")

REPORT_SHOTS_SQL = f"""
WITH raw AS ({CLEAN_SHOTS_SQL}),
shots AS (SELECT * REPLACE ({strip_sql("product")} AS product), CASE WHEN machine = '' THEN 25 ELSE 6 END AS cohort
          FROM raw WHERE machine IS NULL OR machine NOT IN ('7', '6i'))
"""

PRODUCT_REPORT_SQL = REPORT_SHOTS_SQL + f"""
, h AS (SELECT cohort, m.months, product, count(*) AS shots
        FROM shots, (VALUES (1), (6)) AS m(months)
        WHERE ts > {REPORT_AS_OF_SQL} - to_months(m.months) AND ts <= {REPORT_AS_OF_SQL}
        GROUP BY cohort, m.months, product)
SELECT CAST(cohort AS INTEGER) AS cohort, CAST(months AS INTEGER) AS months, product, shots,
       CAST(rank() OVER (PARTITION BY cohort, months ORDER BY shots DESC) AS INTEGER) AS rank,
       CAST({REPORT_AS_OF_SQL} AS DATE) AS report_date
FROM h
"""

DOMINANT_SQL = f"""
, dom AS (SELECT cohort, product FROM (
    SELECT cohort, product, row_number() OVER (PARTITION BY cohort ORDER BY count(*) DESC, product) AS r
    FROM shots WHERE ts > {REPORT_AS_OF_SQL} - INTERVAL 1 MONTH AND ts <= {REPORT_AS_OF_SQL} GROUP BY cohort, product) WHERE r = 1)
"""

PRODUCT_STATS_SQL = REPORT_SHOTS_SQL + DOMINANT_SQL + f"""
, hs AS (SELECT s.*, m.months FROM shots s JOIN dom ON s.cohort = dom.cohort AND s.product IS NOT DISTINCT FROM dom.product, (VALUES (1), (6)) AS m(months)
         WHERE s.ts > {REPORT_AS_OF_SQL} - to_months(m.months) AND s.ts <= {REPORT_AS_OF_SQL})
SELECT CAST(cohort AS INTEGER) AS cohort, CAST(months AS INTEGER) AS months, product, feature, count, mean, std, min, p25, p50, p75, max,
       CAST({REPORT_AS_OF_SQL} AS DATE) AS report_date
FROM ({describe_sql("hs", ["cohort", "months", "product"], S.SENSORS)})
"""


def dominant_product_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shot of each cohort's most frequent product of the last month."""
    rs = report_shots(spark, tables_dir)
    return reports.only_dominant_product(rs, report_as_of(spark, tables_dir)).select("idx", "cohort", "product")


DOMINANT_PRODUCT_ROWS_SQL = REPORT_SHOTS_SQL + DOMINANT_SQL + """
SELECT idx, CAST(s.cohort AS INTEGER) AS cohort, s.product FROM shots s JOIN dom ON s.cohort = dom.cohort AND s.product IS NOT DISTINCT FROM dom.product
"""


def route_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scoring route from the most frequent product of the last seven days."""
    s = clean.with_stripped_product(shots(spark, tables_dir))
    return reports.route(s, reports.as_of_after_latest(s)).select("product", "shots", "route")


ROUTE_SCORING_SQL = f"""
WITH raw AS ({CLEAN_SHOTS_SQL}), shots AS (SELECT * REPLACE ({strip_sql("product")} AS product) FROM raw)
SELECT product, count(*) AS shots, CASE WHEN contains(product, '9000a') THEN 'main' ELSE 'vari' END AS route
FROM shots WHERE ts > {AS_OF_SQL} - INTERVAL 7 DAY AND ts <= {AS_OF_SQL}
GROUP BY product ORDER BY shots DESC, product LIMIT 1
"""


def shots_in_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shots of each look-back window of the scheduled jobs."""
    s = shots(spark, tables_dir)
    return reports.shots_in_windows(s, reports.as_of_after_latest(s))


SHOTS_IN_WINDOW_SQL = f"""
WITH shots AS ({CLEAN_SHOTS_SQL})
SELECT '30m' AS "window", idx, ts FROM shots WHERE ts >= {AS_OF_SQL} - INTERVAL 30 MINUTE AND ts <= {AS_OF_SQL}
UNION ALL SELECT '1440m', idx, ts FROM shots WHERE ts > {AS_OF_SQL} - INTERVAL 1440 MINUTE AND ts <= {AS_OF_SQL}
UNION ALL SELECT '7d', idx, ts FROM shots WHERE ts > {AS_OF_SQL} - INTERVAL 7 DAY AND ts <= {AS_OF_SQL}
UNION ALL SELECT '6mo', idx, ts FROM shots WHERE ts > {AS_OF_SQL} - INTERVAL 6 MONTH AND ts <= {AS_OF_SQL}
"""
