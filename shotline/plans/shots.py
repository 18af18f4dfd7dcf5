"""Jobs over the landed shot pulls: ingest, cleaning checks and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shotline import schema as S
from shotline.operators import clean, stats
from shotline.plans.sqlparts import (
    CLEAN_SHOTS_SQL,
    DECIMAL_RE,
    LATEST_LANDING_SQL,
    strip_sql,
)
from shotline.sources import keyed, tables, workspace


def landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_landed(spark, tables_dir)


def shots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned shot table computed from every landed pull."""
    return clean.clean_shots(landed(spark, tables_dir))


def labelled_shots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned shots with the stand-in reject-mark label."""
    return clean.labelled_shots(landed(spark, tables_dir))


# ----------------------------------------------------------------- ingest
def ingest(spark: SparkSession, tables_dir: str, target: str, since=None) -> int:
    """Upsert the landed pulls (optionally only those landed after ``since``) into the cleaned table.

    The newest landing of each shot wins; the landing time and id are kept as
    version columns so that a replayed or out-of-order pull never overwrites a
    newer one. Returns the table's version.
    """
    raw = landed(spark, tables_dir)
    if since is not None:
        raw = raw.where(F.col("landed_at") > F.lit(since))
    return keyed.upsert(clean.versioned_shots(raw), target, key=["shot_key"], order=clean.VERSION_COLS)


def read_clean_table(spark: SparkSession, target: str) -> DataFrame:
    """The cleaned shots as last committed; none when nothing has been ingested."""
    rows = keyed.read(spark, target)
    return spark.createDataFrame([], S.SHOT_SCHEMA) if rows is None else rows.select(*S.SHOT_COLUMNS)


def ingest_shots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every pull into a fresh cleaned table and return it (one row per shot)."""
    target = workspace.new_folder(spark, "clean-shots")
    ingest(spark, tables_dir, target)
    return read_clean_table(spark, target)


INGEST_SHOTS_SQL = CLEAN_SHOTS_SQL


# ------------------------------------------------------- landing checks
def drop_header_echo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows without the header copies that every pull adds."""
    return clean.drop_header_echo(landed(spark, tables_dir)).select("_id", "landed_at", "idx")


DROP_HEADER_ECHO_SQL = "SELECT _id, landed_at, idx FROM molding_landed WHERE idx IS DISTINCT FROM 'idx'"


def dedup_first_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first landing of every shot key."""
    return clean.first_landing(landed(spark, tables_dir))


DEDUP_FIRST_LANDING_SQL = """
SELECT idx, _id, landed_at FROM (
  SELECT idx, _id, landed_at, row_number() OVER (PARTITION BY idx ORDER BY landed_at, _id) AS rn
  FROM molding_landed WHERE idx IS DISTINCT FROM 'idx'
) WHERE rn = 1
"""

_SOURCE_COLS = [c for c in S.LANDED_SCHEMA.fieldNames() if c not in ("_id", "landed_at")]


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows that repeat another row in every source column."""
    rows = clean.drop_header_echo(landed(spark, tables_dir))
    return clean.duplicate_count(rows, _SOURCE_COLS)


DUPLICATE_COUNT_SQL = f"""
SELECT count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT {", ".join(_SOURCE_COLS)} FROM molding_landed WHERE idx IS DISTINCT FROM 'idx')) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {", ".join(_SOURCE_COLS)} FROM molding_landed WHERE idx IS DISTINCT FROM 'idx')) AS duplicates
FROM molding_landed WHERE idx IS DISTINCT FROM 'idx'
"""


def value_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each reject-mark value per machine on the latest landing of every shot."""
    latest = clean.latest_landing(landed(spark, tables_dir), ["machine", "ngmark"])
    return stats.value_shares(latest, "ngmark", by=["machine"]).select("machine", "ngmark", "shots", "percent")


VALUE_SHARES_SQL = f"""
SELECT machine, ngmark, count(*) AS shots,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY machine) AS percent
FROM ({LATEST_LANDING_SQL}) GROUP BY machine, ngmark
"""


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many sensor texts of every landing read as numbers, are empty, or fail."""
    rows = clean.drop_header_echo(landed(spark, tables_dir))
    return clean.coerce_report(rows, S.SENSORS)


COERCE_NUMERIC_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(*) AS rows,
  count(*) FILTER (WHERE regexp_matches(trim({c}), '{DECIMAL_RE}')) AS numbers,
  count(*) FILTER (WHERE {c} IS NULL OR {c} = '') AS empties,
  count(*) - count(*) FILTER (WHERE regexp_matches(trim({c}), '{DECIMAL_RE}')) - count(*) FILTER (WHERE {c} IS NULL OR {c} = '') AS failures
FROM molding_landed WHERE idx IS DISTINCT FROM 'idx'"""
    for c in S.SENSORS
)


# ------------------------------------------------------- cleaned-shot views
def machine_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting cohort of every shot; machines '7' and '6i' are left out."""
    return clean.machine_cohort(shots(spark, tables_dir)).select("idx", "machine", "cohort")


MACHINE_COHORT_SQL = f"""
WITH shots AS ({CLEAN_SHOTS_SQL})
SELECT idx, machine, CASE WHEN machine = '' THEN 25 ELSE 6 END AS cohort
FROM shots WHERE machine IS NULL OR machine NOT IN ('7', '6i')
"""


def product_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shots of the 9000a product family."""
    return clean.for_product(shots(spark, tables_dir)).select("idx", "product")


PRODUCT_FILTER_SQL = f"""
WITH shots AS ({CLEAN_SHOTS_SQL})
SELECT idx, product FROM shots WHERE contains(product, '9000a')
"""


def clean_product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored product spelling with its stripped name and shot count."""
    return clean.product_spellings(shots(spark, tables_dir))


CLEAN_PRODUCT_NAMES_SQL = f"""
WITH shots AS ({CLEAN_SHOTS_SQL})
SELECT product AS raw, {strip_sql("product")} AS product, count(*) AS shots FROM shots GROUP BY product
"""


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shots with a time and all 24 sensor values."""
    return clean.drop_incomplete(shots(spark, tables_dir), ["ts"] + S.SENSORS).select("idx", "ts")


DROP_INCOMPLETE_SQL = f"""
WITH shots AS ({CLEAN_SHOTS_SQL})
SELECT idx, ts FROM shots WHERE ts IS NOT NULL AND {" AND ".join(f"{c} IS NOT NULL" for c in S.SENSORS)}
"""

SLICE_START, SLICE_STOP = 362, 1628


def slice_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exploration slice: positions 362 to 1,628 of the shots in time order."""
    order = [F.col("ts").asc_nulls_last(), F.col("idx").asc()]
    return clean.slice_rows(shots(spark, tables_dir), order, SLICE_START, SLICE_STOP).select("position", "idx", "ts")


SLICE_ROWS_SQL = f"""
WITH shots AS ({CLEAN_SHOTS_SQL})
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY ts ASC NULLS LAST, idx) - 1 AS position, idx, ts FROM shots
) WHERE position BETWEEN {SLICE_START} AND {SLICE_STOP}
"""


def describe_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per machine, count, mean, sample std, min, quartiles and max of every sensor."""
    return stats.describe_long(shots(spark, tables_dir), S.SENSORS, by=["machine"])


def describe_sql(source: str, by: list[str], features: list[str], extra: str = "") -> str:
    keys = ", ".join(by)
    parts = []
    for c in features:
        parts.append(
            f"""SELECT {keys}, '{c}' AS feature, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
  min({c}) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75,
  max({c}) AS max{extra} FROM {source} GROUP BY {keys}"""
        )
    return " UNION ALL ".join(parts)


DESCRIBE_SENSORS_SQL = f"WITH shots AS ({CLEAN_SHOTS_SQL}) " + describe_sql("shots", ["machine"], S.SENSORS)


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs and distinct values of every cleaned-table column."""
    return stats.profile_columns(shots(spark, tables_dir), S.SHOT_COLUMNS).select(
        "column", "rows", "nulls", "distinct", "columns_with_nulls"
    )


PROFILE_COLUMNS_SQL = (
    f"WITH shots AS ({CLEAN_SHOTS_SQL}), per AS ("
    + " UNION ALL ".join(
        f"""SELECT '{c}' AS "column", count(*) AS rows, count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS "distinct" FROM shots"""
        for c in S.SHOT_COLUMNS
    )
    + """) SELECT *, CAST(sum(CASE WHEN nulls > 0 THEN 1 ELSE 0 END) OVER () AS INTEGER) AS columns_with_nulls FROM per"""
)


def skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjusted skewness of every sensor and, for skew above 2, of its shifted log."""
    return stats.skew_report(shots(spark, tables_dir), S.SENSORS)


def _skew_sql(x: str, src: str) -> str:
    return f"""(SELECT CASE WHEN count(v) < 3 THEN NULL
         WHEN var_pop(v) = 0 THEN 0.0
         ELSE (avg(power(v - m, 3)) / power(avg(power(v - m, 2)), 1.5)) * sqrt(count(v) * (count(v) - 1.0)) / (count(v) - 2.0) END
  FROM (SELECT {x} AS v, avg({x}) OVER () AS m FROM {src} WHERE {x} IS NOT NULL))"""


SKEW_REPORT_SQL = f"WITH shots AS ({CLEAN_SHOTS_SQL}), base AS (" + " UNION ALL ".join(
    f"""SELECT '{c}' AS feature, (SELECT count({c}) FROM shots) AS n, {_skew_sql(c, 'shots')} AS skew,
  (SELECT min({c}) FROM shots) AS mn"""
    for c in S.SENSORS
) + ") SELECT feature, n, skew, CASE WHEN skew > 2 THEN CASE feature " + " ".join(
    f"WHEN '{c}' THEN {_skew_sql(f'log10({c} + abs((SELECT min({c}) FROM shots)) + 1)', 'shots')}" for c in S.SENSORS
) + " END END AS log_skew FROM base"
