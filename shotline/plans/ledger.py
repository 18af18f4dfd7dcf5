"""Defect-ledger study: typed daily sheets, bands, correlations and tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shotline import schema as S
from shotline.functions.bands import HUMIDITY_EDGES, STRENGTH_EDGES, TEMPERATURE_EDGES
from shotline.operators import ledger
from shotline.plans.sqlparts import DECIMAL_RE
from shotline.sources import tables

CORRELATED = ["crack", "foreign_matter", "shrinkage", "startup", "bubble", "defect_rate", "temperature", "humidity", "fine_dust"]
TESTED = ["crack", "shrinkage", "startup", "bubble", "temperature", "humidity"]


def clean_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sheets and files stacked into one typed table with date parts and the defect rate."""
    return ledger.clean_ledger(tables.read_ledger(spark, tables_dir))


def _num_sql(c: str) -> str:
    t = f"trim(replace({c}, ',', ''))"
    return f"coalesce(CASE WHEN {t} = '-' THEN 0.0 WHEN regexp_matches({t}, '{DECIMAL_RE}') THEN TRY_CAST({t} AS DOUBLE) END, 0.0) AS {c}"


CLEAN_LEDGER_SQL = f"""
WITH f AS (SELECT source, max(row_no) AS row_no FROM defect_ledger WHERE suffix(source, '.csv') GROUP BY source),
r AS (SELECT * FROM defect_ledger l WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.source = l.source AND f.row_no = l.row_no)),
t AS (SELECT source, sheet, row_no, CAST(try_strptime(production_date, '%Y-%m-%d') AS DATE) AS production_date,
             {", ".join(_num_sql(c) for c in S.LEDGER_COUNTS + S.LEDGER_WEATHER)}, air_quality FROM r)
SELECT source, sheet, row_no, production_date, CAST(year(production_date) AS INTEGER) AS year,
       CAST(month(production_date) AS INTEGER) AS month, {", ".join(S.LEDGER_COUNTS + S.LEDGER_WEATHER)}, air_quality,
       CASE WHEN produced = 0 AND defects = 0 THEN 0.0 WHEN produced = 0 THEN NULL ELSE defects / produced END AS defect_rate
FROM t
"""
LEDGER_CTE = f"WITH led AS ({CLEAN_LEDGER_SQL})"


def defect_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defect-rate count, mean and variance per temperature band, humidity band and air-quality grade."""
    return ledger.band_groups(clean_ledger(spark, tables_dir)).select("kind", "band", "count", "mean", "variance")


def _band_sql(col: str, edges, upper: bool) -> str:
    parts = []
    if upper:
        parts.append(f"WHEN {col} <= {edges[0]} THEN '<={edges[0]}'")
        parts += [f"WHEN {col} <= {hi} THEN '{lo}-{hi}'" for lo, hi in zip(edges, edges[1:])]
        parts.append(f"WHEN {col} IS NOT NULL THEN '>{edges[-1]}'")
    else:
        parts.append(f"WHEN {col} < {edges[0]} THEN '<{edges[0]}'")
        parts += [f"WHEN {col} < {hi} THEN '{lo}-{hi}'" for lo, hi in zip(edges, edges[1:])]
        parts.append(f"WHEN {col} IS NOT NULL THEN '>={edges[-1]}'")
    return "CASE " + " ".join(parts) + " END"


DEFECT_BANDS_SQL = LEDGER_CTE + f"""
, tagged AS (
  SELECT 'temperature' AS kind, {_band_sql("temperature", TEMPERATURE_EDGES, True)} AS band, defect_rate FROM led WHERE defect_rate IS NOT NULL
  UNION ALL SELECT 'humidity', {_band_sql("humidity", HUMIDITY_EDGES, False)}, defect_rate FROM led WHERE defect_rate IS NOT NULL
  UNION ALL SELECT 'air_quality', air_quality, defect_rate FROM led WHERE defect_rate IS NOT NULL)
SELECT kind, band, count(*) AS count, avg(defect_rate) AS mean, var_samp(defect_rate) AS variance
FROM tagged WHERE band IS NOT NULL GROUP BY kind, band
"""


def defect_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r and its strength for every ordered pair of defect kinds, defect rate and weather."""
    return ledger.correlation_matrix(clean_ledger(spark, tables_dir), CORRELATED).select("var_a", "var_b", "r", "strength")


def _r_sql(a: str, b: str) -> str:
    pa = f"CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN {a} END"
    pb = f"CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN {b} END"
    ok = f"count({pa}) >= 2 AND var_pop({pa}) > 0 AND var_pop({pb}) > 0"
    r = "1.0" if a == b else f"covar_pop({pa}, {pb}) / sqrt(var_pop({pa}) * var_pop({pb}))"
    return f"(SELECT CASE WHEN {ok} THEN {r} END FROM led)"


def _strength_sql(r: str) -> str:
    whens = " ".join(f"WHEN abs({r}) >= {edge} THEN '{name}'" for edge, name in STRENGTH_EDGES)
    return f"CASE {whens} WHEN {r} IS NOT NULL THEN 'none' END"


DEFECT_CORRELATIONS_SQL = LEDGER_CTE + ", pairs AS (" + " UNION ALL ".join(
    f"SELECT '{a}' AS var_a, '{b}' AS var_b, {_r_sql(min(a, b, key=CORRELATED.index), max(a, b, key=CORRELATED.index))} AS r"
    for a in CORRELATED
    for b in CORRELATED
) + f") SELECT var_a, var_b, r, {_strength_sql('r')} AS strength FROM pairs"


def defect_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r, t and two-sided p of the daily defect rate against defect kinds and weather."""
    return ledger.pearson_tests(clean_ledger(spark, tables_dir), "defect_rate", TESTED)
