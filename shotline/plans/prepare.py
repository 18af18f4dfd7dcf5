"""Feature preparation jobs: scaling, imputation, fences, runs and the row-wise DFT."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shotline import schema as S
from shotline.operators import clean, runs, scale
from shotline.plans.shots import shots
from shotline.plans.sqlparts import CLEAN_SHOTS_SQL

SHOTS_CTE = f"WITH shots AS ({CLEAN_SHOTS_SQL})"


def standardize_shots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """z-scores (population std) of the eleven labelling features of complete shots."""
    rows = clean.drop_incomplete(shots(spark, tables_dir), S.LABEL_FEATURES).select("idx", *S.LABEL_FEATURES)
    return scale.standardize(rows, S.LABEL_FEATURES)


def _z_sql(c: str) -> str:
    return f"CASE WHEN (SELECT stddev_pop({c}) FROM base) = 0 THEN 0.0 ELSE ({c} - (SELECT avg({c}) FROM base)) / (SELECT stddev_pop({c}) FROM base) END AS {c}"


STANDARDIZE_SHOTS_SQL = (
    SHOTS_CTE
    + f", base AS (SELECT idx, {', '.join(S.LABEL_FEATURES)} FROM shots WHERE {' AND '.join(f'{c} IS NOT NULL' for c in S.LABEL_FEATURES)}) "
    + f"SELECT idx, {', '.join(_z_sql(c) for c in S.LABEL_FEATURES)} FROM base"
)


def minmax_shots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four network features of complete shots scaled to [0, 1]."""
    rows = clean.drop_incomplete(shots(spark, tables_dir), S.AUTOENCODER_FEATURES).select("idx", *S.AUTOENCODER_FEATURES)
    return scale.minmax(rows, S.AUTOENCODER_FEATURES)


def _mm_sql(c: str) -> str:
    mn, mx = f"(SELECT min({c}) FROM base)", f"(SELECT max({c}) FROM base)"
    return f"CASE WHEN {mx} = {mn} THEN 0.0 ELSE ({c} - {mn}) / ({mx} - {mn}) END AS {c}"


MINMAX_SHOTS_SQL = (
    SHOTS_CTE
    + f", base AS (SELECT idx, {', '.join(S.AUTOENCODER_FEATURES)} FROM shots WHERE {' AND '.join(f'{c} IS NOT NULL' for c in S.AUTOENCODER_FEATURES)}) "
    + f"SELECT idx, {', '.join(_mm_sql(c) for c in S.AUTOENCODER_FEATURES)} FROM base"
)


def impute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing sensor values filled with the column mean."""
    return scale.impute_mean(shots(spark, tables_dir).select("idx", *S.SENSORS), S.SENSORS)


IMPUTE_MEAN_SQL = SHOTS_CTE + " SELECT idx, " + ", ".join(
    f"coalesce({c}, (SELECT avg({c}) FROM shots)) AS {c}" for c in S.SENSORS
) + " FROM shots"


def mask_tails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor values outside each column's 5 % and 95 % quantiles blanked, shots kept."""
    return scale.mask_tails(shots(spark, tables_dir).select("idx", *S.SENSORS), S.SENSORS)


MASK_TAILS_SQL = SHOTS_CTE + " SELECT idx, " + ", ".join(
    f"CASE WHEN {c} >= (SELECT quantile_cont({c}, 0.05) FROM shots) AND {c} <= (SELECT quantile_cont({c}, 0.95) FROM shots) THEN {c} END AS {c}"
    for c in S.SENSORS
) + " FROM shots"


def quantile_fence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """9000a-family shots surviving the column-by-column quantile fence on the labelling features."""
    rows = clean.for_product(shots(spark, tables_dir)).select("idx", *S.LABEL_FEATURES)
    return scale.quantile_fence(rows, S.LABEL_FEATURES)


def _fence_sql() -> str:
    parts = [SHOTS_CTE, f", f0 AS (SELECT idx, {', '.join(S.LABEL_FEATURES)} FROM shots WHERE contains(product, '9000a'))"]
    for i, c in enumerate(S.LABEL_FEATURES, start=1):
        lo, hi = f"(SELECT quantile_cont({c}, 0.025) FROM f{i-1})", f"(SELECT quantile_cont({c}, 0.975) FROM f{i-1})"
        parts.append(
            f", f{i} AS (SELECT * FROM f{i-1} WHERE {c} >= {lo} - 1.5 * ({hi} - {lo}) AND {c} <= {hi} + 1.5 * ({hi} - {lo}))"
        )
    parts.append(f" SELECT * FROM f{len(S.LABEL_FEATURES)}")
    return "".join(parts)


QUANTILE_FENCE_SQL = _fence_sql()


def row_dft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fourier transform across the four network features of each complete shot."""
    rows = clean.drop_incomplete(shots(spark, tables_dir), S.AUTOENCODER_FEATURES).select("idx", *S.AUTOENCODER_FEATURES)
    out = scale.row_dft(rows, S.AUTOENCODER_FEATURES)
    return out.select("idx", *[c for k in range(4) for c in (f"re_{k}", f"im_{k}")])


_X = S.AUTOENCODER_FEATURES
ROW_DFT_SQL = (
    SHOTS_CTE
    + f" SELECT idx, {_X[0]} + {_X[1]} + {_X[2]} + {_X[3]} AS re_0, 0.0 AS im_0,"
    + f" {_X[0]} - {_X[2]} AS re_1, {_X[3]} - {_X[1]} AS im_1,"
    + f" {_X[0]} - {_X[1]} + {_X[2]} - {_X[3]} AS re_2, 0.0 AS im_2,"
    + f" {_X[0]} - {_X[2]} AS re_3, {_X[1]} - {_X[3]} AS im_3"
    + f" FROM shots WHERE {' AND '.join(f'{c} IS NOT NULL' for c in _X)}"
)


def shot_runs(spark: SparkSession, tables_dir: str, gap_seconds: int = 900) -> DataFrame:
    return runs.assign_runs(shots(spark, tables_dir).select("idx", "machine", "ts"), gap_seconds, by=["machine"])


def assign_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production run of every shot: a new run after more than 15 minutes without a shot."""
    return shot_runs(spark, tables_dir).select("idx", "machine", "run")


ASSIGN_RUNS_SQL = SHOTS_CTE + """
, s AS (SELECT idx, machine, ts FROM shots WHERE ts IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL THEN 0
                     WHEN epoch(ts) - epoch(lag(ts) OVER w) > 900 THEN 1 ELSE 0 END AS st
      FROM s WINDOW w AS (PARTITION BY machine ORDER BY ts, idx))
SELECT idx, machine, CAST(sum(st) OVER (PARTITION BY machine ORDER BY ts, idx ROWS UNBOUNDED PRECEDING) AS BIGINT) AS run FROM g
"""


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shots, first and last time of every production run."""
    return runs.run_summary(shot_runs(spark, tables_dir)).select("machine", "run", "shots", "first_ts", "last_ts")


RUN_SUMMARY_SQL = ASSIGN_RUNS_SQL.replace(
    "SELECT idx, machine, CAST(sum(st)", "SELECT machine, run, count(*) AS shots, min(ts) AS first_ts, max(ts) AS last_ts FROM (SELECT idx, machine, ts, CAST(sum(st)"
).rstrip() + ") GROUP BY machine, run"


def with_cohort6(df: DataFrame) -> DataFrame:
    return clean.machine_cohort(df).where(F.col("cohort") == 6).drop("cohort")
