"""DuckDB SQL pieces shared by the reference queries of the jobs.

The tables are visible to DuckDB as views named like the Parquet files.
"""

from shotline import schema as S

DECIMAL_RE = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
STRIP_RE = r"^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$"


def decimal_sql(expr: str) -> str:
    return f"CASE WHEN regexp_matches(trim({expr}), '{DECIMAL_RE}') THEN TRY_CAST(trim({expr}) AS DOUBLE) END"


def digits_sql(expr: str) -> str:
    return f"CASE WHEN regexp_matches({expr}, '^[0-9]+$') THEN TRY_CAST({expr} AS BIGINT) END"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '{STRIP_RE}', '', 'g')"


LATEST_LANDING_SQL = """
SELECT * EXCLUDE (__rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY idx ORDER BY landed_at DESC, _id DESC) AS __rn
  FROM molding_landed WHERE idx IS DISTINCT FROM 'idx'
) WHERE __rn = 1
"""

# The cleaned shot table.
CLEAN_SHOTS_SQL = (
    "SELECT "
    + digits_sql("idx") + " AS idx, machine, product, product_info, "
    + digits_sql("shot_number") + " AS shot_number, "
    + "try_strptime(ts, '%Y-%m-%d %H:%M:%S') AS ts, "
    + ", ".join(decimal_sql(c) + f" AS {c}" for c in S.SENSORS)
    + f" FROM ({LATEST_LANDING_SQL})"
)

SHOT_LABELS_SQL = (
    "SELECT " + digits_sql("idx") + " AS idx, CASE WHEN ngmark = '1' THEN 1 ELSE 0 END AS label"
    + f" FROM ({LATEST_LANDING_SQL})"
)

AS_OF_SQL = "(SELECT date_trunc('day', max(ts)) + INTERVAL 1 DAY FROM shots)"
