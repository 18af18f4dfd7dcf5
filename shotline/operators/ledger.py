"""The defect ledger: typing, defect rates, bands and correlation tests."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.functions import pandas_udf

from shotline import schema as S
from shotline.functions import bands
from shotline.functions.distributions import t_two_sided
from shotline.functions.text import parse_grouped


def drop_footers(df: DataFrame, file_col: str = "source", row_col: str = "row_no", suffix: str = ".csv") -> DataFrame:
    """Drop the last row of every CSV file (its footer), found with a per-file max and an anti join."""
    footers = df.where(F.col(file_col).endswith(suffix)).groupBy(file_col).agg(F.max(row_col).alias(row_col))
    return df.join(footers, on=[file_col, row_col], how="left_anti")


def defect_rate(defects, produced):
    """Defects over production; 0 when both are 0, NULL for defects without production."""
    return (
        F.when((produced == 0) & (defects == 0), F.lit(0.0))
        .when(produced == 0, F.lit(None).cast("double"))
        .otherwise(defects / produced)
    )


def clean_ledger(df: DataFrame) -> DataFrame:
    """Typed ledger rows: counts and weather as doubles (missing -> 0), date parts and the defect rate."""
    rows = drop_footers(df)
    nums = {c: F.coalesce(parse_grouped(c), F.lit(0.0)) for c in S.LEDGER_COUNTS + S.LEDGER_WEATHER}
    day = F.try_to_date(F.col("production_date"), "yyyy-MM-dd")
    typed = rows.select(
        "source",
        "sheet",
        "row_no",
        day.alias("production_date"),
        *[v.alias(c) for c, v in nums.items()],
        "air_quality",
    )
    return typed.select(
        "source",
        "sheet",
        "row_no",
        "production_date",
        F.year("production_date").alias("year"),
        F.month("production_date").alias("month"),
        *S.LEDGER_COUNTS,
        *S.LEDGER_WEATHER,
        "air_quality",
        defect_rate(F.col("defects"), F.col("produced")).alias("defect_rate"),
    )


def band_groups(df: DataFrame, value: str = "defect_rate") -> DataFrame:
    """Count, mean and sample variance of ``value`` per temperature band, humidity band and air-quality grade."""
    tags = F.array(
        F.struct(F.lit("temperature").alias("kind"), bands.band_upper_inclusive(F.col("temperature"), bands.TEMPERATURE_EDGES).alias("band")),
        F.struct(F.lit("humidity").alias("kind"), bands.band_lower_inclusive(F.col("humidity"), bands.HUMIDITY_EDGES).alias("band")),
        F.struct(F.lit("air_quality").alias("kind"), F.col("air_quality").alias("band")),
    )
    rows = df.where(F.col(value).isNotNull()).select(F.col(value).alias("v"), F.inline(tags)).where(F.col("band").isNotNull())
    return rows.groupBy("kind", "band").agg(
        F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean"), F.var_samp("v").alias("variance")
    )


def _pair_moments(a: str, b: str):
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
    return F.struct(
        F.count(x).alias("n"), F.covar_pop(x, y).alias("cov"), F.var_pop(x).alias("va"), F.var_pop(y).alias("vb")
    )


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r of every ordered pair over pair-complete rows, with its strength name.

    All unique pairs are aggregated in one pass from pairwise moments; r is
    NULL below two rows or for a zero variance (no division error under ANSI).
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    wide = df.agg(*[_pair_moments(a, b).alias(f"{a}__{b}") for a, b in pairs])
    structs = []
    for a, b in pairs:
        m = F.col(f"{a}__{b}")
        ok = (m["n"] >= 2) & (m["va"] > 0) & (m["vb"] > 0)
        r = F.when(ok, F.lit(1.0) if a == b else m["cov"] / F.sqrt(m["va"] * m["vb"]))
        structs.append(F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"), r.alias("r")))
        if a != b:
            structs.append(F.struct(F.lit(b).alias("var_a"), F.lit(a).alias("var_b"), r.alias("r")))
    long = wide.select(F.inline(F.array(*structs)))
    return long.withColumn("strength", bands.correlation_strength(F.col("r")))


@pandas_udf(T.DoubleType())
def _t_pvalue(t: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(a) or pd.isna(b) else t_two_sided(float(a), float(b)) for a, b in zip(t, dof)], dtype="float64")


def pearson_tests(df: DataFrame, target: str, cols: list[str]) -> DataFrame:
    """r, t and the two-sided Student-t p of ``target`` against each column (pair-complete rows)."""
    wide = df.agg(*[_pair_moments(target, c).alias(c) for c in cols])
    rows = wide.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c)["n"].alias("n"), F.col(c)["cov"].alias("cov"), F.col(c)["va"].alias("va"), F.col(c)["vb"].alias("vb")) for c in cols]))
    )
    ok = (F.col("n") >= 3) & (F.col("va") > 0) & (F.col("vb") > 0)
    rows = rows.withColumn("r", F.when(ok, F.col("cov") / F.sqrt(F.col("va") * F.col("vb"))))
    # |r| can round a hair above 1; such rows have no t statistic.
    tstat = F.when(F.abs(F.col("r")) < 1, F.col("r") * F.sqrt((F.col("n") - 2) / (F.lit(1.0) - F.col("r") * F.col("r"))))
    rows = rows.withColumn("t", tstat)
    rows = rows.withColumn("p", F.when(F.col("t").isNotNull(), _t_pvalue(F.col("t"), (F.col("n") - 2).cast("double"))))
    return rows.select("variable", F.col("n").cast("long").alias("n"), "r", "t", "p")
