"""Small worked cases of the operators' definitions."""

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from shotline.functions.text import expand_k, parse_decimal
from shotline.operators import clean, ledger, reports, scale, stats


def test_machine_cohorts(spark):
    df = spark.createDataFrame([(1, "6"), (2, ""), (3, "7"), (4, "6i"), (5, None)], "idx long, machine string")
    got = {r["idx"]: r["cohort"] for r in clean.machine_cohort(df).collect()}
    assert got == {1: 6, 2: 25, 5: 6}


def test_strict_numbers(spark):
    df = spark.createDataFrame([(" 1.5 ",), ("",), ("abc",), ("1d",), ("NaN",), ("-2e3",), ("65535",)], "v string")
    assert [r[0] for r in df.select(parse_decimal("v")).collect()] == [1.5, None, None, None, None, -2000.0, 65535.0]


def test_thousands_suffix(spark):
    df = spark.createDataFrame([("1.5K",), ("2 k",), ("7",)], "v string")
    assert [r[0] for r in df.select(expand_k("v")).collect()] == [1500.0, 2000.0, 7.0]


def test_quantile_fence_drops_only_the_outlier(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 101)] + [(101, 1000.0)], "idx long, x double")
    kept = {r["idx"] for r in scale.quantile_fence(df, ["x"]).collect()}
    assert kept == set(range(1, 101))


def test_ranks_share_ties(spark):
    base = dt.datetime(2026, 5, 1)
    rows = []
    for product, n in [("a", 5), ("b", 3), ("c", 3), ("d", 1)]:
        rows += [(product, 6, base) for _ in range(n)]
    df = spark.createDataFrame(rows, "product string, cohort int, ts timestamp")
    as_of = F.lit(dt.datetime(2026, 5, 2))
    got = {(r["product"], r["months"]): r["rank"] for r in reports.product_ranking(df, as_of).collect()}
    assert [got[(p, 1)] for p in "abcd"] == [1, 2, 2, 4]


def test_skew_known_value(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "x double")
    row = stats.skew_report(df, ["x"]).first()
    assert row["skew"] == pytest.approx(1.469335, abs=1e-6)


def test_row_dft(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 4.0)], "a double, b double, c double, d double")
    r = scale.row_dft(df, ["a", "b", "c", "d"]).first()
    assert [(r[f"re_{k}"], r[f"im_{k}"]) for k in range(4)] == [(10.0, 0.0), (-2.0, 2.0), (-2.0, 0.0), (-2.0, -2.0)]


def test_defect_rate_rules(spark):
    df = spark.createDataFrame([(0.0, 0.0), (5.0, 0.0), (5.0, 100.0)], "defects double, produced double")
    got = [r[0] for r in df.select(ledger.defect_rate(F.col("defects"), F.col("produced"))).collect()]
    assert got == [0.0, None, 0.05]


def test_student_t_tail():
    from shotline.functions.distributions import t_two_sided

    assert t_two_sided(2.228, 10) == pytest.approx(0.05, abs=5e-4)
    assert t_two_sided(2.086, 20) == pytest.approx(0.05, abs=5e-4)
    assert t_two_sided(0.0, 5) == pytest.approx(1.0)


def test_fence_per_group_equals_fence_per_subset(spark):
    rows = [(g, i, float(i)) for g in ("a", "b") for i in range(1, 101)] + [("a", 101, 1000.0), ("b", 102, -500.0)]
    df = spark.createDataFrame(rows, "g string, idx long, x double")
    grouped = {r["idx"] for r in scale.quantile_fence(df, ["x"], by=["g"]).collect() if r["g"] == "a"}
    alone = {r["idx"] for r in scale.quantile_fence(df.where("g = 'a'"), ["x"]).collect()}
    assert grouped == alone and 101 not in grouped
