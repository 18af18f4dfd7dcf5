"""Reject drivers, part weights and scoring gaps against DuckDB statements and worked examples."""

import datetime as dt

import pytest

from shotline.operators import weights
from shotline.plans import rejects
from tests.oracle import assert_same

CASES = {
    "defect_drivers": (rejects.defect_drivers, rejects.DEFECT_DRIVERS_SQL),
    "weight_per_shot": (rejects.weight_per_shot, rejects.WEIGHT_PER_SHOT_SQL),
    "weight_defects": (rejects.weight_defects, rejects.WEIGHT_DEFECTS_SQL),
    "scoring_coverage": (rejects.scoring_coverage, rejects.SCORING_COVERAGE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd", "sf01"])
def test_matches_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    fn, sql = CASES[name]
    assert_same(fn(spark, tables_dir), sql, tables_dir)


def test_nearest_reading_ties_and_reach(spark):
    at = lambda s: dt.datetime(2026, 3, 1, 10, 4, 0) + dt.timedelta(seconds=s)
    shots = spark.createDataFrame([(1, "6", at(0), 60.0), (2, "6", at(300), 60.0), (3, "", at(0), 65535.0)], "idx long, machine string, ts timestamp, cycle_time double")
    # shot 1 is due at 60 s: 50 and 70 tie; shot 2 is due at 360 s and reaches to 390 s
    read = [("b", at(50), 5.0, "6"), ("a", at(50), 4.0, "6"), ("a", at(70), 7.0, "6"), ("a", at(391), 9.0, "6")]
    readings = spark.createDataFrame(read, "measurement string, weight_time timestamp, weight double, machine string")
    assert [(r.idx, r.measurement, r.weight) for r in weights.nearest_readings(shots, readings).collect()] == [(1, "a", 4.0)]


def test_only_the_outlier_is_heavy(spark):
    weighed = spark.createDataFrame([(float(w), None) for w in [*range(1, 101), 1000]], "weight double, product string")
    assert [r.weight for r in weights.weight_verdicts(weighed).where("verdict != 'ok'").collect()] == [1000.0]
