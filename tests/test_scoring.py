"""Scheduled scoring runs: which shots they score, and that overlapping runs add nothing."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shotline.plans import label, scoring
from shotline.sources import keyed


@pytest.fixture
def sites():
    base = tempfile.mkdtemp(prefix="sites-")
    return os.path.join(base, "primary"), os.path.join(base, "replica")


def test_a_run_scores_only_the_last_half_hour(spark, sf001, sites):
    newest = label.change_shots(spark, sf001).agg(F.max("ts")).first()[0]
    first = scoring.score_moment(spark, sf001, newest, *sites)
    times = [r["ts"] for r in keyed.read(spark, sites[0]).select("ts").collect()]
    assert 0 < first == len(times) and min(times) >= newest - dt.timedelta(minutes=30)
    # the run before it overlaps by half; the shots that both see are stored once
    scoring.score_moment(spark, sf001, newest - dt.timedelta(minutes=15), *sites)
    for site in sites:
        stored = keyed.read(spark, site)
        assert stored.count() == stored.select("idx").distinct().count() >= first
    assert scoring.score_moment(spark, sf001, newest + dt.timedelta(days=2), *sites) == 0
