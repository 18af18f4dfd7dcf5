"""Physical plans: pushed filters, pruned scans, no row-at-a-time Python, no unpartitioned windows on raw rows."""

import re

import pytest

from shotline.plans import label, models, prepare, reports, shots


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + "\n" + df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("fn", [shots.value_shares, shots.drop_header_echo, shots.duplicate_count, reports.product_ranking])
def test_header_filter_reaches_the_scan(spark, sf001, fn):
    text = fn(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*EqualNullSafe\(idx,idx\)", text), text[:2000]


def test_scan_reads_only_used_columns(spark, sf001):
    text = shots.value_shares(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert set(f.split(":")[0] for f in schema.split(",")) == {"_id", "landed_at", "idx", "machine", "ngmark"}


@pytest.mark.parametrize(
    "fn",
    [
        shots.ingest_shots, reports.product_stats, prepare.assign_runs,
        models.score_reconstruction, models.score_one_class, label.embed_mds,
    ],
)
def test_no_row_at_a_time_python(spark, sf001, fn):
    text = plan_text(fn(spark, sf001))
    assert "BatchEvalPython" not in text


@pytest.mark.parametrize("fn", [prepare.assign_runs, reports.product_ranking])
def test_windows_are_partitioned(spark, sf001, fn):
    text = fn(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", text)
    assert windows and all(spec.strip() for spec in windows), windows


def test_dedup_combines_before_the_shuffle(spark, sf001):
    text = shots.shots(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert text.count("SortAggregate") >= 2 or text.count("HashAggregate") >= 2
