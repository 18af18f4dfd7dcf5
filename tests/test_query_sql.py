"""Each job against its DuckDB statement of the same result, on the small and the odd tables."""

import pytest

from shotline.plans import reports, shots
from tests.oracle import assert_same

CASES = {
    "ingest_shots": (shots.ingest_shots, shots.INGEST_SHOTS_SQL),
    "drop_header_echo": (shots.drop_header_echo, shots.DROP_HEADER_ECHO_SQL),
    "dedup_first_landing": (shots.dedup_first_landing, shots.DEDUP_FIRST_LANDING_SQL),
    "duplicate_count": (shots.duplicate_count, shots.DUPLICATE_COUNT_SQL),
    "value_shares": (shots.value_shares, shots.VALUE_SHARES_SQL),
    "coerce_numeric": (shots.coerce_numeric, shots.COERCE_NUMERIC_SQL),
    "machine_cohort": (shots.machine_cohort, shots.MACHINE_COHORT_SQL),
    "product_filter": (shots.product_filter, shots.PRODUCT_FILTER_SQL),
    "clean_product_names": (shots.clean_product_names, shots.CLEAN_PRODUCT_NAMES_SQL),
    "drop_incomplete": (shots.drop_incomplete, shots.DROP_INCOMPLETE_SQL),
    "slice_rows": (shots.slice_rows, shots.SLICE_ROWS_SQL),
    "describe_sensors": (shots.describe_sensors, shots.DESCRIBE_SENSORS_SQL),
    "profile_columns": (shots.profile_columns, shots.PROFILE_COLUMNS_SQL),
    "skew_report": (shots.skew_report, shots.SKEW_REPORT_SQL),
    "product_report": (reports.product_report, reports.PRODUCT_REPORT_SQL),
    "product_stats": (reports.product_stats, reports.PRODUCT_STATS_SQL),
    "dominant_product_rows": (reports.dominant_product_rows, reports.DOMINANT_PRODUCT_ROWS_SQL),
    "route_scoring": (reports.route_scoring, reports.ROUTE_SCORING_SQL),
    "shots_in_window": (reports.shots_in_window, reports.SHOTS_IN_WINDOW_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    fn, sql = CASES[name]
    assert_same(fn(spark, tables_dir), sql, tables_dir)


from shotline.plans import  weights


from shotline.plans import models

MODEL_CASES = {
    "decode_changes": (models.decode_changes, models.DECODE_CHANGES_SQL),
    "latest_model": (models.latest_model, models.LATEST_MODEL_SQL),
    "score_one_class": (models.score_one_class, models.SCORE_ONE_CLASS_SQL),
    "confusion_report": (models.confusion_report, models.CONFUSION_REPORT_SQL),
    "roc_auc": (models.roc_auc, models.ROC_AUC_SQL),
}


@pytest.mark.parametrize("name", sorted(MODEL_CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_model_jobs_match_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    fn, sql = MODEL_CASES[name]
    assert_same(fn(spark, tables_dir), sql, tables_dir)


from shotline.plans import monitoring

MONITORING_CASES = {
    "daily_machine_output": (monitoring.daily_machine_output, monitoring.DAILY_MACHINE_OUTPUT_SQL),
    "monthly_defect_rates": (monitoring.monthly_defect_rates, monitoring.MONTHLY_DEFECT_RATES_SQL),
}


@pytest.mark.parametrize("name", sorted(MONITORING_CASES))
@pytest.mark.parametrize("which", ["sf001", "odd", "sf01"])
def test_monitoring_matches_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    fn, sql = MONITORING_CASES[name]
    assert_same(fn(spark, tables_dir), sql, tables_dir)
