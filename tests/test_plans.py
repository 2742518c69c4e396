"""Plan checks: no Python evaluation, columns pruned at the scan, no single-task window over rows."""

import re

import pytest
from pyspark.sql import functions as F

from breadcast.jobs import features, forecast, inputs, loading, reports
from breadcast.operators.features import latest_rows

JOBS = [
    (inputs, "prepared_days"),
    (features, "causal_quantity_features"),
    (features, "gap_features"),
    (forecast, "standin_forecast"),
    (reports, "return_rate_by_location"),
    (reports, "delivery_spells"),
    (loading, "load_quality_report"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_no_python_evaluation(spark, data_root, module, name):
    plan = _plan(getattr(module, name)(spark, str(data_root / "sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_report_scans_only_needed_columns(spark, data_root):
    df = reports.return_rate_by_location(spark, str(data_root / "sf0.001"))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", df._jdf.queryExecution().executedPlan().toString())
    event_scans = [s for s in schemas if "delivery_point_id" in s]
    assert event_scans and all("loaded_at" not in s for s in event_scans)


def test_series_windows_are_partitioned(spark, data_root):
    plan = _plan(features.history(spark, str(data_root / "sf0.001")).quantity())
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert windows and all(w.strip() for w in windows)


def test_incomplete_rows_are_dropped_at_the_scan(spark, data_root):
    plan = _plan(inputs.loaded_events(spark, str(data_root / "sf0.001")))
    assert plan.count("PushedFilters: [IsNotNull(customer_id), IsNotNull(delivery_point_id), IsNotNull(date)") == 2


def test_returns_match_deliveries_without_a_join(spark, data_root):
    plan = inputs.prepared_days(spark, str(data_root / "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"\bJoin ", plan)) <= 2  # only the catalog, at most once for each source


def test_daily_totals_are_hashed_not_sorted(spark, data_root):
    assert "SortAggregate(key=[delivery_point_id" not in _plan(inputs.prepared_days(spark, str(data_root / "sf0.001")))


def test_scoring_features_read_only_the_latest_rows_of_a_series(spark, data_root):
    h = features.history(spark, str(data_root / "sf0.001"))
    rows = latest_rows(h.common(), h.cfg).groupBy("delivery_point_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("scoring"), 1)).alias("scoring")
    )
    assert rows.agg(F.max("n"), F.min("scoring"), F.max("scoring")).first()[:] == (31, 1, 1)
