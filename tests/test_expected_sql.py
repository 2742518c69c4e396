"""Every job with a expected-result SQL statement returns the same rows as DuckDB running it."""

import pytest

from breadcast.jobs import features, forecast, loading, models, preparation, reports
from table_rows import duck_rows, rows_of

JOBS = [
    (loading, "load_events"),
    (loading, "load_quality_report"),
    (loading, "catalog_duplicates"),
    (loading, "unknown_products"),
    (loading, "repeated_event_rows"),
    (loading, "ambiguous_delivery_point_ids"),
    (loading, "late_arrivals"),
    (loading, "points_with_several_accounts"),
    (loading, "watermark_late_rows"),
    (loading, "repair_events"),
    (preparation, "daily_deliveries"),
    (preparation, "daily_returns"),
    (preparation, "unmatched_returns"),
    (preparation, "series_counts"),
    (preparation, "prepare_series"),
    (preparation, "net_sales_cases"),
    (preparation, "sort_series"),
    (preparation, "suspicious_quantities"),
    (preparation, "credit_late_returns"),
    (features, "holiday_calendar"),
    (features, "calendar_features"),
    (features, "label_dictionaries"),
    (features, "build_features"),
    (features, "gap_features"),
    (features, "causal_quantity_features"),
    (features, "causal_gap_features"),
    (features, "forecast_horizon"),
    (features, "last_delivery_dates"),
    (features, "quantity_scoring_rows"),
    (features, "gap_scoring_rows"),
    (forecast, "standin_forecast"),
    (forecast, "overdue_series"),
    (forecast, "expanding_folds"),
    (forecast, "expanding_date_folds"),
    (forecast, "standin_fold_error"),
    (forecast, "standin_holdout_error"),
    (forecast, "returns_reduction"),
    (reports, "return_rate"),
    (reports, "return_rate_by_product"),
    (reports, "return_rate_by_location"),
    (reports, "return_rate_by_category_month"),
    (reports, "daily_surplus"),
    (reports, "average_daily_surplus"),
    (reports, "top_products_by_surplus"),
    (reports, "top_locations_by_return_rate"),
    (reports, "product_reach_by_month"),
    (reports, "delivery_spells"),
    (reports, "series_activity_profile"),
    (reports, "weekday_profile"),
    (reports, "seasonal_profile"),
    (reports, "holiday_effect"),
    (reports, "sellout_rate_by_product"),
    (models, "load_best_params"),
    (models, "needs_search"),
    (models, "parameter_grid"),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_job_matches_expected_sql(spark, data_root, folder, module, name):
    tables = data_root / folder
    df = getattr(module, name)(spark, str(tables))
    expected = duck_rows(tables, getattr(module, name.upper() + "_SQL"), df.columns)
    assert rows_of(df) == expected
