"""Shared inputs of the jobs: the loaded events and the prepared series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breadcast.config import DEFAULT, ForecastConfig
from breadcast.operators.loading import load_events
from breadcast.operators.preparation import series_days
from breadcast.sources.param_store import at
from breadcast.sources.tables import read_catalog, read_events


def loaded_events(
    spark: SparkSession, tables_dir: str, cfg: ForecastConfig = DEFAULT, loaded_until: dt.datetime | None = None
) -> DataFrame:
    """The loaded event rows; with ``loaded_until`` only those that had reached the warehouse by then."""
    events = read_events(spark, tables_dir)
    if loaded_until is not None:
        events = events.where(F.col("loaded_at") <= at(loaded_until))
    return load_events(events, read_catalog(spark, tables_dir), cfg)


def prepared_days(spark: SparkSession, tables_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Prepared rows with ``category_description`` and ``raw_returns`` kept for reports."""
    return series_days(loaded_events(spark, tables_dir, cfg), cfg)


# Both event tables with their source tag.
EVENTS_SQL = """
SELECT 'delivery' AS source, customer_id, delivery_point_id, date, product_id, quantity, loaded_at
FROM product_deliveries
UNION ALL
SELECT 'return' AS source, customer_id, delivery_point_id, date, product_id, quantity, loaded_at
FROM product_returns
"""

# Event day: the first ten characters read as yyyy-MM-dd, else null.
EVENT_DAY_SQL = """CASE WHEN regexp_matches(substr({c}, 1, 10), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
     THEN CAST(try_strptime(substr({c}, 1, 10), '%Y-%m-%d') AS DATE) END"""

# One row per catalog code with its listing count.
CATALOG_CODES_SQL = """
SELECT procut_code, count(*) AS listings,
       any_value(product_name) AS product_name,
       any_value(category_description) AS category_description
FROM products_category GROUP BY procut_code
"""

# Every event row with its first broken rule, or 'kept'.
JUDGED_EVENTS_SQL = f"""
SELECT e.*, {EVENT_DAY_SQL.format(c="e.date")} AS day,
       c.listings, c.product_name, c.category_description,
       CASE WHEN e.customer_id IS NULL OR e.delivery_point_id IS NULL OR e.date IS NULL
                 OR e.product_id IS NULL OR e.quantity IS NULL THEN 'null_field'
            WHEN ({EVENT_DAY_SQL.format(c="e.date")}) IS NULL THEN 'bad_date'
            WHEN c.listings IS NULL THEN 'unknown_product'
            WHEN c.listings > 1 THEN 'repeated_code'
            WHEN c.product_name IS NULL OR c.category_description IS NULL THEN 'incomplete_product'
            WHEN c.category_description NOT IN ('Dnevni hleb', 'Rezani hlebovi') THEN 'other_category'
            ELSE 'kept' END AS reason
FROM ({EVENTS_SQL}) e LEFT JOIN ({CATALOG_CODES_SQL}) c ON c.procut_code = e.product_id
"""

LOADED_EVENTS_SQL = f"""
SELECT source, customer_id, delivery_point_id, day AS date, product_id, quantity,
       product_name, category_description, loaded_at
FROM ({JUDGED_EVENTS_SQL}) j WHERE reason = 'kept'
"""

# Daily totals of one source: {source} is 'delivery' or 'return'.
DAILY_TOTALS_SQL = """
SELECT delivery_point_id, product_id, date, sum(quantity) AS {value}, count(*) AS event_rows,
       max(category_description) AS category_description
FROM ({loaded}) l WHERE source = '{source}'
GROUP BY delivery_point_id, product_id, date
"""

DAILY_DELIVERIES_BASE_SQL = DAILY_TOTALS_SQL.format(value="deliveries", loaded=LOADED_EVENTS_SQL, source="delivery")
DAILY_RETURNS_BASE_SQL = DAILY_TOTALS_SQL.format(value="returns", loaded=LOADED_EVENTS_SQL, source="return")

# Prepared rows of frequent series, with category and the raw same-day return total.
PREPARED_DAYS_SQL = f"""
WITH d AS ({DAILY_DELIVERIES_BASE_SQL}),
     r AS ({DAILY_RETURNS_BASE_SQL}),
     j AS (
       SELECT d.delivery_point_id, d.product_id, d.date, d.deliveries, d.category_description,
              r.returns AS raw_returns,
              count(*) OVER (PARTITION BY d.delivery_point_id, d.product_id) AS n_days
       FROM d LEFT JOIN r USING (delivery_point_id, product_id, date)
     ),
     c AS (
       SELECT *, CASE WHEN raw_returns >= 1 THEN raw_returns ELSE 0.0 END AS returns FROM j WHERE n_days > 60
     ),
     s AS (
       SELECT *, CASE WHEN returns >= deliveries THEN deliveries ELSE deliveries - returns END AS sold FROM c
     )
SELECT delivery_point_id, product_id, date, deliveries, returns,
       sold * CASE WHEN category_description = 'Dnevni hleb' THEN 1.03 ELSE 1.04 END AS sale,
       sold AS sale_without_increase, category_description, raw_returns
FROM s
"""

PREPARED_SQL = f"""
SELECT delivery_point_id, product_id, date, deliveries, returns, sale, sale_without_increase
FROM ({PREPARED_DAYS_SQL}) p
"""
