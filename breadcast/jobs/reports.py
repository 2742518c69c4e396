"""Report jobs: return rates, surplus, demand profiles, top lists and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breadcast.functions.holidays import holidays_covering
from breadcast.jobs.features import HOLIDAYS_OF_YEARS_SQL, _SEASON
from breadcast.jobs.inputs import DAILY_DELIVERIES_BASE_SQL, PREPARED_DAYS_SQL, loaded_events, prepared_days
from breadcast.operators import reports as ops
from breadcast.operators.features import with_gaps
from breadcast.operators.preparation import daily_deliveries


def return_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of delivered items that came back unsold, over all forecast series."""
    return ops.return_rate_total(prepared_days(spark, tables_dir))


def return_rate_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return rate per product."""
    return ops.return_rate_by_product(prepared_days(spark, tables_dir))


def return_rate_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return rate per delivery point."""
    return ops.return_rate_by_location(prepared_days(spark, tables_dir))


def return_rate_by_category_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly return rate per bread category."""
    return ops.return_rate_by_category_month(prepared_days(spark, tables_dir))


def daily_surplus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items delivered but not sold on each day."""
    return ops.daily_surplus(prepared_days(spark, tables_dir))


def average_daily_surplus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average daily surplus, the headline waste figure."""
    return ops.average_daily_surplus(ops.daily_surplus(prepared_days(spark, tables_dir)))


def top_products_by_surplus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products with the largest unsold surplus."""
    return ops.top_products_by_surplus(prepared_days(spark, tables_dir))


def top_locations_by_return_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty points with the highest return rate among those with at least 1,000 delivered."""
    return ops.top_locations_by_return_rate(ops.return_rate_by_location(prepared_days(spark, tables_dir)))


def product_reach_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery points reached per product and month, rare series included."""
    return ops.product_reach_by_month(daily_deliveries(loaded_events(spark, tables_dir)))


def delivery_spells(spark: SparkSession, tables_dir: str, gap_days: int = 14) -> DataFrame:
    """Active spells of every series, split at breaks of more than ``gap_days``."""
    return ops.delivery_spells(daily_deliveries(loaded_events(spark, tables_dir)), gap_days)


def series_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active period, delivery count, typical gap and sale per forecast series."""
    return ops.series_activity_profile(with_gaps(prepared_days(spark, tables_dir)))


def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean delivered and sold quantity per product and weekday."""
    return ops.weekday_profile(prepared_days(spark, tables_dir))


def seasonal_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered and sold totals per category and season."""
    return ops.seasonal_profile(prepared_days(spark, tables_dir))


def holiday_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries and sales on holidays against other days, per category."""
    days = prepared_days(spark, tables_dir)
    return ops.holiday_effect(days, holidays_covering(days, "date", years_after=1))


def approx_locations_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct delivery points per product (HyperLogLog++)."""
    deliveries = loaded_events(spark, tables_dir).where(F.col("source") == "delivery")
    return ops.approx_locations_per_product(deliveries)


def approx_daily_quantity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily delivered quantity per product."""
    return ops.approx_daily_quantity_quantiles(daily_deliveries(loaded_events(spark, tables_dir)))


def approx_median_gap_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median days between deliveries per product over forecast series."""
    return ops.approx_median_gap_by_product(with_gaps(prepared_days(spark, tables_dir)))


def sellout_rate_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, the share of delivery days of forecast series with no return at all."""
    return ops.sellout_rate_by_product(prepared_days(spark, tables_dir))


# ---------------------------------------------------------------- expected-result SQL

_RATE = "CASE WHEN sum(deliveries) <> 0 THEN 100.0 * (sum(deliveries) - sum(sale_without_increase)) / sum(deliveries) END"
_P = f"p AS ({PREPARED_DAYS_SQL})"

RETURN_RATE_SQL = f"""
WITH {_P}
SELECT sum(deliveries) AS delivered, sum(sale_without_increase) AS sold, {_RATE} AS return_rate FROM p
"""

RETURN_RATE_BY_PRODUCT_SQL = f"""
WITH {_P}
SELECT product_id, max(category_description) AS category_description, sum(deliveries) AS delivered,
       sum(sale_without_increase) AS sold, {_RATE} AS return_rate
FROM p GROUP BY product_id
"""

RETURN_RATE_BY_LOCATION_SQL = f"""
WITH {_P}
SELECT delivery_point_id, count(DISTINCT product_id) AS products, sum(deliveries) AS delivered,
       sum(sale_without_increase) AS sold, {_RATE} AS return_rate
FROM p GROUP BY delivery_point_id
"""

RETURN_RATE_BY_CATEGORY_MONTH_SQL = f"""
WITH {_P}
SELECT category_description, CAST(date_trunc('month', date) AS DATE) AS month, sum(deliveries) AS delivered,
       sum(sale_without_increase) AS sold, {_RATE} AS return_rate
FROM p GROUP BY 1, 2
"""

DAILY_SURPLUS_SQL = f"""
WITH {_P}
SELECT date, sum(deliveries) AS delivered, sum(sale_without_increase) AS sold,
       sum(deliveries) - sum(sale_without_increase) AS surplus, count(*) AS series
FROM p GROUP BY date
"""

AVERAGE_DAILY_SURPLUS_SQL = f"""
SELECT count(*) AS days, avg(surplus) AS average_surplus, sum(surplus) AS total_surplus
FROM ({DAILY_SURPLUS_SQL}) d
"""

TOP_PRODUCTS_BY_SURPLUS_SQL = f"""
WITH {_P},
s AS (SELECT product_id, sum(deliveries - sale_without_increase) AS surplus, sum(deliveries) AS delivered
      FROM p GROUP BY product_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY surplus DESC, product_id COLLATE C) AS INTEGER) AS rank, * FROM s)
SELECT rank, product_id, surplus, delivered FROM r WHERE rank <= 10
"""

TOP_LOCATIONS_BY_RETURN_RATE_SQL = f"""
WITH l AS ({RETURN_RATE_BY_LOCATION_SQL}),
r AS (SELECT CAST(row_number() OVER (ORDER BY return_rate DESC, delivery_point_id COLLATE C) AS INTEGER) AS rank, *
      FROM l WHERE delivered >= 1000)
SELECT rank, delivery_point_id, delivered, sold, return_rate FROM r WHERE rank <= 20
"""

PRODUCT_REACH_BY_MONTH_SQL = f"""
SELECT product_id, CAST(date_trunc('month', date) AS DATE) AS month, count(DISTINCT delivery_point_id) AS points,
       count(*) AS delivery_days, sum(deliveries) AS delivered
FROM ({DAILY_DELIVERIES_BASE_SQL}) d GROUP BY 1, 2
"""

DELIVERY_SPELLS_SQL = f"""
WITH d AS ({DAILY_DELIVERIES_BASE_SQL}),
s AS (
  SELECT *, CASE WHEN lag(date) OVER w IS NULL OR date_diff('day', lag(date) OVER w, date) > 14 THEN 1 ELSE 0 END AS st
  FROM d WINDOW w AS (PARTITION BY delivery_point_id, product_id ORDER BY date)
),
k AS (SELECT *, sum(st) OVER (PARTITION BY delivery_point_id, product_id ORDER BY date) AS spell FROM s)
SELECT delivery_point_id, product_id, min(date) AS spell_start, max(date) AS spell_end, count(*) AS delivery_days,
       sum(deliveries) AS delivered
FROM k GROUP BY delivery_point_id, product_id, spell
"""

_GAPS = f"""
g AS (SELECT *, date_diff('day', lag(date) OVER (PARTITION BY delivery_point_id, product_id ORDER BY date), date) AS gap
      FROM p)
"""

SERIES_ACTIVITY_PROFILE_SQL = f"""
WITH {_P}, {_GAPS}
SELECT delivery_point_id, product_id, min(date) AS first_date, max(date) AS last_date, count(*) AS delivery_days,
       avg(gap) AS mean_gap, CAST(max(gap) AS INTEGER) AS max_gap, avg(sale_without_increase) AS mean_sold,
       sum(deliveries) AS total_delivered
FROM g GROUP BY 1, 2
"""

WEEKDAY_PROFILE_SQL = f"""
WITH {_P}
SELECT product_id, CAST(isodow(date) - 1 AS INTEGER) AS dayOfWeek, count(*) AS rows, avg(deliveries) AS mean_delivered,
       avg(sale_without_increase) AS mean_sold
FROM p GROUP BY 1, 2
"""

SEASONAL_PROFILE_SQL = f"""
WITH {_P}
SELECT category_description, {_SEASON.format(d="date")} AS season, count(*) AS rows, sum(deliveries) AS delivered,
       sum(sale_without_increase) AS sold, {_RATE} AS return_rate
FROM p GROUP BY 1, 2
"""

HOLIDAY_EFFECT_SQL = f"""
WITH {_P},
yrs AS (SELECT range AS year FROM range((SELECT year(min(date)) FROM p), (SELECT year(max(date)) FROM p) + 2)),
{HOLIDAYS_OF_YEARS_SQL}
SELECT category_description, CASE WHEN date IN (SELECT date FROM hol) THEN 1 ELSE 0 END AS holidays,
       count(*) AS rows, count(DISTINCT date) AS days, avg(deliveries) AS mean_delivered,
       avg(sale_without_increase) AS mean_sold
FROM p GROUP BY 1, 2
"""

SELLOUT_RATE_BY_PRODUCT_SQL = f"""
WITH {_P}
SELECT product_id, count(*) AS delivery_days, count(CASE WHEN coalesce(raw_returns, 0) = 0 THEN 1 END) AS sellout_days,
       100.0 * count(CASE WHEN coalesce(raw_returns, 0) = 0 THEN 1 END) / count(*) AS sellout_rate
FROM p GROUP BY product_id
"""
