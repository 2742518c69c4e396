"""Daily-series jobs: delivery and return totals, the frequency rule and net sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from breadcast.jobs.inputs import (
    DAILY_DELIVERIES_BASE_SQL,
    DAILY_RETURNS_BASE_SQL,
    PREPARED_DAYS_SQL,
    PREPARED_SQL,
    loaded_events,
    prepared_days,
)
from breadcast.operators import preparation as ops
from breadcast.session import job_folder, stored
from breadcast.sources.tables import read_events

# Event rows for each task that credits late returns.
ROWS_PER_TASK = 250_000


def daily_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered total and row count per point, product and day."""
    return ops.daily_deliveries(loaded_events(spark, tables_dir)).drop("category_description")


DAILY_DELIVERIES_SQL = f"""
SELECT delivery_point_id, product_id, date, deliveries, event_rows FROM ({DAILY_DELIVERIES_BASE_SQL}) d
"""


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned total (uncleaned) and row count per point, product and day."""
    return ops.daily_returns(loaded_events(spark, tables_dir)).drop("category_description")


DAILY_RETURNS_SQL = f"""
SELECT delivery_point_id, product_id, date, returns, event_rows FROM ({DAILY_RETURNS_BASE_SQL}) r
"""


def unmatched_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily return totals without a same-day delivery of the series."""
    return ops.unmatched_returns(loaded_events(spark, tables_dir)).select(
        "delivery_point_id", "product_id", "date", "returns"
    )


UNMATCHED_RETURNS_SQL = f"""
SELECT r.delivery_point_id, r.product_id, r.date, r.returns
FROM ({DAILY_RETURNS_BASE_SQL}) r
ANTI JOIN ({DAILY_DELIVERIES_BASE_SQL}) d USING (delivery_point_id, product_id, date)
"""


def series_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery days per series and whether it is frequent enough to forecast."""
    return ops.series_counts(loaded_events(spark, tables_dir))


SERIES_COUNTS_SQL = f"""
SELECT delivery_point_id, product_id, count(*) AS delivery_days, min(date) AS first_date,
       max(date) AS last_date, count(*) > 60 AS kept
FROM ({DAILY_DELIVERIES_BASE_SQL}) d GROUP BY delivery_point_id, product_id
"""


def prepare_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared table: daily totals of frequent series with net sales and uplift; written to a new job folder."""
    return stored(ops.prepare_series(loaded_events(spark, tables_dir)), f"{job_folder(spark, 'prepare')}/prepared")


PREPARE_SERIES_SQL = PREPARED_SQL


def net_sales_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared rows per branch of the net-sales rule."""
    return ops.net_sales_cases(prepared_days(spark, tables_dir))


NET_SALES_CASES_SQL = f"""
WITH c(net_sales_case) AS (VALUES ('no_return'), ('below_one'), ('partial'), ('equal'), ('exceeds')),
p AS (
  SELECT CASE WHEN raw_returns IS NULL THEN 'no_return' WHEN raw_returns < 1 THEN 'below_one'
              WHEN raw_returns < deliveries THEN 'partial' WHEN raw_returns = deliveries THEN 'equal'
              ELSE 'exceeds' END AS net_sales_case
  FROM ({PREPARED_DAYS_SQL}) x
)
SELECT c.net_sales_case, count(p.net_sales_case) AS rows
FROM c LEFT JOIN p USING (net_sales_case) GROUP BY c.net_sales_case
"""


def sort_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared table in order of point, product and date, written with each row's position and read back in order."""
    numbered = ops.number_series(ops.prepare_series(loaded_events(spark, tables_dir)))
    return stored(numbered, f"{job_folder(spark, 'sorted')}/prepared").orderBy("position")


SORT_SERIES_SQL = f"""
SELECT row_number() OVER (ORDER BY delivery_point_id COLLATE C, product_id COLLATE C, date) - 1 AS position, p.*
FROM ({PREPARED_SQL}) p ORDER BY position
"""


def suspicious_quantities(spark: SparkSession, tables_dir: str, factor: float = 10.0) -> DataFrame:
    """Daily deliveries far above their series' median, likely typing errors."""
    return ops.suspicious_quantities(loaded_events(spark, tables_dir), factor)


SUSPICIOUS_QUANTITIES_SQL = f"""
WITH d AS ({DAILY_DELIVERIES_BASE_SQL}),
m AS (
  SELECT delivery_point_id, product_id, quantile_cont(deliveries, 0.5) AS median_deliveries
  FROM d GROUP BY 1, 2 HAVING count(*) > 60
)
SELECT delivery_point_id, product_id, date, deliveries, median_deliveries, event_rows
FROM d JOIN m USING (delivery_point_id, product_id)
WHERE median_deliveries > 0 AND deliveries > 10 * median_deliveries
"""


def credit_late_returns(spark: SparkSession, tables_dir: str, days: int = 1) -> DataFrame:
    """Days to which returns dated up to ``days`` later are credited, with net sales before and after.

    The whole prepared table with these corrections is written to ``prepared`` in a new job folder.
    """
    folder = job_folder(spark, "credited")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-read_events(spark, tables_dir).count() // ROWS_PER_TASK))
    credited = stored(ops.credit_late_returns(loaded_events(spark, tables_dir), days, tasks=tasks), f"{folder}/days")
    ops.with_net_sales(credited).select(*ops.PREPARED_COLUMNS).write.parquet(f"{folder}/prepared")
    return ops.late_return_effect(credited)


CREDIT_LATE_RETURNS_SQL = f"""
WITH p AS ({PREPARED_SQL}),
r AS ({DAILY_RETURNS_BASE_SQL}),
late AS (
  SELECT r.delivery_point_id, r.product_id, r.returns, r.date AS returned_on,
         (SELECT max(p.date) FROM p WHERE p.delivery_point_id = r.delivery_point_id AND p.product_id = r.product_id
                                      AND p.date < r.date) AS date
  FROM r ANTI JOIN p USING (delivery_point_id, product_id, date)
),
c AS (
  SELECT delivery_point_id, product_id, date, sum(returns) AS late_returns
  FROM late WHERE date_diff('day', date, returned_on) <= 1 GROUP BY ALL
),
t AS (
  SELECT p.delivery_point_id, p.product_id, p.date, p.deliveries, coalesce(r.returns, 0.0) AS same_day_returns,
         c.late_returns, p.sale_without_increase AS sold_before, coalesce(r.returns, 0.0) + c.late_returns AS total
  FROM c JOIN p USING (delivery_point_id, product_id, date) LEFT JOIN r USING (delivery_point_id, product_id, date)
)
SELECT delivery_point_id, product_id, date, deliveries, same_day_returns, late_returns, sold_before,
       CASE WHEN total < 1 OR total >= deliveries THEN deliveries ELSE deliveries - total END AS sold_after
FROM t
"""
