"""Forecast jobs with a moving-average stand-in for the models, folds and stand-in errors.

The stand-in predicts the next quantity as the mean of the last 7 sales and
the next gap as the mean of the last 20 gaps.  It is a baseline any model
has to beat, and, being exact, it pins down the date rules, holiday shifts,
documents and error measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breadcast.config import SERIES_KEY
from breadcast.jobs.features import (
    BUILD_FEATURES_SQL,
    CAUSAL_QUANTITY_FEATURES_SQL,
    GAP_FEATURES_SQL,
    HOLIDAYS_OF_YEARS_SQL,
    History,
    history,
)
from breadcast.jobs.inputs import PREPARED_SQL
from breadcast.operators import folds as fold_ops
from breadcast.operators import forecast as ops
from breadcast.operators.forecast import assemble_forecast
from breadcast.operators.features import scoring_frame
from breadcast.session import cut_lineage, job_folder, stored

def standin(h: History) -> DataFrame:
    scored = scoring_frame(h.common(), h.dictionaries, h.cfg)
    return assemble_forecast(scored, h.horizon, "mean_sales_7day", "mean_num_days_20day")


def standin_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next delivery per series with moving averages in place of the models."""
    return standin(history(spark, tables_dir))


def overdue_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series whose expected next delivery is already past when the history ends."""
    return ops.overdue_series(standin(history(spark, tables_dir)))


def forecast_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stand-in forecast as one JSON document per delivery point; a new job folder receives them as text files."""
    folder = job_folder(spark, "documents")
    documents = stored(ops.forecast_documents(standin(history(spark, tables_dir))), f"{folder}/table")
    ops.write_forecast_documents(documents, f"{folder}/text")
    return documents


def expanding_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity feature rows assigned to four expanding folds by row position."""
    folded = fold_ops.expanding_folds(cut_lineage(history(spark, tables_dir).quantity().select(*fold_ops.ROW_ORDER)))
    return folded.select(*SERIES_KEY, "date", "position", "test_fold")


def expanding_date_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates of the quantity feature table assigned to four expanding folds by time."""
    return fold_ops.expanding_date_folds(history(spark, tables_dir).quantity())


def standin_fold_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in MAE on each expanding fold, for both targets."""
    h = history(spark, tables_dir)

    def errors(features: DataFrame, label: str, prediction: str) -> DataFrame:
        rows = cut_lineage(features.select(*fold_ops.ROW_ORDER, label, prediction))
        return fold_ops.fold_errors(fold_ops.expanding_folds(rows), label, prediction)

    sale = errors(h.quantity(), "sale", "mean_sales_7day")
    gap = errors(h.gap(), "days_until_next_date", "mean_num_days_20day")
    return sale.select(F.lit("sale").alias("target"), "fold", "test_rows", "mae").unionByName(
        gap.select(F.lit("days_until_next_date").alias("target"), "fold", "test_rows", "mae")
    )


def _holdout_rows(h: History, cutoff: str) -> DataFrame:
    return h.quantity(causal=True).where(F.col("date") >= F.to_date(F.lit(cutoff)))


def standin_holdout_error(spark: SparkSession, tables_dir: str, cutoff: str = "2021-01-01") -> DataFrame:
    """Stand-in error from ``cutoff`` on, per row and on daily totals."""
    return fold_ops.holdout_error(_holdout_rows(history(spark, tables_dir), cutoff), "sale", "mean_sales_7day")


def returns_reduction(spark: SparkSession, tables_dir: str, cutoff: str = "2021-01-01") -> DataFrame:
    """Surplus the stand-in forecast would have left against the actual surplus."""
    return fold_ops.returns_reduction(_holdout_rows(history(spark, tables_dir), cutoff), "mean_sales_7day")


# ---------------------------------------------------------------- expected-result SQL

_LAST_N = """
SELECT delivery_point_id, product_id, max(date) AS last_delivery_date,
       CASE WHEN count(*) FILTER (WHERE k <= 7) = 7 THEN avg(sale) FILTER (WHERE k <= 7) END AS q,
       CASE WHEN count(g) FILTER (WHERE k <= 20) = 20 THEN avg(g) FILTER (WHERE k <= 20) END AS g
FROM (
  SELECT *, row_number() OVER (PARTITION BY delivery_point_id, product_id ORDER BY date DESC) AS k,
         CAST(date_diff('day', lag(date) OVER (PARTITION BY delivery_point_id, product_id ORDER BY date), date) AS DOUBLE) AS g
  FROM p
) r GROUP BY delivery_point_id, product_id
"""

STANDIN_FORECAST_SQL = f"""
WITH p AS ({PREPARED_SQL}),
m AS (SELECT max(date) AS max_date FROM p),
s AS (
  SELECT l.delivery_point_id, l.product_id, round_even(l.q, 0) + 0.0 AS quantity_predictions,
         CAST(round_even(l.g, 0) AS INTEGER) AS gap, l.last_delivery_date, m.max_date
  FROM ({_LAST_N}) l, m
),
d AS (
  SELECT *, greatest(CAST(last_delivery_date + to_days(gap) AS DATE), CAST(max_date + INTERVAL 1 DAY AS DATE))
         AS predicted_delivery_date
  FROM s
),
yrs AS (SELECT range AS year FROM range((SELECT min(year(predicted_delivery_date)) FROM d),
                                        (SELECT max(year(predicted_delivery_date)) FROM d) + 2)),
{HOLIDAYS_OF_YEARS_SQL}
SELECT d.*, (SELECT min(x) FROM (SELECT CAST(d.predicted_delivery_date + to_days(CAST(k AS INTEGER)) AS DATE) AS x
                                 FROM range(0, 8) t(k)) c
             WHERE x NOT IN (SELECT date FROM hol)) AS predicted_date_avoiding_holidays
FROM d
"""

OVERDUE_SERIES_SQL = f"""
WITH f AS ({STANDIN_FORECAST_SQL})
SELECT delivery_point_id, product_id, last_delivery_date, gap,
       CAST(date_diff('day', last_delivery_date, max_date) AS INTEGER) AS days_since_last,
       CAST(date_diff('day', last_delivery_date, max_date) - gap AS INTEGER) AS days_overdue
FROM f WHERE CAST(last_delivery_date + to_days(gap) AS DATE) <= max_date
"""

_POSITIONS = """
SELECT *, row_number() OVER (ORDER BY delivery_point_id, product_id, date) - 1 AS position,
       count(*) OVER () AS n
FROM ({features}) x
"""

_FOLD = """CASE WHEN n // 5 > 0 AND position >= n - 4 * (n // 5)
     THEN CAST((position - (n - 4 * (n // 5))) // (n // 5) AS INTEGER) END"""

EXPANDING_FOLDS_SQL = f"""
SELECT delivery_point_id, product_id, date, position, {_FOLD} AS test_fold
FROM ({_POSITIONS.format(features=BUILD_FEATURES_SQL)}) z
"""

EXPANDING_DATE_FOLDS_SQL = f"""
WITH d AS (SELECT DISTINCT date FROM ({BUILD_FEATURES_SQL}) f),
i AS (SELECT date, CAST(row_number() OVER (ORDER BY date) - 1 AS INTEGER) AS position, count(*) OVER () AS n FROM d)
SELECT date, position AS date_index, {_FOLD} AS test_fold FROM i
"""

STANDIN_FOLD_ERROR_SQL = f"""
SELECT 'sale' AS target, test_fold AS fold, count(*) AS test_rows, avg(abs(sale - mean_sales_7day)) AS mae
FROM (SELECT *, {_FOLD} AS test_fold FROM ({_POSITIONS.format(features=BUILD_FEATURES_SQL)}) a) b
WHERE test_fold IS NOT NULL GROUP BY test_fold
UNION ALL
SELECT 'days_until_next_date', test_fold, count(*), avg(abs(days_until_next_date - mean_num_days_20day))
FROM (SELECT *, {_FOLD} AS test_fold FROM ({_POSITIONS.format(features=GAP_FEATURES_SQL)}) a) b
WHERE test_fold IS NOT NULL GROUP BY test_fold
"""

STANDIN_HOLDOUT_ERROR_SQL = f"""
WITH h AS (SELECT * FROM ({CAUSAL_QUANTITY_FEATURES_SQL}) c WHERE date >= DATE '2021-01-01'),
d AS (SELECT date, abs(sum(sale) - sum(mean_sales_7day)) AS e FROM h GROUP BY date)
SELECT (SELECT count(*) FROM h) AS rows, (SELECT avg(abs(sale - mean_sales_7day)) FROM h) AS mae_rows,
       (SELECT count(*) FROM d) AS days, (SELECT avg(e) FROM d) AS mae_daily
"""

RETURNS_REDUCTION_SQL = f"""
WITH h AS (SELECT * FROM ({CAUSAL_QUANTITY_FEATURES_SQL}) c WHERE date >= DATE '2021-01-01'),
s AS (
  SELECT sum(deliveries - sale_without_increase) AS actual_surplus,
         sum(greatest(mean_sales_7day - sale_without_increase, 0.0)) AS forecast_surplus,
         sum(deliveries) AS dl, sum(mean_sales_7day) AS pr
  FROM h
)
SELECT actual_surplus, forecast_surplus, 100.0 * actual_surplus / dl AS actual_rate,
       100.0 * forecast_surplus / pr AS forecast_rate,
       100.0 * actual_surplus / dl - 100.0 * forecast_surplus / pr AS reduction_points,
       CASE WHEN actual_surplus <> 0 THEN 100.0 * (actual_surplus - forecast_surplus) / actual_surplus END
         AS reduction_percent
FROM s
"""
