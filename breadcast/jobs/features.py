"""Feature jobs: calendar, holidays, dictionaries, both feature tables and scoring rows."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breadcast.config import DEFAULT, ForecastConfig
from breadcast.functions.calendar import calendar_columns
from breadcast.functions.holidays import holiday_calendar as holidays_of, holidays_covering
from breadcast.jobs.inputs import PREPARED_SQL, loaded_events
from breadcast.operators import features as ops
from breadcast.operators.dictionaries import label_dictionaries as build_label_dictionaries
from breadcast.operators.preparation import prepare_series
from breadcast.session import cut_lineage, job_folder, stored


@dataclass
class History:
    """The prepared table (checkpointed, as every later step reads it) and what derives from it."""

    prepared: DataFrame
    holidays: DataFrame
    dictionaries: DataFrame
    horizon: DataFrame
    cfg: ForecastConfig

    def common(self) -> DataFrame:
        """Prepared rows plus scoring rows with gaps and calendar.

        Left lazy: the feature windows then share one exchange with the gap window,
        whereas a checkpoint planned adaptively would lose the partitioning.
        """
        return ops.common_features(self.prepared, self.horizon, self.holidays)

    def quantity(self, causal: bool = False) -> DataFrame:
        return ops.quantity_features(self.common(), self.dictionaries, self.cfg, causal)

    def gap(self, causal: bool = False) -> DataFrame:
        return ops.gap_features(self.common(), self.dictionaries, self.cfg, causal)


def history(
    spark: SparkSession,
    tables_dir: str,
    cfg: ForecastConfig = DEFAULT,
    loaded_until: dt.datetime | None = None,
    dictionaries: DataFrame | None = None,
) -> History:
    """The history as loaded by ``loaded_until`` (all rows by default), coded with ``dictionaries`` or its own."""
    prepared = cut_lineage(prepare_series(loaded_events(spark, tables_dir, cfg, loaded_until), cfg))
    holidays = cut_lineage(holidays_covering(prepared, "date", years_after=1))
    if dictionaries is None:
        dictionaries = build_label_dictionaries(prepared)
    return History(prepared, holidays, dictionaries, ops.forecast_horizon(prepared), cfg)


def holiday_calendar(
    spark: SparkSession, tables_dir: str, first_year: int | None = None, last_year: int | None = None
) -> DataFrame:
    """Holidays of the given years; by default from the first prepared year through the year after the last."""
    if first_year is None or last_year is None:
        year = F.year("date")
        found = prepare_series(loaded_events(spark, tables_dir)).agg(F.min(year), F.max(year) + 1).first()
        if found[0] is None:  # nothing prepared: no years
            found = (1, 0)
        first_year = found[0] if first_year is None else first_year
        last_year = found[1] if last_year is None else last_year
    return holidays_of(spark, first_year, last_year)


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar attributes of every prepared date."""
    h = history(spark, tables_dir)
    dates = h.prepared.select("date").distinct()
    cal = calendar_columns(F.col("date"))
    flagged = F.broadcast(h.holidays.select(F.col("date").alias("_h"), F.lit(1).alias("_f")))
    return dates.join(flagged, dates["date"] == flagged["_h"], "left").select(
        "date", *[cal[c].alias(c) for c in ops.CALENDAR_COLUMNS if c != "holidays"],
        F.coalesce("_f", F.lit(0)).alias("holidays"),
    )


def label_dictionaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer codes of the season, product and point labels."""
    return history(spark, tables_dir).dictionaries


def build_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quantity feature table; a new job folder receives it with the gap features and the dictionaries."""
    h, folder = history(spark, tables_dir), job_folder(spark, "features")
    stored(h.dictionaries, f"{folder}/dictionaries")
    stored(h.gap(), f"{folder}/gap")
    return stored(h.quantity(), f"{folder}/quantity")


def gap_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gap feature table."""
    return history(spark, tables_dir).gap()


def causal_quantity_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity features from earlier rows only."""
    return history(spark, tables_dir).quantity(causal=True)


def causal_gap_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap features from earlier rows only."""
    return history(spark, tables_dir).gap(causal=True)


def forecast_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last prepared date and the forecast day."""
    return history(spark, tables_dir).horizon


def last_delivery_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest date of every kept series, with original ID texts."""
    return ops.last_delivery_dates(prepare_series(loaded_events(spark, tables_dir)))


def quantity_scoring_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One quantity-model input row per series for the forecast day."""
    h = history(spark, tables_dir)
    return ops.quantity_scoring_rows(h.common(), h.dictionaries, h.cfg)


def gap_scoring_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One gap-model input row per series."""
    h = history(spark, tables_dir)
    return ops.gap_scoring_rows(h.common(), h.dictionaries, h.cfg)


# ---------------------------------------------------------------- expected-result SQL

_YEARS = "SELECT range AS year FROM range((SELECT year(min(date)) FROM p), (SELECT year(max(date)) FROM p) + 2)"

# Holidays of the years in CTE ``yrs`` (needs ``p`` for the range).
HOLIDAYS_OF_YEARS_SQL = """
ed AS (
  SELECT year, CAST(make_date(year, CAST((d + e + 114) // 31 AS INTEGER), CAST((d + e + 114) % 31 + 1 AS INTEGER))
                    + INTERVAL 13 DAY AS DATE) AS easter
  FROM (SELECT year, d, (2 * (year % 4) + 4 * (year % 7) - d + 34) % 7 AS e
        FROM (SELECT year, (19 * (year % 19) + 15) % 30 AS d FROM yrs) a) b
),
fixed AS (
  SELECT make_date(CAST(year AS INTEGER), m, dd) AS date, sub
  FROM yrs, (VALUES (1, 1, true), (1, 2, true), (2, 15, true), (2, 16, true), (5, 1, true), (5, 2, true),
                    (11, 11, true), (1, 7, false)) v(m, dd, sub)
  UNION ALL
  SELECT CAST(easter + to_days(o) AS DATE), false FROM ed, (VALUES (-2), (-1), (0), (1)) t(o)
),
base AS (SELECT DISTINCT date FROM fixed),
cand AS (
  SELECT f.date AS h, CAST(f.date + to_days(CAST(k AS INTEGER)) AS DATE) AS date
  FROM fixed f, range(1, 7) r(k) WHERE f.sub AND isodow(f.date) = 7
),
subs AS (SELECT h, min(date) AS date FROM cand WHERE date NOT IN (SELECT date FROM base) GROUP BY h),
hol AS (SELECT date FROM base UNION SELECT date FROM subs)
"""

HOLIDAY_CALENDAR_SQL = f"""
WITH p AS ({PREPARED_SQL}), yrs AS ({_YEARS}), {HOLIDAYS_OF_YEARS_SQL}
SELECT date FROM hol
"""

_SEASON = """CASE WHEN ((month({d}) * 100 + day({d}) - 320) % 1300 + 1300) % 1300 <= 300 THEN 'spring'
     WHEN ((month({d}) * 100 + day({d}) - 320) % 1300 + 1300) % 1300 <= 602 THEN 'summer'
     WHEN ((month({d}) * 100 + day({d}) - 320) % 1300 + 1300) % 1300 <= 900 THEN 'autumn'
     ELSE 'winter' END"""

_CALENDAR = f"""isodow({{d}}) - 1 AS dayOfWeek, month({{d}}) AS month, quarter({{d}}) AS quarter,
       {_SEASON} AS season, day({{d}}) // 7 + 1 AS week_in_month,
       CASE WHEN {{d}} IN (SELECT date FROM hol) THEN 1 ELSE 0 END AS holidays"""

CALENDAR_FEATURES_SQL = f"""
WITH p AS ({PREPARED_SQL}), yrs AS ({_YEARS}), {HOLIDAYS_OF_YEARS_SQL}
SELECT date, {_CALENDAR.format(d="date")} FROM (SELECT DISTINCT date FROM p) x
"""

_DICTS = f"""
sl AS (SELECT DISTINCT {_SEASON.format(d="date")} AS label FROM p),
dicts AS (
  SELECT 'season' AS dictionary, label, CAST(row_number() OVER (ORDER BY label COLLATE C) - 1 AS INTEGER) AS code FROM sl
  UNION ALL
  SELECT 'product_id', label, CAST(row_number() OVER (ORDER BY label COLLATE C) - 1 AS INTEGER)
  FROM (SELECT DISTINCT product_id AS label FROM p) a
  UNION ALL
  SELECT 'delivery_point_id', label, CAST(row_number() OVER (ORDER BY label COLLATE C) - 1 AS INTEGER)
  FROM (SELECT DISTINCT delivery_point_id AS label FROM p) b
)
"""

LABEL_DICTIONARIES_SQL = f"""
WITH p AS ({PREPARED_SQL}), {_DICTS}
SELECT dictionary, label, code FROM dicts
"""

_LAGS = 30


def _lags(col: str, prefix: str, cast: str = "") -> str:
    return ",\n       ".join(
        f"{'CAST(' if cast else ''}lag({col}, {i}) OVER w{' AS ' + cast + ')' if cast else ''} AS {prefix}{i}"
        for i in range(1, _LAGS + 1)
    )


def _stat(fn: str, col: str, lo: int, hi: int, n: int) -> str:
    frame = f"ROWS BETWEEN {lo} PRECEDING AND " + (f"{hi} PRECEDING" if hi else "CURRENT ROW")
    return (
        f"CASE WHEN count({col}) OVER (PARTITION BY delivery_point_id, product_id ORDER BY date {frame}) = {n} "
        f"THEN {fn}({col}) OVER (PARTITION BY delivery_point_id, product_id ORDER BY date {frame}) END"
    )


def _feature_sql(kind: str, causal: bool) -> str:
    if kind == "sale":
        col, prefix, n, names = "sale", "lag_sales_", 7, ("sales_differences_per_day", "mean_sales_7day", "std_sales_7day")
        lead = "deliveries, returns, sale, sale_without_increase"
        lags = _lags("sale", prefix)
    else:
        col, prefix, n = "days_until_next_date", "lag_num_days_", 20
        names = ("num_days_differences_per_day", "mean_num_days_20day", "std_num_days_20day")
        lead = "returns, sale, sale_without_increase"
        lags = _lags(col, prefix, cast="DOUBLE")
    if causal:
        diff = f"CAST(lag({col}, 1) OVER w - lag({col}, 2) OVER w AS DOUBLE)"
        lo, hi = n, 1
    else:
        diff = f"CAST({col} - lag({col}, 1) OVER w AS DOUBLE)"
        lo, hi = n - 1, 0
    lag_cols = ", ".join(f"{prefix}{i}" for i in range(1, _LAGS + 1))
    return f"""
WITH p AS ({PREPARED_SQL}), yrs AS ({_YEARS}), {HOLIDAYS_OF_YEARS_SQL}, {_DICTS},
g AS (
  SELECT *, CAST(date_diff('day', lag(date) OVER (PARTITION BY delivery_point_id, product_id ORDER BY date), date)
                 AS INTEGER) AS days_until_next_date
  FROM p
),
c AS (SELECT g.*, {_CALENDAR.format(d="g.date")} FROM g),
f AS (
  SELECT delivery_point_id, product_id, date, {lead}, days_until_next_date,
         dayOfWeek, month, quarter, season, week_in_month, holidays,
         {lags},
         {diff} AS {names[0]},
         {_stat("avg", col, lo, hi, n)} AS {names[1]},
         {_stat("stddev_samp", col, lo, hi, n)} AS {names[2]}
  FROM c WINDOW w AS (PARTITION BY delivery_point_id, product_id ORDER BY date)
)
SELECT dp.code AS delivery_point_id, pr.code AS product_id, f.date, {lead}, days_until_next_date,
       dayOfWeek, month, quarter, se.code AS season, week_in_month, holidays,
       {lag_cols}, {names[0]}, {names[1]}, {names[2]}
FROM f
JOIN dicts dp ON dp.dictionary = 'delivery_point_id' AND dp.label = f.delivery_point_id
JOIN dicts pr ON pr.dictionary = 'product_id' AND pr.label = f.product_id
JOIN dicts se ON se.dictionary = 'season' AND se.label = f.season
WHERE {prefix}{_LAGS} IS NOT NULL AND {names[0]} IS NOT NULL AND {names[1]} IS NOT NULL AND {names[2]} IS NOT NULL
  AND days_until_next_date IS NOT NULL
"""


BUILD_FEATURES_SQL = _feature_sql("sale", causal=False)
GAP_FEATURES_SQL = _feature_sql("gap", causal=False)
CAUSAL_QUANTITY_FEATURES_SQL = _feature_sql("sale", causal=True)
CAUSAL_GAP_FEATURES_SQL = _feature_sql("gap", causal=True)

FORECAST_HORIZON_SQL = f"""
WITH p AS ({PREPARED_SQL})
SELECT max(date) AS max_date, CAST(max(date) + INTERVAL 1 DAY AS DATE) AS next_day FROM p
"""

LAST_DELIVERY_DATES_SQL = f"""
WITH p AS ({PREPARED_SQL})
SELECT delivery_point_id, product_id, max(date) AS last_delivery_date FROM p GROUP BY 1, 2
"""


def _scoring_sql(kind: str) -> str:
    if kind == "sale":
        col, prefix, n = "sale", "lag_sales_", 7
        names = ("sales_differences_per_day", "mean_sales_7day", "std_sales_7day")
        cal = ("dayOfWeek, month, quarter, coalesce(se.code, (SELECT count(*) FROM dicts WHERE dictionary = 'season'))"
               " AS season, week_in_month, holidays, ")
        cal_src = f", (SELECT next_day AS date, {_CALENDAR.format(d='next_day')} FROM nd) c"
        season_join = "LEFT JOIN dicts se ON se.dictionary = 'season' AND se.label = c.season"
        val = "sale"
    else:
        col, prefix, n = "days_until_next_date", "lag_num_days_", 20
        names = ("num_days_differences_per_day", "mean_num_days_20day", "std_num_days_20day")
        cal, cal_src, season_join = "", "", ""
        val = "CAST(date_diff('day', lag(date) OVER (PARTITION BY delivery_point_id, product_id ORDER BY date), date) AS DOUBLE)"
    pivot = ",\n         ".join(f"max(CASE WHEN k = {i} THEN v END) AS {prefix}{i}" for i in range(1, _LAGS + 1))
    lag_cols = ", ".join(f"{prefix}{i}" for i in range(1, _LAGS + 1))
    return f"""
WITH p AS ({PREPARED_SQL}), yrs AS ({_YEARS}), {HOLIDAYS_OF_YEARS_SQL}, {_DICTS},
nd AS (SELECT CAST(max(date) + INTERVAL 1 DAY AS DATE) AS next_day FROM p),
v AS (SELECT delivery_point_id, product_id, date, {val} AS v FROM p),
r AS (SELECT *, row_number() OVER (PARTITION BY delivery_point_id, product_id ORDER BY date DESC) AS k FROM v),
s AS (
  SELECT delivery_point_id, product_id,
         {pivot},
         CAST(max(CASE WHEN k = 1 THEN v END) - max(CASE WHEN k = 2 THEN v END) AS DOUBLE) AS {names[0]},
         CASE WHEN count(v) FILTER (WHERE k <= {n}) = {n} THEN avg(v) FILTER (WHERE k <= {n}) END AS {names[1]},
         CASE WHEN count(v) FILTER (WHERE k <= {n}) = {n} THEN stddev_samp(v) FILTER (WHERE k <= {n}) END AS {names[2]}
  FROM r GROUP BY delivery_point_id, product_id
)
SELECT dp.code AS delivery_point_id, pr.code AS product_id, {cal}{lag_cols}, {names[0]}, {names[1]}, {names[2]}
FROM s {cal_src}
JOIN dicts dp ON dp.dictionary = 'delivery_point_id' AND dp.label = s.delivery_point_id
JOIN dicts pr ON pr.dictionary = 'product_id' AND pr.label = s.product_id
{season_join}
"""


QUANTITY_SCORING_ROWS_SQL = _scoring_sql("sale")
GAP_SCORING_ROWS_SQL = _scoring_sql("gap")
