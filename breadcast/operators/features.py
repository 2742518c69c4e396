"""Feature tables of the two models, their scoring rows and the forecast horizon.

Every window is partitioned by the series key and ordered by date, and all
lags and rolling statistics of a table are one ``select``, so Spark plans one
exchange and one sort per table.  A series spans at most one row per day, so
a window partition is bounded by the calendar, not by data volume.

Rolling statistics count rows, not days, and are defined only when the frame
holds its full number of non-null values.  In the default mode the
difference, mean and deviation include the current row (and so the label);
``causal=True`` uses only earlier rows, which is what a scoring row can see.

Scoring rows are built by appending one row per series dated the forecast
day and computing the causal features for it with the very same windows, so
a scoring row equals the training row the series would get next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breadcast.config import DEFAULT, SERIES_KEY, ForecastConfig
from breadcast.functions.calendar import calendar_columns
from breadcast.operators.dictionaries import encode
from breadcast.operators.onerow import attach

CALENDAR_COLUMNS = ("dayOfWeek", "month", "quarter", "season", "week_in_month", "holidays")


def sale_lag_names(cfg: ForecastConfig = DEFAULT) -> list[str]:
    return [f"lag_sales_{i}" for i in range(1, cfg.lags + 1)]


def gap_lag_names(cfg: ForecastConfig = DEFAULT) -> list[str]:
    return [f"lag_num_days_{i}" for i in range(1, cfg.lags + 1)]


SALE_STATS = ("sales_differences_per_day", "mean_sales_7day", "std_sales_7day")
GAP_STATS = ("num_days_differences_per_day", "mean_num_days_20day", "std_num_days_20day")


def quantity_feature_names(cfg: ForecastConfig = DEFAULT) -> list[str]:
    """The 41 model inputs of the quantity model, in order."""
    return ["delivery_point_id", "product_id", *CALENDAR_COLUMNS, *sale_lag_names(cfg), *SALE_STATS]


def gap_feature_names(cfg: ForecastConfig = DEFAULT) -> list[str]:
    """The 35 model inputs of the gap model, in order."""
    return ["delivery_point_id", "product_id", *gap_lag_names(cfg), *GAP_STATS]


def _series_window() -> Window:
    return Window.partitionBy(*SERIES_KEY).orderBy("date")


def _full(value: Column, column: str, lo: int, hi: int, n: int) -> Column:
    """``value`` over the rows frame [lo, hi], null unless the frame holds ``n`` non-null values."""
    frame = _series_window().rowsBetween(lo, hi)
    return F.when(F.count(column).over(frame) == n, value.over(frame))


def _rolling(column: str, n: int, causal: bool) -> tuple[Column, Column, Column]:
    """Difference, rolling mean and rolling sample deviation of ``column``."""
    w = _series_window()
    lo, hi = (-n, -1) if causal else (-(n - 1), 0)
    if causal:
        diff = F.lag(column, 1).over(w) - F.lag(column, 2).over(w)
    else:
        diff = F.col(column) - F.lag(column, 1).over(w)
    mean = _full(F.avg(column), column, lo, hi, n)
    std = _full(F.stddev_samp(column), column, lo, hi, n)
    return diff.cast("double"), mean, std


def with_gaps(prepared: DataFrame) -> DataFrame:
    """Adds ``days_until_next_date``: days since the series' previous row (null on its first)."""
    return prepared.withColumn("days_until_next_date", F.datediff("date", F.lag("date", 1).over(_series_window())))


def with_calendar(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Adds the six calendar columns of ``date`` (season as text; holidays 1 or 0)."""
    flagged = F.broadcast(holidays.select(F.col("date").alias("_hday"), F.lit(1).alias("_hflag")))
    cal = calendar_columns(F.col("date"))
    out = df.join(flagged, df["date"] == flagged["_hday"], "left")
    return out.select(
        *df.columns,
        *[cal[c].alias(c) for c in CALENDAR_COLUMNS if c != "holidays"],
        F.coalesce(F.col("_hflag"), F.lit(0)).alias("holidays"),
    )


def with_scoring_rows(prepared: DataFrame, horizon: DataFrame) -> DataFrame:
    """Prepared rows plus one row per series dated ``next_day`` (``scoring`` = true), values null."""
    series = attach(prepared.select(*SERIES_KEY).distinct(), horizon.select("next_day"))
    nxt = series.select(
        *SERIES_KEY,
        F.col("next_day").alias("date"),
        *[F.lit(None).cast(prepared.schema[c].dataType).alias(c) for c in prepared.columns if c not in (*SERIES_KEY, "date")],
    )
    return prepared.withColumn("scoring", F.lit(False)).unionByName(nxt.withColumn("scoring", F.lit(True)))


def quantity_columns(df: DataFrame, cfg: ForecastConfig = DEFAULT, causal: bool = False) -> DataFrame:
    """Adds the sale lags, difference, mean and deviation."""
    w = _series_window()
    diff, mean, std = _rolling("sale", cfg.sales_window, causal)
    lags = [F.lag("sale", i).over(w).alias(name) for i, name in enumerate(sale_lag_names(cfg), 1)]
    return df.select("*", *lags, diff.alias(SALE_STATS[0]), mean.alias(SALE_STATS[1]), std.alias(SALE_STATS[2]))


def gap_columns(df: DataFrame, cfg: ForecastConfig = DEFAULT, causal: bool = False) -> DataFrame:
    """Adds the gap lags, difference, mean and deviation (the gap taken as a double)."""
    w = _series_window()
    gap = "_gap"
    diff, mean, std = _rolling(gap, cfg.gap_window, causal)
    lags = [F.lag(gap, i).over(w).alias(name) for i, name in enumerate(gap_lag_names(cfg), 1)]
    src = df.withColumn(gap, F.col("days_until_next_date").cast("double"))
    out = src.select("*", *lags, diff.alias(GAP_STATS[0]), mean.alias(GAP_STATS[1]), std.alias(GAP_STATS[2]))
    return out.drop(gap)


QUANTITY_LEADING = (
    "delivery_point_id",
    "product_id",
    "date",
    "deliveries",
    "returns",
    "sale",
    "sale_without_increase",
    "days_until_next_date",
    *CALENDAR_COLUMNS,
)
GAP_LEADING = tuple(c for c in QUANTITY_LEADING if c != "deliveries")


def _complete(cols: list[str]) -> Column:
    """True when no column of the row is null (the warm-up rows of a series fail it).

    One expression over all columns, so the optimizer does not derive a separate
    null constraint for each of the dozens of window outputs.
    """
    return F.size(F.filter(F.array(*[F.col(c).isNull() for c in cols]), lambda x: x)) == 0


def common_features(prepared: DataFrame, horizon: DataFrame, holidays: DataFrame) -> DataFrame:
    """Prepared rows plus each series' scoring row, with gaps and the calendar (labels as text).

    Windows only look back, so the appended scoring row changes no value of the
    rows before it: one frame serves the training tables (``scoring`` false) and
    the scoring rows.  This is where the plan forks, so callers persist it.
    """
    return with_calendar(with_gaps(with_scoring_rows(prepared, horizon)), holidays)


def quantity_features(
    common: DataFrame, dictionaries: DataFrame, cfg: ForecastConfig = DEFAULT, causal: bool = False
) -> DataFrame:
    """The quantity feature table: complete history rows only, labels coded."""
    cols = [*QUANTITY_LEADING, *sale_lag_names(cfg), *SALE_STATS]
    table = quantity_columns(common.where(~F.col("scoring")), cfg, causal).select(*cols).where(_complete(cols))
    return encode(table, dictionaries)


def gap_features(
    common: DataFrame, dictionaries: DataFrame, cfg: ForecastConfig = DEFAULT, causal: bool = False
) -> DataFrame:
    """The gap feature table: complete history rows only, labels coded, without deliveries."""
    cols = [*GAP_LEADING, *gap_lag_names(cfg), *GAP_STATS]
    table = gap_columns(common.where(~F.col("scoring")), cfg, causal).select(*cols).where(_complete(cols))
    return encode(table, dictionaries)


def latest_rows(common: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Each series' scoring row and the rows before it that its causal features read.

    The dozens of lags and rolling statistics then run over these few rows instead of the whole history.
    """
    read = max(cfg.lags, cfg.sales_window, cfg.gap_window, 2)
    place, rows = F.row_number().over(_series_window()), F.count(F.lit(1)).over(Window.partitionBy(*SERIES_KEY))
    return common.withColumn("_later", rows - place).where(F.col("_later") <= read).drop("_later")


def quantity_scoring_rows(common: DataFrame, dictionaries: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """One quantity-model input row per series for ``next_day``: the causal features of its scoring row.

    A season of ``next_day`` that the history never had gets the dictionary's size as code.
    """
    cols = ["delivery_point_id", "product_id", *CALENDAR_COLUMNS, *sale_lag_names(cfg), *SALE_STATS]
    feats = quantity_columns(latest_rows(common, cfg), cfg, causal=True).where(F.col("scoring")).select(*cols)
    return encode(feats, dictionaries, unseen_as_size=True)


def gap_scoring_rows(common: DataFrame, dictionaries: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """One gap-model input row per series: the causal gap features of its scoring row."""
    cols = ["delivery_point_id", "product_id", *gap_lag_names(cfg), *GAP_STATS]
    feats = gap_columns(latest_rows(common, cfg), cfg, causal=True).where(F.col("scoring")).select(*cols)
    return encode(feats, dictionaries, columns=("product_id", "delivery_point_id"))


def forecast_horizon(prepared: DataFrame) -> DataFrame:
    """One row: the latest prepared date (``max_date``) and the day after (``next_day``)."""
    return prepared.agg(F.max("date").alias("max_date")).select(
        "max_date", F.date_add("max_date", 1).alias("next_day")
    )


def last_delivery_dates(prepared: DataFrame) -> DataFrame:
    return prepared.groupBy(*SERIES_KEY).agg(F.max("date").alias("last_delivery_date"))


def scoring_frame(common: DataFrame, dictionaries: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Per series: its scoring row with both causal feature sets, coded, plus what the forecast needs.

    Extra columns: ``delivery_point_text`` and ``product_text`` (the original key texts)
    and ``last_delivery_date`` (the date of the series' latest history row).  Both
    feature sets come from one windowed pass over the common frame.
    """
    w = _series_window()
    both = gap_columns(quantity_columns(latest_rows(common, cfg), cfg, causal=True), cfg, causal=True)
    rows = (
        both.withColumn("last_delivery_date", F.lag("date", 1).over(w))
        .where(F.col("scoring"))
        .withColumn("delivery_point_text", F.col("delivery_point_id"))
        .withColumn("product_text", F.col("product_id"))
    )
    return encode(rows, dictionaries, unseen_as_size=True)
