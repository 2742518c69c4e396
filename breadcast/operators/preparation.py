"""Daily series: delivered and returned totals per point, product and day, and net sales.

Plan shape: deliveries and returns are summed in one aggregation per (point,
product, day) with map-side partial sums, so the shuffle carries at most one
row per key and map task and no join is needed to match them.  The frequency
rule counts days per series with a window partitioned by the series key, and
the feature windows downstream reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from breadcast.config import DEFAULT, SERIES_KEY, ForecastConfig
from breadcast.functions.sales import clean_returns, net_sale, uplift
from breadcast.operators.ordering import global_row_number

DAY_KEY = [*SERIES_KEY, "date"]

PREPARED_COLUMNS = (
    "delivery_point_id",
    "product_id",
    "date",
    "deliveries",
    "returns",
    "sale",
    "sale_without_increase",
)


def daily_totals(loaded: DataFrame, source: str, value_name: str) -> DataFrame:
    """Sum of quantity and number of rows per series and day, for one source."""
    return (
        loaded.where(F.col("source") == source)
        .groupBy(*DAY_KEY)
        .agg(
            F.sum("quantity").alias(value_name),
            F.count(F.lit(1)).alias("event_rows"),
            F.max("category_description").alias("category_description"),
        )
    )


def daily_deliveries(loaded: DataFrame) -> DataFrame:
    return daily_totals(loaded, "delivery", "deliveries")


def daily_returns(loaded: DataFrame) -> DataFrame:
    return daily_totals(loaded, "return", "returns")


def unmatched_returns(loaded: DataFrame) -> DataFrame:
    """Daily return totals with no delivery total on the same series and day."""
    return daily_returns(loaded).join(daily_deliveries(loaded).select(*DAY_KEY), DAY_KEY, "left_anti")


def series_counts(loaded: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Delivery days per series, first and last day, and whether the series is forecast."""
    return (
        daily_deliveries(loaded)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count(F.lit(1)).alias("delivery_days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .withColumn("kept", F.col("delivery_days") > cfg.min_series_days)
    )


def day_totals(loaded: DataFrame) -> DataFrame:
    """Delivered and returned totals of every series and day, from one pass over both sources.

    A product has one category, so grouping by it too changes no group.  A maximum of texts would make Spark sort all events.
    """
    is_delivery = F.col("source") == "delivery"
    return loaded.groupBy(*DAY_KEY, "category_description").agg(
        F.sum(F.when(is_delivery, F.col("quantity"))).alias("deliveries"),
        F.count(F.when(is_delivery, 1)).alias("delivery_rows"),
        F.sum(F.when(~is_delivery, F.col("quantity"))).alias("raw_returns"),
    )


def series_days(loaded: DataFrame, cfg: ForecastConfig = DEFAULT, frequent_only: bool = True) -> DataFrame:
    """Every delivery day of the series with its same-day return total and net sales.

    Columns: the prepared columns plus ``category_description`` and ``raw_returns``
    (the uncleaned same-day return total, null when none).  With ``frequent_only``
    only series with more than ``cfg.min_series_days`` delivery days remain.
    """
    days = day_totals(loaded).where(F.col("delivery_rows") > 0).drop("delivery_rows")
    if frequent_only:
        per_series = F.count(F.lit(1)).over(Window.partitionBy(*SERIES_KEY))
        days = days.withColumn("_days", per_series).where(F.col("_days") > cfg.min_series_days).drop("_days")
    return with_net_sales(days, cfg)


def with_net_sales(days: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Cleaned returns, net sales and their uplift for days with ``deliveries`` and ``raw_returns``."""
    returns_clean = clean_returns(F.col("raw_returns"), cfg)
    sold = net_sale(F.col("deliveries"), returns_clean)
    return days.select(
        *DAY_KEY,
        "deliveries",
        returns_clean.alias("returns"),
        uplift(sold, F.col("category_description"), cfg).alias("sale"),
        sold.alias("sale_without_increase"),
        "category_description",
        "raw_returns",
    )


def prepare_series(loaded: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """The prepared table: one row per delivery day of every frequent series."""
    return series_days(loaded, cfg).select(*PREPARED_COLUMNS)


def credit_late_returns(
    loaded: DataFrame, days: int = 1, cfg: ForecastConfig = DEFAULT, tasks: int | None = None
) -> DataFrame:
    """Delivery days of frequent series, with return totals dated up to ``days`` later credited to them.

    A return total is late when its series has no delivery on its day; it goes to the latest delivery before.
    Columns: those of ``day_totals`` that ``with_net_sales`` reads, with ``raw_returns`` corrected, and its parts
    ``same_day_returns`` and ``late_returns`` (null where there are none).  A series has one row per day at most,
    so the window over it is bounded, and the last grouping needs no further shuffle.  ``tasks`` sets how many tasks share
    the series: sort, window and grouping hold a task's rows at the same time, so large tables need many.
    """
    series, delivered = Window.partitionBy(*SERIES_KEY), F.col("delivery_rows") > 0
    by_day = day_totals(loaded)
    totals = (by_day.repartition(tasks, *SERIES_KEY) if tasks else by_day).select(
        "*",
        F.count(F.when(delivered, 1)).over(series).alias("_days"),
        F.last(F.when(delivered, F.col("date")), ignorenulls=True).over(series.orderBy("date")).alias("_delivered_on"),
    )
    counted = totals.where((F.col("_days") > cfg.min_series_days) & (delivered | (F.datediff("date", "_delivered_on") <= days)))
    credited = counted.groupBy(*SERIES_KEY, F.col("_delivered_on").alias("date"), "category_description").agg(
        F.max(F.when(delivered, F.col("deliveries"))).alias("deliveries"),
        F.sum(F.when(delivered, F.col("raw_returns"))).alias("same_day_returns"),
        F.sum(F.when(~delivered, F.col("raw_returns"))).alias("late_returns"),
    )
    both = F.col("same_day_returns") + F.col("late_returns")
    return credited.withColumn("raw_returns", F.coalesce(both, "same_day_returns", "late_returns"))


def late_return_effect(credited: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """The days of ``credit_late_returns`` that were credited something, with net sales before and after."""
    own = F.coalesce("same_day_returns", F.lit(0.0))
    sold = lambda returns: net_sale(F.col("deliveries"), clean_returns(returns, cfg))
    return credited.where(F.col("late_returns").isNotNull()).select(
        *DAY_KEY, "deliveries", own.alias("same_day_returns"), "late_returns",
        sold(own).alias("sold_before"), sold(own + F.col("late_returns")).alias("sold_after"),
    )


def net_sales_case(raw_returns, deliveries):
    return (
        F.when(raw_returns.isNull(), "no_return")
        .when(raw_returns < 1, "below_one")
        .when(raw_returns < deliveries, "partial")
        .when(raw_returns == deliveries, "equal")
        .otherwise("exceeds")
    )


NET_SALES_CASES = ("no_return", "below_one", "partial", "equal", "exceeds")


def net_sales_cases(days: DataFrame) -> DataFrame:
    """Prepared rows per branch of the net-sales rule; every branch is listed, empty ones with 0."""
    counts = days.groupBy(net_sales_case(F.col("raw_returns"), F.col("deliveries")).alias("net_sales_case")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    spark = days.sparkSession
    cases = spark.createDataFrame([(c,) for c in NET_SALES_CASES], "net_sales_case string")
    return cases.join(counts, "net_sales_case", "left").select(
        "net_sales_case", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )


def number_series(prepared: DataFrame) -> DataFrame:
    """Adds ``position``: the row's place, from 0 without gaps, in order of point, product and date.

    A table's files and a reader's tasks come in any order, so this column is what keeps the order.
    """
    return global_row_number(prepared, DAY_KEY, "position").select("position", *prepared.columns)


def suspicious_quantities(loaded: DataFrame, factor: float = 10.0, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Days on which a forecast series was delivered more than ``factor`` times its median day.

    The median is exact; it and the frequency rule share one window over the series, which
    holds one row per day at most.  Series with a median of zero or less have no usual level.
    """
    series = Window.partitionBy(*SERIES_KEY)
    days = daily_deliveries(loaded).select(
        "*", F.count(F.lit(1)).over(series).alias("_days"), F.median("deliveries").over(series).alias("median_deliveries")
    )
    usual = (F.col("_days") > cfg.min_series_days) & (F.col("median_deliveries") > 0)
    return days.where(usual & (F.col("deliveries") > factor * F.col("median_deliveries"))).select(
        *DAY_KEY, "deliveries", "median_deliveries", "event_rows"
    )
