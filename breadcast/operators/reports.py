"""Waste and demand reports over the prepared series.

All of them are aggregations with map-side partial aggregation; top-k
reports use ``orderBy(...).limit(k)``, which Spark runs as a per-partition
top-k and a merge of k rows per partition, never a global sort.  Approximate
reports use Spark's sketches (HyperLogLog++ and the Greenwald-Khanna
quantile summary), whose memory does not grow with the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from breadcast.config import SERIES_KEY
from breadcast.functions.calendar import day_of_week, season
from breadcast.functions.sales import return_rate


def _rate_columns() -> list:
    delivered = F.sum("deliveries")
    sold = F.sum("sale_without_increase")
    return [delivered.alias("delivered"), sold.alias("sold")]


def _with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("return_rate", return_rate(F.col("delivered"), F.col("sold")))


def return_rate_total(days: DataFrame) -> DataFrame:
    return _with_rate(days.agg(*_rate_columns()))


def return_rate_by_product(days: DataFrame) -> DataFrame:
    return _with_rate(
        days.groupBy("product_id").agg(F.max("category_description").alias("category_description"), *_rate_columns())
    )


def return_rate_by_location(days: DataFrame) -> DataFrame:
    return _with_rate(
        days.groupBy("delivery_point_id").agg(F.count_distinct("product_id").alias("products"), *_rate_columns())
    )


def return_rate_by_category_month(days: DataFrame) -> DataFrame:
    return _with_rate(
        days.groupBy("category_description", F.trunc("date", "month").alias("month")).agg(*_rate_columns())
    )


def daily_surplus(days: DataFrame) -> DataFrame:
    return (
        days.groupBy("date")
        .agg(*_rate_columns(), F.count(F.lit(1)).alias("series"))
        .withColumn("surplus", F.col("delivered") - F.col("sold"))
        .select("date", "delivered", "sold", "surplus", "series")
    )


def average_daily_surplus(surplus: DataFrame) -> DataFrame:
    return surplus.agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("surplus").alias("average_surplus"),
        F.sum("surplus").alias("total_surplus"),
    )


def top_products_by_surplus(days: DataFrame, k: int = 10) -> DataFrame:
    per_product = days.groupBy("product_id").agg(
        F.sum(F.col("deliveries") - F.col("sale_without_increase")).alias("surplus"),
        F.sum("deliveries").alias("delivered"),
    )
    return _ranked(per_product, [F.col("surplus").desc(), F.col("product_id").asc()], k).select(
        "rank", "product_id", "surplus", "delivered"
    )


def top_locations_by_return_rate(by_location: DataFrame, k: int = 20, min_delivered: float = 1000.0) -> DataFrame:
    eligible = by_location.where(F.col("delivered") >= min_delivered)
    return _ranked(
        eligible, [F.col("return_rate").desc_nulls_last(), F.col("delivery_point_id").asc()], k
    ).select("rank", "delivery_point_id", "delivered", "sold", "return_rate")


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1 (a distributed top-k, then k rows ranked)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def product_reach_by_month(daily: DataFrame) -> DataFrame:
    return daily.groupBy("product_id", F.trunc("date", "month").alias("month")).agg(
        F.count_distinct("delivery_point_id").alias("points"),
        F.count(F.lit(1)).alias("delivery_days"),
        F.sum("deliveries").alias("delivered"),
    )


def delivery_spells(daily: DataFrame, gap_days: int = 14) -> DataFrame:
    """Runs of delivery days per series separated by breaks longer than ``gap_days``."""
    w = Window.partitionBy(*SERIES_KEY).orderBy("date")
    starts = F.coalesce((F.datediff("date", F.lag("date").over(w)) > gap_days).cast("int"), F.lit(1))
    spells = daily.withColumn("_start", starts).withColumn(
        "_spell", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return spells.groupBy(*SERIES_KEY, "_spell").agg(
        F.min("date").alias("spell_start"),
        F.max("date").alias("spell_end"),
        F.count(F.lit(1)).alias("delivery_days"),
        F.sum("deliveries").alias("delivered"),
    ).drop("_spell")


def series_activity_profile(days_with_gaps: DataFrame) -> DataFrame:
    return days_with_gaps.groupBy(*SERIES_KEY).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("delivery_days"),
        F.avg("days_until_next_date").alias("mean_gap"),
        F.max("days_until_next_date").cast("int").alias("max_gap"),
        F.avg("sale_without_increase").alias("mean_sold"),
        F.sum("deliveries").alias("total_delivered"),
    )


def weekday_profile(days: DataFrame) -> DataFrame:
    return days.groupBy("product_id", day_of_week(F.col("date")).alias("dayOfWeek")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("deliveries").alias("mean_delivered"),
        F.avg("sale_without_increase").alias("mean_sold"),
    )


def seasonal_profile(days: DataFrame) -> DataFrame:
    return _with_rate(
        days.groupBy("category_description", season(F.col("date")).alias("season")).agg(
            F.count(F.lit(1)).alias("rows"), *_rate_columns()
        )
    )


def holiday_effect(days: DataFrame, holidays: DataFrame) -> DataFrame:
    flagged = F.broadcast(holidays.select(F.col("date").alias("_h"), F.lit(1).alias("_f")))
    marked = days.join(flagged, days["date"] == flagged["_h"], "left").withColumn(
        "holidays", F.coalesce(F.col("_f"), F.lit(0))
    )
    return marked.groupBy("category_description", "holidays").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("date").alias("days"),
        F.avg("deliveries").alias("mean_delivered"),
        F.avg("sale_without_increase").alias("mean_sold"),
    )


def approx_locations_per_product(deliveries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct points per product estimated with HyperLogLog++ (relative standard deviation ``rsd``)."""
    return deliveries.groupBy("product_id").agg(
        F.approx_count_distinct("delivery_point_id", rsd).alias("points"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_quantiles(df: DataFrame, key: str, value: str, probabilities, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ``value`` per ``key``: rank error at most ``1 / accuracy`` of the rows."""
    return df.groupBy(key).agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, list(probabilities), accuracy).alias("q"),
    )


def approx_daily_quantity_quantiles(daily: DataFrame) -> DataFrame:
    q = approx_quantiles(daily, "product_id", "deliveries", (0.5, 0.9, 0.99))
    return q.select(
        "product_id",
        F.col("n").alias("days"),
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_median_gap_by_product(days_with_gaps: DataFrame) -> DataFrame:
    gaps = days_with_gaps.where(F.col("days_until_next_date").isNotNull())
    q = approx_quantiles(gaps, "product_id", "days_until_next_date", (0.5,))
    return q.select("product_id", F.col("n").alias("gaps"), F.col("q")[0].cast("int").alias("median_gap"))


def sellout_rate_by_product(days: DataFrame) -> DataFrame:
    """Share of a product's delivery days on which nothing came back (a possible shortfall).

    The counterpart of the return rate: the safety uplift trades returns against
    days on which a shop may have run out.
    """
    sold_out = F.coalesce("raw_returns", F.lit(0.0)) == 0
    return days.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("delivery_days"),
        F.count(F.when(sold_out, 1)).alias("sellout_days"),
    ).withColumn("sellout_rate", F.lit(100.0) * F.col("sellout_days") / F.col("delivery_days"))
