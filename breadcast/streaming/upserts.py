"""Streaming jobs that keep daily tables current as event rows arrive.

Event files land in a folder in arrival order.  Each job reads them with
Structured Streaming and, for every micro-batch, applies the loading rules
against the catalog, sums the batch per key and writes these partial totals to
a folder named by the batch id.  A replayed batch after a restart rewrites its
own folder, so nothing is lost or counted twice.  Reading the table adds the
partial totals up.  The stream itself keeps no state, so late rows of any age
still count towards their own day and memory does not grow with the keys.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from breadcast.config import DEFAULT, ForecastConfig
from breadcast.functions.sales import clean_returns, net_sale, uplift
from breadcast.operators.loading import load_events
from breadcast.operators.preparation import PREPARED_COLUMNS, day_totals
from breadcast.sources.tables import EVENT_SCHEMA

DAY_KEY = ["delivery_point_id", "product_id", "date"]


def event_stream(spark: SparkSession, landing_dir: str, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Event rows of one table as they land in ``landing_dir``, tagged with ``source``."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir).withColumn("source", F.lit(source))


# How partial values of one key are put together; all others are added up.
MERGED_BY = {"category_description": F.max, "loaded_at": F.min}


def merge_totals(totals: DataFrame, key: list[str]) -> DataFrame:
    """Puts partial totals together: one row per key."""
    values = [c for c in totals.columns if c not in key]
    return totals.groupBy(*key).agg(*[MERGED_BY.get(c, F.sum)(c).alias(c) for c in values])


class TotalsLog:
    """A table kept as the partial totals of every batch, put together per key when read."""

    def __init__(self, path: str, key: list[str]):
        self.path = path.rstrip("/")
        self.key = key

    def write_batch(self, totals: DataFrame, batch_id: int) -> None:
        totals.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def current(self, spark: SparkSession) -> DataFrame:
        return merge_totals(spark.read.parquet(self.path).drop("batch_id"), self.key)


class BatchTable(Protocol):
    """A table that takes in the totals of one batch after the other, each once."""

    def write_batch(self, totals: DataFrame, batch_id: int) -> None: ...

    def current(self, spark: SparkSession) -> DataFrame: ...


@dataclass
class StreamJob:
    """A started streaming query and the table it maintains."""

    query: StreamingQuery
    table: BatchTable

    def run_available(self) -> None:
        self.query.processAllAvailable()

    def stop(self) -> None:
        self.query.stop()


def start_upserts(
    events: DataFrame, totals: Callable[[DataFrame], DataFrame], table: BatchTable, checkpoint_dir: str, name: str
) -> StreamJob:
    """Starts adding the ``totals`` of every arriving batch of ``events`` to ``table``."""
    query = (
        events.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, batch_id: table.write_batch(totals(batch), batch_id))
        .queryName(name)
        .start()
    )
    return StreamJob(query, table)


def _loaded(events: DataFrame, catalog: DataFrame, cfg: ForecastConfig) -> DataFrame:
    return load_events(events, catalog, cfg)


def daily_delivery_totals(deliveries: DataFrame, catalog: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Delivered total and row count per point, product and day."""
    return (
        _loaded(deliveries, catalog, cfg)
        .groupBy(*DAY_KEY)
        .agg(F.sum("quantity").alias("deliveries"), F.count(F.lit(1)).alias("event_rows"))
    )


def daily_series_totals(events: DataFrame, catalog: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Delivery and return totals per series day, from both event streams."""
    return day_totals(_loaded(events, catalog, cfg))


def with_net_sales(totals: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Adds cleaned returns and net sales to the totals of series days."""
    returns = clean_returns(F.col("raw_returns"), cfg)
    sold = net_sale(F.col("deliveries"), returns)
    return totals.withColumns(
        {
            "returns": returns,
            "sale": uplift(sold, F.col("category_description"), cfg),
            "sale_without_increase": sold,
        }
    )


def daily_series_view(days: DataFrame) -> DataFrame:
    """The daily series: all days with a delivery so far.  Other days wait for theirs, with the returns that came first."""
    return days.where(F.col("delivery_rows") > 0).select(*PREPARED_COLUMNS)


def category_day_totals(events: DataFrame, catalog: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Delivered and returned totals per category and day."""
    is_delivery = F.col("source") == "delivery"
    return (
        _loaded(events, catalog, cfg)
        .groupBy("category_description", "date")
        .agg(
            F.sum(F.when(is_delivery, F.col("quantity"))).alias("delivered"),
            F.sum(F.when(~is_delivery, F.col("quantity"))).alias("returned"),
        )
    )


def category_day_view(totals: DataFrame) -> DataFrame:
    return totals.select(
        "category_description",
        "date",
        F.coalesce("delivered", F.lit(0.0)).alias("delivered"),
        F.coalesce("returned", F.lit(0.0)).alias("returned"),
    )


def weekly_point_totals(deliveries: DataFrame, catalog: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Delivered totals per product, Monday-to-Sunday week of the delivery day, and point.

    Keeping the point in the key lets the weekly view count distinct points exactly.
    """
    return (
        _loaded(deliveries, catalog, cfg)
        .groupBy("product_id", F.date_trunc("week", F.col("date")).cast("date").alias("week_start"), "delivery_point_id")
        .agg(F.sum("quantity").alias("delivered"))
    )


def weekly_product_view(totals: DataFrame) -> DataFrame:
    return totals.groupBy("product_id", "week_start").agg(
        F.sum("delivered").alias("delivered"), F.count(F.lit(1)).alias("points")
    )


DEDUPE_KEY = ["source", "customer_id", "delivery_point_id", "date", "product_id", "quantity"]


def first_arrivals(events: DataFrame) -> DataFrame:
    """Each distinct event row (nulls equal) with its earliest ``loaded_at``."""
    return events.groupBy(*DEDUPE_KEY).agg(F.min("loaded_at").alias("loaded_at"))
