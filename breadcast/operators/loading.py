"""Loading the event tables: catalog attachment, validation and data-quality reports.

Every event row gets exactly one verdict - the first rule it breaks, or
'kept' - so the loaded table and the quarantine of rejected rows partition
the input.  The catalog is reduced to one row per code before the join; a
code listed twice is rejected with all its events instead of duplicating
them.  The catalog is a dimension table: after the reduction it is small and
the planner broadcasts it by its measured size.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breadcast.config import DEFAULT, ForecastConfig
from breadcast.functions.calendar import event_day
from breadcast.sources.tables import EVENT_COLUMNS

# Verdicts in the order they are tested.
REASONS = (
    "null_field",
    "bad_date",
    "unknown_product",
    "repeated_code",
    "incomplete_product",
    "other_category",
    "kept",
)


def catalog_by_code(catalog: DataFrame) -> DataFrame:
    """One row per catalog code: how often it is listed and, when listed once, its name and category."""
    return catalog.groupBy("procut_code").agg(
        F.count(F.lit(1)).alias("listings"),
        F.first("product_name").alias("product_name"),
        F.first("category_description").alias("category_description"),
    )


def load_verdict(cfg: ForecastConfig = DEFAULT) -> Column:
    """The first rule an event row (joined to ``catalog_by_code``) breaks, or 'kept'."""
    any_null = None
    for c in EVENT_COLUMNS:
        any_null = F.col(c).isNull() if any_null is None else any_null | F.col(c).isNull()
    return (
        F.when(any_null, "null_field")
        .when(F.col("day").isNull(), "bad_date")
        .when(F.col("listings").isNull(), "unknown_product")
        .when(F.col("listings") > 1, "repeated_code")
        .when(F.col("product_name").isNull() | F.col("category_description").isNull(), "incomplete_product")
        .when(~F.col("category_description").isin(*cfg.categories), "other_category")
        .otherwise("kept")
    )


def judge_events(events: DataFrame, catalog: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Event rows (with ``source``) plus ``day``, catalog fields and ``reason``."""
    codes = catalog_by_code(catalog)
    joined = events.withColumn("day", event_day("date")).join(
        codes, events["product_id"] == codes["procut_code"], "left"
    )
    return joined.withColumn("reason", load_verdict(cfg)).drop("procut_code")


def forecast_products(catalog: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Catalog codes whose events are loaded: listed once, complete and in a forecast category."""
    return (
        catalog_by_code(catalog)
        .where((F.col("listings") == 1) & F.col("product_name").isNotNull())
        .where(F.col("category_description").isin(*cfg.categories))
        .drop("listings")
    )


def load_events(events: DataFrame, catalog: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Event rows that pass every rule, with product name and category attached.

    ``date`` becomes the calendar day; IDs stay as untrimmed text; repeated rows stay.
    The rules stand here as filters that reach the scan and an inner join, so rows
    that break one are dropped before any is joined; ``judge_events`` names the rule.
    """
    complete = reduce(and_, (F.col(c).isNotNull() for c in EVENT_COLUMNS))
    dated = events.where(complete).withColumn("day", event_day("date")).where(F.col("day").isNotNull())
    return (
        dated.join(forecast_products(catalog, cfg), F.col("product_id") == F.col("procut_code"))
        .select(
            "source",
            "customer_id",
            "delivery_point_id",
            F.col("day").alias("date"),
            "product_id",
            "quantity",
            "product_name",
            "category_description",
            "loaded_at",
        )
    )


def quarantined_events(events: DataFrame, catalog: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Event rows the loader rejects, as they arrived, with the reason."""
    cols = ["source", *EVENT_COLUMNS, "loaded_at", "reason"]
    return judge_events(events, catalog, cfg).where(F.col("reason") != "kept").select(*cols)


def load_quality_report(events: DataFrame, catalog: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Rows per source and verdict; per source the counts add up to the input rows."""
    return judge_events(events, catalog, cfg).groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rows"))


def catalog_duplicates(catalog: DataFrame) -> DataFrame:
    """Codes listed more than once, with how many names and categories the listings disagree on."""
    return (
        catalog.groupBy("procut_code")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_distinct("product_name").alias("names"),
            F.count_distinct("category_description").alias("categories"),
        )
        .where(F.col("listings") > 1)
    )


def unknown_products(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Product codes of event rows that the catalog does not list, per source."""
    codes = catalog.select(F.col("procut_code").alias("product_id")).distinct()
    return (
        events.where(F.col("product_id").isNotNull())
        .join(codes, "product_id", "left_anti")
        .groupBy("source", "product_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("quantity").alias("quantity"))
    )


def repeated_event_rows(events: DataFrame) -> DataFrame:
    """Groups of identical event rows (nulls equal) with more than one row, and in how many loads they came."""
    return (
        events.groupBy("source", *EVENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("loaded_at").alias("loads"))
        .where(F.col("copies") > 1)
    )


def canonical_point(point: Column) -> Column:
    """Point text without surrounding white space and leading zeros ('0' when nothing is left)."""
    bare = F.regexp_replace(F.regexp_replace(point, r"^\s+|\s+$", ""), r"^0+", "")
    return F.when(bare == "", F.lit("0")).otherwise(bare)


def ambiguous_delivery_point_ids(events: DataFrame) -> DataFrame:
    """Point texts whose canonical form is shared with another text, with their row counts."""
    per_text = (
        events.where(F.col("delivery_point_id").isNotNull())
        .groupBy("delivery_point_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("canonical", canonical_point(F.col("delivery_point_id")))
    )
    texts = F.count(F.lit(1)).over(Window.partitionBy("canonical"))
    return (
        per_text.withColumn("_texts", texts)
        .where(F.col("_texts") >= 2)
        .select("canonical", "delivery_point_id", "rows")
    )


def lateness_bucket(days: Column) -> Column:
    return (
        F.when(days.isNull(), "unknown")
        .when(days < 0, "early")
        .when(days <= 1, "0-1")
        .when(days <= 7, "2-7")
        .when(days <= 30, "8-30")
        .otherwise("31+")
    )


def late_arrivals(events: DataFrame) -> DataFrame:
    """Rows per source and lateness bucket (calendar days from the event day to its load)."""
    days = F.datediff(F.to_date("loaded_at"), event_day("date"))
    return events.groupBy("source", lateness_bucket(days).alias("lateness")).agg(F.count(F.lit(1)).alias("rows"))


def points_with_several_accounts(deliveries: DataFrame) -> DataFrame:
    """Delivery points billed to two or more accounts, with the account that has most rows."""
    per_account = (
        deliveries.where(F.col("delivery_point_id").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("delivery_point_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_account.groupBy("delivery_point_id")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.sum("n").alias("rows"),
            F.min_by("customer_id", F.struct(-F.col("n"), F.col("customer_id"))).alias("main_account"),
        )
        .where(F.col("accounts") >= 2)
    )
