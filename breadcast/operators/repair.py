"""Repairing the event tables: one text per shop, readable dates, no repeated deliveries of a row.

The order system writes some shops in several ways, some dates with dots, and sends rows again in later
loads.  Repaired rows have the layout of the event tables, with ``date`` as a calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breadcast.functions.calendar import event_day
from breadcast.operators.loading import ambiguous_delivery_point_ids
from breadcast.sources.tables import EVENT_COLUMNS


def readable_day(date: str) -> Column:
    """The day in the first ten characters, written yyyy-MM-dd or dd.MM.yyyy; null when they hold neither."""
    start = F.substring(date, 1, 10)
    dotted = F.when(start.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"), F.try_to_date(start, "dd.MM.yyyy"))
    return F.coalesce(event_day(date), dotted)


def usual_point_texts(events: DataFrame) -> DataFrame:
    """``delivery_point_id, usual``: for shops written in several ways, the text with most rows (the smallest of equals)."""
    texts = ambiguous_delivery_point_ids(events)
    usual = texts.groupBy("canonical").agg(F.min(F.struct(-F.col("rows"), "delivery_point_id")).alias("_first"))
    return texts.join(usual, "canonical").select("delivery_point_id", F.col("_first.delivery_point_id").alias("usual"))


def judge_repeats(events: DataFrame) -> DataFrame:
    """Repaired rows, each with ``stays``: false for exact copies and for rows sent again on a later day.

    Equal rows of the first day stay when they came in different loads: a shop can get the same drop twice.
    Rows without a load time count as the latest.
    """
    repaired = events.join(usual_point_texts(events), "delivery_point_id", "left").select(
        "source", "customer_id", F.coalesce("usual", "delivery_point_id").alias("delivery_point_id"),
        readable_day("date").alias("date"), "product_id", "quantity", "loaded_at",
    )
    equal_rows = Window.partitionBy("source", *EVENT_COLUMNS).orderBy(F.col("loaded_at").asc_nulls_last())
    first_day = F.to_date(F.first("loaded_at").over(equal_rows))
    copy = (F.row_number().over(equal_rows) > 1) & F.lag("loaded_at").over(equal_rows).eqNullSafe(F.col("loaded_at"))
    return repaired.withColumn("stays", ~copy & F.to_date("loaded_at").eqNullSafe(first_day))
