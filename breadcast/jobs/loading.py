"""Loading jobs and the data-quality reports of the raw event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breadcast.jobs.inputs import CATALOG_CODES_SQL, EVENT_DAY_SQL, EVENTS_SQL, JUDGED_EVENTS_SQL, LOADED_EVENTS_SQL
from breadcast.operators import loading as ops
from breadcast.operators.ordering import running_max_before
from breadcast.operators.repair import judge_repeats
from breadcast.functions.calendar import event_day
from breadcast.session import job_folder, stored
from breadcast.sources.tables import (
    EVENT_SCHEMA, SOURCE_OF_TABLE, read_catalog, read_deliveries, read_events, table_path,
)


def load_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event rows that pass the loading rules, with product name and category.

    A new job folder receives them as ``events``, the rejected rows with their reason as
    ``quarantine`` and the catalog codes rejected as repeated as ``repeated_codes``.
    """
    events, catalog, folder = read_events(spark, tables_dir), read_catalog(spark, tables_dir), job_folder(spark, "load")
    stored(ops.quarantined_events(events, catalog), f"{folder}/quarantine")
    stored(ops.catalog_duplicates(catalog), f"{folder}/repeated_codes")
    return stored(ops.load_events(events, catalog), f"{folder}/events")


LOAD_EVENTS_SQL = LOADED_EVENTS_SQL


def load_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input rows per source and loading verdict."""
    return ops.load_quality_report(read_events(spark, tables_dir), read_catalog(spark, tables_dir))


LOAD_QUALITY_REPORT_SQL = f"""
SELECT source, reason, count(*) AS rows FROM ({JUDGED_EVENTS_SQL}) j GROUP BY source, reason
"""


def catalog_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog codes listed more than once."""
    return ops.catalog_duplicates(read_catalog(spark, tables_dir))


CATALOG_DUPLICATES_SQL = """
SELECT procut_code, count(*) AS listings, count(DISTINCT product_name) AS names,
       count(DISTINCT category_description) AS categories
FROM products_category GROUP BY procut_code HAVING count(*) > 1
"""


def unknown_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event product codes missing from the catalog."""
    return ops.unknown_products(read_events(spark, tables_dir), read_catalog(spark, tables_dir))


UNKNOWN_PRODUCTS_SQL = f"""
SELECT source, product_id, count(*) AS rows, sum(quantity) AS quantity
FROM ({EVENTS_SQL}) e
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT procut_code FROM ({CATALOG_CODES_SQL}) c)
GROUP BY source, product_id
"""


def repeated_event_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event rows that arrived more than once."""
    return ops.repeated_event_rows(read_events(spark, tables_dir))


REPEATED_EVENT_ROWS_SQL = f"""
SELECT source, customer_id, delivery_point_id, date, product_id, quantity,
       count(*) AS copies, count(DISTINCT loaded_at) AS loads
FROM ({EVENTS_SQL}) e
GROUP BY source, customer_id, delivery_point_id, date, product_id, quantity
HAVING count(*) > 1
"""


def ambiguous_delivery_point_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point texts that differ only by leading zeros or surrounding white space."""
    return ops.ambiguous_delivery_point_ids(read_events(spark, tables_dir))


AMBIGUOUS_DELIVERY_POINT_IDS_SQL = f"""
WITH t AS (
  SELECT delivery_point_id, count(*) AS rows FROM ({EVENTS_SQL}) e
  WHERE delivery_point_id IS NOT NULL GROUP BY delivery_point_id
), c AS (
  SELECT delivery_point_id, rows,
         CASE WHEN regexp_replace(regexp_replace(delivery_point_id, '^\\s+|\\s+$', '', 'g'), '^0+', '') = '' THEN '0'
              ELSE regexp_replace(regexp_replace(delivery_point_id, '^\\s+|\\s+$', '', 'g'), '^0+', '') END AS canonical
  FROM t
)
SELECT canonical, delivery_point_id, rows FROM c
WHERE canonical IN (SELECT canonical FROM c GROUP BY canonical HAVING count(*) >= 2)
"""


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per source and lateness bucket."""
    return ops.late_arrivals(read_events(spark, tables_dir))


LATE_ARRIVALS_SQL = f"""
WITH l AS (
  SELECT source, date_diff('day', {EVENT_DAY_SQL.format(c="date")}, CAST(loaded_at AS DATE)) AS d
  FROM ({EVENTS_SQL}) e
)
SELECT source,
       CASE WHEN d IS NULL THEN 'unknown' WHEN d < 0 THEN 'early' WHEN d <= 1 THEN '0-1'
            WHEN d <= 7 THEN '2-7' WHEN d <= 30 THEN '8-30' ELSE '31+' END AS lateness,
       count(*) AS rows
FROM l GROUP BY 1, 2
"""


def points_with_several_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery points billed to two or more customer accounts."""
    return ops.points_with_several_accounts(read_deliveries(spark, tables_dir))


POINTS_WITH_SEVERAL_ACCOUNTS_SQL = """
WITH a AS (
  SELECT delivery_point_id, customer_id, count(*) AS n FROM product_deliveries
  WHERE delivery_point_id IS NOT NULL AND customer_id IS NOT NULL
  GROUP BY delivery_point_id, customer_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY delivery_point_id ORDER BY n DESC, customer_id) AS rk FROM a
)
SELECT delivery_point_id, count(*) AS accounts, sum(n) AS rows,
       max(CASE WHEN rk = 1 THEN customer_id END) AS main_account
FROM r GROUP BY delivery_point_id HAVING count(*) >= 2
"""


def watermark_late_rows(spark: SparkSession, tables_dir: str, delay_days: int = 7) -> DataFrame:
    """How many rows an event-time watermark of ``delay_days`` would drop, per source.

    A row is too late when its day is more than ``delay_days`` before the latest
    day among readable rows of its table loaded strictly earlier.  The running
    maximum over load time is computed in a distributed ordered pass.
    """
    readable = (
        read_events(spark, tables_dir)
        .select("source", "loaded_at", event_day("date").alias("day"))
        .where(F.col("day").isNotNull())
    )
    with_prefix = running_max_before(readable, "source", "loaded_at", "day", "latest_before")
    delay = F.datediff("latest_before", "day")
    return with_prefix.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(delay > delay_days, 1)).alias("too_late"),
        F.coalesce(F.max(F.greatest(delay, F.lit(0))), F.lit(0)).cast("int").alias("max_delay_days"),
    )


WATERMARK_LATE_ROWS_SQL = f"""
WITH r AS (
  SELECT source, loaded_at, {EVENT_DAY_SQL.format(c="date")} AS day FROM ({EVENTS_SQL}) e
), k AS (
  SELECT source, loaded_at, max(day) AS kmax FROM r WHERE day IS NOT NULL GROUP BY source, loaded_at
), p AS (
  SELECT source, loaded_at,
         max(kmax) OVER (PARTITION BY source ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM k
), j AS (
  SELECT r.source, date_diff('day', r.day, p.latest) AS delay
  FROM r JOIN p USING (source, loaded_at) WHERE r.day IS NOT NULL
)
SELECT source, count(*) AS rows, count(CASE WHEN delay > 7 THEN 1 END) AS too_late,
       CAST(coalesce(max(greatest(delay, 0)), 0) AS INTEGER) AS max_delay_days
FROM j GROUP BY source
"""


def repair_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event rows with split shops joined, dotted dates read and rows sent again removed.

    A new job folder receives both repaired tables under their own names, to be read in place of the originals,
    and the removed rows as ``removed``.
    """
    folder = job_folder(spark, "repair")
    judged = stored(judge_repeats(read_events(spark, tables_dir)), f"{folder}/judged")
    judged.where(~F.col("stays")).drop("stays").write.parquet(f"{folder}/removed")
    for table, source in SOURCE_OF_TABLE.items():
        rows = judged.where(F.col("stays") & (F.col("source") == source)).withColumn("date", F.date_format("date", "yyyy-MM-dd"))
        rows.select(*EVENT_SCHEMA.fieldNames()).write.parquet(table_path(folder, table))
    return judged.where("stays").drop("stays")


REPAIR_EVENTS_SQL = f"""
WITH usual AS (
  SELECT delivery_point_id, first_value(delivery_point_id) OVER (
           PARTITION BY canonical ORDER BY rows DESC, delivery_point_id COLLATE C) AS usual
  FROM ({AMBIGUOUS_DELIVERY_POINT_IDS_SQL}) a
), e AS (
  SELECT DISTINCT source, customer_id, coalesce(usual, delivery_point_id) AS delivery_point_id,
         coalesce({EVENT_DAY_SQL.format(c="date")},
                  CASE WHEN regexp_matches(substr(date, 1, 10), '^[0-9]{{2}}[.][0-9]{{2}}[.][0-9]{{4}}$')
                       THEN CAST(try_strptime(substr(date, 1, 10), '%d.%m.%Y') AS DATE) END) AS date,
         product_id, quantity, loaded_at
  FROM ({EVENTS_SQL}) x LEFT JOIN usual USING (delivery_point_id)
)
SELECT * FROM e QUALIFY CAST(loaded_at AS DATE) = min(CAST(loaded_at AS DATE)) OVER (
  PARTITION BY source, customer_id, delivery_point_id, date, product_id, quantity)
"""
