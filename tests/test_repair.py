"""Repaired event tables and late returns, on small rows made up here and on whole tables."""

import datetime as dt

from pyspark.sql import functions as F

from breadcast.jobs import loading
from breadcast.operators.preparation import credit_late_returns, late_return_effect
from breadcast.operators.repair import judge_repeats
from breadcast.session import cut_lineage
from breadcast.sources.tables import read_events
from table_rows import rows_of
from test_written_tables import new_folder

EVENT = "source string, customer_id string, delivery_point_id string, date string, product_id string, quantity double, loaded_at timestamp_ntz"
NIGHT = dt.datetime(2021, 3, 2, 1)


def test_repairing_repaired_tables_changes_nothing(spark, data_root):
    tables = str(data_root / "odd")
    repaired, folder = new_folder(spark, "repair", lambda: loading.repair_events(spark, tables))
    assert len(repaired) + spark.read.parquet(f"{folder}/removed").count() == read_events(spark, tables).count()
    assert rows_of(loading.repair_events(spark, folder)) == repaired


def test_repeats_are_judged_after_the_shop_and_date_are_repaired(spark):
    row = lambda point, date, hours, quantity=2.0: ("delivery", None, point, date, "p", quantity, NIGHT + dt.timedelta(hours=hours))
    rows = [
        row("007", "2021-03-01", 0), row("007", "2021-03-01", 0), row("7 ", "01.03.2021", 2), row("007", "2021-03-01 06:00:00", 30),
        row("007", "31.02.2021", 0), row(None, None, 0, None), row(None, None, 50, None),
    ]
    judged = judge_repeats(spark.createDataFrame(rows, EVENT))
    stay = sorted((r["delivery_point_id"] or "", str(r["date"]), r["loaded_at"].hour) for r in judged.where("stays").collect())
    assert stay == [("", "None", 1), ("007", "2021-03-01", 1), ("007", "2021-03-01", 3), ("007", "None", 1)]
    assert judged.count() == len(rows)


def test_late_returns_go_to_the_delivery_before_them(spark):
    start = dt.date(2021, 1, 1)
    day = lambda k: start + dt.timedelta(days=k)
    rows = [("delivery", "s", "p", day(2 * k), 10.0, "Dnevni hleb") for k in range(61)]
    rows += [("return", "s", "p", day(k), q, "Dnevni hleb") for k, q in [(0, 2.0), (1, 3.0), (5, 0.5), (122, 4.0), (8, 1.0)]]
    rows += [("return", "few", "p", day(1), 1.0, "Dnevni hleb"), ("delivery", "few", "p", day(0), 1.0, "Dnevni hleb")]
    loaded = cut_lineage(spark.createDataFrame(
        rows, "source string, delivery_point_id string, product_id string, date date, quantity double, category_description string"))
    effect = lambda days: {
        (r["date"] - start).days: tuple(r)[4:] for r in late_return_effect(credit_late_returns(loaded, days)).collect()
    }
    assert effect(0) == {}
    assert effect(1) == {0: (2.0, 3.0, 8.0, 5.0), 4: (0.0, 0.5, 10.0, 10.0)}
    assert effect(2) == effect(1) | {120: (0.0, 4.0, 10.0, 6.0)}


def test_late_returns_are_shared_by_as_many_tasks_as_asked_for(spark):
    events = spark.range(700).select(
        F.lit("delivery").alias("source"), (F.col("id") % 10).cast("string").alias("delivery_point_id"),
        (F.col("id") % 2).cast("string").alias("product_id"),
        F.date_add(F.lit("2020-01-01").cast("date"), F.col("id").cast("int")).alias("date"), F.lit(2.0).alias("quantity"),
        F.lit("Dnevni hleb").alias("category_description"),
    )
    credited = credit_late_returns(events, tasks=11)
    assert credited.rdd.getNumPartitions() == 11 and credited.count() == 700
