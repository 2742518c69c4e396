"""Hand-worked cases of the business rules on small rows built here."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from breadcast.functions.calendar import calendar_columns, event_day
from breadcast.functions.holidays import holiday_calendar, roll_past_holidays
from breadcast.functions.sales import clean_returns, net_sale, uplift
from breadcast.operators.dictionaries import build_dictionaries
from breadcast.operators.ordering import global_row_number, running_max_before

D = dt.date


def test_net_sales_and_uplift(spark):
    rows = [
        (10.0, None, "Dnevni hleb", 0.0, 10.0, 10.3),
        (10.0, 0.5, "Rezani hlebovi", 0.0, 10.0, 10.4),
        (10.0, -3.0, "Dnevni hleb", 0.0, 10.0, 10.3),
        (10.0, 1.0, "Dnevni hleb", 1.0, 9.0, 9.27),
        (10.0, 2.0, "Rezani hlebovi", 2.0, 8.0, 8.32),
        (10.0, 10.0, "Dnevni hleb", 10.0, 10.0, 10.3),
        (10.0, 12.0, "Rezani hlebovi", 12.0, 10.0, 10.4),
        (-2.0, None, "Dnevni hleb", 0.0, -2.0, -2.06),
    ]
    df = spark.createDataFrame(rows, "d double, r double, c string, er double, es double, esale double")
    ret = clean_returns(F.col("r"))
    sold = net_sale(F.col("d"), ret)
    out = df.select(ret.alias("ret"), sold.alias("sold"), uplift(sold, F.col("c")).alias("sale"), "er", "es", "esale")
    for r in out.collect():
        assert r["ret"] == r["er"] and r["sold"] == r["es"]
        assert r["sale"] == pytest.approx(r["esale"])


def test_calendar_parts(spark):
    cases = [
        ("2018-01-01", 0, 1, "winter", 1), ("2018-02-06", 1, 1, "winter", 1), ("2018-02-07", 2, 1, "winter", 2),
        ("2018-02-28", 2, 1, "winter", 5), ("2018-03-19", 0, 1, "winter", 3), ("2018-03-20", 1, 1, "spring", 3),
        ("2018-06-20", 2, 2, "spring", 3), ("2018-06-21", 3, 2, "summer", 4), ("2018-09-22", 5, 3, "summer", 4),
        ("2018-09-23", 6, 3, "autumn", 4), ("2018-12-20", 3, 4, "autumn", 3), ("2018-12-21", 4, 4, "winter", 4),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string").withColumn("d", F.to_date("t"))
    cal = calendar_columns(F.col("d"))
    got = {r["t"]: r for r in df.select("t", *[v.alias(k) for k, v in cal.items()]).collect()}
    for t, dow, q, season, week in cases:
        r = got[t]
        assert (r["dayOfWeek"], r["quarter"], r["season"], r["week_in_month"]) == (dow, q, season, week)


def test_event_day_reads_only_iso_days(spark):
    # Made-up date texts covering the formats the feed sends.
    texts = ["2018-01-03", "2018-01-03 00:00:00", "2018-01-03 07:15:00", "03.01.2018", "2018-02-30", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(event_day("t")).collect()]
    assert got == [D(2018, 1, 3), D(2018, 1, 3), D(2018, 1, 3), None, None, None]


def test_holidays_2018(spark):
    got = sorted(r[0] for r in holiday_calendar(spark, 2018, 2018).collect())
    expected = [D(2018, 1, 1), D(2018, 1, 2), D(2018, 1, 7), D(2018, 2, 15), D(2018, 2, 16), D(2018, 4, 6),
                D(2018, 4, 7), D(2018, 4, 8), D(2018, 4, 9), D(2018, 5, 1), D(2018, 5, 2), D(2018, 11, 11),
                D(2018, 11, 12)]
    assert got == expected


def test_orthodox_easter(spark):
    got = {r[0] for r in holiday_calendar(spark, 2019, 2021).collect()}
    for easter in (D(2019, 4, 28), D(2020, 4, 19), D(2021, 5, 2)):
        assert easter in got and easter + dt.timedelta(days=1) in got
    # 2021: May 2 is a Sunday and May 3 is Easter Monday, so the substitute is May 4.
    assert D(2021, 5, 4) in got


def test_holiday_roll_spans_new_year(spark):
    df = spark.createDataFrame([(D(2021, 12, 31),), (D(2022, 1, 1),)], "d date")
    out = roll_past_holidays(df, "d", "open", holiday_calendar(spark, 2021, 2022))
    # 2022-01-02 is a Sunday, so January 3 is its substitute and January 4 the first open day.
    assert sorted(r["open"] for r in out.collect()) == [D(2021, 12, 31), D(2022, 1, 4)]


def test_dictionary_codes_follow_code_points(spark):
    labels = spark.createDataFrame(
        [("product_id", "2"), ("product_id", "10"), ("product_id", "1"), ("product_id", "10"),
         ("season", "winter"), ("season", "spring")],
        "dictionary string, label string",
    )
    got = {(r["dictionary"], r["label"]): r["code"] for r in build_dictionaries(labels).collect()}
    assert got == {("product_id", "1"): 0, ("product_id", "10"): 1, ("product_id", "2"): 2,
                   ("season", "spring"): 0, ("season", "winter"): 1}


def test_global_row_number_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(13)
    got = global_row_number(df, ["k"], "pos").collect()
    assert sorted((r["k"], r["pos"]) for r in got) == [(i, i) for i in range(5000)]


def test_running_max_before_matches_brute_force(spark):
    rows = [("a", 3, 10), ("a", 1, 5), ("a", 2, 7), ("a", 2, 1), ("b", 1, 2), ("b", 5, 9), ("a", 4, 0)]
    df = spark.createDataFrame(rows, "g string, t int, v int")
    got = {(r["g"], r["t"], r["v"]): r["m"] for r in running_max_before(df, "g", "t", "v", "m").collect()}
    for g, t, v in rows:
        earlier = [v2 for g2, t2, v2 in rows if g2 == g and t2 < t]
        assert got[(g, t, v)] == (max(earlier) if earlier else None)
