"""Approximate reports against exact answers, and model properties on learnable series."""

import math

import pytest
from pyspark.sql import functions as F

from breadcast.config import DEFAULT
from breadcast.functions.holidays import holiday_calendar
from breadcast.jobs import reports
from breadcast.jobs.features import History
from breadcast.jobs.inputs import loaded_events, prepared_days
from breadcast.operators.dictionaries import label_dictionaries
from breadcast.operators.features import forecast_horizon, gap_feature_names, quantity_feature_names, scoring_frame
from breadcast.operators.features import with_gaps
from breadcast.operators.models import TreeParams, fit_squared_trees, fit_tweedie_trees, load_model, save_model
from breadcast.operators.preparation import daily_deliveries


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_locations_within_five_percent(spark, data_root, folder):
    tables = str(data_root / folder)
    approx = {r["product_id"]: r for r in reports.approx_locations_per_product(spark, tables).collect()}
    deliveries = loaded_events(spark, tables).where(F.col("source") == "delivery")
    exact = deliveries.groupBy("product_id").agg(F.count_distinct("delivery_point_id").alias("p"), F.count("*").alias("n"))
    for r in exact.collect():
        a = approx[r["product_id"]]
        assert a["rows"] == r["n"]
        assert abs(a["points"] - r["p"]) <= 0.05 * r["p"]


def _rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(k - target) <= max(1, 0.01 * n) for k in ranks)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_quantiles_rank_error(spark, data_root, folder):
    tables = str(data_root / folder)
    got = {r["product_id"]: r for r in reports.approx_daily_quantity_quantiles(spark, tables).collect()}
    daily = daily_deliveries(loaded_events(spark, tables))
    per_product = daily.groupBy("product_id").agg(F.collect_list("deliveries").alias("v")).collect()
    for r in per_product:
        g = got[r["product_id"]]
        assert g["days"] == len(r["v"])
        assert g["p50"] <= g["p90"] <= g["p99"]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(r["v"], g[col], q)


def test_approx_median_gap(spark, data_root):
    tables = str(data_root / "sf0.001")
    got = {r["product_id"]: r for r in reports.approx_median_gap_by_product(spark, tables).collect()}
    gaps = with_gaps(prepared_days(spark, tables)).where(F.col("days_until_next_date").isNotNull())
    for r in gaps.groupBy("product_id").agg(F.collect_list("days_until_next_date").alias("v")).collect():
        assert got[r["product_id"]]["gaps"] == len(r["v"])
        assert _rank_ok(r["v"], got[r["product_id"]]["median_gap"], 0.5)


@pytest.fixture(scope="module")
def learnable(spark):
    """20 points x 3 products x 120 deliveries with a fixed gap per point and a weekend bump."""
    ids = spark.range(20 * 3 * 120).select(
        (F.col("id") % 20).alias("p"), (F.floor(F.col("id") / 20) % 3).alias("k"), F.floor(F.col("id") / 60).alias("n")
    )
    rows = ids.select(
        F.format_string("%09d", "p").alias("delivery_point_id"),
        F.format_string("%06d", "k").alias("product_id"),
        F.date_add(F.lit("2018-01-01").cast("date"), (F.col("n") * (1 + F.col("p") % 3)).cast("int")).alias("date"),
        "k",
    )
    sale = F.lit(10.0) + F.col("k") * 5 + F.when(F.weekday("date") >= 5, 4.0).otherwise(0.0)
    prepared = rows.select(
        "delivery_point_id", "product_id", "date", sale.alias("deliveries"), F.lit(0.0).alias("returns"),
        sale.alias("sale"), sale.alias("sale_without_increase"),
    ).cache()
    holidays = holiday_calendar(spark, 2018, 2020)
    h = History(prepared, holidays, label_dictionaries(prepared), forecast_horizon(prepared), DEFAULT)
    return h


def _holdout(table, cutoff="2018-09-01"):
    return table.where(F.col("date") < cutoff), table.where(F.col("date") >= cutoff)


def _mae(df, label, pred):
    return df.agg(F.avg(F.abs(F.col(label) - F.col(pred)))).first()[0]


def test_squared_trees_beat_the_mean(learnable):
    train, test = _holdout(learnable.quantity(causal=True))
    model = fit_squared_trees(train, quantity_feature_names(), "sale", TreeParams(n_estimators=20, learning_rate=0.3))
    mean = train.agg(F.avg("sale")).first()[0]
    scored = model.predict(test).withColumn("m", F.lit(mean))
    assert _mae(scored, "sale", "prediction") < _mae(scored, "sale", "m")


def test_tweedie_trees_learn_and_stay_positive(learnable, tmp_path):
    train, test = _holdout(learnable.quantity(causal=True))
    losses = []
    params = TreeParams(n_estimators=8, learning_rate=0.3, objective="tweedie", colsample_bytree=0.7)
    model = fit_tweedie_trees(train, quantity_feature_names(), "sale", params, losses=losses)
    assert losses[-1] < losses[0]
    mean = train.agg(F.avg("sale")).first()[0]
    scored = model.predict(test).withColumn("m", F.lit(mean))
    assert scored.where(F.col("prediction") <= 0).count() == 0
    assert _mae(scored, "sale", "prediction") < _mae(scored, "sale", "m")
    save_model(model, str(tmp_path / "m"))
    again = load_model(str(tmp_path / "m")).predict(test)
    assert sorted(r[0] for r in again.select("prediction").collect()) == pytest.approx(
        sorted(r[0] for r in scored.select("prediction").collect())
    )


def test_gap_model_finds_the_fixed_gap(learnable):
    rows = learnable.gap(causal=True)
    model = fit_squared_trees(rows, gap_feature_names(), "days_until_next_date", TreeParams(n_estimators=20, learning_rate=0.3))
    frame = scoring_frame(learnable.common(), learnable.dictionaries)
    scored = model.predict(frame.select("delivery_point_text", *gap_feature_names()))
    got = scored.select(
        (F.substring("delivery_point_text", 1, 9).cast("int") % 3 + 1).alias("gap"), F.bround("prediction", 0).alias("p")
    )
    assert got.where(F.col("gap") != F.col("p")).count() == 0
    assert scored.count() == 60
