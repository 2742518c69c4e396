"""Training on a small parameter space: what is searched, stored and reused."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from breadcast.plans.training import Target, train_models
from breadcast.sources.param_store import ParameterStore, needs_search, parameter_candidates
from breadcast.sources.tables import TUNING_STATE_SCHEMA

SPACE = {
    "colsample_bytree": [1.0], "learning_rate": [0.3], "max_depth": [1, 3], "n_estimators": [3], "num_leaves": [10],
    "objective": ["regression"],
}
NOW = dt.datetime(2021, 6, 8, 12)


def weekly_sales(spark):
    return spark.range(400).select(
        F.date_add(F.lit("2020-01-01").cast("date"), F.col("id").cast("int")).alias("date"),
        F.format_string("%d", F.col("id") % 2).alias("delivery_point_id"), F.lit("p").alias("product_id"),
        (F.col("id") % 7).cast("double").alias("x"), (F.col("id") % 7 * 3 + 1).cast("double").alias("sale"),
    )


def test_a_search_stores_its_winner_and_the_next_run_reuses_it(spark, tmp_path):
    rows = weekly_sales(spark)
    targets = [Target(name, rows, ["x"], "sale") for name in ("sale", "days_until_next_date")]
    store = ParameterStore(spark, str(tmp_path / "store"))
    first = train_models(spark, targets, store.read(), NOW, store=store, space=SPACE)
    assert sorted(first.searched) == ["days_until_next_date", "sale"]
    assert store.read().count() == 2 and first.cv.count() == 4
    later = NOW + dt.timedelta(days=6)
    second = train_models(spark, targets, store.read(), later, store=store, space=SPACE, validate=False)
    assert second.searched == [] and second.cv is None and set(second.models) == set(first.models)
    assert store.read().count() == 2


def test_parameters_are_reused_for_less_than_seven_days(spark):
    state = spark.createDataFrame(
        [(k, target, 3, 10, 0.1, 50, 1.0, "regression", NOW) for k, target in enumerate(("sale", "days_until_next_date"))],
        TUNING_STATE_SCHEMA,
    )
    due = lambda now: {r["search"] for r in needs_search(state, now).collect()}
    assert due(NOW + dt.timedelta(days=7, seconds=-1)) == {False}
    assert due(NOW + dt.timedelta(days=7)) == {True}
