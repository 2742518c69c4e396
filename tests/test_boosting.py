"""Forests on binned rows: passes per round, exact splits, and totals stored on the way."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from breadcast.operators import boosting, models
from breadcast.operators.boosting import BINS, Forest, grow_forest
from breadcast.operators.models import TreeParams, fit_trees, fit_trees_together


def steps(spark):
    rows = spark.range(4000).select((F.col("id") % 8).cast("double").alias("a"), (F.col("id") % 5).cast("double").alias("b"))
    return rows.withColumn("y", F.when(F.col("a") > 3, 10.0).otherwise(0.0) + F.when(F.col("b") > 2, 1.0).otherwise(0.0))


def jobs_of(spark, work):
    """The number of Spark jobs that ``work`` starts."""
    spark.sparkContext.setJobGroup("counted", "counted")
    before = len(spark.sparkContext.statusTracker().getJobIdsForGroup("counted"))
    work()
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup("counted")) - before


def test_a_round_takes_one_job_per_level(spark):
    rows = steps(spark).cache()
    rows.count()
    fit = lambda trees: fit_trees(rows, ["a", "b"], "y", TreeParams(max_depth=3, n_estimators=trees, learning_rate=0.3))
    fewer, more = (jobs_of(spark, lambda: fit(n)) for n in (200, 400))
    assert more - fewer == 10 * 3


def test_models_fitted_together_take_the_jobs_of_one_and_equal_those_fitted_alone(spark):
    rows = steps(spark).cache()
    parts = [rows.where("a < 6"), rows.where("b > 0"), rows]
    params = lambda trees: TreeParams(max_depth=3, n_estimators=trees, learning_rate=0.3, colsample_bytree=0.5)
    fewer, more = (jobs_of(spark, lambda: fit_trees_together(parts, ["a", "b"], "y", params(n))) for n in (200, 400))
    assert more - fewer == 10 * 3
    for part, model in zip(parts, fit_trees_together(parts, ["a", "b"], "y", params(50))):
        alone = fit_trees(part, ["a", "b"], "y", params(50))
        assert np.array_equal(model.trees.split, alone.trees.split) and np.allclose(model.trees.value, alone.trees.value)


def test_trees_find_the_steps_and_missing_values_go_right(spark):
    rows = steps(spark)
    model = fit_trees(rows, ["a", "b"], "y", TreeParams(max_depth=2, n_estimators=60, learning_rate=0.5))
    asked = spark.createDataFrame([(3.4, 2.4), (3.6, 2.4), (3.4, 2.6), (None, None)], "a double, b double")
    assert [r["prediction"] for r in model.predict(asked).collect()] == pytest.approx([0.0, 10.0, 1.0, 11.0], abs=0.05)


def test_storing_totals_on_the_way_changes_nothing(spark, monkeypatch):
    rows, params = steps(spark), TreeParams(max_depth=2, n_estimators=50, learning_rate=0.2, colsample_bytree=0.5)
    whole = fit_trees(rows, ["a", "b"], "y", params)
    monkeypatch.setattr(models, "TREES_BETWEEN_TOTALS", 10)
    parts = fit_trees(rows, ["a", "b"], "y", params)
    assert np.array_equal(whole.trees.split, parts.trees.split) and np.allclose(whole.trees.value, parts.trees.value)


def test_sums_of_siblings_add_up_to_their_parent(spark):
    """A leaf holds the mean response of its bootstrap sample, also where its sums were taken from its sibling's."""
    rng = np.random.default_rng(1)
    bins, y = rng.integers(0, BINS, (3, 5000)).astype(np.uint8), rng.normal(size=5000)
    blocks = spark.sparkContext.parallelize([((0, 0), bins, y, np.zeros(5000))], 1)
    forest = grow_forest(blocks, 2, 3, 1.0, 20, lambda y, f: (y - f,), 7)
    copies = boosting._COPIES[np.random.default_rng([7, 0, 0]).integers(0, 1 << 16, (2, 5000), np.uint16)]
    for tree in range(2):
        leaf = forest.places(bins, tree, 3)
        assert len(set(leaf)) == 8
        for place in range(8):
            here = leaf == place
            assert copies[tree][here].sum() >= 20
            assert forest.value[tree, place] == pytest.approx(np.average(y[here], weights=copies[tree][here]))


def test_a_node_without_a_split_sends_every_row_left():
    forest = Forest(np.zeros((1, 3), int), np.array([[BINS, 1, BINS]]), np.array([[1.0, 2.0, 3.0, 4.0]]))
    assert forest.total(np.array([[0, 1, 2, 9]], np.uint8)).tolist() == [1.0, 1.0, 2.0, 2.0]
