"""Boosted regression trees for next quantity and next gap.

Both losses share one booster.  Each round fits trees to the derivatives g and h of the
loss at the current prediction, so that leaf values are Newton steps -g/h:

* ``regression`` (squared loss): the step is the residual, h is 1.
* ``tweedie`` (variance power 1.5, log link): the trees add up to the logarithm
  of the prediction.

A round grows up to ``TREES_PER_ROUND`` trees side by side, with one pass over the
binned rows per level whatever their number (see ``boosting``), so a model of 1,000 trees
takes 50 short series of passes instead of 1,000.  Trees of one round differ by their bootstrap
sample of rows and by the ``colsample_bytree`` share of features tried at each
split.  Models with equal parameters on different rows may be fitted together, and then share the passes.  ``k`` trees of a round are averaged and move the prediction by
``1 - (1 - learning_rate)**k`` of the way, as far as ``k`` steps one after the
other towards the same response would.

``num_leaves`` caps the depth at ``ceil(log2(num_leaves))``, the shallowest depth
that can hold that many leaves.  Training data stays distributed; only sums per tree node,
trees and scores reach the driver.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breadcast.operators.boosting import TREES_BETWEEN_TOTALS, Forest, binned_blocks, grow_forests, split_points, to_bins, with_totals

# Smallest number of rows in a tree leaf.
MIN_LEAF_ROWS = 20
# Most trees fitted side by side in one boosting round, and the rounds that even a small model gets.
TREES_PER_ROUND = 20
LEAST_ROUNDS = 10


@dataclass(frozen=True)
class TreeParams:
    max_depth: int = 4
    num_leaves: int = 30
    learning_rate: float = 0.1
    n_estimators: int = 100
    colsample_bytree: float = 1.0
    objective: str = "regression"

    @property
    def depth(self) -> int:
        return max(1, min(int(self.max_depth), math.ceil(math.log2(max(2, int(self.num_leaves))))))

    @property
    def trees_per_round(self) -> int:
        return max(1, min(TREES_PER_ROUND, int(self.n_estimators) // LEAST_ROUNDS))

    @property
    def growth(self) -> tuple:
        """Equal for parameters whose models begin with the same trees, so that the smaller ones are part of the largest.

        A last round that is not full grows other trees; such a model shares none with larger ones.
        """
        whole_rounds = int(self.n_estimators) % self.trees_per_round == 0
        return (
            self.objective, self.depth, float(self.learning_rate), min(1.0, float(self.colsample_bytree)), self.trees_per_round,
            0 if whole_rounds else int(self.n_estimators),
        )

    def as_row(self) -> dict:
        return asdict(self)

    @classmethod
    def from_row(cls, row) -> "TreeParams":
        d = row.asDict() if hasattr(row, "asDict") else dict(row)
        return cls(
            max_depth=int(d["max_depth"]),
            num_leaves=int(d["num_leaves"]),
            learning_rate=float(d["learning_rate"]),
            n_estimators=int(d["n_estimators"]),
            colsample_bytree=float(d["colsample_bytree"]),
            objective=str(d["objective"]),
        )


@dataclass
class BoostedTrees:
    """A fitted booster: predicts into ``prediction`` from the named feature columns.

    The trees add up to the prediction, or with ``log_link`` to its logarithm, starting at ``base``.
    ``points`` are the values that part each feature into the bins the trees know.
    """

    feature_cols: list[str]
    params: TreeParams
    points: list[np.ndarray]
    trees: Forest
    base: float = 0.0
    log_link: bool = False

    def predict(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        return self._scored(df, {out: len(self.trees.value)})

    def predict_stages(self, df: DataFrame, tree_counts: list[int]) -> DataFrame:
        """Adds ``prediction_<n>`` for each of ``tree_counts``: the prediction of the first n trees alone.

        The counts share their trees' scores, so all of them cost no more than the largest.
        """
        return self._scored(df, {f"prediction_{n}": n for n in sorted(set(tree_counts))})

    def _scored(self, df: DataFrame, stages: dict[str, int]) -> DataFrame:
        points, trees, base = self.points, self.trees, self.base

        def score(rows: pd.DataFrame) -> pd.DataFrame:
            bins = to_bins([rows[c].to_numpy(float) for c in rows], points)
            total, start, found = np.full(len(rows), base), 0, {}
            for name, n in stages.items():
                total, start = total + trees.total(bins, start, n), n
                found[name] = total
            return pd.DataFrame(found)

        scores = F.pandas_udf(score, ", ".join(f"`{name}` double" for name in stages))
        inputs = F.struct(*[F.col(c).cast("double").alias(f"f{i}") for i, c in enumerate(self.feature_cols)])
        scored = df.withColumn("_scores", scores(inputs))
        return scored.select(*df.columns, *[self._linked(F.col("_scores")[name]).alias(name) for name in stages])

    def _linked(self, total: Column) -> Column:
        return F.exp(total) if self.log_link else total


@dataclass
class _Loss:
    """What a booster needs to know of its loss: where it starts for a mean label, and the derivatives it follows."""

    start: Callable[[float], float]
    response: Callable
    log_link: bool = False
    value: Callable | None = None


def _tweedie(power: float) -> _Loss:
    a, b = 1.0 - power, 2.0 - power

    def response(y, f):
        up, down = np.exp(f * b), y * np.exp(f * a)
        return down - up, up * b - down * a

    start = lambda mean: math.log(mean if mean > 0 else 1e-6)
    return _Loss(start, response, True, lambda y, f: np.exp(f * b) / b - y * np.exp(f * a) / a)


_SQUARED = _Loss(float, lambda y, f: (y - f,))


def _boost(
    trains: list[DataFrame], feature_cols: list[str], label: str, params: TreeParams, loss: _Loss, seed: int, losses: list | None = None
) -> list[BoostedTrees]:
    """Boosts one model on each of ``trains``, all in the same passes; ``losses`` is for a single one."""

    def binned(train: DataFrame):
        n, mean = train.agg(F.count(F.lit(1)), F.avg(F.col(label).cast("double"))).first()
        base, points = loss.start(mean or 0.0), split_points(train, feature_cols, n, seed)
        return n, base, points, binned_blocks(train, feature_cols, label, points, n, base, len(trains))

    with ThreadPoolExecutor(max_workers=min(8, len(trains))) as pool:
        starts = list(pool.map(binned, trains))
    first_blocks = [start[-1] for start in starts]
    owners = [fit for fit, found in enumerate(first_blocks) for _ in range(found.getNumPartitions())]
    blocks = first_blocks[0] if len(trains) == 1 else trains[0].sparkSession.sparkContext.union(first_blocks)
    kept, stale, trees, fresh = first_blocks, [], None, None
    wanted, per_round = int(params.n_estimators), params.trees_per_round
    joined = lambda olds, news: [old.joined(new) for old, new in zip(olds, news)] if olds else news
    note = lambda: losses is not None and losses.append(
        with_totals(blocks, owners, fresh).map(lambda b: loss.value(b[2], b[3]).sum()).sum() / starts[0][0]
    )
    for number, first in enumerate(range(0, wanted, per_round), 1):
        note()
        k = min(per_round, wanted - first)
        share = min(1.0, params.colsample_bytree)
        forests = grow_forests(
            with_totals(blocks, owners, fresh), owners, k, params.depth, share, MIN_LEAF_ROWS, loss.response, seed + number
        )
        while stale:  # the passes have read `blocks`, which no longer depend on the ones before
            stale.pop().unpersist()
        for forest in forests:
            forest.value *= (1.0 - (1.0 - params.learning_rate) ** k) / k
        trees, fresh = joined(trees, forests), joined(fresh, forests)
        if len(fresh[0].value) >= TREES_BETWEEN_TOTALS:
            blocks = with_totals(blocks, owners, fresh).persist(StorageLevel.MEMORY_AND_DISK)
            stale, kept, fresh = kept, [blocks], None
    note()
    for held in (*stale, *kept):
        held.unpersist()
    return [
        BoostedTrees(list(feature_cols), params, points, forest, base, loss.log_link) for (_, base, points, _), forest in zip(starts, trees)
    ]


def fit_squared_trees(train: DataFrame, feature_cols: list[str], label: str, params: TreeParams, seed: int = 42) -> BoostedTrees:
    """Boosted trees with squared loss on every training row."""
    return _boost([train], feature_cols, label, params, _SQUARED, seed)[0]


def fit_tweedie_trees(
    train: DataFrame,
    feature_cols: list[str],
    label: str,
    params: TreeParams,
    power: float = 1.5,
    seed: int = 42,
    losses: list | None = None,
) -> BoostedTrees:
    """Newton boosting with the Tweedie deviance and a log link; negative labels are left out.

    ``losses``, when given, receives the mean Tweedie deviance of the training rows (up to a constant in the
    label) before each round and after the last.
    """
    return _boost([train.where(F.col(label) >= 0)], feature_cols, label, params, _tweedie(power), seed, losses)[0]


def fit_trees(train: DataFrame, feature_cols: list[str], label: str, params: TreeParams, seed: int = 42) -> BoostedTrees:
    return fit_trees_together([train], feature_cols, label, params, seed)[0]


def fit_trees_together(
    trains: list[DataFrame], feature_cols: list[str], label: str, params: TreeParams, seed: int = 42
) -> list[BoostedTrees]:
    """One model per table of ``trains``, each as ``fit_trees`` fits it, in as many Spark jobs as the largest alone would take."""
    if params.objective == "tweedie":
        return _boost([train.where(F.col(label) >= 0) for train in trains], feature_cols, label, params, _tweedie(1.5), seed)
    return _boost(trains, feature_cols, label, params, _SQUARED, seed)


def mean_absolute_errors(scored: DataFrame, label: str, predictions: list[str]) -> list[float]:
    """The mean absolute error of each prediction column, from one pass over the rows."""
    return [float(mae) for mae in scored.agg(*[F.avg(F.abs(F.col(label) - F.col(p))).alias(p) for p in predictions]).first()]


def save_model(model: BoostedTrees, path: str) -> None:
    """Writes a fitted booster as one JSON document."""
    meta = {
        "feature_cols": model.feature_cols, "params": model.params.as_row(), "base": model.base, "log_link": model.log_link,
        "points": [p.tolist() for p in model.points], "trees": {name: a.tolist() for name, a in vars(model.trees).items()},
    }
    described = _active_session().createDataFrame([(json.dumps(meta),)], "meta string")
    described.coalesce(1).write.mode("overwrite").text(f"{path}/meta")


def load_model(path: str) -> BoostedTrees:
    meta = json.loads(_active_session().read.text(f"{path}/meta").first()[0])
    points, trees = [np.array(p, float) for p in meta["points"]], Forest(**{name: np.array(a) for name, a in meta["trees"].items()})
    return BoostedTrees(meta["feature_cols"], TreeParams(**meta["params"]), points, trees, meta["base"], meta["log_link"])


def _active_session():
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
