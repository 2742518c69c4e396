"""Tuning and fitting the two models: expanding-fold cross-validation, the weekly
parameter search and the refit of the winner.

Every fit is a series of distributed Spark jobs.  Fits of different folds
and candidates are independent, so they are submitted concurrently from a
thread pool (as ``CrossValidator`` does with ``parallelism``); Spark's
scheduler interleaves their jobs on the cluster.  The fold table is
checkpointed once and shared by every fit.
"""

from __future__ import annotations

import datetime as dt
import statistics
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breadcast.operators.folds import expanding_folds
from breadcast.operators.models import BoostedTrees, TreeParams, fit_trees, fit_trees_together, mean_absolute_errors
from breadcast.session import cut_lineage, path_exists
from breadcast.sources.param_store import (
    PARAMETER_SPACE,
    ParameterStore,
    load_best_params,
    needs_search,
    parameter_candidates,
)
from breadcast.sources.tables import PARAMETER_COLUMNS

CV_SCHEMA = (
    "candidate_id int, max_depth int, num_leaves int, learning_rate double, n_estimators int, "
    "colsample_bytree double, objective string, split0_mae double, split1_mae double, split2_mae double, "
    "split3_mae double, mean_mae double, std_mae double"
)

FOLD_SCORE_SCHEMA = (
    "search string, growth struct<objective:string,depth:int,learning_rate:double,colsample_bytree:double,"
    "trees_per_round:int,last_trees:int>, n_estimators int, fold int, mae double"
)


@dataclass
class Target:
    """One model target: its feature table, model inputs and label."""

    name: str
    table: DataFrame
    feature_cols: list[str]
    label: str


@dataclass
class TrainingResult:
    cv: DataFrame | None
    models: dict = field(default_factory=dict)
    searched: list[str] = field(default_factory=list)


class FoldScores:
    """Errors of finished fits of a search, in ``path``: an append-only Parquet table with one file per fit.

    ``search`` tells searches on other rows, inputs or folds apart, so that only errors on equal data are reused.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self, search: str) -> dict[tuple, float]:
        """``(growth, n_estimators, fold) -> error``; the number of candidates bounds it, not the data."""
        if not path_exists(self.spark, self.path):
            return {}
        table = self.spark.read.schema(FOLD_SCORE_SCHEMA).parquet(self.path)
        return {(tuple(r["growth"]), r["n_estimators"], r["fold"]): r["mae"] for r in table.where(F.col("search") == search).collect()}

    def add(self, search: str, errors: dict[tuple, float]) -> None:
        rows = [(search, growth, n, fold, mae) for (growth, n, fold), mae in errors.items()]
        self.spark.createDataFrame(rows, FOLD_SCORE_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)


def _search_key(target: Target, folded: DataFrame, splits: int, seed: int) -> str:
    """Names what the errors of a search depend on besides the parameters: equal for equal rows in equal folds."""
    row = F.xxhash64("position", F.col(target.label), *target.feature_cols).cast("decimal(38,0)")
    n, content = folded.agg(F.count(F.lit(1)), F.sum(row)).first()
    return f"{target.name} of {','.join(target.feature_cols)}: {n} rows {content}, {splits} folds, seed {seed}"


def _fold_split(folded: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    train = folded.where(F.col("test_fold").isNull() | (F.col("test_fold") < k))
    test = folded.where(F.col("test_fold") == k)
    return train, test


def cross_validate(
    spark: SparkSession,
    target: Target,
    candidates: list[dict],
    splits: int = 4,
    parallelism: int = 8,
    seed: int = 42,
    refit: dict | None = None,
    scores: FoldScores | None = None,
) -> tuple[DataFrame, BoostedTrees | None]:
    """Scores every candidate on every expanding fold; optionally refits ``refit`` on all rows.

    Candidates whose models begin with the same trees share one fit per fold, that of the largest, and
    are scored in one pass over the fold's test rows.  Each fit's errors are kept in ``scores`` as soon
    as it is done; a search that was stopped fits only what is not there yet.

    Returns the CV table (one row per candidate, without rank) and the refitted model.
    """
    folded = cut_lineage(expanding_folds(target.table, splits))
    shared: dict[tuple, list[TreeParams]] = {}
    for cand in candidates:
        params = TreeParams.from_row(cand)
        shared.setdefault(params.growth, []).append(params)
    search = _search_key(target, folded, splits, seed) if scores else ""
    errors = scores.read(search) if scores else {}

    def fold_errors(model: BoostedTrees, group: list[TreeParams], k: int) -> dict[tuple, float]:
        counts = sorted({p.n_estimators for p in group})
        scored = model.predict_stages(_fold_split(folded, k)[1], counts)
        found = mean_absolute_errors(scored, target.label, [f"prediction_{n}" for n in counts])
        return {(model.params.growth, n, k): error for n, error in zip(counts, found)}

    def fit_fold(group: list[TreeParams], k: int) -> dict[tuple, float]:
        largest = max(group, key=lambda p: p.n_estimators)
        return fold_errors(fit_trees(_fold_split(folded, k)[0], target.feature_cols, target.label, largest, seed), group, k)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        final = None
        if refit:  # the fits on the folds and on all rows share their passes
            params, trains = TreeParams.from_row(refit), [_fold_split(folded, k)[0] for k in range(splits)]
            *parts, final = fit_trees_together([*trains, folded], target.feature_cols, target.label, params, seed)
            for found in pool.map(lambda k: fold_errors(parts[k], [params], k), range(splits)):
                errors |= found
        open_fits = [
            pool.submit(fit_fold, group, k)
            for growth, group in shared.items()
            for k in range(splits)
            if any((growth, p.n_estimators, k) not in errors for p in group)
        ]
        try:
            for done in as_completed(open_fits):
                errors |= done.result()
                if scores:
                    scores.add(search, done.result())
        except BaseException:
            pool.shutdown(wait=False, cancel_futures=True)
            raise
    rows = []
    for c in candidates:
        params = TreeParams.from_row(c)
        s = [errors[params.growth, params.n_estimators, k] for k in range(splits)]
        rows.append((c.get("candidate_id"), *[getattr(params, name) for name in PARAMETER_COLUMNS], *s, statistics.fmean(s), statistics.pstdev(s)))
    return spark.createDataFrame(rows, CV_SCHEMA), final


def ranked(cv: DataFrame) -> DataFrame:
    """Adds ``rank``: 1 plus the number of candidates with a lower mean MAE."""
    return cv.withColumn("rank", F.rank().over(Window.orderBy("mean_mae")).cast("int"))


def winner(cv: DataFrame) -> dict:
    """The candidate with the lowest mean MAE, the lowest id on ties."""
    return cv.orderBy("mean_mae", "candidate_id").first().asDict()


def fit_targets(targets: list[Target], params: dict[str, TreeParams], seed: int = 42) -> dict[str, BoostedTrees]:
    """Fits each target's model with its parameters, side by side."""

    def fit(target: Target) -> BoostedTrees:
        return fit_trees(target.table, target.feature_cols, target.label, params[target.name], seed)

    with ThreadPoolExecutor(max_workers=max(1, len(targets))) as pool:
        return dict(zip([t.name for t in targets], pool.map(fit, targets)))


def train_models(
    spark: SparkSession,
    targets: list[Target],
    state: DataFrame,
    now: dt.datetime,
    store: ParameterStore | None = None,
    space: dict = PARAMETER_SPACE,
    max_age_days: int = 7,
    parallelism: int = 8,
    seed: int = 42,
    validate: bool = True,
    scores: FoldScores | None = None,
) -> TrainingResult:
    """Per target: search the grid when the stored parameters are stale or missing, else reuse them.

    A searched target's winner is appended to ``store`` with ``searched_at = now``; each
    target's chosen parameters are refitted on all its rows.  Without ``validate``, reused
    parameters are not cross-validated again: only the final models are fitted.  A search that
    was stopped goes on from the errors in ``scores``.
    """
    grid = spark.createDataFrame(
        [tuple(c[k] for k in ("candidate_id", *PARAMETER_COLUMNS)) for c in parameter_candidates(space)],
        "candidate_id int, max_depth int, num_leaves int, learning_rate double, n_estimators int, "
        "colsample_bytree double, objective string",
    )
    due = {r["target"]: r["search"] for r in needs_search(state, now, max_age_days).collect()}
    stored = {r["target"]: r.asDict() for r in load_best_params(state, now, grid).collect()}
    result = TrainingResult(cv=None)
    if not validate:
        reused = [t for t in targets if not due.get(t.name, True)]
        result.models = fit_targets(reused, {t.name: TreeParams.from_row(stored[t.name]) for t in reused}, seed)
    tables = []
    for target in targets:
        if target.name in result.models:
            continue
        if due.get(target.name, True):
            candidates = parameter_candidates(space)
            cv, _ = cross_validate(spark, target, candidates, parallelism=parallelism, seed=seed, scores=scores)
            best = winner(cv)
            if store is not None:
                store.save(target.name, best, now)
            result.searched.append(target.name)
            result.models[target.name] = fit_trees(
                target.table, target.feature_cols, target.label, TreeParams.from_row(best), seed
            )
        else:
            cand = stored[target.name]
            cv, model = cross_validate(spark, target, [cand], parallelism=parallelism, seed=seed, refit=cand)
            result.models[target.name] = model
        tables.append(ranked(cv).withColumn("target", F.lit(target.name)))
    if tables:
        out = reduce(DataFrame.unionByName, tables)
        result.cv = out.select("target", *[c for c in out.columns if c != "target"])
    return result
