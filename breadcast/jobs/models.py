"""Model jobs: the parameter store, fitting, training, forecasting and back-tests.

The default ``now`` of the training jobs is the time of the latest complete
search in the parameter store, so a default run reuses the stored parameters;
pass ``now`` to run at another moment (a stale store triggers the full search).
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breadcast.jobs.features import History, history
from breadcast.operators import folds as fold_ops
from breadcast.operators.dictionaries import decode, dictionary
from breadcast.operators.features import gap_feature_names, quantity_feature_names, scoring_frame
from breadcast.operators.forecast import FORECAST_COLUMNS, error_ranges, forecast_documents, write_forecast_documents
from breadcast.operators.forecast import production_plan as plan_production
from breadcast.operators.importance import feature_importance as importance_of
from breadcast.operators.loading import forecast_products
from breadcast.operators.models import TreeParams, fit_trees, fit_trees_together, save_model
from breadcast.operators.models import fit_squared_trees as fit_squared, fit_tweedie_trees as fit_tweedie
from breadcast.plans.forecasting import forecast_end_to_end as run_forecast, model_forecast
from breadcast.plans.training import FoldScores, Target, cross_validate, ranked, train_models as train
from breadcast.session import cut_lineage, job_folder
from breadcast.sources import param_store as store_ops
from breadcast.sources.tables import read_catalog, read_tuning_state

# Parameters of a single fit when none are stored.
DEFAULT_PARAMS = TreeParams(max_depth=4, num_leaves=30, learning_rate=0.1, n_estimators=100, colsample_bytree=1.0)
CUTOFF = "2021-01-01"


def _later_than_all(state: DataFrame) -> dt.datetime:
    latest = state.agg(F.max("searched_at")).first()[0]
    return (latest or dt.datetime(1970, 1, 1)) + dt.timedelta(days=1)


def load_best_params(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Latest stored winning parameters per target, with their grid candidate."""
    state = read_tuning_state(spark, tables_dir)
    best = store_ops.load_best_params(state, now or _later_than_all(state), store_ops.parameter_grid(spark))
    return best.select(
        "state_id", "target", "max_depth", "num_leaves", "learning_rate", "n_estimators", "colsample_bytree",
        "objective", "searched_at", "candidate_id",
    )


def parameter_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All candidates of the parameter search, with how often each has won a stored search."""
    return store_ops.candidate_wins(read_tuning_state(spark, tables_dir), store_ops.parameter_grid(spark))


def needs_search(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Whether the weekly search is due per target (default ``now``: 2022-01-01 00:00)."""
    return store_ops.needs_search(read_tuning_state(spark, tables_dir), now or dt.datetime(2022, 1, 1))


def stored_or_default(spark: SparkSession, tables_dir: str, target: str, now: dt.datetime | None = None) -> TreeParams:
    """The parameters stored last for ``target`` (by ``now``), however old; without any, ``DEFAULT_PARAMS``."""
    rows = load_best_params(spark, tables_dir, now).where(F.col("target") == target).collect()
    return TreeParams.from_row(rows[0]) if rows else DEFAULT_PARAMS


def _scored_series(h: History, model, features: list[str]) -> DataFrame:
    scored = model.predict(scoring_frame(h.common(), h.dictionaries, h.cfg).select(
        "delivery_point_text", "product_text", *features))
    return scored.select(
        F.col("delivery_point_text").alias("delivery_point_id"), F.col("product_text").alias("product_id"), "prediction"
    )


def fit_squared_trees(spark: SparkSession, tables_dir: str, params: TreeParams = DEFAULT_PARAMS) -> DataFrame:
    """Squared-loss boosted trees on the causal quantity features; one prediction per series."""
    h = history(spark, tables_dir)
    feats = quantity_feature_names(h.cfg)
    model = fit_squared(cut_lineage(h.quantity(causal=True)), feats, "sale", params)
    return _scored_series(h, model, feats)


def fit_tweedie_trees(spark: SparkSession, tables_dir: str, params: TreeParams = DEFAULT_PARAMS) -> DataFrame:
    """Tweedie boosted trees (power 1.5, log link) on the causal quantity features."""
    h = history(spark, tables_dir)
    feats = quantity_feature_names(h.cfg)
    tweedie = TreeParams(**{**params.as_row(), "objective": "tweedie"})
    model = fit_tweedie(cut_lineage(h.quantity(causal=True)), feats, "sale", tweedie)
    return _scored_series(h, model, feats)


def targets(h: History) -> list[Target]:
    return [
        Target("sale", cut_lineage(h.quantity()), quantity_feature_names(h.cfg), "sale"),
        Target("days_until_next_date", cut_lineage(h.gap()), gap_feature_names(h.cfg), "days_until_next_date"),
    ]


def _default_now(state: DataFrame) -> dt.datetime:
    return store_ops.latest_complete_search(state) or dt.datetime(2022, 1, 1)


def _train(spark: SparkSession, tables_dir: str, now: dt.datetime | None, store_path: str | None, validate: bool = True):
    """Trains both models and keeps them, with the dictionaries and the parameter store, in a folder of this run."""
    h, folder = history(spark, tables_dir), job_folder(spark, "training")
    store = store_ops.ParameterStore(spark, store_path or f"{folder}/parameter_store")
    if not store_path:
        store.seed_from(read_tuning_state(spark, tables_dir))
    state = store.read()
    result = train(spark, targets(h), state, now or _default_now(state), store=store, validate=validate)
    h.dictionaries.write.parquet(f"{folder}/dictionaries")
    for target, model in result.models.items():
        save_model(model, f"{folder}/models/{target}")
    return h, result, folder


def train_models(
    spark: SparkSession, tables_dir: str, now: dt.datetime | None = None, store_path: str | None = None
) -> DataFrame:
    """Cross-validation results of both targets (search or reuse per target), winners refitted."""
    return _train(spark, tables_dir, now, store_path)[1].cv


def grid_search(
    spark: SparkSession, tables_dir: str, space: dict = store_ops.PARAMETER_SPACE, scores_path: str | None = None
) -> DataFrame:
    """Every parameter candidate of ``space`` with its error on each fold of the quantity features, ranked.

    The default space takes many hours.  Pass a ``scores_path`` of your own, and a search that was stopped, or one
    over a larger space, goes on from the fits that are already there.
    """
    scores = FoldScores(spark, scores_path or f"{job_folder(spark, 'search')}/scores")
    h = history(spark, tables_dir)
    target = Target("sale", cut_lineage(h.quantity()), quantity_feature_names(h.cfg), "sale")
    return ranked(cross_validate(spark, target, store_ops.parameter_candidates(space), scores=scores)[0])


def refit_cached(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """With fresh stored parameters: fold MAEs of the stored candidate per target, then a refit."""
    state = read_tuning_state(spark, tables_dir)
    if not store_ops.needs_search(state, now or _default_now(state)).where("search").isEmpty():
        raise ValueError("the stored parameters are too old to be reused at this moment")
    return train_models(spark, tables_dir, now).select(
        "target", "candidate_id", "split0_mae", "split1_mae", "split2_mae", "split3_mae", "mean_mae", "std_mae"
    )


def predict_next_delivery(
    spark: SparkSession, tables_dir: str, now: dt.datetime | None = None, store_path: str | None = None
) -> DataFrame:
    """Next delivery quantity and date per series from the trained models; written as a table and as documents."""
    h, result, folder = _train(spark, tables_dir, now, store_path, validate=False)
    model_forecast(h, result.models).select(*FORECAST_COLUMNS).write.parquet(f"{folder}/forecast")
    forecast = spark.read.parquet(f"{folder}/forecast")
    write_forecast_documents(forecast_documents(forecast), f"{folder}/documents")
    return forecast


def production_plan(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """How much of each product must be ready for each coming delivery day, by the trained forecast."""
    products = forecast_products(read_catalog(spark, tables_dir))
    return plan_production(predict_next_delivery(spark, tables_dir, now), products)


def _causal_target(h: History) -> Target:
    rows = cut_lineage(h.quantity(causal=True))
    return Target("sale", rows, quantity_feature_names(h.cfg), "sale")


def _holdout_model(h: History, params: TreeParams, cutoff: str, target: Target | None = None):
    target = target or _causal_target(h)
    start = F.to_date(F.lit(cutoff))
    train_rows = target.table.where(F.col("date") < start)
    test_rows = target.table.where(F.col("date") >= start)
    model = fit_trees(train_rows, target.feature_cols, target.label, params)
    return model, train_rows, test_rows


def holdout_error(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Quantity-model error from ``cutoff`` on, trained on the rows before it, with a mean baseline."""
    h = history(spark, tables_dir)
    params = stored_or_default(spark, tables_dir, "sale")
    model, train_rows, test_rows = _holdout_model(h, params, cutoff)
    mean_sale = train_rows.agg(F.avg("sale")).first()[0]
    scored = model.predict(test_rows).withColumn("training_mean", F.lit(mean_sale))
    return fold_ops.holdout_error(scored, "sale", "prediction", baseline="training_mean")


def series_forecast_accuracy(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Hold-out error per series of the quantity model and of the moving-average stand-in."""
    h = history(spark, tables_dir)
    model, _, test_rows = _holdout_model(h, stored_or_default(spark, tables_dir, "sale"), cutoff)
    errors = fold_ops.series_errors(model.predict(test_rows), "sale", "prediction", "mean_sales_7day")
    return decode(errors, h.dictionaries).select(
        "delivery_point_id", "product_id", F.col("rows").alias("test_rows"), F.col("prediction_mae").alias("model_mae"),
        F.col("mean_sales_7day_mae").alias("standin_mae"),
        (F.col("prediction_mae") > F.col("mean_sales_7day_mae")).alias("model_worse"),
    )


def feature_importance(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """How much the error of each model from ``cutoff`` on grows when one of its inputs is shuffled.

    Both models are trained on the rows before ``cutoff``, with the parameters stored last for them.
    """
    h = history(spark, tables_dir)
    gap = Target("days_until_next_date", cut_lineage(h.gap(causal=True)), gap_feature_names(h.cfg), "days_until_next_date")

    def measured(target: Target) -> DataFrame:
        model, _, test_rows = _holdout_model(h, stored_or_default(spark, tables_dir, target.name), cutoff, target)
        found = importance_of(model, test_rows, target.label)
        return found.select(F.lit(target.name).alias("target"), "*")

    with ThreadPoolExecutor(max_workers=2) as pool:
        sale, days = pool.map(measured, [_causal_target(h), gap])
    return sale.unionByName(days)


def model_returns_reduction(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """The returns reduction of the trained quantity model on the hold-out period."""
    h = history(spark, tables_dir)
    params = stored_or_default(spark, tables_dir, "sale")
    model, _, test_rows = _holdout_model(h, params, cutoff)
    return fold_ops.returns_reduction(model.predict(test_rows), "prediction")


def category_uplift_effect(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Surplus that the safety uplift adds on the hold-out period, and shortfall that it avoids, per category."""
    h = history(spark, tables_dir)
    model, _, test_rows = _holdout_model(h, stored_or_default(spark, tables_dir, "sale"), cutoff)
    products = forecast_products(read_catalog(spark, tables_dir), h.cfg).withColumnRenamed("procut_code", "label")
    categories = dictionary(h.dictionaries, "product_id").join(products, "label").select(
        F.col("code").alias("product_id"), "category_description"
    )
    return fold_ops.uplift_effect(model.predict(test_rows).join(categories, "product_id"), "prediction", h.cfg)


def forecast_ranges(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF, share: float = 0.9) -> DataFrame:
    """Each series' next quantity with the range that its errors since ``cutoff`` suggest.

    The errors are those of a model trained before ``cutoff``; the prediction is that of the same parameters
    fitted on all rows.  Both range ends are null for a series without deliveries since ``cutoff``.
    """
    h = history(spark, tables_dir)
    params = stored_or_default(spark, tables_dir, "sale")
    target = _causal_target(h)
    recent = F.col("date") >= F.to_date(F.lit(cutoff))
    past, present = fit_trees_together([target.table.where(~recent), target.table], target.feature_cols, "sale", params)
    errors = past.predict(target.table.where(recent)).withColumn("error", F.col("sale") - F.col("prediction"))
    ranges = decode(error_ranges(errors, share), h.dictionaries)
    quantity = F.col("prediction")
    return _scored_series(h, present, target.feature_cols).join(ranges, ["delivery_point_id", "product_id"], "left").select(
        "delivery_point_id", "product_id", quantity.alias("quantity"), (quantity + F.col("error_low")).alias("quantity_low"),
        (quantity + F.col("error_high")).alias("quantity_high"), F.coalesce("test_rows", F.lit(0)).alias("test_rows"),
    )


def monthly_backtest(spark: SparkSession, tables_dir: str, year: int = 2021, parallelism: int = 6) -> DataFrame:
    """For each month of ``year``: train on everything before it, measure the error in it."""
    h = history(spark, tables_dir)
    params = stored_or_default(spark, tables_dir, "sale")
    target = _causal_target(h)
    rows = target.table
    months = sorted(
        r[0] for r in rows.where(F.year("date") == year).select(F.trunc("date", "month")).distinct().collect()
    )
    before = [rows.where(F.col("date") < F.lit(month)) for month in months]
    models = fit_trees_together(before, target.feature_cols, target.label, params) if months else []

    def run(month, model):
        start = F.lit(month)
        end = F.add_months(start, 1)
        test = model.predict(rows.where((F.col("date") >= start) & (F.col("date") < end)))
        r = test.agg(
            F.count(F.lit(1)), F.avg(F.abs(F.col("sale") - F.col("prediction"))),
            F.avg(F.abs(F.col("sale") - F.col("mean_sales_7day"))),
        ).first()
        return (month, int(r[0]), float(r[1]), float(r[2]))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        out = list(pool.map(run, months, models))
    return spark.createDataFrame(out, "month date, rows bigint, mae_rows double, standin_mae double")



# ---------------------------------------------------------------- expected-result SQL

_GRID_SQL = """
cs(colsample_bytree, i1) AS (VALUES (0.3, 0), (0.5, 1), (0.7, 2), (1.0, 3)),
lr(learning_rate, i2) AS (VALUES (0.01, 0), (0.05, 1), (0.1, 2), (0.2, 3), (0.3, 4)),
md(max_depth, i3) AS (VALUES (3, 0), (4, 1), (6, 2), (5, 3), (10, 4)),
ne(n_estimators, i4) AS (VALUES (50, 0), (100, 1), (300, 2), (500, 3), (700, 4), (900, 5), (1000, 6)),
nl(num_leaves, i5) AS (VALUES (10, 0), (20, 1), (30, 2), (40, 3), (100, 4), (120, 5)),
ob(objective, i6) AS (VALUES ('tweedie', 0), ('regression', 1)),
grid AS (
  SELECT CAST(((((i1 * 5 + i2) * 5 + i3) * 7 + i4) * 6 + i5) * 2 + i6 AS INTEGER) AS candidate_id,
         CAST(colsample_bytree AS DOUBLE) AS colsample_bytree, CAST(learning_rate AS DOUBLE) AS learning_rate,
         max_depth, n_estimators, num_leaves, objective
  FROM cs, lr, md, ne, nl, ob
)
"""

_BEST_SQL = """
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY target ORDER BY searched_at DESC, state_id DESC) AS rn
    FROM tuning_state
    WHERE target IS NOT NULL AND searched_at IS NOT NULL AND max_depth IS NOT NULL AND num_leaves IS NOT NULL
      AND learning_rate IS NOT NULL AND n_estimators IS NOT NULL AND colsample_bytree IS NOT NULL
      AND objective IS NOT NULL AND searched_at <= {now}
  ) r WHERE rn = 1
)
"""

LOAD_BEST_PARAMS_SQL = f"""
WITH {_GRID_SQL}, {_BEST_SQL.format(now="(SELECT max(searched_at) + INTERVAL 1 DAY FROM tuning_state)")}
SELECT b.state_id, b.target, b.max_depth, b.num_leaves, b.learning_rate, b.n_estimators, b.colsample_bytree,
       b.objective, b.searched_at, g.candidate_id
FROM best b LEFT JOIN grid g
  ON g.max_depth = b.max_depth AND g.num_leaves = b.num_leaves AND g.learning_rate = b.learning_rate
 AND g.n_estimators = b.n_estimators AND g.colsample_bytree = b.colsample_bytree AND g.objective = b.objective
"""

PARAMETER_GRID_SQL = f"""
WITH {_GRID_SQL}
SELECT g.candidate_id, g.max_depth, g.num_leaves, g.learning_rate, g.n_estimators, g.colsample_bytree, g.objective,
       (SELECT count(*) FROM tuning_state t
        WHERE t.max_depth = g.max_depth AND t.num_leaves = g.num_leaves AND t.learning_rate = g.learning_rate
          AND t.n_estimators = g.n_estimators AND t.colsample_bytree = g.colsample_bytree AND t.objective = g.objective) AS wins
FROM grid g
"""

NEEDS_SEARCH_SQL = f"""
WITH {_BEST_SQL.format(now="TIMESTAMP '2022-01-01 00:00:00'")},
t(target) AS (VALUES ('sale'), ('days_until_next_date'))
SELECT t.target, b.searched_at AS last_searched_at,
       b.searched_at IS NULL OR TIMESTAMP '2022-01-01 00:00:00' >= b.searched_at + INTERVAL 7 DAY AS search
FROM t LEFT JOIN best b USING (target)
"""


def forecast_end_to_end(
    spark: SparkSession,
    tables_dir: str,
    now: dt.datetime | None = None,
    work_dir: str | None = None,
    store_path: str | None = None,
) -> DataFrame:
    """Every stage from raw tables to forecast and documents, written below ``work_dir`` (by default a new folder).

    A run that was stopped goes on where it was when its ``work_dir`` is passed again.  Pass a ``store_path`` of
    your own to keep searched parameters from one run to the next.
    """
    return run_forecast(spark, tables_dir, work_dir or job_folder(spark, "forecast"), now=now, store_path=store_path)
