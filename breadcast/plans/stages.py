"""The forecast as five composable stages, for callers that run it step by step.

    load_data -> prepare -> make_engineering -> train_model -> make_predictions

Each stage takes and returns DataFrames (or a small dict of them), so a caller
can persist, inspect or replace any step.  ``load_data`` reads the order
system's text exports; the rest work on whatever tables the previous stage
produced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breadcast.config import DEFAULT, ForecastConfig
from breadcast.functions.holidays import holidays_covering
from breadcast.jobs.features import History
from breadcast.operators.dictionaries import label_dictionaries
from breadcast.operators.features import forecast_horizon, gap_feature_names, quantity_feature_names
from breadcast.operators.forecast import FORECAST_COLUMNS, forecast_documents
from breadcast.operators.loading import load_events
from breadcast.operators.preparation import prepare_series
from breadcast.plans.forecasting import model_forecast
from breadcast.plans.training import Target, TrainingResult, train_models
from breadcast.session import cut_lineage
from breadcast.sources.files import read_catalog_file, read_event_files
from breadcast.sources.param_store import ParameterStore


def load_data(
    spark: SparkSession, deliveries_path: str, returns_path: str, catalog_path: str, cfg: ForecastConfig = DEFAULT
) -> dict[str, DataFrame]:
    """Reads the three exports and returns the loaded deliveries, loaded returns and the catalog."""
    catalog = read_catalog_file(spark, catalog_path).withColumnRenamed("product_id", "procut_code")
    events = (
        read_event_files(spark, deliveries_path).withColumn("source", F.lit("delivery"))
        .unionByName(read_event_files(spark, returns_path).withColumn("source", F.lit("return")))
        .withColumn("loaded_at", F.lit(None).cast("timestamp_ntz"))
    )
    loaded = load_events(events, catalog, cfg)
    return {
        "product_deliveries": loaded.where(F.col("source") == "delivery"),
        "product_returns": loaded.where(F.col("source") == "return"),
        "products_category": catalog.withColumnRenamed("procut_code", "product_id"),
    }


def prepare(product_deliveries: DataFrame, product_returns: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """The prepared table from loaded deliveries and returns."""
    return prepare_series(product_deliveries.unionByName(product_returns), cfg)


def make_engineering(prepared: DataFrame, cfg: ForecastConfig = DEFAULT) -> dict:
    """Both feature tables, the dictionaries and the history they derive from."""
    prepared = cut_lineage(prepared)
    holidays = cut_lineage(holidays_covering(prepared, "date", years_after=1))
    history = History(prepared, holidays, label_dictionaries(prepared), forecast_horizon(prepared), cfg)
    return {
        "quantity_features": history.quantity(),
        "gap_features": history.gap(),
        "dictionaries": history.dictionaries,
        "history": history,
    }


def train_model(
    spark: SparkSession,
    engineered: dict,
    state: DataFrame,
    now: dt.datetime,
    store: ParameterStore | None = None,
) -> TrainingResult:
    """Searches or reuses parameters per target and refits both models; ``store`` keeps what a search finds."""
    cfg = engineered["history"].cfg
    targets = [
        Target("sale", cut_lineage(engineered["quantity_features"]), quantity_feature_names(cfg), "sale"),
        Target(
            "days_until_next_date", cut_lineage(engineered["gap_features"]), gap_feature_names(cfg),
            "days_until_next_date",
        ),
    ]
    return train_models(spark, targets, state, now, store=store, max_age_days=cfg.max_param_age_days)


def make_predictions(trained: TrainingResult, engineered: dict) -> dict[str, DataFrame]:
    """The forecast table and its per-shop JSON documents."""
    forecast = model_forecast(engineered["history"], trained.models).select(*FORECAST_COLUMNS)
    return {"forecast": forecast, "documents": forecast_documents(forecast)}
