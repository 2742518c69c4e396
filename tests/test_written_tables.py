"""Tables that jobs write: they hold what the job returns, and rejected rows are kept beside them."""

import datetime as dt

from breadcast.jobs import features, forecast, loading, preparation
from breadcast.session import checkpoint_root
from table_rows import rows_of


def new_folder(spark, name, job):
    """Runs ``job`` and returns its rows and the one folder called ``name-...`` that it made."""
    from pathlib import Path

    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.glob(f"{name}-*"))
    result = rows_of(job())
    (made,) = set(root.glob(f"{name}-*")) - before
    return result, str(made)


def test_loaded_and_rejected_rows_make_up_the_input(spark, data_root):
    tables = str(data_root / "odd")
    loaded, folder = new_folder(spark, "load", lambda: loading.load_events(spark, tables))
    assert rows_of(spark.read.parquet(f"{folder}/events")) == loaded
    rejected = spark.read.parquet(f"{folder}/quarantine")
    counts = {(r["source"], r["reason"]): r["rows"] for r in loading.load_quality_report(spark, tables).collect()}
    assert {(r["source"], r["reason"]): r["count"] for r in rejected.groupBy("source", "reason").count().collect()} == {
        k: n for k, n in counts.items() if k[1] != "kept"
    }
    assert len(loaded) + rejected.count() == sum(counts.values())
    assert rows_of(spark.read.parquet(f"{folder}/repeated_codes")) == rows_of(loading.catalog_duplicates(spark, tables))


def test_prepared_and_feature_tables_are_written(spark, data_root):
    tables = str(data_root / "sf0.001")
    prepared, folder = new_folder(spark, "prepare", lambda: preparation.prepare_series(spark, tables))
    assert prepared and rows_of(spark.read.parquet(f"{folder}/prepared")) == prepared
    quantity, folder = new_folder(spark, "features", lambda: features.build_features(spark, tables))
    assert quantity and rows_of(spark.read.parquet(f"{folder}/quantity")) == quantity
    assert rows_of(spark.read.parquet(f"{folder}/gap")) == rows_of(features.gap_features(spark, tables))


def test_documents_are_written_as_text(spark, data_root):
    documents, folder = new_folder(spark, "documents", lambda: forecast.forecast_json(spark, str(data_root / "sf0.001")))
    text = spark.read.text(f"{folder}/text")
    assert documents and sorted(r["value"] for r in text.collect()) == sorted(d[1] for d in documents)


def test_holidays_of_given_years(spark, data_root):
    found = features.holiday_calendar(spark, str(data_root / "sf0.001"), first_year=2018, last_year=2018)
    days = ["01-01", "01-02", "01-07", "02-15", "02-16", "04-06", "04-07", "04-08", "04-09", "05-01", "05-02", "11-11", "11-12"]
    assert sorted(r["date"] for r in found.collect()) == [dt.date.fromisoformat(f"2018-{d}") for d in days]
