"""The parameter store: winning tree parameters of each full search, per target.

It is an append-only Parquet table (one file per write, existing rows never
rewritten) with the layout of ``TUNING_STATE_SCHEMA``.  ``searched_at`` is
the clock: stored parameters are reused until they are a week old.  A write
repeated after a restart (same target, parameters and time) adds nothing.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breadcast.sources.tables import PARAMETER_COLUMNS, TUNING_STATE_SCHEMA

TARGETS = ("sale", "days_until_next_date")

# The tree parameter search space, each list in the order the search enumerates it.
PARAMETER_SPACE = {
    "max_depth": [3, 4, 6, 5, 10],
    "num_leaves": [10, 20, 30, 40, 100, 120],
    "learning_rate": [0.01, 0.05, 0.1, 0.2, 0.3],
    "n_estimators": [50, 100, 300, 500, 700, 900, 1000],
    "colsample_bytree": [0.3, 0.5, 0.7, 1.0],
    "objective": ["tweedie", "regression"],
}

GRID_SCHEMA = (
    "candidate_id int, max_depth int, num_leaves int, learning_rate double, n_estimators int, "
    "colsample_bytree double, objective string"
)


def parameter_candidates(space: dict = PARAMETER_SPACE) -> list[dict]:
    """Every combination of the space, numbered from 0.

    Parameter names are taken in alphabetical order and the last one varies
    fastest, so candidate 0 combines the first value of every list.
    """
    names = sorted(space)
    out = []
    for i, values in enumerate(itertools.product(*(space[n] for n in names))):
        row = dict(zip(names, values))
        row["candidate_id"] = i
        out.append(row)
    return out


def parameter_grid(spark: SparkSession, space: dict = PARAMETER_SPACE) -> DataFrame:
    rows = [
        (c["candidate_id"], c["max_depth"], c["num_leaves"], float(c["learning_rate"]), c["n_estimators"],
         float(c["colsample_bytree"]), c["objective"])
        for c in parameter_candidates(space)
    ]
    return spark.createDataFrame(rows, GRID_SCHEMA)


def candidate_wins(state: DataFrame, grid: DataFrame) -> DataFrame:
    """The candidates of ``grid`` with ``wins``: how many stored searches each has won."""
    won = state.groupBy(*PARAMETER_COLUMNS).agg(F.count(F.lit(1)).alias("wins"))
    return grid.join(won, list(PARAMETER_COLUMNS), "left").select(*grid.columns, F.coalesce("wins", F.lit(0)).alias("wins"))


def at(moment: dt.datetime):
    """A local-time timestamp literal, independent of the session time zone."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def _complete(state: DataFrame) -> DataFrame:
    cond = F.col("target").isNotNull() & F.col("searched_at").isNotNull()
    for c in PARAMETER_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return state.where(cond)


def latest_complete_search(state: DataFrame):
    """Time of the most recent stored search with complete parameters (None when empty)."""
    return _complete(state).agg(F.max("searched_at")).first()[0]


def load_best_params(state: DataFrame, now: dt.datetime | None = None, grid: DataFrame | None = None) -> DataFrame:
    """Per target, the stored row with the latest ``searched_at`` not after ``now`` (highest id on ties).

    With a ``grid``, ``candidate_id`` names the grid candidate with the same six values.
    """
    rows = _complete(state)
    if now is not None:
        rows = rows.where(F.col("searched_at") <= at(now))
    w = Window.partitionBy("target").orderBy(F.col("searched_at").desc(), F.col("state_id").desc())
    best = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    if grid is not None:
        best = best.join(F.broadcast(grid), list(PARAMETER_COLUMNS), "left")
    return best


def needs_search(state: DataFrame, now: dt.datetime, max_age_days: int = 7) -> DataFrame:
    """Per target: the last search before ``now`` and whether a new search is due."""
    spark = state.sparkSession
    targets = spark.createDataFrame([(t,) for t in TARGETS], "target string")
    last = load_best_params(state, now).select("target", F.col("searched_at").alias("last_searched_at"))
    now_col = at(now)
    due = F.col("last_searched_at").isNull() | (
        now_col >= F.col("last_searched_at") + F.make_dt_interval(F.lit(max_age_days))
    )
    return targets.join(last, "target", "left").select("target", "last_searched_at", due.alias("search"))


class ParameterStore:
    """An append-only parameter store in ``path`` (a folder of Parquet files)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(TUNING_STATE_SCHEMA).parquet(self.path)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], TUNING_STATE_SCHEMA)
            raise

    def seed_from(self, state: DataFrame) -> None:
        """Starts the store with the rows of ``state`` (for a store kept outside the source tables)."""
        state.select(*TUNING_STATE_SCHEMA.fieldNames()).write.mode("append").parquet(self.path)

    def save(self, target: str, params: dict, now: dt.datetime) -> bool:
        """Appends one row; returns False when the same search is already stored."""
        current = self.read()
        same = current.where(
            (F.col("target") == target)
            & (F.col("searched_at") == at(now))
        )
        for c in PARAMETER_COLUMNS:
            same = same.where(F.col(c) == F.lit(params[c]))
        if same.limit(1).count() > 0:
            return False
        next_id = (current.agg(F.max("state_id")).first()[0] or 0) + 1
        row = (
            next_id,
            target,
            int(params["max_depth"]),
            int(params["num_leaves"]),
            float(params["learning_rate"]),
            int(params["n_estimators"]),
            float(params["colsample_bytree"]),
            str(params["objective"]),
            now,
        )
        self.spark.createDataFrame([row], TUNING_STATE_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
        return True
