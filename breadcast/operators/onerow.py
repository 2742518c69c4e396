"""Attaching the result of a global aggregate to every row.

A global aggregate (``df.agg(...)``) always has exactly one row.  Adding its
columns to another table is written as a join with that one broadcast row,
which Spark runs as a map-side pass; it never pairs two sets of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """``df`` with the columns of the one-row table ``one_row`` added to every row."""
    return df.crossJoin(F.broadcast(one_row))
