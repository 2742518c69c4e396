"""Readers of the source tables, each with a declared schema.

The order system delivers two event tables with one shared layout
(deliveries and returns), a product catalog and the parameter store of the
model search.  Reading with a declared schema keeps IDs as text (leading
zeros matter) and makes a changed upstream layout fail loudly instead of
being guessed.  Only the columns a query selects are read: Parquet column
pruning and filter pushdown apply as usual.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EVENT_COLUMNS = ("customer_id", "delivery_point_id", "date", "product_id", "quantity")

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("delivery_point_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("procut_code", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category_description", T.StringType()),
        T.StructField("pack_weight_g", T.IntegerType()),
    ]
)

PARAMETER_COLUMNS = (
    "max_depth",
    "num_leaves",
    "learning_rate",
    "n_estimators",
    "colsample_bytree",
    "objective",
)

TUNING_STATE_SCHEMA = T.StructType(
    [
        T.StructField("state_id", T.LongType()),
        T.StructField("target", T.StringType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("num_leaves", T.IntegerType()),
        T.StructField("learning_rate", T.DoubleType()),
        T.StructField("n_estimators", T.IntegerType()),
        T.StructField("colsample_bytree", T.DoubleType()),
        T.StructField("objective", T.StringType()),
        T.StructField("searched_at", T.TimestampNTZType()),
    ]
)

DELIVERIES = "product_deliveries"
RETURNS = "product_returns"
CATALOG = "products_category"
TUNING_STATE = "tuning_state"

# Values of the ``source`` column that tell the two event tables apart.
SOURCE_OF_TABLE = {DELIVERIES: "delivery", RETURNS: "return"}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DELIVERIES, EVENT_SCHEMA)


def read_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RETURNS, EVENT_SCHEMA)


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CATALOG, CATALOG_SCHEMA)


def read_tuning_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TUNING_STATE, TUNING_STATE_SCHEMA)


def read_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both event tables as one, tagged with ``source`` ('delivery' or 'return')."""
    from pyspark.sql import functions as F

    return read_deliveries(spark, tables_dir).withColumn("source", F.lit("delivery")).unionByName(
        read_returns(spark, tables_dir).withColumn("source", F.lit("return"))
    )
