"""Integer codes for labels: season, product and delivery point.

The models take the series keys and the season as plain numbers.  A code is
the label's rank among the distinct labels present, in code-point order of the
text ('10' before '2'), from 0 without gaps.  All three dictionaries are
numbered in one distributed ordered pass (see ``ordering``), never by a
window over all labels in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breadcast.functions.calendar import season
from breadcast.operators.ordering import global_row_number
from breadcast.operators.onerow import attach

# Labelled columns, in the order the dictionaries are listed.
ENCODED_COLUMNS = ("season", "product_id", "delivery_point_id")


def build_dictionaries(labels: DataFrame) -> DataFrame:
    """(dictionary, label) rows, not necessarily distinct, to (dictionary, label, code)."""
    distinct = labels.select("dictionary", "label").where(F.col("label").isNotNull()).distinct()
    numbered = global_row_number(distinct, ["dictionary", "label"], "_pos")
    first = numbered.groupBy("dictionary").agg(F.min("_pos").alias("_first"))
    return (
        numbered.join(F.broadcast(first), "dictionary")
        .select("dictionary", "label", (F.col("_pos") - F.col("_first")).cast("int").alias("code"))
    )


def label_dictionaries(prepared: DataFrame) -> DataFrame:
    """The three dictionaries of a prepared table (season of each row's date, product, point)."""
    seasons = prepared.select(F.lit("season").alias("dictionary"), season(F.col("date")).alias("label")).distinct()
    products = prepared.select(F.lit("product_id").alias("dictionary"), F.col("product_id").alias("label")).distinct()
    points = prepared.select(
        F.lit("delivery_point_id").alias("dictionary"), F.col("delivery_point_id").alias("label")
    ).distinct()
    return build_dictionaries(seasons.unionByName(products).unionByName(points))


def dictionary(dictionaries: DataFrame, name: str) -> DataFrame:
    return dictionaries.where(F.col("dictionary") == name).select("label", "code")


def encode(df: DataFrame, dictionaries: DataFrame, columns=ENCODED_COLUMNS, unseen_as_size: bool = False) -> DataFrame:
    """Replaces each labelled column by its code.

    Seasons are at most four, so that dictionary is broadcast; the product and
    point dictionaries are joined by the planner's size-based choice.  With
    ``unseen_as_size`` a label missing from its dictionary gets the dictionary's
    size as code instead of null.
    """
    out = df
    for name in columns:
        d = dictionary(dictionaries, name).withColumnRenamed("label", "_label").withColumnRenamed("code", "_code")
        if name == "season":
            d = F.broadcast(d)
        out = out.join(d, out[name] == d["_label"], "left")
        code: Column = F.col("_code")
        if unseen_as_size:
            size = dictionaries.where(F.col("dictionary") == name).agg(F.count(F.lit(1)).cast("int").alias("_size"))
            out = attach(out, size)
            code = F.coalesce(code, F.col("_size"))
        cols = [code.alias(name) if c == name else F.col(c) for c in df.columns]
        out = out.select(*cols)
    return out


def decode(df: DataFrame, dictionaries: DataFrame, columns=("product_id", "delivery_point_id")) -> DataFrame:
    """Restores the original label texts of coded columns."""
    out = df
    for name in columns:
        d = dictionary(dictionaries, name).withColumnRenamed("label", "_label").withColumnRenamed("code", "_code")
        out = out.join(d, out[name] == d["_code"], "left")
        out = out.select(*[F.col("_label").alias(name) if c == name else F.col(c) for c in df.columns])
    return out
