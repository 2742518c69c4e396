"""Global orderings computed without funnelling rows through one task.

A window with no ``partitionBy`` sends every row to a single task.  These
helpers give the same answers - dense numbering in a sort order, or the
running maximum of everything earlier - with a range-partitioned sort, a
per-partition pass and a table of per-partition offsets whose size is the
number of partitions, which is what gets broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from breadcast.session import cut_lineage

_LOW_BITS = (1 << 33) - 1


def _tag_partitions(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """Range-partition and sort by ``order_cols``; tag rows with (partition, index in partition).

    ``monotonically_increasing_id`` holds the partition index in its upper bits and the row's
    index in the partition in its lower 33 bits.  The tagged rows are checkpointed, so every
    later use sees the same tags even if a stage is recomputed.
    """
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    tagged = cut_lineage(ordered.withColumn("_mid", F.monotonically_increasing_id()))
    return tagged.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    )


def global_row_number(df: DataFrame, order_cols: list[str], out_col: str, start: int = 0) -> DataFrame:
    """Adds ``out_col``: the row's 0-based (or ``start``-based) position in ``order_cols`` order."""
    tagged = _tag_partitions(df, order_cols)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(out_col, F.col("_offset") + F.col("_local") + F.lit(start))
        .drop("_mid", "_part", "_local", "_offset")
    )


def running_max_before(
    df: DataFrame, group_col: str, order_col: str, value_col: str, out_col: str
) -> DataFrame:
    """Adds ``out_col``: max of ``value_col`` over rows of the same group with a strictly smaller ``order_col``.

    Rows are first reduced to one per (group, order) value, so ties share one prefix.
    Those keys are range-partitioned; inside a partition a rows frame gives the strict
    prefix, and the maxima of earlier partitions of the same group come from a table
    with one row per partition.  The result is joined back to the rows on the key.
    """
    keys = df.groupBy(group_col, order_col).agg(F.max(value_col).alias("_kmax"))
    tagged = _tag_partitions(keys, [group_col, order_col])
    inside = Window.partitionBy("_part", group_col).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    per_part = tagged.groupBy("_part", group_col).agg(F.max("_kmax").alias("_pmax"))
    earlier = Window.partitionBy(group_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_part.select("_part", group_col, F.max("_pmax").over(earlier).alias("_carry"))
    prefix = (
        tagged.withColumn("_inside", F.max("_kmax").over(inside))
        .join(F.broadcast(carried), ["_part", group_col])
        .select(group_col, order_col, F.greatest("_inside", "_carry").alias(out_col))
    )
    return df.join(prefix, [group_col, order_col])
