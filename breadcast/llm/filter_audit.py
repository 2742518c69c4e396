"""How much each quality filter removes, in every order in which the filters may run.

A document is described by the set of filters it fails.  Running filters one after the other is a
path through the lattice of filter sets, from none to all; the edge from set S to S + f removes the
documents that fail f and nothing in S.  All orders share these edges, so the audit counts documents
per edge once instead of once for each order.  Counting forward how many orders reach a set, and
backward how many ways lead on from it, gives the number of orders that use an edge; removals
weighted by it add up to a filter's share over all orders (its Shapley value times their number).
The steps of a single order are read from the same edges.

Documents are counted per part and set of failed filters before anything is multiplied, so the
lattice costs the same however many documents there are.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Filters in the order of their bits.
FILTERS = "ABCDE"
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
MARKUP = "[#$%&*|]"

_GAPS = "[\\x20\\x09-\\x0D]+"
_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def failed_by_text(text: Column) -> Column:
    """Bits of the filters A to D that a text fails: few words, repeated words, many capitals, markup characters."""
    words = F.filter(F.split(text, _GAPS), lambda word: word != "")
    capitals = F.char_length(text) - F.char_length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    fails = [
        F.size(words) < LEAST_WORDS,
        100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PERCENT * F.size(words),
        100 * capitals.cast("long") > MOST_CAPITALS_PERCENT * F.char_length(text),
        text.rlike(MARKUP),
    ]
    return sum((fail.cast("int") * (1 << bit) for bit, fail in enumerate(fails)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` and ``failed`` filters: ``n``, and how many of them are labelled ``good`` and ``toxic``.

    Filter E fails a document whose text a smaller ``doc_id`` has too.  Each text has exactly one first
    document, so those are counted on their own and the rest follows by subtraction; no document has to
    meet its copies.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"),
        failed_by_text(text).alias("failed"), F.unhex(F.sha2(text, 256)).alias("text_id"),
    )
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    rows = found.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"])
    about = ["part", "failed", "good", "toxic"]
    per_text = rows.groupBy("text_id", *about).agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id"))
    firsts = per_text.groupBy("text_id").agg(F.min(F.struct("doc_id", *about)).alias("first")).select("first.*")
    copy = 1 << FILTERS.index("E")
    every = per_text.select("part", (F.col("failed") + copy).alias("failed"), "good", "toxic", "n")
    counted = every.unionByName(firsts.select(*about, F.lit(1).alias("n"))).unionByName(
        firsts.select("part", (F.col("failed") + copy).alias("failed"), "good", "toxic", F.lit(-1).alias("n"))
    )
    return counted.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def lattice_edges(n_filters: int) -> list[tuple[int, int, int]]:
    """Every edge as (filters before, the filter added, orders that use it), sets being bit masks."""
    full = (1 << n_filters) - 1
    reaching, leaving = [0] * (full + 1), [0] * (full + 1)
    reaching[0] = leaving[full] = 1
    bits = [1 << k for k in range(n_filters)]
    for state in range(1, full + 1):
        reaching[state] = sum(reaching[state ^ bit] for bit in bits if state & bit)
    for state in range(full - 1, -1, -1):
        leaving[state] = sum(leaving[state | bit] for bit in bits if not state & bit)
    return [(s, bit, reaching[s] * leaving[s | bit]) for s in range(full + 1) for bit in bits if not s & bit]


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part (a source; a missing one is ''), order of the filters and step.

    ``docs`` has ``doc_id, text, source``, ``labels`` has ``doc_id, quality, toxic``; other columns are
    ignored.  A null text counts as empty, an unlabelled document as neither good nor toxic.  Without
    documents there are no parts and no rows.
    """
    spark = docs.sparkSession
    edges = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(("before", "added", "orders"), e)]) for e in lattice_edges(len(FILTERS))])
    counts = failure_counts(docs, labels).select("*", F.explode(edges).alias("edge")).select("*", "edge.*")
    failed = F.col("failed")
    fails, gone = failed.bitwiseAND(F.col("added")) != 0, failed.bitwiseAND(F.col("before")) != 0

    def total(condition: Column, of: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(of)).otherwise(0))

    per_edge = counts.groupBy("part", "before", "added", "orders").agg(
        total(~gone & ~fails).alias("kept"),
        total(~gone & fails).alias("removed"),
        total(gone & fails).alias("redundant"),
        total(failed == F.col("added")).alias("unique_fails"),
        total(~gone & fails, "good").alias("good_lost"),
        total(~gone & fails, "toxic").alias("toxic_lost"),
    )
    shares = per_edge.groupBy("part", "added").agg(F.sum(F.col("orders") * F.col("removed")).alias("shapley"))
    steps = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, k in enumerate(order, 1):
            steps.append(("".join(FILTERS[i] for i in order), step, before, 1 << k))
            before |= 1 << k
    read = F.broadcast(spark.createDataFrame(steps, "filter_order string, step int, before int, added int"))
    return per_edge.join(shares, ["part", "added"]).join(read, ["before", "added"]).select(
        "part", "filter_order", "step", *_COUNTS, "shapley"
    )
