"""Bounded samples of labelled texts on which classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Longer texts are not learned from; together with the row bound this bounds the sample's size.
LONGEST_SAMPLED_TEXT = 20_000


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_label: int
) -> tuple[list[tuple[str, object]], dict[object, int]]:
    """About ``per_label`` (text, label) pairs at most of each label, and how many rows each label has.

    ``labels`` holds ``doc_id`` and ``label``; its null labels are left out.  Rows are chosen by a hash
    of ``doc_id`` before any text is read.  Repeated texts are taken once.
    """
    labels = labels.select("doc_id", label).where(F.col(label).isNotNull())
    counts = {row[label]: row["n"] for row in labels.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return [], counts
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    shares = F.create_map(*[F.lit(x) for value, n in counts.items() for x in (value, min(1.0, per_label / n))])
    chosen = labels.where(place < shares[F.col(label)]).withColumnRenamed(label, "_label")
    texts = docs.select("doc_id", "text").where(F.length("text") <= LONGEST_SAMPLED_TEXT)
    rows = texts.join(F.broadcast(chosen), "doc_id").select("text", "_label").distinct().collect()
    return sorted((row["text"], row["_label"]) for row in rows), counts
