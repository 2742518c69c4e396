"""Near-duplicate embeddings by NN-descent: a neighbour graph refined through neighbours of neighbours.

The first lists come from random partitions of the space, so many that two vectors at the linking
threshold share a cell with a chance of ``MEETING_CHANCE``, however large the table.  Each refinement
then brings every vector's neighbours, in both directions, together at that vector, compares them with
each other and keeps the nearest ``NEIGHBOURS`` of each.  A list in which every neighbour is a near duplicate is
saturated: its vector may have many more.  Each comparison therefore also gives links enough to hold
together all that it found linked, and a component's links are then counted exactly, block against block.

A cell of more than ``BLOCK`` vectors is first compared in blocks.  Then each vector outside the cell's
main component is compared with all of its blocks, so no link between components that share a cell is lost.

Recall is audited on one vector of each of ``AUDITED`` components against all others, so a pair weighs
as much as a large cluster.  While too many links are missed, more random partitions and refinements
are added; a result that still misses too many is an error.  No comparison holds more than a few blocks,
so a cluster of any size is spread over tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breadcast.llm.components import connected_components
from breadcast.llm.near_duplicates import _apart, _forest
from breadcast.session import cut_lineage

LEAST_TREES, NEIGHBOURS, REFINEMENTS = 12, 6, 2
MEETING_CHANCE = 0.9999
BLOCK, LEAF = 512, 64
AUDITED, LEAST_RECALL, MOST_ROUNDS = 1000, 0.99, 6
#: The audit leaves out links so close to the threshold that rounding decides on them.
ROUNDING = 1e-9


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Unit vectors in double precision, from lists of one length."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(embeddings: DataFrame) -> DataFrame:
    """``id, vector`` of the vectors that have a direction: no null or non-finite component, not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    good = F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    return embeddings.where(good).select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"))


def _partitions(count: int, least: float) -> tuple[int, int]:
    """How many random partitions ``count`` vectors need, and by how many planes each is cut."""
    bits = min(60, max(1, math.ceil(math.log2(max(2, count / LEAF)))))
    together = (1 - math.acos(max(-1.0, min(1.0, least))) / math.pi) ** bits
    apart = min(max(1 - together, 1e-9), 1 - 1e-9)
    return max(LEAST_TREES, math.ceil(math.log(1 - MEETING_CHANCE) / math.log(apart))), bits


def _codes(vectors: DataFrame, round_: int, trees: int, bits: int) -> DataFrame:
    """``key, id, vector``: each vector under the cell it lies in, in each of the random partitions."""

    def place(batches):
        for batch in batches:
            sizes = np.diff(batch.column("vector").offsets.to_numpy())
            keys = np.empty((batch.num_rows, trees), np.int64)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                unit = _matrix(batch.column("vector").take(pa.array(rows)))
                planes = np.random.default_rng([round_, int(size)]).normal(size=(size, trees * bits))
                sides = (unit @ planes > 0).reshape(len(rows), trees, bits)
                keys[rows] = sides @ (1 << np.arange(bits, dtype=np.int64))
            lists = pa.ListArray.from_arrays(np.arange(batch.num_rows + 1, dtype=np.int32) * trees, keys.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), lists], ["id", "vector", "cells"])

    placed = vectors.mapInArrow(place, f"id long, vector {vectors.schema['vector'].dataType.simpleString()}, cells array<long>")
    return placed.select("id", "vector", F.posexplode("cells").alias("tree", "cell")).select(
        F.xxhash64("tree", "cell", F.size("vector")).alias("key"), "id", "vector"
    )


def _crowded(cells: DataFrame) -> DataFrame:
    """``node, id, n_blocks, block`` of the vectors in cells (``key, id``) that are compared in several blocks."""
    sizes = cells.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("n_blocks")).where("n_blocks > 1")
    block = F.pmod(F.xxhash64("key", "id"), "n_blocks").cast("int")
    return cells.join(sizes, "key").select(F.col("key").alias("node"), "id", "n_blocks", block.alias("block"))


def _compared(groups: DataFrame, least: float, most: int) -> DataFrame:
    """Compares the vectors under each ``key``, ``most`` at a time: ``id, other, similarity``.

    Gives the nearest of each vector, and links enough to hold together all vectors that were found linked.
    """

    def blocks(batches):
        key, held = None, []
        for batch in batches:
            keys = batch.column("key").to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if held and (keys[a] != key):
                    yield pa.Table.from_batches(held).combine_chunks()
                    held = []
                key = keys[a]
                for at in range(a, b, most):
                    held.append(batch.slice(at, min(most, b - at)))
                    if sum(h.num_rows for h in held) >= most:
                        yield pa.Table.from_batches(held).combine_chunks()
                        held = []
        if held:
            yield pa.Table.from_batches(held).combine_chunks()

    def compare(batches):
        found, n = [], 0
        for block in blocks(batches):
            ids, first = np.unique(block.column("id").to_numpy(), return_index=True)
            if len(ids) < 2:
                continue
            unit = _matrix(block.column("vector").combine_chunks().take(pa.array(first)))
            near = unit @ unit.T
            np.fill_diagonal(near, -2)
            k = min(NEIGHBOURS, len(ids) - 1)
            best = np.argpartition(-near, k - 1, axis=1)[:, :k]
            linked = near >= least
            tied = np.flatnonzero(linked.any(axis=1))
            parents, children = tied[np.array(_forest(linked[np.ix_(tied, tied)]), int).reshape(-1, 2).T]
            rows = np.concatenate([np.repeat(np.arange(len(ids)), k), children])
            others = np.concatenate([best.ravel(), parents])
            found.append((ids[rows], ids[others], near[rows, others]))
            n += len(rows)
            if n > 100_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["id", "other", "similarity"])
                found, n = [], 0
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["id", "other", "similarity"])

    dealt = groups.repartition("key").sortWithinPartitions("key", F.xxhash64("key", "id"))
    return dealt.mapInArrow(compare, "id long, other long, similarity double")


def _nearest(candidates: DataFrame) -> DataFrame:
    """The ``NEIGHBOURS`` best candidates of each id."""
    ranked = F.array_sort(F.collect_set(F.struct((-F.col("similarity")).alias("away"), "other")))
    lists = candidates.groupBy("id").agg(F.slice(ranked, 1, NEIGHBOURS).alias("near"))
    return lists.select("id", F.explode("near").alias("n")).select("id", "n.other", (-F.col("n.away")).alias("similarity"))


def _refined(graph: DataFrame, vectors: DataFrame, least: float) -> DataFrame:
    """Candidates from comparing, at every vector, its neighbours and those it is a neighbour of."""
    members = graph.select(F.col("id").alias("key"), F.col("other").alias("id")).unionByName(graph.select(F.col("other").alias("key"), "id"))
    return _compared(members.distinct().join(vectors, "id").select("key", "id", "vector"), least, BLOCK)


def _components(candidates: DataFrame, least: float) -> DataFrame:
    return connected_components(candidates.where(F.col("similarity") >= least).select(F.col("id").alias("a"), F.col("other").alias("b")))


def _recall(vectors: DataFrame, components: DataFrame, least: float) -> float:
    """Mean share of an audited vector's true links that lie inside its component, each component weighing alike."""
    known = vectors.join(components, "id", "left").select("id", "vector", F.coalesce("component", "id").alias("component"))
    one_each = known.groupBy("component").agg(F.min_by("id", F.xxhash64("id")).alias("id"))
    chosen = one_each.orderBy(F.xxhash64("id")).limit(AUDITED).select("id")
    audited = vectors.sparkSession.sparkContext.broadcast(known.join(F.broadcast(chosen), "id").toArrow())

    def count(batches):
        asked = audited.value.combine_chunks()
        lists = asked.column("vector").combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        ids, own = asked.column("id").to_numpy(), asked.column("component").to_numpy()
        for batch in batches:
            there = np.diff(batch.column("vector").offsets.to_numpy())
            for size in np.intersect1d(sizes, there):
                a, b = np.flatnonzero(sizes == size), np.flatnonzero(there == size)
                near = _matrix(lists.take(pa.array(a))) @ _matrix(batch.column("vector").take(pa.array(b))).T
                linked = near >= least + ROUNDING
                linked &= ids[a][:, None] != batch.column("id").to_numpy()[b]
                kept = linked & (own[a][:, None] == batch.column("component").to_numpy()[b])
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(linked.sum(axis=1)), pa.array(kept.sum(axis=1))], ["id", "n", "kept"])

    links = known.mapInArrow(count, "id long, n long, kept long").groupBy("id").agg(F.sum("n").alias("n"), F.sum("kept").alias("kept"))
    recall = links.where("n > 0").agg(F.avg(F.col("kept") / F.col("n"))).first()[0]
    return 1.0 if recall is None else recall


def _link_counts(members: DataFrame, least: float) -> DataFrame:
    """``id, n_links``: how many other vectors of its component each one is linked with, block against block."""
    sized = members.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    block = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / BLOCK))
    packed = members.join(sized, "component").groupBy("component", block.alias("block"))
    blocks = cut_lineage(packed.agg(F.collect_list(F.struct("id", "vector")).alias("rows")))

    def count(batches):
        for batch in batches:
            for left, right in zip(batch.column("rows"), batch.column("others")):
                a, b = left.values, right.values
                linked = _matrix(a.field("vector")) @ _matrix(b.field("vector")).T >= least
                linked &= a.field("id").to_numpy()[:, None] != b.field("id").to_numpy()
                yield pa.RecordBatch.from_arrays([a.field("id"), pa.array(linked.sum(axis=1))], ["id", "n"])

    pairs = blocks.join(blocks.select("component", F.col("rows").alias("others")), "component").select("rows", "others")
    return pairs.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n_links"))


def similar_vectors(embeddings: DataFrame, least: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``embeddings`` (``vec_id, embedding``).

    Vectors are linked from a cosine of ``least`` on; a component is named by its smallest ``vec_id``,
    the one that is kept.  Vectors that are null or zero or hold null or non-finite components, and
    vectors of different lengths, are not linked.  Repeated rows of one ``vec_id`` count as one.
    Raises ``RuntimeError`` if the audit still finds too many links missed after ``MOST_ROUNDS`` rounds.
    """
    vectors = cut_lineage(usable(embeddings).dropDuplicates(["id"]))
    count, candidates, components = vectors.count(), None, None
    trees, bits = _partitions(count, least)
    for round_ in range(MOST_ROUNDS if count else 0):
        cells = _codes(vectors, round_, trees, bits)
        new = _compared(cells, least, BLOCK)
        candidates = cut_lineage(new if candidates is None else candidates.unionByName(new))
        for _ in range(REFINEMENTS):
            closer = _refined(cut_lineage(_nearest(candidates)), vectors, least)
            met = cut_lineage(candidates.unionByName(closer))
            candidates = _nearest(met).unionByName(met.where(F.col("similarity") >= least)).distinct()
        components = _components(candidates, least)
        crowded = cut_lineage(_crowded(cells.select("key", "id")))
        if not crowded.isEmpty():
            asked = _apart(crowded, components).join(vectors, "id").select("key", "id", "vector")
            candidates = cut_lineage(candidates.unionByName(_compared(asked, least, 4 * BLOCK)))
            components = _components(candidates, least)
        recall = _recall(vectors, components, least)
        if recall >= LEAST_RECALL:
            break
    else:
        if count:
            raise RuntimeError(f"only {recall:.1%} of the audited links were found, {LEAST_RECALL:.0%} are needed")
    ids = embeddings.select(F.col("vec_id").cast("long").alias("id"))
    if components is None:
        return ids.select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    counts = _link_counts(vectors.join(components, "id"), least)
    found = ids.join(components, "id", "left").join(counts, "id", "left")
    component = F.coalesce("component", "id")
    return found.select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )
