"""Near-duplicate documents by a chosen-path similarity join over word shingles.

In each of ``TREES`` independent trees, documents branch ``DEPTH`` times by a minwise shingle, so two
documents of similarity s stay together in one tree with probability s ** DEPTH; over all trees, more
than 0.999 of the pairs at the threshold meet in some node.  A node of more than ``BLOCK`` documents
branches again, and again, as long as that parts it: boilerplate brings many documents together that
are not alike.  There, each document follows two shingles at a time, so that alike ones hardly ever
lose each other.  Documents with the same shingles are one from the start.

A small node is compared exhaustively, on full sets.  What no shingle parts are mostly near copies; such
a node is compared in blocks of at most ``BLOCK`` documents, and which documents share one differs from
tree to tree.  Documents that are then still apart from most of their node are compared with all of it.
Only links that hold a component together leave a task, so a large group of copies does not turn into
all its pairs.
"""

from __future__ import annotations

from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breadcast.llm.bitsets import MOST_BITS, bitset, has
from breadcast.llm.components import connected_components
from breadcast.llm.words import grams, mix, word_hashes
from breadcast.session import cut_lineage

TREES, DEPTH = 10, 3
BLOCK = 256
#: A large node branches by the best two of this many shingles, if each leaves at most this share of its pairs together.
CHOICES, STILL_TOGETHER = 10, 0.6

_SEEDS = np.random.default_rng(5).integers(0, 1 << 63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TEXTS_AT_ONCE = 512


def shingle_sets(texts: list[str], n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of up to 512 texts, sorted within each text, and where each text's begin.

    A text with fewer than ``n_words`` words has all of them as its only shingle; one without words has none.
    """
    hashes, first = word_hashes(texts, lower=True)
    counts = np.diff(first)
    inside = np.arange(len(hashes)) - np.repeat(first[:-1], counts)
    full = np.flatnonzero(inside <= np.repeat(counts, counts) - n_words)
    owner = np.repeat(np.arange(len(texts)), counts)
    found, of = [grams(hashes, n_words)[full]], [owner[full]]
    for k in np.flatnonzero((counts > 0) & (counts < n_words)):
        found.append(grams(hashes[first[k] : first[k + 1]], int(counts[k])))
        of.append(np.array([k]))
    keys = np.unique((np.concatenate(of).astype(np.uint64) << np.uint64(54)) | (np.concatenate(found) >> np.uint64(10)))
    starts = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(54))
    return keys & np.uint64((1 << 54) - 1), starts


def _parts(batches, size: int = _TEXTS_AT_ONCE):
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            part = batch.slice(at, size)
            yield part.column(0), [t or "" for t in part.column(1).to_pylist()]


def summaries(docs: DataFrame, n_words: int) -> DataFrame:
    """``doc_id, n_shingles, set_id, minwise`` of each document; ``set_id`` is equal for equal sets, and null for empty ones."""

    def summarise(batches):
        for ids, texts in _parts(batches):
            items, starts = shingle_sets(texts, n_words)
            sizes = np.diff(starts)
            some = np.flatnonzero(sizes)
            minwise = np.zeros((len(texts), len(_SEEDS)), np.int32)
            set_ids = np.zeros(len(texts), np.uint64)
            if len(some):
                at = starts[:-1][some]
                for k, seed in enumerate(_SEEDS):
                    scattered = (items ^ (items >> np.uint64(23))) * seed
                    minwise[some, k] = (mix(np.minimum.reduceat(scattered ^ (scattered >> np.uint64(32)), at)) >> np.uint64(33)).astype(np.int32)
                set_ids[some] = np.add.reduceat(mix(items), at)
            yield pa.RecordBatch.from_arrays(
                [
                    ids,
                    pa.array(sizes.astype(np.int64)),
                    pa.array(set_ids.view(np.int64), mask=sizes == 0),
                    pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * len(_SEEDS), minwise.ravel()),
                ],
                ["doc_id", "n_shingles", "set_id", "minwise"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        summarise, "doc_id long, n_shingles long, set_id long, minwise array<int>"
    )


def _chosen(wanted: DataFrame):
    """Keeps the rows of record batches whose first column is an ``id`` of ``wanted``, and a few others."""
    bits = min(MOST_BITS, 1 << max(10, (16 * wanted.count()).bit_length()))
    sought = wanted.sparkSession.sparkContext.broadcast(bitset(wanted, "id", bits))

    def chosen(batches):
        for batch in batches:
            batch = batch.filter(batch.column(0).is_valid())
            # Both kinds of remainder agree, as the number of bits is a power of two.
            yield batch.filter(pa.array(has(sought.value, batch.column(0).to_numpy().view(np.uint64))))

    return chosen


def _sets(docs: DataFrame, wanted: DataFrame, n_words: int) -> DataFrame:
    """``id, items``: the sorted shingles, as bytes, of each document in ``wanted`` (``id``), and of a few others.

    Documents are told apart where they are read, so the texts of those that have nothing to be compared with stay there.
    """
    chosen = _chosen(wanted)

    def collect(batches):
        for ids, texts in _parts(chosen(batches)):
            items, starts = shingle_sets(texts, n_words)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([items[a:b].tobytes() for a, b in zip(starts, starts[1:])], pa.binary())], ["id", "items"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(collect, "id long, items binary")


def _alike(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of up to ``2 * BLOCK`` sets are at least ``percent`` per cent alike, as a matrix."""
    sizes = np.array([len(s) for s in sets])
    _, item, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, common = np.repeat(np.arange(len(sets)), sizes), uses[item] > 1
    item, owner = (np.cumsum(uses > 1) - 1)[item[common]], owner[common]
    order = np.argsort(item, kind="stable")
    item, owner = item[order], owner[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(item[-1]) + 1 if len(item) else 0, 8192):  # a strip of the sets' incidence matrix at a time
        a, b = np.searchsorted(item, [low, low + 8192])
        strip = np.zeros((len(sets), 8192), np.float32)
        strip[owner[a:b], item[a:b] - low] = 1
        shared += strip @ strip.T
    return 100 * shared >= percent * (sizes[:, None] + sizes - shared)


def _forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links enough to hold every component of the matrix together."""
    unseen, links = np.ones(len(linked), bool), []
    for start in range(len(linked)):
        if unseen[start]:
            unseen[start], waiting = False, [start]
            while waiting:
                here = waiting.pop()
                new = np.flatnonzero(linked[here] & unseen)
                unseen[new] = False
                waiting += new.tolist()
                links += [(here, other) for other in new.tolist()]
    return links


def _links(blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that join the documents under each ``key`` (``key, id``) whose sets are alike."""

    def compare(batches):
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, block in groupby(rows, key=lambda row: row[0]):
            held = {row[1]: np.frombuffer(row[2], np.uint64) for row in block}
            ids = list(held)
            if links := _forest(_alike(list(held.values()), percent)):
                yield pa.RecordBatch.from_arrays([pa.array([ids[k] for k in side]) for side in zip(*links)], ["a", "b"])

    dealt = blocks.join(sets, "id").select("key", "id", "items").repartition("key").sortWithinPartitions("key")
    return dealt.mapInArrow(compare, "a long, b long")


def _apart(members: DataFrame, components: DataFrame) -> DataFrame:
    """``key, id``: in nodes of several blocks, each document outside the main component with every block."""
    large = members.where("n_blocks > 1").join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    large = cut_lineage(large)
    main = large.groupBy("node", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("node").agg(F.max_by("component", "n").alias("main"))
    outside = large.join(main, "node").where("component != main")
    strays = outside.join(outside.groupBy("node").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("n_parts")), "node")
    strays = strays.withColumn("part", F.pmod(F.xxhash64("id"), "n_parts"))
    asked = strays.select("node", "id", "part", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("block"))
    parts = strays.select("node", "n_parts").distinct()
    others = large.join(parts, "node").select("node", "id", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)).alias("part"), "block")
    return asked.unionByName(others).select(F.xxhash64("node", "block", "part").alias("key"), "id").distinct()


def _branch_again(crowded: DataFrame) -> DataFrame:
    """``node, id`` below large nodes (``tree, node, n, id, minwise``): small ones, and large ones that nothing parts.

    Every round leaves at most ``STILL_TOGETHER`` of a node's pairs in each of its two branchings, so it ends.
    """
    own = F.slice(F.concat("minwise", "minwise"), F.col("tree") * DEPTH + DEPTH + 1, CHOICES)
    settled = []
    while not crowded.isEmpty():
        branches = crowded.select("*", F.posexplode(own).alias("choice", "token"))
        sizes = branches.groupBy("node", "n", "choice", "token").agg(F.count(F.lit(1)).alias("m"))
        together = F.sum(F.col("m").cast("double") * F.col("m")) / F.col("n") / F.col("n")
        parting = sizes.groupBy("node", "n", "choice").agg(together.alias("together")).where(F.col("together") <= STILL_TOGETHER)
        best = parting.groupBy("node").agg(F.slice(F.sort_array(F.collect_list(F.struct("together", "choice"))), 1, 2).alias("best"))
        best = cut_lineage(best.where("size(best) = 2").select("node", F.explode("best.choice").alias("choice")))
        settled.append(crowded.join(best, "node", "left_anti").select("node", "id"))
        taken = branches.join(best, ["node", "choice"]).select("tree", F.xxhash64("node", "choice", "token").alias("node"), "id", "minwise")
        below = cut_lineage(taken.join(taken.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "node"))
        settled.append(below.where(F.col("n") <= BLOCK).select("node", "id"))
        crowded = below.where(F.col("n") > BLOCK)
    return reduce(DataFrame.unionByName, settled)


def _nodes(rows: DataFrame) -> DataFrame:
    """``node, n, who``: nodes with several documents; ``who`` is equal for equal members."""
    return rows.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("who")).where("n > 1")


def candidate_blocks(firsts: DataFrame) -> DataFrame:
    """``node, id, n_blocks, block``: documents (``doc_id, minwise``) that are to be compared with those of their block."""
    path = lambda t: F.xxhash64(F.lit(t), *[F.col("minwise")[t * DEPTH + k] for k in range(DEPTH)])
    own = firsts.select(F.col("doc_id").alias("id"), "minwise", F.xxhash64("doc_id", "minwise").alias("row"))
    rows = own.select("id", "row", F.posexplode(F.array(*[path(t) for t in range(TREES)])).alias("tree", "node"))
    nodes = cut_lineage(_nodes(rows))
    large = nodes.where(F.col("n") > BLOCK).select("node", "n")
    rows_below = rows.select("node", "id")
    if not large.isEmpty():
        # The shingles are fetched for the rows of large nodes alone: with every row they would be most of the shuffle.
        crowded = rows.join(large, "node").drop("id").join(own, "row").drop("row")
        below = cut_lineage(_branch_again(cut_lineage(crowded)))
        nodes = nodes.where(F.col("n") <= BLOCK).unionByName(_nodes(below))
        rows_below = rows_below.join(large, "node", "left_anti").unionByName(below)
    nodes = nodes.groupBy("n", "who").agg(F.min("node").alias("node"))  # trees often find the same few documents
    n_blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("node", "id"), n_blocks).cast("int")
    return cut_lineage(rows_below.join(nodes, "node").select("node", "id", n_blocks.alias("n_blocks"), block.alias("block")))


def near_duplicates(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Documents are linked when their sets of ``n_words``-word shingles (A to Z in lower case) have an
    intersection of at least ``percent`` per cent of their union; a component is named by its smallest
    ``doc_id``, the one that is kept.  Texts that are null or have no word are linked with nothing.
    Repeated rows of one ``doc_id`` each get its result.
    """
    summary = cut_lineage(summaries(docs, n_words))
    distinct = summary.where("set_id is not null and doc_id is not null").groupBy("set_id", "n_shingles")
    firsts = cut_lineage(distinct.agg(F.min(F.struct("doc_id", "minwise")).alias("f")).select("f.doc_id", "f.minwise", "set_id", "n_shingles"))

    members = candidate_blocks(firsts)
    sets = cut_lineage(_sets(docs, members.select("id").distinct(), n_words).dropDuplicates(["id"]))
    links = cut_lineage(_links(members.select(F.xxhash64("node", "block").alias("key"), "id"), sets, percent))
    found = connected_components(links)
    apart = cut_lineage(_apart(members, found))
    if not apart.isEmpty():
        few = sets.mapInArrow(_chosen(apart.select("id").distinct()), sets.schema)
        more = cut_lineage(_links(apart, few, percent))
        if not more.isEmpty():
            found = connected_components(links.unionByName(more))

    named = firsts.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "set_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
    result = summary.select("doc_id", "n_shingles", "set_id").join(named, ["set_id", "n_shingles"], "left")
    component = F.coalesce("component_id", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
