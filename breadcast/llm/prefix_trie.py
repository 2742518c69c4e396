"""The trie of turns that conversations share from their start, with totals for every node.

Training on conversations repeats every shared beginning.  This job finds each distinct sequence of
first turns, how many conversations start with it and how much text could be encoded once instead.

Conversations are dealt into range shards by their sequence of turns, so a shard holds neighbours in
the trie.  In a shard the turns become small numbers in padded matrices, sorted by numpy's lexsort.
Going through the columns, a row that has differed from the one before it in this or an earlier column
starts a new node, and sums between such starts are the nodes' totals.  Only nodes on the path of a
shard's first or last conversation can go on in another shard.  These, at most two paths a shard, are put
together afterwards; all others are complete.

Copies of one conversation are spread over shards by their ids, and their digest is streamed, so a
sequence that a large share of all conversations has is never held in memory.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breadcast.llm.words import mix
from breadcast.session import cut_lineage

#: Turns in a shard, about.
SHARD_TURNS = 400_000
#: Columns that are padded and sorted at a time, so one long conversation does not widen all rows.
BAND = 32
#: Ids in one row of a list that is streamed.
IDS_A_ROW = 1_000

_NODE = (
    "key_a long, key_b long, parent_a long, parent_b long, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, chars long, ends_sha256 string, shared boolean, ends array<string>"
)
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def sequence_order(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Rows in order of their turn numbers (a shorter one before those it begins), then of ``ids``."""
    group = np.zeros(len(ids), np.int64)
    for first in range(0, int(lengths.max(initial=0)), BAND):
        rows = np.flatnonzero(lengths > first)
        column = np.arange(first, first + BAND)
        inside = column < lengths[rows, None]
        padded = np.zeros(inside.shape, np.int64)
        padded[inside] = turns[(starts[rows, None] + column)[inside]] + 1
        order = np.lexsort([*padded.T[::-1], group[rows]])
        keys = np.column_stack([group[rows], padded])[order]
        changed = np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]
        place = np.zeros(len(ids), np.int64)
        place[rows[order]] = np.cumsum(changed)
        group = np.unique(group * (len(rows) + 1) + place, return_inverse=True)[1]
    return np.lexsort([ids, group])


def shard_nodes(ids: np.ndarray, paths: list[bytes], chars: np.ndarray) -> pd.DataFrame:
    """All nodes that the conversations of one shard pass; totals of ``shared`` ones leave out shared descendants.

    ``paths`` holds 16 bytes for each turn of a conversation, ``chars`` the lengths of all turns, one
    conversation after the other.
    """
    halves = np.frombuffer(b"".join(paths), ">u8").astype(np.uint64).reshape(-1, 2)
    lengths = np.array([len(path) // 16 for path in paths], np.int64)
    starts = np.cumsum(lengths) - lengths
    by_value = np.lexsort([halves[:, 1], halves[:, 0]])
    turns = np.zeros(len(halves), np.int64)
    if len(halves):
        turns[by_value] = np.cumsum(np.r_[0, (np.diff(halves[by_value], axis=0) != 0).any(axis=1)])
    order = sequence_order(turns, starts, lengths, ids)
    ids, lengths, starts = ids[order], lengths[order], starts[order]

    n = len(ids)
    rows, changed = np.arange(n), np.zeros(n, bool)
    keys = np.zeros((2, n), np.uint64)
    node_of_row, levels, made = np.zeros(n, np.int64), [], 0
    depth = 0
    while len(rows):
        if depth:
            at = starts[rows] + depth - 1
            apart = np.r_[True, (np.diff(rows) > 1) | (turns[at[1:]] != turns[at[:-1]])]
            changed[rows] |= apart
            keys[:, rows] = mix(keys[:, rows] * np.uint64(0x9E3779B97F4A7C15) + halves[at].T + np.uint64(depth))
            begins = np.flatnonzero(changed[rows] | (np.arange(len(rows)) == 0))
        else:
            begins = np.array([0])
        first_rows, counts = rows[begins], np.diff(np.r_[begins, len(rows)])
        ending = lengths[rows] == depth
        level = {
            "key_a": keys[0, first_rows].view(np.int64), "key_b": keys[1, first_rows].view(np.int64),
            "parent": node_of_row[first_rows] if depth else np.array([-1]),
            "conv_id": np.minimum.reduceat(ids[rows], begins), "depth": np.full(len(begins), depth), "n_convs": counts,
            "chars": chars[starts[first_rows] + depth - 1] if depth else np.array([0]),
            "first_row": first_rows, "n_ends": np.add.reduceat(ending.astype(np.int64), begins),
            "shared": (first_rows == 0) | (rows[begins + counts - 1] == n - 1),
        }
        levels.append(pd.DataFrame(level))
        node_of_row[rows] = made + np.repeat(np.arange(len(begins)), counts)
        made += len(begins)
        rows = rows[~ending]
        depth += 1
    nodes = pd.concat(levels, ignore_index=True)
    nodes = _with_subtree_totals(nodes, ~nodes["shared"].to_numpy())
    parent, shared = nodes["parent"].to_numpy(), nodes["shared"].to_numpy()
    nodes["parent_a"], nodes["parent_b"] = nodes["key_a"].to_numpy()[parent], nodes["key_b"].to_numpy()[parent]
    nodes["parent_conv_id"] = pd.array(nodes["conv_id"].to_numpy()[parent], "Int64")
    nodes.loc[shared[parent] | (parent < 0), "parent_conv_id"] = pd.NA
    digests, lists = [], []
    for first, count, is_shared in zip(nodes["first_row"], nodes["n_ends"], shared):
        texts = [str(i) for i in ids[first : first + count].tolist()]  # conversations that end in a node stand first in it
        digests.append(hashlib.sha256(",".join(texts).encode()).hexdigest() if count and not is_shared else _NO_ENDS)
        lists.append([",".join(texts[k : k + IDS_A_ROW]) for k in range(0, count, IDS_A_ROW)] if is_shared else [])
    nodes["ends_sha256"], nodes["ends"] = digests, lists
    return nodes


def _with_subtree_totals(nodes: pd.DataFrame, counts: np.ndarray) -> pd.DataFrame:
    """Adds up children, leaves and saved text towards the root, from nodes where ``counts`` is true.

    ``parent`` is a row number (-1: none) and nodes stand by depth.  Totals that ``nodes`` has already are added to.
    """
    parent, depth = nodes["parent"].to_numpy(), nodes["depth"].to_numpy()
    zero = np.zeros(len(nodes), np.int64)
    children, leaves, saved = (nodes[c].to_numpy(np.int64, copy=True) if c in nodes else zero.copy() for c in ("n_children", "n_leaves", "saved_tokens"))
    bounds = np.searchsorted(depth, np.arange(depth.max() + 2))
    for low, high in zip(bounds[-2::-1], bounds[:0:-1]):
        own = np.arange(low, high)[counts[low:high]]
        leaves[own] += children[own] == 0
        saved[own] += (nodes["n_convs"].to_numpy()[own] - 1) * nodes["chars"].to_numpy()[own]
        below = own[parent[own] >= 0]
        np.add.at(children, parent[below], 1)
        np.add.at(leaves, parent[below], leaves[below])
        np.add.at(saved, parent[below], saved[below])
    return nodes.assign(n_children=children, n_leaves=leaves, saved_tokens=saved)


def _joined(parts: pd.DataFrame) -> pd.DataFrame:
    """Puts the shards' parts of shared nodes together: at most two paths of each shard."""
    keys = ["depth", "key_a", "key_b"]
    sums = {c: "sum" for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")}
    first = {c: "first" for c in ("parent_a", "parent_b", "chars")}
    nodes = parts.groupby(keys, as_index=False, sort=True).agg({"conv_id": "min", **sums, **first})
    place = {key: k for k, key in enumerate(zip(nodes["depth"], nodes["key_a"], nodes["key_b"]))}
    above = zip(nodes["depth"] - 1, nodes["parent_a"], nodes["parent_b"])
    nodes["parent"] = [place.get(key, -1) for key in above]
    nodes = _with_subtree_totals(nodes, np.ones(len(nodes), bool))
    parent = nodes["parent"].to_numpy()
    nodes["parent_conv_id"] = pd.array(nodes["conv_id"].to_numpy()[parent], "Int64")
    nodes.loc[parent < 0, "parent_conv_id"] = pd.NA
    return nodes


def _streamed_digests(lists: DataFrame) -> DataFrame:
    """The digest of each key's ids in ascending order, from rows of joined ids that come in order."""

    def digest(batches):
        key, state = None, None
        for batch in batches:
            done = []
            for a, b, text in zip(*(batch.column(c).to_pylist() for c in ("key_a", "key_b", "ids"))):
                if (a, b) != key:
                    if key:
                        done.append((*key, state.hexdigest()))
                    key, state = (a, b), hashlib.sha256(text.encode())
                else:
                    state.update(b"," + text.encode())
            yield _digest_rows(done)
        if key:
            yield _digest_rows([(*key, state.hexdigest())])

    ordered = lists.repartition("key_a", "key_b").sortWithinPartitions("key_a", "key_b", "first_id")
    return ordered.mapInArrow(digest, "key_a long, key_b long, ends_sha256 string")


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[], [], []]
    kinds = (pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["key_a", "key_b", "ends_sha256"])


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per node of the trie of ``conversations`` (``conv_id``, unique, and ``turns``, structs of role and text).

    Nulls in place of turns, a role or a text count as empty; other columns are ignored.  ``conv_id``
    is the smallest of the conversations that start with the node's turns, ``n_convs`` their number and
    ``ends_sha256`` the digest of the ids of those that end there.  ``saved_tokens`` adds up, over the
    node and all below it, the characters of the last text times its repeats.  Without conversations
    there are no nodes.
    """
    empty = F.lit("")
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    role, text = (lambda t: F.coalesce(t["role"], empty)), (lambda t: F.coalesce(t["text"], empty))
    rows = cut_lineage(
        conversations.select(
            F.col("conv_id").cast("long").alias("conv_id"),
            F.unhex(F.array_join(F.transform(turns, lambda t: F.md5(F.concat(F.char_length(role(t)).cast("string"), F.lit(":"), role(t), text(t)))), "")).alias("path"),
            F.transform(turns, lambda t: F.char_length(text(t)).cast("long")).alias("chars"),
        )
    )
    shards = 1 + (rows.agg(F.sum(F.size("chars") + 1)).first()[0] or 0) // SHARD_TURNS
    columns = [part.split()[0] for part in _NODE.split(", ")]

    def nodes_of(batches):
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is not None and table.num_rows:
            lengths = table.column("chars").combine_chunks()
            found = shard_nodes(
                table.column("conv_id").to_numpy(), table.column("path").to_pylist(), lengths.flatten().to_numpy(zero_copy_only=False)
            )
            for at in range(0, len(found), 10_000):
                yield found[columns].iloc[at : at + 10_000]

    def as_batches(batches):
        for frame in nodes_of(batches):
            yield pa.RecordBatch.from_pandas(frame, schema=_ARROW_NODE, preserve_index=False)

    nodes = cut_lineage(rows.repartitionByRange(int(shards), "path", "conv_id").mapInArrow(as_batches, _NODE))
    report = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    parts = nodes.where("shared")
    listed = parts.select("key_a", "key_b", F.explode("ends").alias("ids"))
    digests = _streamed_digests(listed.withColumn("first_id", F.substring_index("ids", ",", 1).cast("long")))
    kept = [c for c in columns if c not in ("ends", "ends_sha256", "shared")]

    def join(frames):
        if frames := list(frames):
            yield _joined(pd.concat(frames))[kept]

    kinds = ", ".join(part for part in _NODE.split(", ") if part.split()[0] in kept)
    joined = cut_lineage(parts.select(*kept).repartition(1).mapInPandas(join, kinds))
    above = joined.select(F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"), F.col("conv_id").alias("_above"))
    inner = nodes.where(~F.col("shared")).join(above, ["parent_a", "parent_b"], "left")
    inner = inner.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_above"))
    joined = joined.join(digests, ["key_a", "key_b"], "left").na.fill(_NO_ENDS, ["ends_sha256"])
    return inner.select(*report).unionByName(joined.select(*report))


_ARROW_NODE = pa.schema(
    [
        (name, {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "array<string>": pa.list_(pa.string())}[kind])
        for name, kind in (part.split() for part in _NODE.split(", "))
    ]
)
