"""Packing tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full sequences, after a shorter first piece; every
piece is then placed by bounded-space online best fit.  Open sequences are kept by their free
space, and a bitset over the free spaces finds the tightest one that still takes a piece.  At most
``OPEN_SEQUENCES`` stay open; beyond that the fullest is closed.

Pieces are dealt into groups of about ``GROUP_PIECES`` by a hash of their keys and each group is
packed on its own, so the work spreads over the cluster and a task's memory has a bound.  Only
lengths are shuffled, not tokens.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breadcast.llm.pieces import encoder_for, read_definition
from breadcast.session import cut_lineage

GROUP_PIECES = 50_000
OPEN_SEQUENCES = 512


def cut_points(n_tokens: int, capacity: int) -> list[int]:
    """Where the pieces of a document of ``n_tokens`` begin, with its end; only the first may be short."""
    short = n_tokens % capacity
    return [0] * (short > 0) + list(range(short, n_tokens + 1, capacity))


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenizes whole texts, appends ``end_id`` and cuts them into pieces of at most ``capacity`` ids.

    Returns ``doc_id, piece, start, length, ids_crc32``.  A null text counts as empty: its only
    piece holds the end id.  Repeated documents each get their own pieces.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))
    end = int(end_id).to_bytes(4, "little")

    def encode(batches):
        encoder = encoder_for(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = encoder.encode(text or "") + end
                    cuts = cut_points(len(ids) // 4, capacity)
                    rows += [
                        (doc_id, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))
                    ]
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def best_fit(lengths: list[int], capacity: int, open_sequences: int = OPEN_SEQUENCES) -> tuple[list[int], list[int]]:
    """Places pieces in their order; returns each one's sequence (numbered from 0) and offset there."""
    by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    mask = n_open = n_sequences = 0
    sequences, offsets = [], []
    for length in lengths:
        fitting = mask >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = by_free[free].pop()
            if not by_free[free]:
                mask ^= 1 << free
            n_open -= 1
        else:
            free, sequence = capacity, n_sequences
            n_sequences += 1
        sequences.append(sequence)
        offsets.append(capacity - free)
        free -= length
        if free:
            if n_open == open_sequences:
                fullest = (mask & -mask).bit_length() - 1
                by_free[fullest].pop()
                if not by_free[fullest]:
                    mask ^= 1 << fullest
                n_open -= 1
            by_free[free].append(sequence)
            mask |= 1 << free
            n_open += 1
    return sequences, offsets


def pack(pieces: DataFrame, keys: list[str], capacity: int = 2048, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to ``pieces``, whose ``length`` is from 1 to ``capacity``.

    ``keys`` tell the pieces apart; pieces equal in all of them are packed side by side like any
    others.  An empty input gives an empty result.
    """
    pieces = cut_lineage(pieces)
    groups = max(1, -(-pieces.count() // group_pieces))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sample(frac=1, random_state=0) if len(group) else group
        sequences, offsets = best_fit(group["length"].tolist(), capacity)
        return group.drop(columns="_group").assign(
            sequence_id=(int(group["_group"].iloc[0]) << 32) + np.array(sequences, dtype="int64"),
            offset=np.array(offsets, dtype="int64"),
        )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(groups)).cast("long"))
    return dealt.groupBy("_group").applyInPandas(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenizes, cuts and packs ``docs``: one row per piece with its sequence and place there."""
    return pack(token_pieces(docs, tokenizer_file, capacity, end_id), ["doc_id", "piece"], capacity)
