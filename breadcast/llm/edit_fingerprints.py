"""Fingerprints of whole texts that stay alike under small edits.

A text is embedded by one random walk over all its characters: at every step the walk
writes the character it stands on, and a coin shared by all texts - one per step and character -
decides whether it moves on.  After an insertion or deletion the walks of two texts soon meet again,
so texts at a small edit distance get embeddings at a small Hamming distance.  A fingerprint samples
``COORDINATES`` places of the embedding, the same ones for texts of the same length, and keeps one
byte for the characters found at each; the share of equal bytes estimates how much two texts agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

COORDINATES = 128
BLOCK = 256
_STEPS, _RUN = 2 * BLOCK, 4

_random = np.random.default_rng(20)
_COINS = _random.integers(0, 2, (_STEPS + _RUN, 256)).astype(np.int64)
_COINS[:, 0] = 0  # 0 stands for the end of a text
_COINS[_STEPS:] = _COINS[:_RUN]  # coins repeat after _STEPS steps
_SHARES = _random.random(COORDINATES)
_MIX = _random.integers(1, 1 << 32, _RUN, dtype=np.uint64) | np.uint64(1)


def _sampled_blocks(n_blocks: int) -> np.ndarray:
    """For every count of blocks up to ``n_blocks`` the block that each coordinate samples."""
    block = np.arange(n_blocks, dtype=np.uint64)[:, None]
    rank = (block + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) ^ (np.arange(COORDINATES, dtype=np.uint64) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F)
    rank = (rank ^ (rank >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    rank ^= rank >> np.uint64(32)
    smallest = np.minimum.accumulate(rank, axis=0)
    return np.maximum.accumulate(np.where(rank == smallest, block.astype(np.int64), 0), axis=0)


_sampled = _sampled_blocks(64)


def embed(codes: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Walks on from each ``place`` in ``codes``: the next ``_STEPS + _RUN`` characters written, and the places after ``_STEPS``."""
    place, walked = place.copy(), np.empty((_STEPS + _RUN, len(place)), np.uint8)
    for step, coins in enumerate(_COINS):
        if step == _STEPS:
            reached = place.copy()
        here = codes.take(place)
        walked[step] = here
        place += coins.take(here)
    return walked, reached


def _letters(texts: list[str]) -> np.ndarray:
    """One byte, 1 to 255, for each character, and a 0 after each text."""
    letters = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
    codes = (((letters * np.uint32(2654435761)) >> np.uint32(8)) % np.uint32(255) + np.uint32(1)).astype(np.uint8)
    codes[np.cumsum([len(t) + 1 for t in texts]) - 1] = 0
    return codes


def fingerprints(texts: list[str]) -> list[str]:
    """A hexadecimal fingerprint for each whole text; the empty text has one of its own."""
    global _sampled
    if not texts:
        return []
    lengths = np.array([len(t) for t in texts])
    codes = np.concatenate([_letters(texts[at : at + 200]) for at in range(0, len(texts), 200)])  # a few at a time, for memory
    order = np.argsort(-lengths, kind="stable")  # the walks still under way are always the first ones
    place, lengths = (np.cumsum(lengths + 1) - lengths - 1)[order], lengths[order]
    blocks = np.maximum(1, -(-lengths // BLOCK))
    if blocks[0] > len(_sampled):
        _sampled = _sampled_blocks(int(blocks[0]))
    chosen = _sampled[blocks - 1].astype(np.int32)
    row, coordinate = np.divmod(np.argsort(chosen, axis=None, kind="stable").astype(np.int32), np.int32(COORDINATES))
    ends = np.cumsum(np.bincount(chosen.ravel(), minlength=blocks[0]))
    found = np.empty(chosen.shape, np.uint8)
    for block in range(blocks[0]):
        walked, place = embed(codes, place[: np.searchsorted(-blocks, -block)])
        here = slice(ends[block - 1] if block else 0, ends[block])
        r, c = row[here], coordinate[here]
        step = (_SHARES[c] * 2 * np.clip(lengths[r] - block * BLOCK, 0, BLOCK)).astype(np.int64)
        values = np.zeros(len(r), np.uint64)
        for k in range(_RUN):
            values += walked[step + k, r].astype(np.uint64) * _MIX[k]
        values ^= values >> np.uint64(23)
        found[r, c] = (values * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(56)).astype(np.uint8)
    prints = np.empty_like(found)
    prints[order] = found
    return [p.tobytes().hex() for p in prints]


@F.pandas_udf(T.StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """Column function: the fingerprint of each whole text, null counting as empty."""
    return pd.Series(fingerprints(texts.fillna("").tolist()), dtype=object)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bytes in two fingerprints, 0 to 1."""
    places = F.sequence(F.lit(0), F.lit(COORDINATES - 1))
    equal = F.filter(places, lambda i: F.substr(a, i * 2 + 1, F.lit(2)) == F.substr(b, i * 2 + 1, F.lit(2)))
    return F.size(equal) / F.lit(float(COORDINATES))


def near_copies(prints: DataFrame, least: float = 0.8, band_bytes: int = 4) -> DataFrame:
    """Documents that are near copies of an earlier one: ``doc_id, near_doc_id, likeness``.

    ``prints`` holds ``doc_id`` and ``fingerprint``.  The fingerprint is cut into bands of sampled
    places; a document is compared with the smallest ``doc_id`` of each band value it has, and kept
    where their whole fingerprints agree in a share of at least ``least``.  A band value costs one
    comparison per document however many share it.
    """
    width = 2 * band_bytes
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(COORDINATES // band_bytes - 1)),
        lambda i: F.concat_ws(":", i.cast("string"), F.substr("fingerprint", i * width + 1, F.lit(width))),
    )
    banded = prints.select("doc_id", "fingerprint", F.explode(bands).alias("band"))
    leaders = banded.groupBy("band").agg(F.min(F.struct("doc_id", "fingerprint")).alias("leader"), F.count(F.lit(1)).alias("n"))
    pairs = banded.join(leaders.where("n > 1"), "band").where(F.col("leader.doc_id") < F.col("doc_id"))
    return (
        pairs.select("doc_id", F.col("leader.doc_id").alias("near_doc_id"), likeness(F.col("fingerprint"), F.col("leader.fingerprint")).alias("likeness"))
        .where(F.col("likeness") >= least)
        .distinct()
    )
