"""Removal of passages that also stand earlier in the corpus, word for word.

A passage counts from ``window`` consecutive words on.  Every window is known by its anchor, the
smallest hash among the ``ANCHOR_WORDS``-word groups inside it; equal windows have equal anchors.
Consecutive windows with their anchor at one place form a segment, and only segments whose anchor occurs more than
once leave their document.  They are shuffled by anchor, and each anchor's segments are one shard of
the reference: in the order of the corpus, each segment is streamed through the suffix automaton of
those before it for its matching statistics, spans that match at least a window are marked, and the
segment is added to the automaton.

Anchors that occur more than once are looked up in a bitset of at most ``MOST_BITS`` bits, which is
broadcast.  A false hit there only shuffles a segment for nothing.  Anchors that occur more than
``CROWDED`` times would make a shard outgrow its task: their windows are reduced to a hash each, and all
but the first of equal ones are marked, first among texts that are read together, then by an aggregation.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breadcast.llm.bitsets import MOST_BITS, bitset, has
from breadcast.llm.words import grams, word_hashes
from breadcast.session import cut_lineage

ANCHOR_WORDS = 6
CROWDED = 5_000
_TEXTS_AT_ONCE = 500


class SuffixAutomaton:
    """All substrings of the sequences added so far."""

    def __init__(self):
        self.steps: list[dict[int, int]] = [{}]
        self.links, self.lengths = [-1], [0]

    def matches(self, words: list[int]) -> list[int]:
        """For each place the length of the longest stretch ending there that the automaton knows."""
        state = length = 0
        found = []
        for word in words:
            while state and word not in self.steps[state]:
                state = self.links[state]
                length = self.lengths[state]
            if word in self.steps[state]:
                state = self.steps[state][word]
                length += 1
            found.append(length)
        return found

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            last = self._extend(last, word)

    def _state(self, steps: dict[int, int], link: int, length: int) -> int:
        self.steps.append(steps)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.links) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The part of ``target`` that may follow ``state`` by ``word``, as a state of its own."""
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._state(dict(self.steps[target]), self.links[target], self.lengths[state] + 1)
        self.links[target] = clone
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = clone
            state = self.links[state]
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.steps[last]:
            return self._split(last, word, self.steps[last][word])
        new = self._state({}, 0, self.lengths[last] + 1)
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.links[last]
        if last >= 0:
            self.links[new] = self._split(last, word, self.steps[last][word])
        return new


def _anchors(texts: list[str], window: int) -> tuple[np.ndarray, ...]:
    """Segments of a batch: anchor, text, first word in its text, number of windows; with all word hashes and text starts."""
    hashes, first = word_hashes(texts)
    counts = np.diff(first)
    n_windows = np.maximum(0, counts - window + 1)
    small = grams(hashes, min(ANCHOR_WORDS, window))
    width, lowest, reach = window - min(ANCHOR_WORDS, window) + 1, np.arange(len(small)), 1
    while reach < width:  # the place of the smallest of `width` neighbours, the first of equals, from places over fewer
        step = min(reach, width - reach)
        left, right = lowest[: max(0, len(lowest) - step)], lowest[step:]
        lowest = np.where(small[left] <= small[right], left, right)
        reach += step
    at = np.repeat(first[:-1] - (np.cumsum(n_windows) - n_windows), n_windows) + np.arange(n_windows.sum())
    place, owner = lowest[at], np.repeat(np.arange(len(texts)), n_windows)
    change = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])])) if len(at) else at
    return small[place[change]], owner[change], at[change], np.diff(np.append(change, len(at))), hashes, first


def _batches(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
            part = batch.slice(at, _TEXTS_AT_ONCE)
            yield part.column(0), [t or "" for t in part.column(1).to_pylist()]


def _told_apart(words: np.ndarray, doc_id: np.ndarray, start: np.ndarray, window: int) -> pa.RecordBatch:
    """``words, doc_id, start, end``: the first of each equal windows, and without ``words`` the stretches of all others.

    Those others repeat the first one wherever else it stands, so copies that are read together are one from here on.
    """
    order = np.lexsort((start, doc_id, words))
    words, doc_id, start = words[order], doc_id[order], start[order]
    new = np.append(True, words[1:] != words[:-1])[: len(words)]
    leader = np.maximum.accumulate(np.where(new, np.arange(len(words)), 0))
    again = np.flatnonzero((doc_id != doc_id[leader]) | (start != start[leader]))
    again = again[np.lexsort((start[again], doc_id[again]))]
    same_run = (doc_id[again][1:] == doc_id[again][:-1]) & (np.diff(start[again]) <= 1)
    opens, closes = np.append(True, ~same_run)[: len(again)], np.append(~same_run, True)[: len(again)]
    starts, ends = np.append(start[new], start[again][opens]), np.append(start[new], start[again][closes]) + window
    owners, known = np.append(doc_id[new], doc_id[again][opens]), np.arange(len(starts)) >= new.sum()
    hashes = pa.array(np.append(words[new], np.zeros(known.sum(), np.int64)), mask=known)
    columns = [hashes, *(pa.array(c.astype(np.int64)) for c in (owners, starts, ends))]
    return pa.RecordBatch.from_arrays(columns, ["words", "doc_id", "start", "end"])


def _earlier(rows, window: int):
    """Of one shard's segments in corpus order, those stretches that the segments before them hold."""
    seen: dict[bytes, tuple] = {}
    automaton, added = SuffixAutomaton(), []
    for doc_id, start, words in rows:
        place = (doc_id, start)
        if words in seen:
            n = len(words) // 4
            if seen[words] != place:
                yield doc_id, start, start + n
            continue
        if seen:
            for known in added:
                automaton.add(np.frombuffer(known, np.uint32).tolist())
            added = []
            lengths = automaton.matches(np.frombuffer(words, np.uint32).tolist())
            yield from ((doc_id, start + k + 1 - window, start + k + 1) for k, n in enumerate(lengths) if n >= window)
        seen[words] = place
        added.append(words)


def repeated_spans(docs: DataFrame, window: int = 20) -> DataFrame:
    """``doc_id, spans``: for each document with repeated passages, (start, end) word places to remove.

    A span covers windows whose words also start earlier: in a smaller ``doc_id``, or before in the same
    document.  Repeated rows of one ``doc_id`` count as one document.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")

    def anchors(batches):
        for _, part in _batches(batches):
            yield pa.RecordBatch.from_arrays([pa.array(_anchors(part, window)[0].view(np.int64))], ["anchor"])

    counted = texts.mapInArrow(anchors, "anchor long").groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    counted = cut_lineage(counted)
    bits = min(MOST_BITS, 1 << max(10, (16 * counted.count()).bit_length()))
    repeated = docs.sparkSession.sparkContext.broadcast(bitset(counted, "anchor", bits))
    crowded = docs.sparkSession.sparkContext.broadcast(bitset(counted.where(F.col("n") > CROWDED), "anchor", min(bits, 1 << 20)))

    def segments(batches):
        for ids, part in _batches(batches):
            anchor, owner, at, n, hashes, first = _anchors(part, window)
            hit = has(repeated.value, anchor)
            anchor, owner, at, n = anchor[hit], owner[hit], at[hit], n[hit]
            alone = ~has(crowded.value, anchor)
            anchor, owner, at, n = anchor[alone], owner[alone], at[alone], n[alone]
            short = hashes.astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchor.view(np.int64)),
                    ids.take(pa.array(owner)),
                    pa.array((at - first[owner]).astype(np.int64)),
                    pa.array([short[a : a + k + window - 1].tobytes() for a, k in zip(at.tolist(), n.tolist())], pa.binary()),
                ],
                ["anchor", "doc_id", "start", "words"],
            )

    def single_windows(batches):
        for ids, part in _batches(batches):
            anchor, owner, at, n, hashes, first = _anchors(part, window)
            hit = has(repeated.value, anchor) & has(crowded.value, anchor)
            owner, at, n = np.repeat(owner[hit], n[hit]), at[hit], n[hit]
            at = np.repeat(at - (np.cumsum(n) - n), n) + np.arange(n.sum())
            yield _told_apart(grams(hashes, window)[at].view(np.int64), ids.to_numpy()[owner], at - first[owner], window)

    def mark(batches):
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        done = []
        for _, shard in groupby(rows, key=lambda row: row[0]):
            done += _earlier((row[1:] for row in shard), window)
            if len(done) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*done)], ["doc_id", "start", "end"])
                done = []
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*done)], ["doc_id", "start", "end"])

    segmented = texts.mapInArrow(segments, "anchor long, doc_id long, start long, words binary")
    sharded = segmented.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
    spans = sharded.mapInArrow(mark, "doc_id long, start long, end long")
    found = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    if counted.where(F.col("n") > CROWDED).isEmpty():
        return found
    told_apart = cut_lineage(texts.mapInArrow(single_windows, "words long, doc_id long, start long, end long"))
    known = told_apart.where("words is null").groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    windows = told_apart.where("words is not null")
    first = windows.groupBy("words").agg(F.min(F.struct("doc_id", "start")).alias("first")).select("first.*")
    first = first.groupBy("doc_id").agg(F.collect_set("start").alias("first"))
    starts = windows.groupBy("doc_id").agg(F.collect_set("start").alias("starts")).join(first, "doc_id", "left")
    later = F.array_except("starts", F.coalesce("first", F.array().cast("array<long>")))
    span = lambda start: F.struct(start.alias("start"), (start + window).alias("end"))
    both = found.unionByName(known).unionByName(starts.select("doc_id", F.transform(later, span).alias("spans")))
    return both.groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def remove_repeated(docs: DataFrame, window: int = 20) -> DataFrame:
    """Adds ``n_words``, ``n_removed`` and ``kept_text`` to ``docs``, replacing columns of these names.

    ``kept_text`` holds the words that no repeated window covers, joined by one space; it is empty for
    a text that is null, has no word or is repeated as a whole.
    """
    spans = cut_lineage(repeated_spans(docs, window)).withColumnRenamed("doc_id", "_doc_id").withColumnRenamed("spans", "_spans")
    joined = docs.join(spans, F.col("doc_id") == F.col("_doc_id"), "left").drop("_doc_id")

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def cut(texts, spans):
        import pandas as pd

        rows = []
        for text, found in zip(texts, spans):
            words = (text or "").encode("utf-8", "replace").split()
            kept = words
            if found is not None and len(found):
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, [s["start"] for s in found], 1)
                np.add.at(edges, [s["end"] for s in found], -1)
                kept = [word for word, covered in zip(words, np.cumsum(edges)) if not covered]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])

    return joined.withColumn("_cut", cut("text", "_spans")).withColumns(
        {name: F.col(f"_cut.{name}") for name in ("n_words", "n_removed", "kept_text")}
    ).drop("_cut", "_spans")
