"""Boosted forests on binned features, fitted with one pass over the rows per tree level.

The split points of the features are found once per model, and every row keeps only the
numbers of its bins: one byte per feature instead of eight.  Rows stay where they are,
in blocks of numpy arrays.  A pass adds up, per tree, node, feature and bin, how many rows there
are and what response they ask for; these sums, whose size does not depend on the number of
rows, are all that leaves a task, and the best split of every node follows from them.  Of two
sibling nodes only the smaller one is summed up, the other one is the rest of their parent.

Several fits, each on rows of its own, may share the passes: a pass is one Spark job however many
fits take part.  Their blocks then stand in one RDD, whose partitions belong to one fit each.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 32
# Rows from which the split points are read, and rows of one block and of one partition of blocks.
SAMPLED_ROWS = 20_000
BLOCK_ROWS = 1 << 15
PARTITION_ROWS = 1_000_000
LEAST_PARTITION_ROWS = 8_192
# Trees that each pass applies again before the rows' totals are stored anew.
TREES_BETWEEN_TOTALS = 20
# How often a bootstrap sample holds one row: 2**16 equally likely outcomes.
_COPIES = np.searchsorted(np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 9)])), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


@dataclass
class Forest:
    """Trees as arrays, one row each: nodes level by level, then leaves.

    A row goes right where the bin of ``feature`` is above ``split``.  A node without a split has ``BINS`` there.
    """

    feature: np.ndarray
    split: np.ndarray
    value: np.ndarray

    def joined(self, other: "Forest") -> "Forest":
        return Forest(*[np.concatenate([a, b]) for a, b in zip(vars(self).values(), vars(other).values())])

    def places(self, bins: np.ndarray, tree: int, levels: int) -> np.ndarray:
        """For each row of ``bins`` (features x rows), the node it reaches in ``tree`` after so many levels."""
        place = np.zeros(bins.shape[1], np.min_scalar_type((1 << levels) - 1))
        for level in range(levels):
            right = np.zeros(bins.shape[1], bool)
            for node in range(1 << level):
                at = (1 << level) - 1 + node
                split = int(self.split[tree, at])
                if split < BINS:
                    right |= (bins[self.feature[tree, at]] > split) & (place == node)
            place = place << 1 | right
        return place

    def total(self, bins: np.ndarray, first: int = 0, last: int | None = None) -> np.ndarray:
        """The sum of the trees' values for each row."""
        levels, total = self.value.shape[1].bit_length() - 1, np.zeros(bins.shape[1])
        for tree in range(len(self.value))[first:last]:
            total += self.value[tree][self.places(bins, tree, levels)]
        return total


def split_points(rows: DataFrame, features: list[str], n: int, seed: int) -> list[np.ndarray]:
    """Up to ``BINS - 1`` values per feature that part ``rows`` evenly, read from a random sample."""
    share = min(1.0, SAMPLED_ROWS / max(1, n))
    sample = rows.select(*[F.col(c).cast("double") for c in features])
    return [_even_points(c.to_numpy()) for c in (sample.sample(share, seed) if share < 1 else sample).toArrow().columns]


def _even_points(column: np.ndarray) -> np.ndarray:
    values, counts = np.unique(column[~np.isnan(column)], return_counts=True)
    last = np.arange(len(values) - 1)
    if len(values) > BINS:
        wanted = counts.sum() * np.arange(1, BINS) / BINS
        last = np.unique(np.searchsorted(counts.cumsum(), wanted))
        last = last[last < len(values) - 1]
    return (values[last] + values[last + 1]) / 2


def to_bins(columns: list[np.ndarray], points: list[np.ndarray]) -> np.ndarray:
    """Bin numbers (features x rows); missing values belong to the last bin."""
    return np.stack([np.searchsorted(p, c).astype(np.uint8) for c, p in zip(columns, points)])


def binned_blocks(rows: DataFrame, features: list[str], label: str, points: list[np.ndarray], n: int, base: float, fits: int = 1) -> RDD:
    """The rows as blocks ``(key, bins, label, total)``, dealt evenly over the cores that ``fits`` at a time leave to each."""

    def pack(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        for number, batch in enumerate(batches):
            *columns, y = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "number": pa.array([number], pa.int32()),
                "bins": [to_bins(columns, points).tobytes()], "y": [y.astype(float).tobytes()],
            })

    def merge(part, packed):
        found = sorted(packed, key=lambda r: (r["part"], r["number"]))
        while found:
            taken, size = [], 0
            while found and size < BLOCK_ROWS:
                taken.append(found.pop(0))
                size += len(taken[-1]["y"]) // 8
            y = np.concatenate([np.frombuffer(r["y"]) for r in taken])
            bins = np.concatenate([np.frombuffer(r["bins"], np.uint8).reshape(len(features), -1) for r in taken], axis=1)
            yield (part, len(found)), bins, y, np.full(len(y), base)

    cores = -(-rows.sparkSession.sparkContext.defaultParallelism // fits)
    partitions = min(cores * -(-n // (cores * PARTITION_ROWS)), -(-n // LEAST_PARTITION_ROWS))
    doubles = rows.select(*[F.col(c).cast("double") for c in (*features, label)])
    packed = doubles.mapInArrow(pack, "part int, number int, bins binary, y binary").repartition(max(1, partitions))
    return packed.rdd.mapPartitionsWithIndex(merge).persist(StorageLevel.MEMORY_AND_DISK)


def with_totals(blocks: RDD, owners: list[int], added: list[Forest] | None) -> RDD:
    """Blocks whose totals include the trees in ``added``, one forest per fit; ``owners`` names each partition's fit."""
    if not added:
        return blocks
    return blocks.mapPartitionsWithIndex(lambda part, found: ((*b[:3], b[3] + added[owners[part]].total(b[1])) for b in found))


def _node_sums(block, forest: Forest, level: int, slots: np.ndarray, response: Callable, seed: int) -> np.ndarray:
    """Sums of one block: trees x slots x (rows, response[, weight]) x features x bins.

    ``slots`` gives the place of each node's sums, or -1 for nodes that are not summed up.  Two features share
    a count over pairs of bins, from which the sums of either follow.  Rows and response share one too: as whole
    numbers, the response in steps below a millionth of its largest value, they have room side by side in a double.
    """
    key, bins, y, total = block
    trees, features = len(slots), len(bins)
    asked, *weights = response(y, total)
    copies = _COPIES[np.random.default_rng([seed, *key]).integers(0, 1 << 16, (trees, len(y)), np.uint16)]
    small = np.uint16 if slots.shape[1] * BINS**2 <= 1 << 17 else np.int64
    pairs = [bins[i].astype(small) * small(BINS) + bins[min(i + 1, features - 1)] for i in range(0, features, 2)]
    n_slots = max(1, slots.shape[1] // 2)
    most, largest = max(1, int(copies.sum(1, dtype=np.int64).max())), np.abs(asked).max(initial=0.0) or 1.0
    steps = 2.0 ** np.floor(np.log2(2.0**51 / most**2))
    one_row = 2 * most * steps
    stats = [np.rint(asked * (steps / largest)) + one_row, *weights]
    both = np.empty((len(stats), len(pairs), n_slots, BINS, BINS))
    sums = np.empty((trees, n_slots, len(stats), 2 * len(pairs), BINS))
    for tree in range(trees):
        slot = slots[tree].astype(np.int16)[forest.places(bins, tree, level)]
        rows = np.flatnonzero((slot >= 0) & (copies[tree] > 0))
        times, start = copies[tree][rows], slot[rows].astype(small) * small(BINS**2)
        values = [times * a[rows] for a in stats]
        for i, pair in enumerate(pairs):
            cells = pair.take(rows) + start
            for s, value in enumerate(values):
                both[s, i] = np.bincount(cells, value, n_slots * BINS**2).reshape(n_slots, BINS, BINS)
        sums[tree, :, :, ::2], sums[tree, :, :, 1::2] = (both.sum(axis).transpose(2, 0, 1, 3) for axis in (4, 3))
    sums = sums[:, :, :, :features]
    counts = np.rint(sums[:, :, :1] / one_row)
    return np.concatenate([counts, (sums[:, :, :1] - counts * one_row) * (largest / steps), sums[:, :, 1:]], 2)


def _best_splits(sums: np.ndarray, tried: int, least_rows: int, rng: np.random.Generator):
    """Per tree and node the feature and bin with the largest gain among ``tried`` random features (bin ``BINS``: none).

    Also returns the sums left and right of the split.
    """
    trees, nodes, _, features, _ = sums.shape
    left = sums.cumsum(-1)
    every = left[:, :, :, :1, -1:]
    right = every - left
    allowed = rng.random((trees, nodes, features)).argsort(-1).argsort(-1) < tried
    with np.errstate(divide="ignore", invalid="ignore"):
        score = lambda s: s[:, :, 1] ** 2 / s[:, :, -1 if s.shape[2] == 3 else 0]
        gain = score(left) + score(right) - score(every)
        floor = 1e-10 * np.abs(score(every))[..., 0, 0]
    valid = (left[:, :, 0] >= least_rows) & (right[:, :, 0] >= least_rows) & allowed[..., None]
    gain = np.where(valid & np.isfinite(gain), gain, 0.0).reshape(trees, nodes, -1)
    best = gain.argmax(-1)
    found = np.take_along_axis(gain, best[..., None], -1)[..., 0] > floor
    feature, split = np.where(found, best // BINS, 0), np.where(found, best % BINS, BINS)
    t, n = np.ogrid[:trees, :nodes]
    at = (t, n, slice(None), feature, np.minimum(split, BINS - 1))
    return feature, split, np.where(found[..., None], left[at], every[..., 0, 0]), np.where(found[..., None], right[at], 0.0)


class _Growing:
    """The trees of one fit while they grow, level by level, from the sums of its rows."""

    def __init__(self, trees: int, depth: int, share: float, least_rows: int, seed: int):
        self.share, self.least_rows, self.rng = share, least_rows, np.random.default_rng(seed)
        nodes = (trees, (1 << depth) - 1)
        self.forest = Forest(np.zeros(nodes, np.int16), np.full(nodes, BINS, np.int16), np.zeros((trees, 1 << depth)))
        self.slots, self.sums, self.small_left = np.zeros((trees, 1), np.int64), None, None

    def split(self, level: int, measured: np.ndarray) -> None:
        """Splits the nodes of ``level`` by the sums that ``slots`` asked for."""
        trees = len(self.slots)
        if level:
            rest, here = self.sums - measured, self.small_left[..., None, None, None]
            pair = np.stack([np.where(here, measured, rest), np.where(here, rest, measured)], 2)
            self.sums = pair.reshape(trees, 1 << level, *measured.shape[2:])
        else:
            self.sums = measured
        tried = max(1, int(np.ceil(self.share * self.sums.shape[3])))
        feature, split, left, right = _best_splits(self.sums, tried, self.least_rows, self.rng)
        nodes = slice((1 << level) - 1, (2 << level) - 1)
        self.forest.feature[:, nodes], self.forest.split[:, nodes] = feature, split
        # A node without a split passes all its rows to the left.
        self.small_left = (left[..., 0] <= right[..., 0]) & (split < BINS)
        parent = np.where(split < BINS, np.arange(1 << level), -1)
        self.slots = np.stack([np.where(self.small_left, parent, -1), np.where(self.small_left, -1, parent)], 2).reshape(trees, -1)
        ends = np.stack([left, right], 2).reshape(trees, 2 << level, -1)
        weight = ends[..., -1 if ends.shape[-1] == 3 else 0]
        if self.forest.value.shape[1] == 2 << level:
            self.forest.value = np.divide(ends[..., 1], weight, out=np.zeros_like(weight), where=weight > 0)


def _added(sums: dict[int, np.ndarray], more: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    return sums | {fit: sums[fit] + found if fit in sums else found for fit, found in more.items()}


def grow_forests(
    blocks: RDD, owners: list[int], trees: int, depth: int, share: float, least_rows: int, response: Callable, seed: int
) -> list[Forest]:
    """Per fit, trees fitted side by side to ``response(label, total)``, each on a bootstrap sample of the fit's rows.

    ``owners`` names the fit, from 0, that each partition of ``blocks`` belongs to.  ``response`` returns the first
    derivative of the loss, downhill, and unless it is 1 everywhere the second one.  Each split tries a random
    ``share`` of the features.
    """
    fits = [_Growing(trees, depth, share, least_rows, seed) for _ in range(max(owners) + 1)]
    for level in range(depth):
        asked = [(fit.forest, fit.slots) for fit in fits]

        def measure(part, found, level=level, asked=asked):
            sums = None
            for block in found:
                more = _node_sums(block, asked[owners[part]][0], level, asked[owners[part]][1], response, seed)
                sums = more if sums is None else np.add(sums, more, out=sums)
            return [] if sums is None else [{owners[part]: sums}]

        # Sums of many nodes are first added up among the tasks, so that few of them reach the driver at once.
        measured = blocks.mapPartitionsWithIndex(measure).treeReduce(_added, 2 if len(owners) << level > 256 else 1)
        for number, fit in enumerate(fits):
            fit.split(level, measured[number])
    return [fit.forest for fit in fits]


def grow_forest(blocks: RDD, trees: int, depth: int, share: float, least_rows: int, response: Callable, seed: int) -> Forest:
    """The forest of a single fit, see ``grow_forests``."""
    return grow_forests(blocks, [0] * blocks.getNumPartitions(), trees, depth, share, least_rows, response, seed)[0]
