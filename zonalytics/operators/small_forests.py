"""Random forests over folds small enough for one task.

A task gets the binned rows of a fold and grows a share of its trees, some at
a time as the first axis of NumPy arrays.  What it returns are votes for rows
and gains of features, never a row for each tree.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa

#: Pairs of a tree and a row that are worked on at once.
MOST_CELLS = 1 << 16
#: Votes are whole numbers, so that their sums don't depend on the order; this many make one tree.
VOTES = float(1 << 40)

P1, P2, P3, P4, P5 = (
    np.uint64(p)
    for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
)


def _rotated(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def xxhash64(seed: np.ndarray, values: np.ndarray) -> np.ndarray:
    """XXH64 of 32-bit or 64-bit whole numbers, equal to that of ``F.xxhash64``; several columns hash in a chain."""
    if values.dtype.itemsize == 4:
        h = (seed + (P5 + np.uint64(4))) ^ (values.astype(np.uint32).astype(np.uint64) * P1)
        h = _rotated(h, 23) * P2 + P3
    else:
        h = (seed + (P5 + np.uint64(8))) ^ (_rotated(values.astype(np.uint64) * P2, 31) * P1)
        h = _rotated(h, 27) * P1 + P4
    h = (h ^ (h >> np.uint64(33))) * P2
    h = (h ^ (h >> np.uint64(29))) * P3
    return h ^ (h >> np.uint64(32))


def _impurity(weights: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Gini impurity over the last axis."""
    return 1.0 - ((weights / np.where(total > 0, total, 1.0)[..., None]) ** 2).sum(axis=-1)


@dataclass(frozen=True)
class SmallForests:
    """Grows one share of a fold's trees.

    Input: fold, share, zone_id, code, bins, train.  Output: the summed votes of
    the share's trees for every row, and one row without zone_id that holds
    the features' gains, each tree's summing to 1.
    """

    SCHEMA: ClassVar[str] = "fold bigint, zone_id bigint, train boolean, code int, votes array<bigint>, gains array<double>"

    n_features: int
    classes: int
    trees: int
    depth: int
    seed: int
    mtry: int
    shares: int
    score_training: bool
    poisson: Sequence[float]

    def grow(self, table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        fold, share = table["fold"][0].as_py(), table["share"][0].as_py()
        order = np.argsort(~table["train"].to_numpy(), kind="stable")  # training rows first
        table = table.take(pa.array(order))
        zones, codes, train = (table[c].to_numpy() for c in ("zone_id", "code", "train"))
        bins = np.concatenate([c.flatten().to_numpy() for c in table["bins"].chunks]).reshape(len(zones), self.n_features)
        trees = np.arange(share, self.trees, self.shares, dtype=np.int32)
        votes, gains = np.zeros((len(zones), self.classes), np.int64), np.zeros(self.n_features)
        if train.any():
            size = max(1, MOST_CELLS // len(zones))
            for at in range(0, len(trees), size):
                more = self._some_trees(fold, trees[at : at + size], zones, codes, bins, int(train.sum()))
                votes += more[0]
                gains += more[1]
        shown = np.flatnonzero(~train | self.score_training)
        n = len(shown)
        votes = pa.array(votes[shown].ravel())
        return pa.table({
            "fold": pa.array([fold] * (n + 1), pa.int64()),
            "zone_id": pa.array([*zones[shown].tolist(), None], pa.int64()),
            "train": pa.array([*train[shown].tolist(), None], pa.bool_()),
            "code": pa.array([*codes[shown].tolist(), None], pa.int32()),
            "votes": pa.ListArray.from_arrays(pa.array([*range(0, n * self.classes + 1, self.classes), n * self.classes], pa.int32()), votes),
            "gains": pa.array([None] * n + [gains.tolist()], pa.list_(pa.float64())),
        })

    def drawn(self, fold: int, trees: np.ndarray, zones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each tree draws each row, and the trees' keys for their choice of features."""
        seed = xxhash64(np.full(1, 42, np.uint64), np.full(1, self.seed, np.int32))
        fold_key = np.full(1, fold, np.int64)
        drawn = xxhash64(xxhash64(xxhash64(seed, fold_key), trees)[:, None], zones)
        drawn = ((drawn & np.uint64((1 << 52) - 1)).astype(float) + 0.5) / float(1 << 52)
        copies = sum((drawn >= p).astype(np.int8) for p in self.poisson)
        return copies, xxhash64(xxhash64(xxhash64(seed, np.full(1, 7, np.int32)), fold_key), trees)

    def balance(self, sizes: np.ndarray) -> np.ndarray:
        """Weight of a row of each class, from the classes' numbers of training rows."""
        return sizes.sum() / (max(1, np.count_nonzero(sizes)) * np.maximum(sizes, 1))

    def best_splits(self, counts: np.ndarray, balance: np.ndarray, options: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Feature (-1: none), highest bin on the left, and weighted gain for each node.

        ``counts`` holds the drawn rows by node, optional feature, bin and class.
        """
        left = counts.cumsum(axis=2)
        right, left = (left[:, :, -1:] - left) * balance, left * balance
        whole = left[:, :, -1:]
        n_left, n_right, n_whole = left.sum(axis=-1), right.sum(axis=-1), whole.sum(axis=-1)
        after = (n_left * _impurity(left, n_left) + n_right * _impurity(right, n_right)) / np.where(n_whole > 0, n_whole, 1.0)
        gain = np.where((n_left > 0) & (n_right > 0), _impurity(whole, n_whole) - after, 0.0).reshape(len(options), -1)
        best = gain.argmax(axis=1)
        every = np.arange(len(options))
        gain = gain[every, best]
        option, place = np.divmod(best, counts.shape[2])
        return np.where(gain > 1e-12, options[every, option], -1), place, gain * n_whole[:, 0, 0]

    def votes(self, spread: np.ndarray) -> np.ndarray:
        """Votes of each leaf, from the weights of the classes in it."""
        total = spread.sum(axis=1, keepdims=True)
        return np.rint(VOTES * spread / np.where(total > 0, total, 1.0)).astype(np.int64)

    def features(self, keys: np.ndarray, first: int, width: int) -> np.ndarray:
        """Features that each tree's nodes of a level may split by, ascending."""
        nodes = np.arange(first, first + width, dtype=np.int64)
        keys = xxhash64(xxhash64(keys[:, None], nodes)[..., None], np.arange(self.n_features, dtype=np.int32))
        return np.sort(np.argsort(keys.view(np.int64), axis=-1, kind="stable")[..., : self.mtry], axis=-1)

    def _some_trees(self, fold: int, trees: np.ndarray, zones, codes, bins, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Votes for all rows, and features' gains, of trees grown from the first ``n`` rows."""
        copies, keys = self.drawn(fold, trees, zones[:n])
        balance = self.balance(np.bincount(codes[:n], minlength=self.classes))
        in_tree, in_row = np.nonzero(copies)
        copies, own = copies[in_tree, in_row].astype(float), codes[in_row]
        rows = len(zones)
        cells = in_tree * rows + in_row
        flat_bins = np.ascontiguousarray(bins).ravel()
        bin_at = np.tile(np.arange(rows) * self.n_features, len(trees))
        tree_at = np.repeat(np.arange(len(trees)), rows)
        n_bins = int(bins.max()) + 1
        node = np.zeros(len(trees) * rows, np.int64)
        gains = np.zeros((len(trees), self.n_features))
        for level in range(self.depth):
            first, width = (1 << level) - 1, 1 << level
            features = self.features(keys, first, width)
            place = tree_at * width + node - first
            # rows whose node was not split stay behind in a node of an earlier level
            here = np.flatnonzero(node[cells] >= first)
            at, code, weight = place[cells[here]], own[here], copies[here]
            begins, options = bin_at[cells[here]], features.reshape(-1, self.mtry)
            counts = np.stack([
                np.bincount(
                    (at * n_bins + flat_bins[begins + options[at, m]]) * self.classes + code, weight,
                    len(trees) * width * n_bins * self.classes,
                ).reshape(-1, n_bins, self.classes)
                for m in range(self.mtry)
            ], axis=1)
            feature, best, gain = self.best_splits(counts, balance, options)
            split = np.flatnonzero(feature >= 0)
            np.add.at(gains, (split // width, feature[split]), gain[split])
            moving = np.flatnonzero(node >= first)
            moving = moving[feature[place[moving]] >= 0]
            to = place[moving]
            above = flat_bins[bin_at[moving] + feature[to]] > best[to]
            node[moving] = 2 * node[moving] + 1 + above
        leaves = (2 << self.depth) - 1
        leaf = tree_at * leaves + node
        spread = np.bincount(leaf[cells] * self.classes + own, copies * balance[own], len(trees) * leaves * self.classes)
        shares = self.votes(spread.reshape(-1, self.classes))
        votes = shares[leaf].reshape(len(trees), rows, self.classes).sum(axis=0)
        sums = gains.sum(axis=1, keepdims=True)
        return votes, (gains / np.where(sums > 0, sums, 1.0)).sum(axis=0)
