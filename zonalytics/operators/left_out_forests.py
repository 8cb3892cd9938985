"""Forests of many folds that each leave out a few rows.

All folds draw the same rows and features for a tree, so their trees differ
only where a left-out row changes the best split.  A node therefore stands for
all folds that reached it by the same splits: its rows are counted once, and
each fold takes its left-out rows off these counts.  The forests equal those
that grow fold by fold, without a row for each pair of a fold and a zone.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa

from zonalytics.operators.small_forests import SmallForests

#: Pairs of a tree and a row that are worked on at once, and folds whose splits are compared at once.
MOST_CELLS, MOST_MEMBERS = 1 << 17, 1 << 10


def _ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each begin on, as many as its size says."""
    ends = sizes.cumsum()
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - ends + sizes, sizes)


@dataclass
class _Level:
    """Nodes of one level, the rows in them, and the folds whose trees have them.

    ``rows`` holds the nodes' rows one node after the other.  ``gone`` are left-out
    rows that the tree drew, each with the place of its fold among ``folds``.
    """

    tree: np.ndarray
    place: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray
    node: np.ndarray
    folds: np.ndarray
    gone_at: np.ndarray
    gone: np.ndarray


@dataclass(frozen=True)
class LeftOutForests:
    """Scores the folds of a block.

    Input: zone_id, code and bins of every row, and ``without``: for rows that
    are folds of this block, the zones that their training lacks besides themselves.
    Training rows are scored for folds that lack their own row alone.
    """

    SCHEMA: ClassVar[str] = "fold bigint, code int, pred int, train_accuracy double"

    forests: SmallForests

    def score(self, table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("zone_id")
        zones, codes = table["zone_id"].to_numpy(), table["code"].to_numpy()
        bins = table["bins"].combine_chunks().flatten().to_numpy().reshape(len(zones), -1)
        without = table["without"].combine_chunks()
        own = np.flatnonzero(without.is_valid().to_numpy(zero_copy_only=False))
        lists = without.take(pa.array(own))
        fold, gone = np.repeat(np.arange(len(own)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()
        at = np.minimum(np.searchsorted(zones, gone), len(zones) - 1)
        known = zones[at] == gone
        pairs = np.unique(np.stack([np.r_[np.arange(len(own)), fold[known]], np.r_[own, at[known]]]), axis=1)
        votes, accuracy = _Block(self.forests, zones, codes, bins, own, *pairs).grow()
        return pa.table({
            "fold": pa.array(zones[own], pa.int64()),
            "code": pa.array(codes[own], pa.int32()),
            "pred": pa.array(votes.argmax(axis=1), pa.int32()),
            "train_accuracy": pa.array(accuracy, pa.float64(), from_pandas=True),
        })


class _Block:
    """The folds of one task.

    To score training rows, each kind of class weights also gets a plain fold
    that leaves out nothing.  A fold's own trees are then followed only
    where they differ from those of its plain fold.
    """

    def __init__(self, forests: SmallForests, zones, codes, bins, own, gone_fold, gone_row):
        self.forests, self.zones, self.codes, self.bins, self.own = forests, zones, codes, bins, own
        self.gone_fold, self.gone_row = gone_fold, gone_row
        c = forests.classes
        lost = np.bincount(gone_fold * c + codes[gone_row], minlength=len(own) * c).reshape(-1, c)
        sizes, self.kind = np.unique(np.bincount(codes, minlength=c) - lost, axis=0, return_inverse=True)
        self.balance = np.array([forests.balance(s) for s in sizes]).reshape(-1, c)
        self.votes = np.zeros((len(own), c))
        self.n_bins = int(bins.max(initial=0)) + 1
        if forests.score_training:
            self.kind = np.r_[self.kind, np.arange(len(sizes))]
            self.own = np.r_[own, np.full(len(sizes), -1)]
            self.leaf = np.zeros((len(sizes), forests.trees, len(zones)), np.min_scalar_type(2 << forests.depth))
            self.leaf_votes = np.zeros((len(sizes), forests.trees, (2 << forests.depth) - 1, c))
            self.change = np.zeros((len(own), forests.trees, c))
            self.other_leaves: list[list] = [[] for _ in own]

    def grow(self) -> tuple[np.ndarray, np.ndarray]:
        """Votes for each fold's own row, and its share of training rows that are predicted right."""
        step = max(1, MOST_CELLS // len(self.zones))
        for at in range(0, self.forests.trees if len(self.votes) else 0, step):
            self._some_trees(np.arange(at, min(at + step, self.forests.trees), dtype=np.int32))
        return self.votes, self._training() if self.forests.score_training else np.full(len(self.votes), np.nan)

    def _some_trees(self, trees: np.ndarray) -> None:
        n, t, f = len(self.zones), len(trees), len(self.own)
        copies, keys = self.forests.drawn(0, trees, self.zones)
        gone_at = (np.arange(t)[:, None] * f + self.gone_fold).ravel()
        gone = np.tile(self.gone_row, t)
        drawn = copies[gone_at // f, gone] > 0
        level = _Level(
            np.arange(t), np.zeros(t, np.int64), np.full(t, n), np.tile(np.arange(n), t),
            np.repeat(np.arange(t), f), np.tile(np.arange(f), t), gone_at[drawn], gone[drawn],
        )
        for depth in range(self.forests.depth):
            options = self.forests.features(keys, (1 << depth) - 1, 1 << depth)[level.tree, level.place]
            feature, highest = self._splits(level, copies, options)
            self._leaves(level, feature < 0, copies, trees, (1 << depth) - 1)
            level = self._next(level, feature, highest)
            if not len(level.folds):
                return
        self._leaves(level, np.ones(len(level.folds), bool), copies, trees, (1 << self.forests.depth) - 1)

    def _splits(self, level: _Level, copies: np.ndarray, options: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The split that each fold chooses in its node: feature (-1: none) and highest bin on the left."""
        c, nodes, mtry = self.forests.classes, len(level.tree), self.forests.mtry
        at = np.repeat(np.arange(nodes), level.sizes)
        weight = copies[level.tree[at], level.rows]
        drawn = np.flatnonzero(weight)
        at, rows, weight = at[drawn], level.rows[drawn], weight[drawn]
        counts = np.stack([
            np.bincount((at * self.n_bins + self.bins[rows, options[at, m]]) * c + self.codes[rows], weight, nodes * self.n_bins * c)
            .reshape(nodes, self.n_bins, c)
            for m in range(mtry)
        ], axis=1)
        # folds of a node that lack none of its rows and weigh classes alike choose alike
        kinds = len(self.balance)
        key = level.node * kinds + self.kind[level.folds]
        lacking = np.unique(level.gone_at)
        key[lacking] = nodes * kinds + np.arange(len(lacking))
        _, first, same = np.unique(key, return_index=True, return_inverse=True)
        feature, highest = np.empty(len(first), np.int64), np.empty(len(first), np.int64)
        order = np.argsort(same[level.gone_at], kind="stable")
        gone_at, gone = level.gone_at[order], level.gone[order]
        gone_same = same[gone_at]
        for begin in range(0, len(first), MOST_MEMBERS):
            some = first[begin : begin + MOST_MEMBERS]
            node = level.node[some]
            own = counts[node]
            a, b = np.searchsorted(gone_same, [begin, begin + len(some)])
            row, where = gone[a:b], level.node[gone_at[a:b]]
            for m in range(mtry):
                np.subtract.at(
                    own, (gone_same[a:b] - begin, m, self.bins[row, options[where, m]], self.codes[row]), copies[level.tree[where], row]
                )
            balance = self.balance[self.kind[level.folds[some]]][:, None, None]
            feature[begin : begin + len(some)], highest[begin : begin + len(some)], _ = self.forests.best_splits(own, balance, options[node])
        return feature[same], highest[same]

    def _next(self, level: _Level, feature: np.ndarray, highest: np.ndarray) -> _Level:
        """The nodes below; a node has two for each different split that its folds choose."""
        going = np.flatnonzero(feature >= 0)
        key = (level.node[going] * self.forests.n_features + feature[going]) * self.n_bins + highest[going]
        key, first, split = np.unique(key, return_index=True, return_inverse=True)
        parent, by, limit = level.node[going[first]], feature[going[first]], highest[going[first]]
        begins = level.sizes.cumsum() - level.sizes
        rows = level.rows[_ranges(begins[parent], level.sizes[parent])]
        at = np.repeat(np.arange(len(key)), level.sizes[parent])
        child = 2 * at + (self.bins[rows, by[at]] > limit[at])
        order = np.argsort(child, kind="stable")

        # a fold goes where its own row goes, and to the other side if training rows there are not those of its plain fold
        folds = level.folds[going]
        own = self.own[folds]
        side = (self.bins[own, by[split]] > limit[split]).astype(np.int64)
        both = np.zeros(len(going), bool)
        if self.forests.score_training:
            both = (own < 0) | ~self._beside_plain(split, folds, len(key))
        node = np.r_[2 * split + side, (2 * split + 1 - side)[both]]
        new_folds = np.r_[folds, folds[both]]

        # left-out rows follow their fold's copy on their own side, if there is one
        copy = np.full((len(level.folds), 2), -1)
        copy[going, side] = np.arange(len(going))
        copy[going[both], 1 - side[both]] = len(going) + np.arange(both.sum())
        split_of = np.zeros(len(level.folds), np.int64)
        split_of[going] = split
        mine = split_of[level.gone_at]
        gone_at = np.full(len(mine), -1)
        if len(key):
            gone_at = copy[level.gone_at, (self.bins[level.gone, by[mine]] > limit[mine]).astype(np.int64)]
        place = np.repeat(2 * level.place[parent], 2) + np.tile([0, 1], len(key))
        return _Level(
            np.repeat(level.tree[parent], 2), place, np.bincount(child, minlength=2 * len(key)), rows[order],
            node, new_folds, gone_at[gone_at >= 0], level.gone[gone_at >= 0],
        )

    def _beside_plain(self, node: np.ndarray, folds: np.ndarray, nodes: int) -> np.ndarray:
        """Whether each fold's plain fold is in the same node."""
        plain = np.zeros((nodes, len(self.balance)), bool)
        alone = self.own[folds] < 0
        plain[node[alone], self.kind[folds[alone]]] = True
        return plain[node, self.kind[folds]]

    def _leaves(self, level: _Level, ends: np.ndarray, copies: np.ndarray, trees: np.ndarray, first: int) -> None:
        """Take the votes of the folds for which a node is a leaf."""
        ends = np.flatnonzero(ends)
        if not len(ends):
            return
        c, nodes = self.forests.classes, len(level.tree)
        at = np.repeat(np.arange(nodes), level.sizes)
        total = np.bincount(at * c + self.codes[level.rows], copies[level.tree[at], level.rows], nodes * c).reshape(-1, c)
        spread = total[level.node]
        lost = copies[level.tree[level.node[level.gone_at]], level.gone]
        np.subtract.at(spread, (level.gone_at, self.codes[level.gone]), lost)
        node, folds = level.node[ends], level.folds[ends]
        votes = self.forests.votes(spread[ends] * self.balance[self.kind[folds]]).astype(float)
        tree, leaf = trees[level.tree[node]], first + level.place[node]
        if not self.forests.score_training:
            np.add.at(self.votes, folds, votes)
            return
        begins = level.sizes.cumsum() - level.sizes
        plain = self.own[folds] < 0
        plain_votes = np.zeros((nodes, len(self.balance), c))
        plain_votes[node[plain], self.kind[folds[plain]]] = votes[plain]
        for i in np.flatnonzero(plain):
            rows = level.rows[begins[node[i]] : begins[node[i]] + level.sizes[node[i]]]
            self.leaf[self.kind[folds[i]], tree[i], rows] = leaf[i]
            self.leaf_votes[self.kind[folds[i]], tree[i], leaf[i]] = votes[i]
        beside = self._beside_plain(node, folds, nodes) & ~plain
        self.change[folds[beside], tree[beside]] = votes[beside] - plain_votes[node[beside], self.kind[folds[beside]]]
        other = np.flatnonzero(~beside & ~plain)
        shared = {n: level.rows[begins[n] : begins[n] + level.sizes[n]].astype(np.int32) for n in np.unique(node[other])}
        for i in other:
            self.other_leaves[folds[i]].append((tree[i], shared[node[i]], votes[i]))

    def _training(self) -> np.ndarray:
        """Share of right predictions among each fold's training rows; also sets the votes for its own row.

        Only rows whose two best classes are closer than a fold's changes are counted anew.
        """
        n, every = len(self.zones), np.arange(self.forests.trees)
        accuracy = np.full(len(self.votes), np.nan)
        for kind in range(len(self.balance)):
            leaf, leaf_votes = self.leaf[kind], self.leaf_votes[kind]
            plain = sum((leaf_votes[t][leaf[t]] for t in every), np.zeros((n, self.forests.classes)))
            right = plain.argmax(axis=1) == self.codes
            best = np.sort(plain, axis=1)
            lead = best[:, -1] - best[:, -2] if best.shape[1] > 1 else np.full(n, np.inf)
            for fold in np.flatnonzero(self.kind[: len(self.votes)] == kind):
                own, change = self.own[fold], self.change[fold]
                other, reach = None, 2 * np.abs(change).max(axis=1).sum()
                if self.other_leaves[fold]:
                    other = np.zeros_like(plain)
                    for t, rows, votes in self.other_leaves[fold]:
                        other[rows] += votes - leaf_votes[t][leaf[t][rows]]
                    reach = reach + 2 * np.abs(other).max(axis=1)
                close = np.r_[own, np.flatnonzero(lead <= reach)]
                changed = np.flatnonzero(change.any(axis=1))
                met = leaf[changed[:, None], close] == leaf[changed, own][:, None]
                votes = plain[close] + met.T.astype(float) @ change[changed]
                if other is not None:
                    votes += other[close]
                self.votes[fold] = votes[0]
                now, kept = votes.argmax(axis=1) == self.codes[close], close != own
                hits = right.sum() - right[own] + now[kept].sum() - right[close[kept]].sum()
                if n > 1:
                    accuracy[fold] = hits / (n - 1)
        return accuracy
