"""Random forests over folds too large for one task.

A fold's rows are dealt into parts.  For each level of the trees, every part
counts its drawn rows by node, feature, bin and class; the sums decide how a
tree splits.  Parts send these counts alone, so there is never a row for each
tree and zone.  The trees equal those of ``small_forests``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalytics.operators.small_forests import SmallForests
from zonalytics.session import write_table

COUNTS = "fold bigint, tree int, sizes array<bigint>, counts array<bigint>"
TREES = "fold bigint, tree int, features array<int>, bins array<int>, gains array<double>, votes array<bigint>"
VOTES = "fold bigint, zone_id bigint, train boolean, code int, votes array<bigint>"


def _lists(rows: list, kind: pa.DataType) -> pa.Array:
    return pa.array(rows, pa.list_(kind))


def _levels(features: Sequence[int]) -> int:
    """Levels of a tree that has a feature, or -1, for every node."""
    return (len(features) + 1).bit_length() - 1


@dataclass(frozen=True)
class LargeForests:
    """Grows trees over ``members``: fold, zone_id, code, bins, train."""

    forests: SmallForests
    n_bins: int
    parts: int

    def fit(self, members: DataFrame) -> tuple[DataFrame, DataFrame]:
        """(trees with their features' gains, votes for every row)."""
        part = F.pmod(F.xxhash64("zone_id"), F.lit(self.parts)).cast("int").alias("part")
        dealt = write_table(members.select("fold", part, "zone_id", "code", "bins", "train"), "forest-rows")
        number = F.explode(F.sequence(F.lit(0), F.lit(self.forests.trees - 1))).alias("tree")
        none = [F.array().cast(f"array<{t}>").alias(c) for c, t in (("features", "int"), ("bins", "int"), ("gains", "double"), ("votes", "bigint"))]
        trees = dealt.select("fold").distinct().select("fold", number, *none)
        for _ in range(self.forests.depth + 1):
            counts = self._in_parts(dealt, trees, self._count, COUNTS)
            met = counts.groupBy("fold", "tree").cogroup(trees.groupBy("fold", "tree"))
            trees = write_table(met.applyInArrow(lambda counts, grown: self._split(counts, grown), TREES), "forest-trees")
        return trees, write_table(self._in_parts(dealt, trees, self._vote, VOTES), "forest-votes")

    def _in_parts(self, dealt: DataFrame, trees: DataFrame, function, schema: str) -> DataFrame:
        """Rows of ``function(a part's rows, all trees of its fold)``."""
        every = trees.select("*", F.explode(F.sequence(F.lit(0), F.lit(self.parts - 1))).alias("part"))
        return dealt.groupBy("fold", "part").cogroup(every.groupBy("fold", "part")).applyInArrow(lambda rows, grown: function(rows, grown), schema)

    def _leaves(self, bins: np.ndarray, features: list[int], highest: list[int]) -> np.ndarray:
        """The node that each row has reached."""
        node, every = np.zeros(len(bins), np.int64), np.arange(len(bins))
        of_node = np.full((2 << self.forests.depth) - 1, -1)
        of_node[: len(features)] = features
        limit = np.zeros(len(of_node), np.int64)
        limit[: len(highest)] = highest
        for _ in range(_levels(features)):
            feature = of_node[node]
            below = 2 * node + 1 + (bins[every, feature] > limit[node])
            node = np.where(feature >= 0, below, node)
        return node

    def _columns(self, rows: pa.Table) -> tuple[np.ndarray, ...]:
        zones, codes, train = (rows[c].to_numpy() for c in ("zone_id", "code", "train"))
        return zones, codes, train, rows["bins"].combine_chunks().flatten().to_numpy().reshape(len(zones), -1)

    def _count(self, rows: pa.Table, grown: pa.Table) -> pa.Table:
        """Drawn training rows by node, feature, bin and class; after the last level, by leaf and class."""
        forests, c = self.forests, self.forests.classes
        if not rows.num_rows:
            return pa.table({"fold": pa.array([], pa.int64()), "tree": pa.array([], pa.int32()), "sizes": _lists([], pa.int64()), "counts": _lists([], pa.int64())})
        zones, codes, train, bins = self._columns(rows)
        zones, codes, bins = zones[train], codes[train], bins[train]
        fold, trees = grown["fold"][0].as_py(), grown["tree"].to_numpy()
        level = _levels(grown["features"][0])
        first, width = (1 << level) - 1, 1 << level
        counts = []
        for tree, features, highest in zip(trees, grown["features"].to_pylist(), grown["bins"].to_pylist()):
            copies, keys = forests.drawn(fold, np.array([tree], np.int32), zones)
            node = self._leaves(bins, features, highest)
            if level == forests.depth:
                counts.append(np.bincount(node * c + codes, copies[0], ((2 << level) - 1) * c).astype(np.int64))
                continue
            here = np.flatnonzero((node >= first) & (copies[0] > 0))
            at, code, weight = node[here] - first, codes[here], copies[0][here]
            options = forests.features(keys, first, width)[0]
            own = [(at * self.n_bins + bins[here, options[at, m]]) * c + code for m in range(forests.mtry)]
            sums = [np.bincount(o, weight, width * self.n_bins * c).reshape(width, -1) for o in own]
            counts.append(np.stack(sums, axis=1).ravel().astype(np.int64))
        sizes = np.bincount(codes, minlength=c)
        return pa.table({
            "fold": grown["fold"], "tree": grown["tree"], "sizes": _lists([sizes] * len(trees), pa.int64()), "counts": _lists(counts, pa.int64())
        })

    def _split(self, counts: pa.Table, grown: pa.Table) -> pa.Table:
        """The tree with one more level, or with the votes of its leaves."""
        forests = self.forests
        tree = grown.to_pylist()[0]
        level = _levels(tree["features"])
        sizes, total = (sum(np.array(x) for x in counts[c].to_pylist()) for c in ("sizes", "counts"))
        balance = forests.balance(sizes)
        if level == forests.depth:
            tree["votes"] = forests.votes(total.reshape(-1, forests.classes) * balance).ravel()
        else:
            first, width = (1 << level) - 1, 1 << level
            _, keys = forests.drawn(tree["fold"], np.array([tree["tree"]], np.int32), np.empty(0, np.int64))
            options = forests.features(keys, first, width)[0]
            total = total.reshape(width, forests.mtry, self.n_bins, forests.classes).astype(float)
            feature, highest, gain = forests.best_splits(total, balance, options)
            gains = np.array(tree["gains"] or [0.0] * forests.n_features)
            np.add.at(gains, feature[feature >= 0], gain[feature >= 0])
            tree |= {"features": [*tree["features"], *feature], "bins": [*tree["bins"], *highest], "gains": gains}
        kinds = {"fold": pa.int64(), "tree": pa.int32()}
        lists = {"features": pa.int32(), "bins": pa.int32(), "gains": pa.float64(), "votes": pa.int64()}
        return pa.table({c: pa.array([tree[c]], k) for c, k in kinds.items()} | {c: _lists([tree[c]], k) for c, k in lists.items()})

    def _vote(self, rows: pa.Table, grown: pa.Table) -> pa.Table:
        """Votes of all trees for the rows of a part."""
        _, _, _, bins = self._columns(rows)
        votes = np.zeros((len(bins), self.forests.classes), np.int64)
        for features, highest, shares in zip(*(grown[c].to_pylist() for c in ("features", "bins", "votes"))):
            votes += np.array(shares).reshape(-1, self.forests.classes)[self._leaves(bins, features, highest)]
        return rows.select(["fold", "zone_id", "train", "code"]).append_column("votes", _lists(list(votes), pa.int64()))
