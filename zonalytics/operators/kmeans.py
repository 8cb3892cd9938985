"""K-means for many (k, start) runs at once, one pass over the points a step.

Every run's centres are k x dims doubles held on the Spark driver.  A step
sends them to the partitions, which assign their points for all runs and return
only sums, counts and one candidate point per run and cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from zonalytics.operators.components import number_groups

Centres = dict[int, list[list[float]]]
#: Distances that a task holds at once.
MOST_DISTANCES = 1 << 22

STEP_SCHEMA = (
    "run int, c int, n bigint, cost double, sums array<double>, members bigint, "
    "far struct<d2: double, p: array<double>>, pick struct<key: double, p: array<double>>"
)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def squared_distances_to(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every point (row) to every centre (column)."""
    d2 = np.zeros((len(points), len(centres)))
    for i in range(points.shape[1]):
        d2 += (points[:, i, None] - centres[None, :, i]) ** 2
    return d2


def small_batches(batches: Iterator[pd.DataFrame], centres: int) -> Iterator[pd.DataFrame]:
    """Batches without empty ones, in parts whose distances to that many centres fit in memory."""
    rows = 1 + MOST_DISTANCES // centres
    return (batch[at : at + rows] for batch in batches for at in range(0, len(batch), rows))


def _step(centres: Centres, draw: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """One assignment step: a row per run and non-empty cluster of each batch.

    ``members`` changes whenever the cluster's set of points does.  ``far`` is
    the point farthest from its centre.  ``pick`` is a point drawn with a chance
    proportional to its squared distance: of all points the one with the
    greatest log(u) / d2, u being a hash of point, run and ``draw``.
    """

    most = max(map(len, centres.values()), default=1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_batches(batches, most):
            points = np.stack(batch["features"].to_numpy())
            marks = batch["mark"].to_numpy().astype(np.uint64)
            rows = []
            for number, centre in centres.items():
                d2 = squared_distances_to(points, np.array(centre))
                nearest = d2.argmin(axis=1)
                least = d2[np.arange(len(points)), nearest]
                salt = np.uint64((number << 20) + draw)
                u = ((_mix(marks + _mix(np.full(1, salt))) >> np.uint64(11)).astype(float) + 0.5) / 2.0**53
                key = np.where(least > 0, np.log(u) / np.where(least > 0, least, 1.0), -np.inf)
                for label in np.unique(nearest):
                    own = np.flatnonzero(nearest == label)
                    far, pick = own[least[own].argmax()], own[key[own].argmax()]
                    rows.append((
                        number, int(label), len(own), float(least[own].sum()), points[own].sum(axis=0).tolist(),
                        int(np.bitwise_xor.reduce(_mix(marks[own])).astype(np.int64)),
                        {"d2": float(least[far]), "p": points[far].tolist()},
                        {"key": float(key[pick]), "p": points[pick].tolist()},
                    ))
            yield pd.DataFrame(rows, columns=["run", "c", "n", "cost", "sums", "members", "far", "pick"])

    return run


class KMeansRuns:
    """Lloyd's k-means with k-means++ seeding for every k and start together.

    Results depend on ``seed`` only.  A cluster that loses its last point
    restarts at the point farthest from its centre, so each run ends with
    min(k, distinct points) clusters.
    """

    def __init__(self, points: DataFrame, dims: int, ks: Sequence[int], starts: int = 10, seed: int = 42, max_iter: int = 1000):
        self.points = points.select("features", F.xxhash64(F.lit(seed), "zone_id").alias("mark")).persist()
        self.dims = dims
        self.max_iter = max_iter
        self.spec = dict(enumerate((k, start) for k in ks for start in range(starts)))

    def _pass(self, centres: Centres, draw: int = 0) -> dict[int, dict[int, Row]]:
        """run -> cluster -> sums, costs and candidates over all points."""
        found = self.points.mapInPandas(_step(centres, draw), STEP_SCHEMA).groupBy("run", "c").agg(
            F.sum("n").alias("n"),
            F.sum("cost").alias("cost"),
            F.array(*[F.sum(F.col("sums")[i]) for i in range(self.dims)]).alias("sums"),
            F.bit_xor("members").alias("members"),
            F.max("far").alias("far"),
            F.max("pick").alias("pick"),
        )
        out: dict[int, dict[int, Row]] = {run: {} for run in centres}
        for row in found.collect():
            out[row["run"]][row["c"]] = row
        return out

    def _seeds(self) -> Centres:
        """k-means++: each further centre is drawn by squared distance to those before."""
        means = self.points.agg(*[F.avg(F.col("features")[i]) for i in range(self.dims)]).collect()[0]
        # The first centre is drawn like the others, from a start far from every point.
        outside = [[(mean or 0.0) + 1e6 for mean in means]]
        centres: Centres = {run: [] for run in self.spec}
        for draw in range(max(k for k, _ in self.spec.values())):
            growing = {run: chosen or outside for run, chosen in centres.items() if self.spec[run][0] > draw}
            for run, clusters in self._pass(growing, draw + 1).items():
                pick = max((row["pick"] for row in clusters.values()), default=None)
                if pick is not None:
                    centres[run].append(list(pick["p"]))
        return centres

    def _lloyd(self, centres: Centres, tolerance: float) -> dict[int, tuple[float, list[list[float]]]]:
        """run -> (inertia, centres) once the centres shift by ``tolerance`` at most.

        With tolerance 0 a run goes on until no point changes its cluster.
        """
        done: dict[int, tuple[float, list[list[float]]]] = {}
        before: dict[int, list] = {}
        moving = dict(centres)
        for _ in range(self.max_iter):
            if not moving:
                return done
            for run, clusters in self._pass(moving).items():
                old = moving[run]
                new = [[s / clusters[c]["n"] for s in clusters[c]["sums"]] if c in clusters else None for c in range(len(old))]
                members = [clusters[c]["members"] if c in clusters else None for c in range(len(old))]
                far = max((row["far"] for row in clusters.values()), default=None)
                refilled = None in new and far is not None and far["d2"] > 0
                if refilled:
                    new[new.index(None)] = list(far["p"])
                new = [centre if centre is not None else old[c] for c, centre in enumerate(new)]
                shift = sum((a - b) ** 2 for p, q in zip(new, old) for a, b in zip(p, q))
                settled = members == before.get(run) or (tolerance > 0 and shift <= tolerance)
                before[run] = members
                moving[run] = new
                if settled and not refilled:
                    done[run] = sum(row["cost"] for row in clusters.values()), new
                    del moving[run]
        raise RuntimeError(f"k-means has not converged after {self.max_iter} steps")

    def settle(self, centres: list[list[float]]) -> list[list[float]]:
        """The given centres of a single run, moved until no point changes its cluster."""
        (_, found), = self._lloyd({0: centres}, 0.0).values()
        self.points.unpersist()
        return found

    def best(self, tolerance: float = 1e-4) -> dict[int, tuple[float, list[list[float]]]]:
        """k -> (inertia, centres) of the start with the lowest inertia.

        All starts run until their centres shift by less than ``tolerance``
        times the mean feature variance; each k's winner then goes on until no
        point changes its cluster.
        """
        if not self.spec:
            return {}
        variances = self.points.agg(*[F.var_pop(F.col("features")[i]) for i in range(self.dims)]).collect()[0]
        fitted = self._lloyd(self._seeds(), tolerance * sum(v or 0.0 for v in variances) / self.dims)
        winners: dict[int, int] = {}
        for run, (cost, _) in sorted(fitted.items()):
            k = self.spec[run][0]
            if k not in winners or cost < fitted[winners[k]][0]:
                winners[k] = run
        exact = self._lloyd({run: fitted[run][1] for run in winners.values()}, 0.0)
        self.points.unpersist()
        return {k: exact[run] for k, run in winners.items()}


def kmeans_labels(points: DataFrame, centres: list[list[float]]) -> DataFrame:
    """(zone_id, cluster): nearest centre, renumbered from 0 by smallest zone_id."""

    def distance(centre: list[float]):
        terms = [(F.col("features")[i] - F.lit(v)) * (F.col("features")[i] - F.lit(v)) for i, v in enumerate(centre)]
        return sum(terms[1:], terms[0])

    nearest = F.array_min(F.array(*[F.struct(distance(c).alias("d2"), F.lit(i).alias("c")) for i, c in enumerate(centres)]))
    return number_groups(points.select("zone_id", nearest["c"].alias("nearest")), "nearest", "cluster")
