"""Silhouette, k-distance, density clusters, k-means and Ward on small inputs."""

from __future__ import annotations

import math
import random
import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from zonalytics.operators.components import connected_components
from zonalytics.operators import clustering, kmeans, neighbors, tiles, ward

LINE = [0.0, 1.0, 4.0, 6.0, 20.0]


def line_points(spark, values=LINE):
    return spark.createDataFrame([(i, [v]) for i, v in enumerate(values)], "zone_id bigint, features array<double>")


def test_k_distance(spark):
    got = clustering.k_distance(line_points(spark), 3).orderBy("rank").collect()
    assert [r["k_distance"] for r in got] == [16.0, 5.0, 4.0, 3.0, 3.0]
    assert got[0]["zone_id"] == 4


@pytest.mark.parametrize(
    "eps, labels", [(1.0, [0, 0, -1, -1, -1]), (2.0, [0, 0, 1, 1, -1]), (3.0, [0, 0, 0, 0, -1])]
)
def test_dbscan_line(spark, eps, labels):
    got = clustering.dbscan(line_points(spark), eps, 2).orderBy("zone_id").collect()
    assert [r["cluster"] for r in got] == labels


def test_silhouette_uses_plain_distances(spark):
    pts = line_points(spark, LINE[:4])
    labels = spark.createDataFrame([(0, 0), (1, 0), (2, 1), (3, 1)], "zone_id bigint, cluster int")
    sil = clustering.silhouette(pts, labels)
    mean = sil.agg(F.avg("silhouette")).collect()[0][0]
    assert mean == pytest.approx(0.653734, abs=1e-6)


def test_singleton_cluster_scores_zero(spark):
    pts = line_points(spark, [0.0, 1.0, 9.0])
    labels = spark.createDataFrame([(0, 0), (1, 0), (2, 1)], "zone_id bigint, cluster int")
    got = {r["zone_id"]: r["silhouette"] for r in clustering.silhouette(pts, labels).collect()}
    assert got[2] == 0.0


@pytest.mark.parametrize("kinds", [3, 700])
def test_distance_sums_of_equal_close_and_far_points(kinds):
    """Few or many combinations of clusters; sums stay exact where points nearly coincide."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(900, 3))
    x[50:90], x[90:120], x[200] = x[0], x[1] + 1e-7, 1e5
    clusters = np.stack([np.arange(900) % kinds % 5, 5 + np.arange(900) % kinds % 7], axis=1)
    points = pd.DataFrame({"zone_id": range(900), "features": list(x), "clusters": list(clusters)})
    found = clustering._distance_sums(points[:300], points, 12)
    distances = np.sqrt(((x[:300, None] - x[None]) ** 2).sum(axis=2))
    want = np.stack([distances[:, (clusters == c).any(axis=1)].sum(axis=1) for c in range(12)], axis=1)
    assert found["zone_id"].tolist() == list(range(300))
    assert np.stack(found["sums"]) == pytest.approx(want, rel=1e-9)


def test_silhouettes_of_many_labellings_in_blocks(spark):
    """Each block returns one row a point, and close points far from the origin keep their exact distance."""
    rnd = random.Random(8)
    points = [[1e4 + rnd.choice([0, 1e-3, 5]), 1e4 + rnd.choice([0, 2e-3, 7])] for _ in range(60)]
    pts = spark.createDataFrame(list(enumerate(points)), "zone_id bigint, features array<double>")
    kinds = {k: [rnd.randrange(k) for _ in points] for k in (2, 4)}
    labels = spark.createDataFrame([(i, c, k) for k, own in kinds.items() for i, c in enumerate(own)], "zone_id bigint, cluster int, k int")
    want = {}
    for k, own in kinds.items():
        for i, p in enumerate(points):
            means = {
                c: statistics.mean(math.dist(p, q) for j, q in enumerate(points) if own[j] == c and j != i) for c in range(k)
            }
            a, b = means.pop(own[i]), min(means.values())
            want[k, i] = (b - a) / max(a, b)
    got = clustering.silhouette(pts, labels, ["k"], rows=20).collect()
    assert {(r["k"], r["zone_id"]): r["silhouette"] for r in got} == pytest.approx(want, abs=1e-9)
    some = pd.DataFrame({"zone_id": range(60), "features": points, "clusters": [[c] for c in kinds[4]]})
    assert len(clustering._distance_sums(some, some, 4)) == 60


def test_kmeans_fixed_point_and_numbering(spark):
    rnd = random.Random(1)
    rows = [(i, [rnd.gauss(c, 0.3), rnd.gauss(-c, 0.3)]) for i, c in enumerate([0, 5, 10] * 10)]
    pts = spark.createDataFrame(rows, "zone_id bigint, features array<double>")
    best = kmeans.KMeansRuns(pts, 2, [3], starts=4, seed=42).best()
    cost, centres = best[3]
    labels = {r["zone_id"]: r["cluster"] for r in kmeans.kmeans_labels(pts, centres).collect()}
    assert labels[0] == 0 and labels[1] == 1 and labels[2] == 2
    assert all(labels[i] == labels[i % 3] for i in labels)
    means = {}
    for i, c in labels.items():
        means.setdefault(c, []).append(rows[i][1])
    centre = {c: [sum(p[d] for p in v) / len(v) for d in range(2)] for c, v in means.items()}
    for i, c in labels.items():
        own = sum((rows[i][1][d] - centre[c][d]) ** 2 for d in range(2))
        assert all(own <= sum((rows[i][1][d] - centre[o][d]) ** 2 for d in range(2)) + 1e-9 for o in centre)


def test_select_k_raises_to_minimum(spark):
    sweep = spark.createDataFrame([(2, 10.0, 0.8), (3, 8.0, 0.6), (4, 7.0, 0.8)], "k int, inertia double, silhouette double")
    row = clustering.select_k(sweep, 3).collect()[0]
    assert (row["k"], row["best_k"], row["best_silhouette"], row["silhouette_at_k"]) == (3, 2, 0.8, 0.6)


def test_ward_line(spark):
    tree = ward.ward_linkage(line_points(spark)).orderBy("step").collect()
    got = [(r["left_id"], r["right_id"], round(r["height"], 6), r["size"]) for r in tree]
    assert got == [(0, 1, 1.0, 2), (2, 3, 2.0, 2), (5, 6, 6.363961, 4), (4, 7, 21.819716, 5)]
    tdf = spark.createDataFrame(tree)
    flat = ward.flat_clusters(tdf, line_points(spark), F.col("step") < 2).orderBy("zone_id").collect()
    assert [r["cluster"] for r in flat] == [0, 0, 1, 1, 2]
    cut = ward.flat_clusters(tdf, line_points(spark), F.col("height") <= 0.7 * 21.819716).orderBy("zone_id").collect()
    assert [r["cluster"] for r in cut] == [0, 0, 0, 0, 1]


def greedy_ward(points):
    """Merge the closest pair again and again: (members, members, height)."""
    groups = [([i], p) for i, p in enumerate(points)]
    merges = []
    while len(groups) > 1:
        best = None
        for i, (m, p) in enumerate(groups):
            for j, (o, q) in enumerate(groups[:i]):
                squared = sum((x - y) ** 2 for x, y in zip(p, q))
                height = (2 * len(m) * len(o) / (len(m) + len(o)) * squared) ** 0.5
                best = min(best or (height, j, i), (height, j, i))
        height, j, i = best
        (o, q), (m, p) = groups[j], groups[i]
        centre = [(x * len(m) + y * len(o)) / (len(m) + len(o)) for x, y in zip(p, q)]
        merges.append((frozenset(m + o), round(height, 9)))
        groups = [g for n, g in enumerate(groups) if n not in (i, j)] + [(m + o, centre)]
    return merges


def test_ward_tree_equals_greedy_merging(spark):
    rnd = random.Random(11)
    points = [[rnd.uniform(0, 5), rnd.uniform(0, 5)] for _ in range(24)]
    frame = spark.createDataFrame(list(enumerate(points)), "zone_id bigint, features array<double>")
    members = {i: frozenset([i]) for i in range(24)}
    got = []
    for row in ward.ward_linkage(frame).orderBy("step").collect():
        members[24 + row["step"]] = members[row["left_id"]] | members[row["right_id"]]
        assert row["size"] == len(members[24 + row["step"]])
        got.append((members[24 + row["step"]], round(row["height"], 9)))
    assert got == greedy_ward(points)


def test_ward_tree_of_equal_points(spark):
    tree = ward.ward_linkage(line_points(spark, [2.0] * 7)).collect()
    assert len(tree) == 6 and {r["height"] for r in tree} == {0.0}
    assert ward.ward_linkage(line_points(spark, [2.0])).count() == 0


def test_small_tiles_give_the_same_results(spark, monkeypatch):
    """Many small blocks find the clusters and distances that one block finds."""
    rnd = random.Random(5)
    pts = line_points(spark, [rnd.uniform(0, 30) for _ in range(40)])
    labels = pts.select("zone_id", (F.col("zone_id") % 3).cast("int").alias("cluster"))

    def results():
        frames = clustering.dbscan(pts, 0.7, 3), clustering.k_distance(pts), clustering.silhouette(pts, labels)
        return [sorted(tuple(round(v, 9) for v in row) for row in frame.collect()) for frame in frames]

    whole = results()
    monkeypatch.setattr(tiles.over_tiles, "__defaults__", (7,))
    monkeypatch.setattr(neighbors, "BLOCK_ROWS", 7)
    assert results() == whole


def test_dbscan_border_points(spark):
    """With three samples needed, the ends of a group are no cores but belong to it."""
    got = clustering.dbscan(line_points(spark, [0.0, 1.0, 2.0, 5.0, 6.0]), 1.0, 3).orderBy("zone_id").collect()
    assert [r["cluster"] for r in got] == [0, 0, 0, -1, -1]


def test_kmeans_refills_an_emptied_cluster(spark):
    runs = kmeans.KMeansRuns(line_points(spark, [0.0, 0.0, 1.0, 10.0]), 1, [3], starts=1)
    cost, centres = runs._lloyd({0: [[0.0], [0.2], [500.0]]}, 0.0)[0]
    assert (cost, sorted(centres)) == (0.0, [[0.0], [1.0], [10.0]])


def test_components_of_a_long_chain(spark):
    """A path of 300 vertices is one component, however many rounds that takes."""
    order = [(i * 97) % 300 for i in range(300)]
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(400, 401)], "src bigint, dst bigint")
    vertices = spark.createDataFrame([(i,) for i in [*range(300), 400, 401, 500]], "id bigint")
    found = {r["id"]: r["component"] for r in connected_components(vertices, edges).collect()}
    assert found == {i: 0 for i in range(300)} | {400: 400, 401: 400, 500: 500}
