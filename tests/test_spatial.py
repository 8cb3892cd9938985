"""Queen and KNN weights, Moran's I and LISA on small exact grids."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from zonalytics.operators import autocorrelation, weights
from zonalytics.operators.geometry import zone_geometry_measures
from zonalytics.sources.zones import usable_geometries, zone_features


def grid_features(spark, width, height, extra=()):
    rows = []
    for j in range(height):
        for i in range(width):
            ring = [[i, j], [i + 1, j], [i + 1, j + 1], [i, j + 1], [i, j]]
            rows.append((j * width + i, ring))
    for k, ring in enumerate(extra):
        rows.append((width * height + k, ring))
    df = spark.createDataFrame(
        [(zid, "grid", {"name": f"Z{zid}"}, {"type": "Polygon", "coordinates": json.dumps([ring])}) for zid, ring in rows],
        "zone_id bigint, source_layer string, properties map<string,string>, geometry struct<type: string, coordinates: string>",
    )
    return usable_geometries(zone_features(df))


def test_queen_edge_counts(spark):
    q3 = weights.queen_neighbors(grid_features(spark, 3, 3))
    assert q3.count() == 40
    q5 = weights.queen_neighbors(grid_features(spark, 5, 5))
    assert q5.count() == 144
    pairs = {(r["src"], r["dst"]) for r in q3.collect()}
    assert all((d, s) in pairs for s, d in pairs)
    w = weights.row_standardize(q3)
    sums = w.groupBy("src").agg(F.sum("weight").alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-12 for r in sums)


def test_island_triggers_knn(spark):
    feats = grid_features(spark, 5, 5, extra=[[[10, 10], [11, 10], [11, 11], [10, 11], [10, 10]]])
    q = weights.queen_neighbors(feats)
    ids = feats.select("zone_id")
    assert [r["zone_id"] for r in weights.islands(ids, q).collect()] == [25]
    knn = weights.knn_neighbors(zone_geometry_measures(feats), 4)
    assert knn.count() == 104
    w = weights.row_standardize(knn.select("src", "dst"))
    assert {r["weight"] for r in w.collect()} == {0.25}


def test_knn_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    pts = [(i, [rnd.uniform(0, 10), rnd.uniform(0, 3)]) for i in range(60)] + [(60, [50.0, 50.0]), (61, [50.0, 50.0])]
    df = spark.createDataFrame(pts, "id bigint, p array<double>")
    from zonalytics.operators.neighbors import knn

    got = {(r["src"], r["rank"]): r["dst"] for r in knn(df, 4, 2).collect()}
    for i, p in pts:
        ds = sorted((round(((p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2) ** 0.5, 9), j) for j, q in pts if j != i)
        for rank, (_, j) in enumerate(ds[:4], start=1):
            assert got[(i, rank)] == j


def test_blocks_of_dense_and_far_points(spark, monkeypatch):
    """Neighbours stay exact with a dense cluster, equal points and far outliers; blocks stay small."""
    import random

    from zonalytics.operators import neighbors

    monkeypatch.setattr(neighbors, "BLOCK_ROWS", 16)
    rnd = random.Random(3)
    spots = [[rnd.gauss(0, 1e-4), rnd.gauss(0, 1e-4)] for _ in range(90)] + [[0.5, 0.5]] * 20
    spots += [[rnd.uniform(-5, 5), rnd.uniform(-5, 5)] for _ in range(30)] + [[900.0, -900.0], [1e6, 0.0]]
    rnd.shuffle(spots)
    df = spark.createDataFrame(list(enumerate(spots)), "id bigint, p array<double>")
    sizes = neighbors.NearBlocks(df, 2).points.groupBy("block").count().collect()
    assert len(sizes) >= 9 and max(r["count"] for r in sizes) <= 16
    got = {(r["src"], r["rank"]): r["dst"] for r in neighbors.knn(df, 4, 2).collect()}
    want = {}
    for i, p in enumerate(spots):
        far = sorted((round(((p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2) ** 0.5, 9), j) for j, q in enumerate(spots) if j != i)
        want |= {(i, rank): j for rank, (_, j) in enumerate(far[:4], start=1)}
    assert got == want


GRID3 = {
    "ramp": ([1, 2, 3, 4, 5, 6, 7, 8, 9], 0.355556, [0.711111, 0.0, 0.711111], ["Low-Low", "Low-Low", "High-High"]),
    "checker": ([1, 0, 1, 0, 1, 0, 1, 0, 1], -0.233333, [-0.355556, -0.088889, -0.355556], ["High-Low"] * 3),
    "mixed": ([9, 8, 1, 7, 3, 2, 1, 2, 6], 0.103889, [0.777778, -0.022222, -0.333333], ["High-High", "Low-High", "High-Low"]),
}


@pytest.mark.parametrize("case", sorted(GRID3))
def test_moran_and_lisa_on_3x3(spark, case):
    values, moran, local, quads = GRID3[case]
    w = weights.row_standardize(weights.queen_neighbors(grid_features(spark, 3, 3)))
    vals = spark.createDataFrame([(i, [float(v)]) for i, v in enumerate(values)], "zone_id bigint, y array<double>")
    g = autocorrelation.moran_global(vals, w, ["v"]).collect()[0]
    assert g["moran_i"] == pytest.approx(moran, abs=1e-6)
    assert g["expected_i"] == pytest.approx(-0.125)
    lisa = {r["zone_id"]: r for r in autocorrelation.lisa(vals, w, ["v"]).collect()}
    assert [round(lisa[z]["lisa_i"], 6) for z in (0, 4, 8)] == pytest.approx(local, abs=1e-6)
    assert [lisa[z]["quadrant"] for z in (0, 4, 8)] == quads
    assert sum(r["lisa_i"] for r in lisa.values()) == pytest.approx(8 * g["moran_i"])


def test_constant_values_give_nulls(spark):
    w = weights.row_standardize(weights.queen_neighbors(grid_features(spark, 3, 3)))
    vals = spark.createDataFrame([(i, [2.0]) for i in range(9)], "zone_id bigint, y array<double>")
    assert autocorrelation.moran_global(vals, w, ["v"]).collect()[0]["moran_i"] is None
    test = autocorrelation.moran_permutation_test(vals, w, ["v"], permutations=19).collect()[0]
    assert test["p"] is None and test["significant"] is False
    assert all(r["lisa_i"] is None for r in autocorrelation.lisa(vals, w, ["v"]).collect())


def test_permutation_p_values_are_bounded(spark):
    w = weights.row_standardize(weights.queen_neighbors(grid_features(spark, 5, 5)))
    vals = spark.createDataFrame([(i, [float((i * 7) % 11), float(i)]) for i in range(25)], "zone_id bigint, y array<double>")
    p = 99
    glob = autocorrelation.moran_permutation_test(vals, w, ["a", "b"], permutations=p, seed=3).collect()
    for r in glob:
        assert 1 / (p + 1) <= r["p"] <= 0.5
    trend = [r for r in glob if r["variable"] == "b"][0]
    assert trend["significant"] and trend["sign"] == "positive"
    local = autocorrelation.lisa_permutation_test(vals, w, ["a", "b"], permutations=p, seed=3).collect()
    assert len(local) == 50
    assert all(1 / (p + 1) <= r["lisa_p"] <= 0.5 for r in local)
    again = autocorrelation.lisa_permutation_test(vals.repartition(3), w.repartition(5), ["a", "b"], permutations=p, seed=3)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, local))


def test_permutations_of_values_by_blocks(spark):
    """Zones on a ring: products have the mean and spread of all permutations, from one block or several."""
    from statistics import fmean, pvariance

    n, p = 600, 200
    z = [float(i * i % 37) for i in range(n)]
    z = [x - fmean(z) for x in z]
    vals = spark.createDataFrame([(i, [z[i], -2 * z[i]]) for i in range(n)], "zone_id bigint, z array<double>")
    ring = [(i, (i + d) % n, 0.5) for i in range(n) for d in (1, -1)]
    w = spark.createDataFrame(ring, "src bigint, dst bigint, weight double")
    whole, parts = (
        {r["perm"]: r["c"] for r in autocorrelation._permuted_products(vals, w, 2, n, p, 5, block).collect()} for block in (n, 301)
    )
    assert sorted(whole) == sorted(parts) == list(range(p))
    for perm, (c, scaled) in whole.items():
        assert parts[perm] == pytest.approx([c, scaled]) and scaled == pytest.approx(4 * c)
    found = [c for c, _ in whole.values()]
    # n products z_i z_j, each with mean -m2 / (n - 1) and about the variance (m2 / n) ** 2
    m2 = sum(x * x for x in z)
    assert fmean(found) == pytest.approx(-m2 * n / (n * (n - 1)), abs=4 * m2 / (n * p) ** 0.5)
    assert pvariance(found) == pytest.approx(m2 * m2 / n, rel=0.3)


def test_permutations_write_no_rows_of_their_own(spark, monkeypatch):
    """Orders of the values grow with the zones, not with zones times permutations."""
    sizes = []
    indexed = autocorrelation.dense_index

    def counted(df, key, out="pos"):
        sizes.append(df.count())
        return indexed(df, key, out)

    monkeypatch.setattr(autocorrelation, "dense_index", counted)
    n = 12_000
    vals = spark.range(n).selectExpr("id as zone_id", "array(cast(id % 7 as double)) as y")
    w = spark.range(n).selectExpr("id as src", f"(id + 1) % {n} as dst", "1.0D as weight")
    test = autocorrelation.moran_permutation_test(vals, w, ["v"], permutations=100).first()
    assert max(sizes) == n and 0 < test["p"] <= 0.5


def test_local_p_values_do_not_depend_on_the_memory_bound(spark):
    """Zones on a ring: near the share of all pairs of other zones, and the same from one block of draws or several."""
    n, p = 60, 999
    y = [float(i * i % 37) for i in range(n)]
    vals = spark.createDataFrame([(i, [y[i]]) for i in range(n)], "zone_id bigint, y array<double>")
    ring = [(i, (i + d) % n, 0.5) for i in range(n) for d in (1, -1)]
    w = spark.createDataFrame(ring, "src bigint, dst bigint, weight double")
    z = [x - sum(y) / n for x in y]
    found = {r["zone_id"]: r["lisa_p"] for r in autocorrelation.lisa_permutation_test(vals, w, ["v"], p).collect()}
    for i in range(n):
        others = [x for j, x in enumerate(z) if j != i]
        pairs = [z[i] * (a + b) for k, a in enumerate(others) for b in others[:k]]
        share = sum(s >= z[i] * (z[i - 1] + z[(i + 1) % n]) - 1e-9 for s in pairs) / len(pairs)
        assert found[i] == pytest.approx(min(share, 1 - share), abs=0.02)
    whole, parts = (
        autocorrelation.lisa_permutation_test(vals, w, ["v"], p, draws=30, most_bytes=most).collect() for most in (1 << 20, 479)
    )
    assert sorted(map(tuple, parts)) == sorted(map(tuple, whole))
