"""Areas, centroids, projection and geometry validity on small exact shapes."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from zonalytics.operators.geometry import EPSG3116_TM, area_centroid, ring_moments, zone_geometry_measures
from zonalytics.sources.zones import usable_geometries, zone_features


def _shapes(spark, shapes):
    rows = [
        (i, "test", {"name": f"Z{i}"}, None if g is None else {"type": g[0], "coordinates": json.dumps(g[1])})
        for i, g in enumerate(shapes)
    ]
    return spark.createDataFrame(
        rows,
        "zone_id bigint, source_layer string, properties map<string,string>, geometry struct<type: string, coordinates: string>",
    )


SQUARE = [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]]
SQUARE_CW = list(reversed(SQUARE))
HOLE = [[1, 1], [2, 1], [2, 2], [1, 2], [1, 1]]


def _plane(spark, shapes):
    feats = usable_geometries(zone_features(_shapes(spark, shapes)))
    m = feats.where("usable").select("zone_id", ring_moments(F.col("polygons")).alias("mm"))
    return {r["zone_id"]: r["d"] for r in m.select("zone_id", area_centroid(F.col("mm")).alias("d")).collect()}


def test_plane_areas_and_centroids(spark):
    got = _plane(
        spark,
        [
            ("Polygon", [SQUARE]),
            ("Polygon", [SQUARE_CW]),
            ("Polygon", [SQUARE, HOLE]),
            ("MultiPolygon", [[[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]], [[[2, 0], [4, 0], [4, 2], [2, 2], [2, 0]]]]),
            ("Polygon", [[[0, 0], [4, 0], [4, 0], [4, 4], [0, 4], [0, 0]]]),
        ],
    )
    assert got[0]["area"] == pytest.approx(16) and got[0]["cx"] == pytest.approx(2) and got[0]["cy"] == pytest.approx(2)
    assert got[1]["area"] == pytest.approx(16) and got[1]["cx"] == pytest.approx(2)
    assert got[2]["area"] == pytest.approx(15)
    assert got[2]["cx"] == pytest.approx(61 / 30) and got[2]["cy"] == pytest.approx(61 / 30)
    assert got[3]["area"] == pytest.approx(5) and got[3]["cx"] == pytest.approx(2.5) and got[3]["cy"] == pytest.approx(0.9)
    assert got[4]["area"] == pytest.approx(16)


def test_unusable_reasons(spark):
    feats = usable_geometries(
        zone_features(
            _shapes(
                spark,
                [
                    None,
                    ("Point", [1, 2]),
                    ("Polygon", []),
                    ("Polygon", [[[0, 0], [1, 0], [0, 0]]]),
                    ("Polygon", [[[0, 0], [1, 0], [1, 1], [0, 1]]]),
                    ("Polygon", [[[0, 0], [1, 0], [2, 0], [0, 0]]]),
                    ("Polygon", [SQUARE]),
                ],
            )
        )
    )
    got = {r["zone_id"]: r["reason"] for r in feats.collect()}
    assert got == {0: "null", 1: "type", 2: "empty", 3: "short_ring", 4: "unclosed", 5: "zero_area", 6: None}


def test_projection_origin_and_round_trip(spark):
    df = spark.createDataFrame(
        [(EPSG3116_TM.lon0, EPSG3116_TM.lat0), (-74.3, 4.45), (-74.05, 4.7), (-73.9, 4.3)], "lon double, lat double"
    )
    x, y = EPSG3116_TM.forward(F.col("lon"), F.col("lat"))
    proj = df.select("lon", "lat", x.alias("x"), y.alias("y"))
    lon2, lat2 = EPSG3116_TM.inverse(F.col("x"), F.col("y"))
    rows = proj.select("lon", "lat", "x", "y", lon2.alias("lon2"), lat2.alias("lat2")).collect()
    assert rows[0]["x"] == pytest.approx(1_000_000.0, abs=1e-6)
    assert rows[0]["y"] == pytest.approx(1_000_000.0, abs=1e-6)
    for r in rows:
        assert abs(r["lon2"] - r["lon"]) < 1e-9
        assert abs(r["lat2"] - r["lat"]) < 1e-9


def test_projected_area_of_small_square(spark):
    # A 0.01 degree square near the origin is about 1.1 km on a side.
    d = 0.01
    sq = [[-74.08, 4.6], [-74.08 + d, 4.6], [-74.08 + d, 4.6 + d], [-74.08, 4.6 + d], [-74.08, 4.6]]
    feats = usable_geometries(zone_features(_shapes(spark, [("Polygon", [sq])])))
    m = zone_geometry_measures(feats).collect()[0]
    assert m["area_km2"] == pytest.approx(1.23, abs=0.02)
    assert m["centroid_lon"] == pytest.approx(-74.075)
