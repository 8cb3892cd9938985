"""Zones cut into map tiles, against rectangles whose common area is plain to compute."""

from __future__ import annotations

import glob
import json
import random
import tempfile
from math import atan, degrees, pi, sinh

import pytest

from zonalytics.operators import map_tiles

FIRST, LAST = 11, 13


def ring(box, backwards=False):
    """Closed ring in degrees around a box of the map's plane, with one corner repeated."""
    x0, y0, x1, y1 = box
    corners = [(x0, y0), (x1, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    points = [[x * 360 - 180, degrees(atan(sinh(pi * (1 - 2 * y))))] for x, y in corners]
    return points[::-1] if backwards else points


def common(box, zoom, x, y):
    side = 2.0**zoom
    width = min(box[2] * side, x + 1) - max(box[0] * side, x)
    height = min(box[3] * side, y + 1) - max(box[1] * side, y)
    return max(width, 0) * max(height, 0)


def test_tiles_of_rectangles(spark):
    rnd = random.Random(1)
    zones = {}
    for i in range(12):
        x, y, w, h = 0.293 + rnd.random() / 900, 0.487 + rnd.random() / 900, rnd.random() / 1500, rnd.random() / 1500
        zones[i] = [((x, y, x + w, y + h), (x + w / 4, y + h / 4, x + w / 2, y + h / 2) if i % 3 == 0 else None)]
    zones[12] = zones[0] + [((0.296, 0.49, 0.2961, 0.4901), None)]  # two polygons
    zones[13] = [((600 / 2**11, 1000 / 2**11, 601 / 2**11, 1001 / 2**11), None)]  # exactly one tile
    rows = [(i, [[ring(b, i % 2 == 0)] + ([ring(hole)] if hole else []) for b, hole in some]) for i, some in zones.items()]
    frame = spark.createDataFrame(rows, "zone_id bigint, polygons array<array<array<array<double>>>>")
    parts = map_tiles.zone_parts(frame, FIRST, LAST).cache()
    got = {(r.zone_id, r.zoom, r.tile_x, r.tile_y): r.area for r in parts.collect()}
    want = {}
    for i, some in zones.items():
        for zoom in range(FIRST, LAST + 1):
            for x in range(int(0.29 * 2**zoom), int(0.3 * 2**zoom)):
                for y in range(int(0.48 * 2**zoom), int(0.495 * 2**zoom)):
                    area = sum(common(b, zoom, x, y) - (common(hole, zoom, x, y) if hole else 0) for b, hole in some)
                    if area > 1e-6:
                        want[i, zoom, x, y] = pytest.approx(area, abs=1e-8)
    assert got == want

    index = spark.createDataFrame([(i, f"zone {i}", float(i)) for i in zones], "zone_id bigint, name string, composite_index double")
    summary = {(r.zoom, r.tile_x, r.tile_y): r for r in map_tiles.tile_summary(parts, index.drop("name")).collect()}
    held = {}
    for (zone, *tile), area in got.items():
        held.setdefault(tuple(tile), {})[zone] = area
    assert {t: (r.n_zones, r.max_index) for t, r in summary.items()} == {t: (len(z), max(z)) for t, z in held.items()}
    assert all(r.coverage == pytest.approx(sum(held[t].values())) and r.mean_index == pytest.approx(sum(held[t]) / len(held[t])) for t, r in summary.items())

    folder = tempfile.mkdtemp(prefix="tiles-test-") + "/tiles"
    map_tiles.write_tiles(parts, index, folder)
    files = {}
    for path in glob.glob(f"{folder}/*/*/*/*.txt"):
        tile = tuple(int(name.split("=")[1]) for name in path.split("/")[-4:-1])
        assert tile not in files
        with open(path, encoding="utf-8") as text:
            files[tile] = json.load(text)["features"]
    assert {t: [f["id"] for f in features] for t, features in files.items()} == {t: sorted(z) for t, z in held.items()}
    (whole,) = [f for f in files[11, 600, 1000] if f["id"] == 13]
    assert whole["properties"] == {"name": "zone 13", "composite_index": 13.0}
    (outer,) = whole["geometry"]["coordinates"][0]
    assert outer[0] == outer[-1] and {round(lon, 9) for lon, _ in outer} == {round(x / 2**11 * 360 - 180, 9) for x in (600, 601)}
