"""Importing export files and GeoJSON collections from folders; all lines are made up for the test."""

from __future__ import annotations

import json

import pytest

from zonalytics.sources import export_folder
from zonalytics.sources.export_folder import import_new_files, read_imported
from zonalytics.sources.zones import import_zones, read_geojson

TRACKED, EXCLUDED = ["HURTO"], ["SIN DATO"]


def by_name(rows):
    return {r["file_id"].rpartition("/")[2]: tuple(r)[1:] for r in rows}


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "in" / "deep").mkdir(parents=True)
    (tmp_path / "in" / "a b.csv").write_text(
        "﻿ANIO;LOCALIDAD;HECHO;CANTIDAD\n2020;Suba;hurto;2\n\n2021;SIN DATO;hurto;1\n2022;Suba;hurto\n2019;usaquén;Hurto ;x\n", "utf-8"
    )
    (tmp_path / "in" / "deep" / "b.csv").write_text('hecho;extra;cantidad;anio;localidad\nhurto;"x;y";3;2018;Suba\notro;;1;2018;Suba\n')
    return tmp_path


def test_each_file_is_imported_once(spark, folder, monkeypatch):
    source, target = str(folder / "in"), str(folder / "out")

    def run():
        return by_name(import_new_files(spark, source, target, TRACKED, EXCLUDED).collect())

    first = {"a%20b.csv": (4, 3, 1, 2, 3.0, 2019, 2020), "b.csv": (2, 2, 0, 1, 3.0, 2018, 2018)}
    assert run() == first
    (folder / "in" / "c.csv").write_text("ANIO;LOCALIDAD;HECHO\n2020;Suba;hurto\n")
    (folder / "in" / "d.csv").write_text("ANIO;LOCALIDAD;HECHO;CANTIDAD\n")

    # a run that fails before its end leaves nothing behind that counts
    write = export_folder.write_table
    with monkeypatch.context() as broken:
        broken.setattr(export_folder, "write_table", lambda df, name, path: 1 / 0 if name == "files" else write(df, name, path))
        with pytest.raises(ZeroDivisionError):
            run()
    assert by_name(read_imported(spark, target, "files").collect()) == first

    assert run() == first | {"c.csv": (1, 0, 1, 0, 0.0, None, None), "d.csv": (0, 0, 0, 0, 0.0, None, None)}
    assert run() == run()
    assert read_imported(spark, target, "rows").count() == 5
    bad = {(r["file_id"].rpartition("/")[2], r["line_no"], r["reason"]) for r in read_imported(spark, target, "quarantine").collect()}
    assert bad == {("a%20b.csv", 4, "field_count 3 != 4"), ("c.csv", 1, "header lacks a column")}


def test_lines_of_large_files_are_counted_over_blocks(spark, tmp_path):
    for name in ("x", "y"):
        (tmp_path / name).write_text("".join(f"{name}{i}\n" for i in range(3000)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = export_folder.read_lines(spark, [str(tmp_path / "x"), str(tmp_path / "y")]).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(rows) == 6000
    assert all(r["line"] == f"{r['file_id'][-1]}{r['line_no']}" for r in rows)


def test_geojson_whatever_its_layout(spark, tmp_path):
    ring = [[-74.10000000000001, 4.5], [-74.0, 4.5], [-74.0, 4.600000000000001], [-74.10000000000001, 4.5]]
    features = [
        {"type": "Feature", "id": 1, "properties": {"x": "1", "NOMBRE_ZONA": " Usaquén "}, "geometry": {"type": "Polygon", "coordinates": [ring]}},
        {"type": "Feature", "id": 2, "properties": {"a": None, "b": "c"}, "geometry": None},
        {"type": "Feature", "id": 3, "properties": {}, "geometry": {"type": "Point", "coordinates": [1, 2]}},
    ]
    collection = {"type": "FeatureCollection", "name": "layer", "features": features}
    found = []
    for indent in (None, 3):
        path = tmp_path / f"indent-{indent}"
        path.mkdir()
        (path / "zones.geojson").write_text(json.dumps(collection, indent=indent), "utf-8")
        report = import_zones(spark, str(path), str(path / "out" / "zone_shapes.parquet"))
        found.append(sorted(map(tuple, report.collect())))
        shapes = {r["zone_id"]: r for r in spark.read.parquet(str(path / "out" / "zone_shapes.parquet")).collect()}
        assert json.loads(shapes[1]["geometry"]["coordinates"]) == [ring]
        assert list(shapes[1]["properties"]) == ["x", "NOMBRE_ZONA"]
    assert found[0] == found[1] == [
        (1, "layer", "NOMBRE_ZONA", "USAQUEN", True, 4), (2, "layer", "a", None, False, 0), (3, "layer", None, None, False, 0)
    ]
    (tmp_path / "plain.geojson").write_text(json.dumps({"features": features[:1]}))
    assert read_geojson(spark, str(tmp_path / "plain.geojson")).first()["source_layer"] == "plain"
