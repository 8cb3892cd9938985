"""Name folding, category and quantity normalisation, header names, title case."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from zonalytics.functions.text import (
    fold_text,
    fold_udf,
    normalize_category,
    normalize_header_name,
    parse_quantity,
    quantity_parsed,
    title_case,
)


@pytest.mark.parametrize(
    "raw, folded",
    [
        (" Peñón Alto\t", "PENON ALTO"),
        ("PENON ALTO", "PENON ALTO"),
        ("río claro", "RIO CLARO"),
        (" Ciénaga ", "CIENAGA"),
        ("Ã³", "A3"),
        ("", ""),
        (None, None),
    ],
)
def test_fold_text(raw, folded):
    assert fold_text(raw) == folded


def test_fold_is_idempotent():
    for raw in ["  Ñuñoa ", "Cañada Bajo 0-35", "ÀÉÎÕÜ", "ﬁ ½"]:
        once = fold_text(raw)
        assert fold_text(once) == once


def test_fold_udf_matches_python(spark):
    values = [" Peñón\t", None, "Río", "Río", "ÅÆ"]
    df = spark.createDataFrame([(v,) for v in values], "z string")
    got = [r[0] for r in df.select(fold_udf("z")).collect()]
    assert got == [fold_text(v) for v in values]


def test_category_quantity_and_headers(spark):
    rows = [
        (" street robbery\t", " 2 ", "﻿ANIO"),
        ("Homicidio ", "1.0", "ï»¿ anio "),
        ("assault", "3d", "Fecha Hecho"),
        (None, "NaN", "  cantidad"),
        ("x", "N/A", "HECHO"),
        ("y", "1e999", "UPZ"),
        ("z", None, "loc"),
        ("w", "-2.5E1", "x"),
        ("v", "", "y"),
    ]
    df = spark.createDataFrame(rows, "c string, q string, h string")
    out = df.select(
        normalize_category("c").alias("c"),
        parse_quantity("q").alias("q"),
        quantity_parsed("q").alias("p"),
        normalize_header_name("h").alias("h"),
    ).collect()
    assert [r["c"] for r in out[:4]] == ["STREET ROBBERY", "HOMICIDIO ".strip().upper(), "ASSAULT", None]
    assert [r["q"] for r in out] == [2.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, -25.0, 1.0]
    assert [r["p"] for r in out] == [True, True, False, False, False, False, False, True, False]
    assert [r["h"] for r in out[:4]] == ["ANIO", "ANIO", "FECHA_HECHO", "CANTIDAD"]
    twice = df.select(normalize_header_name(normalize_header_name("h")).alias("h")).collect()
    assert [r["h"] for r in twice] == [r["h"] for r in out]


def test_title_case(spark):
    df = spark.createDataFrame([("STREET  ROBBERY",), ("san josé DEL\tnorte",)], "s string")
    got = [r[0] for r in df.select(title_case("s")).collect()]
    assert got == ["Street Robbery", "San José Del Norte"]
