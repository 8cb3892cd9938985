"""Zone polygons: names from feature properties, geometry from GeoJSON text.

A feature's name is the value of its first property (in file order) whose
lower-cased key contains one of ``NAME_KEY_PARTS``, else of its first
property.  Coordinates arrive as GeoJSON text; a Polygon nests one level
less than a MultiPolygon, so a Polygon's text is wrapped in one more pair
of brackets and both parse to ``array<array<array<array<double>>>>``
(polygon, ring, vertex, lon/lat).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.functions.text import fold_udf
from zonalytics.session import write_table

# Substrings that mark the property holding the zone name.
NAME_KEY_PARTS = ("nombre", "name", "loca", "nomgeo")

GEOMETRY_TYPE = "array<array<array<array<double>>>>"


def name_entry(properties: Column, parts: Sequence[str] = NAME_KEY_PARTS) -> Column:
    """Key and value of the first property whose lower-cased key contains a name part, else of the first one."""
    entries = F.map_entries(properties)
    pattern = "|".join(parts)
    named = F.filter(entries, lambda e: F.lower(e["key"]).rlike(pattern))
    return F.when(F.size(named) > 0, F.get(named, F.lit(0))).otherwise(F.get(entries, F.lit(0)))


def parse_coordinates(geometry: Column) -> Column:
    """Polygon or MultiPolygon coordinates as polygon/ring/vertex/xy arrays."""
    kind = geometry["type"]
    text = geometry["coordinates"]
    wrapped = F.when(kind == "Polygon", F.concat(F.lit("["), text, F.lit("]"))).otherwise(text)
    return F.when(kind.isin("Polygon", "MultiPolygon"), F.from_json(wrapped, GEOMETRY_TYPE))


def zone_features(shapes: DataFrame, *more: str) -> DataFrame:
    """One row per feature: zone_id, raw name, folded zone name, parsed polygons, and ``more`` columns of ``shapes``."""
    named = shapes.select(
        "zone_id",
        name_entry(F.col("properties"))["value"].alias("raw_name"),
        F.col("geometry"),
        *more,
    )
    return named.select(
        "zone_id",
        "raw_name",
        fold_udf("raw_name").alias("zone"),
        F.col("geometry")["type"].alias("geometry_type"),
        parse_coordinates(F.col("geometry")).alias("polygons"),
        F.col("geometry"),
        *more,
    )


def _ring_area2(ring: Column) -> Column:
    """Twice the signed shoelace area of a ring about its first vertex."""
    x0 = ring[0][0]
    y0 = ring[0][1]
    n = F.size(ring)
    idx = F.sequence(F.lit(0), n - 2)
    terms = F.transform(
        idx,
        lambda i: (ring[i][0] - x0) * (ring[i + 1][1] - y0) - (ring[i + 1][0] - x0) * (ring[i][1] - y0),
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t)


def usable_geometries(features: DataFrame) -> DataFrame:
    """Whether each feature's geometry is usable, and the first failing test.

    Tests, in order: null geometry, type other than Polygon/MultiPolygon,
    coordinates that do not parse or hold no polygon, a ring under four
    points, an unclosed ring, an outer ring of zero area.
    """
    polys = F.col("polygons")
    rings = F.flatten(polys)
    bad_vertex = F.exists(
        rings,
        lambda r: F.exists(r, lambda v: v.isNull() | (F.size(v) < 2) | v[0].isNull() | v[1].isNull()),
    )
    empty = (
        polys.isNull()
        | (F.size(polys) == 0)
        | F.exists(polys, lambda p: p.isNull() | (F.size(p) == 0))
        | F.exists(rings, lambda r: r.isNull())
        | bad_vertex
    )
    short = F.exists(rings, lambda r: F.size(r) < 4)
    unclosed = F.exists(
        rings,
        lambda r: (r[0][0] != F.element_at(r, -1)[0]) | (r[0][1] != F.element_at(r, -1)[1]),
    )
    zero_area = F.exists(polys, lambda p: _ring_area2(p[0]) == 0.0)
    reason = (
        F.when(F.col("geometry").isNull(), F.lit("null"))
        .when(~F.coalesce(F.col("geometry_type").isin("Polygon", "MultiPolygon"), F.lit(False)), F.lit("type"))
        .when(empty, F.lit("empty"))
        .when(short, F.lit("short_ring"))
        .when(unclosed, F.lit("unclosed"))
        .when(zero_area, F.lit("zero_area"))
    )
    return features.withColumn("reason", reason).withColumn("usable", F.col("reason").isNull())


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Features of GeoJSON collections as zone_id, source_layer, properties and geometry.

    ``zone_id`` is the feature's id, ``source_layer`` the collection's name or
    else that of its file.  Coordinates stay JSON text.  A collection is
    parsed by one task, whatever its line breaks; files are dealt out to many.
    """
    feature = "struct<id: string, properties: map<string,string>, geometry: struct<type: string, coordinates: string>>"
    raw = spark.read.schema(f"name string, features array<{feature}>").option("multiLine", True)
    collections = raw.option("recursiveFileLookup", True).json(path)
    layer = F.coalesce("name", F.regexp_extract("_metadata.file_name", r"^(.*?)(\.[^.]*)?$", 1))
    return collections.select(layer.alias("source_layer"), F.inline("features")).select(
        F.col("id").cast("bigint").alias("zone_id"), "source_layer", "properties", "geometry"
    )


def import_zones(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Write the features of GeoJSON files as the table ``target``; return what is known of each.

    Other jobs read the table as ``zone_shapes``.  Columns of the result:
    zone_id, source_layer, name_key (of the property that names the zone), zone
    (its folded value), usable, and n_vertices, which is 0 for unusable shapes.
    """
    shapes = write_table(read_geojson(spark, path), "zone_shapes", target)
    keyed = shapes.withColumn("name_key", name_entry(F.col("properties"))["key"])
    points = F.aggregate(F.flatten("polygons"), F.lit(0), lambda n, ring: n + F.size(ring))
    n_vertices = F.when(F.col("usable"), points).otherwise(0).cast("bigint").alias("n_vertices")
    known = usable_geometries(zone_features(keyed, "source_layer", "name_key"))
    return known.select("zone_id", "source_layer", "name_key", "zone", "usable", n_vertices)
