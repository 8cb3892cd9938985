"""Projection, areas and centroids of polygons held as nested arrays.

Each feature row carries all its rings, so projection, shoelace areas and
centroids are row-local higher-order expressions: no explode, no window,
no shuffle.  ``vertex_table`` explodes to one row per vertex only when
that shape is the output.

Projection: transverse Mercator on the GRS80 ellipsoid with the series of
Snyder (1987, USGS Professional Paper 1395, pp. 60-64).  The default
parameters are those of EPSG:3116, a transverse Mercator zone on GRS80.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonalytics.functions.numeric import round_half_even


@dataclass(frozen=True)
class TransverseMercator:
    """Transverse Mercator parameters (angles in degrees, lengths in metres)."""

    a: float = 6378137.0
    inv_f: float = 298.257222101
    lat0: float = 4.596200417
    lon0: float = -74.077507917
    k0: float = 1.0
    false_easting: float = 1_000_000.0
    false_northing: float = 1_000_000.0

    @property
    def e2(self) -> float:
        f = 1.0 / self.inv_f
        return 2 * f - f * f

    @property
    def ep2(self) -> float:
        return self.e2 / (1.0 - self.e2)

    def _m_coeffs(self) -> tuple[float, float, float, float]:
        e2 = self.e2
        e4, e6 = e2 * e2, e2 * e2 * e2
        return (
            1 - e2 / 4 - 3 * e4 / 64 - 5 * e6 / 256,
            3 * e2 / 8 + 3 * e4 / 32 + 45 * e6 / 1024,
            15 * e4 / 256 + 45 * e6 / 1024,
            35 * e6 / 3072,
        )

    def meridian_arc(self, phi):
        """Meridian distance M(phi); works on floats and on Columns."""
        c0, c2, c4, c6 = self._m_coeffs()
        sin = F.sin if isinstance(phi, Column) else math.sin
        return self.a * (c0 * phi - c2 * sin(2 * phi) + c4 * sin(4 * phi) - c6 * sin(6 * phi))

    @property
    def m0(self) -> float:
        return self.meridian_arc(math.radians(self.lat0))

    def forward(self, lon: Column, lat: Column) -> tuple[Column, Column]:
        """(x, y) in metres of longitude/latitude columns in degrees."""
        e2, ep2, a, k0 = self.e2, self.ep2, self.a, self.k0
        phi = F.radians(lat)
        sin_p, cos_p, tan_p = F.sin(phi), F.cos(phi), F.tan(phi)
        n = F.lit(a) / F.sqrt(1 - e2 * sin_p * sin_p)
        t = tan_p * tan_p
        c = ep2 * cos_p * cos_p
        aa = (F.radians(lon) - math.radians(self.lon0)) * cos_p
        m = self.meridian_arc(phi)
        x = self.false_easting + k0 * n * (
            aa
            + (1 - t + c) * F.pow(aa, 3) / 6
            + (5 - 18 * t + t * t + 72 * c - 58 * ep2) * F.pow(aa, 5) / 120
        )
        y = self.false_northing + k0 * (
            m
            - self.m0
            + n
            * tan_p
            * (
                aa * aa / 2
                + (5 - t + 9 * c + 4 * c * c) * F.pow(aa, 4) / 24
                + (61 - 58 * t + t * t + 600 * c - 330 * ep2) * F.pow(aa, 6) / 720
            )
        )
        return x, y

    def inverse(self, x: Column, y: Column) -> tuple[Column, Column]:
        """(lon, lat) in degrees of projected x, y columns in metres."""
        e2, ep2, a, k0 = self.e2, self.ep2, self.a, self.k0
        c0 = self._m_coeffs()[0]
        m = self.m0 + (y - self.false_northing) / k0
        mu = m / (a * c0)
        r = math.sqrt(1 - e2)
        e1 = (1 - r) / (1 + r)
        phi1 = (
            mu
            + (3 * e1 / 2 - 27 * e1**3 / 32) * F.sin(2 * mu)
            + (21 * e1**2 / 16 - 55 * e1**4 / 32) * F.sin(4 * mu)
            + (151 * e1**3 / 96) * F.sin(6 * mu)
            + (1097 * e1**4 / 512) * F.sin(8 * mu)
        )
        sin1, cos1, tan1 = F.sin(phi1), F.cos(phi1), F.tan(phi1)
        c1 = ep2 * cos1 * cos1
        t1 = tan1 * tan1
        w = 1 - e2 * sin1 * sin1
        n1 = F.lit(a) / F.sqrt(w)
        r1 = a * (1 - e2) / F.pow(w, 1.5)
        d = (x - self.false_easting) / (n1 * k0)
        phi = phi1 - (n1 * tan1 / r1) * (
            d * d / 2
            - (5 + 3 * t1 + 10 * c1 - 4 * c1 * c1 - 9 * ep2) * F.pow(d, 4) / 24
            + (61 + 90 * t1 + 298 * c1 + 45 * t1 * t1 - 252 * ep2 - 3 * c1 * c1) * F.pow(d, 6) / 720
        )
        lam = (
            d
            - (1 + 2 * t1 + c1) * F.pow(d, 3) / 6
            + (5 - 2 * c1 + 28 * t1 - 3 * c1 * c1 + 8 * ep2 + 24 * t1 * t1) * F.pow(d, 5) / 120
        ) / cos1
        return F.degrees(lam) + self.lon0, F.degrees(phi)


EPSG3116_TM = TransverseMercator()


def project_polygons(polygons: Column, tm: TransverseMercator = EPSG3116_TM) -> Column:
    """Apply the projection to every vertex of polygon/ring/vertex arrays."""

    def vertex(v: Column) -> Column:
        x, y = tm.forward(v[0], v[1])
        return F.array(x, y)

    return F.transform(polygons, lambda p: F.transform(p, lambda r: F.transform(r, vertex)))


def _ring_sums(ring: Column, ox: Column, oy: Column) -> Column:
    """struct(a2, cx, cy): twice the signed area and the centroid moments of a ring."""
    n = F.size(ring)
    idx = F.sequence(F.lit(0), n - 2)

    def term(i):
        x0 = ring[i][0] - ox
        y0 = ring[i][1] - oy
        x1 = ring[i + 1][0] - ox
        y1 = ring[i + 1][1] - oy
        c = x0 * y1 - x1 * y0
        return F.struct(c.alias("c"), ((x0 + x1) * c).alias("cx"), ((y0 + y1) * c).alias("cy"))

    zero = F.struct(F.lit(0.0).alias("c"), F.lit(0.0).alias("cx"), F.lit(0.0).alias("cy"))
    return F.aggregate(
        F.transform(idx, term),
        zero,
        lambda acc, t: F.struct(
            (acc["c"] + t["c"]).alias("c"), (acc["cx"] + t["cx"]).alias("cx"), (acc["cy"] + t["cy"]).alias("cy")
        ),
    )


def ring_moments(polygons: Column) -> Column:
    """struct(w, wx, wy, ox, oy): summed ring weights and weighted centroids.

    Outer rings weigh +|A| and holes -|A|; coordinates are taken relative
    to the zone's first vertex (ox, oy) to keep precision.  ``polygons``
    should be a column reference: it is read many times.
    """
    ox = polygons[0][0][0][0]
    oy = polygons[0][0][0][1]
    rings = F.flatten(
        F.transform(
            polygons,
            lambda p: F.transform(
                p,
                lambda r, j: F.struct(
                    F.when(j == 0, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("sign"),
                    _ring_sums(r, ox, oy).alias("s"),
                ),
            ),
        )
    )

    # Each ring: A = c/2, centroid = (cx, cy) / (6A), weight sign*|A|.
    def weigh(r):
        c = r["s"]["c"]
        w = r["sign"] * F.abs(c) / 2
        return F.struct(
            w.alias("w"),
            F.when(c != 0, w * r["s"]["cx"] / (3 * c)).otherwise(F.lit(0.0)).alias("wx"),
            F.when(c != 0, w * r["s"]["cy"] / (3 * c)).otherwise(F.lit(0.0)).alias("wy"),
        )

    total = F.aggregate(
        F.transform(rings, weigh),
        F.struct(F.lit(0.0).alias("w"), F.lit(0.0).alias("wx"), F.lit(0.0).alias("wy")),
        lambda acc, t: F.struct(
            (acc["w"] + t["w"]).alias("w"), (acc["wx"] + t["wx"]).alias("wx"), (acc["wy"] + t["wy"]).alias("wy")
        ),
        lambda acc: F.struct(acc["w"].alias("w"), acc["wx"].alias("wx"), acc["wy"].alias("wy"), ox.alias("ox"), oy.alias("oy")),
    )
    return total


def area_centroid(moments: Column) -> Column:
    """struct(area, cx, cy) from ``ring_moments`` (a column reference)."""
    return F.struct(
        moments["w"].alias("area"),
        (moments["wx"] / moments["w"] + moments["ox"]).alias("cx"),
        (moments["wy"] / moments["w"] + moments["oy"]).alias("cy"),
    )


def zone_geometry_measures(features: DataFrame, tm: TransverseMercator = EPSG3116_TM) -> DataFrame:
    """Per usable feature: projected area (km2, 2 places) and both centroids."""
    usable = features.where(F.col("usable")).select(
        "zone_id", "polygons", project_polygons(F.col("polygons"), tm).alias("projected")
    )
    # The projection is referenced many times by the shoelace sums, so it is
    # computed once per row here and never inlined into them.
    moments = usable.select(
        "zone_id",
        ring_moments(F.col("projected")).alias("mm"),
        ring_moments(F.col("polygons")).alias("dm"),
    )
    projected = moments.select(
        "zone_id", area_centroid(F.col("mm")).alias("m"), area_centroid(F.col("dm")).alias("d")
    )
    return projected.select(
        "zone_id",
        F.col("m")["cx"].alias("centroid_x"),
        F.col("m")["cy"].alias("centroid_y"),
        F.col("d")["cx"].alias("centroid_lon"),
        F.col("d")["cy"].alias("centroid_lat"),
        F.col("m")["area"].alias("area_m2"),
        round_half_even(F.col("m")["area"] / 1e6, 2).alias("area_km2"),
    )


def vertex_table(features: DataFrame, tm: TransverseMercator = EPSG3116_TM) -> DataFrame:
    """One row per vertex of each usable feature, in degrees and projected metres."""
    usable = features.where(F.col("usable")).select("zone_id", "polygons")
    polys = usable.select("zone_id", F.posexplode("polygons").alias("polygon", "rings"))
    rings = polys.select("zone_id", "polygon", F.posexplode("rings").alias("ring", "vertices"))
    verts = rings.select("zone_id", "polygon", "ring", F.posexplode("vertices").alias("vertex", "xy"))
    lon = F.col("xy")[0]
    lat = F.col("xy")[1]
    x, y = tm.forward(lon, lat)
    return verts.select(
        "zone_id",
        F.col("polygon").cast("int").alias("polygon"),
        F.col("ring").cast("int").alias("ring"),
        F.col("vertex").cast("int").alias("vertex"),
        lon.alias("lon"),
        lat.alias("lat"),
        x.alias("x"),
        y.alias("y"),
    )
