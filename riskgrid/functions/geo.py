"""Geometry as column expressions: UTM projection and circle clipping.

All functions build plain arithmetic expressions, so they compile into
whole-stage generated code on every executor and need no geometry library.
Shape-level measures (centroids, line lengths) explode geometry to segment
rows first; see :mod:`riskgrid.operators.geometry`.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS84 ellipsoid and UTM constants.
WGS84_A = 6378137.0
WGS84_INV_F = 298.257223563
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0

_f = 1.0 / WGS84_INV_F
_n = _f / (2.0 - _f)
# Rectifying radius and Krüger coefficients of the forward series, to n^4
# (Karney 2011, "Transverse Mercator with an accuracy of a few nanometers").
_A = WGS84_A / (1.0 + _n) * (1.0 + _n ** 2 / 4.0 + _n ** 4 / 64.0)
_ALPHA = [
    _n / 2.0 - 2.0 * _n ** 2 / 3.0 + 5.0 * _n ** 3 / 16.0 + 41.0 * _n ** 4 / 180.0,
    13.0 * _n ** 2 / 48.0 - 3.0 * _n ** 3 / 5.0 + 557.0 * _n ** 4 / 1440.0,
    61.0 * _n ** 3 / 240.0 - 103.0 * _n ** 4 / 140.0,
    49561.0 * _n ** 4 / 161280.0,
]
_E = 2.0 * math.sqrt(_n) / (1.0 + _n)  # first eccentricity


def utm_zone(lon: Column) -> Column:
    """Northern UTM zone number for a longitude: floor((lon + 180) / 6) + 1."""
    return (F.floor((lon + F.lit(180.0)) / F.lit(6.0)) + F.lit(1)).cast("int")


def utm_epsg(lon: Column) -> Column:
    """EPSG code of the northern UTM zone holding ``lon``."""
    return F.lit(32600) + utm_zone(lon)


def with_utm(df: DataFrame, lat: str, lon: str, zone: str, x: str, y: str) -> DataFrame:
    """Add easting ``x`` and northing ``y`` (metres) of ``(lat, lon)`` in ``zone``.

    The zone is an input column, so features can be projected in the zone of
    the anchor they are measured from, even across a zone edge. The series
    is built in three projections (conformal latitude, then the Gauss-Krüger
    angles, then the sums), so each intermediate is computed once and the
    generated code stays small.
    """
    tag = f"_{x}_"
    sin_phi = F.sin(F.radians(F.col(lat)))
    lam = F.radians(F.col(lon)) - F.radians(F.lit(6.0) * F.col(zone) - F.lit(183.0))
    s1 = df.withColumns({
        tag + "t": F.sinh(F.atanh(sin_phi) - F.lit(_E) * F.atanh(F.lit(_E) * sin_phi)),
        tag + "lam": lam,
    })
    t, lm = F.col(tag + "t"), F.col(tag + "lam")
    s2 = s1.withColumns({
        tag + "xi": F.atan2(t, F.cos(lm)),
        tag + "eta": F.atanh(F.sin(lm) / F.sqrt(F.lit(1.0) + t * t)),
    })
    xi, eta = F.col(tag + "xi"), F.col(tag + "eta")
    e_sum, n_sum = eta, xi
    for j, a in enumerate(_ALPHA, start=1):
        k = F.lit(2.0 * j)
        e_sum = e_sum + F.lit(a) * F.cos(k * xi) * F.sinh(k * eta)
        n_sum = n_sum + F.lit(a) * F.sin(k * xi) * F.cosh(k * eta)
    s3 = s2.withColumns({
        x: F.lit(UTM_FALSE_EASTING) + F.lit(UTM_K0 * _A) * e_sum,
        y: F.lit(UTM_K0 * _A) * n_sum,
    })
    return s3.drop(tag + "t", tag + "lam", tag + "xi", tag + "eta")


def clipped_segment_length(ax: Column, ay: Column, bx: Column, by: Column, r: float) -> Column:
    """Length of segment (a, b) inside the circle of radius ``r`` at the origin.

    Solves |a + t(b - a)|^2 = r^2 and clamps both roots to [0, 1]. Zero for a
    segment that misses the circle, touches it, or has no length.
    """
    dx = bx - ax
    dy = by - ay
    qa = dx * dx + dy * dy
    qb = F.lit(2.0) * (ax * dx + ay * dy)
    qc = ax * ax + ay * ay - F.lit(r * r)
    disc = qb * qb - F.lit(4.0) * qa * qc
    sq = F.sqrt(F.greatest(disc, F.lit(0.0)))
    t1 = F.least(F.greatest((-qb - sq) / (F.lit(2.0) * qa), F.lit(0.0)), F.lit(1.0))
    t2 = F.least(F.greatest((-qb + sq) / (F.lit(2.0) * qa), F.lit(0.0)), F.lit(1.0))
    inside = F.greatest(t2 - t1, F.lit(0.0)) * F.sqrt(qa)
    return F.when((qa > 0) & (disc > 0), inside).otherwise(F.lit(0.0))
