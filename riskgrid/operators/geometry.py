"""Shape measures over geometry arrays.

Geometry arrives as ``parts: array<struct<role, coords: array<struct<lon, lat>>>>``.
Centroids are sums over the vertices of one row and are computed inside that
row: nothing is shuffled and the cost grows with the number of vertices.
Measures that need single segments, such as the clipped road length, explode
the geometry to one row per segment.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pairs(coords: Column) -> Column:
    """Consecutive vertex pairs ``struct(a, b)`` of a coordinate array."""
    m = F.greatest(F.size(coords) - F.lit(1), F.lit(0))
    return F.zip_with(F.slice(coords, 1, m), F.slice(coords, 2, m), lambda a, b: F.struct(a.alias("a"), b.alias("b")))


def explode_parts(df: DataFrame, parts: str = "parts") -> DataFrame:
    """One row per part: ``part_no``, ``role``, ``coords``; one NULL row for empty geometry."""
    keep = [c for c in df.columns if c != parts]
    return (df.select(*keep, F.posexplode_outer(parts).alias("part_no", "_part"))
            .select(*keep, "part_no", F.col("_part.role").alias("role"),
                    F.col("_part.coords").alias("coords")))


def explode_segments(parts_df: DataFrame) -> DataFrame:
    """One row per segment of each part (``seg_no``, ``a``, ``b``).

    A part with fewer than two vertices keeps one row with NULL segment.
    """
    keep = [c for c in parts_df.columns if c != "coords"]
    return (parts_df.select(*keep, F.posexplode_outer(_pairs(F.col("coords"))).alias("seg_no", "_seg"))
            .select(*keep, "seg_no", F.col("_seg.a").alias("a"), F.col("_seg.b").alias("b")))


def sum_terms(items: Column, names: list[str], terms: Callable[[Column], list[Column]]) -> Column:
    """A struct with the sum of each named term over the items of an array; NULL terms count as 0."""
    start = F.struct(*[F.lit(0.0).alias(n) for n in names])
    return F.aggregate(items, start, lambda acc, x: F.struct(*[
        (acc[n] + F.coalesce(t, F.lit(0.0))).alias(n) for n, t in zip(names, terms(x))]))


def part_sums(part: Column) -> Column:
    """Per part: length, length-weighted midpoints, shoelace sums and vertex sums.

    Shoelace terms are taken relative to the part's first vertex, which keeps
    the cross products small and avoids cancellation.
    """
    coords = part["coords"]
    v0 = F.get(coords, 0)

    def segment(s: Column) -> list[Column]:
        ax, ay, bx, by = s["a"]["lon"], s["a"]["lat"], s["b"]["lon"], s["b"]["lat"]
        ln = F.hypot(bx - ax, by - ay)
        cross = (ax - v0["lon"]) * (by - v0["lat"]) - (bx - v0["lon"]) * (ay - v0["lat"])
        return [ln, ln * (ax + bx) / 2.0, ln * (ay + by) / 2.0, cross,
                (ax + bx - 2.0 * v0["lon"]) * cross, (ay + by - 2.0 * v0["lat"]) * cross]

    return F.struct(part["role"].alias("role"), v0.alias("v0"),
                    sum_terms(_pairs(coords), ["len", "lx", "ly", "a2", "ax6", "ay6"], segment).alias("seg"),
                    sum_terms(coords, ["n", "x", "y"], lambda v: [F.lit(1.0), v["lon"], v["lat"]]).alias("vertex"))


def shape_sums(parts: Column) -> Column:
    """Sums of all parts: length and midpoints, signed ring areas and centroids, vertices."""
    def of_part(p: Column) -> list[Column]:
        seg, v0, vertex = p["seg"], p["v0"], p["vertex"]
        # Ring weight |a2| / 2 times ring centroid v0 + (ax6, ay6) / (3 a2), without dividing by a2.
        k = F.when(p["role"] == "inner", -0.5).otherwise(0.5) * F.signum(seg["a2"])
        return [seg["len"], seg["lx"], seg["ly"], k * seg["a2"],
                k * (seg["a2"] * v0["lon"] + seg["ax6"] / 3.0), k * (seg["a2"] * v0["lat"] + seg["ay6"] / 3.0),
                vertex["n"], vertex["x"], vertex["y"]]

    return sum_terms(F.transform(parts, part_sums), ["len", "lx", "ly", "w", "wx", "wy", "vn", "vx", "vy"], of_part)


def shape_centroids(df: DataFrame, kept: list[str], kind: str = "kind", parts: str = "parts") -> DataFrame:
    """``kept``, ``kind``, ``centroid_lon``, ``centroid_lat`` for every row of ``df``.

    Points: their vertex. Lines: length-weighted mean of segment midpoints
    over all parts (planar degrees). Polygons: area-weighted centroid of
    outer rings minus inner rings. Zero-length or zero-area shapes: the mean
    of their vertices. NULL centroid for null or empty geometry.
    """
    # A one-element explode computes the sums once; as a plain column they would be repeated wherever they are used.
    shapes = df.select(*kept, kind, F.get(F.get(parts, 0)["coords"], 0).alias("_first"),
                       F.explode(F.array(shape_sums(F.col(parts)))).alias("_sums"))
    s, kd = F.col("_sums"), F.col(kind)

    def centre(axis: str, line: str, ring: str, vertex: str) -> Column:
        return F.when(s["vn"] > 0, F.when(kd == "point", F.col("_first")[axis])
                      .when((kd == "line") & (s["len"] > 0), F.try_divide(s[line], s["len"]))
                      .when((kd == "polygon") & (s["w"] != 0), F.try_divide(s[ring], s["w"]))
                      .otherwise(F.try_divide(s[vertex], s["vn"])))

    return shapes.select(*kept, kind, centre("lon", "lx", "wx", "vx").alias("centroid_lon"),
                         centre("lat", "ly", "wy", "vy").alias("centroid_lat"))
