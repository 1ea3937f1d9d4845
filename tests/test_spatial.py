"""Cell-join candidates equal a brute-force box test; clipping equals dense sampling."""

import math
import random

from pyspark.sql import functions as F

from riskgrid.functions.geo import clipped_segment_length
from riskgrid.operators import spatial as SP


def test_box_join_equals_brute_force(spark):
    rnd = random.Random(3)
    # Made-up anchors and features: one anchor without coordinates, one dense
    # centre, points on box edges and cell edges.
    anchors = [("A", 12.9, 77.6), ("B", 28.6, 77.2), ("C", 13.0, 77.7), ("D", None, None), ("A", 12.9, 77.6)]
    feats = []
    for i in range(3000):
        lat, lon = rnd.choice(anchors[:3])[1:]
        feats.append((i, lon + rnd.uniform(-0.3, 0.3), lat + rnd.uniform(-0.3, 0.3)))
    feats += [(10_000, 77.75, 12.9), (10_001, 77.6, 13.05), (10_002, 77.0, 12.0)]
    a = spark.createDataFrame(anchors, "city string, latitude double, longitude double")
    f = spark.createDataFrame(feats, "fid long, f_lon double, f_lat double")
    got = {(r.city, r.fid) for r in SP.box_candidates(SP.distinct_anchors(a), f).select("city", "fid").collect()}
    want = {(c, i) for c, lat, lon in set(anchors) if lat is not None
            for i, x, y in feats if abs(x - lon) <= 0.15 and abs(y - lat) <= 0.15}
    assert got == want


def test_plan_has_no_nested_loop_join(spark):
    a = spark.createDataFrame([("A", 12.9, 77.6)], "city string, latitude double, longitude double")
    f = spark.createDataFrame([(1, 77.6, 12.9)], "fid long, f_lon double, f_lat double")
    plan = SP.box_candidates(a, f)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def sampled_inside(ax, ay, bx, by, r, steps=200_000):
    n = 0
    for k in range(steps):
        t = (k + 0.5) / steps
        x, y = ax + t * (bx - ax), ay + t * (by - ay)
        n += (x * x + y * y) < r * r
    return n / steps * math.hypot(bx - ax, by - ay)


def test_clipped_segment_length(spark):
    segs = [(-10.0, 0.0, 10.0, 0.0), (0.0, 0.0, 3.0, 4.0), (6.0, 0.0, 6.0, 8.0), (-8.0, 3.0, 8.0, 3.0),
            (1.0, 1.0, 1.0, 1.0), (5.0, -5.0, 5.0, 5.0), (-4.0, -4.0, 4.0, 4.0)]
    df = spark.createDataFrame(segs, "ax double, ay double, bx double, by double")
    got = [r[0] for r in df.select(clipped_segment_length(F.col("ax"), F.col("ay"), F.col("bx"), F.col("by"),
                                                          5.0)).collect()]
    for (ax, ay, bx, by), g in zip(segs, got):
        assert abs(g - sampled_inside(ax, ay, bx, by, 5.0)) < 1e-3


def meridian_arc(lat_deg, steps=20000):
    """Ellipsoid meridian arc length from the equator, by Simpson integration of the curvature radius."""
    a, f = 6378137.0, 1 / 298.257223563
    e2 = f * (2 - f)
    phi = math.radians(lat_deg)
    h = phi / steps

    def rho(x):
        return a * (1 - e2) / (1 - e2 * math.sin(x) ** 2) ** 1.5

    s = rho(0) + rho(phi) + sum((4 if i % 2 else 2) * rho(i * h) for i in range(1, steps))
    return s * h / 3


def test_utm_on_central_meridian(spark):
    # Made-up anchors on the zone-43 central meridian (75 E).
    lats = [0.0, 10.0, 30.0, 60.0]
    a = spark.createDataFrame([(f"c{i}", lat, 75.0) for i, lat in enumerate(lats)],
                              "city string, latitude double, longitude double")
    rows = {r.city: r for r in SP.project_anchors(a).collect()}
    for i, lat in enumerate(lats):
        r = rows[f"c{i}"]
        assert r.epsg == 32643
        assert abs(r.easting - 500000.0) < 1e-6
        assert abs(r.northing - 0.9996 * meridian_arc(lat)) < 0.01


def test_utm_symmetric_about_central_meridian(spark):
    # Made-up anchors mirrored about 75 E, all inside zone 43 (72..78 E).
    pts = [(f"{s}{i}", lat, 75.0 + s_sign * dlon)
           for i, (lat, dlon) in enumerate([(12.9, 2.6), (28.6, 1.0), (45.0, 2.9)])
           for s, s_sign in (("e", 1), ("w", -1))]
    a = spark.createDataFrame(pts, "city string, latitude double, longitude double")
    rows = {r.city: r for r in SP.project_anchors(a).collect()}
    for i in range(3):
        e, w = rows[f"e{i}"], rows[f"w{i}"]
        assert e.epsg == w.epsg == 32643
        assert abs((e.easting - 500000.0) + (w.easting - 500000.0)) < 1e-6
        assert abs(e.northing - w.northing) < 1e-6
        assert e.easting > 500000.0


def test_utm_point_scale_off_meridian(spark):
    # Two made-up anchors 0.0001 degree apart in latitude, 2.6 degrees east of the central meridian.
    lat, lon, d = 12.9, 77.6, 1e-4
    a = spark.createDataFrame([("s", lat, lon), ("n", lat + d, lon)], "city string, latitude double, longitude double")
    rows = {r.city: r for r in SP.project_anchors(a).collect()}
    planar = math.hypot(rows["n"].easting - rows["s"].easting, rows["n"].northing - rows["s"].northing)
    a_, f = 6378137.0, 1 / 298.257223563
    e2 = f * (2 - f)
    phi = math.radians(lat + d / 2)
    w = 1 - e2 * math.sin(phi) ** 2
    rho, nu = a_ * (1 - e2) / w ** 1.5, a_ / math.sqrt(w)
    ground = rho * math.radians(d)
    x = ((rows["s"].easting + rows["n"].easting) / 2 - 500000.0) / 0.9996
    r2 = rho * nu
    k = 0.9996 * (1 + x * x / (2 * r2) + x ** 4 / (24 * r2 * r2))
    assert abs(planar / ground - k) < 2e-6
