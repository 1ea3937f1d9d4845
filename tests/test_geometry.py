"""Centroids of shapes whose centres can be worked out by hand."""

import pytest

from riskgrid.operators.geometry import shape_centroids

SQUARE = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0), (0.0, 0.0)]
HOLE = [(0.0, 0.0), (0.0, 2.0), (2.0, 2.0), (2.0, 0.0), (0.0, 0.0)]
SHAPES = {
    "point": ("point", [("outer", [(3.0, 5.0)])], (3.0, 5.0)),
    "line": ("line", [(None, [(0.0, 0.0), (4.0, 0.0), (4.0, 2.0)])], (16 / 6, 2 / 6)),
    "two lines": ("line", [(None, [(0.0, 0.0), (2.0, 0.0)]), (None, [(10.0, 4.0), (10.0, 10.0)])], (62 / 8, 42 / 8)),
    "square": ("polygon", [("outer", SQUARE)], (2.0, 2.0)),
    "square with hole": ("polygon", [("outer", SQUARE), ("inner", HOLE)], (28 / 12, 28 / 12)),
    "two squares": ("polygon", [("outer", SQUARE), ("outer", [(x + 10, y) for x, y in SQUARE])], (7.0, 2.0)),
    "no length": ("line", [(None, [(1.0, 2.0), (1.0, 2.0)])], (1.0, 2.0)),
    "no area": ("polygon", [("outer", [(0.0, 0.0), (3.0, 3.0), (0.0, 0.0)])], (1.0, 1.0)),
    "no parts": ("line", [], (None, None)),
    "no vertices": ("line", [(None, [])], (None, None)),
    "null": ("polygon", None, (None, None)),
}


def test_centroids(spark):
    rows = [(name, kind, parts) for name, (kind, parts, _) in SHAPES.items()]
    shapes = spark.createDataFrame(rows, "name string, kind string, parts array<struct<role: string, "
                                         "coords: array<struct<lon: double, lat: double>>>>")
    found = {r["name"]: (r["centroid_lon"], r["centroid_lat"]) for r in shape_centroids(shapes, ["name"]).collect()}
    for name, (_, _, centre) in SHAPES.items():
        assert found[name] == (centre if None in centre else pytest.approx(centre)), name
