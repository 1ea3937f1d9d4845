"""Spatial joins between anchor points and map features.

Spark has no spatial join, and a plain theta join between anchors and
features is a nested loop. Instead every feature gets one grid cell (of the
box width) by its centroid and every anchor is exploded to the at most 2 x 2
cells its box touches; an equi-join on the cell finds the candidates and a
residual filter keeps the exact box. Distances are measured after the join,
in the anchor's UTM zone. All per-anchor measures come out of one aggregate
with partial (map-side) aggregation, so a dense city does not make one hot
reducer.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrid import profile as P
from riskgrid.functions.geo import clipped_segment_length, utm_zone, with_utm
from riskgrid.operators.geometry import explode_parts, explode_segments
from riskgrid.functions.numeric import round_half_even
from riskgrid.sources.schemas import INFRASTRUCTURE_COLUMNS

CELL_DEG = 2 * P.BOX_PAD_DEG
_EPS = 1e-9
# Anchor tables up to this many rows are broadcast to the feature scan;
# larger ones go through a shuffled join on the cell key (AQE splits hot cells).
BROADCAST_MAX_ANCHORS = 200_000


def broadcast_if_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after checking that it has at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def valid_anchor() -> F.Column:
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def distinct_anchors(anchors: DataFrame) -> DataFrame:
    """One row per anchor city (exact copies collapse)."""
    return anchors.select("city", "latitude", "longitude").distinct()


def anchor_cells(anchors: DataFrame, pad: float = P.BOX_PAD_DEG) -> DataFrame:
    """Anchors with coordinates, their UTM zone and projected centre, one row per box cell."""
    a = anchors.where(valid_anchor()).select(
        "city", F.col("latitude").alias("a_lat"), F.col("longitude").alias("a_lon"),
        utm_zone(F.col("longitude")).alias("zone"))
    a = with_utm(a, "a_lat", "a_lon", "zone", "ax", "ay")

    def cells(c):
        lo = F.floor((c - F.lit(pad + _EPS)) / F.lit(CELL_DEG))
        hi = F.floor((c + F.lit(pad + _EPS)) / F.lit(CELL_DEG))
        return F.sequence(lo, hi)

    return (a.withColumn("cell_x", F.explode(cells(F.col("a_lon"))))
            .withColumn("cell_y", F.explode(cells(F.col("a_lat")))))


def feature_cells(features: DataFrame, lon: str = "f_lon", lat: str = "f_lat") -> DataFrame:
    return (features.withColumn("cell_x", F.floor(F.col(lon) / F.lit(CELL_DEG)))
            .withColumn("cell_y", F.floor(F.col(lat) / F.lit(CELL_DEG))))


def box_candidates(anchors: DataFrame, features: DataFrame, pad: float = P.BOX_PAD_DEG) -> DataFrame:
    """Anchor x feature pairs with the feature's point inside the anchor's +-pad box.

    ``features`` needs ``f_lon``/``f_lat`` (degrees). Output keeps the anchor
    columns (city, zone, projected centre) and all feature columns.
    """
    a = broadcast_if_bounded(anchor_cells(anchors, pad), BROADCAST_MAX_ANCHORS)
    f = feature_cells(features)
    pairs = f.join(a, ["cell_x", "cell_y"], "inner")
    return pairs.where((F.abs(F.col("f_lon") - F.col("a_lon")) <= F.lit(pad))
                       & (F.abs(F.col("f_lat") - F.col("a_lat")) <= F.lit(pad))).drop("cell_x", "cell_y")


def with_distance(pairs: DataFrame) -> DataFrame:
    """Planar distance (metres) from the anchor centre, in the anchor's zone."""
    p = with_utm(pairs, "f_lat", "f_lon", "zone", "_fx", "_fy")
    return p.withColumn("dist_m", F.hypot(F.col("_fx") - F.col("ax"), F.col("_fy") - F.col("ay"))).drop("_fx", "_fy")


def _has(cls: str) -> F.Column:
    return F.array_contains(F.col("classes"), F.lit(cls))


def road_segments(pairs: DataFrame) -> DataFrame:
    """One row per road segment of each pair (one row with NULL segment otherwise).

    Outer explodes keep pairs without road geometry, so the point measures
    and the road length come out of the same aggregate. Segment endpoints are
    projected into the anchor's zone and clipped with plain column
    arithmetic, which stays inside whole-stage code generation.
    """
    parts = explode_parts(pairs.withColumn("road_parts", F.when(_has("road"), F.col("road_parts"))),
                          "road_parts")
    segs = explode_segments(parts).drop("v0", "v_last").withColumns({
        "_alat": F.col("a.lat"), "_alon": F.col("a.lon"), "_blat": F.col("b.lat"), "_blon": F.col("b.lon")})
    segs = with_utm(with_utm(segs, "_alat", "_alon", "zone", "_sax", "_say"), "_blat", "_blon", "zone", "_sbx", "_sby")
    segs = segs.drop("_alat", "_alon", "_blat", "_blon")
    inside = clipped_segment_length(F.col("_sax") - F.col("ax"), F.col("_say") - F.col("ay"),
                                    F.col("_sbx") - F.col("ax"), F.col("_sby") - F.col("ay"), P.RADIUS_M["road"])
    first = ((F.col("part_no").isNull() | (F.col("part_no") == 0))
             & (F.col("seg_no").isNull() | (F.col("seg_no") == 0)))
    return segs.select("*", F.when(F.col("seg_no").isNotNull(), inside).otherwise(F.lit(0.0)).alias("seg_in_m"),
                       first.alias("first_row"))


def _first_row() -> F.Column:
    """The one row of a pair that carries its point measures."""
    return F.col("first_row")


def _count_within(cls: str, radius: float) -> F.Column:
    return F.count_if(_first_row() & _has(cls) & (F.col("dist_m") < F.lit(radius)))


def profile_measures(pairs: DataFrame, by: tuple[str, ...] = ("city",)) -> DataFrame:
    """All per-anchor measures of the infrastructure profile in one aggregate."""
    r = P.RADIUS_M
    segs = road_segments(pairs)
    transport = ["bus_stop", "bus_station", "rail", "stop_position"]
    aggs = [
        _count_within("police", r["police"]).alias("police_station_count_5km"),
        (F.min(F.when(_has("police"), F.col("dist_m"))) / F.lit(1000.0)).alias("nearest_police_station_km"),
        _count_within("bus_stop", r["transport"]).alias("bus_stop_count_3km"),
        _count_within("bus_station", r["transport"]).alias("bus_station_count_3km"),
        _count_within("rail", r["transport"]).alias("railway_station_count_3km"),
        _count_within("stop_position", r["transport"]).alias("stop_position_count_3km"),
        _count_within("lamp", r["lamp"]).alias("street_light_count_2km"),
        (F.sum("seg_in_m") / F.lit(1000.0)).alias("road_km"),
        _count_within("landuse_commercial", r["landuse"]).alias("commercial_landuse_count_5km"),
        _count_within("landuse_residential", r["landuse"]).alias("residential_landuse_count_5km"),
        _count_within("landuse_industrial", r["landuse"]).alias("industrial_landuse_count_5km"),
        _count_within("landuse_retail", r["landuse"]).alias("retail_landuse_count_5km"),
        _count_within("education", r["education"]).alias("education_poi_count_5km"),
        F.max(_has("police")).alias("any_police"),
        F.max(_has("bus_stop") | _has("bus_station") | _has("rail") | _has("stop_position")).alias("any_transport"),
        F.max(_has("lamp")).alias("any_lamp"),
        F.max(_has("road")).alias("any_road"),
        F.max(F.col("any_landuse")).alias("any_landuse"),
        F.max(_has("education")).alias("any_education"),
    ]
    m = segs.groupBy(*by).agg(*aggs)
    return m.withColumn("public_transport_count_3km",
                        sum((F.col(f"{c}_count_3km" if c != "rail" else "railway_station_count_3km")
                             for c in transport), F.lit(0)))


COUNT_COLUMNS = [
    "police_station_count_5km", "public_transport_count_3km", "bus_stop_count_3km",
    "bus_station_count_3km", "railway_station_count_3km", "street_light_count_2km",
    "commercial_landuse_count_5km", "residential_landuse_count_5km",
    "industrial_landuse_count_5km", "retail_landuse_count_5km", "education_poi_count_5km",
]


def infrastructure_profile(anchors: DataFrame, measurable: DataFrame) -> DataFrame:
    """The infrastructure table: one row per distinct anchor city.

    ``measurable`` is :func:`riskgrid.operators.mapdata.measurable_features`.
    Counts default to 0, the nearest distance stays NULL without candidates,
    and anchors without coordinates get NULL measures and an 'invalid anchor'
    note.
    """
    a = distinct_anchors(anchors)
    pairs = with_distance(box_candidates(a, measurable))
    m = profile_measures(pairs)
    j = a.join(m, "city", "left")
    ok = valid_anchor()

    def cnt(c):
        return F.when(ok, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))

    road_km = F.coalesce(F.col("road_km"), F.lit(0.0))
    area = math.pi * P.ROAD_RADIUS_KM ** 2

    def flag(c):
        return F.coalesce(F.col(c), F.lit(False))

    notes = F.concat_ws("; ",
                        F.when(~flag("any_police"), F.lit(P.NOTE_POLICE)),
                        F.when(~flag("any_transport"), F.lit(P.NOTE_TRANSPORT)),
                        F.when(~flag("any_lamp"), F.lit(P.NOTE_LAMPS)),
                        F.when(~flag("any_road"), F.lit(P.NOTE_ROADS)),
                        F.when(~flag("any_landuse"), F.lit(P.NOTE_LANDUSE)),
                        F.when(~flag("any_education"), F.lit(P.NOTE_EDUCATION)))
    out = j.select(
        "city", "latitude", "longitude",
        cnt("police_station_count_5km").alias("police_station_count_5km"),
        F.when(ok, F.col("nearest_police_station_km")).alias("nearest_police_station_km"),
        *[cnt(c).alias(c) for c in COUNT_COLUMNS[1:6]],
        F.when(ok, round_half_even(road_km, 3)).alias("road_length_km_5km"),
        F.when(ok, round_half_even(road_km / F.lit(area), 4)).alias("road_density_km_per_sqkm_5km"),
        *[cnt(c).alias(c) for c in COUNT_COLUMNS[6:]],
        F.when(ok, notes).otherwise(F.lit(P.NOTE_INVALID_ANCHOR)).alias("coverage_notes"),
    )
    return out.select(*INFRASTRUCTURE_COLUMNS)


def candidate_counts(anchors: DataFrame, measurable: DataFrame) -> DataFrame:
    """Per anchor with coordinates x class: features whose point lies in the box (zeros kept)."""
    a = distinct_anchors(anchors).where(valid_anchor())
    pairs = box_candidates(a, measurable)
    per = (pairs.select("city", F.explode("classes").alias("feature_class"))
           .groupBy("city", "feature_class").agg(F.count(F.lit(1)).alias("candidates")))
    names = F.array(*[F.lit(n) for n, _, _ in P.FEATURE_CLASSES])
    grid = a.select("city", F.explode(names).alias("feature_class"))
    return (grid.join(per, ["city", "feature_class"], "left")
            .select("city", "feature_class", F.coalesce(F.col("candidates"), F.lit(0)).cast("bigint")
                    .alias("candidates")))


def project_anchors(anchors: DataFrame) -> DataFrame:
    """``(city, epsg, easting, northing)`` of each distinct anchor with coordinates."""
    a = distinct_anchors(anchors).where(valid_anchor()).withColumn("zone", utm_zone(F.col("longitude")))
    a = with_utm(a, "latitude", "longitude", "zone", "easting", "northing")
    return a.select("city", (F.lit(32600) + F.col("zone")).cast("int").alias("epsg"), "easting", "northing")


HISTORY_COLUMNS = ["police_station_count_5km", "nearest_police_station_km", "public_transport_count_3km", "street_light_count_2km",
                   "road_length_km_5km", "education_poi_count_5km"]


def infrastructure_history(anchors: DataFrame, history: DataFrame, years: list[int]) -> DataFrame:
    """The main measures of the infrastructure profile for the map at the end of each of ``years``.

    ``history`` is :func:`riskgrid.operators.mapdata.measurable_history`. Every
    version of a feature is joined and measured once. The measures are first
    added up per span of years, and only those few sums are spread over the years.
    """
    a = distinct_anchors(anchors)
    spans = profile_measures(with_distance(box_candidates(a, history)), ("city", "first_year", "last_year"))
    every = F.array(*[F.lit(y) for y in years])
    covered = F.filter(every, lambda y: (y >= F.col("first_year")) & (y <= F.coalesce("last_year", F.lit(max(years)))))
    counts = [c for c in HISTORY_COLUMNS if "_count_" in c]
    yearly = (spans.withColumn("year", F.explode(covered)).groupBy("city", "year")
              .agg(*[F.sum(c).alias(c) for c in counts], F.sum("road_km").alias("road_km"),
                   F.min("nearest_police_station_km").alias("nearest_police_station_km")))
    out = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in counts} | {
        "nearest_police_station_km": F.col("nearest_police_station_km"),
        "road_length_km_5km": round_half_even(F.coalesce("road_km", F.lit(0.0)), 3)}
    return (a.select("city", "latitude", "longitude", F.explode(every).alias("year")).join(yearly, ["city", "year"], "left")
            .select("city", "year", *[F.when(valid_anchor(), out[c]).alias(c) for c in HISTORY_COLUMNS]))


PLACE_STEP_DEG, PLACE_STEPS = 0.01, 5
NEAR_CELL_DEG = 0.05
DEG_PER_KM = 0.0095     # of latitude, with some room


def places(anchors: DataFrame) -> DataFrame:
    """A square of places around each anchor with coordinates: city, east_step, north_step, latitude, longitude."""
    steps = F.sequence(F.lit(-PLACE_STEPS), F.lit(PLACE_STEPS))
    at = lambda c, step: F.col(c) + F.lit(PLACE_STEP_DEG) * F.col(step)
    return (distinct_anchors(anchors).where(valid_anchor()).withColumn("east_step", F.explode(steps))
            .withColumn("north_step", F.explode(steps))
            .select("city", "east_step", "north_step", at("latitude", "north_step").alias("latitude"),
                    at("longitude", "east_step").alias("longitude")))


def near_candidates(points: DataFrame, features: DataFrame, km: float) -> DataFrame:
    """Pairs of ``points`` (key, latitude, longitude) and features that may be within ``km``.

    Small cells keep features of a dense city away from most of its places.
    """
    high = F.lit(km * DEG_PER_KM)
    wide = F.least(high / F.cos(F.radians("latitude")), F.lit(P.BOX_PAD_DEG))
    cell = lambda c: F.floor(c / F.lit(NEAR_CELL_DEG))
    p = with_utm(points.select("key", F.col("latitude").alias("a_lat"), F.col("longitude").alias("a_lon"), wide.alias("wide"),
                               utm_zone(F.col("longitude")).alias("zone")), "a_lat", "a_lon", "zone", "ax", "ay")
    p = (p.withColumn("cell_x", F.explode(F.sequence(cell(F.col("a_lon") - F.col("wide")), cell(F.col("a_lon") + F.col("wide")))))
         .withColumn("cell_y", F.explode(F.sequence(cell(F.col("a_lat") - high), cell(F.col("a_lat") + high)))))
    f = features.withColumn("cell_x", cell(F.col("f_lon"))).withColumn("cell_y", cell(F.col("f_lat")))
    return (f.join(broadcast_if_bounded(p, BROADCAST_MAX_ANCHORS), ["cell_x", "cell_y"])
            .where((F.abs(F.col("f_lon") - F.col("a_lon")) <= F.col("wide")) & (F.abs(F.col("f_lat") - F.col("a_lat")) <= high)))


def neighbourhood_access(anchors: DataFrame, measurable: DataFrame) -> DataFrame:
    """Distance to the police, street lamps and public transport for the places around each anchor.

    Each place is measured as an anchor of its own would be. Only police stations
    are looked for in the whole box; lamps and stops count within a short radius.
    """
    where = places(anchors)
    points = where.select(F.struct("city", "east_step", "north_step").alias("key"), "latitude", "longitude")
    transport = ["bus_stop", "bus_station", "rail", "stop_position"]
    slim = measurable.select("classes", "f_lon", "f_lat")
    police = box_candidates(points.withColumnRenamed("key", "city"), slim.where(_has("police"))).withColumnRenamed("city", "key")
    near = near_candidates(points, slim.where(F.arrays_overlap("classes", F.array(*map(F.lit, ["lamp", *transport])))),
                           max(P.RADIUS_M["lamp"], P.RADIUS_M["transport"]) / 1000)
    km = with_distance(police).groupBy("key").agg((F.min("dist_m") / 1000.0).alias("km"))
    within = lambda cls, radius: F.count_if(_has(cls) & (F.col("dist_m") < radius))
    counts = with_distance(near).groupBy("key").agg(within("lamp", P.RADIUS_M["lamp"]).alias("lamps"),
                                                    sum((within(c, P.RADIUS_M["transport"]) for c in transport), F.lit(0)).alias("stops"))
    columns = ["city", "east_step", "north_step"]
    return (where.join(km.select("key.*", "km"), columns, "left").join(counts.select("key.*", "lamps", "stops"), columns, "left")
            .select(*columns, "latitude", "longitude", F.col("km").alias("nearest_police_station_km"),
                    F.coalesce("lamps", F.lit(0)).cast("bigint").alias("street_light_count_2km"),
                    F.coalesce("stops", F.lit(0)).cast("bigint").alias("public_transport_count_3km")))
