"""Infrastructure measures around an anchor, against distances known by construction.

Features are placed at chosen ground distances from a made-up city centre,
well away from every radius, so the counts do not depend on the small
difference between UTM planar distance on the ellipsoid and the spherical
ground distance used to place them (under 1 %).
"""

import math
from datetime import datetime

from riskgrid.operators import mapdata as M
from riskgrid.operators import spatial as S
from riskgrid.sources.schemas import TABLES

LAT, LON = 12.9, 77.6


def offset(north_km, east_km):
    """Point at a ground offset from the centre (spherical Earth, metres scale)."""
    r = 6371.0088
    lat = LAT + math.degrees(north_km / r)
    lon = LON + math.degrees(east_km / (r * math.cos(math.radians(LAT))))
    return lon, lat


def point(fid, tags, north, east, version=1, visible=True, edited=datetime(2020, 1, 1)):
    lon, lat = offset(north, east)
    return (fid, "point", tags, [(None, [(lon, lat)])], version, 1, edited, visible)


def square(fid, tags, north, east, half_km=0.2):
    ring = [offset(north - half_km, east - half_km), offset(north - half_km, east + half_km),
            offset(north + half_km, east + half_km), offset(north + half_km, east - half_km)]
    ring.append(ring[0])
    return (fid, "polygon", tags, [("outer", ring)], 1, 1, datetime(2020, 1, 1), True)


def line(fid, tags, pts):
    return (fid, "line", tags, [(None, [offset(n, e) for n, e in pts])], 1, 1, datetime(2020, 1, 1), True)


def features():
    police = {"amenity": "police"}
    return [
        point(1, police, 1.0, 0.0),
        point(2, police, 0.0, 4.0),
        point(3, police, -7.0, 0.0),
        # A police station deleted in its latest version, and an exact repeated row.
        point(4, police, 0.5, 0.0),
        point(4, police, 0.5, 0.0, version=2, visible=False, edited=datetime(2021, 1, 1)),
        point(1, police, 1.0, 0.0),
        point(5, {"highway": "bus_stop"}, 2.0, 0.0),
        point(6, {"highway": "bus_stop"}, 3.5, 0.0),
        point(7, {"railway": "halt"}, 0.0, -2.5),
        point(8, {"public_transport": "stop_position"}, 0.0, 1.0),
        point(9, {"highway": "street_lamp"}, 1.5, 0.0),
        point(10, {"highway": "street_lamp"}, 2.5, 0.0),
        point(11, {"amenity": "school"}, -3.0, 0.0),
        # Tag values are matched exactly: wrong case and trailing spaces do not count.
        point(12, {"amenity": "Police"}, 0.3, 0.0),
        point(13, {"amenity": "police "}, 0.3, 0.0),
        square(20, {"landuse": "commercial"}, 3.0, 0.0),
        square(21, {"landuse": "retail"}, 6.0, 0.0),
        square(22, {"landuse": "farmland"}, 1.0, 1.0),
        line(30, {"highway": "residential"}, [(0.0, -10.0), (0.0, 0.0), (0.0, 10.0)]),
        line(31, {"highway": "primary"}, [(3.0, -1.0), (3.0, 1.0)]),
    ]


def test_profile_matches_construction(spark):
    f = spark.createDataFrame(features(), TABLES["map_features"])
    # Made-up anchors: one centre, a far one with no features, one without coordinates.
    a = spark.createDataFrame([("Centre", LAT, LON), ("Far", 30.0, 70.0), ("Nowhere", None, None)],
                              "city string, latitude double, longitude double")
    rows = {r.city: r for r in S.infrastructure_profile(a, M.measurable_features(f)).collect()}
    c = rows["Centre"]
    assert c.police_station_count_5km == 2
    assert abs(c.nearest_police_station_km - 1.0) < 0.01
    assert c.bus_stop_count_3km == 1
    assert c.railway_station_count_3km == 1
    assert c.public_transport_count_3km == 3
    assert c.street_light_count_2km == 1
    assert c.education_poi_count_5km == 1
    assert c.commercial_landuse_count_5km == 1 and c.retail_landuse_count_5km == 0
    # 10 km of the residential road and 2 km of the primary road lie inside 5 km.
    assert abs(c.road_length_km_5km - 12.0) < 0.12
    assert abs(c.road_density_km_per_sqkm_5km - round(c.road_length_km_5km / (math.pi * 25), 4)) < 1e-3
    assert c.coverage_notes == ""
    far = rows["Far"]
    assert far.police_station_count_5km == 0 and far.nearest_police_station_km is None
    assert far.road_length_km_5km == 0.0
    assert far.coverage_notes == ("no police data; no public transport data; no street light data; "
                                  "no road network data; no landuse data; no education data")
    none = rows["Nowhere"]
    assert none.coverage_notes == "invalid anchor" and none.police_station_count_5km is None
