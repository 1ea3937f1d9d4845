"""Declared schemas of the input tables (no schema inference anywhere)."""

from __future__ import annotations

from pyspark.sql import types as T

COORD = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])
PART = T.StructType([
    T.StructField("role", T.StringType()),
    T.StructField("coords", T.ArrayType(COORD)),
])
PARTS = T.ArrayType(PART)

CITY_ANCHORS = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("serial", T.IntegerType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

MAP_FEATURES = T.StructType([
    T.StructField("feature_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
    T.StructField("parts", PARTS),
    T.StructField("version", T.IntegerType()),
    T.StructField("changeset", T.LongType()),
    T.StructField("edited_at", T.TimestampNTZType()),
    T.StructField("visible", T.BooleanType()),
])

REPORT_PAGES = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

OFFENCE_CATALOG = T.StructType([
    T.StructField("page_no", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("complaint_type_original", T.StringType()),
    T.StructField("complaint_type_clean", T.StringType()),
    T.StructField("is_rollup", T.BooleanType()),
    T.StructField("severity", T.IntegerType()),
])

RISK_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("sent_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("city", T.StringType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("area_context", T.StringType()),
    T.StructField("complaint_type_clean", T.StringType()),
])

MODEL_OUTPUTS = T.StructType([
    T.StructField("output_id", T.LongType()),
    T.StructField("scenario_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("scheme", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("risk_level", T.StringType()),
    T.StructField("p_low", T.DoubleType()),
    T.StructField("p_medium", T.DoubleType()),
    T.StructField("p_high", T.DoubleType()),
])

TABLES = {
    "city_anchors": CITY_ANCHORS,
    "map_features": MAP_FEATURES,
    "report_pages": REPORT_PAGES,
    "offence_catalog": OFFENCE_CATALOG,
    "risk_requests": RISK_REQUESTS,
    "model_outputs": MODEL_OUTPUTS,
}

INFRASTRUCTURE_COLUMNS = [
    "city", "latitude", "longitude",
    "police_station_count_5km", "nearest_police_station_km",
    "public_transport_count_3km", "bus_stop_count_3km", "bus_station_count_3km",
    "railway_station_count_3km", "street_light_count_2km",
    "road_length_km_5km", "road_density_km_per_sqkm_5km",
    "commercial_landuse_count_5km", "residential_landuse_count_5km",
    "industrial_landuse_count_5km", "retail_landuse_count_5km",
    "education_poi_count_5km", "coverage_notes",
]
