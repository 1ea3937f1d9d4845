"""Jobs over the map extract: current map, classes, centroids, infrastructure.

The extract carries every edit; the current map keeps the latest visible
version of each feature. The infrastructure profile measures, around each
anchor city, counts of classified features within fixed radii, the nearest
police distance and the road length inside 5 km.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrid.operators import mapdata as M
from riskgrid.operators import quality as Q
from riskgrid.operators import scenarios as SN
from riskgrid.operators import spatial as S
from riskgrid.plans.common import Tables, store
from riskgrid.sources.schemas import INFRASTRUCTURE_COLUMNS


def current_map_df(spark: SparkSession, base: str) -> DataFrame:
    return M.current_map(Tables(spark, base).map_features)


def infrastructure_df(spark: SparkSession, base: str, anchors: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, base)
    a = anchors if anchors is not None else t.city_anchors
    return S.infrastructure_profile(a, M.measurable_features(t.map_features))


# ----------------------------------------------------------------------------- jobs

def map_feature_latest(spark: SparkSession, base: str) -> DataFrame:
    """The current map: latest visible version of each feature; writes the table."""
    return store(current_map_df(spark, base), "current_map")


def map_feature_classes(spark: SparkSession, base: str) -> DataFrame:
    """Every infrastructure class each current feature's tags match."""
    return M.classify(current_map_df(spark, base))


def feature_centroids(spark: SparkSession, base: str) -> DataFrame:
    """Degree centroid of each current feature with geometry."""
    return M.centroids(current_map_df(spark, base))


def utm_projection(spark: SparkSession, base: str) -> DataFrame:
    """Each anchor centre in metres of its own northern UTM zone."""
    return S.project_anchors(Tables(spark, base).city_anchors)


def anchor_feature_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Per anchor and class, current features inside the +-0.15 degree box."""
    t = Tables(spark, base)
    return S.candidate_counts(t.city_anchors, M.measurable_features(t.map_features))


def infrastructure_profile(spark: SparkSession, base: str, results: list | None = None) -> DataFrame:
    """The per-city infrastructure table; reports anchors without coordinates; writes the table."""
    t = Tables(spark, base)
    invalid = S.distinct_anchors(t.city_anchors).where(~S.valid_anchor())
    Q.require(invalid, "infrastructure.anchors_without_coordinates", False, results)
    return store(infrastructure_df(spark, base), "infrastructure")


def infrastructure_history(spark: SparkSession, base: str) -> DataFrame:
    """The infrastructure around each city for the map at the end of every year with edits.

    Tells whether a city got more police stations or stops, or whether they were
    only mapped later.
    """
    t = Tables(spark, base)
    years = sorted(r[0] for r in t.map_features.select(F.year("edited_at")).distinct().collect())   # calendar years
    return S.infrastructure_history(t.city_anchors, M.measurable_history(t.map_features), years)


def neighbourhood_access(spark: SparkSession, base: str) -> DataFrame:
    """Access to police, lamps and public transport for 121 places around each city centre, with their scores."""
    t = Tables(spark, base)
    found = S.neighbourhood_access(t.city_anchors, M.measurable_features(t.map_features))
    return found.select("city", "east_step", "north_step", "latitude", "longitude", "nearest_police_station_km",
                        SN.police_access_score("nearest_police_station_km").alias("police_access_score"),
                        "street_light_count_2km", "public_transport_count_3km",
                        SN.transport_access_score("public_transport_count_3km").alias("transport_access_score"))


def resume_profile(spark: SparkSession, base: str, earlier_path: str) -> DataFrame:
    """Complete an interrupted profile run stored at ``earlier_path``.

    Only anchor cities absent from the stored rows are measured (the anchor
    table is anti-joined before the spatial join), and their rows are
    appended to the same folder; stored rows are never rewritten. Running
    it again finds nothing missing and appends nothing.
    """
    t = Tables(spark, base)
    earlier = spark.read.parquet(earlier_path)
    todo = t.city_anchors.join(earlier.select("city"), "city", "left_anti")
    new_rows = infrastructure_df(spark, base, anchors=todo)
    new_rows.write.mode("append").parquet(earlier_path)
    return spark.read.parquet(earlier_path).select(*INFRASTRUCTURE_COLUMNS)


def city_feature_scaling_stats(spark: SparkSession, base: str) -> DataFrame:
    """Median, mean and population std of each numeric infrastructure column."""
    infra = infrastructure_df(spark, base)
    cols = [f.name for f in infra.schema.fields
            if f.name not in ("latitude", "longitude") and f.dataType.typeName() in ("long", "double", "integer")]
    long = infra.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], cols, "column_name", "v")
    agg = long.groupBy("column_name").agg(F.median("v").alias("median"), F.avg("v").alias("mean"),
                                          F.stddev_pop("v").alias("std_pop"))
    return agg.withColumn("scale_divisor",
                          F.when(F.col("std_pop") == 0, F.lit(1.0)).otherwise(F.col("std_pop")))
