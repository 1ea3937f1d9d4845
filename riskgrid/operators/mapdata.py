"""Map extract operators: current version, tag classes and centroids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskgrid import profile as P
from riskgrid.operators.geometry import shape_centroids

FEATURE_COLUMNS = ["feature_id", "kind", "tags", "parts", "version", "changeset", "edited_at", "visible"]


def tag_value(key: str) -> Column:
    return F.try_element_at(F.col("tags"), F.lit(key))


def class_condition(key: str, values: list[str] | None, line_only: bool) -> Column:
    """Exact, case-sensitive tag test of one class."""
    if values is None:
        cond = F.map_contains_key(F.col("tags"), F.lit(key))
    else:
        cond = tag_value(key).isin(values)
    if line_only:
        cond = cond & (F.col("kind") == F.lit("line"))
    return F.coalesce(cond, F.lit(False))


def feature_classes(classes=P.FEATURE_CLASSES) -> Column:
    """Array of every class name whose tag rule matches the row."""
    return F.array_compact(F.array(*[
        F.when(class_condition(k, v, name in P.LINE_ONLY_CLASSES), F.lit(name))
        for name, k, v in classes
    ]))


def has_any_landuse() -> Column:
    """True when the feature carries a land-use tag of any kind."""
    return F.coalesce(F.map_contains_key(F.col("tags"), F.lit("landuse")), F.lit(False))


def latest_versions(features: DataFrame, payload: list[str]) -> DataFrame:
    """One row per feature_id: the highest (version, edited_at), visible only.

    ``payload`` names the columns carried from the chosen row. It is one
    aggregate keyed by feature_id; each task first drops the older versions
    that it holds itself, so at most one per task and feature is shuffled.
    Exact repeated rows carry the same payload and collapse.
    """
    cols = [c for c in payload if c != "feature_id"]
    if "visible" not in cols:
        cols = cols + ["visible"]
    agg = features.groupBy("feature_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("version", "edited_at")).alias("r"))
    out = agg.where(F.col("r.visible")).select("feature_id", *[F.col("r")[c].alias(c) for c in cols])
    keep = ["feature_id"] + [c for c in payload if c != "feature_id"]
    return out.select(*keep)


def current_map(features: DataFrame) -> DataFrame:
    """The current map with all columns of the chosen rows (deletions removed)."""
    cols = [c for c in FEATURE_COLUMNS if c != "visible"]
    return latest_versions(features, cols)


def classify(current: DataFrame) -> DataFrame:
    """``(feature_id, feature_class)``: one row per matching class."""
    return (current.select("feature_id", F.explode(feature_classes()).alias("feature_class")))


def centroids(current: DataFrame) -> DataFrame:
    """``(feature_id, kind, centroid_lon, centroid_lat)``; null or empty geometry gives no row."""
    c = shape_centroids(current, ["feature_id"])
    return c.where(F.col("centroid_lon").isNotNull() & F.col("centroid_lat").isNotNull())


def _slim(features: DataFrame) -> DataFrame:
    """Rows with their classes, and geometry only where it will be measured."""
    classes = feature_classes()
    measured = (F.size(classes) > 0) | has_any_landuse()
    return features.select(
        "feature_id", "version", "edited_at", "visible", "kind",
        classes.alias("classes"),
        has_any_landuse().alias("any_landuse"),
        F.when(measured, F.col("parts")).alias("parts"),
    )


def _measurable(chosen: DataFrame, keep: list[str]) -> DataFrame:
    """Chosen versions that carry a class or land use, with their point and, for roads, their geometry."""
    chosen = chosen.where((F.size("classes") > 0) | F.col("any_landuse")).withColumn(
        "road_parts", F.when(F.array_contains(F.col("classes"), F.lit("road")), F.col("parts")))
    out = shape_centroids(chosen, ["feature_id", *keep, "classes", "any_landuse", "road_parts"])
    return (out.where(F.col("centroid_lon").isNotNull() & F.col("centroid_lat").isNotNull())
            .select("feature_id", *keep, "classes", "any_landuse",
                    F.col("centroid_lon").alias("f_lon"), F.col("centroid_lat").alias("f_lat"), "road_parts"))


def measurable_features(features: DataFrame) -> DataFrame:
    """Current features reduced to what the infrastructure measures need.

    Classes and the any-land-use flag are computed per row before the
    version aggregate, and geometry travels through it only for rows that
    carry a class or land use, so unclassified features never move their
    geometry. Features with no class and no land use are dropped after the
    latest version is chosen (an untagging edit must still win). The degree
    centroid is computed within the chosen row. Geometry is kept only for
    roads.
    """
    latest = latest_versions(_slim(features), ["feature_id", "kind", "classes", "any_landuse", "parts"])
    return _measurable(latest, [])


def measurable_history(features: DataFrame) -> DataFrame:
    """Like :func:`measurable_features`, for the map at the end of every year.

    Adds ``first_year`` and ``last_year``, between which a row stood in the map;
    ``last_year`` is NULL if it still does. Only years in which a feature was
    edited give it a new row, so the history is no larger than the extract.
    """
    slim = _slim(features).withColumn("first_year", F.year("edited_at"))
    columns = ["kind", "classes", "any_landuse", "parts", "visible"]
    order = F.struct("version", "edited_at")
    yearly = slim.groupBy("feature_id", "first_year").agg(
        F.max_by(F.struct(*columns, order.alias("order")), order).alias("r"))
    # An edit can carry an older version than one from an earlier year; the newest version counts.
    so_far = Window.partitionBy("feature_id").orderBy("first_year")
    chosen = yearly.select("feature_id", "first_year", F.max_by("r", "r.order").over(so_far).alias("r"),
                           (F.lead("first_year").over(so_far) - 1).alias("last_year"))
    return _measurable(chosen.where("r.visible").select("feature_id", "first_year", "last_year", "r.*"), ["first_year", "last_year"])
