"""Scenario grid and the rule scorecard.

The grid is a dense product city x day x hour x area x leaf category. It is
built city x category first (where the joins with counts, totals and
infrastructure happen, on a table 343x smaller than the grid) and only then
expanded over day, hour and area with ``explode`` of a literal array, so no
join ever sees the full product and no cross join is planned.

What depends on city and category alone is scored before the expansion, what
depends on hour and area is part of the literal array; only the rest is worked
out for every scenario.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgrid import profile as P
from riskgrid.functions.numeric import band_ge, band_le
from riskgrid.operators.reports import CATALOG_BROADCAST_MAX, catalog_keys
from riskgrid.operators.spatial import broadcast_if_bounded

GRID_KEY = ["city", "day_of_week", "hour", "area_context", "complaint_type_clean"]

COMPONENTS = ["score_rate", "score_growth", "score_share", "score_severity", "score_time",
              "score_area_time", "score_lighting", "score_crowd", "score_police", "score_transport"]


def c_(x):
    return F.col(x) if isinstance(x, str) else x


# ----------------------------------------------------------------------------- features

def is_weekend(day) -> Column:
    return F.when(c_(day).isin(P.WEEKEND_DAYS), F.lit(1)).otherwise(F.lit(0))


def time_bucket(hour) -> Column:
    h = c_(hour)
    return (F.when(h.between(6, 11), F.lit("morning"))
            .when(h.between(12, 16), F.lit("afternoon"))
            .when(h.between(17, 21), F.lit("evening"))
            .otherwise(F.lit("late_night")))


def lighting_score(lamps, area, hour) -> Column:
    """Lamp band (unknown 0/NULL -> 3), -1 at dark hours in industrial/transit,
    +1 for commercial/market/educational at 9-18, clamped to 1..5."""
    base = band_ge(c_(lamps), P.LAMP_BANDS, P.LAMP_UNKNOWN)
    tb = time_bucket(hour)
    minus = F.when(c_(area).isin("industrial", "transit") & tb.isin("evening", "late_night"), F.lit(1)).otherwise(0)
    plus = F.when(c_(area).isin("commercial", "market", "educational") & c_(hour).between(9, 18),
                  F.lit(1)).otherwise(0)
    return F.least(F.greatest(base - minus + plus, F.lit(1)), F.lit(5)).cast("int")


def crowd_density(area, hour) -> Column:
    a, h = c_(area), c_(hour)
    return (F.when(h == 23, F.when(a == "transit", F.lit("medium")).otherwise(F.lit("low")))
            .when(a.isin("market", "commercial", "transit") & h.between(9, 21), F.lit("high"))
            .when((a == "educational") & h.between(9, 18), F.lit("high"))
            .when(a.isin("residential", "mixed") & h.between(6, 21), F.lit("medium"))
            .when((a == "industrial") & h.between(6, 18), F.lit("medium"))
            .otherwise(F.lit("low")))


def police_access_score(km) -> Column:
    return band_le(c_(km), P.POLICE_KM_BANDS, 0).cast("int")


def transport_access_score(n) -> Column:
    return band_ge(c_(n), P.TRANSPORT_BANDS, 0).cast("int")


def urban_density_score(density) -> Column:
    return band_ge(c_(density), P.DENSITY_BANDS, 0).cast("int")


def risk_level(score) -> Column:
    s = c_(score)
    (c1, l1), (c2, l2) = P.LEVEL_CUTS
    return F.when(s <= c1, F.lit(l1)).when(s <= c2, F.lit(l2)).otherwise(F.lit("high"))


def time_points(bucket) -> Column:
    return F.when(c_(bucket) == "late_night", F.lit(2)).when(c_(bucket) == "evening", F.lit(1)).otherwise(F.lit(0))


def area_time_points(area, hour) -> Column:
    a, bucket = c_(area), time_bucket(hour)
    return (F.when(a.isin("industrial", "transit") & bucket.isin("evening", "late_night"), F.lit(2))
            .when(a.isin("market", "commercial") & (bucket == "evening"), F.lit(1))
            .when((a == "educational") & c_(hour).between(9, 18), F.lit(1))
            .otherwise(F.lit(0)))


def crowd_points(crowd) -> Column:
    return F.when(c_(crowd) == "low", F.lit(2)).when(c_(crowd) == "medium", F.lit(1)).otherwise(F.lit(0))


def access_points(score) -> Column:
    """Points for poor access to police or transport."""
    return F.when(c_(score) == 0, F.lit(2)).when(c_(score) == 1, F.lit(1)).otherwise(F.lit(0))


def with_missing(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` with those of ``columns`` that it does not have yet."""
    return df.select("*", *[c.alias(name) for name, c in columns.items() if name not in df.columns])


def place_columns(df: DataFrame) -> DataFrame:
    """Add the scores and scorecard components that depend on city and category alone.

    Missing inputs score 0 in every component.
    """
    df = with_missing(df, {
        "police_access_score": police_access_score("nearest_police_station_km"),
        "transport_access_score": transport_access_score("public_transport_count_3km"),
        "urban_density_score": urban_density_score("road_density_km_per_sqkm_5km")})
    share = band_ge("complaint_type_share", P.SHARE_BANDS_GE, -1)
    share = F.when(share >= 0, share).when(F.col("complaint_type_share") > 0, F.lit(1)).otherwise(F.lit(0))
    points = {"score_rate": band_ge("offence_rate_2023", P.RATE_BANDS, 0),
              "score_growth": F.when(F.col("offence_growth_21_23") > P.GROWTH_MIN, F.lit(1)).otherwise(F.lit(0)),
              "score_share": share, "score_severity": F.coalesce(F.col("complaint_severity"), F.lit(0)),
              "score_police": access_points("police_access_score"), "score_transport": access_points("transport_access_score")}
    return with_missing(df, {name: c.cast("int") for name, c in points.items()})


def context_columns(df: DataFrame) -> DataFrame:
    """Add time bucket and the lighting, crowd, police, transport and density scores.

    Needs ``hour``, ``area_context`` and the infrastructure columns. Columns
    that ``df`` has already stay as they are.
    """
    return with_missing(df, {
        "time_bucket": time_bucket("hour"),
        "lighting_score": lighting_score("street_light_count_2km", "area_context", "hour"),
        "crowd_density": crowd_density("area_context", "hour"),
        "police_access_score": police_access_score("nearest_police_station_km"),
        "transport_access_score": transport_access_score("public_transport_count_3km"),
        "urban_density_score": urban_density_score("road_density_km_per_sqkm_5km")})


def scorecard(df: DataFrame) -> DataFrame:
    """Add those of the ten scorecard components that are absent, ``risk_score`` and ``risk_level``."""
    light = (F.when(F.col("lighting_score") <= 2, F.lit(2)).when(F.col("lighting_score") == 3, F.lit(1))
             .otherwise(F.lit(0)))
    points = {"score_time": time_points("time_bucket"), "score_area_time": area_time_points("area_context", "hour"),
              "score_lighting": light, "score_crowd": crowd_points("crowd_density")}
    out = with_missing(place_columns(df), {name: c.cast("int") for name, c in points.items()})
    score = sum((F.col(n) for n in COMPONENTS[1:]), F.col(COMPONENTS[0])).cast("int")
    return out.withColumn("risk_score", score).withColumn("risk_level", risk_level(F.col("risk_score")))


# ----------------------------------------------------------------------------- grid

def hour_area_pairs() -> Column:
    """The 49 (hour, area) combinations with all that follows from them alone: constants, worked out once."""
    def pair(hour: Column, area: Column) -> Column:
        crowd = crowd_density(area, hour)
        return F.struct(hour.alias("hour"), area.alias("area_context"), time_bucket(hour).alias("time_bucket"),
                        crowd.alias("crowd_density"), time_points(time_bucket(hour)).alias("score_time"),
                        area_time_points(area, hour).alias("score_area_time"), crowd_points(crowd).alias("score_crowd"))

    return F.array(*[pair(F.lit(h), F.lit(a)) for h in P.HOURS for a in P.AREAS])


def day_values() -> Column:
    return F.array(*[F.lit(d) for d in P.DAYS])


def expand_hour_area(df: DataFrame) -> DataFrame:
    """Each row x the 49 (hour, area) combinations, by exploding a literal array."""
    return df.select("*", F.explode(hour_area_pairs()).alias("_ha")).select(*df.columns, "_ha.*")


def expand_days(df: DataFrame) -> DataFrame:
    """Each row x the seven weekdays, with the weekend flag."""
    return (df.select("*", F.explode(day_values()).alias("day_of_week"))
            .withColumn("is_weekend", is_weekend("day_of_week")))


def severity_table(catalog: DataFrame) -> DataFrame:
    """Leaf categories with severity (unmapped -> 1) and a mapped flag."""
    return catalog.where(~F.col("is_rollup")).select(
        "complaint_type_clean",
        F.coalesce(F.col("severity"), F.lit(P.DEFAULT_SEVERITY)).cast("int").alias("severity"),
        F.col("severity").isNotNull().alias("mapped"))


def city_category_base(infra: DataFrame, totals: DataFrame, leaves: DataFrame, catalog: DataFrame) -> DataFrame:
    """Infrastructure city x leaf category with counts, totals and severity joined.

    Categories come from the catalog's leaves (a bounded scalar subquery
    exploded per city); counts, totals and severity are left equi-joins on
    this 1/343 of the grid.
    """
    cities = infra.drop("coverage_notes")
    cc = cities.select("*", F.explode(catalog_keys(catalog, leaves_only=True)).alias("_c")).select(
        *cities.columns, F.col("_c.complaint_type_original").alias("complaint_type_original"),
        F.col("_c.complaint_type_clean").alias("complaint_type_clean"))
    counts = leaves.select("city", "complaint_type_clean", "complaint_type_count", "complaint_type_share")
    tot = totals.select("city", "offences_2021", "offences_2022", "offences_2023", "population_lakhs",
                        "offence_rate_2023", "chargesheet_rate_2023", "offence_growth_21_23")
    sev = broadcast_if_bounded(severity_table(catalog).select(
        "complaint_type_clean", F.col("severity").alias("complaint_severity")), CATALOG_BROADCAST_MAX)
    return (cc.join(counts, ["city", "complaint_type_clean"], "left")
            .join(tot, "city", "left")
            .join(sev, "complaint_type_clean", "left")
            .withColumn("complaint_severity",
                        F.coalesce(F.col("complaint_severity"), F.lit(P.DEFAULT_SEVERITY)).cast("int")))


MASTER_COLUMNS = [
    "city", "latitude", "longitude",
    "day_of_week", "is_weekend", "hour", "time_bucket", "area_context",
    "complaint_type_original", "complaint_type_clean", "complaint_type_count", "complaint_type_share",
    "offences_2021", "offences_2022", "offences_2023", "population_lakhs", "offence_rate_2023",
    "chargesheet_rate_2023", "offence_growth_21_23",
    "police_station_count_5km", "nearest_police_station_km", "public_transport_count_3km",
    "bus_stop_count_3km", "bus_station_count_3km", "railway_station_count_3km", "street_light_count_2km",
    "road_length_km_5km", "road_density_km_per_sqkm_5km",
    "commercial_landuse_count_5km", "residential_landuse_count_5km", "industrial_landuse_count_5km",
    "retail_landuse_count_5km", "education_poi_count_5km",
    "lighting_score", "crowd_density", "police_access_score", "transport_access_score", "urban_density_score",
    "complaint_severity",
] + COMPONENTS + ["risk_score", "risk_level", "label_source"]


def spread(df: DataFrame, n: int, cols: list[str]) -> DataFrame:
    """Hash-spread a small table over ``n`` partitions before a large expansion.

    Without it a tiny input (one file, one partition) would expand in a
    single task.
    """
    return df.repartition(n, *cols)


def labelled_grid(base: DataFrame, partitions: int | None = None) -> DataFrame:
    """The full labelled grid from :func:`city_category_base` (one row per scenario)."""
    b = spread(base, partitions, ["city", "complaint_type_clean"]) if partitions else base
    g = expand_days(scorecard(context_columns(expand_hour_area(place_columns(b))))).withColumn("label_source", F.lit(P.LABEL_SOURCE))
    return g.select(*MASTER_COLUMNS)


def scored_without_days(base: DataFrame, partitions: int | None = None) -> DataFrame:
    """City x hour x area x category with the score: the grid without its day axis.

    The day does not enter any component, so each row stands for seven
    scenarios; aggregates weight it by the number of days.
    """
    b = spread(base, partitions, ["city", "complaint_type_clean"]) if partitions else base
    return scorecard(context_columns(expand_hour_area(place_columns(b))))
