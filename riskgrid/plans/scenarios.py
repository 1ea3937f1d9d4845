"""Jobs over the scenario grid: labels, context scores, splits, model tables.

The grid is city x day x hour x area x leaf category. It is built from the
infrastructure profile (cities), the city totals and the leaf counts, joined
on the city x category table before the 343-fold expansion, so no join ever
sees the full grid.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskgrid import profile as P
from riskgrid.functions.numeric import round_half_even, safe_ratio
from riskgrid.operators import mapdata as MP
from riskgrid.operators import profiling as PF
from riskgrid.operators import scenarios as S
from riskgrid.operators import spatial as SPT
from riskgrid.operators import splits as SP
from riskgrid.operators.profiling import ordered_positions
from riskgrid.plans.common import Tables, store
from riskgrid.session import fresh_path, materialize
from riskgrid.sources.schemas import INFRASTRUCTURE_COLUMNS
from riskgrid.sources.tables import csv_scan, csv_sink, files_state
from riskgrid.plans.infrastructure import infrastructure_df
from riskgrid.plans.reports import city_totals_df, leaf_counts_df

GRID_KEY = S.GRID_KEY
TARGET = "risk_level"
# The score and its components fix the label, so a model must not see them.
LEAKAGE_COLUMNS = ["risk_score", "label_source", "complaint_type_original", *S.COMPONENTS]
CATEGORICAL_FEATURES = ["city", "day_of_week", "time_bucket", "area_context", "complaint_type_clean",
                        "crowd_density"]
NUMERIC_FEATURES = [
    "latitude", "longitude", "is_weekend", "hour",
    "complaint_type_count", "complaint_type_share",
    "offences_2021", "offences_2022", "offences_2023", "population_lakhs", "offence_rate_2023",
    "chargesheet_rate_2023", "offence_growth_21_23",
    "police_station_count_5km", "nearest_police_station_km", "public_transport_count_3km",
    "bus_stop_count_3km", "bus_station_count_3km", "railway_station_count_3km", "street_light_count_2km",
    "road_length_km_5km", "road_density_km_per_sqkm_5km",
    "commercial_landuse_count_5km", "residential_landuse_count_5km", "industrial_landuse_count_5km",
    "retail_landuse_count_5km", "education_poi_count_5km",
    "lighting_score", "police_access_score", "transport_access_score", "urban_density_score",
    "complaint_severity", "street_light_available",
]
PUBLISHED_COLUMNS = [
    *CATEGORICAL_FEATURES[:5], "crowd_density", *NUMERIC_FEATURES[:27], "lighting_data_available",
    "lighting_score", "police_access_score", "transport_access_score", "urban_density_score", "complaint_severity",
    TARGET,
]
LOCATION_COLUMNS = ["city", "latitude", "longitude"]
DAY_COLUMNS = ["day_of_week", "is_weekend"]
REPORT_YEAR = 2023      # of the offence reports
SCHEMES = ["stratified", "group"]


def feature_roles(location: bool = True) -> dict:
    """Categorical, numeric and target columns of the training table."""
    cats = [c for c in CATEGORICAL_FEATURES if location or c not in LOCATION_COLUMNS]
    nums = [c for c in NUMERIC_FEATURES if location or c not in LOCATION_COLUMNS]
    return {"categorical": cats, "numeric": nums, "target": TARGET}


def default_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def base_df(spark: SparkSession, base: str) -> DataFrame:
    """City x leaf category with infrastructure, totals, counts and severity.

    This table is 1/343 of the grid and every grid job starts from it, so it
    is checkpointed once per session and state of the input files: the map and
    report pipelines run once however often jobs expand the grid from it, and
    again when a file has changed.
    """
    state = (spark.sparkContext.applicationId, files_state(spark, base, BASE_TABLES))
    if base not in _BASE or _BASE[base][0] != state:
        t = Tables(spark, base)
        b = S.city_category_base(infrastructure_df(spark, base), city_totals_df(spark, base),
                                 leaf_counts_df(spark, base), t.offence_catalog)
        _BASE[base] = state, materialize(b)
    return _BASE[base][1]


BASE_TABLES = ["city_anchors", "map_features", "report_pages", "offence_catalog"]
# Per input folder the state of its files and the checkpointed city x category table.
_BASE: dict = {}


def labelled_df(spark: SparkSession, base: str) -> DataFrame:
    return S.labelled_grid(base_df(spark, base), default_partitions(spark))


# ----------------------------------------------------------------------------- jobs

def labelled_scenarios(spark: SparkSession, base: str) -> DataFrame:
    """The labelled scenario grid; writes the table."""
    return store(labelled_df(spark, base), "labelled_scenarios")


def scenario_context_scores(spark: SparkSession, base: str) -> DataFrame:
    """Per profiled city x hour x area: time bucket and the rule-based context scores."""
    infra = infrastructure_df(spark, base)
    g = S.context_columns(S.expand_hour_area(infra))
    return g.select("city", "hour", "area_context", "time_bucket", "lighting_score", "crowd_density",
                    "police_access_score", "transport_access_score", "urban_density_score")


def city_time_risk_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per city and time bucket: scenarios per rule level and the mean score.

    The day enters no component, so the grid is scored without its day axis
    and every row stands for seven scenarios.
    """
    days = len(P.DAYS)
    g = S.scored_without_days(base_df(spark, base), default_partitions(spark))
    agg = g.groupBy("city", "time_bucket").agg(
        (F.count(F.lit(1)) * days).alias("scenarios"),
        *[(F.count_if(F.col("risk_level") == lv) * days).alias(f"{lv}_count") for lv in P.LEVELS],
        F.avg("risk_score").alias("mean"))
    return agg.select("city", "time_bucket", F.col("scenarios").cast("bigint").alias("scenarios"),
                      *[F.col(f"{lv}_count").cast("bigint").alias(f"{lv}_count") for lv in P.LEVELS],
                      round_half_even(F.col("mean"), 4).alias("mean_risk_score"))


def map_date_impact(spark: SparkSession, base: str, year: int = REPORT_YEAR) -> DataFrame:
    """Scenarios whose level changes if the map is taken from the year of the reports instead of today.

    Per city and pair of levels: scenarios and the mean change of the score. The
    scenarios with another level are also written, with both scores. Both maps
    are joined to the city x category table, so each scenario is scored twice
    within its own row.
    """
    t = Tables(spark, base)
    earlier = t.map_features.where(F.year("edited_at") <= year)
    columns = [c for c in INFRASTRUCTURE_COLUMNS if c not in ("city", "latitude", "longitude", "coverage_notes")]
    then = SPT.infrastructure_profile(t.city_anchors, MP.measurable_features(earlier)).select("city", F.struct(*columns).alias("then"))
    rows = base_df(spark, base).join(then, "city")
    keys = ["city", "complaint_type_clean", "hour", "area_context"]
    now = S.scored_without_days(rows, default_partitions(spark))
    kept = [c for c in rows.columns if c not in columns and c != "then"]
    again = now.select(*kept, "hour", "area_context", F.col("risk_score").alias("score_now"), F.col("risk_level").alias("level_now"), "then.*")
    both = S.scorecard(S.context_columns(again)).select(*keys, "score_now", "level_now", F.col("risk_score").alias(f"score_{year}"),
                                                        F.col("risk_level").alias(f"level_{year}"))
    both = store(both, "scores_by_map_date")
    store(S.expand_days(both.where(F.col("level_now") != F.col(f"level_{year}"))).drop("is_weekend"), "scenarios_with_another_level")
    change = F.avg(F.col("score_now") - F.col(f"score_{year}"))
    return both.groupBy("city", f"level_{year}", "level_now").agg(
        (F.count("*") * len(P.DAYS)).cast("bigint").alias("scenarios"), round_half_even(change, 4).alias("mean_score_change"))


def training_columns(df: DataFrame, location: bool = True) -> DataFrame:
    """Drop leakage columns, add the lamp flag, order columns by role (categorical, numeric, target).

    Fails when a role column or the target is absent.
    """
    d = df.drop(*[c for c in LEAKAGE_COLUMNS if c in df.columns])
    if "street_light_available" not in d.columns:
        d = d.withColumn("street_light_available",
                         F.when(F.col("street_light_count_2km") > 0, F.lit(1)).otherwise(F.lit(0)))
    roles = feature_roles(location)
    wanted = roles["categorical"] + roles["numeric"] + [roles["target"]]
    missing = [c for c in wanted if c not in d.columns]
    if missing:
        raise ValueError(f"training table lacks columns {missing}")
    return d.select(*wanted)


def training_df(spark: SparkSession, base: str) -> DataFrame:
    return training_columns(labelled_df(spark, base), location=True)


def training_table(spark: SparkSession, base: str) -> DataFrame:
    """Model-ready table with location; writes the table."""
    return store(training_df(spark, base), "training_table")


def splits_df(spark: SparkSession, base: str, seed: int = SP.DEFAULT_SEED) -> DataFrame:
    """Grid key x scheme -> split, for the stratified and the whole-city scheme."""
    g = labelled_df(spark, base).select(*GRID_KEY, TARGET)
    strat = SP.stratified_split(g, TARGET, GRID_KEY, seed).withColumn("scheme", F.lit("stratified"))
    grp = SP.group_split(g, "city", seed).withColumn("scheme", F.lit("group"))
    cols = GRID_KEY + ["scheme", "split"]
    return strat.select(*cols).unionByName(grp.select(*cols))


def read_scheme(spark: SparkSession, path: str, scheme: str) -> DataFrame:
    """Read one scheme back from a split store; unknown schemes are an error.

    The store is partitioned by scheme and split, so the filter prunes to the
    scheme's folders.
    """
    if scheme not in SCHEMES:
        raise ValueError(f"unknown split scheme {scheme!r}; known: {SCHEMES}")
    return spark.read.parquet(path).where(F.col("scheme") == F.lit(scheme))


def scenario_splits(spark: SparkSession, base: str) -> DataFrame:
    """Assign every scenario a split under both schemes; writes it partitioned by scheme and split."""
    stored = store(splits_df(spark, base), "scenario_splits", partition_by=["scheme", "split"])
    return stored.select(*GRID_KEY, "scheme", "split")


def _with_schemes(rows: DataFrame, seed: int = SP.DEFAULT_SEED) -> DataFrame:
    """``rows`` under both schemes, with ``scheme`` and ``split``."""
    both = {"stratified": SP.stratified_split(rows, TARGET, GRID_KEY, seed), "group": SP.group_split(rows, "city", seed)}
    parts = [d.select(*rows.columns, F.lit(name).alias("scheme"), "split") for name, d in both.items()]
    return parts[0].unionByName(parts[1])


def split_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows, cities and class balance of each split of both schemes; splits without rows included."""
    rows = _with_schemes(labelled_df(spark, base).select(*GRID_KEY, TARGET))
    found = (rows.groupBy("scheme", "split", "city").agg(
                 F.count("*").alias("n"), *[F.count_if(F.col(TARGET) == lv).alias(lv) for lv in P.LEVELS])
             .groupBy("scheme", "split").agg(F.sum("n").alias("rows"), F.array_sort(F.collect_set("city")).alias("cities"),
                                             *[F.sum(lv).alias(f"{lv}_count") for lv in P.LEVELS]))
    every = spark.createDataFrame([(s, p) for s in SCHEMES for p in SP.SPLITS], "scheme string, split string")
    n = F.coalesce("rows", F.lit(0)).cast("bigint")
    counts = {lv: F.coalesce(f"{lv}_count", F.lit(0)).cast("bigint") for lv in P.LEVELS}
    return every.join(found, ["scheme", "split"], "left").select(
        "scheme", "split", n.alias("rows"), F.coalesce(F.size("cities"), F.lit(0)).cast("bigint").alias("city_count"),
        F.coalesce("cities", F.array().cast("array<string>")).alias("cities"),
        *[c.alias(f"{lv}_count") for lv, c in counts.items()],
        *[round_half_even(safe_ratio(c * 100.0, n), 2).alias(f"{lv}_pct") for lv, c in counts.items()])


def published_training_df(spark: SparkSession, base: str) -> DataFrame:
    """The training table as handed to other teams: 40 columns with the published names and order."""
    t = training_df(spark, base).withColumnRenamed("street_light_available", "lighting_data_available")
    return t.select(*PUBLISHED_COLUMNS)


def csv_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Publish the training table as CSV and return it as read back; fails if any row differs."""
    rows = published_training_df(spark, base)
    path = fresh_path(spark, "training_table_csv")
    csv_sink(rows, path)
    back = csv_scan(spark, path, rows.schema)
    # Equal tables have equal row hashes, whatever the order of rows.
    digest = [F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))]
    if rows.agg(*digest).first() != back.agg(*digest).first():
        raise ValueError(f"the CSV files in {path} differ from the training table")
    return back


def audit(rows: DataFrame, label: str = TARGET) -> DataFrame:
    """Shape, missing cells, class balance, text and numeric summaries of ``rows``.

    One row per section, item and measure; ``top_value`` is only set beside
    ``top_count``. A column without values has counts of 0 and nulls for the
    rest. The three column reports are also written.
    """
    def long(report: DataFrame, section: str, item: str, measures: list[str], top=F.lit(None)) -> DataFrame:
        wide = report.select(F.lit(section).alias("section"), F.col(item).alias("item"), top.cast("string").alias("top"),
                             *[F.col(m).cast("double").alias(m) for m in measures])
        return (wide.unpivot(["section", "item", "top"], measures, "measure", "value")
                .select("section", "item", "measure", "value", F.when(F.col("measure") == "top_count", F.col("top")).alias("top_value")))

    def with_all(report: DataFrame, cols: list[str], counts: list[str]) -> DataFrame:
        every = missing.where(F.col("column_name").isin(cols)).select("column_name")
        return every.join(report, "column_name", "left").fillna(0, counts)

    texts = PF.string_columns(rows)
    numbers = [c for c in rows.columns if c not in texts]
    shape = (PF.duplicate_row_count(rows, "all").withColumnRenamed("total_rows", "rows")
             .withColumn("columns", F.lit(len(rows.columns))))
    missing = store(PF.missing_counts(rows), "missing_values")
    classes = rows.groupBy(label).agg(F.count("*").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(F.lit(1)))     # a handful of classes
    classes = classes.withColumn("percent", round_half_even(100.0 * F.col("rows") / total, 2)).where(F.col(label).isNotNull())
    text_report = store(with_all(PF.categorical_summary(rows, texts), texts, ["distinct_values", "top_count"]), "text_summary")
    as_doubles = rows.select(F.lit("all").alias("_table"), *[F.col(c).cast("double").alias(c) for c in numbers])
    number_report = store(with_all(PF.numeric_summary(as_doubles, "_table", numbers).drop("_table"), numbers, ["count"]),
                          "numeric_summary")
    return (long(shape, "table", "table_name", ["rows", "columns", "duplicate_rows"])
            .unionByName(long(missing, "missing", "column_name", ["missing"]))
            .unionByName(long(classes, "class", label, ["rows", "percent"]))
            .unionByName(long(text_report, "text", "column_name", ["distinct_values", "top_count"], F.col("top_value")))
            .unionByName(long(number_report, "numeric", "column_name",
                              ["count", "mean", "std", "min", "q25", "q50", "q75", "max"])))


def training_table_audit(spark: SparkSession, base: str) -> DataFrame:
    """Audit of the published training table, before any model is fitted to it."""
    return audit(store(published_training_df(spark, base), "audited_training_table"))


def split_store_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Store the training rows under both schemes and load the whole-city scheme back."""
    path = fresh_path(spark, "split_training_rows")
    _with_schemes(published_training_df(spark, base)).write.partitionBy("scheme", "split").parquet(path)
    return read_scheme(spark, path, "group").select(*PUBLISHED_COLUMNS, "split")


def split_training_df(spark: SparkSession, base: str, location: bool = False, keep_key: bool = False,
                      seed: int = SP.DEFAULT_SEED) -> DataFrame:
    """Training rows under both split schemes: role columns, target, ``scheme``, ``split``.

    The splits are assigned on the full grid (city present) before location
    columns are dropped, so the no-location table keeps the same assignment.
    ``keep_key`` also keeps the five grid key columns, prefixed ``key_``.
    """
    lab = labelled_df(spark, base)
    cities = SP.group_assignment(base_df(spark, base), "city", seed)     # as from the grid, which has the same cities
    roles = feature_roles(location)
    cols = roles["categorical"] + roles["numeric"] + [roles["target"]]
    extra = [F.col(c).alias(f"key_{c}") for c in GRID_KEY] if keep_key else []
    out = None
    for scheme, frame in [("stratified", SP.stratified_split(lab, TARGET, GRID_KEY, seed)),
                          ("group", SP.group_split(lab, "city", assignment=cities))]:
        t = frame.withColumn("street_light_available",
                             F.when(F.col("street_light_count_2km") > 0, F.lit(1)).otherwise(F.lit(0)))
        t = t.select(*cols, *extra, F.lit(scheme).alias("scheme"), "split")
        out = t if out is None else out.unionByName(t)
    return out


def training_table_no_location(spark: SparkSession, base: str) -> DataFrame:
    """Training table without city and coordinates, per scheme, with the split made with the city present."""
    return store(split_training_df(spark, base, location=False), "training_table_no_location")


def one_hot_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Encoded categorical feature names: one slot per sorted observed value per column."""
    t = Tables(spark, base)
    cities = t.city_anchors.select(F.lit("city").alias("column_name"), F.col("city").alias("value"))
    leaves = t.offence_catalog.where(~F.col("is_rollup")).select(
        F.lit("complaint_type_clean").alias("column_name"), F.col("complaint_type_clean").alias("value"))
    fixed = [("day_of_week", d) for d in P.DAYS] + [("area_context", a) for a in P.AREAS]
    buckets = spark.range(1).select(F.explode(F.array(*[S.time_bucket(F.lit(h)) for h in P.HOURS])).alias("v"))
    crowd = spark.range(1).select(F.explode(F.array(*[
        S.crowd_density(F.lit(a), F.lit(h)) for a in P.AREAS for h in P.HOURS])).alias("v"))
    consts = spark.createDataFrame(fixed, "column_name string, value string")
    vals = (cities.unionByName(leaves).unionByName(consts)
            .unionByName(buckets.select(F.lit("time_bucket").alias("column_name"), F.col("v").alias("value")))
            .unionByName(crowd.select(F.lit("crowd_density").alias("column_name"), F.col("v").alias("value")))
            .where(F.col("value").isNotNull()).distinct())
    w = Window.partitionBy("column_name").orderBy(F.col("value").cast("binary"))
    return vals.select("column_name", (F.row_number().over(w) - 1).cast("int").alias("slot"), "value",
                       F.concat_ws("_", "column_name", "value").alias("feature"))


def balanced_class_weights(spark: SparkSession, base: str) -> DataFrame:
    """Per rule level: scenario rows and the balanced weight n / (classes x rows)."""
    s = city_time_risk_summary(spark, base)
    long = s.select(F.explode(F.array(*[
        F.struct(F.lit(lv).alias("risk_level"), F.col(f"{lv}_count").alias("rows")) for lv in P.LEVELS
    ])).alias("r")).select("r.*")
    per = long.groupBy("risk_level").agg(F.sum("rows").alias("rows")).where(F.col("rows") > 0)
    w = Window.partitionBy(F.lit(1))
    return per.select("risk_level", F.col("rows").cast("bigint").alias("rows"),
                      (F.sum("rows").over(w) / (F.count(F.lit(1)).over(w) * F.col("rows"))).alias("weight"))


def display_measures() -> dict:
    """Measures as shown to users: growth and share in percent, the distance in km."""
    return {"growth_pct": round_half_even(F.col("offence_growth_21_23") * F.lit(100.0), 1),
            "share_pct": round_half_even(F.col("complaint_type_share") * F.lit(100.0), 2),
            "nearest_police_km": round_half_even(F.col("nearest_police_station_km"), 2)}


def scenario_context(spark: SparkSession, base: str) -> DataFrame:
    """Display context per city and leaf category (percentages, police km, lamps, severity)."""
    b = base_df(spark, base)
    return b.select(
        "city", "complaint_type_clean",
        *[c.alias(name) for name, c in display_measures().items()],
        F.coalesce(F.col("street_light_count_2km") > 0, F.lit(False)).alias("lamps_available"),
        F.col("complaint_severity").cast("int").alias("severity"))


def severity_mapping_report(spark: SparkSession, base: str) -> DataFrame:
    """Severity of each leaf category (unmapped -> 1) and whether the catalog mapped it."""
    return S.severity_table(Tables(spark, base).offence_catalog)


def display_label(key) -> F.Column:
    """snake_case key to capitalised words with the fixed abbreviations restored."""
    words = F.split(F.col(key) if isinstance(key, str) else key, "_")
    label = F.array_join(F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)),
                                                                F.lower(F.substring(w, 2, 1 << 20)))), " ")
    for old, new in P.LABEL_REPLACEMENTS:
        label = F.replace(label, F.lit(old), F.lit(new))
    return label


def display_labels(spark: SparkSession, base: str) -> DataFrame:
    """Human-readable label of each catalog key."""
    cat = Tables(spark, base).offence_catalog.select("complaint_type_clean").distinct()
    return cat.select("complaint_type_clean", display_label("complaint_type_clean").alias("label"))


def visible_categories(spark: SparkSession, base: str) -> DataFrame:
    """Leaf categories each client offers, after its hidden list, with their position."""
    leaves = Tables(spark, base).offence_catalog.where(~F.col("is_rollup")).select("complaint_type_clean").distinct()
    hidden = spark.createDataFrame([(c, k) for c, keys in P.CLIENT_HIDDEN.items() for k in keys],
                                   "client string, complaint_type_clean string")
    per_client = leaves.select(F.explode(F.array(*[F.lit(c) for c in P.CLIENT_HIDDEN])).alias("client"),
                               "complaint_type_clean")
    offered = per_client.join(F.broadcast(hidden), ["client", "complaint_type_clean"], "left_anti")
    w = Window.partitionBy("client").orderBy(F.col("complaint_type_clean").cast("binary"))
    return offered.select("client", "complaint_type_clean", F.row_number().over(w).cast("int").alias("position"))


def dimension_domains(spark: SparkSession, base: str) -> DataFrame:
    """Ordered option lists of every scenario dimension, with category display labels."""
    t = Tables(spark, base)
    cities = t.city_anchors.select(F.lit("city").alias("dimension"), F.col("city").alias("value")).distinct()
    cats = (t.offence_catalog.where(~F.col("is_rollup"))
            .select(F.lit("complaint_type_clean").alias("dimension"), F.col("complaint_type_clean").alias("value"))
            .distinct())
    sorted_dims = (cities.unionByName(cats).unionByName(spark.createDataFrame(
        [("area_context", a) for a in P.AREAS], "dimension string, value string")))
    ranked = ordered_positions(sorted_dims, "dimension", [F.col("value").cast("binary")])
    fixed = spark.createDataFrame(
        [("day_of_week", i + 1, d) for i, d in enumerate(P.DAYS)]
        + [("hour", i + 1, str(h)) for i, h in enumerate(P.HOURS)],
        "dimension string, position int, value string")
    out = ranked.select("dimension", "position", "value").unionByName(fixed)
    names = t.offence_catalog.groupBy(F.lit("complaint_type_clean").alias("dimension"), F.col("complaint_type_clean").alias("value")
                                      ).agg(F.min("complaint_type_original").alias("label"))
    return (out.join(names, ["dimension", "value"], "left")
            .select("dimension", "position", "value", F.coalesce("label", "value").alias("label")))


def cascading_options(spark: SparkSession, base: str, selections=None) -> DataFrame:
    """Values still offered for each later dimension after each successive selection.

    The grid is dense: as long as every selected value exists, all values of the
    other dimensions remain. So their domains are read, not the grid.
    """
    sel = selections or P.CASCADE_SELECTIONS
    domains = dimension_domains(spark, base).select("dimension", "value")
    outs = []
    for step in range(1, len(sel) + 1):
        made = [(F.col("dimension") == dim) & (F.col("value") == str(value)) for dim, value in sel[:step]]
        known = domains.agg(F.count_if(reduce(Column.__or__, made)).alias("n")).scalar()
        open_ = domains.where(~F.col("dimension").isin([dim for dim, _ in sel[:step]]) & (known == step))
        outs.append(open_.select(F.lit(step).alias("step"), "dimension", "value"))
    return reduce(DataFrame.unionByName, outs)


# ----------------------------------------------------------------------------- DuckDB statements

SEVERITY_MAPPING_REPORT_SQL = """
SELECT complaint_type_clean, CAST(coalesce(severity, 1) AS INTEGER) AS severity, severity IS NOT NULL AS mapped
FROM offence_catalog WHERE NOT is_rollup
"""
