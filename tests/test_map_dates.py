"""The map over the years, around each city and for the labels."""

from comparison import dirs_with_odd, same_rows
from pyspark.sql import functions as F

from riskgrid import profile as P
from riskgrid.operators import mapdata as M
from riskgrid.operators import spatial as S
from riskgrid.plans import infrastructure as inf
from riskgrid.plans import scenarios as sc
from riskgrid.plans.common import Tables


def test_each_year_equals_a_profile_of_its_edits(spark, data_root):
    for base in dirs_with_odd(data_root):
        t = Tables(spark, base)
        history = inf.infrastructure_history(spark, base).persist()
        years = [r[0] for r in history.select("year").distinct().orderBy("year").collect()]
        assert history.count() == len(years) * S.distinct_anchors(t.city_anchors).count()
        for year in (years[len(years) // 2], years[-1]):
            edits = t.map_features.where(F.year("edited_at") <= year)
            want = S.infrastructure_profile(t.city_anchors, M.measurable_features(edits)).select("city", *S.HISTORY_COLUMNS)
            assert same_rows(history.where(F.col("year") == year).drop("year").collect(), want.collect())


def test_places_are_measured_like_anchors(spark, small_dir):
    t = Tables(spark, small_dir)
    found = inf.neighbourhood_access(spark, small_dir).persist()
    assert found.count() == 121 * S.distinct_anchors(t.city_anchors).where(S.valid_anchor()).count()
    name = F.concat_ws("/", "city", "east_step", "north_step")
    some = found.where("east_step in (0, 5) and north_step in (0, -3)").withColumn("city", name)
    want = S.infrastructure_profile(some.select("city", "latitude", "longitude"), M.measurable_features(t.map_features))
    columns = ["city", "nearest_police_station_km", "street_light_count_2km", "public_transport_count_3km"]
    assert same_rows(some.select(columns).collect(), want.select(columns).collect())


def test_levels_by_map_date(spark, small_dir):
    found = sc.map_date_impact(spark, small_dir).persist()
    now = found.groupBy("city", F.col("level_now").alias("level")).agg(F.sum("scenarios").alias("n"))
    levels = F.explode(F.array(*[F.struct(F.lit(v).alias("level"), F.col(f"{v}_count").alias("n")) for v in P.LEVELS]))
    want = sc.city_time_risk_summary(spark, small_dir).select("city", levels.alias("x")).groupBy("city", "x.level").agg(F.sum("x.n").alias("n"))
    assert same_rows(now.collect(), want.where("n > 0").collect())
    # Without later edits both maps are the same.
    latest = sc.map_date_impact(spark, small_dir, 2100)
    assert latest.where("level_2100 <> level_now or mean_score_change <> 0").isEmpty()
