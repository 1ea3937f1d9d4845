"""The rule scorecard against a plain-Python statement of the same rules."""

import random

from pyspark.sql import functions as F

from riskgrid import profile as P
from riskgrid.operators import scenarios as S


def time_bucket(h):
    if 6 <= h <= 11:
        return "morning"
    if 12 <= h <= 16:
        return "afternoon"
    if 17 <= h <= 21:
        return "evening"
    return "late_night"


def lighting(lamps, area, hour):
    if lamps is None or lamps == 0:
        base = 3
    else:
        base = 5 if lamps >= 50 else 4 if lamps >= 20 else 3 if lamps >= 5 else 2
    tb = time_bucket(hour)
    if area in ("industrial", "transit") and tb in ("evening", "late_night"):
        base -= 1
    if area in ("commercial", "market", "educational") and 9 <= hour <= 18:
        base += 1
    return max(1, min(5, base))


def crowd(area, hour):
    if hour == 23:
        return "medium" if area == "transit" else "low"
    if area in ("market", "commercial", "transit") and 9 <= hour <= 21:
        return "high"
    if area == "educational" and 9 <= hour <= 18:
        return "high"
    if area in ("residential", "mixed") and 6 <= hour <= 21:
        return "medium"
    if area == "industrial" and 6 <= hour <= 18:
        return "medium"
    return "low"


def police(km):
    if km is None:
        return 0
    return 3 if km <= 1 else 2 if km <= 3 else 1 if km <= 5 else 0


def transport(n):
    if n is None:
        return 0
    return 3 if n >= 30 else 2 if n >= 10 else 1 if n >= 1 else 0


def score(r):
    tb = time_bucket(r["hour"])
    rate, growth, share = r["offence_rate_2023"], r["offence_growth_21_23"], r["complaint_type_share"]
    s = 0
    if rate is not None:
        s += 3 if rate >= 200 else 2 if rate >= 100 else 1 if rate >= 50 else 0
    if growth is not None and growth > 0.10:
        s += 1
    if share is not None:
        s += 3 if share >= 0.20 else 2 if share >= 0.05 else 1 if share > 0 else 0
    s += r["complaint_severity"]
    s += 2 if tb == "late_night" else 1 if tb == "evening" else 0
    area = r["area_context"]
    if area in ("industrial", "transit") and tb in ("evening", "late_night"):
        s += 2
    elif area in ("market", "commercial") and tb == "evening":
        s += 1
    elif area == "educational" and 9 <= r["hour"] <= 18:
        s += 1
    light = lighting(r["street_light_count_2km"], area, r["hour"])
    s += 2 if light <= 2 else 1 if light == 3 else 0
    c = crowd(area, r["hour"])
    s += 2 if c == "low" else 1 if c == "medium" else 0
    p = police(r["nearest_police_station_km"])
    s += 2 if p == 0 else 1 if p == 1 else 0
    t = transport(r["public_transport_count_3km"])
    s += 2 if t == 0 else 1 if t == 1 else 0
    level = "low" if s <= 6 else "medium" if s <= 12 else "high"
    return tb, light, c, p, t, s, level


def sample_rows(n=2000, seed=7):
    rnd = random.Random(seed)
    values = {
        "hour": P.HOURS + [0, 8, 11, 16, 17, 22],
        "area_context": P.AREAS,
        "street_light_count_2km": [None, 0, 1, 4, 5, 19, 20, 49, 50, 400],
        "nearest_police_station_km": [None, 0.2, 1.0, 1.0001, 3.0, 4.99, 5.0, 5.01, 30.0],
        "public_transport_count_3km": [None, 0, 1, 9, 10, 29, 30, 300],
        "road_density_km_per_sqkm_5km": [None, 0.0, 6.0, 12.0, 20.0],
        "offence_rate_2023": [None, 0.0, 49.99, 50.0, 99.9, 100.0, 199.99, 200.0, 900.0],
        "offence_growth_21_23": [None, -0.5, 0.0, 0.1, 0.1000001, 2.0],
        "complaint_type_share": [None, 0.0, 0.0001, 0.0499, 0.05, 0.1999, 0.2, 1.0],
        "complaint_severity": [1, 2, 3],
    }
    return [{k: rnd.choice(v) for k, v in values.items()} for _ in range(n)]


SCHEMA = ("hour int, area_context string, street_light_count_2km bigint, nearest_police_station_km double, "
          "public_transport_count_3km bigint, road_density_km_per_sqkm_5km double, offence_rate_2023 double, "
          "offence_growth_21_23 double, complaint_type_share double, complaint_severity int")


def test_scorecard_matches_rules(spark):
    rows = sample_rows()
    df = spark.createDataFrame([tuple(r[c.split()[0]] for c in SCHEMA.split(", ")) for r in rows], SCHEMA)
    df = df.withColumn("_i", F.monotonically_increasing_id())
    out = S.scorecard(S.context_columns(df)).orderBy("_i").select(
        "time_bucket", "lighting_score", "crowd_density", "police_access_score", "transport_access_score",
        "risk_score", "risk_level").collect()
    for r, o in zip(rows, out):
        assert tuple(o) == score(r), r


def test_risk_level_cuts(spark):
    df = spark.createDataFrame([(s,) for s in [1, 6, 7, 12, 13, 22]], "s int")
    got = [r[0] for r in df.select(S.risk_level(F.col("s"))).collect()]
    assert got == ["low", "low", "medium", "medium", "high", "high"]


def test_grid_scores_follow_the_rules_and_places_are_scored_once(spark):
    places = [{k: v for k, v in r.items() if k not in ("hour", "area_context")} for r in sample_rows(40)]
    schema = ", ".join(c for c in SCHEMA.split(", ") if c.split()[0] not in ("hour", "area_context"))
    df = spark.createDataFrame([tuple(r[c.split()[0]] for c in schema.split(", ")) for r in places], schema)
    grid = S.scored_without_days(df)
    got = grid.collect()
    assert len(got) == 40 * len(P.HOURS) * len(P.AREAS)
    for o in got:
        assert (o["time_bucket"], o["lighting_score"], o["crowd_density"], o["police_access_score"],
                o["transport_access_score"], o["risk_score"], o["risk_level"]) == score(o.asDict()), o
    # The plan reads upwards: what stands after the expansion is done before it.
    before = grid._jdf.queryExecution().optimizedPlan().toString().split("Generate explode")[-1]
    assert "AS score_rate" in before and "AS score_police" in before
