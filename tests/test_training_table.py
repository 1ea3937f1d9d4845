"""The training table holds nothing that gives the label away, and survives storage."""

import pytest

from riskgrid.plans import requests as rq
from riskgrid.plans import scenarios as sc
from riskgrid.sources.tables import csv_scan, csv_sink


def test_no_column_gives_the_label_away(spark, small_dir):
    for location in (True, False):
        roles = sc.feature_roles(location)
        features = roles["categorical"] + roles["numeric"]
        assert not [c for c in features if c.startswith("score_") or c in (*sc.S.COMPONENTS, "risk_score", "label_source")]


def test_csv_keeps_every_text(spark, tmp_path):
    # Made-up texts that are hard for CSV.
    rows = [(1, ' a,"b"\\ ', 0.1), (2, "", None), (3, None, 1e-17), (4, "é\nline two", -2.5), (5, "\\N", 3.0)]
    df = spark.createDataFrame(rows, "id int, text string, x double")
    csv_sink(df, f"{tmp_path}/t")
    assert sorted(map(tuple, csv_scan(spark, f"{tmp_path}/t", df.schema).collect())) == rows


def test_published_table_and_store(spark, small_dir):
    table = sc.csv_roundtrip(spark, small_dir)
    assert len(table.columns) == 40
    stored = sc.split_store_roundtrip(spark, small_dir)
    assert stored.drop("split").exceptAll(table).isEmpty() and stored.count() == table.count()
    assert stored.groupBy("city").agg({"split": "approx_count_distinct"}).where("`approx_count_distinct(split)` > 1").isEmpty()
    with pytest.raises(ValueError):
        sc.read_scheme(spark, "unused", "Group")
    report = sc.split_report(spark, small_dir).collect()
    assert len(report) == 6
    for scheme in sc.SCHEMES:
        assert sum(r["rows"] for r in report if r["scheme"] == scheme) == table.count()


def test_labels_come_from_the_catalog(spark, small_dir):
    names = {r[0]: r[1] for r in spark.read.parquet(f"{small_dir}/offence_catalog.parquet")
             .select("complaint_type_clean", "complaint_type_original").collect()}
    shown = sc.dimension_domains(spark, small_dir).where("dimension = 'complaint_type_clean'").collect()
    assert shown and all(names[r["value"]] == r["label"] for r in shown)


def test_white_space_never_matters_for_intake(spark):
    df = spark.createDataFrame([("\tMeravali \n",)], "city string")
    assert df.select(rq._norm("city")).first()[0] == "meravali"


def test_audit_of_a_small_table(spark):
    rows = [("a", 1, None, None, "low"), ("a", 1, None, None, "low"), ("b", 2, None, None, "high"), (None, 4, None, None, None)]
    found = sc.audit(spark.createDataFrame(rows, "name string, n int, x double, note string, risk_level string"))
    got = {tuple(r[:3]): (r["value"], r["top_value"]) for r in found.collect()}
    assert len(got) == found.count() == 3 + 5 + 4 + 6 + 16
    value = {k: v[0] for k, v in got.items()}
    assert [value["table", "all", m] for m in ("rows", "columns", "duplicate_rows")] == [4, 5, 1]
    assert [value["missing", c, "missing"] for c in ("name", "n", "x", "note")] == [1, 0, 4, 4]
    assert (value["class", "low", "rows"], value["class", "low", "percent"], value["class", "high", "percent"]) == (2, 50, 25)
    assert got["text", "name", "top_count"] == (2, "a") and got["text", "note", "top_count"] == (0, None)
    assert got["text", "name", "distinct_values"] == (2, None)
    measures = ["count", "mean", "min", "q25", "q50", "q75", "max"]
    assert [value["numeric", "n", m] for m in measures] == [4, 2, 1, 1, 1.5, 2.5, 4]
    assert [value["numeric", "x", m] for m in measures] == [0] + [None] * 6
