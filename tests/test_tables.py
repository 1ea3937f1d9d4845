"""Input files that change are noticed; CSV files are small and read back unchanged."""

from riskgrid.sources.tables import csv_scan, csv_sink, files_state


def test_files_state(spark, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/numbers.parquet")
    spark.range(3).write.parquet(f"{tmp_path}/others.parquet")
    before = files_state(spark, str(tmp_path), ["numbers", "others"])
    assert before == files_state(spark, str(tmp_path), ["numbers", "others"])
    spark.range(1).write.mode("append").parquet(f"{tmp_path}/others.parquet")
    assert before != files_state(spark, str(tmp_path), ["numbers", "others"])


def test_csv_files_of_repeated_rows_are_small(spark, tmp_path):
    rows = spark.range(20_000).selectExpr("id % 7 AS n", "'a text that every row repeats' AS t").coalesce(1)
    path = tmp_path / "csv"
    csv_sink(rows, str(path))
    assert sum(f.stat().st_size for f in path.glob("part-*")) < 20_000 * 3
    back = csv_scan(spark, str(path), rows.schema)
    assert back.exceptAll(rows).isEmpty() and rows.exceptAll(back).isEmpty()
