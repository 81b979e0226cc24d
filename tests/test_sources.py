import os
from decimal import Decimal

import pytest

from oplake.sources.catalog import conform, create_table_as, insert_values
from oplake.sources.text import read_runs


def test_transcript_folder_is_read_one_run_per_file(spark, scratch):
    folder = os.path.join(scratch, "runs")
    os.makedirs(folder)
    # Made-up transcripts: a carriage return is kept, and a non-.txt file is skipped.
    with open(os.path.join(folder, "df0.txt"), "w", newline="") as f:
        f.write("loadtool 4.3\nprogress: 45.0 s, 212.7 tps, lat 37.502 ms stddev 4.4\r\nend\n")
    with open(os.path.join(folder, "df1.txt"), "w") as f:
        f.write("only line")
    with open(os.path.join(folder, "notes.md"), "w") as f:
        f.write("not a run\n")
    runs = {r["run"]: r for r in read_runs(spark, folder).collect()}
    assert sorted(runs) == ["df0.txt", "df1.txt"]
    assert runs["df0.txt"]["lines"] == 3 and "\r\n" in runs["df0.txt"]["text"]
    assert runs["df1.txt"]["lines"] == 1 and runs["df0.txt"]["file_mtime"] is not None


def test_conversion_by_position_is_strict(spark):
    target = spark.createDataFrame([(1, "a", Decimal("1.00"))], "id bigint, name string, price decimal(12,2)")
    ok = conform(spark.createDataFrame([("7", "b", "2.5")], "x string, y string, z string"), target.schema)
    assert ok.first() == (7, "b", Decimal("2.50")) and ok.columns == ["id", "name", "price"]
    with pytest.raises(Exception):
        conform(spark.createDataFrame([("seven", "b", "2.5")], "x string, y string, z string"), target.schema).collect()
    with pytest.raises(ValueError):
        conform(spark.createDataFrame([("7",)], "x string"), target.schema)
    rows = insert_values(spark, target, [(2, "b", None), (2, "b", None), (3, "c", "0.10")])
    assert rows.count() == 4 and rows.filter("id = 2").count() == 2
    with pytest.raises(Exception):
        insert_values(spark, target, [(4, "d", "99999999999.99")]).collect()


def test_create_table_as_replaces_rows_and_columns(spark):
    first = create_table_as(spark, "replaced_test", spark.createDataFrame([(1, "x")], "a int, b string"))
    assert first.count() == 1
    second = create_table_as(spark, "replaced_test", spark.createDataFrame([(2,), (2,)], "c long"))
    assert second.columns == ["c"] and second.count() == 2
