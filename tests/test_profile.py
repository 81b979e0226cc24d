from pyspark.sql import functions as F

from oplake.operators.profile import column_profile, column_profile_approx, storage_report
from oplake.sources.tables import TABLES, read_table, table_path
from tests.oracle import duck


def test_exact_profile_matches_duckdb(spark, data_dir):
    got = {r["column_name"]: tuple(r)[1:] for r in column_profile(read_table(spark, data_dir, "flights")).collect()}
    con = duck(data_dir)
    for col, (rows, nulls, distinct, lo, hi) in got.items():
        kind = con.execute(f"SELECT typeof({col}) FROM flights LIMIT 1").fetchone()[0]
        text = (f"strftime({{}} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')" if kind.startswith("TIMESTAMP")
                else "CAST({} AS VARCHAR)")
        want = con.execute(f"SELECT count(*), count(*) - count({col}), count(DISTINCT {col}), "
                           f"{text.format(f'min({col})')}, {text.format(f'max({col})')} FROM flights").fetchone()
        assert (rows, nulls, distinct, lo, hi) == tuple(want), col


def test_approximate_distinct_within_promise(spark, data_dir):
    for t in ("sales_changes", "flights", "lock_snapshots"):
        df = read_table(spark, data_dir, t)
        for r in column_profile_approx(df).collect():
            exact = df.select(r["column_name"]).filter(F.col(r["column_name"]).isNotNull()).distinct().count()
            if exact < 20:
                assert abs(r["approx_distinct"] - exact) <= 1
            else:
                assert abs(r["approx_distinct"] - exact) <= 0.05 * exact


def test_storage_report_totals(spark, data_dir):
    import os

    rep = {r["table_name"]: (r["bytes"], r["pretty"]) for r in
           storage_report(spark, {t: table_path(data_dir, t) for t in TABLES}, exclude="^goods").collect()}
    assert "goods" not in rep and "goods_changes" not in rep
    sizes = {t: os.path.getsize(table_path(data_dir, t)) for t in TABLES if not t.startswith("goods")}
    assert rep["total"][0] == sum(sizes.values())
    assert all(rep[t][0] == n for t, n in sizes.items())
