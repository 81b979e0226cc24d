"""Strict writes, keyless replicas and site exchange; second calls resume where the first ended."""
import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from oplake.operators import changes as ch
from oplake.operators.keyless import keyless_state
from oplake.plans import replication as re
from oplake.plans import sales, streams
from oplake.sources.catalog import RuleViolation, create_table_as, replace_checked
from oplake.sources.tables import SCHEMAS
from tests.changelog import GOODS, GOODS_LOG, SALES_LOG, T0, SalesLog


def multiset(df):
    return Counter(map(str, df.select(*sorted(df.columns)).collect()))


def stage(spark, base, name, rows, schema):
    """Add one file to a table that is stored as a folder."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{base}/{name}.parquet")


def made_up_sales():
    log = SalesLog("s1")
    log.commit(("I", None, (1, 1, 5)), ("I", None, (2, 2, 5))).commit(("U", (1, 1, 5), (1, 1, 7)))
    log.commit(("I", None, (3, 1, 5)), ("D", (2, 2, 5), None)).commit(("I", None, (4, 9, 1)), aborted=True)
    return log.commit(("I", None, (5, 1, 7)), ("U", (9, 9, 9), (9, 9, 8))).rows


def goods_change(seq, op, before, after):
    return ("cat", op, seq, seq, seq, T0 + dt.timedelta(minutes=seq), before, after)


@pytest.fixture()
def folder(spark, scratch):
    stage(spark, scratch, "goods", [(1, "tea", Decimal("2.00")), (2, "jam", Decimal("3.00"))], GOODS)
    rows = made_up_sales()
    stage(spark, scratch, "sales_changes", rows[:4] + rows[:2], SALES_LOG)
    stage(spark, scratch, "goods_changes", [goods_change(1, "U", (1, "tea", Decimal(2)), (1, "tea", Decimal(4)))], GOODS_LOG)
    return scratch


def add_files(spark, folder):
    stage(spark, folder, "sales_changes", made_up_sales()[3:], SALES_LOG)
    stage(spark, folder, "goods_changes", [goods_change(2, "D", (2, "jam", Decimal(3)), None),
                                           goods_change(3, "I", None, (3, "oil", Decimal(9)))], GOODS_LOG)


def test_sites_hold_equal_tables_before_and_after_a_restart(spark, folder):
    for _ in range(2):
        held = re.cdc_site_exchange(spark, folder, f"{folder}/state").cache()
        shop, catalog = (held.filter(F.col("site") == site).drop("site") for site in ("shop", "catalog"))
        assert multiset(shop) == multiset(catalog) and shop.count() > 0
        add_files(spark, folder)
    changes = spark.read.schema(SCHEMAS["sales_changes"]).parquet(f"{folder}/sales_changes.parquet")
    feed = re.tagged(changes, "shop")
    assert re.changes_for("shop", feed).count() == 0 and re.changes_for("catalog", feed).count() == changes.count()


def test_streams_resume_in_their_state_folder(spark, folder):
    def results(state):
        return {
            "keyless": re.cdc_keyless_replica(spark, folder, state and f"{state}/keyless"),
            "fan_in": streams.cdc_fan_in(spark, folder, state=state and f"{state}/fan_in"),
            "snapshot": streams.cdc_subscribe_snapshot(spark, folder, state=state and f"{state}/snapshot"),
            "mart": streams.mart_stream(spark, folder, state=state and f"{state}/mart")}

    results(f"{folder}/state")
    add_files(spark, folder)
    resumed, again, fresh = results(f"{folder}/state"), results(f"{folder}/state"), results(None)
    for name, want in fresh.items():
        assert multiset(resumed[name]) == multiset(want) == multiset(again[name]), name
    changes = spark.createDataFrame(made_up_sales(), SALES_LOG)
    assert multiset(fresh["fan_in"]) == multiset(ch.current_sales(changes))
    want = keyless_state(changes, ["good_id", "sales_time", "sales_qty"])
    assert multiset(fresh["keyless"]) == multiset(want)
    assert Counter((r["good_id"], r["sales_qty"]) for r in want.collect()) == {(1, 7): 2, (1, 5): 1}


def test_one_bad_row_refuses_its_whole_transaction(spark, folder):
    log = SalesLog("s1")
    log.commit(("I", None, (1, 1, 5)), ("I", None, (2, None, None)))
    log.commit(("D", (1, 1, 5), None), ("I", None, (3, 7, 1)))  # no good 7
    log.commit(("I", None, (4, 1, 0))).commit(("T", None, None), ("I", None, (None, 1, 1)))
    log.commit(("U", (1, 1, 5), (1, 2, 6)), ("U", (8, 1, 5), (8, 1, 6)))
    changes = spark.createDataFrame(log.rows, SALES_LOG)
    accepted, refused = sales.split_transactions(changes, spark.read.parquet(f"{folder}/goods.parquet"))
    assert {(r["txn_id"], *r["rules"]) for r in refused.collect()} == {(2, "good_fk"), (3, "qty_positive"), (4, "not_null")}
    assert accepted.count() == 4 and refused.count() == 5
    changes.write.parquet(f"{folder}/strict/sales_changes.parquet")
    spark.read.parquet(f"{folder}/goods.parquet").write.parquet(f"{folder}/strict/goods.parquet")
    got = sales.sales_strict_apply(spark, f"{folder}/strict")
    assert got.columns == ["source", "sales_id", "good_id", "sales_time", "sales_qty"]
    assert sorted((r["sales_id"], r["good_id"], r["sales_qty"]) for r in got.collect()) == [(1, 2, 6), (2, None, None)]


def test_a_refused_or_failing_write_leaves_the_old_table(spark):
    rule = [("positive", F.col("id") < 0)]
    replace_checked(spark, "checked_ids", spark.range(5), rule)
    with pytest.raises(RuleViolation, match="positive"):
        replace_checked(spark, "checked_ids", spark.range(-1, 9), rule)
    assert spark.table("checked_ids").count() == 5
    with pytest.raises(Exception, match="no such thing"):
        create_table_as(spark, "checked_ids", spark.range(3).select(F.raise_error(F.lit("no such thing")).alias("id")))
    assert spark.table("checked_ids").count() == 5
    assert create_table_as(spark, "checked_ids", spark.range(3)).count() == 3


def test_a_second_run_appends_only_new_changes_and_replaces_the_mart(spark, folder):
    from oplake.plans import changes

    for _ in range(2):
        feed = changes.cdc_publish(spark, folder, path=f"{folder}/feed")
        log = changes.change_log_ingest(spark, folder, log=f"{folder}/log")
        assert feed.count() == feed.dropDuplicates(["table_name", "source", "seq"]).count()
        assert log.count() == log.dropDuplicates(["source", "seq"]).count()
        mart = sales.mart_backfill(spark, folder)
        assert multiset(mart) == multiset(spark.table("good_sum_mart"))
        add_files(spark, folder)
    assert feed.filter("table_name = 'goods'").count() == 3
