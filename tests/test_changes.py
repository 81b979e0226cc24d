from pyspark.sql import functions as F

from oplake.operators import changes as ch
from tests.changelog import SALES_LOG, SalesLog


def rows(df):
    return sorted((r["source"], r["sales_id"], r["sales_qty"]) for r in df.collect())


def test_as_of_reads_see_only_committed_versions(spark):
    log = SalesLog()
    log.commit(("I", None, (1, 1, 1)), ("I", None, (2, 1, 2)))        # version 1
    log.commit(("I", None, (3, 1, 3)))                                # version 2
    log.commit(("I", None, (9, 1, 9)), aborted=True)                  # aborted
    log.commit(("I", None, (4, 1, 4)))                                # version 4
    df = spark.createDataFrame(log.rows + log.rows[:1], SALES_LOG)    # one re-delivered row
    assert [r[1] for r in rows(ch.sales_as_of(df, {"s1": 1}))] == [1, 2]
    assert [r[1] for r in rows(ch.sales_as_of(df, {"s1": 2}))] == [1, 2, 3]
    assert [r[1] for r in rows(ch.sales_as_of(df))] == [1, 2, 3, 4]


def test_truncate_update_delete(spark):
    log = SalesLog()
    log.commit(("I", None, (1, 1, 1)), ("I", None, (2, 1, 2)))
    log.commit(("T", None, None))
    log.commit(("I", None, (3, 1, 3)), ("U", (3, 1, 3), (3, 1, 30)), ("I", None, (4, 1, 4)), ("D", (4, 1, 4), None))
    df = spark.createDataFrame(log.rows, SALES_LOG)
    assert rows(ch.sales_as_of(df)) == [("s1", 3, 30)]


def test_compaction_keeps_every_later_as_of_read(spark):
    log = SalesLog()
    log.commit(("I", None, (1, 1, 1)), ("I", None, (2, 1, 2)))
    log.commit(("U", (1, 1, 1), (1, 1, 5)), ("D", (2, 1, 2), None))
    log.commit(("T", None, None), ("I", None, (3, 1, 3)))
    log.commit(("I", None, (4, 1, 4)), ("U", (3, 1, 3), (3, 1, 6)))
    log.commit(("D", (4, 1, 4), None))
    df = spark.createDataFrame(log.rows, SALES_LOG)
    compacted = ch.compact(df, "sales_id", {"s1": 3})
    assert compacted.count() < df.count()
    for v in (3, 4, 5):
        assert rows(ch.sales_as_of(compacted, {"s1": v})) == rows(ch.sales_as_of(df, {"s1": v}))


def test_ingest_checks_quarantine_malformed_changes(spark):
    log = SalesLog()
    log.commit(("I", None, (1, 1, 1)), ("I", (1, 1, 1), (1, 1, 1)), ("U", (2, 1, 1), (3, 1, 1)), ("X", None, None))
    df = spark.createDataFrame(log.rows, SALES_LOG)
    conflicting = spark.createDataFrame([log.rows[0][:2] + (99,) + log.rows[0][3:]], SALES_LOG)
    good, bad = ch.split_changes(df.unionByName(conflicting), "sales_id")
    assert good.count() == 0
    reasons = {r["seq"]: set(r["reasons"]) for r in bad.collect()}
    assert reasons[1] == {"conflicting_copies"} and "insert_images" in reasons[2]
    assert "update_key_changed" in reasons[3] and "bad_op" in reasons[4]


def test_publish_carries_images_per_table(spark):
    log = SalesLog()
    log.commit(("I", None, (1, 1, 1)))
    log.commit(("D", (1, 1, 1), None), aborted=True)
    sales = spark.createDataFrame(log.rows, SALES_LOG)
    from tests.changelog import GOODS_LOG
    goods = spark.createDataFrame([], GOODS_LOG)
    feed = ch.publish({"sales": sales, "goods": goods}, ops=("I", "D"))
    got = feed.collect()
    assert len(got) == 1 and got[0]["table_name"] == "sales" and got[0]["goods_after"] is None
    assert got[0]["sales_after"]["sales_id"] == 1
    assert feed.filter(F.col("op") == "D").count() == 0
