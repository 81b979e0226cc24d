import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from oplake.operators import mart as mt
from tests.changelog import GOODS, GOODS_LOG, SALES_LOG, SalesLog

MATCHES, CAR, MILK = "matches", "car", "milk"


def goods(spark, matches_price="0.50"):
    return spark.createDataFrame([(1, MATCHES, Decimal(matches_price)), (2, CAR, Decimal("185000000.01")),
                                  (3, MILK, Decimal("12.50"))], GOODS)


def as_dict(df):
    return {r["good_name"]: r["sum_sale"] for r in df.collect()}


def golden_log():
    """The eight steps of the revenue-mart walkthrough as one change log."""
    log = SalesLog()
    log.commit(("I", None, (1, 1, 10)), ("I", None, (2, 1, 1)), ("I", None, (3, 1, 120)), ("I", None, (4, 2, 1)))
    steps = [log.seq]
    log.commit(("I", None, (5, 1, 5)))
    steps.append(log.seq)
    log.commit(("I", None, (6, 1, 1)), ("I", None, (7, 3, 1)), ("I", None, (8, 3, 2)))
    steps.append(log.seq)
    log.commit(("D", (6, 1, 1), None), ("D", (7, 3, 1), None), ("D", (8, 3, 2), None))
    steps.append(log.seq)
    log.commit(("I", None, (9, 1, 1)), ("I", None, (10, 3, 1)), ("I", None, (11, 3, 2)))
    steps.append(log.seq)
    log.commit(("U", (11, 3, 2), (11, 3, 5)))
    steps.append(log.seq)
    log.commit(("U", (5, 1, 5), (5, 1, 2)))
    steps.append(log.seq)
    return log, steps


EXPECTED = [
    {MATCHES: Decimal("65.50"), CAR: Decimal("185000000.01")},
    {MATCHES: Decimal("68.00"), CAR: Decimal("185000000.01")},
    {MATCHES: Decimal("68.50"), CAR: Decimal("185000000.01"), MILK: Decimal("37.50")},
    {MATCHES: Decimal("68.00"), CAR: Decimal("185000000.01"), MILK: Decimal("0.00")},
    {MATCHES: Decimal("68.50"), CAR: Decimal("185000000.01"), MILK: Decimal("37.50")},
    {MATCHES: Decimal("68.50"), CAR: Decimal("185000000.01"), MILK: Decimal("75.00")},
    {MATCHES: Decimal("67.00"), CAR: Decimal("185000000.01"), MILK: Decimal("75.00")},
]


def test_mart_after_each_step_step_by_step_and_as_one_batch(spark):
    log, steps = golden_log()
    changes = spark.createDataFrame(log.rows, SALES_LOG)
    g = goods(spark)
    mart = mt.empty_mart(spark)
    prev = 0
    for seq, expected in zip(steps, EXPECTED):
        batch = changes.filter((F.col("seq") > prev) & (F.col("seq") <= seq))
        valued = mt.price_history(g, spark.createDataFrame([], GOODS_LOG), batch)
        deltas, rejects = mt.batch_deltas(valued, g.select("goods_id", "good_name"))
        mart = spark.createDataFrame(mt.merge_mart(mart, deltas).collect(), mart.schema)
        assert as_dict(mart) == expected
        assert rejects.count() == 0
        prev = seq
    whole, _ = mt.apply_fixed_prices(g, changes)
    assert as_dict(whole) == EXPECTED[-1]


def test_report_drops_refunded_names_and_follows_price(spark):
    log, steps = golden_log()
    changes = spark.createDataFrame(log.rows, SALES_LOG)
    upto3 = changes.filter(F.col("seq") <= steps[3])
    assert as_dict(mt.sales_report_from_changes(goods(spark), upto3)) == {k: v for k, v in EXPECTED[3].items()
                                                                          if k != MILK}
    report7 = as_dict(mt.sales_report_from_changes(goods(spark, "3.50"), changes))
    assert report7[MATCHES] == Decimal("469.00")


def test_refund_after_price_rise_uses_price_in_force(spark):
    log, steps = golden_log()
    price_ts = log.ts_now() + dt.timedelta(seconds=30)
    log.commit(("D", (3, 1, 120), None))
    changes = spark.createDataFrame(log.rows, SALES_LOG)
    catalog = spark.createDataFrame([("shop", "U", 1, 1, 1, price_ts, (1, MATCHES, Decimal("0.50")),
                                      (1, MATCHES, Decimal("3.50")))], GOODS_LOG)
    g = goods(spark)
    valued = mt.price_history(g, catalog, changes)
    prices = {r["seq"]: r["price"] for r in valued.collect()}
    assert prices[1] == Decimal("0.50") and prices[log.seq] == Decimal("3.50")
    deltas, _ = mt.batch_deltas(valued, g.select("goods_id", "good_name"))
    assert as_dict(mt.merge_mart(mt.empty_mart(spark), deltas))[MATCHES] == Decimal("-353.00")
    mart, _ = mt.apply_fixed_prices(g, changes)
    assert as_dict(mt.reconcile(mart, mt.sales_report_from_changes(g, changes)).select(
        "good_name", F.col("drift").alias("sum_sale")))[MILK] == Decimal("0.00")


def test_null_quantity_and_unknown_good_are_rejected_or_ignored(spark):
    log = SalesLog()
    log.commit(("I", None, (1, 1, None)), ("I", None, (2, 99, 4)), ("I", None, (3, None, 4)), ("I", None, (4, 1, 2)))
    changes = spark.createDataFrame(log.rows, SALES_LOG)
    mart, rejects = mt.apply_fixed_prices(goods(spark), changes)
    assert as_dict(mart) == {MATCHES: Decimal("1.00")}
    assert [r["sales_id"] for r in rejects.collect()] == [1]
