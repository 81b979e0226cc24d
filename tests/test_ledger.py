import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from oplake.operators import ledger as lg

T = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
ACCOUNTS = "acc_no bigint, branch_id int, amount decimal(18,2)"
TRANSFERS = ("txn_id bigint, from_acc bigint, to_acc bigint, amount decimal(18,2), status string, ts timestamp, "
             "latency_ms double, server string, client_id int")


def transfers(spark):
    rows = [(1, 1, 2, Decimal(100), "committed", T, 1.0, "b", 1),
            (1, 1, 2, Decimal(100), "committed", T, 1.0, "b", 1),            # re-delivered
            (2, 2, 3, Decimal(200), "committed", T + dt.timedelta(hours=1), 1.0, "b", 1),
            (3, 3, 1, Decimal(300), "rolled back", T, 1.0, "b", 1),
            (4, 3, 3, Decimal(50), "committed", T, 1.0, "b", 1),              # same account
            (5, 2, 77, Decimal(5), "committed", T, 1.0, "b", 1),              # unknown account
            (6, 1, 2, Decimal(7), None, T, 1.0, "b", 1)]                      # in flight
    return spark.createDataFrame(rows, TRANSFERS)


def accounts(spark):
    return spark.createDataFrame([(1, 1, Decimal("1000.00")), (2, 1, Decimal("2000.00")),
                                  (3, 1, Decimal("3000.00")), (4, 1, None)], ACCOUNTS)


def test_posting_conserves_the_total(spark):
    out = {r["acc_no"]: (r["net_change"], r["new_amount"]) for r in lg.post(accounts(spark), transfers(spark)).collect()}
    assert out[1] == (Decimal("-100.00"), Decimal("900.00"))
    assert out[2] == (Decimal("-105.00"), Decimal("1895.00"))
    assert out[3] == (Decimal("200.00"), Decimal("3200.00"))
    assert out[4] == (Decimal("0.00"), None)
    assert sum(v[0] for v in out.values()) + Decimal(5) == 0


def test_balances_as_of_count_transfers(spark):
    t = F.lit(T + dt.timedelta(minutes=30))
    out = {r["acc_no"]: (r["balance"], r["transfers"]) for r in
           lg.balances_as_of(accounts(spark), transfers(spark), t).collect()}
    assert out[1] == (Decimal("900.00"), 1) and out[3] == (Decimal("3000.00"), 1) and out[2][1] == 2


def test_transfer_rules(spark):
    tagged = lg.transfer_checks(transfers(spark), accounts(spark))
    rules = {r["txn_id"]: set(r["rules"]) for r in tagged.collect()}
    assert rules[1] == set() and rules[4] == {"same_account"} and rules[5] == {"unknown_account"}
    assert rules[6] == set()
