"""The bank ledger: posting transfers to accounts and balances as of an instant.

A transfer becomes two signed legs (source -amount, target +amount) that are
summed per account with a partial aggregate before the join with accounts, so
a clearing account that receives a large share of transfers is combined on
the map side instead of landing in one task.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oplake.operators.constraints import any_null, failed_rules, key_count, references

TRANSFER_STATUSES = ["committed", "rolled back"]


def committed_transfers(transfers: DataFrame, until: Column | None = None) -> DataFrame:
    """Committed transfers with an amount, each txn_id once (repeats are re-deliveries)."""
    t = transfers.filter((F.col("status") == "committed") & F.col("amount").isNotNull())
    if until is not None:
        t = t.filter(F.col("ts") <= until)
    return t.dropDuplicates(["txn_id"])


def legs(transfers: DataFrame, merge_self: bool = True) -> DataFrame:
    """(txn_id, leg, acc_no, amount) legs, leg 0 the source and 1 the target.

    With ``merge_self`` a self-transfer gives one leg of zero.
    """
    same = F.col("from_acc") == F.col("to_acc")
    two = F.array(F.struct(F.col("from_acc").alias("acc_no"), (-F.col("amount")).alias("amount")),
                  F.struct(F.col("to_acc").alias("acc_no"), F.col("amount").alias("amount")))
    one = F.array(F.struct(F.col("from_acc").alias("acc_no"), (F.col("amount") * 0).alias("amount")))
    chosen = F.when(same, one).otherwise(two) if merge_self else two
    return transfers.select("txn_id", F.posexplode(chosen).alias("leg", "_leg")).select(
        "txn_id", "leg", "_leg.acc_no", "_leg.amount")


def net_changes(transfers: DataFrame, merge_self: bool = True) -> DataFrame:
    """(acc_no, net_change decimal(28,2), postings) over the given transfers."""
    return legs(transfers, merge_self).groupBy("acc_no").agg(
        F.sum("amount").cast("decimal(28,2)").alias("net_change"), F.count(F.lit(1)).alias("postings"))


def post(accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """New balances: one row per account with old amount, net change and new amount."""
    net = net_changes(committed_transfers(transfers))
    return accounts.join(net, "acc_no", "left").select(
        "acc_no", "amount",
        F.coalesce("net_change", F.lit(0).cast("decimal(28,2)")).alias("net_change"),
        (F.col("amount") + F.coalesce("net_change", F.lit(0).cast("decimal(28,2)"))).cast("decimal(29,2)")
        .alias("new_amount"))


def balances_as_of(accounts: DataFrame, transfers: DataFrame, t: Column) -> DataFrame:
    net = net_changes(committed_transfers(transfers, until=t))
    return accounts.join(net, "acc_no", "left").select(
        "acc_no",
        (F.col("amount") + F.coalesce("net_change", F.lit(0).cast("decimal(28,2)"))).cast("decimal(29,2)")
        .alias("balance"),
        F.coalesce("postings", F.lit(0)).cast("long").alias("transfers"))


def transfer_checks(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transfers (exact repeats once) tagged with the ``rules`` they break."""
    t = transfers.dropDuplicates()
    t = references(t, ["from_acc", "to_acc"], accounts, "acc_no", "_unknown_acc")
    checks = [
        ("not_null", any_null(["txn_id", "from_acc", "to_acc", "amount", "ts"])),
        ("amount_positive", F.col("amount") <= 0),
        ("same_account", F.col("from_acc") == F.col("to_acc")),
        ("unknown_account", F.col("_unknown_acc")),
        ("status_value", F.col("status").isNotNull() & ~F.col("status").isin(*TRANSFER_STATUSES)),
        ("conflicting_rows", key_count(["txn_id"]) > 1),
    ]
    return t.withColumn("rules", failed_rules(checks)).drop("_unknown_acc")
