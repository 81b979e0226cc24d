"""Jobs over the bank ledger: posting transfers and balances as of an instant."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oplake.operators import ledger as lg
from oplake.sources.catalog import save_version
from oplake.sources.tables import read_table

EXTRACT_INSTANT = "2024-09-17 12:00:00+00:00"  # when the extracts were taken


def post_transfers(spark: SparkSession, base: str) -> DataFrame:
    """Post both legs of every committed transfer; the result is written as a new accounts version."""
    accounts, transfers = read_table(spark, base, "accounts"), read_table(spark, base, "transfers")
    return save_version(spark, lg.post(accounts, transfers), "accounts")


def account_balances_as_of(spark: SparkSession, base: str, t: str = EXTRACT_INSTANT) -> DataFrame:
    accounts, transfers = read_table(spark, base, "accounts"), read_table(spark, base, "transfers")
    return lg.balances_as_of(accounts, transfers, F.to_timestamp(F.lit(t), "yyyy-MM-dd HH:mm:ssXXX"))


def limit_rows(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """Any n rows of the transfer log, for a quick look."""
    return read_table(spark, base, "transfers").select(
        "txn_id", "from_acc", "to_acc", "amount", "status", "ts").limit(n)


# Reference SQL (DuckDB dialect).

_LEGS_SQL = """WITH t AS (SELECT * FROM transfers WHERE status = 'committed' AND amount IS NOT NULL {until}
                QUALIFY row_number() OVER (PARTITION BY txn_id) = 1),
legs AS (SELECT from_acc AS acc_no, CASE WHEN from_acc = to_acc THEN 0 ELSE -amount END AS amount FROM t
         UNION ALL SELECT to_acc, amount FROM t WHERE from_acc <> to_acc),
net AS (SELECT acc_no, sum(amount) AS net_change, count(*) AS postings FROM legs GROUP BY acc_no)"""

POST_TRANSFERS_SQL = _LEGS_SQL.format(until="") + """
SELECT a.acc_no, a.amount, CAST(coalesce(n.net_change, 0) AS DECIMAL(28,2)) AS net_change,
       CAST(a.amount + coalesce(n.net_change, 0) AS DECIMAL(29,2)) AS new_amount
FROM accounts a LEFT JOIN net n USING (acc_no)"""

ACCOUNT_BALANCES_AS_OF_SQL = _LEGS_SQL.format(until="AND ts <= TIMESTAMPTZ '2024-09-17 12:00:00+00'") + """
SELECT a.acc_no, CAST(a.amount + coalesce(n.net_change, 0) AS DECIMAL(29,2)) AS balance,
       coalesce(n.postings, 0) AS transfers
FROM accounts a LEFT JOIN net n USING (acc_no)"""
