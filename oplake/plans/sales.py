"""Jobs over the shop's goods, sales change feed and revenue mart.

Each job takes a session and the folder holding the tables and returns a
DataFrame. Jobs that maintain state write it under the session's work folder.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oplake.operators import changes as ch
from oplake.operators import mart as mt
from oplake.operators.constraints import failed_rules, references
from oplake.operators.snapshots import differences, store_snapshots, stored_state
from oplake.sources.catalog import create_table_as, replace_checked, save_version, write_parquet
from oplake.sources.tables import read_table
from oplake.session import new_work_dir
from oplake.streaming.replica import merge_states, partial_state


def _tables(spark, base, *names):
    return [read_table(spark, base, n) for n in names]


def sales_report(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per goods name from the current sales and the goods table's prices."""
    goods, sales_changes = _tables(spark, base, "goods", "sales_changes")
    return mt.sales_report_from_changes(goods, sales_changes)


def mart_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Create the mart from the current report, as table ``good_sum_mart``; it replaces any earlier one."""
    return create_table_as(spark, "good_sum_mart", mt.mart_backfill(sales_report(spark, base)))


def _apply(spark, base, ops):
    goods, sales_changes = _tables(spark, base, "goods", "sales_changes")
    mart, rejects = mt.apply_fixed_prices(goods, sales_changes, ops)
    write_parquet(rejects, new_work_dir(spark, "mart_rejects"))
    return save_version(spark, mart, "good_sum_mart")


def mart_on_insert(spark: SparkSession, base: str) -> DataFrame:
    """Mart from empty after the inserted sales only."""
    return _apply(spark, base, ("I",))


def mart_on_delete(spark: SparkSession, base: str) -> DataFrame:
    """Mart after the inserts and then the deletes; rows stay even at zero."""
    return _apply(spark, base, ("I", "D"))


def mart_on_update(spark: SparkSession, base: str) -> DataFrame:
    """Mart after the inserts and then the updates, valued at the old good."""
    return _apply(spark, base, ("I", "U"))


def mart_apply(spark: SparkSession, base: str) -> DataFrame:
    """Mart from empty after one batch holding every kind of change at fixed prices."""
    return _apply(spark, base, ("I", "U", "D"))


def mart_price_history(spark: SparkSession, base: str) -> DataFrame:
    """Each committed sales change valued at the price in force at its commit time."""
    goods, goods_changes, sales_changes = _tables(spark, base, "goods", "goods_changes", "sales_changes")
    return mt.price_history(goods, goods_changes, sales_changes).drop("ts")


def mart_as_streamed(goods: DataFrame, goods_changes: DataFrame, sales_changes: DataFrame):
    """The mart the change stream arrives at, computed over the whole log in one batch."""
    valued = mt.price_history(goods, goods_changes, sales_changes)
    deltas, rejects = mt.batch_deltas(valued, mt.goods_names(goods, goods_changes))
    return mt.merge_mart(mt.empty_mart(goods.sparkSession), deltas), rejects


def latest_goods(goods_changes: DataFrame) -> DataFrame:
    """The last committed change of each good by (ts, seq), as ``goods_id`` and ``last``."""
    rows = (ch.committed(goods_changes, dedupe=False).filter(F.col("op").isin("I", "U", "D"))
            .withColumn("goods_id", ch.row_key("goods_id")).filter(F.col("goods_id").isNotNull()))
    return rows.groupBy("goods_id").agg(
        F.max_by(F.struct("ts", "seq", "op", "after"), F.struct("ts", "seq")).alias("last"))


def goods_after(goods: DataFrame, latest: DataFrame) -> DataFrame:
    """Goods with their last changes applied; deletes remove a good."""
    joined = goods.join(latest, "goods_id", "full")
    op = F.col("last.op")
    return (joined.filter(op.isNull() | (op != "D"))
            .select("goods_id",
                    F.when(op.isNull(), F.col("good_name")).otherwise(F.col("last.after.good_name")).alias("good_name"),
                    F.when(op.isNull(), F.col("good_price")).otherwise(F.col("last.after.good_price"))
                    .alias("good_price")))


def current_goods(goods: DataFrame, goods_changes: DataFrame) -> DataFrame:
    """Goods after the catalog feed: latest change per good by (ts, seq); deletes remove it."""
    return goods_after(goods, latest_goods(goods_changes))


def mart_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Drift per goods name between the streamed mart and a fresh report at current prices."""
    goods, goods_changes, sales_changes = _tables(spark, base, "goods", "goods_changes", "sales_changes")
    mart, _ = mart_as_streamed(goods, goods_changes, sales_changes)
    report = mt.sales_report_from_changes(current_goods(goods, goods_changes), sales_changes)
    return mt.reconcile(mart, report)


def goods_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Goods table brought up to date from the catalog feed, written as a new version."""
    goods, goods_changes = _tables(spark, base, "goods", "goods_changes")
    return save_version(spark, current_goods(goods, goods_changes), "goods")


def goods_with_sales(spark: SparkSession, base: str) -> DataFrame:
    """Goods with at least one current sale (a semi join: each good once)."""
    goods, sales_changes = _tables(spark, base, "goods", "sales_changes")
    sold = ch.current_sales(sales_changes, ["good_id"]).select(F.col("good_id").alias("goods_id")).distinct()
    return goods.join(sold, "goods_id", "left_semi")


def snapshot_as_of(spark: SparkSession, base: str, versions="latest") -> DataFrame:
    """Committed sales table at a version per source, or at the latest."""
    (sales_changes,) = _tables(spark, base, "sales_changes")
    return ch.sales_as_of(sales_changes, versions)


def sales_version_diff(spark: SparkSession, base: str, v1: dict[str, int] | None = None,
                       v2: dict[str, int] | None = None, slices: int = 8) -> DataFrame:
    """What changed in the sales table between two versions per source: rows added, removed and changed.

    By default from half of each source's highest version to the highest. Both states are read from stored
    snapshots, ``slices`` of them over the log.
    """
    (sales_changes,) = _tables(spark, base, "sales_changes")
    # One row per publisher.
    highest = {r["source"]: r["v"] for r in ch.committed(sales_changes, dedupe=False).groupBy("source")
               .agg(F.max("version").alias("v")).collect()}
    v2 = v2 or highest
    v1 = v1 or {source: v // 2 for source, v in highest.items()}
    every = max(highest.values(), default=0) // slices + 1
    root = new_work_dir(spark, "sales_snapshots")
    store_snapshots(sales_changes, "sales_id", root, every)
    old, new = (stored_state(spark, root, sales_changes.schema, every, "sales_id", ch.SALES_FIELDS, v) for v in (v1, v2))
    return differences(old, new, ["source", "sales_id"], ch.SALES_FIELDS)


def sales_strict_apply(spark: SparkSession, base: str) -> DataFrame:
    """The sales table when a transaction with one bad row is refused whole.

    Refused changes are written aside with the rules that their transaction broke. The table is published
    only after a last count during its write finds no row that breaks a rule.
    """
    goods, sales_changes = _tables(spark, base, "goods", "sales_changes")
    accepted, refused = split_transactions(ch.committed(sales_changes), goods)
    write_parquet(refused, new_work_dir(spark, "sales_refused"))
    rows = references(merge_states(partial_state(accepted)), ["good_id"], goods, "goods_id", "_unknown_good")
    return replace_checked(spark, "sales_strict", rows, sales_rules(F.col), ["_unknown_good"])


def sales_rules(field) -> list[tuple[str, Column]]:
    """The rules of a sales row, each TRUE when broken. ``field`` gives a column of the row by name."""
    return [("good_fk", F.col("_unknown_good")), ("qty_positive", field("sales_qty") <= 0),
            ("not_null", field("sales_id").isNull())]


def split_transactions(changes: DataFrame, goods: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Changes of transactions that break no rule, and the others with the ``rules`` their transaction broke.

    A transaction is a (source, txn_id). Inserts and updates are checked by their after image.
    """
    checked = references(changes.withColumn("_good", F.col("after.good_id")), ["_good"], goods, "goods_id", "_unknown_good")
    rules = failed_rules(sales_rules(lambda name: F.col(f"after.{name}")))
    broken = (checked.filter(F.col("op").isin("I", "U")).select("source", "txn_id", F.explode(rules).alias("rule"))
              .groupBy("source", "txn_id").agg(F.sort_array(F.collect_set("rule")).alias("rules")))
    broken = save_version(changes.sparkSession, broken, "refused_transactions")
    return (changes.join(broken, ["source", "txn_id"], "left_anti"),
            changes.join(broken, ["source", "txn_id"]).select(*changes.columns, "rules"))


# Reference SQL (DuckDB dialect, tables registered under their names) stating what the jobs return.

CURRENT_SALES_SQL = """
committed_changes AS (
    SELECT * FROM sales_changes WHERE version IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, seq) = 1),
truncate_cut AS (
    SELECT source, max(seq) AS cut FROM committed_changes WHERE op = 'T' GROUP BY source),
visible AS (
    SELECT c.* FROM committed_changes c LEFT JOIN truncate_cut t USING (source)
    WHERE t.cut IS NULL OR c.seq >= t.cut),
last_change AS (
    SELECT *, coalesce(after.sales_id, before.sales_id) AS key FROM visible
    WHERE op IN ('I', 'U', 'D') AND coalesce(after.sales_id, before.sales_id) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, key ORDER BY seq DESC) = 1),
current_sales AS (
    SELECT source, key AS sales_id, after.good_id AS good_id, after.sales_time AS sales_time,
           after.sales_qty AS sales_qty
    FROM last_change WHERE op <> 'D')
"""

SNAPSHOT_LATEST_SQL = f"WITH {CURRENT_SALES_SQL} SELECT * FROM current_sales"

SALES_REPORT_SQL = f"""WITH {CURRENT_SALES_SQL}
SELECT g.good_name, CAST(sum(g.good_price * s.sales_qty) AS DECIMAL(33,2)) AS sum_sale
FROM current_sales s JOIN goods g ON s.good_id = g.goods_id GROUP BY g.good_name"""

MART_BACKFILL_SQL = f"""SELECT good_name, CAST(sum_sale AS DECIMAL(16,2)) AS sum_sale
FROM ({SALES_REPORT_SQL}) WHERE sum_sale IS NOT NULL"""

GOODS_WITH_SALES_SQL = f"""WITH {CURRENT_SALES_SQL}
SELECT * FROM goods WHERE goods_id IN (SELECT good_id FROM current_sales)"""


def mart_apply_sql(ops: str) -> str:
    """Mart from empty after the committed changes of the given ops (a SQL list such as 'I', 'D')."""
    return f"""
WITH committed_changes AS (
    SELECT * FROM sales_changes WHERE version IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, seq) = 1),
deltas AS (
    SELECT op,
           CASE WHEN op = 'I' THEN after.good_id ELSE before.good_id END AS good_id,
           CASE WHEN op = 'I' THEN after.sales_qty WHEN op = 'D' THEN -before.sales_qty
                ELSE after.sales_qty - before.sales_qty END AS qty
    FROM committed_changes WHERE op IN ({ops}))
SELECT g.good_name, CAST(sum(g.good_price * d.qty) AS DECIMAL(16,2)) AS sum_sale
FROM deltas d JOIN goods g ON d.good_id = g.goods_id
WHERE d.qty IS NOT NULL AND g.good_price IS NOT NULL
GROUP BY g.good_name HAVING bool_or(d.op = 'I')"""


MART_ON_INSERT_SQL = mart_apply_sql("'I'")
MART_ON_DELETE_SQL = mart_apply_sql("'I', 'D'")
MART_ON_UPDATE_SQL = mart_apply_sql("'I', 'U'")
MART_APPLY_SQL = mart_apply_sql("'I', 'U', 'D'")

GOODS_UPSERT_SQL = """
WITH committed_changes AS (
    SELECT * FROM goods_changes WHERE version IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, seq) = 1),
latest AS (
    SELECT *, coalesce(after.goods_id, before.goods_id) AS key FROM committed_changes
    WHERE op IN ('I', 'U', 'D') AND coalesce(after.goods_id, before.goods_id) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY ts DESC, seq DESC) = 1)
SELECT coalesce(g.goods_id, l.key) AS goods_id,
       CASE WHEN l.op IS NULL THEN g.good_name ELSE l.after.good_name END AS good_name,
       CASE WHEN l.op IS NULL THEN g.good_price ELSE l.after.good_price END AS good_price
FROM goods g FULL JOIN latest l ON g.goods_id = l.key
WHERE l.op IS NULL OR l.op <> 'D'"""

MART_PRICE_HISTORY_SQL = """
WITH committed_changes AS (
    SELECT * FROM sales_changes WHERE version IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, seq) = 1),
d AS (
    SELECT source, seq, op, coalesce(after.sales_id, before.sales_id) AS sales_id,
           CASE WHEN op = 'I' THEN after.good_id ELSE before.good_id END AS good_id,
           CASE WHEN op = 'I' THEN after.sales_qty WHEN op = 'D' THEN -before.sales_qty
                ELSE after.sales_qty - before.sales_qty END AS qty, ts
    FROM committed_changes WHERE op IN ('I', 'U', 'D')),
price_changes AS (
    SELECT after.goods_id AS goods_id, ts, arg_max(after.good_price, seq) AS price
    FROM goods_changes
    WHERE version IS NOT NULL AND op IN ('I', 'U') AND after.good_price IS NOT NULL
    GROUP BY 1, 2)
SELECT d.source, d.seq, d.op, d.sales_id, d.good_id, coalesce(p.price, g.good_price) AS price,
       CAST(coalesce(p.price, g.good_price) * d.qty AS DECIMAL(24,2)) AS delta
FROM d ASOF LEFT JOIN price_changes p ON d.good_id = p.goods_id AND d.ts >= p.ts
LEFT JOIN goods g ON d.good_id = g.goods_id"""
