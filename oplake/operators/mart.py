"""Revenue report and the incrementally kept revenue mart.

The mart holds one row per goods *name* (names are not unique, so goods that
share a name merge) with ``sum_sale decimal(16,2)``. Three row triggers keep
it current in the source database; here a batch of changes becomes signed
deltas that are pre-aggregated per good before any join, so a best-selling
good does not concentrate rows in one task:

- insert: + price x new quantity on the new good's name; creates the name's row
- delete: - price x old quantity on the old good's name
- update: + price x (new - old quantity) on the *old* good's name

Only an insert creates a row, so each name carries a ``has_insert`` flag next
to its summed delta: an insert and its refund in one batch still leave a 0.00
row. A NULL or unknown good does nothing; a NULL quantity or price on a known
good rejects the change.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oplake.operators.changes import committed, current_sales
from oplake.operators.relational import as_of_join

MART_TYPE = "decimal(16,2)"


def strict_cast(col, to: str, what: str):
    """Cast that fails the job, instead of giving NULL, when a value does not fit."""
    return F.when(col.isNull(), F.lit(None).cast(to)).when(
        col.try_cast(to).isNull(), F.raise_error(F.lit(f"{what}: value does not fit {to}")).cast(to)
    ).otherwise(col.cast(to))


def sales_report(goods: DataFrame, sales: DataFrame) -> DataFrame:
    """Revenue per goods name from a sales table: sum of price x quantity, merged by name.

    Quantities are summed per good first (a partial aggregate), then priced, so
    the product sum equals summing every sale's product; products with a NULL
    factor are skipped and a name whose products are all NULL gets NULL.
    """
    per_good = (sales.filter(F.col("good_id").isNotNull())
                .groupBy("good_id").agg(F.sum("sales_qty").alias("qty")))
    priced = per_good.join(goods, per_good.good_id == goods.goods_id)
    return (priced.groupBy("good_name")
            .agg(F.sum(F.col("good_price") * F.col("qty")).cast("decimal(33,2)").alias("sum_sale")))


def sales_report_from_changes(goods: DataFrame, sales_changes: DataFrame) -> DataFrame:
    return sales_report(goods, current_sales(sales_changes, ["good_id", "sales_qty"]))


def mart_backfill(report: DataFrame) -> DataFrame:
    """Starting mart: the report's non-NULL rows as decimal(16,2); overflow fails the job."""
    return (report.filter(F.col("sum_sale").isNotNull())
            .select("good_name", strict_cast(F.col("sum_sale"), MART_TYPE, "mart").alias("sum_sale")))


def row_deltas(changes: DataFrame, ops=("I", "U", "D")) -> DataFrame:
    """Committed row changes as (source, seq, op, sales_id, good_id, qty_delta, ts).

    ``good_id`` is the new good for inserts and the old good otherwise;
    ``qty_delta`` is signed and NULL when a needed quantity is NULL.
    """
    op = F.col("op")
    qty = (F.when(op == "I", F.col("after.sales_qty"))
           .when(op == "D", -F.col("before.sales_qty"))
           .otherwise(F.col("after.sales_qty") - F.col("before.sales_qty")))
    return (committed(changes).filter(op.isin(*ops))
            .select("source", "seq", "op", "ts",
                    F.coalesce(F.col("after.sales_id"), F.col("before.sales_id")).alias("sales_id"),
                    F.when(op == "I", F.col("after.good_id")).otherwise(F.col("before.good_id")).alias("good_id"),
                    qty.cast("long").alias("qty_delta")))


def apply_fixed_prices(goods: DataFrame, changes: DataFrame, ops=("I", "U", "D")):
    """Mart rows from an empty mart after one batch of changes at the goods table's prices.

    Returns (mart, rejects). Deltas are summed per good before the join with
    goods, so the join sees one row per good.
    """
    d = row_deltas(changes, ops).filter(F.col("good_id").isNotNull())
    per_good = d.groupBy("good_id").agg(
        F.sum("qty_delta").alias("qty"),
        F.max(F.when(F.col("qty_delta").isNotNull(), F.col("op") == "I")).alias("has_insert"),
        F.count("qty_delta").alias("valid"))
    priced = (per_good.join(goods, per_good.good_id == goods.goods_id)
              .filter(F.col("good_price").isNotNull() & (F.col("valid") > 0)))
    mart = (priced.groupBy("good_name")
            .agg(F.sum(F.col("good_price") * F.col("qty")).alias("s"), F.max("has_insert").alias("ins"))
            .filter(F.col("ins"))
            .select("good_name", strict_cast(F.col("s"), MART_TYPE, "mart").alias("sum_sale")))
    known = goods.select(F.col("goods_id").alias("good_id"))
    null_price = goods.filter(F.col("good_price").isNull()).select(F.col("goods_id").alias("good_id"))
    rejects = (d.filter(F.col("qty_delta").isNull()).join(known, "good_id", "left_semi")
               .withColumn("reason", F.lit("null_quantity"))
               .unionByName(d.filter(F.col("qty_delta").isNotNull()).join(null_price, "good_id", "left_semi")
                            .withColumn("reason", F.lit("null_price"))))
    return mart, rejects


def merge_state(state: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add per-name deltas (good_name, delta, has_insert) to the kept state of a mart.

    The state (good_name, sum_sale, has_insert) also holds names without an
    insert so far, since deletes and updates may arrive before it.
    """
    joined = state.withColumnRenamed("has_insert", "_had").join(deltas, "good_name", "full")
    total = F.coalesce(F.col("sum_sale"), F.lit(0).cast(MART_TYPE)) + F.coalesce(F.col("delta"), F.lit(0))
    return joined.select("good_name", strict_cast(total, MART_TYPE, "mart").alias("sum_sale"),
                         (F.coalesce("_had", F.lit(False)) | F.coalesce("has_insert", F.lit(False))).alias("has_insert"))


def visible(state: DataFrame) -> DataFrame:
    """The mart rows of a state: names that an insert touched."""
    return state.filter("has_insert").select("good_name", "sum_sale")


def merge_mart(mart: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add the deltas of one whole set of changes to a mart version.

    Existing rows change by their delta and stay even at zero; new rows appear
    only for names an insert touched.
    """
    return visible(merge_state(mart.withColumn("has_insert", F.lit(True)), deltas))


def price_changes(goods: DataFrame, goods_changes: DataFrame) -> DataFrame:
    """When each good took which price: (good_id, ts, price).

    From committed I/U catalog changes with a non-NULL new price; the latest by seq wins at equal ts.
    The price of the goods table has no ``ts``: it held before the first change.
    """
    changed = (committed(goods_changes, dedupe=False)
               .filter(F.col("op").isin("I", "U") & F.col("after.good_price").isNotNull())
               .select(F.col("after.goods_id").alias("good_id"), "ts", "seq", F.col("after.good_price").alias("price")))
    start = goods.select(F.col("goods_id").alias("good_id"), F.col("good_price").alias("price"))
    return (changed.unionByName(start, allowMissingColumns=True).groupBy("good_id", "ts")
            .agg(F.max_by("price", F.struct("seq", "price")).alias("price")))


def price_history(goods: DataFrame, goods_changes: DataFrame, sales_changes: DataFrame) -> DataFrame:
    """Each committed sales change valued at the price in force at its commit time."""
    d = row_deltas(sales_changes)
    valued = as_of_join(d, price_changes(goods, goods_changes), ["good_id"], "ts", "price")
    return valued.select("source", "seq", "op", "sales_id", "good_id", "price",
                         (F.col("price") * F.col("qty_delta")).cast("decimal(24,2)").alias("delta"), "ts")


def goods_names(goods: DataFrame, goods_changes: DataFrame) -> DataFrame:
    """A good's name for the mart: its goods row's name, else the name in its catalog insert."""
    inserted = (committed(goods_changes, dedupe=False).filter((F.col("op") == "I") & F.col("after.goods_id").isNotNull())
                .groupBy(F.col("after.goods_id").alias("goods_id"))
                .agg(F.max_by("after.good_name", F.struct("ts", "seq")).alias("_ins_name")))
    return (goods.select("goods_id", "good_name").join(inserted, "goods_id", "full")
            .select("goods_id", F.coalesce("good_name", "_ins_name").alias("good_name")))


def batch_deltas(valued: DataFrame, names: DataFrame):
    """Per-name deltas of a batch of valued changes, and the rejected changes.

    Deltas are summed per good before the names are joined. Returns
    ((good_name, delta, has_insert), rejects).
    """
    ids = names.select(F.col("goods_id").alias("good_id"))
    per_good = (valued.filter(F.col("delta").isNotNull()).groupBy("good_id")
                .agg(F.sum("delta").alias("delta"), F.max(F.col("op") == "I").alias("has_insert")))
    deltas = (per_good.join(names.withColumnRenamed("goods_id", "good_id"), "good_id")
              .groupBy("good_name").agg(F.sum("delta").alias("delta"), F.max("has_insert").alias("has_insert")))
    rejects = (valued.filter(F.col("delta").isNull()).join(ids, "good_id", "left_semi")
               .withColumn("reason", F.when(F.col("price").isNull(), "null_price").otherwise("null_quantity")))
    return deltas, rejects


def empty_mart(spark) -> DataFrame:
    return spark.createDataFrame([], f"good_name string, sum_sale {MART_TYPE}")


def reconcile(mart: DataFrame, report: DataFrame) -> DataFrame:
    """Drift per goods name between the kept mart and a fresh report."""
    m = mart.select("good_name", F.col("sum_sale").alias("mart_sum"))
    r = report.select("good_name", F.col("sum_sale").alias("report_sum"))
    drift = (F.coalesce(F.col("mart_sum"), F.lit(0)).cast("decimal(34,2)")
             - F.coalesce(F.col("report_sum"), F.lit(0)).cast("decimal(34,2)"))
    return m.join(r, "good_name", "full").select("good_name", "mart_sum", "report_sum",
                                                 drift.cast("decimal(34,2)").alias("drift"))
