"""Jobs over the change feeds: ingest, publish, compact, and mutations of goods and sales."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oplake.operators import changes as ch
from oplake.operators import mutations as mu
from oplake.sources.catalog import save_version, write_parquet
from oplake.sources.tables import read_table
from oplake.session import new_work_dir
from oplake.streaming.core import kept


def ingest_changes(spark: SparkSession, changes: DataFrame, log_path: str, key: str) -> DataFrame:
    """Append accepted changes to the change-log folder; quarantine malformed ones.

    Changes already in the log are skipped, so a rerun on the same files appends
    nothing, to the quarantine neither. A change that differs from the logged one of
    its source and seq is quarantined; the logged one stays, since replicas may have
    applied it. Returns the accepted rows of this run.
    """
    good, bad = ch.split_changes(changes, key)
    # Create the empty tables on the first run; "ignore" leaves existing ones untouched.
    spark.createDataFrame([], changes.schema).write.mode("ignore").parquet(log_path)
    spark.createDataFrame([], bad.schema).write.mode("ignore").parquet(f"{log_path}_quarantine")
    row = F.struct(*changes.columns)
    logged = spark.read.schema(changes.schema).parquet(log_path).select("source", "seq", row.alias("_logged"))
    met = good.join(logged, ["source", "seq"], "left")
    late = (met.filter(F.col("_logged").isNotNull() & ~row.eqNullSafe(F.col("_logged")))
            .withColumn("reasons", F.array(F.lit("conflicts_with_log"))).select(*bad.columns))
    held = [F.xxhash64(*bad.columns).alias("_h1"), F.hash(*bad.columns).alias("_h2")]
    before = spark.read.schema(bad.schema).parquet(f"{log_path}_quarantine").select(*held)
    rejected = bad.unionByName(late).select("*", *held).join(before, ["_h1", "_h2"], "left_anti").select(*bad.columns)
    write_parquet(rejected, f"{log_path}_quarantine", mode="append")
    new = met.filter(F.col("_logged").isNull()).select(*changes.columns)
    new.write.mode("append").parquet(log_path)
    return new


def change_log_ingest(spark: SparkSession, base: str, log: str | None = None) -> DataFrame:
    """Ingest the sales change feed into the change-log table at ``log``, by default a new one; its rows.

    Changes that the log has already are not added again.
    """
    log_path = log or new_work_dir(spark, "sales_change_log")
    ingest_changes(spark, read_table(spark, base, "sales_changes"), log_path, "sales_id")
    return spark.read.parquet(log_path)


def cdc_publish(spark: SparkSession, base: str, tables=None, ops=ch.OPS, path: str | None = None) -> DataFrame:
    """Publish the committed changes of both feeds into the feed folder ``path``, by default a new one.

    Changes that the feed has already are not published again. Returns the whole feed.
    """
    feeds = {"sales": read_table(spark, base, "sales_changes"), "goods": read_table(spark, base, "goods_changes")}
    feed = ch.publish(feeds, tables, ops)
    path = path or new_work_dir(spark, "feed")
    key = ["table_name", "source", "seq"]
    sent = kept(feed.limit(0), path).select(key)
    feed.join(sent, key, "left_anti").select(feed.columns).write.mode("append").parquet(path)
    return spark.read.schema(feed.schema).parquet(path)


def mid_versions(changes: DataFrame) -> DataFrame:
    """A horizon per source halfway through its committed versions: (source, as_of)."""
    return (changes.filter(F.col("version").isNotNull()).groupBy("source")
            .agg(F.floor((F.min("version") + F.max("version")) / 2).alias("as_of")))


def compact_changes(spark: SparkSession, base: str) -> DataFrame:
    """Vacuum the sales change log below each source's middle version; written as a new version."""
    changes = read_table(spark, base, "sales_changes")
    return save_version(spark, ch.compact(changes, "sales_id", mid_versions(changes)), "sales_changes")


def goods_set_price(spark: SparkSession, base: str, ids=(1, 2, 3), price: str = "9.99") -> DataFrame:
    goods = read_table(spark, base, "goods")
    return mu.update_where(goods, {"good_price": F.lit(price).cast("decimal(12,2)")},
                           F.col("goods_id").isin(*ids))


def latest_price_updates(goods_changes: DataFrame) -> DataFrame:
    """Per good, the new price of its latest committed update (by ts, then seq) with a price."""
    u = ch.committed(goods_changes, dedupe=False).filter((F.col("op") == "U") & F.col("after.good_price").isNotNull())
    return (u.groupBy(F.col("after.goods_id").alias("goods_id"))
            .agg(F.max_by("after.good_price", F.struct("ts", "seq")).alias("good_price")))


def goods_update_from_changes(spark: SparkSession, base: str) -> DataFrame:
    goods, goods_changes = read_table(spark, base, "goods"), read_table(spark, base, "goods_changes")
    return mu.update_from(goods, latest_price_updates(goods_changes), ["goods_id"], ["good_price"])


def sales_delete_where(spark: SparkSession, base: str, q: int = 10) -> DataFrame:
    """Current sales without rows of quantity above q; deletes are written as change rows."""
    sales = ch.current_sales(read_table(spark, base, "sales_changes"))
    kept, deleted = mu.delete_where(sales, F.col("sales_qty") > q)
    write_parquet(deleted.select("source", F.lit("D").alias("op"),
                                 F.struct(*ch.SALES_FIELDS).alias("before")),
                  new_work_dir(spark, "sales_deletes"))
    return kept


def goods_history(spark: SparkSession, base: str) -> DataFrame:
    """The catalog's history for reports at past prices, written as a table."""
    history = ch.goods_history(read_table(spark, base, "goods"), read_table(spark, base, "goods_changes"))
    return save_version(spark, history, "goods_history")


def sales_feed_audit(spark: SparkSession, base: str) -> DataFrame:
    """Sales changes that show that earlier ones were lost, before replicas apply the feed."""
    accepted, _ = ch.split_changes(read_table(spark, base, "sales_changes"), "sales_id")
    return ch.feed_problems(accepted, "sales_id")
