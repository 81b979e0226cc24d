"""Replicas of tables without a key, and two sites that keep copies of each other's tables."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oplake.operators import changes as ch
from oplake.operators.keyless import keyless_state
from oplake.plans.sales import current_goods, goods_after, latest_goods
from oplake.session import new_work_dir
from oplake.sources.catalog import save_version
from oplake.sources.tables import GOODS_IMAGE, SALES_IMAGE, SCHEMAS, read_table, stream_table
from oplake.streaming import core
from oplake.streaming import replica as rp


def cdc_keyless_replica(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Sales without their ids, replicated from the change feed: equal rows stay as often as they were sold.

    The stream appends each batch's committed changes to the replica's own log. Copies are told by their
    place in the feed, so repeated files and restarts change nothing. With the same ``state`` folder a next
    call resumes and returns the table after all changes so far.
    """
    root = state or new_work_dir(spark, "keyless_replica")

    def keep(batch: DataFrame, batch_id: int) -> None:
        core.append_batch(ch.committed(batch), f"{root}/log", batch_id)

    core.run_until_caught_up(stream_table(spark, base, "sales_changes"), keep, f"{root}/_checkpoint")
    log = core.read_all(spark, f"{root}/log", SCHEMAS["sales_changes"])
    return save_version(spark, keyless_state(log, ["good_id", "sales_time", "sales_qty"]), "sales_keyless")


# ---------------------------------------------------------------- two sites

WRITES = {"shop": "sales", "catalog": "goods"}
IMAGES = {"sales": SALES_IMAGE, "goods": GOODS_IMAGE}
GOODS_STATE = f"goods_id bigint, last struct<ts:timestamp,seq:bigint,op:string,after:{GOODS_IMAGE}>"


def tagged(changes: DataFrame, origin: str) -> DataFrame:
    """A site's changes for the common feed: with their origin and table, and typed images per table."""
    own = WRITES[origin]
    images = [(F.col(side) if table == own else F.lit(None).cast(kind)).alias(f"{table}_{side}")
              for table, kind in IMAGES.items() for side in ("before", "after")]
    return changes.select(F.lit(origin).alias("origin"), F.lit(own).alias("table_name"),
                          "source", "op", "txn_id", "version", "seq", "ts", *images)


def changes_for(site: str, feed: DataFrame) -> DataFrame:
    """What a site receives of the common feed: all changes but those that it made itself."""
    return feed.filter(F.col("origin") != site)


def changes_of(table: str, feed: DataFrame) -> DataFrame:
    """The feed's changes of one table, with its own images."""
    return feed.filter(F.col("table_name") == table).select(
        "source", "op", "txn_id", "version", "seq", "ts", F.col(f"{table}_before").alias("before"),
        F.col(f"{table}_after").alias("after"))


def follow_site(feed: DataFrame, site: str, root: str) -> None:
    """Merge what other sites wrote into this site's copies, until caught up."""
    def process(batch: DataFrame, batch_id: int) -> None:
        got = changes_for(site, batch)
        core.append_batch(rp.partial_state(ch.committed(changes_of("sales", got)), updates_insert=True), f"{root}/sales", batch_id)
        core.append_batch(latest_goods(changes_of("goods", got)), f"{root}/goods", batch_id)

    core.run_until_caught_up(feed, process, f"{root}/_checkpoint")


def _held(site: str, table: str, rows: DataFrame) -> DataFrame:
    sale, good = (F.struct(*fields) if table == own else F.lit(None).cast(IMAGES[own])
                  for own, fields in (("sales", ch.SALES_FIELDS), ("goods", ch.GOODS_FIELDS)))
    source, key = ("source", "sales_id") if table == "sales" else (F.lit(None).cast("string").alias("source"), "goods_id")
    return rows.select(F.lit(site).alias("site"), F.lit(table).alias("table_name"), source, F.col(key).alias("row_id"),
                       sale.alias("sale"), good.alias("good"))


def cdc_site_exchange(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Shop and catalog keep each other's table: every row of both tables at both sites.

    The shop writes the sales, the catalog the goods. Both put their changes into one feed, tagged with their
    origin, and each site follows the changes made elsewhere, with a checkpoint of its own. A site first
    copies the rows that the other's table began with. With the same ``state`` folder a next call resumes.
    """
    root = state or new_work_dir(spark, "site_exchange")
    goods, goods_changes, sales_changes = (read_table(spark, base, t) for t in ("goods", "goods_changes", "sales_changes"))
    copied = core.kept(goods, f"{root}/shop/goods_copy")
    for site in WRITES:
        feed = tagged(stream_table(spark, base, "sales_changes"), "shop").unionByName(
            tagged(stream_table(spark, base, "goods_changes"), "catalog"))
        follow_site(feed, site, f"{root}/{site}")
    sales_copy = rp.merge_states(core.read_all(spark, f"{root}/catalog/sales", rp.STATE_SCHEMA))
    latest = (core.read_all(spark, f"{root}/shop/goods", GOODS_STATE).groupBy("goods_id")
              .agg(F.max_by("last", F.struct("last.ts", "last.seq")).alias("last")))
    return (_held("shop", "sales", ch.current_sales(sales_changes))
            .unionAll(_held("shop", "goods", save_version(spark, goods_after(copied, latest), "shop_goods")))
            .unionAll(_held("catalog", "goods", current_goods(goods, goods_changes)))
            .unionAll(_held("catalog", "sales", save_version(spark, sales_copy, "catalog_sales"))))
