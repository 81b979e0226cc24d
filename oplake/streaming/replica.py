"""Replicas that follow a change feed: per-key state merged with ``max``.

The state of a key is (last insert seq, last delete seq, image of the last
insert or update), and per source the last truncate seq. Merging two states
takes maxima, so it is associative, commutative and idempotent: batches may
be replayed, repeated or arrive late without changing the result. A row is
present when its last insert follows both its last delete and its source's
last truncate; an update on a missing row therefore does nothing.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oplake.operators.changes import SALES_FIELDS, after_last_truncate, row_key

STATE_SCHEMA = ("source string, sales_id bigint, last_i bigint, last_d bigint, last_t bigint, "
                "image struct<seq:bigint,after:struct<sales_id:bigint,good_id:bigint,sales_time:timestamp,"
                "sales_qty:int>>")


def partial_state(changes: DataFrame, updates_insert: bool = False) -> DataFrame:
    """State rows of one batch of committed changes: per-key rows and per-source truncate rows.

    With ``updates_insert`` an update also (re)creates its row, so the replica
    equals the change log's as-of state; without it an update on a row the
    replica lacks does nothing, as for a subscriber that copied no rows.
    """
    op = F.col("op")
    creates = op.isin("I", "U") if updates_insert else op == "I"
    keyed = (changes.filter(op.isin("I", "U", "D")).withColumn("sales_id", row_key("sales_id"))
             .filter(F.col("sales_id").isNotNull())
             .groupBy("source", "sales_id")
             .agg(F.max(F.when(creates, F.col("seq"))).alias("last_i"),
                  F.max(F.when(op == "D", F.col("seq"))).alias("last_d"),
                  F.max_by(F.when(op.isin("I", "U"), F.struct("seq", "after")),
                           F.when(op.isin("I", "U"), F.col("seq"))).alias("image"))
             .withColumn("last_t", F.lit(None).cast("long")))
    cuts = (changes.filter(op == "T").groupBy("source").agg(F.max("seq").alias("last_t"))
            .select("source", F.lit(None).cast("long").alias("sales_id"), F.lit(None).cast("long").alias("last_i"),
                    F.lit(None).cast("long").alias("last_d"), "last_t",
                    F.lit(None).cast(STATE_SCHEMA.split("image ")[1]).alias("image")))
    return keyed.select("source", "sales_id", "last_i", "last_d", "last_t", "image").unionByName(cuts)


def snapshot_state(snapshot_changes: DataFrame) -> DataFrame:
    """State of a copied snapshot: each present row as if inserted at its last change's seq."""
    visible = after_last_truncate(snapshot_changes)
    rows = visible.filter(F.col("op").isin("I", "U", "D")).withColumn("sales_id", row_key("sales_id"))
    last = (rows.filter(F.col("sales_id").isNotNull()).groupBy("source", "sales_id")
            .agg(F.max_by(F.struct("op", "seq", "after"), "seq").alias("l")))
    present = last.filter(F.col("l.op") != "D")
    return present.select("source", "sales_id", F.col("l.seq").alias("last_i"),
                          F.lit(None).cast("long").alias("last_d"), F.lit(None).cast("long").alias("last_t"),
                          F.struct(F.col("l.seq").alias("seq"), F.col("l.after").alias("after")).alias("image"))


def merge_states(states: DataFrame) -> DataFrame:
    """Replica rows (source, sales_id, image fields) from any union of state rows."""
    cuts = (states.filter(F.col("sales_id").isNull()).groupBy("source").agg(F.max("last_t").alias("_cut")))
    keys = (states.filter(F.col("sales_id").isNotNull()).groupBy("source", "sales_id")
            .agg(F.max("last_i").alias("last_i"), F.max("last_d").alias("last_d"),
                 F.max_by("image", "image.seq").alias("image")))
    # One row per source: bounded by the number of publishers.
    j = keys.join(F.broadcast(cuts), "source", "left")
    present = (F.col("last_i").isNotNull() & (F.col("last_d").isNull() | (F.col("last_i") > F.col("last_d")))
               & (F.col("_cut").isNull() | (F.col("last_i") > F.col("_cut"))))
    return j.filter(present).select("source", *[F.col(f) if f == "sales_id" else F.col(f"image.after.{f}").alias(f)
                                                for f in SALES_FIELDS])


def compact_states(states: DataFrame) -> DataFrame:
    """One state row per key and one truncate row per source, from any union of state rows.

    Merging is a maximum, so the compacted rows are themselves a valid state:
    a replica may stop, compact its state folder into a new folder, and resume
    from its checkpoint appending to the new folder, with the same result and
    without deleting anything.
    """
    keys = (states.filter(F.col("sales_id").isNotNull()).groupBy("source", "sales_id")
            .agg(F.max("last_i").alias("last_i"), F.max("last_d").alias("last_d"),
                 F.max_by("image", "image.seq").alias("image"))
            .withColumn("last_t", F.lit(None).cast("long")))
    cuts = (states.filter(F.col("sales_id").isNull() & F.col("last_t").isNotNull())
            .groupBy("source").agg(F.max("last_t").alias("last_t"))
            .select("source", F.lit(None).cast("long").alias("sales_id"), F.lit(None).cast("long").alias("last_i"),
                    F.lit(None).cast("long").alias("last_d"), "last_t",
                    F.lit(None).cast(STATE_SCHEMA.split("image ")[1]).alias("image")))
    return keys.select("source", "sales_id", "last_i", "last_d", "last_t", "image").unionByName(cuts)
