"""Stored snapshots of a change log, so that a read of an old version need not start from the beginning.

The log is cut into slices of ``every`` versions of each source. With each slice goes a snapshot: the last
change of every row that was present when the slice began. A read at a version takes one snapshot and one
slice. Each snapshot is made from the one before and the slice between them.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from oplake.operators.changes import committed, last_changes, state_as_of


def store_snapshots(changes: DataFrame, key: str, root: str, every: int) -> int:
    """Write a log's slices and snapshots under ``root``; the number of the last slice."""
    spark = changes.sparkSession
    number = F.floor(F.col("version") / every).cast("long")
    committed(changes).withColumn("slice", number).write.partitionBy("slice").parquet(f"{root}/log")
    last = spark.read.parquet(f"{root}/log").agg(F.max("slice")).first()[0] or 0
    before = changes.limit(0)
    before.write.parquet(f"{root}/snapshot/slice=0")
    for n in range(1, last + 1):
        path = f"{root}/snapshot/slice={n}"
        last_changes(before.unionByName(_slice(spark, root, "log", n - 1, changes.schema)), key).write.parquet(path)
        before = spark.read.schema(changes.schema).parquet(path)
    return last


def _slice(spark: SparkSession, root: str, part: str, number: int, schema: StructType) -> DataFrame:
    whole = spark.read.schema(StructType([*schema.fields]).add("slice", "long")).parquet(f"{root}/{part}")
    return whole.where(F.col("slice") == number).drop("slice")


def slices_at(spark: SparkSession, root: str, schema: StructType, every: int, versions: dict[str, int]) -> DataFrame:
    """The changes that a read at a version per source needs: one snapshot and one slice for each source."""
    found = spark.createDataFrame([], schema)
    for number in sorted({v // every for v in versions.values()}):
        sources = [s for s, v in versions.items() if v // every == number]
        for part in ("snapshot", "log"):
            found = found.unionByName(_slice(spark, root, part, number, schema).where(F.col("source").isin(sources)))
    return found


def stored_state(spark: SparkSession, root: str, schema: StructType, every: int, key: str, fields: list[str],
                 versions: dict[str, int]) -> DataFrame:
    """A table's rows at a version per source, equal to those that the whole log gives. Other sources see nothing."""
    return state_as_of(slices_at(spark, root, schema, every, versions), key, fields, versions)


def differences(old: DataFrame, new: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """Rows added, removed or changed between two states of a table, as ``before`` and ``after``."""
    before, after = (t.select(*keys, F.struct(*fields).alias(side)) for t, side in ((old, "before"), (new, "after")))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return (before.join(after, keys, "full").where(~F.col("before").eqNullSafe(F.col("after")))
            .select(*keys, change.alias("change"), "before", "after"))
