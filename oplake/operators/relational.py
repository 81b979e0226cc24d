"""Plain relational building blocks: ordering with positions, top-k, anti joins, pairs."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oplake.session import new_work_dir


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number the rows 1..n in a total order without a single-partition window.

    The data is range-partitioned and sorted by ``order`` (a distributed sort)
    and written once to the work folder, tagged with partition and place.
    Positions come from that copy: a second sort could cut the ranges elsewhere.
    Each partition numbers its rows after the rows of all partitions before it.
    """
    path = new_work_dir(df.sparkSession, "positions")
    (df.orderBy(*order).withColumn("_part", F.spark_partition_id())
     .withColumn("_local", F.monotonically_increasing_id()).write.parquet(path))
    placed = df.sparkSession.read.parquet(path)
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    offsets = counts.select("_part", "_first",
                            (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    return (placed.join(F.broadcast(offsets), "_part")  # one row per partition
            .withColumn(name, (F.col("_offset") + F.col("_local") - F.col("_first") + 1).cast("long"))
            .drop("_part", "_local", "_first", "_offset"))


def running_sum(df: DataFrame, order: list[Column], amount: str, name: str) -> DataFrame:
    """Sum of ``amount`` over all rows up to each one, in a total order, without a single-partition window.

    Works like ``with_positions``: one stored, sorted copy, a sum within each of its partitions, and the
    totals of the partitions before.
    """
    path = new_work_dir(df.sparkSession, "running_sum")
    df.orderBy(*order).withColumn("_part", F.spark_partition_id()).write.parquet(path)
    placed = df.sparkSession.read.parquet(path)
    parts = placed.groupBy("_part").agg(F.sum(amount).alias("_total"))
    before = parts.select("_part", (F.sum("_total").over(Window.orderBy("_part")) - F.col("_total")).alias("_before"))
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (placed.withColumn("_within", F.sum(amount).over(within)).join(F.broadcast(before), "_part")  # one row per partition
            .withColumn(name, F.col("_before") + F.col("_within")).drop("_part", "_before", "_within"))


def as_of_join(rows: DataFrame, events: DataFrame, by: list[str], at: str, value: str) -> DataFrame:
    """Each row with the ``value`` of the latest event of its key at or before it; NULL if there is none.

    Both sides have the columns ``by`` and ``at``. A key has one event at a time at most, and an event
    whose ``at`` is NULL holds from the beginning.

    Rows and events are sorted together into ranges of (key, time) of even size and stored once. Within a
    range the latest event is carried forward; into the next range goes the last one of those before, one
    row per range. So a key with most of the rows is spread over all tasks like any other.
    """
    path = new_work_dir(rows.sparkSession, "as_of")
    known = events.filter(" AND ".join(f"{c} IS NOT NULL" for c in by)).select(
        *by, at, F.struct(*by, F.col(value).alias("_value")).alias("_event"))
    tagged = rows.select(*by, at, F.struct(*rows.columns).alias("_row")).unionByName(known, allowMissingColumns=True)
    order = [*(F.col(c) for c in by), F.col(at).asc_nulls_first(), F.col("_row").isNotNull(), F.xxhash64("_row")]
    tagged.orderBy(*order).withColumn("_part", F.spark_partition_id()).write.parquet(path)
    placed = rows.sparkSession.read.parquet(path)

    def latest(event: str, within: Window) -> Column:
        return F.last(event, ignorenulls=True).over(within)

    last = placed.groupBy("_part").agg(F.max_by("_event", F.when(F.col("_event").isNotNull(), F.struct(*by, at))).alias("_last"))
    before = last.select("_part", latest("_last", Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
                         .alias("_before"))
    here = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = (placed.withColumn("_here", latest("_event", here)).filter(F.col("_row").isNotNull())
               .join(F.broadcast(before), "_part")  # one row per range
               .withColumn("_found", F.coalesce("_here", "_before")))
    same = F.lit(True)
    for c in by:
        same = same & (F.col(f"_found.{c}") == F.col(c))
    return carried.select("_row.*", F.when(same, F.col("_found._value")).alias(value))


def top_k(df: DataFrame, k: int, order: list[Column], name: str = "rank",
          partition_by: list[str] | None = None) -> DataFrame:
    """First k rows per group (or overall) in a total order, with rank 1..k.

    ``row_number`` with a ``<= k`` filter lets Spark keep only k rows per group
    on the map side before the shuffle.
    """
    w = Window.partitionBy(*(partition_by or [])).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)


def anti_join_null_keys(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left rows whose key equals no right key; NULL keys never match, so they are kept."""
    keys = right.select(F.col(right_key).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    return left.join(keys, left[left_key] == keys["_k"], "left_anti")
