"""Tables without a key: equal rows each count, and changes apply by their position in the feed.

A delete or update takes away one row equal to its before image, if there is one. Whether there is depends
on earlier changes of equal rows alone, so each row value is counted on its own, in feed order, with a
count that never falls below zero. Updates tie two values together: the new row appears only if the old one
was there. The first pass takes all updates as successful; further passes leave out those that were not,
until nothing changes.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oplake.operators.changes import after_last_truncate, committed
from oplake.sources.catalog import save_version


def _steps(changes: DataFrame, fields: list[str]) -> DataFrame:
    """One row for each row that a change adds or takes away; an update does both, taking away first."""
    before, after = (F.struct(*[F.col(f"{side}.{f}").alias(f) for f in fields]) for side in ("before", "after"))
    op, old, new = F.col("op"), F.col("before").isNotNull(), F.col("after").isNotNull()
    less = F.struct(before.alias("row"), F.lit(-1).alias("step"), (op == "U").alias("update"))
    more = F.struct(after.alias("row"), F.lit(1).alias("step"), (op == "U").alias("update"))
    steps = (F.when((op == "I") & new, F.array(more)).when((op == "D") & old, F.array(less))
             .when((op == "U") & old & new, F.array(less, more)))
    return changes.select("source", "seq", F.explode(steps).alias("_s")).select("source", "seq", "_s.*")


def _counted(steps: DataFrame) -> DataFrame:
    """Steps with the number of equal rows before and after each."""
    w = Window.partitionBy("source", "row").orderBy("seq", "step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = steps.withColumn("_sum", F.sum("step").over(w))
    count = total.withColumn("count", F.col("_sum") - F.least(F.lit(0), F.min("_sum").over(w)))
    return count.withColumn("held", F.coalesce(F.lag("count").over(Window.partitionBy("source", "row").orderBy("seq", "step")), F.lit(0)))


def keyless_state(changes: DataFrame, fields: list[str]) -> DataFrame:
    """Rows (``source`` and ``fields``) of the tables that a change log leaves, equal rows as often as they are held.

    Only committed changes count, each (source, seq) once, in any input order. A change that finds no equal
    row, or lacks an image it needs, does nothing. NULLs are equal. An empty log leaves an empty table.
    """
    spark = changes.sparkSession
    steps = save_version(spark, _steps(after_last_truncate(committed(changes)), fields), "keyless_steps")
    failed, before = None, (0, None)
    while True:
        made = steps if failed is None else steps.join(failed, ["source", "seq", "step"], "left_anti")
        counted = _counted(made)
        missed = counted.where("update AND step < 0 AND held = 0").select("source", "seq", F.lit(1).alias("step"))
        failed = save_version(spark, missed, "keyless_misses")
        now = tuple(failed.agg(F.count("*"), F.sum(F.xxhash64("source", "seq").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    left = counted.groupBy("source", "row").agg(F.max_by("count", F.struct("seq", "step")).alias("n")).where("n > 0")
    return left.select("source", "row.*", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("_i")).drop("_i")
