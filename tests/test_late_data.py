"""Results that must not depend on how the input is split or when it arrives."""
from decimal import Decimal
from itertools import permutations

from pyspark.sql import functions as F

from oplake.operators import mart as mt
from oplake.operators.relational import with_positions
from oplake.plans.changes import ingest_changes
from oplake.sources.tables import schema_of


def test_positions_are_unique_over_many_partitions(spark):
    n = 200_000
    rows = spark.range(0, n, 1, 16).select("id", F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("payload"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    try:
        got = with_positions(rows, [F.xxhash64("id"), F.col("id")])
        assert got.agg(F.count_distinct("position"), F.min("position"), F.max("position")).first()[:] == (n, 1, n)
        ranked = got.select("position", F.xxhash64("id").alias("key")).orderBy("position").toPandas()["key"]
        assert ranked.is_monotonic_increasing
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_mart_state_is_the_same_in_any_batch_order(spark):
    schema = "good_name string, delta decimal(38,2), has_insert boolean"
    batches = [[("a", Decimal(-10), False)], [("a", Decimal(14), True), ("b", Decimal(3), False)], [("a", Decimal(2), False)]]
    for order in permutations(batches):
        state = mt.empty_mart(spark).withColumn("has_insert", F.lit(True))
        for batch in order:
            state = mt.merge_state(state, spark.createDataFrame(batch, schema))
        assert [tuple(r) for r in mt.visible(state).collect()] == [("a", Decimal("6.00"))]


def test_ingest_quarantines_a_late_conflict_once(spark, tmp_path):
    def change(seq, qty):
        image = (seq, 1, None, qty)
        return ("s", "I", seq, seq, seq, None, None, image)

    log = f"{tmp_path}/log"
    schema = schema_of("sales_changes")
    first = spark.createDataFrame([change(1, 5), change(2, 5)], schema)
    late = spark.createDataFrame([change(2, 9), change(3, 5)], schema)
    for frame in (first, late, late, first):
        ingest_changes(spark, frame, log, "sales_id")
    kept = spark.read.parquet(log)
    assert sorted((r.seq, r.after.sales_qty) for r in kept.collect()) == [(1, 5), (2, 5), (3, 5)]
    held = spark.read.parquet(f"{log}_quarantine")
    conflicts = held.filter(F.array_contains("reasons", "conflicts_with_log"))
    assert [(r.seq, r.after.sales_qty) for r in conflicts.collect()] == [(2, 9)]
    assert held.count() == held.distinct().count()
