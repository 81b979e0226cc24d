import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from oplake.operators import layout as ly
from tests.plans import plan_text

UTC = dt.timezone.utc


def test_clustered_lookup_equals_filter_and_pushes_down(spark, scratch):
    rows = [(f"{t:013d}", f, "Economy", Decimal("1.00")) for f in range(1, 40) for t in range(f, f + 30)]
    df = spark.createDataFrame(rows + [(None, 3, "Economy", Decimal("1.00"))],
                               "ticket_no string, flight_id bigint, fare_conditions string, amount decimal(10,2)")
    ly.write_clustered(df, ["flight_id", "ticket_no"], f"{scratch}/t", partitions=4)
    stored = spark.read.parquet(f"{scratch}/t")
    cond = (F.col("flight_id") == 3) & F.col("ticket_no").between("0000000000010", "0000000000020")
    assert sorted(map(tuple, stored.filter(cond).collect())) == sorted(map(tuple, df.filter(cond).collect()))
    assert "PushedFilters: [IsNotNull(flight_id), IsNotNull(ticket_no), EqualTo(flight_id,3)" in \
        plan_text(stored.filter(cond))


def test_partial_subset_used_only_inside_its_bound(spark, scratch):
    base = dt.datetime(2024, 9, 1, tzinfo=UTC)
    df = spark.createDataFrame([(i, base + dt.timedelta(days=i)) for i in range(30)], "flight_id bigint, ts timestamp")
    bound = base + dt.timedelta(days=10)
    scratch = f"{scratch}/subset"
    ly.write_subset(spark, df, "ts", bound, scratch)
    for lo, hi in ((12, 20), (5, 15)):
        got = ly.read_range_with_subset(spark, df, scratch, "ts", bound, base + dt.timedelta(days=lo),
                                        base + dt.timedelta(days=hi))
        assert sorted(r[0] for r in got.collect()) == list(range(lo, hi))
        assert ("rows" in plan_text(got)) == (lo >= 10)


def test_checksums_find_exactly_the_changed_buckets(spark):
    schema = "acc_no bigint, branch_id int, amount decimal(18,2)"
    before = spark.createDataFrame([(i, 1, Decimal(i)) for i in range(200)] + [(500, 1, None)], schema)
    after = (before.withColumn("amount", F.when(F.col("acc_no") == 7, F.lit(None).cast("decimal(18,2)"))
                               .otherwise(F.col("amount")))
             .filter(F.col("acc_no") != 9)
             .unionByName(spark.createDataFrame([(1000, 1, Decimal(1))], schema)))
    n = 8
    bucket = F.pmod(F.xxhash64(F.col("acc_no")), F.lit(n))
    expected = {r[0] for r in spark.createDataFrame([(7,), (9,), (1000,)], "acc_no bigint").select(bucket).collect()}
    diff = ly.audit(ly.bucket_checksums(before, "acc_no", n), after, "acc_no", n)
    assert {r["bucket"] for r in diff.collect()} == expected
    assert ly.audit(ly.bucket_checksums(before, "acc_no", n), before, "acc_no", n).count() == 0
