import random

from oplake.operators.relational import as_of_join


def test_as_of_join_equals_brute_force_with_one_hot_key(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice("aaaaaaaaabcd"), rng.choice([None, *range(40)])) for i in range(3000)]
    rows += [(3000, None, 5), (3001, "none", 5), (3001, "none", 5)]
    times = [("a", None), *(("a", t) for t in range(0, 40, 3)), ("b", 20), ("d", None), (None, 1)]
    events = [(k, t, None if t == 9 else n) for n, (k, t) in enumerate(times)]

    def want(key, at):
        past = [((t is not None, t or 0), v) for k, t, v in events
                if k == key is not None and (t is None or at is not None and t <= at)]
        return max(past, key=lambda e: e[0])[1] if past else None

    left = spark.createDataFrame(rows, "id int, k string, t int").repartition(7)
    got = as_of_join(left, spark.createDataFrame(events, "k string, t int, v int"), ["k"], "t", "v")
    assert got.columns == ["id", "k", "t", "v"]
    order = lambda r: (r[0], str(r))
    assert sorted(map(tuple, got.collect()), key=order) == sorted([(*r, want(*r[1:])) for r in rows], key=order)


def test_a_hot_key_is_spread_over_ranges(spark, monkeypatch):
    from oplake.operators import relational

    folders = []
    make = relational.new_work_dir
    monkeypatch.setattr(relational, "new_work_dir", lambda *a: folders.append(make(*a)) or folders[-1])
    sales = spark.range(20000).selectExpr("id", "1 AS good", "id DIV 9000 AS t")
    prices = spark.createDataFrame([(1, 0, 5)], "good int, t long, price int")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert as_of_join(sales, prices, ["good"], "t", "price").where("price = 5").count() == 20000
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    sizes = [r["count"] for r in spark.read.parquet(folders[0]).groupBy("_part").count().collect()]
    assert len(sizes) == 4 and max(sizes) < 10000


def test_empty_sides(spark):
    rows = spark.createDataFrame([(1, 2)], "k int, t int")
    events = spark.createDataFrame([], "k int, t int, v int")
    assert [tuple(r) for r in as_of_join(rows, events, ["k"], "t", "v").collect()] == [(1, 2, None)]
    assert as_of_join(rows.limit(0), events, ["k"], "t", "v").collect() == []
