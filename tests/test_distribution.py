"""Common values and bounds of columns, within their promised errors of a plain count."""
import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from oplake.operators.profile import column_distribution, storage_report


def test_within_the_promised_errors(spark):
    rng = random.Random(6)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(rng.choice([None, 7, rng.randrange(10**6)]), rng.choice(["a", "B", f"x{rng.randrange(5000)}"]),
             Decimal(rng.randrange(10**6)) / 100, start + dt.timedelta(seconds=int(rng.expovariate(1e-4))), rng.gauss(0, 5), None,
             rng.random() < 0.004) for _ in range(30_000)]
    names = ["i", "s", "d", "t", "f", "n", "b"]
    df = spark.createDataFrame(rows, "i int, s string, d decimal(12,2), t timestamp, f double, n string, b boolean").repartition(5)
    found = column_distribution(df).collect()
    assert {r["column_name"] for r in found} == set(names) - {"n"}

    def text(v):
        if isinstance(v, bool):
            return str(v).lower()
        return v.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(v, dt.datetime) else f"{v:.2f}" if isinstance(v, Decimal) else str(v)

    for at, name in enumerate(names):
        values = sorted(r[at] for r in rows if r[at] is not None)
        n, count = len(values), Counter(map(text, values))
        common = {r["value"]: r["share"] for r in found if r["column_name"] == name and r["kind"] == "common"}
        assert {v for v, k in count.items() if k >= 0.01 * len(rows)} <= set(common)
        assert all(abs(share - count[v] / len(rows)) <= 0.002 and count[v] >= 0.005 * len(rows) for v, share in common.items())
        bounds = sorted((r["position"], r["value"]) for r in found if r["column_name"] == name and r["kind"] == "bound")
        assert [p for p, _ in bounds] == (list(range(101)) if n else [])
        first, last = {}, {}
        for i, v in enumerate(map(text, values)):
            first.setdefault(v, i)
            last[v] = i + 1
        for p, v in bounds:
            assert first[v] <= (p + 1) * n / 100 and last[v] >= (p - 1) * n / 100
        if n:
            assert (bounds[0][1], bounds[-1][1]) == (text(values[0]), text(values[-1]))


def test_empty_table_and_no_files(spark):
    assert column_distribution(spark.createDataFrame([], "i int, s string")).count() == 0
    assert [tuple(r) for r in storage_report(spark, {"a": "/nowhere"}, exclude="a").collect()][0][:2] == ("total", 0)
