"""Property tests: random change logs against a plain-Python simulation of the source tables."""
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from oplake.operators import changes as ch
from oplake.operators import mart as mt
from tests.changelog import GOODS, SALES_LOG, SalesLog

PRICES = {1: Decimal("0.50"), 2: Decimal("3.25"), 3: Decimal("12.00")}
NAMES = {1: "matches", 2: "soap", 3: "matches"}  # two goods share a name

step = st.tuples(st.sampled_from(["I", "U", "D", "T", "abort"]), st.integers(1, 6), st.integers(1, 3),
                 st.one_of(st.none(), st.integers(1, 9)))


def simulate(steps):
    """Run the steps as commits; return the change log, the table after each version, and the mart.

    The mart follows the batch reading of the row triggers: a name has a row when an accepted insert
    touched it, and its sum is every accepted delta on that name.
    """
    log, table, versions = SalesLog("s"), {}, {}
    deltas, inserted = {}, set()

    def add(good, amount, insert=False):
        deltas[NAMES[good]] = deltas.get(NAMES[good], Decimal(0)) + PRICES[good] * amount
        if insert:
            inserted.add(NAMES[good])

    for op, sid, good, qty in steps:
        if op == "abort":
            log.commit(("I", None, (100 + sid, good, qty)), aborted=True)
            continue
        if op == "T":
            log.commit(("T", None, None))
            table = {}
        elif op == "I" and sid not in table:
            log.commit(("I", None, (sid, good, qty)))
            table[sid] = (good, qty)
            if qty is not None:
                add(good, qty, insert=True)
        elif op == "U" and sid in table:
            old = table[sid]
            log.commit(("U", (sid, old[0], old[1]), (sid, good, qty)))
            table[sid] = (good, qty)
            if qty is not None and old[1] is not None:
                add(old[0], qty - old[1])
        elif op == "D" and sid in table:
            old = table.pop(sid)
            log.commit(("D", (sid, old[0], old[1]), None))
            if old[1] is not None:
                add(old[0], -old[1])
        else:
            continue
        versions[log.version] = dict(table)
    mart = {name: total for name, total in deltas.items() if name in inserted}
    return log, versions, mart


def rows(df):
    return sorted((r["sales_id"], r["good_id"], r["sales_qty"]) for r in df.collect())


@settings(max_examples=8, deadline=None, derandomize=True,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(step, min_size=1, max_size=14))
def test_as_of_reads_compaction_and_mart_follow_the_simulation(spark, steps):
    log, versions, mart = simulate(steps)
    if not log.rows:
        return
    df = spark.createDataFrame(log.rows, SALES_LOG)
    for v, table in versions.items():
        want = sorted((sid, g, q) for sid, (g, q) in table.items())
        assert rows(ch.sales_as_of(df, {"s": v})) == want
    top = max(versions) if versions else 0
    h = top // 2
    if versions:
        compacted = ch.compact(df, "sales_id", {"s": h})
        for v in [x for x in versions if x >= h]:
            assert rows(ch.sales_as_of(compacted, {"s": v})) == rows(ch.sales_as_of(df, {"s": v}))
    goods = spark.createDataFrame([(g, NAMES[g], p) for g, p in PRICES.items()], GOODS)
    got, _ = mt.apply_fixed_prices(goods, df)
    got = {r["good_name"]: r["sum_sale"] for r in got.collect()}
    assert got == {k: v.quantize(Decimal("0.01")) for k, v in mart.items()}
