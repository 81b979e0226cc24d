"""Reads from stored snapshots equal reads of the whole log, and open only the files they need."""
import random

from oplake.operators import changes as ch
from oplake.operators import snapshots as sn
from oplake.plans import sales
from tests.changelog import SALES_LOG, SalesLog
from tests.oracle import norm


def made_up_log(seed, source, commits=40):
    rng, log, held = random.Random(seed), SalesLog(source), {}
    for i in range(commits):
        op = rng.choices(["I", "U", "D", "T"], (5, 9, 2, 0.3))[0]
        aborted = rng.random() < 0.1
        if op == "T":
            log.commit(("T", None, None), aborted=aborted)
            held = held if aborted else {}
        elif op == "I" or not held:
            row = (i, rng.randrange(3), rng.randrange(5))
            log.commit(("I", None, row), aborted=aborted)
            held |= {} if aborted else {i: row}
        else:
            old = held[rng.choice(list(held))]
            new = (old[0], old[1], old[2] + 1) if op == "U" else None
            log.commit((op, old, new), aborted=aborted)
            if not aborted:
                held.pop(old[0])
                held |= {new[0]: new} if new else {}
    return log.rows


def rows(df):
    return sorted(map(norm, df.collect()), key=repr)


def test_any_version_equals_the_full_read(spark, scratch):
    log = made_up_log(1, "a") + made_up_log(2, "b", 25)
    changes = spark.createDataFrame(log + log[:9], SALES_LOG)
    assert sn.store_snapshots(changes, "sales_id", f"{scratch}/s", 7) == 5
    for a, b in ((0, 3), (6, 7), (13, 14), (21, 25), (40, 1), (34, 20)):
        versions = {"a": a, "b": b}
        got = sn.stored_state(spark, f"{scratch}/s", changes.schema, 7, "sales_id", ch.SALES_FIELDS, versions)
        assert rows(got) == rows(ch.sales_as_of(changes, versions)), versions
    opened = sn.slices_at(spark, f"{scratch}/s", changes.schema, 7, {"a": 15, "b": 20})
    places = {r[0].rsplit("/", 3)[1:3][0] + "/" + r[0].rsplit("/", 2)[1] for r in
              opened.where("seq IS NOT NULL").selectExpr("input_file_name()").distinct().collect()}
    assert places <= {"snapshot/slice=2", "log/slice=2"}


def test_differences_lead_from_one_version_to_the_other(spark, scratch):
    log = made_up_log(5, "a", 60)
    changes = spark.createDataFrame(log, SALES_LOG)
    changes.write.parquet(f"{scratch}/sales_changes.parquet")
    kinds = set()
    for first, last in ((20, 55), (46, 52)):
        found = sales.sales_version_diff(spark, scratch, {"a": first}, {"a": last}).collect()
        kinds |= {r["change"] for r in found}
        state = {r["sales_id"]: tuple(r)[1:] for r in ch.sales_as_of(changes, {"a": first}).collect()}
        for r in found:
            assert (tuple(r["before"]) if r["before"] else None) == state.pop(r["sales_id"], None)
            if r["after"]:
                state[r["sales_id"]] = tuple(r["after"])
        assert state == {r["sales_id"]: tuple(r)[1:] for r in ch.sales_as_of(changes, {"a": last}).collect()}
        back = sales.sales_version_diff(spark, scratch, {"a": last}, {"a": first}).collect()
        assert {(r["sales_id"], r["before"], r["after"]) for r in back} == {(r["sales_id"], r["after"], r["before"]) for r in found}
    assert kinds == {"added", "removed", "changed"}
