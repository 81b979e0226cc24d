"""Tables without a key, against a replay of the changes one at a time."""
import random
from collections import Counter

from oplake.operators.keyless import keyless_state

LOG = ("source string, op string, version long, seq long, before struct<id:int,a:string,b:int>, "
       "after struct<id:int,a:string,b:int>")


def replay(rows):
    tables = {}
    for source, op, version, _, before, after in sorted(dict((r[3], r) for r in rows).values(), key=lambda r: r[3]):
        held = tables.setdefault(source, Counter())
        old, new = before and before[1:], after and after[1:]
        if version is None:
            continue
        if op == "I" and new:
            held[new] += 1
        elif op == "D" and old and held[old]:
            held[old] -= 1
        elif op == "U" and old and new and held[old]:
            held[old] -= 1
            held[new] += 1
        elif op == "T":
            held.clear()
    return [(s, *r) for s, held in tables.items() for r in held.elements()]


def made_up_log(seed, length=120):
    rng = random.Random(seed)

    def image():
        return None if rng.random() < 0.05 else (rng.randrange(99), rng.choice(["x", "y", None]), rng.choice([1, 2, None]))

    rows = []
    for seq in range(length):
        op = rng.choices("IUDT", (4, 6, 3, 0.1))[0]
        rows.append((rng.choice(["p", "q"]), op, None if rng.random() < 0.1 else seq, seq,
                     image() if op in "UD" else None, image() if op in "IU" else None))
    rows += rng.sample(rows, 20)
    rng.shuffle(rows)
    return rows


def test_equals_a_replay_in_feed_order(spark):
    for seed in range(4):
        rows = made_up_log(seed)
        got = keyless_state(spark.createDataFrame(rows, LOG), ["a", "b"]).collect()
        assert sorted(map(tuple, got), key=repr) == sorted(replay(rows), key=repr)


def test_a_chain_of_updates_without_its_first_row_leaves_nothing(spark):
    rows = [("s", "U", 1, i, (0, "v", i), (0, "v", i + 1)) for i in range(5)]
    assert keyless_state(spark.createDataFrame(rows, LOG), ["a", "b"]).count() == 0
    assert keyless_state(spark.createDataFrame(rows[:0], LOG), ["a", "b"]).count() == 0
