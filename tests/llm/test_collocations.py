"""Collocations against a plain count in Python, and the filters that hold the counts."""
import random
import re
from collections import Counter, defaultdict

import numpy as np

from oplake.llm import collocations as co

SCHEMA = "doc_id long, text string, lang string, n long, word string"


def expected(rows, least, top):
    count, total = defaultdict(Counter), Counter()
    for _, text, lang, _, _ in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 5):
                count[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in count.items():
        found = []
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in often.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in often.items()):
                continue
            score, _, le, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), le, r))
        out += [(lang, i, p.decode(), -a, le, r, total[lang], -s) for i, (s, a, p, le, r) in enumerate(sorted(found)[:top], 1)]
    return out


def random_rows(count=400):
    rng = random.Random(8)
    common = ["New York City", "ça va bien", "in spite of the", "a a a a a", "x\ty", "Zug um Zug"]
    single = ["the", "of", "city", "é", "#1", "zug", "a", "don't", "und"]
    rows = []
    for i in range(count):
        words = [rng.choice(common) if rng.random() < 0.3 else rng.choice(single) for _ in range(rng.randrange(14))]
        text = "".join(w + rng.choice([" ", " ", "  ", ", ", ".\n", "\r", "\x0b", ""]) for w in words)
        rows.append((i, text, rng.choice(["en", "en", "de", None]), 1, "w"))
    return [*rows, (None, None, None, 1, "w"), (1, "", "en", 1, "w"), (2, "of the", "rare", 1, "w"), rows[0], rows[0]]


def compare(spark, rows, least, top):
    got = co.collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), least=least, top=top).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows, least, top))
    return got


def test_equals_a_plain_count(spark):
    assert len(compare(spark, random_rows(), 8, 25)) > 20


def test_small_blocks_and_many_ranges(spark, monkeypatch):
    for name, value in (("BLOCK_BYTES", 50), ("HELD_KEYS", 40), ("RANGE_KEYS", 100)):
        monkeypatch.setattr(co, name, value)
    compare(spark, random_rows(150), 5, 2000)


def test_an_empty_table_gives_none(spark):
    assert co.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_filters_lose_nothing():
    rng = np.random.default_rng(3)
    for half in (2, 17, 32):
        bits = 2 * half
        left, right = (rng.integers(0, 2**bits, 3000, dtype=np.uint64, endpoint=False) >> np.uint64(s) for s in (0, bits // 2))
        left[:1000], right[:1000] = left[0], right[0]
        moved = co.permute(left, right, bits)
        back = co.restore(*moved, bits)
        assert (back[0] == left).all() and (back[1] == right).all()
        count = rng.integers(1, 400, 3000)
        wanted = Counter()
        for a, b, n in zip(*moved, count, strict=True):
            wanted[int(a), int(b)] += int(n)
        for ranges in (0, 1, 3):
            got, last = Counter(), -1
            for row in co.filters(*moved, count, bits, ranges):
                assert row[0] > last
                last = row[0]
                a, b, n = co.entries(*row, bits=bits, ranges=ranges)
                got.update(dict(zip(zip(a.tolist(), b.tolist(), strict=True), n.tolist(), strict=True)))
            assert got == wanted
