"""Source divergence against a plain count in Python."""
import random
import re
from collections import Counter, defaultdict

import numpy as np

from oplake.llm import source_audit as sa

SCHEMA = "doc_id long, text string, lang string, source string, term string"


def expected(rows, least, top):
    count, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, _ in rows:
        lang, source = lang or "", source or ""
        found = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")
        found = [re.sub("[A-Z]", lambda m: m.group().lower(), t) for t in found]
        groups.add((lang, source))
        count[lang, source].update(found)
        docs[lang].update(set(found))
    out = set()
    kept = {lang: [t for t in docs[lang] if docs[lang][t] >= least] for lang in {g[0] for g in groups}}

    def shares(counts, terms):
        below = sum(counts[t] for t in terms) + 5 * len(terms)
        return {t: 1 + 10**9 * (counts[t] + 5) // below for t in terms}

    def ranked(lang, source, part, values, most=None):
        best = sorted(values.items(), key=lambda v: (-v[1], v[0].encode()))[:most]
        out.update((lang, source, part, item, value, i) for i, (item, value) in enumerate(best, 1))

    p = {g: shares(count[g], kept[g[0]]) for g in groups}
    for lang, source in groups:
        terms = kept[lang]
        q = shares(sum((count[g] for g in groups if g[0] == lang), Counter()), terms)
        mine = p[lang, source]
        ranked(lang, source, "pair", {s: sum(abs(mine[t] - p[lang, s][t]) for t in terms)
                                      for la, s in groups if la == lang and s != source})
        ranked(lang, source, "term", {t: mine[t] - q[t] for t in terms
                                      if count[lang, source][t] and mine[t] > q[t]}, top)
    return out


def random_rows(count=300):
    rng = random.Random(5)
    words = ["Zug", "zug", "schön", "SCHÖN", "abcdefgh", "abcdefghi", "abcdefghijklmnopq", "abcdefghijklmnopr", "a", "b",
             "x1y", "é", "don't", "\x7f", "foo_bar", "日本語テキスト"]
    rows = []
    for i in range(count):
        text = " ".join(rng.choices(words, weights=range(len(words), 0, -1), k=rng.randrange(12)))
        rows.append((i, text, rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s10", None]), "x"))
    return rows + [(1, None, "fr", "lonely", "x"), (None, "", "it", "b", "x"), (None, "once", "it", "a", "x"), rows[0], rows[0]]


def test_equals_a_plain_count(spark):
    rows = random_rows()
    got = sa.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(3), least_docs=10, top=3)
    assert {tuple(r) for r in got.collect()} == expected(rows, 10, 3)


def test_many_sources_in_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(sa, "TILE", 2)
    monkeypatch.setattr(sa, "SLICE_BYTES", 100)
    rows = [(i, f"common word{i % 7} common", "en", f"s{i % 5}", None) for i in range(60)]
    got = sa.source_divergence(spark.createDataFrame(rows, SCHEMA), least_docs=5, top=50)
    assert {tuple(r) for r in got.collect()} == expected(rows, 5, 50)


def test_an_empty_table_gives_none(spark):
    assert sa.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pointers_sort_like_their_words():
    rng = random.Random(2)
    words = [bytes(rng.choices(b"ab", k=rng.randrange(1, 30))) for _ in range(500)]
    data = np.frombuffer(b" ".join(words) + bytes(9), np.uint8)
    length = np.array([len(w) for w in words])
    start = np.cumsum(length + 1) - length - 1
    order, first = sa.sort_pointers(data, start, start + length)
    assert [words[i] for i in order] == sorted(words)
    assert [words[order[i]] for i in first] == sorted(set(words))
