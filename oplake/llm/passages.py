"""Find fuzzy passages that documents share, by chaining common word sequences.

Sampled sequences of words (seeds) are joined on their hash. The matches of two documents are chained
in order, with a cost for gaps, and the words around and between the seeds of a chain are aligned.

- A seed that few places hold is matched between all of them.
- A frequent seed is matched with the first document that has it, so very common passages give as many
  matches as they have copies, not pairs of copies. That document may hold a part of a passage only.
  Where seeds are frequent, two in a row and all runs of the least length are therefore matched as well:
  the first document with such a run holds the whole of it.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oplake.llm.frames import FILTER_BITS, KeyFilter, key_filter, place_filter, rows_to_rows, stored, utf8
from oplake.llm.hashing import mix, sequence_hashes, texts_words, window_minima

SEED = 5
WINDOW = 23
SHARE = 5  # every fifth sequence is a seed
GAP_COST = 0.05
FEW = 8  # places that are all matched with each other
REACH = 45  # matches further apart do not form a chain by themselves
STRIDE = 32
FIRM = 4
APART = 2000  # so many words without a common seed are not alike, and are not aligned


def seeds(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of a text's seeds, chosen by their hash alone, so that texts choose the same.

    These are the lowest of all hashes, which also find passages where every few words are changed, and
    the lowest of every window: any 50 words that two texts share hold two common seeds. A seed that repeats at once, as in a text that says one thing over and over, is numbered.
    """
    runs = sequence_hashes(hashes, SEED)
    step = 1 << 19
    places = np.unique(np.concatenate([np.empty(0, np.int64), *(
        window_minima(runs[at:at + step + WINDOW - 1], WINDOW) + at for at in range(0, len(runs), step)),
        np.flatnonzero(runs < np.uint64((1 << 64) // SHARE))]))
    found = runs[places]
    change = np.flatnonzero(np.diff(found, prepend=~found[:1]))
    nth = np.arange(len(found)) - np.repeat(change, np.diff(change, append=len(found)))
    return places, mix(found + nth.astype(np.uint64))


def frequent_runs(hashes: np.ndarray, frequent: KeyFilter, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of longer units where a text's seeds are frequent, with the places of their first and last words.

    These are two frequent seeds in a row, and every run of ``least`` words that starts with at most one other seed.
    Two texts that share a run with more of them meet under those seeds. Of a run, the last place is the furthest
    that is still chained with the first.
    """
    places, found = seeds(hashes)
    often = frequent.hits((found % np.uint64(FILTER_BITS)).astype(np.int64))
    at, seed = places[often], found[often]
    near = np.flatnonzero(np.diff(at) <= REACH)
    others = np.cumsum(np.bincount(places[~often] + 1, minlength=len(hashes) + 1))
    count = max(0, len(hashes) - least + 1) if len(at) else 0
    last = min(least - SEED, REACH)
    start = np.flatnonzero(others[last + 1:last + 1 + count] - others[:count] <= 1)
    runs = sequence_hashes(hashes, least)[start] if len(start) else np.empty(0, np.uint64)
    return (np.concatenate([mix(seed[near] + mix(seed[near + 1])), runs]),
            np.concatenate([at[near], start]), np.concatenate([at[near + 1], start + last]))


def chains(x: np.ndarray, y: np.ndarray) -> list[list[int]]:
    """Chains of matches (x, y) that rise in both texts, best first; each match is in one at most.

    The best chain up to a match extends the best one that ends before it in both texts, less the
    gap. A Fenwick tree over y holds the best ends so far.
    """
    order = np.lexsort((-y, x)).tolist()
    rank = np.unique(y, return_inverse=True)[1] + 1
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (int(rank.max()) + 1)
    score, before = [0.0] * len(x), [-1] * len(x)
    for i in order:
        best, at = (-np.inf, -1), int(rank[i]) - 1
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gain = best[0] - GAP_COST * float(x[i] + y[i])
        score[i] = SEED + max(0.0, gain)
        before[i] = best[1] if gain > 0 else -1
        entry, at = (score[i] + GAP_COST * float(x[i] + y[i]), i), int(rank[i])
        while at < len(tree):
            tree[at] = max(tree[at], entry)
            at += at & -at
    used, out = [False] * len(x), []
    for i in sorted(range(len(x)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if len(chain) > 1:
            out.append(chain[::-1])
    return out


def common_words(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Places of a longest common subsequence in both lists.

    Row i of the usual table is one integer: bit j is clear where word j of ``b`` adds a common word.
    """
    places: dict[int, int] = {}
    for j, word in enumerate(b):
        places[word] = places.get(word, 0) | 1 << j
    whole = (1 << len(b)) - 1
    rows = [whole]
    for word in a:
        same = rows[-1] & places.get(word, 0)
        rows.append((rows[-1] + same | rows[-1] - same) & whole)
    i, j, out = len(a), len(b), []
    while i and j:
        if rows[i] >> j - 1 & 1:
            j -= 1
        else:
            i -= 1
            if rows[i] >> j - 1 & 1:
                j -= 1
                out.append((i, j))
    return out[::-1]


def align(a: list[int], b: list[int], x: list[int], y: list[int]) -> list[tuple[int, int, int]]:
    """Runs of common words along a chain of seeds: start in both texts and length."""
    runs: list[list[int]] = []

    def add(i: int, j: int, size: int = 1) -> None:
        if runs and runs[-1][0] + runs[-1][2] == i and runs[-1][1] + runs[-1][2] == j:
            runs[-1][2] += size
        else:
            runs.append([i, j, size])

    i = j = 0
    for p, q in [*zip(x, y, strict=True), (len(a), len(b))]:
        if p < i or q < j:  # overlaps the run before
            continue
        size = 0
        while i + size < p and j + size < q and a[i + size] == b[j + size]:
            size += 1
        if size:
            add(i, j, size)
        i, j = i + size, j + size
        if p == len(a):
            break
        size = 0
        while p - size > i and q - size > j and a[p - size - 1] == b[q - size - 1]:
            size += 1
        if max(p - i, q - j) - size <= APART:
            for k, m in common_words(a[i:p - size], b[j:q - size]):
                add(i + k, j + m)
        add(p - size, q - size, size + SEED)
        i, j = p + SEED, q + SEED
    return [(i, j, size) for i, j, size in runs]


def stretches(runs: list[tuple[int, int, int]], least: int, percent: int) -> list[tuple[int, int, int, int, int]]:
    """The longest stretches of aligned runs that are long and alike enough, none over another.

    Gives start and end in both texts and the number of common words. A stretch starts and ends with
    several common words in a row, so that it does not reach for single ones in unrelated text.
    """
    p, q, size = np.array(runs, np.int64).reshape(-1, 3).T
    after = np.cumsum(size)
    before, firm = after - size, size >= FIRM
    todo, out = [(0, len(runs))], []
    while todo:
        low, high = todo.pop()
        best = (0, 0, 0)
        for i in low + np.flatnonzero(firm[low:high]):
            if after[high - 1] - before[i] <= best[0]:
                break
            common, long, other = (v[i:high] for v in (after, p + size, q + size))
            common, long, other = common - before[i], long - p[i], other - q[i]
            fits = np.flatnonzero(firm[i:high] & (np.minimum(long, other) >= least)
                                  & (100 * common >= percent * np.maximum(long, other)))
            if len(fits) and common[fits[-1]] > best[0]:
                best = (int(common[fits[-1]]), int(i), int(i + fits[-1]))
        if best[0]:
            common, i, j = best
            out.append((int(p[i]), int(p[j] + size[j]), int(q[i]), int(q[j] + size[j]), common))
            todo += [(low, i), (j + 1, high)]
    return sorted(out)


def shared_passages(docs: DataFrame, least: int = 50, percent: int = 80) -> DataFrame:
    """Passages of at least ``least`` words that a document shares with an earlier one.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Rows without a doc_id or text take no
    part; a doc_id that occurs again counts as the same document. A passage counts when ``percent`` of its
    words are common to both sides, in order. Every passage that several documents share is reported for each
    of them but the one with the smallest doc_id, against an earlier one that holds the whole of it; where few do,
    against each. Passages with changed words are found by the sequences that stayed the same, so some are missed.
    Returns ``doc_id``, ``start`` and ``end`` (in words), the same for the other document as ``source_id``,
    ``source_start`` and ``source_end``, and the number of ``common`` words. An empty table gives an empty one.
    """
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", utf8().alias("text"))

    def sample(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [seeds(hashes) for hashes, _ in texts_words(batch.column(1).to_pylist())]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch.column(0).to_numpy(), [len(p) for p, _ in found]), pa.int64()),
             pa.array(np.concatenate([p for p, _ in found]).astype(np.int32)),
             pa.array(np.concatenate([s for _, s in found]).astype(np.int64))], ["doc_id", "place", "seed"])

    def chained(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for doc_id, source, matches in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            x, y = (np.array([m[k] for m in matches]) for k in ("place", "at"))
            rows += [(doc_id, source, x[c].tolist(), y[c].tolist()) for c in chains(x, y)]
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()))
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                          ["doc_id", "source_id", "x", "y"])

    found = stored(docs.mapInArrow(rows_to_rows(sample), "doc_id long, place int, seed long"), "seeds")
    again = key_filter(found.groupBy("seed").count().where("count > 1"), "seed")
    found = stored(found.where(again(F.col("seed"))).selectExpr("seed AS key", "doc_id", "place", "place AS last"), "repeated")
    often = _often(found)
    frequent = place_filter(often.select(F.pmod("key", F.lit(FILTER_BITS)).alias("p")))

    def longer(batch: pa.RecordBatch) -> pa.RecordBatch:
        runs = [frequent_runs(hashes, frequent, least) for hashes, _ in texts_words(batch.column(1).to_pylist())]
        key, place, last = (np.concatenate(c) for c in zip(*runs, strict=True))
        return pa.RecordBatch.from_arrays(
            [pa.array(key.astype(np.int64)), pa.array(np.repeat(batch.column(0).to_numpy(), [len(r[0]) for r in runs]), pa.int64()),
             pa.array(place.astype(np.int32)), pa.array(last.astype(np.int32))], ["key", "doc_id", "place", "last"])

    runs = stored(docs.mapInArrow(rows_to_rows(longer), "key long, doc_id long, place int, last int"), "runs")
    ends = _partners(runs, _often(runs)).groupBy(
        "doc_id", "source_id", F.expr("place - at"), F.floor(F.col("place") / STRIDE)).agg(
        F.min(F.struct("place", "at", "last", "last_at")).alias("run")).selectExpr(
        "doc_id", "source_id", "explode(array(struct(run.place, run.at), struct(run.last AS place, run.last_at AS at))) AS match")
    matches = _partners(found, often).select("doc_id", "source_id", F.struct("place", "at").alias("match")).unionAll(ends)
    matches = matches.groupBy("doc_id", "source_id").agg(F.collect_set("match").alias("matches")).where("size(matches) > 1")
    pairs = stored(matches.mapInArrow(
        rows_to_rows(chained), "doc_id long, source_id long, x array<int>, y array<int>")
        .withColumn("id", F.monotonically_increasing_id()), "chains")
    return _aligned(docs, pairs, least, percent)


def _often(entries: DataFrame) -> DataFrame:
    """Keys that more than a few places hold, with the first of these."""
    return stored(entries.groupBy("key").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "place", "last")).alias("first"))
                  .where(F.col("n") > FEW).select("key", "first"), "often")


def _partners(entries: DataFrame, often: DataFrame) -> DataFrame:
    """Places with a common key in a document and an earlier one: the first for frequent keys, else every one."""
    held = entries.join(often, "key", "left")
    many = held.where("first IS NOT NULL AND doc_id > first.doc_id").selectExpr(
        "doc_id", "first.doc_id AS source_id", "place", "first.place AS at", "last", "first.last AS last_at")
    few = held.where("first IS NULL").drop("first")
    earlier = few.selectExpr("key", "doc_id AS source_id", "place AS at", "last AS last_at")
    return many.unionAll(few.join(earlier, "key").where("doc_id > source_id").select(many.columns))


def _aligned(docs: DataFrame, pairs: DataFrame, least: int, percent: int) -> DataFrame:
    """Passages of chained pairs, from the words of both documents around each chain."""
    def hashed(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [(h & np.uint64(0x7FFFFFFF)).astype(np.int32).tobytes() for h, _ in texts_words(batch.column(1).to_pylist())]
        return pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(found, pa.binary())], ["doc", "words"])

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for r in batch.to_pylist():
            a, b = (np.frombuffer(r[k], np.int32).tolist() for k in ("a", "b"))
            runs = align(a, b, [v - r["a0"] for v in r["x"]], [v - r["b0"] for v in r["y"]])
            rows += [(r["doc_id"], start + r["a0"], end + r["a0"], r["source_id"], other + r["b0"], other_end + r["b0"], common)
                     for start, end, other, other_end, common in stretches(runs, least, percent)]
        names = ("doc_id", "start", "end", "source_id", "source_start", "source_end", "common")
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(7)], list(names))

    def side(doc: str, places: str) -> DataFrame:
        start = F.greatest(F.lit(0), F.element_at(places, 1) - least)
        return pairs.select("id", F.col(doc).alias("doc"), start.alias("from"),
                            (F.element_at(places, -1) + SEED + least - start).alias("size"))

    wanted = key_filter(pairs.select(F.explode(F.array("doc_id", "source_id")).alias("doc")), "doc")
    words = stored(wanted.map_texts(docs, "doc_id", "text", hashed, "doc long, words binary").dropDuplicates(["doc"]), "words")
    a, b = (side(doc, places).join(words, "doc").select(
        "id", F.col("from").alias(f"{name}0"), F.substring("words", F.col("from") * 4 + 1, F.col("size") * 4).alias(name))
        for name, doc, places in (("a", "doc_id", "x"), ("b", "source_id", "y")))
    return pairs.join(a, "id").join(b, "id").mapInArrow(
        rows_to_rows(compare), "doc_id long, start long, end long, source_id long, source_start long, source_end long, common long")
