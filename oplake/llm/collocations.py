"""Phrases whose words belong together, from exact counts in mergeable quotient filters.

Texts are read once. Each block of text becomes a row of word numbers with its own word list; joins with the
counted vocabulary turn these into ids of the frequent words, so no task needs the whole vocabulary. The ids
of a phrase are packed into one number of up to 128 bits, which an invertible permutation spreads evenly.
The leading bits of the result, its quotient, pick a slot, and only the remainder is stored with a counter.
Nothing is lost, since the permutation can be undone. Each task sends one filter for each range of
quotients; filters of a range are merged in order, like sorted lists.
"""
from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oplake.llm.frames import FILTER_BITS, KeyFilter, place_filter, stored, utf8
from oplake.llm.hashing import mix
from oplake.operators.relational import with_positions

LONGEST = 4
BLOCK_BYTES = 8 << 20
HELD_KEYS = 1_000_000
RANGE_KEYS = 1_000_000
SCORE_SCALE = 2_000_000
WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]
FILTER = "part int, bits int, runs binary, low binary, high binary, counts binary, large binary"
# Marks that end a phrase become line feeds, tabs become spaces, and letters A to Z lower case.
_TO = bytes(10 if c in b".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
_TOKEN = re.compile(rb"\n+|[^ \n]+")
_ROUNDS = [np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)]


def permute(left: np.ndarray, right: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Spread numbers of ``2 * bits`` bits, given as two halves, evenly over their range."""
    mask = np.uint64(2**bits - 1)
    for c in _ROUNDS:
        left, right = right, left ^ (mix(right + c) & mask)
    return left, right


def restore(left: np.ndarray, right: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """What ``permute`` was given."""
    mask = np.uint64(2**bits - 1)
    for c in reversed(_ROUNDS):
        left, right = right ^ (mix(left + c) & mask), left
    return left, right


def _summed(left: np.ndarray, right: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys in order, each once, with their counts added."""
    order = np.lexsort((right, left))
    left, right, count = left[order], right[order], count[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(left) != 0) | (np.diff(right) != 0)])[:len(left)])
    return left[first], right[first], np.add.reduceat(count, first) if len(first) else count


def _bytes(values: np.ndarray, bits: int) -> bytes:
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :-(-bits // 8)].tobytes()


def _numbers(data: bytes, bits: int, count: int) -> np.ndarray:
    out = np.zeros((count, 8), np.uint8)
    width = -(-bits // 8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(count, width)
    return out.view("<u8").ravel()


def filters(left: np.ndarray, right: np.ndarray, count: np.ndarray, bits: int, ranges: int) -> Iterator[tuple]:
    """Counting quotient filters of permuted keys, one for each of ``2 ** ranges`` ranges that has any.

    ``runs`` has a 1 for each key and a 0 at the end of each slot. Counts from 255 on are in ``large``.
    """
    left, right, count = _summed(left, right, count)
    part = (left >> np.uint64(bits - ranges)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=1 << 62)).tolist()
    for a, b in zip(cuts, cuts[1:], strict=False):
        slots = min(bits - ranges, (b - a).bit_length())
        rest = bits - ranges - slots
        slot = (left[a:b] >> np.uint64(rest)).astype(np.int64) & ((1 << slots) - 1)
        runs = np.zeros(b - a + (1 << slots), bool)
        runs[np.arange(b - a) + slot] = True
        own = count[a:b]
        yield (int(part[a]), slots, np.packbits(runs).tobytes(), _bytes(right[a:b], bits),
               _bytes(left[a:b] & np.uint64((1 << rest) - 1), rest),
               np.minimum(own, 255).astype(np.uint8).tobytes(), own[own >= 255].astype("<i8").tobytes())


def entries(part: int, slots: int, runs: bytes, low: bytes, high: bytes, counts: bytes, large: bytes,
            bits: int, ranges: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The permuted keys of a filter, in order, and their counts."""
    count = np.frombuffer(counts, np.uint8).astype(np.int64)
    count[count == 255] = np.frombuffer(large, "<i8")
    rest = bits - ranges - slots
    slot = np.flatnonzero(np.unpackbits(np.frombuffer(runs, np.uint8))) - np.arange(len(count))
    left = (np.uint64(part) << np.uint64(bits - ranges)) | (slot.astype(np.uint64) << np.uint64(rest))
    return left | _numbers(high, rest, len(count)), _numbers(low, bits, len(count)), count


def text_blocks(docs: DataFrame) -> DataFrame:
    """Texts as word numbers: ``block``, ``lang``, ``tokens`` (32-bit, -1 ends a phrase) and ``words`` with counts."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            langs = batch.column(0).to_pylist()
            texts = batch.column(1).to_pylist()
            for lang in dict.fromkeys(langs):
                data = b"\n".join([t for t, own in zip(texts, langs, strict=True) if own == lang]).translate(_TO)
                at = 0
                while at < len(data):
                    end = data.find(b"\n", at + BLOCK_BYTES)
                    end = len(data) if end < 0 else end
                    found = pa.array(_TOKEN.findall(data, at, end), pa.large_binary()).dictionary_encode()
                    at = end
                    names = found.dictionary.to_pylist()
                    index = np.asarray(found.indices).astype(np.int64)
                    counts = np.bincount(index, minlength=len(names)).tolist()
                    breaks = np.array([name[:1] == b"\n" for name in names] or [False])
                    tokens = np.where(breaks[index], -1, index).astype("<i4").tobytes()
                    words = [{"at": i, "word": w, "n": n} for i, (w, n) in enumerate(zip(names, counts, strict=True)) if not breaks[i]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([number]), pa.array([lang]), pa.array([tokens], pa.binary()),
                         pa.array([words], pa.list_(pa.struct([("at", pa.int32()), ("word", pa.binary()), ("n", pa.int64())])))],
                        ["block", "lang", "tokens", "words"])
                    number += 1

    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), utf8()).mapInArrow(
        read, "block long, lang string, tokens binary, words array<struct<at:int,word:binary,n:long>>")


def count_phrases(blocks: DataFrame, bits: int, ranges: int, lengths: tuple[int, ...], least: int,
                  pairs: KeyFilter | None = None) -> DataFrame:
    """Phrases of the given lengths with ``least`` occurrences or more: ids ``w1`` to ``w4`` (0: none) and count ``a``.

    ``blocks`` holds ``tokens`` and the ``ids`` (at, id) of their frequent words. Phrases whose neighbouring
    words do not pass ``pairs`` are left out.
    """
    half = np.uint64(bits // 2)

    def packed(ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        none = np.uint64(0)
        good = ids > 0
        if pairs:
            left, right = permute(ids[:-1] << half | ids[1:], np.zeros(max(0, len(ids) - 1), np.uint64), bits)
            good = pairs.hits(place(left, right)) & good[:-1] & good[1:]
        for length in lengths:
            spans = length - 1 if pairs else length
            at = good[:max(0, len(good) - spans + 1)].copy()
            for i in range(1, spans):
                at &= good[i:i + len(at)]
            at = np.flatnonzero(at)
            w = [ids[at + i] if i < length else none for i in range(LONGEST)]
            yield permute(w[0] << half | w[1], np.zeros(len(at), np.uint64) | w[2] << half | w[3], bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def send() -> Iterator[pa.RecordBatch]:
            rows = list(filters(*map(np.concatenate, zip(*held, strict=True)), bits, ranges))
            held.clear()
            if rows:
                kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 5]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                 [c.split()[0] for c in FILTER.split(", ")])

        for batch in batches:
            for row in range(batch.num_rows):
                tokens = np.frombuffer(batch.column(0)[row].as_buffer(), "<i4")
                known = batch.column(1)[row].values.flatten()
                ids = np.zeros(int(tokens.max(initial=0)) + 2, np.uint64)  # the last one is for -1
                ids[known[0].to_numpy()] = known[1].to_numpy().astype(np.uint64)
                for left, right in packed(ids[tokens]):
                    held.append(_summed(left, right, np.ones(len(left), np.int64)))
                if sum(len(h[0]) for h in held) > HELD_KEYS:
                    yield from send()
        if held:
            yield from send()

    def merge(group: pa.Table) -> pa.Table:
        found = [entries(*row.values(), bits=bits, ranges=ranges) for row in group.to_pylist()]
        left, right, count = _summed(*map(np.concatenate, zip(*found, strict=True)))
        often = count >= least
        left, right = restore(left[often], right[often], bits)
        mask = np.uint64((1 << (bits // 2)) - 1)
        ids = (left >> half, left & mask, right >> half, right & mask)
        return pa.table([*[pa.array(w.astype(np.int64)) for w in ids], pa.array(count[often])], [*WORDS, "a"])

    return (blocks.select("tokens", "ids").mapInArrow(count, FILTER).groupBy("part")
            .applyInArrow(merge, ", ".join(f"{w} long" for w in WORDS) + ", a long"))


def place(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Where a permuted key stands in the filter of frequent pairs."""
    return ((left ^ right * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(FILTER_BITS)).astype(np.int64)


def _pair_filter(pairs: DataFrame, bits: int) -> KeyFilter:
    half = np.uint64(bits // 2)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch.column(i).to_numpy().astype(np.uint64) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(place(*permute(a << half | b, np.zeros_like(a), bits)))], ["p"])

    return place_filter(pairs.select("w1", "w2").mapInArrow(places, "p long"))


def _part(first: int, last: int) -> list:
    """Columns of the words ``first`` to ``last`` of a phrase, moved to its front."""
    return [(F.col(WORDS[first + i]) if first + i < last else F.lit(0).cast("long")).alias(w) for i, w in enumerate(WORDS)]


def _parts(phrases: DataFrame, spans: list[tuple[int, int, int, int]], *more: str) -> DataFrame:
    """Parts of phrases: for (length, first, last, k) the words from first to last, with ``k``."""
    size = sum((F.col(w) > 0).cast("int") for w in WORDS)
    each = [F.when(size == n, F.struct(*_part(a, b), F.lit(k).alias("k"))) for n, a, b, k in spans]
    return phrases.select(*more, F.explode(F.filter(F.array(*each), lambda x: x.isNotNull())).alias("_part")).select(*more, "_part.*")


def collocations(docs: DataFrame, least: int = 30, absorbed: int = 80, top: int = 2000) -> DataFrame:
    """The phrases of two to four words of each lang that say most about each other.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored. A null text is empty and a null lang
    ``und``. Phrases do not reach over ``. , ; : ! ?`` or line ends, and letters A to Z count as lower case. With
    ``a`` occurrences of a phrase, and ``l`` and ``r`` of the two parts that a cut leaves, its score is
    floor(2000000 * a / (l + r)) for the cut where that is lowest, the first of equal ones. A phrase with fewer
    than ``least`` occurrences is left out, and so is one within a longer phrase that has ``absorbed`` percent of
    its occurrences.

    Returns the ``top`` phrases of each lang: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all word
    occurrences) and ``score``, by falling score, then falling ``a``, then phrase. Repeated rows count each time. An
    empty table gives an empty one.
    """
    blocks = stored(text_blocks(docs), "blocks")
    counted = stored(blocks.select("lang", F.explode("words").alias("w")).groupBy("lang", "w.word").agg(F.sum("w.n").alias("n")),
                     "word_counts")
    totals = stored(counted.groupBy("lang").agg(F.sum("n").alias("n")), "lang_words")
    words = stored(with_positions(counted.where(F.col("n") >= least), [F.col("lang"), F.col("word")], "id"), "vocabulary")
    frequent, tokens = words.count(), totals.agg(F.sum("n")).first()[0] or 0
    # Ids must fit a quarter of the key each; the count of ranges grows with the input, not a range.
    bits = 2 * max(2, frequent.bit_length())
    ranges = min(bits - 1, max(0, (tokens // RANGE_KEYS).bit_length()))

    ids = (blocks.select("block", "lang", F.explode("words").alias("w")).select("block", "lang", "w.at", "w.word")
           .join(words.select("lang", "word", "id"), ["lang", "word"]).groupBy("block")
           .agg(F.collect_list(F.struct("at", "id")).alias("ids")))
    coded = stored(blocks.select("block", "tokens").join(ids, "block"), "coded")
    pairs = stored(count_phrases(coded, bits, ranges, (2,), least), "pairs")
    longer = stored(count_phrases(coded, bits, ranges, (3, 4), least, _pair_filter(pairs, bits)), "longer")
    phrases = pairs.unionAll(longer)
    single = words.select(F.col("id").alias("w1"), *[F.lit(0).cast("long").alias(w) for w in WORDS[1:]], F.col("n").alias("a"))

    lengths = range(2, LONGEST + 1)
    cuts = [(n, *span) for n in lengths for k in range(1, n) for span in ((0, k, k), (k, n, -k))]
    whole = F.struct(*WORDS).alias("whole")
    sides = (_parts(phrases.select("*", whole), cuts, "whole", "a").withColumnRenamed("a", "f")
             .join(single.unionAll(phrases), WORDS))
    cut = (sides.groupBy("whole", "f", F.abs("k").alias("cut"))
           .agg(F.max(F.when(F.col("k") > 0, F.col("a"))).alias("l"), F.max(F.when(F.col("k") < 0, F.col("a"))).alias("r")))
    exact = "decimal(19,0)"
    score = F.call_function("div", F.col("f").cast(exact) * F.lit(SCORE_SCALE).cast("decimal(7,0)"),
                            F.col("l").cast(exact) + F.col("r").cast(exact))
    scored = (cut.withColumn("score", score).groupBy("whole", "f").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
              .select("whole.*", F.col("f").alias("a"), "best.l", "best.r", "best.score"))

    inner = [(n, a, b, 0) for n in lengths for a in range(n) for b in range(a + 2, n + 1) if b - a < n]
    held = _parts(longer, inner, "a").groupBy(WORDS).agg(F.max("a").alias("most"))
    alone = scored.join(held, WORDS, "left").where(F.col("most").isNull() | (
        F.col("most").cast(exact) * 100 < F.col("a").cast(exact) * absorbed))

    best = alone.join(words.select(F.col("id").alias("w1"), "lang"), "w1")
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    best = stored(best.withColumn("rank", F.rank().over(by_score)).where(F.col("rank") <= top).drop("rank"), "best")
    spelt = (best.select(F.struct(*WORDS).alias("whole"), F.posexplode(F.array(*WORDS)).alias("at", "id")).where("id > 0")
             .join(words.select("id", "word"), "id").groupBy("whole")
             .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", F.col("word").cast("string").alias("word")))),
                                           lambda x: x["word"]), " ").alias("phrase")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.join(spelt.select("whole.*", "phrase"), WORDS).withColumn("rank", F.row_number().over(order).cast("long"))
            .where(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
