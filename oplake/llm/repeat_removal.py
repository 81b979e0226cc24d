"""Remove every passage of at least so many bytes that also occurs elsewhere.

Sorting all suffixes of a corpus would cost many times its size. Equal windows of the repeat
length have the same anchor: the place of their smallest substring hash. So texts are cut into
contexts, runs of windows with one anchor, and only suffixes below one anchor can share enough.

- A context that occurs twice as a whole is covered.
- Different contexts of one anchor get an enhanced suffix array. A stack scan over its common
  prefixes builds the tree of repeat intervals. An interval whose occurrences have different
  bytes before them is a maximal repeat, and covers all its occurrences.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oplake.llm.frames import key_filter, rows_to_rows, slices, stored, utf8
from oplake.llm.hashing import BLOCK, byte_sums, mix, span_hashes, window_minima

ANCHOR = 32
TILE = 4096


def contexts(texts: list[bytes], least: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, start, length, anchor hash, context hash) of all contexts, some texts at a time."""
    wide = min(ANCHOR, least)
    parts = [(i, at, text[at:at + BLOCK]) for i, text in enumerate(texts) if len(text) >= least
             for at in range(0, len(text) - least + 1, BLOCK - least + 1)]
    at = 0
    while at < len(parts):
        first, size = at, 0
        while at < len(parts) and (at == first or size + len(parts[at][2]) <= BLOCK):
            size += len(parts[at][2])
            at += 1
        own = parts[first:at]
        sums = byte_sums(np.frombuffer(b"".join(p[2] for p in own), np.uint8))
        places = np.arange(size - wide + 1)
        anchors = window_minima(span_hashes(sums, places, places + wide), least - wide + 1)
        sizes = np.array([len(p[2]) for p in own])
        ends = np.cumsum(sizes)
        part = np.repeat(np.arange(len(own)), sizes)[:len(anchors)]
        inside = np.arange(len(anchors)) + least <= ends[part]
        window = np.flatnonzero(inside)
        new = np.flatnonzero((np.diff(anchors[window], prepend=-1) != 0) | (np.diff(part[window], prepend=-1) != 0))
        start, last = window[new], window[np.append(new[1:], len(window)) - 1]
        anchor, mine = anchors[start], part[start]
        yield (np.array([p[0] for p in own])[mine], start - (ends - sizes)[mine] + np.array([p[1] for p in own])[mine],
               last + least - start, span_hashes(sums, anchor, anchor + wide),
               mix(span_hashes(sums, start, last + least) + np.uint64(1)))


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differ.bit_length() + 7) // 8


def maximal_repeats(strings: list[bytes], least: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Length and all occurrences (string, start) of each maximal repeat of at least ``least`` bytes."""
    suffixes = sorted((text[at:], i, at) for i, text in enumerate(strings) for at in range(len(text) - least + 1))
    stack: list[list[int]] = []  # common length, first suffix, byte before all occurrences or -1
    before = [strings[i][at - 1] if at else -1 for _, i, at in suffixes]
    for k in range(1, len(suffixes) + 1):
        a, b = suffixes[k - 1][0], suffixes[k][0] if k < len(suffixes) else b""
        shared = common_prefix(a, b) if a[:least] == b[:least] else 0
        first, left = k - 1, before[k - 1]
        while stack and stack[-1][0] > shared:
            length, first, seen = stack.pop()
            left = seen if seen == left else -1
            if left == -1:
                yield length, [(i, at) for _, i, at in suffixes[first:k]]
        if stack and stack[-1][0] == shared:
            stack[-1][2] = left if stack[-1][2] == left else -1
        elif shared:
            stack.append([shared, first, left])


def covered(strings: list[bytes], least: int) -> list[list[tuple[int, int]]]:
    """Spans (start, end) of each string that a repeat covers, joined where they meet."""
    reach = [np.zeros(len(s) + 1, np.int64) for s in strings]
    for length, places in maximal_repeats(strings, least):
        for i, at in places:
            reach[i][at] = max(reach[i][at], at + length)
    return [joined([(int(at), int(ends[at])) for at in np.flatnonzero(ends)]) for ends in reach]


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _row() -> Column:
    return F.xxhash64("doc_id", "text")


def repeated_spans(docs: DataFrame, least: int) -> DataFrame:
    """Spans (``row``, ``start``, ``length``) that repeats cover; a row is known by its hash."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = batch.column(0).to_numpy()
            for text, start, length, anchor, context in contexts(batch.column(1).to_pylist(), least):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[text]), pa.array(start.astype(np.int64)), pa.array(length.astype(np.int32)),
                     pa.array(anchor.astype(np.int64)), pa.array(context.astype(np.int64))],
                    ["row", "start", "length", "anchor", "context"])

    found = stored(docs.select(_row(), utf8()).mapInArrow(
        cut, "row long, start long, length int, anchor long, context long"), "contexts")
    again = key_filter(found.groupBy("anchor").count().where("count > 1"), "anchor")
    found = stored(found.where(again(F.col("anchor"))), "repeated")
    variants = stored(found.groupBy("anchor", "context").agg(
        F.count("*").alias("times"), F.min(F.struct("row", "start", "length")).alias("one")), "variants")
    whole = found.join(variants.where("times > 1").select("anchor", "context"), ["anchor", "context"]).select(
        "row", "start", F.col("length").cast("long").alias("length"))
    mixed = variants.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select(
        "anchor", F.ceil(F.col("n") / TILE).cast("int").alias("tiles"))
    return whole.unionAll(_partly(docs, stored(variants.join(mixed, "anchor"), "mixed"), least))


def _partly(docs: DataFrame, variants: DataFrame, least: int) -> DataFrame:
    """Covered spans of contexts that occur once but share some windows with others of their anchor."""
    def slices(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = [[(text[p["start"]:p["start"] + p["length"]]) for p in places]
               for text, places in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)]
        flat = [p for places in batch.column(1).to_pylist() for p in places]
        names = ("row", "start", "anchor", "times", "tile", "tiles")
        return pa.RecordBatch.from_arrays([*(pa.array([p[n] for p in flat], pa.int64()) for n in names),
                                           pa.array([s for own in out for s in own], pa.binary())], [*names, "bytes"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for members in batch.column(0).to_pylist():
                for m, spans in zip(members, covered([m["bytes"] for m in members], least), strict=True):
                    if m["times"] == 1:
                        rows += [(m["row"], m["start"] + a, b - a) for a, b in spans]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)],
                                             ["row", "start", "length"])

    places = variants.select(
        F.col("one.row").alias("row"), F.struct("one.row", "one.start", "one.length", "anchor", "times", "tiles",
                                                F.pmod("context", F.col("tiles")).alias("tile")).alias("place")
    ).groupBy("row").agg(F.collect_list("place").alias("places"))
    wanted = key_filter(places, "row")
    texts = docs.select(_row().alias("row"), utf8().alias("bytes")).where(wanted(F.col("row"))).dropDuplicates(["row"])
    cut = texts.join(places, "row").select("bytes", "places").mapInArrow(
        rows_to_rows(slices), "row long, start long, anchor long, times long, tile long, tiles long, bytes binary")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("other")
    return (cut.select("*", other).groupBy("anchor", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
            .agg(F.collect_list(F.struct("row", "start", "times", "bytes")).alias("members"))
            .select("members").mapInArrow(scan, "row long, start long, length long"))


def without_repeats(docs: DataFrame, least: int = 200) -> DataFrame:
    """Every text without the bytes that a repeated string of ``least`` bytes covers.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and null counts as empty. Texts are
    taken as UTF-8 bytes. A string counts as repeated when it also starts anywhere else, in the same text
    or another, overlaps included; repeated rows repeat each other. All occurrences go. Returns one row per
    input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes that stay, ``kept``. An empty
    table gives an empty one. Strings are compared by 64-bit hashes of their anchor and context.
    """
    spans = stored(repeated_spans(docs, least), "spans").groupBy("row").agg(
        F.collect_list(F.struct("start", "length")).alias("spans"))
    hit = key_filter(spans, "row")
    rows = docs.select("doc_id", _row().alias("row"), utf8().alias("bytes")).withColumn("hit", hit(F.col("row")))

    def remove(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            gone = joined([(s["start"], s["start"] + s["length"]) for s in spans or ()])
            edges = [0, *(x for span in gone for x in span), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            out.append((len(text), len(text) - len(kept), len(gone), kept))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), *(pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True))],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    none = F.lit(None).cast(spans.schema["spans"].dataType)
    joined_rows = rows.where("hit").join(spans, "row", "left").select("doc_id", "bytes", "spans").unionAll(
        rows.where("NOT hit").select("doc_id", "bytes", none))
    return joined_rows.mapInArrow(rows_to_rows(remove), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
