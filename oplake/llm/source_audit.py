"""How the words of each source differ from those of other sources and of the whole language.

Terms are counted by sorting pointers. Each task holds its texts in one buffer with a pointer to every
word start, and sorts the pointers by the bytes they point at: eight bytes at a time, and only where words
are still equal (a multikey quicksort whose keys are eight bytes wide). Pointers to one word then stand
together, in text order, so a run's length is the word's count, and the texts and sources it passes
through are its document frequency and source counts. Spark sums up the runs of all tasks.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oplake.llm.frames import stored, utf8

SLICE_BYTES = 12 << 20
SCALE = 1_000_000_000
SMOOTHING = 5
TILE = 512
_CODES = np.arange(256)
IS_TERM = (_CODES >= 0x80) | ((_CODES | 0x20) >= ord("a")) & ((_CODES | 0x20) <= ord("z"))
FOLDED = np.where((_CODES >= 65) & (_CODES <= 90), _CODES | 0x20, _CODES).astype(np.uint8)
COUNTED = "lang string, source string, term binary, n long, docs long"


def sort_pointers(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the words ``data[start:end]``, and where each run of equal words begins in it.

    ``data`` needs eight bytes after the last word. Words hold no zero bytes. Equal words keep their order.
    """
    windows = np.lib.stride_tricks.sliding_window_view(data, 8)

    def key(words: np.ndarray, depth: int) -> np.ndarray:
        at = start[words] + depth
        left = np.clip(end[words] - at, 0, 8).astype(np.uint64)
        held = windows[np.minimum(at, len(windows) - 1)].view(">u8").ravel().astype(np.uint64)
        return np.where(left > 0, held & (~np.uint64(0) << ((np.uint64(8) - np.maximum(left, 1)) * np.uint64(8))), 0)

    first = key(np.arange(len(start), dtype=np.int32), 0)
    order = np.argsort(first, kind="stable").astype(np.int32)
    first = first[order]
    new = np.ones(len(start), bool)
    new[1:] = first[1:] != first[:-1]
    depth, at = 8, np.arange(len(start))
    while len(at):
        # Go on with runs of two or more words of which some are longer.
        begin = np.flatnonzero(new[at])
        size = np.diff(np.append(begin, len(at)))
        longer = np.logical_or.reduceat(end[order[at]] - start[order[at]] > depth, begin)
        goes_on = longer & (size > 1)
        at = at[np.repeat(goes_on, size)]
        runs = np.repeat(np.arange(goes_on.sum()), size[goes_on])
        keys = key(order[at], depth)
        within = np.lexsort((keys, runs))
        order[at] = order[at][within]
        keys = keys[within]
        new[at[1:]] |= (keys[1:] != keys[:-1]) & (runs[1:] == runs[:-1])
        depth += 8
    return order, np.flatnonzero(new)


def count_terms(texts: pa.Table) -> pa.RecordBatch:
    """Count and number of texts of each (lang, source, term) in columns lang, source and text."""
    texts = texts.sort_by([("lang", "ascending"), ("source", "ascending")])
    lang, source = (texts[c].combine_chunks().dictionary_encode() for c in ("lang", "source"))
    pair = lang.indices.to_numpy().astype(np.int64) * max(1, len(source.dictionary)) + source.indices.to_numpy()
    data = np.frombuffer(b"\0".join([*texts["text"].to_pylist(), bytes(8)]), np.uint8)
    data = FOLDED[data]
    edges = np.flatnonzero(np.diff(IS_TERM[data].view(np.int8), prepend=0, append=0)).astype(np.int32)
    start, end = edges[::2], edges[1::2]
    order, first = sort_pointers(data, start, end)
    begin = np.cumsum([0, *(len(t) + 1 for t in texts["text"].to_pylist())])
    text = np.repeat(np.arange(len(pair), dtype=np.int32), np.diff(np.searchsorted(start, begin)))[order]
    owner = pair[text]
    new_text, new_group = np.zeros((2, len(order)), bool)
    new_text[first] = new_group[first] = True
    new_text[1:] |= text[1:] != text[:-1]
    new_group[1:] |= owner[1:] != owner[:-1]
    at = np.flatnonzero(new_group)
    count = np.diff(np.append(at, len(order)))
    docs = np.add.reduceat(new_text.astype(np.int64), at) if len(at) else count
    raw = data.tobytes()
    terms = [raw[a:b] for a, b in zip(start[order[at]].tolist(), end[order[at]].tolist(), strict=True)]
    row = pa.array(text[at])
    return pa.RecordBatch.from_arrays(
        [lang.take(row).cast(pa.string()), source.take(row).cast(pa.string()), pa.array(terms, pa.binary()),
         pa.array(count, pa.int64()), pa.array(docs, pa.int64())], ["lang", "source", "term", "n", "docs"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, 64):
            part = batch.slice(at, 64)
            held.append(part)
            size += sum(map(len, part.column(2).to_pylist()))
            if size >= SLICE_BYTES:
                yield count_terms(pa.Table.from_batches(held))
                held, size = [], 0
    if held:
        yield count_terms(pa.Table.from_batches(held))


def _share(count: Column | int, total: str, kept: str) -> Column:
    """1 + floor(10**9 * (count + 5) / (total + 5 * kept)), exactly; null without kept terms."""
    top = (F.lit(count) if isinstance(count, int) else count).cast("decimal(18,0)") + SMOOTHING
    below = F.col(total).cast("decimal(18,0)") + F.col(kept).cast("decimal(18,0)") * SMOOTHING
    found = F.call_function("div", top.cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)"), F.nullif(below, F.lit(0)))
    return F.lit(1).cast("long") + found


def _pair_sums(terms: DataFrame, sources: DataFrame) -> DataFrame:
    """Summed difference of shares over all terms, for every two sources of a lang.

    ``terms`` holds per lang and term the shares of the sources that have it; ``sources`` the share of a
    term that a source lacks. Each task keeps one table of sums for each lang, at most ``TILE`` sources high.
    """
    # The result has a row for every two sources, so the list of sources is small beside it.
    table: dict[str, list[int]] = {}
    for row in sources.orderBy("lang", "place").select("lang", "blank").collect():
        table.setdefault(row["lang"], []).append(row["blank"] or 0)
    shared = terms.sparkSession.sparkContext.broadcast(table)
    langs = sources.groupBy("lang").agg(F.floor((F.count("*") - 1) / TILE).cast("int").alias("tiles"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            for lang, tile, found in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                blank = np.array(shared.value[lang], np.int64)
                total = sums.setdefault((lang, tile), np.zeros((min(TILE, len(blank) - tile * TILE), len(blank)), np.int64))
                if found is not None:  # none: a mark that the lang exists
                    for one in found:
                        blank[one["place"]] = one["p"]
                    total += np.abs(blank[tile * TILE:(tile + 1) * TILE, None] - blank)
        for (lang, tile), total in sums.items():
            a, b = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * total.size, pa.string()), pa.array(a.ravel() + tile * TILE, pa.int32()),
                 pa.array(b.ravel(), pa.int32()), pa.array(total.ravel())], ["lang", "a", "b", "value"])

    held = terms.groupBy("lang", "term").agg(F.collect_list(F.struct("place", "p")).alias("found")).select("lang", "found")
    marks = langs.select("lang", F.lit(None).cast("array<struct<place:int,p:long>>").alias("found"))
    sums = (held.unionAll(marks).join(F.broadcast(langs), "lang")
            .select("lang", F.explode(F.sequence(F.lit(0), "tiles")).alias("tile"), "found")
            .mapInArrow(add, "lang string, a int, b int, value long")
            .where("a != b").groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    one, other = (sources.select("lang", F.col("place").alias(at), F.col("source").alias(name))
                  for at, name in (("a", "source"), ("b", "item")))
    return sums.join(one, ["lang", "a"]).join(other, ["lang", "b"]).select("lang", "source", "item", "value")


def source_divergence(docs: DataFrame, least_docs: int = 30, top: int = 50) -> DataFrame:
    """How far the term shares of each source lie from those of other sources and of its whole lang.

    ``docs`` needs ``text``, ``lang`` and ``source``; null counts as '' in each, and other columns are
    ignored. Terms are runs of ASCII letters, in lower case, and non-ASCII characters. A lang keeps the terms
    in ``least_docs`` of its documents or more; repeated rows count as often as they occur. A term's share is
    1 + floor(10**9 * (count + 5) / (all counts + 5 * kept terms)).

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair`` has every other
    source of the lang with the summed difference of shares, 0 if no term is kept. Part ``term`` has the
    ``top`` terms that the source uses more than the lang, with the difference. Ranks go by falling value,
    then item. An empty table gives an empty one.
    """
    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")], utf8().alias("text"))
    counts = stored(texts.mapInArrow(_counted, COUNTED).groupBy("lang", "source", "term")
                    .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term_counts")
    kept = stored(counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"))
                  .where(F.col("docs") >= least_docs).drop("docs"), "kept_terms")
    found = stored(counts.select("lang", "source", "term", "n").join(kept, ["lang", "term"]), "source_terms")

    langs = kept.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("kept"))
    totals = found.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    sources = sources.fillna(0, ["total", "lang_total", "kept"]).withColumn("blank", _share(0, "total", "kept"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = stored(sources.withColumn("place", place), "sources")

    shares = found.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "place", _share(F.col("n"), "total", "kept").alias("p"),
        _share(F.col("lang_n"), "lang_total", "kept").alias("q"))
    pairs = _pair_sums(shares.select("lang", "term", "place", "p"), sources)
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    over = shares.where("p > q").select("lang", "source", F.col("term").cast("string").alias("item"),
                                        (F.col("p") - F.col("q")).alias("value"))
    over = over.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    pairs = pairs.withColumn("rank", F.row_number().over(order))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).unionAll(
        over.withColumn("part", F.lit("term")).select(columns))
