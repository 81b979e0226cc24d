"""Pack tokenized documents into few sequences of bounded length.

Pieces of documents are dealt to tasks, and each task packs its own best-fit. Nearly full
sequences are done. Underfull ones become single items of the next round, which fewer tasks
pack, like the levels of a tree, until one task is left or packing no longer saves anything.
"""
from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oplake.llm.frames import rows_to_rows, stored
from oplake.llm.tokens import encoder

TASK_ITEMS = 100_000
MERGED = 8
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = PIECES + ", item long, offset long, filled long"


def pieces(docs: DataFrame, ranks: str, length: int) -> DataFrame:
    """Every document's token ids plus a closing 0, cut from its end into pieces of ``length``."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(Path(ranks).read_bytes())

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        encode, rows = encoder(vocabulary.value).encode_marked, []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            ids = encode(text or "") + bytes(4)
            count = len(ids) // 4
            starts = [0, *range(count % length or length, count, length)]
            for k, (a, b) in enumerate(zip(starts, [*starts[1:], count], strict=True)):
                rows.append((doc_id, k, a, b - a, zlib.crc32(ids[4 * a:4 * b])))
        columns = zip(*rows, strict=True)
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                          ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(rows_to_rows(cut), PIECES)


def best_fit(lengths: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item, longest first, each in the fullest bin with room for it."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[list[int]] = [[] for _ in range(most + 1)]
    some, count = 0, 0  # bit r of some: a bin with r tokens left
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fits = some >> need
        if fits:
            left = need + (fits & -fits).bit_length() - 1
            place = room[left].pop()
            if not room[left]:
                some &= ~(1 << left)
        else:
            left, place, count = most, count, count + 1
        bins[i], offsets[i] = place, most - left
        if left > need:
            room[left - need].append(place)
            some |= 1 << (left - need)
    return bins, offsets


def pack(docs: DataFrame, ranks: str, length: int = 2048, slack: int = 8) -> DataFrame:
    """Place every document's tokens in sequences of at most ``length``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``ranks`` is the path of a
    byte-level BPE vocabulary; ``<|endoftext|>`` in a text is one token. Null texts count as empty; every document ends with id 0, so none
    is lost. Only documents longer than a sequence are cut, and only their first piece is shorter
    than one. Sequences with at most ``slack`` free tokens are final at once.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` in the document, ``length``,
    ``ids_crc32``, ``sequence_id`` and gapless ``offset`` in the sequence. Repeated rows are packed
    as often as they occur. An empty table gives an empty one.
    """
    def fit(level: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = [b for b in batches if b.num_rows]
            if not held:
                return
            rows = pa.Table.from_batches(held).sort_by([("item", "ascending"), ("offset", "ascending")])
            owner, item = rows["owner"].to_numpy(), rows["item"].to_numpy()
            for own in np.unique(owner):
                mine = np.flatnonzero(owner == own)
                _, first, which = np.unique(item[mine], return_index=True, return_inverse=True)
                lengths = rows["filled"].to_numpy()[mine][first]
                bins, offsets = best_fit(lengths, length)
                filled = np.bincount(bins, lengths).astype(np.int64)[bins]
                table = rows.take(pa.array(mine)).select(range(5))
                for name, values in (("item", (level << 56) + (int(own) << 32) + bins[which]),
                                     ("offset", rows["offset"].to_numpy()[mine] + offsets[which]),
                                     ("filled", filled[which])):
                    table = table.append_column(name, pa.array(values, pa.int64()))
                yield from table.to_batches()
        return run

    cut = stored(pieces(docs, ranks, length), "pieces")
    items = cut.select("*", F.monotonically_increasing_id().alias("item"), F.lit(0).cast("long").alias("offset"),
                       F.col("length").alias("filled"))
    count = items.count()
    tasks, level, done = max(1, -(-count // TASK_ITEMS)), 1, []
    while True:
        owned = items.withColumn("owner", F.pmod(F.xxhash64("item"), F.lit(tasks)))
        packed = stored(owned.repartition(tasks, "owner").mapInArrow(fit(level), PACKED), "packed")
        under = F.col("filled") < length - slack
        left = packed.where(under).agg(F.count_distinct("item")).first()[0]
        if tasks == 1 or left > 0.95 * count:
            done.append(packed)
            break
        done.append(packed.where(~under))
        items, count, tasks, level = packed.where(under), left, -(-tasks // MERGED), level + 1
    out = done[0]
    for part in done[1:]:
        out = out.unionAll(part)
    return out.select("doc_id", "piece", "start", "length", "ids_crc32", F.col("item").alias("sequence_id"), "offset")
