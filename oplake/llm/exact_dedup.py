"""Exact copies of documents, found through an extendible-hash index on shared files.

Distinct texts become index entries under a 64-bit key. A directory maps the leading key
bits to buckets. It starts with one bucket and doubles while a bucket is overfull, so every
bucket is a range of keys with a bounded number of entries. Entries are written to the
shared folder bucket by bucket, each bucket by one owner task. Different texts with one key
form a chain in their bucket.
"""
from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oplake.llm.frames import stored

MOST_BITS = 16


def normalised(text: str = "text") -> Column:
    """A text with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def split_buckets(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Bucket of each of the 2**16 key ranges: ranges share one until it would be overfull.

    A bucket that is overfull at the last doubling stays so; its entries are still all used.
    """
    buckets, open_ = np.zeros(len(counts), np.int64), np.ones(len(counts), bool)
    for depth in range(MOST_BITS + 1):
        width = len(counts) >> depth
        held = np.repeat(counts.reshape(-1, width).sum(1), width)
        settled = open_ & ((held <= capacity) | (width == 1))
        buckets[settled] = np.flatnonzero(settled) // width * width
        open_ &= ~settled
    return buckets


def build_index(docs: DataFrame, capacity: int = 1_000_000, key_bits: int = 64) -> DataFrame:
    """The index of distinct normalised texts of ``docs`` (``doc_id``, ``text``).

    Returns ``bucket``, ``key``, ``place`` in the key's chain, ``text_sha256``, the smallest
    ``keep_id`` and the ``group_size``. Texts fall into one entry only when all their bytes
    are equal. They are first summed up where they are read, so a text with very many copies
    is one row of each task. Fewer ``key_bits`` make longer chains, not other results.
    """
    text = normalised()
    entries = stored(
        docs.select("doc_id", text.alias("normal"))
        .groupBy(F.shiftright(F.xxhash64("normal"), 64 - key_bits).alias("key") if key_bits < 64
                 else F.xxhash64("normal").alias("key"), "normal")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("key", F.sha2(F.col("normal").cast("binary"), 256).alias("text_sha256"), "keep_id", "group_size"),
        "entries")
    leading = F.shiftright("key", max(0, key_bits - MOST_BITS)).cast("int") + (1 << (min(key_bits, MOST_BITS) - 1))
    counts = np.zeros(1 << MOST_BITS, np.int64)
    for row in entries.groupBy(leading.alias("range")).count().toLocalIterator():
        counts[row["range"]] = row["count"]
    directory = docs.sparkSession.createDataFrame(pa.table({
        "range": np.arange(len(counts), dtype=np.int32), "bucket": split_buckets(counts, capacity)}))
    chain = Window.partitionBy("bucket", "key").orderBy("text_sha256")
    index = (entries.withColumn("range", leading).join(F.broadcast(directory), "range")  # 65,536 rows at any size
             .repartition("bucket").withColumn("place", F.row_number().over(chain)))
    return stored(index.select("bucket", "key", "place", "text_sha256", "keep_id", "group_size"), "index")


def exact_copies(docs: DataFrame, capacity: int = 1_000_000, key_bits: int = 64) -> DataFrame:
    """For every document, the copy that stays: of equal texts the one with the smallest doc_id.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts are equal when
    they are identical after each run of white space is replaced by one space; null counts as
    empty. Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text. Rows that repeat the doc_id of the kept row are
    kept like it. Rows without a doc_id stay only when no copy has one. An empty table gives
    an empty one.
    """
    index = build_index(docs, capacity, key_bits).select("text_sha256", "keep_id", "group_size")
    rows = docs.select("doc_id", F.sha2(normalised().cast("binary"), 256).alias("text_sha256"))
    return rows.join(index, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
