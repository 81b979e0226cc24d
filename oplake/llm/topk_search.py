"""Exact nearest vectors by integer inner product, with block-at-a-time pruning.

Vectors are stored as shards of consecutive ids, cut into blocks. A block's forward index is
the matrix of its vectors; its largest and smallest value per component bound every score in
it. Each query visits the blocks of a shard in order of that bound, and stops when the bound
falls below its k-th best score.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oplake.llm.frames import stored

SHARD = 8192
BLOCK = 256
QUERIES = 512
NONE = np.iinfo(np.int64).min


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Rows packed together: ids and a matrix of ``floor(scale * x)``, shorter vectors filled with 0.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SHARD):
                part = batch.slice(at, SHARD)
                rows = part.column(1).to_pylist()
                wide = max(map(len, rows), default=0)
                matrix = np.zeros((len(rows), wide), np.int64)
                for row, values in zip(matrix, rows, strict=True):
                    row[:len(values)] = np.floor(scale * np.array(values, np.float64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column(0).cast(pa.int64()).to_numpy().tobytes()]), pa.array([matrix.tobytes()]),
                     pa.array([wide], pa.int32())], ["ids", "matrix", "wide"])

    whole = F.col("vector").isNotNull() & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.where("id IS NOT NULL").select("id", F.col("vector").cast("array<double>").alias("vector"))
            .where(whole).mapInArrow(run, "ids binary, matrix binary, wide int"))


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b.T, in floating point where that is exact."""
    top = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if top < 2**53 else a @ b.T


def search_shard(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, matrix: np.ndarray, k: int
                 ) -> tuple[np.ndarray, np.ndarray]:
    """The k best (ids, scores) of a shard for each query; unused places score ``NONE``."""
    starts = np.arange(0, len(ids), BLOCK)
    high, low = np.maximum.reduceat(matrix, starts), np.minimum.reduceat(matrix, starts)
    bounds = _product(np.maximum(queries, 0), high) + _product(np.minimum(queries, 0), low)
    order = np.argsort(-bounds, axis=1, kind="stable")
    best, scores = np.zeros((len(queries), k), np.int64), np.full((len(queries), k), NONE)
    active = np.arange(len(queries))
    for place in range(len(starts)):
        active = active[bounds[active, order[active, place]] >= scores[active, -1]]
        blocks = order[active, place]
        for block in np.unique(blocks):
            mine, rows = active[blocks == block], slice(block * BLOCK, (block + 1) * BLOCK)
            found = _product(queries[mine], matrix[rows])
            found[query_ids[mine, None] == ids[rows]] = NONE
            both = np.concatenate([scores[mine], found], axis=1)
            names = np.concatenate([best[mine], np.broadcast_to(ids[rows], found.shape)], axis=1)
            first = np.lexsort((names, -np.maximum(both, NONE + 1)), axis=1)[:, :k]
            scores[mine], best[mine] = np.take_along_axis(both, first, 1), np.take_along_axis(names, first, 1)
    return best, scores


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the highest inner product for every query, the query's own id excepted.

    Both tables have ``id`` and ``vector``; other columns are ignored. Components are turned into
    ``floor(256 * x)``. Rows with a null id, a null vector or a null or non-finite component take
    no part. Vectors of unequal length are compared as if the shorter ended in zeros. Ties go to the
    smaller id. Rows that repeat an id are candidates each. Returns ``query_id``, ``rank`` from 1,
    ``id`` and ``score``; fewer than k rows where there are fewer candidates.
    """
    shards = stored(quantised(vectors.repartitionByRange("id").sortWithinPartitions("id")), "shards")
    groups = stored(quantised(queries), "queries")
    deals = max(1, groups.count())  # of thousands of queries each

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, asked = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                wide = max(row["wide"], row["query_wide"])
                matrix, questions = (np.pad(np.frombuffer(row[m], np.int64).reshape(-1, row[w]) if row[w] else
                                            np.zeros((n, 0), np.int64), ((0, 0), (0, wide - row[w])))
                                     for m, w, n in (("matrix", "wide", len(ids)), ("queries", "query_wide", len(asked))))
                for at in range(0, len(asked), QUERIES):
                    own = asked[at:at + QUERIES]
                    best, scores = search_shard(own, questions[at:at + QUERIES], ids, matrix, k)
                    real = scores != NONE
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.broadcast_to(own[:, None], real.shape)[real]), pa.array(best[real]),
                         pa.array(scores[real])], ["query_id", "id", "score"])

    pairs = shards.withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(deals - 1)))).join(
        groups.select(F.pmod(F.xxhash64("ids"), F.lit(deals)).cast("int").alias("deal"), F.col("ids").alias("query_ids"), F.col("matrix").alias("queries"),
                      F.col("wide").alias("query_wide")), "deal").drop("deal")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (pairs.mapInArrow(run, "query_id long, id long, score long")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
