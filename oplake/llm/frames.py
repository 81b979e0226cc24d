"""Steps that several corpus operators share: stored intermediate tables, a
pre-filter for joins, and connected components."""
from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oplake.llm.hashing import mix
from oplake.session import new_work_dir

FILTER_BITS = 1 << 25
FILTER_PARTS = 16
EDGES_AT_ONCE = 1 << 20
BATCH_BYTES = 1 << 22


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Send rows to Python a few megabytes at a time.

    Every task holds a batch several times over, in Spark and in Python. By default that is up to
    10,000 whole texts.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    Later steps start from the files, so a lost executor costs no recomputation.
    """
    path = new_work_dir(frame.sparkSession, name)
    with small_batches(frame.sparkSession):
        frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def utf8(column: str = "text") -> Column:
    """A text column as its UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def rows_to_rows(function: Callable[[pa.RecordBatch], pa.RecordBatch]
                 ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that turns each batch into one batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(function, slices(batches))
    return run


def slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task holds results for few texts at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


class KeyFilter:
    """A test for 64-bit keys that is true for every key it was made from and for few others.

    Its size is fixed (4 MB), whatever the number of keys. Joins use it to drop
    most rows without a partner before they are shuffled; the join stays exact.
    """

    def __init__(self, bits: Broadcast) -> None:
        self.bits = bits

    def __call__(self, key: Column) -> Column:
        found = F.arrow_udf(lambda places: pa.array(self.hits(places.to_numpy())), "boolean")
        return found(self.place(key))

    @staticmethod
    def place(key: Column | str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))

    def hits(self, places: np.ndarray) -> np.ndarray:
        return (self.bits.value[places >> 6] >> (places & 63)) & 1 == 1

    def map_texts(self, docs: DataFrame, key: str, text: str | Column, function: Callable, schema: str) -> DataFrame:
        """Apply a function of batches (key, text) to the rows that pass, in one Python step."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                passed = batch.filter(pa.array(self.hits(batch.column(0).to_numpy())))
                if passed.num_rows:
                    yield function(passed.select([1, 2]))

        return docs.select(self.place(key).alias("_place"), F.col(key).alias("_key"), text).mapInArrow(run, schema)


def key_filter(keys: DataFrame, column: str) -> KeyFilter:
    """The filter that passes every value of a column."""
    return place_filter(keys.select(KeyFilter.place(column).alias("p")))


def place_filter(places: DataFrame) -> KeyFilter:
    """The filter whose bits are set at the places in column ``p``."""
    words = FILTER_BITS // 64

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches(batches, pa.schema([("cell", pa.int32()), ("bits", pa.int64())]))
        cell, bits = held["cell"].to_numpy(), held["bits"].to_numpy()
        part = cell // (words // FILTER_PARTS)
        for own in np.unique(part):
            table = np.zeros(words // FILTER_PARTS, np.int64)
            table[cell[part == own] % len(table)] = bits[part == own]
            yield pa.record_batch({"part": pa.array([own], pa.int32()), "bits": pa.array([table.tobytes()])})

    parts = (places.groupBy(F.shiftright("p", 6).cast("int").alias("cell"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(p & 63 AS int)))").alias("bits"))
             .repartition(FILTER_PARTS, F.floor(F.col("cell") / (words // FILTER_PARTS)))
             .mapInArrow(fill, "part int, bits binary"))
    with small_batches(places.sparkSession):
        parts = parts.collect()
    table = np.zeros((FILTER_PARTS, words // FILTER_PARTS), np.int64)
    for row in parts:
        table[row["part"]] = np.frombuffer(row["bits"], np.int64)
    return KeyFilter(places.sparkSession.sparkContext.broadcast(table.ravel()))


def forest(a: np.ndarray, b: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes of the edges (a, b), the first node each one reaches, and that node's place in the order.

    The order is random and differs from seed to seed.
    """
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    order = mix(nodes.astype(np.uint64) + np.uint64(seed)).astype(np.int64)
    sort = np.argsort(order)
    rank = np.empty_like(sort)
    rank[sort] = np.arange(len(sort))
    one, other = rank[ends].reshape(2, -1)
    root = np.arange(len(nodes))
    while len(one):
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while (root != (further := root[root])).any():
            root = further
        one, other = root[one], root[other]
        one, other = one[one != other], other[one != other]
    first = sort[root[rank]]
    return nodes, nodes[first], order[first]


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest id reachable from every node of an edge list (a, b).

    Tasks join the edges they hold, some at a time, and name each node's root. A node that got several
    roots links them; those links are the next, smaller edge list. Roots are the first in an order that is
    random in each round, so long paths shrink by a constant factor, and a node with very many edges is sent
    but once by each task. Returns (node, component) for every node that has an edge to another.
    """
    def roots(seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, count = [], 0
            for batch in batches:
                held.append([batch.column(i).to_numpy() for i in (0, 1)])
                count += batch.num_rows
                if count >= EDGES_AT_ONCE:
                    yield joined(held)
                    held, count = [], 0
            if count:
                yield joined(held)

        def joined(held: list) -> pa.RecordBatch:
            node, root, order = forest(*(np.concatenate(ends) for ends in zip(*held, strict=True)), seed)
            return pa.record_batch({"node": node, "root": root, "order": order})
        return run

    rounds = []
    while not rounds or not edges.isEmpty():
        found = (edges.where("a != b").select("a", "b").mapInArrow(roots(len(rounds)), "node long, root long, order long")
                 .groupBy("node").agg(F.collect_set(F.struct("order", "root")).alias("roots")))
        rounds.append(stored(found.select("node", F.array_min("roots")["root"].alias("component"), "roots.root"), "roots"))
        edges = rounds[-1].where(F.size("root") > 1).select(F.col("component").alias("a"), F.explode("root").alias("b"))
    nodes = rounds[0].select("node", "component")
    for later in rounds[1:]:
        nodes = nodes.join(later.select(F.col("node").alias("component"), F.col("component").alias("further")), "component", "left")
        nodes = nodes.select("node", F.coalesce("further", "component").alias("component"))
    nodes = stored(nodes, "components")
    least = nodes.groupBy("component").agg(F.min("node").alias("least"))
    return nodes.join(least, "component").select("node", F.col("least").alias("component"))
