"""Mix documents so that every source gives its share of the words.

A document may belong to several sources. Documents are summed up by membership pattern
(their set of sources), and a min-cost flow routes the words of the patterns to the quotas
of the sources. Taking a document again costs more each time, so words are repeated only
when a quota needs it. Documents are then picked in a seeded order.
"""
from __future__ import annotations

from collections.abc import Sequence
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oplake.llm.frames import stored

BINS = 4096
PLAN = pa.schema([("pattern", pa.string()), ("source_size", pa.int64()), ("target", pa.float64()),
                  ("whole", pa.int64()), ("rest", pa.int64())])


def capped_targets(sizes: Sequence[int], weights: Sequence[float], total: float, repeats: int) -> list[float]:
    """Shares of ``total`` by weight, none above ``repeats`` times its size.

    What a full source cannot take is shared again among the others by weight.
    """
    targets, free = [0.0] * len(sizes), [i for i, size in enumerate(sizes) if size and weights[i]]
    while free:
        weight = sum(weights[i] for i in free)
        full = [i for i in free if total * weights[i] / weight >= repeats * sizes[i]]
        if not full:
            for i in free:
                targets[i] = total * weights[i] / weight
            break
        for i in full:
            targets[i] = float(repeats * sizes[i])
        total -= sum(targets[i] for i in full)
        free = [i for i in free if i not in full]
    return targets


def route(patterns: Sequence[tuple[Sequence[int], int]], quotas: Sequence[int], repeats: int) -> list[int]:
    """Words each pattern gives, at the least cost of repetition, to fill the quotas.

    ``patterns`` holds (sources, words). The n-th copy of a word costs n - 1. Flow is sent
    along shortest paths, with potentials that keep the remaining costs non-negative.
    """
    graph: list[list[list[int]]] = [[] for _ in range(len(patterns) + len(quotas) + 2)]
    start, end = len(graph) - 2, len(graph) - 1

    def arc(a: int, b: int, room: int, cost: int) -> None:
        graph[a].append([b, room, cost, len(graph[b])])
        graph[b].append([a, 0, -cost, len(graph[a]) - 1])

    for i, (sources, words) in enumerate(patterns):
        for copy in range(repeats):
            arc(start, i, words, copy)
        for source in sources:
            arc(i, len(patterns) + source, repeats * words, 0)
    for source, quota in enumerate(quotas):
        arc(len(patterns) + source, end, quota, 0)
    height = [0] * len(graph)
    while True:
        far, came, queue = {start: 0}, {}, [(0, start)]
        while queue:
            cost, a = heappop(queue)
            if cost > far[a]:
                continue
            for k, (b, room, price, _) in enumerate(graph[a]):
                new = cost + price + height[a] - height[b]
                if room and new < far.get(b, new + 1):
                    far[b], came[b] = new, (a, k)
                    heappush(queue, (new, b))
        if end not in far:
            break
        most = max(far.values())
        height = [h + far.get(i, most) for i, h in enumerate(height)]
        path, b = [], end
        while b != start:
            a, k = came[b]
            path.append(graph[a][k])
            b = a
        sent = min(step[1] for step in path)
        for step in path:
            step[1] -= sent
            graph[step[0]][step[3]][1] += sent
    return [repeats * words - sum(step[1] for step in graph[start] if step[0] == i)
            for i, (_, words) in enumerate(patterns)]


def mixture(docs: DataFrame, weights: Sequence[float], share: float, repeats: int = 2, seed: int = 17,
            sources: str | None = None) -> DataFrame:
    """How many words a mix of sources takes from every document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``, or an array column named by ``sources``
    when documents belong to several. Other columns are ignored. A document's size is its
    number of words (runs of non-space characters); null has none. Sources in code-point order,
    null last, get ``weights`` in turn and divide ``share`` times all words. No source gives more
    than ``repeats`` times its size.

    Returns one row per input row: ``doc_id``, ``size``, ``source_size`` and ``target`` (of its
    source, or summed over its sources), ``copies`` and ``taken`` words. A pattern's words come
    within one document of what it is to give. The choice depends on ``seed`` and doc_id alone;
    rows that repeat a doc_id are drawn one after the other. An empty table gives an empty one.
    The table of patterns passes through the driver, so it must fit there.
    """
    spark = docs.sparkSession
    member = F.array_distinct(F.col(sources)) if sources else F.array("source")
    sized = stored(docs.select(
        "doc_id", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        member.cast("array<string>").alias("members")).withColumn("pattern", F.coalesce(F.to_json("members"), F.lit(""))), "sizes")
    found = sized.groupBy("pattern").agg(F.first("members").alias("members"), F.sum("size").alias("size")).collect()
    names = sorted({m for row in found for m in row["members"] or ()}, key=lambda m: (m is None, m or ""))
    sizes = [sum(row["size"] for row in found if m in (row["members"] or ())) for m in names]
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(names))],
                             share * sum(row["size"] for row in found), repeats)
    places = [[names.index(m) for m in row["members"] or ()] for row in found]
    given = route([(p, row["size"]) for p, row in zip(places, found, strict=True)], [round(t) for t in targets], repeats)
    rows = [(row["pattern"], sum(sizes[i] for i in p), sum(targets[i] for i in p), *divmod(g, max(1, row["size"])))
            for row, p, g in zip(found, places, given, strict=True)]
    # As an Arrow table it needs no Python processes on the executors; a list of rows starts one for each core.
    plan = spark.createDataFrame(pa.Table.from_pylist([dict(zip(PLAN.names, row, strict=True)) for row in rows], PLAN))

    order = F.xxhash64("doc_id", F.lit(seed))
    binned = sized.withColumn("order", order).withColumn("bin", F.pmod("order", F.lit(BINS)))
    before = binned.groupBy("pattern", "bin").agg(F.sum("size").alias("held")).withColumn(
        "before", F.sum("held").over(Window.partitionBy("pattern").orderBy("bin")) - F.col("held"))
    within = Window.partitionBy("pattern", "bin").orderBy("order", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    reached = F.col("before") + F.sum("size").over(within) - F.col("size") / 2
    return (binned.join(before.join(plan, "pattern"), ["pattern", "bin"])
            .withColumn("copies", F.col("whole") + (reached < F.col("rest")).cast("long"))
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))
