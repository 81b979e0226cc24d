"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The join is exact. All documents put their tokens (shingle hashes) in one order, rare
ones first. Two similar sets must then share three tokens of their extended prefixes,
the first ``n - ceil(t * n) + 3`` ones (or all they share, if less).

- A token that few sets hold in their prefixes is indexed alone. Pairs that meet under
  three such tokens are candidates.
- Pairs under a frequent token would grow with the square of its holders. Sets that hold
  one are indexed by combinations of tokens: a set's tokens are dealt by hash into more
  groups than two similar sets can have differences, so that similar sets agree on every
  token of some group.

Candidates are then compared in full.
"""
from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oplake.llm.frames import (FILTER_BITS, KeyFilter, connected_components, key_filter, place_filter, rows_to_rows,
                               stored, utf8)
from oplake.llm.hashing import mix, sequence_hashes, shingle_set, texts_words

SHARED = 3
FREQUENT = 16
TILE_TOKENS = 1 << 18
COMMON = 8
MAP_TILE = 1 << 22
MAP_CELLS = 1 << 20


def _prefix_length(count: int, percent: int) -> int:
    return count - -(-percent * count // 100) + SHARED


def frequent_tokens(docs: DataFrame, words: int, percent: int) -> KeyFilter:
    """A test for shingles that many documents hold among their first ones in hash order.

    They are counted over all documents, so at any size of the corpus a prefix that puts them
    last consists of rare ones. It then reaches further, where shingles were counted in part only,
    hence half the limit. Any fixed choice gives the same join; a good one makes it fast.
    """
    def first(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingle_set(h, words) for h, _ in texts_words(batch.column(0).to_pylist())]
        keys = np.concatenate([s[:_prefix_length(len(s), percent)] for s in sets])
        return pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64))], ["key"])

    counts = docs.select(utf8()).mapInArrow(rows_to_rows(first), "key long").groupBy("key").count()
    return place_filter(counts.where(F.col("count") > FREQUENT // 2).select(F.pmod("key", F.lit(FILTER_BITS)).alias("p")))


def prefix(tokens: np.ndarray, frequent: KeyFilter, percent: int) -> np.ndarray:
    """The extended prefix of a shingle set: rare tokens first, each class in hash order."""
    common = frequent.hits((tokens % np.uint64(FILTER_BITS)).astype(np.int64))
    return np.concatenate([tokens[~common], tokens[common]])[:_prefix_length(len(tokens), percent)]


def combinations(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Keys of token combinations such that any two similar sets have one in common.

    Sizes are cut into levels no wider than two similar sets can differ; a set uses its own
    level and the next. Sets of up to ``top`` tokens that are similar differ in at most
    ``apart`` tokens, so of ``apart + 1 + spare`` groups they agree on ``spare + 1``. Groups
    without tokens say nothing; they are keys only for a set with more than ``spare`` of them.
    """
    keys, top, level, n = [], 1, 0, len(tokens)
    while n and len(keys) < 2:
        if n <= top:
            apart = (100 - percent) * 2 * top // (100 + percent)
            spare = apart // 50 + 2
            groups = apart + 1 + spare
            seed = np.uint64(level << 32)
            group = (mix(tokens + seed) % np.uint64(groups)).astype(np.int64)
            sums = np.zeros(groups, np.uint64)
            np.add.at(sums, group, mix(tokens))
            found = mix(sums + mix(np.arange(groups, dtype=np.uint64) + seed))
            held = np.bincount(group, minlength=groups) > 0
            keys.append(found if (~held).sum() > spare else found[held])
        top, level = max(top + 1, 100 * top // percent), level + 1
    return np.concatenate(keys) if keys else tokens


def _overlaps(tokens: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """Common tokens of every pair of sets, in the upper triangle of a matrix.

    Pairs are listed for tokens of up to 16 sets; the more common ones are multiplied
    as a matrix of sets by tokens, some columns at a time.
    """
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    start = np.flatnonzero(np.diff(tokens, prepend=~tokens[:1]))
    times = np.diff(start, append=len(tokens))
    common = np.zeros(count * count, np.int64)
    for n in range(2, 17):
        holders = owner[start[times == n][:, None] + np.arange(n)]
        for i in range(n - 1 if len(holders) else 0):
            common += np.bincount((holders[:, i, None] * count + holders[:, i + 1:]).ravel(), minlength=count * count)
    common = common.reshape(count, count)
    start, times = start[times > 16], times[times > 16]
    columns = max(1, (1 << 22) // count)
    for i in range(0, len(start), columns):
        many = times[i:i + columns]
        table = np.zeros((count, len(many)), np.float32)
        at = np.concatenate([np.arange(a, a + n) for a, n in zip(start[i:i + columns], many, strict=True)])
        table[owner[at], np.repeat(np.arange(len(many)), many)] = 1
        common += (table @ table.T).astype(np.int64)
    return common


def _links(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between sets whose overlap is large enough."""
    sizes = np.array([len(s) for s in sets], np.int64)
    common = _overlaps(np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), len(sets))
    similar = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    similar |= similar.T
    label, out = np.arange(len(sets)), []
    for i in range(len(sets)):
        near = np.flatnonzero(similar[i])
        while len(near := near[label[near] != label[i]]):
            out.append((int(nodes[i]), int(nodes[near[0]])))
            label[label == label[near[0]]] = label[i]
    return out


def similar_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Component of every document under the relation "shingle sets are similar".

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are runs of
    non-space characters with ASCII letters lower-cased; shingles are ``words`` long. Two
    documents link when ``100 * common >= percent * union``. Returns one row per input row:
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id that links reach.

    A shorter text is one shingle. A null or blank text has none and is alone in its
    component. Rows that repeat a doc_id count as one document. A row without a doc_id gets
    the component of the rows with the same set, or null. An empty table gives an empty one.
    Sets are compared by 64-bit hashes of their shingles.
    """
    docs = docs.select("doc_id", "text")
    frequent = frequent_tokens(docs, words, percent)

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for hashes, _ in texts_words(batch.column(1).to_pylist()):
            tokens = shingle_set(hashes, words)
            sums = [int(mix(tokens + np.uint64(i)).sum(dtype=np.uint64).astype(np.int64)) for i in (1, 2)]
            rows.append((len(tokens), *sums, prefix(tokens, frequent, percent).astype(np.int64)))
        n, one, two, keys = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), pa.array(n, pa.int64()), pa.array(one, pa.int64()),
             pa.array(two, pa.int64()), pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n", "h1", "h2", "keys"])

    sets = stored(docs.select("doc_id", utf8()).mapInArrow(
        rows_to_rows(describe), "doc_id long, n long, h1 long, h2 long, keys array<long>"), "sets")
    same = ["n", "h1", "h2"]
    classes = sets.where("n > 0").groupBy(same).agg(F.min("doc_id").alias("node"))

    entries = sets.select(F.col("h1").alias("set"), F.least(F.lit(SHARED), F.ceil(F.col("n") * percent / 100)).alias("need"),
                          F.explode("keys").alias("key"))
    entries = stored(_repeated(entries).distinct(), "entries")
    holders = entries.groupBy("key").agg(F.count("*").alias("holders")).where("holders > 1")
    held = stored(entries.join(holders, "key"), "held")
    few = held.where(F.col("holders") <= FREQUENT)
    pairs = (few.select("key", F.col("set").alias("a"), "need").join(few.select("key", F.col("set").alias("b")), "key")
             .where("a < b").groupBy("a", "b").agg(F.count("*").alias("shared"), F.max("need").alias("need"))
             .where("shared >= need").select("a", "b"))

    often = classes.join(held.where(F.col("holders") > FREQUENT).select(F.col("set").alias("h1")).distinct(), "h1", "left_semi")
    often = stored(often.select("node", F.col("h1").alias("set")), "frequent")
    combined = _texts(docs, often, words, "array<long>", lambda tokens: combinations(tokens, percent).astype(np.int64))
    combined = stored(combined.join(often, "node").select("set", F.explode("tokens").alias("key")), "combinations")
    combined = _repeated(combined)
    hubs = combined.join(combined.groupBy("key").agg(F.min("set").alias("hub")), "key").select(
        F.col("hub").alias("a"), F.col("set").alias("b")).where("a < b")
    grouped = connected_components(stored(pairs.unionAll(hubs), "edges"))
    candidates = stored(classes.join(grouped.withColumnRenamed("node", "h1"), "h1")
                        .select("node", "n", F.col("component").alias("block")), "candidates")
    links = _verified(docs, candidates, words, percent)
    components = connected_components(links)

    members = classes.join(components, "node", "left").select(
        *same, F.coalesce("component", "node").alias("component_id"))
    return sets.join(members, same, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def _repeated(entries: DataFrame) -> DataFrame:
    """Entries whose key occurs more than once, with a few others."""
    meets = key_filter(entries.groupBy("key").count().where("count > 1"), "key")
    return entries.where(meets(F.col("key")))


def _texts(docs: DataFrame, nodes: DataFrame, words: int, kind: str, describe: Callable) -> DataFrame:
    """What ``describe`` makes of the shingle sets of the documents in ``nodes`` and a few others."""
    held = {"binary": pa.binary(), "array<long>": pa.list_(pa.int64())}[kind]

    def tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [describe(shingle_set(h, words)) for h, _ in texts_words(batch.column(1).to_pylist())]
        return pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(found, held)], ["node", "tokens"])

    return key_filter(nodes, "node").map_texts(docs, "doc_id", utf8(), tokens, f"node long, tokens {kind}")


def _verified(docs: DataFrame, candidates: DataFrame, words: int, percent: int) -> DataFrame:
    """Links among the documents of each candidate block, found by comparing whole sets.

    A large block is cut into tiles of bounded size. First every tile is compared within itself,
    along with a few sets that all tiles of the block get. That joins most similar sets, also over
    tiles, and each set is sent once. Sets that are not yet in one component are then compared by
    small bit maps, and in full only where these allow a link: first along a spanning forest, which
    joins most of what is left, then in all pairs still apart. Returns links that join each component.
    """
    tiles = candidates.groupBy("block").agg(F.ceil(F.sum(F.col("n") + 256) / TILE_TOKENS).cast("int").alias("tiles"))
    placed = candidates.join(tiles, "block").select(
        "node", "n", "block", "tiles", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int").alias("tile"))
    common = (placed.where("tiles > 1").groupBy("block", "tiles", F.pmod(F.hash("node"), F.lit(COMMON)))
              .agg(F.min("node").alias("node")))
    own = placed.select("node", "block", "tile").unionAll(common.select(
        "node", "block", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"))).distinct()
    links = stored(_compared(docs, own, ["block", "tile"], words, percent), "links")

    large = stored(placed.where("tiles > 1").select("node", "n", "block"), "large")
    if large.isEmpty():
        return links
    for every in (False, True):
        within = links.join(large.select(F.col("node").alias("a")), "a", "left_semi")
        joined = stored(large.join(connected_components(within), "node", "left").select(
            "node", "n", "block", F.coalesce("component", "node").alias("component")), "joined")
        pairs = stored(_possible(docs, joined, words, percent, every).distinct(), "possible")
        both = pairs.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
        links = stored(links.unionAll(_compared(docs, both, ["a", "b"], words, percent)), "links")
    return links


def bit_map(tokens: np.ndarray) -> bytes:
    """The size of a set, then its tokens as bits in a table of four to eight times as many places."""
    table = np.zeros(1 << max(3, (4 * len(tokens)).bit_length()), bool)
    table[tokens % np.uint64(len(table))] = True
    return np.int64(len(tokens)).tobytes() + np.packbits(table).tobytes()


def possible_links(members: list[dict], percent: int, every: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of sets from the lower and the upper tile of a place that their bit maps allow to be similar.

    Two sets have at most as many tokens in common as their maps have bits, and one for each token that found
    its place taken. Sets of one component are left out. Unless ``every`` pair is asked for, those found
    count as joined, the most similar first, which leaves a spanning forest.
    """
    width = 8 * (min(len(m["map"]) for m in members) - 8)
    n = np.array([int.from_bytes(m["map"][:8], "little") for m in members])
    maps = np.array([np.bitwise_or.reduce(np.frombuffer(m["map"], np.uint8, offset=8).reshape(-1, width // 8)) for m in members])
    node, component, tile = (np.array([m[k] for m in members], np.int64) for k in ("node", "component", "tile"))
    taken = n - np.bitwise_count(maps).sum(1, dtype=np.int64)
    low, high = np.flatnonzero(tile == tile.min()), np.flatnonzero(tile == tile.max())
    step = max(1, min(1024, MAP_CELLS // width))
    for i in range(0, len(low), step):
        a = low[i:i + step]
        bits = np.unpackbits(maps[a], axis=1).astype(np.float32)
        for j in range(0, len(high), step):
            b = high[j:j + step]
            common = (bits @ np.unpackbits(maps[b], axis=1).astype(np.float32).T).astype(np.int64)
            common += np.minimum(taken[a, None], taken[b])
            similar = 100 * common >= percent * (n[a, None] + n[b] - common)
            similar &= component[a, None] != component[b]
            one, other = np.nonzero(similar)
            if not every:
                best = np.argsort(-common[one, other] / (n[a[one]] + n[b[other]]), kind="stable")
                one, other, kept = one[best], other[best], []
                while len(one):
                    kept.append((one[0], other[0]))
                    component[component == component[b[other[0]]]] = component[a[one[0]]]
                    apart = component[a[one]] != component[b[other]]
                    one, other = one[apart], other[apart]
                one, other = np.array(kept, np.int64).reshape(-1, 2).T
            if len(one):
                yield np.minimum(node[a[one]], node[b[other]]), np.maximum(node[a[one]], node[b[other]])


def _possible(docs: DataFrame, joined: DataFrame, words: int, percent: int, every: bool) -> DataFrame:
    """Pairs of sets in one block, but not yet in one component, that can be similar by their bit maps.

    The maps are a small part of the sets' size. Only sets of like size meet: each goes to its own level of
    sizes and the next. A level is cut into tiles, and every two tiles meet but those of its main component.
    """
    level = F.floor(F.log("n") / math.log(100.1 / percent))
    sized = joined.select("*", F.explode(F.array(level, level + 1)).alias("level"))
    parts = sized.groupBy("block", "level", "component").agg(F.sum(F.col("n") + 256).alias("tokens"))
    parts = parts.groupBy("block", "level").agg(
        F.max_by("component", "tokens").alias("main"), F.max("tokens").alias("most"),
        F.sum("tokens").alias("tokens"), F.count("*").alias("parts")).where("parts > 1")
    main, others = F.ceil(F.col("most") / MAP_TILE), F.ceil((F.col("tokens") - F.col("most")) / MAP_TILE)
    parts = parts.select("block", "level", "main", main.cast("int").alias("mains"), others.cast("int").alias("others"))
    spot, in_main = F.xxhash64("node"), F.col("component") == F.col("main")
    tile = F.when(in_main, F.col("others") + F.pmod(spot, F.col("mains"))).otherwise(F.pmod(spot, F.col("others")))
    last = F.when(in_main, F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1
    rest = sized.join(parts, ["block", "level"]).select(
        "node", "component", "block", "level", tile.cast("int").alias("tile"),
        F.explode(F.sequence(F.lit(0), last)).alias("other"))
    rest = stored(rest.withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}), "rest")

    def pairs(batches):
        for batch in batches:
            for members in batch.column(0):
                for a, b in possible_links(members.as_py(), percent, every):
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return (_texts(docs, rest, words, "binary", bit_map).join(rest, "node").groupBy("block", "level", "low", "high")
            .agg(F.collect_list(F.struct("node", "component", "tile", F.col("tokens").alias("map"))).alias("members"))
            .select("members").mapInArrow(pairs, "a long, b long"))


def _compared(docs: DataFrame, placed: DataFrame, place: list[str], words: int, percent: int) -> DataFrame:
    """A spanning forest of the links among the documents of each place."""
    def compare(batches):
        for batch in batches:
            for members in batch.column(0):  # one place at a time, since each may be large
                row = members.as_py()
                found = _links(np.array([r["node"] for r in row]),
                               [np.frombuffer(r["tokens"], np.uint64) for r in row], percent)
                if found:
                    a, b = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return (_texts(docs, placed, words, "binary", np.ndarray.tobytes).join(placed, "node").groupBy(place)
            .agg(F.collect_list(F.struct("node", "tokens")).alias("members"))
            .select("members").mapInArrow(compare, "a long, b long"))
