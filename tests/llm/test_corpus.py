"""Corpus operators against brute force, on small rows with nulls, repeats, ties and long texts.

All texts, conversations and credentials here are made up for the tests.
"""
import base64
import bz2
import gzip
import hashlib
import os
import random
import re
import tracemalloc
import zlib
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from oplake.llm import frames, hashing, secret_scan, similarity_join, toxicity
from oplake.llm.chat_format import digests, escape, format_turns, unescape
from oplake.llm.exact_dedup import build_index, exact_copies, split_buckets
from oplake.llm.frames import stored
from oplake.llm.mixing import capped_targets, mixture, route
from oplake.llm.packing import best_fit, pack
from oplake.llm.passages import align, common_words, shared_passages
from oplake.llm.queries import ranks_path
from oplake.llm.repeat_removal import without_repeats
from oplake.llm.secret_scan import secrets
from oplake.llm.similarity_join import combinations, similar_components
from oplake.llm.tokens import Encoder
from oplake.llm.topk_search import nearest

SCHEMA = "doc_id long, text string, source string, component_id string, row string, score string"


def changed(rng, words, share):
    return [rng.choice("red green blue grey".split()) + str(rng.random())[:6] if rng.random() < share else w for w in words]


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, near copies, shared passages, repeated rows, and odd ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("aeioubcdlmnrstéß") for _ in range(rng.randint(2, 8)))
    texts = [[word() for _ in range(n)] for n in (3, 60, 90, 200, 200, 400, 1500)]
    passage = [word() for _ in range(70)]
    out = [" ".join(t) for t in texts]
    out += [" ".join(changed(rng, t, share)) for t in texts[2:] for share in (0.01, 0.02, 0.03, 0.05, 0.1)]
    out += [" ".join(texts[i][:40] + passage + texts[i][40:]) for i in (1, 3)] + [out[3], out[3].replace(" ", "\n\t", 9)]
    out += ["", " \n", None, "one", "One", "x" * 3000, "no no " * 400, "A b c", "a" * 199, "tail " + out[4]]
    made = [(i * 3 % 101, t, f"s{i % 3}" if i % 7 else None, "c", "r", "s") for i, t in enumerate(out)]
    return made + made[4:6]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_texts_go_to_python_in_small_batches(spark):
    """The user's own setting stays as it was."""
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [batch.num_rows], "bytes": [batch.nbytes]})

    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    texts = spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("made up "), 500).alias("text"))
    found = stored(texts.mapInArrow(sizes, "rows long, bytes long"), "batches").agg(F.sum("rows"), F.max("bytes")).first()
    assert found[0] == 4000 and found[1] < 1.1 * frames.BATCH_BYTES
    assert spark.conf.get(name) == before


def test_mixture_starts_no_python_processes(docs):
    plan = mixture(docs, (5, 2, 1), 1.5)._jdf.queryExecution().toString()
    assert "LocalTableScan" in plan and "ExistingRDD" not in plan and "Python" not in plan


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def linked(rows, words, percent):
    """Set size and component of every document, from all pairs."""
    sets = {i: shingles(t, words) for i, t, *_ in rows}
    near = {a: [b for b in sets if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0] for a in sets}
    least = {i: i for i in sets}
    for _ in sets:
        least = {a: min([least[a], *(least[b] for b in near[a])]) for a in sets}
    return {i: (len(sets[i]), least[i]) for i in sets}


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_similar_components_equal_brute_force(docs, rows, empty, words, percent):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_components(docs, words, percent).collect()}
    assert got == linked(rows, words, percent)
    assert similar_components(empty).count() == 0


def test_large_blocks_are_compared_over_all_tiles(spark, monkeypatch):
    """Long chains of versions: neighbours are similar, distant ones are not."""
    monkeypatch.setattr(similarity_join, "TILE_TOKENS", 2500)
    rng = random.Random(8)
    start, rows = [f"w{i}" for i in range(150)], []
    for chain in range(3):
        text = start
        for i in range(25):
            text = changed(rng, text, 0.004 * (chain + 1))
            rows.append((len(rows), " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_components(docs, 4, 85).collect()}
    assert got == linked(rows, 4, 85)


def test_sets_apart_in_a_large_block_are_compared_by_small_maps(spark, monkeypatch):
    """Made-up texts on one template fall into one block, though few are alike; whole sets are sent for few pairs."""
    monkeypatch.setattr(similarity_join, "TILE_TOKENS", 4000)
    monkeypatch.setattr(similarity_join, "MAP_TILE", 8000)
    rng, sent, compared = random.Random(3), [], similarity_join._compared
    monkeypatch.setattr(similarity_join, "_compared", lambda docs, placed, *rest: (
        sent.append(placed.count()), compared(docs, placed, *rest))[1])
    template, rows = [f"w{i}" for i in range(120)], []
    for i in range(120):
        text = template[:60 + i % 5] + [f"x{i // 2}-{j}" for j in range(40)] + template[80:]
        rows.append((i, " ".join(changed(rng, text, 0.005))))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_components(docs, 4, 85).collect()}
    assert got == linked(rows, 4, 85)
    assert len({component for _, component in got.values()}) > 20
    assert sum(sent[1:]) <= 4 * len(rows)


def test_bit_maps_leave_out_no_similar_sets():
    rng = np.random.default_rng(2)
    for n in (1, 5, 40, 700):
        start = rng.integers(0, 2**63, n, np.uint64)
        sets = [np.unique(np.where(rng.random(n) < share, rng.integers(0, 2**63, n, np.uint64), start))
                for share in np.linspace(0, 0.4, 40)]
        members = [{"node": i, "component": i, "tile": i % 2, "map": similarity_join.bit_map(s)} for i, s in enumerate(sets)]
        found = {p for a, b in similarity_join.possible_links(members, 80, True) for p in zip(a.tolist(), b.tolist(), strict=True)}
        common = {(a, b): len(np.intersect1d(sets[a], sets[b])) for a in range(40) for b in range(a + 1, 40) if (a + b) % 2}
        assert {p for p, c in common.items() if 100 * c >= 80 * (len(sets[p[0]]) + len(sets[p[1]]) - c)} <= found


def test_bit_maps_are_compared_in_little_memory():
    rng = np.random.default_rng(4)
    members = [{"node": i, "component": i, "tile": i % 2, "map": similarity_join.bit_map(np.unique(s))}
               for i, s in enumerate(rng.integers(0, 2**63, (4000, 600), np.uint64))]
    tracemalloc.start()
    assert not list(similarity_join.possible_links(members, 80, True))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30 << 20


def test_components_of_long_paths_and_large_stars_take_few_rounds(spark, monkeypatch):
    written = []
    monkeypatch.setattr(frames, "stored", lambda frame, name: (written.append(name), stored(frame, name))[1])
    path = [(i, i + 1) for i in range(-500, 1500)]
    star = [(5000 + i, 5000) for i in range(1, 2000)]
    edges = spark.createDataFrame([*path, *star, (7, 7), (9999, 9999)], "a long, b long").repartition(3)
    got = {r.node: r.component for r in frames.connected_components(edges).collect()}
    assert got == {i: -500 for i in range(-500, 1501)} | {i: 5000 for i in range(5000, 7000)}
    assert len(written) <= 4
    monkeypatch.setattr(frames, "EDGES_AT_ONCE", 1)
    assert {r.node: r.component for r in frames.connected_components(edges.where("a < 5000")).collect()} == {
        i: -500 for i in range(-500, 1501)}


def test_similar_sets_share_a_combination():
    rng = np.random.default_rng(1)
    for n in (1, 2, 6, 7, 30, 64, 65, 300, 2000):
        for _ in range(30):
            a = np.unique(rng.integers(0, 2**63, n, np.uint64))
            b = a[rng.random(n) < 0.93]
            if len(b) and 100 * len(b) >= 85 * len(a):
                assert np.intersect1d(combinations(a, 85), combinations(np.sort(b), 85)).size


def test_word_hashes_do_not_depend_on_blocks():
    text = ("Word été x1 " * 90_000 + "y" * (hashing.BLOCK + 9) + " end").encode()
    hashes, starts = hashing.words(text)
    alone = [hashing.words(w)[0][0] for w in (b"wORD", "été".encode(), b"x1", b"end")]
    assert list(hashes[:3]) == alone[:3] and hashes[-1] == alone[3] and len(hashes) == 270_002
    assert text[starts[-1]:] == b"end"


def test_exact_copies_equal_brute_force_with_key_collisions(docs, rows, empty):
    texts = {}
    for i, t, *_ in rows:
        texts.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    want = {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest())
            for t, ids in texts.items() for i in ids}
    for bits in (64, 3):
        assert {tuple(r) for r in exact_copies(docs, capacity=4, key_bits=bits).collect()} == want
    assert build_index(docs, 4, 3).agg({"place": "max"}).first()[0] > 1
    assert exact_copies(empty).count() == 0


def test_buckets_split_until_they_fit():
    counts = np.zeros(1 << 16, np.int64)
    counts[:8] = 5
    buckets = split_buckets(counts, 10)
    assert np.bincount(buckets, counts).max() == 10 and len(np.unique(buckets[8:])) < 20
    counts[3] = 99
    assert np.bincount(split_buckets(counts, 10), counts).max() == 99


def test_mixture_reaches_targets(docs, rows, empty):
    got = mixture(docs, (5, 2, 1), 1.5).collect()
    assert len(got) == len(rows)
    longest = max(r["size"] for r in got)
    for target in {r.target for r in got}:
        taken = sum(r.taken for r in got if r.target == target)
        assert abs(taken - target) <= longest
    assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in got)
    assert mixture(empty, (1,), 1.5).count() == 0


def test_flow_repeats_only_when_a_quota_needs_it():
    assert capped_targets([10, 100], [5, 1], 90, 2) == [20.0, 70.0]
    # The shared pattern helps the small source first, so that fewer words repeat.
    given = route([((0,), 10), ((0, 1), 30), ((1,), 50)], [30, 50], 2)
    assert sum(given) == 80 and all(g <= most for g, most in zip(given, (10, 30, 50), strict=True))  # no word twice
    assert route([((0,), 10)], [15], 2) == [15]


def test_packing_keeps_every_token(docs, rows, empty):
    from tokenizers import Tokenizer

    public = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    marked = [(10**6, "one<|endoftext|> two <|endoftext|><|endoftext|>"), (10**6 + 1, "<|endoftext|>")]
    docs = docs.select("doc_id", "text").unionAll(docs.sparkSession.createDataFrame(marked, "doc_id long, text string"))
    got = pack(docs, ranks_path(), length=256).collect()
    for i, text, *_ in [*rows, *marked]:
        ids = [*public.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted({(r.piece, r.start, r.length) for r in got if r.doc_id == i})
        assert sum(r[2] for r in own) == len(ids) and all(r[2] == 256 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes())
                   for r in got if r.doc_id == i)
    used = {}
    for r in sorted(got, key=lambda r: r.offset):
        assert used.get(r.sequence_id, 0) == r.offset
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 256 and len(used) <= 1.05 * sum(used.values()) / 256 + 1
    assert pack(empty, ranks_path()).count() == 0


def test_best_fit_fills_the_fullest_bin():
    bins, offsets = best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert bins.tolist() == [0, 1, 0, 1, 1] and offsets.tolist() == [0, 0, 6, 5, 8]


def test_encoder_equals_the_public_tokenizer():
    from tokenizers import Tokenizer

    public = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    public.encode_special_tokens = True
    with open(ranks_path(), "rb") as f:
        own = Encoder(f.read())
    for text in ("", " ", "a  b", "a \n b  c", "it's  12 é\t x<|endoftext|> ", "　 z   q", "x\x1c y"):
        ids = np.frombuffer(own.encode(text), np.uint32)
        assert ids.tolist() == public.encode(text, add_special_tokens=False).ids
        assert own.decode(ids) == text


def test_repeats_equal_brute_force(docs, rows, empty):
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    seen = {}
    for _, t in texts:
        for p in range(len(t) - 199):
            seen[t[p:p + 200]] = seen.get(t[p:p + 200], 0) + 1
    want = []
    for i, t in texts:
        gone = np.zeros(len(t), bool)
        for p in range(len(t) - 199):
            if seen[t[p:p + 200]] > 1:
                gone[p:p + 200] = True
        want.append((i, len(t), int(gone.sum()), bytes(b for b, g in zip(t, gone, strict=True) if not g)))
    got = [(r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in without_repeats(docs).collect()]
    assert sorted(got) == sorted(want)
    assert without_repeats(empty).count() == 0


def test_shared_passages_are_found(docs, rows, empty):
    found = shared_passages(docs, least=50).collect()
    hit = {r.doc_id for r in found} | {r.source_id for r in found}
    sets = {i: shingles(t, 51) if len((t or "").split()) > 50 else set() for i, t, *_ in rows}
    want = {a for a in sets for b in sets if a != b and sets[a] & sets[b]}
    assert want <= hit
    assert all(r.common >= 0.8 * (r.end - r.start) for r in found)
    assert shared_passages(empty).count() == 0


def test_passages_with_unrelated_words_between_them_are_all_found(spark):
    word = map("w{}".format, range(10**6))
    some = lambda n: [next(word) for _ in range(n)]
    first, second = some(55), some(55)
    rows = [(i, " ".join(some(40) + first + some(100) + second + some(40))) for i in (1, 2)]
    found = shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.start, r.end, r.source_start, r.common) for r in found) == [(40, 95, 40, 55), (195, 250, 195, 55)]


@pytest.mark.parametrize("copies", [1, 12])
def test_passages_are_found_whose_parts_are_in_earlier_documents(spark, copies):
    """Two documents share 60 words; earlier ones hold the first and the last 40 of these, or each half."""
    word = map("w{}".format, range(10**6))
    some = lambda n: [next(word) for _ in range(n)]
    texts, want = [], []
    for cuts in ([slice(0, 40), slice(20, 60)], [slice(0, 30), slice(30, 60)]):
        passage = some(60)
        texts += [some(30) + passage[cut] + some(30) for cut in cuts for _ in range(copies)]
        want.append((len(texts) + 1, 30, 90, len(texts), 30, 90, 60))
        texts += [some(30) + passage + some(30) for _ in range(2)]
    found = shared_passages(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == want


def test_common_words_are_a_longest_subsequence():
    rng = random.Random(4)
    for _ in range(200):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(12))] for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, v in enumerate(a):
            for j, w in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if v == w else max(table[i, j + 1], table[i + 1, j])
        got = common_words(a, b)
        assert len(got) == table[-1, -1] and all(a[i] == b[j] for i, j in got)
        assert all(i < k and j < m for (i, j), (k, m) in zip(got, got[1:], strict=False))


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(0, 0.2, 8)]) for i in range(900)] + [(900, [0.1]), (7, [0.3] * 8)]
    bad = [(901, None), (902, [float("nan")] * 8), (903, [None, 0.1]), (None, [9.0] * 8), (904, [float("inf")])]
    frame = spark.createDataFrame(rows + bad, "id long, vector array<double>")
    got = {(r.query_id, r["rank"]): r.score for r in nearest(frame, frame.where("id % 100 = 0"), 5).collect()}
    whole = [(i, np.pad(np.floor(256 * np.array(v)).astype(int), (0, 8 - len(v)))) for i, v in rows]
    for i, v in whole:
        if i % 100 == 0:
            best = sorted((-int(v @ w), j) for j, w in whole if j != i)[:5]
            assert [got[i, k + 1] for k in range(5)] == [-s for s, _ in best]


def test_chat_round_trip(spark):
    tricky = ["\\### Assistant: </turn> ok", "</turn>\n### ", "\\\\", "", None, "<|endoftext|>"]
    assert all(unescape(escape(t or "")) == (t or "") for t in tricky)
    rows = [(c, k, "assistant" if k % 2 else "user", t, "x") for c in (1, 2) for k, t in enumerate(tricky)] + [(3, 0, None, "a", "x")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, ids string").repartition(4)
    for r in digests(format_turns(frame, ranks_path()), ranks_path()).collect():
        own = [(role or "", t or "") for c, _, role, t, _ in rows if c == r.conv_id]
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{t}\n" for a, t in own).encode()).hexdigest()
        learned = "".join(t for a, t in own if a == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(own), len(learned))
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_passages_with_changed_words_are_found(spark):
    """Made-up passages of 80 words: every eighth word changed, or a tenth of them at random."""
    rng = random.Random(2)
    words = lambda n: ["".join(rng.choices("abcdefghij", k=4)) for _ in range(n)]
    texts = []
    for n in range(400):
        passage = words(80)
        new = [rng.random() < 0.1 if n % 2 else i % 8 == 7 for i in range(80)]
        for copy in (passage, [words(1)[0] if c else w for c, w in zip(new, passage, strict=True)]):
            texts.append(" ".join(words(60) + copy + words(60)))
    found = shared_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert all(r.source_id == r.doc_id - 1 and r.start <= 90 and r.end >= 110 for r in found)
    pairs = {r.source_id // 2 for r in found}
    assert min(sum(n % 2 == kind for n in pairs) for kind in (0, 1)) >= 180


def test_far_apart_seeds_need_little_memory():
    a, b = list(range(100_010)), [*range(5), *range(200_000, 300_000), *range(100_005, 100_010)]
    assert align(a, b, [0, 100_005], [0, 100_005]) == [(0, 0, 5), (100_005, 100_005, 5)]


def test_encoded_secrets_are_found(spark):
    secret = "password=hunter2hunter2"  # made up
    twice = base64.b64encode(gzip.compress(base64.b64encode(secret.encode()))).decode()
    texts = [f"é {secret} end", f"see {quote(secret, safe='')} x", f"see {twice} x", "\\u0070assword=abcdefgh", "%25", None, "token=ab"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in secrets(frame).collect()}
    assert got[0].spans == f"assign:2:{2 + len(secret)}" and got[0].n_assign == 1
    assert got[1].n_assign == 0 and got[1].spans == f"assign:4:{4 + len(quote(secret, safe=''))}"
    assert got[2].spans == f"assign:4:{4 + len(twice)}" and got[3].spans == f"assign:0:{len(texts[3])}"
    assert [got[i].spans for i in (4, 5, 6)] == ["", "", ""]
    assert secret_scan.scan("secret=token: abcdef") == []


def test_secrets_with_escaped_characters_are_covered_to_their_end(spark):
    text = "see api_key=wJalrXUtnFEMI%2FK7MDENGbPxRfiCY end"  # made up
    got = secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (got.n_assign, got.spans) == (1, f"assign:4:{text.index('%')},assign:4:{text.index(' end')}")


@pytest.mark.parametrize("before", ["", "id/", "a/", "ab12/", "user/x/"])
def test_base64_behind_a_path_is_read(before):
    secret = "login password=hunter2hunter2 end"  # made up
    run = base64.b64encode(secret.encode()).decode()
    (start, kind, end), = secret_scan.hidden(f"see {before}{run} x", [])
    assert kind == 0 and 4 <= start <= 4 + len(before) + 12 and end >= 4 + len(before) + 4 * secret.index(" end") // 3


@pytest.mark.parametrize("line", ["\n", "\r\n", "\n    "])
def test_base64_over_several_lines_is_read(line):
    secret = "x" * 50 + " token=" + "Ab9" * 40  # made up
    run = base64.b64encode(secret.encode()).decode()
    lines = line.join(run[i:i + 64] for i in range(0, len(run), 64))
    assert secret_scan.hidden(f"see {lines}\nend", []) == [(4, 0, 4 + len(lines))]
    (_, _, end), = secret_scan.hidden(f"see {lines.rstrip('=')[:-10]}\nThe end", [])
    assert end >= len(lines) - 10


def test_plain_secrets_equal_a_search_character_by_character():
    """Made-up texts from pieces of secrets, against a search that tries every start and the longest end."""
    rng = random.Random(8)
    pieces = ["password", "PassWd", "api_key", "apikey", "token", "secret", '"', "'", " ", "  ", ":", "=", "AKIA", "ABCDEFGH12345678",
              "0123456789abcdef", "deadbeef", "-", "x", "é", "\n", "hunter2", "+/_.", "A", "ſ", "K"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        want = []
        for kind, whole in enumerate((r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?(?P<v>[A-Za-z0-9+/_.=-]+)",
                                      r"(?P<v>AKIA[A-Z0-9]+)", r"(?P<v>[0-9a-f]+)")):
            exact, at = re.compile(whole, re.ASCII | (re.IGNORECASE if kind == 0 else 0)), 0
            while at < len(text):
                end = next((e for e in range(len(text), at, -1) if exact.fullmatch(text, at, e)), None)
                if end and len(exact.fullmatch(text, at, end)["v"]) >= (6, 20, 24)[kind]:
                    want.append((at, kind, end))
                at = end or at + 1
        assert secret_scan.scan(text) == sorted(want)


@pytest.mark.parametrize("pack", [gzip.compress, bz2.compress, zlib.compress])
def test_compressed_runs_are_read_to_their_end(pack):
    secret = b"\npassword=hunter2hunter2\n"  # made up, as are the encoded texts
    filler = "é, ".encode() * 6_000_000  # 24 MB
    inner = base64.b64encode(pack(secret))
    for data in (pack(b"x" + filler + secret), pack(b"one") + pack(secret), pack(pack(filler + b"\n" + inner))):
        run = base64.b64encode(data).decode()
        text = f"see {run} and {run} end"
        assert secret_scan.hidden(text, []) == [(4, 0, 4 + len(run)), (9 + len(run), 0, 9 + 2 * len(run))]
        url = "".join(f"%{b:02x}" for b in data[:100_000])
        assert len(data) > 100_000 or secret_scan.hidden(url, []) == [(0, 0, len(url))]


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(3)
    plain = [f"w{''.join(rng.choice('aeiknrst') for _ in range(5))}" for _ in range(300)]
    bad = ["zorgal", "munfik"]  # made-up insults
    rows = [(i, " ".join(rng.choices(plain, k=30) + ([bad[i // 5 % 2]] if i % 5 == 0 else [])), int(i % 5 == 0)) for i in range(600)]
    odd = [(900, "z0rg@l you", None), (901, None, 0), (902, "", None), (903, "m u n f i k", None),
           (904, "you 2orgal", None), (905, "you (zorga1!", None), (906, "w20 (w1! 455", None)]
    frame = spark.createDataFrame(rows + odd, "doc_id long, text string, toxic int")
    scored = {r.doc_id: r for r in toxicity.toxicity(frame.select("doc_id", "text"), frame.where("doc_id < 400 OR doc_id = 901")).collect()}
    assert all(scored[i].predicted == label for i, _, label in rows if i >= 400)
    assert [scored[i].predicted for i in range(900, 907)] == [1, 0, 0, 1, 1, 1, 0]


def test_stages_decide_for_each_row(spark, scratch):
    rng = random.Random(6)
    text = lambda n=30: " ".join(f"w{''.join(rng.choice('aeiknrst') for _ in range(3))}" for _ in range(n))
    rows = [(i, text() + " zorgal" * (i % 4 == 0), "s", int(i % 4 == 0)) for i in range(200)]  # a made-up insult
    spark.createDataFrame(rows, "doc_id long, text string, source string, toxic int").write.parquet(f"{scratch}/labels.parquet")
    one, two, three = text(), text(), text(100)
    odd = [(300, one, "s"), (300, one, "s"), (None, one, "s"), (None, two, "s"), (None, two, "s"), (None, "zorgal " + text(), "s"),
           (301, three, "s"), (301, three + " more", "s")]
    docs = spark.createDataFrame([r[:3] for r in rows] + odd, "doc_id long, text string, source string").repartition(3)
    seen = []
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies):
        docs = stored(stage(spark, docs, scratch), "stage")
        seen.append(sorted((r.doc_id or 0, r.text) for r in docs.where("doc_id IS NULL OR doc_id >= 300").collect()))
    clean = [(i or 0, t) for i, t, _ in odd if "zorgal" not in t]
    assert seen[0] == sorted(clean)
    assert seen[1] == sorted([(300, one), (0, two), (301, three), (301, three + " more")])
    assert len(seen[2]) == 3
    assert corpus_pipeline.mix_sources(spark, docs, scratch).columns == ["doc_id", "text", "source"]
