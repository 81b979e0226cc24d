"""The corpus pipeline over a small folder with missing and repeated doc_ids."""
from collections import Counter

import pytest

import corpus_pipeline as cp

WORDS = [f"{a}{b}" for a in ("ba", "ke", "lo", "mi", "nu", "ra", "so", "ti") for b in ("den", "fal", "gor", "hin", "jus")]


def prose(seed, length=60):
    """Made-up text: words drawn by a small linear congruence."""
    out = []
    for _ in range(length):
        seed = (seed * 1103515245 + 12345) % 2**31
        out.append(WORDS[seed // 65536 % len(WORDS)])
    return " ".join(out)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("corpus"))
    clean = [(i, prose(i), f"s{i % 3}") for i in range(80)]
    toxic = [(100 + i, prose(1000 + i, 20) + " blorgtwat " + prose(2000 + i, 20), "s1") for i in range(40)]
    odd = [(None, prose(5001), None), (None, prose(5002), "s1"), (7, prose(5003), "s2"), (7, prose(5003), "s2"),
           (300, None, "s0"), (301, "", "s0"), (3, prose(3).replace(" ", "\n"), "s0"),
           (302, prose(9).replace(" ", "  "), "s0"), (303, prose(11, 60).rsplit(" ", 1)[0] + " xyz", "s0")]
    rows = [(doc_id, text, source, 5, "note") for doc_id, text, source in clean + toxic + odd]
    spark.createDataFrame(rows, "doc_id long, text string, source string, row long, document string").repartition(
        3).write.parquet(f"{base}/documents.parquet")
    labels = [(i, 0) for i in range(70)] + [(100 + i, 1) for i in range(30)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{base}/labels.parquet")
    return base


def test_each_stage_keeps_all_columns_and_drops_only_its_rows(spark, folder):
    docs, stages = cp.documents(spark, folder), dict(cp.STAGES)
    columns, held = docs.columns, {}
    for name in ("toxicity", "exact_dedup", "near_dedup"):
        docs = cp.stored(stages[name](spark, docs, folder), name)
        assert docs.columns == columns
        held[name] = docs.collect()
    assert not [r for r in held["toxicity"] if r.text and "blorgtwat" in r.text]
    assert len(held["toxicity"]) == 89
    # Of (3, copy), (7, twice), (9, 302) and the two empty texts one row each goes.
    assert len(held["exact_dedup"]) == 85
    assert sum(r.doc_id is None for r in held["exact_dedup"]) == 2
    assert Counter(r.doc_id for r in held["exact_dedup"])[7] == 2
    assert {300, 9} <= {r.doc_id for r in held["exact_dedup"]} and 302 not in {r.doc_id for r in held["exact_dedup"]}
    near = {r.doc_id for r in held["near_dedup"]}
    assert 11 in near and 303 not in near and len(held["near_dedup"]) == 84


def test_run_packs_every_document_that_stays(spark, folder):
    packed = cp.run(spark, folder).collect()
    assert {r.doc_id for r in packed} <= {None, 300, 301, *range(80)} and len({r.doc_id for r in packed}) > 40
    filled = Counter()
    for r in packed:
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 2048


def test_documents_not_yet_in_files_and_empty_tables(spark, folder):
    docs = spark.createDataFrame([(1, "a b", "s"), (1, "a  b", "s"), (None, "c", None)], "doc_id long, text string, source string")
    assert sorted(r.text for r in cp.drop_copies(spark, docs, folder).collect()) in (["a b", "c"], ["a  b", "c"])
    assert cp.drop_copies(spark, docs.limit(0), folder).count() == 0
    assert cp.mix_sources(spark, docs.limit(0), folder).count() == 0
