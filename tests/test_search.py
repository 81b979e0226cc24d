
from oplake.functions.stemmer import STOP_WORDS, normalise_term, stem
from oplake.operators import search as se
from tests.plans import plan_text


def test_stems_follow_the_english_snowball_rules():
    cases = {"waiting": "wait", "waits": "wait", "britains": "britain", "generously": "generous",
             "skies": "sky", "cries": "cri", "hopping": "hop", "hoping": "hope", "relational": "relat",
             "consignment": "consign", "knightly": "knight", "abilities": "abil", "transaction": "transact"}
    assert {w: stem(w) for w in cases} == cases


def test_terms_normalise_like_lexemes():
    assert normalise_term("Waiting") == normalise_term("waits") == normalise_term("wait") == "wait"
    assert normalise_term("the") is None and normalise_term("") is None and "the" in STOP_WORDS
    assert normalise_term("Москва") == "москва"


def test_lexemes_and_index_search_equal_scan(spark, scratch):
    rows = [("f", 1, "Process 12 still WAITING for ShareLock; waits again"),
            ("f", 2, "The checkpoint complete: wrote 20 buffers"),
            ("f", 3, None),
            ("f", 4, "склад Москва wait")]
    df = spark.createDataFrame(rows, "file_name string, line_no int, message string")
    lx = se.with_lexemes(df, "message")
    got = {r["line_no"]: r["lexemes"] for r in lx.collect()}
    assert got[1] == ["process", "sharelock", "still", "wait"]
    assert got[2] == ["buffer", "checkpoint", "complet", "wrote"]
    assert got[3] == [] and got[4] == ["wait", "москва", "склад"]
    se.write_postings(se.postings(lx, ["file_name", "line_no"]), scratch)
    post = spark.read.parquet(scratch)
    for term in ("waits", "Checkpoint", "the", "москва"):
        scan = {r["line_no"] for r in se.match(lx, term).collect()}
        index = {r["line_no"] for r in se.search(df, post, term, ["file_name", "line_no"]).collect()}
        assert scan == index
    plan = plan_text(se.search(df, post, "wait", ["file_name", "line_no"]))
    assert "EqualTo(lexeme,wait)" in plan
