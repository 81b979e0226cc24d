"""An index kept by a stream finds what a scan finds, after every batch and merge."""
from oplake.operators import search as se
from oplake.operators.logs import parse_server_log
from oplake.plans import search as ps
from oplake.sources.tables import SCHEMAS
from oplake.streaming import core

SCHEMA = SCHEMAS["server_log"]
# Made-up log messages.
MESSAGES = ["checkpoint starting", "process waits\tfor a lock", "cancelled\rwaiting process", "of the", "Locks   released", ""]


def log_file(n):
    lines = [(f"s{n % 2}", f"s{n % 2}/{n}.log", i, f"2024-03-01 10:00:0{i}.000 +03 [7{i}] app@db LOG:  {m}")
             for i, m in enumerate(MESSAGES[n % 3:])]
    return lines + [(f"s{n % 2}", f"s{n % 2}/{n}.log", 9, "\twaits on")]


def test_search_equals_a_scan_after_each_batch(spark, scratch):
    feed = f"{scratch}/server_log.parquet"

    def stream():
        return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(feed)

    for n in (2, 0, 1, 0, 3, 2):
        spark.createDataFrame(log_file(n), SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        ps.follow_logs(stream(), f"{scratch}/index", merge_every=2)
        records = se.with_lexemes(parse_server_log(spark.read.schema(SCHEMA).parquet(feed)), "message").cache()
        for term in ("waiting", "locks", "the"):
            got = ps.log_text_index_search(spark, scratch, term, index=f"{scratch}/index").select(*ps.KEYS).collect()
            assert sorted(got) == sorted(se.match(records, term).select(*ps.KEYS).collect())
        index = ps.read_index(spark, f"{scratch}/index")
        assert index.count() == index.distinct().count()
    assert core.read_all(spark, f"{scratch}/index/merged", ps.PIECE).select("batch_id").distinct().count() == 3
    whole = ps.log_text_index_upkeep(spark, scratch, f"{scratch}/other")
    assert sorted(whole.collect()) == sorted(index.select("lexeme", *ps.KEYS).collect())


def test_every_header_line_is_one_record_with_its_text(spark):
    lines = [("s", "f", i, line) for _, _, i, line in log_file(0)]
    got = {r["line_no"]: r["message"] for r in parse_server_log(spark.createDataFrame(lines, SCHEMA)).collect()}
    assert got == {i: m + "\nwaits on" * (i == 5) for i, m in enumerate(MESSAGES)}
