import datetime as dt

from oplake.operators import logs as lg
from oplake.plans import logs, streams
from oplake.sources.tables import SCHEMAS
from oplake.streaming import waits


def test_a_wait_may_close_in_a_later_file(spark, scratch):
    # Made-up log lines in the server's format.
    def write(name, *lines):
        rows = [("s1", name, i + 1, f"2023-03-{day} 10:00:00.000 +00 [{pid}] a@b {level}:  {text}")
                for i, (day, pid, level, text) in enumerate(lines)]
        spark.createDataFrame(rows, SCHEMAS["server_log"]).coalesce(1).write.mode("append").parquet(f"{scratch}/server_log.parquet")

    def wait(pid, txn, what="still waiting for", ms="1000.5"):
        return f"process {pid} {what} ShareLock on transaction {txn} after {ms} ms"

    def run():
        found = streams.lock_waits_stream(spark, scratch, limit_s=86400, lateness="1 hour", state=f"{scratch}/state")
        return {r["pid"]: r for r in found.collect()}

    write("one.log", ("01", 7, "LOG", wait(7, 70)), ("01", 7, "DETAIL", "Process holding the lock: 9. Wait queue: 7."),
          ("01", 8, "LOG", wait(8, 80)), ("01", 5, "LOG", wait(5, 50, "acquired", "20.0")))
    write("one b.log", ("01", 6, "LOG", wait(6, 60)))
    first = run()
    assert set(first) == {5} and first[5]["start_ts"] is None and first[5]["outcome"] == "acquired"
    write("two.log", ("01", 7, "LOG", wait(7, 70, "acquired", "3000.0")), ("01", 7, "STATEMENT", "UPDATE a"))
    second = run()
    assert set(second) == {5, 7}
    assert (second[7]["holder_pid"], second[7]["waited_ms"], second[7]["outcome"]) == (9, 3000.0, "acquired")
    assert second[7]["start_ts"] is not None and second[7]["end_ts"] is not None
    write("three.log", ("04", 4, "LOG", wait(4, 40)))
    third = run()
    assert {p: r["outcome"] for p, r in third.items()} == {5: "acquired", 6: "open", 7: "acquired", 8: "open"}
    write("four.log", ("05", 8, "LOG", wait(8, 80, "detected deadlock while waiting for", "9.0")))
    last = run()
    assert last[8]["outcome"] == "deadlock" and last[8]["start_ts"] is not None
    assert run() == last


def test_stream_equals_the_batch_job(spark, data_dir):
    kept = streams.lock_waits_stream(spark, data_dir)
    whole = logs.lock_wait_episodes(spark, data_dir)
    newest = lg.lock_wait_events(logs.server_log_records(spark, data_dir)).selectExpr("max(log_ts)").first()[0]
    due = newest - dt.timedelta(days=1, hours=1)
    want = [r for r in whole.collect() if r["outcome"] != "open" or r["start_ts"] < due]
    assert sorted(map(str, kept.drop("table_name").collect())) == sorted(map(str, want)) and want


def test_waits_of_a_server_share_few_states(spark, scratch):
    # Made-up log lines in the server's format.
    rows = [("s1", "one.log", i + 1, f"2023-03-01 10:00:00.000 +00 [{i}] a@b LOG:  process {i} acquired ShareLock on transaction {i} after 9.5 ms")
            for i in range(300)]
    spark.createDataFrame(rows, SCHEMAS["server_log"]).coalesce(1).write.parquet(f"{scratch}/server_log.parquet")
    found = streams.lock_waits_stream(spark, scratch, state=f"{scratch}/state")
    assert sorted(r["pid"] for r in found.collect()) == list(range(300))
    states = spark.read.format("statestore").load(f"{scratch}/state/_checkpoint_followed").count()
    assert 0 < states <= waits.SLOTS
