import datetime as dt
from decimal import Decimal


from oplake.operators import ledger as lg
from oplake.operators import mart as mt
from oplake.operators.changes import sales_as_of
from oplake.plans import streams as st
from oplake.sources.tables import SCHEMAS
from oplake.streaming import core
from oplake.streaming import replica as rp
from tests.changelog import GOODS, GOODS_LOG, SALES_LOG, SalesLog


def stage(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")


def stream_of(spark, folder, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", True).parquet(folder))


def sales_log():
    log = SalesLog("a")
    log.commit(("I", None, (1, 1, 10)), ("I", None, (2, 2, 1)))
    log.commit(("U", (1, 1, 10), (1, 1, 4)), ("I", None, (3, 1, 2)))
    log.commit(("D", (2, 2, 1), None))
    log.commit(("I", None, (4, 9, 1)), ("I", None, (5, 1, None)))
    log.commit(("T", None, None))
    log.commit(("I", None, (6, 1, 3)), ("U", (1, 1, 4), (1, 1, 7)))
    other = SalesLog("b")
    other.commit(("I", None, (1, 2, 5)))
    other.commit(("U", (1, 2, 5), (1, 2, 6)))
    return log.rows, other.rows


def replica_rows(df):
    return sorted((r["source"], r["sales_id"], r["sales_qty"]) for r in df.collect())


def test_replica_stream_equals_as_of_state_across_restart_and_replay(spark, scratch):
    a, b = sales_log()
    feed = f"{scratch}/feed"
    stage(spark, a[:5], SALES_LOG, feed, "f1")
    stage(spark, b, SALES_LOG, feed, "f2")
    cp, state = f"{scratch}/cp", f"{scratch}/state"
    st.follow_feed(stream_of(spark, feed, SALES_LOG), state, cp, updates_insert=True)
    stage(spark, a[5:], SALES_LOG, feed, "f3")
    stage(spark, a[2:7], SALES_LOG, feed, "f4")                      # re-delivered rows
    st.follow_feed(stream_of(spark, feed, SALES_LOG), state, cp, updates_insert=True)
    got = rp.merge_states(core.read_all(spark, state, rp.STATE_SCHEMA))
    expected = sales_as_of(spark.createDataFrame(a + b, SALES_LOG))
    assert replica_rows(got) == replica_rows(expected)
    assert replica_rows(got) == [("a", 1, 7), ("a", 6, 3), ("b", 1, 6)]


def test_subscriber_ignores_updates_to_rows_it_never_copied(spark, scratch):
    a, _ = sales_log()
    stage(spark, a, SALES_LOG, f"{scratch}/feed", "f1")
    since = spark.createDataFrame([("a", 1)], "source string, as_of bigint")
    st.follow_feed(stream_of(spark, f"{scratch}/feed", SALES_LOG), f"{scratch}/state", f"{scratch}/cp", since)
    got = rp.merge_states(core.read_all(spark, f"{scratch}/state", rp.STATE_SCHEMA))
    assert replica_rows(got) == [("a", 6, 3)]


def test_mart_stream_counts_each_change_once(spark, scratch):
    a, _ = sales_log()
    goods = spark.createDataFrame([(1, "matches", Decimal("0.50")), (2, "car", Decimal("100.00"))], GOODS)
    catalog = spark.createDataFrame([], GOODS_LOG)
    feed = f"{scratch}/feed"
    for i in range(0, len(a), 3):
        stage(spark, a[i:i + 3], SALES_LOG, feed, f"f{i}")
    stage(spark, a[:3], SALES_LOG, feed, "again")
    tracker = core.BatchTracker()
    st.maintain_mart(stream_of(spark, feed, SALES_LOG), goods, catalog, f"{scratch}/m", f"{scratch}/cp", tracker)
    assert tracker.last is not None and tracker.last >= 3
    got = {r["good_name"]: r["sum_sale"] for r in
           mt.visible(core.read_batch(spark, f"{scratch}/m/mart", tracker.last, st.MART_SCHEMA).dropDuplicates(["good_name"]))
           .collect()}
    batch, _ = mt.apply_fixed_prices(goods, spark.createDataFrame(a, SALES_LOG))
    assert got == {r["good_name"]: r["sum_sale"] for r in batch.collect()}
    assert got == {"matches": Decimal("6.00"), "car": Decimal("0.00")}
    rejects = core.read_all(spark, f"{scratch}/m/rejects", "sales_id bigint")
    assert [r[0] for r in rejects.collect()] == [5]


T = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def transfers_rows():
    return [(i, i % 4 + 1, (i + 1) % 4 + 1, Decimal(i), "committed" if i % 3 else "rolled back",
             T + dt.timedelta(seconds=7 * i), float(i), f"b{i % 2}", 1) for i in range(1, 40)]


def test_ledger_and_window_streams_equal_batch(spark, scratch):
    rows = transfers_rows()
    feed = f"{scratch}/feed"
    stage(spark, rows[:20], SCHEMAS["transfers"], feed, "f1")
    stage(spark, rows[10:], SCHEMAS["transfers"], feed, "f2")
    stream = stream_of(spark, feed, SCHEMAS["transfers"])
    tracker = core.BatchTracker()
    st.follow_ledger(stream, f"{scratch}/l", f"{scratch}/cp1", tracker)
    assert tracker.last >= 1
    final = core.read_batch(spark, f"{scratch}/l/ledger", tracker.last, st.LEDGER_SCHEMA)
    got = {r["acc_no"]: (r["net_change"], r["postings"]) for r in final.collect()}
    df = spark.createDataFrame(rows, SCHEMAS["transfers"])
    want = {r["acc_no"]: (r["net_change"], r["postings"]) for r in
            lg.net_changes(lg.committed_transfers(df), merge_self=False).collect()}
    assert got == want
    st.windows_stream(stream, f"{scratch}/w", f"{scratch}/cp2", "1 day")
    w = core.latest_by_batch(core.read_all(spark, f"{scratch}/w", st.WINDOW_SCHEMA), ["server", "window_start"])
    from oplake.operators.logs import throughput_windows
    cols = ["server", "window_start", "transactions", "failed"]
    assert sorted(map(tuple, w.select(*cols).collect())) == \
        sorted(map(tuple, throughput_windows(df).select(*cols).collect()))


def test_progress_stream_equals_batch(spark, scratch):
    from oplake.operators.logs import progress_samples
    lines = [("h/e/r1.txt", i, T, f"progress: {60 * i}.0 s, {100 + i}.5 tps, lat 1.{i} ms stddev 0.5")
             for i in range(1, 9)]
    stage(spark, lines[:4], SCHEMAS["bench_lines"], f"{scratch}/feed", "f1")
    stage(spark, lines[4:], SCHEMAS["bench_lines"], f"{scratch}/feed", "f2")
    st.parse_progress_stream(stream_of(spark, f"{scratch}/feed", SCHEMAS["bench_lines"]), f"{scratch}/o",
                             f"{scratch}/cp")
    got = core.read_all(spark, f"{scratch}/o/samples", st.SAMPLE_SCHEMA).dropDuplicates(["run", "line_no"])
    want, _ = progress_samples(spark.createDataFrame(lines, SCHEMAS["bench_lines"]))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_server_log_stream_with_a_repeated_file_and_a_restart(spark, scratch):
    from oplake.operators.logs import parse_server_log

    def line(pid, lvl, msg):
        return f"2024-03-02 11:46:44.133 +05 [{pid}] app@shop {lvl}:  {msg}"

    # Made-up log files; each arrives whole, the first one twice.
    day1 = [("s1", "s1/d1.log", 1, line(5, "LOG", "process 5 acquired ShareLock on transaction 9 after 12000.5 ms")),
            ("s1", "s1/d1.log", 2, line(5, "DETAIL", "first")), ("s1", "s1/d1.log", 3, "\tsecond")]
    day2 = [("s1", "s1/d2.log", 1, line(6, "LOG", "process 6 acquired ShareLock on transaction 8 after 10.0 ms"))]
    feed, root, cp = f"{scratch}/feed", f"{scratch}/out", f"{scratch}/cp"
    stage(spark, day1, SCHEMAS["server_log"], feed, "d1")
    alerts_root = f"{scratch}/alerts"

    def alert(records, batch_id):
        core.append_batch(st.wait_alerts(records, 10000.0), alerts_root, batch_id)

    st.parse_server_log_stream(stream_of(spark, feed, SCHEMAS["server_log"]), root, cp, on_records=alert)
    stage(spark, day1, SCHEMAS["server_log"], feed, "d1-again")
    stage(spark, day2, SCHEMAS["server_log"], feed, "d2")
    st.parse_server_log_stream(stream_of(spark, feed, SCHEMAS["server_log"]), root, cp, on_records=alert)
    got = core.read_all(spark, f"{root}/records", st.RECORD_SCHEMA).dropDuplicates(["file_name", "line_no"])
    want = parse_server_log(spark.createDataFrame(day1 + day2, SCHEMAS["server_log"]))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    alerts = core.read_all(spark, alerts_root, st.ALERT_SCHEMA).dropDuplicates(["server", "pid", "txn", "end_ts"])
    assert [(r["pid"], r["waited_ms"]) for r in alerts.collect()] == [(5, 12000.5)]


def test_replica_resumes_into_a_compacted_state_folder(spark, scratch):
    a, b = sales_log()
    feed = f"{scratch}/feed"
    stage(spark, a[:6], SALES_LOG, feed, "f1")
    cp = f"{scratch}/cp"
    st.follow_feed(stream_of(spark, feed, SALES_LOG), f"{scratch}/state1", cp, updates_insert=True)
    old = core.read_all(spark, f"{scratch}/state1", rp.STATE_SCHEMA)
    core.append_batch(rp.compact_states(old), f"{scratch}/state2")
    assert replica_rows(rp.merge_states(core.read_all(spark, f"{scratch}/state2", rp.STATE_SCHEMA))) == \
        replica_rows(rp.merge_states(old))
    stage(spark, a[6:] + b, SALES_LOG, feed, "f2")
    st.follow_feed(stream_of(spark, feed, SALES_LOG), f"{scratch}/state2", cp, updates_insert=True)
    got = rp.merge_states(core.read_all(spark, f"{scratch}/state2", rp.STATE_SCHEMA))
    assert replica_rows(got) == replica_rows(sales_as_of(spark.createDataFrame(a + b, SALES_LOG)))


def test_mart_and_ledger_streams_resume_in_compacted_folders(spark, scratch):
    a, _ = sales_log()
    goods = spark.createDataFrame([(1, "matches", Decimal("0.50")), (2, "car", Decimal("100.00"))], GOODS)
    catalog = spark.createDataFrame([], GOODS_LOG)
    feed = f"{scratch}/feed"
    stage(spark, a[:5], SALES_LOG, feed, "f1")
    tracker = core.BatchTracker()
    st.maintain_mart(stream_of(spark, feed, SALES_LOG), goods, catalog, f"{scratch}/m1", f"{scratch}/cp", tracker)
    st.compact_mart_folder(spark, f"{scratch}/m1", f"{scratch}/m2", tracker.last)
    stage(spark, a[5:], SALES_LOG, feed, "f2")
    stage(spark, a[:5], SALES_LOG, feed, "f1-again")
    st.maintain_mart(stream_of(spark, feed, SALES_LOG), goods, catalog, f"{scratch}/m2", f"{scratch}/cp", tracker)
    got = mt.visible(core.read_batch(spark, f"{scratch}/m2/mart", tracker.last, st.MART_SCHEMA).dropDuplicates(["good_name"]))
    want, _ = mt.apply_fixed_prices(goods, spark.createDataFrame(a, SALES_LOG))
    assert {r[0]: r[1] for r in got.collect()} == {r[0]: r[1] for r in want.collect()}

    rows = transfers_rows()
    tfeed = f"{scratch}/tfeed"
    stage(spark, rows[:20], SCHEMAS["transfers"], tfeed, "t1")
    lt = core.BatchTracker()
    st.follow_ledger(stream_of(spark, tfeed, SCHEMAS["transfers"]), f"{scratch}/l1", f"{scratch}/lcp", lt)
    st.compact_ledger_folder(spark, f"{scratch}/l1", f"{scratch}/l2", lt.last)
    stage(spark, rows[10:], SCHEMAS["transfers"], tfeed, "t2")
    st.follow_ledger(stream_of(spark, tfeed, SCHEMAS["transfers"]), f"{scratch}/l2", f"{scratch}/lcp", lt)
    final = core.read_batch(spark, f"{scratch}/l2/ledger", lt.last, st.LEDGER_SCHEMA).dropDuplicates(["acc_no"])
    df = spark.createDataFrame(rows, SCHEMAS["transfers"])
    want = lg.net_changes(lg.committed_transfers(df), merge_self=False)
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, want.collect()))
