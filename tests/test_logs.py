import datetime as dt
import random

from oplake.operators import logs as lg

UTC = dt.timezone.utc
LINES = "file_name string, line_no int, file_mtime timestamp, line string"
SERVER_LOG = "server string, file_name string, line_no int, line string"
M = dt.datetime(2024, 3, 1, tzinfo=UTC)


def test_progress_parse_and_run_summary(spark):
    run = "host/exp/df0.txt"
    text = ["loadtool 4.3", "progress: 60.0 s, 212.7 tps, lat 37.502 ms stddev 4.417\r",
            "progress: 120.0 s, 305.9 tps, lat 14.000 ms stddev 8.000, 3 failed",
            "progress: 180.0 s, tps, lat 1.000 ms stddev 1.000",
            "progress: 240.0 s", "number of transactions actually processed: 340445/340445",
            "tps = 567.388584 (without initial connection time)"]
    df = spark.createDataFrame([(run, i + 1, M, t) for i, t in enumerate(text)], LINES)
    samples, rejected = lg.progress_samples(df)
    got = sorted(tuple(r) for r in samples.collect())
    assert got == [(run, 2, 60.0, 212.7, 37.502, 4.417, None), (run, 3, 120.0, 305.9, 14.0, 8.0, 3)]
    assert [r["line_no"] for r in rejected.collect()] == [4]
    s = lg.run_summary(samples).first()
    assert s["experiment"] == "host/exp" and s["samples"] == 2
    assert abs(s["weighted_lat_ms"] - (212.7 * 37.502 + 305.9 * 14.0) / (212.7 + 305.9)) < 1e-9
    assert abs(s["transactions"] - (212.7 * 60 + 305.9 * 60)) < 1e-6


def test_run_compare_ranks_within_experiment(spark):
    summary = spark.createDataFrame([("e/a", "e", 100.0), ("e/b", "e", 150.0), ("e/c", "e", 150.0)],
                                    "run string, experiment string, mean_tps double")
    times = spark.createDataFrame([("e/a", M), ("e/b", M + dt.timedelta(1)), ("e/c", M + dt.timedelta(2))],
                                  "run string, file_mtime timestamp")
    got = {r["run"]: r for r in lg.compare_runs(summary, times).collect()}
    assert got["e/a"]["prev_run"] is None and got["e/b"]["tps_change"] == 50.0
    assert got["e/c"]["speedup"] == 1.5 and got["e/b"]["rank_tps"] == got["e/c"]["rank_tps"] == 1
    assert got["e/a"]["rank_tps"] == 3 and not got["e/a"]["best"]


def test_checkpoint_rates(spark):
    schema = ("server string, snap_ts timestamp, checkpoints_timed bigint, checkpoints_req bigint, "
              "checkpoint_write_time double, checkpoint_sync_time double, stats_reset timestamp, lsn string")
    r0 = M - dt.timedelta(days=1)
    rows = [("s", M, 10, 0, 1000.0, 0.0, r0, "0/16FB6B8"),
            ("s", M + dt.timedelta(minutes=10), 28, 2, 539065.0, 656.0, r0, "0/16537010"),
            ("s", M + dt.timedelta(minutes=10), 28, 2, 539065.0, 656.0, r0, "0/16537010"),
            ("s", M + dt.timedelta(minutes=20), 0, 0, 0.0, 0.0, M, None)]
    out = lg.checkpoint_rates(spark.createDataFrame(rows, schema)).collect()
    assert len(out) == 1
    r = out[0]
    assert r["checkpoints"] == 20 and abs(r["s_per_checkpoint"] - 26.936) < 1e-3
    assert int(r["wal_bytes"]) == 350468440


def log_lines(spark, lines, server="s1"):
    return spark.createDataFrame([(server, f"{server}/day.log", i + 1, t) for i, t in enumerate(lines)], SERVER_LOG)


H = "2023-03-26 10:00:00.000 +05 [{pid}] postgres@locks {lvl}:  {msg}"


def h(pid, lvl, msg, t="10:00:00.000"):
    return H.format(pid=pid, lvl=lvl, msg=msg).replace("10:00:00.000", t)


# Made-up server log excerpt: a wait that ends with a grant, and a three-process deadlock.
EXCERPT = [
    "\torphan continuation before the first header",
    h(7101, "LOG", "process 7101 still waiting for ShareLock on transaction 90012 after 1000.25 ms"),
    h(7101, "DETAIL", "Process holding the lock: 7044. Wait queue: 7101."),
    h(7101, "STATEMENT", "DELETE FROM parcels WHERE depot = 4;"),
    h(7101, "LOG", "process 7101 acquired ShareLock on transaction 90012 after 3381.25 ms", "10:00:03.381"),
    h(8207, "ERROR", "deadlock detected", "10:05:00.000"),
    h(8207, "DETAIL", "Process 8207 waits for ShareLock on transaction 90155; blocked by process 8215.",
      "10:05:00.000"),
    "\tProcess 8215 waits for ShareLock on transaction 90161; blocked by process 8231.",
    "\tProcess 8231 waits for ShareLock on transaction 90170; blocked by process 8207.",
    "\tProcess 8207: UPDATE parcels SET depot = 9;",
    h(8231, "LOG", "process 8231 acquired ShareLock on transaction 90170 after 1000.5 ms", "10:05:01.000"),
    h(8231, "LOG", "checkpoint complete: wrote 10 buffers", "10:06:00.000"),
]


def test_server_log_folds_continuations(spark):
    recs = {r["line_no"]: r for r in lg.parse_server_log(log_lines(spark, EXCERPT), block_lines=4).collect()}
    assert sorted(recs) == [2, 3, 4, 5, 6, 7, 11, 12]
    assert recs[7]["message"].split("\n")[1:] == [
        "Process 8215 waits for ShareLock on transaction 90161; blocked by process 8231.",
        "Process 8231 waits for ShareLock on transaction 90170; blocked by process 8207.",
        "Process 8207: UPDATE parcels SET depot = 9;"]
    r = recs[2]
    assert (r["pid"], r["user_name"], r["db"], r["level"]) == (7101, "postgres", "locks", "LOG")
    assert r["log_ts"].astimezone(UTC) == dt.datetime(2023, 3, 26, 5, 0, tzinfo=UTC)


def test_lock_waits_deadlocks_and_health(spark):
    recs = lg.parse_server_log(log_lines(spark, EXCERPT))
    eps = {(r["pid"], r["txn"]): r for r in lg.lock_wait_episodes(recs).collect()}
    w = eps[(7101, 90012)]
    assert (w["outcome"], w["waited_ms"], w["holder_pid"]) == ("acquired", 3381.25, 7044)
    assert w["statement"].startswith("DELETE FROM parcels") and w["start_ts"] < w["end_ts"]
    orphan = eps[(8231, 90170)]
    assert orphan["start_ts"] is None and orphan["outcome"] == "acquired"
    cyc = lg.deadlock_cycles(recs).collect()
    assert [(c["victim"], list(c["cycle"]), c["edges"]) for c in cyc] == [(8207, [8207, 8215, 8231], 3)]
    top = lg.slowest_lock_waits(lg.lock_wait_episodes(recs), 1).collect()
    assert [(t["rank"], t["pid"]) for t in top] == [(1, 7101)]
    day = lg.server_health_daily(recs).first()
    assert (day["records"], day["errors"], day["checkpoints"], day["lock_waits"], day["deadlocks"]) == (8, 1, 1, 1, 1)
    assert day["max_wait_ms"] == 3381.25


LOCKS = ("server string, snap_ts timestamp, pid int, locktype string, relation string, transactionid bigint, "
         "tuple int, mode string, granted boolean, backend_type string, wait_event_type string, wait_event string")


def test_blockers_and_chains(spark):
    def lock(pid, kind, rel, txn, tup, mode, granted):
        return ("s", M, pid, kind, rel, txn, tup, mode, granted, "client backend", None, None)

    rows = [lock(8215, "transactionid", None, 90161, None, "ExclusiveLock", True),
            lock(8215, "relation", "accounts", None, None, "RowExclusiveLock", True),
            lock(8231, "transactionid", None, 90155, None, "ExclusiveLock", True),
            lock(8231, "transactionid", None, 90161, None, "ShareLock", False),
            lock(8231, "relation", "accounts", None, None, "RowExclusiveLock", True),
            lock(8207, "transactionid", None, 90170, None, "ExclusiveLock", True),
            lock(8207, "tuple", "accounts", None, 5, "ExclusiveLock", False),
            lock(8231, "tuple", "accounts", None, 5, "ExclusiveLock", True),
            lock(8207, "relation", "accounts", None, None, "RowExclusiveLock", True)]
    locks = spark.createDataFrame(rows + rows[:2], LOCKS)
    b = {r["pid"]: list(r["blocked_by"]) for r in lg.lock_blockers(locks).collect()}
    assert b == {8215: [], 8231: [8215], 8207: [8231]}
    ch = {r["pid"]: r for r in lg.lock_blocking_chains(lg.lock_blockers(locks)).collect()}
    assert list(ch[8207]["reach"]) == [8215, 8231] and list(ch[8207]["roots"]) == [8215]
    assert ch[8207]["depth"] == 2 and not ch[8207]["in_cycle"] and ch[8231]["depth"] == 1
    view = lg.lock_view(locks).collect()
    assert {r["lockid"] for r in view} == {"accounts", "90155", "90161", "90170", "accounts:5"}


def test_lock_tables_are_not_sent_through_the_driver(spark, data_dir):
    from oplake.sources.tables import read_table

    blockers = lg.lock_blockers(read_table(spark, data_dir, "lock_snapshots"))
    blockers.collect()
    plan = blockers._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_chains_equal_brute_force_closure_across_batch_boundaries(spark, data_dir):
    from oplake.sources.tables import read_table

    blockers = lg.lock_blockers(read_table(spark, data_dir, "lock_snapshots"))
    graphs = {}
    for r in blockers.collect():
        graphs.setdefault((r["server"], r["snap_ts"]), {})[r["pid"]] = list(r["blocked_by"])
    want = {}
    for snap, g in graphs.items():
        for p, direct in g.items():
            if direct:
                reach, frontier = set(), set(direct)
                while frontier:
                    reach |= frontier
                    frontier = {y for x in frontier for y in g.get(x, [])} - reach
                roots = sorted(x for x in reach if not g.get(x))
                want[snap + (p,)] = (sorted(reach), roots, p in reach)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {(r["server"], r["snap_ts"], r["pid"]): (list(r["reach"]), list(r["roots"]), r["in_cycle"])
               for r in lg.lock_blocking_chains(blockers).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == want and len(got) > 0


BLOCKERS = "server string, snap_ts timestamp, pid int, blocked_by array<int>"


def test_longest_paths_through_layers_of_sessions(spark):
    layers = [("s", M, 10 * layer + i, [10 * (layer - 1) + j for j in range(10)] if layer else [])
              for layer in range(10) for i in range(10)]
    depth = {r["pid"]: r["depth"] for r in lg.lock_blocking_chains(spark.createDataFrame(layers, BLOCKERS)).collect()}
    assert depth == {pid: pid // 10 for pid in range(10, 100)}


def test_longest_paths_equal_listing_all_of_them(spark):
    rng = random.Random(4)
    graphs = [{p: rng.sample([q for q in range(7) if q != p], rng.choice([0, 1, 1, 2, 3])) for p in range(7)}
              for _ in range(60)]

    def longest(graph, node, seen):
        if not graph[node]:
            return 0
        ways = [longest(graph, q, seen | {q}) for q in graph[node] if q not in seen]
        return max((w + 1 for w in ways if w is not None), default=None)

    rows = [(f"s{n}", M, p, b) for n, graph in enumerate(graphs) for p, b in graph.items()]
    got = {(r["server"], r["pid"]): r["depth"] for r in lg.lock_blocking_chains(spark.createDataFrame(rows, BLOCKERS)).collect()}
    assert got == {(f"s{n}", p): longest(graph, p, {p}) for n, graph in enumerate(graphs) for p in graph if graph[p]}
    assert None in got.values()


def test_statement_durations_and_checkpoint_records(spark):
    # Made-up log lines in the server's format.
    lines = [h(1, "LOG", "duration: 5.5 ms  statement: UPDATE flights SET status = 'Delayed' WHERE flight_id = 1;"),
             h(1, "LOG", "duration: 2.5 ms  statement: update Flights set status = 'x';"),
             h(2, "LOG", "duration: 1.0 ms  statement: INSERT INTO sales (good_id) VALUES (1);"),
             h(2, "LOG", "duration: 4.0 ms  statement: SELECT 1"),
             h(3, "LOG", "checkpoint complete: wrote 20501 buffers (11.4%); 0 WAL file(s) added, 0 removed, "
                         "1 recycled; write=10.393 s, sync=0.074 s, total=2.850 s")]
    recs = lg.parse_server_log(log_lines(spark, lines))
    got = {(r["statement_kind"], r["table_name"]): (r["calls"], r["total_ms"], r["max_ms"])
           for r in lg.statement_durations(recs).collect()}
    assert got == {("UPDATE", "flights"): (2, 8.0, 5.5), ("INSERT", "sales"): (1, 1.0, 1.0),
                   ("SELECT", None): (1, 4.0, 4.0)}
    cp = lg.checkpoint_log_stats(recs).first()
    assert (cp["buffers"], cp["wal_recycled"], cp["write_s"], cp["sync_s"], cp["total_s"]) == (20501, 1, 10.393, 0.074, 2.85)


def test_autovacuum_reports_read_folded_lines(spark):
    # Made-up vacuum record in the server's format, with its continuation lines.
    lines = [h(7, "LOG", 'automatic vacuum of table "db.public.ticket_flights": index scans: 1'),
             "\tpages: 11 removed, 4400 remain, 0 skipped due to pins",
             "\ttuples: 6641 removed, 25755 remain, 3 are dead but not yet removable"]
    r = lg.autovacuum_reports(lg.parse_server_log(log_lines(spark, lines))).first()
    assert (r["table_name"], r["index_scans"], r["pages_removed"], r["pages_remain"]) == \
        ("db.public.ticket_flights", 1, 11, 4400)
    assert (r["tuples_removed"], r["tuples_remain"], r["tuples_dead_kept"]) == (6641, 25755, 3)
