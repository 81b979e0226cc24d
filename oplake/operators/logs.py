"""Operational log analytics: load-test transcripts, counters, server logs and lock tables.

All parsing is done with built-in Column expressions (regular expressions,
``split``, higher-order array functions) so it stays inside generated JVM code.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oplake.functions import time as tz
from oplake.functions.text import first_float, lsn_to_decimal
from oplake.operators.relational import top_k

# ---------------------------------------------------------------- load-test transcripts


def progress_samples(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Progress samples and rejected sample lines from transcript lines.

    A sample line starts with ``progress:`` and, split on ``', '``, has at least
    three fields: elapsed seconds, throughput and latency (with its deviation
    after ``stddev``), optionally followed by ``N failed``. A field without a
    ``digits.digits`` number rejects the line. Trailing carriage returns are ignored.
    """
    text = F.regexp_replace(F.col("line"), r"\r+$", "")
    fields = F.split(text, ", ")
    parsed = (lines.dropDuplicates(["file_name", "line_no"])
              .withColumn("_t", text).withColumn("_f", fields)
              .filter(F.col("_t").startswith("progress:") & (F.size("_f") >= 3))
              .select(F.col("file_name").alias("run"), "line_no", "line",
                      first_float(F.get("_f", 0)).alias("time_s"),
                      first_float(F.get("_f", 1)).alias("tps"),
                      first_float(F.get("_f", 2)).alias("lat_ms"),
                      first_float(F.get("_f", 2), after="stddev").alias("stddev_ms"),
                      F.regexp_extract("_t", r", ([0-9]+) failed\s*$", 1).alias("_failed")))
    ok = F.col("time_s").isNotNull() & F.col("tps").isNotNull() & F.col("lat_ms").isNotNull()
    samples = parsed.filter(ok).select(
        "run", "line_no", "time_s", "tps", "lat_ms", "stddev_ms",
        F.when(F.col("_failed") != "", F.col("_failed").cast("long")).alias("failed"))
    rejected = parsed.filter(~ok).select("run", "line_no", "line")
    return samples, rejected


def run_summary(samples: DataFrame) -> DataFrame:
    """Per run: samples, mean rate, rate-weighted latency, rate spread and transactions.

    The interval of a sample is its time minus the previous sample's time in
    the run, in line order; a run is one transcript file, so the window is
    bounded by it.
    """
    w = Window.partitionBy("run").orderBy("line_no")
    interval = F.col("time_s") - F.coalesce(F.lag("time_s").over(w), F.lit(0.0))
    s = samples.withColumn("_txn", F.col("tps") * interval)
    return s.groupBy("run").agg(
        F.regexp_extract(F.first("run"), r"^(.*)/[^/]*$", 1).alias("experiment"),
        F.count(F.lit(1)).alias("samples"),
        F.avg("tps").alias("mean_tps"),
        (F.sum(F.col("tps") * F.col("lat_ms")) / F.sum("tps")).alias("weighted_lat_ms"),
        F.stddev_samp("tps").alias("tps_stddev"),
        F.sum("_txn").alias("transactions"))


def compare_runs(summary: DataFrame, run_times: DataFrame) -> DataFrame:
    """Within each experiment (runs ordered by file time, then name): change, speed-up, rank."""
    s = summary.join(run_times, "run")
    order = Window.partitionBy("experiment").orderBy("file_mtime", "run")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_rate = Window.partitionBy("experiment").orderBy(F.col("mean_tps").desc())
    return s.select(
        "run", "experiment", "mean_tps",
        F.lag("run").over(order).alias("prev_run"),
        (F.col("mean_tps") - F.lag("mean_tps").over(order)).alias("tps_change"),
        (F.col("mean_tps") / F.first("mean_tps").over(whole)).alias("speedup"),
        F.rank().over(by_rate).cast("int").alias("rank_tps")).withColumn("best", F.col("rank_tps") == 1)


RESULT_FIGURES = {
    "clients": ("int", ["number of clients:"]),
    "scale": ("int", ["accounts scale:", "scaling factor:"]),
    "duration_s": ("int", ["duration:"]),
    "transactions": ("long", ["transactions processed:", "number of transactions actually processed:"]),
    "lat_ms": ("double", ["latency average ="]),
    "tps": ("double", ["tps ="]),
}


def run_results(lines: DataFrame, summary: DataFrame) -> DataFrame:
    """Settings and final figures of each run from the summary block of its transcript.

    A figure is the first number after its label; the last line that gives it counts, and one
    that no line gives is NULL. ``sampled_tps`` is the mean rate of the run's progress samples.
    """
    text = F.regexp_replace("line", r"^\s+|\s+$", "")

    def figure(kind, labels):
        found = F.regexp_extract(text, rf"^(?:{'|'.join(labels)})\D*?(-?[0-9]+(?:\.[0-9]+)?)", 1)
        if kind != "double":
            found = F.substring_index(found, ".", 1)
        value = found.try_cast(kind)
        return F.max_by(value, F.when(value.isNotNull(), F.col("line_no")))

    figures = lines.groupBy(F.col("file_name").alias("run")).agg(
        *[figure(kind, labels).alias(name) for name, (kind, labels) in RESULT_FIGURES.items()])
    return figures.join(summary.select("run", F.col("mean_tps").alias("sampled_tps")), "run", "left")


def throughput_windows(transfers: DataFrame, every: str = "60 seconds") -> DataFrame:
    """Transactions, rate and latency per server in tumbling windows (each txn_id once)."""
    t = transfers.dropDuplicates(["txn_id"])
    return window_stats(t, every)


def window_stats(t: DataFrame, every: str = "60 seconds") -> DataFrame:
    return (t.groupBy("server", F.window("ts", every).alias("w"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.avg("latency_ms").alias("mean_lat_ms"),
                 F.stddev_pop("latency_ms").alias("lat_stddev_ms"),
                 F.count(F.when(F.col("status") == "rolled back", 1)).alias("failed"))
            .select("server", F.col("w.start").alias("window_start"), "transactions",
                    (F.col("transactions") / (F.col("w.end").cast("double") - F.col("w.start").cast("double"))).alias("tps"),
                    "mean_lat_ms", "lat_stddev_ms", "failed"))


# ---------------------------------------------------------------- checkpointer counters


def checkpoint_rates(snapshots: DataFrame) -> DataFrame:
    """Intervals between consecutive counter snapshots of a server within one stats reset.

    A server's snapshots are periodic, so one (server, reset) partition holds a
    bounded number of rows regardless of data volume.
    """
    s = snapshots.dropDuplicates()
    w = Window.partitionBy("server", "stats_reset").orderBy("snap_ts")

    def lag(c):
        return F.lag(c).over(w)

    checkpoints = (F.col("checkpoints_timed") + F.col("checkpoints_req")
                   - lag("checkpoints_timed") - lag("checkpoints_req"))
    lsn = lsn_to_decimal("lsn")
    s = s.withColumn("_lsn", lsn)
    out = s.select(
        "server", "snap_ts", lag("snap_ts").alias("prev_ts"), checkpoints.alias("checkpoints"),
        ((F.col("checkpoint_write_time") - lag("checkpoint_write_time")) / 1000.0).alias("write_s"),
        ((F.col("checkpoint_sync_time") - lag("checkpoint_sync_time")) / 1000.0).alias("sync_s"),
        (F.col("_lsn") - F.lag("_lsn").over(w)).cast("decimal(20,0)").alias("wal_bytes"))
    out = out.filter(F.col("prev_ts").isNotNull())
    per = F.when(F.col("checkpoints") != 0, F.col("checkpoints"))
    return out.select("*", ((F.col("write_s") + F.col("sync_s")) / per).alias("s_per_checkpoint"),
                      (F.col("wal_bytes").cast("double") / per).alias("bytes_per_checkpoint"))


BUFFER_COUNTERS = {"checkpoint": "buffers_checkpoint", "cleaner": "buffers_clean", "backend": "buffers_backend"}


def buffer_writers(snapshots: DataFrame) -> DataFrame:
    """Buffers written per server and UTC day, with the shares of checkpoints, the cleaner and sessions.

    Counters are compared between consecutive snapshots of one stats reset; an interval belongs to
    the day of its later snapshot.
    """
    w = Window.partitionBy("server", "stats_reset").orderBy("snap_ts")
    grown = snapshots.dropDuplicates().select(
        "server", tz.utc_wall("snap_ts").cast("date").alias("day"),
        F.lag("snap_ts").over(w).alias("_prev"),
        *[(F.col(c) - F.lag(c).over(w)).alias(name) for name, c in BUFFER_COUNTERS.items()])
    days = (grown.filter(F.col("_prev").isNotNull()).groupBy("server", "day")
            .agg(*[F.sum(name).alias(name) for name in BUFFER_COUNTERS])
            .withColumn("buffers_written", sum((F.col(name) for name in BUFFER_COUNTERS), F.lit(0)).cast("long")))
    written = F.when(F.col("buffers_written") != 0, F.col("buffers_written"))
    return days.select("server", "day", "buffers_written",
                       *[(F.col(name) / written).alias(f"{name}_share") for name in BUFFER_COUNTERS])


# ---------------------------------------------------------------- server logs

HEADER = (r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}) ([+-]\d{2}) \[(\d+)\] ([^@]*)@(\S*) "
          r"([A-Z]+):  ((?s:.*))$")


def parse_server_log(lines: DataFrame, block_lines: int = 1 << 16) -> DataFrame:
    """Server log records with continuation lines folded into their record.

    A header line opens a record; each following non-header line is appended
    to the message after a newline, without its leading tab.

    Lines are cut into blocks of ``block_lines`` per file and shuffled once by
    (file, block); removing repeated lines, finding each line's header with a
    running maximum and gathering a record's lines all reuse that
    partitioning, so no task holds more than one block. Continuation lines at
    the start of a block belong to the last record of an earlier block; they
    are found from a per-block summary (a map-side aggregate, one row per
    block) and joined back to their record.
    """
    base = (lines.withColumn("_block", F.floor(F.col("line_no") / block_lines))
            .withColumn("_hdr", F.when(F.col("line").rlike(HEADER), F.col("line_no"))))

    def lines_of():
        return F.sort_array(F.collect_list(F.struct("line_no", "line")))

    w = (Window.partitionBy("file_name", "_block").orderBy("line_no")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = (base.repartition("file_name", "_block").dropDuplicates(["file_name", "_block", "line_no"])
         .withColumn("_owner", F.max("_hdr").over(w)))
    records = (d.filter(F.col("_owner").isNotNull()).groupBy("file_name", "_block", "_owner")
               .agg(F.first("server").alias("server"), lines_of().alias("_lines")))

    summary = base.groupBy("file_name", "_block").agg(F.min("_hdr").alias("_first"), F.max("_hdr").alias("_last"))
    prev = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select("file_name", "_block", "_first", F.max("_last").over(prev).alias("_carry"))
    leading = (base.filter(F.col("_hdr").isNull()).join(carry, ["file_name", "_block"])
               .filter(F.col("_carry").isNotNull() & (F.col("_first").isNull() | (F.col("line_no") < F.col("_first"))))
               .dropDuplicates(["file_name", "line_no"])
               .groupBy("file_name", F.col("_carry").alias("_owner")).agg(lines_of().alias("_more")))
    rec = records.join(leading, ["file_name", "_owner"], "left")

    head = F.col("_lines")[0]["line"]

    def parts(i):
        return F.regexp_extract(head, HEADER, i)

    rest = F.concat(F.slice("_lines", 2, F.size("_lines")),
                    F.coalesce("_more", F.array().cast(records.schema["_lines"].dataType)))
    folded = F.array_join(F.transform(rest, lambda x: F.regexp_replace(x["line"], r"^\t", "")), "\n")
    message = F.when(F.size(rest) == 0, parts(7)).otherwise(F.concat(parts(7), F.lit("\n"), folded))
    return rec.select(
        "server", "file_name", F.col("_owner").alias("line_no"),
        tz.instant_from_local_text(parts(1), parts(2)).alias("log_ts"),
        parts(3).cast("int").alias("pid"), parts(4).alias("user_name"), parts(5).alias("db"),
        parts(6).alias("level"), message.alias("message"))


WAIT_ACQUIRED = r"^process (\d+) acquired (\S+) on transaction (\d+) after ([0-9.]+) ms"
WAIT_DEADLOCK = r"^process (\d+) detected deadlock while waiting for (\S+) on transaction (\d+) after ([0-9.]+) ms"
HOLDER = r"^Process holding the lock: (\d+)\."


NOTES = ("DETAIL", "HINT", "CONTEXT", "STATEMENT")
RELATION = r'in relation "([^"]+)"'


def _next_of_pid(records: DataFrame) -> DataFrame:
    """Add, per record, the message of the same pid's next DETAIL and next STATEMENT record.

    ``_table`` is the relation that the record's own CONTEXT names: one written before the pid's
    next record that is no note on another. Only texts that are read later are kept and sorted.
    The records are ordered backwards and the nearest later record is the last
    one of a growing frame, which Spark evaluates incrementally; a forward
    unbounded frame would be re-evaluated for every row.
    """
    w = (Window.partitionBy("server", "file_name", "pid").orderBy(F.col("line_no").desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    level, msg = F.col("level"), F.col("message")

    def nxt(condition, value):
        return F.last(F.when(condition, value), ignorenulls=True).over(w)

    read = level.isin("DETAIL", "STATEMENT") | msg.rlike(WAIT_EVENT) | msg.startswith("deadlock detected")
    relation = F.when(level == "CONTEXT", F.regexp_extract(msg, RELATION, 1))
    slim = records.withColumn("_relation", relation).withColumn("message", F.when(read, msg))
    named = nxt(F.col("_relation") != "", F.struct("line_no", "_relation"))
    return (slim.withColumn("_next_detail", nxt(level == "DETAIL", msg))
            .withColumn("_next_statement", nxt(level == "STATEMENT", msg))
            .withColumn("_named", named).withColumn("_next_own", nxt(~level.isin(*NOTES), F.col("line_no")))
            .withColumn("_table", F.when(F.col("_next_own").isNull() | (F.col("_named.line_no") < F.col("_next_own")),
                                         F.col("_named._relation"))))


WAIT_EVENT = (r"^process (\d+) (still waiting for|acquired|detected deadlock while waiting for) (\S+) "
              r"on transaction (\d+) after ([0-9.]+) ms")
WAIT_KINDS = {"still waiting for": "open", "acquired": "acquired", "detected deadlock while waiting for": "deadlock"}


def lock_wait_episodes(records: DataFrame) -> DataFrame:
    """Lock waits paired with their grant or deadlock, per (server, pid, awaited transaction)."""
    return lock_waits_with_table(records).drop("table_name")


def lock_waits_by_table(records: DataFrame) -> DataFrame:
    """Lock waits, deadlocks and time lost per server and contended table (NULL: none named)."""
    return lock_waits_with_table(records).groupBy("server", "table_name").agg(
        F.count(F.lit(1)).alias("waits"), F.count(F.when(F.col("outcome") == "deadlock", 1)).alias("deadlocks"),
        F.sum("waited_ms").alias("total_wait_ms"), F.max("waited_ms").alias("max_wait_ms"))


def lock_wait_events(records: DataFrame) -> DataFrame:
    """The records that open or close a lock wait, with what they say about it.

    One regular expression classifies the three kinds of wait records in a
    single pass; holder and statement come from the same pid's next DETAIL and
    STATEMENT records.
    """
    msg = F.col("message")

    def x(i):
        return F.regexp_extract(msg, WAIT_EVENT, i)

    kind = F.element_at(F.create_map(*[F.lit(v) for kv in WAIT_KINDS.items() for v in kv]), x(2))
    holder = F.regexp_extract("_next_detail", HOLDER, 1)
    return (_next_of_pid(records).filter((F.col("level") == "LOG") & msg.rlike(WAIT_EVENT))
            .select("server", x(1).cast("int").alias("pid"), x(4).cast("long").alias("txn"),
                    x(3).alias("lock_mode"), "log_ts", x(5).cast("double").alias("after_ms"), kind.alias("kind"),
                    F.when(holder != "", holder.cast("int")).alias("holder_pid"),
                    F.col("_next_statement").alias("statement"), F.col("_table").alias("table_name")))


def lock_waits_with_table(records: DataFrame) -> DataFrame:
    """Lock wait episodes and the table that their closing record, else the opening one, names."""
    events = lock_wait_events(records)
    opening = F.col("kind") == "open"
    detail = F.struct("lock_mode", "log_ts", "after_ms", "kind", "holder_pid", "statement", "table_name")
    per_wait = events.groupBy("server", "pid", "txn").agg(
        F.min_by(F.when(opening, detail), F.when(opening, F.col("log_ts"))).alias("o"),
        F.max_by(F.when(~opening, detail), F.when(~opening, F.col("log_ts"))).alias("c"))
    return wait_episodes(per_wait)


def wait_episodes(waits: DataFrame) -> DataFrame:
    """One row per wait from its opening record ``o`` and its closing record ``c``, either of which may be NULL."""
    return waits.select(
        "server", "pid", "txn", F.coalesce("o.lock_mode", "c.lock_mode").alias("lock_mode"),
        F.col("o.log_ts").alias("start_ts"), F.col("c.log_ts").alias("end_ts"),
        F.coalesce("c.kind", F.lit("open")).alias("outcome"), F.col("c.after_ms").alias("waited_ms"),
        F.when(F.col("o").isNotNull(), F.col("o.holder_pid")).otherwise(F.col("c.holder_pid")).alias("holder_pid"),
        F.when(F.col("o").isNotNull(), F.col("o.statement")).otherwise(F.col("c.statement")).alias("statement"),
        F.coalesce("c.table_name", "o.table_name").alias("table_name"))


EDGE = r"Process (\d+) waits for \S+ on transaction \d+; blocked by process (\d+)\."


def follow_cycle(start: Column, edges: Column) -> Column:
    """Pids met following ``edges`` (array of struct(a, b)) from ``start`` until it returns."""
    def step(acc, _):
        last = F.element_at(acc, -1)
        nxt = F.get(F.filter(edges, lambda e: e["a"] == last), 0)["b"]
        stop = nxt.isNull() | (nxt == start) | F.array_contains(acc, nxt) | F.array_contains(acc, F.lit(-1))
        return F.when(stop, acc).otherwise(F.concat(acc, F.array(nxt)))
    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.size(edges), F.lit(1))), F.array(start), step)


def deadlock_cycles(records: DataFrame) -> DataFrame:
    """Each deadlock incident as its wait-for cycle starting at the victim."""
    r = _next_of_pid(records).filter((F.col("level") == "ERROR") & F.col("message").startswith("deadlock detected"))
    a = F.regexp_extract_all("_next_detail", F.lit(EDGE), 1)
    b = F.regexp_extract_all("_next_detail", F.lit(EDGE), 2)
    edges = F.zip_with(a, b, lambda x, y: F.struct(x.cast("int").alias("a"), y.cast("int").alias("b")))
    r = r.withColumn("_edges", edges)
    return r.select("server", "log_ts", F.col("pid").alias("victim"),
                    follow_cycle(F.col("pid"), F.col("_edges")).alias("cycle"),
                    F.size("_edges").cast("int").alias("edges"))


def server_health_daily(records: DataFrame) -> DataFrame:
    msg, lvl = F.col("message"), F.col("level")
    waited = F.regexp_extract(msg, WAIT_ACQUIRED, 4)
    return records.groupBy("server", F.to_date(tz.utc_wall("log_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(lvl == "ERROR", 1)).alias("errors"),
        F.count(F.when((lvl == "LOG") & msg.startswith("checkpoint complete"), 1)).alias("checkpoints"),
        F.count(F.when((lvl == "LOG") & msg.contains(" still waiting for "), 1)).alias("lock_waits"),
        F.count(F.when((lvl == "ERROR") & msg.startswith("deadlock detected"), 1)).alias("deadlocks"),
        F.max(F.when((lvl == "LOG") & (waited != ""), waited.cast("double"))).alias("max_wait_ms"))


# ---------------------------------------------------------------- lock tables


def lock_view(locks: DataFrame, relation: str = "accounts") -> DataFrame:
    lt = F.col("locktype")
    keep = ((lt == "relation") & (F.col("relation") == relation)) | lt.isin("transactionid", "tuple")
    lockid = (F.when(lt == "relation", F.col("relation"))
              .when(lt == "transactionid", F.col("transactionid").cast("string"))
              .when(lt == "tuple", F.concat(F.col("relation"), F.lit(":"), F.col("tuple").cast("string"))))
    return locks.filter(keep).select("server", "snap_ts", "pid", "locktype", lockid.alias("lockid"), "mode",
                                     "granted")


LOCK_OBJECT = ["locktype", "relation", "transactionid", "tuple"]


def blocking_edges(locks: DataFrame) -> DataFrame:
    """(server, snap_ts, pid, blocker) where pid waits on an object another session holds.

    Both sides are sorted and merged: stored lock tables are so small for their rows that Spark would otherwise
    send whole sides through its driver.
    """
    d = locks.select("server", "snap_ts", "pid", *LOCK_OBJECT, "granted").distinct()
    waits = d.filter(~F.col("granted")).alias("w")
    holds = d.filter(F.col("granted")).alias("h")
    cond = [F.col("w.server") == F.col("h.server"), F.col("w.snap_ts") == F.col("h.snap_ts"),
            F.col("w.pid") != F.col("h.pid")] + [F.col(f"w.{c}").eqNullSafe(F.col(f"h.{c}")) for c in LOCK_OBJECT]
    return waits.join(holds.hint("merge"), cond).select(F.col("w.server").alias("server"), F.col("w.snap_ts").alias("snap_ts"),
                                          F.col("w.pid").alias("pid"), F.col("h.pid").alias("blocker")).distinct()


def lock_blockers(locks: DataFrame) -> DataFrame:
    sessions = (locks.filter(F.col("backend_type") == "client backend")
                .select("server", "snap_ts", "pid").distinct())
    edges = blocking_edges(locks).groupBy("server", "snap_ts", "pid").agg(
        F.sort_array(F.collect_set("blocker")).alias("blocked_by"))
    return sessions.join(edges.hint("merge"), ["server", "snap_ts", "pid"], "left").select(
        "server", "snap_ts", "pid", F.coalesce("blocked_by", F.array().cast("array<int>")).alias("blocked_by"))


CHAIN_SCHEMA = ("server string, snap_ts timestamp, pid int, reach array<int>, roots array<int>, depth int, "
                "in_cycle boolean")


def lock_blocking_chains(blockers: DataFrame) -> DataFrame:
    """Transitive blocking per snapshot: all sessions reached, root blockers, depth and cycles.

    A snapshot's wait-for graph has at most one node per session of one server
    at one instant. Rows are partitioned and sorted by snapshot and streamed
    through ``mapInPandas``; each Arrow batch is walked snapshot by snapshot,
    and a snapshot cut by a batch boundary is carried into the next batch, so
    one Python call serves many small graphs.
    """
    def walk(pdf):
        """Reach, roots, depth and cycle membership for every blocked session of one snapshot."""
        graph = {int(p): [int(x) for x in b] for p, b in zip(pdf["pid"], pdf["blocked_by"])}

        def blockers_of(p):
            return graph.get(p, [])

        def reached_from(p):
            reach, todo = set(), list(blockers_of(p))
            while todo:
                q = todo.pop()
                if q not in reach:
                    reach.add(q)
                    todo.extend(blockers_of(q))
            return reach

        reach = {p: reached_from(p) for p in {*graph, *(q for b in graph.values() for q in b)}}
        depth = {}
        # Whoever a session waits for, outside its own cycle, reaches fewer sessions and comes first. Paths are
        # listed only within a cycle.
        for p in sorted(reach, key=lambda p: len(reach[p] | {p})):
            cycle = {q for q in reach[p] if p in reach[q]}
            lengths, todo = [] if blockers_of(p) else [0], [(p, 1, frozenset([p]))]
            while todo:
                node, length, seen = todo.pop()
                for q in blockers_of(node):
                    if q not in cycle:
                        lengths += [length + depth[q]] if depth[q] is not None else []
                    elif q not in seen:
                        todo.append((q, length + 1, seen | {q}))
            depth[p] = max(lengths, default=None)

        server, snap = pdf["server"].iloc[0], pdf["snap_ts"].iloc[0]
        rows = []
        for p in graph:
            if blockers_of(p):
                roots = sorted(q for q in reach[p] if not blockers_of(q))
                rows.append((server, snap, p, sorted(reach[p]), roots, depth[p], p in reach[p]))
        return rows

    def chains(batches):
        import pandas as pd

        columns = ["server", "snap_ts", "pid", "reach", "roots", "depth", "in_cycle"]

        def emit(pdf):
            rows = []
            for _, snap in pdf.groupby(["server", "snap_ts"], sort=False):
                rows.extend(walk(snap))
            out = pd.DataFrame(rows, columns=columns)
            out["depth"] = out["depth"].astype("Int32")
            return out

        carry = None
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            last = (pdf["server"] == pdf["server"].iloc[-1]) & (pdf["snap_ts"] == pdf["snap_ts"].iloc[-1])
            carry, done = pdf[last], pdf[~last]
            if len(done):
                yield emit(done)
        if carry is not None and len(carry):
            yield emit(carry)

    # Defined here so that the functions travel to the Python workers by value.
    ordered = blockers.repartition("server", "snap_ts").sortWithinPartitions("server", "snap_ts", "pid")
    return ordered.mapInPandas(chains, CHAIN_SCHEMA)


def slowest_lock_waits(episodes: DataFrame, k: int = 10) -> DataFrame:
    """The k longest completed waits per server (map-side limited before the shuffle)."""
    done = episodes.filter(F.col("outcome").isin("acquired", "deadlock"))
    order = [F.col("waited_ms").desc_nulls_last(), F.col("end_ts").asc_nulls_last(),
             F.col("pid").asc_nulls_last(), F.col("txn").asc_nulls_last()]
    return top_k(done, k, order, "rank", ["server"]).select(
        "server", F.col("rank").cast("int").alias("rank"), "pid", "txn", "waited_ms", "outcome", "end_ts")


DURATION = r"^duration: ([0-9.]+) ms\s+statement: (?s)(.*)$"
STATEMENT_TABLE = r"^\s*(?i:(?:update|insert\s+into|delete\s+from|select\b.*?\bfrom))\s+([A-Za-z_][\w.]*)"
CHECKPOINT = (r"^checkpoint complete: wrote (\d+) buffers \(([0-9.]+)%\); (\d+) WAL file\(s\) added, (\d+) removed, "
              r"(\d+) recycled; write=([0-9.]+) s, sync=([0-9.]+) s, total=([0-9.]+) s")


def statement_durations(records: DataFrame) -> DataFrame:
    """Logged statement durations per server, statement kind and table: calls, total, mean and slowest."""
    msg = F.col("message")
    d = records.filter((F.col("level") == "LOG") & msg.rlike(DURATION)).select(
        "server", F.regexp_extract(msg, DURATION, 1).cast("double").alias("ms"),
        F.regexp_extract(msg, DURATION, 2).alias("statement"))
    d = d.select("server", "ms",
                 F.upper(F.regexp_extract("statement", r"^\s*(\w+)", 1)).alias("statement_kind"),
                 F.lower(F.nullif(F.regexp_extract("statement", STATEMENT_TABLE, 1), F.lit(""))).alias("table_name"))
    return d.groupBy("server", "statement_kind", "table_name").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("ms").alias("total_ms"), F.avg("ms").alias("mean_ms"),
        F.max("ms").alias("max_ms"))


def checkpoint_log_stats(records: DataFrame) -> DataFrame:
    """One row per completed checkpoint in the logs: buffers written, WAL files, write, sync and total seconds."""
    msg = F.col("message")

    def x(i, kind):
        return F.regexp_extract(msg, CHECKPOINT, i).cast(kind)

    return records.filter((F.col("level") == "LOG") & msg.rlike(CHECKPOINT)).select(
        "server", "file_name", "line_no", "log_ts", x(1, "long").alias("buffers"),
        x(2, "double").alias("buffers_pct"), x(3, "int").alias("wal_added"), x(4, "int").alias("wal_removed"),
        x(5, "int").alias("wal_recycled"), x(6, "double").alias("write_s"), x(7, "double").alias("sync_s"),
        x(8, "double").alias("total_s"))


VACUUM = r'^automatic vacuum of table "([^"]+)": index scans: (\d+)'
VACUUM_PAGES = r"pages: (\d+) removed, (\d+) remain"
VACUUM_TUPLES = r"tuples: (\d+) removed, (\d+) remain, (\d+) are dead but not yet removable"


def autovacuum_reports(records: DataFrame) -> DataFrame:
    """One row per automatic vacuum in the logs: table, index scans, pages and tuples removed and remaining."""
    msg = F.col("message")

    def num(pattern, i):
        found = F.regexp_extract(msg, pattern, i)
        return F.when(found != "", found.cast("long"))

    return records.filter((F.col("level") == "LOG") & msg.rlike(VACUUM)).select(
        "server", "file_name", "line_no", "log_ts", F.regexp_extract(msg, VACUUM, 1).alias("table_name"),
        num(VACUUM, 2).cast("int").alias("index_scans"),
        num(VACUUM_PAGES, 1).alias("pages_removed"), num(VACUUM_PAGES, 2).alias("pages_remain"),
        num(VACUUM_TUPLES, 1).alias("tuples_removed"), num(VACUUM_TUPLES, 2).alias("tuples_remain"),
        num(VACUUM_TUPLES, 3).alias("tuples_dead_kept"))


VACUUMED = r'^automatic vacuum of table "([^"]+)"'
WRITTEN = r"^duration: [0-9.]+ ms  statement:\s*(?i:insert\s+into|update|delete\s+from)\s+([^\s(;]+)"


def vacuum_effect(records: DataFrame) -> DataFrame:
    """Dead tuples that automatic vacuums removed per server and table, against the table's logged writes.

    Tables go by their lower-case name without database and schema. A ratio is NULL when its divisor is 0.
    """
    msg = F.col("message")
    vacuumed, written = F.regexp_extract(msg, VACUUMED, 1), F.regexp_extract(msg, WRITTEN, 1)
    removed = F.regexp_extract(msg, r"\n\s*tuples: ([0-9]+) removed", 1).try_cast("long")
    name = F.lower(F.substring_index(F.replace(F.concat(vacuumed, written), F.lit('"'), F.lit("")), ".", -1))
    events = records.filter((F.col("level") == "LOG") & (msg.rlike(VACUUMED) | msg.rlike(WRITTEN))).select(
        "server", name.alias("table_name"), (vacuumed != "").cast("long").alias("vacuum"),
        F.when(vacuumed != "", F.coalesce(removed, F.lit(0))).otherwise(0).alias("removed"))
    sums = events.groupBy("server", "table_name").agg(
        F.sum("vacuum").alias("vacuums"), F.sum("removed").alias("tuples_removed"),
        F.sum(1 - F.col("vacuum")).alias("writes"))

    def ratio(a, b):
        return F.col(a) / F.when(F.col(b) != 0, F.col(b))

    return sums.select("*", ratio("tuples_removed", "vacuums").alias("removed_per_vacuum"),
                       ratio("writes", "vacuums").alias("writes_per_vacuum"),
                       ratio("tuples_removed", "writes").alias("removed_per_write"))
