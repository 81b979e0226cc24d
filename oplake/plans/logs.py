"""Jobs over load-test transcripts, transaction logs, counters, server logs and lock tables."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oplake.operators import logs as lg
from oplake.sources.catalog import write_parquet
from oplake.sources.tables import read_table
from oplake.sources.text import runs_from_lines
from oplake.session import new_work_dir


def bench_progress_parse(spark: SparkSession, base: str) -> DataFrame:
    """Progress samples per run; rejected sample lines are written aside."""
    samples, rejected = lg.progress_samples(read_table(spark, base, "bench_lines"))
    write_parquet(rejected, new_work_dir(spark, "bench_rejected"))
    return samples


def bench_run_summary(spark: SparkSession, base: str) -> DataFrame:
    samples, _ = lg.progress_samples(read_table(spark, base, "bench_lines"))
    return lg.run_summary(samples)


def bench_run_compare(spark: SparkSession, base: str) -> DataFrame:
    lines = read_table(spark, base, "bench_lines")
    samples, _ = lg.progress_samples(lines)
    times = lines.groupBy(F.col("file_name").alias("run")).agg(F.max("file_mtime").alias("file_mtime"))
    return lg.compare_runs(lg.run_summary(samples), times)


def throughput_windows(spark: SparkSession, base: str) -> DataFrame:
    return lg.throughput_windows(read_table(spark, base, "transfers"))


def checkpoint_rates(spark: SparkSession, base: str) -> DataFrame:
    return lg.checkpoint_rates(read_table(spark, base, "counter_snapshots"))


def server_log_records(spark: SparkSession, base: str) -> DataFrame:
    return lg.parse_server_log(read_table(spark, base, "server_log"))


def server_log_parse(spark: SparkSession, base: str) -> DataFrame:
    return server_log_records(spark, base)


def lock_wait_episodes(spark: SparkSession, base: str) -> DataFrame:
    return lg.lock_wait_episodes(server_log_records(spark, base))


def deadlock_cycles(spark: SparkSession, base: str) -> DataFrame:
    return lg.deadlock_cycles(server_log_records(spark, base))


def slowest_lock_waits(spark: SparkSession, base: str) -> DataFrame:
    return lg.slowest_lock_waits(lg.lock_wait_episodes(server_log_records(spark, base)))


def server_health_daily(spark: SparkSession, base: str) -> DataFrame:
    return lg.server_health_daily(server_log_records(spark, base))


def lock_view(spark: SparkSession, base: str) -> DataFrame:
    return lg.lock_view(read_table(spark, base, "lock_snapshots"), "accounts")


def lock_blockers(spark: SparkSession, base: str) -> DataFrame:
    return lg.lock_blockers(read_table(spark, base, "lock_snapshots"))


def lock_blocking_chains(spark: SparkSession, base: str) -> DataFrame:
    return lg.lock_blocking_chains(lg.lock_blockers(read_table(spark, base, "lock_snapshots")))


def text_log_source(spark: SparkSession, base: str, pattern: str = "*.txt") -> DataFrame:
    """Each load-test transcript file as one run: whole text, line count and file time."""
    return runs_from_lines(read_table(spark, base, "bench_lines"), pattern)


def statement_durations(spark: SparkSession, base: str) -> DataFrame:
    """Where statement time goes: logged durations per server, statement kind and table."""
    return lg.statement_durations(server_log_records(spark, base))


def checkpoint_log_stats(spark: SparkSession, base: str) -> DataFrame:
    """Checkpoints as the server logs report them, to set beside the counter snapshots."""
    return lg.checkpoint_log_stats(server_log_records(spark, base))



def autovacuum_reports(spark: SparkSession, base: str) -> DataFrame:
    """Automatic vacuum runs as the server logs report them, with pages and tuples removed and remaining."""
    return lg.autovacuum_reports(server_log_records(spark, base))


def vacuum_effect(spark: SparkSession, base: str) -> DataFrame:
    """What automatic vacuums remove per table against how much is written to it, to judge their settings."""
    return lg.vacuum_effect(server_log_records(spark, base))


def lock_waits_by_table(spark: SparkSession, base: str) -> DataFrame:
    """Which tables sessions queue for, and the time lost there."""
    return lg.lock_waits_by_table(server_log_records(spark, base))


def buffer_writers(spark: SparkSession, base: str) -> DataFrame:
    """Who writes dirty buffers on each server, day by day."""
    return lg.buffer_writers(read_table(spark, base, "counter_snapshots"))


def bench_run_results(spark: SparkSession, base: str) -> DataFrame:
    """Each load-test run's settings and own final figures, beside the rate of its progress samples."""
    return lg.run_results(read_table(spark, base, "bench_lines"), bench_run_summary(spark, base))

# Reference SQL (DuckDB dialect).

THROUGHPUT_WINDOWS_SQL = """WITH t AS (SELECT * FROM transfers QUALIFY row_number() OVER (PARTITION BY txn_id) = 1)
SELECT server, to_timestamp(floor(epoch(ts) / 60) * 60) AS window_start, count(*) AS transactions,
       count(*) / 60.0 AS tps, avg(latency_ms) AS mean_lat_ms, stddev_pop(latency_ms) AS lat_stddev_ms,
       count(*) FILTER (WHERE status = 'rolled back') AS failed
FROM t GROUP BY 1, 2"""

LOCK_VIEW_SQL = """SELECT server, snap_ts, pid, locktype,
       CASE locktype WHEN 'relation' THEN relation WHEN 'transactionid' THEN CAST(transactionid AS VARCHAR)
            WHEN 'tuple' THEN relation || ':' || CAST(tuple AS VARCHAR) END AS lockid, mode, granted
FROM lock_snapshots
WHERE (locktype = 'relation' AND relation = 'accounts') OR locktype IN ('transactionid', 'tuple')"""

LOCK_BLOCKERS_SQL = """WITH l AS (SELECT DISTINCT server, snap_ts, pid, locktype, relation, transactionid, tuple, granted
           FROM lock_snapshots),
edges AS (SELECT DISTINCT w.server, w.snap_ts, w.pid, h.pid AS blocker FROM l w JOIN l h
          ON w.server = h.server AND w.snap_ts = h.snap_ts AND w.pid <> h.pid AND NOT w.granted AND h.granted
          AND w.locktype IS NOT DISTINCT FROM h.locktype AND w.relation IS NOT DISTINCT FROM h.relation
          AND w.transactionid IS NOT DISTINCT FROM h.transactionid AND w.tuple IS NOT DISTINCT FROM h.tuple),
s AS (SELECT DISTINCT server, snap_ts, pid FROM lock_snapshots WHERE backend_type = 'client backend')
SELECT s.server, s.snap_ts, s.pid,
       coalesce(list_sort(list(e.blocker) FILTER (WHERE e.blocker IS NOT NULL)), []) AS blocked_by
FROM s LEFT JOIN edges e USING (server, snap_ts, pid) GROUP BY 1, 2, 3"""

PROGRESS_SAMPLES_CTES = r"""l AS (
    SELECT file_name, line_no, regexp_replace(line, '\r+$', '') AS t FROM bench_lines
    QUALIFY row_number() OVER (PARTITION BY file_name, line_no) = 1),
f AS (SELECT file_name, line_no, t, string_split(t, ', ') AS parts FROM l
      WHERE starts_with(t, 'progress:') AND len(string_split(t, ', ')) >= 3),
p AS (SELECT file_name AS run, line_no,
             nullif(regexp_extract(parts[1], '([0-9]+\.[0-9]+)', 1), '')::DOUBLE AS time_s,
             nullif(regexp_extract(parts[2], '([0-9]+\.[0-9]+)', 1), '')::DOUBLE AS tps,
             nullif(regexp_extract(parts[3], '([0-9]+\.[0-9]+)', 1), '')::DOUBLE AS lat_ms,
             nullif(regexp_extract(parts[3], 'stddev.*?([0-9]+\.[0-9]+)', 1), '')::DOUBLE AS stddev_ms,
             nullif(regexp_extract(t, ', ([0-9]+) failed\s*$', 1), '')::BIGINT AS failed FROM f),
samples AS (SELECT * FROM p WHERE time_s IS NOT NULL AND tps IS NOT NULL AND lat_ms IS NOT NULL)"""

BENCH_PROGRESS_PARSE_SQL = f"WITH {PROGRESS_SAMPLES_CTES} SELECT * FROM samples"


CHECKPOINT_RATES_SQL = r"""WITH s AS (SELECT DISTINCT * FROM counter_snapshots),
p AS (SELECT *, CASE WHEN regexp_matches(lsn, '^[0-9A-Fa-f]{1,8}/[0-9A-Fa-f]{1,8}$') THEN
          CAST(('0x' || split_part(lsn, '/', 1))::UBIGINT AS DECIMAL(38,0)) * 4294967296
          + CAST(('0x' || split_part(lsn, '/', 2))::UBIGINT AS DECIMAL(38,0)) END AS pos FROM s),
i AS (SELECT server, snap_ts,
             lag(snap_ts) OVER w AS prev_ts,
             checkpoints_timed + checkpoints_req - lag(checkpoints_timed) OVER w - lag(checkpoints_req) OVER w
                 AS checkpoints,
             (checkpoint_write_time - lag(checkpoint_write_time) OVER w) / 1000.0 AS write_s,
             (checkpoint_sync_time - lag(checkpoint_sync_time) OVER w) / 1000.0 AS sync_s,
             CAST(pos - lag(pos) OVER w AS DECIMAL(20,0)) AS wal_bytes
      FROM p WINDOW w AS (PARTITION BY server, stats_reset ORDER BY snap_ts))
SELECT *, (write_s + sync_s) / nullif(checkpoints, 0) AS s_per_checkpoint,
       CAST(wal_bytes AS DOUBLE) / nullif(checkpoints, 0) AS bytes_per_checkpoint
FROM i WHERE prev_ts IS NOT NULL"""

BENCH_RUN_SUMMARY_SQL = f"WITH {PROGRESS_SAMPLES_CTES}," + r"""
w AS (SELECT *, tps * (time_s - coalesce(lag(time_s) OVER (PARTITION BY run ORDER BY line_no), 0)) AS txn
      FROM samples)
SELECT run, regexp_extract(run, '^(.*)/[^/]*$', 1) AS experiment, count(*) AS samples, avg(tps) AS mean_tps,
       sum(tps * lat_ms) / sum(tps) AS weighted_lat_ms, stddev_samp(tps) AS tps_stddev, sum(txn) AS transactions
FROM w GROUP BY run"""

BENCH_RUN_COMPARE_SQL = r"""WITH summary AS (""" + BENCH_RUN_SUMMARY_SQL + r"""),
times AS (SELECT file_name AS run, max(file_mtime) AS file_mtime FROM bench_lines GROUP BY 1),
s AS (SELECT * FROM summary JOIN times USING (run))
SELECT run, experiment, mean_tps,
       lag(run) OVER o AS prev_run, mean_tps - lag(mean_tps) OVER o AS tps_change,
       mean_tps / first_value(mean_tps) OVER o AS speedup,
       CAST(rank() OVER (PARTITION BY experiment ORDER BY mean_tps DESC) AS INTEGER) AS rank_tps,
       rank() OVER (PARTITION BY experiment ORDER BY mean_tps DESC) = 1 AS best
FROM s WINDOW o AS (PARTITION BY experiment ORDER BY file_mtime, run)"""

SERVER_HEALTH_DAILY_SQL = r"""WITH l AS (SELECT * FROM server_log QUALIFY row_number() OVER (PARTITION BY file_name, line_no) = 1),
h AS (SELECT server,
             regexp_extract(line, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}) ([+-]\d{2}) \[(\d+)\] ([^@]*)@(\S*) ([A-Z]+):  (.*)$',
                            ['ts', 'off', 'pid', 'usr', 'db', 'level', 'msg']) AS r
      FROM l WHERE regexp_matches(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3} [+-]\d{2} \[\d+\] [^@]*@\S* [A-Z]+:  ')),
x AS (SELECT server, CAST(strptime(r.ts || r.off, '%Y-%m-%d %H:%M:%S.%g%z') AT TIME ZONE 'UTC' AS DATE) AS day,
             r.level AS level, r.msg AS msg FROM h)
SELECT server, day, count(*) AS records, count(*) FILTER (WHERE level = 'ERROR') AS errors,
       count(*) FILTER (WHERE level = 'LOG' AND starts_with(msg, 'checkpoint complete')) AS checkpoints,
       count(*) FILTER (WHERE level = 'LOG' AND contains(msg, ' still waiting for ')) AS lock_waits,
       count(*) FILTER (WHERE level = 'ERROR' AND starts_with(msg, 'deadlock detected')) AS deadlocks,
       max(CAST(nullif(regexp_extract(msg, '^process (\d+) acquired (\S+) on transaction (\d+) after ([0-9.]+) ms', 4), '')
                AS DOUBLE)) FILTER (WHERE level = 'LOG') AS max_wait_ms
FROM x GROUP BY 1, 2"""

BUFFER_WRITERS_SQL = """WITH i AS (
    SELECT server, CAST(snap_ts AT TIME ZONE 'UTC' AS DATE) AS day, lag(snap_ts) OVER w AS prev,
           buffers_checkpoint - lag(buffers_checkpoint) OVER w AS a, buffers_clean - lag(buffers_clean) OVER w AS b,
           buffers_backend - lag(buffers_backend) OVER w AS c
    FROM (SELECT DISTINCT * FROM counter_snapshots) WINDOW w AS (PARTITION BY server, stats_reset ORDER BY snap_ts))
SELECT server, day, sum(a + b + c), sum(a) / nullif(sum(a + b + c), 0), sum(b) / nullif(sum(a + b + c), 0),
       sum(c) / nullif(sum(a + b + c), 0)
FROM i WHERE prev IS NOT NULL GROUP BY server, day"""
