"""Streaming jobs: each reads a table as a file stream, runs until caught up, returns the result.

Every job takes a ``state`` folder for its outputs, state and checkpoint. Called again with the same
folder, it resumes after the last finished batch and returns the result over all files so far.
Without one it starts anew in a fresh folder under the session's work folder.
Batch logic reuses the batch operators.
"""
from __future__ import annotations

from urllib.parse import quote

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oplake.operators import changes as ch
from oplake.operators import logs as lg
from oplake.operators import mart as mt
from oplake.operators.ledger import committed_transfers, legs
from oplake.operators.relational import as_of_join
from oplake.plans.changes import mid_versions
from oplake.session import new_work_dir
from oplake.sources.tables import read_table, stream_table
from oplake.streaming import core
from oplake.streaming import replica as rp
from oplake.streaming import waits as wt


def _dirs(spark, name, state):
    root = state.rstrip("/") if state else new_work_dir(spark, name)
    return root, f"{root}/_checkpoint"


# ---------------------------------------------------------------- stateless parses


def parse_progress_stream(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Parse progress lines of arriving transcript lines into ``out``; rejected lines beside it."""
    def process(batch, batch_id):
        samples, rejected = lg.progress_samples(batch)
        core.append_batch(samples, f"{out}/samples", batch_id)
        core.append_batch(rejected, f"{out}/rejected", batch_id)

    core.run_until_caught_up(stream, process, checkpoint)


SAMPLE_SCHEMA = ("run string, line_no int, time_s double, tps double, lat_ms double, "
                                   "stddev_ms double, failed bigint")


def bench_progress_stream(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    root, cp = _dirs(spark, "bench_progress_stream", state)
    parse_progress_stream(stream_table(spark, base, "bench_lines"), root, cp)
    return core.read_all(spark, f"{root}/samples", SAMPLE_SCHEMA).dropDuplicates(["run", "line_no"])


RECORD_SCHEMA = ("server string, file_name string, line_no int, log_ts timestamp, pid int, "
                                   "user_name string, db string, level string, message string")


def parse_server_log_stream(stream: DataFrame, out: str, checkpoint: str, on_records=None) -> None:
    """Fold and parse server-log files as they arrive (each file arrives whole in one batch)."""
    def process(batch, batch_id):
        records = lg.parse_server_log(batch).persist()
        core.append_batch(records, f"{out}/records", batch_id)
        if on_records:
            on_records(records, batch_id)
        records.unpersist()

    core.run_until_caught_up(stream, process, checkpoint)


def server_log_stream(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    root, cp = _dirs(spark, "server_log_stream", state)
    parse_server_log_stream(stream_table(spark, base, "server_log"), root, cp)
    return core.read_all(spark, f"{root}/records", RECORD_SCHEMA).dropDuplicates(["file_name", "line_no"])


ALERT_SCHEMA = ("server string, pid int, txn bigint, end_ts timestamp, outcome string, "
                                  "waited_ms double")


def wait_alerts(records: DataFrame, threshold_ms: float) -> DataFrame:
    """Closing lock-wait records (grant or deadlock) that waited longer than the threshold."""
    msg = F.col("message")

    def x(i):
        return F.regexp_extract(msg, lg.WAIT_EVENT, i)

    closing = records.filter((F.col("level") == "LOG") & msg.rlike(lg.WAIT_EVENT) & (x(2) != "still waiting for"))
    alerts = closing.select(
        "server", x(1).cast("int").alias("pid"), x(4).cast("long").alias("txn"), F.col("log_ts").alias("end_ts"),
        F.when(x(2) == "acquired", F.lit("acquired")).otherwise(F.lit("deadlock")).alias("outcome"),
        x(5).cast("double").alias("waited_ms"))
    return alerts.filter(F.col("waited_ms") > threshold_ms)


def lock_wait_alerts_stream(spark: SparkSession, base: str, threshold_ms: float = 10000.0, state: str | None = None) -> DataFrame:
    root, cp = _dirs(spark, "lock_wait_alerts", state)

    def alert(records, batch_id):
        core.append_batch(wait_alerts(records, threshold_ms), f"{root}/alerts", batch_id)

    parse_server_log_stream(stream_table(spark, base, "server_log"), root, cp, on_records=alert)
    return core.read_all(spark, f"{root}/alerts", ALERT_SCHEMA).dropDuplicates(["server", "pid", "txn", "end_ts"])


def follow_lock_waits(stream: DataFrame, root: str, limit_s: int, lateness: str, keep_s: int) -> None:
    """Find the wait events of arriving log files, then follow each wait over all files so far."""
    def keep(records, batch_id):
        core.append_batch(wt.wait_log(lg.lock_wait_events(records)), f"{root}/events", batch_id)

    parse_server_log_stream(stream, root, f"{root}/_checkpoint", on_records=keep)
    core.read_all(stream.sparkSession, f"{root}/events", wt.EVENT_SCHEMA)
    events = (stream.sparkSession.readStream.schema(wt.EVENT_SCHEMA).option("recursiveFileLookup", True)
              .parquet(f"{root}/events"))

    def process(batch, batch_id):
        core.append_batch(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), f"{root}/followed", batch_id)

    core.run_until_caught_up(wt.follow_waits(events, limit_s, lateness, keep_s), process, f"{root}/_checkpoint_followed",
                             output_mode="update")


def lock_waits_stream(spark: SparkSession, base: str, limit_s: int = 3600, lateness: str = "1 day",
                      keep_s: int = 30 * 86400, state: str | None = None) -> DataFrame:
    """Lock waits as their log files arrive: closed ones, and those still open after ``limit_s`` seconds.

    See ``oplake.streaming.waits.follow_waits`` for ``lateness`` and ``keep_s``.
    """
    root, _ = _dirs(spark, "lock_waits", state)
    follow_lock_waits(stream_table(spark, base, "server_log"), root, limit_s, lateness, keep_s)
    waits = core.read_all(spark, f"{root}/followed", f"{wt.WAIT_SCHEMA}, batch_id bigint")
    return wt.episodes(core.latest_by_batch(waits, wt.KEY))


# ---------------------------------------------------------------- ledger and windows

LEG_SCHEMA = "txn_id bigint, acc_no bigint, amount decimal(18,2), leg int, batch_id bigint"
LEDGER_SCHEMA = "acc_no bigint, net_change decimal(28,2), postings bigint"


def ledger_from_legs(legs_log: DataFrame) -> DataFrame:
    """Net change and postings per account; each (txn_id, leg) counted once."""
    once = legs_log.dropDuplicates(["txn_id", "leg"])
    return once.groupBy("acc_no").agg(F.sum("amount").cast("decimal(28,2)").alias("net_change"),
                                      F.count(F.lit(1)).alias("postings"))


def add_ledgers(prev: DataFrame, delta: DataFrame) -> DataFrame:
    j = prev.alias("p").join(delta.alias("d"), "acc_no", "full")
    zero = F.lit(0).cast("decimal(28,2)")
    return j.select("acc_no",
                    (F.coalesce("p.net_change", zero) + F.coalesce("d.net_change", zero)).cast("decimal(28,2)")
                    .alias("net_change"),
                    (F.coalesce("p.postings", F.lit(0)) + F.coalesce("d.postings", F.lit(0))).alias("postings"))


def follow_ledger(stream: DataFrame, out: str, checkpoint: str, tracker: core.BatchTracker | None = None) -> None:
    """Keep running net changes per account from the transfer stream, one ledger version per batch.

    A batch's committed transfers not seen in an earlier batch become legs
    tagged with the batch id; version n is version n-1 plus this batch's legs.
    The seen-check reads only earlier batches' legs within the batch's txn_id
    range, which Parquet statistics let the scan skip to.
    """
    spark = stream.sparkSession

    def process(batch, batch_id):
        t = committed_transfers(batch).persist()
        lo, hi = t.agg(F.min("txn_id"), F.max("txn_id")).first()
        if lo is not None:
            seen = (core.read_all(spark, f"{out}/legs", LEG_SCHEMA)
                    .filter((F.col("batch_id") < batch_id) & F.col("txn_id").between(lo, hi))
                    .select("txn_id").distinct())
            fresh = legs(t.join(seen, "txn_id", "left_anti"), merge_self=False)
            core.append_batch(fresh.select("txn_id", "acc_no", "amount", "leg",
                                           F.lit(batch_id).cast("long").alias("batch_id")), f"{out}/legs", batch_id)
        t.unpersist()
        mine = (core.read_batch(spark, f"{out}/legs", batch_id, LEG_SCHEMA) if lo is not None
                else spark.createDataFrame([], LEG_SCHEMA))
        prev = (core.read_batch(spark, f"{out}/ledger", batch_id - 1, LEDGER_SCHEMA).dropDuplicates(["acc_no"])
                if batch_id > 0 else spark.createDataFrame([], LEDGER_SCHEMA))
        core.append_batch(add_ledgers(prev, ledger_from_legs(mine)), f"{out}/ledger", batch_id)
        if tracker:
            tracker.done(batch_id)

    core.run_until_caught_up(stream, process, checkpoint)


def transfers_ledger_stream(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    root, cp = _dirs(spark, "transfers_ledger", state)
    follow_ledger(stream_table(spark, base, "transfers"), root, cp)
    last = core.last_finished(spark, cp)
    if last is None:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return core.read_batch(spark, f"{root}/ledger", last, LEDGER_SCHEMA).dropDuplicates(["acc_no"])


WINDOW_SCHEMA = ("server string, window_start timestamp, transactions bigint, tps double, "
                                   "mean_lat_ms double, lat_stddev_ms double, failed bigint, batch_id bigint")


def windows_stream(stream: DataFrame, out: str, checkpoint: str, lateness: str, every: str = "60 seconds") -> None:
    """Tumbling-window statistics kept in Spark's state store; rows later than ``lateness`` are dropped.

    Each txn_id is counted once within the lateness horizon. Updated windows of
    every batch are appended with the batch id; the latest version of each
    window is the result.
    """
    t = stream.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["txn_id"])
    stats = lg.window_stats(t, every)

    def process(batch, batch_id):
        core.append_batch(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), out, batch_id)

    core.run_until_caught_up(stats, process, checkpoint, output_mode="update")


def throughput_windows_stream(spark: SparkSession, base: str, lateness: str = "400 days", state: str | None = None) -> DataFrame:
    root, cp = _dirs(spark, "throughput_windows", state)
    windows_stream(stream_table(spark, base, "transfers"), f"{root}/windows", cp, lateness)
    rows = core.read_all(spark, f"{root}/windows", WINDOW_SCHEMA)
    return core.latest_by_batch(rows, ["server", "window_start"])


# ---------------------------------------------------------------- replicas

STATE = rp.STATE_SCHEMA


def follow_feed(stream: DataFrame, state_root: str, checkpoint: str, since=None,
                updates_insert: bool = False, wait: bool = True):
    """Apply each committed change above ``since`` (per source) once, merging into the replica state.

    With ``wait`` false the running query is returned, so several feeds can run at once.
    """
    def process(batch, batch_id):
        c = ch.committed(batch)
        if since is not None:
            c = c.join(F.broadcast(since.select("source", F.col("as_of").alias("_since"))), "source", "left") \
                .filter(F.col("_since").isNull() | (F.col("version") > F.col("_since"))).drop("_since")
        core.append_batch(rp.partial_state(c, updates_insert), state_root, batch_id)

    query = core.start_until_caught_up(stream, process, checkpoint)
    if wait:
        query.awaitTermination()
    return query


def cdc_subscribe(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Replica following the sales feed from each source's middle version, without copying old rows."""
    root, cp = _dirs(spark, "replica", state)
    since = core.kept(mid_versions(read_table(spark, base, "sales_changes")), f"{root}/since")
    follow_feed(stream_table(spark, base, "sales_changes"), f"{root}/state", cp, since)
    return rp.merge_states(core.read_all(spark, f"{root}/state", STATE))


def cdc_subscribe_snapshot(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Replica that copies the state at each source's middle version, then follows later changes."""
    root, cp = _dirs(spark, "replica_snapshot", state)
    changes = read_table(spark, base, "sales_changes")
    v = core.kept(mid_versions(changes), f"{root}/since")
    at_v = ch.committed(changes).join(F.broadcast(v), "source").filter(F.col("version") <= F.col("as_of"))
    core.kept(rp.snapshot_state(at_v.drop("as_of")), f"{root}/state/attempt=snapshot")
    follow_feed(stream_table(spark, base, "sales_changes"), f"{root}/state", cp, v, updates_insert=True)
    return rp.merge_states(core.read_all(spark, f"{root}/state", STATE))


def cdc_fan_in(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """One replica following each source as its own stream with its own checkpoint.

    A stream that fails stops none of the others. The error that names it comes after they have caught up,
    and a next call with the same ``state`` goes on from each stream's own checkpoint.
    """
    root, _ = _dirs(spark, "replica_fan_in", state)
    running = {}
    for row in read_table(spark, base, "sales_changes").select("source").distinct().collect():
        source = row["source"]
        feed = stream_table(spark, base, "sales_changes").filter(F.col("source") == source)
        running[source] = follow_feed(feed, f"{root}/state", f"{root}/_checkpoint/source={quote(source, safe='')}",
                                      updates_insert=True, wait=False)
    failed = {}
    for source, query in running.items():
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            failed[source] = error
    if failed:
        raise RuntimeError(f"streams of these sources failed: {sorted(failed)}") from next(iter(failed.values()))
    return rp.merge_states(core.read_all(spark, f"{root}/state", STATE))


# ---------------------------------------------------------------- revenue mart

APPLIED_SCHEMA = ("source string, seq bigint, op string, sales_id bigint, good_id bigint, "
                  "price decimal(12,2), delta decimal(24,2), ts timestamp, batch_id bigint")
MART_SCHEMA = f"good_name string, sum_sale {mt.MART_TYPE}, has_insert boolean"


def maintain_mart(stream: DataFrame, goods: DataFrame, goods_changes: DataFrame, root: str, checkpoint: str,
                  tracker: core.BatchTracker | None = None) -> None:
    """Keep the revenue mart current from the sales change stream, one mart version per batch.

    A batch's committed changes not applied by an earlier batch (by source and
    seq) are valued at the price in force and appended to the applied log
    under the batch id; mart version n is version n-1 plus the deltas the log
    holds for batch n. The applied-check reads only earlier batches within
    the batch's seq range per source (a handful of publishers), which Parquet
    statistics let the scan skip to. A replayed batch rebuilds the same
    version, so nothing counts twice.
    """
    spark = stream.sparkSession
    names = mt.goods_names(goods, goods_changes)
    prices = mt.price_changes(goods, goods_changes)

    def process(batch, batch_id):
        c = ch.committed(batch).persist()
        ranges = c.groupBy("source").agg(F.min("seq"), F.max("seq")).collect()
        in_range = F.lit(False)
        for source, lo, hi in ranges:
            in_range = in_range | ((F.col("source") == source) & F.col("seq").between(lo, hi))
        applied = (core.read_all(spark, f"{root}/applied", APPLIED_SCHEMA)
                   .filter((F.col("batch_id") < batch_id) & in_range).select("source", "seq"))
        fresh = c.join(applied, ["source", "seq"], "left_anti")
        d = mt.row_deltas(fresh)
        valued = as_of_join(d, prices, ["good_id"], "ts", "price").select(
            "source", "seq", "op", "sales_id", "good_id", "price",
            (F.col("price") * F.col("qty_delta")).cast("decimal(24,2)").alias("delta"), "ts",
            F.lit(batch_id).cast("long").alias("batch_id"))
        core.append_batch(valued, f"{root}/applied", batch_id)
        c.unpersist()
        mine = core.read_batch(spark, f"{root}/applied", batch_id, APPLIED_SCHEMA).dropDuplicates(["source", "seq"])
        deltas, rejects = mt.batch_deltas(mine, names)
        core.append_batch(rejects, f"{root}/rejects", batch_id)
        # Batch ids are consecutive and every batch writes its version, so n - 1 exists when n > 0.
        prev = (core.read_batch(spark, f"{root}/mart", batch_id - 1, MART_SCHEMA).dropDuplicates(["good_name"])
                if batch_id > 0 else spark.createDataFrame([], MART_SCHEMA))
        core.append_batch(mt.merge_state(prev, deltas), f"{root}/mart", batch_id)
        if tracker:
            tracker.done(batch_id)

    core.run_until_caught_up(stream, process, checkpoint)


def mart_stream(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    root, cp = _dirs(spark, "mart_stream", state)
    maintain_mart(stream_table(spark, base, "sales_changes"), read_table(spark, base, "goods"),
                  read_table(spark, base, "goods_changes"), root, cp)
    last = core.last_finished(spark, cp)
    if last is None:
        return mt.empty_mart(spark)
    return mt.visible(core.read_batch(spark, f"{root}/mart", last, MART_SCHEMA).dropDuplicates(["good_name"]))


# ---------------------------------------------------------------- compaction

def compact_mart_folder(spark: SparkSession, root: str, new_root: str, last_batch: int) -> None:
    """Copy what the mart stream needs to continue into a new folder: applied keys and the last version.

    The applied log keeps only (source, seq, batch_id) of each applied change, sorted into few files;
    the mart version of ``last_batch`` is copied as is. The stream then resumes from its checkpoint
    writing to ``new_root``. Nothing is deleted.
    """
    applied = core.read_all(spark, f"{root}/applied", APPLIED_SCHEMA).dropDuplicates(["source", "seq"])
    keys = applied.select("source", "seq", F.lit(None).cast("string").alias("op"),
                          F.lit(None).cast("long").alias("sales_id"), F.lit(None).cast("long").alias("good_id"),
                          F.lit(None).cast("decimal(12,2)").alias("price"), F.lit(None).cast("decimal(24,2)")
                          .alias("delta"), F.lit(None).cast("timestamp").alias("ts"), "batch_id")
    core.append_batch(keys.repartitionByRange("source", "seq").sortWithinPartitions("source", "seq"),
                      f"{new_root}/applied")
    last = core.read_batch(spark, f"{root}/mart", last_batch, MART_SCHEMA).dropDuplicates(["good_name"])
    core.append_batch(last, f"{new_root}/mart", last_batch)


def compact_ledger_folder(spark: SparkSession, root: str, new_root: str, last_batch: int) -> None:
    """Copy what the ledger stream needs to continue into a new folder: seen txn ids and the last version."""
    legs_log = core.read_all(spark, f"{root}/legs", LEG_SCHEMA).dropDuplicates(["txn_id", "leg"])
    core.append_batch(legs_log.repartitionByRange("txn_id").sortWithinPartitions("txn_id"), f"{new_root}/legs")
    last = core.read_batch(spark, f"{root}/ledger", last_batch, LEDGER_SCHEMA).dropDuplicates(["acc_no"])
    core.append_batch(last, f"{new_root}/ledger", last_batch)
