"""Lock waits followed across log files as they arrive, in Spark's keyed stream state.

A session may start to wait in one file and get its lock in a later one. The state of a wait holds its
first opening and its last closing record, so repeated records change nothing. The waits of a server are
dealt into a fixed number of slots that share one state each, since every state costs a call in Python.
"""
from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from oplake.operators.logs import wait_episodes

KEY = ["server", "pid", "txn"]
EVENT_SCHEMA = "server string, pid int, txn bigint, log_ts timestamp, opening boolean, at bigint, detail string"
DETAIL = "lock_mode string, after_ms double, kind string, holder_pid int, statement string, table_name string"
WAIT_SCHEMA = ("server string, pid int, txn bigint, opened_at bigint, opened string, closed_at bigint, "
               "closed string")
STATE_SCHEMA = "waits string"
SLOTS = 64


def wait_log(events: DataFrame) -> DataFrame:
    """Wait events in the form the stream reads: the time as microseconds, the other fields as one text."""
    fields = [f.split()[0] for f in DETAIL.split(", ")]
    return events.select(*KEY, "log_ts", (F.col("kind") == "open").alias("opening"),
                         F.unix_micros("log_ts").alias("at"), F.to_json(F.struct(*fields)).alias("detail"))


def follow_waits(events: DataFrame, limit_s: int, lateness: str, keep_s: int) -> DataFrame:
    """Each lock wait when it closes, and each one still open ``limit_s`` seconds after it began.

    Time is that of the log, less ``lateness``: the most by which a file may arrive after newer ones.
    A wait that closes after it was reported comes again, now complete. A wait without news for
    ``keep_s`` seconds, such as one whose session was ended, leaves the state.
    """
    def follow(key: tuple, frames: Iterator, state: GroupState) -> Iterator:
        import pandas as pd

        waits = json.loads(state.get[0]) if state.exists else {}
        now, heard, found = state.getCurrentWatermarkMs(), set(), []
        for frame in frames:
            for name, opening, at, detail in zip(frame["wait"], frame["opening"], frame["at"].tolist(), frame["detail"], strict=True):
                opened_at, opened, closed_at, closed, *_ = waits.get(name, [None] * 4)
                if opening and (opened is None or (at, detail) < (opened_at, opened)):
                    opened_at, opened = at, detail
                elif not opening and (closed is None or (at, detail) > (closed_at, closed)):
                    closed_at, closed = at, detail
                waits[name] = [opened_at, opened, closed_at, closed, False, 0]
                heard.add(name)
        due = [name for name, wait in waits.items() if name not in heard and wait[5] < now]
        for name in [*heard, *due]:
            opened_at, opened, closed_at, closed, reported, _ = waits[name]
            if name not in heard and (reported or closed is not None):
                del waits[name]
                continue
            reported = name not in heard
            waiting = closed is None and not reported
            since = opened_at if closed is None else closed_at
            until = since // 1000 + 1000 * (limit_s if waiting else keep_s)
            waits[name] = [opened_at, opened, closed_at, closed, reported, max(until, now + 1)]
            if not waiting:
                session = json.loads(name)
                found.append((key[0], session.get("pid"), session.get("txn"), opened_at, opened, closed_at, closed))
        if waits:
            state.update((json.dumps(waits),))
            state.setTimeoutTimestamp(max(now + 1, min(wait[5] for wait in waits.values())))
        elif state.exists:
            state.remove()
        if found:
            rows = pd.DataFrame(found, columns=[f.split()[0] for f in WAIT_SCHEMA.split(", ")])
            yield rows.astype({"pid": "Int32", "txn": "Int64", "opened_at": "Int64", "closed_at": "Int64"})

    slot = F.pmod(F.xxhash64("pid", "txn"), F.lit(SLOTS)).alias("slot")
    return (events.withWatermark("log_ts", lateness)
            .select("server", slot, F.to_json(F.struct("pid", "txn")).alias("wait"), "log_ts", "opening", "at", "detail")
            .groupBy("server", "slot")
            .applyInPandasWithState(follow, WAIT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.EventTimeTimeout))


def episodes(waits: DataFrame) -> DataFrame:
    """Followed waits as lock wait episodes."""
    def record(name: str):
        detail = F.from_json(name, DETAIL).withField("log_ts", F.timestamp_micros(f"{name}_at"))
        return F.when(F.col(name).isNotNull(), detail)

    return wait_episodes(waits.select(*KEY, record("opened").alias("o"), record("closed").alias("c")))
