import re

from oplake.operators.logs import HOLDER, WAIT_EVENT, deadlock_cycles, lock_wait_episodes, parse_server_log
from oplake.sources.tables import read_table

EDGE = r"Process (\d+) waits for \S+ on transaction \d+; blocked by process (\d+)\."


def next_of_pid(records):
    """Per record, the same pid's next DETAIL and STATEMENT message in the same file (sequential scan)."""
    out = {}
    by_key = {}
    for r in sorted(records, key=lambda r: (r["server"], r["file_name"], r["line_no"])):
        by_key.setdefault((r["server"], r["file_name"], r["pid"]), []).append(r)
    for rows in by_key.values():
        for i, r in enumerate(rows):
            later = rows[i + 1:]
            detail = next((x["message"] for x in later if x["level"] == "DETAIL"), None)
            statement = next((x["message"] for x in later if x["level"] == "STATEMENT"), None)
            out[(r["file_name"], r["line_no"])] = (detail, statement)
    return out


def test_wait_episodes_and_deadlocks_equal_sequential_reading(spark, data_dir):
    records = parse_server_log(read_table(spark, data_dir, "server_log"))
    recs = [r.asDict() for r in records.collect()]
    nxt = next_of_pid(recs)
    waits = {}
    for r in sorted(recs, key=lambda r: r["log_ts"]):
        m = re.match(WAIT_EVENT, r["message"]) if r["level"] == "LOG" else None
        if not m:
            continue
        detail, statement = nxt[(r["file_name"], r["line_no"])]
        h = re.match(HOLDER, detail or "")
        info = (m.group(3), r["log_ts"], float(m.group(5)), int(h.group(1)) if h else None, statement)
        kind = {"still waiting for": "open", "acquired": "acquired"}.get(m.group(2), "deadlock")
        w = waits.setdefault((r["server"], int(m.group(1)), int(m.group(4))), {})
        if kind == "open":
            w.setdefault("open", info)
        else:
            w["close"] = info + (kind,)
    want = {}
    for key, w in waits.items():
        o, c = w.get("open"), w.get("close")
        src = o or c
        want[key] = ((o or c)[0], o[1] if o else None, c[1] if c else None, c[5] if c else "open",
                     c[2] if c else None, src[3], src[4])
    got = {(r["server"], r["pid"], r["txn"]): (r["lock_mode"], r["start_ts"], r["end_ts"], r["outcome"],
                                                r["waited_ms"], r["holder_pid"], r["statement"])
           for r in lock_wait_episodes(records).collect()}
    assert got == want and len(got) > 0

    cycles = {}
    for r in recs:
        if r["level"] == "ERROR" and r["message"].startswith("deadlock detected"):
            edges = dict((int(a), int(b)) for a, b in re.findall(EDGE, nxt[(r["file_name"], r["line_no"])][0] or ""))
            cycle = [r["pid"]]
            while edges.get(cycle[-1]) not in (None, r["pid"]) and edges[cycle[-1]] not in cycle:
                cycle.append(edges[cycle[-1]])
            cycles[(r["server"], r["log_ts"], r["pid"])] = (cycle, len(re.findall(EDGE, nxt[(r["file_name"],
                                                                                              r["line_no"])][0] or "")))
    got_cycles = {(r["server"], r["log_ts"], r["victim"]): (list(r["cycle"]), r["edges"])
                  for r in deadlock_cycles(records).collect()}
    assert got_cycles == cycles and len(cycles) > 0
