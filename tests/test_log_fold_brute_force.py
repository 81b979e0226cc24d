import re

import pyarrow.parquet as pq

from oplake.operators.logs import HEADER, parse_server_log
from oplake.sources.tables import read_table, table_path


def brute_force_fold(path):
    """Fold the whole table in plain Python: the obvious sequential reading of the rules."""
    rows = {}
    for r in pq.read_table(path).to_pylist():
        rows[(r["file_name"], r["line_no"])] = r
    out, current = {}, {}
    for (f, n) in sorted(rows):
        line = rows[(f, n)]["line"]
        m = re.match(HEADER, line, re.S)
        if m:
            current[f] = (f, n)
            out[(f, n)] = [m.group(7)]
        elif f in current:
            out[current[f]].append(line[1:] if line.startswith("\t") else line)
    return {k: "\n".join(v) for k, v in out.items()}


def test_fold_equals_sequential_reading(spark, data_dir):
    want = brute_force_fold(table_path(data_dir, "server_log"))
    for block in (1 << 16, 7):
        got = {(r["file_name"], r["line_no"]): r["message"]
               for r in parse_server_log(read_table(spark, data_dir, "server_log"), block).collect()}
        assert got == want
