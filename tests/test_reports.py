"""Reports over logs and feeds, on small invented rows."""
import datetime as dt

from oplake.operators import changes as ch
from oplake.operators import logs as lg
from oplake.plans import changes, logs, sales
from oplake.sources.tables import SCHEMAS

DAY = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
RECORDS = ("server string, file_name string, line_no int, log_ts timestamp, pid int, user_name string, db string, "
           "level string, message string")


def records(spark, rows):
    return spark.createDataFrame([("s", "s/day.log", i, DAY + dt.timedelta(seconds=i), pid, "u", "d", level, text)
                                  for i, (pid, level, text) in enumerate(rows)], RECORDS)


def rows(frame):
    return {tuple(r) for r in frame.collect()}


def test_run_results_take_the_last_figure(spark):
    text = ["number of clients: 3", " number of clients: 4\r", "scaling factor: 7", "duration: 60 s", "duration: none",
            "number of transactions actually processed: 90/90", "tps = 1.5 (first)", "tps = 2.25 (last)"]
    lines = [("h/e/a.txt", i, DAY, t) for i, t in enumerate(text)] + [("h/e/broken.txt", 0, DAY, "loading")]
    summary = spark.createDataFrame([("h/e/a.txt", 2.0)], "run string, mean_tps double")
    got = rows(lg.run_results(spark.createDataFrame(lines, SCHEMAS["bench_lines"]), summary))
    assert got == {("h/e/a.txt", 4, 7, 60, 90, None, 2.25, 2.0), ("h/e/broken.txt",) + (None,) * 7}


def test_lock_waits_go_to_the_table_their_own_context_names(spark):
    wait = "process {0} {1} ShareLock on transaction {2} after {3} ms"
    log = records(spark, [
        (1, "LOG", wait.format(1, "still waiting for", 50, "1000.5")), (1, "DETAIL", "Process holding the lock: 9."),
        (2, "CONTEXT", 'while updating tuple (0,1) in relation "other"'),
        (1, "CONTEXT", 'while updating tuple (0,1) in relation "goods"'), (1, "STATEMENT", "UPDATE goods"),
        (1, "LOG", wait.format(1, "acquired", 50, "2000.5")), (1, "LOG", "next"),
        (1, "CONTEXT", 'while updating tuple (0,1) in relation "later"'),
        (3, "LOG", wait.format(3, "detected deadlock while waiting for", 51, "10.0"))])
    assert rows(lg.lock_waits_by_table(log)) == {("s", "goods", 1, 0, 2000.5, 2000.5), ("s", None, 1, 1, 10.0, 10.0)}


def test_vacuum_effect_joins_names_in_any_spelling(spark):
    log = records(spark, [
        (1, "LOG", 'automatic vacuum of table "d.public.goods": index scans: 1\npages: 0 removed\ntuples: 6 removed, 2 remain'),
        (1, "LOG", 'automatic vacuum of table "d.public.idle": index scans: 0'),
        (1, "LOG", "duration: 1.5 ms  statement: update  Goods SET x = 1"),
        (1, "LOG", 'duration: 1.5 ms  statement: INSERT\nINTO public."goods"(x) VALUES (1)'),
        (1, "LOG", "duration: 1.5 ms  statement: DELETE FROM sales;"),
        (1, "LOG", "duration: 1.5 ms  statement: SELECT 1")])
    assert rows(lg.vacuum_effect(log)) == {("s", "goods", 1, 6, 2, 6.0, 2.0, 3.0), ("s", "idle", 1, 0, 0, 0.0, 0.0, None),
                                           ("s", "sales", 0, 0, 1, None, None, 0.0)}


def test_feed_problems(spark):
    def row(i, qty):
        return (i, 1, DAY, qty)

    feed = [("I", None, row(1, 1)), ("I", None, row(1, 2)), ("U", row(1, 1), row(1, 3)), ("D", row(1, 3), None),
            ("U", row(1, 3), row(1, 4)), ("U", row(1, 4), row(1, 5)), ("T", None, None), ("D", row(1, 5), None),
            ("I", None, row(1, 6))]
    table = spark.createDataFrame([("a", op, n, n, n, DAY, before, after) for n, (op, before, after) in enumerate(feed)],
                                  SCHEMAS["sales_changes"])
    assert rows(ch.feed_problems(table.unionAll(table), "sales_id")) == {
        ("a", 1, "I", 1, "exists"), ("a", 2, "U", 1, "differs"), ("a", 4, "U", 1, "absent"), ("a", 7, "D", 1, "absent")}


def test_goods_history_periods(spark):
    def at(n):
        return DAY + dt.timedelta(hours=n)

    feed = [("U", 1, (1, "a", 1), (1, "a", 2)), ("U", 1, (1, "a", 2), (1, "a", 3)), ("U", 2, (1, "a", 3), (1, "a", 3)),
            ("D", 3, (1, "a", 3), None), ("I", 4, None, (1, "a", None)), ("D", 5, (2, "b", 1), None)]
    table = spark.createDataFrame([("s", op, n, n, n, at(hour), before, after)
                                   for n, (op, hour, before, after) in enumerate(feed)],
                                  SCHEMAS["goods_changes"].replace("decimal(12,2)", "int"))
    goods = spark.createDataFrame([(1, "a", 1)], "goods_id long, good_name string, good_price int")
    got = rows(ch.goods_history(goods, table).selectExpr("good_price", "hour(valid_from)", "hour(valid_to)"))
    assert got == {(1, None, 1), (3, 1, 3), (None, 4, None)}


def test_current_periods_are_the_current_goods(spark, data_dir):
    current = changes.goods_history(spark, data_dir).where("valid_to IS NULL")
    assert rows(current.select("goods_id", "good_name", "good_price")) == rows(sales.goods_upsert(spark, data_dir))


def test_waits_by_table_add_up_to_all_episodes(spark, data_dir):
    total = logs.lock_waits_by_table(spark, data_dir).selectExpr("sum(waits)").first()[0]
    assert total == logs.lock_wait_episodes(spark, data_dir).count() > 0
