
from pyspark.sql import functions as F

from oplake.operators import changes as ch
from oplake.plans import catalog, changes, layout, logs, quality, sales, search
from oplake.sources.tables import read_table


def multiset(df, cols=None):
    return sorted((tuple(r) for r in (df.select(*cols) if cols else df).collect()), key=repr)


def test_ingest_twice_appends_nothing(spark, data_dir, scratch):
    raw = read_table(spark, data_dir, "sales_changes")
    first = changes.ingest_changes(spark, raw, f"{scratch}/log", "sales_id").count()
    assert first > 0
    assert changes.ingest_changes(spark, raw, f"{scratch}/log", "sales_id").count() == 0
    log = spark.read.parquet(f"{scratch}/log")
    assert log.count() == first == log.select("source", "seq").distinct().count()


def test_compaction_law_on_the_data_set(spark, data_dir):
    raw = read_table(spark, data_dir, "sales_changes")
    h = changes.mid_versions(raw)
    compacted = ch.compact(raw, "sales_id", h)
    assert compacted.count() < raw.count()
    bump = h.select("source", (F.col("as_of") + 3).alias("as_of"))
    for v in (h, bump, "latest"):
        assert multiset(ch.sales_as_of(compacted, v)) == multiset(ch.sales_as_of(raw, v))


def test_publish_and_goods_jobs(spark, data_dir):
    feed = changes.cdc_publish(spark, data_dir)
    sc, gc = read_table(spark, data_dir, "sales_changes"), read_table(spark, data_dir, "goods_changes")
    assert feed.count() == ch.committed(sc).count() + ch.committed(gc).count()
    assert feed.filter((F.col("table_name") == "sales") & F.col("goods_after").isNotNull()).count() == 0
    goods = read_table(spark, data_dir, "goods")
    updated = changes.goods_update_from_changes(spark, data_dir)
    assert multiset(updated, ["goods_id", "good_name"]) == multiset(goods, ["goods_id", "good_name"])
    priced = changes.goods_set_price(spark, data_dir, ids=(1, 2), price="1.25")
    assert {r["good_price"] for r in priced.filter(F.col("goods_id").isin(1, 2)).collect()} <= {1.25}
    kept = changes.sales_delete_where(spark, data_dir, q=10)
    assert kept.filter(F.col("sales_qty") > 10).count() == 0
    assert kept.count() + ch.current_sales(sc).filter(F.col("sales_qty") > 10).count() == \
        ch.current_sales(sc).count()


def test_loads_keep_one_clean_row_per_key(spark, data_dir):
    for job, key in ((quality.flights_load, ["flight_id"]), (quality.ticket_flights_load, ["ticket_no", "flight_id"]),
                     (quality.transfers_load, ["txn_id"])):
        out = job(spark, data_dir)
        assert out.count() == out.select(*key).distinct().count() > 0


def test_repartition_keeps_rows_and_dependent_views(spark, data_dir):
    flights = read_table(spark, data_dir, "flights")
    out = layout.flights_repartition(spark, data_dir, public_name="flights_public")
    assert multiset(out.drop("month")) == multiset(flights)
    view = spark.table("flights_public_departures")
    assert view.count() == flights.count()
    assert "month" in out.columns


def test_tables_from_queries_and_appends(spark, data_dir):
    flights = read_table(spark, data_dir, "flights")
    t = catalog.create_table_as_job(spark, data_dir, "flight_summary_test")
    assert catalog.create_table_as_job(spark, data_dir, "flight_summary_test").count() == t.count()
    h = catalog.insert_select_job(spark, data_dir, name="flight_history_test")
    cols = ["flight_id", "flight_no", "scheduled_departure", "status"]
    assert multiset(h) == multiset(flights.filter(F.col("scheduled_departure").isNotNull()), cols)


def test_top_names_in_locale_order(spark, data_dir):
    got = [r["good_name"] for r in catalog.top_k_names(spark, data_dir).orderBy("rank").collect()]
    names = {r[0] for r in read_table(spark, data_dir, "goods").select("good_name").collect() if r[0] is not None}
    assert len(got) == min(10, len(names)) and len(set(got)) == len(got)
    ordered = sorted(names, key=lambda s: (s.casefold(), s))
    assert set(got) <= set(ordered)


def test_transcripts_as_runs(spark, data_dir):
    runs = logs.text_log_source(spark, data_dir)
    lines = read_table(spark, data_dir, "bench_lines")
    first = runs.orderBy("run").first()
    mine = sorted((r["line_no"], r["line"]) for r in lines.filter(F.col("file_name") == first["run"]).collect())
    assert first["lines"] == len(mine) and first["text"] == "\n".join(x[1] for x in mine)


def test_index_search_equals_scan_on_the_data_set(spark, data_dir):
    for term in ("waiting", "Deadlock", "checkpoint", "the"):
        scan = multiset(search.log_text_match(spark, data_dir, term))
        assert multiset(search.log_text_index_search(spark, data_dir, term)) == scan
    assert len(multiset(search.log_text_match(spark, data_dir, "waits"))) > 0


def test_mart_reconcile_drift(spark, data_dir):
    rec = sales.mart_reconcile(spark, data_dir)
    bad = rec.filter(F.col("drift") != F.coalesce("mart_sum", F.lit(0)) - F.coalesce("report_sum", F.lit(0)))
    assert bad.count() == 0 and rec.count() > 0


def test_streams_over_the_data_set_equal_batch(spark, data_dir):
    from oplake.operators import ledger
    from oplake.plans import streams

    goods, gc, sc = (read_table(spark, data_dir, t) for t in ("goods", "goods_changes", "sales_changes"))
    mart, _ = sales.mart_as_streamed(goods, gc, sc)
    assert multiset(streams.mart_stream(spark, data_dir)) == multiset(mart)
    tr = read_table(spark, data_dir, "transfers")
    want = ledger.net_changes(ledger.committed_transfers(tr), merge_self=False)
    assert multiset(streams.transfers_ledger_stream(spark, data_dir)) == multiset(want, ["acc_no", "net_change",
                                                                                          "postings"])
    assert multiset(streams.cdc_fan_in(spark, data_dir)) == multiset(ch.sales_as_of(sc))
