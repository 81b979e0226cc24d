import pytest

from oplake.plans import catalog, flights, layout, ledger, logs, quality, sales
from tests.oracle import duck, rows_of_duck, rows_of_spark

CASES = [
    ("sales_report", sales.sales_report, sales.SALES_REPORT_SQL),
    ("snapshot_as_of", sales.snapshot_as_of, sales.SNAPSHOT_LATEST_SQL),
    ("mart_backfill", sales.mart_backfill, sales.MART_BACKFILL_SQL),
    ("mart_on_insert", sales.mart_on_insert, sales.MART_ON_INSERT_SQL),
    ("mart_on_delete", sales.mart_on_delete, sales.MART_ON_DELETE_SQL),
    ("mart_on_update", sales.mart_on_update, sales.MART_ON_UPDATE_SQL),
    ("mart_apply", sales.mart_apply, sales.MART_APPLY_SQL),
    ("goods_with_sales", sales.goods_with_sales, sales.GOODS_WITH_SALES_SQL),
    ("goods_upsert", sales.goods_upsert, sales.GOODS_UPSERT_SQL),
    ("mart_price_history", sales.mart_price_history, sales.MART_PRICE_HISTORY_SQL),
    ("select_distinct", flights.select_distinct_job, flights.SELECT_DISTINCT_SQL),
    ("flights_extended", flights.flights_extended_job, flights.FLIGHTS_EXTENDED_SQL),
    ("routes", flights.routes_job, flights.ROUTES_SQL),
    ("route_schedule", flights.route_schedule_job, flights.ROUTE_SCHEDULE_SQL),
    ("time_span", flights.time_span_job, flights.TIME_SPAN_SQL),
    ("order_by", flights.order_by_job, flights.ORDER_BY_SQL),
    ("flights_without_airport", flights.flights_without_airport_job, flights.FLIGHTS_WITHOUT_AIRPORT_SQL),
    ("airports_without_flights", flights.airports_without_flights_job, flights.AIRPORTS_WITHOUT_FLIGHTS_SQL),
    ("airport_flight_mismatch", flights.airport_flight_mismatch_job, flights.AIRPORT_FLIGHT_MISMATCH_SQL),
    ("airport_pairs", flights.airport_pairs_job, flights.AIRPORT_PAIRS_SQL),
    ("airport_departure_counts", flights.airport_departure_counts_job, flights.AIRPORT_DEPARTURE_COUNTS_SQL),
    ("airport_departures_full", flights.airport_departures_full_job, flights.AIRPORT_DEPARTURES_FULL_SQL),
    ("flight_bookings", flights.flight_bookings_job, flights.FLIGHT_BOOKINGS_SQL),
    ("flight_delay_stats", flights.flight_delay_stats_job, flights.FLIGHT_DELAY_STATS_SQL),
    ("daily_departures_local", flights.daily_departures_local_job, flights.DAILY_DEPARTURES_LOCAL_SQL),
    ("routes_on_day", flights.routes_on_day_job, flights.ROUTES_ON_DAY_SQL),
    ("flights_month_counts", layout.flights_month_counts, layout.FLIGHTS_MONTH_COUNTS_SQL),
    ("flights_range_read", layout.flights_range_read, layout.FLIGHTS_RANGE_READ_SQL),
    ("flights_partial_subset", layout.flights_partial_subset, layout.FLIGHTS_PARTIAL_SUBSET_SQL),
    ("flights_clustered_lookup", layout.flights_clustered_lookup, layout.FLIGHTS_CLUSTERED_LOOKUP_SQL),
    ("post_transfers", ledger.post_transfers, ledger.POST_TRANSFERS_SQL),
    ("account_balances_as_of", ledger.account_balances_as_of, ledger.ACCOUNT_BALANCES_AS_OF_SQL),
    ("throughput_windows", logs.throughput_windows, logs.THROUGHPUT_WINDOWS_SQL),
    ("lock_view", logs.lock_view, logs.LOCK_VIEW_SQL),
    ("lock_blockers", logs.lock_blockers, logs.LOCK_BLOCKERS_SQL),
    ("bench_progress_parse", logs.bench_progress_parse, logs.BENCH_PROGRESS_PARSE_SQL),
    ("bench_run_summary", logs.bench_run_summary, logs.BENCH_RUN_SUMMARY_SQL),
    ("bench_run_compare", logs.bench_run_compare, logs.BENCH_RUN_COMPARE_SQL),
    ("checkpoint_rates", logs.checkpoint_rates, logs.CHECKPOINT_RATES_SQL),
    ("server_health_daily", logs.server_health_daily, logs.SERVER_HEALTH_DAILY_SQL),
    ("buffer_writers", logs.buffer_writers, logs.BUFFER_WRITERS_SQL),
    ("table_census", catalog.table_census, catalog.TABLE_CENSUS_SQL),
    ("top_k_names", catalog.top_k_names, catalog.TOP_K_NAMES_SQL),
    ("goods_validate", quality.goods_validate_job, quality.GOODS_VALIDATE_SQL),
]


@pytest.fixture(scope="module")
def con(data_dir):
    return duck(data_dir)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, data_dir, con, name, job, sql):
    got = job(spark, data_dir)
    want = rows_of_duck(con, sql)
    assert len(got.columns) == len(con.execute(sql).description)
    assert rows_of_spark(got) == want


ZONE_SENSITIVE = ["flights_extended", "routes", "route_schedule", "daily_departures_local", "flights_month_counts",
                  "flight_delay_stats", "throughput_windows", "server_health_daily", "flights_range_read"]


@pytest.mark.parametrize("name,job,sql", [c for c in CASES if c[0] in ZONE_SENSITIVE],
                         ids=[c[0] for c in CASES if c[0] in ZONE_SENSITIVE])
def test_results_do_not_depend_on_the_session_zone(spark, data_dir, con, name, job, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = rows_of_spark(job(spark, data_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == rows_of_duck(con, sql)
