import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from oplake.operators import layout as ly
from oplake.plans import flights as fl
from oplake.plans.quality import constraint_violations, flight_load_checks
from oplake.sources.tables import SCHEMAS
from tests.plans import plan_text

UTC = dt.timezone.utc


def d(*a):
    return dt.datetime(*a, tzinfo=UTC)


# Made-up airports and flights: an unknown code, a NULL-zone airport, a flight number with two durations,
# a departure at 2024-05-31 19:00 UTC (a Saturday in June at +05), NULL actual times, an exact repeat.
AIRPORTS = [("AAA", "Alpha Field", "Alpha", "Europe/Moscow"), ("BBB", "Beta Port", "Beta", "Asia/Omsk"),
            ("CCC", "Gamma", "Gammask", None), ("DDD", "Delta", "Deltask", "Europe/Paris")]
FLIGHTS = [
    (1, "PG0001", d(2024, 5, 31, 19), d(2024, 5, 31, 21), "AAA", "BBB", "Arrived", "K21",
     d(2024, 5, 31, 19, 20), d(2024, 5, 31, 21, 5)),
    (2, "PG0001", d(2024, 6, 3, 19), d(2024, 6, 3, 21, 30), "AAA", "BBB", "Scheduled", "K21", None, None),
    (3, "PG0002", d(2024, 6, 4, 8), d(2024, 6, 4, 9), "BBB", "ZZZ", "Cancelled", None, None, None),
    (4, "PG0003", d(2024, 3, 31, 0, 30), d(2024, 3, 31, 2), "DDD", "CCC", "Departed", "K32",
     d(2024, 3, 31, 0, 40), None),
    (4, "PG0003", d(2024, 3, 31, 0, 30), d(2024, 3, 31, 2), "DDD", "CCC", "Departed", "K32",
     d(2024, 3, 31, 0, 40), None),
    (5, "PG0004", d(2024, 4, 1, 8), d(2024, 4, 1, 7), None, "AAA", "arrived ", "K21", None, d(2024, 4, 1, 7)),
]


def tables(spark):
    return (spark.createDataFrame(FLIGHTS, SCHEMAS["flights"]),
            spark.createDataFrame(AIRPORTS, SCHEMAS["airports"]))


def test_extended_view_local_times_and_durations(spark):
    f, a = tables(spark)
    out = fl.flights_extended(f, a).collect()
    assert sorted(r["flight_id"] for r in out) == [1, 2, 4, 4]
    rows = {r["flight_id"]: r for r in out}
    r = rows[1]
    assert r["scheduled_departure_local"] == dt.datetime(2024, 5, 31, 22, 0)
    assert r["scheduled_arrival_local"] == dt.datetime(2024, 6, 1, 3, 0)
    assert r["scheduled_duration"] == dt.timedelta(hours=2) and r["departure_city"] == "Alpha"
    r4 = rows[4]
    assert r4["scheduled_departure_local"] == dt.datetime(2024, 3, 31, 1, 30)   # before Paris summer time
    assert r4["scheduled_arrival_local"] is None and r4["actual_duration"] is None
    assert rows[2]["actual_departure_local"] is None


def test_routes_and_schedules_at_plus_five(spark):
    f, a = tables(spark)
    routes = {(r["flight_no"], r["duration"]): list(r["days_of_week"]) for r in fl.routes(f, a).collect()}
    assert routes == {("PG0001", dt.timedelta(hours=2)): [6], ("PG0001", dt.timedelta(hours=2, minutes=30)): [2],
                      ("PG0003", dt.timedelta(hours=1, minutes=30)): [7]}
    sched = {(r["flight_no"], r["day"], r["day_label"]) for r in fl.route_schedule(f, a, "%sk").collect()}
    assert sched == {("PG0003", 0, "ВС")}
    sched = {(r["flight_no"], r["day"], r["day_label"]) for r in fl.route_schedule(f, a, "Alpha%").collect()}
    assert sched == {("PG0001", 6, "СБ"), ("PG0001", 2, "ВТ")}
    on_day = [r["flight_no"] for r in fl.routes_on_day(f, a, "2027-01-09").collect()]   # a Saturday
    assert on_day == ["PG0001"]


def test_unmatched_rows_both_ways(spark):
    f, a = tables(spark)
    assert sorted((r["flight_id"], r["departure_airport"]) for r in fl.flights_without_airport(f, a).collect()) \
        == [(5, None)]
    assert sorted(r["airport_code"] for r in fl.airports_without_flights(a, f).collect()) == ["CCC"]
    assert fl.airport_flight_mismatch(f, a).count() == 2
    full = {(r["code"], r["known"]): r["departures"] for r in fl.airport_departures_full(f, a).collect()}
    assert full == {("AAA", True): 2, ("BBB", True): 1, ("CCC", True): 0, ("DDD", True): 2, (None, False): 1}
    pairs = fl.airport_pairs(a, f)
    assert pairs.count() == 12
    assert {(r["from_code"], r["to_code"]): r["flights"] for r in pairs.collect()}[("AAA", "BBB")] == 2
    assert "CartesianProduct" not in plan_text(pairs) and "NestedLoopJoin" not in plan_text(pairs)


def test_bookings_delays_and_local_days(spark):
    f, a = tables(spark)
    tickets = spark.createDataFrame([("0000000000001", 1, "Economy", Decimal("10.00")),
                                     ("0000000000001", 1, "Economy", Decimal("10.00")),
                                     ("0000000000001", 1, "Economy", Decimal("12.00")),
                                     ("0000000000002", 1, "business", Decimal("5.00")),
                                     ("0000000000003", 99, "Economy", Decimal("1.00"))],
                                    SCHEMAS["ticket_flights"])
    book = {r["flight_id"]: (r["legs"], r["revenue"]) for r in fl.flight_bookings(f, tickets).collect()}
    assert book[1] == (2, Decimal("27.00")) and book[2] == (0, Decimal("0.00")) and 99 not in book
    delay = {(r["departure_airport"], r["month"]): r for r in fl.flight_delay_stats(f).collect()}
    assert delay[("AAA", "2024-06")]["mean_delay_min"] == 20.0 and delay[("AAA", "2024-06")]["late_share"] == 1.0
    days = {(r["departure_airport"], r["local_date"]): r["scheduled"] for r in fl.daily_departures_local(f, a).collect()}
    assert days[("AAA", dt.date(2024, 5, 31))] == 1 and days[("DDD", dt.date(2024, 3, 31))] == 1


def test_order_positions_are_total_and_consecutive(spark):
    f, _ = tables(spark)
    got = [(r["position"], r["flight_id"]) for r in fl.order_flights(f.repartition(3)).orderBy("position").collect()]
    assert got == [(1, 2), (2, 1), (3, 3), (4, 4), (5, 4), (6, 5)]


def test_rules_and_load_checks(spark):
    f, a = tables(spark)
    tickets = spark.createDataFrame([("0000000000001", 1, "Economy", Decimal("-1.00")),
                                     ("0000000000002", 42, "Economy", Decimal("1.00"))], SCHEMAS["ticket_flights"])
    v = {(r["table_name"], r["rule"], r["flight_id"]): r["rows"] for r in constraint_violations(f, tickets, a).collect()}
    assert v[("flights", "primary_key", 4)] == 2 and v[("flights", "airport_fk", 3)] == 1
    assert v[("flights", "not_null", 3)] == 1 and v[("flights", "status_value", 5)] == 1
    assert v[("flights", "arrival_after_departure", 5)] == 1 and v[("flights", "actual_order", 5)] == 1
    assert v[("ticket_flights", "amount_min", 1)] == 1 and v[("ticket_flights", "flight_fk", 42)] == 1
    assert ("flights", "unique_flight_departure", 4) in v
    clean = [r["flight_id"] for r in flight_load_checks(f, a).filter(F.size("rules") == 0).collect()]
    assert sorted(clean) == [1, 2, 4]


def test_monthly_partitions_prune_and_read_back(spark, scratch):
    f, _ = tables(spark)
    rejected = ly.write_monthly(f, "scheduled_departure", f"{scratch}/m", "2024-04", "2024-06")
    assert sorted(r["flight_id"] for r in rejected.collect()) == [4, 4]
    monthly = ly.read_monthly(spark, f"{scratch}/m", f.schema)
    assert sorted(r["month"] for r in monthly.collect()) == ["2024_04", "2024_06", "2024_06", "2024_06"]
    q = ly.range_read(monthly, "scheduled_departure", d(2024, 6, 1), d(2024, 6, 4))
    assert sorted(r["flight_id"] for r in q.collect()) == [2]
    assert "PartitionFilters: [isnotnull(month" in plan_text(q) and "2024_06" in plan_text(q)
    assert ly.months_touched(d(2024, 5, 31, 18, 59), d(2024, 5, 31, 19, 1)) == ["2024_05", "2024_06"]
