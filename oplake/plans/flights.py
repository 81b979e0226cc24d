"""The airline's flights, airports and ticket legs: views, timetables and join reports.

``airports`` is a fixed reference list (one row per airport, about a hundred
rows), so it is broadcast to every task; all other tables are joined by
shuffle or pre-aggregated first.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oplake.functions import time as tz
from oplake.operators.relational import anti_join_null_keys, with_positions
from oplake.sources.tables import read_table

WEEKDAY_LABELS = ["ВС", "ПН", "ВТ", "СР", "ЧТ", "ПТ", "СБ"]  # Russian short day names, Sunday (0) first

FLIGHT_COLUMNS = ["flight_id", "flight_no", "scheduled_departure", "scheduled_arrival", "departure_airport",
                  "arrival_airport", "status", "aircraft_code", "actual_departure", "actual_arrival"]


def _airport_side(airports: DataFrame, prefix: str) -> DataFrame:
    return F.broadcast(airports.select(
        F.col("airport_code").alias(f"{prefix}_airport"),
        F.col("airport_name").alias(f"{prefix}_airport_name"),
        F.col("city").alias(f"{prefix}_city"),
        F.col("timezone").alias(f"{prefix}_timezone")))


def flights_extended(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights with both airports' names and cities, local times and durations."""
    f = (flights.join(_airport_side(airports, "departure"), "departure_airport")
         .join(_airport_side(airports, "arrival"), "arrival_airport"))
    dep_tz, arr_tz = F.col("departure_timezone"), F.col("arrival_timezone")
    return f.select(
        "flight_id", "flight_no",
        "scheduled_departure", tz.local_time("scheduled_departure", dep_tz).alias("scheduled_departure_local"),
        "scheduled_arrival", tz.local_time("scheduled_arrival", arr_tz).alias("scheduled_arrival_local"),
        (F.col("scheduled_arrival") - F.col("scheduled_departure")).alias("scheduled_duration"),
        "departure_airport", "departure_airport_name", "departure_city",
        "arrival_airport", "arrival_airport_name", "arrival_city",
        "status", "aircraft_code",
        "actual_departure", tz.local_time("actual_departure", dep_tz).alias("actual_departure_local"),
        "actual_arrival", tz.local_time("actual_arrival", arr_tz).alias("actual_arrival_local"),
        (F.col("actual_arrival") - F.col("actual_departure")).alias("actual_duration"))


def routes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """One row per (flight_no, airports, aircraft, duration) with its sorted ISO weekdays at +05."""
    keys = ["flight_no", "departure_airport", "arrival_airport", "aircraft_code"]
    grouped = (flights.withColumn("duration", F.col("scheduled_arrival") - F.col("scheduled_departure"))
               .groupBy(*keys, "duration")
               .agg(F.sort_array(F.collect_set(tz.iso_weekday("scheduled_departure"))).alias("days_of_week")))
    a = grouped.join(_airport_side(airports, "departure"), "departure_airport").join(
        _airport_side(airports, "arrival"), "arrival_airport")
    return a.select("flight_no", "departure_airport", "departure_airport_name", "departure_city",
                    "arrival_airport", "arrival_airport_name", "arrival_city", "aircraft_code",
                    "duration", F.col("days_of_week").cast("array<int>"))


def _with_cities(flights: DataFrame, airports: DataFrame) -> DataFrame:
    return (flights.join(_airport_side(airports, "departure"), "departure_airport")
            .join(_airport_side(airports, "arrival"), "arrival_airport"))


def route_schedule(flights: DataFrame, airports: DataFrame, pattern: str) -> DataFrame:
    """Distinct (flight_no, city-to-city route, aircraft, weekday) for routes matching a LIKE pattern."""
    labels = F.array(*[F.lit(x) for x in WEEKDAY_LABELS])
    f = _with_cities(flights, airports).select(
        "flight_no", F.concat(F.col("departure_city"), F.lit("-"), F.col("arrival_city")).alias("route"),
        "aircraft_code", tz.day_of_week("scheduled_departure").alias("day"))
    return (f.filter(F.col("route").like(pattern)).distinct()
            .withColumn("day_label", F.get(labels, F.col("day"))))


def routes_on_day(flights: DataFrame, airports: DataFrame, day: str) -> DataFrame:
    """Distinct routes with a departure (read at +05) on the weekday of ``day``."""
    dow = F.dayofweek(F.lit(day).cast("date")) - 1
    f = _with_cities(flights, airports).filter(tz.day_of_week("scheduled_departure") == dow)
    return f.select("flight_no", "departure_airport", "departure_city", "arrival_airport", "arrival_city",
                    "aircraft_code").distinct()


def flight_bookings(flights: DataFrame, ticket_flights: DataFrame) -> DataFrame:
    """Legs and revenue per flight, flights without bookings included at 0.

    Three aggregates, each combined on the map side, so a popular flight's
    legs are reduced before they meet in one task: distinct rows, then one row
    per (flight, ticket), then one row per flight.
    """
    rows = ticket_flights.select("flight_id", "ticket_no", "fare_conditions", "amount").distinct()
    per_ticket = rows.groupBy("flight_id", "ticket_no").agg(F.sum("amount").alias("amount"))
    legs = (per_ticket.groupBy("flight_id")
            .agg(F.count("ticket_no").alias("legs"), F.sum("amount").cast("decimal(20,2)").alias("revenue")))
    f = flights.select("flight_id", "flight_no").distinct()
    return f.join(legs, "flight_id", "left").select(
        "flight_id", "flight_no", F.coalesce("legs", F.lit(0)).cast("long").alias("legs"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"))


def flight_delay_stats(flights: DataFrame) -> DataFrame:
    """Monthly punctuality per departure airport (months at +05)."""
    delay = tz.seconds_between("actual_departure", "scheduled_departure") / 60.0
    f = (flights.distinct().filter(F.col("actual_departure").isNotNull())
         .select("departure_airport", "flight_id", tz.month_key("scheduled_departure", fmt="yyyy-MM").alias("month"),
                 delay.alias("delay")))
    return f.groupBy("departure_airport", "month").agg(
        F.countDistinct("flight_id").alias("flown"),
        F.avg("delay").alias("mean_delay_min"),
        F.avg(F.when(F.col("delay") > 15, 1.0).otherwise(0.0)).alias("late_share"))


def flights_without_airport(flights: DataFrame, airports: DataFrame) -> DataFrame:
    f = anti_join_null_keys(flights, airports, "departure_airport", "airport_code")
    return f.select("flight_id", "flight_no", "departure_airport", F.lit(None).cast("string").alias("airport_name"))


def airports_without_flights(airports: DataFrame, flights: DataFrame) -> DataFrame:
    used = flights.select(F.col("departure_airport").alias("airport_code")).filter(
        F.col("airport_code").isNotNull()).distinct()
    return airports.join(used, "airport_code", "left_anti").select("airport_code", "airport_name", "city")


def airport_flight_mismatch(flights: DataFrame, airports: DataFrame) -> DataFrame:
    lonely_flights = anti_join_null_keys(flights, airports, "departure_airport", "airport_code").select(
        "flight_id", "departure_airport", F.lit(None).cast("string").alias("airport_code"),
        F.lit(None).cast("string").alias("airport_name"))
    lonely_airports = airports_without_flights(airports, flights).select(
        F.lit(None).cast("long").alias("flight_id"), F.lit(None).cast("string").alias("departure_airport"),
        "airport_code", "airport_name")
    return lonely_flights.unionByName(lonely_airports)


def departures_by_code(flights: DataFrame) -> DataFrame:
    return flights.groupBy("departure_airport").agg(F.count(F.lit(1)).alias("departures"))


def airport_departure_counts(flights: DataFrame, airports: DataFrame) -> DataFrame:
    counts = departures_by_code(flights).withColumnRenamed("departure_airport", "airport_code")
    return airports.join(counts, "airport_code", "left").select(
        "airport_code", "city", F.coalesce("departures", F.lit(0)).cast("long").alias("departures"))


def airport_departures_full(flights: DataFrame, airports: DataFrame) -> DataFrame:
    counts = departures_by_code(flights)
    a = airports.select(F.col("airport_code").alias("code"), "city")
    joined = a.join(counts, a.code == counts.departure_airport, "full")
    known = F.col("code").isNotNull()
    return joined.select(
        F.when(known, F.col("code")).otherwise(F.col("departure_airport")).alias("code"),
        known.alias("known"), F.when(known, F.col("city")).alias("city"),
        F.coalesce("departures", F.lit(0)).cast("long").alias("departures"))


def airport_pairs(airports: DataFrame, flights: DataFrame) -> DataFrame:
    """Every ordered pair of distinct airports with its flight count, zero included.

    The pair grid is the report itself (n airports give n(n-1) rows). It is
    built only from the fixed airports reference list: the list of codes is
    computed once as a single array value and exploded next to each airport.
    """
    codes = airports.agg(F.collect_set("airport_code")).scalar()
    grid = (airports.select(F.col("airport_code").alias("from_code"), F.explode(codes).alias("to_code"))
            .filter(F.col("from_code") != F.col("to_code")))
    counts = (flights.groupBy(F.col("departure_airport").alias("from_code"), F.col("arrival_airport").alias("to_code"))
              .agg(F.countDistinct("flight_id").alias("flights")))
    return grid.join(counts, ["from_code", "to_code"], "left").select(
        "from_code", "to_code", F.coalesce("flights", F.lit(0)).cast("long").alias("flights"))


def daily_departures_local(flights: DataFrame, airports: DataFrame) -> DataFrame:
    a = F.broadcast(airports.filter(F.col("timezone").isNotNull())
                    .select(F.col("airport_code").alias("departure_airport"), "timezone"))
    f = flights.dropDuplicates(["flight_id"]).join(a, "departure_airport")
    return (f.groupBy("departure_airport",
                      F.to_date(tz.local_time("scheduled_departure", F.col("timezone"))).alias("local_date"))
            .agg(F.count(F.lit(1)).alias("scheduled"),
                 F.count(F.when(F.col("status") == "Cancelled", 1)).alias("cancelled")))


def select_distinct_status(flights: DataFrame) -> DataFrame:
    return flights.select("status").distinct()


def time_span(flights: DataFrame) -> DataFrame:
    return flights.agg(F.min("scheduled_departure").alias("first_departure"),
                       F.max("scheduled_departure").alias("last_departure"),
                       F.count(F.lit(1)).alias("rows"))


def order_flights(flights: DataFrame) -> DataFrame:
    """All flights numbered in (departure_airport asc nulls last, departure desc nulls first, id)."""
    f = flights.select("flight_id", "departure_airport", "scheduled_departure")
    order = [F.col("departure_airport").asc_nulls_last(), F.col("scheduled_departure").desc_nulls_first(),
             F.col("flight_id").asc_nulls_last()]
    return with_positions(f, order).select("position", "flight_id", "departure_airport", "scheduled_departure")


# Jobs: (spark, folder) -> DataFrame


def _read(spark, base, *names):
    return [read_table(spark, base, n) for n in names]


def flights_extended_job(spark: SparkSession, base: str) -> DataFrame:
    return flights_extended(*_read(spark, base, "flights", "airports"))


def routes_job(spark: SparkSession, base: str) -> DataFrame:
    return routes(*_read(spark, base, "flights", "airports"))


def route_schedule_job(spark: SparkSession, base: str, pattern: str = "%sk") -> DataFrame:
    return route_schedule(*_read(spark, base, "flights", "airports"), pattern)


def routes_on_day_job(spark: SparkSession, base: str, day: str = "2024-09-17") -> DataFrame:
    return routes_on_day(*_read(spark, base, "flights", "airports"), day)


def flight_bookings_job(spark: SparkSession, base: str) -> DataFrame:
    return flight_bookings(*_read(spark, base, "flights", "ticket_flights"))


def flight_delay_stats_job(spark: SparkSession, base: str) -> DataFrame:
    return flight_delay_stats(*_read(spark, base, "flights"))


def flights_without_airport_job(spark: SparkSession, base: str) -> DataFrame:
    return flights_without_airport(*_read(spark, base, "flights", "airports"))


def airports_without_flights_job(spark: SparkSession, base: str) -> DataFrame:
    return airports_without_flights(*_read(spark, base, "airports", "flights"))


def airport_flight_mismatch_job(spark: SparkSession, base: str) -> DataFrame:
    return airport_flight_mismatch(*_read(spark, base, "flights", "airports"))


def airport_pairs_job(spark: SparkSession, base: str) -> DataFrame:
    return airport_pairs(*_read(spark, base, "airports", "flights"))


def airport_departure_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return airport_departure_counts(*_read(spark, base, "flights", "airports"))


def airport_departures_full_job(spark: SparkSession, base: str) -> DataFrame:
    return airport_departures_full(*_read(spark, base, "flights", "airports"))


def daily_departures_local_job(spark: SparkSession, base: str) -> DataFrame:
    return daily_departures_local(*_read(spark, base, "flights", "airports"))


def select_distinct_job(spark: SparkSession, base: str) -> DataFrame:
    return select_distinct_status(*_read(spark, base, "flights"))


def time_span_job(spark: SparkSession, base: str) -> DataFrame:
    return time_span(*_read(spark, base, "flights"))


def order_by_job(spark: SparkSession, base: str) -> DataFrame:
    return order_flights(*_read(spark, base, "flights"))


# Reference SQL (DuckDB dialect, tables registered under their names).

SELECT_DISTINCT_SQL = "SELECT DISTINCT status FROM flights"

TIME_SPAN_SQL = """SELECT min(scheduled_departure) AS first_departure, max(scheduled_departure) AS last_departure,
       count(*) AS rows FROM flights"""

ORDER_BY_SQL = """SELECT row_number() OVER (ORDER BY departure_airport ASC NULLS LAST,
       scheduled_departure DESC NULLS FIRST, flight_id ASC NULLS LAST) AS position,
       flight_id, departure_airport, scheduled_departure FROM flights"""

FLIGHTS_WITHOUT_AIRPORT_SQL = """SELECT flight_id, flight_no, departure_airport, CAST(NULL AS VARCHAR) AS airport_name
FROM flights f WHERE NOT EXISTS (SELECT 1 FROM airports a WHERE a.airport_code = f.departure_airport)"""

AIRPORTS_WITHOUT_FLIGHTS_SQL = """SELECT airport_code, airport_name, city FROM airports a
WHERE NOT EXISTS (SELECT 1 FROM flights f WHERE f.departure_airport = a.airport_code)"""

AIRPORT_FLIGHT_MISMATCH_SQL = """SELECT f.flight_id, f.departure_airport, a.airport_code, a.airport_name
FROM flights f FULL JOIN airports a ON f.departure_airport = a.airport_code
WHERE f.flight_id IS NULL OR a.airport_code IS NULL"""

AIRPORT_PAIRS_SQL = """SELECT a.airport_code AS from_code, b.airport_code AS to_code,
       (SELECT count(DISTINCT flight_id) FROM flights f
        WHERE f.departure_airport = a.airport_code AND f.arrival_airport = b.airport_code) AS flights
FROM airports a, airports b WHERE a.airport_code <> b.airport_code"""

AIRPORT_DEPARTURE_COUNTS_SQL = """SELECT a.airport_code, a.city, count(f.departure_airport) AS departures
FROM airports a LEFT JOIN flights f ON f.departure_airport = a.airport_code GROUP BY a.airport_code, a.city"""

AIRPORT_DEPARTURES_FULL_SQL = """SELECT a.airport_code AS code, true AS known, a.city,
       (SELECT count(*) FROM flights f WHERE f.departure_airport = a.airport_code) AS departures FROM airports a
UNION ALL
SELECT departure_airport, false, CAST(NULL AS VARCHAR), count(*) FROM flights f
WHERE NOT EXISTS (SELECT 1 FROM airports a WHERE a.airport_code = f.departure_airport)
GROUP BY departure_airport"""

FLIGHT_BOOKINGS_SQL = """WITH t AS (SELECT DISTINCT * FROM ticket_flights),
legs AS (SELECT flight_id, count(DISTINCT ticket_no) AS legs, sum(amount) AS revenue FROM t GROUP BY flight_id)
SELECT f.flight_id, f.flight_no, coalesce(l.legs, 0) AS legs, CAST(coalesce(l.revenue, 0) AS DECIMAL(20,2)) AS revenue
FROM (SELECT DISTINCT flight_id, flight_no FROM flights) f LEFT JOIN legs l USING (flight_id)"""

FLIGHT_DELAY_STATS_SQL = """WITH f AS (SELECT DISTINCT * FROM flights WHERE actual_departure IS NOT NULL),
d AS (SELECT departure_airport, flight_id,
             strftime(scheduled_departure AT TIME ZONE 'UTC' + INTERVAL 5 HOUR, '%Y-%m') AS month,
             (epoch_us(actual_departure) - epoch_us(scheduled_departure)) / 60000000.0 AS delay FROM f)
SELECT departure_airport, month, count(DISTINCT flight_id) AS flown, avg(delay) AS mean_delay_min,
       avg(CASE WHEN delay > 15 THEN 1.0 ELSE 0.0 END) AS late_share FROM d GROUP BY departure_airport, month"""

DAILY_DEPARTURES_LOCAL_SQL = """WITH f AS (SELECT * FROM flights QUALIFY row_number() OVER (PARTITION BY flight_id) = 1)
SELECT f.departure_airport, CAST(timezone(a.timezone, f.scheduled_departure) AS DATE) AS local_date,
       count(*) AS scheduled, count(*) FILTER (WHERE f.status = 'Cancelled') AS cancelled
FROM f JOIN airports a ON f.departure_airport = a.airport_code WHERE a.timezone IS NOT NULL
GROUP BY 1, 2"""

ROUTES_ON_DAY_SQL = """SELECT DISTINCT f.flight_no, f.departure_airport, d.city AS departure_city, f.arrival_airport,
       r.city AS arrival_city, f.aircraft_code
FROM flights f JOIN airports d ON f.departure_airport = d.airport_code
JOIN airports r ON f.arrival_airport = r.airport_code
WHERE dayofweek(f.scheduled_departure AT TIME ZONE 'UTC' + INTERVAL 5 HOUR) = dayofweek(DATE '2024-09-17')"""

FLIGHTS_EXTENDED_SQL = """SELECT f.flight_id, f.flight_no,
       f.scheduled_departure, timezone(d.timezone, f.scheduled_departure) AS scheduled_departure_local,
       f.scheduled_arrival, timezone(a.timezone, f.scheduled_arrival) AS scheduled_arrival_local,
       f.scheduled_arrival - f.scheduled_departure AS scheduled_duration,
       f.departure_airport, d.airport_name AS departure_airport_name, d.city AS departure_city,
       f.arrival_airport, a.airport_name AS arrival_airport_name, a.city AS arrival_city,
       f.status, f.aircraft_code,
       f.actual_departure, timezone(d.timezone, f.actual_departure) AS actual_departure_local,
       f.actual_arrival, timezone(a.timezone, f.actual_arrival) AS actual_arrival_local,
       f.actual_arrival - f.actual_departure AS actual_duration
FROM flights f JOIN airports d ON f.departure_airport = d.airport_code
JOIN airports a ON f.arrival_airport = a.airport_code"""

ROUTES_SQL = """WITH g AS (
    SELECT flight_no, departure_airport, arrival_airport, aircraft_code,
           scheduled_arrival - scheduled_departure AS duration,
           list_sort(list_distinct(list(isodow(scheduled_departure AT TIME ZONE 'UTC' + INTERVAL 5 HOUR))))
               AS days_of_week
    FROM flights GROUP BY ALL)
SELECT g.flight_no, g.departure_airport, d.airport_name AS departure_airport_name, d.city AS departure_city,
       g.arrival_airport, a.airport_name AS arrival_airport_name, a.city AS arrival_city, g.aircraft_code,
       g.duration, g.days_of_week
FROM g JOIN airports d ON g.departure_airport = d.airport_code JOIN airports a ON g.arrival_airport = a.airport_code"""

ROUTE_SCHEDULE_SQL = """SELECT DISTINCT f.flight_no, d.city || '-' || a.city AS route, f.aircraft_code,
       dayofweek(f.scheduled_departure AT TIME ZONE 'UTC' + INTERVAL 5 HOUR) AS day,
       ['ВС', 'ПН', 'ВТ', 'СР', 'ЧТ', 'ПТ', 'СБ'][dayofweek(f.scheduled_departure AT TIME ZONE 'UTC' + INTERVAL 5 HOUR) + 1]
           AS day_label
FROM flights f JOIN airports d ON f.departure_airport = d.airport_code
JOIN airports a ON f.arrival_airport = a.airport_code
WHERE d.city || '-' || a.city LIKE '%sk'"""
