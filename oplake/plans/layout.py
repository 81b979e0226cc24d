"""Jobs that lay out the flights tables by month, by key order and as stored subsets."""
from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oplake.operators import layout as ly
from oplake.plans.flights import FLIGHT_COLUMNS
from oplake.sources.catalog import write_parquet
from oplake.sources.tables import read_table, schema_of
from oplake.session import new_work_dir

UTC = dt.timezone.utc


def flights_month_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows, first and last departure per month at +05 (NULL departures not counted)."""
    f = ly.with_month(read_table(spark, base, "flights"), "scheduled_departure").filter(F.col("month").isNotNull())
    return f.groupBy("month").agg(F.count(F.lit(1)).alias("rows"),
                                  F.min("scheduled_departure").alias("first_departure"),
                                  F.max("scheduled_departure").alias("last_departure"))


def flights_partition_by_month(spark: SparkSession, base: str, first: str = "2024-03",
                               last: str = "2024-11") -> DataFrame:
    """Write flights by month within the declared months; report rejected rows; read the table back."""
    path = new_work_dir(spark, "flights_by_month")
    rejected = ly.write_monthly(read_table(spark, base, "flights"), "scheduled_departure", path, first, last)
    write_parquet(rejected, f"{path}_rejected")
    return ly.read_monthly(spark, path, schema_of("flights"))


def flights_range_read(spark: SparkSession, base: str,
                       lo: dt.datetime = dt.datetime(2024, 5, 20, tzinfo=UTC),
                       hi: dt.datetime = dt.datetime(2024, 7, 10, tzinfo=UTC)) -> DataFrame:
    """Flights with lo <= departure < hi, read from the monthly table touching only those months."""
    path = new_work_dir(spark, "flights_by_month")
    ly.write_monthly(read_table(spark, base, "flights"), "scheduled_departure", path)
    monthly = ly.read_monthly(spark, path, schema_of("flights"))
    return ly.range_read(monthly, "scheduled_departure", lo, hi).select(*FLIGHT_COLUMNS)


def flights_repartition(spark: SparkSession, base: str, public_name: str = "flights") -> DataFrame:
    """Move the flights table into monthly partitions behind its public name.

    The public name is a view. The copy is checked against the original (row
    multiset fingerprint and counts per month) before the view is repointed;
    views defined on the public name keep working because they resolve it by
    name. On a failed check the view keeps reading the original.
    """
    original = read_table(spark, base, "flights")
    original.createOrReplaceTempView(public_name)
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {public_name}_departures AS "
              f"SELECT flight_id, departure_airport, scheduled_departure FROM {public_name}")
    path = new_work_dir(spark, "flights_by_month")
    rejected = ly.write_monthly(original, "scheduled_departure", path)
    copy = ly.read_monthly(spark, path, schema_of("flights"))
    validate_copy(ly.with_month(original, "scheduled_departure"), copy, rejected)
    copy.createOrReplaceTempView(public_name)
    return spark.table(public_name)


def validate_copy(original: DataFrame, copy: DataFrame, rejected: DataFrame) -> None:
    """Fail unless the copy holds the original's rows: same counts and fingerprints per month."""
    cols = original.columns

    def summary(df):
        return df.groupBy("month").agg(F.count(F.lit(1)).alias("n"),
                                       F.sum(ly.row_fingerprint(cols).cast("decimal(38,0)")).alias("h"))

    left, right = summary(original).alias("l"), summary(copy.select(*cols)).alias("r")
    mismatched = left.join(right, "month", "full").filter(
        ~(F.col("l.n").eqNullSafe(F.col("r.n")) & F.col("l.h").eqNullSafe(F.col("r.h"))))
    if rejected.limit(1).count() or mismatched.limit(1).count():
        raise ValueError("partitioned copy differs from the original; the public name is unchanged")


def flights_clustered_lookup(spark: SparkSession, base: str, flight_id: int = 1,
                             ticket_range: tuple[str, str] | None = None) -> DataFrame:
    """Ticket legs stored sorted by (flight_id, ticket_no); a point or range lookup on that key."""
    path = new_work_dir(spark, "ticket_flights_clustered")
    ly.write_clustered(read_table(spark, base, "ticket_flights"), ["flight_id", "ticket_no"], path)
    stored = spark.read.schema(schema_of("ticket_flights")).parquet(path)
    hit = F.col("flight_id") == flight_id
    if ticket_range:
        hit = hit & F.col("ticket_no").between(*ticket_range)
    return stored.filter(hit)


def flights_partial_subset(spark: SparkSession, base: str,
                           bound: dt.datetime = dt.datetime(2024, 9, 17, 12, tzinfo=UTC),
                           lo: dt.datetime = dt.datetime(2024, 10, 1, tzinfo=UTC),
                           hi: dt.datetime = dt.datetime(2024, 11, 1, tzinfo=UTC)) -> DataFrame:
    """Flights departing in [lo, hi), answered from the stored not-yet-flown subset when possible."""
    flights = read_table(spark, base, "flights").select("flight_id", "flight_no", "scheduled_departure", "status")
    path = new_work_dir(spark, "flights_upcoming")
    ly.write_subset(spark, flights, "scheduled_departure", bound, path)
    return ly.read_range_with_subset(spark, flights, path, "scheduled_departure", bound, lo, hi)


# Reference SQL (DuckDB dialect).

FLIGHTS_MONTH_COUNTS_SQL = """SELECT strftime(scheduled_departure AT TIME ZONE 'UTC' + INTERVAL 5 HOUR, '%Y_%m') AS month,
       count(*) AS rows, min(scheduled_departure) AS first_departure, max(scheduled_departure) AS last_departure
FROM flights WHERE scheduled_departure IS NOT NULL GROUP BY 1"""

FLIGHTS_RANGE_READ_SQL = """SELECT * FROM flights
WHERE scheduled_departure >= TIMESTAMPTZ '2024-05-20 00:00:00+00' AND scheduled_departure < TIMESTAMPTZ '2024-07-10 00:00:00+00'"""

FLIGHTS_PARTIAL_SUBSET_SQL = """SELECT flight_id, flight_no, scheduled_departure, status FROM flights
WHERE scheduled_departure >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND scheduled_departure < TIMESTAMPTZ '2024-11-01 00:00:00+00'"""

FLIGHTS_CLUSTERED_LOOKUP_SQL = "SELECT * FROM ticket_flights WHERE flight_id = 1"
