"""Catalog jobs: tables from queries, appends, top names, census, profiles and storage."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oplake.operators import profile as pf
from oplake.plans.flights import flights_extended
from oplake.sources.catalog import create_table_as, insert_select, save_version
from oplake.sources.tables import TABLES, read_table, table_path


def create_table_as_job(spark: SparkSession, base: str, name: str = "flight_summary") -> DataFrame:
    """Store a summary of the extended flights view as the named table, replacing an old one."""
    query = flights_extended(read_table(spark, base, "flights"), read_table(spark, base, "airports")).select(
        "flight_id", "flight_no", "scheduled_departure", "departure_city", "arrival_city", "scheduled_duration")
    return create_table_as(spark, name, query)


def insert_select_job(spark: SparkSession, base: str, month: str = "2024-07",
                      name: str = "flight_history") -> DataFrame:
    """Keep flights before a month as a table, then append the later flights by column position.

    The appended query lists its columns in the table's order but with the id
    as text; the append converts it back to the table's type.
    """
    flights = read_table(spark, base, "flights")
    start = F.to_timestamp(F.lit(f"{month}-01 00:00:00+05:00"), "yyyy-MM-dd HH:mm:ssXXX")
    cols = ["flight_id", "flight_no", "scheduled_departure", "status"]
    create_table_as(spark, name, flights.filter(F.col("scheduled_departure") < start).select(*cols))
    later = flights.filter(F.col("scheduled_departure") >= start).select(
        F.col("flight_id").cast("string").alias("id_text"), "flight_no", "scheduled_departure", "status")
    return insert_select(spark, name, later)


def top_k_names(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The first k distinct goods names in English-locale order, ties by binary order."""
    names = read_table(spark, base, "goods").select("good_name").filter(F.col("good_name").isNotNull()).distinct()
    order = [F.collate(F.col("good_name"), "en_USA"), F.col("good_name")]
    first = names.orderBy(*order).limit(k)
    return first.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "good_name")


def table_census(spark: SparkSession, base: str) -> DataFrame:
    return pf.table_census({t: read_table(spark, base, t) for t in TABLES})


def column_profile(spark: SparkSession, base: str, table: str = "flights") -> DataFrame:
    return pf.column_profile(read_table(spark, base, table))


def column_distribution(spark: SparkSession, base: str, table: str = "transfers") -> DataFrame:
    """Common values and histogram bounds of a table's columns, stored as a table, to spot skew before joins."""
    return save_version(spark, pf.column_distribution(read_table(spark, base, table)), f"{table}_distribution")


def column_profile_approx(spark: SparkSession, base: str, table: str = "sales_changes") -> DataFrame:
    return pf.column_profile_approx(read_table(spark, base, table))


def storage_report(spark: SparkSession, base: str, exclude: str | None = None) -> DataFrame:
    return pf.storage_report(spark, {t: table_path(base, t) for t in TABLES}, exclude)




# Reference SQL (DuckDB dialect).

TABLE_CENSUS_SQL = "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in TABLES)

TOP_K_NAMES_SQL = """SELECT CAST(row_number() OVER (ORDER BY good_name COLLATE en_us, good_name) AS INTEGER) AS rank, good_name
FROM (SELECT DISTINCT good_name FROM goods WHERE good_name IS NOT NULL)
QUALIFY rank <= 10"""
