"""Loading raw extracts with their declared rules: validate, quarantine, write clean tables."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oplake.operators import constraints as cs
from oplake.operators.ledger import transfer_checks
from oplake.sources.catalog import save_version, write_parquet
from oplake.sources.tables import read_table
from oplake.session import new_work_dir


def flight_load_checks(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Distinct flights rows tagged with every load rule they break."""
    f = flights.dropDuplicates()
    f = cs.references(f, ["departure_airport", "arrival_airport"], airports, "airport_code", "_unknown_airport")
    checks = cs.flight_row_checks() + [
        ("unknown_airport", F.col("_unknown_airport")),
        ("conflicting_rows", cs.key_count(["flight_id"]) > 1),
        ("duplicate_departure", cs.distinct_count(["flight_no", "scheduled_departure"], "flight_id") > 1),
    ]
    return f.withColumn("rules", cs.failed_rules(checks)).drop("_unknown_airport")


def ticket_load_checks(ticket_flights: DataFrame, flights: DataFrame) -> DataFrame:
    t = ticket_flights.dropDuplicates()
    t = cs.references(t, ["flight_id"], flights, "flight_id", "_unknown_flight")
    checks = [
        ("not_null", cs.any_null(cs.TICKET_REQUIRED)),
        ("length", cs.too_long("ticket_no", 13)),
        ("amount_min", F.col("amount") < 0),
        ("fare_value", ~F.col("fare_conditions").isin(*cs.FARE_CONDITIONS)),
        ("unknown_flight", F.col("_unknown_flight")),
        ("conflicting_rows", cs.key_count(["ticket_no", "flight_id"]) > 1),
    ]
    return t.withColumn("rules", cs.failed_rules(checks)).drop("_unknown_flight")


def load(spark: SparkSession, tagged: DataFrame, name: str) -> DataFrame:
    """Write quarantined rows aside and the clean rows as the new table; return the table."""
    clean, bad = cs.split_clean(tagged)
    write_parquet(bad, new_work_dir(spark, f"{name}_quarantine"))
    return save_version(spark, clean, name)


def flights_load(spark: SparkSession, base: str) -> DataFrame:
    flights, airports = read_table(spark, base, "flights"), read_table(spark, base, "airports")
    return load(spark, flight_load_checks(flights, airports), "flights")


def ticket_flights_load(spark: SparkSession, base: str) -> DataFrame:
    tickets, flights = read_table(spark, base, "ticket_flights"), read_table(spark, base, "flights")
    return load(spark, ticket_load_checks(tickets, flights), "ticket_flights")


def transfers_load(spark: SparkSession, base: str) -> DataFrame:
    transfers, accounts = read_table(spark, base, "transfers"), read_table(spark, base, "accounts")
    return load(spark, transfer_checks(transfers, accounts), "transfers")


def constraint_violations(flights: DataFrame, ticket_flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Every broken rule of flights and ticket_flights, one row per table, rule and key."""
    f = cs.references(flights, ["departure_airport", "arrival_airport"], airports, "airport_code", "_fk")
    f_checks = cs.flight_row_checks() + [
        ("primary_key", cs.key_count(["flight_id"]) > 1),
        ("unique_flight_departure", cs.key_count(["flight_no", "scheduled_departure"]) > 1),
        ("airport_fk", F.col("_fk")),
    ]
    f_rows = cs.violation_rows(f.withColumn("rules", cs.failed_rules(f_checks)), "flights",
                               {"flight_id": F.col("flight_id"), "ticket_no": F.lit(None).cast("string")})
    t = cs.references(ticket_flights, ["flight_id"], flights, "flight_id", "_fk")
    t_checks = cs.ticket_row_checks() + [
        ("primary_key", cs.key_count(["ticket_no", "flight_id"]) > 1),
        ("flight_fk", F.col("_fk")),
    ]
    t_rows = cs.violation_rows(t.withColumn("rules", cs.failed_rules(t_checks)), "ticket_flights",
                               {"flight_id": F.col("flight_id"), "ticket_no": F.col("ticket_no")})
    return f_rows.unionByName(t_rows).select("table_name", "rule", "flight_id", "ticket_no", "rows")


def constraint_violations_job(spark: SparkSession, base: str) -> DataFrame:
    return constraint_violations(read_table(spark, base, "flights"), read_table(spark, base, "ticket_flights"),
                                 read_table(spark, base, "airports"))


def goods_validate(goods: DataFrame) -> DataFrame:
    checks = [
        ("not_null", cs.any_null(["goods_id", "good_name", "good_price"])),
        ("name_length", cs.too_long("good_name", 63)),
        ("price_positive", F.col("good_price") <= 0),
        ("price_precision", F.col("good_price").isNotNull() & F.col("good_price").try_cast("decimal(12,2)").isNull()),
        ("primary_key", cs.key_count(["goods_id"]) > 1),
    ]
    tagged = goods.withColumn("rules", cs.failed_rules(checks))
    return (tagged.select("goods_id", F.explode("rules").alias("rule"))
            .groupBy("goods_id", "rule").agg(F.count(F.lit(1)).alias("rows")))


def goods_validate_job(spark: SparkSession, base: str) -> DataFrame:
    return goods_validate(read_table(spark, base, "goods"))


# Reference SQL (DuckDB dialect).

GOODS_VALIDATE_SQL = """WITH g AS (SELECT *, count(*) OVER (PARTITION BY goods_id) AS copies FROM goods),
r AS (SELECT goods_id, 'not_null' AS rule FROM g WHERE goods_id IS NULL OR good_name IS NULL OR good_price IS NULL
      UNION ALL SELECT goods_id, 'name_length' FROM g WHERE length(good_name) > 63
      UNION ALL SELECT goods_id, 'price_positive' FROM g WHERE good_price <= 0
      UNION ALL SELECT goods_id, 'primary_key' FROM g WHERE goods_id IS NOT NULL AND copies > 1)
SELECT goods_id, rule, count(*) AS rows FROM r GROUP BY 1, 2"""
