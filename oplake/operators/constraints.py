"""Declared table rules checked as Spark jobs.

Each check tags rows with the names of the rules they break; a load splits a
table into clean rows and quarantined rows with their reasons. Row rules are
one pass of Column expressions; key rules count rows per key with a window on
that key (groups are as small as the key's repeats); reference rules are
joins against the distinct referenced keys.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def failed_rules(checks: Sequence[tuple[str, Column]]) -> Column:
    """Array of the names of the checks that are TRUE; a NULL check passes."""
    return F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in checks]),
                    lambda x: x.isNotNull())


def any_null(cols: Sequence[str]) -> Column:
    return F.greatest(*[F.col(c).isNull() for c in cols]) if len(cols) > 1 else F.col(cols[0]).isNull()


def too_long(col: str, n: int) -> Column:
    return F.length(F.col(col)) > n


def key_count(keys: Sequence[str]) -> Column:
    """Rows sharing the key; NULL when a key part is NULL (NULLs are never equal)."""
    cnt = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return F.when(~any_null(keys), cnt)


def distinct_count(keys: Sequence[str], col: str) -> Column:
    """Distinct values of ``col`` among rows sharing the key (NULL key: NULL)."""
    cnt = F.size(F.collect_set(col).over(Window.partitionBy(*keys)))
    return F.when(~any_null(keys), cnt)


def references(df: DataFrame, cols: Sequence[str], parent: DataFrame, parent_col: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: TRUE when some non-NULL value of ``cols`` is absent from the parent key."""
    keys = parent.select(F.col(parent_col).alias("_ref")).filter(F.col("_ref").isNotNull()).distinct()
    out, missing = df, []
    for i, c in enumerate(cols):
        k = keys.withColumnRenamed("_ref", f"_ref{i}").withColumn(f"_hit{i}", F.lit(True))
        out = out.join(k, out[c] == k[f"_ref{i}"], "left").drop(f"_ref{i}")
        missing.append(F.col(c).isNotNull() & F.col(f"_hit{i}").isNull())
    flag_col = missing[0] if len(missing) == 1 else F.greatest(*missing)
    return out.withColumn(flag, flag_col).drop(*[f"_hit{i}" for i in range(len(cols))])


def violation_rows(tagged: DataFrame, table: str, key_cols: dict[str, Column]) -> DataFrame:
    """(table_name, rule, <key columns>, rows) from rows tagged with a ``rules`` array."""
    exploded = tagged.select(F.explode("rules").alias("rule"), *[c.alias(k) for k, c in key_cols.items()])
    return (exploded.groupBy("rule", *key_cols).agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("table_name", F.lit(table)))


def split_clean(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with no failed rule, and the quarantined rest with their ``rules``."""
    return (tagged.filter(F.size("rules") == 0).drop("rules"), tagged.filter(F.size("rules") > 0))


FLIGHT_STATUSES = ["On Time", "Delayed", "Departed", "Arrived", "Scheduled", "Cancelled"]
FARE_CONDITIONS = ["Economy", "Comfort", "Business"]
FLIGHT_REQUIRED = ["flight_id", "flight_no", "scheduled_departure", "scheduled_arrival", "departure_airport",
                   "arrival_airport", "status", "aircraft_code"]
TICKET_REQUIRED = ["ticket_no", "flight_id", "fare_conditions", "amount"]


def flight_row_checks() -> list[tuple[str, Column]]:
    return [
        ("not_null", any_null(FLIGHT_REQUIRED)),
        ("length", too_long("flight_no", 6) | too_long("departure_airport", 3) | too_long("arrival_airport", 3)
         | too_long("aircraft_code", 3)),
        ("status_value", ~F.col("status").isin(*FLIGHT_STATUSES)),
        ("arrival_after_departure", F.col("scheduled_arrival") <= F.col("scheduled_departure")),
        ("actual_order", F.col("actual_arrival").isNotNull()
         & (F.col("actual_departure").isNull() | (F.col("actual_departure") >= F.col("actual_arrival")))),
    ]


def ticket_row_checks() -> list[tuple[str, Column]]:
    return [
        ("not_null", any_null(TICKET_REQUIRED)),
        ("fare_value", ~F.col("fare_conditions").isin(*FARE_CONDITIONS)),
        ("amount_min", F.col("amount") < 0),
    ]
