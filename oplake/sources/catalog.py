"""Writing tables: store a query as a named table, append by position, append literals.

Parquet has no row-level writes, so every new state of a table is written to a
new folder and the catalog name is pointed at it. Old folders are left alone.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from oplake.session import new_work_dir


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "errorifexists") -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def save_version(spark: SparkSession, df: DataFrame, name: str, partition_by=None) -> DataFrame:
    """Write ``df`` as a new version folder of table ``name`` and read it back."""
    path = write_parquet(df, new_work_dir(spark, name), partition_by)
    return spark.read.parquet(path)


def _point(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Make a catalog name stand for the written files of a folder; an older folder is left alone."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return spark.catalog.createTable(name, path=path, source="parquet")


def create_table_as(spark: SparkSession, name: str, query: DataFrame, path: str | None = None) -> DataFrame:
    """``DROP TABLE IF EXISTS name; CREATE TABLE name AS query``, returning the table read back.

    The table is external and lives in a fresh folder. The name moves to it only once the query has been
    written, so a query that fails leaves the old table in place.
    """
    return _point(spark, name, write_parquet(query, path or new_work_dir(spark, name)))


class RuleViolation(ValueError):
    """A write was refused because rows break declared rules."""


def replace_checked(spark: SparkSession, name: str, rows: DataFrame, checks: Sequence[tuple[str, Column]],
                    drop: Sequence[str] = ()) -> DataFrame:
    """Replace a table only if no row breaks a rule; else raise ``RuleViolation``, which names the rules.

    Each check is TRUE when its rule is broken. Broken rules are counted while the rows are written, in one
    pass. Columns in ``drop`` serve the checks alone. After a refusal the name still stands for the old table.
    """
    counts = Observation()
    watched = rows.observe(counts, *[F.count_if(F.coalesce(broken, F.lit(False))).alias(rule) for rule, broken in checks])
    path = write_parquet(watched.drop(*drop), new_work_dir(spark, name))
    found = {rule: n for rule, n in counts.get.items() if n}
    if found:
        raise RuleViolation(f"{name} not replaced, rows that break rules: {found}")
    return _point(spark, name, path)


def conform(df: DataFrame, schema: StructType, strict: bool = True) -> DataFrame:
    """Match columns to ``schema`` by position and convert them to its types.

    With ``strict`` a value that cannot be converted fails the job (instead of
    becoming NULL), so a bad append or insert writes nothing.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, got {len(df.columns)}")
    cols = []
    for src, field in zip(df.columns, schema.fields):
        c = F.col(f"`{src}`")
        cast = c.cast(field.dataType)
        if strict:
            cast = F.when(c.isNotNull() & c.try_cast(field.dataType).isNull(),
                          F.raise_error(F.lit(f"cannot convert {src} to {field.dataType.simpleString()}"))
                          .cast(field.dataType)).otherwise(cast)
        cols.append(cast.alias(field.name))
    return df.select(*cols)


def insert_select(spark: SparkSession, name: str, query: DataFrame) -> DataFrame:
    """``INSERT INTO name SELECT ...``: append by position, converted to the table's types."""
    target = spark.table(name)
    conform(query, target.schema).write.insertInto(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def insert_values(spark: SparkSession, table: DataFrame, rows: list[tuple]) -> DataFrame:
    """``INSERT INTO t VALUES ...``: the table's rows plus literal rows converted to its types.

    A literal that does not fit a column type fails the whole insert.
    """
    schema = table.schema
    raw = StructType.fromDDL(", ".join(f"`{f.name}` string" for f in schema.fields))
    literal = spark.createDataFrame([tuple(None if v is None else str(v) for v in r) for r in rows], raw)
    return table.unionByName(conform(literal, schema))
