"""Table statistics as jobs: exact row counts, column profiles and stored bytes."""
from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, ByteType, DateType, DecimalType, DoubleType, FloatType, IntegerType, LongType,
                               MapType, ShortType, StringType, StructType, TimestampNTZType, TimestampType)

from oplake.functions import time as tz
from oplake.functions.text import size_pretty
from oplake.operators.relational import running_sum


def table_census(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Exact row count per table, repeated rows counted."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _flat_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if not isinstance(f.dataType, (StructType, ArrayType, MapType))]


def as_text(c: Column, dtype) -> Column:
    """A value rendered as text: plain decimal numbers, UTC timestamps with microseconds."""
    if isinstance(dtype, TimestampType):
        return F.date_format(tz.utc_wall(c), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(dtype, TimestampNTZType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(dtype, (DoubleType, FloatType)):
        text = c.cast("string")
        plain = F.regexp_replace(F.regexp_replace(c.cast("decimal(38,12)").cast("string"), r"0+$", ""), r"\.$", "")
        return F.when(text.rlike("[eE]"), plain).otherwise(text)
    if isinstance(dtype, BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    return c.cast("string")


def _distinct_key(c: Column, dtype) -> Column:
    """A text key with the same equality as the column: equal values, equal keys, and only those."""
    if isinstance(dtype, TimestampType):
        return F.unix_micros(c).cast("string")
    if isinstance(dtype, TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c).cast("string")
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.when(c == 0, F.lit(0.0)).otherwise(c.cast("double")).cast("string")
    return c.cast("string")


def column_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows, NULLs, exact distinct values, minimum and maximum (as text) per column.

    Counts, minima and maxima come from one plain aggregate. Distinct values
    are counted on an unpivoted (column, value) table: one shuffle of distinct
    pairs, partially combined on the map side, instead of one distinct
    aggregate per column.
    """
    cols = columns or _flat_columns(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [F.count(F.when(F.col(c).isNull(), 1)).alias(f"n{i}"),
                 F.min(F.col(c)).alias(f"lo{i}"), F.max(F.col(c)).alias(f"hi{i}")]
    rows = F.array(*[F.struct(F.lit(i).alias("_i"), F.lit(c).alias("column_name"), F.col("_rows").alias("rows"),
                              F.col(f"n{i}").alias("nulls"),
                              as_text(F.col(f"lo{i}"), types[c]).alias("min_value"),
                              as_text(F.col(f"hi{i}"), types[c]).alias("max_value"))
                     for i, c in enumerate(cols)])
    stats = df.agg(*aggs).select(F.explode(rows).alias("r")).select("r.*")
    pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("_i"), _distinct_key(F.col(c), types[c]).alias("_v"))
                                for i, c in enumerate(cols)]))
    distinct = (df.select(pairs.alias("p")).select("p.*").filter(F.col("_v").isNotNull()).distinct()
                .groupBy("_i").agg(F.count(F.lit(1)).alias("distinct_values")))
    return stats.join(distinct, "_i", "left").select(
        "column_name", "rows", "nulls", F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
        "min_value", "max_value")


def _sketch_input(c: Column, dtype) -> Column:
    """A column as a type the distinct-count sketch accepts, keeping distinct values distinct."""
    if isinstance(dtype, TimestampType):
        return F.unix_micros(c)
    if isinstance(dtype, TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
    if isinstance(dtype, (IntegerType, LongType, ShortType, ByteType)):
        return c.cast("long")
    if isinstance(dtype, StringType):
        return c
    return as_text(c, dtype)


def column_profile_approx(df: DataFrame, columns: list[str] | None = None, lg_k: int = 14) -> DataFrame:
    """Rows and NULLs exactly and an approximate distinct count per column, in one pass.

    The count comes from a HyperLogLog sketch (Spark's ``hll_sketch_agg``)
    with 2^lg_k buckets: about 0.8% standard error at lg_k 14, and exact for
    small sets, which the sketch keeps as a list of hashes until they grow.
    Sketches merge on the map side, so the job has no shuffle of the data.
    """
    cols = columns or _flat_columns(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [F.count(F.when(F.col(c).isNull(), 1)).alias(f"n{i}"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(F.col(c), types[c]), lg_k)).alias(f"d{i}")]
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"),
                              F.col(f"n{i}").alias("nulls"), F.col(f"d{i}").cast("long").alias("approx_distinct"))
                     for i, c in enumerate(cols)])
    return df.agg(*aggs).select(F.explode(rows).alias("r")).select("r.*")


PARTS = 100
SKETCH_SIZE = 4000  # ranks are wrong by less than 0.2%
TRACKED_VALUES = 10_000  # shares are wrong by less than 0.05%


def _as_number(c: Column, dtype) -> tuple[str, Column, Callable[[Column], Column]] | None:
    """Kind of quantile sketch for a type, the column as that kind, and the way back; None for texts and the like."""
    if isinstance(dtype, (DoubleType, FloatType)):
        return "double", c.cast("double"), lambda x: x
    if isinstance(dtype, TimestampType):
        return "bigint", F.unix_micros(c), F.timestamp_micros
    if isinstance(dtype, DateType):
        return "bigint", F.unix_date(c).cast("long"), lambda x: F.date_from_unix_date(x.cast("int"))
    if isinstance(dtype, DecimalType) and dtype.precision <= 18:
        ten = F.lit(Decimal(10**dtype.scale))
        return "bigint", (c * ten).cast("long"), lambda x: (x.cast("decimal(20,0)") / ten).cast(dtype)
    if isinstance(dtype, (IntegerType, LongType, ShortType, ByteType)):
        return "bigint", c.cast("long"), lambda x: x.cast(dtype)
    return None


def column_distribution(df: DataFrame, columns: list[str] | None = None, least_share: float = 0.0075) -> DataFrame:
    """The most common values of each column and the bounds that cut its values into 100 equal parts.

    Common values (kind ``common``) come with their share of all rows. They are found by a frequent-items sketch,
    which misses no value far above ``least_share`` and shows none far below it. Bounds (kind ``bound``) stand at
    positions 0 to 100; the first and last are the exact minimum and maximum. For numbers and times they come from
    quantile sketches. All these sketches are filled in one pass and merged, so no data is shuffled. Texts and other
    types have no such sketch: their distinct values are counted, sorted and summed up, exactly.

    NULL is never a value here, and a column of NULLs or an empty table gives no rows.
    """
    cols = columns or _flat_columns(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs, rows, sorted_ = [F.count(F.lit(1)).alias("_rows")], [], []
    ranks = F.array(*[F.lit(p / PARTS) for p in range(1, PARTS)])

    def row(name: str, kind: str, position: Column, value: Column, share: Column) -> Column:
        return F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("kind"), position.cast("int").alias("position"),
                        as_text(value, types[name]).alias("value"), share.cast("double").alias("share"))

    none = F.lit(None)

    def common(name: str, top: str) -> Column:
        often = F.filter(top, lambda x: x["item"].isNotNull() & (x["count"] >= least_share * F.col("_rows")))
        return F.transform(often, lambda x: row(name, "common", none, x["item"], x["count"] / F.col("_rows")))

    def bounds(name: str, cuts: Column, back: Callable[[Column], Column]) -> Column:
        return F.transform(cuts, lambda x, at: row(name, "bound", at + 1, back(x), none))

    for i, name in enumerate(cols):
        c = F.col(name)
        aggs.append(F.call_function("approx_top_k", c, F.lit(int(2 / least_share)), F.lit(TRACKED_VALUES)).alias(f"top{i}"))
        rows.append(common(name, f"top{i}"))
        number = _as_number(c, types[name])
        if not number:
            sorted_.append(name)
            continue
        kind, value, back = number
        sketch = F.call_function(f"kll_sketch_agg_{kind}", value, F.lit(SKETCH_SIZE))
        aggs += [sketch.alias(f"sketch{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
        cuts = F.call_function(f"kll_sketch_get_quantile_{kind}", F.col(f"sketch{i}"), ranks)
        rows.append(bounds(name, F.when(F.col(f"lo{i}").isNotNull(), cuts), back))
        ends = F.array(row(name, "bound", F.lit(0), F.col(f"lo{i}"), none), row(name, "bound", F.lit(PARTS), F.col(f"hi{i}"), none))
        rows.append(F.filter(ends, lambda x: x["value"].isNotNull()))
    out = df.agg(*aggs).select(F.explode(F.flatten(F.filter(F.array(*rows), lambda x: x.isNotNull()))).alias("r")).select("r.*")
    return out.unionAll(_exact_bounds(df, sorted_, types)) if sorted_ else out


def _exact_bounds(df: DataFrame, cols: list[str], types: Mapping) -> DataFrame:
    """Bounds of columns whose text sorts as their values do: the value at each hundredth of the sorted column."""
    held = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), as_text(F.col(c), types[c]).alias("value")) for c in cols]))
    counts = df.select(held.alias("h")).select("h.*").where("value IS NOT NULL").groupBy("column_name", "value").count()
    summed = running_sum(counts, [F.col("column_name"), F.col("value")], "count", "upto")
    # One row for each column of the table.
    whole = summed.groupBy("column_name").agg(F.sum("count").alias("n"), (F.max("upto") - F.sum("count")).alias("before"))
    upto, below = F.col("upto") - F.col("before"), F.col("upto") - F.col("before") - F.col("count")
    first = F.when(below == 0, 0).otherwise(F.floor(below * PARTS / F.col("n")) + 1).cast("int")
    last = F.floor(upto * PARTS / F.col("n")).cast("int")
    return (summed.join(F.broadcast(whole), "column_name").select("column_name", "value", first.alias("a"), last.alias("b"))
            .where("a <= b").select("column_name", F.lit("bound").alias("kind"), F.explode(F.sequence("a", "b")).alias("position"),
                                    "value", F.lit(None).cast("double").alias("share")))


def storage_report(spark: SparkSession, paths: Mapping[str, str], exclude: str | None = None) -> DataFrame:
    """Bytes per table from a listing of its files, plus a total, readable, largest first.

    Files are listed with the binary-file source, reading only their paths and
    lengths, never their contents.
    """
    keep = {n: p for n, p in paths.items() if not (exclude and re.search(exclude, n))}
    files = spark.createDataFrame([], "table_name string, length bigint")
    for n, p in keep.items():
        files = files.unionByName(spark.read.format("binaryFile").load(p).select(F.lit(n).alias("table_name"), "length"))
    per_table = files.groupBy("table_name").agg(F.sum("length").cast("long").alias("bytes"))
    total = per_table.agg(F.lit("total").alias("table_name"), F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"))
    out = per_table.unionByName(total)
    return out.select("table_name", "bytes", size_pretty(F.col("bytes")).alias("pretty")).orderBy(
        F.col("bytes").desc(), "table_name")
