"""Physical layouts: monthly partitions, clustered sort order, stored subsets, checksums.

These replace a database's partitioned tables and indexes with file layouts
that Spark's scan can skip: partition folders (pruned by a filter on the
partition column) and sorted Parquet row groups (skipped by min/max
statistics of pushed-down filters).
"""
from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from oplake.functions import time as tz


def with_month(df: DataFrame, ts: str, hours: int = tz.REPORT_OFFSET_HOURS) -> DataFrame:
    return df.withColumn("month", tz.month_key(ts, hours))


def month_bounds_filter(first: str, last: str) -> Column:
    """Months ``first``..``last`` given as yyyy-MM, as a filter on the ``month`` column (yyyy_MM)."""
    return (F.col("month") >= first.replace("-", "_")) & (F.col("month") <= last.replace("-", "_"))


def write_monthly(df: DataFrame, ts: str, path: str, first: str | None = None, last: str | None = None,
                  hours: int = tz.REPORT_OFFSET_HOURS) -> DataFrame:
    """Write rows into one folder per month of ``ts`` at a fixed offset; return the rejected rows.

    Rows with a NULL instant, or outside the declared months when bounds are
    given, are not written; they are returned for the caller to report.
    """
    m = with_month(df, ts, hours)
    inside = F.col("month").isNotNull()
    if first and last:
        inside = inside & month_bounds_filter(first, last)
    inside = F.coalesce(inside, F.lit(False))
    # Range partitioning on (month, instant) spreads a large month over several
    # writers and leaves each file sorted by time, so time filters skip row groups.
    (m.filter(inside).repartitionByRange("month", ts).sortWithinPartitions("month", ts)
     .write.partitionBy("month").parquet(path))
    return m.filter(~inside)


def read_monthly(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a monthly table; the month column is read as text, never inferred as a number."""
    full = StructType(list(schema.fields) + [StructField("month", StringType())])
    return spark.read.schema(full).parquet(path)


def months_touched(lo: dt.datetime, hi: dt.datetime, hours: int = tz.REPORT_OFFSET_HOURS) -> list[str]:
    """Month keys (yyyy_MM at the offset) that the half-open range [lo, hi) overlaps."""
    shift = dt.timedelta(hours=hours)
    a = (lo.astimezone(dt.timezone.utc) + shift).replace(tzinfo=None)
    b = (hi.astimezone(dt.timezone.utc) + shift - dt.timedelta(microseconds=1)).replace(tzinfo=None)
    out, y, m = [], a.year, a.month
    while (y, m) <= (b.year, b.month):
        out.append(f"{y:04d}_{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def range_read(monthly: DataFrame, ts: str, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Rows with lo <= ts < hi, reading only the month folders the range overlaps."""
    months = months_touched(lo, hi)
    return monthly.filter(F.col("month").isin(*months)).filter(
        (F.col(ts) >= F.lit(lo)) & (F.col(ts) < F.lit(hi)))


def write_clustered(df: DataFrame, cols: list[str], path: str, partitions: int | None = None) -> None:
    """Store rows range-partitioned and sorted by a composite key (a B-tree as a file layout).

    Each file covers a narrow key range and its row groups carry min/max
    statistics, so point and range filters on a key prefix skip most of them.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
     .write.option("parquet.block.size", 8 * 1024 * 1024).parquet(path))


def write_subset(spark: SparkSession, df: DataFrame, ts: str, bound: dt.datetime, path: str) -> None:
    """Store rows with ts >= bound (a partial index as a stored subset) and record the bound."""
    df.filter(F.col(ts) >= F.lit(bound)).write.parquet(f"{path}/rows")
    spark.createDataFrame([(json.dumps({"column": ts, "bound": bound.isoformat()}),)], "meta string") \
        .write.text(f"{path}/bound")


def read_range_with_subset(spark: SparkSession, base: DataFrame, subset_path: str, ts: str,
                           bound: dt.datetime, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Rows with lo <= ts < hi from the subset when the range lies inside it, else from the base table."""
    source = spark.read.schema(base.schema).parquet(f"{subset_path}/rows") if lo >= bound else base
    return source.filter((F.col(ts) >= F.lit(lo)) & (F.col(ts) < F.lit(hi)))


def row_fingerprint(cols: list[str]) -> Column:
    """64-bit hash of a row's full contents; NULL hashes differently from every value."""
    return F.xxhash64(*[F.col(c) for c in cols], *[F.col(c).isNull() for c in cols])


def bucket_checksums(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """Per bucket (fixed hash of the key modulo n): row count and an order-independent checksum.

    The checksum sums two independent 64-bit row hashes as decimals, so it
    cannot overflow and does not depend on row order.
    """
    cols = df.columns
    fp1 = row_fingerprint(cols).cast("decimal(38,0)")
    fp2 = F.xxhash64(F.lit("second"), *[F.col(c) for c in cols], *[F.col(c).isNull() for c in cols]) \
        .cast("decimal(38,0)")
    return (df.groupBy(F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(fp1).alias("sum1"), F.sum(fp2).alias("sum2")))


def changed_buckets(before: DataFrame, after: DataFrame) -> DataFrame:
    """Buckets whose count or checksum differs between two manifests, with both counts."""
    b = before.select("bucket", F.col("rows").alias("rows_before"), F.col("sum1").alias("b1"),
                      F.col("sum2").alias("b2"))
    a = after.select("bucket", F.col("rows").alias("rows_after"), F.col("sum1").alias("a1"),
                     F.col("sum2").alias("a2"))
    j = b.join(a, "bucket", "full")
    differs = ~(F.col("rows_before").eqNullSafe(F.col("rows_after")) & F.col("b1").eqNullSafe(F.col("a1"))
                & F.col("b2").eqNullSafe(F.col("a2")))
    return j.filter(differs).select("bucket", F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
                                    F.coalesce("rows_after", F.lit(0)).alias("rows_after"))


def audit(manifest: DataFrame, current: DataFrame, key: str, buckets: int, on_error: str = "warn") -> DataFrame:
    """Compare a stored manifest with a table's current contents; fail or warn on differences."""
    diff = changed_buckets(manifest, bucket_checksums(current, key, buckets))
    if on_error == "fail":
        bad = diff.limit(1).count()
        if bad:
            raise ValueError("checksum audit: some buckets changed")
    return diff
