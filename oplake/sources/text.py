"""Text files as runs: a transcript folder read one file per row."""
from __future__ import annotations

import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def runs_from_lines(lines: DataFrame, pattern: str = "*.txt") -> DataFrame:
    """One row per file matching a name pattern: run, file time, line count and whole text.

    ``lines`` holds (file_name, line_no, file_mtime, line); the text joins the
    lines in line order with newlines, each line exactly as stored.
    """
    regex = fnmatch.translate(pattern)
    kept = lines.filter(F.col("file_name").rlike(regex)).dropDuplicates(["file_name", "line_no"])
    return kept.groupBy(F.col("file_name").alias("run")).agg(
        F.max("file_mtime").alias("file_mtime"), F.count(F.lit(1)).alias("lines"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]),
                     "\n").alias("text"))


def read_runs(spark: SparkSession, folder: str, pattern: str = "*.txt") -> DataFrame:
    """Read each matching file of a folder as one run (its whole text, lines and file time)."""
    files = (spark.read.text(folder, wholetext=True, pathGlobFilter=pattern)
             .select(F.col("_metadata.file_name").alias("run"), F.col("_metadata.file_modification_time")
                     .alias("file_mtime"), F.col("value").alias("text")))
    return files.withColumn("lines", F.size(F.split(F.regexp_replace("text", r"\n$", ""), "\n")).cast("long"))
