"""Running micro-batch jobs with exactly-once results on plain Parquet folders.

Every batch appends its output to a fresh folder (``attempt=<id>``) and never
overwrites or deletes. Results are read with a key-based rule that makes a
replayed batch harmless: rows are either deduplicated by their natural key
(a change's (source, seq), a transfer's txn_id) or merged with ``max``, which
is idempotent. Spark's checkpoint records which batches finished, so a
restart resumes after the last one.
"""
from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def attempt_path(root: str, batch_id: int | None = None) -> str:
    part = f"batch={batch_id:012d}/" if batch_id is not None else ""
    return f"{root}/{part}attempt={uuid.uuid4().hex}"


def append_batch(df: DataFrame, root: str, batch_id: int | None = None) -> str:
    path = attempt_path(root, batch_id)
    df.write.parquet(path)
    return path


def read_all(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Everything appended under ``root`` (empty when nothing was written yet)."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{root}/attempt=_empty")
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(root)


def read_batch(spark: SparkSession, root: str, batch_id: int, schema: str) -> DataFrame:
    """The rows one batch appended (any of its attempts; callers deduplicate by key)."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(
        f"{root}/batch={batch_id:012d}")


class BatchTracker:
    """Remembers the highest batch id a ``foreachBatch`` function has finished (on the driver)."""

    def __init__(self) -> None:
        self.last: int | None = None

    def done(self, batch_id: int) -> None:
        self.last = batch_id if self.last is None else max(self.last, batch_id)


def last_finished(spark: SparkSession, checkpoint: str) -> int | None:
    """The latest batch that a checkpoint records as finished, by this run or an earlier one."""
    commits = spark.read.text(f"{checkpoint}/commits").select(F.expr("try_cast(_metadata.file_name AS bigint)").alias("n"))
    return commits.agg(F.max("n")).first()[0]


def kept(frame: DataFrame, path: str) -> DataFrame:
    """A table as the first run of a stream wrote it; later runs read what is there."""
    spark = frame.sparkSession
    frame.write.mode("ignore").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def start_until_caught_up(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                          output_mode: str = "append"):
    """Start processing everything available now in micro-batches; the query stops when caught up."""
    return (stream.writeStream.foreachBatch(process).outputMode(output_mode)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def run_until_caught_up(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                        output_mode: str = "append") -> None:
    """Process everything available now in micro-batches, then stop; resumable from ``checkpoint``."""
    start_until_caught_up(stream, process, checkpoint, output_mode).awaitTermination()


def latest_by_batch(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row written by the highest batch id (for update-mode outputs)."""
    cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("_r"))
            .select(*keys, "_r.*"))
