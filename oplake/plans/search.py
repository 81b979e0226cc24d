"""Search jobs over parsed server-log records."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oplake.functions.stemmer import TEXT_CONFIG
from oplake.operators import search as se
from oplake.operators.logs import parse_server_log
from oplake.plans.logs import server_log_records
from oplake.session import new_work_dir
from oplake.sources.tables import SCHEMAS, stream_table
from oplake.streaming import core

KEYS = ["file_name", "line_no"]


def log_records_with_lexemes(spark: SparkSession, base: str) -> DataFrame:
    return se.with_lexemes(server_log_records(spark, base), "message")


def log_text_lexemes(spark: SparkSession, base: str) -> DataFrame:
    """Store the lexeme column of the log records, tagged with its text configuration."""
    path = new_work_dir(spark, f"log_lexemes_{TEXT_CONFIG}")
    log_records_with_lexemes(spark, base).select(*KEYS, "lexemes").write.parquet(path)
    return spark.read.parquet(path)


def log_text_match(spark: SparkSession, base: str, term: str = "waiting") -> DataFrame:
    return se.match(log_records_with_lexemes(spark, base), term).select(*KEYS, "server", "level")


def _build(spark, base):
    path = new_work_dir(spark, "log_postings")
    se.write_postings(se.postings(log_records_with_lexemes(spark, base), KEYS), path)
    return spark.read.parquet(path)


def log_text_index_build(spark: SparkSession, base: str) -> DataFrame:
    """Write the postings table sorted by lexeme; the postings read back."""
    return _build(spark, base).select("lexeme", *KEYS)


def log_text_index_search(spark: SparkSession, base: str, term: str = "waiting", index: str | None = None) -> DataFrame:
    """Log records that hold a term, through the index kept at ``index``, or else through a new one."""
    post = read_index(spark, index) if index else _build(spark, base)
    records = server_log_records(spark, base).select(*KEYS, "server", "level")
    return se.search(records, post, term, KEYS)


# ---------------------------------------------------------------- an index that grows with the logs

PIECE = "lexeme string, file_name string, line_no int, batch_id bigint"
FILES = "file_name string, batch_id bigint"


def follow_logs(stream: DataFrame, root: str, merge_every: int = 8) -> None:
    """Add the postings of arriving log files to the index under ``root``, until caught up.

    Each batch writes one piece, sorted by lexeme. A log file that an earlier batch has indexed is left out before
    its lexemes are computed. Every ``merge_every`` batches all pieces so far are merged into one, which readers
    use from then on in place of them. Nothing is deleted.
    """
    spark = stream.sparkSession

    def add(batch: DataFrame, batch_id: int) -> None:
        known = core.read_all(spark, f"{root}/files", FILES).where(F.col("batch_id") < batch_id).select("file_name").distinct()
        number = F.lit(batch_id).cast("long").alias("batch_id")
        lines = core.read_all(spark, core.append_batch(batch.join(known, "file_name", "left_anti").select(batch.columns),
                                                       f"{root}/lines", batch_id), SCHEMAS["server_log"])
        records = se.with_lexemes(parse_server_log(lines), "message")
        se.write_postings(se.postings(records, KEYS).select("*", number), core.attempt_path(f"{root}/pieces", batch_id))
        core.append_batch(lines.select("file_name", number).distinct(), f"{root}/files", batch_id)
        if (batch_id + 1) % merge_every == 0:
            whole = read_index(spark, root, before=batch_id).select("lexeme", *KEYS).distinct().select("*", number)
            se.write_postings(whole, core.attempt_path(f"{root}/merged", batch_id))

    core.run_until_caught_up(stream, add, f"{root}/_checkpoint")


def read_index(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The postings of an index: its latest merged piece and the pieces added since.

    A batch that was run again after a failure may have left postings twice, which changes no search.
    ``before`` looks for merged pieces of earlier batches only.
    """
    merged, pieces = (core.read_all(spark, f"{root}/{part}", PIECE) for part in ("merged", "pieces"))
    if before is not None:
        merged = merged.where(F.col("batch_id") < before)
    last = merged.agg(F.max("batch_id")).first()[0]
    last = -1 if last is None else last
    return merged.where(F.col("batch_id") == last).unionAll(pieces.where(F.col("batch_id") > last))


def log_text_index_upkeep(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Keep the word index of the server logs current as files arrive; all its postings.

    With the same ``state`` folder a next call adds only new files, and ``log_text_index_search`` reads the index there.
    """
    root = state or new_work_dir(spark, "log_index")
    follow_logs(stream_table(spark, base, "server_log"), root)
    return read_index(spark, root).select("lexeme", *KEYS).distinct()
