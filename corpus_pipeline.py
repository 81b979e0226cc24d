"""Corpus preparation: from raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and returns them with the same columns. ``run``
writes every stage's result to the shared work folder and starts the next one from there.

A doc_id may be missing or delivered twice, so stages decide for each row by its place in the files it
is read from. Texts are not sorted or moved for that. Null texts count as empty, an empty table gives an
empty result, and further columns, whatever their names, stay as they are.
"""
from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from oplake.llm.exact_dedup import exact_copies
from oplake.llm.frames import stored
from oplake.llm.mixing import mixture
from oplake.llm.packing import pack
from oplake.llm.queries import documents, ranks_path
from oplake.llm.similarity_join import similar_components
from oplake.llm.toxicity import toxicity
from oplake.sources.tables import table_path

ROWS_OF_A_FILE = 1 << 36


def _placed(docs: DataFrame) -> DataFrame:
    """Every document as one struct, with a unique ``row`` number from its file and its place there."""
    place = [F.struct("*").alias("document"), "_metadata.file_path", "_metadata.row_index"]
    try:
        found = docs.select(*place)
    except AnalysisException:  # not read from files yet
        found = stored(docs, "documents").select(*place)
    # One row for each file. It is stored so that its size is known when the join is planned.
    files = stored(found.select("file_path").distinct()
                   .withColumn("file", F.row_number().over(Window.orderBy("file_path"))), "files")
    row = F.col("file") * F.lit(ROWS_OF_A_FILE) + F.col("row_index")
    return found.join(files, "file_path").select(row.alias("row"), "document")


def _texts(placed: DataFrame, *columns: str) -> DataFrame:
    """The documents as operators take them, with the row number for their doc_id."""
    return placed.select(F.col("row").alias("doc_id"), *[F.col(f"document.{c}") for c in ("text", *columns)])


def _without(placed: DataFrame, rows: DataFrame) -> DataFrame:
    """All documents but those whose row number is a doc_id in ``rows``.

    The rows to leave out are stored first: while they are few, Spark sends them to the texts, not the
    texts to them.
    """
    gone = stored(rows.select(F.col("doc_id").alias("row")), "left_out")
    return placed.join(gone, "row", "left_anti").select("document.*")


def _others(placed: DataFrame, groups: DataFrame, group: str) -> DataFrame:
    """Of each group all rows but the one with the smallest doc_id; groups of one have none."""
    order = F.struct(F.col("_id").isNull(), "_id", "doc_id")
    ids = placed.select(F.col("row").alias("doc_id"), F.col("document.doc_id").alias("_id"))
    members = stored(groups.select("doc_id", F.col(group).alias("_group")).join(ids, "doc_id"), "groups")
    first = members.groupBy("_group").agg(F.min(order).alias("_first"), F.count("*").alias("_size")).where("_size > 1")
    return members.join(first, "_group").where(F.col("doc_id") != F.col("_first.doc_id"))


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that do not score as toxic."""
    placed = _placed(docs)
    labels = spark.read.parquet(table_path(base, "labels"))
    scored = toxicity(placed.select("row", "document.doc_id", "document.text"), labels, key="row")
    return _without(placed, scored.where("predicted = 1"))


def drop_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each set of equal texts: that with the smallest doc_id."""
    placed = _placed(docs)
    copies = exact_copies(_texts(placed)).where("group_size > 1")
    return _without(placed, _others(placed, copies, "keep_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near-duplicates: five-word shingles, similarity 0.8 or more."""
    placed = _placed(docs)
    groups = similar_components(_texts(placed), words=5, percent=80)
    return _without(placed, _others(placed, groups, "component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or twice."""
    placed = _placed(docs)
    taken = mixture(_texts(placed, "source"), weights=(5, 2, 1), share=1.5).where("copies > 0").select(
        F.col("doc_id").alias("row"), F.sequence(F.lit(1), F.col("copies").cast("int")).alias("copies"))
    return placed.join(taken, "row").select("document", F.explode("copies")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Sequences of up to 2,048 tokens, as the place of every document's pieces in them."""
    return pack(docs, ranks_path(), length=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
