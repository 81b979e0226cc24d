"""Corpus jobs: each takes (spark, folder of tables) and returns a DataFrame."""
from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oplake.llm.chat_format import digests, format_turns
from oplake.llm.collocations import collocations
from oplake.llm.exact_dedup import exact_copies
from oplake.llm.main_text import fit, main_text
from oplake.llm.mixing import mixture
from oplake.llm.packing import pack
from oplake.llm.passages import shared_passages
from oplake.llm.repeat_removal import without_repeats
from oplake.llm.secret_scan import secrets
from oplake.llm.similarity_join import similar_components
from oplake.llm.source_audit import source_divergence
from oplake.llm.topk_search import nearest
from oplake.llm.toxicity import held_out, toxicity
from oplake.sources.tables import table_path

RANKS = "byte_bpe_50k.tiktoken"


def documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(table_path(base, "documents"))


def ranks_path() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles are at least 85 % alike."""
    return similar_components(documents(spark, base), words=4, percent=85)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into training sequences of up to 2,048 tokens."""
    return pack(documents(spark, base), ranks_path())


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """A mix of one and a half times the corpus, its sources weighted 5, 2 and 1 in turn."""
    return mixture(documents(spark, base), weights=(5, 2, 1), share=1.5).drop("copies")


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Which copy of each text stays, white space aside."""
    return exact_copies(documents(spark, base))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = spark.read.parquet(table_path(base, "embeddings")).selectExpr("vec_id AS id", "embedding AS vector")
    found = nearest(vectors, vectors.where("id % 50 = 0"), k=5)
    return found.withColumnRenamed("id", "vec_id")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digest of every conversation, read back from its formatted tokens."""
    return digests(format_turns(conversations, ranks_path()), ranks_path())


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in all documents, plain and encoded."""
    return secrets(documents(spark, base))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of all documents, learnt from four fifths of the labels."""
    labels = spark.read.parquet(table_path(base, "labels"))
    scored = toxicity(documents(spark, base), labels.where(~held_out(F.col("doc_id"))))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def texts_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of all documents without strings of 200 bytes that occur twice."""
    return without_repeats(documents(spark, base), least=200).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages of 50 words or more that documents share, small changes aside."""
    return shared_passages(documents(spark, base))


def page_texts(spark: SparkSession, base: str, labelled: DataFrame) -> DataFrame:
    """The main text of all web pages, by a model trained on labelled ones."""
    return main_text(spark.read.parquet(table_path(base, "pages")), fit(labelled))


def source_audit(spark: SparkSession, base: str) -> DataFrame:
    """How far the words of each source differ from those of other sources and of its language."""
    return source_divergence(documents(spark, base), least_docs=30, top=50)


def phrases(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations(documents(spark, base), least=30, top=2000)
