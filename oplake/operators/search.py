"""Full-text search over text columns: stored lexemes, matching and an inverted index.

Lexemes are the distinct stems of a text's words in ascending order: words
are maximal runs of Unicode letters, lower-cased, English stop words removed,
then stemmed (non-Latin words stay as they are). Splitting, lower-casing and
stop-word removal are built-in expressions; only the stemming of each word
runs in Python, in Arrow batches.
"""
from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from oplake.functions.stemmer import STOP_WORDS, TEXT_CONFIG, normalise_term, stem


def _stem_arrays():
    """A pandas UDF stemming every word of an array column (cached per worker).

    The stemmer module is shipped with the function by value, so workers do
    not need this package installed.
    """
    from pyspark import cloudpickle

    from oplake.functions import stemmer

    cloudpickle.register_pickle_by_value(stemmer)
    raw_stem = stem.__wrapped__

    @F.pandas_udf(ArrayType(StringType()))
    def stem_all(words: pd.Series) -> pd.Series:
        cache: dict[str, str] = {}

        def one(w):
            if w not in cache:
                cache[w] = raw_stem(w)
            return cache[w]

        return words.map(lambda ws: None if ws is None else [one(w) for w in ws])

    return stem_all


def lexemes(text: Column) -> Column:
    """Sorted distinct lexemes of a text; empty when it has none."""
    words = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\p{L}+"), 0), F.lower)
    kept = F.array_except(words, F.array(*[F.lit(w) for w in STOP_WORDS]))
    return F.array_sort(F.array_distinct(_stem_arrays()(kept)))


def with_lexemes(df: DataFrame, text_col: str, out: str = "lexemes") -> DataFrame:
    """Add the lexeme column; its metadata records the text configuration it was built with."""
    return df.withColumn(out, lexemes(F.col(text_col)).alias(out, metadata={"text_config": TEXT_CONFIG}))


def match(df: DataFrame, term: str, lexeme_col: str = "lexemes") -> DataFrame:
    """Rows whose lexemes contain the normalised term; a stop word or empty term matches nothing."""
    t = normalise_term(term)
    if t is None:
        return df.limit(0)
    return df.filter(F.array_contains(F.col(lexeme_col), t))


def postings(df: DataFrame, keys: list[str], lexeme_col: str = "lexemes") -> DataFrame:
    """One posting per (lexeme, record): the inverted index."""
    return df.select(F.explode(lexeme_col).alias("lexeme"), *keys).distinct()


def write_postings(post: DataFrame, path: str, partitions: int | None = None) -> None:
    """Store postings range-partitioned and sorted by lexeme, so a term reads few row groups.

    The range bounds are drawn on the whole posting key, so the postings of a
    very common lexeme can spread over several files instead of one task.
    """
    n = partitions or post.sparkSession.sparkContext.defaultParallelism
    cols = post.columns
    (post.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
     .write.option("parquet.block.size", 4 * 1024 * 1024).parquet(f"{path}/config={TEXT_CONFIG}"))


def search(records: DataFrame, postings_df: DataFrame, term: str, keys: list[str]) -> DataFrame:
    """Records found through the postings of the normalised term (a pushed-down equality filter)."""
    t = normalise_term(term)
    if t is None:
        return records.limit(0)
    hits = postings_df.filter(F.col("lexeme") == t).select(*keys)
    return records.join(hits, keys, "left_semi")
