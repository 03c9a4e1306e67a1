"""Clean a text corpus in stages: quality, duplicates, shared passages, benchmark leaks, token ids.

Each stage takes ``(spark, docs, folder)`` and returns what it keeps.  Its
result is written as Parquet and read again for the next one, so a lost
executor never repeats earlier stages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrail.llm import decontaminate, near_duplicates, passages, pieces, quality, queries
from paytrail.session import fresh_folder


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the text rules or have an unusual perplexity for their language."""
    return docs.join(quality.rejected(docs), "doc_id", "left_anti")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs, near_duplicates.near_duplicates(docs))


def cut_shared_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave each long passage that several documents share only in the first of them."""
    left = passages.without_repeats(docs, passages.shared_passages(docs))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.without_leaks(docs, decontaminate.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The SentencePiece ids of each remaining document."""
    return pieces.encode_pieces(docs, queries.vocabulary(queries.PIECES))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("shared passages", cut_shared_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = queries.documents(spark, folder)
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(target := fresh_folder(spark, name.replace(" ", "-")))
        docs = spark.read.parquet(target)
    return docs
