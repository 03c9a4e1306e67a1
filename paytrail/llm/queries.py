"""The corpus operators over a folder of tables, with production settings.

Each function takes the session and a folder with ``documents.parquet`` (and
``benchmark.parquet`` for the leak search).  Vocabulary files are found in
the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrail.llm import alignment, chat, collocations, decontaminate, exact_copies, licenses, near_duplicates, passages, pieces, quality, shards
from paytrail.llm import token_counts, token_files
from paytrail.session import fresh_folder

PIECES, BYTE_LEVEL, END_ID = "piece_bpe_32k.model", "byte_bpe_50k.json", 2


def vocabulary(name: str) -> str:
    """The path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of its shingles that they have."""
    return decontaminate.find_leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    return pieces.round_trip_digests(documents(spark, folder), vocabulary(PIECES))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their five-word shingles."""
    return near_duplicates.near_duplicates(documents(spark, folder), percent=85)


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return token_counts.count_tokens(documents(spark, folder), vocabulary(PIECES))


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of near-equal bytes with equal texts together."""
    dealt = shards.assign_shards(documents(spark, folder), 8)
    columns = ["doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")]
    return dealt.select(*columns)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures, the base rules and the perplexity verdict of every document."""
    return quality.judge(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "nats", "word_nats"
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in the documents."""
    return licenses.find_licenses(documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that several documents share."""
    return passages.shared_passages(documents(spark, folder))


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token-id files and check every document by reading them back."""
    target = fresh_folder(spark, "token-files")
    token_files.write_token_files(documents(spark, folder), target, vocabulary(BYTE_LEVEL), END_ID)
    return token_files.token_checksums(spark, target)


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words occur together most unusually often."""
    return collocations.collocations(documents(spark, folder))


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of equal texts that it belongs to."""
    return exact_copies.exact_copies(documents(spark, folder))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of the byte-level and the SentencePiece vocabulary line up in every document."""
    return alignment.alignment_digests(documents(spark, folder), vocabulary(BYTE_LEVEL), vocabulary(PIECES))


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations with the default template and digest what reads back."""
    template = chat.Template()
    return chat.conversation_digests(chat.format_conversations(conversations, template), template)
