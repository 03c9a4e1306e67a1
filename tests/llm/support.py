"""Small tables for the corpus operators.  All texts are made up for the tests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, texts: list[str | None], first: int = 0) -> DataFrame:
    rows = [(first + i, t, "en", "made-up", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "word",
    "two words",
    "two words",
    "  leading and   inner    runs of blanks  ",
    "line one\nline two\r\n\ttabbed\x0b\x0c end",
    "été über naïve straße 中文字符 😀😀   hard blank",
    "</s> <s> <|endoftext|> <0x0A> ▁▁ literal ▁signs",
    "don't can't we'll 'quoted' a.b,c;d 1,234.50",
    "x" * 5000,
    "long text " * 3000,
]
