"""Helpers for small document DataFrames, and edge cases that every operator must handle."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from muster.llm.corpus import DOCUMENTS
from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ÉCOLE İstanbul ΟΔΟΣ straße J\u030c 日本語 💪",
    "\ufeffnul\0 no-break\xa0space line\x1c\x0b\x0c\x85end",
    "  two  spaces ▁ marks▁▁ \r\r\n\n\ttabs   ",
    "it's <|endoftext|>, <s> and </s>. A.B,C!? <0x0A> <unk>",
    "x" * 20_000,
]
# Column names that the operators use internally.
COLLIDING_COLUMNS = "_record _edited _finding _key _spans _wide _group _lane _before row key place".split()


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 2000) -> str:
    return " ".join(f"w{int(vocab_size * rng.random() ** 3)}" for _ in range(num_words))


def documents(
    spark: SparkSession, texts: list[str | None], ids: list | None = None
) -> DataFrame:
    """Build a DataFrame with the full documents schema. ``ids`` defaults to 0, 1, 2, ..."""
    ids = range(len(texts)) if ids is None else ids
    lengths = [None if text is None else len(text) for text in texts]
    rows = [
        (doc_id, text, None, None, length)
        for doc_id, text, length in zip(ids, texts, lengths)
    ]
    return make_df(spark, rows, DOCUMENTS.schema)


def with_colliding_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with internal columns and with ``output_columns``."""
    return df.withColumns(
        {name: lit("mine") for name in [*COLLIDING_COLUMNS, *output_columns]}
    )


def assert_colliding_columns_preserved(df: DataFrame) -> None:
    assert len(set(df.columns)) == len(df.columns)
    assert set(df.select(COLLIDING_COLUMNS).first()) == {"mine"}


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()
