"""Helpers for building small test corpora. All texts are synthetic, and many are intentionally malformed."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import frame

EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " \t\r\n\x0b\x0c",
        "\n\n\n",
        "one",
        "One  two",
        "a b c d",
        "a b c d e",
        "A B C D E",
        "É é É é É é",
    ],
    *[
        "no\xa0break here\x1cat\x85all",
        "🙂 再診 Осмотр \x00 🙂",
        "line\r\nline\r\nline",
        "x" * 50_000,
        "ha " * 20_000,
    ],
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def shingles_of(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = lower_words(text)
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def generate_prose(seed: int, length: int, vocabulary: int = 2000) -> list[str]:
    """Generate words that resemble natural text: mostly synthetic words mixed with a few stop words."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioulmnrs")
    words = (
        (
            rng.choice(["the", "of", "and"])
            if rng.random() < 0.2
            else f"t{rng.randrange(vocabulary)}"
        )
        for _ in range(length)
    )
    return [word.translate(digits_to_letters) for word in words]


def edited(words: Sequence[str], seed: int, num_edits: int) -> list[str]:
    rng = random.Random(seed)
    edited_words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(edited_words))
        edited_words[index : index + rng.randint(0, 1)] = [
            f"edit{rng.randrange(5)}"
        ] * rng.randint(0, 1)
    return edited_words


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return frame(spark, "doc_id long, text string", list(rows)).repartition(3)


def with_extra_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add a literal column to ``docs`` for each name, using the name as its value."""
    return docs.selectExpr("*", *[f"'{name}' AS `{name}`" for name in names])


def read_documents(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()
