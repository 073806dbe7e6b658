"""Small document tables with the rows that pipelines trip over."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

#: Columns that operators add or use inside; the input may have them already.
CLASHING = ("tokens", "offsets", "quality", "fingerprint", "secrets", "size", "shard", "slot", "epoch", "domain", "removed",
            "first_seen_in", "licences", "licence_sentences", "run", "mark", "at", "bucket", "node", "root", "decoded")


def invented_text(seed: int, words: int = 120) -> str:
    """Made-up prose for the tests."""
    draw = random.Random(seed)
    parts = ["ka", "lo", "mi", "ren", "sta", "tu", "vel", "dor", "an", "is"]
    text = ["".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(words)]
    return " ".join(w + ("." if draw.random() < 0.12 else "") for w in text) + "."


def odd_rows() -> list[tuple]:
    """Rows with nulls, empty and long texts, ties and repeats (all text is made up)."""
    same = invented_text(1)
    long = " ".join(invented_text(k, 2_000) for k in range(20))
    return [
        (1, same, "en", "a", 10), (1, same, "en", "a", 10), (2, same, "de", "a", None), (None, same, None, None, None),
        (None, None, None, None, None), (3, None, "en", "b", 0), (4, "", "en", "b", 0), (5, "", None, "b", 0), (6, " \n\t\n ", "en", "b", 5),
        (7, long, "en", "c", len(long)), (7, invented_text(2), "fr", "c", 1), (8, "漢字 и слова 😀\u0000 it's", "en", "d", 3), (9, "a", "en", "a", 1),
        (10, "x" * 5_000, "en", "a", 1), (-5, invented_text(3), "", "", 1),
    ]


def documents(spark: SparkSession, rows: list[tuple] | None = None, clashing: bool = False) -> DataFrame:
    """``rows`` (by default the odd ones) in the layout of the documents table."""
    found = spark.createDataFrame(odd_rows() if rows is None else rows, SCHEMA)
    return found.selectExpr("*", *[f"'own' as {c}" for c in CLASHING]) if clashing else found


def texts(spark: SparkSession, values: list[str | None]) -> DataFrame:
    """A document for each text, with ids from 0."""
    return documents(spark, [(k, t, "en", "a", None) for k, t in enumerate(values)])
