"""Small documents, odd ones included, that the corpus tests share."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# A made-up credential, for tests only.
FAKE_TOKEN = "f0ddae3b09ae356cbefecdd3232fa5489bb400d6"


def prose(seed: int, n: int, parts: str = "th er on an re he in ed nd ha at en") -> str:
    draw = random.Random(seed)
    syllables = parts.split()
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(n))


def odd_rows() -> list[tuple]:
    """Null, empty and very long texts, repeated rows, null ids and sources (all made up)."""
    texts = [
        None, "", "   \n\t ", "one", "a b a b a b a", "x\n\nx\nx \ny\ny",
        prose(1, 60), prose(1, 60), prose(2, 30_000), "spam spam spam " * 40,
        "été \U0001F600 " + prose(3, 55) + " # $ % & | < > *",
        "Released under the MIT License. " + prose(4, 70) + " CC BY-NC 4.0, cc by nc cc by nc",
        f'{prose(5, 60)} \U0001F600 token = "{FAKE_TOKEN}" and PassWord:short secret=abcdefghijklm',
        "AKIA" + "ABCD1234" * 3 + " " + prose(6, 52) + " AKIAAKIA12 api-key: api_key: abcd12345678",
        "line\n" * 50 + prose(7, 60)]
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, len(t) if t else None)
            for i, t in enumerate(texts)]
    return rows + [rows[11], rows[11], (None, prose(8, 80), None, None, None),
                   (3, "another text with the id of an earlier row", None, "s1", None)]


def frame(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    return spark.createDataFrame(odd_rows() if rows is None else rows, SCHEMA)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """``docs`` with extra columns named like those that the operators add or use inside."""
    from pyspark.sql import functions as F
    return docs.withColumns({c: F.lit("x") for c in (
        "host", "row", "w", "kept", "secrets", "n_words", "gram", "pos", "label", "rate",
        "score", "key", "clean", "tokens", "class_id")})
