"""Small made-up corpora for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node long, text_quality string"
WORDS = ["ba", "Ké", "lo", "mi", "nu", "ra", "Su", "ti", "vo", "za", "ßo", "ex"]


def sentence(rng: random.Random, size: int) -> str:
    return " ".join("".join(rng.choices(WORDS, k=rng.randint(1, 4))) for _ in range(size))


def edited(rng: random.Random, text: str, changes: int) -> str:
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = "changed" + str(rng.randrange(10 ** 6))
    return " ".join(words)


def documents(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    """Rows with the columns of ``documents`` and two more whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, "s", None, 7, "x") for i, t in rows], SCHEMA)


#: Null, empty and blank texts, a null id, and repeated rows.
ODD = [(5000, None), (5001, ""), (5002, " \n\t"), (5003, "one two"), (5004, "one two"), (5004, "one two"), (None, "no id"), (5005, "x" * 70_000)]
