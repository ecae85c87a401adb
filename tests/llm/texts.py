"""Small made-up documents: odd rows, copies, edited copies and shared passages."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, source string, size string, score string, spans string, leaks string"


def sentence(r: random.Random, n: int) -> str:
    return " ".join("".join(r.choice("abcdeé") for _ in range(r.randint(2, 7))) for _ in range(n))


def documents(n: int = 60, seed: int = 1) -> list[tuple]:
    """Rows (doc_id, text, source) with nulls, empty and long texts, ties and repeats."""
    r = random.Random(seed)
    shared = sentence(r, 60)
    rows = [(i, sentence(r, r.randint(1, 120)), r.choice(["a", "b", "é", None])) for i in range(n)]
    rows += [(n + i, rows[i][1], "a") for i in range(5)]
    for i in range(8):
        words = rows[i + 10][1].split()
        words[r.randrange(len(words))] = "EDITED"
        rows.append((n + 10 + i, " ".join(words), "b"))
        rows.append((n + 30 + i, f"{sentence(r, 5)}\n{shared}\n{sentence(r, 3)}", "c"))
    rows += [(900, None, "a"), (901, "", None), (902, " \n\t", "b"), (903, "one", "b"), (904, "one", "a"),
             (905, "xy " * 3000, "b"), (906, "a" * 900, "c"), (None, "no key here", "a"), rows[3], rows[3]]
    return rows


def frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A table whose further columns clash with names that operators write."""
    return spark.createDataFrame([(*row, "x", "x", "x", "x") for row in rows], SCHEMA)
