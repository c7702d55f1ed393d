"""Small made-up corpora for the tests, odd rows included."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, label int, component long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int, stems: int = 400) -> str:
    """Made-up text of ``n`` words from a vocabulary of ``stems``."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(stems)}a" for _ in range(n))


def edited(text: str, every: int, mark: str = "x") -> str:
    """The text with every so many-th word replaced."""
    return " ".join(f"{mark}{i}" if i % every == every - 1 else w for i, w in enumerate(text.split(" ")))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """(doc_id, text[, lang[, source]]) rows as a documents table with columns whose names operators use themselves."""
    full = [(r[0], r[1], r[2] if len(r) > 2 else "en", r[3] if len(r) > 3 else "a", len(r[1] or ""), 1, 7) for r in rows]
    return spark.createDataFrame(full, DOCUMENTS)


ODD = [
    (901, None), (902, ""), (903, " \t\n "), (904, "one two"), (905, "one two"), (None, "a text without an id " * 3),
    (906, "long " * 30_000), (907, prose(907, 60), None, None), (907, prose(907, 60), None, None), (908, "naïve café — ünïcode \U0001F600 words " * 4),
]
