"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "word",
    "Ünïcödé İstanbul ΣΊΣΥΦΟΣ é straße 漢字かな 🙂🙂 no\u00a0break\u2028line\x85next",
    "it's they'RE 12,345.6 <|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> \x00\x1c\x1f end!?",
    "x" * 5000,
    "again " * 3000,
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[
        (20, "write to someone@example.com today"),
        (None, "someone@example.com"),
        (None, None),
    ]
    * 2,
    (20, "another text under the same id"),
    (-(2**63), " ".join(f"word{i}" for i in range(60_000))),
]
CLASHING_COLUMNS = [
    *"result found carried original matches names ids learn row count kind start length".split(),
    *("Score", "n_words", "n_tokens", "n_entities", "toxic", "a.b c"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame coalesced to three partitions."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create edge-case documents with extra columns that collide with operator column names."""
    return documents(spark, EDGE_CASE_ROWS).withColumns(
        dict.fromkeys(CLASHING_COLUMNS, F.lit("own"))
    )


def random_words(seed: int, length: int, vocabulary: int = 5000) -> list[str]:
    """Generate ``length`` random words from a vocabulary of the given size."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def collect_by_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by ``doc_id``."""
    return {row.doc_id: row for row in df.collect()}
