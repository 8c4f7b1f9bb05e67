"""Helpers for building small synthetic test corpora."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "vé",
    "dor",
    "ni",
    "pa",
    "ßu",
    "gel",
    "o",
    "wy",
]
FUNCTION_WORDS = ["the", "of", "and", "a", "to", "in"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "é" * 70,
    "😀 \u00a0\u2028 tab\there",
    "nul\x00byte",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """block cell digest node size score spans n_tokens partition start length offset window count row kind
    position label contaminated rank vector shard license directory secrets quality_score place matches""".split()


def random_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        word + rng.choice([""] * 12 + [",", ".", ".\n"])
        for word in random_words(rng, num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return `text` with random word substitutions, deletions and insertions."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 2))
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns that collide with the operators' internal column names."""
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(
        partitions
    )
    return docs_df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
    )
