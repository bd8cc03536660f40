"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedlens.sources.tables import literal_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c\n",
    "one",
    "ONE\n",
    "two words\r\ntwo words\r\n\n\ntwo words",
    "É é İ     😀 \x00 \x1f a\x00b",
    "日本語のテキスト" * 20,
    "x" * 70_000,
    "again and " * 3000,
]


def make_random_text(n_words: int, seed: int, vocabulary: int = 5000) -> str:
    """Generate random lowercase words with a skewed frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocabulary ** rng.random()) for _ in range(n_words))
    return " ".join(map(str, word_ids)).translate(
        str.maketrans("0123456789", "etaoinshrl")
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Apply random word substitutions, insertions and deletions to the text."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            f"edit{rng.randrange(50)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def documents(
    spark: SparkSession, texts: list | dict, *extra_columns: str
) -> DataFrame:
    """Build documents keyed by list index or dict key, with extra columns to test name collisions."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return make_docs_df(spark, list(rows), *extra_columns)


def make_docs_df(
    spark: SparkSession, rows: list[tuple], *extra_columns: str
) -> DataFrame:
    docs = literal_table(spark, rows, "doc_id bigint, text string")
    return docs.withColumns({name: lit("mine") for name in extra_columns})
