"""Builders for small test corpora. All texts are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row key size count counts draw label score identity group kept a.b".split()
)

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def generate_text(seed: int, num_words: int = 60, vocab_size: int = 5000) -> str:
    """Generate seeded random text with twelve synthetic words per line."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans(string.digits, "aenirstolm")
    tokens = [
        f"w{rng.randrange(vocab_size)}".translate(digits_to_letters)
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(tokens[n : n + 12]) + "." for n in range(0, num_words, 12)
    )


def edge_case_texts() -> list[str | None]:
    """Return null, blank, non-ASCII, repetitive and very long texts."""
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "\n",
        "one",
        "  Two words  ÉÄ 𒀀😀\x00\x1c\x85 \r\n",
        "again " * 40,
        generate_text(-1, 400_000),
    ]


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build documents from (id, text[, lang, source]) tuples and add ``CONFLICTING_COLUMNS``."""
    padded_rows = [(*row, "en", "web")[:4] if len(row) == 2 else row for row in rows]
    extra_cols = (F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return (
        table(spark, DOCUMENT_SCHEMA, padded_rows)
        .select("*", *extra_cols)
        .repartition(3)
    )


def make_numbered_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_documents(spark, list(enumerate(texts)))
