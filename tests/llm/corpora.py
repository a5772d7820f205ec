"""Synthetic texts and tables for testing the corpus operators."""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TEXT_SCHEMA = "doc_id long, text string"

# Empty, blank, repetitive and multi-byte texts, and separators other than ASCII whitespace.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "one",
    "a\x00b \x00",
    "a b c\x85d\x1ce",
    "É é İ 🌍 ß",
    "la " * 200,
    "x" * 700,
    "é🌍" * 90,
    "a b c d e a b c d e f\nsame line\n\nsame line\r\nsame line\n \n \n# $5 <b>",
]

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = """key_id key_hash size count start anchor runs repeats node cluster group words kept
    label draw range share block slot shard host parts payload n_hit toxicity lang_pred _key0
    a.b""".split()


def generate_text(
    rng: Random, num_words: int, syllables: str = "ka lo mi ne su ta ri po"
) -> str:
    """Generate a text of random words with one to four syllables each."""
    pool = syllables.split()
    return " ".join(
        "".join(rng.choices(pool, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with random tokens."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with an operator's intermediate or output columns."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))
