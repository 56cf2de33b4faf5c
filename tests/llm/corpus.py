"""Synthetic documents for the corpus tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.results import create_df

# Names that the operators use for their output and temporary columns.
COLLIDING_COLUMN_NAMES = """
    _hash _length _salt _sieve_word _start a b bucket component hash host kept key message n_words node offset
    place position row score sequence_id size spans start words
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two  words\n",
    "naïve café Ελληνικά 日本語 🙂🙂 é İ \x00 \x1c   ▁x",
    "<s> <|endoftext|> it's <|startoftext|>x 12345 <0x0A>",
]


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of `num_words` random alphabetic words."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "etaoinshrd")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(num_words)
    )


def create_documents_df(
    spark: SparkSession, records, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame from `records`, with extra columns to expose name collisions."""
    extra_columns = dict.fromkeys(COLLIDING_COLUMN_NAMES, F.lit("extra"))
    return create_df(spark, records, schema).repartition(3).withColumns(extra_columns)
