"""Synthetic text generators and a reference tokenizer for tests."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOC_SCHEMA = "doc_id long, text string"


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate random words from a vocabulary large enough that different seeds share no word sequences."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 11)))
        for _ in range(n_words)
    ]


def replace_random_words(words: list[str], seed: int, n_edits: int) -> list[str]:
    """Return a copy with ``n_edits`` randomly chosen words replaced by new ones."""
    replacements = dict(
        zip(
            random.Random(seed).sample(range(len(words)), n_edits),
            generate_words(10**6 + seed, n_edits),
        )
    )
    return [replacements.get(position, word) for position, word in enumerate(words)]


def tokenize(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    """Tokenize text, lowercasing ASCII letters only."""
    return tokenize((text or "").encode().lower().decode())


def add_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with those an operator creates."""
    return df.withColumns({name: lit("clash") for name in column_names.split()})
