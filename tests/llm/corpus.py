"""Synthetic text data for testing the corpus operators."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import data_dir

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Null, empty, whitespace-only, non-alphabetic, non-BMP, and very long texts with and without spaces.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "12 34 !!",
    "\U0001f600   é",
    "ab " * 150_000,
    "x" * 70_000,
]


def generate_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate text by sampling words uniformly from a synthetic vocabulary."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"e{rng.randrange(10**9)}"
    return " ".join(words)


def given(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(Path(data_dir(scale)) / f"{name}.parquet").to_pylist()
