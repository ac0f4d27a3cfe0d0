"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sé",
    "ba",
    "dor",
    "ni",
    "wä",
    "es",
    "po",
    "li",
    "gan",
    "u",
    "shi",
)
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f ",
    "\n\n",
    "one",
    "\0 nul\0",
    "É é no-break 日本語 🎉",
    "x" * 3000,
    "!!! ... ???",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate text with a skewed word frequency distribution, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 2, 2, 3, 3))))
        for _ in range(num_words)
    )


def mutate_words(text: str, num_edits: int, seed: int) -> str:
    """Randomly replace, delete or insert words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"new{rng.randrange(50)}"][
            : rng.randint(0, 1)
        ]
    return " ".join(words)


def numbered(texts: Iterable[str | None]) -> dict[int, str | None]:
    """Return the texts keyed by sparse, shuffled document IDs that may be negative."""
    texts = list(texts)
    ids = random.Random(len(texts)).sample(
        range(-len(texts), 3 * len(texts)), len(texts)
    )
    return {doc_id * 3_000_000_019: text for doc_id, text in zip(ids, texts)}


def create_text_df(
    spark: SparkSession, texts: Mapping[int, str | None], id_column: str = "doc_id"
) -> DataFrame:
    return spark.createDataFrame(
        list(texts.items()), f"{id_column} long, text string"
    ).coalesce(2)


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    """Collect rows into a dictionary keyed by doc_id, asserting that the IDs are unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row.pop("doc_id"): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
