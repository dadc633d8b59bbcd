"""Helpers for generating small synthetic text corpora."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from haulkpi.llm.columns import WORD_PATTERN
from tests.llm.frames import frame

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui rö su ta ve wi xo zu".split()
VOCABULARY = [a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in _SYLLABLES]


def prose(seed: int, num_words: int, vocabulary: list[str] = VOCABULARY) -> str:
    return " ".join(random.Random(seed).choices(vocabulary, k=num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = rng.choice(VOCABULARY)
    return " ".join(words)


def split(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return frame(spark, list(enumerate(texts)), "doc_id bigint, text string")
