"""Small tables made up for the tests, odd rows included."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "en": ["the", "ing", "er", "ou", "th", "wh", "and", "st"],
    "fr": ["eau", "que", "oi", "ré", "leux", "aux", "è", "ment"],
}


def sentence(rng: random.Random, words: int, language: str = "en") -> str:
    made = ["".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(words)]
    return " ".join(made).capitalize() + "."


def edited(rng: random.Random, text: str, share: float) -> str:
    """``text`` with about ``share`` of its words changed."""
    return " ".join(word + "x" if rng.random() < share else word for word in text.split(" "))


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    """Documents with extra columns whose names the operators use inside."""
    ids = list(range(len(texts))) if ids is None else ids
    frame = spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string")
    extra = {name: F.lit("x") for name in ("node", "label", "length", "words", "_bucket", "shard", "_cuts", "n")}
    return frame.withColumns(extra)


ODD_TEXTS = [None, "", " \n\t ", "...", "a", "É", "one two three", "A b\tC\x0bd e f g h", "same text here twice over", "same text here twice over"]


def words(text: str | None, pattern: str) -> list[str]:
    return re.findall(pattern, re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))


def groups(ids: list, links: list[tuple]) -> dict:
    """Smallest id of each id's component."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label
