"""Test helpers for generating text. All prose, spam and toxic samples are synthetic."""

from __future__ import annotations

import random
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id bigint, text string"
INSULTS = ("blockhead", "nitwit", "dolt", "numbskull", "oaf")
BLANK_TEXTS = (None, "", " \t\n\r\x0b\x0c")

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "vé",
    "dor",
    "an",
    "ßi",
    "pel",
    "ño",
)


class TextGenerator:
    """Seeded text generator whose word frequencies follow Zipf's law."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        pseudowords = (
            "".join(self.random.choices(_SYLLABLES, k=self.random.randint(2, 4)))
            for _ in range(4_000)
        )
        self.vocabulary = ["the", "of", "and", "to", "in", *dict.fromkeys(pseudowords)]
        self._weights = list(
            accumulate(1 / (rank + 3) for rank in range(len(self.vocabulary)))
        )

    def words(self, num_words: int) -> list[str]:
        return self.random.choices(
            self.vocabulary, cum_weights=self._weights, k=num_words
        )

    def prose(self, num_words: int) -> str:
        separators = self.random.choices(
            [" ", ", ", ". ", ".\n"], [85, 6, 7, 2], k=num_words
        )
        return "".join(
            word + separator
            for word, separator in zip(self.words(num_words), separators)
        ).rstrip()

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split()
        for index in self.random.sample(range(len(words)), num_edits):
            words[index] = f"edit{self.random.randrange(10**6)}"
        return " ".join(words)

    def insulting(self, num_words: int) -> str:
        words = self.prose(num_words).split() + self.random.choices(
            INSULTS, k=2 + num_words // 60
        )
        return " ".join(self.random.sample(words, len(words)))

    def junk(self, num_words: int) -> str:
        """Generate low-quality text: all-caps words, repeated symbols or a keyword list."""
        words = self.words(num_words)
        return self.random.choice(
            [
                " ".join(f"{word.upper()}!!" for word in words),
                " ".join(word + self.random.choice("#$%&*") * 3 for word in words),
                " | ".join(self.random.sample(self.vocabulary[5:], num_words // 2)),
            ]
        )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus some likely to collide with operators' internal columns, unless already present."""
    common = (
        "row",
        "key",
        "size",
        "count",
        "rank",
        "bucket",
        "label",
        "words",
        "_rank",
        "_slice",
        "odd name",
    )
    return df.withColumns(
        {
            name: F.lit(f"own {name}")
            for name in (*common, *names)
            if name not in df.columns
        }
    )
