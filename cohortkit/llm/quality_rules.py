"""Quality filtering by weak supervision, using only DataFrame functions.

Each rule votes positive, votes negative or abstains. No labels are needed: expectation-maximisation estimates each
rule's accuracy from the agreement between rules (Dawid and Skene, 1979; Ratner et al., "Data programming", 2016). Texts
are filtered on their posterior probability of being good, so a single unreliable rule can't reject a text.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.numeric import sigmoid
from cohortkit.llm.corpus import WORD_PATTERN, text_or_empty, split_words
from cohortkit.runtime import materialize

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *("the", "of", "and", "to", "a", "in", "is", "that", "it", "for", "with", "be"),
    *("der", "die", "und", "den", "von", "zu", "das", "mit", "ist"),
    *("de", "la", "le", "et", "les", "des", "en", "un", "du", "que"),
    *("el", "y", "los", "del", "se", "las", "por", "con"),
)
MAX_RULES = 12


@dataclass(frozen=True)
class Rule:
    """A labelling rule with SQL predicates on the :func:`compute_text_stats` columns. Abstains if neither holds."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Return the rule's vote: 1 for good, -1 for bad or 0 to abstain."""
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)


RULES = (
    Rule("symbols", "n_symbols < 0.03 * n_words", "n_symbols > 0.1 * n_words"),
    Rule(
        "repeated_phrases",
        "n_repeat_words < 0.2 * n_words",
        "n_repeat_words > 0.5 * n_words",
    ),
    Rule(
        "repeated_lines",
        "n_lines >= 3 AND n_dup_lines < 0.1 * n_lines",
        "n_dup_lines > 0.3 * n_lines",
    ),
    Rule(
        "vocabulary",
        "n_distinct_words > pow(n_words, 0.85)",
        "n_distinct_words < pow(n_words, 0.7)",
    ),
    Rule(
        "word_length",
        "try_divide(word_chars, n_words) BETWEEN 3.5 AND 8",
        "try_divide(word_chars, n_words) NOT BETWEEN 3 AND 10",
    ),
    Rule("letters", "n_letters > 0.9 * word_chars", "n_letters < 0.8 * word_chars"),
    Rule("capitals", "n_capitals < 0.15 * n_letters", "n_capitals > 0.4 * n_letters"),
    Rule(
        "letterless_words",
        "n_letterless_words < 0.1 * n_words",
        "n_letterless_words > 0.2 * n_words",
    ),
    Rule("punctuation", "n_mark_runs < 0.35 * n_words", "n_mark_runs > 0.5 * n_words"),
    Rule(
        "stop_words",
        "n_stop_words > 0.1 * n_words",
        "n_words >= 50 AND n_stop_words < 0.03 * n_words",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good text, and each rule's accuracy on good and bad texts, excluding abstentions."""

    rules: Sequence[Rule]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of a good text, and each rule's positive and negative log-likelihood ratios."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def posterior(self) -> Column:
        """Return the posterior probability that a text is good, given the rules' votes on its statistics."""
        prior, pos_weights, neg_weights = self.log_odds()
        evidence = (
            F.get(F.lit([float(neg_weight), 0.0, float(pos_weight)]), rule.vote() + 1)
            for rule, pos_weight, neg_weight in zip(
                self.rules, pos_weights, neg_weights
            )
        )
        return sigmoid(sum(evidence, F.lit(prior)))


def apply_quality_rules(
    docs: DataFrame,
    *,
    rules: Sequence[Rule] = RULES,
    threshold: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return the :func:`compute_text_stats` columns plus ``base_failed``, the posterior ``quality`` and ``kept``.

    A text fails the base check if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of them
    are in repeated trigrams, so null and empty texts fail. Other texts are kept if their quality is at least
    ``threshold``. Every input row yields one output row and contributes to the fit, even with a null or duplicate ID.
    """
    stats_df = materialize(compute_text_stats(docs))
    n_words = F.col("n_words")
    scored_df = stats_df.withColumns(
        {
            "base_failed": (n_words < min_words)
            | (100 * F.col("n_repeat_words") > max_repeat_percent * n_words),
            "quality": fit_label_model(stats_df, rules).posterior(),
        }
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
    )


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the text statistics used by the rules, computed per row without a shuffle.

    ``word_chars`` counts code points in words. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those
    that duplicate an earlier line. ``n_repeat_words`` counts the words in trigrams that occur more than once.
    ``n_mark_runs`` counts runs of non-letter characters within words.
    """
    text = F.col("text")
    df = docs.select("doc_id", text_or_empty().alias("text")).select(
        "doc_id",
        split_words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        # Collapse lower-case ASCII runs to one letter, so the slow Unicode regexes scan only a fraction of the text.
        F.regexp_replace(
            text, f"[{string.ascii_lowercase}][{string.ascii_lowercase} ]*(?<! )", "a"
        ).alias("outline"),
    )
    non_letter_runs = F.regexp_extract_all(
        "outline", F.lit(r"[^\p{L}\x20\x09-\x0D]+"), 0
    )
    df = df.withColumns(
        {
            "keys": _phrase_keys(),
            "marks": non_letter_runs,
            "chars": F.length(F.array_join("words", "")),
        }
    )
    df = df.withColumns(
        {"suspects": _candidate_repeats(), "all_marks": F.array_join("marks", "")}
    )
    n_non_letters = F.length("all_marks")
    letterless_word_pattern = (
        r"(?<![^\x20\x09-\x0D])[^\p{L}\x20\x09-\x0D]++(?![^\x20\x09-\x0D])"
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.col("chars"),
        "n_symbols": n_non_letters
        - F.length(F.regexp_replace("all_marks", r"[#*$%&|<>]+", "")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(),
        "n_lines": F.size("lines"),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_letters": F.col("chars") - n_non_letters,
        "n_capitals": F.length(F.regexp_replace("outline", r"\P{Lu}+", "")),
        "n_letterless_words": F.regexp_count("outline", F.lit(letterless_word_pattern)),
        "n_mark_runs": F.size("marks"),
        "n_stop_words": F.size(F.filter("words", lambda word: word.isin(*STOP_WORDS))),
    }
    return df.select(
        "doc_id", *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def fit_label_model(
    stats_df: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    prior_accuracy: float = 0.8,
    prior_strength: float = 10.0,
) -> LabelModel:
    """Estimate rule accuracies from the votes on all texts in ``stats_df``.

    Texts are aggregated by vote pattern, so at most ``3 ** len(rules)`` rows are collected. Each accuracy is smoothed
    towards ``prior_accuracy`` with a pseudo-count of ``prior_strength`` texts. This distinguishes the good class from
    the bad class, and keeps the model stable on a corpus that contains only one of them.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"the label model takes 1 to {MAX_RULES} rules")
    vote_patterns = (
        stats_df.groupBy(*(rule.vote().alias(rule.name) for rule in rules))
        .count()
        .collect()
    )
    table = np.array(sorted(vote_patterns), float).reshape(-1, len(rules) + 1)
    pos_votes = table[:, :-1] > 0
    neg_votes = table[:, :-1] < 0
    counts = table[:, -1]

    def estimate_accuracy(weights: np.ndarray, correct: np.ndarray) -> np.ndarray:
        return (weights @ correct + prior_strength * prior_accuracy) / (
            weights @ (pos_votes | neg_votes) + prior_strength
        )

    # Initialise EM with a soft version of a standard rule filter: each negative vote halves the probability.
    p_good = 0.5 ** neg_votes.sum(axis=1)
    max_delta = 1.0
    while max_delta > 1e-7:
        model = LabelModel(
            rules,
            (counts @ p_good + 1) / (counts.sum() + 2),
            estimate_accuracy(counts * p_good, pos_votes),
            estimate_accuracy(counts * (1 - p_good), neg_votes),
        )
        prior, pos_weights, neg_weights = model.log_odds()
        prev_p_good = p_good
        p_good = 1 / (
            1 + np.exp(-prior - pos_votes @ pos_weights - neg_votes @ neg_weights)
        )
        max_delta = np.abs(p_good - prev_p_good).max(initial=0)
    return model


def _phrase_keys() -> Column:
    """Return sorted keys for the trigrams in ``words``, with a hash in the high 32 bits and the position in the low."""
    return F.expr(
        """sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)), (first, place) ->
               shiftleft(bigint(hash(first, get(words, place + 1), get(words, place + 2))), 32) | place))"""
    )


def _candidate_repeats() -> Column:
    """Return the trigrams with a duplicate hash in ``keys`` (usually few) and their positions, sorted by trigram."""
    positions_sql = """transform(
        filter(keys, (key, rank) -> shiftright(key ^ get(keys, rank - 1), 32) = 0
                                 OR shiftright(key ^ get(keys, rank + 1), 32) = 0),
        key -> int(key & 2147483647))"""
    return F.expr(
        f"sort_array(transform({positions_sql}, place -> struct(slice(words, place + 1, 3) AS phrase, place)))"
    )


def _count_repeated_words() -> Column:
    """Count the words covered by duplicate trigrams in ``suspects``, comparing words to rule out hash collisions."""
    duplicates_sql = """filter(suspects, (one, rank) ->
        one.phrase = get(suspects, rank - 1).phrase OR one.phrase = get(suspects, rank + 1).phrase)"""
    return F.expr(
        f"size(array_distinct(flatten(transform({duplicates_sql}, one -> sequence(one.place, one.place + 2)))))"
    )
