"""Allow or block pages by URL, using only DataFrame functions.

Curated rules take precedence. URLs that match no rule are classified by gradient-boosted trees on lexical features
(after Ma et al., "Beyond blacklists", 2009), trained on supplied labels or, by default, on the rule verdicts.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.boosting import BoostedTrees, Booster
from cohortkit.llm.corpus import hash_sample, unnest_columns, nest_columns
from cohortkit.operators.joins import LookupTable
from cohortkit.runtime import materialize

ALLOW, BLOCK = "allow", "block"
MIN_SUFFIX_URLS = 20

# The last label of the host, its last two labels, and the file extension of the path.
_SUFFIXES = {
    "top_domain": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "extension": r"lower(regexp_extract(path, '\\.(\\w{1,8})\\z'))",
}


@dataclass(frozen=True)
class UrlModel:
    """Gradient-boosted trees over lexical URL features and per-suffix block rates."""

    suffix_rates: Mapping[str, LookupTable]
    block_rate: float
    trees: BoostedTrees

    def score(self, urls_df: DataFrame) -> DataFrame:
        """Add ``block_score``, the predicted block probability. Requires ``url``, ``host`` and ``path`` columns."""
        features_df = _add_features(urls_df, self.suffix_rates, self.block_rate)
        return features_df.select(
            *urls_df.columns, self.trees.probability().alias("block_score")
        )


def filter_urls(
    pages: DataFrame, rules: Mapping[str, str], *, model: UrlModel | None = None
) -> DataFrame:
    """Classify each row's ``url``, adding ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` columns.

    ``rules`` maps a host and path prefix, such as ``example.org/es/``, to ``allow`` or ``block``. A rule matches that
    prefix on its host and all subdomains. The longest matching rule applies, with ties broken by insertion order. If
    no rule matches, a URL is blocked when ``model`` scores it above 0.5. By default, the model is fitted on the URLs
    that match a rule.

    Every row is classified, including duplicates. A URL that is null or has no ``://`` gets an empty host and path.
    """
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule must say {ALLOW} or {BLOCK}")
    urls_df = _parse_urls(nest_columns(pages, url=F.col("url"))).withColumn(
        "rule", _longest_matching_rule(rules)
    )
    block_rules = [rule for rule, verdict in rules.items() if verdict == BLOCK]
    urls_df = urls_df.withColumn(
        "blocked", F.when(F.col("rule").isNotNull(), F.col("rule").isin(block_rules))
    )
    scored_df = (model or fit_url_model(urls_df)).score(urls_df)
    verdict = F.when(
        F.coalesce("blocked", F.col("block_score") > 0.5), BLOCK
    ).otherwise(ALLOW)
    url_columns = {name: F.col(name) for name in ("host", "path", "rule")}
    return unnest_columns(
        scored_df, **url_columns, verdict=verdict, block_score=F.col("block_score")
    )


def fit_url_model(
    labelled_df: DataFrame, *, max_examples: int = 50_000, booster: Booster = Booster()
) -> UrlModel:
    """Fit a model on the ``url`` and ``blocked`` columns, ignoring rows where ``blocked`` is null.

    Suffix statistics use all distinct examples. The trees are trained on at most ``max_examples`` of them, sampled by
    URL hash. A suffix needs at least :data:`MIN_SUFFIX_URLS` examples, to guard against target leakage.
    """
    valid_df = labelled_df.select(
        "url", F.col("blocked").cast("int").alias("blocked")
    ).dropna(subset="blocked")
    examples_df = _parse_urls(materialize(valid_df.distinct()))
    block_rate = examples_df.agg(F.avg("blocked")).first()[0] or 0.0
    suffix_rates = {}
    for name, suffix_expr in _SUFFIXES.items():
        rates_df = examples_df.groupBy(F.expr(suffix_expr).alias(name)).agg(
            F.avg("blocked").alias(f"{name}_rate"), F.count("*").alias("urls")
        )
        suffix_rates[name] = LookupTable(
            rates_df.where(F.col("urls") >= MIN_SUFFIX_URLS).drop("urls"), name
        )
    sample_df = hash_sample(examples_df, "url", max_examples).repartition("url")
    feature_names = [*lexical_features(), *(f"{name}_rate" for name in _SUFFIXES)]
    trees = booster.fit(
        _add_features(sample_df, suffix_rates, block_rate), feature_names, "blocked"
    )
    return UrlModel(suffix_rates, block_rate, trees)


def lexical_features() -> dict[str, Column]:
    """Return numeric lexical feature expressions over the ``url``, ``host`` and ``path`` columns."""
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    query = F.regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1)
    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": F.regexp_count(host, F.lit(r"[^.]+")),
        "path_depth": F.regexp_count(path, F.lit(r"[^/]+")),
        "host_hyphens": F.regexp_count(host, F.lit("-")),
        "host_digit_ratio": _digit_ratio(host),
        "url_digit_ratio": _digit_ratio(url),
        "host_entropy": _entropy(host),
        "url_entropy": _entropy(url),
        "parameters": F.regexp_count(query, F.lit(r"[^&;]+")),
        "query_length": F.length(query),
    }


def _parse_urls(urls_df: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group_index)
        for group_index in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return urls_df.withColumns({"url": url, "host": host, "path": path})


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    def match_rule(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        host_matches = (F.col("host") == host.lower()) | F.col("host").endswith(
            f".{host.lower()}"
        )
        return F.when(host_matches & F.col("path").startswith(slash + path), rule)

    return F.coalesce(
        *map(match_rule, sorted(rules, key=len, reverse=True)),
        F.lit(None).cast("string"),
    )


def _add_features(
    urls_df: DataFrame, suffix_rates: Mapping[str, LookupTable], block_rate: float
) -> DataFrame:
    for name, lookup in suffix_rates.items():
        urls_df = lookup.join(urls_df.withColumn(name, F.expr(_SUFFIXES[name]))).fillna(
            {f"{name}_rate": block_rate}
        )
    return urls_df.withColumns(lexical_features())


def _digit_ratio(text: Column) -> Column:
    return F.length(F.regexp_replace(text, "[^0-9]+", "")) / F.greatest(
        F.length(text), F.lit(1)
    )


def _entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy, in bits."""
    length = F.greatest(F.length(text), F.lit(1))
    characters = F.array_distinct(F.split(text, ""))
    probabilities = F.transform(
        characters, lambda character: 1 - F.length(F.replace(text, character)) / length
    )
    return F.aggregate(
        probabilities,
        F.lit(0.0),
        lambda acc, p: acc - F.coalesce(p * F.log2(p), F.lit(0.0)),
    )
