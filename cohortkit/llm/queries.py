"""Reports that run each corpus operator on a full table with production settings, returning one row per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.corpus import (
    is_held_out,
    read_corpus_table,
    text_or_empty,
    word_count,
)
from cohortkit.llm.decontamination import find_leaks
from cohortkit.llm.jaccard import jaccard_groups
from cohortkit.llm.licences import fit_licences
from cohortkit.llm.mixing import count_copies, cyclic_source_weights
from cohortkit.llm.quality_classifier import fit_quality
from cohortkit.llm.quality_rules import apply_quality_rules
from cohortkit.llm.sharding import shard_by_bytes, text_size
from cohortkit.llm.substrings import remove_repeated_passages
from cohortkit.llm.toxicity import fit_toxicity
from cohortkit.llm.urls import ALLOW, BLOCK, filter_urls
from cohortkit.runtime import materialize

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SETTINGS = {"budget": 1.5, "max_copies": 2}
SHARDS = 16
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels for the training split, excluding held-out documents."""
    return read_corpus_table(spark, data_dir, "labels").where(~is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out of training."""
    docs = _read_texts(spark, data_dir)
    return _select_predictions(
        fit_toxicity(docs, training_labels(spark, data_dir)).score(docs),
        TOXICITY_THRESHOLD,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether its label was held out of training."""
    docs = _read_texts(spark, data_dir)
    return _select_predictions(
        fit_quality(docs, training_labels(spark, data_dir)).score(docs),
        QUALITY_THRESHOLD,
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the weighted quality rules."""
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_quality_rules(_read_texts(spark, data_dir)).select(
        "doc_id", *stat_cols, "base_failed", "kept", "quality"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rule, falling back to trees trained on the rules' decisions."""
    pages_df = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages_df, URL_RULES).drop("url")


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence, confirmed families, notice count, and highest probability and similarity."""
    docs = _read_texts(spark, data_dir)
    return (
        fit_licences(docs)
        .scan(docs)
        .select(
            "doc_id",
            "licence",
            F.array_join("families", ",").alias("families"),
            F.size("notices").alias("n_notices"),
            F.array_max("notices.probability").alias("probability"),
            F.array_max("notices.similarity").alias("similarity"),
        )
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item count and highest similarity (0 if none)."""
    docs = _read_texts(spark, data_dir)
    leaks_df = find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    stats_df = leaks_df.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    report_df = (
        docs.select("doc_id")
        .join(stats_df, "doc_id", "left")
        .fillna(0, ["n_items", "similarity"])
    )
    return report_df.select(
        "doc_id", (F.col("n_items") > 0).alias("contaminated"), "n_items", "similarity"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and its number of direct matches."""
    return jaccard_groups(_read_texts(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that passage deduplication removes per document, and a hash of the remaining text."""
    deduped_df = remove_repeated_passages(_read_texts(spark, data_dir))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix, across all its copies."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sizes_df = materialize(
        docs.select("doc_id", "source", word_count(text_or_empty()).alias("size"))
    )
    copies_df = count_copies(
        sizes_df,
        cyclic_source_weights(sizes_df, SOURCE_WEIGHTS),
        size=F.col("size"),
        **MIX_SETTINGS,
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return copies_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, balancing shards by byte size and keeping identical texts adjacent."""
    sharded_df = shard_by_bytes(
        _read_texts(spark, data_dir), SHARDS, group=F.xxhash64(text_or_empty())
    )
    return sharded_df.withColumns(
        {"size": text_size(), "text_crc32": F.crc32(text_or_empty())}
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
