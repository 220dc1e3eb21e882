"""Corpus tables and column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, leaving the words unchanged."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in a text, as defined by :func:`split_words`."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the 20% holdout set, whose labels are not used for training. False if null."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def hash_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct rows, taking those with the smallest hash of ``key``.

    Rows well above the cutoff are filtered before the shuffle, so the final task's input doesn't grow with the table.
    """
    hash_fraction = F.xxhash64(key) / 2.0**64 + 0.5
    candidates_df = df.where(hash_fraction * df.count() <= 1.1 * limit + 100)
    return candidates_df.distinct().orderBy(hash_fraction, *df.columns).limit(limit)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a 0/1 ``label`` for up to ``max_examples`` documents, sampled by id hash.

    Null ids and labels other than 0 and 1 are dropped. Ids are deduplicated, keeping the maximum label and the
    lexicographically smallest text. Only the sampled ids are broadcast, so the corpus is not shuffled.
    """
    labels_df = labels.select("doc_id", F.col(label).cast("int").alias("label"))
    sampled_df = hash_sample(
        labels_df.where("doc_id IS NOT NULL AND label IN (0, 1)"),
        "doc_id",
        max_examples,
    )
    sampled_df = sampled_df.groupBy("doc_id").agg(F.max("label").alias("label"))
    return deduplicate_documents(
        docs.select("doc_id", "text").join(F.broadcast(sampled_df), "doc_id")
    )


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts first (nulls last). Null ids are dropped.

    Checks for duplicate ids first, to avoid shuffling text in the common case where ids are unique.
    """
    valid_df = docs.where(F.col("doc_id").isNotNull())
    if not valid_df.groupBy("doc_id").count().where("count > 1").count():
        return valid_df
    row = F.struct("*")
    first_row = F.min_by(row, F.struct(F.col("text").isNull(), "text", F.to_json(row)))
    return valid_df.groupBy("doc_id").agg(first_row.alias("row")).select("row.*")


def nest_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct and add ``temp_columns`` alongside it, avoiding name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_columns.items()),
    )


def unnest_columns(df: DataFrame, **results: Column) -> DataFrame:
    """Undo :func:`nest_columns` and add the ``results`` columns, replacing any columns with the same names."""
    passthrough_columns = [
        name for name in df.schema["row"].dataType.names if name.lower() not in results
    ]
    nested_df = df.select(
        "row",
        F.struct(*(column.alias(name) for name, column in results.items())).alias(
            "results"
        ),
    )
    return nested_df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns), "results.*"
    )
