"""Build training shards from raw documents: quality filtering, deduplication, decontamination, mixing and sharding.

Each stage takes the Spark session, the previous stage's output and the source table directory.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortkit.llm.corpus import read_corpus_table
from cohortkit.llm.decontamination import decontaminate
from cohortkit.llm.jaccard import drop_near_duplicates
from cohortkit.llm.mixing import mix_sources, cyclic_source_weights
from cohortkit.llm.quality_classifier import fit_quality
from cohortkit.llm.queries import (
    QUALITY_THRESHOLD,
    MIX_SETTINGS,
    SHARDS,
    SOURCE_WEIGHTS,
    training_labels,
)
from cohortkit.llm.sharding import shard_by_bytes, write_shards
from cohortkit.session import build_session
from cohortkit.sources.workspace import Workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier, scoring on text alone. Keep all rows if there are no labels."""
    return fit_quality(docs, training_labels(spark, sf_dir)).keep(
        docs, QUALITY_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id.

    Documents with no words are all kept; rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item or have a null id. Null and empty texts are kept."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target share of words."""
    return mix_sources(
        docs, cyclic_source_weights(docs, SOURCE_WEIGHTS), **MIX_SETTINGS
    )


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle rows into shards of nearly equal byte size.

    Every row, including duplicates and nulls, gets a ``shard`` and ``slot``.
    """
    return shard_by_bytes(docs, SHARDS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each result as Parquet under ``output`` and reading it back.

    ``output`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    workspace = Workspace(spark, output)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.save(name, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the shard files."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="folder for the result of each stage and for the shards"
    )
    args = parser.parse_args()
    with build_session() as spark:
        sharded = run(spark, args.tables, output=args.output)
        print(
            Workspace(spark, args.output).publish(
                "shards", partial(write_shards, sharded)
            )
        )


if __name__ == "__main__":
    main()
