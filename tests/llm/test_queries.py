"""Tests for the corpus reports and pipeline, using the sample tables and small tables with edge-case rows."""

import zlib
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import corpus_pipeline
from cohortkit.llm import queries, queries_sql
from cohortkit.llm.corpus import SCHEMAS, read_corpus_table
from tests.llm.texts import BLANK_TEXTS, with_conflicting_columns
from tests.support import (
    assert_rows_equal,
    to_indexed_pandas,
    load,
    collect_sorted_rows,
)


def write_corpus(corpus_dir: Path, **tables: list[tuple]) -> str:
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
    ],
    ids=["near_duplicate_groups", "repeated_passages"],
)
def test_exact_report_matches_reference_sql(spark, data_dir, query, sql):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    actual = query(spark, data_dir)
    expected = connection.sql(sql)
    assert actual.columns == expected.columns
    assert_rows_equal(actual, expected.fetchall())


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [
        (queries.toxicity_scores, "toxic", 0.9),
        (queries.quality_scores, "quality", 0.97),
    ],
)
def test_classifiers_meet_held_out_accuracy_without_label_leakage(
    spark, data_dir, tmp_path, query, label, least
):
    scored = to_indexed_pandas(query(spark, data_dir), "doc_id")
    labels = load(data_dir, "labels").set_index("doc_id")
    assert scored.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.index
    ]
    held_out_ids = labels.index[scored.held_out[labels.index]]
    assert (
        scored.predicted[held_out_ids] == labels[label][held_out_ids]
    ).mean() >= least

    labels.loc[held_out_ids] = 1 - labels.loc[held_out_ids]
    labels.reset_index().to_parquet(tmp_path / "labels.parquet")
    load(data_dir, "documents").assign(lang="xx", source="other").to_parquet(
        tmp_path / "documents.parquet"
    )
    pd.testing.assert_frame_equal(
        to_indexed_pandas(query(spark, str(tmp_path)), "doc_id"), scored
    )


def test_rule_verdicts_match_labels_for_documents_passing_base_filter(spark, data_dir):
    verdicts = to_indexed_pandas(
        queries.rule_verdicts(spark, data_dir).drop("quality"), "doc_id"
    )
    labelled = verdicts[~verdicts.base_failed].join(
        load(data_dir, "labels").set_index("doc_id"), how="inner"
    )
    assert (labelled.kept == (labelled.quality == 1)).mean() > 0.99


def test_leaks_and_licences_match_substring_search(spark, data_dir):
    texts = (
        load(data_dir, "documents").set_index("doc_id").text.str.casefold().sort_index()
    )
    items = load(data_dir, "benchmark").text.str.casefold()
    leaks = to_indexed_pandas(queries.benchmark_leaks(spark, data_dir), "doc_id")
    assert leaks.contaminated.tolist() == [
        any(item in text for item in items) for text in texts
    ]
    licences = to_indexed_pandas(queries.licence_findings(spark, data_dir), "doc_id")
    assert (
        licences.families.str.contains("MIT").tolist()
        == texts.str.contains("the mit license").tolist()
    )


def test_source_mix_and_shard_layout_cover_all_documents(spark, data_dir):
    texts = (
        load(data_dir, "documents")
        .set_index("doc_id")
        .text.sort_index()
        .str.encode("utf-8")
    )
    mix = to_indexed_pandas(queries.source_mix(spark, data_dir), "doc_id")
    assert mix["size"].tolist() == [len(text.split()) for text in texts]
    source_stats = mix.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()
    shards = to_indexed_pandas(queries.shard_layout(spark, data_dir), "doc_id")
    assert list(zip(shards["size"], shards.text_crc32)) == [
        (len(text) + 1, zlib.crc32(text)) for text in texts
    ]
    shard_sizes = shards.groupby("shard")["size"].sum()
    assert (
        len(shard_sizes) == 16
        and (shard_sizes - shard_sizes.mean()).abs().max() <= shards["size"].max()
    )


def test_shard_layout_computes_checksums_from_sharded_text(
    spark, tmp_path, monkeypatch
):
    original_shard_by_bytes = queries.shard_by_bytes

    def shard_and_replace_text(*args, **kwargs):
        return original_shard_by_bytes(*args, **kwargs).replace("read", "sharded")

    monkeypatch.setattr(queries, "shard_by_bytes", shard_and_replace_text)
    layout = queries.shard_layout(
        spark, write_corpus(tmp_path, documents=[(1, "read")])
    )
    assert_rows_equal(
        layout.select("size", "text_crc32"), [(8, zlib.crc32(b"sharded"))]
    )


def test_each_pipeline_stage_produces_expected_output(
    spark, writer, tmp_path, workspace
):
    item = writer.prose(30)
    clean = {i: writer.prose(60 + i) for i in range(120)}
    clean[0] = writer.prose(50_000)
    junk = {200 + i: writer.junk(80) for i in range(40)}
    duplicates = {300: clean[1], 301: writer.edited(clean[100], 1)}
    contaminated = {400: f"{writer.prose(50)} {item}"}
    blank = dict(enumerate(BLANK_TEXTS * 4, start=500))
    texts = clean | junk | duplicates | contaminated | blank
    rows = [
        (doc_id, text, None, ["a", "b", None][doc_id % 3], None)
        for doc_id, text in texts.items()
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[*rows, rows[5], (None, writer.prose(70), "en", "a", 1)],
        labels=[(doc_id, int(doc_id in clean), 0) for doc_id in clean | junk | blank],
        benchmark=[(1, item)],
    )
    docs, ids_by_stage = (
        with_conflicting_columns(
            read_corpus_table(spark, corpus_dir, "documents"),
            "score",
            "copies",
            "component_id",
        ),
        [],
    )
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = workspace.save(name, stage(spark, docs, corpus_dir))
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs.select("doc_id"))]
        )
    assert ids_by_stage[:3] == [
        [*sorted([*clean, 5]), *duplicates, *contaminated, None],
        [*clean, *contaminated],
        list(clean),
    ]
    assert (
        set(ids_by_stage[3]) <= set(clean)
        and max(map(ids_by_stage[3].count, clean)) == 2
    )
    assert ids_by_stage[4] == ids_by_stage[3] and docs.columns == [
        *columns,
        "shard",
        "slot",
    ]


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
