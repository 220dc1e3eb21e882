import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortkit.llm import sharding
from cohortkit.llm.sharding import shard_by_bytes, write_shards
from tests.llm.texts import BLANK_TEXTS, with_conflicting_columns
from tests.support import assert_rows_equal, physical_plan


def assert_contiguous_slots(sharded_pdf: pd.DataFrame) -> None:
    assert all(
        sorted(shard.slot) == list(range(len(shard)))
        for _, shard in sharded_pdf.groupby("shard")
    )


@pytest.fixture
def sizes(spark):
    """Return documents of varying size in small groups, plus one skewed group holding a third of the rows."""
    return spark.range(30_000).selectExpr(
        "id AS doc_id",
        "1 + pmod(hash(id), 100) AS bytes",
        "if(id % 3 = 0, -1, id DIV 10) AS family",
    )


def test_shard_boundaries_meet_tolerance_even_within_skewed_group(sizes):
    sharded = shard_by_bytes(
        sizes, 7, tolerance=0.002, size=F.col("bytes"), group=F.col("family")
    )
    assert physical_plan(sharded).count(") Exchange") == 1
    sharded_pdf = sharded.toPandas()
    shard_sizes = sharded_pdf.groupby("shard").bytes.sum()
    assert (shard_sizes.cumsum() / shard_sizes.mean()).tolist() == pytest.approx(
        range(1, 8), abs=0.002
    )
    assert sharded_pdf.groupby("family").shard.nunique().loc[
        lambda n_shards: n_shards > 1
    ].index.tolist() == [-1]
    assert_contiguous_slots(sharded_pdf)


def test_order_depends_on_seed_but_not_partition_or_slice_count(sizes, monkeypatch):
    def get_ordered_ids(docs, **kwargs):
        sharded_pdf = shard_by_bytes(docs, 4, size=F.col("bytes"), **kwargs).toPandas()
        assert_contiguous_slots(sharded_pdf)
        return sharded_pdf.sort_values(["shard", "slot"]).doc_id.tolist()

    baseline_ids = get_ordered_ids(sizes)
    monkeypatch.setattr(sharding, "SLICES_PER_TASK", 1)
    assert (
        get_ordered_ids(sizes.repartition(7))
        == baseline_ids
        != get_ordered_ids(sizes, seed=1)
    )


def test_parquet_round_trip_preserves_edge_case_rows(spark, docs_of, writer, tmp_path):
    rows = [
        *enumerate(BLANK_TEXTS),
        (None, "é"),
        (None, "b"),
        *[(5, "copy")] * 3,
        (6, writer.prose(100_000)),
    ]
    docs = with_conflicting_columns(docs_of(rows), "slot", "slice")
    write_shards(shard_by_bytes(docs, 16), str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows_equal(written.drop("shard", "slot"), docs.drop("slot").collect())
    assert written.where("shard NOT BETWEEN 0 AND 15").isEmpty()
    assert_contiguous_slots(written.toPandas())
    assert all(
        pd.read_parquet(file).slot.is_monotonic_increasing
        for file in tmp_path.rglob("*.parquet")
    )


def test_empty_input_returns_no_rows(docs_of):
    assert shard_by_bytes(docs_of({}), 4).collect() == []
