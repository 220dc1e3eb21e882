import math

from pyspark.sql import functions as F

from cohortkit.sources.tables import Tables
from tests.tables import write_rows


def test_signature_changes_when_partition_file_is_rewritten_with_same_size(
    spark, tmp_path
):
    tables = Tables(spark, str(tmp_path))
    file = tmp_path / "contacts.parquet" / "day=1" / "part.parquet"
    write_rows(file, "contacts", [{"case_id": 1}])
    before = tables.signature("contacts")
    size = file.stat().st_size
    assert tables.signature("contacts") == before
    write_rows(file, "contacts", [{"case_id": 2}])
    assert file.stat().st_size == size
    assert tables.signature("contacts") != before


def test_filter_pushdown_treats_nan_as_null(spark, make_tables):
    scores = [
        {"record_id": index, "prior_score": score}
        for index, score in enumerate([0.9, math.nan, 0.1, None])
    ]
    filtered_df = Tables(spark, make_tables(member_years=scores)).where(
        "member_years", F.col("prior_score") > 0.5
    )
    assert [row.record_id for row in filtered_df.collect()] == [0]
