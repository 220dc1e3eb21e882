from datetime import date

import pandas as pd
import pytest

from cohortkit.sources.delimited import (
    LATIN_1,
    read_csv,
    read_headerless_csv,
    write_csv,
)
from tests.support import assert_rows_equal


def test_read_csv_selects_and_casts_columns(spark, tmp_path):
    # The names are synthetic test data.
    lines = [
        "Member ID,Full Name,Age,Sold On,Ignored",
        "007,  Zoë,71,01JAN2019,x",
        '008,"Roe, ""J""",old,,y',
    ]
    (tmp_path / "dump.csv").write_text("\n".join(lines), encoding="latin-1")
    types = {
        "sold_on": "date",
        "member_id": "string",
        "full_name": "string",
        "age": "int",
    }
    df = read_csv(spark, str(tmp_path), types, encoding=LATIN_1)
    assert df.dtypes == list(types.items())
    assert_rows_equal(
        df, [(date(2019, 1, 1), "007", "Zoë", 71), (None, "008", 'Roe, "J"', None)]
    )


@pytest.mark.parametrize(
    ("header", "message"),
    [("Member ID,member.id", "collide"), ("Age,Zip", "lacks the columns")],
)
def test_read_csv_rejects_invalid_headers(spark, tmp_path, header, message):
    (tmp_path / "dump.csv").write_text(f"{header}\n1,2\n")
    with pytest.raises(ValueError, match=message):
        read_csv(spark, str(tmp_path), {"member_id": "string"})


def test_read_headerless_csv_selects_columns_by_position(spark, tmp_path):
    (tmp_path / "roster.csv").write_text(
        "001,p,2019-01-01, Dr A,extra\n002,p,2019-01-01,\n"
    )
    assert_rows_equal(
        read_headerless_csv(spark, str(tmp_path), {0: "id", 3: "name"}),
        [("001", "Dr A"), ("002", None)],
    )


def test_csv_round_trip_preserves_edge_case_strings(spark, frame, tmp_path):
    rows = list(
        enumerate(
            [
                " padded ",
                'a "quote", a comma',
                "back\\slash",
                "two\nlines",
                "日本",
                "NULL",
                "#",
                None,
            ]
        )
    )
    write_csv(frame(rows, "id int, text string"), str(tmp_path / "out"))
    types = {"id": "int", "text": "string"}
    assert_rows_equal(
        read_csv(spark, str(tmp_path / "out"), types, trim=False, multiline=True), rows
    )


def test_write_csv_replaces_unencodable_characters_with_question_marks(
    spark, frame, tmp_path
):
    write_csv(frame([("é日",)], "text string"), str(tmp_path / "out"), encoding=LATIN_1)
    assert_rows_equal(
        read_csv(spark, str(tmp_path / "out"), {"text": "string"}, encoding=LATIN_1),
        [("é?",)],
    )


def test_write_csv_splits_large_partition_into_sorted_files(spark, tmp_path):
    df = spark.range(300).selectExpr(
        "if(id < 290, 'large', 'small') AS team", "300 - id AS place"
    )
    write_csv(df, str(tmp_path / "out"), by=["team"], order=["place"])
    files = sorted((tmp_path / "out" / "team=large").glob("*.csv"))
    assert len(files) > 1
    assert pd.concat(map(pd.read_csv, files)).place.tolist() == list(range(11, 301))
