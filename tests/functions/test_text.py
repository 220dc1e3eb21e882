import re

import pytest

from cohortkit.functions import text


def test_clean_text_trims_and_normalises_case(evaluate):
    values = [" North ", "é", "", None]
    assert evaluate(text.clean_text("x"), values) == ["NORTH", "É", "", None]
    assert evaluate(text.clean_text("x", "lower"), values) == ["north", "é", "", None]
    assert evaluate(text.clean_text("x", None), values) == ["North", "é", "", None]


def test_clean_id_preserves_leading_zeros_and_internal_spaces(evaluate):
    values = ["*007", "\t* 0*1 \r\n", "0 1", " * ", "", None]
    assert evaluate(text.clean_id("x"), values) == [
        "007",
        "01",
        "0 1",
        None,
        None,
        None,
    ]
    assert evaluate(text.clean_id("x", remove="-."), ["1-2.3-4"]) == ["1234"]
    assert evaluate(text.clean_id("x"), [12], "bigint") == ["12"]


@pytest.mark.parametrize(("start", "end"), [(0, 3), (0, -2), (1, None), (2, 1), (0, 0)])
def test_slice_text_matches_python_slicing(evaluate, start, end):
    values = ["", "a", "ab", "00123_1", "ñandú"]
    assert evaluate(text.slice_text("x", start, end), [*values, None]) == [
        *(v[start:end] for v in values),
        None,
    ]


def test_postal_code_truncates_but_zero_pad_does_not(evaluate):
    values = ["501", "12345-6789", "", None]
    assert evaluate(text.zero_pad("x", 5), values) == [
        "00501",
        "12345-6789",
        "00000",
        None,
    ]
    assert evaluate(text.postal_code("x"), values) == ["00501", "12345", "00000", None]


def test_concat_key_returns_null_if_any_part_is_null(frame):
    df = frame([(1, "a"), (2, None)], "id int, `plan.id` string")
    assert [
        row[0] for row in df.select(text.concat_key(["id", "plan.id"])).collect()
    ] == ["1_a", None]


def test_split_columns_returns_null_for_missing_parts(frame):
    df = frame([("2019-01-31",), ("2019",), (None,)], "x string")
    parts = df.select(*text.split_columns("x", "-", ["year", "month", "day"]))
    assert list(map(tuple, parts.collect())) == [
        ("2019", "01", "31"),
        ("2019", None, None),
        (None, None, None),
    ]


def test_is_present_is_never_null(evaluate):
    assert evaluate(text.is_present("x", ["", "NULL"]), ["a", "", "NULL", None]) == [
        True,
        False,
        False,
        False,
    ]


def test_folder_names_are_safe_and_unique(evaluate):
    values = ["H1", "a/b", "a b", "a_b", "", "..", "x" * 300, "x" * 301]
    names = evaluate(text.safe_folder_name("x"), values)
    assert names[0] == "H1"
    assert len(set(names)) == len(values)
    assert all(re.fullmatch(r"[\w-]{1,100}", name) for name in names)


def test_like_clean_ignores_case_and_padding(evaluate):
    assert evaluate(text.like_clean("x", "Lab%"), ["  LABORATORY ", "slab", None]) == [
        True,
        False,
        None,
    ]
