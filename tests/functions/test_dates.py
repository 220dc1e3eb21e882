from datetime import date, datetime, timedelta

import pytest

from cohortkit.functions.dates import COMPACT_FORMAT, Period, format_date, parse_date


def test_parse_date_accepts_both_formats_case_insensitively(evaluate):
    values = ["01JAN2019", " 29feb2020 ", "2019-12-31", "31DEC9999", "10Oct1582"]
    expected = [
        date(2019, 1, 1),
        date(2020, 2, 29),
        date(2019, 12, 31),
        date(9999, 12, 31),
        date(1582, 10, 10),
    ]
    assert evaluate(parse_date("x"), values) == expected


def test_parse_date_returns_null_for_invalid_input(evaluate):
    # Synthetic inputs: invalid calendar dates and malformed variants of the two formats.
    values = [
        "29FEB2019",
        "2019-02-30",
        "2019-13-01",
        "00JAN2019",
        "01XYZ2019",
        "01ANF2019",
        "1JAN2019",
        "2019-1-1",
        "2019-01-01 10:00",
        "2019-01-01\n",
        "01JAN0000",
        "2019",
        "today",
        "",
        None,
    ]
    assert evaluate(parse_date("x"), values) == [None] * len(values)


def test_format_and_parse_date_round_trip(evaluate):
    days = [date(2019, month, 2 * month) for month in range(1, 13)]
    assert evaluate(format_date("x", COMPACT_FORMAT), days[:1], "date") == ["02JAN2019"]
    assert evaluate(parse_date(format_date("x", COMPACT_FORMAT)), days, "date") == days
    assert evaluate(
        format_date("x"), [datetime(2020, 6, 30, 23, 59), None], "timestamp_ntz"
    ) == ["2020-06-30", None]


def test_period_includes_entire_last_day(evaluate):
    values = [
        datetime(2020, 5, 31, 23, 59),
        datetime(2020, 6, 1),
        datetime(2020, 6, 30, 23, 59),
        datetime(2020, 7, 1),
    ]
    assert evaluate(Period.month(2020, 6).contains("x"), values, "timestamp_ntz") == [
        False,
        True,
        True,
        False,
    ]


def test_covered_by_requires_span_to_cover_entire_period(frame):
    spans = [
        (1, date(2020, 6, 30)),
        (2, date(9999, 12, 31)),
        (1, date(2020, 6, 29)),
        (1, None),
    ]
    df = frame(
        [(date(2020, 6, day), end) for day, end in spans], "start date, end date"
    )
    covered = df.select(Period.month(2020, 6).covered_by("start", "end"))
    assert [row[0] for row in covered.collect()] == [True, False, False, None]


def test_count_days_counts_distinct_days_within_period(frame):
    year = Period.year(2020)
    days = [year.first + timedelta(days=offset) for offset in range(-70, 384)]
    rows = [(day, day.day == 1 or None) for day in days * 2] + [(None, True)]
    df = frame(rows, "day date, is_first boolean")
    assert df.agg(
        year.count_days("day"), year.count_days("day", "is_first")
    ).first() == (366, 12)
    assert df.limit(0).agg(year.count_days("day")).first() == (0,)


def test_period_parses_years_months_and_ranges():
    assert Period.parse("2020") == Period(date(2020, 1, 1), date(2020, 12, 31))
    assert Period.parse("2020-02") == Period.parse("2020-02-01..2020-02-29")
    with pytest.raises(ValueError, match="ends before it starts"):
        Period.parse("2020-02-01..2020-01-01")
