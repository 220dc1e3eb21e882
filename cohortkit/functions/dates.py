"""Reporting periods and the date formats of the source systems."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.functions.columns import ColumnOrName, as_column, quoted

# The two date formats used by the feeds (01JAN2019 and 2019-01-01), and the sentinel date for "never".
COMPACT_FORMAT = "ddMMMyyyy"
ISO_FORMAT = "yyyy-MM-dd"
SENTINEL_DATE = "1970-01-01"

_FORMAT_REGEXES = {
    COMPACT_FORMAT: r"\A\d{2}[A-Za-z]{3}(?!0000)\d{4}\z",
    ISO_FORMAT: r"\A(?!0000)\d{4}-\d{2}-\d{2}\z",
}


@dataclass(frozen=True)
class Period:
    """A date range, inclusive at both ends."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(f"period {self} ends before it starts")

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    @classmethod
    def month(cls, year: int, month: int) -> Period:
        """Return the period for a calendar month."""
        return cls(
            date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1])
        )

    @classmethod
    def year(cls, year: int) -> Period:
        """Return the period for a calendar year."""
        return cls(date(year, 1, 1), date(year, 12, 31))

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a period such as ``2020``, ``2020-06`` or ``2020-01-01..2020-06-30``."""
        if ".." in text:
            return cls(*map(date.fromisoformat, text.split("..")))
        year, _, month = text.partition("-")
        return cls.month(int(year), int(month)) if month else cls.year(int(year))

    def contains(self, column: ColumnOrName) -> Column:
        """Check whether a date or timestamp falls within the period. Supports predicate pushdown."""
        value = as_column(column)
        return (value >= F.lit(self.first)) & (
            value < F.lit(self.last + timedelta(days=1))
        )

    def covered_by(self, start: ColumnOrName, end: ColumnOrName) -> Column:
        """Check whether a validity interval covers the entire period."""
        return (as_column(start) <= F.lit(self.first)) & (
            as_column(end) >= F.lit(self.last)
        )

    def count_days(self, date_column: str, where: str | None = None) -> Column:
        """Aggregate: count the distinct dates within the period, over rows whose ``where`` column is true.

        Uses a bitmap with one bit per day. Unlike ``count_distinct``, this neither expands rows nor adds a shuffle,
        no matter how many of these counts are in the same aggregation.
        """
        offset = f"datediff({quoted(date_column)}, DATE '{self.first}')"
        condition = f"{quoted(date_column)} <= DATE '{self.last}' AND {quoted(where) if where else 'true'}"
        bit_counts = (
            f"bit_count(bit_or(if({condition} AND {offset} >> 6 = {word_index}, 1L << ({offset} & 63), 0L)))"
            for word_index in range((self.last - self.first).days // 64 + 1)
        )
        return F.expr(f"bigint(coalesce({' + '.join(bit_counts)}, 0))")


def parse_date(column: ColumnOrName) -> Column:
    """Parse ``01JAN2019`` (case-insensitive) or ``2019-01-01``. Other formats and invalid dates return null."""
    text = F.trim(as_column(column))
    return F.coalesce(
        *(
            F.when(text.rlike(regex), F.try_to_date(text, pattern))
            for pattern, regex in _FORMAT_REGEXES.items()
        )
    )


def format_date(column: ColumnOrName, pattern: str = ISO_FORMAT) -> Column:
    """Format a date, or the date part of a timestamp, with uppercase month names."""
    text = F.date_format(as_column(column).cast("date"), pattern)
    return F.upper(text) if "MMM" in pattern else text
