"""Helpers for cleaning, slicing and splitting text, ids and codes."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.functions.columns import ColumnOrName, as_column

_CASE_FUNCTIONS = {"upper": F.upper, "lower": F.lower}


def clean_text(column: ColumnOrName, case: str | None = "upper") -> Column:
    """Trim spaces and convert to ``"upper"`` or ``"lower"`` case. Pass ``None`` to preserve the case."""
    trimmed = F.trim(as_column(column))
    return _CASE_FUNCTIONS[case](trimmed) if case else trimmed


def clean_id(column: ColumnOrName, remove: str = "*") -> Column:
    """Cast an id to string, delete the characters in ``remove`` and trim whitespace. Empty results become null."""
    text = as_column(column).cast("string")
    for character in remove:
        text = F.replace(text, F.lit(character))
    return F.nullif(F.btrim(text, F.lit(string.whitespace)), F.lit(""))


def slice_text(column: ColumnOrName, start: int = 0, end: int | None = None) -> Column:
    """Return the substring ``[start:end]``. A negative ``end`` counts from the right."""
    if start < 0:
        raise ValueError("start must not be negative")
    text = as_column(column)
    stop = F.lit(end) if end is not None and end >= 0 else F.length(text) + (end or 0)
    return F.substring(text, F.lit(start + 1), stop - start)


def zero_pad(column: ColumnOrName, width: int) -> Column:
    """Left-pad with zeros to ``width``. Longer strings are never truncated."""
    text = as_column(column).cast("string")
    return F.when(F.length(text) < width, F.lpad(text, width, "0")).otherwise(text)


def postal_code(column: ColumnOrName) -> Column:
    """Return a five-character postal code, dropping any suffix and restoring leading zeros."""
    return zero_pad(slice_text(column, 0, 5), 5)


def concat_key(columns: Sequence[ColumnOrName], separator: str = "_") -> Column:
    """Concatenate columns into a composite key. The key is null if any part is null."""
    parts = [as_column(column).cast("string") for column in columns]
    return F.concat(
        parts[0], *(expr for part in parts[1:] for expr in (F.lit(separator), part))
    )


def split_columns(
    column: ColumnOrName, separator: str, names: Sequence[str]
) -> list[Column]:
    """Split a string into named columns. Missing or empty parts become null."""
    text = as_column(column).cast("string")
    return [
        F.nullif(
            F.split_part(text, F.lit(separator), F.lit(position)), F.lit("")
        ).alias(name)
        for position, name in enumerate(names, start=1)
    ]


def is_present(column: ColumnOrName, placeholders: Sequence[str] = ("",)) -> Column:
    """Check that the text is neither null nor a missing-value placeholder."""
    text = as_column(column)
    return text.isNotNull() & ~text.isin(*placeholders)


def safe_folder_name(column: ColumnOrName) -> Column:
    """Sanitize text into a portable folder name. Modified names get a checksum suffix to avoid collisions."""
    text = as_column(column)
    slug = F.regexp_replace(slice_text(text, 0, 80), r"[^A-Za-z0-9_-]", "_")
    return F.when((slug == text) & (text != ""), text).otherwise(
        F.concat(slug, F.lit("-"), F.hex(F.crc32(text)))
    )


def like_clean(column: ColumnOrName, pattern: str) -> Column:
    """Apply a case-insensitive SQL ``LIKE`` to the trimmed text."""
    return clean_text(column, "lower").like(pattern.lower())
