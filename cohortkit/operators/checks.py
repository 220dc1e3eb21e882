"""Data quality checks that fail a job before it publishes an invalid table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.columns import as_column
from cohortkit.functions.rowwise import null_safe_isin


class DataCheckError(ValueError):
    """Raised when a table violates a data quality constraint."""


def check_table(
    df: DataFrame,
    *,
    key: str | None = None,
    not_null: Sequence[str] = (),
    allowed: Mapping[str, Iterable] | None = None,
) -> None:
    """Validate unique-key, not-null and allowed-value constraints in a single pass."""
    violation_conditions = {
        f"{name} is null": as_column(name).isNull() for name in not_null
    }
    for name, values in (allowed or {}).items():
        violation_conditions[f"{name} is not one of {list(values)}"] = ~null_safe_isin(
            name, values
        )
    count_exprs = {
        rule: F.count_if(condition) for rule, condition in violation_conditions.items()
    }
    if key:
        count_exprs[f"{key} is null or repeated"] = F.count("*") - F.count_distinct(
            as_column(key)
        )
    violation_counts = df.agg(*count_exprs.values()).first()
    errors = [
        f"{rule} in {num_rows:,} rows"
        for rule, num_rows in zip(count_exprs, violation_counts)
        if num_rows
    ]
    if errors:
        raise DataCheckError("; ".join(errors))


def assert_unique_key(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Return ``df`` with a lazy assertion that fails the query if ``key`` has duplicates.

    The check is part of the query plan, so it adds no scan or shuffle next to a join or aggregation on the same key.
    """
    message = F.lit(f"{table_name} has more than one row per {key}")
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(key))
    assertion = F.assert_true(F.col("_place") < 2, message).isNull()
    return df.withColumn("_place", row_number).where(assertion).drop("_place")


def check_no_leakage(features: Sequence[str], forbidden: Iterable[str]) -> None:
    """Raise ``ValueError`` if ``features`` includes a forbidden column, such as a label, its source columns or an id."""
    forbidden_lower = {name.lower() for name in forbidden}
    leaked = [name for name in features if name.lower() in forbidden_lower]
    if leaked:
        raise ValueError(f"these columns must not be features: {leaked}")
