"""Grouped aggregations. Each uses map-side partial aggregation, so skewed groups shuffle few rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cohortkit.functions.columns import as_column
from cohortkit.functions.numeric import sum_money, safe_ratio, sum_or_zero
from cohortkit.functions.rowwise import row_sum
from cohortkit.operators.cleaning import select_columns
from cohortkit.operators.joins import lookup_join
from cohortkit.runtime import materialize

ALL = "(all)"


def aggregate_numeric(
    df: DataFrame,
    by: Sequence[str],
    agg_func: Callable[[Column], Column] = F.avg,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Count ``records`` per group and apply ``agg_func`` to ``columns`` (default: all numeric non-key columns)."""
    if columns is None:
        columns = [name for name in select_columns(df, NumericType) if name not in by]
    agg_exprs = (agg_func(as_column(name)).alias(name) for name in columns)
    return df.groupBy(*by).agg(F.count("*").alias("records"), *agg_exprs)


def value_counts(
    df: DataFrame, column: str, by: Sequence[str] = (), dropna: bool = True
) -> DataFrame:
    """Return each value's count (``records``) and proportion (``share``), overall or within each group."""
    filtered_df = df.where(as_column(column).isNotNull()) if dropna else df
    counts = materialize(
        filtered_df.groupBy(*by, as_column(column)).agg(F.count("*").alias("records"))
    )
    totals = counts.groupBy(*by).agg(F.sum("records").alias("_total"))
    if not by:
        return counts.withColumn("share", F.col("records") / totals.scalar())
    joined_df = lookup_join(counts, totals, by, nulls_match=True)
    return joined_df.withColumn("share", F.col("records") / F.col("_total")).drop(
        "_total"
    )


def conditional_sums(
    conditions: Mapping[str, Column],
    amount_col: str,
    count_suffix: str,
    amount_suffix: str,
) -> list[Column]:
    """Build aggregate expressions for the row count and total amount matching each named condition."""
    return [
        agg_expr
        for name, condition in conditions.items()
        for agg_expr in (
            F.count_if(condition).alias(f"{name}_{count_suffix}"),
            sum_money(F.when(condition, as_column(amount_col))).alias(
                f"{name}_{amount_suffix}"
            ),
        )
    ]


def conditional_distinct(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    conditions: Mapping[str, Column],
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count a column's distinct values under each of several conditions, such as visit days per category.

    Multiple ``count_distinct`` calls would expand every row once per condition. Instead, pre-aggregate to one
    row per group and value, with a boolean flag per condition. ``sums`` are aggregated in the same pass.
    """
    sums = sums or {}
    flags_df = df.groupBy(*by, as_column(column).alias("_value")).agg(
        *(F.bool_or(condition).alias(name) for name, condition in conditions.items()),
        *(F.sum(amount).alias(name) for name, amount in sums.items()),
    )
    return flags_df.groupBy(*by).agg(
        *(
            F.count(F.when(as_column(name), F.col("_value"))).alias(name)
            for name in conditions
        ),
        *(sum_or_zero(name).alias(name) for name in sums),
    )


def ratio_of_sums(ratios: Mapping[str, tuple[Sequence[str], str]]) -> list[Column]:
    """Build a ``sum(numerators) / sum(denominator)`` expression for each ``name: (numerators, denominator)``."""
    return [
        safe_ratio(sum_or_zero(row_sum(numerators)), sum_or_zero(denominator)).alias(
            name
        )
        for name, (numerators, denominator) in ratios.items()
    ]


def with_overall_group(df: DataFrame, column: str) -> DataFrame:
    """Explode each row into two groups of a string column: its own value and ``(all)``.

    Rows with a null value appear only under ``(all)``.
    """
    value = as_column(column).cast("string")
    groups = F.when(value != ALL, F.array(value, F.lit(ALL))).otherwise(
        F.array(F.lit(ALL))
    )
    return df.withColumn(column, F.explode(groups))


def rates_with_total(
    df: DataFrame, by: Sequence[str], segment_col: str, event: Column
) -> DataFrame:
    """Compute ``records``, ``events`` and ``rate`` per group and segment, plus an ``(all)`` subtotal per group."""
    counts = (
        with_overall_group(df, segment_col)
        .groupBy(*by, segment_col)
        .agg(F.count("*").alias("records"), F.count_if(event).alias("events"))
    )
    return counts.withColumn("rate", safe_ratio("events", "records"))


def funnel(df: DataFrame, filters: Mapping[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Return the rows that pass all named filters, and a summary of ``records_left`` after each successive filter."""
    combined_filter = F.lit(True)
    count_exprs = [F.count("*").alias("all_records")]
    for name, condition in filters.items():
        combined_filter &= condition
        count_exprs.append(F.count_if(combined_filter).alias(name))
    return df.where(combined_filter), df.agg(*count_exprs).unpivot(
        [], None, "filter", "records_left"
    )
