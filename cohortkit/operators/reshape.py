"""Pivot, unpivot and cross-tabulate DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import as_column, quoted
from cohortkit.functions.rowwise import row_sum
from cohortkit.operators.aggregate import ALL, with_overall_group
from cohortkit.runtime import collect_bounded, local_frame, materialize

MAX_LEVELS = 10_000


def melt(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str] = (),
    *,
    dtype: str = "double",
    name: str = "feature",
) -> DataFrame:
    """Unpivot to one row per input row and column, holding the column name and its ``value`` cast to ``dtype``."""
    quoted_ids = [quoted(column) for column in id_cols]
    quoted_values = [quoted(column) for column in columns]
    typed_df = df.selectExpr(
        *quoted_ids,
        *(f"cast({column} AS {dtype}) AS {column}" for column in quoted_values),
    )
    return typed_df.unpivot(quoted_ids, quoted_values, name, "value")


def distinct_levels(df: DataFrame, column: str, limit: int = MAX_LEVELS) -> list[Any]:
    """Collect the sorted distinct non-null values of a low-cardinality column."""
    levels_df = (
        df.select(as_column(column)).where(as_column(column).isNotNull()).distinct()
    )
    return sorted(
        row[0] for row in collect_bounded(levels_df, limit, f"levels of {column}")
    )


def pivot_flags(
    df: DataFrame, key: str, code_col: str, values: Sequence[str], prefix: str = ""
) -> DataFrame:
    """Pivot to one 0/1 column per code in ``values``, indicating whether the key has a row with that code.

    The flags are packed into 32-bit bitmasks for the shuffle.
    """
    code_index = (
        F.array_position(F.lit(list(values)), as_column(code_col)).cast("int") - 1
    )
    bitmasks = (
        F.expr(
            f"coalesce(bit_or(if(_place >> 5 = {word}, 1 << (_place & 31), 0)), 0) AS _word_{word}"
        )
        for word in range(len(values) // 32 + 1)
    )
    flag_exprs = (
        f"(_word_{index // 32} >> {index % 32}) & 1 AS {quoted(f'{prefix}{value}')}"
        for index, value in enumerate(values)
    )
    return (
        df.select(key, code_index.alias("_place"))
        .groupBy(key)
        .agg(*bitmasks)
        .selectExpr(quoted(key), *flag_exprs)
    )


def pivot_counts(
    df: DataFrame, key: str, category_col: str, values: Sequence[str], prefix: str = ""
) -> DataFrame:
    """Pivot to one count per category in ``values``, plus their ``total``. Other categories are not counted."""
    counts = {
        f"{prefix}{value}": F.count_if(as_column(category_col) == value)
        for value in values
    }
    wide_df = df.groupBy(key).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return wide_df.withColumn("total", row_sum(list(counts), skip_null=False))


def pivot_values(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    levels: Sequence[Any],
    value_cols: Sequence[str],
    fill: Any = None,
) -> DataFrame:
    """Pivot to one ``<column>_<level>`` column per value column and level. Duplicates resolve to the maximum."""
    agg_exprs = (
        F.coalesce(
            F.max(F.when(as_column(name) == level, as_column(column))), F.lit(fill)
        ).alias(f"{column}_{level}")
        for level in levels
        for column in value_cols
    )
    return df.groupBy(*keys).agg(*agg_exprs)


def crosstab(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    levels: Sequence[Any] | None = None,
    distinct: str | None = None,
) -> DataFrame:
    """Build a wide contingency table of row counts, or of distinct counts of the ``distinct`` column."""
    levels = distinct_levels(df, column) if levels is None else levels
    if distinct:
        df = df.select(*group_cols, column, distinct).distinct()
    is_counted = as_column(distinct).isNotNull() if distinct else F.lit(True)
    agg_exprs = (
        F.count_if(is_counted & (as_column(column) == level)).alias(str(level))
        for level in levels
    )
    return (
        df.groupBy(*group_cols)
        .agg(F.count("*").alias("_rows"), *agg_exprs)
        .drop("_rows")
    )


def crosstab_margins(
    df: DataFrame, row: str, column: str, distinct: str | None = None
) -> DataFrame:
    """Build a long contingency table that includes empty cells and ``(all)`` totals for both dimensions.

    Each cell has a ``records`` count and, if ``distinct`` is set, a ``distinct_values`` count of that column,
    which is recomputed for the totals rather than summed. Rows with a null in either dimension are dropped.
    """
    agg_exprs = [F.count("*").alias("records")]
    if distinct:
        agg_exprs.append(F.count_distinct(as_column(distinct)).alias("distinct_values"))
    expanded_df = with_overall_group(
        with_overall_group(df.dropna(subset=[row, column]), row), column
    )
    counts_df = materialize(expanded_df.groupBy(row, column).agg(*agg_exprs))
    levels = F.array(*map(F.lit, sorted({*distinct_levels(counts_df, column), ALL})))
    overall_df = local_frame(df.sparkSession, [(ALL,)], f"{quoted(row)} string")
    grid_df = (
        counts_df.select(row)
        .unionByName(overall_df)
        .distinct()
        .withColumn(column, F.explode(levels))
    )
    return grid_df.join(counts_df, [row, column], "left").fillna(0)


def transpose_summary_table(
    df: DataFrame, index_col: str, levels: Sequence[Any] | None = None
) -> DataFrame:
    """Transpose a numeric summary to one row per ``feature`` and one column per value of ``index_col``."""
    levels = distinct_levels(df, index_col) if levels is None else list(levels)
    long_df = melt(df, [name for name in df.columns if name != index_col], [index_col])
    return long_df.groupBy("feature").pivot(index_col, levels).agg(F.max("value"))
