"""Missing value imputation, with fill values that are fitted once and reused on other data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortkit.functions.columns import as_column
from cohortkit.runtime import local_frame, run_concurrently


def fit_fill_values(
    df: DataFrame,
    mean: Sequence[str] = (),
    mode: Sequence[str] = (),
    constant: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Return one row with each column's fill value: its mean, its mode (smallest on ties), or a constant."""
    fill_dfs = []
    if mean:
        fill_dfs.append(df.agg(*(F.avg(as_column(name)).alias(name) for name in mean)))
    if mode:
        fill_dfs.append(_modes(df, mode))
    if constant:
        fill_dfs.append(
            df.sparkSession.range(1).select(
                *(F.lit(fill).alias(name) for name, fill in constant.items())
            )
        )
    values = [
        value
        for row in run_concurrently(
            df.sparkSession, *(fill_df.first for fill_df in fill_dfs)
        )
        for value in row
    ]
    schema = StructType(
        [field for fill_df in fill_dfs for field in fill_df.schema.toNullable()]
    )
    return local_frame(df.sparkSession, [values], schema)


def impute(df: DataFrame, fill_values: DataFrame) -> DataFrame:
    """Fill nulls in each column listed in ``fill_values``. An integer column imputed with a mean becomes double."""
    values = fill_values.first()
    return df.withColumns(
        {
            field.name: F.coalesce(
                as_column(field.name), F.lit(value).cast(field.dataType)
            )
            for field, value in zip(fill_values.schema, values)
        }
    )


def _modes(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Compute each column's mode. One grouping set per column needs only a single scan and preserves data types."""
    columns = [as_column(name) for name in column_names]
    counts = df.groupingSets([[column] for column in columns], *columns).agg(
        F.count("*").alias("_rows")
    )
    return counts.agg(
        *(
            F.min_by(
                column, F.when(column.isNotNull(), F.struct(-F.col("_rows"), column))
            ).alias(name)
            for name, column in zip(column_names, columns)
        )
    )
