"""CSV I/O, with or without a header. Types are declared, never inferred, to preserve leading zeros in IDs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cohortkit.functions.columns import as_column
from cohortkit.functions.dates import parse_date
from cohortkit.operators.cleaning import normalized_names

LATIN_1 = "ISO-8859-1"
UTF_8 = "UTF-8"


def read_csv(
    spark: SparkSession,
    path: str,
    dtypes: Mapping[str, str],
    *,
    encoding: str = UTF_8,
    trim: bool = True,
    multiline: bool = False,
) -> DataFrame:
    """Read selected columns from CSV files with a header row.

    ``dtypes`` maps normalised header names (``Member ID`` becomes ``member_id``) to Spark types. Names that
    collide after normalisation raise an error, as do files with mismatched headers. ``trim`` strips leading
    spaces. Empty fields and values that cannot be cast become null. Set ``multiline`` only if fields can
    contain line breaks, because each file is then unsplittable and read by a single task.
    """
    header = _build_csv_reader(spark, encoding, multiline).csv(path).first()
    if header is None:
        raise ValueError(f"{path} has no header")
    raw_names = [name or "" for name in header]
    names = normalized_names(raw_names)
    missing = [name for name in dtypes if name not in names]
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}")
    schema = StructType([StructField(name, StringType()) for name in raw_names])
    df = _build_csv_reader(spark, encoding, multiline).csv(
        path, schema, header=True, enforceSchema=False
    )
    return df.toDF(*names).select(
        *(_cast_column(name, dtype, trim).alias(name) for name, dtype in dtypes.items())
    )


def read_headerless_csv(
    spark: SparkSession,
    path: str,
    positions: Mapping[int, str],
    *,
    encoding: str = UTF_8,
    trim: bool = True,
    multiline: bool = False,
) -> DataFrame:
    """Read headerless CSV files as strings, selecting and naming columns by zero-based position."""
    schema = ", ".join(f"_c{index} string" for index in range(max(positions) + 1))
    df = _build_csv_reader(spark, encoding, multiline).csv(path, schema)
    return df.select(
        *(
            _cast_column(f"_c{index}", "string", trim).alias(name)
            for index, name in positions.items()
        )
    )


def write_csv(
    df: DataFrame,
    path: str,
    *,
    header: bool = True,
    encoding: str = UTF_8,
    by: Sequence[str] = (),
    order: Sequence[str] = (),
) -> None:
    """Write CSV files to a new directory, optionally partitioned by the ``by`` columns.

    With ``order``, rows in each directory are sorted across its files in filename order. Range partitioning
    lets multiple tasks write a very large group. Strings are written unchanged, except that characters
    the encoding cannot represent become ``?``.
    """
    if order:
        sort_keys = [as_column(name) for name in (*by, *order)]
        df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    elif by:
        df = df.hint("rebalance", *map(as_column, by))
    df.write.partitionBy(*by).csv(
        path,
        header=header,
        encoding=encoding,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _build_csv_reader(
    spark: SparkSession, encoding: str, multiline: bool
) -> DataFrameReader:
    return spark.read.options(
        encoding=encoding, escape='"', multiLine=multiline, recursiveFileLookup=True
    )


def _cast_column(name: str, dtype: str, trim: bool) -> Column:
    text = F.nullif(F.ltrim(as_column(name)) if trim else as_column(name), F.lit(""))
    return parse_date(text) if dtype == "date" else text.try_cast(dtype)
