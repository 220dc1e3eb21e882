"""Column and key profiling. Multiple columns are profiled in a single scan by unpivoting them into rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StructField,
)

from cohortkit.functions.columns import as_column, quoted
from cohortkit.functions.numeric import safe_ratio, sum_or_zero
from cohortkit.operators.joins import join_outer, lookup_join, union_all
from cohortkit.operators.moments import column_stats
from cohortkit.operators.quantiles import (
    QUARTILES,
    quantile_of_distribution,
    value_distribution,
)
from cohortkit.operators.reshape import melt
from cohortkit.runtime import map_concurrently, local_frame, materialize

# A shuffle partition is skewed if its row count would exceed this multiple of the mean rows per partition.
_PARTITION_SKEW_FACTOR = 1.5


def describe(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    percentiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Return ``n``, ``mean``, sample ``std``, min, max and exact percentiles of each group's non-null values."""
    value, records = F.col("value"), F.col("records")
    mean = safe_ratio("total_amount", "total_records")
    return (
        value_distribution(df, column, by)
        .groupBy(*by)
        .agg(
            sum_or_zero(records).alias("n"),
            F.max(mean).alias("mean"),
            F.sqrt(
                safe_ratio(
                    F.sum(records * (value - mean) * (value - mean)), F.sum(records) - 1
                )
            ).alias("std"),
            F.min(value).alias("min_value"),
            *(
                quantile_of_distribution(probability).alias(name)
                for name, probability in percentiles.items()
            ),
            F.max(value).alias("max_value"),
        )
    )


def describe_numeric(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    percentiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Apply :func:`describe` to multiple columns, returning one row per group and ``feature``."""
    return describe(melt(df, columns, by), "value", [*by, "feature"], percentiles)


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's row count (``records``), non-null count (``filled``), ``distinct_values`` and mode.

    If several values tie for the mode, the smallest is reported.
    """
    return _summarise_frequencies(_frequencies(df, columns))


def frequency_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return value counts per column, including nulls, with relative frequencies and a flag for non-null modes."""
    counts_df = materialize(_frequencies(df, columns))
    return lookup_join(
        counts_df, _summarise_frequencies(counts_df), "column_name"
    ).select(
        "column_name",
        "value",
        "frequency",
        safe_ratio("frequency", "records").alias("share"),
        "filled",
        "distinct_values",
        (
            F.col("value").isNotNull() & (F.col("frequency") == F.col("top_frequency"))
        ).alias("is_mode"),
    )


def modes(
    df: DataFrame, columns: Sequence[str], dropna: bool = True, dtype: str = "string"
) -> DataFrame:
    """Return all modes of each column, cast to ``dtype``. Null can be a mode if ``dropna`` is false."""
    counts_df = _frequencies(df, columns, dtype)
    counts_df = materialize(counts_df.dropna(subset=["value"]) if dropna else counts_df)
    max_counts_df = counts_df.groupBy("column_name").agg(
        F.max("frequency").alias("frequency")
    )
    return lookup_join(
        counts_df, max_counts_df, ["column_name", "frequency"], "left_semi"
    )


def null_profile(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``nulls`` and ``percent_populated`` for each column in a single pass, overall or per group."""
    columns = [name for name in columns or df.columns if name not in by]
    non_null_counts = (
        F.expr(f"count({name}) AS {name}") for name in map(quoted, columns)
    )
    counts_df = df.groupBy(*by).agg(F.count("*").alias("_rows"), *non_null_counts)
    return melt(
        counts_df, columns, [*by, "_rows"], dtype="bigint", name="column_name"
    ).select(
        *by,
        "column_name",
        (F.col("_rows") - F.col("value")).alias("nulls"),
        safe_ratio("value", "_rows", scale=100).alias("percent_populated"),
    )


def cardinality_profile(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute each column's ``kind``, null count, exact ``distinct_values`` and ``is_constant`` in a single scan."""
    fields = [df.schema[name] for name in columns or df.columns]
    values_df = df.selectExpr(
        f"inline(array({', '.join(map(_typed_value_expr, range(len(fields)), fields))}))"
    )
    is_not_null = F.expr(
        "text IS NOT NULL OR whole IS NOT NULL OR fraction IS NOT NULL"
    )
    counts_df = (
        values_df.groupBy(*values_df.columns)
        .count()
        .groupBy("place")
        .agg(
            F.sum("count").alias("records"),
            sum_or_zero(F.when(is_not_null, F.col("count"))).alias("filled"),
            F.count_if(is_not_null).alias("distinct_values"),
        )
    )
    metadata_rows = [
        (
            index,
            field.name,
            "numeric" if isinstance(field.dataType, NumericType) else "text",
        )
        for index, field in enumerate(fields)
    ]
    metadata_df = local_frame(
        df.sparkSession, metadata_rows, "place int, column_name string, kind string"
    )
    return (
        metadata_df.join(counts_df, "place", "left")
        .fillna(0)
        .select(
            "column_name",
            "kind",
            (F.col("records") - F.col("filled")).alias("nulls"),
            safe_ratio("filled", "records", scale=100).alias("percent_populated"),
            "distinct_values",
            (F.col("distinct_values") == 1).alias("is_constant"),
        )
    )


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Return a single row with ``row_count`` and ``distinct_keys``."""
    return df.agg(
        F.count("*").alias("row_count"),
        F.count_distinct(as_column(key)).alias("distinct_keys"),
    )


def audit_keys(
    feeds: Mapping[str, DataFrame], master_df: DataFrame, key: Column
) -> DataFrame:
    """Report each feed's duplicates, missing ids, maximum rows per id and coverage of a master table.

    ``key`` is an expression for the normalised id and must resolve in every table. Rows are duplicates if they match
    on all input columns. The feeds are unioned and aggregated by id rather than joined one by one. A feed's column
    order doesn't affect the result, but putting the id first minimises the shuffle.
    """
    combined_df = union_all(
        marked_df.select(
            key.alias("id"), F.lit(index).alias("place"), "count", "_first"
        )
        for index, marked_df in enumerate(
            map_concurrently(master_df.sparkSession, _mark_duplicates, feeds.values())
        )
    )
    count_exprs = []
    for index in range(len(feeds)):
        in_feed = F.col("place") == index
        count_exprs.append(
            F.sum(F.when(in_feed, F.col("count"))).alias(f"rows_{index}")
        )
        count_exprs.append(
            F.count_if(in_feed & F.col("_first")).alias(f"distinct_{index}")
        )
    master_ids_df = (
        master_df.select(key.alias("id")).distinct().withColumn("known", F.lit(True))
    )
    id_counts_df = join_outer(
        [master_ids_df, combined_df.groupBy("id").agg(*count_exprs)], "id"
    )
    has_id = F.col("id").isNotNull()
    in_master = F.col("known").isNotNull()

    def audit_feed(place: int, name: str) -> Column:
        row_count = F.coalesce(f"rows_{place}", F.lit(0))
        id_in_feed = has_id & (row_count > 0)
        return F.struct(
            F.lit(name).alias("feed"),
            sum_or_zero(row_count).alias("row_count"),
            sum_or_zero(f"distinct_{place}").alias("distinct_rows"),
            sum_or_zero(F.when(~has_id, row_count)).alias("missing_ids"),
            F.count_if(id_in_feed).alias("distinct_ids"),
            F.coalesce(F.max(F.when(has_id, row_count)), F.lit(0)).alias(
                "largest_id_rows"
            ),
            F.count_if(id_in_feed & in_master).alias("matched_ids"),
            F.count_if(id_in_feed & ~in_master).alias("unmatched_ids"),
            F.count_if(has_id & in_master & (row_count == 0)).alias("absent_ids"),
        )

    audits_df = id_counts_df.agg(
        F.array(*(audit_feed(index, name) for index, name in enumerate(feeds))).alias(
            "audits"
        )
    )
    return audits_df.select(F.inline("audits")).withColumn(
        "match_rate", safe_ratio("matched_ids", "distinct_ids")
    )


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Return equal-width bins per feature with ``records`` and ``density``, including empty bins.

    The last bin includes its upper edge. A constant column gets a range of width 1 centred on its value.
    """
    ranges = [
        (
            name,
            stats.records,
            stats.low - 0.5 * stats.is_constant,
            stats.high + 0.5 * stats.is_constant,
        )
        for name, stats in column_stats(df, columns).items()
        if stats.records
    ]
    ranges_df = local_frame(
        df.sparkSession,
        ranges,
        "feature string, filled bigint, low double, high double",
    )
    low = F.col("low")
    span = F.col("high") - F.col("low")
    bin_index = F.least(
        F.floor(bins * (F.col("value") - low) / span), F.lit(bins - 1)
    ).cast("int")
    counts_df = (
        melt(df, columns)
        .dropna(subset=["value"])
        .join(F.broadcast(ranges_df), "feature")
        .groupBy("feature", bin_index.alias("bin"))
        .agg(F.count("*").alias("records"))
    )
    all_bins_df = ranges_df.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    )
    return (
        all_bins_df.join(counts_df, ["feature", "bin"], "left")
        .fillna({"records": 0})
        .select(
            "feature",
            "bin",
            (low + F.col("bin") * span / bins).alias("lo"),
            (low + (F.col("bin") + 1) * span / bins).alias("hi"),
            "records",
            (F.col("records") / F.col("filled") / (span / bins)).alias("density"),
        )
    )


def density(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    low: float = 0.0,
    high: float = 1.0,
    points: int = 101,
) -> DataFrame:
    """Estimate Gaussian kernel density on a uniform grid using Scott's bandwidth. Constant groups are omitted."""
    keys = [*by, "_all"]
    values_df = df.select(
        *by, F.lit(0).alias("_all"), as_column(column).cast("double").alias("value")
    )
    values_df = values_df.dropna(subset=["value"])
    bandwidths_df = values_df.groupBy(*keys).agg(
        F.count("*").alias("n"),
        (F.stddev_samp("value") * F.pow(F.count("*"), -0.2)).alias("bandwidth"),
        (F.min("value") < F.max("value")).alias("varies"),
    )
    counts_df = lookup_join(
        values_df.groupBy(*keys, "value").count(),
        bandwidths_df.where("varies"),
        keys,
        "inner",
        True,
    )
    x = low + (high - low) * F.col("point") / (points - 1)
    z = (x - F.col("value")) / F.col("bandwidth")
    kernel = F.exp(-z * z / 2) / (F.col("bandwidth") * math.sqrt(2 * math.pi))
    return (
        counts_df.withColumn(
            "point", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))
        )
        .groupBy(*by, "point")
        .agg(
            x.alias("x"),
            F.max("bandwidth").alias("bandwidth"),
            (F.sum(F.col("count") * kernel) / F.max("n")).alias("density"),
        )
    )


def _frequencies(
    df: DataFrame, columns: Sequence[str], dtype: str = "string"
) -> DataFrame:
    values_df = melt(df, columns, dtype=dtype, name="column_name")
    return values_df.groupBy("column_name", "value").agg(
        F.count("*").alias("frequency")
    )


def _summarise_frequencies(counts_df: DataFrame) -> DataFrame:
    frequency = F.when(F.col("value").isNotNull(), F.col("frequency"))
    return counts_df.groupBy("column_name").agg(
        F.sum("frequency").alias("records"),
        sum_or_zero(frequency).alias("filled"),
        F.count("value").alias("distinct_values"),
        F.min_by(
            "value", F.when(frequency.isNotNull(), F.struct(-frequency, "value"))
        ).alias("top_value"),
        F.max(frequency).alias("top_frequency"),
    )


def _typed_value_expr(place: int, field: StructField) -> str:
    """Build a SQL struct with the value in a type-specific field, so long ids and floats both keep their precision."""
    target_field = "text"
    if isinstance(field.dataType, IntegralType):
        target_field = "whole"
    elif isinstance(field.dataType, DoubleType | FloatType):
        target_field = "fraction"
    field_exprs = (
        f"cast({quoted(field.name) if name == target_field else 'NULL'} AS {sql_type}) AS {name}"
        for name, sql_type in (
            ("text", "string"),
            ("whole", "bigint"),
            ("fraction", "double"),
        )
    )
    return f"struct({place} AS place, {', '.join(field_exprs)})"


def _mark_duplicates(feed: DataFrame) -> DataFrame:
    """Flag exactly one of each set of identical rows as ``_first``, and add the ``count`` of rows each represents.

    Rows are partitioned by the first column, the id, so a downstream aggregation shuffles only one row per id. Ids in
    skewed partitions are salted. Salting can't spread identical rows, so if duplicates would cause skew, they are
    pre-aggregated before the shuffle.
    """
    id_col, *other_cols = feed.columns
    counts_df = feed.groupBy(*feed.columns).count().withColumn("_first", F.lit(True))
    if not other_cols:
        return counts_df
    num_partitions = int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_partition, row_partition = (
        F.pmod(F.hash(*columns), F.lit(num_partitions))
        for columns in ([id_col], feed.columns)
    )
    skewed_by_id, skewed_by_row = _find_skewed_partitions(
        feed, [id_partition, row_partition], num_partitions
    )
    if skewed_by_row:
        return counts_df
    salt = (
        [F.when(id_partition.isin(skewed_by_id), F.hash(*other_cols))]
        if skewed_by_id
        else []
    )
    window = Window.partitionBy(id_col, *salt).orderBy(*other_cols)
    is_first = F.row_number().over(window) == F.rank().over(window)
    # Repartition explicitly: the window's own shuffle would include the salt as an extra column.
    return feed.repartition(id_col, *salt).withColumns(
        {"count": F.lit(1), "_first": is_first}
    )


def _find_skewed_partitions(
    df: DataFrame, partition_exprs: Sequence[Column], num_partitions: int
) -> list[list[int]]:
    """Return the skewed partition ids for each partitioning expression, using a single scan."""
    sizes = (
        df.select(F.posexplode(F.array(*partition_exprs)))
        .groupBy("pos", "col")
        .count()
        .collect()
    )
    threshold = (
        _PARTITION_SKEW_FACTOR
        * sum(count for _, _, count in sizes)
        / len(partition_exprs)
        / num_partitions
    )
    return [
        [partition for pos, partition, count in sizes if pos == i and count > threshold]
        for i in range(len(partition_exprs))
    ]
