"""Distributed ranks, running totals and deciles that avoid processing a large group in a single task.

A window over a whole table, or over a heavily skewed group, runs in a single task. This module instead
range-partitions the rows by sort order and materializes them. Each partition (slice) is ranked independently and
offset by the row count of the preceding slices, which needs only one summary row per slice and group.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortkit.functions.columns import ColumnOrName, as_column
from cohortkit.functions.numeric import ceil_divide
from cohortkit.functions.rowwise import row_sum
from cohortkit.operators.joins import LookupTable, equi_join
from cohortkit.runtime import map_concurrently, materialize

_SLICE = "_slice"
_POSITION = "_position"


def row_number(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    *,
    name: str = "rank",
    size: str | None = None,
) -> DataFrame:
    """Number the rows 1..n in ``order``, per group or over the whole table; ``size`` names an optional column for n.

    End ``order`` with a unique key to make the result deterministic and let tied rows spread across partitions.
    """
    partitioned_df = _range_partition(df, by, order)
    preceding_slices, all_slices = _slice_windows(by)
    slice_stats_df = partitioned_df.groupBy(_SLICE, *by).agg(
        F.count("*").alias("_rows"), F.min(_POSITION).alias("_first")
    )
    offset = (
        F.coalesce(F.sum("_rows").over(preceding_slices), F.lit(0))
        - F.col("_first")
        + 1
    )
    size_cols = [F.sum("_rows").over(all_slices).alias(size)] if size else []
    offsets_df = slice_stats_df.select(_SLICE, *by, offset.alias("_shift"), *size_cols)
    # Ungrouped offsets have one row per slice, so broadcast them. Grouped offsets are unbounded, so Spark picks the join.
    joined_df = equi_join(
        partitioned_df,
        offsets_df if by else F.broadcast(offsets_df),
        [_SLICE, *by],
        nulls_match=True,
    )
    return joined_df.withColumn(name, F.col(_POSITION) + F.col("_shift")).drop(
        _SLICE, _POSITION, "_shift"
    )


def running_totals(
    df: DataFrame,
    columns: Sequence[str],
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<column>``, the cumulative sum including the current row, and the group's ``total_<column>``.

    Only the first and last groups in a slice can span other slices, so at most two rows per slice are
    broadcast, regardless of the number of groups.
    """
    partitioned_df = _range_partition(df, by, order)
    preceding_slices, all_slices = _slice_windows(by)
    slice_totals_df = partitioned_df.groupBy(_SLICE, *by).agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    offsets_df = slice_totals_df.select(
        _SLICE,
        *by,
        F.count("*").over(all_slices).alias("_slices"),
        *(
            F.sum(name).over(preceding_slices).alias(f"running_{name}")
            for name in columns
        ),
        *(F.sum(name).over(all_slices).alias(f"total_{name}") for name in columns),
    )
    multi_slice_df = F.broadcast(offsets_df.where("_slices > 1").drop("_slices"))
    slice_window = Window.partitionBy(_SLICE, *by).orderBy(_POSITION)
    running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    total_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for name in columns:
        sums[f"running_{name}"] = row_sum(
            [f"running_{name}", F.sum(name).over(running_window)]
        )
        sums[f"total_{name}"] = F.coalesce(
            f"total_{name}", F.sum(name).over(total_window)
        )
    return (
        equi_join(
            partitioned_df, multi_slice_df, [_SLICE, *by], "left", nulls_match=True
        )
        .withColumns(sums)
        .drop(_SLICE, _POSITION)
    )


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    For a small ``k``, Spark's window group limit keeps only ``k`` rows per group and task before the shuffle. Above
    the threshold that optimisation doesn't apply, so the range-partitioned :func:`row_number` is used instead.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return row_number(df, order, by, name=name).where(F.col(name) <= k)
    window = Window.partitionBy(*by).orderBy(*map(as_column, order))
    top_k_df = df.withColumn(name, F.row_number().over(window)).where(F.col(name) <= k)
    return top_k_df.withColumn(name, F.col(name).cast("bigint"))


def deduplicate_by_key(
    df: DataFrame, key: str, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row for each key according to ``order``."""
    return top_k_per_group(df, [key], order, 1, "_rank").drop("_rank")


def limit_duplicates(
    df: DataFrame, columns: Sequence[str], key: str, max_copies: int
) -> DataFrame:
    """Keep at most ``max_copies`` rows per distinct combination of ``columns``, preferring the smallest keys.

    The columns may be long arrays, so rows are sorted by their hash first to avoid most full comparisons.
    """
    hashed_df = df.withColumn("_hash", F.xxhash64(*columns))
    return top_k_per_group(
        hashed_df, ["_hash", *columns], [key], max_copies, "_rank"
    ).drop("_hash", "_rank")


def rank_average(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    *,
    ascending: bool = True,
    name: str = "rank",
) -> DataFrame:
    """Rank by a column, assigning ties their average rank. Null values get a null rank."""
    return _build_rank_lookup(df, column, by, ascending, name, relative=False).join(df)


def rank_pct(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    *,
    ascending: bool = True,
    name: str = "percentile",
) -> DataFrame:
    """Add the percentile rank in (0, 1]: the average rank divided by the number of non-null values."""
    return _build_rank_lookup(df, column, by, ascending, name, relative=True).join(df)


def assign_deciles(
    df: DataFrame,
    score: str,
    key: str,
    by: Sequence[str] = (),
    *,
    groups: int = 10,
    name: str = "decile",
) -> DataFrame:
    """Assign rows to equal-frequency bins by score, with bin 1 holding the highest scores.

    Ties are broken by ``key``. Bin edges are quantiles of the rank, so results can differ from ``ntile``.
    Rows without a score are dropped.
    """
    ranked_df = row_number(
        df.dropna(subset=[score]), [score, key], by, name="_rank", size="_size"
    )
    rank, size = F.col("_rank"), F.col("_size")
    ascending_bin = F.greatest(
        ceil_divide(groups * (rank - 1), F.greatest(size - 1, F.lit(1))), F.lit(1)
    )
    decile = F.when(size == 1, 1).otherwise(groups + 1 - ascending_bin)
    return ranked_df.withColumn(name, decile.cast("int")).drop("_rank", "_size")


def priority_index(
    df: DataFrame, weights: Mapping[str, float], key: str, rank: str = "rank"
) -> DataFrame:
    """Add ``priority_index``, a weighted sum of the percentile ranks of non-null columns, and rank by it descending.

    A positive weight favours high values and a negative weight favours low values. The sum uses integer
    arithmetic, so equal indexes tie exactly and the smaller key ranks first.
    """
    abs_weights = {
        column: abs(Fraction(str(weight))) for column, weight in weights.items()
    }
    common_denominator = math.lcm(
        *(weight.denominator for weight in abs_weights.values())
    )
    rank_cols = {column: f"_rank_{column}" for column in weights}
    base_df = ranked_df = materialize(df)

    def build_lookup(column: str) -> LookupTable:
        return _build_rank_lookup(
            base_df, column, (), weights[column] > 0, rank_cols[column], relative=False
        )

    for lookup in map_concurrently(df.sparkSession, build_lookup, weights):
        ranked_df = (
            lookup.join(ranked_df)
            if lookup.is_small
            else materialize(lookup.join(ranked_df))
        )
    doubled_ranks = [
        (2 * as_column(rank_col)).cast("bigint") for rank_col in rank_cols.values()
    ]
    weighted_sum = row_sum(
        doubled_ranks,
        [int(weight * common_denominator) for weight in abs_weights.values()],
    )
    scored_df = ranked_df.withColumn("_points", weighted_sum).drop(*rank_cols.values())
    numbered_df = row_number(
        scored_df, [F.desc("_points"), key], name=rank, size="_size"
    )
    index = F.col("_points") / (2 * common_denominator * F.col("_size"))
    return numbered_df.select(
        *map(as_column, df.columns), index.alias("priority_index"), rank
    )


def _build_rank_lookup(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    ascending: bool,
    name: str,
    relative: bool,
) -> LookupTable:
    value = as_column(column)
    counts_df = (
        df.where(value.isNotNull()).groupBy(*by, value).agg(F.count("*").alias("_ties"))
    )
    cumulative_df = running_totals(
        counts_df, ["_ties"], [value.asc() if ascending else value.desc()], by
    )
    rank = F.col("running__ties") - (F.col("_ties") - 1) / 2
    ranks_df = cumulative_df.select(
        *by, value, (rank / F.col("total__ties") if relative else rank).alias(name)
    )
    return LookupTable(ranks_df, [*by, column], nulls_match=True)


def _range_partition(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition and sort the rows, materializing them because Spark resamples range bounds on every execution."""
    sort_keys = [as_column(key) for key in (*by, *order)]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return materialize(
        sorted_df.withColumns(
            {_SLICE: F.spark_partition_id(), _POSITION: F.monotonically_increasing_id()}
        )
    )


def _slice_windows(by: Sequence[str]) -> tuple[WindowSpec, WindowSpec]:
    """Return windows over a group's preceding slices and all its slices, each with at most one row per shuffle partition."""
    window = Window.partitionBy(*by).orderBy(_SLICE)
    return (
        window.rowsBetween(Window.unboundedPreceding, -1),
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing),
    )
