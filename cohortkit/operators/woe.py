"""Weight of evidence (WoE) and information value (IV) for a binary label.

All features are processed together: the input is aggregated once into event counts per feature and value,
and each candidate binning is evaluated from running totals of those counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, NumericType

from cohortkit.functions.columns import as_column, double_sql, quoted
from cohortkit.functions.numeric import safe_ratio
from cohortkit.operators.checks import check_no_leakage
from cohortkit.operators.cleaning import select_columns
from cohortkit.operators.joins import lookup_join, union_all
from cohortkit.operators.quantiles import CutPoints, bin_features, collect_cut_points
from cohortkit.operators.ranking import running_totals, top_k_per_group
from cohortkit.operators.reshape import melt
from cohortkit.runtime import local_frame, materialize

MAX_BINS = 20


def woe_monotonic(
    df: DataFrame, columns: Sequence[str], label: str, max_bins: int = MAX_BINS
) -> DataFrame:
    """Compute the WoE table using each column's finest quantile binning with a monotonic event rate.

    Non-empty bins are numbered in ascending order from 1, and nulls go in bin 0.
    """
    labelled_df = _labelled(df, columns, label)
    return _add_woe_columns(
        _monotonic_bins(labelled_df, columns, label, max_bins), labelled_df, label
    )


def woe_categorical(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute the WoE table with one bin per ``level`` of each column, treating null as a separate level."""
    labelled_df = _labelled(df, columns, label)
    return _add_woe_columns(
        _categorical_bins(labelled_df, columns, label), labelled_df, label
    )


def woe_table(
    df: DataFrame, label: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute the WoE table, choosing a binning ``method`` per column. Defaults to all non-label columns."""
    columns = [name for name in columns or df.columns if name != label]
    labelled_df = _labelled(df, columns, label)
    continuous, categorical = split_features_by_binning_method(labelled_df, columns)
    bin_dfs = [
        _monotonic_bins(labelled_df, continuous, label, MAX_BINS),
        _categorical_bins(labelled_df, categorical, label),
    ]
    return _add_woe_columns(union_all(bin_dfs), labelled_df, label)


def information_values(
    df: DataFrame, label: str, columns: Sequence[str]
) -> dict[str, float]:
    """Return the IV of each column, using the bins from :func:`woe_table`."""
    iv_by_feature = dict(
        woe_table(df, label, columns).select("feature", "iv").distinct().collect()
    )
    return {name: iv_by_feature.get(name, 0.0) for name in columns}


def rank_by_information_value(woe_df: DataFrame) -> DataFrame:
    """Rank the features in a WoE table by descending IV (rounded to nine decimals), breaking ties by name."""
    features = (
        woe_df.groupBy("feature", "method").agg(F.count("*"), F.max("iv")).collect()
    )
    sorted_features = sorted(
        features, key=lambda row: (-round(row[-1], 9), row.feature)
    )
    return local_frame(
        woe_df.sparkSession,
        [(*row, rank) for rank, row in enumerate(sorted_features, start=1)],
        "feature string, method string, bins int, iv double, iv_rank int",
    )


def split_features_by_binning_method(
    df: DataFrame, columns: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Split columns into continuous (numeric, more than two distinct values including null) and categorical.

    This avoids a distinct count: a third value is either null or strictly between the min and max.
    """
    numeric_cols = set(select_columns(df, NumericType))
    cast_exprs = {
        name: f"double({quoted(name)})" for name in columns if name in numeric_cols
    }
    continuous, interior_checks = set(), {}
    if cast_exprs:
        bounds_df = df.selectExpr(
            *(
                f"struct(min({x}), max({x}), any({x} IS NULL))"
                for x in cast_exprs.values()
            )
        )
        for (name, x), (low, high, has_null) in zip(
            cast_exprs.items(), bounds_df.first()
        ):
            if low != high and has_null:
                continuous.add(name)
            elif low != high:
                interior_checks[name] = (
                    f"any({x} > {double_sql(low)} AND {x} < {double_sql(high)})"
                )
    if interior_checks:
        continuous.update(
            name
            for name, has_interior in zip(
                interior_checks, df.selectExpr(*interior_checks.values()).first()
            )
            if has_interior
        )
    return [name for name in columns if name in continuous], [
        name for name in columns if name not in continuous
    ]


def monotone_cuts(cut_points: CutPoints, max_bins: int = MAX_BINS) -> list[float]:
    """Return the inner edges of the finest valid quantile binning. The outer bins are unbounded.

    A binning is valid if its edges are distinct and it either has an empty bin or has strictly increasing,
    strictly decreasing or constant event rates. If no binning is valid, the median equals the minimum or
    maximum. Such a column is dominated by one value (typically a zero-inflated count), so its edges are
    derived from 1, half the minimum, the median and the maximum.
    """
    for n_bins in range(max_bins, 1, -1):
        edges = cut_points.edges(n_bins)
        if len(set(edges)) < len(edges):
            continue
        bin_sizes = cut_points.bin_totals(n_bins, "records")
        if 0 in bin_sizes:
            return edges[1:-1]
        event_rates = map(Fraction, cut_points.bin_totals(n_bins, "events"), bin_sizes)
        if (
            len({(left < right, left > right) for left, right in pairwise(event_rates)})
            == 1
        ):
            return edges[1:-1]
    low, median, high = cut_points.edges(2)
    return sorted({1.0, low / 2, median, high})[1:-1]


_BIN_SCHEMA = (
    "feature string, method string, bin int, level string, min_value double, max_value double,"
    " records bigint, events bigint"
)


def _labelled(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    check_no_leakage(columns, [label])
    return df.where(as_column(label).isin(0, 1))


def _event_counts(long_df: DataFrame, label: str) -> DataFrame:
    return long_df.groupBy("feature", "value").agg(
        F.count("*").alias("records"), F.count_if(as_column(label) == 1).alias("events")
    )


def _monotonic_bins(
    df: DataFrame, columns: Sequence[str], label: str, max_bins: int
) -> DataFrame:
    if not columns:
        return local_frame(df.sparkSession, [], _BIN_SCHEMA)
    counts_df = materialize(_event_counts(melt(df, columns, [label]), label))
    distribution_df = running_totals(
        counts_df.dropna(subset=["value"]),
        ["records", "events"],
        ["value"],
        ["feature"],
    )
    cut_points = collect_cut_points(distribution_df, range(2, max_bins + 1))
    binned_df = bin_features(
        counts_df,
        {name: monotone_cuts(points, max_bins) for name, points in cut_points.items()},
    )
    bins_df = binned_df.groupBy("feature", F.col("bin").alias("place")).agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("records").alias("records"),
        F.sum("events").alias("events"),
    )
    return top_k_per_group(
        bins_df, ["feature"], [F.asc_nulls_last("place")], max_bins + 2
    ).select(
        "feature",
        F.lit("monotonic").alias("method"),
        F.when(F.col("place").isNull(), 0)
        .otherwise(F.col("rank"))
        .cast("int")
        .alias("bin"),
        F.lit(None).cast("string").alias("level"),
        "min_value",
        "max_value",
        "records",
        "events",
    )


def _categorical_bins(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    if not columns:
        return local_frame(df.sparkSession, [], _BIN_SCHEMA)
    fractional_cols = set(select_columns(df, FractionalType))
    formatted_df = df.withColumns(
        {
            name: _format_numeric_level(name)
            for name in columns
            if name in fractional_cols
        }
    )
    return _event_counts(
        melt(formatted_df, columns, [label], dtype="string"), label
    ).select(
        "feature",
        F.lit("categorical").alias("method"),
        F.lit(None).cast("int").alias("bin"),
        F.col("value").alias("level"),
        F.lit(None).cast("double").alias("min_value"),
        F.lit(None).cast("double").alias("max_value"),
        "records",
        "events",
    )


def _format_numeric_level(name: str) -> Column:
    """Format 1.0 as ``1`` so flags have the same levels across numeric types. Adding 0 normalises -0.0."""
    return F.regexp_replace((as_column(name) + 0).cast("string"), r"\.0+$", "")


def _add_woe_columns(
    bins_df: DataFrame, labelled_df: DataFrame, label: str
) -> DataFrame:
    """Add rates, shares, ``woe`` and per-feature ``iv``. WoE is 0 for bins with no events or no non-events."""
    total_records, total_events = labelled_df.agg(
        F.count("*"), F.count_if(as_column(label) == 1)
    ).first()
    events = F.col("events")
    non_events = F.col("records") - F.col("events")
    event_share = safe_ratio(events, F.lit(total_events), default=0)
    non_event_share = safe_ratio(
        non_events, F.lit(total_records - total_events), default=0
    )
    woe = F.when(
        (events > 0) & (non_events > 0),
        F.log(F.try_divide(event_share, non_event_share)),
    ).otherwise(0.0)
    woe_df = materialize(bins_df).withColumns(
        {
            "non_events": non_events,
            "event_rate": safe_ratio(events, "records"),
            "non_event_rate": safe_ratio(non_events, "records"),
            "event_share": event_share,
            "non_event_share": non_event_share,
            "woe": woe,
        }
    )
    iv_contribution = (F.col("event_share") - F.col("non_event_share")) * F.col("woe")
    return lookup_join(
        woe_df,
        woe_df.groupBy("feature").agg(F.sum(iv_contribution).alias("iv")),
        "feature",
    )
