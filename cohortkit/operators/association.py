"""Measures of association between columns: correlation, covariance, distance and chi-square."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import as_column, quoted
from cohortkit.functions.numeric import sum_or_zero
from cohortkit.operators.joins import lookup_join
from cohortkit.operators.moments import sum_blocks
from cohortkit.operators.reshape import distinct_levels, melt
from cohortkit.operators.sampling import MAX_CLASSES
from cohortkit.operators.tails import chi_square_upper
from cohortkit.runtime import local_frame, materialize

# Below this ratio of centred to raw sum of squares, the variance is rounding error and the column counts as constant.
_CONSTANT_TOLERANCE = 1e-12


class PairStats(NamedTuple):
    """Statistics for a pair of columns over the rows where both are non-null."""

    n: int
    covariance: float | None
    correlation: float | None
    euclidean: float
    manhattan: float


def pair_stats(
    df: DataFrame, columns: Sequence[str]
) -> dict[tuple[str, str], PairStats]:
    """Compute :class:`PairStats` for every ordered column pair in two scans, regardless of the number of pairs."""
    means = df.selectExpr(*(f"avg(double({quoted(name)}))" for name in columns)).first()
    shift = np.array([mean or 0.0 for mean in means])

    def compute_pair_sums(block: np.ndarray) -> np.ndarray:
        not_null = (~np.isnan(block)).astype(float)
        centred = np.nan_to_num(block - shift)
        values = np.nan_to_num(block).T.copy()
        weights = not_null.T.copy()
        sq_dist, abs_dist = np.zeros((2, len(shift), len(shift)))
        for a in range(len(shift)):
            diffs = np.abs(values[a:] - values[a]) * weights[a:]
            sq_dist[a, a:], abs_dist[a, a:] = (diffs * diffs) @ weights[
                a
            ], diffs @ weights[a]
        products = (
            not_null.T @ not_null,
            centred.T @ not_null,
            (centred * centred).T @ not_null,
            centred.T @ centred,
        )
        return np.stack([*products, sq_dist, abs_dist])

    counts, sums, sum_sq, products, sq_dist, abs_dist = sum_blocks(
        df, columns, compute_pair_sums
    )
    centred_sum_sq = sum_sq - sums * sums / np.maximum(counts, 1)
    is_constant = centred_sum_sq <= _CONSTANT_TOLERANCE * sum_sq
    stats = {}
    for a, b in combinations_with_replacement(range(len(columns)), 2):
        n = int(counts[a, b])
        covariance = None
        correlation = None
        if n > 1 and (is_constant[a, b] or is_constant[b, a]):
            covariance = 0.0
        elif n > 1:
            comoment = (
                centred_sum_sq[a, a]
                if a == b
                else products[a, b] - sums[a, b] * sums[b, a] / n
            )
            covariance = float(comoment / (n - 1))
            correlation = float(
                np.clip(
                    comoment / math.sqrt(centred_sum_sq[a, b] * centred_sum_sq[b, a]),
                    -1,
                    1,
                )
            )
        pair = PairStats(
            n, covariance, correlation, math.sqrt(sq_dist[a, b]), float(abs_dist[a, b])
        )
        stats[columns[a], columns[b]] = stats[columns[b], columns[a]] = pair
    return stats


def association_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return sample covariance, Pearson correlation and distances in long format, one row per ordered column pair."""
    stats = pair_stats(df, columns)
    return local_frame(
        df.sparkSession,
        [(a, b, *stats[a, b]) for a in columns for b in columns],
        "feature_a string, feature_b string, n bigint, covariance double, correlation double,"
        " euclidean double, manhattan double",
    )


def contingency_table(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Cross-tabulate each column's levels against ``label``, excluding nulls and including zero-count cells.

    Each cell has the ``observed`` count and the count ``expected`` under independence. Feature columns may have
    any cardinality.
    """
    long_df = melt(df, columns, [label], dtype="string").dropna()
    cell_counts = materialize(
        long_df.groupBy(
            "feature", F.col("value").alias("level"), as_column(label)
        ).count()
    )
    classes = distinct_levels(cell_counts, label, MAX_CLASSES) or [None]
    per_class = F.array(
        *(
            sum_or_zero(F.when(as_column(label) == name, F.col("count")))
            for name in classes
        )
    )
    levels = cell_counts.groupBy("feature", "level").agg(
        per_class.alias("counts"), F.sum("count").alias("level_total")
    )
    marginals = cell_counts.groupBy("feature").agg(
        per_class.alias("totals"), F.sum("count").alias("n")
    )
    class_total = F.col("totals")[F.col("place")]
    return (
        lookup_join(levels, marginals, "feature")
        .select("*", F.posexplode(F.lit(classes)).alias("place", "class"))
        .where(class_total > 0)
        .select(
            "feature",
            "level",
            F.col("class").cast(df.schema[label].dataType).alias(label),
            F.col("counts")[F.col("place")].alias("observed"),
            (F.col("level_total").cast("double") * class_total / F.col("n")).alias(
                "expected"
            ),
        )
    )


def chi_square(
    df: DataFrame, columns: Sequence[str], label: str, yates: bool = True
) -> DataFrame:
    """Run a chi-square test of independence between each column and ``label``, using :func:`contingency_table`.

    If ``yates`` is true, apply the continuity correction to 2 x 2 tables. Collects one row per column to the
    driver to compute p-values.
    """

    def build_statistic(correction: float) -> Column:
        deviation = F.greatest(
            F.abs(F.col("observed") - F.col("expected")) - correction, F.lit(0.0)
        )
        return F.sum(deviation * deviation / F.col("expected"))

    size_exprs = (
        F.sum("observed"),
        F.count("*"),
        F.count_distinct(as_column(label)),
        F.min("expected"),
    )
    summary = (
        contingency_table(df, columns, label)
        .groupBy("feature")
        .agg(*size_exprs, build_statistic(0.0), build_statistic(0.5))
    )
    results = dict.fromkeys(columns, (0, None, None, None, None))
    for (
        name,
        n,
        num_cells,
        num_classes,
        min_expected,
        uncorrected,
        corrected,
    ) in summary.collect():
        dof = (num_cells // num_classes - 1) * (num_classes - 1)
        statistic = corrected if yates and dof == 1 else uncorrected
        results[name] = (
            n,
            dof,
            min_expected,
            statistic if dof else 0.0,
            chi_square_upper(statistic, dof),
        )
    return local_frame(
        df.sparkSession,
        [(name, *result) for name, result in results.items()],
        "feature string, n bigint, dof bigint, min_expected double, statistic double, p_value double",
    )
