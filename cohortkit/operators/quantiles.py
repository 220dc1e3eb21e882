"""Exact quantiles and quantile bins at any size.

``percentile`` keeps all of a group's values in one task's memory. Here equal values are counted, the
counts are accumulated across sorted slices, and a quantile is read off where the running count passes it.
Quantile ``p`` lies at zero-based position ``p(n - 1)``, worked out in whole numbers and interpolated.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cohortkit.functions.columns import ColumnOrName, as_column
from cohortkit.functions.numeric import ceil_divide, floor_divide
from cohortkit.functions.rowwise import case_when
from cohortkit.operators.ranking import running_totals
from cohortkit.operators.reshape import melt
from cohortkit.runtime import local_frame

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def value_distribution(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """One row per group and ``value``, with running totals of its ``records`` and their summed ``amount``.

    Null is kept as a value with no records, so that a group of nothing but nulls stays visible.
    """
    value = as_column(column).cast("double")
    counts = df.groupBy(*by, value.alias("value")).agg(F.count(value).alias("records"))
    weighted = counts.withColumn("amount", F.col("value") * F.col("records"))
    return running_totals(weighted, ["records", "amount"], ["value"], by)


def quantile_of_distribution(probability: float) -> Column:
    """Aggregate over :func:`value_distribution`: one exact, linearly interpolated quantile."""
    if not 0 <= probability <= 1:
        raise ValueError(
            f"a quantile needs a probability from 0 to 1, not {probability}"
        )
    share = Fraction(probability).limit_denominator(100_000)
    scaled = (F.col("total_records") - 1) * share.numerator

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("running_records") > position, F.col("value")))

    below = value_at(floor_divide(scaled, share.denominator))
    above = value_at(ceil_divide(scaled, share.denominator))
    return (
        below + (above - below) * F.max(scaled % share.denominator) / share.denominator
    )


def quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float] = QUARTILES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Named exact quantiles of a column's non-null values, overall or per group."""
    wanted = (
        quantile_of_distribution(probability).alias(name)
        for name, probability in probabilities.items()
    )
    return value_distribution(df, column, by).groupBy(*by).agg(*wanted)


@dataclass(frozen=True)
class CutPoints:
    """The few rows of one feature's distribution, in rising order, that its quantile edges depend on."""

    rows: Sequence[Row]

    def edges(self, bins: int) -> list[float]:
        """The ``bins + 1`` edges from the minimum to the maximum, repeats included."""
        edges = []
        for position, remainder in self._positions(bins):
            below = self._row_at(position)["value"]
            above = self._row_at(position + 1)["value"] if remainder else below
            edges.append(below + (above - below) * remainder / bins)
        return edges

    def bin_totals(self, bins: int, column: str) -> list[int]:
        """The sum of an accumulated column within each right-closed bin, if no edge repeats."""
        running = [
            self._row_at(position)[f"running_{column}"]
            for position, _ in self._positions(bins)[1:]
        ]
        return [after - before for before, after in pairwise([0, *running])]

    def _positions(self, bins: int) -> list[tuple[int, int]]:
        last = self.rows[0]["total_records"] - 1
        return [divmod(edge * last, bins) for edge in range(bins + 1)]

    def _row_at(self, position: int) -> Row:
        return self.rows[
            bisect_right(self.rows, position, key=lambda row: row["running_records"])
        ]


def collect_cut_points(
    distribution: DataFrame, bin_counts: Iterable[int]
) -> dict[str, CutPoints]:
    """Fetch, per ``feature``, just the values beside a quantile edge: at most two per edge and bin count."""
    running = F.col("running_records")
    total = F.col("total_records")
    before = running - F.col("records")
    last = F.greatest(total - 1, F.lit(1))
    bins = F.col("_bins")
    beside_edge = (floor_divide((before - 1) * bins, last) + 1) * last < running * bins
    each_count = distribution.where(F.col("records") > 0).withColumn(
        "_bins", F.explode(F.lit(sorted(set(bin_counts))))
    )
    rows = defaultdict(list)
    for row in each_count.where(
        beside_edge | (before == 0) | (running == total)
    ).collect():
        rows[row["feature"]].append(row)
    return {
        name: CutPoints(sorted(found, key=lambda row: row["value"]))
        for name, found in rows.items()
    }


def quantile_edges(df: DataFrame, bins: Mapping[str, int]) -> dict[str, list[float]]:
    """Each column's edges for its number of equal-frequency bins. A column without values has no entry."""
    distribution = value_distribution(melt(df, list(bins)), "value", ["feature"])
    points = collect_cut_points(distribution, bins.values())
    return {
        name: points[name].edges(count)
        for name, count in bins.items()
        if name in points
    }


def bin_fixed(
    column: ColumnOrName,
    cuts: Sequence[float | Column],
    labels: Sequence[Any] | None = None,
) -> Column:
    """The label, or number from 0, of the right-closed band between rising cuts. Null stays null."""
    labels = range(len(cuts) + 1) if labels is None else labels
    if len(labels) != len(cuts) + 1:
        raise ValueError("there must be one more label than cuts")
    value = as_column(column)
    return case_when(
        [*zip((value <= cut for cut in cuts), labels), (value.isNotNull(), labels[-1])]
    )


def bin_features(values: DataFrame, cuts: Mapping[str, Sequence[float]]) -> DataFrame:
    """Add the ``bin`` of :func:`bin_fixed` to a long table of ``feature`` and ``value``, by each feature's own cuts."""
    slots = [
        f"_cut_{place}" for place in range(max(map(len, cuts.values()), default=0))
    ]
    padded = [
        (name, *points, *[math.inf] * (len(slots) - len(points)))
        for name, points in cuts.items()
    ]
    table = local_frame(
        values.sparkSession,
        padded,
        ", ".join(["feature string", *(f"{x} double" for x in slots)]),
    )
    with_cuts = values.join(F.broadcast(table), "feature", "left")
    return with_cuts.withColumn(
        "bin", bin_fixed("value", [F.col(slot) for slot in slots])
    ).drop(*slots)


def bin_quantile(
    df: DataFrame, column: str, bins: int, name: str = "bin", merge_repeats: bool = True
) -> DataFrame:
    """Add each row's equal-frequency bin, from 0. Unless repeated edges are merged, numbers can be skipped."""
    edges = quantile_edges(df, {column: bins}).get(column, [])
    return df.withColumn(
        name, bin_fixed(column, (sorted(set(edges)) if merge_repeats else edges)[1:-1])
    )


def describe_quantile_bins(df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Bounds, count, mean and deviation of every equal-frequency bin, with repeated edges merged."""
    edges = {
        name: sorted(set(found)) for name, found in quantile_edges(df, bins).items()
    }
    bounds = [
        (name, number, low, high)
        for name, points in edges.items()
        for number, (low, high) in enumerate(
            pairwise(points if len(points) > 1 else points * 2)
        )
    ]
    contents = (
        bin_features(
            melt(df, list(bins)), {name: points[1:-1] for name, points in edges.items()}
        )
        .groupBy("feature", "bin")
        .agg(
            F.count("*").alias("records"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("std"),
        )
    )
    table = local_frame(
        df.sparkSession, bounds, "feature string, bin int, lo double, hi double"
    )
    return table.join(contents, ["feature", "bin"], "left").fillna({"records": 0})
