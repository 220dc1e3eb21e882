"""Numeric feature scaling. Nulls are treated as 0 throughout."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import double_sql, zero_filled_sql
from cohortkit.operators.cleaning import zero_filled
from cohortkit.operators.moments import ColumnStats, column_stats
from cohortkit.runtime import local_frame

_STATS_SCHEMA = "feature string, records bigint, mean double, deviation double, low double, high double"


@dataclass(frozen=True)
class Scaler:
    """Column statistics fitted on one DataFrame and used to scale any other.

    With a ``prefix``, scaled columns are added alongside the originals; otherwise they replace them. A column
    that was constant during fitting becomes 0, or its offset from that constant if ``keep_constant`` is set.
    """

    stats: Mapping[str, ColumnStats]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Fit the scaler on the training data in one pass."""
        return cls(column_stats(zero_filled(df, columns), columns))

    @classmethod
    def from_table(cls, stats_df: DataFrame) -> Scaler:
        """Restore a scaler from the output of :meth:`to_table`."""
        return cls({name: ColumnStats(*stats) for name, *stats in stats_df.collect()})

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the fitted statistics as a DataFrame with one row per feature."""
        return local_frame(
            spark,
            [(name, *astuple(stats)) for name, stats in self.stats.items()],
            _STATS_SCHEMA,
        )

    def standardize(
        self, df: DataFrame, prefix: str = "", keep_constant: bool = False
    ) -> DataFrame:
        """Subtract the mean and divide by the population standard deviation."""
        return self._apply(
            df, prefix, keep_constant, lambda stats: (stats.mean, stats.deviation)
        )

    def rescale(
        self, df: DataFrame, prefix: str = "", keep_constant: bool = False
    ) -> DataFrame:
        """Min-max scale the fitted range to [0, 1]. Values outside that range are not clipped."""
        return self._apply(
            df, prefix, keep_constant, lambda stats: (stats.low, stats.high - stats.low)
        )

    def _apply(
        self,
        df: DataFrame,
        prefix: str,
        keep_constant: bool,
        get_params: Callable[[ColumnStats], tuple[float, float]],
    ) -> DataFrame:
        def build_sql(name: str, stats: ColumnStats) -> str:
            if not stats.records:
                return "double(NULL)"
            if stats.is_constant and not keep_constant:
                return "0D"
            offset, scale = get_params(stats)
            return f"({zero_filled_sql(name)} - {double_sql(offset)}) / {double_sql(scale or 1)}"

        return df.withColumns(
            {
                prefix + name: F.expr(build_sql(name, stats))
                for name, stats in self.stats.items()
            }
        )


def normalize_rows(
    df: DataFrame, columns: Sequence[str], prefix: str = ""
) -> DataFrame:
    """Scale each row to unit L2 norm. An all-zero row stays zero."""
    values = {name: zero_filled_sql(name) for name in columns}
    l2_norm = F.sqrt(
        F.expr(" + ".join(f"{value} * {value}" for value in values.values()))
    )
    normalized = {
        prefix + name: F.expr(f"if(_length = 0, 0D, {value} / _length)")
        for name, value in values.items()
    }
    return df.withColumn("_length", l2_norm).withColumns(normalized).drop("_length")


def prefix_column_names(prefix: str, columns: Sequence[str]) -> list[str]:
    """Return the column names produced by scaling with ``prefix``."""
    return [prefix + name for name in columns]
