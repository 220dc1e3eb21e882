"""Skew-resistant joins and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from cohortkit.functions.columns import as_column
from cohortkit.functions.numeric import ceil_divide
from cohortkit.functions.rowwise import row_sum
from cohortkit.operators.checks import assert_unique_key
from cohortkit.runtime import materialize, task_count

BROADCAST_BYTES = 16 * 2**20
ROWS_PER_SALT = 500_000
MAX_HOT_KEYS = 10_000
TILE_KEYS = ("_left_shard", "_right_shard")

_BLOOM_FILTER_WORDS = 2**19
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


class LookupTable:
    """A lookup table with one row (or a few) per key, for joining to data with potentially skewed keys.

    The table is materialized once and broadcast if its measured size is at most ``broadcast_bytes``. Otherwise the
    input rows are materialized and counted, both sides are shuffled, and each hot key is salted in proportion to its
    row count, replicating only that key's lookup rows. Adaptive query execution alone would not split such a key when
    the table comes directly from an aggregate or a window. For a table that doesn't grow, use a plain join.
    """

    def __init__(
        self,
        table: DataFrame,
        on: str | Sequence[str],
        *,
        nulls_match: bool = False,
        broadcast_bytes: int | None = None,
        rows_per_salt: int | None = None,
    ):
        self.keys = [on] if isinstance(on, str) else list(on)
        self.table = materialize(table)
        self.nulls_match = nulls_match
        self.rows_per_salt = rows_per_salt or ROWS_PER_SALT
        broadcast_threshold = (
            BROADCAST_BYTES if broadcast_bytes is None else broadcast_bytes
        )
        self.is_small = _estimate_size_bytes(self.table) <= broadcast_threshold

    def join(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join to ``rows``; ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``."""
        if how not in ("left", "inner", "left_semi", "left_anti"):
            raise ValueError(f"a lookup cannot do a {how} join")
        if self.is_small:
            return equi_join(
                rows, F.broadcast(self.table), self.keys, how, self.nulls_match
            )
        rows = materialize(rows)
        hot_keys = F.broadcast(materialize(self._hot_keys(rows)))
        num_salts = F.coalesce("_salts", F.lit(1))
        salted_rows = equi_join(
            rows, hot_keys, self.keys, "left", nulls_match=True
        ).select(
            *map(as_column, rows.columns),
            F.pmod(_row_hash(rows), num_salts).alias("_salt"),
        )
        salted_lookup = equi_join(
            self.table, hot_keys, self.keys, "left", nulls_match=True
        ).select(
            *map(as_column, self.table.columns),
            F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt"),
        )
        # Force a sort-merge join, since Spark may underestimate the table's size and broadcast it anyway.
        joined = equi_join(
            salted_rows,
            salted_lookup.hint("shuffle_merge"),
            [*self.keys, "_salt"],
            how,
            self.nulls_match,
        )
        return joined.drop("_salt")

    def _hot_keys(self, rows: DataFrame) -> DataFrame:
        """Return the most skewed keys. Keys beyond the limit are comparatively small and are joined unsalted."""
        keys = [as_column(key) for key in self.keys]
        num_salts = ceil_divide(F.count("*"), self.rows_per_salt).alias("_salts")
        hot_keys = rows.groupBy(*keys).agg(num_salts).where(F.col("_salts") > 1)
        return hot_keys.orderBy(F.desc("_salts"), *keys).limit(MAX_HOT_KEYS)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Perform a one-off join of a lookup table to ``rows``; see :class:`LookupTable`."""
    return LookupTable(table, on, nulls_match=nulls_match).join(rows, how)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialize a table and mark it for broadcast if its measured size is small. Use for joins without skew."""
    materialized_df = materialize(table)
    return (
        F.broadcast(materialized_df)
        if _estimate_size_bytes(materialized_df) <= BROADCAST_BYTES
        else materialized_df
    )


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an optionally null-safe equi-join that preserves the left side's keys and column order."""
    aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    conditions = [
        (
            as_column(key).eqNullSafe(F.col(alias))
            if nulls_match
            else as_column(key) == F.col(alias)
        )
        for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def shard_for_block_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_shard_size: int,
    right_shard_size: int,
    sample_factor: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Shard two tables so that rows sharing a join key can be compared with a bounded amount of work per task.

    Each key is split into shards of about ``left_shard_size`` and ``right_shard_size`` rows. Both tables gain the
    :data:`TILE_KEYS` columns and are co-partitioned, so every left/right row pair for a key occurs in exactly one
    tile (pair of shards). Keys missing from either side are dropped. Each input is read twice.

    For high-cardinality keys, exact counts cost more than the comparison. With ``sample_factor`` above 1, counts are
    estimated from a ``1 / sample_factor`` sample, only the large keys are looked up, and no key is dropped.
    """
    tagged_keys = left.select(*on, F.lit(True).alias("_left")).unionByName(
        right.select(*on, F.lit(False).alias("_left"))
    )
    is_estimated = sample_factor > 1
    shard_counts = (
        (tagged_keys.sample(1 / sample_factor, seed=0) if is_estimated else tagged_keys)
        .groupBy(*on)
        .agg(
            ceil_divide(F.count_if("_left") * sample_factor, left_shard_size).alias(
                "_left_shards"
            ),
            ceil_divide(
                F.count_if(~F.col("_left")) * sample_factor, right_shard_size
            ).alias("_right_shards"),
            (F.count("*") * sample_factor).alias("_key_rows"),
        )
    )
    if is_estimated:
        shard_counts = materialize(shard_counts)
        shard_lookup = LookupTable(
            shard_counts.where("_left_shards > 1 OR _right_shards > 1"), on
        )
    else:
        shard_lookup = LookupTable(
            shard_counts.where("_left_shards > 0 AND _right_shards > 0"), on
        )
        shard_counts = shard_lookup.table
    num_tasks = task_count(
        left.sparkSession, shard_counts.agg(F.sum("_key_rows")).first()[0] or 0
    )

    def partition_by_tile(
        rows: DataFrame, shard_col: str, other_shard_col: str
    ) -> DataFrame:
        tiled_df = shard_lookup.join(rows, "left" if is_estimated else "inner").select(
            *rows.columns,
            F.pmod(_row_hash(rows), F.greatest(f"{shard_col}s", F.lit(1))).alias(
                shard_col
            ),
            F.explode(
                F.sequence(F.lit(0), F.greatest(f"{other_shard_col}s", F.lit(1)) - 1)
            ).alias(other_shard_col),
        )
        return tiled_df.repartition(num_tasks, *on, *TILE_KEYS)

    return partition_by_tile(left, *TILE_KEYS), partition_by_tile(
        right, *reversed(TILE_KEYS)
    )


def apply_bloom_filter(
    rows: DataFrame, build_df: DataFrame, hash_col: str
) -> DataFrame:
    """Keep rows whose 64-bit hash is in ``build_df``, plus some false positives, using a fixed-size broadcast bitmap."""
    word_index = F.pmod(F.shiftright(hash_col, 6), F.lit(_BLOOM_FILTER_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(hash_col, F.lit(64)).cast("int")
    )
    bitmap = materialize(
        build_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    is_set = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    return rows.join(F.broadcast(bitmap), is_set, "left_semi")


def join_outer(dfs: Iterable[DataFrame], on: str | Sequence[str]) -> DataFrame:
    """Full outer join tables that each have one row per key, using a single shuffle instead of one per table."""
    keys = [on] if isinstance(on, str) else list(on)
    dfs = list(dfs)
    value_cols = [name for df in dfs for name in df.columns if name not in keys]
    if len(value_cols) != len(set(value_cols)):
        raise ValueError("the tables may share no column but the key")
    unioned_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    return unioned_df.groupBy(*keys).agg(
        *(F.max(as_column(name)).alias(name) for name in value_cols)
    )


def attach_features(
    spine: DataFrame,
    feature_tables: Mapping[str, DataFrame],
    on: str,
    fill: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Left join named per-entity feature tables to a spine without adding or dropping rows.

    Each table is checked for unique keys to prevent join fan-out. Null features are filled with 0, or with the
    column's value in ``fill``, where ``None`` leaves them null.

    Each table's features are packed into one struct, so its shuffled rows don't carry every other table's columns.
    """
    feature_cols = {
        name: [column for column in table.columns if column != on]
        for name, table in feature_tables.items()
    }
    defaults = {
        column: (fill or {}).get(column, 0)
        for columns in feature_cols.values()
        for column in columns
    }
    if len(defaults) != sum(map(len, feature_cols.values())):
        raise ValueError("the tables may share no column but the key")
    struct_dfs = (
        assert_unique_key(table, on, name).select(
            on, F.struct(*map(as_column, feature_cols[name])).alias(f"_block_{index}")
        )
        for index, (name, table) in enumerate(feature_tables.items())
    )
    joined_df = lookup_join(spine, join_outer(struct_dfs, on), on).select(
        *map(as_column, spine.columns),
        *(f"_block_{index}.*" for index in range(len(feature_tables))),
    )
    return joined_df.withColumns(
        {
            name: F.coalesce(as_column(name), F.lit(value))
            for name, value in defaults.items()
        }
    )


def flag_membership(
    df: DataFrame, key_tables: Mapping[str, DataFrame], on: str
) -> DataFrame:
    """Add a 0/1 column per named table, indicating whether it contains the row's key. Duplicate keys add no rows."""
    flag_dfs = (
        keys.select(on, F.lit(1).alias(name)) for name, keys in key_tables.items()
    )
    return lookup_join(df, join_outer(flag_dfs, on), on).fillna(0, list(key_tables))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_periods(
    extracts: Mapping[Any, DataFrame], period_col: str = "period"
) -> DataFrame:
    """Union periodic extracts on their common columns, tagging each row with its period."""
    first_df, *other_dfs = extracts.values()
    common_cols = [
        name
        for name in first_df.columns
        if name != period_col and all(name in df.columns for df in other_dfs)
    ]
    return union_all(
        df.select(*map(as_column, common_cols), F.lit(period).alias(period_col))
        for period, df in extracts.items()
    )


def _row_hash(df: DataFrame) -> Column:
    """Hash a row's values into a deterministic salt, so a retried task sends each row to the same partition."""
    return F.xxhash64(
        *(as_column(name) for name, dtype in df.dtypes if "map<" not in dtype)
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    def estimate_value_bytes(column: Column, dtype: DataType) -> Column:
        if isinstance(dtype, ArrayType) and not isinstance(
            dtype.elementType, _VARIABLE_WIDTH_TYPES
        ):
            return 8 * F.array_size(column)
        if isinstance(dtype, StructType) and not any(
            isinstance(field.dataType, _VARIABLE_WIDTH_TYPES) for field in dtype
        ):
            return F.lit(8 * (len(dtype) + 1))
        return F.octet_length(column.cast("string"))

    variable_fields = [
        field
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    variable_bytes = row_sum(
        [
            estimate_value_bytes(as_column(field.name), field.dataType)
            for field in variable_fields
        ]
    )
    return df.agg(F.sum(variable_bytes + 8 * (len(df.columns) + 1))).first()[0] or 0
