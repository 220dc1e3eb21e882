"""Synthetic minority oversampling (SMOTE; Chawla et al., 2002)."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import (
    as_column,
    zero_filled_columns_sql,
    point_sql,
    quoted,
)
from cohortkit.operators.checks import check_no_leakage
from cohortkit.operators.joins import lookup_join
from cohortkit.operators.neighbours import nearest_neighbours
from cohortkit.operators.ranking import row_number
from cohortkit.operators.sampling import (
    SEED,
    Share,
    class_sizes,
    to_fraction,
    seeded_hash,
    seeded_uniform,
)
from cohortkit.runtime import materialize


def smote(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    label: str,
    ratio: Share = 0.3,
    k: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Generate the synthetic rows needed to bring the minority class up to ``ratio`` of the majority class.

    Each row is interpolated a random ``fraction`` of the way from a random minority row (``base_id``) to a random
    one of its ``k`` nearest minority neighbours (``neighbour_id``). Null features are treated as 0. The result is
    empty if the class is already large enough or has fewer than two rows. Neighbours are only computed for the
    sampled base rows.
    """
    check_no_leakage(features, [key, label])
    sizes = class_sizes(df.dropna(subset=[label]), label)
    minority_label = min(sizes, key=lambda name: (sizes[name], name), default=None)
    minority_size = sizes.get(minority_label, 0)
    num_synthetic = (
        max(math.floor(to_fraction(ratio) * max(sizes.values())) - minority_size, 0)
        if minority_size > 1
        else 0
    )
    minority_df = df.where(as_column(label) == minority_label).selectExpr(
        quoted(key), quoted(label), *zero_filled_columns_sql(features)
    )

    samples_df = df.sparkSession.range(1, num_synthetic + 1).select(
        F.col("id").alias("synthetic_no"),
        (F.pmod(seeded_hash("id", seed, "base"), max(minority_size, 1)) + 1).alias(
            "_place"
        ),
    )
    base_df = materialize(
        samples_df.join(row_number(minority_df, [key], name="_place"), "_place")
    )
    neighbour_ids = F.slice(
        F.array_remove(F.col("neighbours.neighbour_id"), as_column(key)), 1, k
    )
    neighbour_index = F.pmod(
        seeded_hash("synthetic_no", seed, "neighbour"), F.array_size(neighbour_ids)
    ).cast("int")
    pairs_df = nearest_neighbours(
        base_df, minority_df, key, features, k + 1
    ).withColumns(
        {
            "neighbour_id": F.get(neighbour_ids, neighbour_index),
            "fraction": seeded_uniform("synthetic_no", seed, "fraction"),
        }
    )
    neighbour_features_df = minority_df.selectExpr(
        f"{quoted(key)} AS neighbour_id", f"{point_sql(features)} AS _end"
    )
    return lookup_join(
        pairs_df.drop("neighbours"), neighbour_features_df, "neighbour_id"
    ).selectExpr(
        "synthetic_no",
        f"{quoted(key)} AS base_id",
        "neighbour_id",
        "fraction",
        *(
            f"{x} + fraction * (_end[{index}] - {x}) AS {x}"
            for index, x in enumerate(map(quoted, features))
        ),
        quoted(label),
    )
