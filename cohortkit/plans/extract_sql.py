"""DuckDB SQL fragments for the modelling extract, shared by the other ``*_sql`` modules."""

from collections.abc import Sequence

from cohortkit.plans.extract import FEATURES

LABELLED = "(SELECT * FROM member_years WHERE lapsed IN (0, 1))"


def build_unpivot_sql(
    columns: Sequence[str] = FEATURES,
    source: str = "member_years",
    kind: str = "DOUBLE",
) -> str:
    """Build a subquery that unpivots ``columns`` into rows of name (``feature``), index (``place``) and value (``x``)."""
    selects = (
        f"SELECT record_id, member_id, plan_year, market, lapsed, '{name}' AS feature, {index} AS place,"
        f" {name}::{kind} AS x FROM {source}"
        for index, name in enumerate(columns)
    )
    return f"({' UNION ALL '.join(selects)})"
