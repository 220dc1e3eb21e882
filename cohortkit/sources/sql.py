"""Run parameterised Spark SQL queries."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession,
    query: str,
    params: Mapping[str, Any] | None = None,
    **tables: DataFrame,
) -> DataFrame:
    """Run a SQL query, binding ``:name`` markers to ``params`` and ``{name}`` placeholders to ``tables``.

    A list can be bound as ``IN (:name)``. It expands to one marker per item, which preserves predicate
    pushdown. For lists that grow with the data, use a semi join against a table instead.
    """
    bound_params = {}
    for name, value in (params or {}).items():
        if isinstance(value, list | tuple):
            if not value:
                raise ValueError(f"the list bound to :{name} is empty")
            item_params = {f"{name}__{index}": item for index, item in enumerate(value)}
            markers = ", ".join(f":{marker}" for marker in item_params)
            query = re.sub(rf"\(\s*:{re.escape(name)}\s*\)", f"({markers})", query)
            bound_params.update(item_params)
        else:
            bound_params[name] = value
    return spark.sql(query, args=bound_params, **tables)
