"""Helpers for writing test source tables without Spark."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortkit.sources.tables import SCHEMAS

NON_NULL_COLUMNS = {
    "enrollment": ("span_id", "person_id"),
    "claim_lines": ("line_id", "claim_id", "member_id"),
    "pharmacy_fills": ("fill_id", "member_id"),
    "member_conditions": ("member_id", "condition_code"),
    "member_measures": ("person_id", "measure_year"),
    "contacts": ("case_id", "feed"),
    "care_roster": ("row_no", "person_id"),
    "member_years": ("record_id", "person_id", "plan_year"),
    "code_lists": ("kind", "field", "code", "label"),
    "area_census": ("zip", "census_year"),
    "plan_changes": ("plan_id", "plan_year"),
    "measure_summary": ("contract", "dashboard_year", "load_month"),
}
TABLES_WITHOUT_DUPLICATES = ("care_roster", "member_years")
SKEWED_COLUMNS = (
    "member_id",
    "contract",
    "market",
    "procedure_code",
    "note",
    "prior_score",
    "urgency",
)

# Synthetic edge cases that no source system is expected to send.
EDGE_CASE_STRINGS = ("", " ", "*", "\t*0042 ", "NULL", 'é, "ü"', "a/b=c", "日本")


def write_tables(output_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write every source table. Omitted tables are empty, and omitted columns are null."""
    for name in SCHEMAS:
        write_rows(output_dir / f"{name}.parquet", name, tables.pop(name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(output_dir)


def write_rows(path: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    """Write one Parquet file with the schema of a source table."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    assert all(
        set(row) <= set(schema.names) for row in rows
    ), f"unknown columns for {table_name}"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_dirty_copy(source_dir: Path, output_dir: Path) -> str:
    """Copy the tables, injecting nulls, edge-case strings, skew and duplicates where key constraints allow."""
    rng = random.Random(7)
    for name, non_null_columns in NON_NULL_COLUMNS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = list({tuple(row.values()): row for row in table.to_pylist()}.values())
        for field in table.schema:
            skew_value = next(
                (row[field.name] for row in rows if row[field.name]), None
            )
            for row in rows:
                draw = rng.random()
                if draw < 0.04 and field.name not in non_null_columns:
                    row[field.name] = None
                elif (
                    draw < 0.06
                    and field.name not in non_null_columns
                    and pa.types.is_string(field.type)
                ):
                    row[field.name] = rng.choice(EDGE_CASE_STRINGS)
                elif draw > 2 / 3 and field.name in SKEWED_COLUMNS:
                    row[field.name] = skew_value
        if name not in TABLES_WITHOUT_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 4)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
