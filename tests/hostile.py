"""Inject synthetic edge cases into a copy of a sample export while keeping keys and types valid."""

import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from caseloom.conventions import CASE_ID_COL, ORDINAL_COLS, resolve_target_type
from caseloom.sources.catalog import STANDARD_TABLES
from tests.helpers import INF, NAN

KEYS = (CASE_ID_COL, *ORDINAL_COLS)
EMPTIED_TABLE = "deposit_1"
ALL_NULL_COLUMNS = ("enq90_L", "purpose_M", "hired_D", "collateral_M", "prevdebt_A")
EDGE_CASE_DATES = [
    date(1, 1, 1),
    date(1582, 10, 10),
    date(1969, 12, 31),
    date(2018, 11, 4),
    date(9999, 12, 31),
]
EDGE_CASE_STRINGS = ["", " ", "null", "it's \\ ${x}", "ｚ", "𝐙", "long " * 500]


def write_edge_case_copy(export_dir: Path, output_dir: Path) -> str:
    """Copy an export, injecting very large and negative IDs, an empty table, all-null columns and extreme values."""
    for name in (*STANDARD_TABLES, "tax_registry_c_1"):
        table = pq.read_table(export_dir / f"{name}.parquet")
        rows = (
            []
            if name == EMPTIED_TABLE
            else [
                _inject_edge_cases(name, row, table.schema) for row in table.to_pylist()
            ]
        )
        random.Random(name).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            output_dir / f"{name}.parquet",
            row_group_size=500,
        )
    return str(output_dir)


def _inject_edge_cases(table_name: str, row: dict, schema: pa.Schema) -> dict:
    """Inject edge-case values, seeded by table name and row key so that duplicate rows stay identical."""
    rng = random.Random(f"{table_name} {[row.get(key) for key in KEYS]}")
    if row[CASE_ID_COL] is not None:
        row[CASE_ID_COL] = (row[CASE_ID_COL] - 1_000_200) * 1_000_000_000_039
    if table_name == "case_base":
        return row
    for col_index, field in enumerate(schema):
        if field.name in ALL_NULL_COLUMNS:
            row[field.name] = None
        elif field.name not in KEYS and rng.random() < 0.03:
            row[field.name] = rng.choice([None, *_edge_case_values(field, col_index)])
    return row


def _edge_case_values(field: pa.Field, col_index: int) -> list:
    if field.type == pa.float64():
        # Most columns stay finite, so that there are still correlated pairs to prune.
        return [NAN, INF, -INF, -0.0] if col_index % 3 == 0 else [-0.0]
    if field.type == pa.date32():
        return EDGE_CASE_DATES
    if field.type == pa.string():
        values_by_type = {
            "string": EDGE_CASE_STRINGS,
            "date": [day.isoformat() for day in EDGE_CASE_DATES],
            "double": ["-0", "+1.5e3"],
        }
        return values_by_type.get(resolve_target_type(field.name, "string"), [])
    return []
