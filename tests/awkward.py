"""Generate a snapshot full of schema-valid edge cases. All anomalies are synthetic test data."""

from __future__ import annotations

import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from portledger.schema import (
    DECLARATION_FEED,
    FACT,
    IMPORTER_FEED,
    INPUT_TABLES,
    STAR_TABLES,
)

_SURROGATE_KEYS = {table.surrogate_key for table in STAR_TABLES.values()}
_EXTREME_VALUES = {
    "declared_value": ["0.00", "0.01", "-0.01", "99999999.99"],
    "weight_kg": ["0.000", "1.001", "999999999.999"],
    "duty_amount": ["0.00", "9999999999.99"],
    "risk_score": ["-999.99", "0.00", "100.00", "100.01", "999.99"],
}
_EDGE_CASE_STRINGS = [
    "",
    " ",
    "\t",
    "a,b",
    'say "hi"',
    "two\r\nlines",
    "back\\slash",
    "NULL",
    "éж😀",
]


def write_edge_case_snapshot(source: Path, target: Path) -> str:
    """Copy a snapshot, injecting very large and negative keys, hot keys, duplicates, nulls and edge-case values."""
    rng = random.Random(7)
    hot_key_row = (
        pq.read_table(source / f"{FACT.name}.parquet").drop_null().to_pylist()[-1]
    )
    for name in (*STAR_TABLES, *INPUT_TABLES):
        table = pq.read_table(source / f"{name}.parquet")
        rows = table.to_pylist()
        if name in (DECLARATION_FEED.name, IMPORTER_FEED.name):
            rows = list({row["feed_id"]: row for row in rows}.values())
        for row in rows:
            if name in (FACT.name, DECLARATION_FEED.name):
                _corrupt_declaration(row, hot_key_row, rng)
            for column in {
                "importer_name",
                "importer_id",
                "importer_type",
                "description",
            } & row.keys():
                if random.Random(f"{column} {row[column]}").random() < 0.2:
                    row[column] = random.Random(row[column] or "").choice(
                        _EDGE_CASE_STRINGS
                    )
            for column in _SURROGATE_KEYS & row.keys():
                row[column] = (
                    None if row[column] is None else (row[column] - 30) * 400_000_007
                )
        if name in (DECLARATION_FEED.name, IMPORTER_FEED.name):
            rows += [rows[0]] * (len(rows) // 2) + rows[::5]
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )
    return str(target)


def _corrupt_declaration(row: dict, hot_key_row: dict, rng: random.Random) -> None:
    for column in ("declaration_no", *FACT.foreign_keys):
        if rng.random() < 1 / 3:
            row[column] = hot_key_row[column]
    for column, values in _EXTREME_VALUES.items():
        if rng.random() < 0.05:
            row[column] = Decimal(rng.choice(values))
    for column in ("risk_level", "inspection_result", "currency_code"):
        if rng.random() < 0.05:
            row[column] = rng.choice(_EDGE_CASE_STRINGS)
    for column in FACT.business_columns:
        if rng.random() < 0.08:
            row[column] = None
