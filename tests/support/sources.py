"""Builders for small source tables used in tests. All rows and names are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from spokewise.sources.schemas import SCHEMAS

Row = dict[str, object]

INSPECTION = 1
FULL_SERVICE = 3
BASIC = 4
COMFORT = 5
UNLIMITED = 6
UNNAMED = 7
TWO_TIERS = 8
UNKNOWN_PACKAGE = 99

PACKAGES = [
    {"id": INSPECTION, "name": "Inspection"},
    {"id": FULL_SERVICE, "name": "FullService"},
    {"id": BASIC, "name": "Cargo Tier Basic 36"},
    {"id": COMFORT, "name": "Tier Comfort 36"},
    {"id": UNLIMITED, "name": "Tier Unlimited 36"},
    {"id": UNNAMED, "name": None},
    {"id": TWO_TIERS, "name": "From Tier Basic to Tier Comfort"},
]

_DATE_COLUMNS = ("sign_date", "consent_date", "start_date")
_TIMESTAMP_COLUMNS = ("create_date", "changed_at", "received_at")


def day(text: str) -> date:
    return date.fromisoformat(text)


def moment(text: str) -> datetime:
    return datetime.fromisoformat(text)


def _parse_temporal_columns(row: Row) -> Row:
    parsers = {
        **dict.fromkeys(_DATE_COLUMNS, day),
        **dict.fromkeys(_TIMESTAMP_COLUMNS, moment),
    }
    return {
        name: (
            parsers[name](value)
            if name in parsers and isinstance(value, str)
            else value
        )
        for name, value in row.items()
    }


def contract(number: int, **columns: object) -> Row:
    """Build an active, non-mandatory contract converted on 2025-07-01, with `columns` as overrides."""
    defaults = {
        "partner_id": 1,
        "sign_date": "2020-01-15",
        "consent_date": "2025-07-01",
        "consent_option": "opt-in",
        "consent_status": "done",
        "service_version": "2.0",
        "state_id": 5,
        "employee_count": 10,
        "is_mandatory": False,
    }
    return _parse_temporal_columns({"id": number, **defaults, **columns})


def lease(number: int, **columns: object) -> Row:
    """Build a basic-tier lease on contract 1 counted in August 2025, with `columns` as overrides."""
    defaults = {
        "contract_id": 1,
        "name": f"LS-{number}",
        "create_date": "2025-07-10 09:00",
        "start_date": "2025-08-01",
        "state": "active",
        "config_id": BASIC,
    }
    return _parse_temporal_columns({"id": number, **defaults, **columns})


def make_change_row(
    number: int, changed_at: str, row: Row, op: str = "update", **overrides: object
) -> Row:
    """Build a change feed record with `row` as its payload, or only the id for a delete."""
    payload = {"id": row["id"]} if op == "delete" else row
    metadata = {
        "change_id": number,
        "op": op,
        "changed_at": changed_at,
        "received_at": changed_at,
    }
    return _parse_temporal_columns({**metadata, **overrides, **payload})


def add_file(folder: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Atomically append a Parquet file to a table so a running stream never reads a partial file."""
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table]))
    file_name = f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(arrow_table, table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def write_source(folder: Path, **tables: Iterable[Mapping]) -> Path:
    """Write all source tables. Omitted tables are empty, except for default packages and one employer."""
    defaults = {"config": PACKAGES, "partner": [{"id": 1, "name": "Example Works"}]}
    for table in SCHEMAS:
        add_file(folder, table, tables.get(table, defaults.get(table, [])))
    return folder


def leases(*columns: Row) -> list[Row]:
    """Build one lease per set of column overrides, with ids starting at 1."""
    return [lease(number, **overrides) for number, overrides in enumerate(columns, 1)]


def uncountable_lease_fields(**columns: object) -> list[Row]:
    """Return column overrides for three leases excluded from counts by state or change type."""
    exclusions = [{"state": "closed"}, {"state": "Active"}, {"change_type_id": 1}]
    return [{**columns, **exclusion} for exclusion in exclusions]


def excluded_lease_fields(**columns: object) -> list[Row]:
    """Extend `uncountable_lease_fields` with a lease created at 00:00 on the default consent date."""
    return [
        *uncountable_lease_fields(**columns),
        {**columns, "create_date": "2025-07-01 00:00"},
    ]
