"""Generate synthetic dirty data by injecting edge cases that the landed schemas allow into the sample tables."""

import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Table name -> (non-nullable columns, primary key columns if any).
_TABLE_CONSTRAINTS = {
    "client_snapshots": (
        {"client_id", "snap_date", "adviser_code"},
        ("client_id", "snap_date", "adviser_code"),
    ),
    "flow_ledger": (
        {
            "client_id",
            "flow_date",
            "adviser_code",
            "channel",
            "direction",
            "amount",
            "loaded_at",
        },
        (),
    ),
    "account_moves": ({"kind"}, ()),
    "client_register": ({"loaded_at"}, ()),
    "monthly_returns": (
        {"client_id", "loaded_at", "report_date", "ret_month", "ret_year"},
        (),
    ),
    "holdings": ({"as_of", "custody", "loaded_at"}, ()),
    "survey_records": ({"loaded_at", "side"}, ()),
    "people": ({"crm_id", "person_name", "started_on"}, ("crm_id",)),
    "org_units": ({"unit_id", "unit_name"}, ("unit_id",)),
    "goal_sheets": ({"loaded_at", "row_id", "sheet"}, ("row_id",)),
    "processing_log": (
        {
            "log_id",
            "processing_id",
            "processing_type",
            "start_time",
            "status",
            "executed_by",
        },
        ("log_id",),
    ),
}
_EDGE_CASE_CELLS = (
    None,
    "",
    " ",
    "\N{NO-BREAK SPACE}\t",
    "nan",
    " None ",
    "A",
    "-",
    "a-20001 ",
    "31/02/2025",
    "01.07.2025",
    "2025-07-01 23:59:59",
    "01/07/2025 10:30",
    "1.234,56",
    "-0,005",
    "999999999999",
    "999999999999,01",
    "000012",
    "R$ 1.000,5-",
    'say "hi",\nthen \\ go',
    "AÇÃO 👍",
    "Filtros Aplicados: x",
    "2025-07",
    "202513",
    "SIM",
)


def _perturb_value(value, rng: random.Random):
    if isinstance(value, str):
        return rng.choice(["", " ", value.upper(), f" {value} ", f"{value}é"])
    if isinstance(value, Decimal):
        return rng.choice(
            [value * 0, -value, Decimal(1).scaleb(value.as_tuple().exponent) * 50]
        )
    if type(value) is date:
        return value + timedelta(days=rng.choice([-400, -31, -1, 1, 30, 200]))
    if isinstance(value, list):
        return [
            *value,
            *value[:1],
            None,
            *({**item, rng.choice(list(item)): None} for item in value[:3] if item),
        ]
    return value


def _perturb_rows(
    rows: list[dict],
    non_null_cols: set[str],
    key: tuple[str, ...],
    rng: random.Random,
    rate: float,
) -> list[dict]:
    perturbed = []
    for original in rows + rng.choices(rows, k=len(rows) // 4):
        row = dict(original)
        for column in row:
            if rng.random() < rate and (column,) != key:
                choices = [
                    rng.choice(rows)[column],
                    _perturb_value(row[column], rng),
                    *([] if column in non_null_cols else [None]),
                ]
                row[column] = rng.choice(choices)
        perturbed.append(row)
    return (
        list({tuple(row[column] for column in key): row for row in perturbed}.values())
        if key
        else perturbed
    )


def _corrupt_files(lines: list[dict], rng: random.Random) -> list[dict]:
    redelivered = [
        {**line, "file_path": f"filial são/+/{line['file_path']}"} for line in lines
    ]
    redelivered += [
        {**line, "arrived_at": line["arrived_at"] + timedelta(hours=30, microseconds=5)}
        for line in lines[::2]
    ]
    corrupted = []
    for line in lines + redelivered:
        cells = [
            rng.choice(_EDGE_CASE_CELLS) if rng.random() < 0.04 else cell
            for cell in line["cells"]
        ]
        if rng.random() > 0.05:
            corrupted.append(
                {
                    **line,
                    "cells": rng.choices(
                        [cells, cells[:-2], [*cells, "x"], []], [40, 1, 1, 1]
                    )[0],
                }
            )
    return corrupted


def write_edge_case_dataset(source_dir: str, target_dir: Path, seed: int) -> str:
    """Copy the tables, injecting nulls, ties, duplicates, unexpected values, missing lines and malformed cells."""
    rng = random.Random(seed)
    for name in (*_TABLE_CONSTRAINTS, "drop_files", "indicator_sheet"):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        if name in _TABLE_CONSTRAINTS:
            rate = {"goal_sheets": 0.01, "people": 0.2, "org_units": 0.3}.get(
                name, 0.08
            )
            rows = _perturb_rows(rows, *_TABLE_CONSTRAINTS[name], rng, rate)
        elif name == "drop_files":
            rows = _corrupt_files(rows, rng)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)
