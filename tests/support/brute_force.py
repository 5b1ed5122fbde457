"""Brute-force reference implementations for logic that cannot be expressed in SQL."""

from __future__ import annotations

from collections.abc import Hashable, Iterable
from zipfile import BadZipFile

import pyarrow as pa
import pyarrow.parquet as pq

from feeledger.schemas import CELL_COLUMNS
from tests.support.workbooks import read_cells


def read_submitted_workbooks(folder: str) -> list[dict]:
    """Return each workbook with its error (``fault``), parsed ``rows`` and ``loaded`` subset."""
    workbooks = []
    for entry in pq.read_table(f"{folder}/payment_workbooks.parquet").to_pylist():
        sheet, error = {}, None
        try:
            sheet = read_cells(entry.pop("content"), "Payments")
        except BadZipFile:
            error = "unreadable"
        except KeyError:
            error = "no_sheet"
        rows, loaded = [], []
        for row_number, cells in sorted(sheet.items()):
            record = dict(zip(CELL_COLUMNS, map(cells.get, "ABCDEFGHI")))
            if row_number >= 2 and any(record.values()):
                rows.append(
                    {
                        **entry,
                        "row_id": row_number - 2,
                        "sheet_row": row_number,
                        **record,
                    }
                )
                if record["payee_name"] and row_number == len(loaded) + 2:
                    loaded.append(rows[-1])
        workbooks.append({**entry, "fault": error, "rows": rows, "loaded": loaded})
    return workbooks


def read_workbook_lines(folder: str) -> pa.Table:
    """Return the untyped workbook rows that ingestion loads, in the raw payments layout."""
    return pa.Table.from_pylist(
        [row for w in read_submitted_workbooks(folder) for row in w["loaded"]]
    )


def find_connected_components(
    edges: Iterable[tuple[Hashable, Hashable]],
) -> list[tuple[set, set]]:
    """Return (items, keys) for each connected component of a bipartite (item, key) edge list."""
    components: list[tuple[set, set]] = []
    for item, key in edges:
        connected = [
            component
            for component in components
            if item in component[0] or key in component[1]
        ]
        merged = {item}.union(*(c[0] for c in connected)), {key}.union(
            *(c[1] for c in connected)
        )
        components = [
            component for component in components if component not in connected
        ] + [merged]
    return components


def edit_distance(a: str, b: str) -> int:
    """Return the Levenshtein distance between two strings."""
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b, 1):
            costs.append(
                min(
                    prev_costs[j] + 1,
                    costs[-1] + 1,
                    prev_costs[j - 1] + (char_a != char_b),
                )
            )
    return costs[-1]
