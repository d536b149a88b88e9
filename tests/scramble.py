"""Create a corrupted copy of a dump, preserving only its key and not-null constraints.

All injected values are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tillbook.sources.tables import DUMP_TABLES, FEED_RESPONSE, Table

# Fraction of values affected by each of the four mutation types.
CORRUPTION_RATE = 0.03

# Local midnights bounding the half-year reporting period, and a time in New York's DST gap.
EDGE_CASE_TIMESTAMPS = [
    datetime(2024, 3, 31, 15),
    datetime(2024, 9, 30, 15),
    datetime(2024, 3, 10, 2, 30),
]


def corrupt_dump(source_dir: str, target_dir: str, seed: int) -> str:
    """Write a corrupted copy of the dump in ``source_dir`` to ``target_dir`` and return its path."""
    rng = random.Random(seed)
    for table in (*DUMP_TABLES, FEED_RESPONSE):
        source_table = pq.read_table(table.path_in(source_dir))
        columns = {
            name: values if name == "id" else _corrupt_column(table, name, values, rng)
            for name, values in source_table.to_pydict().items()
        }
        row_indices = list(range(source_table.num_rows))
        if table is FEED_RESPONSE:
            # Rows sharing an ID must stay identical: deduplicate, then add exact duplicates.
            row_indices = list(dict(zip(columns["id"], row_indices)).values())
            row_indices += rng.choices(row_indices, k=len(row_indices) // 5)
        rng.shuffle(row_indices)
        pq.write_table(
            pa.table(columns, source_table.schema).take(row_indices),
            table.path_in(target_dir),
        )
    return target_dir


def _corrupt_column(
    table: Table, column: str, values: list, rng: random.Random
) -> list:
    """Randomly replace values with null, another row's value, a hot value or an edge case."""
    candidates = [value for value in values if value is not None] or [None]
    is_nullable = column not in (*table.key, *table.required)
    mutations = [
        lambda value: None if is_nullable else value,
        lambda value: rng.choice(candidates),
        lambda value: rng.choice(candidates[:3]),
        lambda value: rng.choice(_edge_case_values(value)),
    ]
    return [
        (
            rng.choice(mutations)(value)
            if rng.random() < CORRUPTION_RATE * len(mutations)
            else value
        )
        for value in values
    ]


def _edge_case_values(value: object) -> list:
    match value:
        case bool():
            return [not value]
        case int():
            return [0, -1, value + 1, 999_999]
        case str():
            return ["", "0", "other", value.upper(), f"{value} ", f'{value}\r\n"\\']
        case Decimal():
            return [-value, value * 0, value + Decimal("0.05")]
        case datetime():
            return [
                *EDGE_CASE_TIMESTAMPS,
                value - timedelta(days=400),
                value + timedelta(days=400),
            ]
        case date():
            return [value - timedelta(days=400), value + timedelta(days=400)]
        case list():
            return [[], [None], [*value, None, *value]]
    return [value]
