"""Edge-case variations of the sample tables. All corrupted values are synthetic test data."""

import math
import random
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tillmark import schemas

# Non-nullable columns, and tables whose first column is a unique key.
_NON_NULL_COLUMNS = {"id", "pulled_at", "fetched_at", "lat", "lon", "location_id"}
_UNIQUE_KEY_TABLES = {
    "platform_users",
    "user_entries",
    "marketing_metrics",
    "shoppers",
    "purchases",
    "ml_users",
}
_JOIN_KEYS = {"user_id", "product_id", "order_id", "location_id"}

# The German sharp s is excluded because DuckDB does not uppercase it to "SS".
_EDGE_CASE_TEXTS = [
    "",
    " ",
    "ǆ",
    "😀",
    "￮",
    'a"b\\,\r\n',
    "NULL",
    "é",
    "é",
    "x" * 40_000,
]
_DATE_TEXTS = [
    "1000-01-01",
    "2025-07-01 00:00:01",
    "29-02-2023",
    "31/12/2999",
    "2024-01-01 ",
]
_EXTREMES_BY_NAME = {
    "profession": [*_EDGE_CASE_TEXTS, "doct😀r", "ARTIS\n"],
    "join_date": _DATE_TEXTS,
    "purchase_date": _DATE_TEXTS,
    "amount": ["999999999999999.999", "1e15", ".0005", "-1E-3", "+7,", "1_000", "٣"],
    "created_at": [
        "0001-01-01 00:00:00",
        "9999-12-31 23:59:59.999999",
        "2023-05-01 24:00:00",
    ],
}
_EXTREMES_BY_TYPE = {
    "double": [math.nan, math.inf, -math.inf, -0.5, 100.999, 1e9],
    "int32": [2**31 - 1, -(2**31), 0, 400],
    "int64": [10**15, -7, 0],
    "timestamp[us]": [
        datetime(1582, 10, 10),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2024, 3, 10, 2, 30),
        datetime(2200, 2, 28, 23, 59, 59),
    ],
}


def write_variation(source_dir, target_dir, transform):
    """Copy each table to ``target_dir``, replacing its rows with ``transform(name, table)``."""
    for name in schemas.TABLES:
        original = pq.read_table(source_dir / f"{name}.parquet")
        transformed = pa.Table.from_pylist(transform(name, original), original.schema)
        pq.write_table(transformed, target_dir / f"{name}.parquet")
    return target_dir


def emptied(name, table):
    return []


def roughened(name, table):
    """Inject nulls, skew a third of the rows to one hot key, and add duplicates where allowed."""
    rows = table.to_pylist()
    rng = random.Random(name)
    hot_key_row = dict(rows[len(rows) // 2])
    for row in rows:
        if rng.random() < 1 / 3:
            row.update({key: hot_key_row[key] for key in _JOIN_KEYS & row.keys()})
        row.update(
            {
                column: None
                for column in row
                if column not in _NON_NULL_COLUMNS and rng.random() < 0.1
            }
        )
    rows = _deduplicate_by_id(rows)
    if name not in _UNIQUE_KEY_TABLES:
        rows += rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 3)
    rng.shuffle(rows)
    return rows


def stretched(name, table):
    """Spread ids across the 64-bit range and inject extreme values for each data type."""
    rng, rows = random.Random(name), table.to_pylist()
    for row in rows:
        for column, value in row.items():
            if column in {"id", *_JOIN_KEYS} and isinstance(value, int):
                row[column] = value + (value % 3 - 1) * 2**62
            elif (
                column not in _NON_NULL_COLUMNS
                and value is not None
                and rng.random() < 0.04
            ):
                row[column] = rng.choice(
                    _get_extreme_values(column, table.field(column).type)
                )
    return _deduplicate_by_id(rows)


def _get_extreme_values(column, data_type):
    if pa.types.is_decimal(data_type):
        step = Decimal(1).scaleb(-data_type.scale)
        max_value = (10**data_type.precision - 1) * step
        return [max_value, -max_value, step, -step]
    if pa.types.is_string(data_type):
        return _EXTREMES_BY_NAME.get(column, _EDGE_CASE_TEXTS)
    return _EXTREMES_BY_TYPE[str(data_type)]


def _deduplicate_by_id(rows):
    return list({row.get("id", index): row for index, row in enumerate(rows)}.values())
