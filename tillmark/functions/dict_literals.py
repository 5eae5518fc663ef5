"""Parse Python dict literals, such as ``{'key': 'text', 'other': None}``, from a string column.

These are not JSON and Spark's parser cannot handle all of them, so an Arrow UDF parses each
distinct string once per batch. Flat dicts of simple strings, by far the most common case, use
vectorized Arrow kernels. The rest fall back to ``ast.literal_eval``, which never executes them.
"""

from __future__ import annotations

import ast
import warnings
from collections.abc import Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SIMPLE_STRING_PATTERN = r"'[^'\\\x00-\x1f]*'"
_SIMPLE_DICT_PATTERN = rf"\A\{{{_SIMPLE_STRING_PATTERN}: {_SIMPLE_STRING_PATTERN}(?:, {_SIMPLE_STRING_PATTERN}: {_SIMPLE_STRING_PATTERN})*\}}\z"


def extract_dict_columns(
    df: DataFrame, column: str, keys: Mapping[str, str]
) -> DataFrame:
    """Replace a column of dict literals with one column per requested top-level key.

    ``keys`` maps each key to its type, ``string`` or ``double``. A key that is present overrides a
    column of the same name; ``None`` or a value of the wrong type becomes null. Malformed or
    non-dict input is treated as an empty dict.
    """
    if not set(keys.values()) <= {"string", "double"}:
        raise ValueError("keys must be of type string or double")
    fields_ddl = ", ".join(
        f"{key} {dtype}, has_{key} boolean" for key, dtype in keys.items()
    )

    @F.arrow_udf(f"struct<{fields_ddl}>")
    def parse_dicts(texts: pa.Array) -> pa.Array:
        return _parse_batch(texts, keys)

    key_columns = {
        key: F.expr(
            f"if(_dict.has_{key}, _dict.{key}, {key if key in df.columns else 'NULL'})"
        )
        for key in keys
    }
    return (
        df.withColumn("_dict", parse_dicts(column))
        .withColumns(key_columns)
        .drop(column, "_dict")
    )


def _parse_batch(texts: pa.Array, keys: Mapping[str, str]) -> pa.Array:
    encoded = texts.dictionary_encode()
    distinct = encoded.dictionary
    is_simple = pc.match_substring_regex(distinct, _SIMPLE_DICT_PATTERN).to_numpy(
        zero_copy_only=False
    )
    parsed = pa.concat_arrays(
        [
            _parse_simple_dicts(distinct.filter(is_simple), keys),
            _parse_dicts_by_row(distinct.filter(~is_simple), keys),
        ]
    )
    inverse_permutation = np.argsort(~is_simple, kind="stable").argsort()
    return parsed.take(inverse_permutation).take(encoded.indices)


def _parse_simple_dicts(texts: pa.Array, keys: Mapping[str, str]) -> pa.Array:
    # Splitting a simple dict on quotes yields four tokens per entry: separator, key, colon, value.
    token_lists = pc.split_pattern(texts, "'")
    tokens = token_lists.flatten()
    row_indices = pc.list_parent_indices(token_lists).to_numpy()
    key_indices = np.flatnonzero(
        (np.arange(len(tokens)) - token_lists.offsets.to_numpy()[row_indices]) % 4 == 1
    )
    key_names = tokens.take(key_indices)

    fields = {}
    for key, dtype in keys.items():
        match_indices = key_indices[
            pc.equal(key_names, key).to_numpy(zero_copy_only=False)
        ]
        last_value_indices = np.zeros(len(texts), np.int64)
        np.maximum.at(last_value_indices, row_indices[match_indices], match_indices + 2)
        values = tokens.take(pa.array(last_value_indices, mask=last_value_indices == 0))
        fields[key] = (
            values.cast(dtype) if dtype == "string" else pa.nulls(len(texts), dtype)
        )
        fields[f"has_{key}"] = pa.array(last_value_indices > 0)
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def _parse_dicts_by_row(texts: pa.Array, keys: Mapping[str, str]) -> pa.Array:
    with warnings.catch_warnings(action="ignore"):
        records = [_parse_dict_literal(text) for text in texts.to_pylist()]
    fields = {}
    for key, dtype in keys.items():
        convert = _as_text if dtype == "string" else _as_number
        fields[key] = pa.array([convert(record.get(key)) for record in records], dtype)
        fields[f"has_{key}"] = pa.array(
            [key in record for record in records], pa.bool_()
        )
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def _parse_dict_literal(text: str) -> dict:
    try:
        value = ast.literal_eval(text)
    except (
        SyntaxError,
        ValueError,
        TypeError,
        OverflowError,
        MemoryError,
        RecursionError,
    ):
        return {}
    return value if isinstance(value, dict) else {}


def _as_text(value: Any) -> str | None:
    if not isinstance(value, str):
        return None
    # Escape sequences can produce surrogate code points, which UTF-8 cannot encode.
    return value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _as_number(value: Any) -> float | None:
    try:
        return float(value) if type(value) in (int, float) else None
    except OverflowError:
        return None
