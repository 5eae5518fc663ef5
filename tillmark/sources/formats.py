"""Supported file formats, with reader and writer options for lossless round trips."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FAIL_FAST_OPTIONS = {
    "mode": "FAILFAST",
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
}

_WRITE_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": _TIMESTAMP_OPTIONS,
    "csv": {**_CSV_DIALECT, **_TIMESTAMP_OPTIONS, "lineSep": "\n"},
}
FORMATS = tuple(_WRITE_OPTIONS)


def read_options(file_format: str) -> dict[str, str]:
    """Return reader options that fail on corrupt files instead of returning partial data."""
    if file_format != "csv":
        return dict(_FAIL_FAST_OPTIONS)
    # Nulls are written as empty fields and empty strings as "". The reader distinguishes them
    # only if nullValue is a non-empty sentinel that never occurs in the data.
    null_sentinel = uuid.uuid4().hex
    header_validation = {"enforceSchema": "false"}
    lossless_options = {"multiLine": "true", "nullValue": null_sentinel}
    return {
        **_FAIL_FAST_OPTIONS,
        **_CSV_DIALECT,
        **header_validation,
        **lossless_options,
    }


def write_dataset(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``df`` to ``path``, which must not already exist."""
    if file_format not in FORMATS:
        raise ValueError(
            f"format must be one of {', '.join(FORMATS)}, not {file_format!r}"
        )
    if file_format == "csv" and len(df.columns) == 1:
        error_message = "a null that is alone on its line cannot be read back from CSV"
        df = df.filter(F.assert_true(df[0].isNotNull(), error_message).isNull())
    writer = df.write.format(file_format).options(**_WRITE_OPTIONS[file_format])
    writer.partitionBy(*partition_by).save(path)


def read_dataset(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read files or directories with an explicit schema."""
    reader = spark.read.format(file_format).schema(schema)
    return reader.options(**read_options(file_format)).load(paths)
