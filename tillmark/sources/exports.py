"""Table exports with control totals for downstream reconciliation."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillmark.operators.quality import aggregate_per_column, union_reports
from tillmark.sources.store import TableStore

_log = logging.getLogger(__name__)


def export_tables(
    store: TableStore, tables: Mapping[str, DataFrame], file_format: str = "csv"
) -> DataFrame:
    """Overwrite the named datasets, read them back and return their :func:`control_totals`."""
    exported = store.publish(tables, file_format)
    for name in tables:
        _log.info("exported %s to %s", name, *exported.folders(name))
    return union_reports(
        "dataset", {name: control_totals(exported[name]) for name in tables}
    )


def control_totals(df: DataFrame) -> DataFrame:
    """Return row and null counts per column, plus total code points for string columns."""

    def build_metrics(column: str, dtype: str) -> dict[str, str]:
        char_count_sql = f"coalesce(sum(length({column})), 0)"
        return {
            "row_count": "count(*)",
            "null_count": f"count(*) - count({column})",
            "char_count": char_count_sql if dtype == "string" else "bigint(NULL)",
        }

    return aggregate_per_column(df, df.dtypes, build_metrics)
