"""End-to-end marketplace pipeline, from raw sheets to segmentation and the dashboard."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillmark import schemas
from tillmark.functions.literals import inline_table
from tillmark.operators import quality, rfm
from tillmark.operators.assortment import REVENUE_LIMITS, XYZ_LIMITS, class_transitions
from tillmark.plans import dashboard, segmentation, sheets
from tillmark.session import run_concurrently
from tillmark.sources.store import TableStore
from tillmark.sources.tables import Source, open_source

_TABLES = ("shoppers", "purchases")

# The (key, class, revenue) column names for each segmentation.
_CLASSIFICATIONS = {
    "abc_xyz": ("category", "abc_xyz", "revenue"),
    "rfm": ("user_id", "rfm", "monetary"),
}


def marketplace_refresh(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    as_of: str = sheets.SHEET_DATE,
    abc_limits: Sequence[float] = REVENUE_LIMITS,
    xyz_limits: Sequence[float] = XYZ_LIMITS,
    bins: int = rfm.BINS,
) -> DataFrame:
    """Load both raw tables, reclassify categories and buyers, and return their class transitions.

    The load, classifications, dashboard and ``class_changes`` are committed in that order and all
    reflect the same snapshot. If a step fails, later steps do not run. The baseline for comparison
    is read from the destination, falling back to the source for any missing table.
    """
    store = TableStore(spark, destination)
    inputs = open_source(spark, source)
    baseline = {name: inline_table(spark, [], schemas.TABLES[name]) for name in _TABLES}
    for existing_tables in (inputs, store.snapshot()):
        baseline |= {
            name: existing_tables[name] for name in _TABLES if name in existing_tables
        }

    def classify(tables: Source) -> list[DataFrame]:
        category_task = partial(
            segmentation.category_classes, spark, tables, abc_limits, xyz_limits
        )
        buyer_task = partial(segmentation.scored_buyers, spark, tables, bins)
        return run_concurrently(spark, [category_task, buyer_task])

    previous_classes = classify(baseline)
    sheets.marketplace_load(spark, inputs, store.folder.path, as_of)
    snapshot = store.snapshot()
    output_names = ("category_classes", "scored_buyers")
    published = store.publish(dict(zip(output_names, classify(snapshot))))
    dashboard.marketplace_dashboard(spark, snapshot, store.folder.path)

    changes = {
        scheme: class_transitions(
            previous.select(*columns), published[name].select(*columns)
        )
        for (scheme, columns), previous, name in zip(
            _CLASSIFICATIONS.items(), previous_classes, output_names
        )
    }
    return store.publish(
        {"class_changes": quality.union_reports("segmentation", changes)}
    )["class_changes"]
