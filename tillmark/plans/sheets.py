"""Clean the raw marketplace sheets and load them into the ``shoppers`` and ``purchases`` tables."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.literals import inline_table
from tillmark.loaders import marketplace
from tillmark.loaders.marketplace import REJECTED_PURCHASES, Sheet
from tillmark.operators import cleaning, quality
from tillmark.session import run_concurrently
from tillmark.sources import exports
from tillmark.sources.store import TableStore
from tillmark.sources.tables import Source, open_source, read_table, read_tables

# Default extract date of the raw sheets. Any later date in the data is invalid.
SHEET_DATE = "2025-07-01"

# Misspellings observed in the raw shopper data, keyed by the correct profession.
PROFESSION_TYPOS = {
    "ENGINEER": ("ENGNNEER", "ENGIOEER", "VNGINEER", "ENGENEER"),
    "DOCTOR": ("DOCTOE", "DODTOR", "DOCTER"),
    "SCIENTIST": ("SFIENTIST", "SCIEWTIST", "SCWENTIST", "ECIENTIST", "SIENTIST"),
    "ARTIST": ("XRTIST", "ARTIWT", "ASTIST", "ARTEST"),
    "TEACHER": ("TEACHCR", "GEACHER", "TECHER"),
    "MANAGER": ("MANAGQR", "PANAGER", "MANAGPR", "MANGER"),
    "DEVELOPER": ("DEVEDOPER", "DEVELOFER", "DEVELOPEU", "DEVELOPPER"),
}

_LOAD_REPORT_SCHEMA = (
    "table_name string, rows_read bigint, repeats bigint, rejected bigint, inserted bigint, "
    "updated bigint, rows_after bigint"
)


def known_shopper_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distinct ids in ``shoppers_raw`` and ``shoppers``, skipping missing tables."""
    id_dfs = [
        tables[name].select("id")
        for name in ("shoppers_raw", "shoppers")
        if name in tables
    ]
    if not id_dfs:
        return tables["purchases_raw"].select("id").limit(0)
    return reduce(DataFrame.union, id_dfs).distinct()


def clean_shoppers(
    spark: SparkSession, source: Source, as_of: str = SHEET_DATE
) -> DataFrame:
    """Clean the names, ages, cities, professions and join dates in ``shoppers_raw``."""
    return cleaning.clean_shoppers(read_table(spark, source, "shoppers_raw"), as_of)


def clean_purchases(
    spark: SparkSession, source: Source, as_of: str = SHEET_DATE
) -> DataFrame:
    """Parse the dates and amounts and normalize the categories in ``purchases_raw``."""
    return cleaning.clean_purchases(read_table(spark, source, "purchases_raw"), as_of)


def parse_mixed_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Parse raw purchase dates of unknown format, flagging ambiguous values."""
    purchases = read_table(spark, source, "purchases_raw")
    dates = purchases.select("id", purchases["purchase_date"].alias("date_text"))
    return cleaning.parse_mixed_dates(dates, "date_text")


def fix_typos(
    spark: SparkSession,
    source: Source,
    corrections: Mapping[str, Iterable[str]] = PROFESSION_TYPOS,
) -> DataFrame:
    """Fix misspelled professions in ``shoppers_raw`` using the ``corrections`` mapping."""
    professions = read_table(spark, source, "shoppers_raw").select("id", "profession")
    return cleaning.fix_typos(professions, "profession", corrections)


def export_tables(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Export the raw tables unchanged as ``users`` and ``purchases``, and return control totals.

    Previous exports are superseded but not deleted, so each dataset is written to a new directory.
    The job logs these paths, and ``current-folders`` lists them for downstream consumers.
    """
    users, purchases = read_tables(spark, source, "shoppers_raw", "purchases_raw")
    datasets = {"users": users, "purchases": purchases}
    return exports.export_tables(TableStore(spark, destination), datasets, file_format)


def _prepare_sheets(
    store: TableStore, source: Source, as_of: str, *tables: str
) -> dict[str, Sheet]:
    """Clean each table's raw data while seeding missing destination tables from the source."""
    inputs = open_source(store.spark, source)
    snapshot = store.snapshot()
    current = ChainMap(
        {"shoppers": snapshot["shoppers"]} if "shoppers" in snapshot else {}, inputs
    )

    def prepare_sheet(table: str) -> Sheet:
        if table == "shoppers":
            return Sheet.of(clean_shoppers(store.spark, inputs, as_of))
        return Sheet.of(
            clean_purchases(store.spark, inputs, as_of), known_shopper_ids(current)
        )

    seed_tables = partial(
        marketplace.start_from, store, {t: inputs[t] for t in tables if t in inputs}
    )
    *sheets, _ = run_concurrently(
        store.spark, [*(partial(prepare_sheet, table) for table in tables), seed_tables]
    )
    return dict(zip(tables, sheets))


def upsert_shoppers(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    as_of: str = SHEET_DATE,
) -> DataFrame:
    """Clean ``shoppers_raw``, upsert it into ``shoppers`` by id and return the updated table.

    A missing destination table is seeded from the source's ``shoppers`` table, if present.
    """
    store = TableStore(spark, destination)
    [sheet] = _prepare_sheets(store, source, as_of, "shoppers").values()
    with store.change() as txn:
        marketplace.upsert_by_id(txn, "shoppers", sheet.accepted)
        marketplace.reconcile_quarantined_purchases(txn, None)
    return txn["shoppers"]


def upsert_purchases(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    as_of: str = SHEET_DATE,
) -> DataFrame:
    """Clean ``purchases_raw``, upsert it into ``purchases`` by id and return the updated table.

    Purchases by unknown buyers are quarantined in ``rejected_purchases``. A missing destination
    table is seeded from the source's ``purchases`` table, if present.
    """
    store = TableStore(spark, destination)
    [sheet] = _prepare_sheets(store, source, as_of, "purchases").values()
    with store.change() as txn:
        marketplace.upsert_by_id(txn, "purchases", sheet.accepted)
        marketplace.reconcile_quarantined_purchases(txn, sheet)
    return txn["purchases"]


def marketplace_load(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    as_of: str = SHEET_DATE,
) -> DataFrame:
    """Clean and upsert both raw tables in one commit, and return load metrics per table.

    The same commit includes ``recheck``, a quality report on the cleaned columns, and
    ``rejected_purchases``, the purchases with no matching shopper after the merge. Missing
    destination tables are seeded from the source if available, and otherwise start empty.
    """
    store = TableStore(spark, destination)
    sheets = _prepare_sheets(store, source, as_of, "shoppers", "purchases")
    overviews = {
        name: quality.table_overview(sheets[name].accepted, as_of) for name in sheets
    }
    checks = {"recheck": quality.union_reports("table_name", overviews)}
    with store.change() as txn:
        load_tasks = [
            partial(marketplace.load_sheet, txn, *item) for item in sheets.items()
        ]
        *load_metrics, _ = run_concurrently(
            spark, [*load_tasks, partial(txn.replace, checks)]
        )
        marketplace.reconcile_quarantined_purchases(txn, sheets["purchases"])

    report = [
        {"table_name": name, **metrics} for name, metrics in zip(sheets, load_metrics)
    ]
    return inline_table(spark, report, _LOAD_REPORT_SCHEMA)


def load_sheets(
    spark: SparkSession,
    source: Source,
    destination: str,
    tables: Sequence[str] = ("shoppers", "purchases"),
    as_of: str = SHEET_DATE,
) -> None:
    """Clean and upsert raw shoppers, purchases or both in one commit.

    Purchases by unknown buyers stay quarantined in ``rejected_purchases`` across loads, and are
    upserted by the load that adds their buyer.
    """
    if not tables or not set(tables) <= {"shoppers", "purchases"}:
        raise ValueError("tables must be shoppers, purchases or both")
    store = TableStore(spark, destination)
    inputs = open_source(spark, source)
    initial_tables = {
        name: inputs[name] for name in ("shoppers", "purchases") if name in inputs
    }
    marketplace.start_from(store, initial_tables)
    raw_tables = {f"{name}_raw": inputs[f"{name}_raw"] for name in tables}
    sheets = _prepare_sheets(store, raw_tables, as_of, *tables)
    with store.change() as txn:
        for name, sheet in sheets.items():
            marketplace.upsert_by_id(txn, name, sheet.accepted)
        marketplace.reconcile_quarantined_purchases(txn, sheets.get("purchases"))


def release_held_purchases(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    as_of: str = SHEET_DATE,
) -> DataFrame:
    """Load raw purchases before raw shoppers and return the load status of each purchase.

    ``status`` is 'loaded' if the buyer already existed, 'released' if the shopper load added the
    buyer, and otherwise 'held'. A held (quarantined) purchase may have an earlier stored version.
    """
    store = TableStore(spark, destination)
    load_sheets(spark, source, store.folder.path, ["purchases"], as_of)
    initially_quarantined = store.snapshot()[REJECTED_PURCHASES].selectExpr(
        "id", "'released' AS waited"
    )
    load_sheets(spark, source, store.folder.path, ["shoppers"], as_of)
    snapshot = store.snapshot()
    stored = snapshot["purchases"].selectExpr(
        "id", "true AS is_stored", "user_id AS stored_user_id"
    )
    return (
        read_table(spark, source, "purchases_raw")
        .groupBy("id")
        .agg(F.max("user_id").alias("user_id"))
        .join(initially_quarantined, "id", "left")
        .join(
            snapshot[REJECTED_PURCHASES].selectExpr("id", "'held' AS waiting"),
            "id",
            "left",
        )
        .join(stored, "id", "left")
        .selectExpr(
            "id",
            "user_id",
            "coalesce(waiting, waited, 'loaded') AS status",
            "is_stored IS NOT NULL AS is_stored",
            "stored_user_id",
        )
    )
