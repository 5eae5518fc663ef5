from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, collect_rows
from tests.workbook_files import number, text, write_workbook
from tillmark.sources.workbooks import read_workbooks


def read_column(spark, folder, cells, data_type, **workbook_options):
    write_workbook(
        folder / "book.xlsx", {"only": [text("x"), *cells]}, **workbook_options
    )
    return [
        row.x for row in read_workbooks(spark, str(folder), f"x {data_type}").collect()
    ]


def test_reads_selected_sheet_from_every_workbook(spark, tmp_path):
    for book in range(3):
        rows = [number(book * 12_000 + row) for row in range(12_000)]
        sheets = {"first": [text("id"), number(-book)], "second": [text("id"), *rows]}
        write_workbook(tmp_path / f"book{book}.xlsx", sheets)
    (tmp_path / "~$book0.xlsx").write_text("lock file")
    (tmp_path / "notes.txt").write_text("not a workbook")

    assert_same_rows(
        read_workbooks(spark, str(tmp_path), "id bigint"), [(0,), (-1,), (-2,)]
    )
    assert_same_rows(
        read_workbooks(spark, str(tmp_path), "id bigint", "second"), spark.range(36_000)
    )


def test_columns_match_by_name_and_sparse_rows_stay_aligned(spark, tmp_path):
    header = text("b") + text("unused") + text("a").replace("<c ", '<c r="AB1" ')
    rows = [
        header,
        number(1, 'r="AB2"'),
        "",
        number(2, 'r="A4"') + number(9),
        text("") + number(3, 'r="AB5"'),
    ]
    write_workbook(tmp_path / "book.xlsx", {"only": rows})
    assert collect_rows(read_workbooks(spark, str(tmp_path), "a int, b string")) == [
        (1, None),
        (None, "2"),
        (3, None),
    ]


def test_preserves_cell_text(spark, tmp_path):
    shared_strings = [
        "<t> Ёж&#160;</t>",
        "<r><t>two </t></r><r><t>runs</t></r><rPh><t>reading</t></rPh>",
    ]
    cells = [
        number(0, 't="s"'),
        number(1, 't="s"'),
        text("\ta &amp; b\n"),
        text("_x000D__x005F_x0041_"),
    ]
    cells += [
        '<c t="str"><f>A1</f><v>007</v></c>',
        number("1.5E-3"),
        number(1, 't="b"'),
    ]
    expected = [
        " Ёж\u00a0",
        "two runs",
        "\ta & b\n",
        "\r_x0041_",
        "007",
        "0.0015",
        "true",
    ]
    assert (
        read_column(spark, tmp_path, cells, "string", shared=shared_strings) == expected
    )


def test_reads_integers_without_precision_loss(spark, tmp_path):
    cells = map(number, [2**63 - 1, "-7", "12.0", "1E+3"])
    assert read_column(spark, tmp_path, cells, "bigint") == [2**63 - 1, -7, 12, 1000]


def test_cell_style_distinguishes_dates_from_numbers(spark, tmp_path):
    cells = [
        number(45351, 's="1"'),
        number("44574.53125", 's="2"'),
        number(59, 's="1"'),
    ]
    expected = [
        datetime(2024, 2, 29),
        datetime(2022, 1, 13, 12, 45),
        datetime(1900, 2, 28),
    ]
    assert read_column(spark, tmp_path, cells, "timestamp_ntz") == expected
    assert read_column(spark, tmp_path, cells[:2], "string") == [
        "2024-02-29",
        "2022-01-13 12:45:00",
    ]
    assert read_column(spark, tmp_path, [number(2.5, 's="3"')], "decimal(4,1)") == [
        Decimal("2.5")
    ]
    date1904_properties = '<workbookPr date1904="1"/>'
    assert read_column(
        spark, tmp_path, [number(1, 's="1"')], "string", properties=date1904_properties
    ) == ["1904-01-02"]


@pytest.mark.parametrize(
    "schema, sheet, complaint",
    [
        ("x string", "other", "no sheet 'other'"),
        ("y string", None, "lacks y"),
        ("x int", None, "x is not a"),
    ],
)
def test_read_fails_on_missing_sheet_or_schema_mismatch(
    spark, tmp_path, schema, sheet, complaint
):
    write_workbook(tmp_path / "book.xlsx", {"only": [text("x"), text("word")]})
    with pytest.raises(Exception, match=complaint):
        read_workbooks(spark, str(tmp_path), schema, sheet).collect()


@pytest.mark.parametrize("content", [b"PK cut off", b""], ids=["cut off", "empty"])
def test_read_fails_on_corrupt_workbook(spark, tmp_path, content):
    # The corrupt file is synthetic test data.
    write_workbook(tmp_path / "good.xlsx", {"only": [text("x"), text("word")]})
    (tmp_path / "broken.xlsx").write_bytes(content)
    with pytest.raises(Exception, match="cannot read workbook .*broken.xlsx"):
        read_workbooks(spark, str(tmp_path), "x string").collect()


def test_skips_only_lock_and_attribute_files(spark, tmp_path):
    names = ["a.xlsx", "MARCH.XLSX", "~draft.Xlsx"]
    for name in names:
        write_workbook(tmp_path / name, {"only": [text("x"), text(name)]})
    for name in ("~$a.xlsx", "._a.xlsx", "notes.txt"):
        (tmp_path / name).write_text("not a workbook")
    rows = read_workbooks(spark, str(tmp_path), "x string").collect()
    assert sorted(row.x for row in rows) == sorted(names)

    write_workbook(tmp_path / "_march.xlsx", {"only": [text("x"), text("hidden")]})
    with pytest.raises(ValueError, match="_march.xlsx"):
        read_workbooks(spark, str(tmp_path), "x string")
