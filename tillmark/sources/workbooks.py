"""Excel workbook reader. Files are parsed in parallel on the executors, row by row."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Callable, Iterable, Iterator
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import islice
from urllib.parse import unquote, urlparse
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser, parse

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillmark.sources.files import Folder

# Exclude Excel lock files ("~$" prefix) and macOS metadata files ("._" prefix).
_EXTENSION_GLOB = ".[xX][lL][sS][xX]"
_WORKBOOK_GLOB = "{[!~]*,~[!$]*,~}" + _EXTENSION_GLOB
_HIDDEN_WORKBOOK_GLOB = "{_*,.[!_]*}" + _EXTENSION_GLOB

_BATCH_ROWS = 10_000
_CHUNK_BYTES = 16_384

# IDs of Excel's built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x([0-9A-Fa-f]{4})_")


def read_workbooks(
    spark: SparkSession, folder: str, schema: StructType | str, sheet: str | None = None
) -> DataFrame:
    """Read one sheet, by default the first, from every ``.xlsx`` file in a directory.

    The first row is the header, and columns are matched to ``schema`` by name. Missing and empty
    cells are null, and empty rows are skipped. Text is preserved as is; in a string column, a date
    cell is formatted as ``yyyy-MM-dd`` followed by its time, if any. The read fails on a corrupt
    file, a missing sheet or column, or a value that cannot be cast to its declared type. It also
    fails if a workbook's name starts with a dot or an underscore, since Spark would skip it.
    """
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    column_names = target_schema.fieldNames()

    def parse_workbooks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    yield from _iter_sheet_batches(content.as_py(), sheet, column_names)
                except Exception as error:
                    raise ValueError(f"cannot read workbook {path}: {error}") from error

    if hidden := Folder(spark, folder).matching(_HIDDEN_WORKBOOK_GLOB):
        raise ValueError(
            f"cannot read workbook {hidden[0]}: Spark hides names that start so"
        )
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", _WORKBOOK_GLOB)
        .load(folder)
    )
    _check_no_empty_files(files)
    string_schema = StructType(
        [StructField(name, StringType()) for name in column_names]
    )
    return (
        files.select("path", "content")
        .mapInArrow(parse_workbooks, string_schema)
        .select(*map(_cast_field, target_schema))
    )


def _check_no_empty_files(files: DataFrame) -> None:
    """Raise on zero-byte files, which failed uploads leave behind and Spark silently skips."""
    input_paths = files.inputFiles()
    if files.count() < len(input_paths):
        scanned = {urlparse(path).path for (path,) in files.select("path").collect()}
        empty = next(
            path for path in input_paths if unquote(urlparse(path).path) not in scanned
        )
        raise ValueError(f"cannot read workbook {empty}: the file is empty")


def _cast_field(field: StructField) -> Column:
    text = F.col(f"`{field.name}`")
    if isinstance(field.dataType, StringType):
        return text
    error_message = F.concat(
        F.lit(f"{field.name} is not a {field.dataType.simpleString()}: "), text
    )
    cast_error = F.when(text.isNotNull(), F.raise_error(error_message))
    return F.coalesce(text.try_cast(field.dataType), cast_error).alias(field.name)


def _iter_sheet_batches(
    content: bytes, sheet: str | None, names: list[str]
) -> Iterator[pa.RecordBatch]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        rows = _Workbook(archive).rows(sheet)
        header = {name: column for column, name in next(rows, {}).items()}
        if missing := [name for name in names if name not in header]:
            raise ValueError(f"the header row lacks {', '.join(missing)}")
        while chunk := list(islice(rows, _BATCH_ROWS)):
            columns = [[row.get(header[name]) for row in chunk] for name in names]
            yield pa.record_batch(
                [pa.array(column, pa.string()) for column in columns], names
            )


class _Workbook:
    """Reader that returns a workbook's cell values as strings."""

    def __init__(self, archive: zipfile.ZipFile) -> None:
        self._archive = archive
        workbook = self._xml("xl/workbook.xml")
        self._namespace = workbook.tag.removesuffix("workbook")

        rels = self._xml("xl/_rels/workbook.xml.rels")
        parts = {
            rel.get("Id"): posixpath.join("/xl", rel.get("Target"))[1:] for rel in rels
        }
        parts_by_type = {
            rel.get("Type").rpartition("/")[2]: parts[rel.get("Id")] for rel in rels
        }
        self._sheets = {
            sheet.get("name"): parts[rel_id]
            for sheet in workbook.iterfind("{*}sheets/{*}sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        }
        self._shared: list[str] = []
        if part := parts_by_type.get("sharedStrings"):
            self._shared = [
                self._rich_text(item) for item in self._stream(part, "{*}sst")
            ]
        self._date_styles: set[str] = set()
        if part := parts_by_type.get("styles"):
            self._date_styles = _date_styles(self._xml(part))
        self._as_date = _make_date_converter(workbook.find("{*}workbookPr"))

    def rows(self, sheet: str | None) -> Iterator[dict[int, str]]:
        """Yield each non-empty row as a mapping from column number to text."""
        name = next(iter(self._sheets), None) if sheet is None else sheet
        if name not in self._sheets:
            raise ValueError(f"there is no sheet {name!r}")
        column_numbers: dict[str, int] = {}
        for row in self._stream(self._sheets[name], "*/{*}sheetData"):
            values, column = {}, 0
            for cell in row:
                letters = cell.get("r", "").rstrip("0123456789")
                if letters and letters not in column_numbers:
                    column_numbers[letters] = _column_number(letters)
                column = column_numbers[letters] if letters else column + 1
                if text := self._value(cell):
                    values[column] = text
            if values:
                yield values

    def _value(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(self._rich_text, cell))
        raw = cell.findtext(self._namespace + "v")
        if not raw or cell_type == "e":
            return None
        if cell_type == "s":
            return self._shared[int(raw)]
        if cell_type == "b":
            return "true" if raw == "1" else "false"
        if cell_type != "n":
            return _unescape(raw)
        if cell.get("s") in self._date_styles:
            return self._as_date(float(raw))
        return raw if raw.isdigit() else format(Decimal(raw), "f").removesuffix(".0")

    def _rich_text(self, item: Element) -> str:
        """Return the text of a string item, excluding phonetic guides."""
        text = item.findtext(self._namespace + "t")
        if text is None:
            text = "".join(run.text or "" for run in item.iterfind("{*}r/{*}t"))
        return _unescape(text)

    def _xml(self, part: str) -> Element:
        with self._archive.open(part) as stream:
            return parse(stream).getroot()

    def _stream(self, part: str, parent_path: str) -> Iterator[Element]:
        """Yield an element's children from a large XML part, keeping only a few in memory."""
        builder = TreeBuilder()
        root = builder.start("top", {})
        parser = XMLParser(target=builder)
        with self._archive.open(part) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                parser.feed(chunk)
                for parent in root.findall(parent_path):
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        yield from root.iterfind(f"{parent_path}/*")


def _column_number(letters: str) -> int:
    return sum(
        (ord(letter) - ord("@")) * 26**power
        for power, letter in enumerate(letters[::-1])
    )


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    decoded = _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
    return decoded.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _date_styles(styles: Element) -> set[str]:
    """Return the indexes of date styles, the only indication that a numeric cell is a date."""
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for num_fmt in styles.iterfind("{*}numFmts/{*}numFmt"):
        code = _FORMAT_LITERALS.sub("", num_fmt.get("formatCode", "")).lower()
        is_date_format[int(num_fmt.get("numFmtId"))] = any(
            letter in code for letter in "ymdhs"
        )
    return {
        str(index)
        for index, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        if is_date_format.get(int(style.get("numFmtId", "0")))
    }


def _make_date_converter(properties: Element | None) -> Callable[[float], str]:
    uses_1904 = properties is not None and properties.get("date1904") in ("1", "true")

    def format_serial_date(serial: float) -> str:
        # The 1900 date system treats 1900 as a leap year, which shifts later dates by one day.
        epoch = (
            date(1904, 1, 1) if uses_1904 else date(1899, 12, 31 if serial < 60 else 30)
        )
        start = datetime.fromordinal(epoch.toordinal())
        timestamp = start + timedelta(milliseconds=round(serial * 86_400_000))
        return timestamp.isoformat(" ").removesuffix(" 00:00:00")

    return format_serial_date
