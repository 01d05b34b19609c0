"""Record-by-record reference implementation of the loaders in plain Python."""

import csv
import io
import re
import zipfile
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from xml.dom import minidom

from pyspark.sql.types import DateType, DecimalType, IntegerType, IntegralType

from nutriweave.catalog import POSITIONAL_TABLES, LABEL_DATES, SHEETS
from tests.support.tables import read_table

LABEL_DATE_FORMATS = ["%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%Y/%m/%d", "%m/%d/%Y", "%Y%m%d"]


@dataclass
class Record:
    file: dict
    position: int
    values: tuple | None


def delivered(data_dir, suffix: str) -> list[dict]:
    files = sorted(
        read_table(data_dir, "source_files"), key=lambda file: file["file_id"]
    )
    return [file for file in files if f"/{file['file_name']}".endswith(suffix)]


def parse_csv_rows(content: bytes) -> list[list[str]] | None:
    """Parse a CSV file into rows, header first. Return None if it is malformed."""
    try:
        text = content.decode("utf-8-sig")
        rows = [
            row for row in csv.reader(io.StringIO(text, newline=""), strict=True) if row
        ]
    except (UnicodeDecodeError, csv.Error):
        return None
    # csv.reader accepts a quote inside an unquoted field and a bare CR, so check for both here.
    unquoted_parts = text.split('"')[::2]
    has_stray_quote = any(
        part and part[-1] not in ",\n" for part in unquoted_parts[:-1]
    )
    has_bare_cr = any("\r" in part.replace("\r\n", "") for part in unquoted_parts)
    return None if has_stray_quote or has_bare_cr else rows


def audit(content: bytes) -> tuple:
    """Return line count, non-ASCII flag, total/multiline/ragged record counts and line ending."""
    line_count = content.count(b"\n") + (content[-1:] not in (b"", b"\n"))
    file_stats = line_count, not content.removeprefix(b"\xef\xbb\xbf").isascii()
    rows = parse_csv_rows(content)
    if rows is None:
        return *file_stats, None, None, None, None
    multiline_count = sum("\n" in "".join(row) for row in rows[1:])
    ragged_count = sum(len(row) != len(rows[0]) for row in rows)
    eols = set(re.findall(b"\r?\n", b'"'.join(content.split(b'"')[::2])))
    line_ending = (
        "mixed"
        if len(eols) > 1
        else "lf" if b"\n" in eols else "crlf" if eols else "none"
    )
    return *file_stats, len(rows[1:]), multiline_count, ragged_count, line_ending


def read_csv_records(data_dir, spec) -> list[Record]:
    records = []
    for file in delivered(data_dir, f"/{spec.name}.csv"):
        header, *rows = parse_csv_rows(file["file_bytes"]) or [[]]
        names = spec.names if spec in POSITIONAL_TABLES else header
        for position, row in enumerate(rows, 1):
            matches_schema = len(row) == len(names) and set(spec.names) <= set(names)
            values = (
                _parse_record([row[names.index(n)] for n in spec.names], spec)
                if matches_schema
                else None
            )
            records.append(Record(file, position, values))
    return records


def parse_workbook(content: bytes) -> dict[str, dict[int, dict[int, object]]] | None:
    """Return non-empty cells by sheet, row and column, or None if the file is not a ZIP archive."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(path, tag):
        exists = path in archive.namelist()
        return (
            minidom.parseString(archive.read(path)).getElementsByTagName(tag)
            if exists
            else []
        )

    def get_text(node, tag):
        return "".join(
            t.data for part in node.getElementsByTagName(tag) for t in part.childNodes
        )

    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    uses_1904 = b'date1904="1"' in archive.read("xl/workbook.xml")
    epoch = date(1904, 1, 1) if uses_1904 else date(1899, 12, 30)
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    paths = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheets = {}
    for sheet in find_elements("xl/workbook.xml", "sheet"):
        rows = sheets[sheet.getAttribute("name")] = {}
        for cell in find_elements(
            "xl/" + paths[sheet.getAttribute("r:id")].removeprefix("/xl/"), "c"
        ):
            address = cell.getAttribute("r")
            raw_value = get_text(cell, "v")
            if cell.getAttribute("t") == "s":
                value = shared_strings[int(raw_value)]
            elif cell.getAttribute("t") == "inlineStr":
                value = get_text(cell, "t")
            elif cell.getAttribute("s") in ("1", "2"):
                value = epoch + timedelta(int(float(raw_value)))
            else:
                value = StoredNumber(raw_value)
            if value != "":
                rows.setdefault(int(address[1:]), {})[ord(address[0]) - 64] = value
    return sheets


class StoredNumber(str):
    """The raw text of a numeric cell, as stored in the workbook."""


def read_sheet_records(data_dir, sheet: str, required=tuple(SHEETS)) -> list[Record]:
    spec, records = SHEETS[sheet], []

    def format_cell(value, column):
        if isinstance(value, StoredNumber) and isinstance(column.dtype, IntegralType):
            value = int(Decimal(value))
        return str(value).strip()

    for file in delivered(data_dir, ".xlsx"):
        sheets = parse_workbook(file["file_bytes"]) or {}
        if set(required) <= set(sheets):
            for row_number, cells in sorted(sheets[sheet].items()):
                fields = [
                    format_cell(cells.get(n, ""), column)
                    for n, column in enumerate(spec.columns, 1)
                ]
                records += [Record(file, row_number, _parse_record(fields, spec))] * (
                    row_number > 1
                )
    return records


def get_first_valid_records(records: list[Record]) -> dict[int, Record]:
    return {record.values[0]: record for record in reversed(records) if record.values}


def get_latest_valid_records(records: list[Record]) -> dict[int, Record]:
    by_delivery_time = sorted(records, key=lambda record: record.file["delivered_at"])
    return get_first_valid_records(by_delivery_time[::-1])


def loaded_rows(data_dir, spec) -> list[tuple]:
    return [
        record.values
        for record in get_first_valid_records(read_csv_records(data_dir, spec)).values()
    ]


def staged_rows(data_dir, sheet: str) -> list[tuple]:
    records = read_sheet_records(data_dir, sheet)
    selected_records = (
        get_first_valid_records(records).values() if SHEETS[sheet].key else records
    )
    return [record.values for record in selected_records if record.values]


def _parse_record(fields: list[str], spec) -> tuple | None:
    values = [
        _parse_value(text, column) if text else None
        for text, column in zip(fields, spec.columns)
    ]
    for text, value, column in zip(fields, values, spec.columns):
        if value is None:
            if column.required or (text and not column.lenient):
                return None
        elif column.max_length and len(value) > column.max_length:
            return None
        elif column.minimum is not None and value < column.minimum:
            return None
        elif column.maximum is not None and value > column.maximum:
            return None
    return tuple(values)


def _parse_value(text: str, column):
    if column.is_text:
        return text
    text = text.strip(" ")
    if isinstance(column.dtype, DateType):
        for date_format in LABEL_DATE_FORMATS[
            : None if column.name in LABEL_DATES else 1
        ]:
            try:
                return datetime.strptime(text, date_format).date()
            except ValueError:
                continue
        return None
    if isinstance(column.dtype, DecimalType):
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
            return None
        number = Decimal(text).quantize(
            Decimal(10) ** -column.dtype.scale, ROUND_HALF_UP
        )
        return (
            number
            if abs(number) < 10 ** (column.dtype.precision - column.dtype.scale)
            else None
        )
    limit = 2**31 if isinstance(column.dtype, IntegerType) else 2**63
    return (
        int(text)
        if re.fullmatch("[+-]?[0-9]+", text) and -limit <= int(text) < limit
        else None
    )
