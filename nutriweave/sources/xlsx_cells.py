"""Two `mapInArrow` stages for parsing XLSX workbooks, which Spark cannot read natively.

`cut_sheets` opens a workbook and splits its sheets into chunks that Spark distributes across tasks.
`read_cells` extracts the raw cell values of each chunk; Spark does all type conversion afterwards.
"""

from __future__ import annotations

import io
import json
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from string import ascii_uppercase
from typing import IO
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa

# Cell kind codes. Dates are stored as serial numbers (1900 or 1904 date system) or as ISO text.
TEXT = "t"
NUMBER = "n"
DATE_1900 = "d"
DATE_1904 = "m"
DATE_ISO = "i"

CHUNK_SCHEMA = pa.schema(
    {
        "sheet_name": pa.string(),
        "rows_before": pa.int32(),
        "xml": pa.binary(),
        "strings_json": pa.string(),
        "style_kinds": pa.string(),
        "reason": pa.string(),
    }
)
ROW_SCHEMA = pa.schema(
    {
        "sheet_name": pa.string(),
        "position": pa.int32(),
        "cells": pa.list_(pa.string()),
        "kinds": pa.string(),
        "reason": pa.string(),
    }
)

_CHUNK_BYTES = 256 * 1024
_COLUMN_NUMBER_BY_LETTER = {
    letter: number for number, letter in enumerate(ascii_uppercase, 1)
}
_SHEET_OPENING = re.compile(
    rb".*?<((?:\w+:)?worksheet)\b.*?<((?:\w+:)?sheetData)>", re.DOTALL
)
_ROW_TAG = re.compile(rb"""<(?:\w+:)?row\b(?:[^>]*?\sr=["']([0-9]+))?""")
# Comments, CDATA sections and processing instructions, even if truncated by the end of the buffer.
_NON_ELEMENT_SECTION = re.compile(
    rb"<!--.*?(?:-->|\Z)|<!\[.*?(?:]]>|\Z)|<\?.*?(?:\?>|\Z)", re.DOTALL
)
_INTEGER_VALUE = re.compile(rb">\s*+(?:<!\[CDATA\[)?([0-9]{1,10}+)(?![.0-9])")
# Number format IDs that the XLSX standard reserves for dates and times.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_ZIP_ERRORS = (zipfile.BadZipFile, zlib.error, EOFError, OSError, RuntimeError)
_CONTENT_ERRORS = (ElementTree.ParseError, expat.ExpatError, LookupError, ValueError)


def cut_sheets(
    batches: Iterable[pa.RecordBatch],
    sheets: Sequence[str] | None,
    required: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Replace `file_bytes` with XML chunks of `sheets` (all if None), or a rejection reason."""
    for batch in batches:
        source_columns = batch.drop_columns("file_bytes")
        for index, content in enumerate(batch["file_bytes"]):
            for chunk in _chunk_workbook(content.as_py(), sheets, required):
                row = pa.RecordBatch.from_pylist([chunk], CHUNK_SCHEMA)
                yield _with_source_columns(row, source_columns, index)


def read_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse each XML chunk into rows, preserving its source columns."""
    for batch in batches:
        source_columns = batch.drop_columns(CHUNK_SCHEMA.names)
        chunks = batch.select(CHUNK_SCHEMA.names)
        for index, chunk in enumerate(chunks.to_struct_array()):
            columns = [
                list(column) for column in zip(*_parse_chunk_rows(**chunk.as_py()))
            ]
            yield _with_source_columns(
                pa.record_batch(columns, schema=ROW_SCHEMA), source_columns, index
            )


def _with_source_columns(
    rows: pa.RecordBatch, source_columns: pa.RecordBatch, index: int
) -> pa.RecordBatch:
    repeated = [
        pa.repeat(column[index], rows.num_rows) for column in source_columns.columns
    ]
    return pa.record_batch(
        repeated + rows.columns, names=source_columns.schema.names + rows.schema.names
    )


def _chunk_workbook(
    content: bytes, sheets: Sequence[str] | None, required: Sequence[str]
) -> Iterable[dict]:
    """Split sheets into chunks, validating them first so a corrupt workbook yields no data rows."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_path = _read_relationships(archive, "")["officeDocument"]
        workbook = ElementTree.fromstring(archive.read(workbook_path))
        part_paths = _read_relationships(archive, workbook_path)
        sheet_paths = {
            sheet.attrib["name"]: part_paths[
                {_strip_namespace(key): ref for key, ref in sheet.items()}["id"]
            ]
            for sheet in workbook.iterfind("{*}sheets/{*}sheet")
        }
        selected_sheets = list(sheet_paths) if sheets is None else sheets
        for name in dict.fromkeys([*selected_sheets, *required]):
            if name not in sheet_paths:
                return [{"reason": f"missing sheet {name}"}]
            expat.ParserCreate(namespace_separator=" ").ParseFile(
                archive.open(sheet_paths[name])
            )
        shared_strings = _read_shared_strings(archive, part_paths.get("sharedStrings"))
        style_kinds = _read_style_kinds(archive, part_paths.get("styles"), workbook)
    except (*_ZIP_ERRORS, *_CONTENT_ERRORS):
        return [{"reason": "unreadable file"}]
    return (
        dict(
            zip(
                CHUNK_SCHEMA.names,
                (
                    name,
                    rows_before,
                    xml,
                    _serialize_referenced_strings(xml, shared_strings),
                    style_kinds,
                ),
            )
        )
        for name in selected_sheets
        for rows_before, xml in _split_sheet_xml(
            archive.open(sheet_paths[name]), _CHUNK_BYTES
        )
    )


def _serialize_referenced_strings(xml: bytes, shared_strings: list[str]) -> str:
    """Serialize to JSON the shared strings whose index appears as a value in the chunk."""
    indices = map(int, set(_INTEGER_VALUE.findall(xml))) if shared_strings else ()
    return json.dumps(
        sorted((i, shared_strings[i]) for i in indices if i < len(shared_strings))
    )


def _split_sheet_xml(sheet: IO[bytes], chunk_size: int) -> Iterator[tuple[int, bytes]]:
    """Yield (preceding row number, well-formed XML) for chunks of about `chunk_size` bytes."""
    buffer = sheet.read(chunk_size)
    rows_before = 0
    header = None
    # Grow the read size with the buffer to keep the work linear when no row boundary is found.
    while block := sheet.read(max(chunk_size, len(buffer) - chunk_size)):
        block_start, buffer = len(buffer), buffer + block
        markup = _NON_ELEMENT_SECTION.sub(lambda match: b" " * len(match[0]), buffer)
        header = header or _SHEET_OPENING.match(markup)
        first_row = header and _ROW_TAG.search(markup, header.end())
        if boundary := first_row and _ROW_TAG.search(
            markup, max(block_start, first_row.end()), markup.rfind(b">")
        ):
            yield rows_before, b"%b</%b></%b>" % (
                buffer[: boundary.start()],
                header[2],
                header[1],
            )
            rows_before = _last_row_number(markup[: boundary.start()], rows_before)
            buffer = buffer[: header.end()] + buffer[boundary.start() :]
    yield rows_before, buffer


def _last_row_number(xml: bytes, row_number: int) -> int:
    """Return the last row number in `xml`. An unnumbered row takes the previous number plus one."""
    for explicit_number in _ROW_TAG.findall(xml):
        row_number = int(explicit_number or row_number + 1)
    return row_number


def _parse_chunk_rows(
    sheet_name: str,
    rows_before: int,
    xml: bytes,
    strings_json: str,
    style_kinds: str,
    reason: str,
) -> list[tuple]:
    if reason:
        return [(None, None, None, None, reason)]
    kinds_by_style = {str(index): kind for index, kind in enumerate(style_kinds)}
    rows = []
    row_number = rows_before
    shared_strings = dict(json.loads(strings_json))
    for row in ElementTree.fromstring(xml).iterfind("{*}sheetData/*"):
        try:
            row_number = int(row.get("r", row_number + 1))
            rows.append(
                (
                    sheet_name,
                    row_number,
                    *_parse_row_cells(row, shared_strings, kinds_by_style),
                    None,
                )
            )
        except _CONTENT_ERRORS:
            rows.append((sheet_name, row_number, [], "", "damaged row"))
    return rows or [(sheet_name, 1, [], "", None)]


def _parse_row_cells(
    row: ElementTree.Element,
    shared_strings: dict[int, str],
    kinds_by_style: dict[str, str],
) -> tuple[list[str | None], str]:
    """Return a row's values up to its last non-empty cell, and one kind code per cell."""
    namespace = row.tag.removesuffix("row")
    value_tag = f"{namespace}v"
    inline_tag = f"{namespace}is"
    cells, kinds, column = [], "", 0
    for cell in row:
        address = cell.get("r")
        cell_type = cell.get("t", "n")
        value = cell.findtext(value_tag)
        letters = address and address.rstrip("0123456789")
        column = (
            (_COLUMN_NUMBER_BY_LETTER.get(letters) or _column_number(letters))
            if letters
            else column + 1
        )
        kind = TEXT
        if cell_type == "n":
            kind = kinds_by_style.get(cell.get("s", "0"), NUMBER)
        elif cell_type == "s":
            value = value and shared_strings[int(value)]
        elif cell_type == "inlineStr":
            value = "".join(map(_parse_rich_text, cell.findall(inline_tag)))
        elif cell_type == "b":
            value = value and str(value == "1")
        elif cell_type == "d":
            kind = DATE_ISO
        if value:
            if num_skipped := column - 1 - len(cells):
                cells += [None] * num_skipped
                kinds += TEXT * num_skipped
            cells.append(value)
            kinds += kind
    return cells, kinds


def _read_relationships(archive: zipfile.ZipFile, part_path: str) -> dict[str, str]:
    """Return a part's relationship target paths, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part_path)
    paths = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, f"_rels/{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        paths[rel.attrib["Id"]] = paths[posixpath.basename(rel.attrib["Type"])] = target
    return paths


def _read_shared_strings(archive: zipfile.ZipFile, path: str | None) -> list[str]:
    return (
        [_parse_rich_text(item) for item in ElementTree.fromstring(archive.read(path))]
        if path
        else []
    )


def _read_style_kinds(
    archive: zipfile.ZipFile, path: str | None, workbook: ElementTree.Element
) -> str:
    """Return one kind code per cell style, classifying its numeric cells as numbers or dates."""
    if path is None:
        return ""
    uses_1904 = any(
        e.get("date1904") in ("1", "true") for e in workbook.iterfind("{*}workbookPr")
    )
    date_kind = DATE_1904 if uses_1904 else DATE_1900
    styles = ElementTree.fromstring(archive.read(path))
    kinds_by_format = dict.fromkeys(_DATE_FORMAT_IDS, date_kind)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        symbols = re.sub(
            r'"[^"]*"|\[[^\]]*\]|[\\_*].', "", custom_format.attrib["formatCode"]
        )
        is_date_format = re.search("[dmyhs]", symbols, re.IGNORECASE)
        kinds_by_format[int(custom_format.attrib["numFmtId"])] = (
            date_kind if is_date_format else NUMBER
        )
    format_ids = [
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    ]
    return "".join(kinds_by_format.get(format_id, NUMBER) for format_id in format_ids)


def _parse_rich_text(item: ElementTree.Element) -> str:
    """Concatenate rich text runs, skipping phonetic hints and unescaping control characters."""
    runs = [item, *(child for child in item if _strip_namespace(child.tag) == "r")]
    text = "".join(
        part.text or ""
        for run in runs
        for part in run
        if _strip_namespace(part.tag) == "t"
    )
    return re.sub("_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text)


def _column_number(letters: str) -> int:
    if len(letters) > 3:
        raise ValueError(f"no such column: {letters}")
    return sum(
        _COLUMN_NUMBER_BY_LETTER[letter] * 26**power
        for power, letter in enumerate(letters[::-1])
    )


def _strip_namespace(tag: str) -> str:
    return tag.rpartition("}")[2]
