"""Builders for raw source files. All content, including the corrupt files, is synthetic."""

import io
import zipfile
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random
from xml.sax.saxutils import escape

from pyspark.sql.types import DateType, DecimalType

from nutriweave.catalog import CORE_TABLES, SHEETS

SPREADSHEET = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


@dataclass(frozen=True)
class RawCell:
    """A worksheet cell defined by its raw XML attributes and content."""

    attributes: str
    content: str


def csv_bytes(rows, line_terminator="\n", quote_all=True) -> bytes:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        needs_quotes = quote_all or any(character in text for character in '",\r\n')
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return "".join(
        ",".join(map(format_field, row)) + line_terminator for row in rows
    ).encode()


def xlsx_bytes(
    sheets: dict[str, list], use_shared_strings=True, uses_1904=False
) -> bytes:
    """Build an XLSX workbook from numbers, strings, dates and `RawCell`s, omitting None cells."""
    shared_strings = []

    def render_cell(address: str, value) -> str:
        if isinstance(value, date):
            epoch = date(1904, 1, 1) if uses_1904 else date(1899, 12, 30)
            value = RawCell('s="1"', f"<v>{(value - epoch).days}.75</v>")
        elif isinstance(value, str) and use_shared_strings:
            shared_strings.append(
                f'<si><t xml:space="preserve">{escape(value)}</t></si>'
            )
            value = RawCell('t="s"', f"<v>{len(shared_strings) - 1}</v>")
        elif isinstance(value, str):
            value = RawCell('t="inlineStr"', f"<is><t>{escape(value)}</t></is>")
        elif not isinstance(value, RawCell):
            value = RawCell("", f"<v>{value}</v>")
        return f'<c r="{address}" {value.attributes}>{value.content}</c>'

    def render_sheet(rows) -> str:
        rows_xml = "".join(
            f'<row r="{row_number}">'
            + "".join(
                render_cell(f"{chr(65 + n)}{row_number}", v)
                for n, v in enumerate(row)
                if v is not None
            )
            + "</row>"
            for row_number, row in enumerate(rows, 1)
            if row
        )
        return f'<worksheet xmlns="{SPREADSHEET}"><sheetData>{rows_xml}</sheetData></worksheet>'

    def render_relationships(targets) -> str:
        relationships_xml = "".join(
            f'<Relationship Id="rId{n}" Type="{RELATIONSHIPS}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{relationships_xml}</Relationships>"

    parts = {
        f"xl/worksheets/s{n}.xml": render_sheet(rows)
        for n, rows in enumerate(sheets.values())
    }
    targets = [("worksheet", f"/{path}") for path in parts]
    targets += [("styles", "styles.xml"), ("sharedStrings", "sharedStrings.xml")]
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="rId{n}"/>' for n, name in enumerate(sheets)
    )
    parts |= {
        "_rels/.rels": render_relationships([("officeDocument", "xl/workbook.xml")]),
        "xl/_rels/workbook.xml.rels": render_relationships(targets),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET}" xmlns:r="{RELATIONSHIPS}">'
        f'<workbookPr date1904="{int(uses_1904)}"/><sheets>{sheets_xml}</sheets></workbook>',
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET}">{"".join(shared_strings)}</sst>',
        # Styles 1 and 2 are date formats. Style 3 is numeric, although its format contains a "d".
        "xl/styles.xml": f'<styleSheet xmlns="{SPREADSHEET}"><numFmts>'
        '<numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts><cellXfs>'
        '<xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/>'
        "</cellXfs></styleSheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, xml in parts.items():
            archive.writestr(path, xml)
    return buffer.getvalue()


def file_rows(files: list[tuple[str, bytes]]) -> list[tuple]:
    """Build `source_files` rows from `(name, content)` pairs, with one delivery per file."""
    start = datetime(2026, 1, 1, tzinfo=UTC)
    return [
        (n, f"drop_{n:04d}", name, start + timedelta(days=n * 7 % 5), content)
        for n, (name, content) in enumerate(files, 1)
    ]


def write_landing(landing_dir: Path, files: list[tuple[str, bytes]]) -> str:
    """Write each file to its own delivery subdirectory and return the landing directory path."""
    for _, delivery, name, _, content in file_rows(files):
        (landing_dir / delivery).mkdir(parents=True, exist_ok=True)
        (landing_dir / delivery / name).write_bytes(content)
    return str(landing_dir)


def generate_edge_case_deliveries(rng: Random) -> list[tuple]:
    files = [
        (f"{s.name}.csv", _generate_edge_case_csv(rng, s, n))
        for n in range(5)
        for s in CORE_TABLES
    ]
    for spec in CORE_TABLES[::2]:
        base_csv = _generate_edge_case_csv(rng, spec, 0)
        invalid_csvs = [b"", b"\xef\xbb\xbf", b"\r\n\n", csv_bytes([spec.names])]
        invalid_csvs += [base_csv + b'\n"open', base_csv + b"\n\xff"]
        files += [(f"{spec.name}.csv", content) for content in invalid_csvs]
    sheet_sets = [
        {name: _generate_edge_case_sheet(rng, spec) for name, spec in SHEETS.items()}
        for _ in range(4)
    ]
    workbooks = [
        xlsx_bytes(sheet_sets[0]),
        xlsx_bytes(
            {"Notes": [[], [None, 1]], "Spare": [], **sheet_sets[1]},
            False,
            uses_1904=True,
        ),
        xlsx_bytes({"FLAVVAL": sheet_sets[2]["FLAVVAL"]}),
        xlsx_bytes(sheet_sets[3])[:-40],
    ]
    return file_rows(
        [
            *files,
            *[("book.xlsx", workbook) for workbook in workbooks],
            ("notes.txt", b"a,b"),
        ]
    )


def _generate_edge_case_csv(rng: Random, spec, variant: int) -> bytes:
    def generate_value(column):
        if column.is_text:
            valid_values = ["a", "NA", " b, ", '"c"\\', "d\r\né"]
            edge_cases = ["", "x" * 300, "🌿" * 40, "\n\n"]
            valid_values += ["\0", "\r", "\u2028\x85"]
        elif isinstance(column.dtype, DateType):
            valid_values = ["2020-2-29", " 2021-01-05 "]
            edge_cases = ["", "2021-2-29", "2021", "3/4/2020"]
        elif isinstance(column.dtype, DecimalType):
            valid_values = ["", "1.00005", "-2.55", "1e2", " .5"]
            edge_cases = ["NaN", "1e12", "1,5", " ", "0e99"]
        else:
            valid_values = [rng.randrange(40), f" +0{rng.randrange(40)} "]
            edge_cases = ["", "2.5", "-1", 2**31, 2**32, 2**63, "1e3", "7\t"]
        return rng.choice(
            edge_cases if rng.random() < 0.5 / len(spec.columns) else valid_values
        )

    rows = [spec.names] + [
        [generate_value(column) for column in spec.columns] for _ in range(25)
    ]
    rows += [rows[1][:-1], [], [*rows[2], "surplus"], rows[3], [""]]
    if variant == 3:
        rows = [["remark", *reversed(row)] for row in rows]
    if variant == 4:
        rows = [row[:-1] for row in rows]
    content = csv_bytes(rows, "\r\n" if variant == 1 else "\n", quote_all=variant != 2)
    return b"\xef\xbb\xbf" + content[:-2] if variant == 1 else content


def _generate_edge_case_sheet(rng: Random, spec) -> list:
    def generate_value(column):
        if column.is_text:
            valid_values = ["a", "\t b ", "", None, "<é>"]
            edge_cases = [" ", "x" * 501, 12]
        elif isinstance(column.dtype, DateType):
            valid_values = [date(2018, 1, 1), " 2018-1-5 ", None]
            edge_cases = [43101, "soon", "2018-2-30"]
        elif isinstance(column.dtype, DecimalType):
            valid_values = [
                0,
                0.00005,
                " 1.5\n",
                "",
                RawCell("", "<f>A1/4</f><v>2.5E-1</v>"),
            ]
            edge_cases = ["trace", 1e6, " "]
        else:
            valid_values = [
                rng.randrange(12),
                rng.randrange(12) + 0.7,
                f" {rng.randrange(12)}\t",
            ]
            edge_cases = [None, "3.7", -1, -0.5, 2**32, 1e30, " "]
        return rng.choice(edge_cases if rng.random() < 0.1 else valid_values)

    rows = [[generate_value(column) for column in spec.columns] for _ in range(30)]
    header = [name.title() for name in spec.names]
    return [header, *rows, [], ["", None, ""], [" "], [*rows[0], "surplus"]]
