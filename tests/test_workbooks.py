"""Tests for the XLSX workbook reader. The corrupt workbooks used here are synthetic."""

import io
import re
import zipfile
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nutriweave.catalog import STAGED, STAGED_FOOD
from nutriweave.sources.landing import LandingFolder
from nutriweave.sources.workbooks import xlsx_ingest
from nutriweave.sources.xlsx_cells import cut_sheets
from tests.support.deliveries import RawCell, write_landing, xlsx_bytes
from tests.support.sessions import configured
from tests.support.tables import assert_rows, collect_tuples


def ingest(spark, tmp_path, spec, *workbooks):
    landing = LandingFolder(
        spark, write_landing(tmp_path, [("b.xlsx", workbook) for workbook in workbooks])
    )
    return xlsx_ingest(landing, "DATA", spec)


def get_workbook_chunks(workbook: bytes) -> list[dict]:
    batches = cut_sheets(
        [pa.record_batch({"file_bytes": [workbook]})], sheets=None, required=()
    )
    return pa.Table.from_batches(batches).to_pylist()


@pytest.mark.parametrize("shared, uses_1904", [(True, False), (False, True)])
def test_cells_are_converted_by_cell_type(spark, tmp_path, shared, uses_1904):
    day = date(2018, 1, 5)
    rows = [
        ["any", "header"],
        [
            3.7,
            " 710\t",
            day,
            " 2018-1-5 ",
            RawCell("", "<f>1/3</f><v>0.33335</v>"),
            "surplus",
        ],
        [],
        ["", ""],
        [
            RawCell('s="3"', "<v>4</v>"),
            711,
            43105,
            RawCell('t="d"', "<v>2018-01-05T10:00:00</v>"),
        ],
        ["3.7", 710],
        [5, 710, None, None, RawCell('t="e"', "<v>#DIV/0!</v>")],
        [" "],
    ]
    result_df = ingest(
        spark, tmp_path, STAGED, xlsx_bytes({"DATA": rows}, shared, uses_1904)
    )
    assert_rows(
        result_df.select("position", *STAGED.names, "reason"),
        [
            (2, 3, 710, day, day, Decimal("0.3334"), None),
            (5, 4, 711, None, day, None, None),
            (6, None, 710, None, None, None, "food_code: malformed"),
            (7, 5, 710, None, None, None, "nutrient_value: malformed"),
            (8, None, None, None, None, None, "food_code: required"),
        ],
    )


def test_parses_rich_text_and_handles_excel_1900_leap_year_bug(spark, tmp_path):
    rich_text = (
        "<is><r><t>Tea,_x000D_</t></r><r><t> green</t></r><rPh><t>hint</t></rPh></is>"
    )
    jan_1, invalid_feb_29, mar_1 = (
        RawCell('s="2"', f"<v>{serial}</v>") for serial in (1, 60, 61)
    )
    rows = [
        ["header"],
        [1, jan_1, mar_1, RawCell('t="inlineStr"', rich_text)],
        [2, invalid_feb_29],
    ]
    result_df = ingest(spark, tmp_path, STAGED_FOOD, xlsx_bytes({"DATA": rows}))
    expected = [
        (1, date(1900, 1, 1), date(1900, 3, 1), "Tea,\r green"),
        (2, None, None, None),
    ]
    assert_rows(result_df.select(STAGED_FOOD.names), expected)


def test_corrupt_workbook_is_rejected_entirely(spark, tmp_path):
    rows = [["header"], *[[n, 710] for n in range(12_000)]]
    workbooks = [
        xlsx_bytes({"DATA": [*rows, [RawCell("", "<v>1")]]}),
        xlsx_bytes({"DATA": rows})[:-30],
        xlsx_bytes({"OTHER": rows[:2]}),
        xlsx_bytes({"DATA": rows[:2]}),
    ]
    assert_rows(
        ingest(spark, tmp_path, STAGED, *workbooks).select("file_id", "reason"),
        [
            (1, "unreadable file"),
            (2, "unreadable file"),
            (3, "missing sheet DATA"),
            (4, None),
        ],
    )


def test_large_sheet_is_read_in_chunks_across_partitions(spark, tmp_path):
    rows = [
        ["header"],
        *[[n, None, None, f"Food {n}"] if n % 7 else [] for n in range(2, 20_000)],
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = ingest(spark, tmp_path, STAGED_FOOD, xlsx_bytes({"DATA": rows}))
        actual = collect_tuples(
            result_df.select(
                "position", "main_food_description", F.spark_partition_id()
            )
        )
    assert sorted(row[:2] for row in actual) == [
        (row[0], row[3]) for row in rows[1:] if row
    ]
    assert len({row[2] for row in actual}) > 1


@pytest.mark.parametrize(
    "restyle",
    [
        lambda xml: re.sub(rb' r="\w+"', b"", xml),
        lambda xml: re.sub(rb"<(/?)", rb"<\1x:", xml).replace(b"xmlns=", b"xmlns:x="),
        lambda xml: xml.replace(b"</row>", b'</row><!-- <row r="1"> -->'),
        lambda xml: xml.replace(b"<v>710", b"<f><![CDATA[<row>]]></f><v>710"),
    ],
    ids=["no addresses", "prefixed tags", "comments", "cdata"],
)
def test_sheet_xml_variants_parse_identically(spark, tmp_path, restyle):
    row_numbers = range(2, 12_000)
    workbook = xlsx_bytes({"DATA": [["header"], *[[n, 710] for n in row_numbers]]})
    rewritten = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(workbook)) as src, zipfile.ZipFile(
        rewritten, "w"
    ) as dst:
        for name in src.namelist():
            dst.writestr(
                name,
                restyle(src.read(name)) if "worksheets" in name else src.read(name),
            )
    assert len(get_workbook_chunks(rewritten.getvalue())) > 1
    result_df = ingest(spark, tmp_path, STAGED, rewritten.getvalue())
    assert_rows(
        result_df.select("position", *STAGED.names[:2]),
        [(n, n, 710) for n in row_numbers],
    )


def test_shared_strings_are_pruned_per_chunk():
    chunks = get_workbook_chunks(
        xlsx_bytes({"DATA": [[f"Food {n}"] for n in range(40_000)]})
    )
    assert len(chunks) > 5
    assert sum(chunk["strings_json"].count("Food") for chunk in chunks) == 40_000


def test_row_with_invalid_shared_string_index_is_rejected(spark, tmp_path):
    rows = [["header"], [1, RawCell('t="s"', "<v>99</v>")], [2, 710]]
    result_df = ingest(spark, tmp_path, STAGED, xlsx_bytes({"DATA": rows}))
    assert_rows(result_df.select("position", "reason"), [(2, "damaged row"), (3, None)])
