"""Tests for the CSV reader. The malformed files are synthetic."""

from random import Random

import pytest
from pyspark.sql.types import StringType

from nutriweave import ColumnSpec, TableSpec
from nutriweave.catalog import LEGACY
from nutriweave.sources.csv_chunks import CHUNK_RECORDS, read_csv_chunks
from nutriweave.sources.csv_files import (
    audit_csv_files,
    csv_load_by_header,
    csv_load_positional,
)
from nutriweave.sources.landing import LandingFolder, LandingTable
from tests.support import plain_loads as plain
from tests.support.deliveries import csv_bytes, file_rows, write_landing
from tests.support.sessions import configured
from tests.support.tables import to_arrow_table, assert_rows

PAIR_SPEC = TableSpec(
    "pair", (ColumnSpec("a", StringType()), ColumnSpec("b", StringType()))
)


def make_landing_table(spark, files) -> LandingTable:
    return LandingTable(
        spark.createDataFrame(to_arrow_table("source_files", file_rows(files)))
    )


def random_files(count: int) -> list[tuple[str, bytes]]:
    """Generate CSV files with many quotes and line breaks; inject a random byte in every third."""
    rng = Random(7)

    def make_field() -> str:
        characters = ['"', ",", "\n", "\r\n", "é", "\\", " ", "x"]
        return "".join(rng.choices(characters, k=rng.randrange(7)))

    def make_content(file_index: int) -> bytes:
        rows = [
            [make_field() for _ in range(rng.choice([0, 1, 2, 2, 2, 3]))]
            for _ in range(25)
        ]
        data = csv_bytes(
            [PAIR_SPEC.names, *rows], rng.choice(["\n", "\r\n"]), rng.random() < 0.5
        )
        data = rng.choice([b"", b"\xef\xbb\xbf", b"\n\n\n\n"]) + data
        offset = rng.randrange(16, len(data))
        injected = (
            rng.choice([b'"', b"\r", b"\xff", b"\n"]) if file_index % 3 == 0 else b""
        )
        return (data[:offset] + injected + data[offset:]).removesuffix(
            rng.choice([b"", b"\n", b"\r\n"])
        )

    return [("pair.csv", make_content(file_index)) for file_index in range(count)]


@pytest.mark.parametrize("source", ["table", "whole files", "blocks of lines"])
def test_all_sources_match_reference_csv_reader(spark, tmp_path, source):
    files = random_files(45)
    if source == "table":
        landing = make_landing_table(spark, files)
    elif source == "whole files":
        landing = LandingFolder(spark, write_landing(tmp_path, files))
    else:
        landing = LandingFolder(
            spark, write_landing(tmp_path, files), True, 0, block_lines=3
        )
    expected_records = [
        (
            file_id,
            position,
            *([field or None for field in row] if len(row) == 2 else ["?", "?"]),
        )
        for file_id, (_, content) in enumerate(files, 1)
        for position, row in enumerate(plain.parse_csv_rows(content) or [])
        if position
    ]
    parsed_df = csv_load_positional(landing, PAIR_SPEC).filter("position > 0")
    value_exprs = [
        f"if(reason IS NULL, {name}, '?') AS {name}" for name in PAIR_SPEC.names
    ]
    assert_rows(
        parsed_df.selectExpr("file_id", "position", *value_exprs), expected_records
    )
    expected_audits = [
        (n, name, *plain.audit(content)) for n, (name, content) in enumerate(files, 1)
    ]
    assert_rows(audit_csv_files(landing), expected_audits)


def test_splits_large_file_of_multiline_records(spark, tmp_path):
    rows = [(str(n), f'line one\nline "{n}"') for n in range(3000)]
    folder = write_landing(
        tmp_path, [("pair.csv", csv_bytes([PAIR_SPEC.names, *rows]))]
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 20_000}):
        landing = LandingFolder(spark, folder, whole_file_bytes=1000, block_lines=200)
        chunk_sizes = [
            len(row.text) for row in read_csv_chunks(landing, "pair.csv").collect()
        ]
        parsed_df = csv_load_positional(landing, PAIR_SPEC).select("position", "a", "b")
    assert len(chunk_sizes) >= 30 and max(chunk_sizes) < 4000
    assert_rows(parsed_df, [(position, *row) for position, row in enumerate(rows, 1)])


def test_positions_continue_across_chunks_and_long_fields_are_preserved(spark):
    rows = [(str(n), "x") for n in range(2 * CHUNK_RECORDS)] + [
        ("long", '"é",\n' * 100_000)
    ]
    landing = make_landing_table(
        spark, [("pair.csv", csv_bytes([PAIR_SPEC.names, *rows], "\n\n"))]
    )
    parsed_df = csv_load_positional(landing, PAIR_SPEC).select("position", "a", "b")
    assert_rows(parsed_df, [(position, *row) for position, row in enumerate(rows, 1)])


def test_rejected_rows_include_reason_and_raw_record(spark):
    contents = [
        b"remark,ndb_number,fdc_id\nx,10,1\nx,10\nx,,2\nx,1.5,3\nx,10,-4\n",
        b"fdc_id\n5\n",
        b"fdc_id,ndb_number\n",
        b"",
        b'fdc_id,ndb_number\n6,10\n7,"10\n',
    ]
    landing = make_landing_table(
        spark, [("sr_legacy_food.csv", content) for content in contents]
    )
    assert_rows(
        csv_load_by_header(landing, LEGACY).select(
            "file_id", "position", "reason", "record"
        ),
        [
            (1, 1, None, None),
            (1, 2, "wrong field count", "x,10"),
            (1, 3, "ndb_number: required", "x,,2"),
            (1, 4, "ndb_number: malformed", "x,1.5,3"),
            (1, 5, "fdc_id: out_of_range", "x,10,-4"),
            (2, 1, "missing column", "5"),
            (3, None, "header only", "fdc_id,ndb_number"),
            (4, None, "empty file", None),
            (5, None, "unreadable file", None),
        ],
    )
