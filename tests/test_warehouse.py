"""Tests that tables are published atomically and existing files are never overwritten."""

from pathlib import Path

import pytest

from nutriweave import Warehouse
from nutriweave.catalog import DICTIONARY
from tests.support.small_release import DAY
from tests.support.tables import assert_rows, make_df, write_tables


@pytest.fixture
def opened(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path / "data", sr_legacy_food=[(1, 10)])
    return lambda: Warehouse(spark, data_dir, out_dir)


def test_writes_are_invisible_until_published(spark, opened):
    writer = opened()
    writer.replace("numbers", spark.range(2))
    writer.append("sr_legacy_food", make_df(spark, "fdc_id int", [(2,)]))
    assert "numbers" not in opened()
    assert_rows(opened()["sr_legacy_food"], [(1, 10)])
    writer.publish(note="both")
    assert_rows(opened()["numbers"], [(0,), (1,)])
    assert_rows(opened()["sr_legacy_food"], [(1, 10), (2, None)])
    assert opened().report == {"note": "both"}


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, opened):
    before_df = opened().publish_table("numbers", spark.range(3))
    after_df = opened().publish_table("numbers", before_df.filter("id > 1"))
    assert (before_df.count(), after_df.count()) == (3, 1)


def test_second_concurrent_writer_fails_to_publish(spark, opened):
    first_writer, second_writer = opened(), opened()
    first_writer.publish_table("numbers", spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.publish_table("numbers", spark.range(2))
    assert opened()["numbers"].count() == 1


def test_output_dir_can_be_used_as_downstream_input(spark, opened, out_dir, tmp_path):
    original_files = {path: path.read_bytes() for path in (tmp_path / "data").iterdir()}
    opened().publish_table("numbers", spark.range(1))
    assert_rows(Warehouse(spark, out_dir)["sr_legacy_food"], [(1, 10)])
    assert_rows(Warehouse(spark, out_dir)["numbers"], [(0,)])
    assert original_files == {
        path: path.read_bytes() for path in (tmp_path / "data").iterdir()
    }


def test_append_applies_schema_defaults(spark, opened):
    warehouse = opened()
    for key in (1, 2):
        warehouse.append("entries", make_df(spark, "id int", [(key,)]), DICTIONARY)
    assert_rows(warehouse["entries"].select("id", "is_flavonoid"), [(1, 0), (2, 0)])


def test_table_metadata_is_preserved_by_rewrite_and_cleared_by_replace(spark, opened):
    warehouse = opened()
    warehouse.mark("sr_legacy_food", batch=3)
    warehouse.rewrite("sr_legacy_food", spark.range(1))
    assert warehouse.marks("sr_legacy_food") == {"batch": 3}
    warehouse.replace("sr_legacy_food", spark.range(1))
    assert warehouse.marks("sr_legacy_food") == {}


def test_only_partitions_present_in_input_are_overwritten(spark, opened):
    warehouse = opened()
    for rows in ([(2019, "a"), (2020, "b"), (None, "c")], [(2020, "d"), (None, "e")]):
        warehouse.replace_sections(
            "archive", make_df(spark, "year int, x string", rows), "year"
        )
    assert_rows(warehouse["archive"], [(2019, "a"), (2020, "d"), (None, "e")])
    assert len(warehouse.stored("archive").folders) == 3


def test_csv_output_quotes_all_fields_and_preserves_whitespace(spark, opened):
    warehouse = opened()
    df = make_df(
        spark, "a int, b string, c string, d date", [(1, ' "x",\\\r\n', None, DAY)]
    )
    warehouse.replace("copy", df, "csv")
    (csv_file,) = Path(warehouse.stored("copy").folders[0].removeprefix("file:")).glob(
        "*.csv"
    )
    assert (
        csv_file.read_bytes()
        == b'"a","b","c","d"\n"1"," ""x"",\\\r\n","","2021-01-01"\n'
    )
