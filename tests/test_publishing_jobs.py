"""Tests for job outputs, run reports, and behavior on interruption and rerun."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest

from nutriweave import Warehouse
from nutriweave.catalog import NUTRIENT
from nutriweave.errors import IntegrityError
from nutriweave.plans.integration import checks, dictionary, facts, quarantine
from nutriweave.plans.integration.build import build_database_from_files
from nutriweave.plans.loading import csv_tables
from nutriweave.plans.maintenance import cascades, housekeeping, update
from nutriweave.plans.quality.integrity import verify_core_load
from nutriweave.plans.reports.flavonoids import flavonoid_class_stats, match_rate
from tests.support.deliveries import file_rows, write_landing
from tests.support.small_release import (
    DAY,
    OLD_WAFFLE,
    SOY,
    TABLES,
    WAFFLE,
    to_source_files,
    with_rows,
)
from tests.support.tables import assert_rows, make_df, collect_tuples, write_tables

CLASS_STATS = [
    (1, "(Total)", 2, 8, 6, 10),
    (2, "Isoflavones", 5, Decimal("6.4"), 4, 10),
]
MATCH_RATE = [(12, 8, 4, Decimal("33.33"), Decimal("66.67"))]


def make_change_row(change_id, fdc_id, change_type, new_fdc_id=None) -> tuple:
    timestamp = datetime(2026, 1, 1, tzinfo=UTC)
    return (
        change_id,
        fdc_id,
        change_type,
        new_fdc_id,
        "tea",
        "New",
        None,
        DAY,
        timestamp,
        timestamp,
    )


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    source_tables = with_rows(
        food=[
            (6, "tea", "Chai", None, DAY),
            (6, "tea", "Chai again", None, DAY),
            (7, None),
        ],
        food_nutrient=[(12, 6, 1003, 1), (-1, 6, 1003, 1)],
    )
    change_feed = [
        make_change_row(1, 2, "delete"),
        make_change_row(2, 3, "upsert"),
        make_change_row(3, 8, "upsert"),
        make_change_row(4, 1, "renumber", 100),
        make_change_row(5, 4, "renumber", 1),
    ]
    return write_tables(
        tmp_path_factory.mktemp("release"),
        **TABLES,
        source_files=file_rows(to_source_files(source_tables)),
        food_changes=change_feed,
        nutrient_changes=[(1, 1003, "delete"), (2, 1092, "DELETE"), (3, 5, "delete")],
        code_successors=[(OLD_WAFFLE, WAFFLE, 9001)],
    )


def published(spark, out_dir) -> Warehouse:
    return Warehouse(spark, out_dir, out_dir)


def test_job_interrupted_before_publish_leaves_table_unchanged(
    spark, data_dir, out_dir, monkeypatch
):
    def interrupt(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "publish", interrupt)
        facts.integrate_flavonoid_facts(spark, data_dir, out_dir)
    assert Warehouse(spark, data_dir, out_dir)["food_nutrient"].count() == 3
    inserted_df = facts.integrate_flavonoid_facts(spark, data_dir, out_dir)
    assert sorted(row[0] for row in collect_tuples(inserted_df)) == list(range(41, 49))
    assert_rows(match_rate(spark, out_dir), MATCH_RATE)
    assert_rows(flavonoid_class_stats(spark, out_dir), CLASS_STATS)


def test_empty_load_with_require_rows_preserves_published_table(
    spark, data_dir, tmp_path, out_dir
):
    csv_tables.load_food_csv(spark, data_dir, out_dir)
    wrong_dir = write_landing(tmp_path / "other", [("notes.txt", b"nothing to load")])
    with pytest.raises(IntegrityError, match="nothing to replace food"):
        csv_tables.load_food_csv(spark, wrong_dir, out_dir, require_rows=True)
    assert published(spark, out_dir)["food"].count() == 6


def test_changed_staging_data_requires_rerun_integration(spark, data_dir, out_dir):
    facts.integrate_flavonoid_facts(spark, data_dir, out_dir)
    warehouse = published(spark, out_dir)
    warehouse.publish_table(
        "flavval", warehouse["flavval"].filter(f"food_code = {SOY}")
    )
    with pytest.raises(IntegrityError, match="rerun_integration"):
        facts.integrate_flavonoid_facts(spark, data_dir, out_dir)
    assert facts.rerun_integration(spark, data_dir, out_dir).count() == 7
    assert published(spark, out_dir).report == {"rows_removed": 8, "rows_added": 4}


def test_input_modified_in_place_is_not_treated_as_restart(spark, tmp_path, out_dir):
    change_feed = [make_change_row(1, 4, "renumber", 400)]
    data_dir = write_tables(tmp_path / "data", **with_rows(food_changes=change_feed))
    facts.integrate_flavonoid_facts(spark, data_dir, out_dir)
    cascades.cascade_renumber_foods(spark, data_dir, out_dir)
    updated_tables = with_rows(
        food_changes=[*change_feed, make_change_row(2, 5, "renumber", 500)],
        flavval=[(WAFFLE, 710)],
    )
    write_tables(tmp_path / "data", **updated_tables)
    cascades.cascade_renumber_foods(spark, data_dir, out_dir)
    foods_df = published(spark, out_dir)["food"].select("fdc_id")
    assert_rows(foods_df, [(1,), (2,), (3,), (400,), (500,)])
    with pytest.raises(IntegrityError, match="rerun_integration"):
        facts.integrate_flavonoid_facts(spark, data_dir, out_dir)


def test_failed_quality_gate_publishes_findings_but_no_facts(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path / "data", **with_rows(flavval=[(SOY, 710)]))
    checks_df = checks.integration_gate(spark, data_dir, out_dir)
    assert_rows(
        checks_df.filter("blocking AND finding > 0"),
        [("repeated_staged_pairs", 1, True, False)],
    )
    assert published(spark, out_dir)["food_nutrient"].count() == 3


def test_any_dictionary_conflict_blocks_all_compound_inserts(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path / "data", **with_rows(flavdesc=[(1003, "Taken"), (712, None)])
    )
    assert dictionary.extend_nutrient_dictionary(spark, data_dir, out_dir).count() == 2
    conflicts_df = published(spark, out_dir)["dictionary_conflicts"]
    assert_rows(conflicts_df, [(1003, "id is in use"), (712, "name is missing")])


def test_purged_facts_are_retained_with_reason_across_runs(spark, tmp_path, out_dir):
    invalid_rows = [(50, 99, 1003), (51, 1, None), (52, 1, 1003, Decimal(-1))]
    data_dir = write_tables(tmp_path / "data", **with_rows(food_nutrient=invalid_rows))
    for expected_deleted in (3, 0):
        assert housekeeping.purge_invalid_facts(spark, data_dir, out_dir).count() == 3
        warehouse = published(spark, out_dir)
        assert warehouse.report == {"rows_kept": 3, "rows_deleted": expected_deleted}
        assert_rows(
            warehouse["purged_facts"].select("id", "reason"),
            [(50, "unknown food"), (51, "unknown nutrient"), (52, "negative amount")],
        )


def test_nutrient_delete_and_renumber_cascade_to_facts(spark, data_dir, out_dir):
    warehouse = Warehouse(spark, data_dir, out_dir)
    cascades.delete_with_children(
        warehouse, NUTRIENT, make_df(spark, "id long", [(1003,)])
    )
    assert warehouse.report == {"rows_deleted": {"nutrient": 1, "food_nutrient": 2}}
    key_mapping_df = make_df(spark, "old_key long, new_key long", [(1092, 5)])
    cascades.renumber_with_children(warehouse, NUTRIENT, key_mapping_df)
    assert_rows(
        published(spark, out_dir)["food_nutrient"].select("id", "nutrient_id"),
        [(11, 5)],
    )


def test_row_counts_are_checked_against_expected_counts(spark, data_dir, out_dir):
    verify_core_load(spark, data_dir, out_dir, expected_rows={"food": 5, "nutrient": 3})
    expected = [("food", 5, 5, 0, True), ("nutrient", 2, 3, -1, False)]
    assert_rows(published(spark, out_dir)["row_count_check"], expected)


def test_valid_build_is_published_and_invalid_rebuild_is_not(spark, tmp_path, out_dir):
    valid_dir = write_landing(tmp_path / "sound delivery", to_source_files(TABLES))
    build_df = build_database_from_files(spark, valid_dir, out_dir, fdc_id=1)
    assert_rows(build_df.select("published"), [(True,)] * 10)
    warehouse = published(spark, out_dir)
    assert_rows(
        warehouse["food_nutrient"].select("id"),
        [(n,) for n in (10, 11, *range(40, 49))],
    )
    assert_rows(warehouse["report_match_rate"], MATCH_RATE)
    assert_rows(warehouse["report_class_stats"], CLASS_STATS)
    assert_rows(
        warehouse["report_top_foods"],
        [(1, 1, "Soy crumble", 6), (2, 2, "Green tea", 6)],
    )
    assert_rows(warehouse["report_food_summary"], [(1, "Soy crumble", 2, 4, 6)])
    for report, ids in {
        "nutrients": [1092, 1003],
        "flavonoids": [7000, 7700, 710, 711],
    }.items():
        report_df = warehouse[f"report_food_{report}"].select("place", "nutrient_id")
        assert_rows(report_df, enumerate(ids, 1))
    assert_rows(warehouse["flavval_csv"], TABLES["flavval"])

    invalid_files = to_source_files(
        with_rows(sr_legacy_food=[(99, 1)], food_nutrient=[(12, 1, 710, 1)])
    )
    rebuild_df = build_database_from_files(
        spark, write_landing(tmp_path / "faulty", invalid_files), out_dir
    )
    assert_rows(rebuild_df.select("published"), [(False,)] * 10)
    warehouse = published(spark, out_dir)
    findings_df = warehouse["build_checks"].filter("finding > 0")
    assert_rows(findings_df, [("orphan_sr_legacy", 1), ("repeated_new_facts", 1)])
    assert warehouse["food_nutrient"].count() == 11
    assert warehouse["withheld_food_nutrient"].count() == 12
    assert_rows(flavonoid_class_stats(spark, out_dir), CLASS_STATS)
