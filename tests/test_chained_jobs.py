"""Test that jobs chained on one output directory stay correct or fail without changing the data."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from nutriweave import Warehouse
from nutriweave.catalog import BRIDGE, FOOD, PUBLISHER_HEADERS
from nutriweave.errors import IntegrityError
from nutriweave.plans.integration import checks, facts, previews, quarantine
from nutriweave.plans.integration.build import build_database_from_files
from nutriweave.plans.loading import csv_tables, inspection, staging
from nutriweave.plans.loading.strict import load_files_strict
from nutriweave.plans.maintenance import cascades
from nutriweave.plans.maintenance.update import update_database_from_files
from nutriweave.plans.quality.releases import audit_stored_release, compare_releases
from nutriweave.plans.reports.flavonoids import flavonoid_class_stats, match_rate
from tests.support.deliveries import csv_bytes, write_landing
from tests.support.small_release import (
    DAY,
    OLD_WAFFLE,
    SOY,
    TABLES,
    to_source_files,
    with_rows,
)
from tests.support.tables import assert_rows, write_tables

PUBLISHER_FILES = [
    ("nutrient.csv", b"id,name,unit_name,nutrient_nbr,rank\n1003,Protein,G,203,600\n"),
    ("sr_legacy_food.csv", b"fdc_id,NDB_number\n5,9001\n"),
    ("sr_legacy_food.csv", b"NDB_number,fdc_id,ndb_number\n1,6,9002\n"),
]


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_tables(tmp_path / "data", **TABLES)


def modify_published_table(spark, out_dir, table, transform):
    """Rewrite a published table directly, bypassing the jobs that wrote it."""
    warehouse = Warehouse(spark, out_dir, out_dir)
    warehouse.publish(rows=warehouse.rewrite(table, transform(warehouse[table])))


def bridge_the_old_waffle(bridge):
    return bridge.withColumn(
        "food_code", F.expr(f"if(fdc_id = 3, {OLD_WAFFLE}, food_code)")
    )


@pytest.mark.parametrize(
    "table, change, staged",
    [
        (BRIDGE.name, bridge_the_old_waffle, 12),
        ("flavval", lambda df: df.filter(f"food_code = {SOY}"), 4),
    ],
)
def test_stale_batch_is_rejected_until_replaced(
    spark, data_dir, out_dir, table, change, staged
):
    facts.integrate_flavonoid_facts(spark, data_dir, out_dir)
    quarantine.quarantine_unmatched_values(spark, data_dir, out_dir)
    modify_published_table(spark, out_dir, table, change)
    jobs = [
        facts.integrate_flavonoid_facts,
        facts.integrate_with_reasons,
        checks.integration_gate,
    ]
    jobs += [quarantine.quarantine_unmatched_values, match_rate, flavonoid_class_stats]
    for job in (*jobs, checks.integration_postcheck, quarantine.quarantine_postcheck):
        with pytest.raises(IntegrityError, match="rerun_integration"):
            job(spark, out_dir)
    assert facts.rerun_integration(spark, data_dir, out_dir).count() == 3 + staged
    assert Warehouse(spark, out_dir)["unmatched_flavonoid"].count() == 0
    assert_rows(match_rate(spark, out_dir), [(staged, staged, 0, 0, 100)])


def test_integration_refreshes_quarantine_after_bridge_table_changes(
    spark, data_dir, out_dir
):
    assert quarantine.quarantine_unmatched_values(spark, data_dir, out_dir).count() == 4
    modify_published_table(spark, out_dir, BRIDGE.name, bridge_the_old_waffle)
    assert facts.integrate_flavonoid_facts(spark, data_dir, out_dir).count() == 12
    assert Warehouse(spark, out_dir)["unmatched_flavonoid"].count() == 0


def test_rejected_values_stay_quarantined_until_batch_is_replaced(
    spark, tmp_path, out_dir
):
    data_dir = write_tables(tmp_path / "data", **with_rows(flavval=[(SOY, 710)]))
    facts.integrate_with_reasons(spark, data_dir, out_dir)
    assert quarantine.quarantine_unmatched_values(spark, data_dir, out_dir).count() == 6
    facts.rerun_integration(spark, data_dir, out_dir)
    assert_rows(previews.staged_row_balance(spark, out_dir), [(13, 9, 4, 0, True)])
    with pytest.raises(IntegrityError, match="without screening"):
        facts.integrate_with_reasons(spark, data_dir, out_dir)


def test_checks_detect_missing_fact_rows(spark, data_dir, tmp_path, out_dir):
    facts.integrate_flavonoid_facts(spark, data_dir, out_dir)
    quarantine.quarantine_unmatched_values(spark, data_dir, out_dir)
    audit_dir = str(tmp_path / "audit")
    assert audit_stored_release(spark, out_dir, audit_dir).collect() == []
    assert Warehouse(spark, out_dir, audit_dir).report == dict(
        staged_rows=12, stored_facts=8, quarantined_rows=4, findings=0, sound=True
    )

    modify_published_table(
        spark, out_dir, "food_nutrient", lambda df: df.filter("id NOT IN (10, 41)")
    )
    audit = checks.integration_postcheck(spark, data_dir, out_dir).first()
    assert audit[:4] == (3, 9, 42, 48)
    assert Warehouse(spark, data_dir, out_dir).report["rows_missing"] == 2
    reconciliation = quarantine.quarantine_postcheck(spark, data_dir, out_dir).first()
    assert reconciliation[:5] == (12, 7, 4, -1, False)
    assert_rows(previews.staged_row_balance(spark, out_dir), [reconciliation[:5]])
    assert_rows(
        audit_stored_release(spark, out_dir), [("fact", 1, 710, 6, 1, 0, "missing")]
    )


def test_each_key_change_is_processed_once_and_keeps_batch_valid(
    spark, tmp_path, out_dir
):
    change_feed = [(1, 1, "renumber", 100), (2, 4, "renumber", 1)]
    data_dir = write_tables(tmp_path / "data", **with_rows(food_changes=change_feed))
    facts.integrate_flavonoid_facts(spark, data_dir, out_dir)
    cascades.cascade_renumber_foods(spark, data_dir, out_dir)
    new_changes_df = spark.sql(
        "VALUES (3L, 2L, 'upsert', NULL), (4L, 5L, 'renumber', 500L)"
        " AS t(change_id, fdc_id, change_type, new_fdc_id)"
    )
    modify_published_table(
        spark, out_dir, "food_changes", lambda df: df.unionByName(new_changes_df, True)
    )
    cascades.cascade_renumber_foods(spark, data_dir, out_dir)
    warehouse = Warehouse(spark, out_dir)
    assert_rows(warehouse["food"].select("fdc_id"), [(100,), (2,), (3,), (4,), (500,)])
    assert_rows(warehouse["refused_renumbering"], [(4, 1, "new key is in use")])
    assert match_rate(spark, out_dir).first().matched_pct == Decimal("66.67")


def test_rebuild_rejects_truncated_workbook(spark, tmp_path, out_dir):
    *csv_files, (name, workbook) = files = to_source_files(TABLES)
    staging.stage_workbook_values(
        spark, write_landing(tmp_path / "sound", files), out_dir
    )
    corrupt_dir = write_landing(
        tmp_path / "damaged", [*csv_files, (name, workbook[:-200])]
    )
    for require_rows, staged_count in ((True, 12), (False, 0)):
        counts_df = build_database_from_files(
            spark, corrupt_dir, out_dir, require_rows=require_rows
        )
        assert_rows(counts_df.select("published"), [(not require_rows,)] * 10)
        warehouse = Warehouse(spark, out_dir)
        assert warehouse["flavval"].count() == staged_count
        assert_rows(
            warehouse["refused_flavval"].select("reason"), [("unreadable file",)]
        )


def test_empty_files_are_reported(spark, tmp_path, out_dir):
    files = [("food.csv", b""), ("food.csv", csv_bytes([FOOD.names, *TABLES["food"]]))]
    landing = write_landing(
        tmp_path / "a delivery 100%", [*files, ("compounds.xlsx", b"")]
    )
    audit_df = inspection.csv_file_audit(spark, landing)
    assert_rows(
        audit_df.select("file_id", "physical_lines", "record_cnt"),
        [(1, 0, 0), (2, 7, 5)],
    )
    reconciliation_df = inspection.load_reconciliation(spark, landing)
    assert_rows(reconciliation_df.select("file_id", "expected_rows"), [(1, 0), (2, 5)])
    assert csv_tables.load_food_csv(spark, landing, out_dir).count() == 5
    rejected_df = Warehouse(spark, out_dir)["refused_food"]
    assert_rows(rejected_df.select("folder", "reason"), [("drop_0001", "empty file")])
    assert_rows(
        inspection.workbook_sheet_inventory(spark, landing).select("file_id"), [(3,)]
    )


def test_publisher_headers_load_only_when_mapped(spark, tmp_path, out_dir):
    landing = write_landing(tmp_path / "landing", PUBLISHER_FILES)
    assert_rows(
        csv_tables.load_small_tables_csv(spark, landing).select("row_key"), [(6,)]
    )
    loaded_df = csv_tables.load_small_tables_csv(
        spark, landing, headers=PUBLISHER_HEADERS
    )
    assert_rows(
        loaded_df.select("row_key", "nutrient_name", "rank_val", "ndb_number"),
        [(1003, "Protein", 600, None), (5, None, None, 9001), (6, None, None, 9002)],
    )
    outcomes_df = load_files_strict(spark, landing, out_dir, fail_on_fault=True)
    assert_rows(outcomes_df.select("outcome", "loaded_rows"), [("loaded", 1)] * 3)


def test_strict_load_fails_on_malformed_number_and_records_reason(
    spark, tmp_path, out_dir
):
    valid_dir = write_landing(tmp_path / "sound", to_source_files(TABLES))
    staging.stage_workbook_values(spark, valid_dir, out_dir, strict=True)
    files = to_source_files(
        with_rows(flavval=[(SOY, 710, DAY, DAY, "trace"), (SOY, 711)])
    )
    invalid_dir = write_landing(tmp_path / "faulty", files)
    with pytest.raises(IntegrityError, match="refused_flavval"):
        staging.stage_workbook_values(spark, invalid_dir, out_dir, strict=True)
    with pytest.raises(IntegrityError, match="refused_files"):
        load_files_strict(spark, invalid_dir, out_dir, fail_on_fault=True)
    warehouse = Warehouse(spark, out_dir)
    assert warehouse["flavval"].count() == warehouse["flavval_csv"].count() == 12
    assert "food" not in warehouse
    for rejected_df in (warehouse["refused_flavval"], warehouse["refused_files"]):
        assert_rows(
            rejected_df.select("position", "reason"),
            [(14, "nutrient_value: malformed")],
        )


def test_update_rejects_orphans_and_appears_in_release_diff(
    spark, data_dir, tmp_path, out_dir
):
    updates = dict.fromkeys(TABLES, []) | {
        "food": [
            (2, "survey_fndds_food", "Green Tea", "7", DAY),
            (6, "tea", "Chai", None, DAY),
        ],
        "food_nutrient": [
            (10, 1, 1003, 50),
            (11, 1, 4, 1),
            (12, 6, 1003, 1),
            (13, 99, 1003, 1),
        ],
        "branded_food": [(4, "Pie Works", *[None] * 5, "1e1")],
    }
    landing = write_landing(tmp_path / "landing", to_source_files(updates))
    update_database_from_files(spark, data_dir, out_dir, landing)
    warehouse = Warehouse(spark, data_dir, out_dir)
    assert_rows(
        warehouse["refused_food_nutrient"].select("position", "reason"),
        [(2, "held back: unknown nutrient"), (4, "held back: unknown food")],
    )
    metrics = warehouse.report["food_nutrient"]
    assert [
        metrics[f"rows_{suffix}"] for suffix in ("before", "inserted", "after")
    ] == [3, 1, 4]
    assert_rows(
        compare_releases(spark, data_dir, out_dir),
        [
            ("food", 2, None, "changed", 1, 1, "description,food_category_id"),
            ("food", 6, None, "added", 0, 1, ""),
            ("food_nutrient", 12, None, "added", 0, 1, ""),
            ("branded_food", 4, None, "changed", 1, 1, "serving_size"),
        ],
    )
    assert compare_releases(spark, out_dir, out_dir).collect() == []
