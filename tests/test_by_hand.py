"""Test jobs against hand-computed results on a small synthetic release."""

from datetime import date
from decimal import Decimal

import pytest

from nutriweave import Warehouse
from nutriweave.jobs import discover_jobs
from nutriweave.plans.integration import previews, quarantine
from nutriweave.plans.integration.views import UNMATCH_REASON
from nutriweave.plans.recovery.descriptions import description_match_candidates
from nutriweave.plans.reports.foods import food_profile_lookup
from nutriweave.runtime import run_concurrently
from nutriweave.sql_equivalents import load_equivalent_sql
from tests.support.small_release import DAY, OLD_WAFFLE, SOY, TEA, WAFFLE, with_rows
from tests.support.tables import assert_rows, run_sql, collect_tuples, write_tables

OLD_BREAD = 52000001
BETWEEN = 52000002
LATER = date(2022, 1, 1)
SURVEY = "survey_fndds_food"
PIE = 'Pie, 5" wide\n'


def label(
    fdc_id,
    brand_owner,
    barcode,
    material_code,
    ingredients,
    serving_size,
    modified_date,
) -> dict:
    return {
        "fdc_id": fdc_id,
        "brand_owner": brand_owner,
        "gtin_upc": barcode,
        "material_code": material_code,
        "ingredients": ingredients,
        "serving_size": serving_size,
        "serving_size_unit": " G",
        "branded_food_category": "Pies",
        "modified_date": modified_date,
    }


# Extend the consistent release with food 6 and its label, an orphan label, an orphan fact,
# duplicate and stale facts, a revised value, and a retired code with no description.
TABLES = with_rows(
    food=[(6, "BRANDED_FOOD ", " Waffle, plain", "", LATER)],
    food_nutrient=[
        (41, 1, 1003, Decimal(101)),
        (42, 2, 1003, Decimal(-1)),
        (43, 4, 1003, Decimal(10), None, None, Decimal(11)),
        (44, 99, 1003, Decimal(0)),
        (45, 1, 710, Decimal(5)),
    ],
    flavval=[(TEA, 7000, DAY, DAY, 7), (OLD_BREAD, 5, None, None, 3)],
    code_successors=[(OLD_WAFFLE, BETWEEN, 9001), (BETWEEN, WAFFLE), (OLD_BREAD, None)],
) | {
    "branded_food": [
        label(4, "Pie Works", "00-12", "A", "Apple (SUGAR), sugar.", "30", "soon"),
        label(6, "Bakers", "12", "b", "Sugar; flour", "big", "soon"),
        label(7, " bakers", "34", "B ", None, "", "2020-1-2"),
    ]
}

EXPECTED_RESULTS = {
    "verify_staging": [(4, 3, 14, 0, 9, 5, 5, 1, 2, 1)],
    "integration_postcheck": [
        (8, 17, 46, 54, 2, 4, 1, 4, 10, Decimal("6.875"), 0, 0, 9, 1)
    ],
    "quarantine_postcheck": [(14, 9, 5, 0, True, 2, 5, 0, 0, 3, Decimal("0.6"))],
    "pending_fact_conflicts": [(1, 710, 1, 1, 5, 6)],
    "pending_conflict_count": [(1,)],
    "pending_amount_summary": [(1, 4, 10, Decimal("6.875"))],
    "fact_table_growth": [(8, 1, 17, 10, 9, 46, 54, True)],
    "staged_row_balance": [(14, 9, 5, 0, True)],
    "final_verification": [
        *[
            ("food", 6),
            ("nutrient", 6),
            (SURVEY, 3),
            ("sr_legacy_food", 1),
            ("branded_food", 3),
        ],
        *[
            ("food_nutrient", 17),
            ("tmp_flavdesc", 4),
            ("tmp_mainfooddesc", 3),
            ("tmp_flavval", 14),
        ],
        ("unmatched_flavonoid", 5),
    ],
    "nutrient_counts_per_food": [
        (1, "Soy crumble", 3, 5, 8),
        (2, "Green tea", 2, 5, 7),
        (4, PIE, 1, 0, 1),
    ],
    "top_nutrients_per_food": [
        (1, 1, 1092, "Potassium", "MG", 2000),
        *[(1, 2, 1003, "Protein", "G", 101), (1, 3, 1003, "Protein", "G", 50)],
        *[
            (fdc_id, 1, 1003, "Protein", "G", amount)
            for fdc_id, amount in [(2, -1), (4, 10), (99, 0)]
        ],
    ],
    "flavonoid_listing_per_food": [
        (1, 1, 7000, "Total", "mg", 10, None),
        (1, 2, 7700, "Class total", "mg", 10, "Isoflavones"),
        (1, 3, 710, "First", "mg", 6, "Isoflavones"),
        (1, 4, 710, "First", "mg", 5, "Isoflavones"),
        (1, 5, 711, "Second", "mg", 4, "Isoflavones"),
        (2, 1, 7000, "Total", "mg", 7, None),
        (2, 2, 7000, "Total", "mg", 6, None),
        (2, 3, 7700, "Class total", "mg", 6, "Isoflavones"),
        (2, 4, 710, "First", "mg", 6, "Isoflavones"),
        (2, 5, 711, "Second", "mg", None, "Isoflavones"),
    ],
    "top_foods_per_nutrient": [
        *[(710, 1, 1, "Soy crumble", 6), (710, 2, 2, "Green tea", 6)],
        *[(711, 1, 1, "Soy crumble", 4), (1092, 1, 1, "Soy crumble", 2000)],
        *[
            (1003, 1, 1, "Soy crumble", 101),
            (1003, 2, 4, PIE, 10),
            (1003, 3, 2, "Green tea", -1),
        ],
        *[(7000, 1, 1, "Soy crumble", 10), (7000, 2, 2, "Green tea", 7)],
        *[(7700, 1, 1, "Soy crumble", 10), (7700, 2, 2, "Green tea", 6)],
    ],
    "amount_summary_by_nutrient": [
        (1003, 6, 4, 1, -1, 101, 32, 10),
        (1092, 1, 1, 0, 2000, 2000, 2000, 2000),
        (710, 1, 1, 0, 5, 5, 5, 5),
    ],
    "class_leading_foods": [
        ("Isoflavones", 1, 1, "Soy crumble", 10),
        ("Isoflavones", 2, 2, "Green tea", 6),
    ],
    "survey_category_flavonoids": [
        (7, 710, 2, 2, 6, 6, 1),
        (7, 711, 1, 1, 4, 4, 1),
        (7, 7700, 2, 2, 8, 10, 1),
        (7, 7000, 2, 2, 8.5, 10, 1),
    ],
    "nutrient_coverage_by_food_type": [
        *[
            (SURVEY, 1003, 3, 2, Decimal("66.67")),
            (SURVEY, 1092, 3, 1, Decimal("33.33")),
        ],
        *[("BRANDED_FOOD ", 1003, 2, 1, 50), ("BRANDED_FOOD ", 1092, 2, 0, 0)],
        *[("sr_legacy_food", 1003, 1, 0, 0), ("sr_legacy_food", 1092, 1, 0, 0)],
    ],
    "nutrient_flavonoid_correlation": [
        (1003, 710, 2, None),
        (1003, 7700, 2, 1),
        (1003, 7000, 2, 1),
    ],
    "food_flavonoid_matrix": [
        (1, SOY, (6, 4, 10, 10), 4),
        (2, TEA, (6, None, 7, 6), 3),
    ],
    "food_catalog": [
        (1, SURVEY, "Soy crumble", SOY, None, None, None, 4, 4),
        (2, SURVEY, "Green tea", TEA, None, None, None, 2, 5),
        (3, SURVEY, "Waffle, plain", WAFFLE, None, None, None, 0, 0),
        (4, "branded_food", PIE, None, None, "Pie Works", "00-12", 1, 0),
        (5, "sr_legacy_food", None, None, 9001, None, None, 0, 0),
        (6, "BRANDED_FOOD ", " Waffle, plain", None, None, "Bakers", "12", 0, 0),
    ],
    "orphan_counts": [(0, 0, 1, 1, 1)],
    "orphan_keys": [
        ("branded_food", "fdc_id", 7, 1),
        *[("food_nutrient", "fdc_id", 99, 1), ("food_nutrient", "nutrient_id", 710, 1)],
        *[("flavval", "nutrient_code", 5, 1), ("flavval", "food_code", OLD_BREAD, 1)],
    ],
    "duplicate_natural_keys": [
        ("flavval", TEA, 7000, 2, 2),
        *[("food_nutrient", 1, 1003, 2, 2), ("food_nutrient", 2, 1003, 2, 1)],
    ],
    "grid_completeness": [
        *[("matched", code, 2, 2, 0, 2, True) for code in (710, 711, 7700)],
        ("matched", 7000, 2, 2, 0, 3, False),
        *[("unmatched", code, 2, 1, 1, 1, False) for code in (710, 711, 7700, 7000)],
    ],
    "subtype_reconciliation": [
        ("branded_food", 2, 3, 1, 0, 1),
        (SURVEY, 3, 3, 0, 0, 0),
        ("sr_legacy_food", 1, 1, 0, 0, 0),
    ],
    "component_total_check": [(1, 10, 15, -5, False), (2, 6, 6, 0, True)],
    "implausible_amounts": [
        (41, 1, 1003, 101, "over_100_g"),
        (42, 2, 1003, -1, "negative"),
        (43, 4, 1003, 10, "outside_range"),
    ],
    "staged_distinct_counts": [(4, 5, 1, 1, 6)],
    "edition_code_diff": [
        *[(SOY, "shared", "Soy crumble", 1), (TEA, "shared", "Green tea", 1)],
        *[(WAFFLE, "added", None, 1), (OLD_WAFFLE, "retired", "WAFFLE, plain", 0)],
    ],
    "shared_codes": [(SOY,), (TEA,)],
    "changed_codes": [(WAFFLE, "added"), (OLD_WAFFLE, "retired")],
    "top_unmatched_codes": [
        (1, OLD_WAFFLE, "WAFFLE, plain", 4),
        (2, OLD_BREAD, None, 1),
    ],
    "match_coverage_by_food_group": [
        (11, 13, 4, 3, 1, Decimal("30.77")),
        (52, 1, 1, 1, 1, 100),
    ],
    "recovery_by_description": [
        ("binary", 2, 0, 0),
        ("exact", 2, 1, 50),
        ("normalized", 2, 1, 50),
    ],
    "codes_with_equal_description": [(OLD_WAFFLE, "WAFFLE, plain")],
    "codes_with_equal_trimmed_description": [(OLD_WAFFLE, "WAFFLE, plain")],
    "description_match_candidates": [
        (OLD_WAFFLE, 3, SURVEY, False, 2),
        (OLD_WAFFLE, 6, "BRANDED_FOOD ", False, 2),
    ],
    "fuzzy_description_candidates": [(OLD_WAFFLE, 3, 1)],
    "legacy_second_pass": [
        (OLD_WAFFLE, 9001, 5, code, 0) for code in (710, 711, 7700, 7000)
    ],
    "resolve_code_chains": [(OLD_WAFFLE, "resolved", 1, WAFFLE, 2)],
    "code_families": [
        *[(code, WAFFLE, 3, 1) for code in (WAFFLE, OLD_WAFFLE, BETWEEN)],
        (OLD_BREAD, OLD_BREAD, 1, 0),
    ],
    "conversion_loss_report": [
        ("modified_date", "soon", 2, 4),
        ("serving_size", "big", 1, 6),
    ],
    "nutrients_per_serving": [(43, 4, 1003, 30, 3)],
    "current_label_per_barcode": [
        ("12", 2, 6, LATER, "Bakers"),
        ("34", 1, 7, None, " bakers"),
    ],
    "product_identity_groups": [(4, 4, 3), (6, 4, 3), (7, 4, 3)],
    "label_category_shares": [("Pies", 3, 100)],
    "ingredient_frequency": [
        ("Pies", 1, "sugar", 2),
        ("Pies", 2, "apple", 1),
        ("Pies", 3, "flour", 1),
    ],
}

# Expected contents of the tables that each job writes.
EXPECTED_STORED_TABLES = {
    "verify_staging": {"staging_checks": EXPECTED_RESULTS["verify_staging"]},
    "integration_postcheck": {
        "integration_audit": EXPECTED_RESULTS["integration_postcheck"]
    },
    "quarantine_postcheck": {
        "quarantine_postcheck": EXPECTED_RESULTS["quarantine_postcheck"]
    },
    "food_catalog": {"food_catalog": EXPECTED_RESULTS["food_catalog"]},
    "final_verification": {
        "report_table_counts": EXPECTED_RESULTS["final_verification"],
        "report_match_rate": [(14, 10, 5, Decimal("35.71"), Decimal("71.43"))],
        "report_top_foods": [
            (1, 1, "Soy crumble", 6),
            (2, 2, "Green tea", 6),
            (3, 1, "Soy crumble", 5),
        ],
        "report_class_stats": [
            (1, "(Total)", 3, Decimal("7.6667"), 6, 10),
            (2, "Isoflavones", 6, Decimal("6.1667"), 4, 10),
        ],
    },
}


@pytest.fixture(scope="module")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    return {"worked": write_tables(tmp_path_factory.mktemp("worked"), **TABLES)}


@pytest.mark.parametrize("job", [discover_jobs()[name] for name in EXPECTED_RESULTS])
@pytest.mark.parametrize("data", ["worked"])
def test_job_returns_expected_rows(result, job, data):
    assert_rows(result, EXPECTED_RESULTS[job.__name__])


@pytest.mark.parametrize("job", [discover_jobs()["text_column_profile"]])
@pytest.mark.parametrize("data", ["worked"])
def test_text_profile_reports_stats_per_column(result, job, data):
    profile = {row[:2]: row[2:] for row in collect_tuples(result)}
    assert len(profile) == 23
    assert profile["food", "food_category_id"] == (3, 1, 2, 4, 1, 1, 0)
    assert profile["branded_food", "gtin_upc"] == (0, 0, 3, 5, 2, 1, 0)


def test_jobs_write_expected_tables(spark, data_dirs, tmp_path):
    def run_and_verify(job_name):
        discover_jobs()[job_name](spark, data_dirs["worked"], str(tmp_path / job_name))
        for table, rows in EXPECTED_STORED_TABLES[job_name].items():
            assert_rows(Warehouse(spark, str(tmp_path / job_name))[table], rows)

    run_concurrently(
        lambda name=name: run_and_verify(name) for name in EXPECTED_STORED_TABLES
    )


def test_quarantine_assigns_sequential_ids_to_unmatched_values(spark, samples):
    data_dir = str(samples / "sf0.01")
    quarantined_df = quarantine.quarantine_unmatched_values(spark, data_dir)
    expected = collect_tuples(
        run_sql(data_dir, load_equivalent_sql(previews.untranslated_values))
    )
    assert expected[0][-1] == UNMATCH_REASON
    assert_rows(quarantined_df.drop("id"), expected)
    assert_rows(quarantined_df.select("id"), [(i + 1,) for i in range(len(expected))])


def test_description_matching_ignores_only_case_and_accents(spark, tmp_path):
    descriptions = [
        "CAFE x 2...",
        "café x 2...",
        "Café\u00a0x 2...",
        "Café x ²...",
        "Café x 2…",
    ]
    data_dir = write_tables(
        tmp_path,
        food=[
            (fdc_id, SURVEY, description)
            for fdc_id, description in enumerate(descriptions)
        ],
        mainfooddesc=[(OLD_BREAD, DAY, DAY, "Café x 2...")],
        flavval=[(OLD_BREAD, 710)],
    )
    assert_rows(
        description_match_candidates(spark, data_dir).select("fdc_id"), [(0,), (1,)]
    )


def test_food_profile_sorts_non_flavonoids_first_then_by_descending_amount(
    spark, tmp_path
):
    profile_df = food_profile_lookup(spark, write_tables(tmp_path, **TABLES), fdc_id=1)
    non_flavonoids = [(1092, 2000), (1003, 101), (1003, 50)]
    flavonoids = [(7000, 10), (7700, 10), (710, 6), (710, 5), (711, 4)]
    assert {
        row.place: (row.nutrient_id, row.amount) for row in profile_df.collect()
    } == dict(enumerate(non_flavonoids + flavonoids, 1))
