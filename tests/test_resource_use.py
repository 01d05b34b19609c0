"""Tests for broadcasts, shuffles and per-task data size, based on the query plans of job writes."""

import re
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import DataFrameWriter

from nutriweave import Warehouse
from nutriweave.plans.integration.checks import integration_postcheck
from nutriweave.plans.labels import ingredients
from nutriweave.plans.maintenance.housekeeping import purge_invalid_facts
from nutriweave.plans.maintenance.update import update_database_from_files
from nutriweave.plans.recovery import suggestions
from tests.support.deliveries import write_landing
from tests.support.sessions import configured, plan_of
from tests.support.small_release import TABLES, to_source_files
from tests.support.tables import assert_rows, assert_same_table, write_tables


@pytest.fixture
def writes(monkeypatch) -> dict:
    """Capture every DataFrame written during the test, keyed by output path."""
    dfs_by_path = {}

    def capture_writes(write_method):
        def wrapper(writer, path, **options):
            dfs_by_path[path] = writer._df
            write_method(writer, path, **options)

        return wrapper

    for method in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, method, capture_writes(getattr(DataFrameWriter, method))
        )
    return dfs_by_path


def test_large_update_does_not_broadcast_source_keys(spark, tmp_path, out_dir, writes):
    facts = [(n, n, 1003, 1) for n in range(1000, 121_000)] + [
        (10, 1, 1003, 5),
        (11, 1, 1003, 6),
    ]
    source_tables = dict.fromkeys(TABLES, []) | {"food_nutrient": facts}
    landing_dir = write_landing(tmp_path / "landing", to_source_files(source_tables))
    data_dir = write_tables(tmp_path / "data", **TABLES)
    actions_df = update_database_from_files(spark, data_dir, out_dir, landing_dir)
    actions_df = actions_df.filter("table_name = 'food_nutrient'")
    assert_rows(
        actions_df.groupBy("action").count(),
        [("held_back", 120_000), ("replaced", 2), ("kept", 1)],
    )
    fact_dfs = [actions_df, *(df for df in writes.values() if "amount" in df.columns)]
    plans = "".join(map(plan_of, fact_dfs))
    broadcast_keys = re.findall(r"BroadcastHashJoin \[.*?\], \[(\w+)", plans)
    assert set(broadcast_keys) == {"nutrient_id", "file_path"}


def most_rows_joined(df) -> int:
    """Execute `df` and return the largest output row count of any join in its plan."""

    def get_max_join_rows(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return get_max_join_rows(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return get_max_join_rows(node.plan())
        join_rows = (
            node.metrics().apply("numOutputRows").value() if "Join" in node_type else 0
        )
        children = node.children()
        return max(
            [
                join_rows,
                *(get_max_join_rows(children.apply(n)) for n in range(children.size())),
            ]
        )

    df.collect()
    return get_max_join_rows(df._jdf.queryExecution().executedPlan())


def test_labels_are_not_cross_joined_with_categories(
    spark, tmp_path, writes, monkeypatch
):
    labels = [
        {
            "fdc_id": n,
            "ingredients": "salt, water" + f", spice {n % 31}" * (n < 1550),
            "branded_food_category": f"Category {n % 31}" * (n < 1550),
        }
        for n in range(1560)
    ]
    # All categories tie for the last 10 labels.
    expected = [(n, f"Category {n % 31 if n < 1550 else 0}") for n in range(1560)]
    data_dir = write_tables(tmp_path, branded_food=labels)
    predictions_df = ingredients.predict_branded_category(spark, data_dir)
    assert_rows(predictions_df.select("fdc_id", "predicted"), expected)
    assert max(map(most_rows_joined, writes.values())) <= len(labels)

    monkeypatch.setattr(ingredients, "_BLOCK_LABELS", 100)
    monkeypatch.setattr(ingredients, "_SCORES_AT_ONCE", 200)
    small_block_predictions_df = ingredients.predict_branded_category(spark, data_dir)
    assert_rows(small_block_predictions_df.select("fdc_id", "predicted"), expected)


def test_new_facts_are_rebalanced_before_counting_duplicate_pairs(
    spark, tmp_path, writes
):
    audit_df = integration_postcheck(spark, write_tables(tmp_path, **TABLES))
    assert_rows(audit_df.select("repeated_pairs"), [(0,)])
    (plan,) = (plan_of(df) for df in writes.values() if "repeated_pairs" in df.columns)
    pair_count_pattern = (
        r"keys=\[fdc_id#\w+, nutrient_id#\w+\], functions=\[partial_count"
    )
    upstream_plan = re.search(rf"{pair_count_pattern}(.*?)FileScan", plan, re.DOTALL)[1]
    assert "REBALANCE_PARTITIONS_BY_COL" in upstream_plan


def test_similar_foods_are_matched_without_materializing_pairs(
    spark, tmp_path, writes, monkeypatch
):
    rng, num_foods = Random(1), 300
    texts = [
        f"Soup, w{n}, {rng.choice(['hot', 'cold', 'dried, salted'])}"
        for n in range(num_foods)
    ]
    successors = [(41900000 + n, 41000000 + n) for n in range(num_foods)]
    data_dir = write_tables(
        tmp_path,
        food=[(n, "survey_fndds_food", f"{text}, new") for n, text in enumerate(texts)],
        survey_fndds_food=[(n, new) for n, (_, new) in enumerate(successors)],
        mainfooddesc=[
            (old, None, None, text) for (old, _), text in zip(successors, texts)
        ],
        code_successors=successors,
    )
    suggested = suggestions.learn_code_successors(spark, data_dir).toArrow()
    assert_rows(suggested.select(["food_code", "suggested_code"]), successors)
    assert max(spark.read.parquet(path).count() for path in writes) <= 10 * num_foods

    monkeypatch.setattr(suggestions, "_BLOCK_CODES", 70)
    monkeypatch.setattr(suggestions, "_PART_FOODS", 40)
    assert_same_table(
        suggestions.learn_code_successors(spark, data_dir).toArrow(), suggested
    )


def test_code_matching_handles_food_partitions_with_no_shared_features(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(suggestions, "_PART_FOODS", 1)
    data_dir = write_tables(
        tmp_path,
        food=[(n, "survey_fndds_food", f"w{n}") for n in range(12)],
        survey_fndds_food=[(n, 41000000 + n) for n in range(12)],
        mainfooddesc=[(41900000 + n, None, None, f"w{n}") for n in range(12)],
    )
    suggestions_df = suggestions.learn_code_successors(spark, data_dir)
    expected = [(41900000 + n, 41000000 + n) for n in range(12)]
    assert_rows(suggestions_df.select("food_code", "suggested_code"), expected)


def test_purge_does_not_shuffle_or_sort_facts(spark, tmp_path, out_dir, writes):
    data_dir = write_tables(
        tmp_path / "data",
        food=[(n,) for n in range(20_000)],
        nutrient=[(1003,)],
        food_nutrient=[(n, n or None, 1003, Decimal(1)) for n in range(20_002)],
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        purge_invalid_facts(spark, data_dir, out_dir)
        (validated_df,) = (df for df in writes.values() if "reason" in df.columns)
        assert "Exchange hashpartitioning" not in plan_of(validated_df)
    purged_df = Warehouse(spark, out_dir)["purged_facts"].select("id", "reason")
    assert_rows(purged_df, [(n, "unknown food") for n in (0, 20_000, 20_001)])
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 2
