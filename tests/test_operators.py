"""Test ID assignment, ranking, medians and table changes, including on skewed data."""

from decimal import ROUND_HALF_UP, Decimal
from random import Random
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from nutriweave.catalog import DICTIONARY, FOREIGN_KEYS, LEGACY, NUTRIENT
from nutriweave.errors import IntegrityError
from nutriweave.operators import changes, constraints, profiling, reconcile
from nutriweave.operators.combine import join_aggregated
from nutriweave.operators.numbering import assign_sequential_ids, sequence_ids
from nutriweave.operators.quantiles import exact_median
from nutriweave.operators.ranking import rank_all, rank_within, top_per_group
from nutriweave.runtime import collect_bounded
from tests.support.sessions import configured, plan_of
from tests.support.tables import assert_rows, make_df, collect_tuples

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_skewed_df(spark, num_rows: int, num_partitions: int = 16):
    """Return a DataFrame in which half of the rows have a null key and the same value."""
    return spark.range(num_rows, numPartitions=num_partitions).selectExpr(
        "if(id % 2 = 0, NULL, id % 7) AS key", "if(id % 2 = 0, 0, id % 1000) AS value"
    )


def test_ids_are_contiguous_and_independent_of_partitioning(spark):
    with configured(spark, NO_COALESCE_CONF):
        first, second = (
            sorted(
                collect_tuples(
                    sequence_ids(
                        make_skewed_df(spark, 5000, n), ["key", "value"], after=2**40
                    )
                )
            )
            for n in (3, 16)
        )
    assert first == second
    assert [row[0] - 2**40 for row in first] == list(range(1, 5001))
    in_id_order = [(-1 if key is None else key, value) for _, key, value in first]
    assert in_id_order == sorted(in_id_order)


def test_id_assignment_distributes_duplicate_rows_across_tasks(spark):
    with configured(spark, NO_COALESCE_CONF):
        numbered = sequence_ids(make_skewed_df(spark, 40_000), ["key", "value"])
    rows_per_task = (
        numbered.withColumn("file", F.input_file_name()).groupBy("file").count()
    )
    assert max(row["count"] for row in rows_per_task.collect()) < 10_000


def test_ids_start_at_one_or_after_existing_max(spark):
    new_df = make_df(spark, "name string", [("b",), ("a",)])
    assert_rows(
        assign_sequential_ids(new_df, spark.range(0), ["name"]), [(1, "a"), (2, "b")]
    )
    assert_rows(
        assign_sequential_ids(new_df, spark.range(41), ["name"]), [(41, "a"), (42, "b")]
    )


@pytest.mark.parametrize("rows_per_task", [10, 1000])
def test_ranking_oversized_groups_matches_row_number(spark, rows_per_task):
    df = make_skewed_df(spark, 5000)
    order = [F.desc("value")]
    with configured(spark, NO_COALESCE_CONF):
        ranked = rank_within(df, "key", order, rows_per_task)
    assert len(ranked.inputFiles()) > 4
    expected_rank = F.row_number().over(Window.partitionBy("key").orderBy(order))
    assert_rows(ranked, collect_tuples(df.withColumn("place", expected_rank)))


@pytest.mark.parametrize("rows_per_task", [2, 3])
def test_global_ranking_above_and_at_task_row_limit(spark, rows_per_task):
    assert_rows(
        rank_all(spark.range(3), [F.desc("id")], rows_per_task),
        [(1, 2), (2, 1), (3, 0)],
    )


def test_top_k_applies_partial_limit_before_shuffle(spark):
    plan = plan_of(top_per_group(make_skewed_df(spark, 100), "key", ["value"], 3))
    assert plan.index("Exchange") < plan.index("3, Partial")


def test_join_aggregated_splits_skewed_partitions(spark):
    df = spark.range(200_000).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS noise"
    )
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    with configured(spark, skew_conf):
        with_counts = join_aggregated(df, df.groupBy("key").count(), "key")
        summary = with_counts.selectExpr("max(noise)", "max(count)")
        assert summary.collect()[0][1] == 100_000
    assert "skew=true" in plan_of(summary)


def test_medians_are_exact_across_value_ranges(spark):
    rng = Random(3)
    groups = {
        key: [
            Decimal(rng.randrange(-spread, spread + 1)).scaleb(-4) for _ in range(size)
        ]
        for key, (spread, size) in enumerate(
            (spread, size)
            for spread in (1, 50, 10**7, 10**14 - 1)
            for size in (1, 2, 7, 300)
        )
    }
    groups[None] = [Decimal("-0.0001"), Decimal("-0.0002")]
    values = [(key, value) for key, group in groups.items() for value in [*group, None]]
    assert_rows(
        exact_median(make_df(spark, "key int, x decimal(14,4)", values), "key", "x"),
        [
            (k, median(xs).quantize(Decimal("0.0001"), ROUND_HALF_UP))
            for k, xs in groups.items()
        ],
    )


def test_bridge_join_rejects_duplicate_keys_when_unique_is_set(spark):
    staged = make_df(spark, "code int", [(1,), (None,)])
    bridge = make_df(spark, "code int, id int", [(1, 10), (1, 11), (None, 12)])
    assert_rows(reconcile.bridge_join(staged, bridge, "code", "id"), [(1, 10), (1, 11)])
    with pytest.raises(IntegrityError, match="repeated code"):
        reconcile.bridge_join(staged, bridge, "code", "id", unique=True)


def test_extend_dimension_rejects_existing_keys(spark):
    with pytest.raises(IntegrityError, match="already has"):
        changes.extend_dimension(spark.range(3), spark.range(2, 5), DICTIONARY)


def test_duplicate_primary_key_is_a_constraint_violation(spark):
    df = make_df(spark, "fdc_id long, ndb_number long", [(1, 5), (1, -5), (2, 5)])
    assert_rows(
        constraints.find_constraint_violations(df, LEGACY).drop("table_name"),
        [(1, "ndb_number", "out_of_range"), (1, "fdc_id", "repeated")],
    )


def test_insert_audit_detects_unflagged_new_rows(spark):
    key = F.col("id")
    audit = profiling.insert_audit(
        spark.range(3), spark.range(6), "id", key > 3, is_new=key > 2
    )
    assert_rows(audit, [(3, 0, 6, 2, 3, 3, 5, False)])


@pytest.fixture
def nutrient_tables(spark):
    facts = [(10, 1), (11, 2), (12, 3), (13, 9), (14, None)]
    return {
        "nutrient": make_df(spark, "id long", [(1,), (2,), (3,), (4,), (5,), (6,)]),
        "food_nutrient": make_df(spark, "id long, nutrient_id long", facts),
    }


def test_cascade_delete_removes_child_facts_and_keeps_orphans(spark, nutrient_tables):
    keys = make_df(spark, "key long", [(1,), (1,), (9,), (None,)])
    changed = changes.cascade_delete(nutrient_tables, NUTRIENT, FOREIGN_KEYS, keys)
    assert_rows(changed["nutrient"], [(2,), (3,), (4,), (5,), (6,)])
    assert_rows(changed["food_nutrient"], [(11, 2), (12, 3), (13, 9), (14, None)])


def test_cascade_update_rejects_conflicting_and_invalid_keys(spark, nutrient_tables):
    expected = [
        (1, 100, None),
        (2, 9, "new key is in use"),
        (3, 200, "new key is requested for several rows"),
        (4, 200, "new key is requested for several rows"),
        (5, 300, "several new keys are requested"),
        (5, 301, "several new keys are requested"),
        (6, None, "no new key"),
        (9, 100, "unknown key"),
    ]
    requests = make_df(
        spark, "old_key long, new_key long", [row[:2] for row in expected] * 2
    )
    changed, validated = changes.cascade_update(
        nutrient_tables, NUTRIENT, FOREIGN_KEYS, requests
    )
    assert_rows(validated, expected)
    assert_rows(changed["nutrient"], [(100,), (2,), (3,), (4,), (5,), (6,)])
    assert_rows(
        changed["food_nutrient"], [(10, 100), (11, 2), (12, 3), (13, 9), (14, None)]
    )


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")
