"""Validate sketches, samples and models against exact results and held-out data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from nutriweave import Warehouse
from nutriweave.plans.labels.ingredients import predict_branded_category
from nutriweave.plans.loading.schema_proposal import propose_table_schemas
from nutriweave.plans.profiles.composition import (
    cluster_flavonoid_profiles,
    similar_foods_by_flavonoids,
)
from nutriweave.plans.profiles.estimation import estimate_flavonoid_total
from nutriweave.plans.quality.plausibility import spot_check_sample
from nutriweave.plans.recovery.suggestions import learn_code_successors
from nutriweave.plans.reports.nutrients import (
    approx_amount_quantiles,
    approx_key_cardinalities,
)
from tests.support.deliveries import csv_bytes, write_landing
from tests.support.tables import (
    assert_rows,
    read_table,
    run_sql,
    collect_tuples,
    write_tables,
)

parametrize_datasets = pytest.mark.parametrize("data", ["sample", "awkward", "empty"])


def parametrize_job(job):
    return pytest.mark.parametrize("job", [job])


def expected_split(key: int, labelled: bool) -> str:
    return "unlabelled" if not labelled else "test" if key % 5 == 0 else "train"


def profiles(data_dir) -> dict[int, np.ndarray]:
    nutrient_codes = [row["nutrient_code"] for row in read_table(data_dir, "flavdesc")]
    compound_codes = sorted(code for code in nutrient_codes if code < 7000)
    vectors = defaultdict(lambda: np.zeros(len(compound_codes)))
    for code, compound, _, _, value in (
        row.values() for row in read_table(data_dir, "flavval")
    ):
        if code is not None and compound in compound_codes and (value or 0) > 0:
            index = compound_codes.index(compound)
            vectors[code][index] = max(vectors[code][index], float(value))
    return dict(vectors)


@parametrize_datasets
@parametrize_job(approx_key_cardinalities)
def test_cardinalities_are_within_five_percent(result, job, data, data_dirs):
    exact = run_sql(
        data_dirs[data],
        """SELECT if(grouping(nutrient_id) = 1, 'all', 'nutrient'), nutrient_id,
                  count(*), count(DISTINCT fdc_id), count(DISTINCT amount)
           FROM food_nutrient GROUP BY ROLLUP (nutrient_id)""",
    )
    estimates = {row[:2]: row[2:] for row in collect_tuples(result)}
    assert result.num_rows == exact.num_rows
    for level, nutrient, row_count, *distinct_counts in collect_tuples(exact):
        assert estimates[level, nutrient][0] == row_count
        assert list(estimates[level, nutrient][1:]) == pytest.approx(
            distinct_counts, rel=0.05
        )


@parametrize_datasets
@parametrize_job(approx_amount_quantiles)
def test_quantiles_are_observed_values_within_rank_tolerance(
    result, job, data, data_dirs
):
    amounts = run_sql(
        data_dirs[data],
        """SELECT nutrient_id, list(amount ORDER BY amount)
           FROM (SELECT nutrient_id, amount FROM food_nutrient UNION ALL
                 SELECT nutrient_code, nutrient_value
                 FROM flavval JOIN survey_fndds_food USING (food_code))
           WHERE nutrient_id IS NOT NULL AND amount IS NOT NULL GROUP BY 1""",
    )
    sorted_amounts = dict(collect_tuples(amounts))
    assert result.num_rows == len(sorted_amounts)
    for nutrient, n, *estimates in collect_tuples(result):
        assert n == len(sorted_amounts[nutrient]) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.95), estimates):
            first = bisect_left(sorted_amounts[nutrient], estimate) + 1
            last = bisect_right(sorted_amounts[nutrient], estimate)
            tolerance = 0.01 * n + 1
            assert (
                first <= last and first - tolerance <= quantile * n <= last + tolerance
            )


@parametrize_datasets
@parametrize_job(spot_check_sample)
def test_sample_has_up_to_100_foods_per_data_type(result, job, data, data_dirs):
    foods = {row["fdc_id"]: row for row in read_table(data_dirs[data], "food")}
    fact_counts = Counter(
        row["fdc_id"] for row in read_table(data_dirs[data], "food_nutrient")
    )
    strata = Counter(food["data_type"] for food in foods.values())
    sampled = set(collect_tuples(result))
    assert Counter(row[1] for row in sampled) == {
        name: min(n, 100) for name, n in strata.items()
    }
    for key, *values in sampled:
        assert values == [
            foods[key]["data_type"],
            foods[key]["description"],
            fact_counts[key],
        ]


def test_sample_depends_on_seed_not_row_order(spark, tmp_path):
    foods = [(fdc_id, "tea") for fdc_id in range(2000)]
    forward_dir = write_tables(tmp_path / "forward", food=foods)
    backward_dir = write_tables(tmp_path / "backward", food=foods[::-1])

    def sample_ids(data_dir, seed):
        return {
            row[0]
            for row in collect_tuples(spot_check_sample(spark, data_dir, 500, seed))
        }

    baseline_ids = sample_ids(forward_dir, 1)
    assert baseline_ids == sample_ids(backward_dir, 1)
    assert 90 < len(baseline_ids & sample_ids(forward_dir, 2)) < 160
    assert 210 < sum(fdc_id < 1000 for fdc_id in baseline_ids) < 290


@parametrize_datasets
@parametrize_job(similar_foods_by_flavonoids)
def test_neighbour_similarities_are_close_to_exact_search(result, job, data, data_dirs):
    normalised = {
        code: p / np.linalg.norm(p) for code, p in profiles(data_dirs[data]).items()
    }
    actual = defaultdict(list)
    for code, rank, neighbour, similarity in sorted(collect_tuples(result)):
        actual[code].append(similarity)
        assert rank == len(actual[code]) and neighbour != code
        assert similarity == pytest.approx(
            normalised[code] @ normalised[neighbour], abs=1e-12
        )
    for code, vec in normalised.items():
        exact = sorted(
            (vec @ normalised[key] for key in normalised if key != code), reverse=True
        )
        assert actual[code] == pytest.approx(exact[:5], abs=0.02)


@parametrize_datasets
@parametrize_job(cluster_flavonoid_profiles)
def test_clusters_are_compact_with_correct_centroid_distances(
    result, job, data, data_dirs
):
    shares = {code: p / p.sum() for code, p in profiles(data_dirs[data]).items()}
    rows = collect_tuples(result)
    assert sorted(row[0] for row in rows) == sorted(shares)
    centroids = {
        cluster: np.mean([shares[row[0]] for row in rows if row[1] == cluster], axis=0)
        for cluster in {row[1] for row in rows}
    }
    assigned_to_nearest = 0
    for code, cluster, distance in rows:
        distances = {
            key: np.linalg.norm(shares[code] - mean) for key, mean in centroids.items()
        }
        assert distance == pytest.approx(distances[cluster], abs=1e-9)
        assigned_to_nearest += distances[cluster] == min(distances.values())
    assert assigned_to_nearest >= 0.95 * len(rows)
    if data == "sample":
        assert set(centroids) == set(range(6))
        total_sum_of_squares = np.var(list(shares.values()), axis=0).sum() * len(rows)
        assert sum(row[2] ** 2 for row in rows) <= 0.7 * total_sum_of_squares


@parametrize_datasets
@parametrize_job(predict_branded_category)
def test_every_branded_food_gets_a_category_seen_in_training(
    result, job, data, data_dirs
):
    foods = {row["fdc_id"]: row for row in read_table(data_dirs[data], "branded_food")}
    rows = collect_tuples(result)
    train_categories = {actual for _, split, actual, _ in rows if split == "train"}
    prediction_by_ingredients = {}
    assert sorted(row[0] for row in rows) == sorted(foods)
    for key, split, actual, predicted in rows:
        assert actual == (foods[key]["branded_food_category"] or None)
        assert (
            split == expected_split(key, actual is not None)
            and predicted in train_categories
        )
        ingredients = (foods[key]["ingredients"] or "").lower()
        assert prediction_by_ingredients.setdefault(ingredients, predicted) == predicted


@parametrize_datasets
@parametrize_job(estimate_flavonoid_total)
def test_every_survey_food_gets_a_finite_estimate(result, job, data, data_dirs):
    totals = run_sql(
        data_dirs[data],
        """SELECT fdc_id, max(nutrient_value) FILTER (nutrient_code = 7000 AND nutrient_value >= 0)
           FROM survey_fndds_food LEFT JOIN flavval USING (food_code) GROUP BY 1""",
    )
    assert sorted((row[0], row[2]) for row in collect_tuples(result)) == sorted(
        collect_tuples(totals)
    )
    for key, split, actual, estimate in collect_tuples(result):
        assert (
            split == expected_split(key, actual is not None)
            and 0 <= estimate < math.inf
        )


def known_successors(data_dir) -> tuple[set, dict[int, set]]:
    current = {
        row["food_code"] for row in read_table(data_dir, "survey_fndds_food")
    } - {None}
    retired = {
        row["food_code"] for row in read_table(data_dir, "mainfooddesc")
    } - current
    successors = {code: set() for code in retired}
    for link in read_table(data_dir, "code_successors"):
        if link["old_code"] in retired and link["new_code"] in current:
            successors[link["old_code"]].add(link["new_code"])
    return current, successors


@parametrize_datasets
@parametrize_job(learn_code_successors)
def test_every_retired_code_gets_a_current_code_or_none(result, job, data, data_dirs):
    current, successors = known_successors(data_dirs[data])
    assert sorted(row[0] for row in collect_tuples(result)) == sorted(successors)
    for code, split, suggested, score in collect_tuples(result):
        assert split == expected_split(code, bool(successors[code]))
        assert (suggested, score) == (None, None) or (
            suggested in current and 0 <= score <= 1
        )


def test_category_predictions_meet_holdout_accuracy_threshold(spark, samples, out_dir):
    rows = collect_tuples(
        predict_branded_category(spark, str(samples / "sf0.01"), out_dir)
    )
    accuracy = np.mean(
        [actual == pred for _, split, actual, pred in rows if split == "test"]
    )
    assert accuracy >= 0.7
    assert Warehouse(spark, out_dir, out_dir).report["test_accuracy"] == pytest.approx(
        accuracy
    )


def test_estimates_beat_mean_baseline_on_holdout(spark, samples, out_dir):
    foods = estimate_flavonoid_total(spark, str(samples / "sf0.1"), out_dir).toPandas()
    actual = np.log1p(foods.actual.astype(float))
    is_test = foods.split == "test"
    rmse = math.sqrt(((np.log1p(foods.estimate) - actual)[is_test] ** 2).mean())
    baseline = math.sqrt(
        ((actual[foods.split == "train"].mean() - actual)[is_test] ** 2).mean()
    )
    assert rmse <= 0.7 * baseline
    assert Warehouse(spark, out_dir, out_dir).report["test_log_rmse"] == pytest.approx(
        rmse
    )


def test_successor_suggestions_meet_holdout_accuracy_threshold(spark, samples, out_dir):
    _, expected = known_successors(samples / "sf0.1")
    rows = collect_tuples(learn_code_successors(spark, str(samples / "sf0.1"), out_dir))
    accuracy = np.mean(
        [pred in expected[code] for code, split, pred, _ in rows if split == "test"]
    )
    assert accuracy >= 0.8
    assert Warehouse(spark, out_dir, out_dir).report["test_accuracy"] == pytest.approx(
        accuracy
    )


@parametrize_datasets
@parametrize_job(propose_table_schemas)
def test_schema_proposal_infers_types_and_primary_keys(result, job, data):
    proposals = {
        (row["table_name"], row["column_name"]): row for row in result.to_pylist()
    }
    assert len(proposals) == result.num_rows
    keys = [column for column, row in proposals.items() if row["primary_key"]]
    assert len(keys) == len(dict(keys))
    if data == "sample":
        types = {column: row["proposed_type"] for column, row in proposals.items()}
        assert {("food", "fdc_id"), ("food_nutrient", "id"), ("nutrient", "id")} <= set(
            keys
        )
        assert "flavval" not in dict(keys)
        assert (
            types["food", "publication_date"]
            == types["flavval", "start_date"]
            == "date"
        )
        assert (
            types["food", "food_category_id"]
            == types["branded_food", "gtin_upc"]
            == "string"
        )
        assert types["food_nutrient", "amount"].startswith("decimal")
        assert types["food_nutrient", "nutrient_id"] == "int"
        assert proposals["food", "data_type"]["required"]
        assert not proposals["food_nutrient", "footnote"]["required"]


def test_schema_proposal_handles_duplicate_file_delivery(spark, tmp_path):
    rows = [
        ["kind", "code", "barcode", "weight", "day", "note"],
        ["a", 1, "007", "1.50", "2020-1-2", None],
        ["a", 2**40, "008", "-123.125", "3/4/2020", 'say "é"'],
        ["too", "short"],
    ]
    landing = write_landing(tmp_path, [("parts.csv", csv_bytes(rows))] * 2)
    proposals = propose_table_schemas(spark, landing).where(
        "table_name = 'parts' AND row_cnt = 4"
    )
    assert_rows(
        proposals.select(
            "column_name", "proposed_type", "max_length", "required", "primary_key"
        ),
        [
            ("kind", "string", 1, True, False),
            ("code", "bigint", None, True, True),
            ("barcode", "string", 3, True, False),
            ("weight", "decimal(6,3)", None, True, False),
            ("day", "date", None, True, False),
            ("note", "string", 7, False, False),
        ],
    )


def test_holdout_categories_do_not_leak_into_training(spark, tmp_path):
    def make_food(fdc_id, ingredients, category):
        return {
            "fdc_id": fdc_id,
            "ingredients": ingredients,
            "branded_food_category": category,
        }

    foods = [
        make_food(1, "Tea, water", "Drinks"),
        make_food(2, "Flour (wheat)", "Bakes"),
    ]
    foods += [make_food(5 * n, "TEA", "Bakes") for n in range(1, 9)] + [
        make_food(3, "WHEAT.", "")
    ]
    predicted = predict_branded_category(
        spark, write_tables(tmp_path, branded_food=foods)
    )
    expected = [
        (2, "Bakes"),
        (3, "Bakes"),
        *[(n, "Drinks") for n in (1, *range(5, 45, 5))],
    ]
    assert_rows(predicted.select("fdc_id", "predicted"), expected)


def test_classifier_handles_high_cardinality_categories_and_ingredients(
    spark, tmp_path, out_dir
):
    foods = [
        {
            "fdc_id": 5 * category + variant,
            "ingredients": f"salt {category % 500}, spice {category} {(category + variant) % 3}",
            "branded_food_category": f"Category {category}",
        }
        for category in range(10_001)
        for variant in range(5)
    ]
    predict_branded_category(
        spark, write_tables(tmp_path / "data", branded_food=foods), out_dir
    )
    assert Warehouse(spark, out_dir, out_dir).report == {
        "test_rows": 10_001,
        "test_accuracy": 1,
    }


@pytest.mark.parametrize("plainer_foods", [1, 60])
def test_finds_successor_among_candidates_with_shorter_descriptions(
    spark, tmp_path, plainer_foods
):
    suffixes = ["bean", "bean, black", "black, dried", "dried"]
    descriptions = [
        f"Soup, w{i}, {suffix}" for suffix in suffixes for i in range(plainer_foods)
    ]
    descriptions += ["Soup, bean", "Soup, bean, black, dried, salted"]
    data_dir = write_tables(
        tmp_path,
        food=[(i, "survey_fndds_food", text) for i, text in enumerate(descriptions)],
        survey_fndds_food=[(i, 41000000 + i) for i in range(len(descriptions))],
        mainfooddesc=[(41999999, None, None, "Soup, bean, black, dried")],
    )
    (suggestion,) = learn_code_successors(spark, data_dir).collect()
    assert descriptions[suggestion.suggested_code - 41000000] == descriptions[-1]


@pytest.mark.parametrize("like_foods", [1, 25, 120])
def test_finds_successor_with_different_middle_word(spark, tmp_path, like_foods):
    templates = ["Chicken, breast, w{}", "Chicken, w{}, coated"]
    descriptions = [
        template.format(i) for template in templates for i in range(like_foods)
    ]
    descriptions += ["Chicken, breast, baked, coated"]
    data_dir = write_tables(
        tmp_path,
        food=[(i, "survey_fndds_food", text) for i, text in enumerate(descriptions)],
        survey_fndds_food=[(i, 24000000 + i) for i in range(len(descriptions))],
        mainfooddesc=[(24999999, None, None, "Chicken, breast, fried, coated")],
    )
    (suggestion,) = learn_code_successors(spark, data_dir).collect()
    assert descriptions[suggestion.suggested_code - 24000000] == descriptions[-1]


def test_neighbour_job_stays_within_tolerance_across_cells(spark, samples):
    data_dir = str(samples / "sf0.1")
    approximate, exact = (
        {
            row[:2]: row[3]
            for row in collect_tuples(
                similar_foods_by_flavonoids(spark, data_dir, **options)
            )
        }
        for options in ({}, {"cell_size": 10_000})
    )
    assert approximate.keys() == exact.keys() and len(approximate) > 5 * 2048
    assert all(-1e-12 <= exact[key] - approximate[key] <= 0.02 for key in exact)
