"""Test physical plan properties that affect performance at scale but not query results."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from nutriweave import Warehouse
from nutriweave.catalog import CORE_TABLES, SHEETS
from nutriweave.operators.constraints import find_duplicate_keys
from nutriweave.plans.integration import previews, views
from nutriweave.plans.labels.conversion import clean_branded_food
from nutriweave.plans.loading.csv_tables import load_food_nutrient_csv, read_records
from nutriweave.plans.reports.flavonoids import (
    flavonoid_class_stats,
    match_rate,
    top_foods_for_compound,
)
from nutriweave.plans.reports.foods import food_profile_lookup
from nutriweave.runtime import materialize, get_scratch_path
from nutriweave.sources.landing import open_landing
from nutriweave.sources.workbooks import xlsx_ingest
from tests.support.sessions import configured, plan_of


def find_fact_scans(df) -> list[str]:
    with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": 10_000}):
        lines = plan_of(df).splitlines()
    return [
        line for line in lines if "FileScan" in line and "food_nutrient.parquet" in line
    ]


@pytest.mark.parametrize(
    "report, pushed, columns",
    [
        (flavonoid_class_stats, "IsNotNull(amount)", ["nutrient_id", "amount"]),
        (flavonoid_class_stats, "In(nutrient_id, [", ["nutrient_id", "amount"]),
        (match_rate, "In(nutrient_id, [", ["nutrient_id"]),
        (
            top_foods_for_compound,
            "EqualTo(nutrient_id,710)",
            ["fdc_id", "nutrient_id", "amount"],
        ),
    ],
)
def test_fact_scan_filter_pushdown_and_column_pruning(
    spark, data_dirs, report, pushed, columns
):
    (scan,) = find_fact_scans(report(spark, data_dirs["sample"]))
    assert pushed in scan
    assert re.findall(r"(\w+):", scan.split("ReadSchema: ")[1]) == columns


def test_food_lookup_uses_single_pruned_scan(spark, data_dirs, monkeypatch):
    scans = []

    def materialize_spy(df):
        scans.extend(find_fact_scans(df))
        return materialize(df)

    monkeypatch.setattr("nutriweave.plans.reports.foods.materialize", materialize_spy)
    assert find_fact_scans(food_profile_lookup(spark, data_dirs["sample"])) == []
    (scan,) = scans
    assert "EqualTo(fdc_id,2707451)" in scan
    columns = re.findall(r"(\w+):", scan.split("ReadSchema: ")[1])
    assert columns == ["fdc_id", "nutrient_id", "amount"]


def test_csv_files_are_parsed_without_python_udfs(spark, data_dirs):
    landing = open_landing(spark, data_dirs["sample"])
    for spec in CORE_TABLES:
        assert not re.search(
            "Python|InArrow|InPandas", plan_of(read_records(landing, spec))
        )


def test_conversion_codegen_stays_below_jit_method_size_limit(spark, data_dirs, capsys):
    landing = open_landing(spark, data_dirs["sample"])
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        conversions = [read_records(landing, spec) for spec in CORE_TABLES]
        conversions += [
            xlsx_ingest(landing, sheet, spec) for sheet, spec in SHEETS.items()
        ]
        for conversion in [
            *conversions,
            clean_branded_food(spark, data_dirs["sample"]),
        ]:
            conversion.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert len(method_sizes) > len(conversions) and max(map(int, method_sizes)) < 8000


def test_loaded_facts_are_sorted_by_food_and_nutrient(spark, data_dirs, out_dir):
    files = sorted(
        load_food_nutrient_csv(spark, data_dirs["sample"], out_dir).inputFiles()
    )
    rows = [row for path in files for row in pq.read_table(path).to_pylist()]
    keys = [(row["fdc_id"], row["nutrient_id"]) for row in rows]
    assert keys and keys == sorted(keys)


def test_load_leaves_no_intermediate_records_in_scratch_dir(spark, data_dirs, out_dir):
    scratch_dir = Path(urlparse(get_scratch_path(spark)).path).parent
    existing_files = set(scratch_dir.glob("*/*.parquet"))
    assert load_food_nutrient_csv(spark, data_dirs["sample"], out_dir).count() > 0
    new_files = set(scratch_dir.glob("*/*.parquet")) - existing_files
    assert scratch_dir.is_dir()
    assert not [path for path in new_files if "amount" in pq.read_schema(path).names]


def get_operators_before_exchange(df) -> list[str]:
    """Return the operators between each fact table scan and the first exchange above it."""
    with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": 10_000}):
        lines = plan_of(df).splitlines()
    ancestors, paths = {}, []
    for line in lines:
        depth = re.search(r"\w", line).start()
        ancestors = {
            level: operator for level, operator in ancestors.items() if level < depth
        }
        if "FileScan" in line and "/food_nutrient.parquet" in line:
            paths.append("\n".join(ancestors.values()).rpartition("Exchange")[2])
        ancestors[depth] = line
    return paths


@pytest.mark.parametrize(
    "preview, reduction",
    [
        (previews.pending_conflict_count, "LeftSemi"),
        (previews.fact_table_growth, "partial_count"),
    ],
)
def test_facts_are_reduced_before_any_exchange(spark, data_dirs, preview, reduction):
    paths = get_operators_before_exchange(preview(spark, data_dirs["sample"]))
    assert 1 <= len(paths) <= 2 and all(reduction in operators for operators in paths)


def test_skew_join_splits_hot_food_key_without_forced_optimization(spark, data_dirs):
    warehouse = Warehouse(spark, data_dirs["sample"])
    facts = spark.range(60_000, numPartitions=6).selectExpr(
        "if(id % 2 = 0, 1, id % 999) AS fdc_id",
        "1001L AS nutrient_id",
        "hash(id) AS amount",
    )
    warehouse.replace("food_nutrient", facts.repartition(6))
    warehouse.replace("survey_fndds_food", spark.range(999).toDF("fdc_id"))
    skew_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with configured(spark, skew_conf):
        duplicates = find_duplicate_keys(facts, views.FACT_KEY, "amount")
        for report in (views.get_max_survey_food_amounts(warehouse), duplicates):
            report.collect()
            assert "skew=true" in plan_of(report)
