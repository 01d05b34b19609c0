"""The five verification reports produced at the end of a build."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriweave.catalog import CORE_TABLES, FACT, FOOD, NUTRIENT, SHEETS
from nutriweave.functions.conditions import sum_where
from nutriweave.operators.cleaning import filter_rows
from nutriweave.operators.profiling import table_counts
from nutriweave.plans.integration import views
from nutriweave.plans.reports.flavonoids import (
    SAMPLE_COMPOUND,
    class_stats,
    match_rate_of,
    aggregate_by_nutrient,
    top_foods,
)
from nutriweave.plans.reports.foods import (
    SAMPLE_FOOD,
    entity_summary,
    flavonoid_listing,
    top_nutrients,
)
from nutriweave.runtime import run_concurrently, materialize
from nutriweave.sources.warehouse import Warehouse

# Maps the ten tables of a fully built database to their display names in reports.
DATABASE_TABLES = {
    **{spec.name: spec.name for spec in CORE_TABLES},
    **{spec.name: f"tmp_{spec.name}" for spec in SHEETS.values()},
    views.QUARANTINE_TABLE: views.QUARANTINE_TABLE,
}


def final_verification(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    nutrient_id: int = SAMPLE_COMPOUND,
    fdc_id: int = SAMPLE_FOOD,
) -> DataFrame:
    """Publish the verification reports and return the row count report for all ten tables.

    The other reports cover the match rate, the top foods for one compound, per-class statistics
    and one food's profile (in three parts). Each is stored as a table named `report_<name>`.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    totals = materialize(aggregate_by_nutrient(views.get_integrated_facts(warehouse)))
    warehouse.publish(
        reports=write_closing_reports(warehouse, totals, nutrient_id, fdc_id)
    )
    return warehouse["report_table_counts"]


def write_closing_reports(
    warehouse: Warehouse, totals: DataFrame, nutrient_id: int, fdc_id: int
) -> list[str]:
    """Write the verification reports without publishing them, and return their table names.

    `totals` is the output of `aggregate_by_nutrient`. The only additional facts read are those
    for one food and one compound.
    """
    facts = views.get_integrated_facts(warehouse)
    foods = warehouse[FOOD.name]
    dictionary = views.get_integrated_dictionary(warehouse)
    flavonoids, non_flavonoids = (
        filter_rows(dictionary, is_flavonoid=flag) for flag in (1, 0)
    )
    food_facts = materialize(filter_rows(facts, fdc_id=fdc_id))
    report_builders = {
        "report_table_counts": partial(
            _count_database_rows, warehouse, totals, dictionary
        ),
        "report_match_rate": partial(match_rate_of, warehouse, totals),
        "report_top_foods": partial(top_foods, facts, foods, nutrient_id),
        "report_class_stats": partial(class_stats, totals, flavonoids),
        "report_food_summary": partial(entity_summary, food_facts, foods, dictionary),
        "report_food_nutrients": partial(top_nutrients, food_facts, non_flavonoids),
        "report_food_flavonoids": partial(flavonoid_listing, food_facts, flavonoids),
    }

    def write_report(name: str) -> None:
        warehouse.replace(name, report_builders[name]())

    run_concurrently(partial(write_report, name) for name in report_builders)
    return list(report_builders)


def _count_database_rows(
    tables: Warehouse, totals: DataFrame, dictionary: DataFrame
) -> DataFrame:
    integrated = {
        NUTRIENT.name: dictionary,
        views.QUARANTINE_TABLE: views.quarantine(tables),
    }
    tables_by_label = {
        label: integrated[name] if name in integrated else tables[name]
        for name, label in DATABASE_TABLES.items()
        if name != FACT.name
    }
    return table_counts(tables_by_label).union(
        totals.agg(F.lit(FACT.name), sum_where("row_cnt"))
    )
