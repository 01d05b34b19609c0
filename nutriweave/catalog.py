"""Schemas and constraints for the food composition tables.

A CSV release identifies foods by `fdc_id`. A flavonoid workbook identifies them by `food_code`,
from an older edition of the code list. `survey_fndds_food` is the bridge table between the two.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql.types import (
    BinaryType,
    ByteType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from nutriweave.functions.convert import DATE_FORMATS
from nutriweave.specs import ColumnSpec, ForeignKey, TableSpec

MAX_CODE = 4_294_967_295
MAX_CATEGORY = 65_535

AMOUNT = DecimalType(14, 4)
STAGED_VALUE = DecimalType(10, 4)
SERVING_SIZE = DecimalType(8, 2)

# Codes below this value are individual compounds; codes at or above it are precomputed totals.
TOTAL_FLAVONOIDS = 7000

LABEL_DATES = ("modified_date", "available_date", "discontinued_date")


def _code_column(name: str) -> ColumnSpec:
    return ColumnSpec(name, LongType(), required=True, minimum=0, maximum=MAX_CODE)


def _text_column(
    name: str, max_length: int | None = None, required: bool = False
) -> ColumnSpec:
    return ColumnSpec(name, StringType(), required=required, max_length=max_length)


def _label_date_column(name: str) -> ColumnSpec:
    return ColumnSpec(name, DateType(), lenient=True, date_formats=DATE_FORMATS)


_SHEET_VALIDITY_COLUMNS = (
    ColumnSpec("start_date", DateType(), lenient=True),
    ColumnSpec("end_date", DateType(), lenient=True),
)

FOOD = TableSpec(
    "food",
    (
        _code_column("fdc_id"),
        _text_column("data_type", 40, required=True),
        _text_column("description", 500),
        _text_column("food_category_id", 80),
        ColumnSpec("publication_date", DateType(), required=True),
    ),
    key="fdc_id",
)

NUTRIENT = TableSpec(
    "nutrient",
    (
        _code_column("id"),
        _text_column("nutrient_name", 255, required=True),
        _text_column("unit_name", 20, required=True),
        ColumnSpec("nutrient_nbr", DecimalType(6, 1)),
        ColumnSpec("rank_val", DecimalType(8, 2)),
    ),
    key="id",
)

# Storage schema of the nutrient table, with extra columns for the workbook's compounds.
DICTIONARY = NUTRIENT.extended(
    ColumnSpec("is_flavonoid", ByteType(), required=True, default=0),
    _text_column("flavonoid_class", 50),
)

FACT = TableSpec(
    "food_nutrient",
    (
        ColumnSpec("id", LongType(), required=True, minimum=0),
        _code_column("fdc_id"),
        _code_column("nutrient_id"),
        ColumnSpec("amount", AMOUNT),
        ColumnSpec("data_points", IntegerType()),
        ColumnSpec("derivation_id", IntegerType()),
        ColumnSpec("min_val", AMOUNT),
        ColumnSpec("max_val", AMOUNT),
        ColumnSpec("median_val", AMOUNT),
        ColumnSpec("loq", AMOUNT),
        _text_column("footnote", 255),
        ColumnSpec("min_year_acquired", IntegerType()),
        ColumnSpec("percent_daily_value", DecimalType(6, 2)),
    ),
    key="id",
    sorted_by=("fdc_id", "nutrient_id", "id"),
)

BRIDGE = TableSpec(
    "survey_fndds_food",
    (
        _code_column("fdc_id"),
        _code_column("food_code"),
        ColumnSpec(
            "wweia_category_code",
            IntegerType(),
            required=True,
            minimum=0,
            maximum=MAX_CATEGORY,
        ),
        ColumnSpec("start_date", DateType(), required=True),
        ColumnSpec("end_date", DateType(), required=True),
    ),
    key="fdc_id",
)

LEGACY = TableSpec(
    "sr_legacy_food", (_code_column("fdc_id"), _code_column("ndb_number")), key="fdc_id"
)

LABEL = TableSpec(
    "branded_food",
    (
        _code_column("fdc_id"),
        _text_column("brand_owner", 255),
        _text_column("brand_name", 255),
        _text_column("subbrand_name", 255),
        _text_column("gtin_upc", 20),
        _text_column("ingredients"),
        _text_column("not_a_significant_source_of", 255),
        ColumnSpec("serving_size", SERVING_SIZE, lenient=True),
        _text_column("serving_size_unit", 10),
        _text_column("household_serving_fulltext", 255),
        _text_column("branded_food_category", 100),
        _text_column("data_source", 10),
        _text_column("package_weight", 50),
        _label_date_column("modified_date"),
        _label_date_column("available_date"),
        _text_column("market_country", 50),
        _label_date_column("discontinued_date"),
        _text_column("preparation_state_code", 30),
        _text_column("trade_channel", 50),
        _text_column("short_description", 255),
        _text_column("material_code", 50),
    ),
    key="fdc_id",
)

RAW_LABEL = LABEL.with_text("serving_size", *LABEL_DATES)

COMPOUND = TableSpec(
    "flavdesc",
    (
        _code_column("nutrient_code"),
        _text_column("flavonoid_description", 100),
        _text_column("flavonoid_class", 50),
        _text_column("tagname", 20),
        _text_column("unit", 10),
        ColumnSpec("decimals", IntegerType()),
    ),
    key="nutrient_code",
)

STAGED_FOOD = TableSpec(
    "mainfooddesc",
    (
        _code_column("food_code"),
        *_SHEET_VALIDITY_COLUMNS,
        _text_column("main_food_description", 500),
    ),
    key="food_code",
)

STAGED = TableSpec(
    "flavval",
    (
        _code_column("food_code"),
        _code_column("nutrient_code"),
        *_SHEET_VALIDITY_COLUMNS,
        ColumnSpec("nutrient_value", STAGED_VALUE),
    ),
)

UNMATCHED = TableSpec(
    "unmatched_flavonoid",
    (
        ColumnSpec("id", LongType(), required=True),
        *STAGED.columns,
        _text_column("unmatch_reason", 100),
    ),
    key="id",
)

SUCCESSOR = TableSpec(
    "code_successors",
    (
        ColumnSpec("old_code", LongType()),
        ColumnSpec("new_code", LongType()),
        ColumnSpec("ndb_number", LongType()),
        ColumnSpec("effective_date", DateType()),
    ),
)

CHANGE = TableSpec(
    "food_changes",
    (
        ColumnSpec("change_id", LongType()),
        ColumnSpec("fdc_id", LongType()),
        _text_column("change_type"),
        ColumnSpec("new_fdc_id", LongType()),
        _text_column("data_type"),
        _text_column("description"),
        _text_column("food_category_id"),
        ColumnSpec("publication_date", DateType()),
        ColumnSpec("changed_at", TimestampType()),
        ColumnSpec("received_at", TimestampType()),
    ),
)

NUTRIENT_CHANGE = TableSpec(
    "nutrient_changes",
    (
        ColumnSpec("change_id", LongType()),
        ColumnSpec("nutrient_id", LongType()),
        _text_column("change_type"),
        ColumnSpec("new_nutrient_id", LongType()),
        *NUTRIENT.columns[1:],
        ColumnSpec("changed_at", TimestampType()),
        ColumnSpec("received_at", TimestampType()),
    ),
)

SOURCE_FILE = TableSpec(
    "source_files",
    (
        ColumnSpec("file_id", LongType()),
        _text_column("folder"),
        _text_column("file_name"),
        ColumnSpec("delivered_at", TimestampType()),
        ColumnSpec("file_bytes", BinaryType()),
    ),
    key="file_id",
)

# A delivery contains one CSV file per core table and one workbook sheet per staging table.
CORE_TABLES = (FOOD, NUTRIENT, BRIDGE, LEGACY, LABEL, FACT)
POSITIONAL_TABLES = (FOOD, FACT)
SHEETS = {"FLAVDESC": COMPOUND, "MAINFOODDESC": STAGED_FOOD, "FLAVVAL": STAGED}

# Maps the publisher's header names to catalog column names.
PUBLISHER_HEADERS = {
    "name": "nutrient_name",
    "rank": "rank_val",
    "NDB_number": "ndb_number",
}

# A food's `data_type` is the name of its detail table.
DETAIL_TABLES = (LABEL.name, BRIDGE.name, LEGACY.name)

# The tables produced by an unvalidated load, and the ten tables of a complete release.
LOADED_TABLES = (
    FOOD,
    NUTRIENT,
    FACT,
    BRIDGE,
    LEGACY,
    RAW_LABEL,
    COMPOUND,
    STAGED_FOOD,
    STAGED,
)
RELEASE_TABLES = (
    FOOD,
    DICTIONARY,
    BRIDGE,
    LEGACY,
    LABEL,
    FACT,
    *SHEETS.values(),
    UNMATCHED,
)

# Subsequent inputs: change feeds, source files and the next release's updated tables (prefixed).
NEXT_RELEASE_PREFIX = "next_"
_ADDITIONAL_INPUT_TABLES = (
    *(SUCCESSOR, CHANGE, NUTRIENT_CHANGE, SOURCE_FILE),
    *(
        replace(spec, name=NEXT_RELEASE_PREFIX + spec.name)
        for spec in (FACT, STAGED, UNMATCHED)
    ),
)
INPUT_TABLES = {spec.name: spec for spec in (*LOADED_TABLES, *_ADDITIONAL_INPUT_TABLES)}

FOREIGN_KEYS = (
    ForeignKey("orphan_survey_fndds", BRIDGE.name, "fdc_id", FOOD.name, "fdc_id"),
    ForeignKey("orphan_sr_legacy", LEGACY.name, "fdc_id", FOOD.name, "fdc_id"),
    ForeignKey("orphan_branded", LABEL.name, "fdc_id", FOOD.name, "fdc_id"),
    ForeignKey("orphan_fn_food", FACT.name, "fdc_id", FOOD.name, "fdc_id"),
    ForeignKey("orphan_fn_nutrient", FACT.name, "nutrient_id", NUTRIENT.name, "id"),
)

STAGING_KEYS = (
    ForeignKey(
        "orphan_compound", STAGED.name, "nutrient_code", COMPOUND.name, "nutrient_code"
    ),
    ForeignKey(
        "orphan_food_code", STAGED.name, "food_code", STAGED_FOOD.name, "food_code"
    ),
)


def get_storage_spec(source_spec: TableSpec) -> TableSpec:
    """Return the spec used to store a source table."""
    return DICTIONARY if source_spec is NUTRIENT else source_spec
