"""A consistent synthetic release, small enough to compute expected test results by hand."""

from datetime import date
from decimal import Decimal

from nutriweave.catalog import CORE_TABLES, SHEETS
from tests.support.deliveries import csv_bytes, xlsx_bytes

DAY = date(2021, 1, 1)
SOY = 11000001
TEA = 11000002
WAFFLE = 11000003
OLD_WAFFLE = 11000009
VALUES = {SOY: [6, 4, 10, 10], TEA: [6, None, 6, 6], OLD_WAFFLE: [0, 0, 0, 0]}

TABLES = {
    "food": [
        (1, "survey_fndds_food", "Soy crumble", None, DAY),
        (2, "survey_fndds_food", "Green tea", None, DAY),
        (3, "survey_fndds_food", "Waffle, plain", None, DAY),
        (4, "branded_food", 'Pie, 5" wide\n', "Pies", DAY),
        (5, "sr_legacy_food", None, "1002", DAY),
    ],
    "nutrient": [(1003, "Protein", "G"), (1092, "Potassium", "MG")],
    "food_nutrient": [
        (10, 1, 1003, Decimal(50)),
        (11, 1, 1092, Decimal(2000)),
        (40, 2, 1003),
    ],
    "survey_fndds_food": [
        (n, code, 7, DAY, DAY) for n, code in enumerate([SOY, TEA, WAFFLE], 1)
    ],
    "sr_legacy_food": [(5, 9001)],
    "branded_food": [(4, "Pie Works")],
    "flavdesc": [
        (710, "First", "Isoflavones", None, "mg"),
        (711, "Second", "Isoflavones", None, ""),
        (7700, "Class total", "Isoflavones", None, "mg"),
        (7000, "Total", "", None, "mg"),
    ],
    "mainfooddesc": [
        (SOY, DAY, DAY, "Soy crumble"),
        (TEA, DAY, DAY, "Green tea"),
        (OLD_WAFFLE, DAY, DAY, "WAFFLE, plain"),
    ],
    "flavval": [
        (food_code, nutrient_code, DAY, DAY, value)
        for food_code, values in VALUES.items()
        for nutrient_code, value in zip([710, 711, 7700, 7000], values)
    ],
}


def with_rows(**extra_rows) -> dict[str, list]:
    return {
        name: TABLES.get(name, []) + extra_rows.get(name, [])
        for name in TABLES.keys() | extra_rows
    }


def to_source_files(tables: dict[str, list]) -> list[tuple[str, bytes]]:
    def with_header(spec) -> list:
        width = len(spec.names)
        return [
            spec.names,
            *[[*row, *[None] * (width - len(row))] for row in tables[spec.name]],
        ]

    workbook = xlsx_bytes({sheet: with_header(spec) for sheet, spec in SHEETS.items()})
    csv_files = [
        (f"{spec.name}.csv", csv_bytes(with_header(spec))) for spec in CORE_TABLES
    ]
    return [*csv_files, ("compounds.xlsx", workbook)]
