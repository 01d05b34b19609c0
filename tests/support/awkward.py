"""Generate small tables from low-cardinality value pools so every data quality issue is common.

All data is synthetic, including the deliberately malformed text.
"""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from random import Random

from nutriweave.catalog import LABEL
from tests.support.deliveries import generate_edge_case_deliveries

FOODS = [0, *range(2707440, 2707480), -3, 2**32]
CODES = [*range(11000001, 11000013), *range(52000001, 52000013), -1500000, 7]
NUTRIENTS = [1001, 1002, 1003, 1004, 1005, 1006]
COMPOUNDS = [710, 711, 712, 801, 802, 803, 7000, 7700]

TYPES = [
    "branded_food",
    "BRANDED_FOOD",
    "brändéd_food  ",
    " branded_food",
    "survey_fndds_food",
]
TYPES += ["sr_legacy_food", "lab_sample", "", " ", "x" * 41, None]
NAMES = [
    "Tea, green",
    "TEA, GREEN ",
    " tea, gréen",
    "Tea,  green",
    "green tea",
    "Tea, green\t",
]
NAMES += [
    "Tea, green, iced",
    "iced green tea, sweet",
    'Pie, 5" round\n',
    "",
    "  ",
    "?",
    None,
]
NAMES += ["🌿" * 500, "é" * 501]
CLASSES = ["Flavones", "flavones ", "Flavônes", "anthocyanins", "Zeta", "", " ", None]
UNITS = ["G", " mg ", "ug", "IU", "", " ", None]
NUMBERS = [
    "0",
    "0",
    "0.0001",
    "-0.0002",
    "1.5",
    "100",
    "100.0001",
    "-7",
    "100000.5",
    "3.3333",
]
DAYS = [date(2019, 12, 31), date(2020, 1, 1), date(2021, 6, 5), None]

DATE_TEXTS = [
    "2021-1-5",
    " 2021-01-05 ",
    "2021-02-30",
    "2021",
    "3/4/2020",
    "13/4/2020",
    "20200229",
]
DATE_TEXTS += [
    "20210229",
    "2020/2/9",
    "2020-2-9 23:59:59",
    "2020-2-9 25:00:00",
    "2020-02-09T01:00",
]
DATE_TEXTS += [
    "0000-01-01",
    "2020-001-01",
    "2020-1-1\n",
    "\t2020-1-1",
    "soon",
    " ",
    "",
    None,
]
SIZE_TEXTS = [
    "30",
    " 1.005 ",
    "-1.005",
    "0.004",
    "1e2",
    ".5",
    "5.",
    "+7",
    "999999.995",
    "NaN",
]
SIZE_TEXTS += ["999999.994", "1,5", "٣", "1f", "1e", "3\n", " ", "", None]
BARCODES = [
    "0012",
    "12",
    "1-2",
    "000",
    "n/a",
    "345",
    "0345 (case)",
    "9" * 21,
    "77",
    "",
    None,
]
LABEL_TEXTS = ["", None, "NA", ' a "b", \\', "c\r\nd", "é" * 11]
LABEL_TEXTS += ["\r", "#x", '\\"', '""', "a\0b", '\0"', "\u2028\uffff\x85", "null"]
INGREDIENTS = [
    "SALT, Water; salt.",
    "Corn  OIL (corn\toil,\r\nÉpice) [water]",
    " , .",
    "",
    None,
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = Random(seed)
    choice, sample = rng.choice, rng.sample

    def choice_or_none(values):
        return choice([*values, None])

    def random_decimal():
        return choice_or_none([Decimal(text) for text in NUMBERS])

    def make_label_row(fdc_id):
        row = {name: choice(LABEL_TEXTS) for name in LABEL.names}
        return row | {
            "fdc_id": fdc_id,
            "brand_owner": choice(["Acme", " ACME ", "Äcme", "Other", " ", "", None]),
            "gtin_upc": choice(BARCODES),
            "ingredients": choice(INGREDIENTS),
            "serving_size": choice(SIZE_TEXTS),
            "serving_size_unit": choice(["g", " GRM ", "ml", "MLT", "oz", "g\n", None]),
            "branded_food_category": choice(["Tea", "tea", "Pies", " ", "", None]),
            "modified_date": choice(DATE_TEXTS),
            "available_date": choice(DATE_TEXTS),
            "discontinued_date": choice(DATE_TEXTS),
            "material_code": choice(["M1", " m1", "M2", "12", " ", "", None, None]),
        }

    def make_change_event(change_id):
        event_time = datetime(2026, 1, 1, 23, 30, tzinfo=UTC) + timedelta(
            hours=choice([0, 1, 30])
        )
        delay = choice(
            [timedelta(0), timedelta(hours=24), timedelta(hours=24, microseconds=1)]
        )
        operation = choice(
            ["upsert", "upsert", "delete", "renumber", "renumber", "DELETE", None]
        )
        food_fields = (
            choice(TYPES),
            choice(NAMES),
            choice_or_none(["12", "Teas"]),
            choice(DAYS),
        )
        new_id = choice_or_none([*range(9000, 9012), *sample(FOODS, 4)])
        return (
            change_id,
            choice_or_none(FOODS),
            operation,
            new_id,
            *food_fields,
            choice_or_none([event_time] * 3),
            event_time + delay,
        )

    survey_food_ids = [
        *sample([fdc_id for fdc_id in FOODS if fdc_id != 2707451], 24),
        2707451,
    ]
    changes = [make_change_event(change_id) for change_id in range(70)]
    nutrient_ids = [*NUTRIENTS, *NUTRIENTS, 710, 7700, 4]
    tables = {
        "food": [
            (
                fdc_id,
                choice(TYPES),
                choice(NAMES),
                choice_or_none(["12", " -4 ", "2.5", "Teas", ""]),
                choice(DAYS),
            )
            for fdc_id in sample(FOODS, 36)
        ],
        # Odd seeds add a nutrient whose ID collides with a compound code.
        "nutrient": [
            (nutrient_id, choice(NAMES), choice(UNITS))
            for nutrient_id in NUTRIENTS[1:] + [802] * (seed % 2)
        ],
        "food_nutrient": [
            (
                7 * n - 7,
                choice_or_none(FOODS),
                choice_or_none(nutrient_ids),
                random_decimal(),
                None,
                None,
                random_decimal(),
                random_decimal(),
            )
            for n in range(600)
        ],
        "survey_fndds_food": [
            (
                fdc_id,
                choice_or_none(CODES[::2]),
                choice_or_none([1, 2, -1, 65536]),
                choice(DAYS),
                choice(DAYS),
            )
            for fdc_id in survey_food_ids
        ],
        "sr_legacy_food": [
            (fdc_id, choice_or_none(range(8))) for fdc_id in sample(FOODS, 9)
        ],
        "branded_food": [make_label_row(fdc_id) for fdc_id in sample(FOODS, 38)],
        "flavdesc": [
            (
                code,
                choice(["b", "A", "Á ", "c", ""]),
                choice(CLASSES),
                None,
                choice(UNITS),
            )
            for code in COMPOUNDS
        ],
        "mainfooddesc": [
            (code, choice(DAYS), choice(DAYS), choice(NAMES))
            for code in sample(CODES, 22)
        ],
        "flavval": [
            (
                choice_or_none(CODES),
                choice_or_none([*COMPOUNDS, 1002, 5]),
                choice(DAYS),
                choice(DAYS),
                random_decimal(),
            )
            for _ in range(320)
        ],
        "code_successors": [
            (choice(CODES), choice_or_none(CODES), choice_or_none(range(9)))
            for _ in range(30)
        ],
        "food_changes": changes + sample(changes, 10),
        "source_files": generate_edge_case_deliveries(rng),
    }
    nutrient_rows = sample(tables["food_nutrient"], 550)
    flavonoid_rows = sample(tables["flavval"], 300)
    operations = ["delete", "DELETE", "delete ", "upsert", None]
    return tables | {
        "nutrient_changes": [
            (n, choice_or_none(nutrient_ids), choice(operations)) for n in range(20)
        ],
        "next_food_nutrient": [
            *nutrient_rows[:450],
            *[
                (
                    *row[:3],
                    random_decimal(),
                    *row[4:],
                    None,
                    None,
                    choice_or_none(["", " "]),
                )
                for row in nutrient_rows[450:]
            ],
            *[
                (
                    7 * n + 1,
                    choice(survey_food_ids),
                    choice_or_none(COMPOUNDS),
                    random_decimal(),
                )
                for n in range(300)
            ],
        ],
        "next_flavval": [
            *flavonoid_rows[:280],
            *flavonoid_rows[:9],
            *[(*row[:4], random_decimal()) for row in flavonoid_rows[280:]],
        ],
        "next_unmatched_flavonoid": [
            (n, *row) for n, row in enumerate(sample(flavonoid_rows, 200))
        ],
    }
