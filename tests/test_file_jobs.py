"""Compare each file ingestion job with a row-by-row Python reference implementation."""

from collections import Counter

import pytest

from nutriweave.catalog import (
    BRIDGE,
    CORE_TABLES,
    FACT,
    FOOD,
    LABEL,
    LEGACY,
    NUTRIENT,
    SHEETS,
)
from nutriweave.jobs import discover_jobs
from tests.support import plain_loads as plain
from tests.support.tables import assert_rows, read_table, collect_tuples

EXPECTED_ROWS = {}


def expected_of_job(function):
    EXPECTED_ROWS[discover_jobs()[function.__name__]] = function
    return function


def stored(data_dir, spec) -> dict:
    return {
        row[spec.key]: tuple(row.values()) for row in read_table(data_dir, spec.name)
    }


@expected_of_job
def load_food_csv(data_dir):
    return plain.loaded_rows(data_dir, FOOD)


@expected_of_job
def load_food_nutrient_csv(data_dir):
    return plain.loaded_rows(data_dir, FACT)


@expected_of_job
def load_branded_food_csv(data_dir):
    return plain.loaded_rows(data_dir, LABEL)


@expected_of_job
def load_small_tables_csv(data_dir):
    for spec, leading_nulls, trailing_nulls in [
        (NUTRIENT, 0, 5),
        (BRIDGE, 4, 1),
        (LEGACY, 8, 0),
    ]:
        for key, *values in plain.loaded_rows(data_dir, spec):
            yield spec.name, key, *[None] * leading_nulls, *values, *[
                None
            ] * trailing_nulls


@expected_of_job
def load_core_tables(data_dir):
    for spec in CORE_TABLES:
        records = plain.read_csv_records(data_dir, spec)
        files = plain.delivered(data_dir, f"/{spec.name}.csv")
        files_without_records = len(files) - len(
            {record.file["file_id"] for record in records}
        )
        loaded = len(plain.get_first_valid_records(records))
        yield spec.name, loaded, loaded, len(records) - loaded + files_without_records


@expected_of_job
def stage_workbook_values(data_dir):
    return [
        (n, *row) for n, row in enumerate(plain.staged_rows(data_dir, "FLAVVAL"), 1)
    ]


@expected_of_job
def stage_workbook_dictionaries(data_dir):
    for row in plain.staged_rows(data_dir, "FLAVDESC"):
        yield "FLAVDESC", *row, None, None
    for code, start, end, description in plain.staged_rows(data_dir, "MAINFOODDESC"):
        yield "MAINFOODDESC", code, description, *[None] * 4, start, end


@expected_of_job
def csv_file_audit(data_dir):
    for file in plain.delivered(data_dir, ".csv"):
        yield file["file_id"], file["file_name"], *plain.audit(file["file_bytes"])


@expected_of_job
def workbook_sheet_inventory(data_dir):
    for file in plain.delivered(data_dir, ".xlsx"):
        sheets = plain.parse_workbook(file["file_bytes"])
        if sheets is None:
            yield file["file_id"], *[None] * 5
        for name, rows in (sheets or {}).items():
            max_row = max(rows, default=0)
            max_column = max(map(max, rows.values()), default=0)
            header = (
                tuple(map(rows[1].get, range(1, max(rows[1]) + 1))) if 1 in rows else ()
            )
            yield file["file_id"], name, max_row, max_column, max(
                max_row - 1, 0
            ), header


@expected_of_job
def load_reconciliation(data_dir):
    for spec in CORE_TABLES:
        records = plain.read_csv_records(data_dir, spec)
        stages = (
            records,
            [r for r in records if r.values],
            plain.get_first_valid_records(records).values(),
        )
        total, valid, loaded = (
            Counter(r.file["file_id"] for r in stage) for stage in stages
        )
        for file in plain.delivered(data_dir, f"/{spec.name}.csv"):
            key = file["file_id"]
            counts = (
                total[key],
                total[key] - valid[key],
                valid[key] - loaded[key],
                loaded[key],
            )
            if plain.parse_csv_rows(file["file_bytes"]) is None:
                yield key, file["file_name"], *[None] * 4, False
            else:
                yield key, file["file_name"], *counts, loaded[key] == total[key]


@expected_of_job
def repair_food_load(data_dir):
    foods = {row[0]: (*row, True) for row in plain.loaded_rows(data_dir, FOOD)}
    foods |= {key: (*row, False) for key, row in stored(data_dir, FOOD).items()}
    return [row for key, row in foods.items() if key != 0]


@expected_of_job
def merge_delivered_facts(data_dir):
    facts = {key: (*row[:4], None) for key, row in stored(data_dir, FACT).items()}
    for key, record in plain.get_latest_valid_records(
        plain.read_csv_records(data_dir, FACT)
    ).items():
        facts[key] = (*record.values[:4], record.file["file_id"])
    return facts.values()


@expected_of_job
def delivery_food_diff(data_dir):
    foods = stored(data_dir, FOOD)
    for key, record in plain.get_latest_valid_records(
        plain.read_csv_records(data_dir, FOOD)
    ).items():
        fields = zip(FOOD.names, record.values, foods.get(key, ()))
        changed = ",".join(
            name for name, new, old in fields if new != (None if old == "" else old)
        )
        yield key, (
            "new" if key not in foods else "changed" if changed else "same"
        ), changed


@expected_of_job
def stream_fact_files(data_dir):
    return {
        record.values[:4]
        for record in plain.read_csv_records(data_dir, FACT)
        if record.values
    }


@expected_of_job
def build_database_from_files(data_dir):
    tables = {spec.name: plain.loaded_rows(data_dir, spec) for spec in CORE_TABLES}
    tables |= {
        f"tmp_{spec.name}": plain.staged_rows(data_dir, n) for n, spec in SHEETS.items()
    }
    bridge = tables[BRIDGE.name]
    values = tables["tmp_flavval"]
    food_codes = [row[1] for row in bridge]
    new_facts = [
        (None, b[0], value[1]) for value in values for b in bridge if b[1] == value[0]
    ]
    tables[NUTRIENT.name] += tables["tmp_flavdesc"]
    tables[FACT.name] += new_facts
    tables["unmatched_flavonoid"] = [
        value for value in values if value[0] not in food_codes
    ]
    food_ids, nutrient_ids = (
        {row[0] for row in tables[spec.name]} for spec in (FOOD, NUTRIENT)
    )
    pair_counts = Counter(fact[1:3] for fact in tables[FACT.name])
    published = (
        all(
            row[0] in food_ids
            for spec in (BRIDGE, LEGACY, LABEL)
            for row in tables[spec.name]
        )
        and all(
            food in food_ids and nutrient in nutrient_ids
            for food, nutrient in pair_counts
        )
        and len(nutrient_ids) == len(tables[NUTRIENT.name])
        and len(food_codes) == len(set(food_codes))
        and all(pair_counts[fact[1:]] == 1 for fact in new_facts)
    )
    return [(name, len(rows), published) for name, rows in tables.items()]


@expected_of_job
def update_database_from_files(data_dir):
    existing = {spec: stored(data_dir, spec) for spec in CORE_TABLES}
    latest = {
        spec: plain.get_latest_valid_records(plain.read_csv_records(data_dir, spec))
        for spec in CORE_TABLES
    }
    all_keys = {
        spec: existing[spec].keys() | latest[spec].keys() for spec in CORE_TABLES
    }
    for spec in CORE_TABLES:
        yield from (
            (spec.name, key, "kept", None)
            for key in all_keys[spec] - latest[spec].keys()
        )
        for key, record in latest[spec].items():
            row = dict(zip(spec.names, record.values))
            parents = {"fdc_id": FOOD, "nutrient_id": NUTRIENT}
            orphan = any(
                row[name] not in all_keys[parents[name]]
                for name in parents.keys() & row
            )
            action = (
                "held_back"
                if orphan
                else "replaced" if key in existing[spec] else "inserted"
            )
            yield spec.name, key, action, record.file["file_id"]


@expected_of_job
def load_files_strict(data_dir):
    file_names = {}
    errors = {}
    loaded_counts = Counter()
    for spec in (*CORE_TABLES, None):
        for file in plain.delivered(data_dir, f"/{spec.name}.csv" if spec else ".xlsx"):
            file_names[file["file_id"]] = file["file_name"]
            if spec:
                present = (plain.parse_csv_rows(file["file_bytes"]) or [[]])[0]
                required = [] if spec in (FOOD, FACT) else spec.names
            else:
                present = plain.parse_workbook(file["file_bytes"])
                required = SHEETS
            if not present or not set(required) <= set(present):
                errors[file["file_id"]] = "bad_file", None, None
    tables = [
        (None, spec, plain.read_csv_records(data_dir, spec)) for spec in CORE_TABLES
    ]
    tables += [
        (name, spec, plain.read_sheet_records(data_dir, name))
        for name, spec in SHEETS.items()
    ]
    for sheet, _, records in tables:
        for record in records:
            if not record.values:
                errors.setdefault(
                    record.file["file_id"], ("bad_record", sheet, record.position)
                )
    for _, spec, records in tables:
        accepted = [
            record for record in records if record.file["file_id"] not in errors
        ]
        loaded_records = (
            plain.get_first_valid_records(accepted).values() if spec.key else accepted
        )
        loaded_counts.update(record.file["file_id"] for record in loaded_records)
    for file_id, name in file_names.items():
        yield file_id, name, *errors.get(
            file_id, ("loaded", None, None)
        ), loaded_counts[file_id]


@pytest.mark.parametrize("job", EXPECTED_ROWS)
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_job_matches_reference_implementation(result, job, data, data_dirs):
    assert_rows(result, EXPECTED_ROWS[job](data_dirs[data]))


PREVIEWS = {
    discover_jobs()["delivered_food_records"]: (
        FOOD,
        lambda path: plain.read_csv_records(path, FOOD),
    ),
    discover_jobs()["delivered_bridge_records"]: (
        BRIDGE,
        lambda path: plain.read_csv_records(path, BRIDGE),
    ),
    discover_jobs()["delivered_value_rows"]: (
        SHEETS["FLAVVAL"],
        lambda path: plain.read_sheet_records(path, "FLAVVAL", required=["FLAVVAL"]),
    ),
}


@pytest.mark.parametrize("job", PREVIEWS)
@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_preview_reports_position_and_validation_result_per_record(
    result, job, data, data_dirs
):
    spec, reader = PREVIEWS[job]
    actual = {
        (file_id, position): None if reason else tuple(values)
        for file_id, position, reason, *values in collect_tuples(
            result.select(["file_id", "position", "reason", *spec.names])
        )
        if position
    }
    assert actual == {
        (r.file["file_id"], r.position): r.values for r in reader(data_dirs[data])
    }


@pytest.mark.parametrize("job", [discover_jobs()["filled_sheet_rows"]])
@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_lists_only_non_empty_sheet_rows(result, job, data, data_dirs):
    expected = [
        (file["file_id"], name, row_number)
        for file in plain.delivered(data_dirs[data], ".xlsx")
        for name, rows in (plain.parse_workbook(file["file_bytes"]) or {}).items()
        for row_number in rows
    ]
    assert_rows(result.drop_columns("cells"), expected)
