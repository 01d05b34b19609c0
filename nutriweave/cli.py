"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from nutriweave.errors import IntegrityError, MissingTableError
from nutriweave.jobs import discover_jobs
from nutriweave.runtime import clear_scratch
from nutriweave.session import build_session
from nutriweave.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, show its first rows and print its metrics. Return 1 if validation blocks it."""
    args = vars(_build_parser().parse_args(argv))
    job = args.pop("job")
    num_rows = args.pop("show")
    save_to = args.pop("save_to")
    spark = build_session(args.pop("master"))
    try:
        result_df = job(spark, **args)
        if save_to:
            result_df.write.parquet(save_to)
            result_df = spark.read.parquet(save_to)
        _sort_report(result_df).show(num_rows, truncate=60)
    except (IntegrityError, MissingTableError) as error:
        print(f"nutriweave: {error}", file=sys.stderr)
        return 1
    finally:
        clear_scratch(spark)
    if not args.get("out_dir"):
        return 0
    report = Warehouse(spark, args["data_dir"], args["out_dir"]).report
    print(json.dumps(report, indent=2))
    return 0 if report.get("published", True) else 1


def number_or_json(text: str) -> object:
    """Parse a non-string option as JSON. This function's name appears in argparse errors."""
    return json.loads(text)


def _sort_report(df: DataFrame) -> DataFrame:
    """Sort a ranked report by the columns preceding `place`, then by `place`."""
    if "place" not in df.columns:
        return df
    return df.orderBy(df.columns[: df.columns.index("place") + 1])


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "data_dir", help="a folder of tables, or of delivered files for a load"
    )
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    common.add_argument("--show", type=int, default=20, help="how many rows to print")
    common.add_argument(
        "--save-to", help="a new folder for the whole result, as Parquet"
    )
    parser = argparse.ArgumentParser(prog="nutriweave")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in sorted(discover_jobs().items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            parents=[common],
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            is_string = parameter.annotation.startswith("str")
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=str if is_string else number_or_json,
                default=parameter.default,
                help=f"{'text' if is_string else 'a number or JSON'}; by default %(default)s",
            )
    return parser
