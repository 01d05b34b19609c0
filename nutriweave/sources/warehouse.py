"""Named Parquet tables that are published together in one atomic commit.

Every write goes to a new folder under `out_dir`, and nothing is ever overwritten or deleted.
`publish` then adds a small release manifest that lists the folders of each table. Readers use the
latest manifest, so a job that stops early leaves the published tables unchanged.
"""

from __future__ import annotations

import dataclasses
import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nutriweave.catalog import INPUT_TABLES, NEXT_RELEASE_PREFIX, UNMATCHED
from nutriweave.errors import MissingTableError
from nutriweave.operators.cleaning import fill_defaults
from nutriweave.runtime import get_scratch_path
from nutriweave.sources import filesystem
from nutriweave.specs import TableSpec

log = logging.getLogger(__name__)

# Tables that may be supplied as `<name>.parquet`. Next-release tables are not inherited.
_INPUT_SPECS = INPUT_TABLES | {UNMATCHED.name: UNMATCHED}
_INHERITED_TABLES = {
    name for name in _INPUT_SPECS if not name.startswith(NEXT_RELEASE_PREFIX)
}

_OPEN_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

FORMAT_OPTIONS = {
    "parquet": {},
    # Include a header, quote every field, double inner quotes, write null as "" and never trim.
    "csv": {
        "header": True,
        "quoteAll": True,
        "escape": '"',
        "lineSep": "\n",
        "multiLine": True,
        "nullValue": "",
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        # Most readers cannot split a file with quoted line breaks.
        "maxRecordsPerFile": 100_000,
    },
}


@dataclass(frozen=True)
class StoredTable:
    """Storage metadata for a table. `marks` tracks which batches have already been loaded."""

    folders: list[str]
    schema: dict
    file_format: str = "parquet"
    marks: dict = field(default_factory=dict)


class Warehouse:
    """The tables in `data_dir`, overlaid by those that jobs have published to `out_dir`.

    `data_dir` is read-only. It contains `<table>.parquet` files or folders, or is the `out_dir` of
    earlier jobs. Without an `out_dir`, output goes to a new scratch folder. An instance sees its
    own writes immediately; others see them after `publish`. Only one job may write at a time.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = spark
        self.data_dir = filesystem.qualify(spark, data_dir)
        self._out_dir = out_dir and filesystem.qualify(spark, out_dir)
        self._scratch_name = uuid.uuid4().hex
        source_manifest = self._latest_release(self.data_dir)
        manifest = self._latest_release(self._out_dir) if out_dir else {}
        self._given = _parse_stored_tables(
            source_manifest, "inherited"
        ) | _parse_stored_tables(source_manifest, "tables")
        self._inherited = _parse_stored_tables(manifest, "inherited")
        self._published = _parse_stored_tables(manifest, "tables")
        self._drafts: dict[str, StoredTable] = {}
        self._opened: dict[tuple[str, ...], DataFrame] = {}
        self._number = manifest.get("number", 0)
        self.report: dict = manifest.get("report", {})

    @property
    def out_dir(self) -> str:
        return self._out_dir or get_scratch_path(self.spark, self._scratch_name)

    def __contains__(self, name: str) -> bool:
        return self._find(name) is not None

    def __getitem__(self, name: str) -> DataFrame:
        table = self.stored(name)
        cache_key = (name, *table.folders)
        if cache_key not in self._opened:
            self._opened[cache_key] = self.spark.read.load(
                table.folders,
                format=table.file_format,
                schema=StructType.fromJson(table.schema),
                **FORMAT_OPTIONS[table.file_format],
            )
        return self._opened[cache_key]

    def stored(self, name: str) -> StoredTable:
        """Return the storage metadata for the current version of a table."""
        table = self._find(name)
        if table is None:
            raise MissingTableError(f"no table {name} in {self.data_dir}")
        return table

    @property
    def unpublished(self) -> set[str]:
        """The names of the tables written since the last release."""
        return set(self._drafts)

    def fingerprint(self, name: str) -> list[str]:
        """Return a fingerprint to detect table changes, including new files in an input folder."""
        return [
            filesystem.signature(self.spark, path) for path in self.stored(name).folders
        ]

    def marks(self, name: str) -> dict:
        """Return the progress markers recorded by `mark`, or {} if the table does not exist."""
        table = self._find(name)
        return table.marks if table else {}

    def mark(self, name: str, **marks: object) -> None:
        """Record progress markers on a table, so that a restart does not reload the same data."""
        table = self.stored(name)
        self._drafts[name] = dataclasses.replace(table, marks=table.marks | marks)

    def declare(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if name not in self:
            self._drafts[name] = StoredTable([], schema.jsonValue())

    def replace(self, name: str, df: DataFrame, file_format: str = "parquet") -> int:
        """Create or replace a table from `df` and return the row count."""
        folder, metrics = self._write(name, df, file_format=file_format)
        self._drafts[name] = StoredTable([folder], df.schema.jsonValue(), file_format)
        return metrics["rows"]

    def rewrite(self, name: str, df: DataFrame) -> int:
        """Replace a table's data, preserving its progress markers."""
        marks = self.marks(name)
        row_count = self.replace(name, df)
        self.mark(name, **marks)
        return row_count

    def append(self, name: str, df: DataFrame, spec: TableSpec | None = None) -> int:
        """Append rows without modifying or copying existing files, and return the number added.

        Columns missing from `df` are filled with their default from `spec`, or null.
        """
        table = self._find(name)
        if table is None:
            return self.replace(name, fill_defaults(df, spec) if spec else df)
        target_spec = (spec or TableSpec(name, ())).shaped_like(
            StructType.fromJson(table.schema)
        )
        folder, metrics = self._write(name, fill_defaults(df, target_spec))
        self._drafts[name] = dataclasses.replace(
            table, folders=[*table.folders, folder]
        )
        return metrics["rows"]

    def merge_latest(self, name: str, count: int) -> None:
        """Compact the table's last `count` appends into one folder."""
        table = self.stored(name)
        latest_df = self.spark.read.schema(self[name].schema).parquet(
            *table.folders[-count:]
        )
        folder, _ = self._write(name, latest_df)
        self._drafts[name] = dataclasses.replace(
            table, folders=[*table.folders[:-count], folder]
        )

    def split(
        self,
        df: DataFrame,
        condition: Column,
        targets: Mapping[str, Sequence[str]],
        append_rest: bool = False,
        sorted_by: Sequence[str] = (),
    ) -> tuple[int, int]:
        """Replace two tables in one pass, and return the number of rows written to each.

        `targets` maps both table names to their columns. Rows matching `condition` go to the first
        table and all others to the second, which is appended to instead if `append_rest` is set.
        The files store every column of `df`, so those outside a table's schema remain for lineage.

        Spark sorts each task's rows by target table unless more than two concurrent file writers
        are allowed, so the limit is set to three if the session has not configured one.
        """
        if self.spark.conf.get(_OPEN_WRITERS_SETTING, None) is None:
            self.spark.conf.set(_OPEN_WRITERS_SETTING, len(targets) + 1)
        matched_table, unmatched_table = targets
        routed_df = df.withColumn(
            "target", F.when(condition, matched_table).otherwise(unmatched_table)
        )
        if sorted_by:
            routed_df = routed_df.orderBy("target", *sorted_by)
        matched_count = F.count_if(F.col("target") == matched_table)
        folder, metrics = self._write(
            matched_table, routed_df, partition_by="target", kept=matched_count
        )
        row_counts = metrics["kept"], metrics["rows"] - metrics["kept"]
        existing_folders = [], self._folders(unmatched_table) if append_rest else []
        for (name, columns), row_count, folders in zip(
            targets.items(), row_counts, existing_folders
        ):
            new_folders = [f"{folder}/target={name}"] if row_count else []
            schema = df.select(*columns).schema.jsonValue()
            self._drafts[name] = StoredTable(folders + new_folders, schema)
        return row_counts

    def replace_sections(self, name: str, df: DataFrame, column: str) -> int:
        """Partition by `column`, replacing only the partitions in `df` (dynamic overwrite)."""
        partition_col = f"by_{column}"
        folder, metrics = self._write(
            name,
            df.withColumn(partition_col, F.col(column)),
            partition_by=partition_col,
        )
        partitions = {path.rsplit("/", 1)[1]: path for path in self._folders(name)}
        for partition in filesystem.list_names(self.spark, folder):
            if partition.startswith(f"{partition_col}="):
                partitions[partition] = f"{folder}/{partition}"
        self._drafts[name] = StoredTable(
            list(partitions.values()), df.schema.jsonValue()
        )
        return metrics["rows"]

    def withhold(self, names: Sequence[str]) -> None:
        """Keep these tables' published versions, staging each new one as `withheld_<name>`."""
        for name in names:
            self._drafts[f"withheld_{name}"] = self._drafts.pop(name)

    def publish(self, **report: object) -> None:
        """Commit all writes since the last release, together with the job's metrics."""
        tables = self._published | self._drafts
        inherited_names = (
            _INHERITED_TABLES | self._given.keys() | self._inherited.keys()
        ) - tables.keys()
        inherited = {name: self._find(name) for name in sorted(inherited_names)}
        version = self._number + 1
        manifest = {
            "number": version,
            "report": report,
            "tables": {name: asdict(table) for name, table in tables.items()},
            "inherited": {
                name: asdict(table) for name, table in inherited.items() if table
            },
        }
        filesystem.create_atomically(
            self.spark,
            f"{self.out_dir}/_releases/{version:010d}.json",
            json.dumps(manifest, default=str),
            draft_path=f"{self.out_dir}/_draft-{uuid.uuid4().hex}.json",
        )
        self._published, self._drafts, self._number, self.report = (
            tables,
            {},
            version,
            report,
        )
        log.info("Published release %d of %s: %s", version, self.out_dir, report)

    def publish_table(self, name: str, df: DataFrame, **report: object) -> DataFrame:
        """Replace one table, publish, and return the table as written."""
        self.publish(rows_written=self.replace(name, df), **report)
        return self[name]

    def _latest_release(self, folder: str) -> dict:
        names = filesystem.list_names(self.spark, f"{folder}/_releases")
        if not names:
            return {}
        return json.loads(
            filesystem.read_text(self.spark, f"{folder}/_releases/{names[-1]}")
        )

    def _folders(self, name: str) -> list[str]:
        return self.stored(name).folders if name in self else []

    def _find(self, name: str) -> StoredTable | None:
        """Look up a table in staged writes, `out_dir`, `data_dir`, then earlier jobs' inputs."""
        table = (
            self._drafts.get(name) or self._published.get(name) or self._given.get(name)
        )
        path = f"{self.data_dir}/{name}.parquet"
        if (
            table is None
            and name in _INPUT_SPECS
            and filesystem.exists(self.spark, path)
        ):
            table = self._given[name] = StoredTable(
                [path], _INPUT_SPECS[name].schema.jsonValue()
            )
        return table or self._inherited.get(name)

    def _write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: str | None = None,
        **metrics: Column,
    ) -> tuple[str, dict]:
        folder = f"{self.out_dir}/{name}/{uuid.uuid4().hex}"
        observation = Observation()
        metric_exprs = [
            expr.alias(key) for key, expr in {"rows": F.count("*"), **metrics}.items()
        ]
        df.observe(observation, *metric_exprs).write.save(
            folder,
            format=file_format,
            partitionBy=partition_by,
            **FORMAT_OPTIONS[file_format],
        )
        return folder, observation.get


def _parse_stored_tables(manifest: dict, section: str) -> dict[str, StoredTable]:
    return {
        name: StoredTable(**entry) for name, entry in manifest.get(section, {}).items()
    }
