"""Read tables as streams and publish each micro-batch exactly once."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutriweave.errors import IntegrityError
from nutriweave.functions.numbers import integer_divide
from nutriweave.operators.combine import union_by_name
from nutriweave.sources.warehouse import Warehouse
from nutriweave.specs import TableSpec

FILES_PER_BATCH = 1_000
FOLDERS_PER_MERGE = 16
NUM_BUCKETS = 4_096
KEYS_PER_RANGE = 100_000

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StreamRunner:
    """Runs a streaming query, storing its output and checkpoint in a warehouse.

    Attributes:
        files_per_batch: Maximum number of input files per micro-batch.
        interval: Processing-time trigger interval, such as `"5 minutes"`. If set, the query runs
            until stopped; otherwise it ends once all available files are processed.
    """

    warehouse: Warehouse
    files_per_batch: int = FILES_PER_BATCH
    interval: str | None = None
    _followed: list[str] = field(default_factory=list, init=False)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read an input or published table as a file stream over its folders.

        Folders appended by later jobs are picked up when the stream restarts.
        """
        folders = self.warehouse.stored(spec.name).folders
        self._followed.extend(folders)
        reader = self.warehouse.spark.readStream.schema(spec.schema)
        placeholder_path = f"{self.warehouse.out_dir}/_streams/_empty"
        return reader.options(**self.source_options).parquet(
            _build_path_glob(folders or [placeholder_path])
        )

    @property
    def source_options(self) -> dict[str, object]:
        """File source options. Spark's default `maxFileAge` skips files a week older than the newest."""
        return {"maxFilesPerTrigger": self.files_per_batch, "maxFileAge": "36500d"}

    def publish_batches(
        self, stream: DataFrame, table: str, write_batch: Callable[[DataFrame], dict]
    ) -> None:
        """Write each micro-batch with `write_batch` and publish it with the returned metrics.

        The batch ID is published with `table`. If the job stops between that and Spark's own
        commit, the batch is replayed to a no-op sink, only to restore the stream's state.
        """
        warehouse = self.warehouse
        if not set(warehouse.marks(table).get("followed", [])) <= set(self._followed):
            raise IntegrityError(
                f"the input of {table} was replaced; use a new out_dir"
            )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            last_published_id = warehouse.marks(table).get("batch", -1)
            if batch_id < last_published_id:
                raise IntegrityError(
                    f"{table} is ahead of its stream, whose checkpoint was lost"
                )
            if batch_id == last_published_id:
                batch.write.format("noop").mode("append").save()
            else:
                metrics = write_batch(batch)
                warehouse.mark(table, batch=batch_id, followed=self._followed)
                warehouse.publish(batch=batch_id, **metrics)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        writer.start(
            checkpointLocation=f"{warehouse.out_dir}/_streams/{table}"
        ).awaitTermination()

    def append(self, table: str, rows: DataFrame) -> int:
        """Append a batch to a table and return the number of rows added.

        Tiered compaction keeps both the folder count and the number of times a row is rewritten
        logarithmic in the number of batches.
        """
        added_count = self.warehouse.append(table, rows)
        append_count = self.warehouse.marks(table).get("appends", 0) + 1
        self.warehouse.mark(table, appends=append_count)
        while append_count % FOLDERS_PER_MERGE == 0:
            self.warehouse.merge_latest(table, FOLDERS_PER_MERGE)
            append_count //= FOLDERS_PER_MERGE
        return added_count

    def keep_totals(
        self,
        stream: DataFrame,
        table: str,
        to_counts: Transform,
        aggregate_counts: Transform,
    ) -> DataFrame:
        """Merge each batch's counts into the running totals in `table` and return the table."""

        def write_batch(batch: DataFrame) -> dict[str, int]:
            report = aggregate_counts(
                union_by_name([to_counts(batch), self.warehouse[table]])
            )
            return {"rows_in_report": self.warehouse.replace(table, report)}

        self.warehouse.declare(table, aggregate_counts(to_counts(stream)).schema)
        self.publish_batches(stream, table, write_batch)
        return self.warehouse[table]


def compute_bucket(key: str) -> Column:
    """Assign buckets by key range, so a batch of recent keys affects only a few buckets."""
    return F.pmod(integer_divide(F.col(key), KEYS_PER_RANGE), F.lit(NUM_BUCKETS)).cast(
        "int"
    )


def prune_to_batch_buckets(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Filter `target` to the buckets present in `batch`, so the scan skips all other buckets."""
    batch_buckets = [row.bucket for row in batch.select("bucket").distinct().collect()]
    return target.filter(F.col("bucket").isin(batch_buckets))


def _build_path_glob(paths: list[str]) -> str:
    """Build a glob matching `paths`. A file source takes one folder or glob, not a single file."""
    escaped = [re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", path) for path in paths]
    parent = os.path.commonprefix(escaped).rpartition("/")[0]
    return f"{parent}/{{{','.join(path[len(parent) + 1 :] for path in escaped)}}}"
