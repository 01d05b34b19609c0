"""Read raw landing zone files from a folder tree or from a table with one row per file."""

from __future__ import annotations

from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriweave.catalog import SOURCE_FILE
from nutriweave.functions.numbers import integer_divide
from nutriweave.operators.combine import union_by_name
from nutriweave.operators.numbering import sequence_ids
from nutriweave.sources import filesystem

# Metadata columns that identify the source file in every DataFrame read from it.
FILE_COLUMNS = ("file_id", "folder", "file_name", "delivered_at")

FILE_TABLE = f"{SOURCE_FILE.name}.parquet"
WHOLE_FILE_BYTES = 64 * 1024 * 1024
BLOCK_LINES = 2_000


class LandingZone(Protocol):
    """A set of source files. `file_pattern` is an exact file name, or `*` followed by a suffix."""

    def whole_files(self, file_pattern: str) -> DataFrame:
        """Return one row, with `file_bytes`, per file small enough to read in a single task."""

    def line_blocks(self, file_pattern: str) -> DataFrame | None:
        """Return the large CSV files as blocks of physical lines, or None if there are none.

        Each row has the `file_size`, a `block` sort key within the file, and the block's `text`,
        in which every line ends in LF and the byte-order mark is stripped.
        """


def has_file_table(spark: SparkSession, path: str) -> bool:
    return filesystem.exists(spark, f"{path}/{FILE_TABLE}")


def open_landing(spark: SparkSession, path: str) -> LandingZone:
    """Open `source_files.parquet` if `path` contains it, otherwise the files under `path`."""
    if has_file_table(spark, path):
        return LandingTable(
            spark.read.schema(SOURCE_FILE.schema).parquet(f"{path}/{FILE_TABLE}")
        )
    return LandingFolder(spark, path)


class LandingTable:
    """A landing zone backed by a table with one row per file."""

    def __init__(self, files: DataFrame):
        self._files = files

    def whole_files(self, file_pattern: str) -> DataFrame:
        return self._files.filter(_matches_file_name(F.col("file_name"), file_pattern))

    def line_blocks(self, file_pattern: str) -> None:
        return None


class LandingFolder:
    """A landing zone backed by the files under `paths`, excluding hidden files.

    `delivered_at` is the modification time, or null for a zero-byte file. Files get sequential IDs
    in path order. When order does not matter, `numbered=False` skips that step and uses a hash of
    the path as the ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: str | list[str],
        numbered: bool = True,
        whole_file_bytes: int = WHOLE_FILE_BYTES,
        block_lines: int = BLOCK_LINES,
    ):
        self._spark = spark
        self._paths = paths
        self._block_lines = block_lines
        self._binary = spark.read.load(
            paths, format="binaryFile", recursiveFileLookup=True
        )
        self._name = F.col("_metadata.file_name")
        file_size = F.col("_metadata.file_size")
        self._large = self._name.endswith(".csv") & (file_size > whole_file_bytes)
        # Spark lists zero-byte files, but scans return no rows for them.
        input_files = pa.table(
            {"path": pa.array(self._binary.inputFiles(), pa.string())}
        )
        listed_df = spark.createDataFrame(input_files).select(
            _normalize_file_uri("path")
        )
        scanned_df = self._binary.select(_normalize_file_uri())
        self._empty = (
            listed_df.subtract(scanned_df)
            if scanned_df.count() < len(input_files)
            else None
        )
        self._ids = (
            sequence_ids(listed_df, ["file_path"], "file_id") if numbered else None
        )

    def whole_files(self, file_pattern: str) -> DataFrame:
        files = self._binary.filter(
            _matches_file_name(self._name, file_pattern) & ~self._large
        )
        files = self._identified(
            files.select(*self._origin(), files.content.alias("file_bytes"))
        )
        if self._empty is None:
            return files
        empty_files = self._identified(self._empty).filter(
            _matches_file_name(F.col("file_name"), file_pattern)
        )
        return union_by_name([files, empty_files.withColumn("file_bytes", F.lit(b""))])

    def line_blocks(self, file_pattern: str) -> DataFrame | None:
        file_filter = _matches_file_name(self._name, file_pattern) & self._large
        if self._binary.filter(file_filter).isEmpty():
            return None
        lines = (
            self._spark.read.text(self._paths, lineSep="\n", recursiveFileLookup=True)
            .filter(file_filter)
            .select(
                *self._origin(),
                "_metadata.file_size",
                "_metadata.file_block_start",
                F.monotonically_increasing_id().alias("line_id"),
                F.concat("value", F.lit("\n")).alias("line"),
            )
        )
        line_group = integer_divide(lines.line_id, self._block_lines).alias("run")
        block_key = F.struct("file_block_start", line_group).alias("block")
        blocks = lines.groupBy("file_path", "delivered_at", "file_size", block_key)
        return self._identified(
            blocks.agg(concat_in_order("line", "line_id").alias("text"))
        )

    @staticmethod
    def _origin() -> list[Column]:
        mtime = F.col("_metadata.file_modification_time")
        return [_normalize_file_uri(), mtime.alias("delivered_at")]

    def _identified(self, df: DataFrame) -> DataFrame:
        if self._ids is None:
            df = df.withColumn("file_id", F.xxhash64("file_path"))
        else:
            df = df.join(self._ids, "file_path")
        parts = F.reverse(
            F.split(F.url_decode(F.regexp_replace("file_path", r"\+", "%2B")), "/")
        )
        return df.withColumns({"file_name": parts[0], "folder": parts[1]}).drop(
            "file_path"
        )


def concat_in_order(text_col: str, order_col: str) -> Column:
    """Return an aggregate that concatenates a group's `text_col` values, sorted by `order_col`."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, text_col)))[text_col], ""
    )


def _normalize_file_uri(path_col: str = "_metadata.file_path") -> Column:
    """Normalize a file URI by dropping an empty host, so `file:///a` becomes `file:/a`."""
    return F.regexp_replace(path_col, r"\A([^/]*:)///", "$1/").alias("file_path")


def _matches_file_name(file_name: Column, pattern: str) -> Column:
    return (
        file_name.endswith(pattern[1:])
        if pattern.startswith("*")
        else file_name == pattern
    )
