import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from nutriweave.llm.queries import document_shards
from nutriweave.llm.sharding import assign_shards, shuffled_position, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_extra_columns,
    write_documents,
)
from tests.support.sessions import plan_of


def collect_positions(spark, count, seed=0):
    position = shuffled_position(F.col("id"), count, seed)
    return [
        row[0] for row in spark.range(count, numPartitions=2).select(position).collect()
    ]


def assert_evenly_sharded(rows, num_shards):
    assert sorted(row.slot * num_shards + row.shard for row in rows) == list(
        range(len(rows))
    )


@pytest.mark.parametrize("count", [1, 2, 3, 5, 16, 17, 1025])
def test_shuffle_is_a_permutation(spark, count):
    assert sorted(collect_positions(spark, count)) == list(range(count))


def test_shuffle_is_uncorrelated_and_deterministic_per_seed(spark):
    positions = collect_positions(spark, 3000)
    reseeded_positions = collect_positions(spark, 3000, seed=1)
    assert positions == collect_positions(spark, 3000)
    for sequence in (range(3000), reseeded_positions, np.roll(positions, 1)):
        assert abs(np.corrcoef(positions, sequence)[0, 1]) < 0.06


def test_shard_assignment_is_independent_of_partitioning(spark):
    docs = spark.range(500).toDF("doc_id")
    baseline_rows, repartitioned_rows = (
        assign_shards(df, 7).collect() for df in (docs, docs.repartition(5))
    )
    assert sorted(baseline_rows) == sorted(repartitioned_rows)
    assert_evenly_sharded(baseline_rows, 7)


def test_shards_null_and_duplicate_rows_and_preserves_extra_columns(spark):
    docs = documents(
        spark, [(1, "same")] * 40 + [(None, None)] * 3 + [(2, "x" * 1_000_000)]
    )
    extra_columns = ("row", "number", "position", "key_0", "_slot", "_origin")
    rows = assign_shards(
        with_extra_columns(docs, *extra_columns, "shard", "SLOT"), 8
    ).collect()
    assert_evenly_sharded(rows, 8)
    assert Counter(row.doc_id for row in rows) == {1: 40, None: 3, 2: 1}
    assert {row[name] for row in rows for name in (*extra_columns, "odd.name")} == {
        "extra"
    }


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 8).collect() == []


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(90).toDF("doc_id"), 3), str(tmp_path / "shards")
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(30))


def test_manifest_reports_size_and_checksum_without_python_udfs(spark, tmp_path):
    manifest_df = document_shards(
        spark, write_documents(tmp_path, list(enumerate(EDGE_CASE_TEXTS)))
    )
    rows_by_id = collect_by_id(manifest_df)
    assert_evenly_sharded(rows_by_id.values(), 8)
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        text_bytes = (text or "").encode()
        assert rows_by_id[doc_id][1:4] == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
            "rows",
        )
    assert "Python" not in plan_of(manifest_df)
