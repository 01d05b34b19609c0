"""Table access and production settings shared by the corpus reports and the corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriweave.operators.numbering import sequence_ids

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 1
MAX_EPOCHS = 3


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder of {name}, or set TOKENIZER_DIR to it")
    return os.path.join(tokenizer_dir, name)


def is_held_out() -> Column:
    """Flag the deterministic 25% holdout set excluded from training. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def source_weights(docs: DataFrame) -> DataFrame:
    """Assign the repeating weights 1, 2, 3, 1, ... to sources ordered by name, nulls last."""
    sources_df = docs.select("source").distinct()
    numbered_df = sequence_ids(
        sources_df, [F.asc_nulls_last("source")], "place", after=-1
    )
    return numbered_df.selectExpr("source", "place % 3 + 1 AS weight")
