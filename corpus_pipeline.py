"""From raw documents to packed training sequences, in five stages.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the columns of `docs`, including any extra ones regardless of name. No stage
truncates long texts, and an empty input always produces an empty output.

Run it with `python corpus_pipeline.py DATA_DIR OUT_DIR`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriweave import build_session
from nutriweave.llm import corpus
from nutriweave.llm.language import fit_language_model, filter_by_language_score
from nutriweave.llm.minhash import BitMinHash
from nutriweave.llm.mixing import mix_sources, repeat_documents
from nutriweave.llm.near_duplicates import drop_near_duplicates
from nutriweave.llm.packing import pack_documents
from nutriweave.llm.secret_scan import redact_secrets
from nutriweave.runtime import clear_scratch, delete_materialized, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the `lang` labels and keep only texts in a known language.

    Null texts and texts without letters are dropped. The filter depends only on the text, so
    duplicate rows and nulls in other columns do not affect it. If no row has a `lang`, every text
    containing a letter is kept.
    """
    return filter_by_language_score(
        docs, fit_language_model(docs.filter(~corpus.is_held_out()))
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (five-word shingle similarity >= 80%), keeping each group's lowest id.

    Null or blank texts never count as duplicates, and rows with a null id are always kept. Among
    rows that share an id, one row with the minimum text is kept.
    """
    return drop_near_duplicates(docs, BitMinHash(shingle_words=5, threshold=0.8))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute `n_chars`. No rows are dropped.

    Null or empty texts are unchanged, and duplicate rows are redacted identically.
    """
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times according to its source's weight.

    Null or blank texts are dropped. A null source or id is treated like any other value, and rows
    with the same id, text and source are sampled the same number of times.
    """
    nested_df = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    mixed_df = mix_sources(
        nested_df, corpus.source_weights(docs), max_epochs=corpus.MAX_EPOCHS
    )
    return repeat_documents(mixed_df).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return its token ids as pieces packed into training sequences.

    A null or empty text produces only the end-of-document token. Duplicate rows and rows with a
    null id are packed separately and distinguished by `doc_number`.
    """
    tokenizer_path = corpus.get_tokenizer_path(corpus.PACKING_TOKENIZER)
    packed_df = pack_documents(
        docs, tokenizer_path, corpus.SEQUENCE_LENGTH, corpus.END_OF_DOCUMENT
    )
    return packed_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing to Parquet between stages.

    Each intermediate table is deleted once the next is written, so at most two exist at a time.
    """
    docs = corpus.read(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
        delete_materialized(*previous_outputs)
        previous_outputs = [docs]
    _, last_stage = STAGES[-1]
    return last_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "out_dir", help="a new folder for the packed pieces, as Parquet"
    )
    args = parser.parse_args()
    spark = build_session()
    try:
        run(spark, args.data_dir).write.parquet(args.out_dir)
    finally:
        clear_scratch(spark)


if __name__ == "__main__":
    main()
