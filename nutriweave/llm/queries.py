"""Queries that run each corpus operator on its full table with production settings.

`data_dir` contains `documents.parquet` (doc_id, text, lang, source, n_chars), `labels.parquet`
(doc_id, toxic) and `embeddings.parquet` (vec_id, embedding). The results are compact reports
that summarize an operator's texts, token ids or spans with counts and checksums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriweave.llm import corpus
from nutriweave.llm.embeddings import group_similar_vectors
from nutriweave.llm.language import fit_language_model, identify_languages
from nutriweave.llm.minhash import BitMinHash
from nutriweave.llm.mixing import mix_sources
from nutriweave.llm.near_duplicates import group_near_duplicates
from nutriweave.llm.packing import pack_documents
from nutriweave.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from nutriweave.llm.sharding import assign_shards
from nutriweave.llm.token_counts import count_tokens
from nutriweave.llm.toxicity import fit_toxicity_model, score_toxicity


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 8
) -> DataFrame:
    """Return each document's shard and slot in a deterministic shuffle.

    `size` is the text's length in UTF-8 bytes plus a separator. `law` records that shards are
    balanced by row count. Changing the shard count reassigns all rows, so `grown_shard` is null.
    """
    manifest = corpus.read(spark, data_dir, "documents").select(
        "doc_id",
        (_text_bytes() + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return assign_shards(manifest, num_shards, order_by=manifest.columns).select(
        *manifest.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position in the training sequences and a checksum of its token ids."""
    pieces = pack_documents(
        corpus.read(spark, data_dir, "documents"),
        corpus.get_tokenizer_path(corpus.PACKING_TOKENIZER, tokenizer_dir),
        corpus.SEQUENCE_LENGTH,
        corpus.END_OF_DOCUMENT,
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training split of the labels."""
    docs = corpus.read(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, corpus.read(spark, data_dir, "labels").filter(~corpus.is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        corpus.is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    docs = corpus.read(spark, data_dir, "documents")
    return mix_sources(
        docs, corpus.source_weights(docs), max_epochs=corpus.MAX_EPOCHS
    ).selectExpr(
        "doc_id", "size", "source_size", "target", "size * repeats AS taken", "repeats"
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    docs = corpus.read(spark, data_dir, "documents")
    return group_near_duplicates(docs, BitMinHash(shingle_words=3, threshold=0.85))


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges and cluster at cosine similarity >= 0.95, ignoring labels."""
    return group_similar_vectors(
        corpus.read(spark, data_dir, "embeddings"), threshold=0.95
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = corpus.read(spark, data_dir, "documents")
    return identify_languages(
        docs, fit_language_model(docs.filter(~corpus.is_held_out()))
    ).select("doc_id", corpus.is_held_out().alias("held_out"), "lang_pred", "score")


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `limit` tokens."""
    model_path = corpus.get_tokenizer_path(corpus.COUNTING_TOKENIZER, tokenizer_dir)
    return count_tokens(corpus.read(spark, data_dir, "documents"), model_path).select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with pattern-match counts and a digest."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(labels, ",")

    return scan_secrets(corpus.read(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ],
        F.sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def _text_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
