"""Cluster near-duplicate documents with MinHash LSH, signature filtering and exact verification.

Candidate pairs are never shuffled. Candidates are grouped into bounded-size batches (`lot`), and
a task compares the members of a batch and returns only enough edges to connect them.

1. Deduplicate documents with identical shingle sets.
2. Compare each candidate with the hub (most central document) of its neighbourhood. This merges a
   cluster of near duplicates into one component in linear time, regardless of its size.
3. Split each band bucket that still spans several components into blocks and compare the blocks
   pairwise, skipping pairs within its largest component. This covers every candidate pair that
   could merge two components.
4. Step 3 would be quadratic in a bucket with many outliers, such as documents that only share a
   long passage. For these skewed buckets, repeat step 2 on the components while it helps, then
   re-bucket the members by their rarest shingles (prefix filtering), which also loses no edges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from math import inf
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nutriweave.functions.conditions import sum_where
from nutriweave.llm.batches import map_batches, run_starts, make_text_udf
from nutriweave.llm.frames import join_with_size_hint, expand_struct
from nutriweave.llm.minhash import SKETCH_SCHEMA, BitMinHash
from nutriweave.operators.combine import join_aggregated, semi_join
from nutriweave.operators.components import connected_components, smallest_connected
from nutriweave.runtime import delete_materialized, materialize, materialize_and_measure

# A document occupies one slot in a block per this many shingles, rounded up.
_SHINGLES_PER_SLOT = 1000
_MAX_OUTLIER_BLOCKS = 2


def group_near_duplicates(
    docs: DataFrame, method: BitMinHash = BitMinHash(), block_size: int = 400
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    Two documents share an edge if the similarity of their full texts meets the method's threshold.
    `component_id` is the smallest id in the connected component, and that document is `kept`.
    There are no false positives, and a pair exactly at the threshold is missed about once in a
    million. `block_size` bounds task memory and does not affect the result.

    Null texts and texts without words have no edges. Neither do rows with a null id, which are
    kept with a null component. Rows that share an id are treated as one document, with the edges
    of all their texts. Other columns are ignored, and empty input gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketch = make_text_udf(method.sketch, SKETCH_SCHEMA)("text")
    sketches = materialize(expand_struct(texts, sketch).drop("text"))
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    by_digest = valid_sketches.groupBy("digest", "n_shingles", "signature", "bands")
    unique_sketches = materialize(by_digest.agg(F.min("doc_id").alias("doc_id")))
    exact_matches = join_aggregated(
        valid_sketches,
        unique_sketches.selectExpr("digest", "doc_id AS partner"),
        "digest",
        "inner",
    )
    edges = exact_matches.select("doc_id", "partner").union(
        _find_similarity_links(texts, unique_sketches, method, block_size)
    )
    components = connected_components(sketches, "doc_id", edges)
    delete_materialized(unique_sketches)
    return components.selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, method: BitMinHash = BitMinHash()
) -> DataFrame:
    """Return the rows that `group_near_duplicates` marks as kept, with all their columns.

    Rows that share an id are deduplicated to one with the smallest text. Rows with a null id are
    all retained.
    """
    duplicate_ids, metrics = materialize_and_measure(
        group_near_duplicates(docs, method)
        .groupBy("doc_id", "kept")
        .count()
        .filter("doc_id IS NOT NULL AND (NOT kept OR count > 1)"),
        count=F.count("*"),
        repeated=F.count_if("kept"),
    )
    rows = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    deduplicated = join_with_size_hint(
        rows, duplicate_ids.select("doc_id"), metrics["count"], "doc_id", "anti"
    )
    if metrics["repeated"]:
        repeated_ids = duplicate_ids.filter("kept").select("doc_id")
        repeated_rows = join_with_size_hint(
            rows, repeated_ids, metrics["repeated"], "doc_id", "semi"
        )
        min_text_row = F.min_by("row", F.struct(F.isnull("row.text"), "row.text"))
        deduplicated = deduplicated.union(
            repeated_rows.groupBy("doc_id").agg(min_text_row)
        )
    return deduplicated.select("row.*")


def _find_similarity_links(
    texts: DataFrame, sketches: DataFrame, method: BitMinHash, size: int
) -> DataFrame:
    """Return enough edges between the distinct `sketches` to connect all similar documents."""
    memberships = materialize(_find_band_collisions(sketches))
    candidates, metrics = materialize_and_measure(
        memberships.groupBy("doc_id").agg(
            F.min("first").alias("neighbourhood"),
            (-F.sum("members")).alias("remoteness"),
            F.max("places").alias("places"),
        ),
        count=F.count("*"),
    )
    candidate_texts = join_with_size_hint(
        texts, candidates.select("doc_id"), metrics["count"], "doc_id", "semi"
    )
    candidate_texts = materialize(
        candidate_texts.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]")).distinct()
    )

    def find_edges(lots: DataFrame) -> DataFrame:
        with_signatures = lots.join(sketches.select("doc_id", "signature"), "doc_id")
        return materialize(
            _confirm(
                _filter_by_signature(with_signatures, method).join(
                    candidate_texts, "doc_id"
                ),
                method,
            )
        )

    is_skewed = F.col("stray_blocks") > _MAX_OUTLIER_BLOCKS
    edges = find_edges(_batch_by_hub(candidates, size))
    previous_work = inf
    while True:
        unresolved, metrics = materialize_and_measure(
            _find_unresolved_buckets(memberships, edges, size),
            work=sum_where("stray_blocks", is_skewed),
        )
        if not 0 < metrics["work"] <= previous_work / 2:
            break
        roots = unresolved.filter(is_skewed).selectExpr("part AS doc_id")
        new_edges = find_edges(
            _batch_by_hub(semi_join(candidates, roots, "doc_id"), size)
        )
        edges = materialize(_propagate_links(edges, new_edges))
        previous_work = metrics["work"]
        delete_materialized(unresolved, new_edges)
    if metrics["work"]:
        skewed_texts = semi_join(
            candidate_texts, unresolved.filter(is_skewed), "doc_id"
        )
        shingle_buckets = materialize(_rare_shingle_buckets(skewed_texts, method))
        unresolved = unresolved.filter(~is_skewed).unionByName(
            _find_unresolved_buckets(shingle_buckets, edges, size)
        )
    edges = edges.union(find_edges(_batch_by_block_pair(unresolved)))
    delete_materialized(memberships, candidates, candidate_texts)
    return edges


def _required_slots() -> Column:
    return F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT)


def _find_band_collisions(sketches: DataFrame) -> DataFrame:
    """Return the members of multi-document band buckets, with the bucket's size and minimum id."""
    entries = sketches.select(
        F.explode("bands").alias("bucket"), "doc_id", _required_slots().alias("places")
    )
    bucket_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("members"), F.min("doc_id").alias("first")
    )
    return join_aggregated(
        entries, bucket_stats.filter("members > 1"), "bucket", "inner"
    )


def _rare_shingle_buckets(texts: DataFrame, method: BitMinHash) -> DataFrame:
    """Bucket texts by shingle so that similar texts collide on their rarest shared shingle.

    Their overlap is limited to that shingle and those after it in ascending frequency order. A
    text is pruned from a bucket if this upper bound cannot meet the threshold, even against the
    bucket's smallest member.
    """
    shingles = make_text_udf(method.shingle_lists, "array<long>")("text").alias(
        "shingles"
    )
    shingle_sets = materialize(
        texts.select("doc_id", F.xxhash64("text").alias("version"), shingles)
    )
    entries = shingle_sets.selectExpr(
        "doc_id",
        "version",
        "size(shingles) AS n_shingles",
        "explode(shingles) AS shingle",
    )
    shared_shingles = entries.groupBy("shingle").count().filter("count > 1")
    frequency_window = Window.partitionBy("doc_id", "version").orderBy(
        F.desc("count"), "shingle"
    )
    # Subtract an epsilon so that floating-point rounding does not drop borderline texts.
    threshold = method.threshold - 1e-9
    size = F.col("n_shingles")
    max_overlap = F.col("most_shared")
    rare_shingles = materialize(
        join_aggregated(entries, shared_shingles, "shingle", "inner")
        .withColumn("most_shared", F.row_number().over(frequency_window))
        .filter(max_overlap >= threshold * size)
    )
    delete_materialized(shingle_sets)
    min_sizes = rare_shingles.groupBy("shingle").agg(F.min(size).alias("smallest"))
    return (
        join_aggregated(rare_shingles, min_sizes, "shingle", "inner")
        .filter(max_overlap >= threshold * (size + F.col("smallest") - max_overlap))
        .select(
            F.col("shingle").alias("bucket"),
            "doc_id",
            _required_slots().alias("places"),
        )
    )


def _block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), num_blocks)


def _batch_by_hub(candidates: DataFrame, block_size: int) -> DataFrame:
    """Split each neighbourhood into batches and replicate its hub to all of them.

    The hub is the member with the largest total bucket size, typically the original among its
    edited copies.
    """
    hubs = candidates.groupBy("neighbourhood").agg(
        F.min(F.struct("remoteness", "doc_id"))["doc_id"].alias("hub"),
        F.ceil(F.sum("places") / block_size).alias("blocks"),
    )
    block_ids = F.when(
        F.col("doc_id") == F.col("hub"), F.expr("sequence(0, blocks - 1)")
    ).otherwise(F.array(_block_id(F.col("blocks"))))
    return (
        join_aggregated(candidates, hubs, "neighbourhood", "inner")
        .withColumn("block", F.explode(block_ids))
        .withColumn("lot", F.xxhash64("neighbourhood", "block"))
        .selectExpr("lot", "remoteness", "doc_id", "doc_id AS part")
    )


def _assign_components(edges: DataFrame) -> DataFrame:
    return edges.groupBy("doc_id").agg(F.min("partner").alias("part"))


def _propagate_links(edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Redirect the targets of `edges` through `new_edges`, then union both sets."""
    joined = join_aggregated(
        edges, _assign_components(new_edges).toDF("partner", "part"), "partner"
    )
    return joined.selectExpr("doc_id", "coalesce(part, partner) AS partner").union(
        new_edges
    )


def _find_unresolved_buckets(
    memberships: DataFrame, edges: DataFrame, block_size: int
) -> DataFrame:
    """Return the members of buckets that span several components, with each bucket's block counts.

    A component (`part`) is identified by the document that its members link to. A bucket's
    outliers are the members outside its largest component; `stray_blocks` counts their blocks.
    """
    labelled = join_aggregated(
        memberships.select("bucket", "doc_id", "places"),
        _assign_components(edges),
        "doc_id",
    )
    labelled = labelled.withColumn("part", F.coalesce("part", "doc_id"))
    bucket_stats = (
        labelled.groupBy("bucket", "part")
        .agg(F.sum("places").alias("places"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("places", "part")).alias("main"),
            F.sum("places").alias("places"),
        )
        .filter("main.places < places")
        .select(
            "bucket",
            F.col("main.part").alias("main_part"),
            F.ceil((F.col("places") - F.col("main.places")) / block_size).alias(
                "stray_blocks"
            ),
            F.ceil(F.col("main.places") / block_size).alias("main_blocks"),
        )
    )
    return join_aggregated(labelled, bucket_stats, "bucket", "inner")


def _batch_by_block_pair(unresolved: DataFrame) -> DataFrame:
    """Build batches that cover every cross-component pair within a bucket.

    Outliers occupy the lowest-numbered blocks. A batch is a pair of blocks, at least one of them
    an outlier block. There is always both an outlier block and a main block, so these batches
    also cover pairs within the same outlier block.
    """
    is_outlier = F.col("part") != F.col("main_part")
    outlier_blocks = F.col("stray_blocks")
    main_blocks = F.col("main_blocks")
    block_id = F.when(is_outlier, _block_id(outlier_blocks)).otherwise(
        outlier_blocks + _block_id(main_blocks)
    )
    num_partner_blocks = F.when(is_outlier, outlier_blocks + main_blocks).otherwise(
        outlier_blocks
    )
    batch_id = F.xxhash64(
        "bucket", F.least("block", "other"), F.greatest("block", "other")
    )
    return (
        unresolved.withColumn("block", block_id)
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_partner_blocks - 1)))
        .filter("other <> block")
        .select(batch_id.alias("lot"), F.lit(0).alias("remoteness"), "doc_id", "part")
    )


def _filter_by_signature(lots: DataFrame, method: BitMinHash) -> DataFrame:
    """Filter each batch to members whose signature is similar to one from another component.

    Only these members need their texts joined. Identical batches from different bands are
    deduplicated.
    """

    def filter_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        components = batch["part"].to_numpy()
        is_similar = (
            method.estimates(batch["signature"].to_pylist()) >= method.lowest_plausible
        )
        if (
            has_match := (is_similar & (components[:, None] != components)).any(axis=1)
        ).any():
            yield (batch["doc_id"].to_numpy()[has_match],)

    schema = pa.schema({"members": pa.list_(pa.int64())})
    filtered = _map_candidate_batches(
        lots, ["remoteness", "doc_id"], filter_batch, schema
    ).distinct()
    return filtered.withColumn("lot", F.xxhash64("members")).select(
        "lot", F.posexplode(F.array_distinct("members")).alias("place", "doc_id")
    )


def _confirm(lots: DataFrame, method: BitMinHash) -> DataFrame:
    """Compare full shingle sets per batch and link each member to the first in its component."""

    def verify_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        ids = batch["doc_id"].to_numpy()
        root_ids = ids[
            smallest_connected(len(ids), *method.confirmed(batch["text"]).nonzero())
        ]
        return zip(ids[ids != root_ids].tolist(), root_ids[ids != root_ids].tolist())

    schema = pa.schema({"doc_id": pa.int64(), "partner": pa.int64()})
    return _map_candidate_batches(
        lots, ["place", "doc_id", "text"], verify_batch, schema
    )


def _map_candidate_batches(
    lots: DataFrame,
    sort_columns: list[str],
    func: Callable[[pa.RecordBatch], Iterable[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply `func` per `lot` like a grouped map, with the many tiny groups sharing Arrow batches."""

    def split_by_key(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch["lot"].to_numpy()
            for start, stop in pairwise([*np.flatnonzero(run_starts(keys)), len(keys)]):
                yield keys[start], batch.slice(start, stop - start)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for _, group in groupby(split_by_key(batches), itemgetter(0)):
            yield from func(pa.concat_batches([chunk for _, chunk in group]))

    return map_batches(
        lots.repartition("lot").sortWithinPartitions("lot", *sort_columns),
        map_partition,
        schema,
    )
