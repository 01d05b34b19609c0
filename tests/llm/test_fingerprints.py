import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from nutriweave.llm.batches import mix_bits64
from nutriweave.llm.fingerprints import (
    OrderMinHash,
    add_fingerprints,
    fingerprint_similarity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_extra_columns,
)
from tests.support.tables import make_df


def reference_fingerprint(hasher, text):
    """Compute a fingerprint naively, sorting all occurrence-indexed k-mers for each entry."""

    def hash64(value):
        return int(mix_bits64(np.array([value % 2**64], np.uint64))[0])

    kmers = hasher._kmer_hashes(text).tolist()
    occurrences = Counter()
    ranks_and_positions = []
    for position, kmer in enumerate(kmers):
        ranks_and_positions.append((hash64(kmer + occurrences[kmer]) >> 32, position))
        occurrences[kmer] += 1
    entries = []
    for entry_index in range(hasher.entries):
        offset = entry_index * ((2**32 - 1) // hasher.entries)
        ranked = sorted(
            ((rank - offset) % 2**32, position)
            for rank, position in ranks_and_positions
        )
        lowest_ranked = (ranked * hasher.tuple_size)[: hasher.tuple_size]
        value = offset << 32
        for position in sorted(position for _, position in lowest_ranked):
            value = hash64(value + kmers[position])
        entries.append(value % 2**32)
    return np.array(entries, "<u4").tobytes()


def compute_similarities(spark, text, other_texts, hasher=OrderMinHash(entries=512)):
    pairs = make_df(
        spark, "text string, other string", [(text, other) for other in other_texts]
    )
    fingerprinted = add_fingerprints(
        add_fingerprints(pairs, method=hasher), "other", "other", hasher
    )
    return [
        row[0]
        for row in fingerprinted.select(
            fingerprint_similarity(F.col("fingerprint"), F.col("other"))
        ).collect()
    ]


def test_fingerprints_match_reference_implementation():
    for hasher in (OrderMinHash(), OrderMinHash(k=3, tuple_size=4, entries=10, seed=5)):
        for text in [*EDGE_CASE_TEXTS[1:], "ab" * 200, random_text(1, 150)]:
            assert hasher.of_text(text) == reference_fingerprint(hasher, text)


def test_kmer_hashes_are_equal_iff_kmers_are_equal():
    text = random_text(2, 40) * 2
    hashes = OrderMinHash(k=5)._kmer_hashes(text).tolist()
    kmers = [text[max(end - 5, 0) : end] for end in range(1, len(text) + 1)]
    assert len(set(hashes)) == len(set(kmers)) == len(set(zip(hashes, kmers)))


def test_similarity_decreases_with_edit_rate(spark):
    rng, text = random.Random(1), random_text(1, 800)
    edited_texts = [
        "".join("#" if rng.random() < rate else character for character in text)
        for rate in (0, 0.002, 0.01, 0.04)
    ]
    similarities = compute_similarities(
        spark, text, [*edited_texts, random_text(2, 800)]
    )
    assert similarities == sorted(set(similarities), reverse=True)
    assert similarities[0] == 1 and similarities[1] > 0.85 and similarities[-1] == 0


def test_similarity_is_sensitive_to_kmer_order_and_repetition(spark):
    first = random_text(1, 400)
    second = random_text(2, 400)
    swapped, doubled = compute_similarities(
        spark, first + second, [second + first, (first + second) * 2]
    )
    assert 0.4 < swapped < 0.6 and 0.15 < doubled < 0.35


def test_long_texts_are_not_truncated(spark):
    prefix = random_text(1, 200_000)
    (similarity,) = compute_similarities(
        spark, prefix + random_text(2, 100_000), [prefix + random_text(3, 100_000)]
    )
    assert 0.15 < similarity < 0.35


def test_handles_edge_case_and_duplicate_rows(spark):
    docs = documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    rows = add_fingerprints(with_extra_columns(docs, "fingerprint")).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    assert all(
        row.fingerprint == OrderMinHash().of_text(row.text or "") for row in rows
    )
    assert len({bytes(row.fingerprint) for row in rows}) == len(EDGE_CASE_TEXTS) - 1
    assert add_fingerprints(documents(spark, [])).collect() == []
