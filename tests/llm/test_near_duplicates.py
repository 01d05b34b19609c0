import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from nutriweave.llm import frames, near_duplicates
from nutriweave.llm.minhash import BitMinHash
from nutriweave.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from nutriweave.llm.queries import duplicate_documents
from nutriweave.runtime import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    reference_components,
    random_text,
    random_words,
    with_extra_columns,
)
from tests.support.sessions import configured
from tests.support.tables import assert_rows


def shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def reference_groups(texts: dict, width, threshold):
    shingle_sets = {n: shingles(text, width) for n, text in texts.items()}
    min_jaccard = Fraction(threshold)
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2)
        if left
        and min(len(left), len(right)) >= min_jaccard * max(len(left), len(right))
        and (overlap := len(left & right))
        >= min_jaccard * (len(left) + len(right) - overlap)
    ]
    components = reference_components(shingle_sets, edges)
    return [
        (n, len(shingle_sets[n]), components[n], n == components[n])
        for n in shingle_sets
    ]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for index, word in zip(
        rng.sample(range(len(words)), num_edits), random_words(rng, num_edits)
    ):
        words[index] = word
    return words


def overlapping_texts():
    """Generate near-threshold clusters, a long chain of edits, and texts with a shared prefix."""
    rng, texts = random.Random(5), []
    for size in (2, 3, 10, 90):
        original = random_words(rng, 100)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 4)) for _ in range(size)
        ]
    texts.append(random_words(rng, 120))
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    prefix = random_words(rng, 60)
    texts += [prefix + random_words(rng, rng.randint(3, 25)) for _ in range(80)]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS * 2,
        "TWO\twords",
        "two words two",
        "É a",
        "é a",
    ]
    rng.shuffle(texts)
    return texts


def test_sample_groups_match_brute_force_reference(spark, corpus_dir, sample_documents):
    texts = {row["doc_id"]: row["text"] for row in sample_documents}
    assert_rows(
        duplicate_documents(spark, corpus_dir), reference_groups(texts, 3, "0.85")
    )


@pytest.mark.parametrize(
    "width, threshold, block_size", [(3, "0.85", 7), (5, "0.8", 400)]
)
def test_bucket_splitting_preserves_duplicate_groups(
    spark, monkeypatch, width, threshold, block_size
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    texts = overlapping_texts()
    minhash = BitMinHash(width, float(threshold))
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        groups_df = group_near_duplicates(
            make_numbered_documents(spark, texts), minhash, block_size
        )
        assert_rows(
            groups_df, reference_groups(dict(enumerate(texts)), width, threshold)
        )


def test_large_cluster_just_below_threshold_avoids_all_pairs_comparison(
    spark, monkeypatch
):
    rng = random.Random(6)
    candidate_counts = []
    original_confirm = near_duplicates._confirm
    prefix = random_words(rng, 100)
    suffixes = [random_words(rng, 14) for _ in range(2)]
    texts = [prefix + random_words(rng, 11) for _ in range(300)]
    texts += [
        prefix + suffix + random_words(rng, 1)
        for suffix in suffixes
        for _ in range(150)
    ]
    texts = [" ".join(words) for words in rng.sample(texts, len(texts))]

    def confirm_spy(candidates_df, method):
        candidates_df = materialize(candidates_df)
        candidate_counts.append(candidates_df.count())
        return original_confirm(candidates_df, method)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    groups_df = group_near_duplicates(
        make_numbered_documents(spark, texts), BitMinHash(3, 0.85), block_size=20
    )
    assert_rows(groups_df, reference_groups(dict(enumerate(texts)), 3, "0.85"))
    assert sum(candidate_counts) < 5 * len(texts)


def test_threshold_is_inclusive_and_exact():
    words = [f"w{i}" for i in range(20)]
    texts = pa.array([" ".join(words[:count]) for count in (20, 17, 16)])
    assert BitMinHash(1, 0.85).confirmed(texts)[0, 1:].tolist() == [True, False]


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared, jaccard", [(0, 0), (100, 1 / 3), (180, 9 / 11)])
def test_corrected_jaccard_estimate_is_unbiased(bits, shared, jaccard):
    minhash, estimates = BitMinHash(1, bits=bits), []
    for seed in range(60):
        words = [f"{seed}.{i}" for i in range(400)]
        pair = [" ".join(words[:200]), " ".join(words[200 - shared : 400 - shared])]
        signatures = minhash.sketch(pa.array(pair)).field("signature").to_pylist()
        assert len(signatures[0]) == 24 * bits
        estimates.append(minhash.estimates(signatures)[0, 1])
    assert np.mean(estimates) == pytest.approx(jaccard, abs=0.025)
    assert np.std(estimates) < 0.1


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = random_text(1, 200_000)
    short_text = random_text(2, 50)
    rows = [
        (1, long_text),
        (2, f"{long_text} and more"),
        (3, f"{long_text[:100_000]} {random_text(3, 20_000)}"),
    ]
    rows += [(4, short_text)] * 3 + [
        (5, short_text),
        (None, short_text),
        (6, None),
        (6, None),
        (7, ""),
    ]
    rows += [(8, "b text"), (8, "a text"), (9, "b text")]
    docs = with_extra_columns(documents(spark, rows), "kept", "count", "row", "digest")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [
            rows[0],
            rows[2],
            (4, short_text),
            (None, short_text),
            (6, None),
            (7, ""),
            (8, "a text"),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
