import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nutriweave.llm import corpus, packing, token_ids
from nutriweave.llm.packing import (
    Piece,
    assemble_sequences,
    find_best_fill_level,
    fill_windows,
    pack_documents,
)
from nutriweave.llm.queries import packed_pieces
from nutriweave.llm.token_ids import WordEncoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    random_text,
    with_extra_columns,
)
from tests.support.sessions import plan_of

FRAGMENTS = [
    *" \n\t\u00a0\u2003\u3000\x85\x1c.,!'aZé漢😀7",
    "'s",
    "'ll",
    "<|endoftext|>",
    "  ",
]


@pytest.fixture(scope="module")
def path():
    return corpus.get_tokenizer_path(corpus.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(path):
    return WordEncoder(Path(path).read_text())


def reference_token_ids(tokenizer, text, *suffix_ids) -> bytes:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, *suffix_ids], "<u4").tobytes()


def sequence_lengths(pieces) -> list[int]:
    """Return the length of each sequence, asserting its pieces are contiguous and non-empty."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@settings(deadline=None, max_examples=400, database=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_word_encoder_matches_full_text_tokenization(tokenizer, encoder, texts):
    assert encoder.encode(pa.array(texts)) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


@pytest.mark.parametrize("name", [corpus.PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_each_tokenizer_with_cache_disabled(name, monkeypatch):
    monkeypatch.setattr(token_ids, "_REMEMBERED_BYTES", 0)
    tokenizer_json = Path(corpus.get_tokenizer_path(name)).read_text()
    encoder = WordEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for text in EDGE_CASE_TEXTS[1:]:
        assert encoder.encode(pa.array([text])) == [
            reference_token_ids(tokenizer, text)
        ]


def test_best_fill_level_minimises_sum_of_squares():
    rng = np.random.default_rng(1)

    def compute_placement_cost(counts, level, size):
        updated_counts = np.append(counts, 0)
        updated_counts[level] -= 1
        updated_counts[level + size] += 1
        return (updated_counts[1:-1] ** 2).sum()

    for _ in range(500):
        counts, size = np.append(0, rng.integers(0, 4, 11)), rng.integers(1, 13)
        feasible_levels = [
            level for level in range(13 - size) if level == 0 or counts[level]
        ]
        best_level = min(
            feasible_levels,
            key=lambda level: (compute_placement_cost(counts, level, size), -level),
        )
        assert find_best_fill_level(counts, size) == best_level


def test_documents_are_not_split_when_padding_is_allowed():
    sizes = random.Random(1).choices([2, 3], k=3000)
    pieces = [Piece((doc_id,), 0, bytes(4 * size)) for doc_id, size in enumerate(sizes)]
    windows = list(fill_windows(pieces, 9, max_padding=9))
    assert sorted(piece for window in windows for piece in window) == pieces
    assert len(windows) <= sum(sizes) / 9 + 5


def test_open_windows_are_bounded(monkeypatch):
    monkeypatch.setattr(packing, "_MAX_OPEN_WINDOWS", 10)
    infinite_pieces = iter(lambda: Piece((), 0, bytes(4 * 6)), None)
    assert (
        sum(
            piece.length
            for piece in next(fill_windows(infinite_pieces, 10, max_padding=0))
        )
        == 10
    )


def test_packs_sample_losslessly_with_little_padding(
    spark, tokenizer, corpus_dir, sample_documents
):
    packed_df = packed_pieces(spark, corpus_dir)
    pieces = packed_df.collect()
    doc_offsets = Counter()
    ids_by_doc = {
        row["doc_id"]: reference_token_ids(tokenizer, row["text"], 1)
        for row in sample_documents
    }
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_bytes = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_bytes) // 4,
        )
        doc_offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            token_bytes[4 * piece.start : 4 * doc_offsets[piece.doc_id]]
        )
    assert doc_offsets == {
        doc_id: len(token_bytes) // 4 for doc_id, token_bytes in ids_by_doc.items()
    }
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 2048 and sum(lengths) > 0.99 * 2048 * len(lengths)
    assert "Exchange" not in plan_of(packed_df)


def test_round_trips_edge_case_long_and_duplicate_rows(spark, path, tokenizer):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, "again and again")] * 3,
        (None, random_text(1, 30_000)),
    ]
    docs = with_extra_columns(
        documents(spark, rows), "start", "ids", "doc_number", "offset"
    )
    packed_df = pack_documents(docs, path, length=64, end_id=1)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 64, 7).collect()
    }
    reconstructed = defaultdict(bytes)
    for piece in sorted(packed_df.collect(), key=lambda piece: piece.start):
        sequence = sequences[piece.sequence_id]
        assert piece.offset in sequence.offsets
        start = 4 * piece.offset
        stop = 4 * (piece.offset + piece.length)
        reconstructed[piece.doc_id, piece.doc_number] += sequence.ids[start:stop]
    assert Counter(
        (doc_id, ids) for (doc_id, _), ids in reconstructed.items()
    ) == Counter(
        (doc_id, reference_token_ids(tokenizer, text, 1)) for doc_id, text in rows
    )
    for row in sequences.values():
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [7] * (
            64 - row.n_tokens
        )


def test_packing_is_independent_of_row_order_within_partition(spark, path):
    docs = make_numbered_documents(
        spark, [random_text(seed, seed) for seed in range(60)]
    ).coalesce(1)
    baseline_rows, reordered_rows = (
        pack_documents(df, path, 128, 1).collect()
        for df in (docs, docs.repartition(4).coalesce(1))
    )
    assert baseline_rows == reordered_rows


def test_empty_input_returns_no_rows(spark, path):
    assert pack_documents(documents(spark, []), path, 64, 1).collect() == []
