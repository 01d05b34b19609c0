from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from nutriweave.llm import corpus
from nutriweave.runtime import materialize
from tests.llm.support import random_text, with_extra_columns, write_documents

SHARED = random_text(1, 200)
LONG = random_text(2, 40_000)
# The password below is a dummy test value.
ROWS = [
    (1, SHARED, "en", "a"),
    (2, f"{SHARED} appendix", "en", "b"),
    (3, f"{random_text(3, 50)} password=hunter22 {random_text(4, 50)}", None, "b"),
    (4, "12345 !!!", "en", "b"),
    (5, None, "en", "b"),
    (6, "", None, None),
    *[(7, random_text(5, 30), "en", None)] * 2,
    (None, random_text(6, 30), "en", "b"),
    (8, LONG, "en", "c"),
]


def test_stages_handle_edge_case_rows_and_preserve_columns(spark, tmp_path):
    data_dir = write_documents(tmp_path, ROWS)
    docs = corpus.read(spark, data_dir, "documents")
    docs = with_extra_columns(
        docs, "score", "kept", "secrets", "size", "repeats", "row", "ids"
    )
    input_columns, rows_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        rows_by_stage[name] = docs.collect()
        assert docs.columns == input_columns
        assert {value for row in rows_by_stage[name] for value in row[5:]} == {"extra"}

    def count_doc_ids(stage_name):
        return Counter(row.doc_id for row in rows_by_stage[stage_name])

    assert count_doc_ids("language_id") == Counter([1, 2, 3, 7, 7, None, 8])
    assert (
        count_doc_ids("near_dedup")
        == count_doc_ids("secret_scan")
        == Counter([1, 3, 7, None, 8])
    )
    assert count_doc_ids("source_mixing") == {1: 3, 3: 3, 7: 3, None: 3, 8: 1}
    (redacted_row,) = set(rows_by_stage["secret_scan"]) - set(
        rows_by_stage["near_dedup"]
    )
    assert redacted_row.text == ROWS[2][1].replace("hunter22", "[REDACTED]")
    assert redacted_row.n_chars == len(redacted_row.text)
    assert corpus_pipeline.pack(spark, docs, data_dir).filter("start = 0").count() == 13


@pytest.mark.parametrize(
    "name, expected",
    [
        ("near_dedup", [1, 3, 4, 5, 6, 7, None, 8]),
        ("secret_scan", [row[0] for row in ROWS]),
        ("source_mixing", [1, 2, 3, 4, 7, 7, None] * 3 + [8]),
        ("packing", [row[0] for row in ROWS]),
    ],
)
def test_downstream_stages_accept_raw_input(spark, tmp_path, name, expected):
    data_dir = write_documents(tmp_path, ROWS)
    docs = with_extra_columns(
        corpus.read(spark, data_dir, "documents"), "row", "plan", "count"
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    if name == "packing":
        result = result.filter("start = 0")
    assert Counter(row.doc_id for row in result.collect()) == Counter(expected)


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_packed_token_ids_decode_to_source_mixing_output(spark, tmp_path, rows):
    segments = corpus_pipeline.run(spark, write_documents(tmp_path, rows)).collect()
    tokenizer = Tokenizer.from_file(corpus.get_tokenizer_path(corpus.PACKING_TOKENIZER))
    token_ids_by_doc = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.start):
        token_ids_by_doc[segment.doc_number] += np.frombuffer(
            segment.ids, "<u4"
        ).tolist()
    expected_counts = {1: 3, 3: 3, 7: 3, None: 3, 8: 1}
    assert Counter(
        tokenizer.decode(token_ids[:-1]) for token_ids in token_ids_by_doc.values()
    ) == {
        text.replace("hunter22", "[REDACTED]"): expected_counts[doc_id]
        for doc_id, text, _, _ in rows
        if doc_id in expected_counts
    }
