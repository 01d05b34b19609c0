import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nutriweave.llm import corpus
from nutriweave.llm.queries import token_counts
from nutriweave.llm.token_counts import TokenCounter, count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    with_extra_columns,
)


@pytest.fixture(scope="module")
def model_path():
    return corpus.get_tokenizer_path(corpus.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def counter(model_path):
    return TokenCounter.load(model_path)


def reference_token_count(counter, text):
    return len(counter.model.encode(text or ""))


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.text() | st.text(" ▁\n\raeinst=-.é漢", max_size=400), min_size=1))
def test_counts_match_reference_tokenizer(counter, texts):
    assert counter(pa.array(texts)).to_pylist() == [
        reference_token_count(counter, text) for text in texts
    ]


def test_report_matches_reference_tokenizer(
    spark, counter, corpus_dir, sample_documents
):
    rows_by_id = collect_by_id(token_counts(spark, corpus_dir))
    for row in sample_documents:
        num_tokens = reference_token_count(counter, row["text"])
        assert rows_by_id[row["doc_id"]][1:] == (
            len(row["text"].encode()),
            num_tokens,
            num_tokens > 4096,
        )


def test_handles_edge_case_long_and_duplicate_texts(spark, counter, model_path):
    long_word = "".join(random.Random(1).choices("etaoinshr", k=50_000))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        long_word,
        "a" * 30_000,
        " " * 5001 + "x",
        random_text(1, 400_000),
    ]
    docs = with_extra_columns(
        documents(spark, [(None, text) for text in texts]), "n_tokens"
    )
    counts = [row.n_tokens for row in count_tokens(docs, model_path).collect()]
    assert counts == [reference_token_count(counter, text) for text in texts]


def test_empty_input_returns_no_rows(spark, model_path):
    assert count_tokens(documents(spark, []), model_path).collect() == []
