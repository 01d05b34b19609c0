import random

import numpy as np
import pyarrow as pa
import pytest

from nutriweave.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
    ngram_features,
)
from nutriweave.llm.queries import document_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    is_held_out,
    make_numbered_documents,
    with_extra_columns,
    write_documents,
)

# Synthetic languages. The three dialects differ in a single syllable.
SYLLABLES = {
    "north": ["ka", "lo", "mi", "tu", "ren"],
    "south": ["ka", "lo", "mi", "tu", "rin"],
    "coast": ["ka", "lo", "mi", "tu", "ron"],
    "far": ["жу", "ды", "ше", "вя"],
}
DIALECTS = ("coast", "north", "south")


def generate_text(language, num_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


def generate_language_rows(first_id=0):
    languages = enumerate([*SYLLABLES] * 50, first_id)
    return [
        (doc_id, generate_text(language, 25, doc_id), language)
        for doc_id, language in languages
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, None, "north"),
        (1, "123", "digits"),
        (2, generate_text("far", 5), None),
    ]
    rows = (
        generate_language_rows()
        + edge_case_rows
        + [(3, generate_text("south", 30), "south")] * 300
    )
    return fit_language_model(
        documents(spark, rows), texts_per_language=40, families=[DIALECTS]
    )


def test_trains_pairwise_classifiers_within_language_families(model):
    assert model.families == (DIALECTS, ("far",))
    assert {
        classifier for classifier in model.weights if "far" not in sum(classifier, ())
    } == {
        (("coast",), ("north",)),
        (("coast",), ("south",)),
        (("north",), ("south",)),
    }


def test_regional_tags_map_to_base_language_family(spark):
    tags = {"north": "pt-BR", "south": "ES", "coast": "zh-Hans", "far": "zh_Hant"}
    docs = documents(
        spark,
        [(n, text, tags[language]) for n, text, language in generate_language_rows()],
    )
    assert fit_language_model(docs).families == (
        ("ES", "pt-BR"),
        ("zh-Hans", "zh_Hant"),
    )
    with pytest.raises(ValueError, match="more than 3 languages"):
        fit_language_model(docs, max_languages=3)


def test_distinguishes_closely_related_languages(spark, model):
    rows = identify_languages(
        documents(spark, generate_language_rows(first_id=1000)), model
    ).collect()
    assert all(row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in rows)


def test_held_out_accuracy_on_sample(spark, corpus_dir, sample_documents):
    predictions = collect_by_id(document_languages(spark, corpus_dir))
    assert all(row.held_out == is_held_out(row.doc_id) for row in predictions.values())
    held_out = [row for row in sample_documents if is_held_out(row["doc_id"])]
    assert (
        np.mean(
            [predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out]
        )
        > 0.99
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, text, "leak" if is_held_out(n) else lang)
        for n, text, lang in generate_language_rows()
    ]
    predictions = document_languages(spark, write_documents(tmp_path, rows)).collect()
    assert {row.lang_pred for row in predictions} == set(SYLLABLES)


def test_ngram_features_are_independent_of_batching():
    texts = EDGE_CASE_TEXTS[1:]
    batch_features = ngram_features(pa.array(texts))
    for index, text in enumerate(texts):
        single_features = ngram_features(pa.array([text]))
        row_mask = batch_features.rows == index
        assert (
            batch_features.buckets[row_mask].tolist()
            == single_features.buckets.tolist()
        )
        assert (
            batch_features.values[row_mask].tolist() == single_features.values.tolist()
        )


def test_handles_edge_case_long_and_duplicate_texts(spark, model):
    long_text = f"{generate_text('north', 2000)} {generate_text('far', 100_000)}"
    docs = documents(
        spark,
        [(None, text) for text in [long_text, "12 + 3 = 15 😀", *EDGE_CASE_TEXTS * 2]],
    )
    rows = identify_languages(
        with_extra_columns(docs, "score", "fields"), model
    ).collect()
    assert rows[0].lang_pred == "far" and rows[0].fields == "extra"
    assert rows[2 : 2 + len(EDGE_CASE_TEXTS)] == rows[2 + len(EDGE_CASE_TEXTS) :]
    for row in rows:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (row.lang_pred in SYLLABLES) if has_letter else (row.lang_pred == "und")
        assert 0 <= row.score <= has_letter


def test_filter_keeps_only_known_languages(spark, model):
    docs = make_numbered_documents(
        spark, [generate_text("north", 20), "完全に別の文字", "1234", "", None]
    )
    assert filter_by_language_score(docs, model).collect() == docs.take(1)


def test_handles_single_language_and_empty_training_sets(spark):
    docs = make_numbered_documents(spark, ["some words", "42"])
    empty_df = documents(spark, [])
    empty_model = fit_language_model(empty_df)
    english_model = fit_language_model(documents(spark, [(1, "one", "en")]))
    assert [
        row.lang_pred for row in identify_languages(docs, english_model).collect()
    ] == ["en", "und"]
    assert [
        row.lang_pred for row in identify_languages(docs, empty_model).collect()
    ] == ["und"] * 2
    assert filter_by_language_score(docs, empty_model).collect() == docs.take(1)
    assert identify_languages(empty_df, english_model).collect() == []
