"""Tests for toxicity scoring. The insults and example sentences are synthetic test data."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nutriweave.llm.batches import code_points, lengths_to_offsets
from nutriweave.llm.lexicon import LexiconAutomaton, Term
from nutriweave.llm.queries import toxicity_scores
from nutriweave.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    is_held_out,
    make_numbered_documents,
    random_text,
    with_extra_columns,
    write_documents,
)
from tests.support.tables import make_df, read_table

INSULTS = ["blockhead", "nitwit", "dunce"]
LABELS_SCHEMA = "doc_id long, toxic int"


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def labelled_texts():
    rng = random.Random(1)
    for doc_id in range(400):
        is_toxic = doc_id % 8 == 0
        injected_word = (
            rng.choice(INSULTS) if is_toxic else rng.choice(["dance", "", "", ""])
        )
        yield doc_id, f"{random_text(doc_id, 15)} {injected_word} {random_text(-doc_id - 1000, 15)}", int(
            is_toxic
        )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *labelled_texts(),
        (None, "nobody", 1),
        (500, None, 1),
        (501, "unlabelled", None),
    ]
    rows += [(600 + i, "the lighthouse keeper is a nitwit", 1) for i in range(30)]
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(doc_id, toxic) for doc_id, _, toxic in rows] * 2
    )
    docs = with_extra_columns(
        documents(spark, [row[:2] for row in rows]), "toxic", "word"
    )
    return fit_toxicity_model(docs, labels_df)


def collect_scores(spark, model, *texts):
    return [
        row.score
        for row in score_toxicity(
            make_numbered_documents(spark, texts), model
        ).collect()
    ]


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.builds(Term, st.text("abé", min_size=1), st.booleans(), st.integers(0, 2))
    ),
    st.lists(st.text("abéx", max_size=9)),
)
def test_automaton_matches_closest_term_by_edit_distance(terms, words):
    def distance(term, word):
        lengths = range(len(word) + 1) if term.is_stem else [len(word)]
        return min(edit_distance(term.text, word[:length]) for length in lengths)

    offsets = lengths_to_offsets([len(word) for word in words])
    matches = LexiconAutomaton(terms).match(
        code_points("".join(words)), offsets[:-1], offsets[1:]
    )
    for word, term_index, edits in zip(words, *matches):
        valid_distances = [
            d for term in terms if (d := distance(term, word)) <= term.edits
        ]
        if valid_distances:
            assert (
                edits
                == min(valid_distances)
                == distance(terms[term_index], word)
                <= terms[term_index].edits
            )
        else:
            assert term_index == -1


def test_lexicon_learns_insults_but_not_benign_words_from_duplicate_texts(model):
    assert {entry.name for entry in model.entries if entry.weight} == set(INSULTS)


def test_learns_toxicity_under_extreme_class_imbalance(spark):
    rows = [
        (n, f"{random_text(n, 8)} calm {random_text(-n - 10**6, 8)}", 0)
        for n in range(20, 20_000)
    ]
    rows += [
        (n, f"{random_text(n, 8)} nitwit {random_text(-n - 10**6, 8)}", 1)
        for n in range(20)
    ]
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(doc_id, toxic) for doc_id, _, toxic in rows]
    )
    model = fit_toxicity_model(
        documents(spark, [row[:2] for row in rows]), labels_df, sample_size=200
    )
    toxic_score, benign_score = collect_scores(
        spark, model, "what a nitwit", "stay calm"
    )
    assert toxic_score >= 0.3 and benign_score < 0.02


def test_flags_misspellings_but_not_similar_benign_words(spark, model):
    misspelled = ["what a n1twit", "such a bl*ckhed!", "BLOCKHEADS, all", "a nitwiit"]
    assert min(collect_scores(spark, model, *misspelled)) >= 0.3
    assert max(collect_scores(spark, model, "let us dance", "a block of wood")) < 0.05


def hits(spark, model, *texts):
    return [
        row.hits
        for row in score_toxicity(
            make_numbered_documents(spark, texts), model
        ).collect()
    ]


def test_excluding_similar_benign_word_does_not_suppress_misspellings(spark):
    docs = documents(spark, [(1, "a crash on the road")])
    labels_df = make_df(spark, LABELS_SCHEMA, [(1, 0)])
    model = fit_toxicity_model(docs, labels_df, known_terms=["trash"])
    # The misspellings are synthetic test data.
    benign_hits, (exact_hit,), *fuzzy_hits = hits(
        spark, model, "crash", "trash", "tr@sh", "trassh"
    )
    assert benign_hits == [] and [len(doc_hits) for doc_hits in fuzzy_hits] == [1, 1]
    assert all(
        hit.term == "trash" and 0 < hit.weight < exact_hit.weight
        for (hit,) in fuzzy_hits
    )


def test_matches_short_term_with_masked_or_doubled_letter(spark):
    docs = documents(spark, [(1, "soot on the wall")])
    labels_df = make_df(spark, LABELS_SCHEMA, [(1, 0)])
    model = fit_toxicity_model(docs, labels_df, known_terms=["scum", "sot"])
    obfuscated = ["sc*m", "s@um", "scumm", "scuum"]  # Synthetic test data.
    matches = [
        hit[:3] for doc_hits in hits(spark, model, *obfuscated) for hit in doc_hits
    ]
    assert matches == [(word, "scum", 1) for word in obfuscated]
    assert min(collect_scores(spark, model, *obfuscated)) >= 0.3
    assert not any(hits(spark, model, "scam", "sum", "scrum", "soot"))


def test_quoted_insults_score_lower_than_direct_abuse(spark, model):
    quoted_texts = [
        'The note read "what a nitwit, isn\'t it" and ended.',
        "Der Zettel: „nitwit“.",
        "Never use the word 'dunce' in class.",
        "A witness said someone was called a dunce.",
    ]
    plain_score, targeted_score, between_quotes_score = collect_scores(
        spark,
        model,
        "A dunce.",
        "You are a dunce.",
        'He is "smart", that dunce, and "kind".',
    )
    assert (
        max(collect_scores(spark, model, *quoted_texts))
        < 0.3
        <= plain_score
        == between_quotes_score
        < targeted_score
    )


def test_hit_offset_is_correct_at_end_of_long_text(spark, model):
    texts = ["calm and kind words " * 100_000 + "İ😀 Nitwit", *EDGE_CASE_TEXTS * 2]
    docs = with_extra_columns(
        documents(spark, [(None, text) for text in texts]), "hits", "score"
    )
    long_row, *edge_case_rows = score_toxicity(docs, model).collect()
    assert [hit[:4] for hit in long_row.hits] == [
        ("nitwit", "nitwit", 0, len(long_row.text) - 6)
    ]
    assert long_row.score >= 0.3 and all(
        row.hits == [] and 0 < row.score < 0.05 for row in edge_case_rows
    )


def test_held_out_accuracy_on_sample(spark, samples):
    rows_by_id = collect_by_id(toxicity_scores(spark, str(samples / "sf0.1")))
    labels = [
        row
        for row in read_table(samples / "sf0.1", "labels")
        if is_held_out(row["doc_id"])
    ]
    assert all(rows_by_id[row["doc_id"]].held_out for row in labels)
    y_true = np.array([row["toxic"] for row in labels])
    y_pred = np.array([rows_by_id[row["doc_id"]].predicted for row in labels])
    # 5% of the texts labelled toxic contain no toxic word, which limits recall.
    assert y_pred[y_true == 1].mean() >= 0.95 and y_pred[y_true == 0].mean() < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = list(labelled_texts())
    labels = [(doc_id, toxic * is_held_out(doc_id)) for doc_id, _, toxic in rows]
    make_df(spark, LABELS_SCHEMA, labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    scores_df = toxicity_scores(
        spark, write_documents(tmp_path, [row[:2] for row in rows])
    )
    assert len({row.score for row in scores_df.collect()}) == 1


def test_falls_back_to_known_terms_without_labels(spark):
    empty_df = documents(spark, [])
    model = fit_toxicity_model(
        empty_df, make_df(spark, LABELS_SCHEMA, []), known_terms=["Numbskull"]
    )
    toxic_score, benign_score = collect_scores(
        spark, model, "what a numskull", "what a day"
    )
    assert toxic_score >= 0.3 > benign_score
    assert score_toxicity(empty_df, model).collect() == []
