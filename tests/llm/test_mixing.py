import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from nutriweave.llm import frames
from nutriweave.llm.mixing import mix_sources, repeat_documents, water_fill
from nutriweave.llm.queries import source_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_extra_columns,
    write_documents,
)
from tests.support.sessions import configured, plan_of
from tests.support.tables import make_df


def make_weights_df(spark, *rows):
    return make_df(spark, "source string, weight double", rows)


def reference_targets(sizes, weights, budget, max_epochs):
    targets, uncapped = {}, set(sizes)
    while uncapped:
        per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        capped = {
            source
            for source in uncapped
            if weights[source] * per_weight > max_epochs * sizes[source]
        }
        if not capped:
            return targets | {
                source: weights[source] * per_weight for source in uncapped
            }
        targets |= {source: max_epochs * sizes[source] for source in capped}
        uncapped -= capped
    return targets


@pytest.mark.parametrize("budget", [100, 11_000, 25_000, 10**6])
def test_water_fill_redistributes_budget_from_capped_sources(spark, budget):
    sizes = {"a": 10, "b": 100, "c": 1200, "d": 10_000, "e": 0}
    weights = {"a": 5.0, "b": 3.0, "c": 2.0, "d": 1.0, "e": 4.0}
    rows = [(source, size, weights[source]) for source, size in sizes.items()]
    sources_df = make_df(spark, "source string, source_size long, weight double", rows)
    targets = {
        row.source: row.target for row in water_fill(sources_df, budget, 3).collect()
    }
    assert targets == pytest.approx(reference_targets(sizes, weights, budget, 3))


def test_sampled_size_is_within_half_a_document_of_target(spark, tmp_path):
    rng = random.Random(1)
    sources = ["hot"] * 3000 + ["B", "", "é", None] * 150 + ["😀", "\uffff", "tiny"] * 4
    rows = [
        (n, "word " * rng.randint(1, 60), "en", source)
        for n, source in enumerate(sources)
    ]
    rows += [(10_000 + n, text, None, "B") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows.append((20_000, None, None, "wordless"))
    mixed_df = source_mix(spark, write_documents(tmp_path, rows))
    rows_by_id = collect_by_id(mixed_df)
    sizes = Counter()
    sampled_sizes = Counter()
    for doc_id, text, _, source in rows:
        assert rows_by_id[doc_id].size == len(
            re.findall(r"[^\x20\x09-\x0D]+", text or "")
        )
        assert (
            rows_by_id[doc_id].taken
            == rows_by_id[doc_id].size * rows_by_id[doc_id].repeats
        )
        sizes[source] += rows_by_id[doc_id].size
        sampled_sizes[source] += rows_by_id[doc_id].taken
    sorted_sources = [*sorted(set(sizes) - {None}), None]
    targets = reference_targets(
        sizes, {s: n % 3 + 1 for n, s in enumerate(sorted_sources)}, sizes.total(), 3
    )
    repeats = defaultdict(set)
    for doc_id, _, _, source in rows:
        assert rows_by_id[doc_id].source_size == sizes[source]
        assert rows_by_id[doc_id].target == pytest.approx(targets[source])
        assert abs(sampled_sizes[source] - targets[source]) <= 30.5
        if rows_by_id[doc_id].size:
            repeats[source].add(rows_by_id[doc_id].repeats)
    assert repeats["tiny"] == {3}
    assert all(
        max(counts) - min(counts) <= 1 and max(counts) <= 3
        for counts in repeats.values()
    )
    assert not re.search("Python|Exchange hashpartitioning", plan_of(mixed_df))


def test_replaces_long_document_at_cutoff_with_shorter_ones(spark):
    rng = random.Random(2)
    sizes = [(source, rng.randint(1, 40)) for source in "abcdefgh" for _ in range(200)]
    sizes += [(source, 1500) for source in "abcdefgh" for _ in range(3)]
    docs = documents(
        spark,
        [(n, "w " * size, "en", source) for n, (source, size) in enumerate(sizes)],
    )
    weights_df = make_weights_df(spark, *[(source, 1.0) for source in "abcdefgh"])

    def compute_relative_errors(**options):
        mixed_df = mix_sources(docs, weights_df, budget_share=0.25, **options)
        relative_error = F.expr("abs(sum(size * repeats) / max(target) - 1)")
        return dict(mixed_df.groupBy("source").agg(relative_error).collect())

    initial_errors = compute_relative_errors(tolerance=1)
    refined_errors = compute_relative_errors()
    assert max(initial_errors.values()) > 0.1 and max(refined_errors.values()) < 0.005
    assert all(
        refined_errors[source] <= error for source, error in initial_errors.items()
    )


def test_keeps_long_document_when_too_few_shorter_ones_remain(spark):
    docs = documents(spark, [(1, "w " * 1000, "en", "a"), (2, "short one", "en", "a")])
    mixed_df = mix_sources(docs, make_weights_df(spark, ("a", 1.0)), budget_share=0.9)
    assert collect_by_id(mixed_df)[1].repeats == 1


def test_sampling_depends_on_seed_but_not_query_plan(spark, monkeypatch):
    docs = documents(spark, [(n, f"text {n}", "en", "a") for n in range(200)])

    def collect_sampled_ids(df, seed=0):
        mixed_df = mix_sources(
            df, make_weights_df(spark, ("a", 1.0)), budget_share=0.5, seed=seed
        )
        return {row.doc_id for row in repeat_documents(mixed_df).collect()}

    baseline_ids = collect_sampled_ids(docs)
    assert len(baseline_ids) == 100 and baseline_ids != collect_sampled_ids(
        docs, seed=1
    )
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_sampled_ids(docs.repartition(3)) == baseline_ids


def test_handles_edge_case_rows_weights_and_columns(spark):
    rows = [(1, "w " * 300_000, None, "long"), *[(None, "one two", None, None)] * 2]
    rows += [
        (3, "not listed", None, "other"),
        (4, None, None, "long"),
        (5, "x", None, "nan"),
    ]
    docs = with_extra_columns(
        documents(spark, rows), "key", "plan", "size", "weight", "repeats"
    )
    weights_df = make_weights_df(
        spark,
        ("long", 1.0),
        ("long", 1.0),
        (None, 1.0),
        ("absent", 9.0),
        ("nan", float("nan")),
    )
    repeated_rows = repeat_documents(mix_sources(docs, weights_df)).collect()
    assert Counter(row.doc_id for row in repeated_rows) == {1: 1, None: 6}
    assert {
        row[name] for row in repeated_rows for name in ("key", "plan", "weight")
    } == {"extra"}


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert source_mix(spark, write_documents(tmp_path, [])).collect() == []
