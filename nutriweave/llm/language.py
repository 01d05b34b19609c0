"""Hierarchical language identification: predict the family, then the language within it.

Features are hashed character n-grams. One-vs-rest linear SVMs select the family. One-vs-one SVMs
then select the language, so each classifier can focus on the few n-grams that distinguish a pair
of related languages.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nutriweave.llm.batches import (
    as_binary,
    classify_code_points,
    code_points,
    concat_lowercase,
    run_starts,
    make_text_udf,
)
from nutriweave.llm.frames import expand_struct
from nutriweave.runtime import collect_bounded

UNDETERMINED = "und"

# ISO 639-1 codes of closely related languages. Any other language is a family of its own.
FAMILIES = (
    ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    ("bs", "cs", "hr", "pl", "sk", "sl"),
    ("be", "bg", "mk", "ru", "sr", "uk"),
    ("et", "fi"),
    ("hi", "mr", "ne"),
    ("id", "ms"),
    ("az", "tr"),
)

_LONGEST_NGRAM = 4
_BUCKET_BITS = 16
_FEATURE = np.dtype([("bucket", "<u2"), ("value", "<f2")])
_SLICE_BYTES = 1 << 18
_EXCERPT_LENGTHS = (12, 16, 24, 32, 48, 96)
_SVM_COST = 2.0
_SVM_EPOCHS = 6
_LOG_ODDS_PER_MARGIN = 5.0

# Identifies a binary classifier as (positive class languages, negative class languages).
ClassifierSpec = tuple[tuple[str, ...], tuple[str, ...]]


class Features(NamedTuple):
    """Sparse feature matrix with one L2-normalised row per text that contains letters."""

    texts: int
    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def of_texts(self, text_mask: np.ndarray) -> Features:
        mask = text_mask.take(self.rows)
        return Features(
            self.texts, self.rows[mask], self.buckets[mask], self.values[mask]
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, weights.take(self.buckets) * self.values, self.texts
        )


@dataclass(frozen=True)
class LanguageModel:
    families: tuple[tuple[str, ...], ...]
    weights: Mapping[ClassifierSpec, np.ndarray]

    def __call__(self, texts: pa.Array) -> pa.Array:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            features = ngram_features(texts)
            has_letters = np.bincount(features.rows, minlength=len(texts)) > 0
            best_family, family_score = self._choose_family(features)
            for family_id, family in enumerate(self.families):
                if (in_family := has_letters & (best_family == family_id)).any():
                    best, score = self._choose_within(
                        family, features.of_texts(in_family)
                    )
                    languages[in_family] = np.array(family, object)[best[in_family]]
                    scores[in_family] = (family_score * score)[in_family]
        columns = [pa.array(languages, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    def _choose_family(self, features: Features) -> tuple[np.ndarray, np.ndarray]:
        specs = _build_family_classifier_specs(self.families)
        margins = np.array([features.margins(self.weights[spec]) for spec in specs])
        return margins.argmax(axis=0), _confidence(margins.max(axis=0) - margins)

    def _choose_within(
        self, family: tuple[str, ...], features: Features
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select a language by one-vs-one voting, breaking ties by the largest minimum margin."""
        margins = np.zeros((len(family), len(family), features.texts))
        for i, j in combinations(range(len(family)), 2):
            margins[i, j] = features.margins(self.weights[(family[i],), (family[j],)])
            margins[j, i] = -margins[i, j]
        best = ((margins > 0).sum(axis=1) + np.tanh(margins.min(axis=1)) / 2).argmax(
            axis=0
        )
        return best, _confidence(margins[best, :, np.arange(features.texts)].T)


def fit_language_model(
    labelled_df: DataFrame,
    texts_per_language: int = 1000,
    max_texts: int = 20_000,
    families: Sequence[Sequence[str]] = FAMILIES,
    max_languages: int = 1000,
) -> LanguageModel:
    """Train a model on at most `texts_per_language` distinct texts for each `lang` label.

    `max_texts` is split evenly across languages, which bounds the size of each classifier's
    training task. Each sampled text is used in full and augmented with short excerpts, so that
    short texts also get clear margins. Rows with no language or no letters are ignored; if no rows
    remain, the model is empty.

    A tag missing from `families`, such as `pt-BR`, is assigned to the family of its primary subtag.
    `max_languages` bounds the model size; exceeding it raises an error instead of dropping languages.
    """
    valid_df = labelled_df.select("lang", "text").filter(
        (F.col("lang") != UNDETERMINED) & _has_letter(F.col("text"))
    )
    counts_df = valid_df.groupBy("lang").agg(F.approx_count_distinct("text"))
    text_counts = dict(collect_bounded(counts_df, max_languages, "languages"))
    if not text_counts:
        return LanguageModel((), {})
    known_families = _group_by_family(sorted(text_counts), families)
    specs = _build_family_classifier_specs(known_families)
    specs += [
        ((pos,), (neg,))
        for family in known_families
        for pos, neg in combinations(family, 2)
    ]
    class_labels = [
        {"machine": classifier_id, "lang": language, "sign": sign}
        for classifier_id, spec in enumerate(specs)
        for sign, languages in zip((1, -1), spec)
        for language in languages
    ]
    weights_df = (
        _sample_training_examples(
            valid_df,
            text_counts,
            min(texts_per_language, ceil(max_texts / len(text_counts))),
        )
        .join(
            F.broadcast(
                valid_df.sparkSession.createDataFrame(
                    pa.Table.from_pylist(class_labels)
                )
            ),
            "lang",
        )
        .groupBy("machine")
        .applyInArrow(_train_svm, "machine long, weights binary")
    )
    return LanguageModel(
        known_families,
        {
            specs[row.machine]: np.frombuffer(row.weights, "<f4")
            for row in weights_df.collect()
        },
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the language of the whole `text`, and `score`, its confidence from 0 to 1.

    Null texts and texts without letters get `und` and 0, as do all texts if the model is empty.
    Predictions depend only on `text`, so duplicate rows get the same result and nulls in other
    columns have no effect. Existing `lang_pred` and `score` columns are replaced. Empty input
    produces empty output.
    """
    return expand_struct(docs, _predict_language(model))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows with a language confidence of at least `min_score`, leaving columns unchanged.

    Texts without letters are always dropped. If the model is empty, all other rows are kept.
    """
    valid_df = docs.filter(_has_letter(F.col("text")))
    return (
        valid_df.filter(_predict_language(model)["score"] >= min_score)
        if model.families
        else valid_df
    )


def ngram_features(texts: pa.Array) -> Features:
    """Return the square root of each hashed n-gram's relative frequency in each text.

    Consecutive non-letters are collapsed into a single space.
    """
    concatenated, offsets = concat_lowercase(texts)
    points = code_points(concatenated)
    is_letter = classify_code_points(np.strings.isalpha, points)
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[offsets[:-1]] = True
    rows = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _BUCKET_BITS, np.diff(offsets)
    )[keep_mask]
    symbols = (points * is_letter)[keep_mask] + 1

    keys = []
    hashes = np.zeros(len(symbols) + 1, np.uint32)
    for shift in range(_LONGEST_NGRAM):
        hashes = ((hashes[:-1] ^ (hashes[:-1] >> 15)) + symbols[shift:]) * np.uint32(
            0x9E3779B1
        )
        is_valid_ngram = rows[shift:] == rows[: len(hashes)] if shift else symbols > 1
        keys.append((rows[shift:] | (hashes >> (32 - _BUCKET_BITS)))[is_valid_ngram])
    keys = np.sort(np.concatenate(keys))
    starts = np.flatnonzero(run_starts(keys))
    counts = np.diff(starts, append=len(keys))
    keys = keys[starts].astype(np.intp)
    rows = keys >> _BUCKET_BITS
    buckets = keys & ((1 << _BUCKET_BITS) - 1)
    return Features(
        len(texts), rows, buckets, np.sqrt(counts / np.bincount(rows, counts)[rows])
    )


def _predict_language(model: LanguageModel) -> Column:
    return make_text_udf(model, "lang_pred string, score double", _SLICE_BYTES)("text")


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _confidence(margins: np.ndarray) -> np.ndarray:
    """Return the predicted class's softmax probability.

    `margins` holds its margin over every class, including itself.
    """
    return 1 / np.exp(-_LOG_ODDS_PER_MARGIN * margins).sum(axis=0)


def _group_by_family(
    languages: Sequence[str], families: Sequence[Sequence[str]]
) -> tuple[tuple[str, ...], ...]:
    family_ids = {
        language: index for index, family in enumerate(families) for language in family
    }
    groups = defaultdict(list)
    for language in languages:
        tag = (
            language
            if language in family_ids
            else re.split("[-_]", language.lower())[0]
        )
        groups[family_ids.get(tag, tag)].append(language)
    return tuple(map(tuple, groups.values()))


def _build_family_classifier_specs(
    families: Sequence[tuple[str, ...]],
) -> list[ClassifierSpec]:
    return [
        (
            family,
            tuple(
                language for other in families if other != family for language in other
            ),
        )
        for family in families
    ]


def _sample_training_examples(
    valid_df: DataFrame, texts: Mapping[str, int], texts_per_language: int
) -> DataFrame:
    """Return packed features for each language's lowest-hash texts and their excerpts.

    `texts` maps each language to its distinct text count. The count sets a hash threshold that
    prefilters rows to keep the shuffle small.
    """
    fractions = [1.5 * texts_per_language / count for count in texts.values()]
    fraction = F.map_from_arrays(F.lit(list(texts)), F.lit(fractions))[F.col("lang")]
    sample_hash = F.xxhash64("text") / 2.0**64 + 0.5
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(sample_hash))
    sample_df = (
        valid_df.filter(sample_hash < fraction).distinct().withColumn("place", rank)
    )

    def extract_excerpt(length: int) -> Column:
        max_start = F.greatest(F.length("text") - length, F.lit(1))
        start = F.pmod(F.hash("text", F.lit(length)), max_start) + 1
        return F.regexp_replace(
            F.substr("text", start, F.lit(length)), r"^\S*\s|\s\S*$", ""
        )

    variants = F.explode(
        F.array("text", *map(extract_excerpt, _EXCERPT_LENGTHS))
    ).alias("text")
    packed = make_text_udf(_extract_packed_features, "binary", _SLICE_BYTES)("text")
    return (
        sample_df.filter(F.col("place") <= texts_per_language)
        .select("lang", variants)
        .select("lang", packed.alias("features"))
    )


def _extract_packed_features(texts: pa.Array) -> pa.Array:
    features = ngram_features(texts)
    packed = np.empty(len(features.rows), _FEATURE)
    packed["bucket"], packed["value"] = features.buckets, features.values
    return as_binary(
        packed.view("<u4"), np.searchsorted(features.rows, np.arange(len(texts) + 1))
    )


def _train_svm(examples: pa.Table) -> pa.Table:
    """Minimise the squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    order = pc.sort_indices(
        examples, [("features", "ascending"), ("sign", "ascending")]
    ).to_numpy()
    features = [
        np.frombuffer(packed.as_buffer(), _FEATURE) for packed in examples["features"]
    ]
    labels = examples["sign"].to_pylist()
    ridge = 1 / (2 * _SVM_COST)
    weights = np.zeros(1 << _BUCKET_BITS)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(_SVM_EPOCHS):
        for row in rng.permutation(order):
            vector = features[row]
            buckets = vector["bucket"].astype(np.intp)
            values = vector["value"].astype(float) * labels[row]
            gradient = weights[buckets] @ values - 1 + ridge * duals[row]
            if step := max(-gradient / (1 + ridge), -duals[row]):
                duals[row] += step
                weights[buckets] += step * values
    return pa.table(
        {
            "machine": examples["machine"][:1],
            "weights": [weights.astype("<f4").tobytes()],
        }
    )
