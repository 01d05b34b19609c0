"""Score text toxicity with a learned lexicon, accounting for misspellings and quotations."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from nutriweave.llm.batches import (
    classify_code_points,
    code_points,
    concat_lowercase,
    make_text_udf,
)
from nutriweave.llm.lexicon import LexiconAutomaton, Term
from nutriweave.runtime import delete_materialized, materialize, materialize_and_measure

# Characters that can mask a letter inside a word.
_MASK_CHARS = "@$*"
_WORD_PATTERN = rf"[\p{{L}}\p{{N}}]++(?:[{_MASK_CHARS}][\p{{L}}\p{{N}}]++)*+"

_TOXIC_SAMPLE_FRACTION = 1 / 8
_STEM_LENGTHS = range(5, 9)
_MIN_TOXIC_TEXTS = 3
_MIN_LIFT = 12
_MISSPELLING_DISCOUNT = 0.8

# Context cues for a hit: enclosing quotation marks, and nearby reported-speech or second-person
# words. Each cue multiplies the hit's weight by its factor.
_WINDOW_CHARACTERS = 100
_CUE_CHARACTERS = 30
_OPENING_QUOTE_PATTERN = re.compile(
    r"""(?<![\w.,!?])(?:["'“„‘](?!\s)|«)(?:[^"'“”„‘’«»\n]|\b['’]\b)*\Z"""
)
_CLOSING_QUOTE_PATTERN = re.compile(r"""[^"“”„«»\n]*?(?:(?<!\s)["'”“’](?!\w)|»)""")
_REPORTED_SPEECH_PATTERN = re.compile(
    r"\b(?:said|says|wrote|called|calling|quoted?|word|term|insult|slur|reported"
    r"|sagte|nannte|wort|mot|traité|dijo|llamó|palabra)\b"
)
_SECOND_PERSON_PATTERN = re.compile(
    r"\b(?:you|your|yourself|bist|dich|dir|toi|vous|eres|tú|usted)\b"
)
_QUOTED, _REPORTED, _ADDRESSED = 0.15, 0.4, 1.5

_HIT_TYPE = pa.struct(
    {
        "word": pa.string(),
        "term": pa.string(),
        "distance": pa.int32(),
        "start": pa.int32(),
        "context": pa.float64(),
        "weight": pa.float64(),
    }
)


class LexiconEntry(NamedTuple):
    """A lexicon term with its exact-match and fuzzy-match weights."""

    term: Term
    weight: float
    near_weight: float
    disguises: tuple[str, ...] = ()

    @classmethod
    def of(cls, text: str, weight: float, is_stem: bool = False) -> LexiconEntry:
        """Create an entry whose maximum edit distance depends on the term's length.

        One edit is allowed from five letters and two from nine; stems need two more letters.
        Shorter terms are one edit away from many ordinary words, so the only variants they match
        are their obfuscated spellings.
        """
        effective_length = len(text) - 2 * is_stem
        term = Term(
            text, is_stem, edits=(effective_length >= 5) + (effective_length >= 9)
        )
        obfuscations = () if term.edits else _generate_obfuscations(text)
        return cls(term, weight, weight * _MISSPELLING_DISCOUNT, obfuscations)

    @property
    def name(self) -> str:
        return self.term.text + "-" * self.term.is_stem


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic toxicity model with log odds `intercept + slope * log(1 + total hit weight)`."""

    entries: Sequence[LexiconEntry]
    intercept: float = -4.0
    slope: float = 7.0

    @cached_property
    def _automaton(self) -> LexiconAutomaton:
        obfuscations = [entry.disguises for entry in self.entries]
        return LexiconAutomaton([entry.term for entry in self.entries], obfuscations)

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the lexicon hits in each text."""
        batch_text, offsets = concat_lowercase(texts)
        points = code_points(batch_text)
        starts, ends = _word_bounds(points)
        term_ids, distances = self._automaton.match(points, starts, ends)
        matches = [
            column[term_ids >= 0] for column in (starts, ends, term_ids, distances)
        ]
        rows = np.searchsorted(offsets, matches[0]) - 1
        hits = [[] for _ in range(len(texts))]
        for row, start, end, term_id, distance in np.column_stack(
            [rows, *matches]
        ).tolist():
            entry = self.entries[term_id]
            text_start = offsets[row]
            text_end = offsets[row + 1]
            if weight := entry.near_weight if distance else entry.weight:
                context = context_factor(
                    batch_text[max(start - _WINDOW_CHARACTERS, text_start) : start],
                    batch_text[end : min(end + _WINDOW_CHARACTERS, text_end)],
                )
                word = batch_text[start:end]
                position = start - text_start - 1
                hits[row].append(
                    (word, entry.name, distance, position, context, weight * context)
                )
        return pa.array(hits, pa.list_(_HIT_TYPE))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 12_000,
    known_terms: Iterable[str] = (),
) -> ToxicityModel:
    """Fit a model on at most `sample_size` documents that `labels` marks as `toxic` 0 or 1.

    The lexicon contains `known_terms` plus every word and stem that is far more common in the
    sample's toxic texts, so model size is bounded by the sample. Rows with a null id, label or text
    are ignored. An id with conflicting labels counts as toxic, and an id with several texts uses
    the minimum. Without both toxic and clean examples, the model contains only the known terms.
    """
    sample = materialize(_sample_training_data(docs, labels, sample_size))
    entries = [*_learn_entries(sample)]
    entries += [LexiconEntry.of(term.lower(), weight=1.0) for term in known_terms]
    entries = list({entry.name: entry for entry in entries}.values())
    model = _calibrate_model(
        ToxicityModel(_validate_misspellings(entries, sample)), sample.where("is_blind")
    )
    delete_materialized(sample)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 and the `hits` in the full `text` that explain it.

    Each hit holds the `word`, the lexicon `term`, their edit `distance`, the word's `start` in code
    points, the `context` factor and the resulting `weight`. Null or empty text gets no hits and the
    minimum score, and length alone never lowers a score. Only the text is used, so duplicate rows
    score the same. Empty input gives empty output; existing `score` and `hits` are overwritten.
    """
    hits = make_text_udf(model, from_arrow_type(pa.list_(_HIT_TYPE)))("text")
    log_odds = model.intercept + model.slope * _log_hit_weight()
    return docs.withColumn("hits", hits).withColumn("score", 1 / (1 + F.exp(-log_odds)))


def context_factor(before: str, after: str) -> float:
    """Return a hit's weight multiplier, given the lowercase text before and after it.

    Quotation and reported speech lower the weight; direct address raises it.
    """
    cue_text = f"{before[-_CUE_CHARACTERS:]} {after[:_CUE_CHARACTERS]}"
    reported_factor = _REPORTED if _REPORTED_SPEECH_PATTERN.search(cue_text) else 1.0
    if _CLOSING_QUOTE_PATTERN.match(after) and _OPENING_QUOTE_PATTERN.search(before):
        return _QUOTED * reported_factor
    return reported_factor * (
        _ADDRESSED if _SECOND_PERSON_PATTERN.search(cue_text) else 1.0
    )


def _generate_obfuscations(text: str) -> tuple[str, ...]:
    """Return all spellings of `text` with one letter masked or doubled."""
    spellings = {
        text[:i] + replacement + text[i + 1 :]
        for i, letter in enumerate(text)
        for replacement in (*_MASK_CHARS, 2 * letter)
    }
    return tuple(sorted(spellings))


def _log_hit_weight() -> Column:
    return F.log1p(
        F.aggregate("hits.weight", F.lit(0.0), lambda total, weight: total + weight)
    )


def _word_bounds(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end offsets of `_WORD_PATTERN` matches in text with a space at each end."""
    in_word = classify_code_points(np.strings.isalnum, points)
    is_mask_char = np.isin(points[1:-1], code_points(_MASK_CHARS), kind="sort")
    in_word[1:-1] |= is_mask_char & in_word[:-2] & in_word[2:]
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    return boundaries[::2], boundaries[1::2]


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample the labelled texts with the smallest id hashes, reserving a quota for toxic texts.

    Oversampling gives the lexicon enough examples even when toxicity is rare. `is_blind` marks the
    texts sampled independently of their labels, which reflect the true base rate.
    """
    doc_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))

    def sample_by_hash(df: DataFrame, num_rows: int, is_blind: bool) -> DataFrame:
        sampled_df = df.orderBy(F.xxhash64("doc_id")).limit(num_rows)
        return sampled_df.withColumn("is_blind", F.lit(is_blind))

    toxic_quota = int(sample_size * _TOXIC_SAMPLE_FRACTION)
    sampled_labels = sample_by_hash(
        doc_labels, sample_size - toxic_quota, is_blind=True
    ).union(sample_by_hash(doc_labels.where("toxic"), toxic_quota, is_blind=False))
    texts = (
        docs.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    return texts.groupBy("doc_id", "toxic").agg(
        F.min("text").alias("text"), F.max("is_blind").alias("is_blind")
    )


def _count_word_contexts(sample: DataFrame) -> DataFrame:
    """Count each word's distinct contexts in toxic and in clean texts.

    Duplicates, near-duplicates and shared passages repeat the same contexts, so they count once.
    `texts` is a 64-bit bitmap of hashed toxic document ids, enough to tell one text from several.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
    prev_word, next_word = (F.get("words", F.col("pos") + offset) for offset in (-1, 1))
    return (
        sample.select("doc_id", "toxic", words.alias("words"))
        .select("*", F.posexplode_outer("words").alias("pos", "word"))
        .groupBy("word", "toxic", F.hash(prev_word, next_word))
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("word")
        .agg(
            F.count_if("toxic").alias("toxic"),
            F.count_if(~F.col("toxic")).alias("clean"),
            F.bit_or(F.expr("IF(toxic, shiftleft(1L, hash(doc_id)), 0)")).alias(
                "texts"
            ),
        )
    )


def _learn_entries(sample: DataFrame) -> Iterator[LexiconEntry]:
    counts_df, totals = materialize_and_measure(
        _count_word_contexts(sample),
        toxic=F.sum("toxic"),
        clean=F.sum("clean"),
        words=F.count("*"),
    )
    candidates = (
        _find_candidate_terms(counts_df, totals).collect()
        if totals["toxic"] and totals["clean"]
        else []
    )
    delete_materialized(counts_df)
    return _select_significant_terms(candidates, totals) if candidates else iter(())


def _find_candidate_terms(counts_df: DataFrame, totals: dict[str, int]) -> DataFrame:
    """Return the words and stems that meet the minimum toxic document count and lift."""
    stems = [
        F.when(F.length("word") >= n, F.left("word", F.lit(n))) for n in _STEM_LENGTHS
    ]
    lift = F.col("toxic") / totals["toxic"] / ((F.col("clean") + 0.5) / totals["clean"])
    return (
        counts_df.select(
            "*", F.posexplode(F.array("word", *stems)).alias("form", "text")
        )
        .where(F.isnotnull("text"))
        .groupBy("text", (F.col("form") > 0).alias("is_stem"))
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            F.bit_or("texts"),
        )
        .toDF("text", "is_stem", "toxic", "clean", "texts")
        .where((F.bit_count("texts") >= _MIN_TOXIC_TEXTS) & (lift >= _MIN_LIFT))
    )


def _select_significant_terms(
    candidates: list[Row], totals: dict[str, int]
) -> Iterator[LexiconEntry]:
    """Yield the candidates that pass a likelihood-ratio test corrected for vocabulary size.

    Words are tested first, then stems from longest to shortest on the occurrences that no accepted
    entry covers. A stem is therefore accepted only if it pools forms too rare to qualify alone.
    """
    base_rate = totals["toxic"] / (totals["toxic"] + totals["clean"])
    covered_toxic = Counter()
    covered_clean = Counter()
    ranked = sorted(
        candidates, key=lambda row: (row.is_stem, -len(row.text), -row.toxic, row.text)
    )
    for row in ranked:
        toxic = row.toxic - covered_toxic[row.text] * row.is_stem
        clean = row.clean - covered_clean[row.text] * row.is_stem
        if toxic / totals["toxic"] < _MIN_LIFT * (clean + 0.5) / totals["clean"]:
            continue
        toxic_rate = toxic / (toxic + clean + 0.5)
        log_ratio = toxic * log(toxic_rate / base_rate) + clean * log(
            (1 - toxic_rate) / (1 - base_rate)
        )
        if log_ratio >= log(totals["words"]):
            for stem in {row.text[:length] for length in _STEM_LENGTHS}:
                covered_toxic[stem] += toxic
                covered_clean[stem] += clean
            yield LexiconEntry.of(row.text, toxic_rate, row.is_stem)


def _validate_misspellings(
    entries: list[LexiconEntry], sample: DataFrame
) -> list[LexiconEntry]:
    """Distinguish misspellings of a term from ordinary words within its edit distance.

    A fuzzy match found mostly in clean texts becomes a zero-weight entry, which suppresses it.
    Fuzzy matches seen only once serve as a proxy for unseen ones: their smoothed toxic rate scales
    the term's `near_weight`, which stays above zero.
    """
    fuzzy_matches = materialize(
        score_toxicity(sample, ToxicityModel(entries))
        .select("toxic", F.inline_outer("hits"))
        .where("distance > 0")
        .groupBy("term", "word")
        .agg(F.count_if("toxic").alias("toxic"), F.count("*").alias("uses"))
    )
    toxic_rate = (F.sum("toxic") + 1) / (F.count("*") + 1)
    rate_by_term = dict(
        fuzzy_matches.where("uses = 1").groupBy("term").agg(toxic_rate).collect()
    )
    allowlist = sorted(fuzzy_matches.where("2 * toxic < uses").select("word").collect())
    delete_materialized(fuzzy_matches)

    def reweight(entry: LexiconEntry) -> LexiconEntry:
        return entry._replace(
            near_weight=entry.near_weight * rate_by_term.get(entry.name, 1.0)
        )

    return [
        *map(reweight, entries),
        *(LexiconEntry(Term(row.word, False, 0), 0.0, 0.0) for row in allowlist),
    ]


def _calibrate_model(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Fit the intercept and slope by grid search, using the current values as a prior."""
    histogram = (
        score_toxicity(sample, model)
        .groupBy("toxic", F.round(_log_hit_weight(), 1))
        .count()
    )
    intercepts, slopes = np.meshgrid(np.arange(-100, -9) / 10, np.arange(10, 201) / 10)
    losses = ((intercepts - model.intercept) ** 2 + (slopes - model.slope) ** 2) / 2
    for toxic, log_weight, count in sorted(histogram.collect()):
        log_odds = intercepts + slopes * log_weight
        losses += count * np.logaddexp(0, -log_odds if toxic else log_odds)
    best = losses.argmin()
    return replace(
        model, intercept=float(intercepts.flat[best]), slope=float(slopes.flat[best])
    )
