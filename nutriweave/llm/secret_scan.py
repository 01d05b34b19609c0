"""Detect and redact secrets using regex patterns and the entropy of key-like strings.

Everything is a column expression, so a scan is one pass over the texts without a shuffle.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutriweave.llm.frames import let

# Maps each secret kind to (regex, minimum secret length). Each regex ends with its only capture
# group, which matches the secret value.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
SECRET_KINDS = (*SECRET_PATTERNS, "entropy")

ENTROPY_WINDOW = 20
_CANDIDATE_PATTERN = rf"([A-Za-z0-9+/_-]{{{ENTROPY_WINDOW},}}={{0,2}})"

# Minimum entropy, in bits per character, to flag a window of each character class. Each threshold
# is slightly below the mean entropy of windows sampled uniformly from that class.
ENTROPY_THRESHOLDS = {
    "0-9a-f": 3.1,
    "0-9A-F": 3.1,
    "a-z0-9": 3.6,
    "A-Z0-9": 3.6,
    "A-Za-z0-9+/_-": 3.8,
}

# A full window of uppercase letters and digits would otherwise be allow-listed as words and
# short numbers.
_UPPERCASE_KEY_PATTERN = (
    rf"(?<![A-Z0-9])(?=[A-Z0-9]{{{ENTROPY_WINDOW}}})(?:[A-Z]++[0-9]|[0-9]++[A-Z])"
)

# High-entropy false positives: words, identifiers and paths made of words and short numbers;
# plain numbers; UUIDs; integrity checksums; alphabets and placeholders.
ALLOW_LIST = (
    r"^[A-Z]?[a-z]++$|^[A-Z]++$",
    rf"^(?!.*?{_UPPERCASE_KEY_PATTERN})"
    r"(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[0-9]{1,8}+(?![a-z])|[a-zA-Z][0-9]?(?![^/_+-])|[/_+=-])++$",
    r"^[0-9/_+-]++$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(?:1|256|384|512)-",
    r"(?i:abcdefghij|0123456789|example|placeholder)",
)

_EMPTY_SPANS_SQL = (
    "CAST(array() AS array<struct<start: int, kind: int, end: int, secret_start: int>>)"
)


def scan_secrets(docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST) -> DataFrame:
    """Add a `secrets` column of the spans detected in `text`, each with `kind`, `start` and `end`.

    Offsets are zero-based code point positions, and `end` is exclusive. Spans are sorted by start,
    then in `SECRET_KINDS` order, and spans of different kinds may overlap. An assignment span
    starts at the key name, and `secret_start` is the offset of its value. An `entropy` span is a
    key-like string with a window that meets the entropy threshold of its character class, unless
    the string matches an `allow_list` pattern. The allow-list never suppresses `SECRET_PATTERNS`
    matches.

    Rows are scanned independently and without truncation, so duplicate rows and nulls in other
    columns have no effect. A null or empty text has no spans, and empty input gives an empty
    result. An existing `secrets` column is overwritten.
    """
    return docs.withColumn("secrets", find_secret_spans(F.col("text"), allow_list))


def redact_secrets(
    docs: DataFrame,
    replacement: str = "[REDACTED]",
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace each secret that `scan_secrets` detects with `replacement`, preserving key names.

    Overlapping or adjacent secrets get a single replacement. All rows and other columns are
    preserved, and texts without secrets, including null and empty ones, are unchanged.
    """
    text = F.col("text")

    def to_value_span(span: Column) -> Column:
        return F.struct(span["secret_start"].alias("start"), span["end"].alias("end"))

    def redact(spans: Column) -> Column:
        segments = _split_around_spans(
            text, F.sort_array(F.transform(spans, to_value_span))
        )
        return F.when(F.size(spans) == 0, text).otherwise(
            F.array_join(segments, replacement)
        )

    return docs.withColumn("text", let(find_secret_spans(text, allow_list), redact))


def find_secret_spans(text: Column, allow_list: Sequence[str] = ALLOW_LIST) -> Column:
    """Return the secret spans in any text column, as described in `scan_secrets`."""

    def has_min_length(min_length: int) -> Callable[[Column], Column]:
        return lambda value: F.length(value) >= min_length

    def is_likely_secret(candidate: Column) -> Column:
        is_allowed = reduce(
            operator.or_, map(candidate.rlike, allow_list), F.lit(False)
        )
        return ~is_allowed & _has_high_entropy(candidate)

    span_arrays = [
        _find_match_spans(text, kind, pattern, has_min_length(min_length))
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
    ]
    span_arrays.append(
        _find_match_spans(text, "entropy", _CANDIDATE_PATTERN, is_likely_secret)
    )
    return F.transform(
        F.sort_array(F.concat(*span_arrays)),
        lambda span: F.struct(
            F.get(F.lit(list(SECRET_KINDS)), span["kind"]).alias("kind"),
            *[span[name].alias(name) for name in ("start", "end", "secret_start")],
        ),
    )


def peak_entropy(text: Column, window: int = ENTROPY_WINDOW) -> Column:
    """Return the maximum Shannon entropy over a sliding `window`, in bits per character.

    `text` must be printable ASCII; the result is null if it is shorter than the window. A window's
    entropy is log2(window) minus the mean of log2(count) over its characters, so each step changes
    only two terms of a sum. The counts are stored as a string with one character per ASCII code,
    so `overlay` can update one count without iterating over the others.
    """

    def entropy_term(count: Column) -> Column:
        return count * F.log2(F.greatest(count, F.lit(1)))

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def update_count(
        state: Column, code: Column, delta: int, is_full_window: Column
    ) -> Column:
        def apply_delta(count: Column) -> Column:
            total = state["total"] - entropy_term(count) + entropy_term(count + delta)
            counts = F.overlay(state["counts"], F.char(count + delta), code)
            return make_state(
                counts, total, F.least(state["lowest"], F.when(is_full_window, total))
            )

        return let(F.ascii(F.substr(state["counts"], code, F.lit(1))), apply_delta)

    def scan_windows(codes: Column) -> Column:
        def advance_window(state: Column, index: Column) -> Column:
            after_eviction = update_count(
                state, F.get(codes, index - window), -1, F.lit(False)
            )
            return let(
                F.when(index >= window, after_eviction).otherwise(state),
                lambda acc: update_count(
                    acc, F.get(codes, index), 1, index >= window - 1
                ),
            )

        initial_state = make_state(
            F.repeat(F.char(F.lit(0)), 127), F.lit(0.0), F.lit(None).cast("double")
        )
        return F.aggregate(
            F.transform(codes, lambda _, index: index),
            initial_state,
            advance_window,
            lambda state: log2(window) - state["lowest"] / window,
        )

    return let(
        F.transform(F.split(text, ""), lambda character: F.ascii(character)),
        scan_windows,
    )


def _has_high_entropy(candidate: Column) -> Column:
    """Check whether any character-class run in `candidate` meets that class's entropy threshold."""

    def extract_runs(char_class: str, threshold: float) -> Column:
        runs = F.regexp_extract_all(
            candidate, F.lit(f"[{char_class}]{{{ENTROPY_WINDOW},}}"), 0
        )
        return F.transform(
            runs,
            lambda run: F.struct(run.alias("run"), F.lit(threshold).alias("threshold")),
        )

    runs = F.concat(*[extract_runs(*entry) for entry in ENTROPY_THRESHOLDS.items()])
    return F.exists(runs, lambda item: peak_entropy(item["run"]) >= item["threshold"])


def _find_match_spans(
    text: Column, kind: str, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the spans of leftmost matches of `pattern` whose capture group satisfies `predicate`.

    Spark returns the matched strings but not their offsets. The text is therefore split after
    each match, and the cumulative segment lengths give the end offsets.
    """

    def build_span(match: Column, end: Column) -> Column:
        fields = F.struct(
            (end - F.length(match["match"])).alias("start"),
            F.lit(SECRET_KINDS.index(kind)).alias("kind"),
            end.alias("end"),
            (end - F.length(match["value"])).alias("secret_start"),
        )
        return F.when(predicate(match["value"]), fields)

    def locate_matches(values: Column) -> Column:
        matches = F.regexp_extract_all(text, F.lit(pattern), 0)
        match_structs = F.arrays_zip(matches.alias("match"), values.alias("value"))
        segments = F.regexp_extract_all(text, F.lit(rf"\G(?s:.*?){pattern}"), 0)
        ends = _prefix_scan(
            F.transform(segments, lambda segment: F.length(segment)), operator.add
        )
        spans = F.filter(
            F.zip_with(match_structs, ends, build_span), lambda span: span.isNotNull()
        )
        return F.when(F.size(values) > 0, spans).otherwise(F.expr(_EMPTY_SPANS_SQL))

    return let(F.regexp_extract_all(text, F.lit(pattern), 1), locate_matches)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute prefix sums or maxima of an array of counts in O(n log n) by doubling the stride."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(values: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        return F.aggregate(exponents, values, scan_step)

    return let(numbers, scan)


def _split_around_spans(text: Column, spans: Column) -> Column:
    """Return the segments of `text` before, between and after the sorted spans.

    The segment between adjacent or overlapping spans is null. The text is sliced as fixed-width
    UTF-32, so seeking to an offset does not require a scan from the start.
    """
    byte_order_mark = F.unhex(F.lit("0000FEFF"))
    starts = _prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)
    stops = F.array_append(spans["start"], F.length(text))

    def extract_segments(utf32: Column) -> Column:
        def extract_segment(start: Column, stop: Column) -> Column:
            segment = F.substr(utf32, 4 * start + 1, 4 * (stop - start))
            is_boundary = (start == 0) | (4 * stop == F.length(utf32))
            return F.when(
                (start < stop) | is_boundary,
                F.decode(F.concat(byte_order_mark, segment), "UTF-32"),
            )

        return F.zip_with(starts, stops, extract_segment)

    return let(F.encode(text, "UTF-32"), extract_segments)
