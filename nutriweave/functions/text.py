"""Null handling, trimming and comparison for string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compares and sorts alphabetically, ignoring case and accents.
CI_AI_COLLATION = "UNICODE_CI_AI"
# Matches leading and trailing Unicode whitespace.
TRIM_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null. Input is not trimmed, so a single space is preserved."""
    return F.nullif(text, F.lit(""))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's `trim` removes only spaces."""
    return F.regexp_replace(text, TRIM_PATTERN, "")


def collation_key(text: Column | str) -> Column:
    """Return a join, grouping or sort key that ignores case, accents and trailing spaces."""
    return F.collate(F.rtrim(text), CI_AI_COLLATION)


def by_letters(text: Column | str) -> Column:
    """Return a join key that ignores only case, accents and trailing spaces.

    The collation alone would also treat variants of spaces, punctuation and digits as equal.
    """
    masked_text = F.regexp_replace(F.rtrim(text), r"[\p{L}\p{M}]++", "a")
    return F.struct(collation_key(text).alias("letters"), masked_text.alias("others"))


def has_non_ascii(text: Column | str) -> Column:
    """Return whether any byte is above 127. Also works on invalid UTF-8."""
    return (F.octet_length(text) != F.length(text)) | ~F.is_valid_utf8(text)


def count_occurrences(text: Column | str, character: str) -> Column:
    """Count the occurrences of an ASCII character. Also works on invalid UTF-8."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def is_digits(text: Column) -> Column:
    """Return whether the string consists only of ASCII digits."""
    return text.rlike(r"\A[0-9]++\z")


def words(text: Column | str) -> Column:
    """Return the distinct lowercased alphanumeric tokens, in order of first appearance."""
    tokens = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]++"), 0)
    return F.array_distinct(F.transform(tokens, F.lower))


def fold_accents(text: Column | str) -> Column:
    """Lowercase the text and replace accented Latin letters with their ASCII equivalents."""
    return F.translate(
        F.lower(text), "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ", "aaaaaaceeeeiiiinooooouuuuyy"
    )
