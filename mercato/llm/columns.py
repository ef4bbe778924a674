"""Column expressions over whole texts, all built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space between words: space and the control characters tab to return.
BLANKS = r"[\x20\x09-\x0D]+"
# Everything in ASCII but digits and lower-case letters separates plain words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A lambda's body is evaluated per element, so an expression it captures
    would be computed again for each; a bound value is not.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; other letters stay as they are."""
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def blank_words(text: Column) -> Column:
    """The words between white space; no words for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def plain_words(text: Column) -> Column:
    """Lower-cased words of letters, digits and non-ASCII characters; none for null."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def word_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def window_hashes(hashes: Column, length: int) -> Column:
    """Hashes of all runs of ``length`` words; none if there are fewer words."""
    starts = F.sequence(F.lit(0), F.size(hashes) - length)
    window = lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(length)])
    return F.when(F.size(hashes) >= length, F.transform(starts, window)).otherwise(
        F.array().cast("array<bigint>")
    )
