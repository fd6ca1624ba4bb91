"""Trigram sets of text, as in PostgreSQL's pg_trgm similarity.

The text is lower-cased and split into maximal runs of Unicode letters and
digits; each run is padded with two spaces before and one after, and the
set of all three-character substrings is taken.  Similarity of two sets is
shared / (|A| + |B| - shared), 0 when both are empty, computed as a 4-byte
float.  Everything is built from Spark's array functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{Nd}]+"


def trigrams(text: Column) -> Column:
    """The distinct trigrams of ``text`` (an empty array when it has no
    letters or digits, NULL when it is NULL)."""
    words = F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)
    padded = F.transform(words, lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    grams = F.transform(
        padded,
        lambda p: F.transform(F.sequence(F.lit(1), F.length(p) - 2), lambda i: p.substr(i, F.lit(3))),
    )
    return F.array_distinct(F.flatten(grams))


def similarity(shared: Column, size_a: Column, size_b: Column) -> Column:
    """shared / (size_a + size_b - shared) as a 4-byte float, 0 when both
    sets are empty."""
    union = size_a + size_b - shared
    return F.when(union == 0, F.lit(0.0).cast("float")).otherwise(
        (shared.cast("double") / union).cast("float")
    )
