"""Ordered text rules for normalising free-typed seller cities.

Each rule maps a column to a column and is built from Spark's string and
regular-expression functions, so the whole chain runs as one projection in
generated code, with no shuffle.  Patterns are anchored with ``\\z`` (the
very end), not ``$``, which in Java also matches before a final line break.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.expressions import ASCII_SPACE, strip_spaces

Rule = Callable[[Column], Column]


def lower_strip(c: Column) -> Column:
    """Strip U+0020 spaces at both ends and lower-case."""
    return F.lower(strip_spaces(c))


def collapse_spaces(c: Column) -> Column:
    """Each run of ASCII white space becomes one space."""
    return F.regexp_replace(c, f"{ASCII_SPACE}+", " ")


def strip_dash_state(c: Column) -> Column:
    """Drop a final dash and two letters a-z, with the white space around
    the dash ('sao paulo - sp' -> 'sao paulo')."""
    return F.regexp_replace(c, f"{ASCII_SPACE}*-{ASCII_SPACE}*[a-z]{{2}}\\z", "")


def strip_state_word(c: Column) -> Column:
    """Drop a final two-letter a-z word that follows white space
    ('sao paulo sp' -> 'sao paulo'; also 'santa fe' -> 'santa')."""
    return F.regexp_replace(c, f"{ASCII_SPACE}+[a-z]{{2}}\\z", "")


def strip_trailing_slash(c: Column) -> Column:
    """Drop one final slash."""
    return F.regexp_replace(c, "/\\z", "")


def replace_exact(mapping: Mapping[str, str]) -> Rule:
    """Replace whole values found in ``mapping``; other values stay."""
    def rule(c: Column) -> Column:
        out = c
        for old, new in mapping.items():
            out = F.when(c == F.lit(old), F.lit(new)).otherwise(out)
        return out
    return rule


def null_values(values: Sequence[str]) -> Rule:
    """Turn the listed whole values into NULL."""
    def rule(c: Column) -> Column:
        return F.when(c.isin(list(values)), F.lit(None).cast("string")).otherwise(c)
    return rule


def before_first_slash(c: Column) -> Column:
    """If a slash remains, keep the stripped text before the first one."""
    return F.when(c.contains("/"), strip_spaces(F.split_part(c, F.lit("/"), F.lit(1)))).otherwise(c)


def final_strip(c: Column) -> Column:
    """Strip U+0020 spaces at both ends again."""
    return strip_spaces(c)
