"""Whitespace trimming and search tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    lit,
    lower,
    regexp_replace,
    split,
)

# Unicode White_Space plus the separators U+001C to U+001F, matching Python's definition of whitespace.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
WHITE_SPACE_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace. Spark's ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def terms(text: Column | str) -> Column:
    """Tokenize text into lowercase alphanumeric terms, preserving order. Return an empty array for null input."""
    lowercased = lower(coalesce(text, lit("")))
    normalized = regexp_replace(
        lowercased, rf"[^\p{{L}}{WHITE_SPACE_CLASS}\p{{N}}]+", ""
    )
    return array_remove(split(normalized, f"[{WHITE_SPACE_CLASS}]"), "")
