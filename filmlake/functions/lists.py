"""Parsing for the comma-delimited genre and crew fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    get,
    lit,
    octet_length,
    replace,
    split,
    struct,
    transform,
    when,
)

from filmlake.functions.arrays import bind
from filmlake.functions.text import WHITE_SPACE_CLASS, strip

SEPARATOR = ", "
# Default character name for a trailing actor with no character token.
UNNAMED_CHARACTER = "Self"


def genre_tokens(genre: Column | str = "genre") -> Column:
    """Split on each comma followed by whitespace, keeping empty and duplicate tokens."""
    return split(coalesce(genre, lit("")), f",[{WHITE_SPACE_CLASS}]+")


def split_genres(genre: Column | str = "genre") -> Column:
    """Return the non-empty genre tokens, including duplicates."""
    return array_remove(genre_tokens(genre), "")


def genres(genre: Column | str = "genre") -> Column:
    """Return the distinct non-empty genre tokens."""
    return array_distinct(split_genres(genre))


def plain_tokens(text: Column | str) -> Column:
    """Split only on a comma followed by one ASCII space. Return an empty array for null or empty input."""
    return when(octet_length(text) > 0, split(text, SEPARATOR)).otherwise(array())


def _actor_tokens(tokens: Column) -> Column:
    return F.filter(tokens, lambda _, index: index.bitwiseAND(1) == 0)


def _pair_credit_tokens(tokens: Column, default_character: str | None) -> Column:
    def build_credits(bound_tokens: Column) -> Column:
        def build_credit(actor: Column, index: Column) -> Column:
            character = coalesce(
                get(bound_tokens, 2 * index + 1), lit(default_character)
            )
            return struct(actor.alias("actor_name"), character.alias("character_name"))

        return transform(_actor_tokens(bound_tokens), build_credit)

    return bind(tokens, build_credits)


def crew_credits(crew: Column | str = "crew") -> Column:
    """Pair consecutive crew tokens as (actor_name, character_name). A missing last character defaults to ``Self``."""
    return _pair_credit_tokens(plain_tokens(crew), UNNAMED_CHARACTER)


def complete_credits(crew: Column | str = "crew") -> Column:
    """Build credits from the trimmed, non-blank crew tokens, dropping an unpaired trailing token."""
    tokens = array_remove(transform(plain_tokens(crew), strip), "")
    return F.filter(
        _pair_credit_tokens(tokens, None),
        lambda credit: credit["character_name"].isNotNull(),
    )


def credited_names(crew: Column | str = "crew") -> Column:
    """Return the actor name of each credit in order, keeping empty and duplicate names."""
    return _actor_tokens(plain_tokens(crew))


def credit_count(crew: Column | str = "crew") -> Column:
    """Compute the number of `crew_credits` from the separator count, without splitting the string."""
    separator_bytes = octet_length(crew) - octet_length(replace(crew, lit(SEPARATOR)))
    return when(
        octet_length(crew) > 0, (separator_bytes / (2 * len(SEPARATOR))).cast("int") + 1
    ).otherwise(0)


def credit_at(tokens: Column, index: Column) -> tuple[Column, Column]:
    """Return the actor and character at a zero-based `crew_credits` index, given the crew's `plain_tokens`."""
    return get(tokens, 2 * index), coalesce(
        get(tokens, 2 * index + 1), lit(UNNAMED_CHARACTER)
    )


def actors(crew: Column | str = "crew") -> Column:
    """Return the distinct non-empty actor names in billing order."""
    return array_distinct(array_remove(credited_names(crew), ""))
