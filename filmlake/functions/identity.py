"""Film id generation and UUID normalization."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    overlay,
    regexp_replace,
    replace,
    sha1,
    substring,
    translate,
    when,
)

from filmlake.functions.text import strip


def _format_uuid(hex_digits: Column) -> Column:
    return regexp_replace(
        hex_digits, r"\A(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )


def uuid5(text: Column, namespace: uuid.UUID = uuid.NAMESPACE_DNS) -> Column:
    """Compute a name-based version 5 UUID (RFC 4122): a SHA-1 digest with the version and variant bits set."""
    digest = sha1(concat(lit(namespace.bytes), text.cast("binary")))
    variant = translate(substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    return _format_uuid(overlay(overlay(digest, lit("5"), 13), variant, 17))


def derive_film_id(
    name: Column | str = "name", orig_title: Column | str = "orig_title"
) -> Column:
    """Derive a deterministic id from a film's trimmed name and original title, treating nulls as empty strings."""
    trimmed_name, trimmed_orig_title = (
        coalesce(strip(title), lit("")) for title in (name, orig_title)
    )
    return uuid5(concat_ws("|", trimmed_name, trimmed_orig_title))


def normal_id(text: Column | str) -> Column:
    """Normalize a client-supplied UUID to lowercase, hyphenated form. Return null if it is malformed."""
    hex_digits = translate(replace(text, lit("urn:uuid:")), "ABCDEF{}-", "abcdef")
    return when(hex_digits.rlike(r"\A[0-9a-f]{32}\z"), _format_uuid(hex_digits))
