"""Detect and redact PII in text using only column expressions.

For each kind of PII, a regular expression finds leftmost, non-overlapping candidate spans. A validator, such as a
Luhn or mod 97 checksum, accepts or rejects each span, and nearby context words raise or lower its score. E-mail
addresses, IP addresses, card numbers and international phone numbers reach the default threshold in any context.
More ambiguous kinds need a supporting context word.

The patterns avoid deep backtracking and recursion, so matching stays near linear on long runs of digits or letters.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    concat,
    conv,
    decode,
    encode,
    forall,
    get,
    greatest,
    least,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    upper,
    when,
)

from filmlake.functions.arrays import bind

THRESHOLD = 0.5
CONTEXT_CHARACTERS = 40
SUPPORT_POINTS, DOUBT_POINTS = 30, 20

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"
# UTF-32 uses four bytes per code point. Prepending a BOM stops the decoder from treating a leading U+FEFF as one.
_CODE_POINT_BYTES = 4
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"
# Countries whose IBANs end with a full group of four characters, keyed by IBAN length.
_FULL_GROUP_COUNTRIES = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    32: "LC",
}


def _extract_digits(span: Column) -> Column:
    return regexp_replace(span, "[^0-9]", "")


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda span: F.length(_extract_digits(span)).between(min_digits, max_digits)


def passes_luhn(span: Column) -> Column:
    """Return whether the span's digits pass the Luhn (mod 10) checksum."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    values = transform(split(reverse(_extract_digits(span)), ""), weight_digit)
    return aggregate(values, lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod_97(span: Column) -> Column:
    """Return whether an IBAN is 1 mod 97 after moving its first four characters to the end and mapping A-Z to 10-35."""

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = regexp_replace(replace(span, lit(" ")), "^(.{4})(.*)", "$2$1")
    values = transform(
        split(rotated, ""), lambda character: conv(character, 36, 10).cast("int")
    )
    return aggregate(values, lit(0), update_remainder) == 1


def _iban_pattern() -> str:
    """Build the IBAN regex. Without a short last group, only the country's IBAN length marks where the IBAN ends."""
    group = "(?: ?[A-Z0-9]{4})"
    fixed = (
        f"(?<=(?:{codes})..){group}{{{length // 4 - 1}}}"
        for length, codes in _FULL_GROUP_COUNTRIES.items()
    )
    account = "|".join([*fixed, group + "{2,7}(?: ?[A-Z0-9]{1,3})?"])
    return "(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}" + f"(?:{account})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII. A validated span scores ``points`` out of 100 before context adjustments.

    ``clue`` is a prefilter regex that is cheaper than ``pattern``. Every validated span must contain a match for it.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    points: int
    supporting_words: str
    doubting_words: str = "example|sample|dummy"
    clue: str = "[0-9@]"


RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda span: lit(True),
        points=80,
        supporting_words="e-?mail|mail|mailto|contact|courriel|correo",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda span: forall(
            split(span, r"\."), lambda octet: octet.cast("double") <= 255
        ),
        points=70,
        supporting_words="ip|address|host|server|client|login",
        doubting_words="version|release|build|section|chapter",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        lambda span: when(_digit_count_validator(13, 19)(span), passes_luhn(span)),
        points=70,
        supporting_words="card|credit|debit|visa|mastercard|amex|karte|carte|tarjeta",
        doubting_words="isbn|order|invoice|tracking|serial",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _digit_count_validator(9, 15),
        points=70,
        supporting_words="phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    ),
    Recognizer(
        "iban",
        _iban_pattern(),
        lambda span: (F.length(replace(span, lit(" "))) >= 15) & passes_mod_97(span),
        points=70,
        supporting_words="iban|account|bank|transfer|konto|compte|cuenta",
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda span: ~span.rlike("^(?:000|666|9)|-00-|-0000"),
        points=40,
        supporting_words="ssn|social security|taxpayer",
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+(][ .-]?)\(?[0-9]{3,4}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        _digit_count_validator(10, 11),
        points=30,
        supporting_words="phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    ),
    Recognizer(
        "secret",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
        lambda span: span.rlike("[A-Za-z]") & (F.length(_extract_digits(span)) >= 2),
        points=30,
        supporting_words="token|key|secret|password|bearer|passwort",
    ),
)


def find_spans(
    text: Column,
    threshold: float = THRESHOLD,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """Return (kind, start, end, score) for spans scoring at least ``threshold``, ordered by recognizer, then start.

    Offsets are zero-based code point positions, and the end is exclusive. Spans of different kinds may overlap. Null
    or empty text returns an empty array.
    """
    passes_prefilter = text.rlike(
        "|".join(sorted({recognizer.clue for recognizer in recognizers}))
    )
    spans = concat(
        *(_find_recognizer_spans(text, recognizer) for recognizer in recognizers)
    )
    return when(
        passes_prefilter, F.filter(spans, lambda span: span["score"] >= threshold)
    ).otherwise(array().cast(_SPANS_SCHEMA))


def _find_recognizer_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return one span per match, null if it is invalid. Offsets and context come from the text between matches."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            score = _score_span(recognizer, gaps[index], gaps[index + 1])
            span = struct(
                lit(recognizer.kind), end - F.length(matches[index]), end, score
            )
            return when(recognizer.confirm(matches[index]), span)

        offset_deltas = transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return transform(
            _running(offset_deltas, lambda left, right: left + right), build_span
        )

    def locate_matches(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, recognizer.pattern))
        return bind(gaps, lambda bound_gaps: build_spans(matches, bound_gaps))

    return bind(
        regexp_extract_all(text, lit(recognizer.pattern), 0), locate_matches
    ).cast(_SPANS_SCHEMA)


def _score_span(recognizer: Recognizer, before: Column, after: Column) -> Column:
    window_size = lit(CONTEXT_CHARACTERS)
    context = concat(F.right(before, window_size), lit(" "), F.left(after, window_size))

    def score_context(words: str, points: int) -> Column:
        return when(
            context.rlike(rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})"), points
        ).otherwise(0)

    boost = score_context(recognizer.supporting_words, SUPPORT_POINTS)
    penalty = score_context(recognizer.doubting_words, DOUBT_POINTS)
    return least(recognizer.points + boost - penalty, lit(100)) / 100


def _running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. Doubling the stride takes O(n log n) steps; appending would take O(n^2)."""

    def scan_step(values: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            values,
            lambda v, i: when(
                i >= stride, combine(get(values, i - stride), v)
            ).otherwise(v),
        )

    def get_levels(values: Column) -> Column:
        return sequence(lit(0), F.length(F.bin(size(values))) - 1)

    return bind(
        numbers, lambda values: aggregate(get_levels(values), values, scan_step)
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a tag for its kind, such as ``[EMAIL]``. Overlapping spans merge under the first tag."""

    def rebuild_text(inputs: Column) -> Column:
        sorted_spans = inputs["ordered"]
        max_ends = inputs["covered"]
        utf32_text = inputs["wide"]

        def slice_text(start: Column, end: Column) -> Column:
            encoded = substring(
                utf32_text,
                start * _CODE_POINT_BYTES + 1,
                (end - start) * _CODE_POINT_BYTES,
            )
            return decode(concat(lit(_BYTE_ORDER_MARK), encoded), "UTF-32")

        def render_gap_and_tag(span: Column, index: Column) -> Column:
            start = coalesce(get(max_ends, index - 1), lit(0))
            tag = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= start, concat(slice_text(start, span["start"]), tag)
            )

        tail = slice_text(array_max(max_ends), F.length(text))
        return concat(array_join(transform(sorted_spans, render_gap_and_tag), ""), tail)

    def replace_spans(sorted_spans: Column) -> Column:
        max_ends = _running(
            sorted_spans["end"], lambda left, right: greatest(left, right)
        )
        inputs = struct(
            sorted_spans.alias("ordered"),
            max_ends.alias("covered"),
            encode(text, "UTF-32").alias("wide"),
        )
        return when(size(sorted_spans) > 0, bind(inputs, rebuild_text)).otherwise(text)

    return bind(
        array_sort(spans, lambda left, right: left["start"] - right["start"]),
        replace_spans,
    )


def redact(
    docs: DataFrame, text_column: str = "text", threshold: float = THRESHOLD
) -> DataFrame:
    """Apply `redact_spans` to the text column, keeping all rows and columns. Null or PII-free text is unchanged."""
    text = col(text_column)
    return docs.withColumn(text_column, redact_spans(text, find_spans(text, threshold)))
