"""Detect and mask PII: regexes find candidate spans, validators confirm them, and context words adjust the score."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions.columns import let
from grantscope.llm.columns import chunked_substring, chunk_text, prefix_scan

MIN_SCORE = 0.5

_SUPPORT, _DOUBT = 0.35, 0.25
_CHARS_BEFORE, _CHARS_AFTER = 40, 20
_SPANS_SCHEMA = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"

# Context words suggesting that a number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = (
    "build checksum commit invoice isbn order serial sku tracking version"
)

# Country codes grouped by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "AD CZ ES RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one type of PII. Every match of `pattern` must contain a digit or `@`.

    A match that passes `valid` gets the base `score`, which is boosted if any of the space-separated
    `context` words appears nearby.
    """

    kind: str
    pattern: str
    score: float
    context: str
    valid: Callable[[Column], Column] = F.isnotnull


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: F.length(_extract_digits(match)).between(
        min_digits, max_digits
    )


def _is_valid_card_number(match: Column) -> Column:
    """Check that the match has 12 to 19 digits and passes the Luhn check."""

    def luhn_value(digit: Column, idx: Column) -> Column:
        value = digit.cast("int") * (idx % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    values = F.transform(F.split(F.reverse(_extract_digits(match)), ""), luhn_value)
    return _make_digit_count_validator(12, 19)(match) & (
        F.aggregate(values, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    )


def _is_valid_iban(match: Column) -> Column:
    """Verify the IBAN checksum: move the first four characters to the end, map letters to 10-35, and expect 1 mod 97."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rearranged = F.concat(
        F.replace(F.substr(match, F.lit(5)), F.lit(" ")), F.left(match, F.lit(4))
    )
    return F.aggregate(F.split(rearranged, ""), F.lit(0), update_remainder) == 1


def _is_valid_ipv4(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _with_word_boundaries(pattern: str) -> str:
    return f"(?<![A-Za-z0-9_-])(?:{pattern})(?![A-Za-z0-9_-])"


_IBAN_PATTERN = "|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)

# The possessive quantifiers and lookbehinds don't change what these patterns match. They prevent stack overflows and
# quadratic runtime on very long runs of digits or letters. Context never lowers these scores below MIN_SCORE.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "contact correo courriel email mail",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.75,
        "address client host ip login",
        _is_valid_ipv4,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        0.85,
        "amex card carte karte mastercard tarjeta visa",
        _is_valid_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.75,
        "call fax mobile phone tel telefon",
        _make_digit_count_validator(9, 15),
    ),
)

# Recognizers with a base score below MIN_SCORE have no checksum, so they require a nearby context word.
RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        "(?=[A-Z]{2}[0-9])" + _with_word_boundaries(_IBAN_PATTERN),
        0.9,
        "account bank compte cuenta iban konto",
        _is_valid_iban,
    ),
    Recognizer(
        "ssn",
        _with_word_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        0.4,
        "security social ssn taxpayer",
        lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
    ),
    Recognizer(
        "telephone",
        _with_word_boundaries(
            r"(?<![0-9]\x20)(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}"
        ),
        0.4,
        "call fax mobile phone tel telephone",
    ),
    Recognizer(
        "secret",
        _with_word_boundaries("(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{24,}+"),
        0.3,
        "bearer credential key password secret token",
        lambda match: match.rlike("[A-Za-z]"),
    ),
)


def _contains_any_word(text: Column, words: str) -> Column:
    return text.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words.split())})(?!\p{{L}})"
    ).cast("int")


def _find_valid_matches(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return spans for the leftmost matches that pass validation. Offsets are prefix sums of match and gap lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, idx: Column) -> Column:
            before = F.right(gaps[idx], F.lit(_CHARS_BEFORE))
            after = F.left(gaps[idx + 1], F.lit(_CHARS_AFTER))
            context = F.concat_ws(" ", before, after)
            adjustment = _SUPPORT * _contains_any_word(
                context, recognizer.context
            ) - _DOUBT * _contains_any_word(context, _NEGATIVE_CONTEXT_WORDS)
            score = F.round(F.least(recognizer.score + adjustment, F.lit(1.0)), 2)
            span = F.struct(
                end - F.length(matches[idx]),
                F.lit(rank),
                end,
                F.lit(recognizer.kind),
                score,
            )
            return F.when(recognizer.valid(matches[idx]), span)

        end_offsets = prefix_scan(
            F.transform(
                matches, lambda match, idx: F.length(gaps[idx]) + F.length(match)
            ),
            operator.add,
        )
        return F.filter(
            F.transform(end_offsets, build_span), lambda span: span.isNotNull()
        ).cast(_SPANS_SCHEMA)

    def build_spans_or_empty(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), build_spans_or_empty
    )


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the PII spans scoring at least `min_score`, as an array of (start, rank, end, kind, score).

    Offsets are zero-based code point positions, and `end` is exclusive. Spans are sorted by start, then by
    `rank`, the recognizer's index in the list. Spans of different kinds may overlap. The context window
    covers 40 characters before and 20 after a match, and stops at another match of the same pattern.
    """
    spans = F.concat(
        *(
            _find_valid_matches(text, recognizer, rank)
            for rank, recognizer in enumerate(recognizers)
        )
    )
    accepted_spans = F.sort_array(
        F.filter(spans, lambda span: span["score"] >= min_score)
    )
    return F.when(text.rlike("[0-9@]"), accepted_spans).otherwise(F.array())


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each of the sorted spans with a tag such as `[EMAIL]`. Overlapping spans share the first span's tag."""

    def build_masked_text(
        sorted_spans: Column, chunks: Column, max_ends: Column
    ) -> Column:
        def build_segment(span: Column, idx: Column) -> Column:
            previous_end = F.coalesce(F.get(max_ends, idx - 1), F.lit(0))
            tag = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= previous_end,
                F.concat(chunked_substring(chunks, previous_end, span["start"]), tag),
            )

        suffix = chunked_substring(chunks, F.array_max(max_ends), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def apply_mask(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], F.greatest)
        masked_text = let(
            chunk_text(text),
            lambda chunks: let(
                max_ends, lambda ends: build_masked_text(sorted_spans, chunks, ends)
            ),
        )
        return F.when(F.size(sorted_spans) > 0, masked_text).otherwise(text)

    return let(spans, apply_mask)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return `doc_id` and the `spans` from `find_pii_spans` for each row, without a shuffle.

    A null or empty text has no spans. Duplicate rows and rows with a null id are processed like any other.
    """
    return docs.select(
        "doc_id", find_pii_spans(F.col("text"), recognizers, min_score).alias("spans")
    )


def redact(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Mask PII in the `text` of every row, including duplicates. Null texts and texts without spans are unchanged."""
    text = F.col("text")
    return docs.withColumn(
        "text", mask_spans(text, find_pii_spans(text, recognizers, min_score))
    )
