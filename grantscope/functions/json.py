"""Strict validation and lenient parsing of JSON strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from grantscope.functions.columns import let

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mismatch",
}
# Matches a JSON string (including the colon if it is a key) or a run of characters outside strings.
_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"(?:\s*+:)?|[^"]++'
_POSITION_DIGITS = 10


def is_json(text: Column | str) -> Column:
    """Check whether the entire string is exactly one JSON value. Never returns null.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the text is wrapped
    in an array with a sentinel that must parse as the second and last element. The sentinel is the text's
    own hash, which the text can't contain.
    """

    def parses_to_sentinel(sentinel: Column) -> Column:
        wrapped = F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
        return F.slice(
            F.from_json(wrapped, "array<string>", _STRICT_OPTIONS), 2, 2
        ).eqNullSafe(F.array(sentinel))

    return let(F.sha2(text, 256), parses_to_sentinel)


def first_json_char(text: Column | str) -> Column:
    """Return the first character after leading JSON whitespace, which distinguishes arrays from objects."""
    return F.substring(F.ltrim(text, F.lit(" \t\r\n")), 1, 1)


def read_json(text: Column | str, schema: str) -> Column:
    """Parse valid JSON with `schema`, ignoring extra fields.

    `from_json` discards an entire array if one element has the wrong type. Such documents fall back to
    slower variant parsing, which loses only that element.
    """
    parsed = F.from_json(
        F.concat(F.lit('{"value":'), text, F.lit("}")),
        f"value {schema}, mismatch string",
        _STRICT_OPTIONS,
    )
    fallback = F.try_variant_get(F.try_parse_json(text), "$", schema)
    return let(
        parsed,
        lambda result: F.coalesce(
            F.when(result["mismatch"].isNotNull(), fallback), result["value"]
        ),
    )


def parse_json_object(text: Column | str) -> Column:
    """Parse a JSON object into a variant to be read with `member`. Return null for any other input.

    JSON allows duplicate keys but variants don't, so each key is prefixed with its token position.
    """

    def prefix_key(token: Column, position: Column) -> Column:
        prefix = F.lpad(position.cast("string"), _POSITION_DIGITS, "0")
        return F.when(
            token.startswith('"') & token.endswith(":"), F.overlay(token, prefix, 2, 0)
        ).otherwise(token)

    prefixed_json = F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0), prefix_key),
        "",
    )
    return F.when(
        (first_json_char(text) == "{") & is_json(text), F.try_parse_json(prefixed_json)
    )


def member(value: Column, key: str, *nested_keys: str) -> Column:
    """Return the variant at a key path, or null if it is missing. Duplicate keys resolve to the last occurrence.

    `value` must be a `parse_json_object` result or a value nested in one.
    """
    entries = F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))
    matches = F.filter(
        entries,
        lambda entry: F.substr(entry["key"], F.lit(_POSITION_DIGITS + 1)) == key,
    )
    child = F.try_element_at(matches, F.lit(-1))["value"]
    return member(child, *nested_keys) if nested_keys else child


def one_or_many(value: Column, element_type: str = "string") -> Column:
    """Normalize a variant holding either a single value or an array into an array without nulls."""

    def to_array(variant: Column) -> Column:
        elements = F.try_variant_get(variant, "$", f"array<{element_type}>")
        return F.array_compact(
            F.coalesce(elements, F.array(F.try_variant_get(variant, "$", element_type)))
        )

    return let(value, to_array)
