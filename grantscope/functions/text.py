"""String expressions for names, ids, paths and wildcard patterns."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_UUID_PATTERN = r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"


def is_uuid(text: Column) -> Column:
    """Check whether the string is a UUID: 8-4-4-4-12 hex digits, case-insensitive."""
    return text.rlike(_UUID_PATTERN)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, regardless of locale."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def matches_wildcards(text: Column, pattern: Column) -> Column:
    """Check whether the entire string matches a wildcard pattern (* for zero or more characters, ? for one).

    Every * except the last is translated to an atomic group to prevent catastrophic backtracking.
    """
    escaped = F.translate(
        F.regexp_replace(pattern, r"[\p{Punct}&&[^*?]]", r"\\$0"), "?", "."
    )
    atomic_pattern = F.regexp_replace(escaped, r"\*([^*]*)(?=\*)", "(?>.{0,}?$1)")
    return F.rlike(
        text,
        F.concat(
            F.lit(r"(?s)\A"),
            F.replace(atomic_pattern, F.lit("*"), F.lit(".*")),
            F.lit(r"\z"),
        ),
    )


def path_prefixes(path: Column | str) -> Column:
    """Return every slash-delimited prefix of a path, including the full path."""
    depths = F.sequence(F.lit(1), F.size(F.split(path, "/")))
    path_col = F.col(path) if isinstance(path, str) else path
    return F.transform(
        depths,
        lambda depth: F.call_function("substring_index", path_col, F.lit("/"), depth),
    )


def name_suffix(name: Column | str) -> Column:
    """Return the part after the last underscore. In database names this is often the environment, as in sales_prod."""
    return F.substring_index(name, "_", -1)
