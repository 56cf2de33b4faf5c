"""String and array column expressions that run in near-linear time, even on very long values."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from grantscope.functions.columns import let

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"

_CHUNK_CHARS = 256


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with one space. The regex skips single spaces, by far the most common case."""
    return F.regexp_replace(
        text, rf"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}++|(?<!\x20))", " "
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum.

    The stride doubles on each pass over the array. Appending to an accumulator would take quadratic time.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda total, i: F.coalesce(combine(F.get(acc, i - stride), total), total),
        )

    def scan(array: Column) -> Column:
        exponents = F.sequence(
            F.lit(0), F.floor(F.log2(F.greatest(F.size(array), F.lit(1))))
        )
        return F.aggregate(
            F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)


def isin_sorted(values: Column, sorted_array: Column) -> Column:
    """Test each of `values` for membership by binary search. `sorted_array` must be non-empty and bound (see `let`)."""

    def search_all(steps: Column) -> Column:
        def contains(value: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                return F.when(
                    F.get(sorted_array, index + step) <= value, index + step
                ).otherwise(index)

            return sorted_array[F.aggregate(steps, F.lit(0), advance)] == value

        return F.transform(values, contains)

    exponents = F.sequence(F.floor(F.log2(F.size(sorted_array))), F.lit(0))
    return let(
        F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
        search_all,
    )


def chunk_text(text: Column) -> Column:
    """Split text into fixed-size chunks, so that `chunked_substring` does not have to scan from the start."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)


def chunked_substring(chunks: Column, start: Column, end: Column) -> Column:
    """Extract the zero-based code point range [`start`, `end`) from the output of `chunk_text`."""
    first_chunk, last_chunk = (
        F.floor(offset / _CHUNK_CHARS).cast("int") for offset in (start, end)
    )
    enclosing_text = F.array_join(
        F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
    )
    return F.substr(enclosing_text, start % _CHUNK_CHARS + 1, end - start)
