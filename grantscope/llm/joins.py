"""Join group- and id-level results back to documents while avoiding skew and minimizing shuffled text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.operators.joins import null_safe_join
from grantscope.operators.skew import MAX_HOT_KEYS, get_rows_per_task

_BLOOM_BITS_PER_KEY = 32
# Maximum number of rows, of two longs each, in the Bloom filter's broadcast bitmap.
_MAX_SIEVE_WORDS = 2**21


def join_groups(df: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join `df` to `groups` on `keys`, using null-safe equality.

    `groups` has one row per key, with the row count in `size`, and is read twice. Groups too large for
    one task are salted. Only these hot keys are broadcast, at most `MAX_HOT_KEYS` of them.
    """
    rows_per_task = get_rows_per_task(df.sparkSession)
    hot_groups = (
        groups.filter(F.col("size") > rows_per_task)
        .orderBy(F.desc("size"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = F.broadcast(
        hot_groups.select(*keys, F.ceil(F.col("size") / rows_per_task).alias("_salt"))
    )
    num_salts = F.coalesce("_salt", F.lit(1))
    salted = null_safe_join(df, hot_keys, keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*df.columns), num_salts)
    )
    replicated = null_safe_join(groups, hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return null_safe_join(salted, replicated, [*keys, "_salt"]).drop("_salt")


class BloomFilter:
    """A size-bounded Bloom filter on one column, used to prefilter rows before a shuffle or expensive computation.

    It has no false negatives, so it only affects performance. The false positive rate is about 3% for up
    to four million keys; beyond that the rate rises and fewer rows are filtered out.
    """

    def __init__(self, wanted: DataFrame, key: str):
        """Build the filter from the keys in `wanted`, which is read more than once and should be materialized."""
        num_words = min(
            wanted.count() * _BLOOM_BITS_PER_KEY // 64 + 1, _MAX_SIEVE_WORDS
        )
        hash_expr = f"xxhash64(bigint(`{key}`))"
        self._word = F.expr(f"pmod(shiftright({hash_expr}, 6), {num_words})")
        self._bit = F.expr(f"shiftleft(1L, int({hash_expr} & 63))")
        self._bitmap = wanted.groupBy(self._word).agg(F.bit_or(self._bit))

    def passed(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives."""
        return self._part(df, True)

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the complement of `passed`: rows whose key is definitely not in the filter."""
        return self._part(df, False)

    def _part(self, df: DataFrame, keep_matches: bool) -> DataFrame:
        prefix = "_sieve"
        while any(name.lower().startswith(prefix) for name in df.columns):
            prefix += "_"
        word_col = f"{prefix}_word"
        bits_col = f"{prefix}_bits"
        joined = df.join(
            F.broadcast(self._bitmap.toDF(word_col, bits_col)),
            self._word == F.col(word_col),
            "left",
        )
        is_set = F.coalesce(bits_col, F.lit(0)).bitwiseAND(self._bit) != 0
        return joined.filter(is_set if keep_matches else ~is_set).drop(
            word_col, bits_col
        )
