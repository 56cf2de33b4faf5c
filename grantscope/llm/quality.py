"""Evaluate documents against heuristic quality rules, and hosts by the failure rate of their documents."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions.columns import let
from grantscope.llm.columns import (
    NON_WHITESPACE_PATTERN,
    isin_sorted,
    collapse_whitespace,
    text_or_empty,
)
from grantscope.llm.joins import join_groups
from grantscope.session import materialize_table

RULES = ("too_short", "repetitive", "symbol_heavy", "repeats_lines")

_SYMBOL_PATTERN = "[#*$%&|<>]"
_NGRAM_SIZE = 3
_HOST_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*+://)?(?:[^/?#@]*+@)?(?:www\.)?(\[[^\]]*+\]|[^/?#:]*+)"
)
# To bound memory use, text is split into words and lines in chunks of roughly this many characters.
_CHUNK_CHARS = 2**16


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds, and the failure rate above which an entire host is blocked.

    The weight of the prior on host failure rates is a pseudo-count of documents, estimated from the data
    and clamped to `prior_weights`. The upper bound applies when sampling noise explains all variance between hosts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 25
    max_duplicate_line_percent: int = 50
    max_host_failure_rate: float = 0.5
    prior_weights: tuple[float, float] = (2.0, 1000.0)


def extract_host(source: Column) -> Column:
    """Return the lowercase domain of a URL or bare hostname without `www.`, or null if there is none."""
    return F.nullif(
        F.regexp_extract(F.lower(F.trim(source)), _HOST_PATTERN, 1), F.lit("")
    )


def _hash_ngrams(spaced: Column) -> Column:
    """Return the 64-bit hash of each word n-gram, in order. Chunks use a lookahead to complete their last n-grams."""

    def hash_chunk(words: Column) -> Column:
        start_words = F.slice(
            words, 1, F.greatest(F.size(words) - (_NGRAM_SIZE - 1), F.lit(0))
        )
        return F.transform(
            start_words,
            lambda word, idx: F.xxhash64(
                word, *(words[idx + n] for n in range(1, _NGRAM_SIZE))
            ),
        )

    chunk_pattern = rf"[^ ].{{0,{_CHUNK_CHARS}}}+[^ ]*+"
    chunks = F.regexp_extract_all(
        spaced,
        F.lit(
            rf"(?s)(?=({chunk_pattern}(?: [^ ]++){{0,{_NGRAM_SIZE - 1}}})){chunk_pattern}"
        ),
    )
    return F.flatten(
        F.transform(chunks, lambda chunk: let(F.split(chunk, " "), hash_chunk))
    )


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words covered by an n-gram whose hash occurs more than once."""

    def find_duplicates(sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes, lambda value, idx: value == F.get(sorted_hashes, idx + 1)
        )

    def count_covered_words(duplicate_flags: Column) -> Column:
        def is_covered(is_duplicate: Column, idx: Column) -> Column:
            return F.greatest(
                is_duplicate,
                *(F.get(duplicate_flags, idx - lag) for lag in range(1, _NGRAM_SIZE)),
            )

        return F.size(
            F.filter(
                F.concat(duplicate_flags, F.lit([False] * (_NGRAM_SIZE - 1))),
                is_covered,
            )
        )

    def count_or_zero(duplicate_hashes: Column) -> Column:
        return F.when(
            F.size(duplicate_hashes) > 0,
            let(isin_sorted(hashes, duplicate_hashes), count_covered_words),
        ).otherwise(0)

    return let(let(F.sort_array(hashes), find_duplicates), count_or_zero)


def _summarize_line_chunks(text: Column) -> Column:
    """Return the number of non-blank lines (`size`) and the `distinct` non-blank lines in each chunk."""

    def summarize_lines(lines: Column) -> Column:
        return F.struct(
            F.size(lines).alias("size"), F.array_distinct(lines).alias("distinct")
        )

    def summarize_chunk(chunk: Column) -> Column:
        return let(
            F.filter(
                F.split(chunk, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
            ),
            summarize_lines,
        )

    return F.transform(
        F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{_CHUNK_CHARS}}}+[^\n]*+"), 0),
        summarize_chunk,
    )


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Compute the per-row metrics used by the quality rules.

    `word_chars` counts code points in words, `n_lines` counts non-blank lines, and `n_dup_lines` counts those
    that duplicate an earlier line. `n_repeat_words` counts words in a trigram that occurs more than once.
    Texts are processed in chunks, so a long one needs little more memory than one number per word.
    """
    df = docs.select(
        "doc_id",
        extract_host(F.col("source")).alias("host"),
        text_or_empty().alias("text"),
    )
    df = df.withColumns(
        {
            "spaced": F.trim(collapse_whitespace(F.col("text"))),
            "lines": _summarize_line_chunks(F.col("text")),
        }
    )
    df = df.withColumn(
        "gaps", F.expr("octet_length(spaced) - octet_length(replace(spaced, ' '))")
    )
    n_lines = F.aggregate("lines.size", F.lit(0), lambda acc, x: acc + x)
    metrics = {
        "n_words": F.expr("if(spaced = '', 0, gaps + 1)"),
        "word_chars": F.length("spaced") - F.col("gaps"),
        "n_symbols": F.octet_length("text")
        - F.octet_length(F.regexp_replace("text", _SYMBOL_PATTERN, "")),
        "n_dup_lines": n_lines - F.size(F.array_distinct(F.flatten("lines.distinct"))),
        "n_repeat_words": let(_hash_ngrams(F.col("spaced")), _count_repeated_words),
        "n_lines": n_lines,
    }
    return df.select(
        "doc_id",
        *(metric.cast("long").alias(name) for name, metric in metrics.items()),
        "host",
    )


def apply_rules(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Add a violation flag for each rule in `RULES`, and a `failed` flag that is true if any rule is violated."""
    violations = {
        "too_short": F.col("n_words") < rules.min_words,
        "repetitive": 100 * F.col("n_repeat_words")
        > rules.max_repeat_percent * F.col("n_words"),
        "symbol_heavy": 100 * F.col("n_symbols")
        > rules.max_symbols_per_100_words * F.col("n_words"),
        "repeats_lines": 100 * F.col("n_dup_lines")
        > rules.max_duplicate_line_percent * F.col("n_lines"),
    }
    return metrics_df.withColumns(violations).withColumn("failed", F.greatest(*RULES))


def fit_beta_prior(
    host_stats: DataFrame, rules: QualityRules = QualityRules()
) -> tuple[float, float]:
    """Fit a beta prior (alpha, beta) on the true host failure rates using the method of moments.

    Observed rates include sampling noise, especially for small hosts, so only the excess variance reflects
    real differences between hosts. Hosts are weighted equally, so a very large one can't dominate the prior.
    """
    moments = host_stats.selectExpr(
        "avg(failures / size)", "var_pop(failures / size)", "avg(1 / size)"
    )
    mean, variance, mean_inverse_size = moments.first()
    if mean is None:
        return 1.0, 1.0
    min_weight, max_weight = rules.prior_weights
    correlation = (
        (variance / (mean * (1 - mean)) - mean_inverse_size) / (1 - mean_inverse_size)
        if 0 < mean < 1 and mean_inverse_size < 1
        else 0
    )
    weight = (
        min(max(1 / correlation - 1, min_weight), max_weight)
        if correlation > 0
        else max_weight
    )
    return mean * weight, (1 - mean) * weight


def evaluate_hosts(flagged_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return one row per host with its `size`, total and per-rule failures, smoothed failure rate and blocked flag.

    `host_failure_rate` is the posterior mean, so hosts with few documents shrink toward the prior mean.
    A host is blocked only if both its posterior and observed rates exceed the threshold, so the prior can prevent
    a block but never cause one. Documents without a host form one row that has a null rate and is never blocked.
    """
    count_exprs = [F.count("*").alias("size"), F.count_if("failed").alias("failures")]
    host_stats = materialize_table(
        flagged_df.groupBy("host").agg(
            *count_exprs, *(F.count_if(rule).alias(rule) for rule in RULES)
        )
    )
    alpha, beta = fit_beta_prior(host_stats.filter("host IS NOT NULL"), rules)
    posterior_rate = F.when(
        F.isnotnull("host"),
        F.round((F.col("failures") + alpha) / (F.col("size") + alpha + beta), 9),
    )
    is_blocked = F.isnotnull("host") & (
        F.least(posterior_rate, F.expr("failures / size")) > rules.max_host_failure_rate
    )
    return host_stats.withColumns(
        {"host_failure_rate": posterior_rate, "host_blocked": is_blocked}
    )


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's metrics, rule violations and host status.

    `kept` is true if the document passes every rule and its host, extracted from `source`, is not blocked.
    Texts are read once and never shuffled. Each input row yields one output row and counts toward its host,
    including duplicates and rows with a null id. A null or empty text is flagged as too short. A document
    without a source is evaluated on document-level rules only. A value exactly at a threshold passes.
    """
    flagged_df = apply_rules(materialize_table(compute_quality_metrics(docs)), rules)
    host_stats = evaluate_hosts(flagged_df, rules).select(
        "host", "size", "host_failure_rate", "host_blocked"
    )
    joined_df = join_groups(flagged_df, host_stats, ["host"]).withColumnRenamed(
        "size", "host_documents"
    )
    return joined_df.withColumn("kept", ~F.col("failed") & ~F.col("host_blocked"))
