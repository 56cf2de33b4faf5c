"""Detect license notices with ordered regex rules, using only built-in Spark functions and no shuffle.

A single prefilter pass extracts the keywords in each text, and only the rules for those keywords are
evaluated. Rules are embedded as a literal, so the query plan does not grow with the number of rules.
"""

import json
from collections.abc import Iterable, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions.columns import let, make_struct
from grantscope.llm.columns import prefix_scan, text_or_empty
from grantscope.llm.license_rules import RULES, SCORES, Priority, Rule

# Any non-alphanumeric ASCII character.
_SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_RULE_SCHEMA = (
    "struct<rule: int, regex: string, priority: int, label: string, score: double>"
)


def normalize_words(text: Column) -> Column:
    """Collapse each run of separators to a single space, with one leading and one trailing space."""
    return F.regexp_replace(
        F.concat(F.lit(" "), text, F.lit(" ")),
        rf"{_SEPARATOR}(?:{_SEPARATOR}++|(?<!\x20))",
        " ",
    )


def _count_spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))


def _build_trie_regex(words: Iterable[str]) -> str:
    """Build a regex matching any of the words, longest first, as a trie to avoid trying each word in turn."""
    groups = groupby(sorted(words, reverse=True), lambda word: word[:1])
    branches = [
        letter and letter + _build_trie_regex(word[1:] for word in group)
        for letter, group in groups
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def _select_candidate_rules(words: Column, rules: Sequence[Rule]) -> Column:
    """Return the rules whose keyword occurs in `words`, the output of `normalize_words`."""

    def json_literal(value: object, schema: str) -> Column:
        return F.from_json(F.lit(json.dumps(value)), schema)

    rule_records = [
        {
            "rule": rule_id,
            "regex": f"(?i) (?:{rule.pattern})(?= )",
            "score": SCORES[rule.priority],
            **vars(rule),
        }
        for rule_id, rule in enumerate(rules)
    ]
    keywords = [rule.keyword for rule in rules]
    # Only the longest keyword is matched, so each keyword also maps to the rules of keywords that are its prefixes.
    keyword_index = {
        word: [i for i, prefix in enumerate(keywords) if word.startswith(prefix)]
        for word in dict.fromkeys(keywords)
    }
    rule_table = json_literal(rule_records, f"array<{_RULE_SCHEMA}>")
    ids_by_keyword = json_literal(keyword_index, "map<string, array<int>>")
    matched_keywords = F.array_distinct(
        F.regexp_extract_all(
            words, F.lit(rf"(?i) ({_build_trie_regex(keyword_index)})(?= |v ?\d|\d)")
        )
    )
    rule_ids = F.array_distinct(
        F.flatten(
            F.transform(
                matched_keywords, lambda keyword: ids_by_keyword[F.lower(keyword)]
            )
        )
    )
    return F.transform(rule_ids, lambda rule_id: rule_table[rule_id])


def _find_rule_matches(words: Column, rule: Column) -> Column:
    """Return a rule's matches from left to right, as structs that sort by start, descending length, then rule."""

    def locate_matches(lengths: Column) -> Column:
        def build_detection(end: Column, length: Column) -> Column:
            rule_fields = {
                name: rule[name] for name in ("rule", "priority", "label", "score")
            }
            return make_struct(
                start=end - length, shortness=-length, **rule_fields, end=end
            )

        gaps = F.slice(F.split(words, rule["regex"]), 1, F.size(lengths))
        ends = prefix_scan(
            F.zip_with(gaps, lengths, lambda gap, length: _count_spaces(gap) + length),
            lambda a, b: a + b,
        )
        return F.when(
            F.size(lengths) > 0, F.zip_with(ends, lengths, build_detection)
        ).otherwise(F.array())

    return let(
        F.transform(F.regexp_extract_all(words, rule["regex"], 0), _count_spaces),
        locate_matches,
    )


def _flag_overlaps(found: Column) -> Column:
    """Flag sorted detections that overlap a higher-priority one or are contained in an earlier one of equal priority.

    Two prefix scans avoid pairwise comparisons. For each priority level, a forward scan tracks the maximum
    end offset of the detections at or above that level, and a backward scan tracks their next start offset.
    """

    def scan_by_priority(detections: Column, field: str, combine) -> Column:
        def expand_by_priority(detection: Column) -> Column:
            return F.array(
                *(
                    F.when(detection["priority"] >= int(level), detection[field])
                    for level in Priority
                )
            )

        return prefix_scan(
            F.transform(detections, expand_by_priority),
            lambda a, b: F.zip_with(a, b, lambda x, y: combine(x, y)),
        )

    def flag_detections(max_ends: Column, next_starts: Column) -> Column:
        def flag_detection(detection: Column, index: Column) -> Column:
            prev_ends = F.get(max_ends, index - 1)
            priority = detection["priority"]
            overlaps_higher = (F.get(prev_ends, priority + 1) > detection["start"]) | (
                F.get(next_starts[index], priority + 1) < detection["end"]
            )
            suppressed = F.coalesce(
                overlaps_higher | (F.get(prev_ends, priority) >= detection["end"]),
                F.lit(False),
            )
            output_fields = {
                name: detection[name]
                for name in ("start", "end", "rule", "label", "score")
            }
            return make_struct(**output_fields, suppressed=suppressed)

        return F.transform(found, flag_detection)

    min_starts = F.reverse(scan_by_priority(F.reverse(found), "start", F.least))
    return let(
        scan_by_priority(found, "end", F.greatest),
        lambda ends: let(min_starts, lambda starts: flag_detections(ends, starts)),
    )


def get_distinct_labels(detections: Column) -> Column:
    """Return the sorted, distinct, non-null labels of the detections."""
    return F.sort_array(F.array_distinct(F.array_compact(detections["label"])))


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return `doc_id`, `n_words` and `detections` per row, plus the `labels` and max `score` of unsuppressed ones.

    Each detection has zero-based word offsets `start` (inclusive) and `end` (exclusive), and the index of
    its `rule` in `rules`. It is `suppressed` if it overlaps a higher-priority detection or is contained in
    another of equal priority; for identical spans, the earlier rule wins. Matches of one rule never overlap.

    Null or empty text yields no words, no detections and a score of 0. Duplicate rows and rows with a
    null id are scanned like any other.
    """
    if not rules:
        raise ValueError("at least one rule is needed")
    words = F.col("words")
    matches = F.sort_array(
        F.flatten(
            F.transform(
                _select_candidate_rules(words, rules),
                lambda rule: _find_rule_matches(words, rule),
            )
        )
    )
    scanned = docs.select(
        "doc_id", normalize_words(text_or_empty()).alias("words")
    ).select(
        "doc_id",
        (_count_spaces(words) - 1).cast("long").alias("n_words"),
        let(matches, _flag_overlaps).alias("detections"),
    )
    unsuppressed = F.filter("detections", lambda detection: ~detection["suppressed"])
    score = F.coalesce(F.array_max(unsuppressed["score"]), F.lit(0.0))
    return scanned.withColumns(
        {"labels": get_distinct_labels(unsuppressed), "score": score}
    )
