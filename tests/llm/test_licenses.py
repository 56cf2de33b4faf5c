"""Test license scans against a brute-force reference that runs every rule and compares detections pairwise."""

import re
from collections import Counter
from random import Random
from re import _parser as regex_parser

import pytest

from grantscope.llm import jobs
from grantscope.llm.license_rules import RULES, SCORES, Priority, Rule
from grantscope.llm.licenses import scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support.results import to_multiset, get_physical_plan, rows

# Synthetic license notices mapped to their expected labels after suppression.
NOTICES = {
    "Released under the MIT License.": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache-2.0",
    "See the GNU Lesser General Public License for details.": "lgpl",
    "LGPL-2.1 or GPLv3": "gpl-3.0 lgpl-2.1",
    "the GNU General Public License as published by\n * the Free Software Foundation; either version 2 of the "
    "License, or (at your option) any later version": "gpl-2.0-or-later",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc-4.0",
    "https://creativecommons.org/licenses/by-nc-sa/3.0/": "cc-by-nc-sa-3.0",
    "// SPDX-License-Identifier: MIT-0": "mit-0",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software": "ofl-1.1",
    "This is not licensed under the GNU General Public License but under the ISC license.": "isc",
    "© Example. All rights reserved.": "proprietary",
    "Submit license plates, or admit licenses; Kaffee mit Milch; an Apache helicopter.": "",
}


def generate_matching_text(parsed_pattern, rng):
    """Generate a random string that matches a parsed regex."""
    text = ""
    for opcode, value in parsed_pattern:
        if opcode.name == "LITERAL":
            text += chr(value)
        elif opcode.name == "NOT_LITERAL":
            text += "x"
        elif opcode.name == "IN":
            text += generate_matching_text([rng.choice(value)], rng)
        elif opcode.name == "BRANCH":
            text += generate_matching_text(rng.choice(value[1]), rng)
        elif opcode.name == "MAX_REPEAT":
            text += "".join(
                generate_matching_text(value[2], rng)
                for _ in range(rng.randint(value[0], min(value[1], 3)))
            )
    return text


def reference_license_scans(records, rules):
    regexes = [
        re.compile(f" (?:{rule.pattern})(?= )", re.IGNORECASE | re.ASCII)
        for rule in rules
    ]
    for doc_id, text in records:
        words = re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", text or "")
        normalized = f" {' '.join(words)} "
        matches = [
            (
                normalized.count(" ", 0, match.start()),
                normalized.count(" ", 0, match.end()),
                rule_id,
            )
            for rule_id, regex in enumerate(regexes)
            for match in regex.finditer(normalized)
        ]
        detections = []
        for start, end, rule_id in sorted(
            matches, key=lambda item: (item[0], -item[1], item[2])
        ):
            priority = rules[rule_id].priority
            suppressed = any(
                (
                    rules[other_id].priority > priority
                    and other_start < end
                    and start < other_end
                )
                or (
                    rules[other_id].priority == priority
                    and other_start <= start
                    and end <= other_end
                    and (other_start - other_end, other_id) < (start - end, rule_id)
                )
                for other_start, other_end, other_id in matches
            )
            detections.append(
                (
                    start,
                    end,
                    rule_id,
                    rules[rule_id].label,
                    SCORES[priority],
                    suppressed,
                )
            )
        unsuppressed = [item for item in detections if not item[5]]
        labels = tuple(sorted({item[3] for item in unsuppressed} - {None}))
        yield doc_id, len(words), tuple(detections), labels, max(
            (item[4] for item in unsuppressed), default=0.0
        )


def test_most_specific_match_takes_precedence(spark):
    actual = rows(
        scan_licenses(create_documents_df(spark, enumerate(NOTICES))),
        "doc_id",
        "labels",
    )
    assert actual == {
        (doc_id, tuple(labels.split()))
        for doc_id, labels in enumerate(NOTICES.values())
    }


def test_keyword_prefilter_and_overlap_resolution_match_reference_for_all_rules(spark):
    rng = Random(1)
    examples = [
        generate_matching_text(regex_parser.parse(rule.pattern), rng)
        for rule in RULES
        for _ in range(4)
    ]
    rng.shuffle(examples)
    texts = [" ".join(examples[i : i + 5]) for i in range(0, len(examples), 5)]
    texts = [
        rng.choice([str.lower, str.title])(text).replace(" ", rng.choice(" -\n"))
        for text in texts
    ]
    records = [
        *enumerate([*texts, *NOTICES, *EDGE_CASE_TEXTS]),
        (0, texts[0]),
        (None, "mit license"),
    ]
    expected = list(reference_license_scans(records, RULES))
    assert to_multiset(scan_licenses(create_documents_df(spark, records))) == Counter(
        expected
    )
    assert {item[2] for row in expected for item in row[2]} == set(range(len(RULES)))


def test_resolves_overlaps_by_priority_containment_and_rule_order(spark):
    rng, words = Random(2), ["aa", "bb", "aa1"]
    phrases = [rng.choices(words, k=rng.randint(1, 4)) for _ in range(25)]
    rules = [
        Rule(f"r{i}", " ".join([keyword.upper(), *rest]), Priority(i % 3))
        for i, (keyword, *rest) in enumerate(phrases)
    ]
    records = [
        (doc_id, " ".join(rng.choices([*words, "cc"], k=25))) for doc_id in range(100)
    ]
    assert to_multiset(
        scan_licenses(create_documents_df(spark, records), rules)
    ) == Counter(reference_license_scans(records, rules))


def test_job_counts_suppressed_name_matches_and_scans_full_text(spark, tmp_path):
    texts = [
        "GNU Lesser General Public License; MIT_LICENSE mit license",
        f"{generate_text(1, 300_000)} {'Apache License. ' * 5000}",
        "mİt license, mit licenseé, mit\xa0license",
        None,
    ]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = jobs.report_licenses(spark, tmp_path)
    assert rows(actual) == {
        (0, 9, 3, 2, 7, "gpl,mit", "gpl,lgpl,mit", 0.7),
        (1, 310_000, 5000, 300_000, 309_998, "apache", "apache", 0.7),
        (2, 5, 0, None, None, "", "mit", 0.7),
        (3, 0, 0, None, None, "", "", 0.0),
    }
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(actual))


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()


def test_rule_requires_exactly_one_keyword(spark):
    with pytest.raises(ValueError, match="capitals"):
        scan_licenses(
            create_documents_df(spark, []), [Rule("x", "no keyword", Priority.NAME)]
        )
