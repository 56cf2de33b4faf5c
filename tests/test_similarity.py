"""Tests that similarity joins return the same results as a brute-force pairwise comparison."""

import string
from collections import defaultdict
from itertools import combinations
from random import Random

import pytest

from grantscope.jobs.checks import suggest_member_emails
from grantscope.operators.similarity import (
    find_similar_texts,
    find_similar_sets,
    generate_text_candidates,
)
from tests.support.results import create_df, rows
from tests.support.tables import read_table


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        diagonal, costs[0] = costs[0], row
        for column, right_char in enumerate(right, 1):
            min_cost = min(
                costs[column] + 1,
                costs[column - 1] + 1,
                diagonal + (left_char != right_char),
            )
            diagonal, costs[column] = costs[column], min_cost
    return costs[-1]


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_find_similar_sets_matches_brute_force(either_spark, threshold):
    rng = Random(11)
    sets = [
        set(range(4)),
        set(range(5)),
        set(range(5)),
        set(range(5)),
        set(range(9)),
        set(range(1, 10)),
    ]
    for _ in range(60):
        base = rng.choice(
            [*sets, *[set(rng.sample(range(40), rng.randint(1, 25)))] * 10]
        )
        sets.append(base ^ set(rng.sample(range(40), rng.randint(0, 3))) or {0})
    elements = [
        ("g", owner, item or None) for owner, items in enumerate(sets) for item in items
    ]
    elements_df = create_df(either_spark, elements, "g string, owner int, item int")
    assert rows(
        find_similar_sets(elements_df, ["g"], "owner", ["item"], threshold)
    ) == {
        ("g", left_id, right_id, len(left & right), round(similarity, 9))
        for (left_id, left), (right_id, right) in combinations(enumerate(sets), 2)
        if (similarity := len(left & right) / len(left | right)) >= threshold
    }


def test_find_similar_texts_matches_brute_force(either_spark):
    rng, alphabet = Random(12), "abé\U0001f600"

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    entries = {
        "".join(rng.choices(alphabet, k=length))
        for length in [0, 1, 2, 3, 5, 7, 8, 9, 16, 17, 40] * 4
    }
    probes = {apply_random_edits(entry) for entry in sorted(entries) * 8}
    matches_df = find_similar_texts(
        create_df(either_spark, [(1, text) for text in probes], "g int, probe string"),
        create_df(either_spark, [(1, text) for text in entries], "g int, entry string"),
        ["g"],
    )
    assert rows(matches_df) == {
        (1, probe, entry, distance)
        for probe in probes
        for entry in entries
        if (distance := edit_distance(probe, entry)) <= 2
    }


def test_long_shared_email_domain_does_not_cause_quadratic_candidate_pairs(spark):
    rng = Random(3)
    names = ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(2000)]
    typos = [names[0][1:], f"_{names[1][:5]}_{names[1][6]}", f"{names[2][1:]}_"]

    def create_emails_df(local_parts, column):
        return create_df(
            spark,
            [(1, f"{name}@engineering.example.com") for name in local_parts],
            f"g int, {column} string",
        )

    candidates_df = generate_text_candidates(
        create_emails_df(names[1000:] + typos, "probe"),
        create_emails_df(names[:1000], "entry"),
        ["g"],
    )
    pairs = [
        (row["probe"].split("@")[0], row["entry"].split("@")[0])
        for row in candidates_df.toArrow().to_pylist()
    ]
    assert set(zip(typos, names[:3], strict=True)) <= set(pairs)
    assert len(pairs) < 3 * len(names)


@pytest.mark.parametrize("data", ["tangle", "medium_catalog"])
def test_suggest_member_emails_returns_closest_match(request, spark, data):
    folder = request.getfixturevalue(data)
    ascii_lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    emails_by_org = defaultdict(set)
    for member in read_table(folder, "org_members"):
        emails_by_org[member["organization_id"]] |= {member["email"]} - {None}
    unknown_emails = {
        (row["organization_id"], email)
        for row in read_table(folder, "membership_sets")
        for email in (row["admin_members"] or []) + (row["members"] or [])
        if row["side"] == "desired"
        and email is not None
        and email not in emails_by_org[row["organization_id"]]
    }

    def find_closest_email(organization_id, email):
        normalized = email.strip(" ").translate(ascii_lower)
        distance, closest = min(
            (edit_distance(normalized, e.strip(" ").translate(ascii_lower)), e)
            for e in emails_by_org[organization_id]
        )
        return (closest, distance) if distance <= 2 else (None, None)

    assert unknown_emails
    assert rows(suggest_member_emails(spark, folder)) == {
        (*pair, *find_closest_email(*pair)) for pair in unknown_emails
    }
