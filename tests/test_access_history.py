"""Test access history replay against hand-computed results. Times are in hours, and all data is synthetic."""

import pytest

from grantscope.jobs.history import access_history
from grantscope.sources.versions import VersionedOutput, Version
from tests.support.results import rows, read_stored_text
from tests.support.tables import (
    timestamp_at,
    grant,
    make_grants_body,
    make_response,
    role,
    write_tables,
)

SECRET = {"credential_secret": "hush"}


def make_role_response(seq, name, hour, *, role_id=None, children=(), members=()):
    list_fields = {
        "children": [{"name": child} for child in children],
        "members": [{"id": member_id} for member_id in members],
    }
    return make_response(
        seq,
        "role",
        {"id": role_id or f"{name}-id", **list_fields},
        target=name,
        hour=hour,
    )


def make_not_found_response(seq, kind, target, hour, **columns):
    return make_response(
        seq, kind, None, target=target, status=404, hour=hour, **columns
    )


def make_credential(name, role_id):
    return {"credential_id": name, "kind": "service_account", "role_id": role_id}


# One organization per scenario: input tables and expected (principal, privilege, with_grant, from, to) rows.
SCENARIOS = {
    "members come and go, and the last answer of an instant counts": (
        {
            "catalog_roles": [role("a", members=["ann", "bo"])],
            "role_grants": [grant("P", role_id="a-id")],
            "api_responses": [
                make_role_response(4, "a", 1, members=["ann", "cy"]),
                make_role_response(1, "a", 2),
                *[make_role_response(2, "a", 2, members=["ann", "bo"])] * 2,
                make_response(3, "role", "{", target="a"),
                make_response(5, "role", {"members": []}, target="a"),
                make_response(6, "role", None, target="a", status=500),
            ],
        },
        {
            ("ann", "P", False, None, None),
            ("bo", "P", False, None, 1),
            ("bo", "P", False, 2, None),
            ("cy", "P", False, 1, 2),
        },
    ),
    "a changed path splits nothing, and a vanished role passes nothing on": (
        {
            "catalog_roles": [
                role("top", ["low"]),
                role("mid", ["low"]),
                role("low", members=["ann"]),
            ],
            "role_grants": [grant("P", role_id="top-id")],
            "api_responses": [
                make_role_response(11, "top", 1, children=["mid"]),
                make_not_found_response(12, "role", "mid", 2),
                make_role_response(13, "mid", 3, children=["low", "top"]),
            ],
        },
        {("ann", "P", False, None, 2), ("ann", "P", False, 3, None)},
    ),
    "a listing replaces the grants of its own warehouse and target": (
        {
            "catalog_roles": [role("r", members=["ann"])],
            "role_grants": [
                grant("LIST_TABLES"),
                grant("Q"),
                grant("W", database_id=None),
            ],
            "api_responses": [
                make_response(
                    21,
                    "grants",
                    [{**make_grants_body("LIST_TABLES")[0], "withGrant": True}],
                    target="d",
                    hour=1,
                ),
                make_response(
                    22, "grants", make_grants_body("LIST_TABLES"), target="d", hour=2
                ),
                make_not_found_response(23, "grants", "d", 3, warehouse_id=None),
                make_not_found_response(24, "grants", "d", 4, warehouse_id="other"),
                make_not_found_response(25, "grants", "w", 5),
            ],
        },
        {
            ("ann", "LIST_TABLES", False, None, 1),
            ("ann", "LIST_TABLES", True, 1, 2),
            ("ann", "LIST_TABLES", False, 2, None),
            ("ann", "Q", False, None, 1),
            ("ann", "W", False, None, 5),
        },
    ),
    "credentials follow the role id, under whichever names it has": (
        {
            "catalog_roles": [role("x"), role("y"), role("boss", ["twin"])],
            "role_credentials": [make_credential("key", "x-id")],
            "role_grants": [
                grant(name.upper(), role_id=f"{name}-id") for name in ("x", "y", "boss")
            ],
            "api_responses": [
                make_role_response(31, "twin", 1, role_id="x-id", members=["ann"]),
                make_response(
                    32,
                    "iam_role_mapping",
                    {"role_id": "y-id", **SECRET},
                    target="key",
                    hour=2,
                ),
                make_response(33, "service_account", SECRET, target="key", hour=3),
                make_response(
                    34,
                    "service_account",
                    '{"credential_secret": "hush',
                    target="key",
                    hour=3,
                ),
                make_response(
                    35, "service_account", {"role_id": "y-id"}, target="new", hour=3
                ),
                make_not_found_response(36, "service_account", "key", 4),
                make_role_response(37, "y", 5, role_id="reborn"),
            ],
        },
        {
            ("key", "X", False, None, 2),
            ("key", "BOSS", False, 1, 2),
            ("key", "Y", False, 2, 4),
            ("new", "Y", False, 3, 5),
            ("ann", "X", False, 1, None),
            ("ann", "BOSS", False, 1, None),
        },
    ),
    "a lasting cycle shares what any of its roles is given": (
        {
            "catalog_roles": [role("p", ["q"], ["ann"]), role("q", ["p"])],
            "api_responses": [
                make_response(
                    41,
                    "grants",
                    make_grants_body("P", role_id="q-id"),
                    target="d",
                    hour=1,
                ),
                make_role_response(42, "q", 2, children=["p"], members=["bo"]),
            ],
        },
        {("ann", "P", False, 1, None), ("bo", "P", False, 2, None)},
    ),
}


@pytest.fixture(scope="module")
def replayed(spark, tmp_path_factory):
    """Run the job with a simulated commit failure, retry it, and return the input folder and target path."""
    tables = {}
    for scenario, (input_tables, _) in SCENARIOS.items():
        for name, records in input_tables.items():
            tables.setdefault(name, []).extend(
                {**row, "organization_id": scenario} for row in records
            )
    folder = write_tables(tmp_path_factory.mktemp("stories"), **tables)
    target = str(tmp_path_factory.mktemp("target"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Version, "commit", lambda version: 1 / 0)
        access_history(spark, folder, target)
    assert VersionedOutput(spark, target).latest() is None
    access_history(spark, folder, target)
    return folder, target


@pytest.mark.parametrize("story", SCENARIOS)
def test_history_matches_expected_intervals(spark, replayed, story):
    history_df = (
        VersionedOutput(spark, replayed[1])
        .read("access_history")
        .filter(f"organization_id = '{story}'")
    )
    assert rows(
        history_df, "principal_id", "privilege", "with_grant", "valid_from", "valid_to"
    ) == {
        (*row[:3], *(hour and timestamp_at(hour).timestamp() for hour in row[3:]))
        for row in SCENARIOS[story][1]
    }


def test_malformed_and_skipped_responses_are_reported_without_secrets(spark, replayed):
    assert rows(
        VersionedOutput(spark, replayed[1]).read("findings"),
        "value",
        "code",
        "attribute",
    ) == {
        ("3", "invalid_json", "body"),
        ("5", "skipped_response", "id"),
        ("23", "skipped_response", "warehouse_id"),
        ("33", "skipped_response", "role_id"),
        ("34", "invalid_json", "body"),
    }
    assert "hush" not in read_stored_text(replayed[1])


def test_rerun_after_commit_is_idempotent(spark, replayed):
    output_before = read_stored_text(replayed[1])
    access_history(spark, *replayed)
    assert (
        read_stored_text(replayed[1]) == output_before
        and len(VersionedOutput(spark, replayed[1]).folder.names()) == 1
    )
