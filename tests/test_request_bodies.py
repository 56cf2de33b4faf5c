"""Tests for the exact serialization of request bodies. All member data is synthetic."""

import json
from pathlib import Path

from grantscope.jobs import changes
from tests.support.results import rows
from tests.support.tables import (
    make_declared_object,
    directory,
    make_membership_set,
    role,
)


def read_written_requests(target):
    """Return a sorted list of (phase partition, body) pairs, one per line in the request files."""
    files = Path(target).glob("*/requests/phase=*/*.json")
    lines = (
        (path.parent.name, line)
        for path in files
        for line in path.read_bytes().splitlines()
    )
    return sorted((phase, json.loads(line)["body"]) for phase, line in lines)


def test_members_are_added_as_objects_and_removed_as_ids_with_admins_first(
    spark, catalog, target
):
    folder = catalog(
        org_members=directory(
            "ann", "bo", "Cy", "zed", "é", 'q"\\/\t', "both", "\U0001f600", "￮"
        ),
        catalog_roles=[
            role("team", members=["ann", "both", "zed"], admins=["both"]),
            role("fresh"),
            role("settled", members=["ann"]),
            role("dropped", members=["bo"], admins=["ann"]),
        ],
        membership_sets=[
            make_membership_set("recorded", "team"),
            make_membership_set(
                "desired", "team", ["zed"], ["é", "bo", "Cy", 'q"\\/\t', "bo"]
            ),
            make_membership_set("desired", "fresh", ["\U0001f600", "￮"]),
            *(
                make_membership_set(side, "settled", members=["ann"])
                for side in ("desired", "recorded")
            ),
            make_membership_set("recorded", "dropped"),
        ],
    )
    team_add_body = (
        '[{"memberId":"zed","withAdmin":true},{"memberId":"Cy","withAdmin":false},{"memberId":"bo","withAdmin":false},'
        r'{"memberId":"q\"\\/\t","withAdmin":false},{"memberId":"é","withAdmin":false}]'
    )
    fresh_add_body = (
        '[{"memberId":"￮","withAdmin":true},{"memberId":"\U0001f600","withAdmin":true}]'
    )
    expected = {
        ("org", "team", "remove", 1, 4, '["both","ann","both","zed"]'),
        ("org", "dropped", "remove", 1, 1, '["bo"]'),
        ("org", "team", "add", 2, 5, team_add_body),
        ("org", "fresh", "add", 2, 2, fresh_add_body),
    }
    for _ in range(2):
        assert rows(changes.member_change_batches(spark, folder, target)) == expected
        assert read_written_requests(target) == sorted(
            (f"phase={row[3]}", row[5]) for row in expected
        )


def test_large_role_is_split_into_sorted_batches_covering_all_members(spark, catalog):
    member_ids = [f"p{i:03d}" for i in range(200)]
    desired_set = make_membership_set(
        "desired", "all", member_ids[150:], member_ids[:150]
    )
    folder = catalog(
        org_members=directory(*member_ids),
        catalog_roles=[role("all")],
        membership_sets=[desired_set],
    )
    batches = rows(
        changes.member_change_batches(spark, folder, batch_size=50),
        "part",
        "entries",
        "body",
    )
    members_by_part = {
        part: [(not item["withAdmin"], item["memberId"]) for item in json.loads(body)]
        for part, _, body in batches
    }
    assert sorted(members_by_part) == [1, 2, 3, 4]
    assert all(
        members_by_part[part] == sorted(members_by_part[part])
        and entries == len(members_by_part[part]) < 80
        for part, entries, _ in batches
    )
    assert sorted(sum(members_by_part.values(), [])) == sorted(
        (i < 150, member_id) for i, member_id in enumerate(member_ids)
    )


def test_each_edge_change_is_one_request_to_parent_role(spark, catalog, target):
    def make_edge(side, child):
        return make_declared_object(
            side, "role_edge", f"to {child}", name="top", child_name=child
        )

    folder = catalog(
        catalog_roles=[role("top", ["old", "stays", "by hand"])],
        declared_objects=[
            *(
                make_edge("recorded", child)
                for child in ("old", "old", "stays", "gone already")
            ),
            *(
                make_edge("desired", child)
                for child in ("stays", "new", 'a/"b" 語 ', None)
            ),
        ],
    )
    expected_bodies = [
        ("phase=1", '{"roleName":"old"}'),
        ("phase=2", r'{"roleName":"a/\"b\" 語 "}'),
        ("phase=2", '{"roleName":"new"}'),
    ]
    for _ in range(2):
        batches_df = changes.edge_change_batches(spark, folder, target)
        assert read_written_requests(target) == expected_bodies
    assert rows(batches_df) == {
        ("org", "top", "remove", 1, 1, expected_bodies[0][1]),
        *(("org", "top", "add", 2, 1, body) for _, body in expected_bodies[1:]),
    }
