"""Tests for reports on small catalogs, against hand-computed results. All IDs, policies and bodies are synthetic."""

import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from grantscope.catalog.policies import SERVICE_PRINCIPAL
from grantscope.cli import JOBS
from tests.support.results import rows
from tests.support.tables import (
    timestamp_at,
    make_declared_object,
    directory,
    grant,
    make_grant_set,
    make_grants_body,
    make_membership_set,
    make_request,
    make_response,
    role,
    write_tables,
)

READ = "FUTURE_SELECT"
WRITE = "FUTURE_UPDATE"
LIST = "LIST_TABLES"


def make_database(database_id, location=None, warehouse_id="w", **columns):
    identity_columns = {"database_id": database_id, "database_name": database_id}
    return {
        **identity_columns,
        "warehouse_id": warehouse_id,
        "location": location,
        **columns,
    }


def make_warehouse(warehouse_id, storage_profile_id, pos):
    return {
        "warehouse_id": warehouse_id,
        "storage_profile_id": storage_profile_id,
        "pos": pos,
    }


def epoch_seconds_at(hour):
    return timestamp_at(hour).timestamp()


# Role "mid" inherits from "r"; "mid" and "loop" inherit from each other, forming a cycle.
HIERARCHY_CATALOG = {
    "catalog_roles": [
        role("r", ["mid"], admins=["ann"]),
        role("mid", ["loop"], ["bob"]),
        role("loop", ["mid", "unknown"]),
        role("idle"),
    ],
    "role_credentials": [
        {"credential_id": "bot", "kind": "service_account", "role_id": "loop-id"}
    ],
    "org_members": directory("ann", "bob", "cat"),
    "catalog_databases": [make_database("d"), make_database("e")],
    "role_grants": [
        grant(READ, True),
        *[grant(READ, role_id="mid-id")] * 2,
        grant(WRITE, role_id="mid-id", database_id=None),
        grant(WRITE, None, role_id="loop-id", database_id=None),
        grant("MODIFY_DATABASE", role_id="loop-id"),
    ],
    "grant_sets": [
        make_grant_set("recorded"),
        make_grant_set("desired", [READ, LIST]),
        make_grant_set("recorded", address="b", role_id="loop-id"),
        make_grant_set(
            "desired", None, [WRITE], address="c", role_id="mid-id", scope="warehouse"
        ),
    ],
    "declared_objects": [
        make_declared_object(
            "recorded", "role", "forced", name="mid", force_destroy=True
        )
    ],
}

DECLARED_CATALOG = {
    "catalog_roles": [role("r", ["s", "ghost"], ["ann", "stranger"]), role("s")],
    "org_members": directory("ann"),
    "storage_profiles": [
        {"storage_profile_id": "p", "bucket": "b", "external_id": "org"},
        {"storage_profile_id": "q", "bucket": "b", "external_id": "other"},
    ],
    "warehouses": [
        make_warehouse("w", "p", 0),
        make_warehouse("lost", "no-profile", 1),
    ],
    "catalog_databases": [
        make_database("d"),
        make_database("stray", warehouse_id="no-warehouse"),
    ],
    "role_credentials": [
        {"credential_id": "bot", "kind": "service_account", "role_id": "no-role"}
    ],
    "role_grants": [
        *map(grant, ["DO", "RO", "O", "DRO"]),
        grant("FUTURE_LIST_TABLES", True, database_id=None),
        grant("X", role_id="s-id"),
    ],
    "grant_sets": [
        make_grant_set("desired", ["D", "DO", "DR", "DRO"]),
        make_grant_set("recorded", ["R", "RO", "DR", "DRO"]),
        *(
            make_grant_set("desired", [None] * size, address=name, role_id="typo")
            for size, name in enumerate("yx")
        ),
    ],
    "membership_sets": [
        make_membership_set("recorded", "r", members=["ann"]),
        make_membership_set("desired", "r", admins=["ann"]),
        make_membership_set("desired", "r", address="rival"),
    ],
    "declared_objects": [
        make_declared_object(
            "recorded", "database", "db", object_id="d", name="d", parent_id="w"
        ),
        make_declared_object("recorded", "role_edge", "kept", name="r", child_name="s"),
        make_declared_object("desired", "role_edge", "kept", name="r", child_name="s"),
        make_declared_object("recorded", "role_edge", "cut", name="s", child_name="r"),
        make_declared_object(
            "recorded", "role_edge", "moved", name="nobody", child_name="r"
        ),
        make_declared_object("desired", "role_edge", "moved", name="s", child_name="s"),
    ],
    "lookup_requests": [
        make_request(1, "role", ref_name="r"),
        make_request(2, "role", ref_name="R"),
        make_request(3, "storage_profile", ref_name="b"),
        make_request(4, "storage_profile"),
    ],
}

BUCKET = "arn:aws:s3:::b"
OBJECTS = "arn:aws:s3:::b/*"
BUCKET_ACTIONS = ["s3:ListBucket", "s3:GetBucketLocation", "s3:GetBucketNotification"]
OBJECT_ACTIONS = [
    "s3:GetObject",
    "s3:DeleteObject",
    "s3:PutObjectAcl",
    "s3:AbortMultipartUpload",
]
EDITED_ACCESS_STATEMENTS = [
    {"Effect": "Allow", "Action": BUCKET_ACTIONS, "Resource": BUCKET},
    {"Effect": "Allow", "Action": [*OBJECT_ACTIONS, "s3:put*"], "Resource": [OBJECTS]},
    {"Effect": "Deny", "Action": "s3:DeleteObject", "Resource": "*"},
]
UNCONDITIONAL_TRUST_STATEMENT = json.dumps(
    {
        "Effect": "Allow",
        "Action": "sts:AssumeRole",
        "Principal": {"AWS": SERVICE_PRINCIPAL},
    }
)
STORAGE_CATALOG = {
    "storage_profiles": [
        {
            "storage_profile_id": "edited",
            "bucket": "b",
            "access_policy": '{"Statement":[],'
            + json.dumps({"Statement": EDITED_ACCESS_STATEMENTS})[1:],
            "trust_policy": '{"Statement":[{"Sid":"a","Sid":"b","Effect":"Allow","Principal":"*"},%s]}'
            % UNCONDITIONAL_TRUST_STATEMENT,
        },
        {
            "storage_profile_id": "cut-off",
            "bucket": "both",
            "access_policy": '{"Statement":[',
        },
        {"storage_profile_id": "foreign", "bucket": "both", "organization_id": "other"},
    ],
    "warehouses": [make_warehouse("w", "edited", 0), make_warehouse("v", "cut-off", 1)],
    "catalog_databases": [
        make_database("fine", "s3://b/x/"),
        make_database("inside", "s3://b/x/y/z"),
        make_database("beside", "s3://b_copy/x"),
        make_database("nowhere"),
        make_database("shared", "s3://both", "v"),
        make_database("intruder", "s3://b/x", organization_id="other"),
    ],
}

ADMINS_BODY = {
    "members": [
        {"id": member_id, "withAdmin": True} for member_id in ("ann", "bob", "cat")
    ]
}
POLLED_CATALOG = {
    "catalog_roles": [role("r", members=["bob"], admins=["ann"])],
    "grant_sets": [make_grant_set("desired", ["A"], database_id="t")],
    "api_responses": [
        make_response(1, "grants", make_grants_body("A")),
        make_response(2, "grants", make_grants_body("A", "B")),
        make_response(3, "grants", None, status=404),
        make_response(4, "grants", make_grants_body("A")),
        make_response(5, "grants", '[]],"x":[1'),
        make_response(6, "grants", '[]],"closed":true}'),
        make_response(7, "role", {"id": "first", **ADMINS_BODY}, target="r"),
        make_response(8, "role", {"id": "first"}, target="s"),
        make_response(9, "role", {"id": "second", **ADMINS_BODY}, target="r"),
        make_response(10, "role", '{}],"closed":true} <html>', target="r"),
    ],
}

# Job name -> (input tables, columns to compare, expected rows).
CASES = {
    "role_blast_radius": (
        HIERARCHY_CATALOG,
        "role_name descendants member_count credential_count unused",
        [
            ("r", 2, 2, 1, False),
            ("mid", 1, 1, 1, False),
            ("loop", 1, 1, 1, False),
            ("idle", 0, 0, 0, True),
        ],
    ),
    "role_delete_impact": (
        HIERARCHY_CATALOG,
        "role_name member_count edge_count grant_count blocked",
        [
            ("r", 1, 1, 1, True),
            ("mid", 1, 3, 2, False),
            ("loop", 0, 3, 2, True),
            ("idle", 0, 0, 0, False),
        ],
    ),
    "database_access_review": (
        HIERARCHY_CATALOG,
        "database_id readers writers droppers administrators",
        [("d", 3, 2, 0, 2), ("e", 0, 2, 0, 0)],
    ),
    "top_privileged_principals": (
        HIERARCHY_CATALOG,
        "place principal_id permissions grantable",
        [(1, "bot", 3, 1), (2, "bob", 3, 1), (3, "ann", 1, 1)],
    ),
    "offboarding_impact": (
        {**HIERARCHY_CATALOG, "role_credentials": []},
        "member_id sole_permissions sole_admin_roles",
        [("ann", 0, 1), ("bob", 2, 0)],
    ),
    "redundant_grants": (
        HIERARCHY_CATALOG,
        "role_id privilege with_grant covered_by",
        [("mid-id", READ, False, "r")],
    ),
    "privilege_rollup": (
        HIERARCHY_CATALOG,
        "level scope privilege grant_count grantable role_count",
        [
            (3, "database", READ, 2, 1, 2),
            (3, "database", "MODIFY_DATABASE", 1, 0, 1),
            (3, "warehouse", WRITE, 2, 0, 2),
            (2, "database", None, 3, 1, 3),
            (2, "warehouse", None, 2, 0, 2),
            (1, None, None, 5, 1, 3),
            (0, None, None, 5, 1, 3),
        ],
    ),
    "plan_access_impact": (
        HIERARCHY_CATALOG,
        "principal_id privilege impact",
        [
            *(
                (principal, READ, "grant_option_lost")
                for principal in ("ann", "bob", "bot")
            ),
            *((principal, LIST, "gained") for principal in ("ann", "bob", "bot")),
            *((principal, "MODIFY_DATABASE", "lost") for principal in ("bob", "bot")),
            *(
                (principal, WRITE, "grant_option_gained")
                for principal in ("bob", "bot")
            ),
        ],
    ),
    "three_way_grant_drift": (
        DECLARED_CATALOG,
        "privilege state",
        [
            ("D", "pending_add"),
            ("DO", "already_added"),
            ("DR", "revoked_by_hand"),
            ("RO", "pending_remove"),
            ("R", "already_removed"),
            ("O", "granted_by_hand"),
        ],
    ),
    "diff_grants": (
        DECLARED_CATALOG,
        "privilege action phase",
        [("D", "add", 2), ("DO", "add", 2), ("R", "remove", 1), ("RO", "remove", 1)],
    ),
    "diff_memberships": (
        DECLARED_CATALOG,
        "email with_admin action",
        [("ann@x", False, "remove"), ("ann@x", True, "add")],
    ),
    "diff_role_edges": (
        DECLARED_CATALOG,
        "parent_role_name child_role_name action",
        [("s", "r", "remove"), ("nobody", "r", "remove"), ("s", "s", "add")],
    ),
    "managed_grants": (
        DECLARED_CATALOG,
        "privilege",
        [("DO",), ("RO",), ("O",), ("DRO",)],
    ),
    "unmanaged_grants": (
        DECLARED_CATALOG,
        "privilege target_managed",
        [("X", True), ("FUTURE_LIST_TABLES", False)],
    ),
    "expand_future_grants": (
        DECLARED_CATALOG,
        "database_id role_id privilege with_grant",
        [("d", "r-id", LIST, True)],
    ),
    "refresh_role_edges": (
        DECLARED_CATALOG,
        "address code",
        [("cut", "edge_missing"), ("moved", "parent_missing")],
    ),
    "competing_declarations": (
        DECLARED_CATALOG,
        "subject declarations addresses agree",
        [("w/d/typo", 2, "x,y", True), ("r", 2, "r-people,rival", False)],
    ),
    "check_desired_references": (
        DECLARED_CATALOG,
        "address attribute code",
        [
            *((name, "database_id", "destroyed") for name in "axy"),
            *((name, "role_id", "not_found") for name in "xy"),
        ],
    ),
    "check_references": (
        DECLARED_CATALOG,
        "source_table object_id code value",
        [
            ("storage_profiles", "q", "wrong_external_id", "other"),
            ("warehouses", "lost", "dangling", "no-profile"),
            ("catalog_databases", "stray", "dangling", "no-warehouse"),
            ("role_credentials", "bot", "dangling", "no-role"),
            ("catalog_roles", "r-id", "dangling", "ghost"),
            ("catalog_roles", "r-id", "dangling", "stranger"),
        ],
    ),
    "management_coverage": (
        DECLARED_CATALOG,
        "kind observed managed share",
        [
            *((kind, 2, 0, 0.0) for kind in ("storage_profile", "warehouse", "role")),
            *((kind, 2, 1, 0.5) for kind in ("database", "role_edge")),
            ("service_account", 1, 0, 0.0),
        ],
    ),
    "resolve_roles": (
        DECLARED_CATALOG,
        "request_id role_id resolved",
        [(1, "r-id", True), (2, None, False)],
    ),
    "resolve_storage_profiles": (
        DECLARED_CATALOG,
        "request_id storage_profile_id external_id resolved",
        [(3, "p", "org", True), (4, None, None, False)],
    ),
    "database_location_audit": (
        STORAGE_CATALOG,
        "database_id status",
        [
            ("fine", "ok"),
            ("inside", "ok"),
            ("beside", "outside_bucket"),
            ("nowhere", "no_location"),
            ("shared", "shared_bucket"),
            ("intruder", "no_bucket"),
        ],
    ),
    "overlapping_database_locations": (
        STORAGE_CATALOG,
        "outer_database_id inner_database_id relation same_organization",
        [
            ("fine", "inside", "nested", True),
            ("fine", "intruder", "same", False),
            ("intruder", "inside", "nested", False),
        ],
    ),
    "policy_drift": (
        STORAGE_CATALOG,
        "storage_profile_id effect action drift",
        [
            ("edited", "Allow", "s3:PutBucketNotification", "missing"),
            ("edited", "Allow", "s3:PutObject", "missing"),
            ("edited", "Allow", "s3:put*", "extra"),
            ("edited", "Deny", "s3:DeleteObject", "extra"),
            *((name, None, None, "unreadable") for name in ("cut-off", "foreign")),
        ],
    ),
    "policy_action_coverage": (
        {"storage_profiles": STORAGE_CATALOG["storage_profiles"][:2]},
        "action verdict",
        [
            ("s3:PutBucketNotification", "not_allowed"),
            ("s3:DeleteObject", "denied"),
            *(
                (name, "allowed")
                for name in {*BUCKET_ACTIONS, *OBJECT_ACTIONS, "s3:PutObject"}
                - {"s3:DeleteObject"}
            ),
            *(
                (name, "unreadable")
                for name in (
                    *BUCKET_ACTIONS,
                    *OBJECT_ACTIONS,
                    "s3:PutObject",
                    "s3:PutBucketNotification",
                )
            ),
        ],
    ),
    "trust_policy_audit": (
        STORAGE_CATALOG,
        "storage_profile_id code value",
        [
            ("edited", "foreign_principal", "*"),
            ("edited", "missing_action", "sts:TagSession"),
            ("edited", "wrong_external_id", None),
            ("edited", "wrong_signer", None),
            *((name, "unreadable", None) for name in ("cut-off", "foreign")),
        ],
    ),
    "scan_grants": (POLLED_CATALOG, "privilege", [("A",)]),
    "ingest_catalog_export": (
        POLLED_CATALOG,
        "kind outcome responses",
        [
            *(
                ("grants", *outcome_count)
                for outcome_count in (
                    ("loaded", 1),
                    ("superseded", 3),
                    ("malformed", 2),
                )
            ),
            *(
                ("role", *outcome_count)
                for outcome_count in (
                    ("loaded", 2),
                    ("superseded", 1),
                    ("malformed", 1),
                )
            ),
        ],
    ),
    "grant_history": (
        POLLED_CATALOG,
        "privilege first_seq valid_from valid_to sightings",
        [
            ("A", 1, epoch_seconds_at(1), epoch_seconds_at(3), 2),
            ("B", 2, epoch_seconds_at(2), epoch_seconds_at(3), 1),
            ("A", 4, epoch_seconds_at(4), None, 1),
        ],
    ),
    "role_identity_changes": (
        POLLED_CATALOG,
        "seq event previous_value",
        [(8, "renamed", "r"), (9, "recreated", "first")],
    ),
    "stream_drift_alerts": (
        POLLED_CATALOG,
        "seq role_id missing extra",
        [(2, "r-id", 0, 1)],
    ),
    "stream_admin_promotions": (
        POLLED_CATALOG,
        "member_id was_member first_seen last_seen",
        [
            ("bob", True, epoch_seconds_at(7), epoch_seconds_at(9)),
            ("cat", False, epoch_seconds_at(7), epoch_seconds_at(9)),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield a future per job. Jobs run concurrently because they mostly wait on inputs this small."""

    def run_job(name, folder):
        return JOBS[name](spark, write_tables(folder, **CASES[name][0])).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
        for name in CASES
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_report_matches_expected_rows(results, name):
    _, columns, expected = CASES[name]
    assert rows(results[name].result(), *columns.split()) == set(expected)
