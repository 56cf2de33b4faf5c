"""Tests for lookups and the JSON documents rendered from them."""

import json

from grantscope.jobs import inventory, storage
from grantscope.sources.versions import VersionedOutput
from tests.support.results import to_multiset, rows
from tests.support.tables import ORG, make_request

SPECIAL_CHARS_TEXT = 'a"b\\c\n\U0001f600'


def make_warehouse(warehouse_id, name, pos):
    return {
        "warehouse_id": warehouse_id,
        "warehouse_name": name,
        "region": "us-west-2",
        "pos": pos,
    }


def test_warehouse_lookup_prefers_id_over_name_and_uses_first_match(spark, catalog):
    lookups = [
        (None, "main"),
        ("second", "other"),
        ("unknown", "main"),
        ("", "main"),
        (None, ""),
        (None, None),
    ]
    folder = catalog(
        warehouses=[
            make_warehouse("second", "main", 2),
            make_warehouse("first", "main", 1),
            make_warehouse("unnamed", "", 3),
        ],
        lookup_requests=[
            make_request(request_id, "warehouse", *lookup)
            for request_id, lookup in enumerate(lookups)
        ],
    )
    resolved_ids = dict(
        rows(inventory.resolve_warehouses(spark, folder), "request_id", "warehouse_id")
    )
    assert resolved_ids == {0: "first", 1: "second", 2: None, 3: None, 4: None, 5: None}


def test_duplicate_email_resolves_to_last_listed_member(spark, catalog):
    members = [
        {"member_id": "late", "email": "a@x", "pos": 9},
        {"member_id": "early", "email": "a@x", "pos": 1},
    ]
    assert rows(inventory.member_directory(spark, catalog(org_members=members))) == {
        (ORG, "a@x", "late", 2)
    }


def test_rendered_policies_escape_special_characters_and_pass_audits(
    spark, catalog, target
):
    identity = {"principal": "arn:service", "signer": "arn:signer*"}
    folder = catalog(
        lookup_requests=[make_request(1, "iam_policy", ref_name=SPECIAL_CHARS_TEXT)]
    )
    inventory.render_bucket_policies(spark, folder, target, **identity)
    documents = dict(
        rows(VersionedOutput(spark, target).read("documents"), "policy", "document")
    )

    assert json.loads(documents["read_only"]) == {
        "Version": "2012-10-17",
        "Statement": [
            {
                "Effect": "Allow",
                "Action": [
                    "s3:ListBucket",
                    "s3:GetBucketLocation",
                    "s3:GetBucketNotification",
                ],
                "Resource": [f"arn:aws:s3:::{SPECIAL_CHARS_TEXT}"],
            },
            {
                "Effect": "Allow",
                "Action": ["s3:GetObject"],
                "Resource": [f"arn:aws:s3:::{SPECIAL_CHARS_TEXT}/*"],
            },
        ],
    }
    assert json.loads(documents["trust"])["Statement"] == [
        {
            "Effect": "Allow",
            "Principal": {"AWS": "arn:service"},
            "Action": ["sts:AssumeRole", "sts:TagSession"],
            "Condition": {
                "StringEquals": {"sts:ExternalId": ORG},
                "ArnLike": {"aws:PrincipalArn": "arn:signer*"},
            },
        }
    ]

    profile = {
        "bucket": SPECIAL_CHARS_TEXT,
        "access_policy": documents["read_write"],
        "trust_policy": documents["trust"],
    }
    deployed_folder = catalog(storage_profiles=[{"storage_profile_id": "p", **profile}])
    assert storage.policy_drift(spark, deployed_folder).isEmpty()
    assert storage.trust_policy_audit(spark, deployed_folder, **identity).isEmpty()
    assert to_multiset(
        storage.policy_action_coverage(spark, deployed_folder), "verdict"
    ) == {("allowed",): 9}


def test_rendered_compute_configs_escape_special_characters(spark, catalog, target):
    folder = catalog(
        warehouses=[make_warehouse("w", SPECIAL_CHARS_TEXT, 1)],
        lookup_requests=[
            make_request(1, "compute_config", "w"),
            make_request(2, "compute_config", "unknown"),
        ],
    )
    inventory.render_compute_configs(
        spark, folder, target, uri_template="https://{region}.example/"
    )
    output = VersionedOutput(spark, target)
    ((document,),) = rows(output.read("documents"), "document")
    iceberg_config, spark_config = json.loads(document)
    assert iceberg_config == {
        "Classification": "iceberg-defaults",
        "Properties": {"iceberg.enabled": "true"},
    }
    assert (
        spark_config["Properties"][f"spark.sql.catalog.{SPECIAL_CHARS_TEXT}.uri"]
        == "https://us-west-2.example/"
    )
    assert rows(output.read("findings"), "subject", "code") == {("2", "not_found")}
