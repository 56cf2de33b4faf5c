"""Builders for small input tables. All test data is synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

ORG = "org"

_STRING_LIST_TYPE = pa.list_(pa.string())
_MEMBER_TYPE = pa.struct(
    [("member_id", pa.string()), ("email", pa.string()), ("with_admin", pa.bool_())]
)
_COLUMN_TYPES = {
    **dict.fromkeys(["pos", "request_id", "seq"], pa.int64()),
    **dict.fromkeys(["with_grant", "force_destroy"], pa.bool_()),
    **dict.fromkeys(
        ["children", "privileges", "privileges_with_grant", "admin_members", "members"],
        _STRING_LIST_TYPE,
    ),
    "role_members": pa.list_(_MEMBER_TYPE),
    "fetched_at": pa.timestamp("us", "UTC"),
    "status": pa.int32(),
}
COLUMNS = {
    "storage_profiles": "storage_profile_id account_id region bucket role_arn external_id access_policy trust_policy",
    "warehouses": "warehouse_id warehouse_name storage_profile_id region pos",
    "catalog_databases": "database_id warehouse_id database_name location",
    "org_members": "member_id email pos",
    "catalog_roles": "role_id role_name children role_members",
    "role_credentials": "credential_id kind name role_id aws_role_arn",
    "role_grants": "role_id warehouse_id database_id privilege with_grant",
    "declared_objects": "address side kind object_id name parent_id region role_arn external_id location "
    "force_destroy child_name",
    "grant_sets": "address side scope warehouse_id database_id role_id database_name role_name privileges "
    "privileges_with_grant",
    "membership_sets": "address side role_name admin_members members",
    "lookup_requests": "request_id verb kind ref_id ref_name",
    "api_responses": "seq kind target warehouse_id fetched_at status body",
}


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write an input table as Parquet. `organization_id` defaults to `ORG`, and other missing columns to null."""
    first_column, *other_columns = COLUMNS[name].split()
    schema = pa.schema(
        [
            (column, _COLUMN_TYPES.get(column, pa.string()))
            for column in (first_column, "organization_id", *other_columns)
        ]
    )
    assert all(
        set(row) <= set(schema.names) for row in rows
    ), f"unknown column in {name}"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([{"organization_id": ORG, **row} for row in rows], schema),
        path,
    )


def write_tables(folder: Path, **tables: list[dict]) -> Path:
    assert set(tables) <= set(COLUMNS)
    for name in COLUMNS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return folder


def read_table(folder: Path, name: str) -> list[dict]:
    return pq.read_table(folder / f"{name}.parquet").to_pylist()


def role(name, children=(), members=(), admins=(), **columns):
    """Build a catalog role with ID `<name>-id`. Each member `p` gets the ID `p` and the email `p@x`."""
    memberships = [(member_id, False) for member_id in members] + [
        (member_id, True) for member_id in admins
    ]
    role_members = [
        {"member_id": member_id, "email": f"{member_id}@x", "with_admin": is_admin}
        for member_id, is_admin in memberships
    ]
    return {
        "role_id": f"{name}-id",
        "role_name": name,
        "children": list(children),
        "role_members": role_members,
        **columns,
    }


def directory(*member_ids):
    return [
        {"member_id": member_id, "email": f"{member_id}@x", "pos": pos}
        for pos, member_id in enumerate(member_ids)
    ]


def grant(privilege, with_grant=False, **columns):
    key = {"warehouse_id": "w", "database_id": "d", "role_id": "r-id"}
    return {**key, "privilege": privilege, "with_grant": with_grant, **columns}


def make_grant_set(side, privileges=None, with_grant=None, **columns):
    key = {
        "address": "a",
        "scope": "database",
        "warehouse_id": "w",
        "database_id": "d",
        "role_id": "r-id",
    }
    return {
        **key,
        "side": side,
        "privileges": privileges,
        "privileges_with_grant": with_grant,
        **columns,
    }


def make_membership_set(side, role_name, admins=(), members=(), **columns):
    email_lists = {
        "admin_members": [f"{member_id}@x" for member_id in admins],
        "members": [f"{member_id}@x" for member_id in members],
    }
    return {
        "address": f"{role_name}-people",
        "side": side,
        "role_name": role_name,
        **email_lists,
        **columns,
    }


def make_declared_object(side, kind, address, **columns):
    return {"side": side, "kind": kind, "address": address, **columns}


def make_request(request_id, kind, ref_id=None, ref_name=None, verb="lookup"):
    return {
        "request_id": request_id,
        "verb": verb,
        "kind": kind,
        "ref_id": ref_id,
        "ref_name": ref_name,
    }


def timestamp_at(hours: float) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_response(
    seq, kind, body, *, target="t", status=200, hour=None, warehouse_id="w"
):
    """Build an API response fetched at `hour` (default: `seq`). A non-null, non-string body is serialized to JSON."""
    return {
        "seq": seq,
        "kind": kind,
        "target": target,
        "warehouse_id": warehouse_id,
        "fetched_at": timestamp_at(seq if hour is None else hour),
        "status": status,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
    }


def make_grants_body(*privileges, role_id="r-id"):
    """Build the body of a grants API response."""
    return [
        {"role": {"id": role_id}, "privilege": privilege} for privilege in privileges
    ]
