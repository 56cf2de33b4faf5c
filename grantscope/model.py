"""Key columns, object kinds and privilege names of the catalog. Every key starts with the organization id."""

ORG = "organization_id"

ADDRESS = (ORG, "address")
ROLE_ID = (ORG, "role_id")
ROLE_NAME = (ORG, "role_name")
EDGE = (ORG, "parent_role_name", "child_role_name")
MEMBERSHIP = (*ROLE_NAME, "member_id", "with_admin")
PRINCIPAL = (ORG, "principal_kind", "principal_id")

# A null database_id refers to the warehouse itself, so these keys use null-safe equality.
WAREHOUSE = (ORG, "warehouse_id")
GRANT_TARGET = (*WAREHOUSE, "database_id")
GRANT_KEY = (*GRANT_TARGET, "role_id")
GRANT = (*GRANT_KEY, "privilege", "with_grant")
PERMISSION = ("warehouse_id", "database_id", "privilege")

POLLED_OBJECT = (ORG, "kind", "target")
POLL_ORDER = ("fetched_at", "seq")

# Sides of the declared state: desired, recorded by the last run, and recorded in the legacy name-keyed schema.
DESIRED, RECORDED, LEGACY = SIDES = ("desired", "recorded", "legacy")
SCOPES = ("database", "warehouse")

REMOVE, ADD = "remove", "add"
PHASES = {REMOVE: 1, ADD: 2}

CREDENTIAL_KINDS = ("service_account", "iam_role_mapping")

# Attributes that the user must provide for each object kind.
REQUIRED_ATTRIBUTES = {
    "storage_profile": ("name", "region", "role_arn"),
    "warehouse": ("name", "parent_id"),
    "database": ("name", "parent_id"),
    "role": ("name",),
    "role_edge": ("name", "child_name"),
    "service_account": ("name", "parent_id"),
    "iam_role_mapping": ("parent_id", "role_arn"),
}
OBJECT_KINDS = tuple(REQUIRED_ATTRIBUTES)
MANAGED_KINDS = (*OBJECT_KINDS, "membership", "database_grants", "warehouse_grants")

# The object kind referenced by each kind's parent_id.
PARENT_KINDS = {
    "warehouse": "storage_profile",
    "database": "warehouse",
    "service_account": "role",
    "iam_role_mapping": "role",
}

# Deletion order: each kind depends only on kinds in later phases.
TEARDOWN_PHASES = {
    "database_grants": 1,
    "warehouse_grants": 1,
    "membership": 1,
    "role_edge": 1,
    "service_account": 1,
    "iam_role_mapping": 1,
    "database": 2,
    "role": 2,
    "warehouse": 3,
    "storage_profile": 4,
}

# Allowed privilege names by scope. A scope that is missing from a mapping accepts any name.
ENFORCED_PRIVILEGES = {
    "database": (
        "MODIFY_DATABASE",
        "LIST_TABLES",
        "CREATE_TABLE",
        "FUTURE_SELECT",
        "FUTURE_UPDATE",
        "FUTURE_DROP_TABLE",
    ),
}
DOCUMENTED_PRIVILEGES = {
    "database": (
        *ENFORCED_PRIVILEGES["database"],
        "FUTURE_MANAGE_GRANTS_DATABASE",
        "FUTURE_MANAGE_GRANTS_TABLE",
    ),
    "warehouse": (
        "MODIFY_WAREHOUSE",
        "LIST_DATABASES",
        "CREATE_DATABASE",
        "FUTURE_MODIFY_DATABASE",
        "FUTURE_LIST_TABLES",
        "FUTURE_CREATE_TABLE",
        "FUTURE_SELECT",
        "FUTURE_UPDATE",
        "FUTURE_DROP_TABLE",
        "FUTURE_MODIFY_TABLE",
        "FUTURE_MANAGE_GRANTS_DATABASE",
        "FUTURE_MANAGE_GRANTS_TABLE",
    ),
}

# Maps a warehouse privilege to the privilege inherited on each database in that warehouse.
INHERITED_PRIVILEGES = {
    "FUTURE_MODIFY_DATABASE": "MODIFY_DATABASE",
    "FUTURE_LIST_TABLES": "LIST_TABLES",
    "FUTURE_CREATE_TABLE": "CREATE_TABLE",
    "FUTURE_SELECT": "FUTURE_SELECT",
    "FUTURE_UPDATE": "FUTURE_UPDATE",
    "FUTURE_DROP_TABLE": "FUTURE_DROP_TABLE",
    "FUTURE_MANAGE_GRANTS_DATABASE": "FUTURE_MANAGE_GRANTS_DATABASE",
    "FUTURE_MANAGE_GRANTS_TABLE": "FUTURE_MANAGE_GRANTS_TABLE",
}
