"""Generate a small synthetic catalog with a high density of edge cases.

Values are sampled from small pools, so nulls, duplicates, ties, cycles, dangling IDs, cross-organization
references and special characters occur in far more combinations than they do in realistic data.
"""

import json
from random import Random

from tests.support.tables import COLUMNS, timestamp_at

_ORGANIZATIONS = ["o1", "o2"]
# U+FF5E sorts before the emoji by code point, but after it in UTF-16.
_NAMES = [
    "a",
    "A",
    "a ",
    "a/b",
    "b",
    "b > c",
    'q"\\',
    "",
    "é",
    "é",
    "～",
    "\U0001f600",
    "c",
    "d",
]
_EMAILS = [
    "ann@x",
    "Ann@x",
    " bob@x",
    "bob@x",
    "c,d@x",
    "～@x",
    "\U0001f600@x",
    "eve@x",
    "",
]
_PRIVILEGES = [
    "LIST_TABLES",
    "FUTURE_SELECT",
    "FUTURE_UPDATE",
    "FUTURE_DROP_TABLE",
    "MODIFY_DATABASE",
]
_EDGE_CASE_PRIVILEGES = [
    "FUTURE_MODIFY_DATABASE",
    "FUTURE_LIST_TABLES",
    "FUTURE_MANAGE_GRANTS_TABLE",
    "list_tables",
    'é"\n',
]
_BUCKETS = ["b", "b", "b.1", "b_1", "b%", 'b"\\', "", "b*", "b\n\U0001f600"]
_CREDENTIAL_KINDS = ["service_account", "iam_role_mapping"]
_OBJECT_KINDS = [
    "storage_profile",
    "warehouse",
    "database",
    "role",
    "role_edge",
    *_CREDENTIAL_KINDS,
]
_PARENT_KINDS = {"warehouse": "storage_profile", "database": "warehouse"}
_OBJECT_COUNTS = {
    "storage_profile": 20,
    "warehouse": 3,
    "database": 6,
    "role": 12,
    "member": 12,
    "credential": 8,
}
_SERVICE_ARN = "arn:aws:iam::000000000000:root"
_SIGNER_ARN = "arn:aws:iam::000000000000:role/CatalogSigner*"


def _make_id(organization: str, kind: str, index: int) -> str:
    return f"0000000{organization[1]}-000{list(_OBJECT_COUNTS).index(kind)}-4000-a000-{index:012x}"


class _OrganizationGenerator:
    def __init__(self, rng: Random, name: str):
        self.random, self.name = rng, name
        self.pick = rng.choice
        self.children = {
            parent: self.some(self.text, 2)
            for parent in _NAMES[: _OBJECT_COUNTS["role"]]
        }

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def maybe(self, value, nulls: float = 0.08):
        return None if self.chance(nulls) else value

    def some(self, factory, max_size: int, nulls: float = 0.08):
        return self.maybe(
            [
                self.maybe(factory(), nulls)
                for _ in range(self.random.randint(0, max_size))
            ],
            nulls,
        )

    def text(self):
        return self.pick(_NAMES)

    def flag(self):
        return self.pick([True, False, False, None])

    def ids(self, kind: str) -> list[str]:
        return [
            _make_id(self.name, kind, index) for index in range(_OBJECT_COUNTS[kind])
        ]

    def pointer(self, kind: str) -> str:
        if self.chance(0.08):
            return self.pick(
                [
                    _make_id(self.name, kind, 99),
                    _make_id(self.pick(_ORGANIZATIONS), kind, 0),
                ]
            )
        return self.pick(self.ids(kind))

    def target(self) -> dict:
        index = self.random.randrange(_OBJECT_COUNTS["database"] + 1) // self.pick(
            [1, 3, 6]
        )
        warehouse_id = (
            self.pointer("warehouse")
            if self.chance(0.05)
            else self.ids("warehouse")[index % 2]
        )
        return {
            "warehouse_id": warehouse_id,
            "database_id": _make_id(self.name, "database", index),
        }

    def privilege(self, edge_case_rate: float) -> str:
        return self.pick(
            _EDGE_CASE_PRIVILEGES if self.chance(edge_case_rate) else _PRIVILEGES
        )

    def sparse(self, **fields) -> dict:
        """Build a JSON object with some fields randomly omitted or set to null."""
        return {
            key: self.maybe(value, 0.05)
            for key, value in fields.items()
            if not self.chance(0.05)
        }

    def json_text(self, document):
        text = json.dumps(
            document, ensure_ascii=self.chance(0.5), indent=self.pick([None, 1])
        )
        malformed = [
            None,
            "",
            "null",
            "7",
            "<html>",
            text[:-1],
            text + " x",
            text + text,
            text.replace('"', "'"),
        ]
        schema_mismatch = json.dumps(
            {"message": "no"} if isinstance(document, list) else [document]
        )
        return (
            self.pick([*malformed, schema_mismatch])
            if self.chance(0.15)
            else self.pick(["", "\n "]) + text
        )

    def one_or_many(self, factory):
        return factory() if self.chance(0.4) else self.some(factory, 3)

    def access_policy(self, bucket: str):
        actions = [
            "s3:*",
            "*",
            "S3:get*",
            "s3:?etObject",
            "s3:*Bucket*n",
            "s3:ListBucket",
            "s3:PutObject",
            "s3:.*",
        ]
        arn = f"arn:aws:s3:::{bucket}"
        resources = [
            "*",
            arn,
            f"{arn}/*",
            f"{arn}*",
            "arn:aws:s3:::b?1",
            "arn:aws:s3:::b??",
            "*:b_1",
            "*:b.1",
            "*%",
        ]

        def make_statement():
            return self.sparse(
                Effect=self.pick(["Allow", "Allow", "Allow", "Deny", "allow"]),
                Action=self.one_or_many(lambda: self.pick(actions)),
                Resource=self.one_or_many(lambda: self.pick(resources)),
            )

        return self.json_text(self.sparse(Statement=self.one_or_many(make_statement)))

    def trust_policy(self):
        def make_principal():
            return self.pick([_SERVICE_ARN, _SERVICE_ARN, "*"])

        def make_statement():
            return self.sparse(
                Effect=self.pick(["Allow", "Allow", "Deny"]),
                Principal=(
                    make_principal()
                    if self.chance(0.2)
                    else self.sparse(AWS=self.one_or_many(make_principal))
                ),
                Action=self.one_or_many(
                    lambda: self.pick(["sts:AssumeRole", "sts:TagSession", "sts:*"])
                ),
                Condition=self.sparse(
                    StringEquals=self.sparse(
                        **{"sts:ExternalId": self.pick(_ORGANIZATIONS)}
                    ),
                    ArnLike=self.sparse(
                        **{
                            "aws:PrincipalArn": self.pick(
                                [_SIGNER_ARN, _SIGNER_ARN, "*"]
                            )
                        }
                    ),
                ),
            )

        return self.json_text(self.sparse(Statement=self.one_or_many(make_statement)))

    def storage_profiles(self):
        for profile_id in self.ids("storage_profile"):
            bucket = self.pick([*_BUCKETS, self.name])
            yield {
                "storage_profile_id": profile_id,
                **{
                    column: self.maybe(self.pick("xy"))
                    for column in ("account_id", "region", "role_arn")
                },
                "bucket": self.maybe(bucket),
                "external_id": self.maybe(self.pick(_ORGANIZATIONS)),
                "access_policy": self.access_policy(bucket),
                "trust_policy": self.trust_policy(),
            }

    def warehouses(self):
        for index, warehouse_id in enumerate(self.ids("warehouse")):
            yield {
                "warehouse_id": warehouse_id,
                "warehouse_name": self.pick(["a", "a", "", 'q"\\', None]),
                "storage_profile_id": self.maybe(self.pointer("storage_profile")),
                "region": self.maybe(self.pick(["x", "$1\\"]), 0.3),
                "pos": -index,
            }

    def catalog_databases(self):
        for index, database_id in enumerate(self.ids("database")):
            path = self.pick(["", "/", "/a", "/a//", "/a/b", "/a/b_copy", "/a//b/c"])
            yield {
                "database_id": database_id,
                "warehouse_id": (
                    self.ids("warehouse")[index % 2]
                    if index < 5
                    else self.pointer("warehouse")
                ),
                "database_name": _NAMES[index],
                "location": (
                    self.pick([None, "//", "s3://"])
                    if self.chance(0.2)
                    else f"s3://b{path}"
                ),
            }

    def org_members(self):
        positions = self.random.sample(range(100), _OBJECT_COUNTS["member"])
        emails = [*_EMAILS, "ann@x", "bob@x", None]
        for member_id, email, pos in zip(
            self.ids("member"), emails, positions, strict=True
        ):
            yield {"member_id": member_id, "email": email, "pos": pos}

    def email(self):
        return self.pick(
            ["an@x", " BOB@y ", "\U0001f601@x", "nobody@x"]
            if self.chance(0.06)
            else _EMAILS
        )

    def catalog_roles(self):
        def make_member():
            return {
                "member_id": self.maybe(self.pointer("member")),
                "email": self.email(),
                "with_admin": self.flag(),
            }

        for role_id, (name, children) in zip(
            self.ids("role"), self.children.items(), strict=True
        ):
            members = self.some(make_member, 4, nulls=0.04)
            yield {
                "role_id": role_id,
                "role_name": name,
                "children": children,
                "role_members": members,
            }

    def role_credentials(self):
        for credential_id in [*self.ids("credential"), self.ids("member")[0]]:
            yield {
                "credential_id": credential_id,
                "kind": self.pick([*_CREDENTIAL_KINDS * 4, "unheard_of"]),
                "name": self.maybe(self.text(), 0.3),
                "role_id": self.maybe(self.pointer("role")),
                "aws_role_arn": self.maybe("x", 0.3),
            }

    def role_grants(self):
        def make_grant():
            scope = {"database_id": None} if self.chance(0.3) else {}
            return {
                **self.target(),
                **scope,
                "privilege": self.privilege(0.25),
                "with_grant": self.flag(),
            }

        template = [make_grant() for _ in range(12)]
        for role_id in [
            *self.ids("role"),
            _make_id(self.name, "role", 99),
            _make_id("o1", "role", 0),
        ]:
            grants = self.pick(
                [template, template[1:], [], *[self.some(make_grant, 8, nulls=0)] * 3]
            )
            yield from ({**row, "role_id": role_id} for row in grants)

    def sides(self, address: str, row_factory, drift_rate: float):
        """Yield an address's base row for a random subset of sides, resampling some values to simulate drift."""
        base_row = row_factory()
        for side, probability in {
            "desired": 0.8,
            "recorded": 0.7,
            "legacy": 0.15,
            "unheard_of": 0.03,
        }.items():
            if self.chance(probability):
                overrides = {
                    column: value
                    for column, value in row_factory().items()
                    if self.chance(drift_rate)
                }
                yield {**base_row, **overrides, "address": address, "side": side}

    def declared_object(self, kind: str) -> dict:
        id_kind = kind if kind in _OBJECT_COUNTS else "credential"
        index = self.random.randrange(min(_OBJECT_COUNTS[id_kind] + 1, len(_NAMES)))
        name = _NAMES[index]
        return {
            "kind": (
                self.pick([*_OBJECT_KINDS, "unheard_of"]) if self.chance(0.05) else kind
            ),
            "object_id": self.maybe(_make_id(self.name, id_kind, index)),
            "name": self.maybe(
                self.pick(
                    ["new", "newer", "newest", name, name, name, name, name, name]
                )
            ),
            "parent_id": self.maybe(self.pointer(_PARENT_KINDS.get(kind, "role"))),
            **{
                column: self.maybe(self.pick("xy"))
                for column in ("region", "role_arn", "external_id", "location")
            },
            "force_destroy": self.flag(),
            "child_name": self.pick(
                [*(self.children.get(name) or []) * 3, self.text()]
            ),
        }

    def declared_objects(self):
        for index, kind in enumerate([*_OBJECT_KINDS, "role", "role_edge"] * 10):
            yield from self.sides(
                f"object.{index}", lambda kind=kind: self.declared_object(kind), 0.15
            )

    def grant_sets(self):
        def make_row():
            return {
                "scope": self.pick(
                    ["database"] * 12 + ["warehouse"] * 6 + ["unheard_of"]
                ),
                **{
                    column: self.maybe(value, 0.05)
                    for column, value in self.target().items()
                },
                "role_id": self.maybe(self.pointer("role"), 0.05),
                "database_name": self.maybe(self.pick(_NAMES[:3])),
                "role_name": self.maybe(self.text()),
                "privileges": self.some(lambda: self.privilege(0.05), 3, nulls=0.04),
                "privileges_with_grant": self.some(
                    lambda: self.privilege(0.05), 2, nulls=0.04
                ),
            }

        for index in range(70):
            yield from self.sides(f"grants.{index}", make_row, 0.15)

    def membership_sets(self):
        def make_row():
            email_lists = {
                "admin_members": self.some(self.email, 1, 0.04),
                "members": self.some(self.email, 3, 0.04),
            }
            return {"role_name": self.maybe(self.text()), **email_lists}

        for index in range(14):
            yield from self.sides(f"people.{index}", make_row, 0.3)

    def lookup_requests(self):
        for _ in range(60):
            yield {
                "verb": self.pick(["lookup"] * 20 + ["unheard_of"]),
                "kind": self.pick(
                    [
                        "warehouse",
                        "compute_config",
                        "role",
                        "storage_profile",
                        "iam_policy",
                    ]
                ),
                "ref_id": self.pick([None, None, None, "", self.pointer("warehouse")]),
                "ref_name": self.maybe(
                    self.pick(["a", self.text(), self.pick(_BUCKETS)])
                ),
            }
        for _ in range(8):
            database = "/".join(self.target().values())
            parent = self.pick(list(self.children))
            import_ids = {
                "storage_profile": self.pick(_BUCKETS),
                "warehouse": self.pointer("warehouse"),
                "database": self.pick(
                    [
                        database,
                        database,
                        database.upper(),
                        f"{database}\n",
                        f"{database}/",
                    ]
                ),
                "role_edge": f"{parent}/{self.pick(self.children[parent] or ['a'])}",
                "database_grants": f"{database}/{self.text()}",
                **dict.fromkeys(
                    ["role", "membership", "warehouse_grants", "unheard_of"],
                    self.text(),
                ),
                **dict.fromkeys(_CREDENTIAL_KINDS, self.pointer("credential")),
            }
            for kind, import_id in import_ids.items():
                ref_id = (
                    self.pick([None, "", "/", database])
                    if self.chance(0.2)
                    else import_id
                )
                yield {"verb": "import", "kind": kind, "ref_id": ref_id}

    def document(self, kind: str, depth: int = 0):
        def make_member():
            return self.sparse(
                id=self.pointer("member"), email=self.email(), withAdmin=self.flag()
            )

        def make_grant():
            grantee = self.sparse(id=self.pick(self.ids("role")[:3]), name=self.text())
            return self.sparse(
                role=grantee,
                privilege=self.pick(_PRIVILEGES[:2]),
                withGrant=self.flag(),
            )

        def make_string_fields(*fields: str):
            return self.sparse(**{field: self.text() for field in fields})

        match kind:
            case "warehouses":
                return (
                    self.some(
                        lambda: make_string_fields(
                            "id", "name", "Name", "region", "storage_profile_id"
                        ),
                        4,
                    )
                    or []
                )
            case "members":
                return self.some(make_member, 4) or []
            case "grants":
                return self.some(make_grant, 10) or []
            case "database":
                return self.sparse(
                    namespace=self.some(self.text, 3),
                    properties=make_string_fields("location", "Location"),
                )
            case "role":
                children = self.some(
                    lambda: self.document("role", depth + 1), 2 - depth
                )
                role_id = self.pick(self.ids("role")[:3])
                return self.sparse(
                    id=role_id,
                    name=self.text(),
                    children=children,
                    members=self.some(make_member, 5),
                )
            case _:
                return make_string_fields(
                    "name",
                    "role_id",
                    "aws_role_arn",
                    "account_id",
                    "region",
                    "bucket",
                    "external_id",
                )

    def api_responses(self):
        warehouse_id = self.ids("warehouse")[0]
        kinds = [
            "warehouses",
            "members",
            "database",
            "storage_profile",
            *_CREDENTIAL_KINDS,
            "unheard_of",
        ]
        for kind in [*kinds, *["role", "grants"] * 4] * 10:
            targets = (
                [warehouse_id, *self.ids("database")[:3]]
                if kind == "grants"
                else _NAMES[:4]
            )
            yield {
                "kind": kind,
                "target": self.pick(targets),
                "warehouse_id": self.maybe(warehouse_id),
                "fetched_at": timestamp_at(
                    self.pick([0, 24, 96, 168, 264, 300])
                    + self.pick([0, 0, 0.001, 0.5, 1])
                ),
                "status": self.pick([200] * 12 + [199, 299, 300, 404, 404, 500]),
                "body": self.json_text(self.document(kind)),
            }


def generate_edge_case_catalog(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    generators = [_OrganizationGenerator(rng, name) for name in _ORGANIZATIONS]
    sequence_columns = {"lookup_requests": "request_id", "api_responses": "seq"}
    tables = {}
    for name in COLUMNS:
        rows = [
            {**row, "organization_id": generator.name}
            for generator in generators
            for row in getattr(generator, name)()
        ]
        rng.shuffle(rows)
        if name in sequence_columns:
            rows = [
                {**row, sequence_columns[name]: index} for index, row in enumerate(rows)
            ]
        if name in (
            "role_grants",
            "declared_objects",
            "grant_sets",
            "membership_sets",
            "api_responses",
        ):
            rows += rng.sample(rows, len(rows) // 5)
        tables[name] = rows
    return tables
