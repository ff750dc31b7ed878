"""Generate a small random estate of edge cases: wrong JSON types, nulls, duplicates, cycles and unusual names.

All data is synthetic, including the secret values and the corrupted texts.
"""

import json
import random
from datetime import datetime, timedelta
from typing import Any

WORKSPACES = range(1, 15)
SIDES = ("source", "destination")

JOB_IDS = [7, 70, 123, 99999999999999, 9007199254740993, 1122970317334126, 5, 61, 800]
SCOPES = ["vault", "team keys", "app.v2", "operações", "null", " ", "a'b"]
SECRET_KEYS = ["token", "Token", "senha-padrão", "a.b", "two words", "😀"]
USER_NAMES = ["ann", "Ann", "bob ", "ÉMILE", "émile", "back`tick", "svc", "staff", ""]
GROUPS = ["staff", "Staff", "admins", "ops", "all", "loop"]
CONTAINERS = ["raw", "Raw", " raw ", "gold", "a/b", "a", ""]
OBJECT_PATHS = [
    "x",
    "a/x",
    "a/b/x",
    "a/b/y",
    "a//z",
    "/lead",
    "a/",
    "ab/x",
    "b/c",
    "é/1",
    "é/1",
    "😀",
    "￮",
    "",
]
NOTEBOOKS = ["/n/a", "/n/b", "/n/c d", "/n/é", "/n/v1.2/e", "/n/gone"]
OTHER_FILES = [
    "/dbfs/init.sh",
    "/init.sh",
    "/.keep",
    "/_x",
    "/a.py.bak",
    "/dot.",
    "/b.py\n",
    "/n",
    "/../up",
    "//",
]
TABLES = ["c", "c.s", *(f"c.s.t{i}" for i in range(9)), "c.s.T1", "loc_a", "loc_b"]
MOUNTS = ["/mnt/raw", "/mnt/raw/a", "/mnt/ra", "/mnt/gold/", "/mnt"]
URLS = [
    *(
        f"abfss://raw@old.dfs.example{suffix}"
        for suffix in ("", "/", "/a", "/a//", "/a/b", "/none", "/é")
    ),
    "abfss://gold@older.dfs.example/a",
    "/mnt/raw",
    "/mnt/raw/a/b/",
    "dbfs:/mnt/raw/ab",
    "/mnt/gold/x",
    "/mnt/",
    "dbfs:/other",
    "///",
    "",
    None,
]
ERRORS = [
    None,
    "",
    "disk full",
    " disk full \r\nat line 1",
    "disk full\t",
    "\nlate",
    "Disk full\nagain",
]
SUBNETS = ["host", "workers", "links", "Host", ""]
LONG_NAME = "Ö-\N{KELVIN SIGN}-Very-Long-Name-Of-25-Letters"
# Generated timestamps span the hour skipped by daylight saving time in North America.
BASE_TIME = datetime(2025, 3, 8, 23)


class EdgeCaseEstate:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict[str, Any]]]:
        tables = {
            "migration_requests": [
                self.request(workspace_id) for workspace_id in WORKSPACES[:-1]
            ]
        }
        row_factories = {
            "cloud_resources": self.resources,
            "api_listings": self.listings,
            "asset_definitions": self.definitions,
            "mapping_lines": self.mapping_lines,
            "workspace_files": self.files,
            "storage_objects": self.objects,
            "copy_logs": self.log_lines,
            "workspace_identities": self.identities,
            "catalog_objects": self.catalog,
            "access_grants": self.grants,
            "run_events": self.events,
        }
        for name, make_rows in row_factories.items():
            workspace_sides = [
                (workspace_id, side)
                for workspace_id in WORKSPACES
                for side in SIDES
                if self.chance(0.9)
            ]
            rows = [
                {"workspace_id": w, "side": side, **row}
                for w, side in [*workspace_sides, (1, "other")]
                for row in make_rows()
            ]
            self.random.shuffle(rows)
            tables[name] = rows
        for name, id_column in {
            "storage_objects": "entry_id",
            "copy_logs": "line_id",
            "run_events": "event_id",
        }.items():
            tables[name] = [
                {id_column: row_id, **row} for row_id, row in enumerate(tables[name])
            ]
        for name in (
            "storage_objects",
            "copy_logs",
            "run_events",
            "workspace_identities",
            "access_grants",
        ):
            tables[name] += self.some(tables[name], 0.2)
            self.random.shuffle(tables[name])
        return tables

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def pick(self, *options: Any) -> Any:
        return self.random.choice(options)

    def some(self, options: list, fraction: float = 0.6) -> list:
        return [option for option in options if self.chance(fraction)]

    def times(self, max_count: int) -> range:
        return range(self.random.randint(0, max_count))

    def time(self) -> datetime:
        jitter = timedelta(
            microseconds=self.pick(0, 0, 0, 1, -1, 59_999_999, 1_500_000)
        )
        return BASE_TIME + timedelta(minutes=10 * self.random.randrange(30)) + jitter

    def damage(self, value: Any) -> Any:
        """Return the value with a few random parts dropped or replaced by another JSON type."""
        if self.chance(0.04):
            return self.pick(
                None,
                None,
                "",
                "null",
                "true",
                "7",
                7,
                2.5,
                True,
                [],
                {},
                ["x"],
                {"0": "x"},
            )
        if isinstance(value, dict):
            return {
                key: self.damage(child)
                for key, child in value.items()
                if self.chance(0.95)
            }
        return (
            [self.damage(child) for child in value]
            if isinstance(value, list)
            else value
        )

    def body(self, value: Any) -> str | None:
        json_options = {
            "ensure_ascii": self.chance(0.5),
            "indent": self.pick(None, 1),
            "sort_keys": self.chance(0.5),
        }
        text = json.dumps(self.damage(value), **json_options)
        if self.chance(0.1):
            return self.pick(
                None,
                "",
                "Error: try again",
                text[:-1],
                f"{text} trailing",
                f"{text},{text}",
                f"{text}]",
            )
        return text

    def request(self, workspace_id: int) -> dict[str, Any]:
        required = {
            f"{side}_{name}": "x"
            for side in ("src", "dst")
            for name in ("subscription", "group", "profile")
        }
        required |= {
            "src_workspace": "ws",
            "dst_workspace": self.pick("ws", "ws", LONG_NAME),
        }
        overrides = ("dst_vnet", "dst_location", "dst_cidr", "dst_storage_name")
        flags = {
            name: self.pick(False, False, False, None, True)
            for name in ("skip_infra", "skip_data", "dry_run")
        }
        secrets = {
            scope: {
                key: self.pick("made-up", " ", "") for key in self.some(SECRET_KEYS)
            }
            for scope in self.some(SCOPES)
        }
        return {
            "workspace_id": workspace_id,
            **{
                name: self.pick(None, "", " ") if self.chance(0.04) else value
                for name, value in required.items()
            },
            **{name: self.pick(None, "", "own") for name in overrides},
            **flags,
            "src_account": self.pick("old", "old", "old", "old", "o.d", "", None),
            "dst_account": self.pick("new", "new", "new", "$1\\", "old", None),
            "secret_values": self.body(secrets),
            "sync_storage": self.pick(True, True, True, False, None),
            "started_at": self.time(),
            "freeze_at": self.pick(self.time(), self.time(), None),
        }

    def resources(self) -> list[dict[str, Any]]:
        def make_subnet() -> dict:
            return {
                "name": self.pick(*SUBNETS),
                "addressPrefix": self.pick("10.0.1.0/24", "10.0.1.0/24", None),
                "delegations": [
                    {"serviceName": self.pick("a", "a", "b", "null")}
                    for _ in self.times(2)
                ],
                "networkSecurityGroup": self.pick(
                    None, {}, {"id": "/g/nsg-ws"}, {"id": "/h/nsg-ws"}, {"id": "lost"}
                ),
            }

        def make_connection() -> dict:
            service_id = self.pick("/id/ws", "/id/ws", "/id/x")
            return {
                "privateLinkServiceId": service_id,
                "groupIds": self.some(["", "a", "b"]),
            }

        def make_resource(name: str) -> dict:
            return {
                "id": f"/id/{name}",
                "location": "north",
                "kind": "V2",
                "sku": {"name": "premium"},
                "publicNetworkAccess": self.pick("Disabled", "", None),
                "accessTier": self.pick("Cool", None),
                "identity": {"principalId": self.pick("p1", "p1", "p2", "null", "")},
                "parameters": {
                    "enableNoPublicIp": {"value": self.pick(True, False, "true")},
                    "customVirtualNetworkId": {
                        "value": self.pick(
                            "/n/net", "/n/net", "/n/net", "net", "/n/", "null"
                        )
                    },
                },
                "addressSpace": {
                    "addressPrefixes": self.some(["10.0.0.0/16", "10.1.0.0/16"])
                },
                "subnets": [make_subnet() for _ in self.times(5)],
                "securityRules": [{} for _ in self.times(2)],
                "isHnsEnabled": self.pick(True, True, True, False, "true"),
                "networkRuleSet": {
                    "defaultAction": self.pick("Deny", "Deny", None),
                    "ipRules": self.some([{}, {}]),
                },
                "containers": [{"name": self.pick(*CONTAINERS)} for _ in self.times(4)],
                "cors": self.some([{"maxAge": 1.5}]),
                "subnet": {"id": "/n/net/links"},
                "privateLinkServiceConnections": [
                    make_connection() for _ in self.times(2)
                ],
            }

        optional_resources = {
            "group": ["x"],
            "nsg": ["nsg-ws"],
            "storage": ["own", "wsadls0", "wsadls1", "Z"],
            "connector": ["ac-ws"],
            "endpoint": ["pe-ws", "😀", "￮"],
            "dns_zone": ["privatelink.workspace.example"],
        }
        resources = [("workspace", "ws"), ("vnet", "net")]
        resources += [
            (kind, name)
            for kind, names in optional_resources.items()
            for name in self.some(names, 0.5)
        ]
        return [
            {
                "kind": kind,
                "resource_name": name,
                "body": self.body(make_resource(name)),
            }
            for kind, name in resources
        ]

    def listings(self) -> list[dict[str, Any]]:
        def make_page(
            kind: str, field: str, names: list, scope: str | None = None
        ) -> dict:
            items = [
                self.pick({field: name}, {field: name}, str(name))
                for name in self.some(names)
            ]
            response = self.pick(items, {kind: items}, {kind: items}, {})
            return {"kind": kind, "scope_name": scope, "body": self.body(response)}

        return [
            *(make_page("scopes", "name", SCOPES) for _ in self.times(3)),
            *(make_page("jobs", "job_id", JOB_IDS) for _ in self.times(4)),
            *(
                make_page("secrets", "key", SECRET_KEYS, self.pick(*SCOPES, None))
                for _ in self.times(8)
            ),
            *(make_page("clusters", "name", SECRET_KEYS) for _ in self.times(1)),
        ]

    def job(self, job_id: int) -> dict:
        def make_task() -> dict:
            optional_fields = {
                "run_if": self.pick("ALL_SUCCESS", "ALL_DONE"),
                "existing_cluster_id": self.pick("7", "70", "c", "d", "e", ""),
                "depends_on": [
                    {"task_key": "a", "outcome": self.pick("true", None)}
                    for _ in self.times(2)
                ],
                "notebook_task": {"notebook_path": self.pick(*NOTEBOOKS)},
                "run_job_task": {"job_id": self.pick(*JOB_IDS)},
                "pipeline_task": {"pipeline_id": self.pick("7", "123")},
                "sql_task": {"warehouse_id": self.pick("5", "61")},
                "for_each_task": {
                    "task": {"run_if": "ALL_DONE", "existing_cluster_id": "7"}
                },
            }
            return {
                "task_key": self.pick("load_1", "Load-2", "tidy"),
                **dict(self.some(list(optional_fields.items()), 0.45)),
            }

        schedule = {
            "quartz_cron_expression": "0 0 * * * ?",
            "pause_status": self.pick("PAUSED", "UNPAUSED", None),
        }
        settings = {
            "name": self.pick("daily load", "Daily_Load 2", 'tidy, "up"', "ação K", ""),
            "edit_mode": "LOCKED",
            "tags": {
                "job_id": 1,
                "ratio": 0.75,
                "secret": self.secret_reference(),
                "": None,
            },
            "schedule": self.pick(schedule, schedule, None),
            "job_clusters": self.pick(
                [{"workers": 20000000}], [{"workers": 2e7}], [{"workers": 1e22}], None
            ),
            "tasks": [make_task() for _ in self.times(3)],
        }
        return self.pick(
            {"job_id": job_id, "name": "outer", "settings": settings},
            {"job_id": job_id, **settings},
        )

    def secret_reference(self) -> str:
        return (
            "{{secrets/"
            + self.pick(*SCOPES)
            + "/"
            + self.pick(*SECRET_KEYS, "a/b", "back\\slash")
            + "}}"
        )

    def definitions(self) -> list[dict[str, Any]]:
        def make_asset(kind: str) -> dict:
            storage_types = self.some(["volumes", "abfss", "dbfs", "workspace"], 0.4)
            fields = {
                **dict.fromkeys(
                    [
                        "id",
                        "state",
                        "created_time",
                        "creator_user_name",
                        "warehouse_id",
                    ],
                    "x",
                ),
                f"{kind}_id": "x",
                "name": "a name",
                "cluster_name": "a cluster",
                "policy_id": self.pick("7", "70", "123", ""),
                "conf": {"state": [1, 2.5, None], "login": self.secret_reference() * 2},
                "init_scripts": [
                    {
                        storage_type: {
                            "destination": self.pick(
                                "dbfs:/init.sh", "/init.sh", "/none"
                            )
                        }
                        for storage_type in storage_types
                    }
                    for _ in self.times(3)
                ],
            }
            return self.pick(fields, fields, {"id": "x", "spec": fields})

        jobs = [
            ("job", str(job_id), self.job(job_id)) for job_id in self.some(JOB_IDS, 0.8)
        ]
        kinds = [
            "cluster",
            "cluster",
            "policy",
            "pipeline",
            "warehouse",
            "dashboard",
            "alert",
            "novel",
        ]
        other_assets = [
            (kind, f"{i}/+ %é", make_asset(kind))
            for i, kind in enumerate(self.some(kinds))
        ]
        return [
            {"kind": kind, "asset_id": asset_id, "body": self.body(value)}
            for kind, asset_id, value in jobs + other_assets
        ]

    def mapping_lines(self) -> list[dict[str, Any]]:
        def make_line() -> str | None:
            name = self.pick(
                "plain", 'a, "b"', " padded ", "", "two\r\nlines", "back\\slash"
            )
            full_line = f"{self.pick(*JOB_IDS, '', ' 7')},{self.pick(*JOB_IDS, '?', '?', '', 'abc')},{name}"
            return self.pick(None, "", "7", "7,70") if self.chance(0.1) else full_line

        kinds = (
            "job",
            "job",
            "job",
            "job",
            "policy",
            "cluster",
            "pipeline",
            "warehouse",
        )
        return [
            {"kind": self.pick(*kinds), "line_text": make_line()}
            for _ in self.times(16)
        ]

    def files(self) -> list[dict[str, Any]]:
        def make_line() -> str:
            quote = self.pick("'", '"', " ")
            prefix = self.pick("", "dbfs:")
            return self.pick(
                f"%run {self.pick(*NOTEBOOKS, '')}{self.pick('', '  ', chr(9))}",
                f" %run {self.pick(*NOTEBOOKS)}",
                f"x %run {self.pick(*NOTEBOOKS)}",
                f"load({quote}{prefix}{self.pick(*MOUNTS)}{self.pick('', '/', '/x y', 'w')}{self.pick(quote, '')}",
                "'/mnt/raw'/mnt/raw/a\"",
                f'save("{self.pick(*URLS)}") @old.@old. @oxd.',
                f'secrets.get("{self.pick(*SCOPES)}",{self.pick(" ", " ", "")}"{self.pick(*SECRET_KEYS)}")',
            )

        def make_text() -> str | None:
            content = (
                "".join(
                    make_line() + self.pick("\n", "\r\n", "\r") for _ in self.times(5)
                )
                + make_line()
            )
            return self.pick(
                None, "", "a\nb", "a\nb", "a\r\nb", content, content, content
            )

        paths = [
            name + extension
            for name in NOTEBOOKS[:-1]
            for extension in self.some([".py", ".R", ".SQL"], 0.35)
        ]
        return [
            {
                "file_path": path,
                "modified_at": self.pick(self.time(), self.time(), BASE_TIME, None),
                "file_text": make_text(),
            }
            for path in paths + self.some(OTHER_FILES, 0.7)
        ]

    def objects(self) -> list[dict[str, Any]]:
        return [
            {
                "container": self.pick("raw", "raw", "raw", *CONTAINERS),
                "object_path": self.pick(*OBJECT_PATHS),
                "bytes": self.pick(
                    None, 0, 5, 5, 5, -3, 2**20 - 1, 5 * 2**30, 20 * 2**30
                ),
                "modified_at": self.pick(BASE_TIME, self.time().replace(microsecond=0)),
                "content_md5": self.pick(None, "aa", "aa", "AA", ""),
            }
            for _ in self.times(50)
        ]

    def log_lines(self) -> list[dict[str, Any]]:
        def make_message() -> str | None:
            size = self.pick(0, "007", 2**20, self.random.randrange(2**33))
            path = self.pick(*OBJECT_PATHS[:5], "", "a\nb ")
            outcome = self.pick("COPIED", "COPIED", "FAILED")
            transfer = (
                f"{outcome} bytes={size} ms={self.random.randrange(999)} path={path}"
            )
            oversized = f"COPIED bytes={10**15} ms=1 path=x"
            malformed = (
                f" {transfer}",
                transfer.lower(),
                transfer[:18],
                f"x\n{transfer}",
                oversized,
            )
            control = (
                "START auth=sas",
                "START auth=aad",
                "END exit=0",
                "END exit=1",
                "END exit=0 ",
                "",
                None,
            )
            return transfer if self.chance(0.7) else self.pick(*malformed, *control)

        return [
            {
                "container": self.pick("raw", "raw", "gold"),
                "sync_id": self.pick(1, 2, 3),
                "logged_at": self.time() + timedelta(hours=self.pick(0, -24, 5)),
                "message": make_message(),
            }
            for _ in self.times(60)
        ]

    def identities(self) -> list[dict[str, Any]]:
        def make_members() -> list | None:
            return [
                self.pick(*USER_NAMES, *GROUPS, "stranger", None) for _ in self.times(4)
            ] or self.pick([], None)

        principals = [
            (self.pick("user", "service"), name) for name in self.some(USER_NAMES)
        ]
        principals += [("group", name) for name in self.some(GROUPS, 0.8)]
        return [
            {
                "kind": kind,
                "principal": name,
                "active": self.chance(0.5),
                "members": make_members(),
            }
            for kind, name in principals
        ]

    def catalog(self) -> list[dict[str, Any]]:
        def make_column() -> dict | None:
            column = {
                "col_name": self.pick("id", "ID", "at", "", None),
                "col_type": self.pick("int", "INT", "int", "date", None),
                "is_nullable": self.pick(True, True, True, False, None),
            }
            return column if self.chance(0.9) else None

        object_types = (
            "MANAGED",
            "EXTERNAL",
            "EXTERNAL",
            "EXTERNAL",
            "VIEW",
            "FUNCTION",
            "LOCATION",
            "CATALOG",
            "SCHEMA",
        )
        catalog_objects = [
            (name, self.pick(*object_types)) for name in self.some(TABLES, 0.85)
        ]
        catalog_objects += [(name, "MOUNT") for name in self.some(MOUNTS, 0.5)]
        return [
            {
                "full_name": name,
                "object_type": object_type,
                "storage_url": self.pick(*URLS),
                "column_list": (
                    [make_column() for _ in self.times(3)] if self.chance(0.9) else None
                ),
                "depends_on": (
                    [self.pick(*TABLES, None) for _ in self.times(3)]
                    if self.chance(0.8)
                    else None
                ),
                "ddl": self.pick(
                    None,
                    "",
                    f"CREATE {name} AT '{self.pick(*URLS)}'",
                    f"CREATE {name} -- @old.@oxd.",
                ),
            }
            for name, object_type in catalog_objects
        ]

    def grants(self) -> list[dict[str, Any]]:
        return [
            {
                "principal": self.pick(*USER_NAMES, *GROUPS, None),
                "privilege": self.pick(
                    "SELECT", "MODIFY", "USE SCHEMA", "ALL PRIVILEGES", "select"
                ),
                "object_type": self.pick("TABLE", "TABLE", "TABLE", "SCHEMA"),
                "full_name": self.pick("c.s.t1", "c.s.T1"),
            }
            for _ in self.times(50)
        ]

    def events(self) -> list[dict[str, Any]]:
        states = (
            3 * ("STARTED",)
            + 2 * ("SUCCESS",)
            + ("FAILED", "TIMEDOUT", "CANCELED", "UNKNOWN", None)
        )
        return [
            {
                "job_id": self.pick("7", "7", "70", "123", "", None),
                "run_id": self.random.randrange(5),
                "run_state": self.pick(*states),
                "event_time": self.time() if self.chance(0.95) else None,
                "received_at": self.time(),
                "trigger_type": self.pick("SCHEDULE", None),
                "error_text": ERRORS[i % len(ERRORS)],
            }
            for i in self.times(150)
        ]
