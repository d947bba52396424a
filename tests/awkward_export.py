"""A small synthetic export with as many edge cases as its key constraints allow.

Every nullable column contains nulls, each table is skewed so that one account holds a third of it,
timestamps fall on cutoffs, month ends and DST transitions, and many archived bodies are malformed.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from fallowkeep.sources.schemas import SCHEMAS, to_struct_type

# An export may include incremental tables with the rows that changed on the following day.
ALL_SCHEMAS = SCHEMAS | {
    f"next_{n}": SCHEMAS[n] for n in ("accounts", "payments", "inventory")
}

HOT_ACCOUNT = 2
ACCOUNT_IDS = [-(2**63), -7, 0, *range(1, 420), 2**53 + 1, 2**63 - 1]

EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        " padded ",
        "NULL",
        "null",
        "\\N",
        "\\\\N",
        "\\",
        "\\n",
        "\\\n",
        "tab\there",
    ),
    *(
        "line\nbreak",
        "carriage\rreturn",
        "both\r\n",
        "\"quoted\", 'twice'",
        "\x00\x08\x0b\x0c\x1f",
    ),
    *("é", "é", "İß", " ﻿", "￮", "🐉", '{"a": 1}', "7", "Web", "web"),
]
EDGE_CASE_TIMESTAMPS = [
    *(
        datetime(2025, month, day, 18)
        for month, day in [(8, 31), (8, 29), (8, 24), (7, 31)]
    ),
    *(
        datetime(2025, month, day, 18)
        for month, day in [(2, 28), (7, 20), (9, 1), (8, 30)]
    ),
    *(datetime(2025, month, 1) for month in (3, 6, 7, 8)),
    *(datetime(2025, 3, day, hour) for day in (30, 31) for hour in (1, 23)),
    *(datetime(2025, 2, 28, 12), datetime(2024, 2, 29, 12), datetime(2024, 8, 31, 18)),
    *(
        datetime(2025, 3, 9, 2, 30),
        datetime(2024, 11, 3, 1, 30),
        datetime(2026, 1, 30, 19),
    ),
    *(datetime(1969, 12, 31, 23, 59, 59), datetime(2023, 1, 1), datetime(2099, 12, 31)),
]
MALFORMED_BODIES = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        '[{"level": 1}]',
        "{",
        '{"gold": 1',
        "{}",
    ),
    *('{"gold": 1} and more', '{"gold": 1}{"gold": 2}', '{"gold": 1}]', "{'gold': 1}"),
    *(
        ' {"gold": 1e2, "level": 2, "quantity": 3}\n',
        '{"Gold": 1, "": 2, "a.b": [1, {"c": null}]}',
    ),
]
MISTYPED_VALUES = {
    "level": ["n/a", "7", 7.5, 2**40, True],
    "quantity": ["n/a", "7", 7.5, 2**40],
    "gold": ["n/a", "1.5", 1e30, [1]],
    "price": ["n/a", False],
    "acquired_at": ["yesterday", "2025-02-30T00:00:00", 17],
    "item_code": [5],
    "banned": ["true", 1],
    "settings": ["none", {"volume": 55}, {"newsletter": "yes"}],
    "badges": ["scout"],
}


def write_export(output_dir, tables):
    """Write each table, given as a list of dicts, to a directory of three Parquet files."""
    for name, schema in ALL_SCHEMAS.items():
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            rows = tables.get(name, [])[part::3]
            arrow_table = pa.Table.from_pylist(
                rows, to_arrow_schema(to_struct_type(schema))
            )
            pq.write_table(
                arrow_table, output_dir / f"{name}.parquet" / f"{part}.parquet"
            )
    return output_dir


class EdgeCaseRowGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.traders = self.random.sample(ACCOUNT_IDS, 90)
        self.spenders = self.random.sample(ACCOUNT_IDS, 70)

    def tables(self):
        live_ids = [
            id_
            for id_ in ACCOUNT_IDS
            if id_ == HOT_ACCOUNT or self.random.random() < 0.85
        ]
        tables = {
            "accounts": [self.account(id_) for id_ in live_ids],
            "logons": self.repeated([self.logon() for _ in range(1500)]),
            "wallets": self.repeated([self.wallet() for _ in range(500)]),
            "inventory": [self.piece(id_) for id_ in range(900)],
            "transfers": [self.transfer(id_) for id_ in range(70)],
            "cash_log": self.repeated([self.movement(index) for index in range(400)]),
            "payments": [self.payment(index) for index in range(60)],
            "gateway_log": [self.call(id_) for id_ in range(60)],
            "auth_keys": [self.key(id_) for id_ in range(200)],
            "ip_log": self.repeated([self.visit(id_) for id_ in range(300)]),
            "purge_queue": [{"account_id": self.owner(null=0)} for _ in range(500)],
            "archive_docs": self.repeated([self.document() for _ in range(1500)]),
        }
        shuffled = {
            name: self.random.sample(rows, len(rows)) for name, rows in tables.items()
        }
        return shuffled | {
            "legal_holds": self.repeated([self.hold() for _ in range(600)]),
            "next_accounts": [
                self.account(id_) for id_ in self.random.sample(ACCOUNT_IDS, 150)
            ],
            "next_payments": [
                self.payment(n) | {"account_id": n} for n in range(300, 420, 3)
            ],
            "next_inventory": [self.piece(id_) for id_ in range(700, 1000)],
        }

    def hold(self):
        return {
            "account_id": self.owner(),
            "placed_at": self.time(),
            "released_at": self.time(),
        }

    def pick(self, *choices, null=0.08):
        return None if self.random.random() < null else self.random.choice(choices)

    def repeated(self, rows):
        return (
            rows
            + self.random.sample(rows, len(rows) // 10)
            + rows[:1] * (len(rows) // 3)
        )

    def owner(self, candidate_ids=ACCOUNT_IDS, null=0.08):
        return self.pick(HOT_ACCOUNT, *self.random.sample(candidate_ids, 2), null=null)

    def time(self):
        boundary_ts = self.random.choice(EDGE_CASE_TIMESTAMPS) + timedelta(
            microseconds=self.random.randint(-1, 1)
        )
        return self.pick(
            boundary_ts,
            EDGE_CASE_TIMESTAMPS[0] - timedelta(days=self.random.uniform(0, 900)),
        )

    def money(self, *extreme_cents):
        typical_cents = (self.random.randint(-5_000, 50_000) for _ in range(5))
        cents = self.pick(0, 10_000, *typical_cents, *extreme_cents)
        return None if cents is None else Decimal(cents).scaleb(-2)

    def account(self, id_):
        settings = {
            "locale": self.pick(*EDGE_CASE_STRINGS, null=0.5),
            "newsletter": self.pick(True, False, null=0.5),
            "volume": self.pick(Decimal("0.00"), Decimal("9.99"), null=0.5),
        }
        return {
            "id": id_,
            "name": self.pick(*EDGE_CASE_STRINGS),
            "email": self.pick(*EDGE_CASE_STRINGS),
            "level": self.pick(-1, 0, 0, 1, 3, 4, 7, 8, 9, 10, 2**31 - 1),
            "clan_id": self.pick(1, 1, 1, *range(-2, 20), null=0.8),
            "registered_at": self.time(),
            "rating": self.money(),
            "banned": self.pick(True, False, False),
            "settings": self.pick(settings),
            "badges": self.pick([], [None], self.random.sample(EDGE_CASE_STRINGS, 3)),
            "about": self.pick(*EDGE_CASE_STRINGS, "".join(EDGE_CASE_STRINGS) * 300),
        }

    def logon(self):
        timestamps = {"seen_at": self.time(), "received_at": self.time()}
        return {
            "account_id": self.owner(),
            "platform": self.pick(*EDGE_CASE_STRINGS),
            **timestamps,
        }

    def wallet(self):
        balances = {
            "gold": self.money(2**53 + 1, -(10**19) + 1),
            "crystals": self.money(),
        }
        return {"account_id": self.owner(), "updated_at": self.time(), **balances}

    def piece(self, id_):
        return {
            "id": id_,
            "account_id": self.owner(null=0.02),
            "container_id": self.pick(
                id_, id_ - 1, id_ - 1, id_ + 1, 5, 9999, null=0.3
            ),
            "item_code": self.pick(*EDGE_CASE_STRINGS),
            "quantity": self.pick(0, 1, -3, 2**31 - 1),
            "price": self.money(10**14 - 1),
            "durability": self.pick(0, 50),
            "acquired_at": self.time(),
        }

    def transfer(self, id_):
        parties = {
            "from_id": self.owner(self.traders, 0),
            "to_id": self.random.choice(self.traders),
        }
        return {"id": id_, "amount": self.money(), "sent_at": self.time(), **parties}

    def movement(self, index):
        return {
            "id": index // 4,
            "currency": ("gold", "Gold", "crystal", "")[index % 4],
            "account_id": self.owner(self.spenders, null=0),
            "amount": self.money(10**14 - 1),
            "reason": self.pick(*EDGE_CASE_STRINGS),
            "logged_at": self.time(),
        }

    def payment(self, index):
        channel = ("kiosk", "kiosk ", "store_a")[index % 3]
        payer_id = self.owner(self.spenders, null=0.3 if channel == "kiosk" else 0)
        return {
            "id": index // 3,
            "channel": channel,
            "account_id": payer_id,
            "paid_at": self.time(),
        }

    def call(self, id_):
        caller_id = self.owner(self.spenders, null=0.3)
        payload = self.pick(*EDGE_CASE_STRINGS)
        return {
            "id": id_,
            "account_id": caller_id,
            "payload": payload,
            "logged_at": self.time(),
        }

    def key(self, id_):
        return {"id": id_, "account_id": self.owner(), "expires_at": self.time()}

    def visit(self, id_):
        recent_ts = EDGE_CASE_TIMESTAMPS[0] - timedelta(
            hours=self.random.randint(-20, 120)
        )
        added_at = self.pick(
            recent_ts, recent_ts, self.random.choice(EDGE_CASE_TIMESTAMPS[:4])
        )
        return {
            "id": id_,
            "account_id": self.owner(),
            "ip": "192.0.2.1",
            "added_at": added_at,
        }

    def document(self):
        collection = self.pick(
            *["accounts", "wallets", "inventory"] * 4, "Wallets", "", "a/b=%*"
        )
        owner_id = self.owner(null=0)
        account = self.account(owner_id)
        item = self.piece(self.random.randrange(1400))
        row = {"accounts": account, "inventory": item}.get(collection, self.wallet())
        doc_id = row.pop("id", owner_id)
        row.pop("account_id", None)
        if self.random.random() < 0.2:
            field = self.random.choice(
                [field for field in row if field in MISTYPED_VALUES]
            )
            row[field] = self.random.choice(MISTYPED_VALUES[field])
        body_fields = dict(
            self.random.sample(list(row.items()), len(row) - self.random.randint(0, 1))
        )
        body = json.dumps(
            body_fields, default=_to_json_value, ensure_ascii=self.random.random() < 0.5
        )
        return {
            "doc_id": doc_id,
            "collection": collection or "",
            "account_id": self.pick(*[owner_id] * 9, self.owner()),
            "archived_at": self.time(),
            "body": (
                self.random.choice(MALFORMED_BODIES)
                if self.random.random() < 0.2
                else body
            ),
        }


def _to_json_value(value):
    return (
        float(value)
        if isinstance(value, Decimal)
        else value.isoformat(timespec="microseconds")
    )
