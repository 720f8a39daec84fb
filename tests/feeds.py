"""Small order feeds for tests. All data, including the corrupted payloads, is synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from freshet.schemas import ORDER_FIELDS, ORDER_TOPIC, RETRY_TOPIC, TABLES


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def to_arrow(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def frame(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries. Missing keys become null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(to_arrow(rows, schema), schema)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table of a feed to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            to_arrow(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def to_json_dict(order: dict) -> dict:
    """Convert an order's fields to JSON-serializable values."""

    def to_json_value(value):
        if isinstance(value, datetime):
            return value.strftime("%Y-%m-%d %H:%M:%S")
        if isinstance(value, float) and not math.isfinite(value):
            return None
        return value.isoformat() if isinstance(value, date) else value

    return {
        name: to_json_value(value)
        for name, value in order.items()
        if name in ORDER_FIELDS
    }


def message(offset: int, value: dict | bytes | None, **overrides) -> dict:
    """Build an order topic message whose payload is a JSON-encoded order or the given bytes."""
    payload = (
        json.dumps(to_json_dict(value)).encode() if isinstance(value, dict) else value
    )
    defaults = {
        "topic": ORDER_TOPIC,
        "msg_partition": 0,
        "msg_time": parse_utc("2025-06-01"),
    }
    return {**defaults, "msg_offset": offset, "msg_value": payload, **overrides}


_ORDER_IDS = [
    None,
    "",
    "  ",
    " A1",
    "a1",
    "107",
    "00107",
    "it's",
    "true",
    "😀",
    "\uffff",
]
_CATEGORIES = [
    *[
        None,
        "",
        " ",
        "null",
        "Toys",
        "toys",
        "Toys ",
        "0042",
        "42",
        "a/b%2F=c:*",
        "Café",
    ],
    *["__HIVE_DEFAULT_PARTITION__", "😀", "\uffff", "x" * 300, "x" * 300 + "y"],
]
_STATUSES = [
    *[
        "Pending",
        "Pending",
        "Paid",
        "Paid",
        "Shipped",
        "Shipped",
        "Completed",
        "Completed",
    ],
    *["Cancelled", "Returned", " PAID ", "pending ", "On Hold", "\tpaid", "", None],
]
_NAMES = [
    None,
    "",
    " ",
    'Say "hi"\\',
    "two\nlines",
    "[boxed]",
    '{"a":1}',
    "É",
    "é",
    "e\u0301",
]
_EXTREME_PRICE = 1e200
_PRICES = [
    None,
    0.0,
    -0.0,
    -3.5,
    math.nan,
    math.inf,
    -math.inf,
    _EXTREME_PRICE,
    1e-3,
    2500.0,
]
_QUANTITIES = [None, 0, -2, 9999, 2**31 - 1]
_WRONG_TYPE_VALUES = {
    "order_id": [107, True, {"id": 1}, ["A1"]],
    "category": [42, 2.5, False],
    "price": ["9.5", "NaN", 7, [1]],
    "quantity": ["2", 1.5, 2**31, "several", {}],
    "order_date": ["2025-02-30", "soon", 20250301],
    "updated_time": [
        *[1745000000, -5, "1745000000", "2025", "now", "2025-04-31 10:00:00", 17.5],
        *["2025-04-01T10:00:00+02:00", "2025-04-01T10:00:00.25Z"],
    ],
}


class _EdgeCaseFeed:
    """Generates skewed tables: a third of the rows share a key and any field may be an edge case."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def sometimes(self, edge_cases: list, default, probability: float = 0.2):
        return self.pick(edge_cases) if self.random.random() < probability else default

    def order_id(self):
        regular_id = self.sometimes(["HOT"], f"A{self.random.randrange(150)}", 0.35)
        return self.sometimes(_ORDER_IDS, regular_id, 0.1)

    def time(self) -> datetime:
        day = self.pick(
            ["2025-03-06", "2025-03-09", "2025-04-14", "2025-05-25", "1969-12-31"]
        )
        hours = self.pick([0, 0.5, 1, 1.75, 9.5, 10, 23.99, 72])
        return parse_utc(day) + timedelta(
            hours=hours, microseconds=self.sometimes([1, 999_999], 0)
        )

    def order(self) -> dict:
        product = self.random.randrange(12)
        product_name = self.pick([" ITEM ", "item "]) + str(product)
        order_date = date(2025, 3, 1) + timedelta(days=self.random.randrange(90))
        delivery_date = order_date + timedelta(days=self.random.randrange(-1, 9))
        user_id = self.sometimes(["GUEST"], f"U{self.random.randrange(12)}", 0.35)
        order = {
            "order_id": self.order_id(),
            "user_id": self.sometimes([None, "", " U1"], user_id, 0.1),
            "product_id": self.sometimes([None, "", "+"], f"P{product}", 0.1),
            "product_name": self.sometimes(_NAMES, product_name, 0.04),
            "category": self.sometimes(_CATEGORIES, "Toys", 0.6),
            "price": self.sometimes(_PRICES, self.pick([9.99, 12.5, 20.0])),
            "quantity": self.sometimes(_QUANTITIES, self.pick([1, 2])),
            "order_date": self.sometimes([None, date(1969, 12, 28)], order_date, 0.1),
            "order_status": self.pick(_STATUSES),
            "delivery_date": self.sometimes([None, date(2099, 12, 31)], delivery_date),
            "updated_time": self.sometimes([None], self.time(), 0.1),
        }
        if order["price"] == _EXTREME_PRICE and order["quantity"]:
            # Extreme amounts that cancel out would make floating-point sums order-dependent.
            order["quantity"] = abs(order["quantity"])
        return order

    def members(self) -> dict:
        fields = to_json_dict(self.order())
        for name, values in _WRONG_TYPE_VALUES.items():
            fields[name] = self.sometimes(values, fields[name], 0.1)
        fields.pop(self.sometimes(list(fields), None), None)
        if self.random.random() < 0.5:
            fields["channel"] = self.pick(["web", 7, None, ["web"]])
            fields["shipping"] = self.pick(
                [
                    "pickup",
                    None,
                    [],
                    {"carrier": "Owl", "fee": 2},
                    {"carrier": {}, "fee": "2.5"},
                ]
            )
        return fields

    def document(self) -> str | None:
        fields = self.members()
        text = json.dumps(fields, ensure_ascii=self.pick([True, False]))
        uppercased = {name.upper(): value for name, value in fields.items()}
        edge_cases = [
            None,
            "",
            " ",
            "null",
            "{}",
            "[]",
            "42",
            "plain text",
            text[:-9],
            text + " x",
        ]
        edge_cases += [
            text + text,
            f"\r\n {text}\t",
            json.dumps(text),
            json.dumps(text[:-9]),
        ]
        for value in (
            uppercased,
            [fields, uppercased],
            [1, text, fields, None],
            json.dumps([uppercased]),
        ):
            edge_cases.append(json.dumps(value, indent=1))
        return self.sometimes(edge_cases, text, 0.3)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows
            + self.random.sample(rows, len(rows) // 10)
            + [rows[0]] * (len(rows) // 3)
        )
        self.random.shuffle(rows)
        return rows

    def order_changes(self) -> list[dict]:
        return self.with_copies(
            [
                {
                    "change_id": change_id,
                    "batch_id": self.pick([-1, 2, 2, 2, 10, 11]),
                    "arrival_time": self.time(),
                    **self.order(),
                }
                for change_id in self.random.sample(range(-50, 2**40), 700)
            ]
        )

    def batch_triggers(self) -> list[dict]:
        times = {-1: "2025-04-15", 2: "2025-05-01", 5: "2025-04-01", 10: "2025-04-02"}
        return [
            {"batch_id": batch, "trigger_time": parse_utc(day)}
            for batch, day in times.items()
        ]

    def stored_orders(self) -> list[dict]:
        orders = (self.order() for _ in range(250))
        return list(
            {(order["order_id"], order["category"]): order for order in orders}.values()
        )

    def order_messages(self) -> list[dict]:
        rows, offset = [], 2**32 - 200
        for _ in range(600):
            offset += self.sometimes([2, 40_000], 1, 0.1)
            text, key = self.document(), self.order_id()
            value = None if text is None else text.encode()
            rows.append(
                message(
                    offset,
                    self.sometimes([b"\xff\xfe", b'{"order_id":"\xc3"}'], value, 0.03),
                    msg_key=self.sometimes(
                        [b"\xff"], None if key is None else key.encode(), 0.05
                    ),
                    topic=self.sometimes(
                        [RETRY_TOPIC, ORDER_TOPIC.lower(), ""], ORDER_TOPIC
                    ),
                    msg_partition=self.pick([0, 0, 1, 11]),
                    msg_time=parse_utc("2025-06-23")
                    + timedelta(hours=self.pick([-170, -1, 0, 3, 30])),
                )
            )
        return self.with_copies(rows)

    def order_files(self) -> list[dict]:
        def make_text() -> str | None:
            array = json.dumps([self.members() for _ in range(6)], indent=2)
            return self.sometimes(
                [self.document(), array[:-20], array + "]"], array, 0.7
            )

        metadata = {"file_name": "export.json", "landed_time": parse_utc("2025-03-01")}
        return [
            {"file_id": file_id, "file_text": make_text(), **metadata}
            for file_id in range(120)
        ]

    def offset_commits(self) -> list[dict]:
        return [
            {
                "commit_id": commit_id,
                "group_name": self.pick(["order-ingest", "Order-Ingest", "audit"]),
                "topic": self.pick([ORDER_TOPIC, ORDER_TOPIC, RETRY_TOPIC]),
                "msg_partition": self.pick([0, 1, 5]),
                "next_offset": self.sometimes(
                    [0, 2**40], 2**32 + self.random.randrange(600_000)
                ),
                "commit_time": self.time(),
            }
            for commit_id in range(80)
        ]

    def order_lookups(self) -> list[dict]:
        return [
            {
                "lookup_id": lookup_id,
                "lookup_kind": self.pick(
                    ["count", "status", "status", "integrity", "Count"]
                ),
                "asked_time": self.time(),
                **{name: self.order()[name] for name in ("order_id", "product_name")},
                "order_ids": self.sometimes(
                    [None, []], [self.order_id() for _ in range(5)]
                ),
            }
            for lookup_id in range(-5, 300)
        ]

    def events(self) -> list[dict]:
        return self.with_copies(
            [
                {
                    "event_id": self.random.randrange(3),
                    "ts": self.pick([None, parse_utc("2024-03-10 02:30:00.000001")]),
                    "user_id": self.sometimes(
                        [None, 0], self.random.randrange(40), 0.4
                    ),
                    "event_type": self.pick([None, "", "view"]),
                    "value": self.pick([None, math.nan, 1.5]),
                    "props": self.pick([None, "{}", "😀"]),
                }
                for _ in range(300)
            ]
        )


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    feed = _EdgeCaseFeed(seed)
    return {name: getattr(feed, name)() for name in TABLES}
