"""Tests for JSON decoding and encoding. The malformed payloads are synthetic."""

import json
from datetime import date, datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freshet.operators.codec import classify_payloads, decode, encode, flatten
from freshet.operators.payloads import (
    find_dead_letters,
    profile_payload_fields,
    recover_dead_letters,
)
from freshet.schemas import MESSAGE, ORDER
from freshet.sources.json_files import decode_json_files, split_json_dir
from tests.compare import collect_rows, plain
from tests.feeds import parse_utc, frame, message, to_arrow

# Trailing data that would parse as valid JSON if the payload were naively wrapped in an envelope.
TRAILING_DATA_PAYLOADS = [
    b'{"order_id":"A"},"price":3',
    b'{"order_id":"A"},"whole":true} junk',
    b'null,"body":{"order_id":"B"}',
    b'1,"end of frame"] junk',
    b'{"order_id":"A"},{"end of frame":0}] junk',
    b'{"order_id":"A"},{"order_id":"B"}',
    b'{"order_id":"A"}]',
]

DECODE_CASES = [
    *((payload, {}) for payload in TRAILING_DATA_PAYLOADS),
    (b'{"order_id":{"a":1},"user_id":"{}","n":{"k":1,"k":2}}', {"user_id": "{}"}),
    (b'{"order_id": 107, "price": 3}', {"order_id": "107", "price": 3.0}),
    (b'\r\n {"order\\u005fid":" \\u00e9 "}\t', {"order_id": " é "}),
    (b'{"order_id":"true","user_id":true}', {"order_id": "true"}),
    (b'{"order_id":"[1]","user_id":[1],"category":{"a":1}}', {"order_id": "[1]"}),
    (b'{"ORDER_ID":"A","extra":{"order_id":"B"},"quantity":-3}', {"quantity": -3}),
    (b'{"price":"1.5","quantity":1.5,"category":"kept"}', {"category": "kept"}),
    (b'{"price":"NaN","quantity":2147483648,"category":""}', {"category": ""}),
    (
        b'{"order_date":"2024-02-29","delivery_date":"2025-02-29"}',
        {"order_date": date(2024, 2, 29)},
    ),
    (b'{"order_date":"12345","delivery_date":"today"}', {}),
    (
        b'{"updated_time":"2025-03-09 02:30:00"}',
        {"updated_time": parse_utc("2025-03-09 02:30")},
    ),
    (
        b'{"updated_time":"2025-03-09T04:30+02:00"}',
        {"updated_time": parse_utc("2025-03-09 02:30")},
    ),
    (
        b'{"updated_time":"2025-03-09T01:00:00.5-0130"}',
        {"updated_time": parse_utc("2025-03-09 02:30:00.5")},
    ),
    (b'{"updated_time":86400}', {"updated_time": parse_utc("1970-01-02")}),
    (b'{"updated_time":"86400"}', {}),
    (b'{"updated_time":1750000000000}', {}),
    (b'{"updated_time":"12:30:00"}', {}),
    (b'{"updated_time":"2025-01-01 25:00:00"}', {}),
    (b'{"order_id":"A"} trailing', {}),
    (b'{"order_id":"A"}}', {}),
    (b'{"order_id":"A"', {}),
    (b'{"order_id":"\xff"}', {}),
    (b'[{"order_id":"A"}]', {}),
    (b"", {}),
    (None, {}),
]

MALFORMED_PAYLOADS = [
    b" ",
    b"{}{}",
    b"1,2",
    b"1]",
    b"[1,]",
    b"{'a':1}",
    b"NaN",
    b"01",
    *TRAILING_DATA_PAYLOADS,
]

PAYLOAD_KIND_CASES = {
    None: "tombstone",
    b"": "empty",
    b"\xc0\x80": "binary",
    b' {"a":1,"a":2}\n': "object",
    b"\t[]": "array",
    b"null": "scalar",
    b'"{}"': "scalar",
    b"-1.5e3": "scalar",
    **dict.fromkeys(MALFORMED_PAYLOADS, "malformed"),
}


def messages(spark, payloads):
    return frame(
        spark,
        [message(offset, value) for offset, value in enumerate(payloads)],
        MESSAGE,
    )


def test_decode_enforces_types_and_preserves_all_rows(spark):
    payloads, expected = zip(*DECODE_CASES)
    decoded_df = decode(messages(spark, payloads), ORDER, keep=["msg_offset"])
    actual = collect_rows(decoded_df.orderBy("msg_offset").drop("msg_offset"))
    assert actual == plain(to_arrow(list(expected), ORDER)).to_pylist()


_STRATEGIES_BY_TYPE = {
    "string": st.text(),
    "double": st.floats(allow_nan=False, allow_infinity=False),
    "int": st.integers(-(2**31), 2**31 - 1),
    "date": st.dates(),
    "timestamp": st.datetimes(datetime(1, 1, 2), datetime(9999, 12, 30)).map(
        lambda timestamp: timestamp.replace(microsecond=0, tzinfo=timezone.utc)
    ),
}
_ORDER_RECORDS = st.fixed_dictionaries(
    {
        field.name: st.none() | _STRATEGIES_BY_TYPE[field.dataType.simpleString()]
        for field in ORDER
    }
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(orders=st.lists(_ORDER_RECORDS, min_size=10, max_size=30))
def test_encode_decode_round_trip(spark, orders):
    orders_df = frame(spark, orders, ORDER)
    assert collect_rows(decode(encode(orders_df, ORDER), ORDER)) == collect_rows(
        orders_df
    )


_TRAILING_TOKENS = st.lists(
    st.sampled_from([*' \n,:"[]{}1x\\', '"price"', "true", "{}"]), max_size=7
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(tails=st.lists(_TRAILING_TOKENS.map("".join), min_size=100, max_size=150))
def test_payload_with_trailing_data_is_accepted_iff_valid_json(spark, tails):
    def is_valid(payload):
        try:
            return bool(json.loads(payload))
        except ValueError:
            return False

    heads = ['{"order_id":"A"}', '{"order_id":"A","price":"x"}', '{"order_id":"A"']
    payloads = TRAILING_DATA_PAYLOADS + [
        f"{head}{tail}".encode() for head in heads for tail in tails
    ]
    valid_offsets = {
        offset for offset, payload in enumerate(payloads) if is_valid(payload)
    }
    messages_df = messages(spark, payloads)
    for accepted_df in (
        decode(messages_df, ORDER, keep=["msg_offset"]).where("order_id IS NOT NULL"),
        classify_payloads(messages_df).where("payload_kind != 'malformed'"),
        messages_df.exceptAll(find_dead_letters(messages_df, "order_id")),
    ):
        assert {row.msg_offset for row in accepted_df.collect()} == valid_offsets


def test_classifies_payload_kinds(spark):
    rows = (
        classify_payloads(messages(spark, PAYLOAD_KIND_CASES))
        .orderBy("msg_offset")
        .collect()
    )
    assert [row.payload_kind for row in rows] == list(PAYLOAD_KIND_CASES.values())


def test_field_profile_counts_only_top_level_fields_of_valid_objects(spark):
    payloads = [
        b'{"a":null,"b":{"c":1},"":[],"price":"1"}',
        b'{"a":true,"price":1e400}',
    ]
    payloads += [b'{"z":1} x', b'[{"z":1}]', b'{"z":1},{"z":1}', b"{}"]
    profile_df = profile_payload_fields(messages(spark, payloads), ORDER)
    assert {tuple(row[:4]) for row in profile_df.collect()} == {
        ("a", "null", False, 1),
        ("a", "boolean", False, 1),
        ("b", "object", False, 1),
        ("", "array", False, 1),
        ("price", "string", True, 1),
        ("price", "number", True, 1),
    }


def test_dead_letter_recovery_preserves_string_values(spark):
    product_name = 'says "PRICE": 1'
    order = {"Order_ID": 7, "PRODUCT_NAME": product_name}
    order_json = json.dumps(order)
    values = [order, [3, order_json, order], order_json, json.dumps(order_json)]
    payloads = [json.dumps(value).encode() for value in [*values, {"order_id": False}]]
    dead_letters_df = find_dead_letters(messages(spark, payloads), "order_id")
    assert sorted(row.msg_offset for row in dead_letters_df.collect()) == [0, 1, 2, 3]
    recovered = recover_dead_letters(
        dead_letters_df, ORDER, "order_id", keep=["msg_offset"]
    ).collect()
    assert sorted((row.msg_offset, row.element_no) for row in recovered) == [
        (0, 0),
        (1, 2),
        (2, 0),
    ]
    assert {(row.order_id, row.product_name) for row in recovered} == {
        ("7", product_name)
    }


def test_flatten_expands_nested_structs_and_rejects_name_collisions(spark):
    nested_df = spark.sql(
        "SELECT 1 AS `a.b`, named_struct('c', named_struct('d', 2), 'e', 3) AS b"
    )
    assert flatten(nested_df).first().asDict() == {"a.b": 1, "b_c_d": 2, "b_e": 3}
    with pytest.raises(ValueError, match="same name"):
        flatten(nested_df.selectExpr("*", "0 AS b_e"))


def test_every_file_in_directory_is_loaded_or_reported_unreadable(spark, tmp_path):
    files = {
        "array.json": '[\r\n{"order_id": "A", "quantity": "x"},\r\n{"order_id": "A"}\r\n]',
        "deep/one.json": '{"order_id": "B"}',
        "none.json": "[]",
        "cut.json": '[{"order_id": "C"}, {"order',
        "mixed.json": '[{"order_id": "D"}, "{}"]',
        "other.txt": '{"order_id": "E"}',
        "upper.JSON": '{"order_id": "F"}',
        "deep/_hidden.json": '{"order_id": "G"}',
        "empty.json": "",
    }
    (tmp_path / "deep").mkdir()
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    loaded = decode_json_files(split_json_dir(spark, str(tmp_path)), ORDER)
    assert sorted(row.order_id for row in loaded.records.collect()) == [
        "A",
        "A",
        "B",
        "F",
    ]
    reasons = {
        row.file_name.rpartition("/")[2]: row.reason
        for row in loaded.unreadable.collect()
    }
    assert reasons == {
        "cut.json": "not_an_array_or_object",
        "mixed.json": "element_not_an_object",
        "other.txt": "name_not_matched",
        "_hidden.json": "hidden_file",
        "empty.json": "empty_file",
    }
    loaded_with_glob = decode_json_files(
        split_json_dir(spark, str(tmp_path), "*.txt"), ORDER
    )
    assert [row.order_id for row in loaded_with_glob.records.collect()] == ["E"]
