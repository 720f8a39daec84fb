"""JSON serialisation and deserialisation of typed rows, for batch and streaming DataFrames."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from freshet.functions import json
from freshet.functions.text import quoted, decode_utf8


def decode(
    df: DataFrame,
    schema: StructType,
    payload_col: str = "msg_value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse the JSON in `payload_col` into the `schema` fields, passing through the `keep` columns.

    No rows are dropped and no schema is inferred. A missing or wrongly typed field becomes null.
    If the payload isn't a single UTF-8 JSON object, all parsed fields are null.
    """
    passthrough_cols = [quoted(name) for name in keep]
    decoded = df.selectExpr(*passthrough_cols, f"{decode_utf8(payload_col)} AS _text")
    # Wrap the parse in a generator so it runs once; filter pushdown would otherwise duplicate it.
    parsed = decoded.selectExpr(
        "*", f"explode(array({json.parse_object('_text', schema)})) AS _json"
    )
    bodies = parsed.selectExpr("*", f"{json.object_body('_json')} AS _body")
    field_exprs = (
        f"{json.extract_typed_field('_body', field, '_text')} AS {quoted(field.name)}"
        for field in schema
    )
    return bodies.selectExpr(*passthrough_cols, *field_exprs)


def encode(
    df: DataFrame, schema: StructType, key: str | None = None, serial: str | None = None
) -> DataFrame:
    """Serialise rows to `msg_key` and `msg_value`, which holds the `schema` columns as JSON.

    `msg_key` is null without a `key` expression. `serial` adds the sequence number `msg_serial`.
    """
    return df.selectExpr(
        f"CAST(CAST({key or 'NULL'} AS STRING) AS BINARY) AS msg_key",
        f"CAST({json.to_json_object(schema)} AS BINARY) AS msg_value",
        *([f"CAST({serial} AS BIGINT) AS msg_serial"] if serial else []),
    )


def classify_payloads(messages: DataFrame) -> DataFrame:
    """Replace `msg_value` with its decoded text, `payload`, and its category, `payload_kind`."""
    kind_expr = f"""CASE
        WHEN msg_value IS NULL THEN 'tombstone'
        WHEN length(msg_value) = 0 THEN 'empty'
        WHEN payload IS NULL THEN 'binary'
        WHEN NOT {json.is_json('payload')} THEN 'malformed'
        ELSE CASE {json.first_token('payload')}
            WHEN '{{' THEN 'object' WHEN '[' THEN 'array' ELSE 'scalar' END
    END"""
    decoded = messages.selectExpr("*", f"{decode_utf8('msg_value')} AS payload")
    return decoded.selectExpr("* EXCEPT (msg_value)", f"{kind_expr} AS payload_kind")


def split_objects(df: DataFrame, json_col: str) -> DataFrame:
    """Add `objects`, an array of JSON strings from the array or single object in `json_col`.

    Non-object elements become null. For any other input, `objects` itself is null.
    """
    arrays = df.selectExpr("*", f"explode(array({json.as_array(json_col)})) AS _array")
    return arrays.selectExpr(
        "* EXCEPT (_array)",
        f"explode(array({json.extract_array_objects('_array')})) AS objects",
    )


def _leaves(
    schema: StructType, parent_path: tuple = ()
) -> Iterator[tuple[tuple, StructField]]:
    for field in schema:
        path = (*parent_path, field.name)
        if isinstance(field.dataType, StructType):
            yield from _leaves(field.dataType, path)
        else:
            yield path, StructField("_".join(path), field.dataType)


def flat_schema(schema: StructType) -> StructType:
    """Return the output schema of `flatten`."""
    fields = [field for _, field in _leaves(schema)]
    if len({field.name for field in fields}) < len(fields):
        raise ValueError(
            f"flattening gives two columns the same name: {schema.simpleString()}"
        )
    return StructType(fields)


def flatten(df: DataFrame) -> DataFrame:
    """Recursively flatten structs into top-level columns, e.g. `shipping.fee` to `shipping_fee`."""
    paths = (".".join(map(quoted, path)) for path, _ in _leaves(df.schema))
    return df.selectExpr(*paths).toDF(*flat_schema(df.schema).fieldNames())
