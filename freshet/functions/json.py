"""Strict JSON parsing and serialization on top of `from_json` and `to_json`.

By default, `from_json` ignores trailing content after the first value and coerces objects, arrays
and booleans to strings in string fields. These helpers wrap the payload in an array, followed by a
sentinel. The sentinel is random, so a payload cannot forge it, and it is the second element only if
the payload is exactly one well-formed value. In the rare case that a field's JSON type is
ambiguous, the payload is parsed a second time.
"""

import secrets

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from freshet.functions.numbers import finite_or_null
from freshet.functions.text import literal, quoted

_READ_OPTIONS = "map('timeZone', 'UTC', 'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
# Wire format for dates and timestamps.
_WRITE_OPTIONS = (
    "map('dateFormat', 'yyyy-MM-dd', 'timestampFormat', 'yyyy-MM-dd HH:mm:ss', "
    "'timeZone', 'UTC', 'ignoreNullFields', 'true')"
)

_DATE_FRAGMENT = r"(?!0000)\d{4}-\d\d-\d\d"
_DATE_PATTERN = literal(rf"^{_DATE_FRAGMENT}\z")
_UTC_TIME_PATTERN = literal(rf"^{_DATE_FRAGMENT}[ T]\d\d:\d\d:\d\d(\.\d+)?\z")
_OFFSET_TIME_PATTERN = literal(
    rf"^{_DATE_FRAGMENT}[ T]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_MISSING_SECONDS_PATTERN = literal(r"^(.{16})(?!:)")
_INTEGER_PATTERN = literal(r"^-?\d{1,12}\z")
_QUOTED_BRACE_PATTERN = literal(r'"(\{|\\u007[bB])')

# Range of epoch seconds covering years 1 to 9999.
_EPOCH_SECONDS_RANGE = "BETWEEN -62135596800 AND 253402300799"

_END_SENTINEL = f"end_{secrets.token_hex(12)}"


def parse_object(text: str, schema: StructType) -> str:
    """Parse the payload and sentinel with a relaxed schema. Unwrap it with `object_body`."""
    wrapped = f"""concat('[', {text}, ',{{"{_END_SENTINEL}":true}}]')"""
    schema_ddl = (
        f"ARRAY<STRUCT<{_relax_type(schema).toDDL()}, {_END_SENTINEL} BOOLEAN>>"
    )
    return f"from_json({wrapped}, {literal(schema_ddl)}, {_READ_OPTIONS})"


def object_body(parsed: str) -> str:
    """Return the struct from `parse_object`, or null unless the text was exactly one object.

    Use `extract_typed_field` to convert each field to its declared type.
    """
    return f"IF(get({parsed}, 1).{_END_SENTINEL}, get({parsed}, 0), NULL)"


def _relax_type(data_type: DataType) -> DataType:
    """Replace date and timestamp types with strings; casting later is stricter and faster."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _relax_type(field.dataType))
                for field in data_type
            ]
        )
    return (
        StringType() if isinstance(data_type, (DateType, TimestampType)) else data_type
    )


def extract_typed_field(
    body: str, field: StructField, text: str, parent_path: str = "$"
) -> str:
    """Extract a field of `body` as its declared type, or null on a type mismatch in `text`."""
    value = f"{body}.{quoted(field.name)}"
    path = f'{parent_path}["{field.name}"]'
    variant = f"try_variant_get(try_parse_json({text}), {literal(path)}, 'variant')"
    # The variant needs a second parse, so it is only used in later CASE branches that few rows
    # reach. That parse rejects duplicate keys, so fall back to matching a quote after the key.
    string_pattern = literal(rf'"\Q{field.name}\E"\s*:\s*"')
    is_string = f"coalesce(schema_of_variant({variant}) = 'STRING', {text} RLIKE {string_pattern})"
    data_type = field.dataType
    if isinstance(data_type, StringType):
        is_ambiguous = (
            f"startswith({value}, '{{') OR startswith({value}, '[') "
            f"OR {value} IN ('true', 'false')"
        )
        return f"IF({is_ambiguous}, IF({is_string}, {value}, NULL), {value})"
    if isinstance(data_type, DateType):
        return f"CASE WHEN {value} RLIKE {_DATE_PATTERN} THEN try_cast({value} AS DATE) END"
    if isinstance(data_type, TimestampType):
        seconds = f"try_cast({value} AS BIGINT)"
        return f"""CASE
            WHEN {value} RLIKE {_UTC_TIME_PATTERN} THEN try_cast(concat({value}, 'Z') AS TIMESTAMP)
            WHEN {value} RLIKE {_OFFSET_TIME_PATTERN}
                THEN try_cast(regexp_replace({value}, {_MISSING_SECONDS_PATTERN}, '$1:00') AS TIMESTAMP)
            WHEN {value} RLIKE {_INTEGER_PATTERN} THEN CASE
                WHEN {is_string} THEN NULL
                WHEN {seconds} {_EPOCH_SECONDS_RANGE} THEN timestamp_seconds({seconds}) END
        END"""
    if isinstance(data_type, StructType):
        struct_args = ", ".join(
            f"{literal(child.name)}, {extract_typed_field(value, child, text, path)}"
            for child in data_type
        )
        return f"CASE WHEN {value} IS NOT NULL THEN named_struct({struct_args}) END"
    return value


def to_json_object(schema: StructType) -> str:
    """Serialize the columns of `schema` as a JSON object, omitting nulls, NaN and infinities."""
    struct_args = []
    for field in schema:
        value = quoted(field.name)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            value = finite_or_null(value)
        struct_args.append(f"{literal(field.name)}, {value}")
    return f"to_json(named_struct({', '.join(struct_args)}), {_WRITE_OPTIONS})"


def is_json(text: str) -> str:
    """Check that the text is exactly one well-formed JSON value, ignoring whitespace."""
    wrapped = f"""concat('[', {text}, ',"{_END_SENTINEL}"]')"""
    values = f"from_json({wrapped}, 'ARRAY<STRING>', {_READ_OPTIONS})"
    return f"(slice({values}, 2, 2) <=> array('{_END_SENTINEL}'))"


def first_token(text: str) -> str:
    """Return the first character after JSON whitespace, which indicates the value's type."""
    return rf"left(trim(LEADING ' \t\n\r' FROM {text}), 1)"


def unquote(text: str) -> str:
    """Decode a JSON string literal. Any other text is returned unchanged."""
    content = (
        f"get(from_json(concat('[', {text}, ']'), 'ARRAY<STRING>', {_READ_OPTIONS}), 0)"
    )
    return f"""IF({first_token(text)} = '"', IF({is_json(text)}, {content}, {text}), {text})"""


def as_array(text: str) -> str:
    """Return a valid JSON array unchanged, wrap a single object in an array, or return null."""
    return f"""CASE WHEN {is_json(text)} THEN CASE {first_token(text)}
        WHEN '[' THEN {text} WHEN '{{' THEN concat('[', {text}, ']') END END"""


def extract_array_objects(array: str) -> str:
    """Return the JSON text of each array element, with null for elements that are not objects.

    When read as text, a string containing an object is indistinguishable from a real object. If
    the array may contain such a string, a second parse disambiguates them.
    """
    texts = f"from_json({array}, 'ARRAY<STRING>', {_READ_OPTIONS})"
    parsed = f"from_json({array}, 'ARRAY<VARIANT>', {_READ_OPTIONS})"
    variants = (
        f"coalesce(IF({array} RLIKE {_QUOTED_BRACE_PATTERN}, {parsed}, NULL), array())"
    )
    is_object = (
        "startswith(element, '{') "
        "AND (parsed IS NULL OR try_cast(parsed AS STRUCT<any: VARIANT>) IS NOT NULL)"
    )
    return f"zip_with({texts}, {variants}, (element, parsed) -> IF({is_object}, element, NULL))"


def normalize_field_names(text: str, schema: StructType) -> str:
    """Rewrite JSON keys to match the schema's field names where they differ only in ASCII case.

    Quotes inside a string are escaped, so the pattern can't match within a value.
    """
    for name in schema.fieldNames():
        pattern = literal(rf'(?i)"\Q{name}\E"(?=\s*:)')
        replacement = literal('"' + name.replace("$", r"\$") + '"')
        text = f"regexp_replace({text}, {pattern}, {replacement})"
    return text


def field_type_codes(text: str) -> str:
    """Return a JSON object mapping each field name of the object in `text` to a type code.

    The result is null unless the text is exactly one object. Decode codes with `json_type_name`.
    """
    wrapped = f"""concat('[', {text}, ',{{"{_END_SENTINEL}":0}}]')"""
    objects = f"from_json({wrapped}, 'ARRAY<MAP<STRING, VARIANT>>', {_READ_OPTIONS})"
    codes = "to_json(transform_values(pair[0], (name, value) -> left(schema_of_variant(value), 2)))"
    is_single_object = (
        f"size(pair) = 2 AND map_contains_key(get(pair, 1), '{_END_SENTINEL}')"
    )
    return (
        f"transform(array({objects}), pair -> IF({is_single_object}, {codes}, NULL))[0]"
    )


def json_type_name(type_code: str) -> str:
    """Map a type code to its JSON type name: string, number, boolean, null, object or array."""
    return f"""CASE coalesce({type_code}, 'VO')
        WHEN 'ST' THEN 'string' WHEN 'BO' THEN 'boolean' WHEN 'VO' THEN 'null'
        WHEN 'OB' THEN 'object' WHEN 'AR' THEN 'array' ELSE 'number' END"""
