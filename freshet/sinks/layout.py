"""Physical table layout: files are partitioned by a partition token and a key bucket.

A cell is one such pair, named by its directory: `category_partition=Toys-546F7973/key_bucket=3`.
"""

from collections.abc import Iterable

from freshet.functions.text import literal, quoted
from freshet.schemas import STRING, TIMESTAMP
from freshet.sinks.spec import TableSpec

BUCKET_COLUMN = "key_bucket"

# Reserved token for rows not yet merged into their partitions. No partition value encodes to it.
UNMERGED_TOKEN = "'unmerged~'"

# Longer values are hashed instead of hex-encoded so that the token fits in a directory name.
_MAX_ENCODED_BYTES = 64


def partition_token_column(spec: TableSpec) -> str:
    name = spec.partition_by or ""
    return f"{name if name.isascii() and name.isidentifier() else 'table'}_partition"


def partition_token_expr(spec: TableSpec) -> str:
    """Return the SQL expression for a partition token: a readable prefix plus the encoded value.

    Spark's own directory names conflate null with the empty string and can't represent every value.
    """
    if spec.partition_by is None:
        return "'all'"
    value_expr = quoted(spec.partition_by)
    if spec.schema[spec.partition_by].dataType == TIMESTAMP:
        value_expr = f"unix_micros({value_expr})"
    string_expr = f"CAST({value_expr} AS STRING)"
    prefix = f"regexp_replace(left({string_expr}, 24), '[^A-Za-z0-9]', '_')"
    within_limit = f"octet_length({string_expr}) <= {_MAX_ENCODED_BYTES}"
    suffix = f"IF({within_limit}, concat('-', hex({string_expr})), concat('~', sha2({string_expr}, 256)))"
    return f"coalesce(concat({prefix}, {suffix}), 'null')"


def bucket(spec: TableSpec) -> str:
    """Return the SQL expression for a row's key bucket."""
    hash_columns = ", ".join(map(quoted, spec.bucket_by or spec.keys))
    return (
        f"CAST(pmod(xxhash64({hash_columns}), {spec.buckets}) AS INT)"
        if hash_columns
        else "0"
    )


def cell(spec: TableSpec, token_expr: str | None = None) -> str:
    """Return the SQL expression for a row's cell name. `token_expr` overrides its token."""
    prefix = literal(f"{partition_token_column(spec)}=")
    token_expr = token_expr or partition_token_expr(spec)
    return (
        f"concat({prefix}, {token_expr}, '/{BUCKET_COLUMN}=', string({bucket(spec)}))"
    )


def bucket_of(cell_name: str) -> int:
    return int(cell_name.rpartition("=")[2])


def columns(spec: TableSpec, cells: Iterable[str]) -> list[str]:
    """Return the select expressions for reading a table's columns from the files in `cells`.

    String partition values are decoded from the tokens when none is hashed, so that any filter
    on the column benefits from partition pruning.
    """
    all_decodable = all("~" not in cell_name for cell_name in cells)
    decode_expr = f"string(unhex(split_part(nullif({partition_token_column(spec)}, 'null'), '-', 2)))"
    return [
        (
            f"{decode_expr} AS {quoted(field.name)}"
            if all_decodable
            and field.name == spec.partition_by
            and field.dataType == STRING
            else quoted(field.name)
        )
        for field in spec.schema
    ]
