"""DuckDB SQL fragments shared by the reference queries."""

from freshet.schemas import ORDER_FIELDS

FIELDS = ", ".join(ORDER_FIELDS)

STATUS = "lower(trim(order_status, ' '))"
AMOUNT = "CASE WHEN isfinite(price * quantity) THEN price * quantity END"
IS_SALE = f"coalesce({STATUS} NOT IN ('cancelled', 'returned'), true)"

LATEST_CHANGE_FIRST = "updated_time DESC NULLS LAST, change_id DESC NULLS LAST"
LATEST_MESSAGE_FIRST = "updated_time DESC NULLS LAST, msg_partition DESC NULLS LAST, msg_offset DESC NULLS LAST"

REJECT_REASON = """CASE
    WHEN order_id IS NULL THEN 'no_order_id'
    WHEN price < 0 OR NOT isfinite(price) THEN 'bad_price'
    WHEN quantity < 1 THEN 'bad_quantity'
END"""


def first_row_per_key(keys: str, order_by: str, relation: str) -> str:
    """Build a subquery that selects the first row per key from `relation`, sorted by `order_by`."""
    return f"(FROM {relation} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1)"


def to_utc_date(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def try_parse_json(text: str) -> str:
    """Build an expression that parses `text` as JSON, yielding null if it is malformed."""
    return f"CAST(CASE WHEN json_valid({text}) THEN {text} END AS JSON)"


def _extract_json_field(name: str, json_types: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{name}') IN ({json_types}) THEN doc ->> '$.{name}' END"


def extract_string_field(name: str) -> str:
    return _extract_json_field(name, "'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'")


def extract_double_field(name: str) -> str:
    number = _extract_json_field(name, "'BIGINT', 'UBIGINT', 'DOUBLE'")
    return f"CAST({number} AS DOUBLE)"


def _extract_integer_field(name: str, sql_type: str) -> str:
    integer = _extract_json_field(name, "'BIGINT', 'UBIGINT'")
    return f"TRY_CAST({integer} AS {sql_type})"


def _extract_formatted_field(
    name: str, pattern: str, sql_type: str, suffix: str = ""
) -> str:
    text = _extract_json_field(name, "'VARCHAR'")
    matched = f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {text} || '{suffix}' END"
    return f"TRY_CAST({matched} AS {sql_type})"


_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
_TIMESTAMP_TZ_PATTERN = _TIMESTAMP_PATTERN + r"(Z|[+-]\d\d(:?\d\d)?)"

# The eleven order fields, read from the JSON column `doc`.
DECODED_FIELDS = f"""
    {extract_string_field('order_id')} AS order_id,
    {extract_string_field('user_id')} AS user_id,
    {extract_string_field('product_id')} AS product_id,
    {extract_string_field('product_name')} AS product_name,
    {extract_string_field('category')} AS category,
    {extract_double_field('price')} AS price,
    {_extract_integer_field('quantity', 'INTEGER')} AS quantity,
    {_extract_formatted_field('order_date', _DATE_PATTERN, 'DATE')} AS order_date,
    {extract_string_field('order_status')} AS order_status,
    {_extract_formatted_field('delivery_date', _DATE_PATTERN, 'DATE')} AS delivery_date,
    coalesce(
        {_extract_formatted_field('updated_time', _TIMESTAMP_PATTERN, 'TIMESTAMPTZ', suffix='Z')},
        {_extract_formatted_field('updated_time', _TIMESTAMP_TZ_PATTERN, 'TIMESTAMPTZ')},
        to_timestamp({_extract_integer_field('updated_time', 'BIGINT')})
    ) AS updated_time
"""

ORDER_DOCUMENTS = f"""(
    SELECT *, {try_parse_json('TRY(decode(msg_value))')} AS doc
    FROM order_messages WHERE topic = 'ODS_ORDER_LOG'
)"""

DECODED_MESSAGES = f"(SELECT *, {DECODED_FIELDS} FROM {ORDER_DOCUMENTS})"

EXPORTED_ORDERS = f"""(
    WITH files AS (SELECT file_id, {try_parse_json('file_text')} AS whole FROM order_files),
    listed AS (
        SELECT file_id, CASE json_type(whole)
            WHEN 'ARRAY' THEN json_extract(whole, '$[*]') WHEN 'OBJECT' THEN [whole] END AS docs
        FROM files
    ),
    objects AS (
        SELECT file_id, generate_subscripts(docs, 1) AS element_no, unnest(docs) AS doc
        FROM listed
        WHERE list_bool_and([coalesce(json_type(d) = 'OBJECT', false) FOR d IN docs])
    )
    SELECT file_id, element_no, {DECODED_FIELDS} FROM objects
)"""

DISTINCT_CHANGES = "(SELECT DISTINCT * FROM order_changes)"
DISTINCT_MESSAGES = "(SELECT DISTINCT * FROM order_messages)"
KEYED_CHANGES = "(FROM order_changes WHERE order_id IS NOT NULL)"
CURRENT_ORDERS = first_row_per_key("order_id", LATEST_CHANGE_FIRST, KEYED_CHANGES)
LATEST_IN_BATCH = first_row_per_key(
    "batch_id, order_id", LATEST_CHANGE_FIRST, "order_changes"
)

VERSIONS = (
    f"(FROM {DISTINCT_CHANGES} WHERE order_id IS NOT NULL AND updated_time IS NOT NULL)"
)
VERSION_WINDOW = "(PARTITION BY order_id ORDER BY updated_time, change_id)"

LAST_COMMITS = first_row_per_key(
    "group_name, topic, msg_partition",
    "commit_time DESC, commit_id DESC",
    "offset_commits",
)


def clean_orders_sql(relation: str) -> str:
    """Build a subquery that trims the string columns of `relation` and adds `reject_reason`."""
    string_cols = (
        "order_id",
        "user_id",
        "product_id",
        "product_name",
        "category",
        "order_status",
    )
    trim_exprs = ", ".join(
        f"nullif(trim({name}, ' '), '') AS {name}" for name in string_cols
    )
    trimmed = f"(SELECT * REPLACE ({trim_exprs}) FROM {relation})"
    return f"(SELECT *, {REJECT_REASON} AS reject_reason FROM {trimmed})"


def upsert_orders_sql(incoming: str, order_by: str) -> str:
    """Build a query for the stored orders after upserting `incoming`, ranked by `order_by`."""
    candidates = """(
        FROM incoming UNION ALL BY NAME FROM stored_orders SEMI JOIN incoming USING (order_id)
    )"""
    return f"""
        WITH incoming AS (FROM {incoming} WHERE order_id IS NOT NULL)
        SELECT {FIELDS} FROM {first_row_per_key('order_id', f'{order_by}, category DESC NULLS LAST', candidates)}
        UNION ALL
        SELECT {FIELDS} FROM stored_orders ANTI JOIN incoming USING (order_id)
    """
