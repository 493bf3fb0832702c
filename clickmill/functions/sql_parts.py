"""DuckDB spellings of the shared rules, from which the queries' SQL statements are assembled.

The statements say what a query returns in the plainest way, with no regard for scale. Tests
compare the two.
"""

SCALARS = "user_id, event_timestamp, event_type, product_id, session_id"
RUN_TIME = "TIMESTAMPTZ '2025-04-01 00:00:00+00'"
DECIMAL_NUMBER = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
PRICE = "event_properties['price']"


def epoch_millis(timestamp: str) -> str:
    return f"(epoch_us({timestamp}) // 1000)"


def utc_format(millis: str, pattern: str) -> str:
    return f"strftime(make_timestamp({millis} * 1000), '{pattern}')"


def utc_date(millis: str) -> str:
    return f"CAST(make_timestamp({millis} * 1000) AS DATE)"


def hourly_partition_columns(millis: str) -> str:
    return f"{utc_date(millis)} AS event_date, {utc_format(millis, '%H')} AS hour"


PATH_PARTITION_COLUMNS = """CAST(regexp_extract(file_path, 'event_date=([0-9-]+)/', 1) AS DATE) AS event_date,
    regexp_extract(file_path, '/hour=([0-9]+)/', 1) AS hour"""


def parse_price_sql(text: str) -> str:
    trimmed = rf"regexp_replace({text}, '^[\x00- ]+|[\x00- ]+$', '', 'g')"
    pattern = (
        f"({DECIMAL_NUMBER.strip(' *')})[fFdD]?|[+-]?(NaN|(?i:inf|infinity))|(?i:nan)"
    )
    number = rf"regexp_replace({trimmed}, '([0-9.])[fFdD]$', '\1')"
    accepted = f"regexp_full_match({trimmed}, '{pattern}')"
    return f"CASE WHEN {accepted} THEN TRY_CAST({number} AS FLOAT) END"


def format_price_sql(amount: str) -> str:
    """Cents, half to even, of a decimal with four places."""
    units = f"CAST(CAST({amount} AS DECIMAL(30,4)) * 10000 AS HUGEINT)"
    cents = f"sign({units}) * ((abs({units}) + 49 + abs({units}) // 100 % 2) // 100)"
    return f"regexp_replace(CAST(CAST({cents} AS DECIMAL(30,0)) * 0.01 AS VARCHAR), '0$', '')"


VALID_PRICE = rf"""CASE WHEN regexp_full_match({PRICE}, '[0-9]+(\.[0-9]{{1,2}})?')
    AND TRY_CAST({PRICE} AS DECIMAL(12,2)) BETWEEN 10 AND 1000
    THEN TRY_CAST({PRICE} AS DECIMAL(12,2)) END"""

REVENUE = (
    f"CAST(coalesce(sum(CASE WHEN event_type = 'purchase' THEN {VALID_PRICE} END), 0)"
    " AS DECIMAL(20,2))"
)

FORMATTED_PROPERTIES = """coalesce(list_sort(list_transform(
    map_entries(event_properties), lambda pair: concat_ws('=', pair.key, pair.value))), [])"""

MATCHES_SCHEMA = """user_id IS NOT NULL AND event_timestamp IS NOT NULL AND event_type IS NOT NULL
    AND session_id IS NOT NULL
    AND coalesce(list_count(map_values(event_properties)) = cardinality(event_properties), true)"""


def processed(price: str, run_time: str = RUN_TIME, date: str | None = None) -> str:
    """The columns of the processed table."""
    return f"""user_id, {utc_format("event_timestamp", "%Y-%m-%d %H:%M:%S")} AS event_timestamp,
    nullif(event_type, '') AS event_type, product_id, {run_time} AS processing_timestamp,
    CASE WHEN event_type = 'purchase' THEN {parse_price_sql(price)} END AS price,
    {date or utc_date(epoch_millis(run_time))} AS processing_date"""


def json_string_field(path: str) -> str:
    return (
        f"CASE WHEN json_type(doc, '$.{path}') = 'VARCHAR' THEN doc ->> '$.{path}' END"
    )


ONLY_STRING_PROPERTIES = """coalesce(list_bool_and(list_transform(
    json_type(doc, '$.event_properties.*'), lambda kind: kind = 'VARCHAR')), true)"""


def json_type_name(value: str) -> str:
    return f"""CASE json_type({value}) WHEN 'NULL' THEN 'json_null' WHEN 'VARCHAR' THEN 'string'
    WHEN 'UBIGINT' THEN 'integer' WHEN 'BIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'number'
    ELSE lower(json_type({value})) END"""


def parse_events_sql(table: str, text: str = "line") -> str:
    """`table` with `doc`, its text as strict JSON, the typed fields, `timed` and `conforms`."""
    outside_strings = rf"""regexp_replace({text}, '"(\\.|[^"\\])*"', '0', 'g')"""
    return rf"""(
    SELECT *, coalesce(event_timestamp BETWEEN 0 AND 253402300799999, false) AS timed,
        well_typed AND timed AS conforms
    FROM (
        SELECT *, coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
            {json_string_field("user_id")} AS user_id,
            CASE WHEN json_type(doc, '$.event_timestamp') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(doc ->> '$.event_timestamp' AS BIGINT) END AS event_timestamp,
            {json_string_field("event_type")} AS event_type,
            {json_string_field("product_id")} AS product_id,
            {json_string_field("session_id")} AS session_id,
            CAST(coalesce(len(json_keys(doc, '$.event_properties')), 0) AS INT) AS n_properties,
            {json_string_field("event_properties.price")} AS price,
            user_id IS NOT NULL AND event_timestamp IS NOT NULL
                AND event_type IS NOT NULL AND session_id IS NOT NULL
                AND coalesce(json_type(doc, '$.product_id'), 'NULL') IN ('NULL', 'VARCHAR')
                AND coalesce(json_type(doc, '$.event_properties'), 'OBJECT') = 'OBJECT'
                AND {ONLY_STRING_PROPERTIES} AS well_typed
        FROM (
            SELECT *, CASE WHEN json_valid({text})
                AND NOT regexp_matches({outside_strings}, ',\s*[\]}}]|(?i:nan|inf)')
                THEN CAST({text} AS JSON) END AS doc
            FROM {table})))"""


PARSED_LANDING = parse_events_sql("landing_lines")
PARSED_ARCHIVE = parse_events_sql(
    "(SELECT *, split_part(file_path, '/', 1) AS producer FROM archive_lines)"
)


def parse_messages_sql(deliveries: str) -> str:
    return parse_events_sql(
        f"(SELECT *, try(decode(payload)) AS text FROM {deliveries})", "text"
    )
