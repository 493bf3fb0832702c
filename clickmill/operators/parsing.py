"""Parse text lines into typed events using strict JSON (RFC 8259).

Values are parsed as Spark variants, which preserve distinctions that `from_json` loses: 7 versus
"7", and a null key versus a missing one. Edits to JSON text preserve its existing values.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.columns import (
    ColumnOrName,
    as_column,
    with_pushdown_barrier,
    has_null_property,
    is_valid_epoch_millis,
    properties_or_empty,
)
from clickmill.schema import LANDED_LINE_SCHEMA, REQUIRED_FIELDS

_STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'

# Maps the four-letter prefix of a variant type name to its JSON type.
_JSON_TYPES = {
    "STRI": "string",
    "BIGI": "integer",
    "VOID": "json_null",
    "BOOL": "boolean",
    "OBJE": "object",
    "ARRA": "array",
}

_ORIGIN_KEY = "_origin"
_ORIGIN_MEMBER_PATTERN = (
    rf'^([^{{]*\{{)"{_ORIGIN_KEY}":(\{{(?:{_STRING_TOKEN}|[^"}}])*+\}}),'
)


def json_member(value: ColumnOrName, key: str) -> Column:
    """Return a top-level member, or null if it is missing or `value` is not an object."""
    return F.try_variant_get(value, f'$["{key}"]', "variant")


def json_members(value: ColumnOrName) -> Column:
    """Cast a JSON object to a map of variants; return null for any other type."""
    return as_column(value).try_cast("map<string,variant>")


def string_value(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type.

    The cast goes through binary because any variant casts to string, but only strings to binary.
    """
    return value.try_cast("binary").cast("string")


def integer_value(value: Column) -> Column:
    """Return a 64-bit JSON integer, or null for any other value, including 1.0 and "1"."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def string_members(value: Column) -> Column:
    """Cast a JSON object to a map of strings. Non-string members and non-objects become null."""
    return value.try_cast("map<string,binary>").cast("map<string,string>")


def raw_member_text(text: ColumnOrName, key: Column) -> Column:
    """Return the raw text of the last member named `key`. This re-parses `text`."""
    entries = F.map_entries(F.from_json(text, "map<string,string>"))
    return F.try_element_at(
        F.filter(entries, lambda entry: entry["key"] == key), F.lit(-1)
    )["value"]


def json_type(value: Column, raw_text: Column) -> Column:
    """Return the JSON type: json_null, boolean, integer, number, string, array or object.

    Variants store both 1.0 and integers wider than 64 bits as decimals. `raw_text`, the value's
    `raw_member_text`, is evaluated only to distinguish those cases.
    """
    type_names = F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )
    return F.coalesce(
        type_names[F.substring(F.schema_of_variant(value), 1, 4)],
        F.when(raw_text.rlike(r"^-?[0-9]+\z"), "integer").otherwise("number"),
    )


def with_json(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Add a parsed `json` column, which is null unless the text is exactly one strict JSON value.

    Duplicate keys resolve to the last value. Spark only exposes this as a session setting. It is
    part of RECOMMENDED_CONF, but is also set here so other sessions do not reject valid lines.

    Spark's parser ignores trailing content after the first value. To detect it, the text is
    wrapped in an array, followed by its own hash. The hash is parsed as the second element only
    if the text was exactly one value.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    checksum = F.xxhash64(text_col)
    as_array = F.concat(
        F.lit("["), F.col(text_col), F.lit(","), checksum.cast("string"), F.lit("]")
    )
    is_single_value = F.try_variant_get("_wrapped", "$[1]", "bigint") == checksum
    value = F.when(is_single_value, F.try_variant_get("_wrapped", "$[0]", "variant"))
    return (
        lines.withColumn(
            "_wrapped", F.when(F.is_valid_utf8(text_col), F.try_parse_json(as_array))
        )
        .select("*", with_pushdown_barrier(json=value))
        .drop("_wrapped")
    )


def fail_on_malformed(lines: DataFrame) -> DataFrame:
    """Pass `lines` through, failing the query with the file and line number on malformed JSON."""
    message = F.format_string("Malformed JSON in %s, line %s", "file_path", "line_no")
    guard = F.assert_true(F.col("json").isNotNull(), message).isNull()
    return with_json(lines).where(guard).drop("json")


def with_event_time(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Add `json` and `event_timestamp`. The timestamp is null unless valid for partitioning."""
    timestamp_ms = integer_value(json_member("json", "event_timestamp"))
    valid_timestamp = F.when(
        is_valid_epoch_millis("event_timestamp"), F.col("event_timestamp")
    )
    return (
        with_json(lines, text_col)
        .select("*", with_pushdown_barrier(event_timestamp=timestamp_ms))
        .withColumn("event_timestamp", valid_timestamp)
    )


def filter_timestamped_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines an archiver treats as events: objects with a valid event_timestamp."""
    return with_event_time(lines).where(F.col("event_timestamp").isNotNull())


def text_fields() -> dict[str, Column]:
    """Extract the event's four string fields from `json`. Non-string values become null."""
    field_names = ("user_id", "event_type", "product_id", "session_id")
    return {name: string_value(json_member("json", name)) for name in field_names}


def with_event(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Add `json`, the six event fields, `well_typed` and `conforms`.

    Types are not coerced: fields of the wrong JSON type and non-string properties become null.
    `well_typed` is true when every field matches the schema; `conforms` also requires a valid
    epoch-millisecond timestamp.
    """
    product = json_member("json", "product_id")
    properties = json_member("json", "event_properties")
    fields = with_pushdown_barrier(
        **text_fields(),
        event_timestamp=integer_value(json_member("json", "event_timestamp")),
        event_properties=string_members(properties),
        _no_product=product.isNull() | F.is_variant_null(product),
        _no_properties=properties.isNull(),
    )
    well_typed = (
        reduce(and_, [F.col(name).isNotNull() for name in REQUIRED_FIELDS])
        & (F.col("_no_product") | F.col("product_id").isNotNull())
        & (F.col("_no_properties") | F.col("event_properties").isNotNull())
        & ~has_null_property()
    )
    derived_columns = {
        "well_typed": well_typed,
        "conforms": well_typed & is_valid_epoch_millis("event_timestamp"),
        "event_properties": properties_or_empty(),
    }
    return (
        with_json(lines, text_col)
        .select("*", fields)
        .withColumns(derived_columns)
        .drop("_no_product", "_no_properties")
    )


def parse_events(lines: DataFrame) -> DataFrame:
    """Parse events leniently, keeping every JSON object along with its correctly typed fields."""
    return (
        with_event(lines)
        .where(json_members("json").isNotNull())
        .drop("line", "json", "well_typed", "conforms")
    )


def parse_conforming_events(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Return the lines that conform to the event schema, with their fields and parsed `json`."""
    return (
        with_event(lines, text_col)
        .where(F.col("conforms"))
        .drop("well_typed", "conforms")
    )


def compact_ascii(text: ColumnOrName) -> Column:
    """Minify valid JSON text and escape its non-ASCII characters.

    Numeric literals are kept verbatim, so they never lose precision or change type.
    """
    compact = F.regexp_replace(text, rf"({_STRING_TOKEN})|[ \t\r\n]+", "$1")
    runs = F.regexp_extract_all(compact, F.lit(r"[\x00-\x7F]+|[^\x00-\x7F]+"), 0)
    escaped = F.array_join(F.transform(runs, _escape_unless_ascii), "")
    return F.when(_is_ascii(as_column(text)), compact).otherwise(escaped)


def _is_ascii(text: Column) -> Column:
    return F.octet_length(text) == F.length(text)


def _escape_unless_ascii(run: Column) -> Column:
    code_units = F.lower(F.hex(F.encode(run, "UTF-16BE")))
    return F.when(_is_ascii(run), run).otherwise(
        F.regexp_replace(code_units, "....", r"\\u$0")
    )


def add_origin(text: ColumnOrName, *columns: str) -> Column:
    """Insert `columns` into a non-empty JSON object as a leading _origin member.

    Readers using the event schema ignore this member, and `strip_origin` restores the exact
    original text, so an archive can store lineage while remaining readable as events.
    """
    text = as_column(text)
    brace_pos = F.instr(text, "{")
    origin = F.concat(
        F.lit(f'"{_ORIGIN_KEY}":'), F.to_json(F.struct(*columns)), F.lit(",")
    )
    return F.overlay(text, origin, brace_pos + 1, 0)


def extract_origin(text: ColumnOrName, schema: str) -> Column:
    """Extract the lineage struct written by `add_origin`."""
    return F.from_json(F.regexp_extract(text, _ORIGIN_MEMBER_PATTERN, 2), schema)


def strip_origin(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, _ORIGIN_MEMBER_PATTERN, "$1")


def rewrite_as_ascii(lines: DataFrame) -> DataFrame:
    """Rewrite each object as equivalent compact ASCII JSON, with key count and product_id status."""
    product = json_member("json", "product_id")
    product_key_status = (
        F.when(product.isNull(), "absent")
        .when(F.is_variant_null(product), "json_null")
        .otherwise("filled")
    )
    return (
        with_json(lines)
        .select("*", with_pushdown_barrier(fields=json_members("json")))
        .where(F.col("fields").isNotNull())
        .select(
            "file_path",
            "line_no",
            compact_ascii("line").alias("json_text"),
            F.size("fields").alias("n_keys"),
            product_key_status.alias("product_key"),
        )
    )


def run_json_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rewrite each JSON object in the landing data as an equivalent ASCII line."""
    lines = spark.read.schema(LANDED_LINE_SCHEMA).parquet(
        f"{sf_dir}/landing_lines.parquet"
    )
    return rewrite_as_ascii(lines)
