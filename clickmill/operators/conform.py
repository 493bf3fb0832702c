"""Conform application tables to the event schema, and union multiple sources into one table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.columns import (
    ColumnOrName,
    as_column,
    format_price,
    prefixed_id,
    properties_or_empty,
    property_count,
    property_summary,
    format_properties,
    to_epoch_millis,
    utc_date,
)
from clickmill.operators.parsing import (
    parse_conforming_events,
    json_type,
    json_member,
    raw_member_text,
    string_value,
    with_json,
)
from clickmill.schema import (
    ACTION_SCHEMA,
    ADD_TO_CART,
    ARCHIVED_EVENT_SCHEMA,
    COMMERCE_TYPES,
    DOCUMENTED_PROPERTIES,
    EVENT_FIELDS,
    LANDED_LINE_SCHEMA,
    MESSAGE_SCHEMA,
    PAGE_VIEW,
    PRODUCT_PREFIX,
    SCALAR_FIELDS,
    USER_PREFIX,
)


@dataclass(frozen=True, eq=False)
class ColumnMapping:
    """Source column names or expressions for each event field."""

    user: ColumnOrName
    time: ColumnOrName
    event_type: ColumnOrName
    session: ColumnOrName
    product: ColumnOrName
    amount: ColumnOrName
    type_names: Mapping[str, str] = field(default_factory=dict)


ACTION_LOG = ColumnMapping(
    user="user_no",
    time="occurred_at",
    event_type="action_name",
    session="session_ref",
    product="product_no",
    amount="amount",
)


def conform_events(
    df: DataFrame,
    mapping: ColumnMapping,
    user_prefix: str = USER_PREFIX,
    product_prefix: str = PRODUCT_PREFIX,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Map each row to the event schema, with the `keep` columns first. Source nulls propagate."""
    source_type = event_type = as_column(mapping.event_type)
    for source_name, target_name in mapping.type_names.items():
        event_type = F.when(source_type == source_name, target_name).otherwise(
            event_type
        )
    base_events = df.select(
        *keep,
        prefixed_id(user_prefix, mapping.user).alias("user_id"),
        to_epoch_millis(mapping.time).alias("event_timestamp"),
        event_type.alias("event_type"),
        as_column(mapping.session).cast("string").alias("session_id"),
        as_column(mapping.product).alias("_product"),
        as_column(mapping.amount).alias("_amount"),
    )
    events = attach_commerce_fields(base_events, "_product", "_amount", product_prefix)
    return events.select(*keep, *EVENT_FIELDS)


def with_json_identifier(
    df: DataFrame, json_col: str, key: str, output_col: str
) -> DataFrame:
    """Extract `key` from the JSON in `json_col` as `output_col`, if it is an integer or string."""
    value = json_member("json", key)
    raw_text = raw_member_text(json_col, F.lit(key))
    value_type = F.when(value.isNotNull(), json_type(value, raw_text))
    is_string_or_bigint = F.schema_of_variant(value).isin("STRING", "BIGINT")
    identifier = F.when(is_string_or_bigint, value.try_cast("string")).when(
        value_type == "integer", raw_text
    )
    return with_json(df, json_col).withColumn(output_col, identifier).drop("json")


def run_conform_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conform an external `events` table to the event schema, with one session per user and day."""
    source = spark.read.parquet(f"{sf_dir}/events.parquet")
    event_date = utc_date(to_epoch_millis("ts")).cast("string")
    mapping = ColumnMapping(
        user="user_id",
        time="ts",
        event_type="event_type",
        session=F.concat(F.col("user_id").cast("string"), F.lit("-"), event_date),
        product="product",
        amount="value",
        type_names={"view": PAGE_VIEW, "click": ADD_TO_CART},
    )
    source_with_product = with_json_identifier(source, "props", "k", "product")
    return conform_events(source_with_product, mapping, keep=["event_id"]).select(
        "event_id", *SCALAR_FIELDS, F.col("event_properties")["price"].alias("price")
    )


def attach_commerce_fields(
    events: DataFrame,
    product: ColumnOrName,
    amount: ColumnOrName,
    product_prefix: str = PRODUCT_PREFIX,
) -> DataFrame:
    """Set product_id and the price property on purchase and add-to-cart events only."""
    is_commerce = F.col("event_type").isin(*COMMERCE_TYPES)
    price = F.when(is_commerce, format_price(amount))
    other_properties = F.map_filter("event_properties", lambda key, _: key != "price")
    merged_properties = F.map_concat(
        other_properties, F.create_map(F.lit("price"), price)
    )
    return apply_defaults(events).withColumns(
        {
            "product_id": F.when(is_commerce, prefixed_id(product_prefix, product)),
            "event_properties": F.when(
                price.isNull(), F.col("event_properties")
            ).otherwise(merged_properties),
        }
    )


def run_attach_commerce_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive the event product_id and price for each application action."""
    actions = spark.read.schema(ACTION_SCHEMA).parquet(f"{sf_dir}/app_actions.parquet")
    events = actions.withColumnRenamed("action_name", "event_type")
    return attach_commerce_fields(events, "product_no", "amount").select(
        "action_id", "event_type", "product_id", *property_summary()
    )


def apply_defaults(events: DataFrame) -> DataFrame:
    """Fill in the schema's defaults: a null product_id and empty properties.

    Either column may be missing, as in tables written with an older schema.
    """
    optional_types = {"product_id": "string", "event_properties": "map<string,string>"}
    existing_cols = events.columns
    missing_cols = {
        name: F.lit(None).cast(type_)
        for name, type_ in optional_types.items()
        if name not in existing_cols
    }
    return events.withColumns(missing_cols).withColumn(
        "event_properties", properties_or_empty()
    )


def run_apply_defaults(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply schema defaults to archived events. Missing properties are output as an empty list."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    return apply_defaults(events).select(
        *SCALAR_FIELDS, format_properties().alias("properties")
    )


def property_columns(keys: Sequence[str] = DOCUMENTED_PROPERTIES) -> list[Column]:
    """Return one column per property in `keys`, plus n_other, the count of remaining keys."""
    matched_keys = F.array_intersect(
        F.map_keys(properties_or_empty()), F.lit(list(keys))
    )
    n_other = property_count() - F.size(matched_keys)
    value_cols = [F.col("event_properties")[key].alias(key) for key in keys]
    return [*value_cols, n_other.alias("n_other")]


def run_get_properties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the documented properties of each event into columns."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    return events.select(
        "session_id", "event_timestamp", "event_type", *property_columns()
    )


def union_inputs(catalog: DataFrame, landing: DataFrame, topic: DataFrame) -> DataFrame:
    """Union archived events with the landed lines and messages that conform to the schema.

    Rows are not deduplicated. Each row records its source (origin), when that source received it
    (received_ms) and the sender's app_version, if present in the JSON.
    """
    landing_lines = landing.select(
        F.lit("landing").alias("origin"),
        F.col("arrived_at").alias("received_at"),
        "line",
    )
    topic_lines = topic.select(
        F.lit("topic").alias("origin"),
        F.col("appended_at").alias("received_at"),
        F.col("payload").cast("string").alias("line"),
    )
    parsed = parse_conforming_events(landing_lines.unionByName(topic_lines)).withColumn(
        "app_version", string_value(json_member("json", "app_version"))
    )
    archived = catalog.select(
        F.lit("catalog").alias("origin"),
        *EVENT_FIELDS,
        F.col("archived_at").alias("received_at"),
    )
    return archived.unionByName(
        parsed.drop("line", "json"), allowMissingColumns=True
    ).select(
        "origin",
        *EVENT_FIELDS,
        F.unix_millis("received_at").alias("received_ms"),
        "app_version",
    )


def run_union_inputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union events from the catalog table, the landing folders and the JSON topic."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    landing = spark.read.schema(LANDED_LINE_SCHEMA).parquet(
        f"{sf_dir}/landing_lines.parquet"
    )
    deliveries = spark.read.schema(MESSAGE_SCHEMA).parquet(
        f"{sf_dir}/json_messages.parquet"
    )
    return union_inputs(events, landing, deliveries).drop("event_properties")


def drop_redelivered(events: DataFrame) -> DataFrame:
    """Deduplicate events, adding n_copies and first_archived.

    Properties are compared regardless of key order. Partial aggregation combines duplicates
    before the shuffle, so a retry storm shuffles only one row per task.
    """
    sorted_entries = F.sort_array(F.map_entries(properties_or_empty()))
    return (
        events.groupBy(*SCALAR_FIELDS, sorted_entries.alias("event_properties"))
        .agg(
            F.count("*").alias("n_copies"), F.min("archived_at").alias("first_archived")
        )
        .withColumn("event_properties", F.map_from_entries("event_properties"))
    )


def run_drop_redelivered(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate archived events and count the copies of each."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    deduplicated = drop_redelivered(events)
    return deduplicated.select(
        *SCALAR_FIELDS, *property_summary(), "n_copies", "first_archived"
    )
