"""The event schema, validation rules and table schemas shared across pipeline stages."""

import json
from datetime import UTC, datetime, timedelta

# Values emitted by the shop, and default job limits.
PAGE_VIEW = "page_view"
ADD_TO_CART = "add_to_cart"
PURCHASE = "purchase"
EVENT_TYPES = (PAGE_VIEW, ADD_TO_CART, PURCHASE)
COMMERCE_TYPES = (ADD_TO_CART, PURCHASE)
USER_PREFIX = "USER"
PRODUCT_PREFIX = "PROD"
PRICE_RANGE = (10, 1000)
BATCH_SIZE = 5
MAX_WAIT = timedelta(seconds=300)
MAX_LINES_PER_FILE = 1_000_000
JSON_TOPIC = "activity_json"
AVRO_TOPIC = "activity_avro"

# Fixed timestamps that make runs over a dataset directory reproducible:
# the transform's run time, and the cutoff for the train/test split.
RUN_TIME = datetime(2025, 4, 1, tzinfo=UTC)
HOLDOUT_START = datetime(2025, 3, 10, tzinfo=UTC)

SCALAR_FIELDS = ("user_id", "event_timestamp", "event_type", "product_id", "session_id")
EVENT_FIELDS = (*SCALAR_FIELDS, "event_properties")
REQUIRED_FIELDS = ("user_id", "event_timestamp", "event_type", "session_id")

# The documented keys of event_properties: for views, then cart additions, then purchases.
DOCUMENTED_PROPERTIES = (
    "page_url",
    "referrer",
    "device_type",
    "price",
    "quantity",
    "color",
    "currency",
    "payment_method",
    "shipping_method",
)

EVENT_SCHEMA = (
    "user_id string, event_timestamp bigint, event_type string, product_id string, "
    "session_id string, event_properties map<string,string>"
)

ARCHIVED_EVENT_SCHEMA = f"{EVENT_SCHEMA}, archived_at timestamp"

# The wire format of an event. Avro records without an embedded schema rely on this field order.
AVRO_FIELDS = (
    {"name": "user_id", "type": "string"},
    {"name": "event_timestamp", "type": "long"},
    {"name": "event_type", "type": "string"},
    {"name": "product_id", "type": ["null", "string"], "default": None},
    {"name": "session_id", "type": "string"},
    {
        "name": "event_properties",
        "type": {"type": "map", "values": "string"},
        "default": {},
    },
)

# The data source behind format("avro"), which also loads without the spark-avro package.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

PROCESSED_SCHEMA = (
    "user_id string, event_timestamp string, event_type string, product_id string, "
    "processing_timestamp timestamp, price float, processing_date date"
)
PROCESSED_FIELDS = tuple(column.split()[0] for column in PROCESSED_SCHEMA.split(", "))
PROCESSED_PARTITIONS = ("event_type", "processing_date")

# The hour is a string to preserve its zero padding.
HOURLY_PARTITION_SCHEMA = "event_date date, hour string"
HOURLY_PARTITIONS = ("event_date", "hour")

LINE_ORIGIN_SCHEMA = "file_path string, line_no int"
LANDED_LINE_SCHEMA = (
    f"{LINE_ORIGIN_SCHEMA}, producer string, arrived_at timestamp, line string"
)
BATCHED_LINE_ORIGIN_SCHEMA = f"{LINE_ORIGIN_SCHEMA}, producer string, batch_no bigint"
ARCHIVED_LINE_SCHEMA = f"{LINE_ORIGIN_SCHEMA}, line string"
ARRIVAL_ORDER = ("arrived_at", "file_path", "line_no")

# Quarantined lines record their source location and rejection reason so they can be repaired.
QUARANTINED_LINE_SCHEMA = f"{LINE_ORIGIN_SCHEMA}, reason string, line string"
NO_EVENT_TIME = "no_event_time"

MESSAGE_ORIGIN_SCHEMA = "partition_id bigint, message_offset bigint"
MESSAGE_SCHEMA = f"{MESSAGE_ORIGIN_SCHEMA}, appended_at timestamp, payload binary"
OUTGOING_MESSAGE_SCHEMA = "topic string, value binary"
MESSAGE_KEY = ("partition_id", "message_offset")
BATCHED_MESSAGE_ORIGIN_FIELDS = (*MESSAGE_KEY, "batch_no")

ACTION_SCHEMA = (
    "action_id bigint, occurred_at timestamp, user_no bigint, action_name string, "
    "product_no bigint, session_ref string, amount decimal(12,4)"
)


def avro_schema(extra_long_fields: tuple[str, ...] = ()) -> str:
    """Return the event's Avro schema as JSON, with trailing long fields that other readers ignore."""
    extra_fields = [{"name": name, "type": "long"} for name in extra_long_fields]
    return json.dumps(
        {
            "type": "record",
            "name": "UserActivity",
            "namespace": "com.example.events",
            "fields": [*AVRO_FIELDS, *extra_fields],
        }
    )
