"""Serialize and deserialize events as keyless topic messages, in JSON or raw Avro binary.

Spark's built-in `to_avro` and `from_avro` require an extra package, do not guarantee map key
order, and accept invalid UTF-8 and trailing bytes. Avro encoding here is a Column expression.
Decoding is vectorized across the messages of an Arrow batch, one field at a time.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmill.functions.columns import with_pushdown_barrier, format_properties
from clickmill.operators.conform import apply_defaults
from clickmill.operators.parsing import with_event
from clickmill.schema import (
    EVENT_SCHEMA,
    EVENT_FIELDS,
    MESSAGE_SCHEMA,
    MESSAGE_KEY,
    SCALAR_FIELDS,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LOG_ORDER = ("appended_at", *MESSAGE_KEY)

_ALL_BYTES = bytes(range(256))


def encode_json(events: DataFrame, topic: str) -> DataFrame:
    """Serialize each event to JSON, as a (topic, value) row for Spark's Kafka sink.

    Null fields are omitted; null property values are preserved.
    """
    value = F.to_json(F.struct(*EVENT_FIELDS), {"ignoreNullFields": "true"}).cast(
        "binary"
    )
    return apply_defaults(events).select(
        F.lit(topic).alias("topic"), value.alias("value")
    )


def encode_avro(events: DataFrame, topic: str, keep: Sequence[str] = ()) -> DataFrame:
    """Like `encode_json`, but in raw Avro binary. Every row must pass `checks.schema_violation`.

    Properties are sorted by key, so the encoding is deterministic. The `keep` columns are
    passed through to the output.
    """
    empty_bytes = F.lit(b"")
    zero_byte = F.lit(b"\x00")
    string_union_tag = F.lit(b"\x02")
    zigzag_time = F.shiftleft("event_timestamp", 1).bitwiseXOR(
        F.shiftright("event_timestamp", 63)
    )
    n_entries = F.size("event_properties").cast("bigint")
    # array_join only accepts strings; casting to string and back preserves the bytes.
    encoded_entries = F.transform(
        F.sort_array(F.map_entries("event_properties")),
        lambda entry: F.concat(
            _encode_avro_string(entry.key), _encode_avro_string(entry.value)
        ).cast("string"),
    )
    map_bytes = F.array_join(encoded_entries, "").cast("binary")
    value = F.concat(
        _encode_avro_string(F.col("user_id")),
        _encode_varint(zigzag_time, max_bytes=10),
        _encode_avro_string(F.col("event_type")),
        F.coalesce(
            F.concat(string_union_tag, _encode_avro_string(F.col("product_id"))),
            zero_byte,
        ),
        _encode_avro_string(F.col("session_id")),
        F.when(
            n_entries > 0, F.concat(_encode_varint(n_entries * 2), map_bytes)
        ).otherwise(empty_bytes),
        zero_byte,
    )
    return apply_defaults(events).select(
        F.lit(topic).alias("topic"), value.alias("value"), *keep
    )


def _encode_avro_string(text: Column) -> Column:
    return F.concat(
        _encode_varint(F.octet_length(text).cast("bigint") * 2), text.cast("binary")
    )


def _encode_varint(unsigned: Column, max_bytes: int = 5) -> Column:
    """Encode a varint: 7-bit groups, least significant first, with a high continuation bit."""
    low_bits = unsigned.bitwiseAND(127).cast("int")
    final_byte = F.substring(F.lit(_ALL_BYTES), low_bits + 1, 1)
    if max_bytes == 1:
        return final_byte
    high_bits = F.shiftrightunsigned(unsigned, 7)
    continuation_byte = F.substring(F.lit(_ALL_BYTES), low_bits + 129, 1)
    return F.when(high_bits == 0, final_byte).otherwise(
        F.concat(continuation_byte, _encode_varint(high_bits, max_bytes - 1))
    )


def decode_json(messages: DataFrame) -> DataFrame:
    """Decode JSON payloads, adding a status and the event fields (null unless status is `event`).

    The other statuses are empty, not_utf8, not_json and not_event.
    """
    status = (
        F.when(F.col("payload").isNull() | (F.length("payload") == 0), "empty")
        .when(~F.is_valid_utf8("_text"), "not_utf8")
        .when(F.col("json").isNull(), "not_json")
        .when(~F.col("conforms"), "not_event")
        .otherwise("event")
    )
    parsed = with_event(
        messages.withColumn("_text", F.col("payload").cast("string")), "_text"
    )
    fields = [
        F.when(F.col("conforms"), F.col(name)).alias(name) for name in EVENT_FIELDS
    ]
    return parsed.select(*messages.columns, status.alias("status"), *fields)


def run_decode_json_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode each distinct JSON topic message into a status and, if valid, its event fields."""
    deliveries = spark.read.schema(MESSAGE_SCHEMA).parquet(
        f"{sf_dir}/json_messages.parquet"
    )
    deduplicated = deliveries.groupBy(*deliveries.columns).agg(
        F.count("*").alias("n_deliveries")
    )
    decoded = decode_json(deduplicated)
    n_properties = F.when(F.col("status") == "event", F.size("event_properties"))
    return decoded.select(
        *MESSAGE_KEY,
        "n_deliveries",
        "status",
        *SCALAR_FIELDS,
        n_properties.alias("n_properties"),
        F.col("event_properties")["price"].alias("price"),
    )


def decode_avro(messages: DataFrame) -> DataFrame:
    """Add a status (event, empty or invalid) and the decoded Avro fields, null for non-events."""
    status = (
        F.when(F.col("payload").isNull() | (F.length("payload") == 0), "empty")
        .when(F.col("_event").isNull(), "invalid")
        .otherwise("event")
    )
    decode_udf = F.arrow_udf(decode_payloads, EVENT_SCHEMA)
    decoded = messages.select("*", with_pushdown_barrier(_event=decode_udf("payload")))
    return decoded.select(*messages.columns, status.alias("status"), "_event.*")


def decode_payloads(payloads: pa.Array) -> pa.Array:
    """Decode each payload to an event struct; null unless it is exactly one valid Avro record."""
    cursors = _PayloadCursors(payloads)
    all_rows = np.arange(len(payloads))
    user_id = cursors.string(all_rows)
    event_timestamp = pa.array(cursors.long(all_rows))
    event_type = cursors.string(all_rows)
    union_index = cursors.long(all_rows)
    cursors.reject(all_rows[(union_index != 0) & (union_index != 1)])
    has_product = union_index == 1
    product_id = cursors.string(all_rows[has_product]).take(
        pa.array(np.cumsum(has_product) - 1, mask=~has_product)
    )
    session_id = cursors.string(all_rows)
    properties = cursors.string_map(all_rows)
    return pa.StructArray.from_arrays(
        [user_id, event_timestamp, event_type, product_id, session_id, properties],
        EVENT_FIELDS,
        mask=pa.array(~cursors.valid | (cursors.at != cursors.end)),
    )


class _PayloadCursors:
    """Tracks a read offset per payload. Each read takes the ascending row indices to advance."""

    def __init__(self, payloads: pa.Array):
        payloads = payloads.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, self.buffer = payloads.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(payloads) + 1, 8 * payloads.offset
        )
        self.bytes = np.frombuffer(self.buffer, np.uint8)
        self.at = offsets[:-1].copy()
        self.end = offsets[1:]
        self.valid = np.ones(len(payloads), bool)

    def reject(self, rows: np.ndarray) -> None:
        self.valid[rows] = False

    def long(self, rows: np.ndarray) -> np.ndarray:
        value = np.zeros(len(rows), np.uint64)
        pending = np.arange(len(rows))
        for shift in range(0, 64, 7):
            is_truncated = self.at[rows[pending]] >= self.end[rows[pending]]
            self.reject(rows[pending[is_truncated]])
            pending = pending[~is_truncated]
            byte = self.bytes[self.at[rows[pending]]]
            self.at[rows[pending]] += 1
            value[pending] |= (byte & 127).astype(np.uint64) << np.uint64(shift)
            # The tenth byte of a 64-bit varint can hold only one bit.
            pending = pending[byte > (1 if shift == 63 else 127)]
            if not len(pending):
                break
        self.reject(rows[pending])
        return (value >> np.uint64(1)).astype(np.int64) ^ -(
            value & np.uint64(1)
        ).astype(np.int64)

    def string(self, rows: np.ndarray) -> pa.Array:
        if not len(rows):
            return pa.array([], pa.string())
        length = self.long(rows)
        start = self.at[rows]
        in_bounds = (length >= 0) & (length <= self.end[rows] - start)
        self.reject(rows[~in_bounds])
        self.at[rows] += np.where(in_bounds, length, 0)
        # View the buffer as one array: even elements are the strings, odd elements are the gaps.
        offsets = np.column_stack([start, self.at[rows]]).ravel()
        buffers = [None, pa.py_buffer(offsets), self.buffer]
        segments = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        return self._as_utf8(segments.take(np.arange(0, len(offsets), 2)), rows)

    def _as_utf8(self, values: pa.Array, rows: np.ndarray) -> pa.Array:
        """Cast to UTF-8 in bulk, bisecting on failure to find and reject the invalid rows."""
        try:
            return values.take(np.arange(len(rows))).cast(pa.string())
        except pa.ArrowInvalid:
            if len(rows) == 1:
                self.reject(rows)
                return pa.array([""])
        mid = len(rows) // 2
        return pa.concat_arrays(
            [
                self._as_utf8(values[:mid], rows[:mid]),
                self._as_utf8(values[mid:], rows[mid:]),
            ]
        )

    def string_map(self, rows: np.ndarray) -> pa.Array:
        """Decode maps, one entry per row per iteration. Duplicate keys keep their last value."""
        remaining_in_block = np.zeros(len(self.at), np.int64)
        row_chunks, key_chunks, value_chunks = [], [], []
        while True:
            block_start_rows = rows[remaining_in_block[rows] == 0]
            count = self.long(block_start_rows)
            # A negative count is followed by the block's size in bytes.
            self.long(block_start_rows[count < 0])
            remaining_in_block[block_start_rows] = np.abs(count)
            rows = rows[(remaining_in_block[rows] != 0) & self.valid[rows]]
            row_chunks.append(rows)
            key_chunks.append(self.string(rows))
            value_chunks.append(self.string(rows))
            remaining_in_block[rows] -= 1
            if not len(rows):
                break
        row_ids = np.concatenate(row_chunks)
        keys = pa.concat_arrays(key_chunks)
        values = pa.concat_arrays(value_chunks)
        entries = pd.DataFrame(
            {"owner": row_ids, "key": keys.dictionary_encode().indices.to_numpy()}
        )
        unique_idx = np.flatnonzero(~entries.duplicated(keep="last").to_numpy())
        unique_idx = unique_idx[np.argsort(row_ids[unique_idx], kind="stable")]
        offsets = np.searchsorted(
            row_ids[unique_idx], np.arange(len(self.at) + 1)
        ).astype(np.int32)
        return pa.MapArray.from_arrays(
            offsets, keys.take(unique_idx), values.take(unique_idx)
        )


def run_decode_avro_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode each distinct Avro topic message into a status and, if valid, its event fields."""
    deliveries = spark.read.schema(MESSAGE_SCHEMA).parquet(
        f"{sf_dir}/avro_messages.parquet"
    )
    return decode_avro(deliveries.select(*MESSAGE_KEY, "payload").distinct()).select(
        *MESSAGE_KEY, "status", *SCALAR_FIELDS, format_properties().alias("properties")
    )


def first_messages(deliveries: DataFrame, count: int = 10) -> DataFrame:
    """Return the first `count` distinct messages of a topic, with a 1-based message_no.

    Deduplicating the whole topic would require a full shuffle. Instead, hash the messages into
    a few buckets and take the minimum timestamp of each. The `count` earliest of those belong to
    distinct messages, so the last of them is a safe cutoff. Filtering on it lets the payload
    scan skip nearly all files.
    """
    bucket = F.pmod(F.xxhash64(*MESSAGE_KEY), F.lit(64 * max(count, 1)))
    n_buckets, cutoff_us = (
        deliveries.groupBy(bucket)
        .agg(F.min(F.unix_micros("appended_at")).alias("earliest"))
        .orderBy("earliest")
        .limit(count)
        .agg(F.count("*"), F.max("earliest"))
        .first()
    )
    if count and n_buckets == count:
        deliveries = deliveries.where(
            F.col("appended_at") <= F.timestamp_micros(F.lit(cutoff_us))
        )
    head = deliveries.distinct().orderBy(*_LOG_ORDER).limit(count)
    return head.select(
        F.row_number().over(Window.orderBy(*_LOG_ORDER)).alias("message_no"), "*"
    )


def run_head_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first ten messages of the JSON topic."""
    deliveries = spark.read.schema(MESSAGE_SCHEMA).parquet(
        f"{sf_dir}/json_messages.parquet"
    )
    head = first_messages(deliveries)
    return head.select(
        "message_no", *MESSAGE_KEY, F.hex("payload").alias("payload_hex")
    )
