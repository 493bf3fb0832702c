"""Row-by-row reference implementations used to verify the library's parallel versions."""

import io
import json
import zlib

MAX_TIMESTAMP_MS = 253_402_300_799_999
INVALID_JSON = object()


def parse_strict_json(text: str):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return INVALID_JSON


def parse_event_time(text: str) -> int | None:
    value = parse_strict_json(text)
    ms = value.get("event_timestamp") if isinstance(value, dict) else None
    return ms if type(ms) is int and 0 <= ms <= MAX_TIMESTAMP_MS else None


def assign_batches(arrivals: list, batch_size: int, max_wait) -> list[tuple[int, str]]:
    """Return the batch number and flush reason for each time in the sorted `arrivals`."""
    batches, n_buffered = [], 0
    last_flush = arrivals[0] if arrivals else None
    for arrival in arrivals:
        if n_buffered and arrival - last_flush > max_wait:
            batches.append((n_buffered, "timeout"))
            n_buffered, last_flush = 0, last_flush + max_wait
        n_buffered += 1
        if n_buffered == batch_size or arrival - last_flush > max_wait:
            batches.append((n_buffered, "size" if n_buffered == batch_size else "idle"))
            n_buffered, last_flush = 0, arrival
    batches.append((n_buffered, "drain"))
    return [
        (batch_no, reason)
        for batch_no, (n_rows, reason) in enumerate(batches)
        for _ in range(n_rows)
    ]


def avro_long(number: int) -> bytes:
    zigzag = (number << 1) ^ (number >> 63)
    encoded = bytearray()
    while zigzag > 127:
        encoded.append(zigzag & 127 | 128)
        zigzag >>= 7
    return bytes([*encoded, zigzag])


def avro_bytes(value: str | bytes) -> bytes:
    value = value.encode() if isinstance(value, str) else value
    return avro_long(len(value)) + value


def avro_map(pairs: list[tuple], sized_blocks: bool = False) -> bytes:
    """Encode an Avro map as one block, or one size-prefixed block per pair if `sized_blocks`."""
    encoded = [avro_bytes(key) + avro_bytes(value) for key, value in pairs]
    if sized_blocks:
        return b"".join(avro_long(-1) + avro_bytes(pair) for pair in encoded) + b"\0"
    return (avro_long(len(pairs)) + b"".join(encoded) if pairs else b"") + b"\0"


def avro_record(event: dict, sized_blocks: bool = False) -> bytes:
    product_id = event.get("product_id")
    return b"".join(
        [
            avro_bytes(event["user_id"]),
            avro_long(event["event_timestamp"]),
            avro_bytes(event["event_type"]),
            b"\0" if product_id is None else b"\2" + avro_bytes(product_id),
            avro_bytes(event["session_id"]),
            avro_map(
                sorted(dict(event.get("event_properties") or {}).items()), sized_blocks
            ),
        ]
    )


def avro_file(
    fields: list[dict], blocks: list[list[bytes]], codec: str = "null"
) -> bytes:
    schema = json.dumps({"type": "record", "name": "Event", "fields": fields})
    sync_marker = b"0123456789abcdef"
    content = (
        b"Obj\1"
        + avro_map([("avro.schema", schema), ("avro.codec", codec)])
        + sync_marker
    )
    for records in blocks:
        data = b"".join(records)
        data = zlib.compress(data, wbits=-15) if codec == "deflate" else data
        content += avro_long(len(records)) + avro_bytes(data) + sync_marker
    return content


class AvroReader(io.BytesIO):
    """Decoder for the Avro types used by events. Raises ValueError on malformed input."""

    def exactly(self, n_bytes: int) -> bytes:
        if not 0 <= n_bytes <= len(self.getbuffer()) - self.tell():
            raise ValueError("cut short")
        return self.read(n_bytes)

    def value(self, schema):
        if isinstance(schema, list):
            branch = self.value("long")
            if not 0 <= branch < len(schema):
                raise ValueError("no such branch")
            return self.value(schema[branch])
        if isinstance(schema, dict):
            return (
                self._map(schema["values"])
                if schema["type"] == "map"
                else self.value(schema["type"])
            )
        if schema == "long":
            return self._long()
        if schema == "null":
            return None
        data = self.exactly(self._long())
        return data.decode() if schema == "string" else data

    def _long(self) -> int:
        zigzag = 0
        for shift in range(0, 70, 7):
            (byte,) = self.exactly(1)
            zigzag |= (byte & 127) << shift
            if byte < 128 and zigzag < 1 << 64:
                return (zigzag >> 1) ^ -(zigzag & 1)
        raise ValueError("too long")

    def _map(self, value_schema) -> dict:
        pairs = {}
        while count := self._long():
            if count < 0:
                self._long()
            for _ in range(abs(count)):
                key = self.value("string")
                pairs[key] = self.value(value_schema)
        return pairs

    def record(self, fields) -> dict:
        return {field["name"]: self.value(field["type"]) for field in fields}


def read_avro_record(payload: bytes | None, fields) -> dict | None:
    reader = AvroReader(payload or b"")
    try:
        record = reader.record(fields)
    except ValueError:
        return None
    return None if reader.read() else record


def read_avro_file(content: bytes) -> list[dict]:
    """Read records from an Avro container file, up to the first truncated or corrupt block."""
    reader, records = AvroReader(content), []
    try:
        if reader.exactly(4) != b"Obj\1":
            return []
        header = reader.value({"type": "map", "values": "bytes"})
        sync_marker = reader.exactly(16)
        fields = json.loads(header["avro.schema"])["fields"]
        while True:
            count, data = reader.value("long"), reader.value("bytes")
            if reader.exactly(16) != sync_marker:
                return records
            is_deflated = header.get("avro.codec") == b"deflate"
            block_reader = AvroReader(
                zlib.decompress(data, wbits=-15) if is_deflated else data
            )
            decoded = [block_reader.record(fields) for _ in range(count)]
            if block_reader.read(1) or count < 0:
                return records
            records += decoded
    except ValueError:
        return records
