import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clickmill.operators.messages import decode_avro, decode_payloads, encode_avro
from clickmill.schema import AVRO_FIELDS, EVENT_SCHEMA
from tests import plain
from tests.support import (
    collect_multiset,
    make_deliveries_df,
    make_event,
    make_df,
    collect_tuples,
)

TEXTS = st.text(max_size=70)

EVENTS = st.fixed_dictionaries(
    {
        "user_id": TEXTS,
        "event_timestamp": st.integers(-(2**63), 2**63 - 1),
        "event_type": TEXTS,
        "product_id": st.none() | TEXTS,
        "session_id": TEXTS,
        "event_properties": st.dictionaries(TEXTS, TEXTS, max_size=3),
    }
)

RECORDS = st.builds(plain.avro_record, EVENTS, st.booleans())


@st.composite
def damaged(draw):
    record = draw(RECORDS)
    start = draw(st.integers(0, len(record)))
    return (
        record[:start]
        + draw(st.binary(max_size=11))
        + record[start + draw(st.integers(0, 3)) :]
    )


def decode_to_records(payloads: pa.Array) -> list:
    return decode_payloads(payloads).to_pylist(maps_as_pydicts="strict")


@settings(max_examples=150, deadline=None)
@given(st.lists(RECORDS | damaged() | st.none() | st.binary(max_size=12), max_size=8))
def test_vectorized_decoding_matches_reference(payloads):
    expected = [plain.read_avro_record(payload, AVRO_FIELDS) for payload in payloads]
    assert decode_to_records(pa.array(payloads, pa.binary())) == expected
    assert (
        decode_to_records(pa.array([b"skipped", *payloads], pa.binary())[1:])
        == expected
    )


def test_duplicate_map_key_keeps_last_value():
    record_prefix = plain.avro_record(make_event(event_properties={}))[:-1]
    payload = record_prefix + plain.avro_map([("a", "1"), ("b", "2"), ("a", "3")])
    assert decode_to_records(pa.array([payload]))[0]["event_properties"] == {
        "a": "3",
        "b": "2",
    }


def test_encoding_matches_reference_regardless_of_key_order(spark):
    rows = [
        make_event(event_timestamp=ms, user_id="u" * length)
        for ms in (0, -1, 63, 64, 2**63 - 1, -(2**63))
        for length in (0, 63, 64, 9000)
    ]
    rows += [
        make_event(product_id=None, event_properties=None),
        make_event(
            event_properties={"🎈": "ü", "\uffff": "", "b": "1", "B": "2", "": "3"}
        ),
        make_event(event_properties={f"key{n}": "v" for n in range(200, 0, -1)}),
    ]
    messages_df = encode_avro(make_df(spark, EVENT_SCHEMA, rows), "clicks")
    assert collect_multiset(messages_df) == {
        ("clicks", plain.avro_record(row)): 1 for row in rows
    }


def test_decoding_flags_empty_and_invalid_messages_without_failing(spark):
    record = plain.avro_record(make_event())
    # The corrupt payloads are synthetic test data.
    payloads = [
        record,
        None,
        b"",
        record[:-1],
        record + b"\0",
        record.replace(b"u1", b"\xff1"),
    ]
    messages_df = make_deliveries_df(
        spark, [(0, n, 0, payload) for n, payload in enumerate(payloads)]
    )
    assert sorted(
        collect_tuples(decode_avro(messages_df), "message_offset", "status", "user_id")
    ) == [
        (0, "event", "u1"),
        (1, "empty", None),
        (2, "empty", None),
        (3, "invalid", None),
        (4, "invalid", None),
        (5, "invalid", None),
    ]
