"""Tests for parsing and validation. All malformed lines in this module are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from clickmill.functions.columns import property_summary
from clickmill.operators import checks, parsing
from clickmill.operators.conform import with_json_identifier
from clickmill.operators.messages import decode_json
from clickmill.schema import LINE_ORIGIN_SCHEMA
from tests import plain
from tests.support import (
    ABSENT,
    collect_multiset,
    make_deliveries_df,
    make_df,
    make_landing_df,
    make_event_line,
    get_executed_plan,
    collect_tuples,
)


def collect_in_line_order(df, *columns):
    return [
        row[1] if len(row) == 2 else row[1:]
        for row in sorted(collect_tuples(df, "line_no", *columns))
    ]


def test_parser_accepts_same_inputs_as_strict_json_reference(spark):
    rng = random.Random(1)
    lines = [
        "",
        " ",
        "1",
        "1,2",
        "1 2",
        "[1],[2]",
        "{}]",
        "{}}",
        "NaN",
        "01",
        "+1",
        "1.",
        "'a'",
    ]
    lines += [
        '"\\x"',
        '"a\tb"',
        "{} x",
        "{}{}",
        "[1,]",
        '{"a":1,}',
        "\ufeff{}",
        " {}\t",
        "/**/1",
    ]
    for _ in range(2000):
        line = rng.choice([make_event_line(), '[1, {"a": [true, null, -1.5e3]}]'])
        position = rng.randrange(len(line) + 1)
        lines.append(
            line[:position]
            + rng.choice(["", *'{}[],:"\\ 0e.-'])
            + line[position + rng.randrange(3) :]
        )
    parsed_df = parsing.with_json(make_landing_df(spark, lines)).withColumn(
        "ok", F.col("json").isNotNull()
    )
    assert collect_in_line_order(parsed_df, "ok") == [
        plain.parse_strict_json(line) is not plain.INVALID_JSON for line in lines
    ]


def test_json_is_parsed_once_across_multiple_filters(spark, data_dir):
    lines_df = spark.read.parquet(f"{data_dir}/sf0.001/landing_lines.parquet")
    assert (
        get_executed_plan(parsing.parse_conforming_events(lines_df)).count("parseJson")
        == 1
    )


def test_types_are_not_coerced_and_last_duplicate_key_wins(spark):
    lines = [
        make_event_line(user_id=7, event_timestamp="12"),
        make_event_line(
            event_timestamp=1.0, event_properties={"price": 12.5, "a": None}
        ),
        make_event_line(event_timestamp=2**63, event_properties=[]),
        '{"user_id":1,"user_id":"\\u00e9","event_timestamp":-5,'
        '"event_properties":{"price":"1","price":"2"}}',
        f"[{make_event_line()}]",
    ]
    parsed_df = parsing.parse_events(make_landing_df(spark, lines)).select(
        "*", *property_summary()
    )
    assert collect_in_line_order(
        parsed_df, "user_id", "event_timestamp", "n_properties", "price"
    ) == [
        (None, None, 1, "12.5"),
        ("u1", None, 2, None),
        ("u1", None, 0, None),
        ("é", -5, 1, "2"),
    ]


VALIDATION_CASES = {
    make_event_line(): "ok",
    make_event_line(
        event_type="page_view", product_id=None, event_properties=ABSENT, extra=[1]
    ): "ok",
    make_event_line(event_timestamp=-1, event_properties={"price": " 1e3 "}): "ok",
    make_event_line()[:-1]: "malformed",
    "": "malformed",
    "null": "not_object",
    f"[{make_event_line()}]": "not_object",
    make_event_line(session_id=ABSENT, user_id=7): "missing_field",
    make_event_line(user_id=ABSENT, User_Id="u1"): "missing_field",
    make_event_line(user_id=None): "wrong_type",
    make_event_line(event_timestamp=1.5): "wrong_type",
    make_event_line(event_timestamp=2**63): "wrong_type",
    make_event_line(product_id=503): "wrong_type",
    make_event_line(event_properties=None): "wrong_type",
    make_event_line(event_properties={"price": None}): "wrong_type",
    make_event_line(event_type="Purchase"): "unknown_type",
    make_event_line(product_id=ABSENT): "bad_purchase",
    make_event_line(event_properties={"price": "NaN"}): "bad_purchase",
    make_event_line(event_properties={"price": "1000.01"}): "bad_purchase",
    make_event_line(event_properties=ABSENT): "bad_purchase",
}


def test_validation_reports_first_failing_rule(spark):
    actual = collect_in_line_order(
        checks.with_verdict(make_landing_df(spark, list(VALIDATION_CASES))), "verdict"
    )
    assert dict(zip(VALIDATION_CASES, actual)) == VALIDATION_CASES


def test_validation_rules_are_configurable(spark):
    rules = checks.EventRules(
        allowed_types=["purchase", "refund"], price_range=(0.5, 12)
    )
    lines_df = make_landing_df(
        spark,
        [
            make_event_line(),
            make_event_line(event_type="refund"),
            make_event_line(event_type="page_view"),
        ],
    )
    assert collect_in_line_order(checks.with_verdict(lines_df, rules), "verdict") == [
        "bad_purchase",
        "ok",
        "unknown_type",
    ]


def test_distinguishes_integer_from_number_by_literal_syntax(spark):
    literals = ["1", "-0", "9" * 20, "9" * 60, "1.0", "1e2", "9" * 20 + ".0", "1e400"]
    lines = [f'{{"user_id": 1.5, "user_id": {literal}}}' for literal in literals]
    actual_types = collect_in_line_order(
        checks.type_violations(make_landing_df(spark, lines)), "found_type"
    )
    assert actual_types == ["integer"] * 4 + ["number"] * 4


def test_missing_keys_ignores_null_values_and_reports_all_keys_for_scalars(spark):
    lines_df = make_landing_df(
        spark, [make_event_line(user_id=None), '{"a": {"b": 1}}', "5", "{"]
    )
    missing_df = checks.missing_keys(lines_df, ["user_id", "b"])
    assert sorted(collect_tuples(missing_df, "line_no", "missing_key")) == [
        (1, "b"),
        (2, "b"),
        (2, "user_id"),
        (3, "b"),
        (3, "user_id"),
    ]


def test_malformed_json_error_includes_file_and_line_number(spark):
    with pytest.raises(Exception, match="Malformed JSON in shop/a.json, line 2"):
        parsing.fail_on_malformed(
            make_landing_df(spark, [make_event_line(), "", make_event_line()])
        ).collect()


def test_readability_counts_lines_across_blocks_and_gaps(spark):
    lines_by_number = {3: "1", 70_000: "1", 70_005: "x", 70_006: "1", 200_000: "x"}
    rows = [("big", line_no, line) for line_no, line in lines_by_number.items()] + [
        ("good", 1, "[]")
    ]
    readability_df = checks.file_readability(
        make_df(spark, f"{LINE_ORIGIN_SCHEMA}, line string", rows)
    )
    assert sorted(collect_tuples(readability_df)) == [
        ("big", 5, 70_005, 2, False),
        ("good", 1, None, 1, True),
    ]


def test_json_messages_are_classified(spark):
    payloads = [
        make_event_line().encode(),
        None,
        b"",
        b'"\xed\xa0\x80"',
        b"{",
        make_event_line(event_timestamp=-1).encode(),
    ]
    messages_df = make_deliveries_df(
        spark, [(0, offset, 0, payload) for offset, payload in enumerate(payloads)]
    )
    assert [
        row[1:]
        for row in sorted(
            collect_tuples(
                decode_json(messages_df), "message_offset", "status", "user_id"
            )
        )
    ] == [
        ("event", "u1"),
        ("empty", None),
        ("empty", None),
        ("not_utf8", None),
        ("not_json", None),
        ("not_event", None),
    ]


def test_only_integers_and_strings_are_valid_identifiers(spark):
    values = [7, "a b", 10**40, 7.0, True, None, [7]]
    rows = [(json.dumps({"k": value}),) for value in values] + [
        ("{",),
        ("{}",),
        (None,),
    ]
    result_df = with_json_identifier(
        make_df(spark, "props string", rows), "props", "k", "id"
    )
    assert collect_multiset(result_df, "id") == {
        ("7",): 1,
        ("a b",): 1,
        (str(10**40),): 1,
        (None,): 7,
    }
