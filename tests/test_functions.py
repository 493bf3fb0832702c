import json
import random
from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from clickmill.functions import columns
from clickmill.operators import parsing
from tests.support import make_df, collect_tuples


def evaluate(spark, column_type, values, *expressions):
    df = make_df(spark, f"x {column_type}", [(value,) for value in values]).coalesce(1)
    rows = collect_tuples(
        df.select(*(e.alias(f"c{n}") for n, e in enumerate(expressions)))
    )
    return [row[0] for row in rows] if len(expressions) == 1 else rows


def test_time_columns_use_utc_even_in_dst_gap(spark):
    timestamps = [
        0,
        1704067199999,
        1704067200000,
        1710037800000,
        columns.MAX_EPOCH_MS,
        None,
    ]
    expressions = (
        columns.format_epoch_millis("x"),
        columns.utc_date("x"),
        columns.utc_hour("x"),
    )
    assert evaluate(spark, "bigint", timestamps, *expressions) == [
        ("1970-01-01 00:00:00", date(1970, 1, 1), "00"),
        ("2023-12-31 23:59:59", date(2023, 12, 31), "23"),
        ("2024-01-01 00:00:00", date(2024, 1, 1), "00"),
        ("2024-03-10 02:30:00", date(2024, 3, 10), "02"),
        ("9999-12-31 23:59:59", date(9999, 12, 31), "23"),
        (None, None, None),
    ]


def test_epoch_millis_round_down_for_timestamp_and_timestamp_ntz(spark):
    naive_times = [
        datetime(2024, 3, 10, 2, 30, 0, 999),
        datetime(1969, 12, 31, 23, 59, 59, 999_500),
    ]
    aware_times = [dt.replace(tzinfo=UTC) for dt in naive_times]
    expected = [1710037800000, -1]
    assert (
        evaluate(spark, "timestamp_ntz", naive_times, columns.to_epoch_millis("x"))
        == expected
    )
    assert (
        evaluate(spark, "timestamp", aware_times, columns.to_epoch_millis("x"))
        == expected
    )


def test_builds_landing_file_name_and_archive_path(spark):
    expressions = columns.landing_file_name("x"), columns.archive_file_path(
        "x", F.lit(1747306799999)
    )
    assert evaluate(spark, "bigint", [1747306475104], *expressions) == [
        (
            "events_20250515_105435.json",
            "event_date=2025-05-15/hour=10/events_20250515_105435_1747306799.json",
        )
    ]


def test_is_landing_file_matches_only_completed_producer_files(spark):
    paths = [
        "a/b.json",
        "a/b.json.tmp",
        "a/retry/b.json",
        "b.json",
        "a/b.JSON",
        "a/b.json\n",
    ]
    assert (
        evaluate(spark, "string", paths, columns.is_landing_file("x"))
        == [True] + [False] * 5
    )


def test_parses_and_validates_prices(spark):
    inf = float("inf")
    cases = {
        "12.5": (12.5, None),
        "10": (10.0, None),
        "1000.0": (1000.0, None),
        " 48.25 ": (48.25, None),
        "+2.5e2": (250.0, None),
        "20.": (20.0, None),
        "-35.5": (-35.5, "out_of_range"),
        "9.99999999999999999999": (10.0, "out_of_range"),
        "1e999999999999": (inf, "out_of_range"),
        "nan": ("NaN", "not_numeric"),
        " -INFINITY": (-inf, "not_numeric"),
        "2,450.00": (None, "not_numeric"),
        "15f": (15.0, "not_numeric"),
        "0x1p5": (32.0, "not_numeric"),
        "\t12\n": (12.0, "not_numeric"),
        "+inf": (inf, "not_numeric"),
        "-NaN": ("NaN", "not_numeric"),
        "-nan": (None, "not_numeric"),
        "": (None, "not_numeric"),
        None: (None, "missing"),
    }
    results = evaluate(
        spark,
        "string",
        cases,
        columns.parse_price("x"),
        columns.price_error_reason("x"),
    )
    assert dict(zip(cases, results)) == cases


def test_valid_price_accepts_only_whole_cents_in_range(spark):
    raw_prices = [
        "10",
        "1000.00",
        "0000000000012.5",
        "17.125",
        "9.99",
        " 48.25",
        "2.5e2",
        "9" * 40,
    ]
    df = make_df(
        spark,
        "event_properties map<string,string>",
        [({"price": p},) for p in raw_prices],
    )
    actual = [
        price
        for (price,) in collect_tuples(df.coalesce(1).select(columns.valid_price()))
    ]
    assert actual == [10, 1000, Decimal("12.5")] + [None] * 5


def test_format_price_uses_fixed_point_notation_and_rounds_half_to_even(spark):
    amounts = ["87.5", "20", "0.125", "0.135", "-0.004", "99999999.995"]
    assert evaluate(
        spark, "decimal(12,4)", map(Decimal, amounts), columns.format_price("x")
    ) == ["87.5", "20.0", "0.12", "0.14", "0.0", "100000000.0"]
    doubles = [12345678.9, 1e40, float("nan"), float("-inf"), None]
    assert evaluate(spark, "double", doubles, columns.format_price("x")) == [
        "12345678.9",
        "1" + "0" * 40 + ".0",
        None,
        None,
        None,
    ]


def generate_edge_case_json(count):
    """Yield synthetic JSON object strings with varied nesting, escaping and whitespace."""
    rng = random.Random(5)
    scalars = [
        None,
        True,
        1,
        1.0,
        -2.5e-7,
        10**30,
        "",
        'a "b" {c} \\',
        "größe 🎈 \u2028",
        " , ",
    ]

    def generate_value(depth):
        if depth > 2 or rng.random() < 0.6:
            return rng.choice(scalars)
        return rng.choice(
            [
                [generate_value(depth + 1), generate_value(depth + 1)],
                generate_object(depth + 1),
            ]
        )

    def generate_object(depth):
        return {
            rng.choice(["a", "é", "_origin", "k k"]): generate_value(depth)
            for _ in range(3)
        }

    for _ in range(count):
        text = json.dumps(
            generate_object(0),
            ensure_ascii=rng.random() < 0.5,
            separators=(",\t", " : "),
        )
        yield rng.choice(["", " \t"]) + text + rng.choice(["", "  "])


def test_compact_ascii_preserves_values_and_types(spark):
    texts = [
        *generate_edge_case_json(200),
        json.dumps({"url": "ü \\" * 50_000}, ensure_ascii=False),
    ]
    for text, ascii_text in zip(
        texts, evaluate(spark, "string", texts, parsing.compact_ascii("x"))
    ):
        assert ascii_text.isascii() and ascii_text == ascii_text.strip()
        assert repr(json.loads(ascii_text)) == repr(json.loads(text))


def test_origin_metadata_round_trips(spark):
    path = 'shop/"odd"}, {name\\$1.json'
    df = make_df(
        spark,
        "path string, x string",
        [(path, text) for text in generate_edge_case_json(100)],
    )
    tagged_df = df.withColumn("marked", parsing.add_origin("x", "path"))
    restored_col = parsing.strip_origin("marked").alias("restored")
    origin_col = parsing.extract_origin("marked", "path string")["path"].alias("origin")
    for text, tagged, restored, origin_path in collect_tuples(
        tagged_df.select("x", "marked", restored_col, origin_col)
    ):
        assert (restored, origin_path) == (text, path)
        assert json.loads(tagged) == {"_origin": {"path": path}, **json.loads(text)}
