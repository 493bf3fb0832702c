import json
import os

import pytest

from clickmill.cli import build_parser, main
from clickmill.schema import ACTION_SCHEMA
from tests import plain
from tests.support import (
    append,
    at,
    collect_multiset,
    make_deliveries_df,
    make_event,
    events,
    make_df,
    make_event_line,
    collect_tuples,
    write_files,
)


@pytest.fixture
def clickmill(spark, tmp_path, capsys):
    """Run a CLI command with ~ expanded to the test's temp directory and return its stdout."""

    def run(command: str) -> str:
        assert main(command.replace("~", str(tmp_path)).split(), spark) == 0
        return capsys.readouterr().out

    return run


def test_end_to_end_pipeline_from_actions_to_reports(spark, tmp_path, clickmill):
    actions = [(n, at(n), n % 2, "purchase", 3, "s", 20 + n) for n in range(7)]
    append(make_df(spark, ACTION_SCHEMA, actions), tmp_path / "actions")
    assert (
        json.loads(clickmill("produce ~/actions ~/landing/shop ~/aside"))["produced"]
        == 7
    )
    assert json.loads(
        clickmill("validate ~/landing ~/good ~/bad --price-range 22 99")
    ) == {"ok": 5, "bad_purchase": 2}

    watch_output = clickmill(
        "watch ~/landing ~/archive ~/quarantine ~/state --once --batch-size 3"
    )
    assert json.loads(watch_output) == {"flushed": 7, "quarantined": 0}
    clickmill(
        "compare ~/landing ~/archive --streamed --kind verify-archive --output ~/verified"
    )
    verification_df = spark.read.parquet(str(tmp_path / "verified"))
    assert collect_tuples(
        verification_df, "producer", "archive_files", "archived_lines", "passed"
    ) == [("shop", 3, 7, True)]

    relative_path = os.path.relpath(tmp_path / "archive")
    command = f"transform nightly new_shop raw ~/processed --archive {relative_path} --state ~/progress"
    assert [json.loads(clickmill(command)) for _ in range(2)] == [{"processed": 7}] * 2
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "processed")), "user_id"
    ) == {("USER0",): 4, ("USER1",): 3}
    assert "161.00" in clickmill("report ~/archive --kind daily-revenue")


@pytest.fixture
def inputs(spark, tmp_path):
    """Write a small sample of each input type to ~/events, ~/landing, ~/json and ~/avro."""
    append(
        events(spark, [make_event(), make_event(), make_event(user_id=None)]),
        tmp_path / "events",
    )
    write_files(
        tmp_path / "landing",
        {"shop/a.json": f"{make_event_line()}\n{make_event_line()}\nheartbeat\n"},
    )
    for topic, payload in (
        ("json", make_event_line().encode()),
        ("avro", plain.avro_record(make_event())),
    ):
        append(
            make_deliveries_df(spark, [(0, 1, 0, payload), (0, 3, 1, payload)]),
            tmp_path / topic,
        )


# Maps semicolon-separated commands, run in order, to a substring of the last command's output.
CLI_SCENARIOS = {
    "publish-json ~/events ~/box --topic t; publish-json ~/events ~/box --topic other; "
    "transform-topic ~/box ~/out ~/bad ~/state --once --outbox-topic t": (
        '{"processed": 2, "quarantined": 1}'
    ),
    "publish-avro ~/events ~/out ~/bad --topic t": '{"rejected": 1, "sent": 2}',
    "export-avro ~/events ~/avro-files ~/bad; transform-avro ~/avro-files ~/out ~/barren": (
        '{"barren_files": 0, "partly_read_files": 0, "processed": 2}'
    ),
    "export-avro ~/events ~/files ~/bad; verify-avro ~/files ~/verdicts; "
    "catalog-avro ~/files default avro_files ~/catalog --report ~/refreshes; "
    "transform-new-avro nightly default avro_events ~/files ~/out ~/report ~/state; "
    "reconcile-avro ~/avro ~/files ~/delivery": '"n_lost": 0',
    "price-history ~/events ~/prices --load a; price-history ~/events ~/prices --load a": (
        '{"applied": false}'
    ),
    "drain-landing ~/landing ~/out ~/bad ~/taken ~/state --once": '"archived": 2',
    "salvage ~/landing ~/out ~/bad": '{"examined": 1, "quarantined": 1, "rescued": 0}',
    "archive ~/landing ~/out ~/bad --run-id a; erase ~/out --cut-off 2025-04-01": (
        '"erased_lines": 2'
    ),
    "archive ~/landing ~/archive ~/bad; compact ~/archive ~/out --max-lines 9": '{"lines": 2}',
    "archive ~/landing ~/out ~/bad; fetch-hour ~/out --date 2025-03-08 --hour 23": "shop/a.json",
    "archive-batches ~/landing ~/out ~/bad; "
    "audit-archive ~/out --streamed --kind audit-batch-sizes": "short",
    "backfill ~/events ~/out --first 2025-03-08 --last 2025-03-08": '{"processed": 3}',
    "merge ~/events ~/out --load-no 1; merge ~/events ~/out --load-no 1": '{"merged": false}',
    "end-to-end ~/landing ~/lake whole_shop raw --run-time 2025-04-01": '"processed": 2',
    "ingest-lines ~/landing/shop ~/out ~/state --once --flat": '{"lines": 3}',
    "ingest-lines ~/landing ~/out ~/state --once --follow --settles-after 9": '{"lines": 3}',
    "audit-inbox ~/landing ~/state": "waiting",
    "archive-topic ~/avro ~/out ~/bad ~/state --once; report ~/out --kind top-products": "25.00",
    "batch-topic ~/json ~/out ~/state --once --no-drain": '{"flushed": 0}',
    "transform-topic ~/json ~/out ~/bad ~/state --once": '"processed": 2',
    "drop-retries ~/json ~/out ~/late ~/state --once --max-lag 60; "
    "audit-topic ~/out --kind audit-offsets": "1|  ",
    "append-hourly ~/events ~/out ~/bad ~/state --once; report ~/out --kind hot-keys": "u1",
    "live-table ~/events ~/out ~/state --once --kind user-profiles": "{}",
    "live-windows ~/events ~/out ~/bad ~/state --once --drain --kind sliding-revenue": "{}",
    "audit-landing ~/landing --kind malformed-lines": "heartbeat",
    "audit-topic ~/avro --kind decode-avro": "purchase",
    "distinct-users ~/events ~/out": "2025-03-08",
    "forecast-volume ~/events --start 2025-03-08 --alerts": "deviation",
    "train-purchase-model ~/events ~/model --before 2025-03-09; score-sessions ~/events ~/model": (
        "s1"
    ),
}


@pytest.mark.parametrize(
    "commands", CLI_SCENARIOS, ids=lambda commands: commands.split()[0]
)
def test_command_dispatches_to_job(inputs, clickmill, commands):
    outputs = [clickmill(command) for command in commands.split(";")]
    assert CLI_SCENARIOS[commands] in outputs[-1]


def test_reads_arguments_from_file(tmp_path):
    (tmp_path / "watch.args").write_text("--batch-size=500\n--max-wait=60\n")
    args = build_parser().parse_args(
        ["watch", "a", "b", "c", "d", f"@{tmp_path}/watch.args"]
    )
    assert (args.batch_size, args.max_wait.total_seconds(), args.drain) == (
        500,
        60,
        True,
    )
