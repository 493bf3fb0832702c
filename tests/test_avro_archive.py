"""The corrupt files in this module are synthetic test data."""

import itertools
import random
from datetime import date

import pytest
from pyspark.sql import functions as F
from clickmill.plans.avro_catalog import AvroCatalog
from clickmill.schema import AVRO_FIELDS
from clickmill.sources.avro_files import read_valid_blocks
from clickmill.sources.folders import scratch_database
from clickmill.sources.listing import Files
from tests import plain
from tests.support import (
    at,
    collect_multiset,
    make_event,
    events,
    make_event_line,
    get_executed_plan,
    collect_tuples,
    write_files,
)

FIELDS = list(AVRO_FIELDS)
RECORD = plain.avro_record(make_event())
VALID_FILE = plain.avro_file(FIELDS, [[RECORD] * 2, [RECORD] * 3], "deflate")
CORRUPT_BLOCK_FILE = plain.avro_file(
    FIELDS, [[RECORD] * 2, [RECORD, RECORD[:-3]], [RECORD]], "deflate"
)
SYNC_MARKER = VALID_FILE[-16:]
PARTITION_PATH = "shop/event_date=2025-03-08/hour=23"

OLD_FIELDS = [field for field in FIELDS if "default" not in field]
OLD_RECORD = b"".join(
    [plain.avro_bytes("old"), plain.avro_long(5), *map(plain.avro_bytes, "ts")]
)
NEW_FIELDS = [{"name": "app_version", "type": "string"}, *FIELDS]

FILES = {
    f"{PARTITION_PATH}/whole.avro": VALID_FILE,
    f"{PARTITION_PATH}/old.avro": plain.avro_file(OLD_FIELDS, [[OLD_RECORD]]),
    "a/new.avro": plain.avro_file(NEW_FIELDS, [[plain.avro_bytes("3.1") + RECORD]]),
    "cut_in_sync.avro": VALID_FILE[:-1],
    "cut_in_block.avro": VALID_FILE[:-25],
    "cut_in_header.avro": VALID_FILE[:40],
    "no_records.avro": plain.avro_file(FIELDS, []),
    "empty.avro": b"",
    f"{PARTITION_PATH}/empty.avro": b"",
    "text.avro": make_event_line(),
}


def test_file_added_after_listing_is_ignored(spark, tmp_path):
    root = write_files(tmp_path / "in", {"a.avro": VALID_FILE})
    files = Files.below(spark, root, str(tmp_path / "copies"))
    write_files(tmp_path / "in", {"late.avro": CORRUPT_BLOCK_FILE})
    result = read_valid_blocks(files)
    assert collect_multiset(result.records, "file_path") == {("a.avro",): 5}
    assert collect_tuples(result.verdicts, "file_path", "status") == [
        ("a.avro", "intact")
    ]


def make_numbered_blocks(n_blocks: int, records_per_block: int) -> list[list[bytes]]:
    timestamp_batches = itertools.batched(
        range(n_blocks * records_per_block), records_per_block
    )
    return [
        [plain.avro_record(make_event(event_timestamp=n)) for n in batch]
        for batch in timestamp_batches
    ]


def test_catalog_adds_partitions_supports_pruning_and_handles_problem_files(
    spark, tmp_path
):
    database = scratch_database(spark)
    root = tmp_path / "it's"
    earlier_partition = "shop/event_date=2025-03-07/hour=05"
    other_producer_partition = "o'ther/event_date=2025-03-08/hour=23"
    misplaced_files = {
        "stray.avro": VALID_FILE,
        "shop/event_date=2025-02-30/hour=01/a.avro": VALID_FILE,
    }
    loads = [
        {
            f"{PARTITION_PATH}/a.avro": VALID_FILE,
            f"{PARTITION_PATH}/cut.avro": VALID_FILE[:-1],
            f"{PARTITION_PATH}/a.tmp": VALID_FILE,
        }
        | misplaced_files,
        {
            f"{PARTITION_PATH}/bad.avro": CORRUPT_BLOCK_FILE,
            f"{other_producer_partition}/a.avro": VALID_FILE,
            f"{earlier_partition}/e.avro": b"",
        },
        {
            f"{PARTITION_PATH}/_late.avro": VALID_FILE,
            f"{earlier_partition}/a.avro": VALID_FILE,
        },
        {},
    ]
    actual = []
    for files in loads:
        catalog = AvroCatalog(
            spark, write_files(root, files), database, "t", f"{tmp_path}/state"
        )
        counts = catalog.refresh()
        n_rows = spark.table(f"{database}.t").count()
        actual.append((counts["new_partitions"], counts["problem_files"], n_rows))
    assert actual == [(1, 4, 7), (1, 2, 14), (0, 0, 24), (0, 0, 24)]
    assert collect_multiset(catalog.partitions(), "hour", "added_in") == {
        ("23", 1): 1,
        ("05", 2): 1,
    }
    assert collect_multiset(catalog.problems(), "problem") == {
        ("outside",): 3,
        ("damaged",): 2,
        ("empty",): 1,
    }
    files_on_disk = {
        str(path.relative_to(root)): path.read_bytes() for path in root.rglob("*.*")
    }
    assert files_on_disk == {
        name: content for files in loads for name, content in files.items()
    }

    spark.sql(f"DROP TABLE {database}.t")
    catalog.refresh()
    table_df = spark.table(f"{database}.t")
    assert table_df.count() == 24
    partition_df = table_df.where(
        (F.col("event_date") == date(2025, 3, 7)) & (F.col("hour") == "05")
    )
    assert "(1 paths)" in get_executed_plan(partition_df) and partition_df.count() == 5
