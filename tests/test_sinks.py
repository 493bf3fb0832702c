import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clickmill.publishing import (
    AuditError,
    CommitJournal,
    KeyedTable,
    publishing,
    require_equal_counts,
)
from tests.support import (
    collect_multiset,
    failing_rename,
    make_df,
    list_visible_files,
    write_files,
)


def test_failed_audit_publishes_nothing_and_removes_staged_files(spark, tmp_path):
    with pytest.raises(AuditError), publishing(
        spark, out=str(tmp_path / "out")
    ) as staging:
        write_files(Path(staging.path("out").removeprefix("file:")), {"day=1/a": "x"})
        require_equal_counts(read=2, written=1)
    assert [path for path in tmp_path.rglob("*") if path.is_file()] == []


@pytest.mark.parametrize("stays_down", [False, True])
def test_interrupted_commit_is_rolled_back_and_can_be_retried(
    spark, tmp_path, monkeypatch, stays_down
):
    outputs = {"good": str(tmp_path / "good"), "bad": str(tmp_path / "bad")}
    write_files(tmp_path, {"good/day=1/old": "old", "good/day=2/stale": "stale"})

    def open_journal():
        return CommitJournal(spark, str(tmp_path / "_journal"), outputs)

    def run_commit():
        with open_journal().commit("first") as staging:
            files = dict.fromkeys(
                ["good/day=1/a", "good/day=1/b", "good/day=2/c", "bad/d"], "new"
            )
            write_files(Path(staging.folder.removeprefix("file:")), files)
            staging.replace("good", ["day=2"])
            staging.counts["rows"] = 4

    with failing_rename(monkeypatch, "/day=1/b", stays_down):
        run_commit()
    # Rollback cannot run while storage is unavailable, which leaves the same state as a crash.
    if stays_down:
        assert "first" not in open_journal()
    assert list_visible_files(tmp_path) == ["good/day=1/old", "good/day=2/stale"]
    run_commit()
    assert list_visible_files(tmp_path) == [
        "bad/d",
        "good/day=1/a",
        "good/day=1/b",
        "good/day=1/old",
        "good/day=2/c",
    ]
    assert open_journal().totals == {"rows": 4}
    entry = open_journal()["first"]
    assert entry.storage.read_text(entry.path("replaced/good/day=2/stale")) == "stale"


def test_new_output_is_published_with_single_rename_and_contains_no_journal(
    spark, tmp_path
):
    with publishing(spark, out=str(tmp_path / "out")) as staging:
        write_files(
            Path(staging.path("out").removeprefix("file:")),
            {"day=1/a": "", "day=2/b": ""},
        )
    (rename_log,) = tmp_path.rglob("renames")
    assert [len(chain) for chain in json.loads(rename_log.read_text())] == [1]
    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == [
        "day=1",
        "day=2",
    ]


def test_upserts_replace_rows_by_key_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], F.lit(0), fold_every=2)
    expected = {}
    for step, keys in enumerate([["a", None, ""], ["a", "b"], [None], ["b", "c"]]):
        table.upsert(
            f"step-{step}",
            make_df(spark, "key string, value int", [(k, step) for k in keys]),
        )
        expected.update(dict.fromkeys(keys, step))
        assert dict(
            collect_multiset(table.read()).elements()
        ) == expected and table.read().count() == len(expected)
    assert len(table.obsolete_folders()) == 3
    assert "step-3" in KeyedTable(spark, str(tmp_path), ["key"])


def test_compaction_does_not_rewrite_unchanged_partitions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], F.col("key") % 2, fold_every=2)
    table.upsert("both", make_df(spark, "key int, value int", [(0, 0), (1, 0), (3, 0)]))
    even_files = table.read({0}).inputFiles()
    for step in (1, 2):
        table.upsert(f"odd-{step}", make_df(spark, "key int, value int", [(1, step)]))
    assert "fold-after-odd-2" in table and collect_multiset(table.read()) == {
        (0, 0): 1,
        (1, 2): 1,
        (3, 0): 1,
    }
    assert table.read({0}).inputFiles() == even_files
    assert len(list(tmp_path.rglob("part=0"))) == len(table.read({1}).inputFiles()) == 1


def test_small_upserts_are_compacted_without_rewriting_large_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], F.lit(0), fold_every=2)
    table.upsert("all", spark.range(50_000).withColumn("value", F.lit(0)))
    snapshot_files = set(table.read().inputFiles())
    for step in (1, 2, 3):
        table.upsert(
            f"step-{step}", spark.range(step, 5).withColumn("value", F.lit(step))
        )
    assert collect_multiset(table.read(), "value") == {
        (0,): 49_996,
        (1,): 1,
        (2,): 1,
        (3,): 2,
    }
    assert len(set(table.read().inputFiles()) ^ snapshot_files) == 1


def test_publishing_appends_many_files_without_overwriting(spark, tmp_path):
    file_paths = [f"day=größe {n % 2}/{n}" for n in range(300)]
    target = write_files(tmp_path / "table", dict.fromkeys(file_paths[:2], "old"))

    def publish_files(paths):
        with publishing(spark, out=target) as staging:
            write_files(
                Path(staging.path("out").removeprefix("file:")),
                dict.fromkeys(paths, "new"),
            )

    publish_files(file_paths[2:])
    assert list_visible_files(tmp_path / "table") == sorted(file_paths)
    with pytest.raises(FileExistsError):
        publish_files(file_paths[:1])
