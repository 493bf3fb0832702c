import os
import time
from datetime import timedelta

import pytest

from clickmill.publishing import Storage
from clickmill.schema import MESSAGE_SCHEMA
from clickmill.sources.folders import read_parquet_stream
from clickmill.streaming import ingest
from clickmill.streaming.runtime import StepJournal
from tests.support import append, collect_multiset, make_deliveries_df, make_event_line


def test_journal_prunes_entries_but_still_tracks_expired_steps(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(StepJournal, "KEPT_ENTRIES", 3)
    for step_no in range(10):
        with StepJournal(spark, str(tmp_path)).commit(
            f"step-{step_no}"
        ) as pending_commit:
            pending_commit.counts["n"] = step_no
    journal = StepJournal(spark, str(tmp_path))
    assert len(Storage(spark, str(tmp_path)).names(f"{tmp_path}/journal")) == 3
    assert (
        journal.totals["n"] == 45 and "step-0" in journal and "step-10" not in journal
    )


def test_deduplicates_within_rewind_limit_and_counts_older_messages(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(StepJournal, "KEPT_ENTRIES", 1)
    paths = [str(tmp_path / name) for name in ("out", "aside", "state")]
    messages = [
        (0, offset, 100 * offset, make_event_line().encode()) for offset in range(4)
    ]
    for batch in (*([message] for message in messages), messages):
        append(make_deliveries_df(spark, batch), tmp_path / "in")
        stream_df = read_parquet_stream(spark, str(tmp_path / "in"), MESSAGE_SCHEMA)
        max_rewind = timedelta(seconds=150)
        ingest.transform_topic(
            stream_df, *paths, max_rewind=max_rewind
        ).awaitTermination()
    offset_counts = collect_multiset(spark.read.parquet(paths[0]), "message_offset")
    assert offset_counts == {(0,): 2, (1,): 2, (2,): 1, (3,): 1}
    journal = StepJournal(spark, paths[2])
    assert journal.totals["beyond_rewind"] == 2 and len(journal.entries) == 3
