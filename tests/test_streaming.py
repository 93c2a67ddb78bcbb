"""Check that streaming and batch results match regardless of batching, arrival order or restarts."""

import math
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from indicator_mart import queries, schemas
from indicator_mart.queries import loads, streams
from indicator_mart.sources import filesystem
from indicator_mart.sources.tables import DataFolder
from indicator_mart.streaming import feed, revisions
from indicator_mart.streaming.runner import await_queries
from tests import awkward_data
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows

STREAMING_SOURCES = ("raw_feed", "obs_revisions")
PUBLISHING_RELEASES = [
    streams.stream_latest_revision,
    streams.stream_quality_monitor,
    streams.stream_revision_alerts,
    streams.stream_group_average,
]


class StreamingInputDir:
    """A data folder that receives the feed and revisions in two out-of-order batches."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.tables = awkward_data.tables()
        static_tables = {
            name: rows
            for name, rows in self.tables.items()
            if name not in STREAMING_SOURCES
        }
        self.path = awkward_data.write_data_folder(folder, static_tables)

    def deliver(self, batch: int) -> None:
        for source in STREAMING_SOURCES:
            awkward_data.write_part(
                self.folder, source, 10 + batch, self.tables[source][batch::2]
            )


@pytest.fixture
def inbox(tmp_path) -> StreamingInputDir:
    return StreamingInputDir(tmp_path / "data")


@pytest.mark.parametrize("job", [streams.stream_feed_load, streams.stream_sex_gap])
def test_restarted_job_processes_only_new_files(spark, inbox, target, job):
    for batch in range(2):
        inbox.deliver(batch)
        job(spark, inbox.path, target)
    assert_matches_sql(
        job(spark, inbox.path, target), inbox.path, queries.get_reference_sql(job)
    )


@pytest.mark.parametrize("job", PUBLISHING_RELEASES)
def test_publishes_exactly_once_despite_crashes_before_and_after_commit(
    spark, inbox, target, job, monkeypatch
):
    create_marker = filesystem.create_marker

    def crash_before_commit(*_):
        raise OSError("made-up crash")

    def crash_after_commit(*args):
        create_marker(*args)
        crash_before_commit()

    inbox.deliver(0)
    job(spark, inbox.path, target)
    inbox.deliver(1)
    for crash in (crash_before_commit, crash_after_commit):
        with monkeypatch.context() as patch:
            patch.setattr(filesystem, "create_marker", crash)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                job(spark, inbox.path, target)
    assert_matches_sql(
        job(spark, inbox.path, target), inbox.path, queries.get_reference_sql(job)
    )


def test_invalid_feed_rows_are_quarantined_across_micro_batches(
    spark, awkward_dir, target
):
    data = DataFolder(spark, awkward_dir)
    streaming_queries = feed.start_feed_load(
        data.stream(schemas.RAW_FEED, 1), data.catalog, target
    )
    await_queries(*streaming_queries)
    assert streaming_queries[0].lastProgress["batchId"] == 2
    quarantine = feed.read_quarantine(spark, target)
    actual = quarantine.select("seq", "reason", "ref_area", "indicator", "time_period")
    assert_matches_sql(actual, awkward_dir, loads.QUARANTINE_BAD_ROWS_SQL)


def test_late_stale_revision_does_not_restore_withdrawn_key(spark, tmp_path, target):
    def write_revision(revision_id: int, month: int, withdrawn: bool) -> None:
        issued_at = datetime(2025, month, 1)
        row = (
            revision_id,
            issued_at,
            datetime(2025, 7, 1),
            withdrawn,
            "A",
            "X",
            "_T",
            2024,
            1.0,
        )
        awkward_data.write_part(tmp_path, "obs_revisions", revision_id, [row])

    write_revision(1, month=6, withdrawn=True)
    stream = DataFolder(spark, str(tmp_path)).stream(schemas.REVISIONS)
    query = revisions.start_latest_revisions(stream, target, every="200 milliseconds")
    try:
        query.processAllAvailable()
        write_revision(2, month=1, withdrawn=False)
        query.processAllAvailable()
    finally:
        query.stop()
    state = revisions.read_latest_revisions(spark, target)
    assert collect_rows(state.select("revision_id", "withdrawn", "revision_count")) == [
        (1, True, 2)
    ]


def test_readers_skip_releases_before_latest_snapshot(
    spark, awkward_dir, target, monkeypatch
):
    monkeypatch.setattr(revisions, "SNAPSHOT_EVERY", 2)
    stream = DataFolder(spark, awkward_dir).stream(schemas.REVISIONS, 1)
    await_queries(revisions.start_latest_revisions(stream, target))
    state = revisions.read_latest_revisions(spark, target)
    assert_matches_sql(state, awkward_dir, streams.STREAM_LATEST_REVISION_SQL)
    assert all("/00000002-" in path for path in state.inputFiles())


def test_redelivered_revisions_are_deduplicated_before_shuffle(spark, tmp_path, target):
    timestamp = datetime(2025, 1, 1)
    duplicates = [(1, timestamp, timestamp, False, "A", "X", "_T", 2024, 1.0)] * 30_000
    awkward_data.write_part(tmp_path, "obs_revisions", 0, duplicates)
    stream = DataFolder(spark, str(tmp_path)).stream(schemas.REVISIONS)
    query = revisions.start_latest_revisions(stream, target)
    await_queries(query)
    assert revisions.read_latest_revisions(spark, target).first().revision_count == 1
    state_operators = query.recentProgress[0].stateOperators
    assert (
        sum(
            op.customMetrics.get("numDroppedDuplicateRows", 0) for op in state_operators
        )
        == 2
    )


@pytest.mark.parametrize("year_type", ["int", "bigint"])
def test_alerts_ignore_null_keys_duplicates_and_invalid_values(
    spark, tmp_path, target, year_type
):
    timestamp = datetime(2025, 1, 1)
    stored = [
        ("A", 1.0),
        ("A", 10.0),
        ("A", None),
        ("A", math.inf),
        ("", 0.0),
        (None, 1.0),
    ]
    revised = [
        ("A", 20.0),
        ("A", 12.5),
        ("A", None),
        ("", 1.0),
        (None, 9.0),
        ("NEW", 9.0),
    ]
    fact_rows = [
        (n, code, "X", "_T", 2024, value) for n, (code, value) in enumerate(stored)
    ]
    revision_rows = [
        (n, timestamp, timestamp, False, code, "X", "_T", 2024, value)
        for n, (code, value) in enumerate(revised)
    ]
    tables = {
        "stored_fact": fact_rows,
        "obs_revisions": revision_rows + revision_rows[::-1],
    }
    data = DataFolder(spark, awkward_data.write_data_folder(tmp_path, tables))
    fact = data.fact.withColumn("year", col("year").cast(year_type))
    await_queries(
        revisions.start_alerts(data.stream(schemas.REVISIONS, 1), fact, target)
    )
    alerts = revisions.read_alerts(spark, target).select(
        "revision_id", "stored_value", "pct_change"
    )
    assert_same_rows(alerts, [(0, 10.0, 100.0), (3, 0.0, None)])


def test_sex_gap_joins_within_one_hour_and_ignores_nulls_and_duplicates(
    spark, tmp_path, target
):
    # Half-hour intervals around the Unix epoch, each also offset by one microsecond.
    offsets = [
        timedelta(minutes=30 * n, microseconds=micros)
        for n in range(-6, 7)
        for micros in (0, 1)
    ]
    timestamps = [None, *(datetime(1970, 1, 1) + offset for offset in offsets)]
    cases = product(timestamps, ["A", "", None], "MF", [1.0, None])
    revision_rows = [
        (n, issued_at, datetime(2025, 1, 1), False, code, "X", sex, 2024, value)
        for n, (issued_at, code, sex, value) in enumerate(cases)
    ]
    for part, batch_rows in enumerate(
        [revision_rows[::3], revision_rows + revision_rows]
    ):
        awkward_data.write_part(tmp_path, "obs_revisions", part, batch_rows)
        pairs = streams.stream_sex_gap(spark, str(tmp_path), target)
    assert_matches_sql(pairs, str(tmp_path), streams.STREAM_SEX_GAP_SQL)
