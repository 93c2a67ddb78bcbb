"""Test how many times jobs scan their largest table and how they distribute skewed keys."""

import gzip
import random
import re
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, input_file_name, spark_partition_id

from indicator_mart import queries, schemas
from indicator_mart.codes import MORTALITY
from indicator_mart.operators import groups, joins, ordering, revisions, staging
from indicator_mart.plans import load, maintenance
from indicator_mart.session import SORT_LIMIT_SETTING, get_shuffle_partitions
from indicator_mart.sources import csv_files, scratch
from indicator_mart.sources.default_lookups import build_default_lookups
from indicator_mart.sources.releases import Target
from indicator_mart.sources.tables import DataFolder
from indicator_mart.streaming import revisions as streams
from indicator_mart.streaming.runner import await_queries
from tests import awkward_data
from tests.building import (
    make_csv_text,
    make_fact,
    make_feed,
    make_feed_row,
    make_observation,
    make_table,
)
from tests.comparing import assert_same_rows, collect_rows

ISSUED_AT = datetime(2025, 1, 1)


@pytest.fixture
def plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every action that the test runs."""
    captured_plans = []

    def patch_action(cls, action, get_df):
        original = getattr(cls, action)

        def wrapper(self, *args, **kwargs):
            captured_plans.append(
                get_df(self)._jdf.queryExecution().executedPlan().toString()
            )
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, action, wrapper)

    patch_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    for action in ("collect", "count", "isEmpty"):
        patch_action(type(spark.range(0)), action, lambda df: df)
    return captured_plans


@pytest.fixture
def plain(own_session):
    """Return a session with AQE disabled and untruncated file paths in query plans."""
    own_session.conf.set("spark.sql.adaptive.enabled", "false")
    own_session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return own_session


def find_file_scans(plans: list[str], table: str) -> list[str]:
    return re.findall(rf"FileScan .*{table}.*", "\n".join(plans))


def get_largest_partition_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    "name, table, count",
    [
        ("build_warehouse", "raw_feed", 2),
        ("feed_to_trend_report", "raw_feed", 2),
        ("run_analysis_suite", "stored_fact", 3),
        ("orphan_audit", "stored_fact", 1),
        ("gap_row_pairs", "stored_fact", 1),
        ("revise_warehouse", "stored_fact", 2),
    ],
)
def test_largest_table_scan_count(plain, plans, small_dir, name, table, count):
    queries.get_queries()[name](plain, small_dir).collect()
    assert len(find_file_scans(plans, table)) == count


def test_non_broadcast_merge_shuffles_facts_once(plain, unbroadcast, plans, small_dir):
    queries.maintenance.merge_revisions(plain, small_dir)
    assert (
        len(
            find_file_scans(
                [plan for plan in plans if "Sample" not in plan], "stored_fact"
            )
        )
        == 1
    )


def test_non_broadcast_merge_joins_only_revised_facts(unbroadcast, monkeypatch):
    join_input_counts = []

    def counting_join(df, *args):
        join_input_counts.append(df.count())
        return joins.lookup_join(df, *args)

    monkeypatch.setattr(revisions, "lookup_join", counting_join)
    fact_df = make_fact(
        unbroadcast, [make_observation(year=year) for year in range(1000)]
    )
    revision_fields = dict(value=2, issued_at=ISSUED_AT, received_at=ISSUED_AT)
    revision_rows = [
        make_observation(year=year, withdrawn=year == 990, **revision_fields)
        for year in range(990, 1005)
    ]
    merged_df = revisions.merge_revisions(
        fact_df, make_table(unbroadcast, schemas.REVISIONS, revision_rows)
    )
    change_counts = merged_df.groupBy("change", "value").count()
    assert_same_rows(
        change_counts, [("kept", 1.0, 990), ("updated", 2.0, 9), ("inserted", 2.0, 5)]
    )
    assert join_input_counts == [10]


def test_non_broadcast_merge_prunes_flagged_fact_partitions(
    plain, unbroadcast, plans, small_dir, target
):
    original_conf = plain.conf.getAll
    data = DataFolder(plain, small_dir)
    maintenance.revise_warehouse(data, data.revisions, target)
    scans = find_file_scans(plans, "flagged-facts")
    assert all(
        re.search(r"PartitionFilters: \[[^\]]*_may_change", scan) for scan in scans
    )
    assert sum("NOT _may_change" in scan for scan in scans) == 1
    assert plain.conf.getAll == original_conf


def test_bloom_filter_matches_int_and_long_keys(spark):
    df = spark.range(5000).select(col("id").cast("int"))
    flagged_df = joins.with_bloom_filter_flag(
        df, spark.range(0, 5000, 7), ["id"], "found"
    )
    assert_same_rows(flagged_df, [(key, key % 7 == 0) for key in range(5000)])


@pytest.mark.parametrize("session", ["own_session", "unbroadcast"])
def test_load_limits_rows_sorted_per_task_at_low_parallelism(request, session, target):
    spark = request.getfixturevalue(session)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    spark.conf.set(SORT_LIMIT_SETTING, "1000")
    original_conf = spark.conf.getAll
    codes = [MORTALITY, "IM_DTP3"] * 4000
    feed = make_feed(
        spark, *(make_feed_row(indicator=f"{code}: Name") for code in codes)
    )
    fact_df = load.load_feed(feed, build_default_lookups(spark), target).warehouse.fact
    assert_same_rows(
        fact_df.select("id", "indicator_code"), list(enumerate(codes, start=1))
    )
    assert spark.conf.getAll == original_conf

    files = list(Path(target).glob("*/fact_observation/part-*"))
    assert len({file.name.split("-")[1] for file in files}) == len(files) >= 8
    for file in files:
        stored_codes = pq.read_table(file)["indicator_code"].to_pylist()
        assert len(stored_codes) < 2000 and stored_codes == sorted(stored_codes)


def test_large_file_lines_are_not_shuffled(plain, plans, tmp_path):
    (tmp_path / "large.csv").write_text(make_csv_text(*[make_feed_row()] * 10))
    csv_files.read_records(plain, str(tmp_path), whole_file_bytes=10)
    arrow_input_plans = [
        plan.partition("MapInArrow")[2] for plan in plans if "MapInArrow" in plan
    ]
    assert len(arrow_input_plans) == 2
    assert all(
        "FileScan text" in plan and "hashpartitioning" not in plan
        for plan in arrow_input_plans
    )


def test_large_export_is_materialized_once_and_parsed_once_per_scan(
    plain, plans, small_dir, tmp_path
):
    (tmp_path / "large.csv").write_text(make_csv_text(*[make_feed_row()] * 10))
    feed = csv_files.read_export(plain, str(tmp_path), whole_file_bytes=10)
    assert all(
        "EqualTo(record_no,0)" in scan for scan in find_file_scans(plans, "csv-records")
    )
    staging.filter_catalogued_rows(feed, DataFolder(plain, small_dir).catalog).collect()
    # Fields are split once for headers and once for data records, not again in the allowlist join.
    assert (
        plans[-1].count("regexp_extract_all")
        == plans[-1].count("Generate explode")
        == 2
    )


def test_small_gzip_of_large_export_avoids_whole_file_read(plain, plans, tmp_path):
    sources = [f"survey\n{n}" for n in range(2000)]
    text = make_csv_text(*[make_feed_row(data_source=source) for source in sources])
    compressed = gzip.compress(text.encode())
    assert len(compressed) < 50_000 < len(text)
    (tmp_path / "export.csv.gz").write_bytes(compressed)
    feed = csv_files.read_export(plain, str(tmp_path), whole_file_bytes=50_000)
    assert find_file_scans(plans, "csv-records")
    assert_same_rows(
        feed.select("seq", "data_source"), list(enumerate(sources, start=1))
    )


def test_clustered_values_get_balanced_quantile_blocks_and_exact_ranks(plain):
    values = [99 + n / 1e6 for n in random.Random(1).sample(range(2000), 2000)]
    df = plain.createDataFrame(
        [("all", value) for value in values], "team string, value double"
    )
    block_sizes = (
        df.groupBy(ordering.compute_quantile_block(df, "value")).count().collect()
    )
    assert max(size for _, size in block_sizes) < 2000 / 16
    ranked_df = groups.with_mid_rank(df, ["team"], largest_group=10**9).orderBy("value")
    assert [row.beaten for row in ranked_df.collect()] == list(range(2000))


def test_revision_history_distributes_hot_key_across_partitions(plain):
    timestamps = [ISSUED_AT + timedelta(milliseconds=50 * n) for n in range(2000)]
    revision_rows = [
        make_observation(issued_at=ts, received_at=ts, withdrawn=False)
        for ts in timestamps
    ]
    history_df = revisions.revision_history(
        make_table(plain, schemas.REVISIONS, revision_rows)
    )
    assert get_largest_partition_share(history_df) < 1 / 3
    assert_same_rows(
        history_df.select("valid_from", "valid_to"),
        zip(timestamps, [*timestamps[1:], None]),
    )


def test_stream_join_distributes_hot_key_and_uses_rocksdb(plain, tmp_path, target):
    revision_rows = [
        (n, ISSUED_AT, ISSUED_AT, False, "A", "X", "MF"[n % 2], 2024, 1.0)
        for n in range(200)
    ]
    awkward_data.write_part(tmp_path, "obs_revisions", 0, revision_rows)
    stream = DataFolder(plain, str(tmp_path)).stream(schemas.REVISIONS)
    await_queries(query := streams.start_sex_gaps(stream, target))
    pairs_df = streams.read_sex_gaps(plain, target)
    rows_per_file = [
        size for _, size in pairs_df.groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 100 * 100 and max(rows_per_file) < 100 * 100 / 2
    assert "rocksdbGetCount" in query.recentProgress[0].stateOperators[0].customMetrics


def test_stream_join_stores_four_state_rows_per_revision(plain, tmp_path, target):
    timestamps = [ISSUED_AT + timedelta(minutes=25 * n) for n in range(20)]
    revision_rows = [
        (n, ts, ts, False, "A", "X", "MF"[n % 2], 2024, 1.0)
        for n, ts in enumerate(timestamps)
    ]
    awkward_data.write_part(tmp_path, "obs_revisions", 0, revision_rows)
    stream = DataFolder(plain, str(tmp_path)).stream(schemas.REVISIONS)
    await_queries(query := streams.start_sex_gaps(stream, target))
    assert streams.read_sex_gaps(plain, target).count() == 19
    assert query.recentProgress[0].stateOperators[0].numRowsUpdated == 4 * len(
        revision_rows
    )


@pytest.mark.parametrize(
    "provider, stores", [(None, 1), ("HDFSBackedStateStoreProvider", 4)]
)
def test_stream_join_uses_minimum_state_stores_for_provider(
    own_session, tmp_path, target, provider, stores
):
    if provider:
        provider_class = f"org.apache.spark.sql.execution.streaming.state.{provider}"
        own_session.conf.set(
            "spark.sql.streaming.stateStore.providerClass", provider_class
        )
    original_conf = own_session.conf.getAll
    revision_rows = [
        (n, ISSUED_AT, ISSUED_AT, False, "A", "X", sex, 2024, 1.0)
        for n, sex in enumerate("MF")
    ]
    awkward_data.write_part(tmp_path, "obs_revisions", 0, revision_rows)
    stream = DataFolder(own_session, str(tmp_path)).stream(schemas.REVISIONS)
    await_queries(query := streams.start_sex_gaps(stream, target))
    assert streams.read_sex_gaps(own_session, target).count() == 1
    join_metrics = query.recentProgress[0].stateOperators[0]
    assert (
        join_metrics.numStateStoreInstances
        == stores * join_metrics.numShufflePartitions
    )
    assert own_session.conf.getAll == original_conf


def test_small_batch_reads_and_rewrites_only_affected_partitions(
    plain, plans, tmp_path, target
):
    facts = [(n, f"C{n}", MORTALITY, "_T", 2024, 10.0) for n in range(640)]
    countries = [(f"C{n}", "Name", "Region", "Low") for n in range(640)]
    tables = {"stored_fact": facts, "stored_country": countries}
    data = DataFolder(plain, awkward_data.write_data_folder(tmp_path / "data", tables))
    for n, country in enumerate(["C0", "C1", "C0"], start=1):
        revision = (
            n,
            ISSUED_AT,
            ISSUED_AT,
            False,
            country,
            MORTALITY,
            "_T",
            2024,
            10.0 + 128 * n,
        )
        awkward_data.write_part(tmp_path / "inbox", "obs_revisions", n, [revision])
    stream = DataFolder(plain, str(tmp_path / "inbox")).stream(schemas.REVISIONS, 1)

    alerts_dir = str(Path(target, "alerts"))
    await_queries(streams.start_alerts(stream, data.fact, alerts_dir))
    assert len(find_file_scans(plans, "stored_fact")) == 1
    assert len(find_file_scans(plans, r"baseline.*PartitionFilters: \[[^\]]*part")) == 3
    assert streams.read_alerts(plain, alerts_dir).count() == 3

    await_queries(
        streams.start_group_averages(stream, data.fact, data.countries, target)
    )
    assert len(find_file_scans(plans, "stored_fact")) == 2
    assert Target(plain, target).current().read("cell_sums").count() < 640 / 16
    assert collect_rows(streams.read_group_averages(plain, target)) == [
        ("Low", 2024, 11.0, 640)
    ]


def test_alerts_shuffle_facts_once_and_join_only_revised_facts(
    plain, unbroadcast, plans, tmp_path, target, monkeypatch
):
    lookup_counts = []

    def counting_join(df, lookup_df, *args):
        lookup_counts.append(lookup_df.count())
        return joins.lookup_join(df, lookup_df, *args)

    monkeypatch.setattr(streams, "lookup_join", counting_join)
    facts = [(n, f"C{n}", MORTALITY, "_T", 2024, 10.0) for n in range(1000)]
    revision_rows = [
        (n, ISSUED_AT, ISSUED_AT, False, f"C{n}", MORTALITY, "_T", 2024, 20.0)
        for n in range(950, 1010)
    ]
    tables = {"stored_fact": facts, "obs_revisions": revision_rows}
    data = DataFolder(plain, awkward_data.write_data_folder(tmp_path, tables))
    await_queries(
        query := streams.start_alerts(data.stream(schemas.REVISIONS), data.fact, target)
    )
    alerts_df = streams.read_alerts(plain, target)
    assert_same_rows(alerts_df.select("revision_id"), [(n,) for n in range(950, 1000)])
    assert [plan.count("Exchange") for plan in plans if "stored_fact" in plan] == [1]
    assert lookup_counts == [50]
    assert query.recentProgress[0].stateOperators[0].numRowsUpdated == len(
        revision_rows
    )


def test_baseline_partitions_scale_with_size_and_have_one_file_each(
    plain, tmp_path, target, monkeypatch
):
    monkeypatch.setattr(scratch, "_shared_root", lambda _: str(tmp_path / "scratch"))
    monkeypatch.setattr(streams, "_BASELINE_PART_BYTES", 1000)
    facts = [
        (n, f"C{n % 50}", MORTALITY, "_T", 2000 + n // 50, 10.0) for n in range(1000)
    ]
    folder = awkward_data.write_data_folder(tmp_path / "data", {"stored_fact": facts})
    queries.streams.stream_revision_alerts(plain, folder, target)
    files = list(tmp_path.glob("scratch/baseline-*/rows/part=*/*.parquet"))
    assert (
        len({file.parent for file in files})
        == len(files)
        > get_shuffle_partitions(plain)
    )
