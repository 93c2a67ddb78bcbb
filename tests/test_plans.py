"""Check the physical plan properties that the queries rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrame

from indicator_mart import queries
from indicator_mart.sources import csv_files

QUERIES = queries.get_queries()


@pytest.fixture
def plan_of(own_session, small_dir):
    own_session.conf.set("spark.sql.adaptive.enabled", "false")
    own_session.conf.set("spark.sql.maxMetadataStringLength", "2000")

    def get_executed_plan(name: str) -> str:
        result: DataFrame = QUERIES[name](own_session, small_dir)
        return result._jdf.queryExecution().executedPlan().toString()

    return get_executed_plan


def find_file_scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line and table in line]


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange hashpartitioning", plan))


def test_snapshot_uses_predicate_pushdown_and_column_pruning(plan_of):
    (scan,) = find_file_scans(plan_of("indicator_snapshot"), "stored_fact")
    for pushed_filter in ("indicator_code,IM_DTP3", "sex_code,_T", "year,2024"):
        assert f"EqualTo({pushed_filter})" in scan
    assert "data_source" not in scan


def test_extract_funnel_reads_one_feed_column(plan_of):
    (scan,) = find_file_scans(plan_of("extract_funnel"), "raw_feed")
    assert scan.endswith("struct<indicator:string>")


@pytest.mark.parametrize(
    "name, table",
    [
        ("period_change", "stored_fact"),
        ("gap_per_country", "stored_fact"),
        ("region_benchmark_all_indicators", "stored_fact"),
        ("approx_distinct_members", "raw_feed"),
        ("approx_heavy_reporters", "raw_feed"),
    ],
)
def test_large_table_is_scanned_once(plan_of, name, table):
    assert len(find_file_scans(plan_of(name), table)) == 1


@pytest.mark.parametrize(
    "name, allowed",
    [
        ("bounds_audit", 0),
        ("fact_lineage", 0),
        ("release_diff", 1),
        ("sex_gap_all_series", 1),
        ("first_to_last_change", 1),
        ("series_coverage", 1),
        ("step_years_as_of", 1),
        ("peak_and_reversal", 2),
        ("series_outliers", 2),
    ],
)
def test_query_has_expected_shuffle_count(plan_of, name, allowed):
    assert count_shuffles(plan_of(name)) == allowed


def test_csv_scan_does_not_shuffle_large_input(plan_of, monkeypatch):
    monkeypatch.setattr(csv_files, "estimated_bytes", lambda _: 10**12)
    assert count_shuffles(plan_of("csv_scan")) == 0


def test_top_countries_applies_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("indicator_top_countries"))


@pytest.mark.parametrize(
    "name",
    [
        "benchmark_all_rows",
        "benchmark_view",
        "benchmark_known_countries",
        "country_domain_completeness",
        "discovered_members",
        "gap_row_pairs",
        "orphan_rows",
    ],
)
def test_aggregations_and_joins_avoid_cross_joins_and_windows(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoop|Window", plan_of(name))
