"""Test views, the flat mart, the report suite and table maintenance jobs."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from indicator_mart import schemas
from indicator_mart.operators import integrity, revisions
from indicator_mart.operators.constraints import constraint_report
from indicator_mart.plans import maintenance, reports
from indicator_mart.queries import analyses
from indicator_mart.sources.releases import Target
from indicator_mart.sources.tables import DataFolder, Warehouse
from indicator_mart.sources.views import ViewRegistry
from tests.building import make_fact, make_observation, make_table
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows


def test_one_session_can_benchmark_two_warehouses(own_session, small_dir, awkward_dir):
    folders = (small_dir, awkward_dir)
    results = {
        folder: analyses.benchmark_view(own_session, folder) for folder in folders
    }
    for folder, result in results.items():
        assert_matches_sql(result, folder, analyses.BENCHMARK_VIEW_SQL)


def test_report_suite_applies_custom_settings(own_session, awkward_dir, target):
    settings = reports.SuiteSettings(
        "007", "IM_DTP3", 2020, (2015, 2020), sparse_below=1000
    )
    published = reports.run_suite(
        DataFolder(own_session, awkward_dir), target, settings
    )
    assert len(published) == 18
    assert {row.year for row in published["period_change"].collect()} == {2015, 2020}
    assert {row.year for row in published["indicator_snapshot"].collect()} == {2020}
    assert published["breakdown_by_sex"].columns[-1].endswith("_2020")
    assert (
        published["sparse_groups"].count()
        == published["records_per_country_domain"].count()
    )
    release = Target(own_session, target).current()
    row_counts = {
        release.read(name).count() for name in published if name.startswith("benchmark")
    }
    assert len(row_counts) == 1 and row_counts != {0}


def test_candidate_is_published_only_if_valid(spark, target):
    def try_publish(*ids):
        candidate = make_fact(spark, (make_observation(id=row_id) for row_id in ids))
        report = maintenance.publish_if_valid(
            candidate, target, "fact", "id", schemas.NATURAL_KEY
        )
        return {row.accepted for row in report.collect()}

    assert try_publish(1, 2) == {True}
    assert try_publish(3, 3, 4) == {False}
    assert_same_rows(
        Target(spark, target).current().read("fact").select("id"), [(1,), (2,)]
    )


@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_duplicate_keys_are_counted_exactly(spark, key_type):
    keys = [0, 63, 64, -1, -64, -65, 2**63 - 1, -(2**63), 63, 63, -1, None, None]
    df = spark.createDataFrame(list(zip(keys)), "k bigint").select(
        col("k").cast(key_type)
    )
    assert collect_rows(constraint_report(df, "k", ["k"])) == [
        ("unique_id", 4, False),
        ("k_required", 2, False),
    ]


def test_reapplying_revisions_leaves_observations_unchanged(
    own_session, awkward_dir, target
):
    data = DataFolder(own_session, awkward_dir)
    first_run = maintenance.revise_warehouse(data, data.revisions, target)
    maintenance.revise_warehouse(first_run, data.revisions, target)
    second_run = Warehouse.published(own_session, target)
    assert second_run.locations != first_run.locations
    assert_same_rows(
        second_run.fact.drop("id"), collect_rows(first_run.fact.drop("id"))
    )


def test_revisions_with_incomplete_keys_are_quarantined(spark, target):
    fields = dict(
        issued_at=datetime(2025, 1, 1),
        received_at=datetime(2025, 1, 2),
        withdrawn=False,
    )
    revision_log = make_table(
        spark,
        schemas.REVISIONS,
        [make_observation(None, **fields), make_observation("B", **fields)],
    )
    merged = maintenance.publish_merged_fact(
        make_fact(spark, [make_observation("A")]), revision_log, target
    )
    assert_same_rows(
        merged.select("change", "country_code"), [("kept", "A"), ("inserted", "B")]
    )
    quarantined = Target(spark, target).current().read(maintenance.INCOMPLETE_REVISIONS)
    assert collect_rows(quarantined.select("revision_id")) == [(1,)]


def test_deduplication_accounts_for_every_row_and_is_idempotent(spark, awkward_dir):
    fact = DataFolder(spark, awkward_dir).fact
    first_run = integrity.deduplicate(fact)
    assert first_run.agg(count("*") + F.sum("rows_dropped")).first()[0] == fact.count()
    second_run = integrity.deduplicate(first_run.drop("rows_dropped"))
    assert_same_rows(
        second_run, collect_rows(first_run.withColumn("rows_dropped", lit(0)))
    )


def test_merge_countries_is_idempotent(spark, awkward_dir):
    stored = DataFolder(spark, awkward_dir).countries
    incoming = stored.filter("region IS DISTINCT FROM 'North'").replace(
        "Twin", "Renamed"
    )
    first_run = revisions.merge_countries(stored, incoming).drop("change")
    second_run = revisions.merge_countries(first_run, incoming)
    assert {row.change for row in second_run.collect()} == {"unchanged", "retained"}
    assert_same_rows(second_run.drop("change"), collect_rows(first_run))
