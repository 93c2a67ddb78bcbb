from dataclasses import replace
from pathlib import Path

import pytest
from pyspark import TaskContext

from indicator_mart import schemas
from indicator_mart.errors import (
    MalformedQuoteError,
    InvalidRowsError,
    ConstraintViolationError,
    MissingColumnsError,
)
from indicator_mart.operators import coverage
from indicator_mart.plans import load, reports
from indicator_mart.plans.load import LoadOptions, load_export, load_feed
from indicator_mart.queries import loads
from indicator_mart.sources import filesystem
from indicator_mart.sources.default_lookups import build_default_lookups
from indicator_mart.sources.releases import Target
from indicator_mart.sources.tables import DataFolder, Warehouse
from tests.building import make_csv_text, make_feed, make_feed_row
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def lookups(spark):
    return build_default_lookups(spark)


@pytest.fixture(scope="module")
def live(spark, lookups, tmp_path_factory) -> str:
    """Publish a warehouse with one fact row, which the failing loads below must not modify."""
    folder = str(tmp_path_factory.mktemp("live"))
    load_feed(make_feed(spark, make_feed_row(obs_value="11")), lookups, folder)
    return folder


def assert_published_unchanged(spark, warehouse_dir: str) -> None:
    assert_same_rows(
        Warehouse.published(spark, warehouse_dir).fact.select("value"), [(11.0,)]
    )


def test_load_export_builds_star_schema(spark, lookups, tmp_path, target):
    export = tmp_path / "export.csv"
    rows = [
        make_feed_row(
            ref_area="THA: Siam",
            time_period="2000-05",
            obs_status="E: Estimated: model",
        ),
        make_feed_row(indicator="UNLISTED", ref_area="no label", time_period="never"),
        make_feed_row(time_period="2000Q1"),
        make_feed_row(
            ref_area="ZZZ: Else: where",
            sex="_U",
            obs_value="<0.1",
            data_source='a,"b"\n',
        ),
        make_feed_row(
            indicator="CME_MRY0T4: Renamed", unit_measure="R: rate", lower_bound="1"
        ),
    ]
    export.write_bytes(make_csv_text(*rows).encode())
    result = load_export(spark, str(export), lookups, target)

    warehouse = Warehouse.published(spark, target)
    assert collect_rows(warehouse.fact.orderBy("id")) == [
        (1, "THA", "CME_MRY0T4", "_T", 2000, 1.5, None, None, "", "Estimated"),
        (2, "ZZZ", "CME_MRY0T4", "_U", 2024, None, None, None, 'a,"b"\n', ""),
        (3, "THA", "CME_MRY0T4", "_T", 2024, 1.5, 1.0, None, "", ""),
    ]
    assert collect_rows(warehouse.countries.orderBy("country_code")) == [
        ("THA", "Thailand", "Southeast Asia", "Upper Middle Income"),
        ("ZZZ", "Else: where", "Unknown", "Unknown"),
    ]
    assert collect_rows(warehouse.indicators) == [
        ("CME_MRY0T4", "Under-five mortality", "", "Child Health")
    ]
    assert collect_rows(result.rejected_rows.select("time_period", "reason")) == [
        ("2000Q1", "year")
    ]
    assert [count for _, count in collect_rows(result.row_counts())] == [
        3,
        2,
        1,
        3,
        11,
        1,
    ]
    assert {
        name: collect_rows(report) for name, report in result.reports().items()
    } == {
        "extract_funnel": [(5, 4, 1)],
        "members": [("THA", "Thailand", 1), ("ZZZ", "Else: where", 1)],
        "domain_counts": [("Child Health", 4)],
        "reconciliation": [
            (
                domain,
                *((4, 1, 3, 2, 1) if domain in (None, "Child Health") else [0] * 5),
                True,
            )
            for domain in [None, *sorted(dict(collect_rows(lookups.programme_map)))]
        ],
        "mortality_check": [("Thailand", 1.5)],
    }


def test_missing_optional_columns_default_to_empty_strings(spark, lookups, target):
    feed = make_feed(spark, make_feed_row()).drop(*schemas.OPTIONAL_HEADERS)
    warehouse = load_feed(feed, lookups, target).warehouse
    assert collect_rows(warehouse.fact.select("data_source", "obs_status")) == [
        ("", "")
    ]


def test_missing_required_column_is_named_in_error(spark, lookups, live):
    with pytest.raises(MissingColumnsError, match="lower_bound"):
        load_feed(make_feed(spark, make_feed_row()).drop("lower_bound"), lookups, live)
    assert_published_unchanged(spark, live)


def test_strict_load_raises_with_invalid_row_counts_by_reason(spark, lookups, live):
    invalid_rows = [
        make_feed_row(ref_area="THA"),
        make_feed_row(time_period=None),
        make_feed_row(time_period="2000.0"),
    ]
    with pytest.raises(InvalidRowsError) as exc_info:
        load_feed(
            make_feed(spark, make_feed_row(), *invalid_rows),
            lookups,
            live,
            LoadOptions(strict=True),
        )
    assert exc_info.value.rows_by_reason == {"country_label": 1, "year": 2}
    assert_published_unchanged(spark, live)


def test_unclosed_quote_does_not_truncate_warehouse(spark, lookups, live, tmp_path):
    export = tmp_path / "export.csv"
    export.write_text(
        make_csv_text(*[make_feed_row(data_source="CELL")] * 5).replace(
            "CELL", '"open', 1
        )
    )
    with pytest.raises(MalformedQuoteError):
        load_export(spark, str(export), lookups, live, LoadOptions(strict=True))
    assert_published_unchanged(spark, live)


@pytest.mark.parametrize("lookup", ["catalog", "country_meta", "sex_codes"])
def test_duplicate_lookup_key_fails_load(spark, lookups, live, lookup):
    lookup_df = getattr(lookups, lookup)
    invalid_lookups = replace(lookups, **{lookup: lookup_df.union(lookup_df.limit(1))})
    with pytest.raises(ConstraintViolationError, match=r"unique_id \(1\)"):
        load_feed(make_feed(spark, make_feed_row()), invalid_lookups, live)
    assert_published_unchanged(spark, live)


def test_load_interrupted_at_commit_leaves_warehouse_unchanged(
    spark, lookups, live, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(filesystem, "create_marker", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        load_feed(make_feed(spark, make_feed_row()), lookups, live)
    assert_published_unchanged(spark, live)


def test_load_reconciles_all_rows_regardless_of_partitioning(spark, small_dir, target):
    data = DataFolder(spark, small_dir)
    default_result = load_feed(data.feed, data.lookups, target)
    options = LoadOptions(partition_by_indicator=True)
    partitioned_result = load_feed(
        data.feed.repartition(7), data.lookups, target, options
    )
    for name, table in default_result.warehouse.tables().items():
        assert_same_rows(
            partitioned_result.warehouse.tables()[name], collect_rows(table)
        )
    assert list(Path(target).glob("*/fact_observation/indicator_code=IM_DTP3"))

    counts = dict(collect_rows(partitioned_result.row_counts()))
    warehouse = partitioned_result.warehouse
    catalogued_count = partitioned_result.reports()["extract_funnel"].first().rows_kept
    assert catalogued_count == counts["fact_observation"] + counts["rejected_rows"]
    domain_counts = coverage.records_per_domain(warehouse.fact, warehouse.indicators)
    assert (
        sum(count for _, count in collect_rows(domain_counts))
        == counts["fact_observation"]
    )


def test_task_retries_do_not_drop_or_duplicate_rows(own_session, awkward_dir, target):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    data = DataFolder(own_session, awkward_dir)
    flaky_feed = data.feed.mapInArrow(fail_on_first_attempt, schemas.RAW_FEED.schema)
    result = load_feed(flaky_feed, data.lookups, target)
    assert_matches_sql(result.warehouse.fact, awkward_dir, loads.BUILD_FACT_SQL)
    assert_matches_sql(result.row_counts(), awkward_dir, loads.BUILD_WAREHOUSE_SQL)


def test_trend_report_replaces_previous_release_and_quarantines_invalid_rows(
    spark, lookups, target
):
    reports.publish_trend_report_from_feed(
        make_feed(spark, make_feed_row(), make_feed_row()), lookups.catalog, target
    )
    feed = make_feed(spark, make_feed_row(obs_value="9"), make_feed_row(ref_area=None))
    reports.publish_trend_report_from_feed(feed, lookups.catalog, target)
    release = Target(spark, target).current()
    assert collect_rows(release.read(reports.TREND_REPORT)) == [
        ("Thailand", 2024, 9.0, None, None)
    ]
    rejected_df = release.read(load.REJECTED_ROWS)
    assert collect_rows(rejected_df.select("seq", "reason")) == [(2, "country_label")]


def test_default_lookups_are_consistent(lookups):
    catalog = dict(collect_rows(lookups.catalog))
    assert len(catalog) == lookups.catalog.count() == 83
    assert set(catalog.values()) == set(dict(collect_rows(lookups.programme_map)))
