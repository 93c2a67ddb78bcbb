import pytest

from indicator_mart.operators import staging
from indicator_mart.plans import downloads
from indicator_mart.queries import loads
from indicator_mart.schemas import REQUIRED_HEADERS
from indicator_mart.sources import csv_files, filesystem
from indicator_mart.sources.default_lookups import build_default_lookups
from indicator_mart.sources.tables import DataFolder
from tests.building import make_csv_text, make_feed_row, make_feed_files
from tests.comparing import assert_same_rows

VALID_CSV = make_csv_text(
    make_feed_row(),
    make_feed_row(obs_value="n/a"),
    make_feed_row(indicator="X", time_period=""),
)
FILE_CONTENTS = {
    1: VALID_CSV,
    2: VALID_CSV,
    3: make_csv_text(make_feed_row(), make_feed_row(time_period="2000Q1")),
    4: make_csv_text(make_feed_row(), columns=list(REQUIRED_HEADERS)[1:]),
    5: None,
    6: make_csv_text(),
}


@pytest.fixture
def run(spark, target):
    def load(contents):
        records = csv_files.extract_records(make_feed_files(spark, contents))
        return downloads.load_downloads(
            records, build_default_lookups(spark).catalog, target
        )

    return load


def count_loaded_rows(spark, target):
    return downloads.read_facts(spark, target).groupBy("file_id").count()


def test_each_file_is_loaded_or_rejected_atomically(spark, target, run):
    assert_same_rows(
        run(FILE_CONTENTS).drop("file_name", "reason"),
        [
            (1, "loaded", 3, 2, 2, 1),
            (2, "loaded", 3, 2, 2, 1),
            (3, "bad_row", 2, 2, 0, 0),
            (4, "missing_header", 0, 0, 0, 0),
            (5, "missing_header", 0, 0, 0, 0),
            (6, "loaded", 0, 0, 0, 0),
        ],
    )
    assert_same_rows(count_loaded_rows(spark, target), [(1, 2), (2, 2)])
    reasons = {
        row.file_id: row.reason
        for row in downloads.read_rejected_files(spark, target).collect()
    }
    assert reasons.keys() == {3, 4, 5}
    assert "record 2" in reasons[3]
    assert REQUIRED_HEADERS["ref_area"] in reasons[4]


def test_load_is_idempotent_across_reruns_and_restarts(spark, target, run, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    run(FILE_CONTENTS)
    updated_contents = FILE_CONTENTS | {3: VALID_CSV, 7: VALID_CSV}
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(filesystem, "create_marker", raise_interrupt)
        run(updated_contents)
    ledger = run(updated_contents)

    expected = [(1, 2), (2, 2), (3, 2), (7, 2)]
    assert_same_rows(count_loaded_rows(spark, target), expected)
    assert_same_rows(
        ledger.filter("rows_loaded > 0").select("file_id", "rows_loaded"), expected
    )
    assert ledger.count() == 7


def test_download_ledger_reconciles_with_scan_and_facts(spark, medium_dir, target):
    ledger = loads.load_feed_files(spark, medium_dir, target).collect()
    scan_df = loads.csv_scan(spark, medium_dir)
    catalog = DataFolder(spark, medium_dir).catalog
    fact_df = downloads.read_facts(spark, target)
    stage_dfs = (
        scan_df,
        staging.filter_catalogued_rows(scan_df, catalog),
        fact_df,
        fact_df.filter("value IS NULL"),
    )
    stage_counts = [dict(df.groupBy("file_id").count().collect()) for df in stage_dfs]
    rejected_file_ids = {
        row.file_id for row in staging.rejected_rows(scan_df, catalog).collect()
    }
    assert {row.status for row in ledger} == {"loaded", "bad_row", "missing_header"}
    for file_id, status, *counts in ledger:
        assert counts == [
            counts_by_file.get(file_id, 0) for counts_by_file in stage_counts
        ]
        assert (status == "bad_row") == (file_id in rejected_file_ids)
